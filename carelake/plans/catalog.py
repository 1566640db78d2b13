"""The catalog of named queries, each a function of (spark, source_dir).

``source_dir`` is a folder holding the three feeds as ``patients.parquet``,
``encounters.parquet`` and ``treatments.parquet``. Each function reads the feeds it
needs with their fixed schemas and returns the query's result as a lazy DataFrame.
Queries that store tables write them under a fresh folder of the session's shared
checkpoint root.

Cleaned, modelled and reported tables are computed here from the raw feeds with the
same operators the layered jobs use, but without the gates: rows a gate would reject
are left out as the silver rules define, so every query also runs on feeds that would
fail the pipeline.
"""

from __future__ import annotations

import secrets
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.model import ENCOUNTER, ENCOUNTER_STATUSES, ENTITIES, ENTITY_NAMES, PATIENT, SILVER_TREATMENT_COLUMNS, TREATMENT_STATUSES
from carelake.operators import charts, cleaning, generate, joins, metrics, quality, star
from carelake.operators.casting import apply_types
from carelake.plans import exports, pipeline, upkeep
from carelake.plans.datagen import generate_raw_files as _generate_raw_files
from carelake.runtime import scratch_folder
from carelake.sources import feeds
from carelake.sources.feeds import ingest_feed, ingest_row_counts as _row_counts, read_feed, stamp_lineage
from carelake.sources.profiles import PROFILES, profile_locations, resolve_profile
from carelake.sources.sinks import read_layer, read_table, stored_row_counts, write_layer, write_table
from carelake.sources.versions import VersionedTables
from carelake.streaming import late

# Run time stamped into lineage by the catalog's ingest queries, fixed so results repeat.
RUN_TS = datetime(2026, 1, 2, 3, 4, 5)
# Reference date of the age bands and of generated data.
AS_OF = date(2026, 1, 1)
SEED = generate.DEFAULT_SEED
# Synonyms applied by the category standardisation query.
ENCOUNTER_TYPE_SYNONYMS = {"OUT-PATIENT": "OUTPATIENT"}


def feed_path(source_dir: str, entity: str) -> str:
    return f"{source_dir.rstrip('/')}/{entity}.parquet"


def raw_feed(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return read_feed(spark, feed_path(source_dir, entity), ENTITIES[entity].feed_schema)


def typed_feed(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return apply_types(raw_feed(spark, source_dir, entity), ENTITIES[entity])


def _silver_patients(spark, source_dir) -> DataFrame:
    return cleaning.silver_patients(typed_feed(spark, source_dir, "patients"))


def _silver_encounters(spark, source_dir) -> DataFrame:
    return cleaning.silver_encounters(typed_feed(spark, source_dir, "encounters"), _silver_patients(spark, source_dir))


def _fact_encounters(spark, source_dir) -> DataFrame:
    return star.fact_encounters(_silver_encounters(spark, source_dir))


def _fact_treatments(spark, source_dir) -> DataFrame:
    # The lookup join keeps only treatments of cleaned encounters, each once, so the
    # separate steps of silver_treatments would be redundant here.
    typed = typed_feed(spark, source_dir, "treatments")
    treatments = cleaning.silver_treatments(typed, None, deduplicate=False, check_parents=False)
    hot = joins.hot_keys(typed, "encounter_id")
    return star.fact_treatments(treatments, _silver_encounters(spark, source_dir), hot=hot, copies=True)


def _dim_patient(spark, source_dir) -> DataFrame:
    return star.dim_patient(_silver_patients(spark, source_dir))


# --- sources ------------------------------------------------------------------------


def stamp_lineage_query(spark: SparkSession, source_dir: str) -> DataFrame:
    df = raw_feed(spark, source_dir, "encounters")
    return stamp_lineage(df, ENCOUNTER.batch_prefix, RUN_TS)


def ingest_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.ingest_patients(spark, feed_path(source_dir, "patients"), RUN_TS)


def ingest_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.ingest_encounters(spark, feed_path(source_dir, "encounters"), RUN_TS)


def ingest_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.ingest_treatments(spark, feed_path(source_dir, "treatments"), RUN_TS)


def ingest_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_counts({n: raw_feed(spark, source_dir, n) for n in ENTITY_NAMES})


def storage_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed and layer location of the three profiles, with the rows of the local feeds.

    The local profile reads ``source_dir``; the other two stand for the usual places of a
    container's data volume and an object store's bucket. ``rows`` is NULL where nothing is read.
    """
    roots = {"local": scratch_folder(spark, "profiles"), "container": "/data/carelake", "s3": "s3a://carelake"}
    config = {f"{name}_output_path": root for name, root in roots.items()}
    for entity in ENTITY_NAMES:
        config |= {f"{name}_raw_{entity}": f"{root}/raw/{entity}.csv" for name, root in roots.items()}
        config[f"local_raw_{entity}"] = feed_path(source_dir, entity)
    layers = {"bronze": list(pipeline.BRONZE_TABLES.values()), "silver": list(pipeline.SILVER_TABLES.values())}
    layers["gold"] = [*pipeline.GOLD_TABLES, *pipeline.KPI_TABLES]
    places = [row for name in PROFILES for row in profile_locations(resolve_profile(config, name), layers)]
    located = spark.createDataFrame(places, "profile string, kind string, dataset string, location string")
    local = resolve_profile(config, "local")
    counts = [
        read_feed(spark, local.raw[e], ENTITIES[e].feed_schema, local.raw_format[e])
        .groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(local.raw[e]).alias("location"), "rows")
        for e in ENTITY_NAMES
    ]
    return located.join(reduce(DataFrame.unionByName, counts), "location", "left").select(*located.columns, "rows")


def write_table_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the treatments feed twice in overwrite mode and read it back."""
    df = raw_feed(spark, source_dir, "treatments")
    path = scratch_folder(spark, "write_table")
    write_table(df, path, "parquet", "overwrite")
    write_table(df, path, "parquet", "overwrite")
    return read_table(spark, path, "parquet", df.schema)


def write_table_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the treatments feed twice in append mode and read it back."""
    df = raw_feed(spark, source_dir, "treatments")
    path = scratch_folder(spark, "write_table_append")
    write_table(df, path, "parquet", "append")
    write_table(df, path, "parquet", "append")
    return read_table(spark, path, "parquet", df.schema)


def write_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_folder(spark, "write_bronze")
    tables = {
        pipeline.BRONZE_TABLES[n]: apply_types(
            ingest_feed(spark, ENTITIES[n], feed_path(source_dir, n), RUN_TS), ENTITIES[n]
        )
        for n in ENTITY_NAMES
    }
    write_layer(tables, root, pipeline.BRONZE)
    return stored_row_counts(spark, root, pipeline.BRONZE, list(tables))


def write_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_folder(spark, "write_silver")
    tables = {
        "silver_patients": silver_patients(spark, source_dir),
        "silver_encounters": silver_encounters(spark, source_dir),
        "silver_treatments": silver_treatments(spark, source_dir),
    }
    write_layer(tables, root, pipeline.SILVER)
    return stored_row_counts(spark, root, pipeline.SILVER, list(tables))


def _write_gold(spark: SparkSession, source_dir: str, root: str) -> None:
    """Store the cleaned feeds under ``root``, then the star schema built from the stored copies.

    Each cleaned table is computed once and read back, instead of being recomputed from
    the raw feeds for every dimension and fact that uses it.
    """

    def kept(layer: str, name: str, df: DataFrame) -> DataFrame:
        write_layer({name: df}, root, layer)
        return read_layer(spark, root, layer, [name])[name]

    patients = kept(pipeline.SILVER, "silver_patients", silver_patients(spark, source_dir))
    encounters = cleaning.silver_encounters(typed_feed(spark, source_dir, "encounters"), patients)
    encounters = kept(pipeline.SILVER, "silver_encounters", encounters)
    # The fact holds the treatments of cleaned encounters with all their columns, so one join serves both tables.
    flagged = cleaning.silver_treatments(typed_feed(spark, source_dir, "treatments"), None, deduplicate=False, check_parents=False)
    fact = kept(pipeline.GOLD, "gold_fact_treatments", star.fact_treatments(flagged, encounters, copies=True))
    write_layer({"silver_treatments": fact.select(*SILVER_TREATMENT_COLUMNS)}, root, pipeline.SILVER)
    write_layer(pipeline.gold_without_treatments(patients, encounters), root, pipeline.GOLD)


def write_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_folder(spark, "write_gold")
    _write_gold(spark, source_dir, root)
    return stored_row_counts(spark, root, pipeline.GOLD, list(pipeline.GOLD_TABLES))


def run_stage_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    config = {f"local_raw_{e}": feed_path(source_dir, e) for e in ENTITY_NAMES}
    config["local_output_path"] = scratch_folder(spark, "run_stage_extract")
    settings = pipeline.RunSettings(resolve_profile(config, "local"), RUN_TS)
    return pipeline.run_stage_extract(spark, settings)


def analytics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the gold layer of the feeds, then build and store the ten analytics from it."""
    root = scratch_folder(spark, "analytics_report")
    _write_gold(spark, source_dir, root)
    config = {f"local_raw_{e}": feed_path(source_dir, e) for e in ENTITY_NAMES}
    config["local_output_path"] = root
    settings = pipeline.RunSettings(resolve_profile(config, "local"), RUN_TS)
    return pipeline.run_analytics(spark, settings, AS_OF)


# --- typing and checks --------------------------------------------------------------


def type_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_feed(spark, source_dir, "patients")


def type_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_feed(spark, source_dir, "encounters")


def type_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_feed(spark, source_dir, "treatments")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.union_reports(
        [quality.check_not_null(typed_feed(spark, source_dir, n), n, ENTITIES[n].key) for n in ENTITY_NAMES]
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.union_reports(
        [quality.check_unique(typed_feed(spark, source_dir, n), n, ENTITIES[n].key) for n in ENTITY_NAMES]
    )


def check_allowed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.union_reports(
        [
            quality.check_allowed_values(typed_feed(spark, source_dir, "encounters"), "encounters", "status",
                                         ENCOUNTER_STATUSES),
            quality.check_allowed_values(typed_feed(spark, source_dir, "treatments"), "treatments", "status",
                                         TREATMENT_STATUSES),
        ]
    )


def check_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_positive(typed_feed(spark, source_dir, "treatments"), "treatments", "cost")


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.foreign_key_report({n: typed_feed(spark, source_dir, n) for n in ENTITY_NAMES})


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.quality_report({n: typed_feed(spark, source_dir, n) for n in ENTITY_NAMES})


# --- cleaning -----------------------------------------------------------------------


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = typed_feed(spark, source_dir, "patients")
    return cleaning.dedupe_by_key(typed, ["patient_id"], PATIENT.columns)


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.fill_defaults(typed_feed(spark, source_dir, "patients"))


def flag_billable(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.flag_billable(raw_feed(spark, source_dir, "treatments"))


def standardize_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.standardize_categories(
        raw_feed(spark, source_dir, "encounters"),
        ["encounter_type", "hospital_unit", "status"],
        ENCOUNTER_TYPE_SYNONYMS,
    )


def silver_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_patients(spark, source_dir)


def silver_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _silver_encounters(spark, source_dir)


def silver_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.silver_treatments(typed_feed(spark, source_dir, "treatments"), _silver_encounters(spark, source_dir))


def fk_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.fk_matched(raw_feed(spark, source_dir, "treatments"), raw_feed(spark, source_dir, "encounters"),
                            "encounter_id")


def fk_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return joins.fk_orphans(raw_feed(spark, source_dir, "treatments"), raw_feed(spark, source_dir, "encounters"),
                            "encounter_id")


# --- star schema --------------------------------------------------------------------


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dim_patient(spark, source_dir)


def dim_doctor(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_doctor(_silver_encounters(spark, source_dir))


def dim_hospital_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_hospital_unit(_silver_encounters(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_date(_silver_encounters(spark, source_dir))


def dim_date_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_date(_silver_encounters(spark, source_dir), grain="day")


def fact_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_encounters(spark, source_dir)


def fact_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact_treatments(spark, source_dir)


# --- KPIs and analytics -------------------------------------------------------------


def kpi_encounter_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.kpi_encounter_counts(_fact_encounters(spark, source_dir))


def kpi_treatment_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.kpi_treatment_costs(_fact_treatments(spark, source_dir))


def kpi_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.kpi_cancellation_rate(_fact_treatments(spark, source_dir))


def kpi_revenue_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.kpi_revenue_loss(_fact_treatments(spark, source_dir))


def patient_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.patient_demographics(_dim_patient(spark, source_dir), AS_OF)


def registration_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.registration_trends(_dim_patient(spark, source_dir))


def hospital_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.hospital_visits(_fact_encounters(spark, source_dir))


def hospital_visits_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.hospital_visits_approx(_fact_encounters(spark, source_dir))


def encounters_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.encounters_per_department(_fact_encounters(spark, source_dir))


def encounter_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.encounter_type_distribution(_fact_encounters(spark, source_dir))


def encounter_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.encounter_cancellation_rate(_fact_encounters(spark, source_dir))


def department_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.department_workload(_fact_encounters(spark, source_dir), _fact_treatments(spark, source_dir))


def billable_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.billable_split(_fact_treatments(spark, source_dir))


def total_treatment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.total_treatment_revenue(_fact_treatments(spark, source_dir))


def financial_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.financial_indicators(_fact_treatments(spark, source_dir))


def silver_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the silver rules leave out of each feed, per rule and key (keys only)."""
    return quality.rejected_rows({n: typed_feed(spark, source_dir, n) for n in ENTITY_NAMES})


def treatment_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead-time bands per procedure over the treatment fact.

    The inner lookup of each treatment's encounter time drops the same orphans that the
    treatment fact drops, so one skew-aware join does the work of building the fact and
    joining it again.
    """
    typed = typed_feed(spark, source_dir, "treatments")
    treatments = cleaning.silver_treatments(typed, None, check_parents=False)
    return metrics.treatment_lead_time(treatments, _silver_encounters(spark, source_dir))


def doctor_monthly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.doctor_monthly_load(_fact_encounters(spark, source_dir))


def unit_procedure_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.unit_procedure_mix(_fact_treatments(spark, source_dir))


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.patient_timeline(
        _dim_patient(spark, source_dir), _fact_encounters(spark, source_dir), _fact_treatments(spark, source_dir)
    )


def readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.readmissions(_fact_encounters(spark, source_dir))


def length_of_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.length_of_stay(_fact_encounters(spark, source_dir), _fact_treatments(spark, source_dir))


def cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.cost_outliers(_fact_treatments(spark, source_dir))


def patient_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patient's encounters and treatments as one numbered list in order of time."""
    return charts.patient_chart(_fact_encounters(spark, source_dir), _fact_treatments(spark, source_dir))


def care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes of care with their time span, units and billable cost."""
    return charts.care_episodes(_fact_encounters(spark, source_dir), _fact_treatments(spark, source_dir))


def contact_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.contact_conflicts(typed_feed(spark, source_dir, "patients"))


# --- upkeep and exports -------------------------------------------------------------


def typed_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return upkeep.typed_bronze(spark, {n: feed_path(source_dir, n) for n in ENTITY_NAMES}, RUN_TS)


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all layers from the feeds, apply every daily delivery, and return the encounter fact."""
    store = VersionedTables(spark, scratch_folder(spark, "incremental_refresh"))
    upkeep.build_refreshable(store, typed_bronze(spark, source_dir))
    upkeep.apply_deliveries(store, spark.read.parquet(feed_path(source_dir, "encounter_deliveries")), RUN_TS)
    return store.read("gold_fact_encounters")[0]


def encounter_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each encounter that was ever current, with the days on which it was."""
    store = VersionedTables(spark, scratch_folder(spark, "encounter_history"))
    upkeep.begin_history(store, typed_feed(spark, source_dir, "encounters"))
    upkeep.record_deliveries(store, spark.read.parquet(feed_path(source_dir, "encounter_deliveries")))
    return store.read("history_encounters")[0]


def run_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all layers from the rows that break no rule, and return the others with their reason."""
    store = VersionedTables(spark, scratch_folder(spark, "run_with_quarantine"))
    return upkeep.build_with_quarantine(store, typed_bronze(spark, source_dir), "feeds")


def unit_daily_stream_late(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count delivered encounters by hour as a stream, and report those that came too late."""
    root = scratch_folder(spark, "unit_daily_stream_late")
    # A pattern, because a stream cannot start from a single file.
    late.count_with_late_rows(spark, feed_path(source_dir, "encounter_deliveries") + "*", f"{root}/hours", f"{root}/checkpoint")
    return late.late_by_unit_and_day(late.late_rows(spark, f"{root}/hours"))


def publish_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all layers, publish them to three profiles and count the rows of each copy."""
    root = scratch_folder(spark, "publish_layers")
    store = VersionedTables(spark, f"{root}/built")
    change = store.begin()
    upkeep.write_all_layers(change, typed_bronze(spark, source_dir))
    change.commit("feeds")
    names = sorted(store.tables())
    profiles = ("local", "doc_airflow", "s3")
    config = {f"{profile}_output_path": f"{root}/{profile}" for profile in profiles}
    return exports.publish(spark, dict(zip(names, store.read(*names))), config, profiles)


def run_with_text_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all layers as CSV and as JSON, and return the treatment fact of both, read back."""
    facts = []
    for fmt in ("csv", "json"):
        store = VersionedTables(spark, scratch_folder(spark, f"run_with_text_layers_{fmt}"), fmt)
        change = store.begin()
        upkeep.write_all_layers(change, typed_bronze(spark, source_dir))
        change.commit("feeds")
        (fact,) = store.read("gold_fact_treatments")
        facts.append(fact.select(F.lit(fmt).alias("format"), "*"))
    return facts[0].union(facts[1])


def _stored_gold(spark: SparkSession, source_dir: str, root: str, *names: str) -> list[DataFrame]:
    _write_gold(spark, source_dir, root)
    return list(read_layer(spark, root, pipeline.GOLD, names).values())


def claims_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The claims of every insurance type, as stored for the insurers."""
    root = scratch_folder(spark, "claims_export")
    treatments, patients = _stored_gold(spark, source_dir, f"{root}/layers", "gold_fact_treatments", "gold_dim_patients")
    return exports.export_claims(treatments, patients, f"{root}/export")


def deidentified_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters for researchers, with patient keys made from a fresh secret."""
    root = scratch_folder(spark, "deidentified_release")
    encounters, patients = _stored_gold(spark, source_dir, f"{root}/layers", "gold_fact_encounters", "gold_dim_patients")
    return exports.release_encounters(encounters, patients, secrets.token_bytes(32), AS_OF, f"{root}/release")


# --- generation ---------------------------------------------------------------------


def generate_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """A thousand synthetic patients, shaped like the patients feed."""
    feed = raw_feed(spark, source_dir, "patients")
    return generate.generate_patients(spark, 1000, SEED, AS_OF, like=feed.schema)


def generate_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    patients = raw_feed(spark, source_dir, "patients")
    return generate.generate_encounters(spark, patients, 5000, SEED, AS_OF)


def generate_treatments(spark: SparkSession, source_dir: str) -> DataFrame:
    encounters = raw_feed(spark, source_dir, "encounters")
    return generate.generate_treatments(spark, encounters, 2000, SEED, AS_OF)


def generate_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Synthetic CSV feeds with the column names and order of the given feeds."""
    feeds = {n: raw_feed(spark, source_dir, n) for n in ENTITY_NAMES}
    out = scratch_folder(spark, "generate_raw_files")
    return _generate_raw_files(
        spark, out, 1000, 5000, 2000, SEED, AS_OF,
        like={n: df.schema for n, df in feeds.items()},
    )
