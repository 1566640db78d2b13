"""The layered pipeline: raw feeds to bronze, silver, gold and KPI tables.

Two ways to run it share the same stage functions:

* ``run_one_shot``: one call from raw feeds to every stored table, failing fast;
* the staged run: ``run_stage_extract``, ``run_stage_bronze``, ``run_stage_silver``,
  ``run_stage_gold`` and ``run_stage_kpis``, each usable as one task of a scheduler.
  Each stage reads the layer stored by the stage before it, never recomputing it, and
  ``run_staged`` with ``resume=True`` skips stages already completed for the same run.

Stored layers double as checkpoints: later stages start from files, so lineage stays
short and a lost executor costs at most the current stage's tasks.

Order of the gates: nine table checks (not_null and unique on each key, allowed
statuses, positive cost) before anything is written; then bronze is written; then the
two foreign-key checks; then silver, gold and the KPI tables. Because bronze is only
ever written after its keys have proved non-NULL and unique, and silver only after both
foreign keys have proved complete, the later stages do not repeat deduplication or the
semi joins, which would be no-ops.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.model import (
    ENCOUNTER,
    ENCOUNTER_PATIENT,
    ENTITIES,
    ENTITY_NAMES,
    PATIENT,
    TREATMENT,
    TREATMENT_ENCOUNTER,
)
from carelake.operators import metrics, star
from carelake.operators.casting import apply_types
from carelake.operators.cleaning import silver_encounters, silver_patients, silver_treatments
from carelake.operators.quality import (
    CheckSpec,
    collect_report,
    check_foreign_key,
    enforce,
    enforce_foreign_key,
    table_check_specs,
    table_checks,
    union_reports,
)
from carelake.operators.joins import fk_matched
from carelake.runtime import path_exists
from carelake.sources.feeds import ingest_feed, ingest_row_counts, log_loaded_rows, stamp_lineage
from carelake.sources.profiles import ConfigError, StorageProfile, load_config, resolve_profile
from carelake.sources.sinks import TEXT_OPTIONS, read_layer, stored_row_counts, write_layer, write_table

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD, ANALYTICS = "bronze", "silver", "gold", "analytics"
BRONZE_TABLES = {e: f"bronze_{e}" for e in ENTITY_NAMES}
SILVER_TABLES = {e: f"silver_{e}" for e in ENTITY_NAMES}
GOLD_TABLES = (
    "gold_dim_patients",
    "gold_dim_doctor",
    "gold_dim_hospital_unit",
    "gold_dim_date",
    "gold_fact_encounters",
    "gold_fact_treatments",
)
KPI_TABLES = (
    "gold_kpi_encounter_counts",
    "gold_kpi_treatment_costs",
    "gold_kpi_cancellation_rate",
    "gold_kpi_revenue_loss",
)
ANALYTICS_TABLES = (
    "patient_demographics",
    "registration_trends",
    "hospital_visits",
    "encounters_per_department",
    "encounter_type_distribution",
    "billable_split",
    "encounter_cancellation_rate",
    "total_treatment_revenue",
    "department_workload",
    "financial_indicators",
)
STAGES = ("extract", "bronze", "silver", "gold", "kpis")
REPORT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"

TABLE_CHECK_ORDER = [s.ident for e in (PATIENT, ENCOUNTER, TREATMENT) for s in table_check_specs(e)]
FOREIGN_KEY_ORDER = [
    CheckSpec(r.child, "foreign_key", r.column).ident for r in (ENCOUNTER_PATIENT, TREATMENT_ENCOUNTER)
]


class PipelineError(ValueError):
    """A run stopped; ``layers_written`` names the layers stored before it stopped.

    A ``ValueError``, as a broken data rule is, so callers that catch ``ValueError``
    around a run keep working; the failed check itself is the ``__cause__``.
    """

    def __init__(self, message: str, layers_written: tuple[str, ...], cause: Exception | None = None):
        super().__init__(message)
        self.layers_written = layers_written
        self.__cause__ = cause


@dataclass
class RunSettings:
    """Everything a run needs besides the session."""

    profile: StorageProfile
    run_ts: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    skew_aware: bool = True
    partitions: int | None = None

    def __post_init__(self) -> None:
        # Later stages rely on stored keys being unique, which a second appended copy would break.
        if self.profile.write_mode != "overwrite":
            raise ConfigError(f"layered runs replace their tables; write mode {self.profile.write_mode!r} is not allowed")

    @property
    def run_id(self) -> str:
        return self.run_ts.isoformat()


def settings_from_config(
    config_path: str | None = None,
    profile: str | None = None,
    run_ts: datetime | None = None,
    spark: SparkSession | None = None,
) -> RunSettings:
    """Settings from the configuration named by ``config_path`` or ``$PIPELINE_CONFIG_PATH``."""
    config = load_config(config_path, spark)
    name = profile or str(config.get("profile", "local"))
    resolved = resolve_profile(config, name)
    return RunSettings(resolved, run_ts or datetime.now(timezone.utc))


# --- stage bodies ----------------------------------------------------------------------


def extract(
    spark: SparkSession, settings: RunSettings, observations: Mapping[str, Observation] | None = None
) -> dict[str, DataFrame]:
    """The three feeds with lineage, one shared run time; nothing is filtered."""
    p = settings.profile
    obs = observations or {}
    return {
        name: ingest_feed(spark, ENTITIES[name], p.raw[name], settings.run_ts, p.raw_format[name],
                          observation=obs.get(name))
        for name in ENTITY_NAMES
    }


def typed_feeds(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: apply_types(df, ENTITIES[name]) for name, df in feeds.items()}


def table_report(typed: Mapping[str, DataFrame]) -> DataFrame:
    """The nine table-level checks of the three typed feeds, one pass per feed, one job."""
    return union_reports([table_checks(typed[n], ENTITIES[n]) for n in ENTITY_NAMES])


def _report_frame(spark: SparkSession, counts: Mapping[tuple[str, str, str], int], order) -> DataFrame:
    rows = [(t, r, c, int(counts.get((t, r, c), 0))) for t, r, c in order]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _write(spark: SparkSession, settings: RunSettings, layer: str, tables: Mapping[str, DataFrame]) -> None:
    p = settings.profile
    write_layer(tables, p.output_root, layer, p.output_format, p.write_mode)


def _read(spark: SparkSession, settings: RunSettings, layer: str, names) -> dict[str, DataFrame]:
    p = settings.profile
    return read_layer(spark, p.output_root, layer, list(names), p.output_format, _text_schemas(spark, settings))


def _counts(spark: SparkSession, settings: RunSettings, layer: str, names) -> DataFrame:
    p = settings.profile
    return stored_row_counts(spark, p.output_root, layer, list(names), p.output_format, _text_schemas(spark, settings))


def _text_schemas(spark: SparkSession, settings: RunSettings) -> dict[str, StructType]:
    """The columns and types of every layer table, if they are stored in a format without types.

    They follow from the feeds' schemas: the stages are applied to empty feeds, without running.
    """
    if settings.profile.output_format not in TEXT_OPTIONS:
        return {}
    empty = {n: spark.createDataFrame([], e.feed_schema) for n, e in ENTITIES.items()}
    stamped = {n: stamp_lineage(df, ENTITIES[n].batch_prefix, settings.run_ts, source_file="") for n, df in empty.items()}
    patients, encounters, treatments = typed = list(typed_feeds(stamped).values())
    plain = {"deduplicate": False, "check_parents": False}
    silver = [silver_patients(patients, deduplicate=False), silver_encounters(encounters, patients, **plain), silver_treatments(treatments, encounters, **plain)]
    gold = gold_tables(*silver, skew_aware=False)
    tables = {**dict(zip(BRONZE_TABLES.values(), typed)), **dict(zip(SILVER_TABLES.values(), silver)), **gold}
    tables |= kpi_tables(gold["gold_fact_encounters"], gold["gold_fact_treatments"])
    return {name: df.schema for name, df in tables.items()}


_MARKER_SCHEMA = "stage string, run_id string, completed_at string"


def _marker_path(settings: RunSettings, stage: str) -> str:
    return f"{settings.profile.output_root}/_stages/{stage}"


def _write_marker(spark: SparkSession, settings: RunSettings, stage: str, run_id: str | None) -> None:
    row = (stage, run_id, datetime.now(timezone.utc).isoformat())
    marker = spark.createDataFrame([row], _MARKER_SCHEMA)
    write_table(marker.coalesce(1), _marker_path(settings, stage), "json", "overwrite")


def _mark_done(spark: SparkSession, settings: RunSettings, stage: str) -> None:
    """Record that ``stage`` finished for this run id (read by ``stage_done`` on resume)."""
    _write_marker(spark, settings, stage, settings.run_id)


def _stage_owner(spark: SparkSession, settings: RunSettings, stage: str) -> str | None:
    """The id of the run whose tables ``stage`` last completed, if they are still whole."""
    path = _marker_path(settings, stage)
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(_MARKER_SCHEMA).json(path).first()
    return row["run_id"] if row else None


def _reopen_from(spark: SparkSession, settings: RunSettings, stage: str) -> None:
    """Void the markers of ``stage`` and all later ones, whose tables are about to be out of date.

    Markers of other runs into the same place are voided too: a run that resumes later must
    not build on tables that this run has replaced.
    """
    for name in STAGES[STAGES.index(stage):]:
        if _stage_owner(spark, settings, name) is not None:
            _write_marker(spark, settings, name, None)


def stage_done(spark: SparkSession, settings: RunSettings, stage: str) -> bool:
    """Whether the stored tables of ``stage`` are those of this run (same run id)."""
    return _stage_owner(spark, settings, stage) == settings.run_id


def run_stage_extract(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Load the three feeds with lineage and report the rows loaded per dataset."""
    counts = ingest_row_counts(extract(spark, settings)).collect()
    for r in counts:
        log.info("loaded %d rows from the %s feed", r["rows"], r["dataset"])
    return spark.createDataFrame([(r["dataset"], int(r["rows"])) for r in counts], "dataset string, rows bigint")


def run_stage_bronze(spark: SparkSession, settings: RunSettings, *, mark: bool = True) -> DataFrame:
    """Type the feeds, run the nine table checks, and store bronze only when all pass."""
    _reopen_from(spark, settings, "bronze")
    observations = {n: Observation(f"loaded_{n}") for n in ENTITY_NAMES}
    typed = typed_feeds(extract(spark, settings, observations))
    counts = collect_report(table_report(typed))
    try:
        enforce(counts, TABLE_CHECK_ORDER, "bronze validation")
    except ValueError as exc:
        raise PipelineError(f"{exc}; layers written: none", (), exc) from exc
    _write(spark, settings, BRONZE, {BRONZE_TABLES[n]: typed[n] for n in ENTITY_NAMES})
    log_loaded_rows(observations)
    if mark:
        _mark_done(spark, settings, "bronze")
    return _report_frame(spark, counts, TABLE_CHECK_ORDER)


def run_stage_silver(spark: SparkSession, settings: RunSettings, *, mark: bool = True) -> DataFrame:
    """From stored bronze: two foreign-key gates, then store the silver layer."""
    _reopen_from(spark, settings, "silver")
    bronze = _read(spark, settings, BRONZE, BRONZE_TABLES.values())
    patients = bronze[BRONZE_TABLES["patients"]]
    encounters = bronze[BRONZE_TABLES["encounters"]]
    treatments = bronze[BRONZE_TABLES["treatments"]]
    # Bronze keys are proven non-NULL and unique, so no deduplication is needed here.
    cleaned_patients = silver_patients(patients, deduplicate=False)
    written = (BRONZE,)
    # Both orphan counts in one job. The treatments count is taken against all bronze
    # encounters, which equal the cleaned encounters exactly when the encounters gate
    # passes; it is only consulted in that case.
    counts = collect_report(
        union_reports(
            [
                check_foreign_key(encounters, cleaned_patients, ENCOUNTER_PATIENT),
                check_foreign_key(treatments, encounters, TREATMENT_ENCOUNTER),
            ]
        )
    )
    _gate_foreign_key(counts[FOREIGN_KEY_ORDER[0]], encounters, cleaned_patients, ENCOUNTER_PATIENT,
                      "encounter_id", written)
    _gate_foreign_key(counts[FOREIGN_KEY_ORDER[1]], treatments, encounters, TREATMENT_ENCOUNTER,
                      "treatment_id", written)
    silver = {
        SILVER_TABLES["patients"]: cleaned_patients,
        SILVER_TABLES["encounters"]: silver_encounters(encounters, cleaned_patients, deduplicate=False,
                                                       check_parents=False),
        SILVER_TABLES["treatments"]: silver_treatments(treatments, encounters, deduplicate=False,
                                                       check_parents=False),
    }
    _write(spark, settings, SILVER, silver)
    if mark:
        _mark_done(spark, settings, "silver")
    return _report_frame(spark, counts, FOREIGN_KEY_ORDER)


def _gate_foreign_key(violations, child, parent, relation, child_key, written) -> None:
    try:
        enforce_foreign_key(violations, child, parent, relation, child_key, "silver cleaning")
    except ValueError as exc:
        raise PipelineError(f"{exc}; layers written: {', '.join(written)}", written, exc) from exc


def gold_without_treatments(patients: DataFrame, encounters: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and the fact that need no treatments."""
    return {
        "gold_dim_patients": star.dim_patient(patients),
        "gold_dim_doctor": star.dim_doctor(encounters),
        "gold_dim_hospital_unit": star.dim_hospital_unit(encounters),
        "gold_dim_date": star.dim_date(encounters),
        "gold_fact_encounters": star.fact_encounters(encounters),
    }


def gold_tables(
    patients: DataFrame,
    encounters: DataFrame,
    treatments: DataFrame,
    *,
    skew_aware: bool = True,
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """The four dimensions and two facts, keyed by their stored table names."""
    return {
        **gold_without_treatments(patients, encounters),
        "gold_fact_treatments": star.fact_treatments(
            treatments, encounters, skew_aware=skew_aware, partitions=partitions
        ),
    }


def kpi_tables(fact_encounters: DataFrame, fact_treatments: DataFrame) -> dict[str, DataFrame]:
    return {
        "gold_kpi_encounter_counts": metrics.kpi_encounter_counts(fact_encounters),
        "gold_kpi_treatment_costs": metrics.kpi_treatment_costs(fact_treatments),
        "gold_kpi_cancellation_rate": metrics.kpi_cancellation_rate(fact_treatments),
        "gold_kpi_revenue_loss": metrics.kpi_revenue_loss(fact_treatments),
    }


def analytics_tables(
    dim_patient: DataFrame, fact_encounters: DataFrame, fact_treatments: DataFrame, as_of
) -> dict[str, DataFrame]:
    return {
        "patient_demographics": metrics.patient_demographics(dim_patient, as_of),
        "registration_trends": metrics.registration_trends(dim_patient),
        "hospital_visits": metrics.hospital_visits(fact_encounters),
        "encounters_per_department": metrics.encounters_per_department(fact_encounters),
        "encounter_type_distribution": metrics.encounter_type_distribution(fact_encounters),
        "billable_split": metrics.billable_split(fact_treatments),
        "encounter_cancellation_rate": metrics.encounter_cancellation_rate(fact_encounters),
        "total_treatment_revenue": metrics.total_treatment_revenue(fact_treatments),
        "department_workload": metrics.department_workload(fact_encounters, fact_treatments),
        "financial_indicators": metrics.financial_indicators(fact_treatments),
    }


def run_stage_gold(spark: SparkSession, settings: RunSettings, *, mark: bool = True) -> DataFrame:
    """From stored silver: write the star schema; return rows stored per gold table."""
    _reopen_from(spark, settings, "gold")
    silver = _read(spark, settings, SILVER, SILVER_TABLES.values())
    tables = gold_tables(
        silver[SILVER_TABLES["patients"]],
        silver[SILVER_TABLES["encounters"]],
        silver[SILVER_TABLES["treatments"]],
        skew_aware=settings.skew_aware,
        partitions=settings.partitions,
    )
    _write(spark, settings, GOLD, tables)
    if mark:
        _mark_done(spark, settings, "gold")
    return _counts(spark, settings, GOLD, GOLD_TABLES)


def run_stage_kpis(spark: SparkSession, settings: RunSettings, *, mark: bool = True) -> DataFrame:
    """From the stored gold facts: write the four KPI tables; return rows stored per table."""
    _reopen_from(spark, settings, "kpis")
    gold = _read(spark, settings, GOLD, ["gold_fact_encounters", "gold_fact_treatments"])
    _write(spark, settings, GOLD, kpi_tables(gold["gold_fact_encounters"], gold["gold_fact_treatments"]))
    if mark:
        _mark_done(spark, settings, "kpis")
    return _counts(spark, settings, GOLD, KPI_TABLES)


def run_analytics(spark: SparkSession, settings: RunSettings, as_of) -> DataFrame:
    """From the stored gold layer: write the ten analytics tables; return rows stored per table."""
    gold = _read(spark, settings, GOLD, ["gold_dim_patients", "gold_fact_encounters", "gold_fact_treatments"])
    tables = analytics_tables(
        gold["gold_dim_patients"], gold["gold_fact_encounters"], gold["gold_fact_treatments"], as_of
    )
    _write(spark, settings, ANALYTICS, tables)
    return _counts(spark, settings, ANALYTICS, ANALYTICS_TABLES)


_STAGE_FUNCTIONS = {
    "extract": run_stage_extract,
    "bronze": run_stage_bronze,
    "silver": run_stage_silver,
    "gold": run_stage_gold,
    "kpis": run_stage_kpis,
}


def run_staged(
    spark: SparkSession,
    settings: RunSettings,
    *,
    resume: bool = True,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Run the stages in order; with ``resume`` skip those already done for this run id.

    A stage counts as done once all its tables are written and its completion marker is
    stored, so a stop or failure part-way through a stage reruns that stage in full.
    Returns each stage's result frame for the stages run now.
    """
    results: dict[str, DataFrame] = {}
    for stage in STAGES:
        if resume and stage != "extract" and stage_done(spark, settings, stage):
            log.info("stage %s already done for run %s; skipped", stage, settings.run_id)
        else:
            results[stage] = _STAGE_FUNCTIONS[stage](spark, settings)
        if stage == stop_after:
            break
    return results


def run_one_shot(
    spark: SparkSession,
    config_path: str | None = None,
    profile: str | None = None,
    run_ts: datetime | None = None,
    *,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Raw feeds to bronze, silver, gold and KPI tables in one call, failing fast.

    Locations come from the configuration named by ``config_path`` or
    ``$PIPELINE_CONFIG_PATH``. Returns the eleven check rows.
    """
    s = settings or settings_from_config(config_path, profile, run_ts, spark)
    # A one-shot run always starts from the raw feeds, so it keeps no stage markers.
    written: tuple[str, ...] = ()
    reports = []
    for layer, stage in ((BRONZE, run_stage_bronze), (SILVER, run_stage_silver), (GOLD, run_stage_gold), ("kpis", run_stage_kpis)):
        try:
            reports.append(stage(spark, s, mark=False))
        except PipelineError:
            raise
        except Exception as exc:
            message = f"{layer} stage failed: {exc}; layers written: {', '.join(written) or 'none'}"
            raise PipelineError(message, written, exc) from exc
        written += (layer,)
    bronze_report, silver_report = reports[:2]
    counts = collect_report(bronze_report.unionByName(silver_report))
    return _report_frame(spark, counts, TABLE_CHECK_ORDER + FOREIGN_KEY_ORDER)


def foreign_key_report(
    typed: Mapping[str, DataFrame], *, skew_aware: bool = True, partitions: int | None = None
) -> DataFrame:
    """The two foreign-key checks as the silver gates see them, on typed feeds.

    Each child is kept once per key and checked against the cleaned parents: patients
    with an id, and encounters whose patient is one of them.
    """
    patients, encounters, treatments = (typed[n] for n in ENTITY_NAMES)
    parent_patients = patients.select("patient_id").where(F.col("patient_id").isNotNull())
    # Rows sharing a key are copies, so distinct (key, foreign key) pairs are one per key.
    enc_pairs = encounters.select("encounter_id", "patient_id").distinct()
    trt_pairs = treatments.select("treatment_id", "encounter_id").distinct()
    clean_encounters = fk_matched(enc_pairs, parent_patients, "patient_id", skew_aware=skew_aware,
                                  partitions=partitions, salt_by=["encounter_id"])
    return union_reports(
        [
            check_foreign_key(enc_pairs, parent_patients, ENCOUNTER_PATIENT),
            check_foreign_key(trt_pairs, clean_encounters, TREATMENT_ENCOUNTER),
        ]
    )


def quality_report(
    typed: Mapping[str, DataFrame], *, skew_aware: bool = True, partitions: int | None = None
) -> DataFrame:
    """All eleven checks on the typed feeds, every count computed; nothing fails or is written."""
    return union_reports(
        [table_report(typed), foreign_key_report(typed, skew_aware=skew_aware, partitions=partitions)]
    )
