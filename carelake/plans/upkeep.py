"""Jobs that keep stored layers right after they are built: deliveries, erasures, broken rows.

All work on ``VersionedTables``: bronze, silver, gold and KPI tables (16 in all) that change
together. Each job may be stopped at any time and run again.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.model import ENCOUNTER, ENTITIES, ENTITY_NAMES, SILVER_ENCOUNTER_COLUMNS, SILVER_TREATMENT_COLUMNS, TREATMENT
from carelake.operators import cleaning, star
from carelake.operators.casting import apply_types
from carelake.operators.joins import fk_orphans
from carelake.operators.quarantine import sort_out
from carelake.plans.pipeline import BRONZE_TABLES, gold_without_treatments, kpi_tables
from carelake.runtime import scratch_folder
from carelake.sources.feeds import ingest_feed, stamp_lineage
from carelake.sources.sinks import write_table
from carelake.sources.versions import TableChange, VersionedTables

log = logging.getLogger(__name__)


def typed_bronze(spark: SparkSession, feeds: Mapping[str, str], run_ts: datetime) -> dict[str, DataFrame]:
    """The three feeds at the given places, typed and with lineage."""
    return {n: apply_types(ingest_feed(spark, ENTITIES[n], feeds[n], run_ts), ENTITIES[n]) for n in ENTITY_NAMES}


def write_all_layers(change: TableChange, bronze: Mapping[str, DataFrame], *, checked: bool = False) -> None:
    """Write all 16 tables from stored ones, each of which is computed once.

    ``checked`` states that the rows have passed every rule, so that neither repeated keys
    nor missing parents need to be looked for.
    """
    change.write({BRONZE_TABLES[n]: bronze[n] for n in ENTITY_NAMES})
    stored = change.read(*BRONZE_TABLES.values())
    patients, encounters, treatments = (df.select(*ENTITIES[n].columns) for n, df in zip(ENTITY_NAMES, stored))
    look = {"deduplicate": not checked, "check_parents": not checked}
    change.write({"silver_patients": cleaning.silver_patients(patients, deduplicate=not checked)})
    change.write({"silver_encounters": cleaning.silver_encounters(encounters, *change.read("silver_patients"), **look)})
    # The fact holds the treatments of cleaned encounters with all their columns, so one join serves both tables.
    flagged = cleaning.silver_treatments(treatments, None, deduplicate=False, check_parents=False)
    change.write({"gold_fact_treatments": star.fact_treatments(flagged, *change.read("silver_encounters"), copies=not checked)})
    patients, encounters, fact = change.read("silver_patients", "silver_encounters", "gold_fact_treatments")
    change.write({"silver_treatments": fact.select(*SILVER_TREATMENT_COLUMNS), **gold_without_treatments(patients, encounters)})
    change.write(kpi_tables(*change.read("gold_fact_encounters", "gold_fact_treatments")))


def encounter_dimensions(encounters: DataFrame) -> dict[str, DataFrame]:
    """The dimensions whose members come from cleaned encounters."""
    return {
        "gold_dim_doctor": star.dim_doctor(encounters),
        "gold_dim_hospital_unit": star.dim_hospital_unit(encounters),
        "gold_dim_date": star.dim_date(encounters),
    }


def _kept_aside(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, stored where all executors see it, with its real size known."""
    folder = scratch_folder(df.sparkSession, purpose)
    write_table(df, folder)
    return df.sparkSession.read.parquet(folder)


# --- deliveries -------------------------------------------------------------------------


def build_refreshable(store: VersionedTables, bronze: Mapping[str, DataFrame]) -> None:
    """Build all tables from the feeds, ready for deliveries of encounters.

    ``bronze_encounters`` gets a column ``record_no``: NULL for the feed, whose versions
    count as the oldest.
    """
    change = store.begin()
    encounters = bronze["encounters"].withColumn("record_no", F.lit(None).cast("long"))
    write_all_layers(change, {**bronze, "encounters": encounters})
    change.commit("feeds")


def apply_delivery(store: VersionedTables, delivered: DataFrame, name: str, run_ts: datetime) -> None:
    """Bring all tables up to date with one delivery of encounters, as one change called ``name``.

    ``delivered`` holds the columns of the encounters feed and ``record_no``. Each row is a
    full version of one encounter, of which the highest ``record_no`` counts, whatever the
    order of arrival. Afterwards every silver, gold and KPI table is as if built from the
    versions that count. Delivering rows again changes nothing.

    Only encounters that change are joined with other tables. They are stored first, so that
    Spark sends a small delivery to the executors and leaves the other rows where they are.
    """
    change = store.begin()
    tables = ["bronze_encounters", "bronze_treatments", "silver_patients", "silver_encounters", "silver_treatments", "gold_fact_encounters", "gold_fact_treatments"]
    bronze, raw_treatments, patients, encounters, treatments, fact_encounters, fact_treatments = change.read(*tables)
    typed = apply_types(delivered.select(*ENCOUNTER.columns, "record_no"), ENCOUNTER)
    stamped = stamp_lineage(typed, ENCOUNTER.batch_prefix, run_ts, source_file=name)
    newest = _kept_aside(cleaning.dedupe_by_key(stamped, ["encounter_id"], [F.desc("record_no")]), "delivery")
    known = bronze.join(newest.select("encounter_id"), "encounter_id", "left_semi").groupBy("encounter_id").agg(F.max("record_no").alias("known_no"))
    named = patients.select("patient_id").join(newest.select("patient_id"), "patient_id", "left_semi").withColumn("has_patient", F.lit(True))
    is_newer = F.col("known_no").isNull() | (F.col("record_no") > F.col("known_no"))
    news = newest.join(known, "encounter_id", "left").where(is_newer).join(named, "patient_id", "left")
    news = _kept_aside(news.select(*newest.columns, "has_patient"), "changed-encounters")
    if news.isEmpty():
        change.commit(name)
        return

    def renewed(df: DataFrame, rows: DataFrame) -> DataFrame:
        """``df`` with ``rows`` in place of those of the encounters that change."""
        return df.join(news.select("encounter_id"), "encounter_id", "left_anti").unionByName(rows).select(*df.columns)

    valid = news.where("has_patient").select(*SILVER_ENCOUNTER_COLUMNS)
    affected = raw_treatments.select(*TREATMENT.columns).join(valid.select("encounter_id"), "encounter_id", "left_semi").select(*TREATMENT.columns)
    affected = _kept_aside(cleaning.silver_treatments(affected, None, check_parents=False), "affected-treatments")
    encounters = renewed(encounters, valid)
    fact_encounters = renewed(fact_encounters, star.fact_encounters(valid))
    fact_treatments = renewed(fact_treatments, star.fact_treatments(affected, valid, skew_aware=False))
    change.write(
        {
            "gold_fact_treatments": fact_treatments,
            "silver_treatments": renewed(treatments, affected),
            "bronze_encounters": renewed(bronze, news.drop("has_patient")),
            "silver_encounters": encounters,
            "gold_fact_encounters": fact_encounters,
            **encounter_dimensions(encounters),
            **kpi_tables(fact_encounters, fact_treatments),
        }
    )
    change.commit(name)


def _not_seen(store: VersionedTables, deliveries: DataFrame) -> Iterator[tuple[str, date, DataFrame]]:
    """(name, date, rows) of each delivery that the store has not seen, oldest first."""
    done = store.changes()
    for row in deliveries.select("delivery_date").distinct().orderBy("delivery_date").collect():
        name = f"encounters of {row['delivery_date']}"
        if name in done:
            log.info("%s already applied; skipped", name)
        else:
            yield name, row["delivery_date"], deliveries.where(F.col("delivery_date") == F.lit(row["delivery_date"]))


def apply_deliveries(store: VersionedTables, deliveries: DataFrame, run_ts: datetime) -> None:
    """Apply every delivery that the store has not seen, by ``delivery_date``, oldest first.

    After a stop, the next call goes on with the delivery that was not finished. Of the
    versions written through ``store``, the last two are kept.
    """
    for name, _, rows in _not_seen(store, deliveries):
        apply_delivery(store, rows, name, run_ts)
        store.remove_replaced()


# --- history ----------------------------------------------------------------------------

HISTORY_COLUMNS = ["encounter_id", "known_from", "known_until", "record_no", *ENCOUNTER.columns[1:]]


def begin_history(store: VersionedTables, encounters: DataFrame) -> None:
    """Start a history of encounters, in ``history_encounters``, from the typed feed.

    The feed's versions have no ``known_from`` and no ``record_no``; repeated rows count once.
    """
    change = store.begin()
    dated = cleaning.dedupe_by_key(encounters, ["encounter_id"]).withColumns({c: F.lit(None).cast("date") for c in ("known_from", "known_until")})
    change.write({"history_encounters": dated.withColumn("record_no", F.lit(None).cast("long")).select(*HISTORY_COLUMNS)})
    change.commit("feed")


def record_delivery(store: VersionedTables, delivered: DataFrame, day: date, name: str) -> None:
    """Add the versions that become current with the delivery of ``day``, as one change called ``name``.

    An encounter's current version is the one with the highest ``record_no`` so far. The
    version that it replaces ends on ``day``. One that a newer version has overtaken already
    never was current and gets no row. Delivering rows again changes nothing.
    """
    change = store.begin()
    (history,) = change.read("history_encounters")
    typed = apply_types(delivered.select(*ENCOUNTER.columns, "record_no"), ENCOUNTER)
    newest = _kept_aside(cleaning.dedupe_by_key(typed, ["encounter_id"], [F.desc("record_no")]), "delivery")
    current = history.where("known_until IS NULL").join(newest.select("encounter_id"), "encounter_id", "left_semi")
    current = current.select("encounter_id", F.col("record_no").alias("current_no"))
    is_newer = F.col("current_no").isNull() | (F.col("record_no") > F.col("current_no"))
    news = _kept_aside(newest.join(current, "encounter_id", "left").where(is_newer).drop("current_no"), "new-versions")
    if not news.isEmpty():
        replaced = news.select("encounter_id", F.lit(day).alias("replaced_on"))
        ended = history.join(replaced, "encounter_id", "left").withColumn("known_until", F.coalesce("known_until", "replaced_on"))
        begun = news.withColumns({"known_from": F.lit(day), "known_until": F.lit(None).cast("date")})
        change.write({"history_encounters": ended.select(*HISTORY_COLUMNS).unionByName(begun.select(*HISTORY_COLUMNS))})
    change.commit(name)


def record_deliveries(store: VersionedTables, deliveries: DataFrame) -> None:
    """Record every delivery that the history has not seen, by ``delivery_date``, oldest first."""
    for name, day, rows in _not_seen(store, deliveries):
        record_delivery(store, rows, day, name)
        store.remove_replaced()


def as_of(history: DataFrame, day: date) -> DataFrame:
    """The versions that were current at the end of ``day``, one for each encounter known by then."""
    known = F.col("known_from").isNull() | (F.col("known_from") <= F.lit(day))
    return history.where(known & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day))))


# --- erasure ----------------------------------------------------------------------------


def erase_patients(store: VersionedTables, requests: DataFrame, name: str) -> None:
    """Erase the patients in ``requests`` (patient_id) from every table, as one change called ``name``.

    Their encounters and the treatments of these go too. Members of dimensions seen only
    there disappear, and KPIs are computed anew, so that each table is as if the rows had
    never been delivered. Older versions of the tables are emptied: no data file under the
    store's root holds an erased row afterwards. Erasing again changes nothing; after a stop
    it finishes what was left.
    """
    change = store.begin()
    gone = _kept_aside(requests.select("patient_id").where("patient_id IS NOT NULL").distinct(), "erasure-requests")
    # All tables with rows of patients, encounters or treatments, those set aside included.
    names = [n for n in change.tables if n.endswith(ENTITY_NAMES)]
    tables = dict(zip(names, change.read(*names)))
    delivered = {n: df for n, df in tables.items() if n.startswith(("bronze", "quarantine"))}
    visits = [df.join(gone, "patient_id", "left_semi").select("encounter_id") for n, df in delivered.items() if n.endswith("encounters")]
    visits = _kept_aside(reduce(DataFrame.union, visits).distinct(), "erased-encounters")
    people = [df.join(gone, "patient_id", "left_semi").select("patient_id") for n, df in delivered.items() if n.endswith("patients")]
    if not (visits.isEmpty() and reduce(DataFrame.union, people).isEmpty()):
        change.write({n: fk_orphans(df, visits, "encounter_id") if n.endswith("treatments") else fk_orphans(df, gone, "patient_id") for n, df in tables.items()})
        encounters, *facts = change.read("silver_encounters", "gold_fact_encounters", "gold_fact_treatments")
        change.write({**encounter_dimensions(encounters), **kpi_tables(*facts)})
        change.commit(name)
    store.clear_replaced()


# --- rows that break rules --------------------------------------------------------------


def build_with_quarantine(store: VersionedTables, bronze: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Build all tables from the rows that break no rule, and store the others with their reason.

    Every row that breaks a rule goes in full to ``quarantine_<entity>``, with the first rule
    it breaks and the column checked. No broken rule stops the run. Returns the rows set aside
    as (table_name, record_key, rule, column_name).
    """
    change = store.begin()
    kept, aside = sort_out({n: _kept_aside(df.withColumn("row_no", F.monotonically_increasing_id()), "numbered-rows") for n, df in bronze.items()})
    change.write({f"quarantine_{n}": df for n, df in aside.items()})
    write_all_layers(change, kept, checked=True)
    change.commit(name)
    reported = [
        df.select(F.lit(n).alias("table_name"), F.col(ENTITIES[n].key).cast("string").alias("record_key"), "rule", "column_name")
        for n, df in zip(aside, change.read(*[f"quarantine_{n}" for n in aside]))
    ]
    return reduce(DataFrame.union, reported)
