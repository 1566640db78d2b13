"""Cleaning: deduplication, defaults, the billable flag and the silver tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.text import standardize_text
from carelake.model import (
    BILLABLE_STATUS,
    LINEAGE_COLUMNS,
    PATIENT,
    PATIENT_DEFAULTS,
    SILVER_ENCOUNTER_COLUMNS,
    SILVER_TREATMENT_COLUMNS,
)
from carelake.operators.copies import drop_copies
from carelake.operators.joins import fk_matched, hot_keys

_RANK = "_dedupe_rank"


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Keep one row per key (NULL is one key value).

    With ``order_by`` the survivor is the first row in that total order (plain column
    names sort ascending with NULL last); Spark trims every key to one row on the map
    side before the shuffle, so even a key owning a large share of the table arrives at
    its task as a handful of rows. Without an order any one row survives, which is exact
    when rows sharing a key are copies.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = PATIENT_DEFAULTS) -> DataFrame:
    """Replace NULL in the given columns; every non-NULL value, even empty text, is kept."""
    return df.fillna(dict(defaults))


def flag_billable(df: DataFrame, status: str = "status", billable: str = BILLABLE_STATUS) -> DataFrame:
    """Add ``is_billable``: true when ``status`` is exactly ``billable``, NULL when status is NULL."""
    return df.withColumn("is_billable", F.col(status) == F.lit(billable))


def standardize_categories(
    df: DataFrame,
    columns: Sequence[str],
    synonyms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Trim, upper-case, blank to NULL and map synonyms in ``columns``; others unchanged.

    Idempotent: synonym chains are resolved up front, so a second pass changes nothing.
    """
    wanted = set(columns)
    return df.select(
        *[
            standardize_text(c, synonyms).alias(c) if c in wanted else F.col(c)
            for c in df.columns
        ]
    )


def _lineage(df: DataFrame) -> list[str]:
    return [c for c in LINEAGE_COLUMNS if c in df.columns]


def silver_patients(typed: DataFrame, *, deduplicate: bool = True) -> DataFrame:
    """One row per known patient id, NULL gender and insurance set to UNKNOWN.

    Rows without an id are dropped. When an id repeats, the survivor is the first of its
    rows in feed-column order, so reruns keep the same row. ``deduplicate=False`` skips
    the shuffle when a uniqueness gate has already passed.
    """
    known = typed.where(F.col(PATIENT.key).isNotNull())
    if deduplicate:
        known = dedupe_by_key(known, [PATIENT.key], [c for c in PATIENT.columns if c != PATIENT.key])
    return fill_defaults(known).select(*PATIENT.columns, *_lineage(typed))


def _one_per_key(typed: DataFrame, key: str, copies: bool) -> DataFrame:
    if copies and not _lineage(typed):
        return drop_copies(typed)
    return dedupe_by_key(typed, [key])


def _copies_go_in_join(typed: DataFrame, deduplicate: bool, copies: bool, check_parents: bool) -> bool:
    """Whether the join with the parents can drop the copies, which saves a shuffle of all rows."""
    return deduplicate and copies and check_parents and not _lineage(typed)


def silver_encounters(
    typed: DataFrame,
    patients: DataFrame,
    *,
    deduplicate: bool = True,
    copies: bool = True,
    check_parents: bool = True,
    skew_aware: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One row per encounter id, kept when its patient_id names a cleaned patient.

    ``copies`` states that rows sharing an encounter id are identical, as the feed
    promises, which allows the cheaper ``drop_copies``. ``deduplicate`` and
    ``check_parents`` may be switched off once the uniqueness and foreign-key gates have
    proved them no-ops, which saves a shuffle and a join. Hot patients are found on the
    feed itself, before deduplication, so that count needs no second deduplication.
    """
    in_join = _copies_go_in_join(typed, deduplicate, copies, check_parents)
    df = _one_per_key(typed, "encounter_id", copies) if deduplicate and not in_join else typed
    if check_parents:
        hot = hot_keys(typed, "patient_id", partitions) if skew_aware else None
        df = fk_matched(df, patients, "patient_id", skew_aware=skew_aware, partitions=partitions,
                        hot=hot, salt_by=["encounter_id"], copies=in_join)
    return df.select(*SILVER_ENCOUNTER_COLUMNS, *_lineage(typed))


def silver_treatments(
    typed: DataFrame,
    encounters: DataFrame | None,
    *,
    deduplicate: bool = True,
    copies: bool = True,
    check_parents: bool = True,
    skew_aware: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One row per treatment id, kept when its encounter_id names a cleaned encounter, flagged billable.

    With ``check_parents=False`` no encounters are needed (pass ``None``): a later inner
    lookup against the cleaned encounters drops the orphans instead.
    """
    in_join = _copies_go_in_join(typed, deduplicate, copies, check_parents)
    df = _one_per_key(typed, "treatment_id", copies) if deduplicate and not in_join else typed
    if check_parents:
        hot = hot_keys(typed, "encounter_id", partitions) if skew_aware else None
        df = fk_matched(df, encounters, "encounter_id", skew_aware=skew_aware, partitions=partitions,
                        hot=hot, salt_by=["treatment_id"], copies=in_join)
    df = flag_billable(df)
    cols = SILVER_TREATMENT_COLUMNS[:-1] + _lineage(typed) + ["is_billable"]
    return df.select(*cols)
