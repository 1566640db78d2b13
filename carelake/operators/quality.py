"""Data-quality checks and the gates that enforce them.

Checks report; gates enforce. Every check yields rows of
``(table_name, rule, column_name, violations)``:

* ``not_null``        rows whose value is NULL (an empty text is not NULL);
* ``unique``          rows minus distinct values, NULL counted as one value, so every
                      surplus copy of a key counts;
* ``allowed_values``  non-NULL values not exactly in the allowed list (case and blanks
                      matter; NULL passes);
* ``positive``        values ``<= 0``, negative zero included (NULL and NaN pass);
* ``foreign_key``     child rows whose key is NULL or names no parent.

All table-level checks of one feed are computed in a single pass: one aggregate grouped
by the key, with a row count and one conditional count per rule, then summed. A gate
collects those few report rows and raises for the first non-zero check in the declared
order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from carelake.model import Entity, Relation
from carelake.operators.joins import fk_orphans, orphan_count

REPORT_COLUMNS = ("table_name", "rule", "column_name", "violations")
NOT_NULL, UNIQUE, ALLOWED_VALUES, POSITIVE, FOREIGN_KEY = (
    "not_null",
    "unique",
    "allowed_values",
    "positive",
    "foreign_key",
)


class QualityGateError(ValueError):
    """A check found violations; ``check`` names it and ``violations`` counts them."""

    def __init__(self, message: str, check: tuple[str, str, str], violations: int):
        super().__init__(message)
        self.check = check
        self.violations = violations


@dataclass(frozen=True)
class CheckSpec:
    table: str
    rule: str
    column: str

    @property
    def ident(self) -> tuple[str, str, str]:
        return (self.table, self.rule, self.column)


def _report_rows(one_row: DataFrame, specs: Sequence[tuple[CheckSpec, str]]) -> DataFrame:
    """Turn a one-row frame of counts into one report row per (spec, count column)."""
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s.table).alias("table_name"),
                        F.lit(s.rule).alias("rule"),
                        F.lit(s.column).alias("column_name"),
                        F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"),
                    )
                    for s, c in specs
                ]
            )
        )
    )


def _not_allowed(column: str, values: Iterable[str]) -> Column:
    return ~F.col(column).isin(*list(values))


def _not_positive(column: str) -> Column:
    return F.col(column) <= F.lit(0)


def table_check_specs(entity: Entity) -> list[CheckSpec]:
    """The table-level checks of ``entity`` in gate order."""
    specs = [CheckSpec(entity.name, NOT_NULL, entity.key), CheckSpec(entity.name, UNIQUE, entity.key)]
    specs += [CheckSpec(entity.name, ALLOWED_VALUES, c) for c in entity.allowed_values]
    specs += [CheckSpec(entity.name, POSITIVE, c) for c in entity.positive_columns]
    return specs


def table_checks(df: DataFrame, entity: Entity) -> DataFrame:
    """Every table-level check of ``entity`` on typed rows ``df``, in one pass."""
    key = entity.key
    rule_counts = [
        F.count_if(_not_allowed(c, v)).alias(f"_bad_{c}") for c, v in entity.allowed_values.items()
    ] + [F.count_if(_not_positive(c)).alias(f"_nonpos_{c}") for c in entity.positive_columns]
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *rule_counts)
    totals = per_key.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("_null"),
        F.sum(F.col("_n") - 1).alias("_dup"),
        *[F.sum(f"_bad_{c}").alias(f"_bad_{c}") for c in entity.allowed_values],
        *[F.sum(f"_nonpos_{c}").alias(f"_nonpos_{c}") for c in entity.positive_columns],
    )
    specs = table_check_specs(entity)
    columns = ["_null", "_dup"] + [f"_bad_{c}" for c in entity.allowed_values]
    columns += [f"_nonpos_{c}" for c in entity.positive_columns]
    return _report_rows(totals, list(zip(specs, columns)))


def check_not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    """One report row: rows of ``df`` whose ``column`` is NULL."""
    counts = df.agg(F.count_if(F.col(column).isNull()).alias("_v"))
    return _report_rows(counts, [(CheckSpec(table, NOT_NULL, column), "_v")])


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """One report row: row count minus distinct values of ``column`` (NULL is one value)."""
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    counts = per_key.agg(F.sum(F.col("_n") - 1).alias("_v"))
    return _report_rows(counts, [(CheckSpec(table, UNIQUE, column), "_v")])


def check_allowed_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    """One report row: non-NULL values of ``column`` not exactly in ``values``."""
    counts = df.agg(F.count_if(_not_allowed(column, values)).alias("_v"))
    return _report_rows(counts, [(CheckSpec(table, ALLOWED_VALUES, column), "_v")])


def check_positive(df: DataFrame, table: str, column: str) -> DataFrame:
    """One report row: values of ``column`` that are zero or negative."""
    counts = df.agg(F.count_if(_not_positive(column)).alias("_v"))
    return _report_rows(counts, [(CheckSpec(table, POSITIVE, column), "_v")])


def check_foreign_key(child: DataFrame, parent: DataFrame, relation: Relation) -> DataFrame:
    """One report row: child rows whose foreign key is NULL or names no parent."""
    counts = orphan_count(child, parent, relation.column, relation.parent_column)
    spec = CheckSpec(relation.child, FOREIGN_KEY, relation.column)
    return _report_rows(counts.withColumnRenamed("violations", "_v"), [(spec, "_v")])


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def collect_report(report: DataFrame) -> dict[tuple[str, str, str], int]:
    """Collect a (small) report into ``{(table, rule, column): violations}``."""
    rows: list[Row] = report.collect()
    return {(r.table_name, r.rule, r.column_name): int(r.violations) for r in rows}


def enforce(
    counts: dict[tuple[str, str, str], int],
    order: Sequence[tuple[str, str, str]],
    context: str = "",
) -> None:
    """Raise ``QualityGateError`` for the first check in ``order`` with violations."""
    for ident in order:
        n = counts.get(ident, 0)
        if n > 0:
            table, rule, column = ident
            where = f" ({context})" if context else ""
            raise QualityGateError(
                f"check failed{where}: {rule} on {table}.{column}: {n} violating rows",
                ident,
                n,
            )


def orphan_sample(
    child: DataFrame,
    parent: DataFrame,
    relation: Relation,
    child_key: str,
    limit: int = 20,
) -> list[tuple]:
    """Up to ``limit`` orphans as (child key, foreign key) in ascending child-key order.

    Only keys are returned, never other columns, since rows hold patient data. The
    ordering is a distributed top-k, so no more than ``limit`` rows reach the driver.
    """
    orphans = fk_orphans(child.select(child_key, relation.column).distinct(), parent, relation.column,
                         relation.parent_column)
    rows = orphans.orderBy(F.col(child_key).asc_nulls_first(), F.col(relation.column).asc_nulls_first())
    return [(r[0], r[1]) for r in rows.limit(limit).collect()]


def enforce_foreign_key(
    violations: int,
    child: DataFrame,
    parent: DataFrame,
    relation: Relation,
    child_key: str,
    context: str = "",
) -> None:
    """Raise for orphans of ``relation``, naming at most 20 orphan keys (keys only)."""
    if violations <= 0:
        return
    sample = orphan_sample(child, parent, relation, child_key)
    listed = ", ".join(f"{k} ({relation.column}={fk})" for k, fk in sample)
    where = f" ({context})" if context else ""
    raise QualityGateError(
        f"foreign key violation{where}: {violations} {relation.child} rows whose "
        f"{relation.column} names no {relation.parent}.{relation.parent_column}; "
        f"first orphan keys: {listed}",
        (relation.child, FOREIGN_KEY, relation.column),
        violations,
    )


def rejected_rows(
    typed: dict[str, DataFrame],
    *,
    skew_aware: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Rows the silver rules leave out, per (table_name, rule, key) with their count.

    Rules: ``null_key`` (rows without a key), ``repeated_key`` (surplus rows of a key
    beyond the one kept) and ``orphan`` (a kept row whose foreign key is NULL or names no
    cleaned parent, including parents that were themselves left out). Only keys are
    reported, never other columns. For each table the counts add up to the feed's rows
    minus the cleaned table's rows.
    """
    from carelake.operators.cleaning import drop_copies
    from carelake.operators.joins import fk_matched

    patients, encounters, treatments = typed["patients"], typed["encounters"], typed["treatments"]

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        surplus = per_key.where(F.col(key).isNotNull() & (F.col("_n") > 1))
        return surplus.select(
            F.lit(table).alias("table_name"),
            F.lit("repeated_key").alias("rule"),
            F.col(key).cast("string").alias("key"),
            (F.col("_n") - 1).cast("long").alias("rows"),
        )

    def orphans(df: DataFrame, table: str, key: str, parent: DataFrame, fk: str) -> DataFrame:
        lost = fk_orphans(df.select(key, fk), parent, fk, skew_aware=skew_aware, partitions=partitions)
        return lost.select(
            F.lit(table).alias("table_name"),
            F.lit("orphan").alias("rule"),
            F.col(key).cast("string").alias("key"),
            F.lit(1).cast("long").alias("rows"),
        )

    null_keys = patients.where(F.col("patient_id").isNull()).agg(F.count(F.lit(1)).alias("rows")).where(
        F.col("rows") > 0
    ).select(
        F.lit("patients").alias("table_name"),
        F.lit("null_key").alias("rule"),
        F.lit(None).cast("string").alias("key"),
        F.col("rows").cast("long"),
    )
    known_patients = patients.select("patient_id").where(F.col("patient_id").isNotNull())
    encounter_pairs = drop_copies(encounters.select("encounter_id", "patient_id"))
    kept_encounters = fk_matched(encounter_pairs, known_patients, "patient_id", skew_aware=skew_aware,
                                 partitions=partitions, salt_by=["encounter_id"])
    treatment_pairs = drop_copies(treatments.select("treatment_id", "encounter_id"))
    return union_reports(
        [
            null_keys,
            repeated(patients, "patients", "patient_id"),
            repeated(encounters, "encounters", "encounter_id"),
            orphans(encounter_pairs, "encounters", "encounter_id", known_patients, "patient_id"),
            repeated(treatments, "treatments", "treatment_id"),
            orphans(treatment_pairs, "treatments", "treatment_id", kept_encounters, "encounter_id"),
        ]
    )


def contact_conflicts(typed_patients: DataFrame) -> DataFrame:
    """Per repeated patient id: rows, distinct phone numbers and distinct case-folded emails.

    Only ids delivered more than once appear (NULL ids are left out). Repeats of an id may
    differ in contact details; ids with more than one phone or email need a decision on
    which contact is current. The counts are combined on the map side per (id, value).
    """
    known = typed_patients.where(F.col("patient_id").isNotNull())
    return (
        known.groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("phone_number").alias("phone_numbers"),
            F.count_distinct(F.lower("email")).alias("emails"),
        )
        .where(F.col("rows") > 1)
    )
