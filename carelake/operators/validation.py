"""Validation of one feed: type it, run its table checks in one pass, gate on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.model import ENCOUNTER, PATIENT, TREATMENT, Entity
from carelake.operators.casting import apply_types
from carelake.operators.quality import collect_report, enforce, table_check_specs, table_checks


def validate(df: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Return (report, typed rows); raise ``QualityGateError`` for the first failing check.

    The report is the entity's checks in gate order; on success every typed row is
    handed on, none removed.
    """
    typed = apply_types(df, entity)
    counts = collect_report(table_checks(typed, entity))
    order = [s.ident for s in table_check_specs(entity)]
    enforce(counts, order, f"{entity.name} validation")
    spark = df.sparkSession
    report = spark.createDataFrame(
        [(t, r, c, counts.get((t, r, c), 0)) for t, r, c in order],
        "table_name string, rule string, column_name string, violations bigint",
    )
    return report, typed


def validate_patients(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type patients; gate on not_null and unique patient_id."""
    return validate(df, PATIENT)


def validate_encounters(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type encounters; gate on not_null and unique encounter_id and an allowed status."""
    return validate(df, ENCOUNTER)


def validate_treatments(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type treatments; gate on not_null and unique treatment_id, an allowed status and a positive cost."""
    return validate(df, TREATMENT)
