"""Typing of the raw feeds into their analysis types.

Text dates and times are parsed strictly (see ``carelake.functions.parsing``); id and
numeric columns are cast with ``try_cast`` so that a bad value becomes NULL rather than
failing the job. Every row is kept, in the feed's column order; lineage columns pass
through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import strict_date, strict_timestamp
from carelake.model import ENCOUNTER, PATIENT, TREATMENT, Entity


def _typed_column(df: DataFrame, entity: Entity, name: str) -> Column:
    if name in entity.date_columns:
        return strict_date(name).alias(name)
    if name in entity.timestamp_columns:
        return strict_timestamp(name).alias(name)
    if name in entity.feed_schema.fieldNames():
        target = entity.feed_schema[name].dataType
        if df.schema[name].dataType != target:
            return F.col(name).try_cast(target).alias(name)
    return F.col(name)


def apply_types(df: DataFrame, entity: Entity) -> DataFrame:
    """Give ``df`` the analysis types declared for ``entity``."""
    return df.select(*[_typed_column(df, entity, c) for c in df.columns])


def type_patients(df: DataFrame) -> DataFrame:
    """Numeric patient id; date_of_birth and registration_date as dates (else NULL)."""
    return apply_types(df, PATIENT)


def type_encounters(df: DataFrame) -> DataFrame:
    """Numeric patient id; encounter_timestamp as a wall-clock timestamp (else NULL)."""
    return apply_types(df, ENCOUNTER)


def type_treatments(df: DataFrame) -> DataFrame:
    """Text ids, date procedure_date, double cost; values pass through unchanged."""
    return apply_types(df, TREATMENT)
