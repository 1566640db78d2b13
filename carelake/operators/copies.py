"""Removal of identical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one row of every group of identical rows.

    Built as a hash aggregate grouped on every column except floating-point ones, whose
    value is carried by ``first``: grouping would fold ``-0.0`` into ``0.0`` and every
    NaN into one, whereas carrying them keeps each value bit for bit. Because the
    remaining columns are grouping keys, filters on them still reach the scan. For a
    feed whose rows sharing a key are copies this equals ``dedupe_by_key`` on that key,
    at the price of a hash aggregate instead of a sort.
    """
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    keys = [c for c in df.columns if c not in floats]
    if not floats:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats]).select(*df.columns)
