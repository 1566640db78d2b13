"""Reproducible pseudo-random draws keyed by (seed, column, row id).

Each value is a 64-bit xxhash of the seed, the column name and the row id, so a
generated row is the same whatever the partitioning or the number of executors, and a
retried task recomputes exactly the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _hash(seed: int, column: str, row_id: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(column), row_id)


def draw_index(seed: int, column: str, row_id: Column, n: int | Column) -> Column:
    """Uniform integer in ``[0, n)``."""
    bound = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(_hash(seed, column, row_id), bound)


def draw_unit(seed: int, column: str, row_id: Column) -> Column:
    """Uniform double in ``[0, 1)`` from the top 53 bits of the hash."""
    return F.shiftrightunsigned(_hash(seed, column, row_id), 11).cast("double") / F.lit(
        _TWO_POW_53
    )


def pick(seed: int, column: str, row_id: Column, values: Sequence[str]) -> Column:
    """One of ``values``, each equally likely."""
    choices = F.array(*[F.lit(v) for v in values])
    return F.element_at(choices, (draw_index(seed, column, row_id, len(values)) + 1).cast("int"))
