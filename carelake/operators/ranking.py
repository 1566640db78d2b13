"""Global ranks and "next row" lookups without gathering a group into one task.

A dense index numbers the distinct values of some columns 0..N-1 in ascending order. It
is computed without a single-partition window: the values are range-partitioned over all
the ordering columns (so even a value of the first column that owns a third of the rows
is spread over many partitions), each row takes its position within its sorted partition,
and a running sum over the per-partition counts (one row per partition) gives each
partition's offset. The numbering depends only on the values, not on the partitioning.
The positioned rows are checkpointed to the shared checkpoint folder, so the offsets and
the rows always come from the same materialisation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.runtime import checkpoint_root

IDX = "_parent_idx"
_ROW = "_row_in_part"
_PART = "_part"


def dense_index(rows: DataFrame, columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """(``_parent_idx``, *columns): distinct rows with no NULL column, numbered in ascending order."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    cols = list(columns)
    parts = int(partitions or spark.conf.get("spark.sql.shuffle.partitions", "200"))
    present = rows.select(*cols)
    for c in cols:
        present = present.where(F.col(c).isNotNull())
    ranged = present.distinct().repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
    mid = F.monotonically_increasing_id()
    positioned = ranged.select(
        *[F.col(c) for c in cols],
        F.shiftright(mid, 33).alias(_PART),
        mid.bitwiseAND(F.lit((1 << 33) - 1)).alias(_ROW),
    ).checkpoint(eager=True)
    sizes = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return positioned.join(F.broadcast(offsets), _PART).select(
        (F.col("_offset") + F.col(_ROW)).alias(IDX), *[F.col(c) for c in cols]
    )


def next_time(events: DataFrame, entity: str, time: str, partitions: int | None = None) -> DataFrame:
    """(entity, time, next_time): each distinct (entity, time) with the entity's next later time.

    ``next_time`` is NULL for an entity's last time. Rows are matched to their successor
    by an equi-join on the dense index, whose values are unique, so no task ever holds
    more than its share of the rows, however many times one entity occurs.
    """
    ranked = dense_index(events, [entity, time], partitions)
    successor = ranked.select(
        (F.col(IDX) - 1).alias(IDX), F.col(entity).alias("_next_entity"), F.col(time).alias("_next_time")
    )
    same: Column = F.col("_next_entity") == F.col(entity)
    return ranked.join(successor, IDX, "left").select(
        entity, time, F.when(same, F.col("_next_time")).alias("next_time")
    )
