"""Sorting rows into those that pass every rule and those set aside with the first rule they break."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.model import ENTITIES, ENTITY_NAMES, RELATIONS, Entity
from carelake.operators.joins import hot_keys, with_parent_mark
from carelake.operators.quality import ALLOWED_VALUES, FOREIGN_KEY, NOT_NULL, POSITIVE, UNIQUE
from carelake.runtime import scratch_folder
from carelake.sources.sinks import write_table


def _first_broken(df: DataFrame, entity: Entity) -> DataFrame:
    """``df`` with ``rule`` and ``column_name`` of the first table-level check that each row breaks, else NULL.

    Of the rows sharing a key the one with the smallest ``row_no`` goes on. Rows find out by
    that number, not by the key, so that a key repeated very often fills no single task.
    """
    key = F.col(entity.key)
    firsts = df.where(key.isNotNull()).groupBy(entity.key).agg(F.min("row_no").alias("row_no")).select("row_no", F.lit(True).alias("is_first"))

    def breaks(rule: str, column: str) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))

    broken = F.when(key.isNull(), breaks(NOT_NULL, entity.key)).when(F.col("is_first").isNull(), breaks(UNIQUE, entity.key))
    for column, values in entity.allowed_values.items():
        broken = broken.when(~F.col(column).isin(*values), breaks(ALLOWED_VALUES, column))
    for column in entity.positive_columns:
        broken = broken.when(F.col(column) <= 0, breaks(POSITIVE, column))
    found = df.join(firsts, "row_no", "left").withColumn("broken", broken)
    return found.select(*[c for c in df.columns if c != "row_no"], "broken.rule", "broken.column_name")


def sort_out(typed: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(rows kept, rows set aside) of each typed feed; the latter with ``rule`` and ``column_name``.

    Each feed needs a column ``row_no`` that numbers its stored rows. The checks apply in this
    order: key present, key unique, allowed values, positive values, parent kept. A parent set
    aside thus takes its children along. NULL statuses and costs pass, and so do NaN costs.
    """
    parents = {r.child: r for r in RELATIONS}
    kept: dict[str, DataFrame] = {}
    aside: dict[str, DataFrame] = {}
    for name in ENTITY_NAMES:
        marked = _first_broken(typed[name], ENTITIES[name])
        if name in parents:
            relation = parents[name]
            hot = hot_keys(typed[name], relation.column)
            marked = with_parent_mark(marked, kept[relation.parent], relation.column, "has_parent", relation.parent_column, hot=hot, salt_by=[ENTITIES[name].key])
            orphan = F.col("rule").isNull() & F.col("has_parent").isNull()
            broken = {"rule": F.when(orphan, F.lit(FOREIGN_KEY)).otherwise(F.col("rule")), "column_name": F.when(orphan, F.lit(relation.column)).otherwise(F.col("column_name"))}
            marked = marked.withColumns(broken).drop("has_parent")
        folder = scratch_folder(marked.sparkSession, "first-broken-rules")
        write_table(marked, folder)
        marked = marked.sparkSession.read.parquet(folder)
        kept[name] = marked.where("rule IS NULL").drop("rule", "column_name")
        aside[name] = marked.where("rule IS NOT NULL")
    return kept, aside
