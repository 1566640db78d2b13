"""Foreign-key joins that stay balanced when one key holds a large share of the rows.

The child side of a relation can be heavily skewed: one encounter may own a tenth of
all treatments, one patient a twentieth of all encounters, and at worst one key a third
of a table. A plain shuffle join sends all of a key's rows to one task. Here the keys
that hold more rows than one average shuffle partition are found by an aggregate
(partially combined on the map side, so the hot key itself costs nothing to count) and
spread over several slices with a deterministic salt, while the parent's rows for those
keys are copied once per slice. The list of hot keys is bounded by the number of shuffle
partitions, which is what makes broadcasting it safe; every other key is joined by an
ordinary shuffle. Results are identical to the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.copies import drop_copies

_SALT = "_fk_salt"
_SLICES = "_fk_slices"
_ROWS = "_fk_rows"


def _target_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def hot_keys(
    child: DataFrame,
    key: str,
    partitions: int | None = None,
) -> DataFrame:
    """Keys of ``child`` holding more rows than one average partition, with a slice count.

    Returns (key, slices): ``slices`` is about the number of average partitions the key
    fills, at most ``partitions``. At most ``partitions`` keys can qualify, since their
    rows together cannot exceed the table.
    """
    p = _target_partitions(child, partitions)
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(_ROWS))
    total = counts.agg(F.sum(_ROWS)).scalar()
    share = total / F.lit(p)
    return counts.where(F.col(_ROWS) > share).select(
        F.col(key),
        F.least(F.lit(p), F.ceil(F.col(_ROWS) / share)).cast("int").alias(_SLICES),
    )


def _plain_join(child: DataFrame, parent: DataFrame, key: str, how: str, copies: bool = False) -> DataFrame:
    joined = child.join(parent, key, how)
    extra = [c for c in parent.columns if c != key] if how == "inner" else []
    joined = joined.select(*child.columns, *extra)
    return drop_copies(joined) if copies else joined


def _salted_join(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    how: str,
    partitions: int | None,
    hot: DataFrame | None = None,
    salt_by: list[str] | None = None,
    copies: bool = False,
) -> DataFrame:
    """Join with the hot keys of ``child`` salted over several slices.

    Copies of a row have the same key and salt, so the join brings them together. With
    ``copies`` all but one are dropped there, without another shuffle.

    The hot-key list stays part of the plan (a broadcast of at most one row per shuffle
    partition), so building the join triggers no job; it is cached, so the key count runs
    once for both sides.
    """
    hot_frame = hot if hot is not None else hot_keys(child, key, partitions)
    hot_local = F.broadcast(hot_frame.cache())
    row_hash = F.xxhash64(*[F.col(c) for c in (salt_by or child.columns)])
    # Rows without a key match nothing, but an anti join keeps them: they are spread over all tasks.
    slices = F.when(F.col(key).isNull(), F.lit(_target_partitions(child, partitions))).otherwise(F.coalesce(_SLICES, F.lit(1)))
    salted_child = child.join(hot_local, key, "left").withColumn(_SALT, F.pmod(row_hash, slices).cast("int")).drop(_SLICES)
    salted_parent = parent.join(hot_local, key, "left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_SLICES).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(_SLICES) - 1)
            )
        ),
    ).drop(_SLICES)
    joined = salted_child.join(salted_parent, [key, _SALT], how)
    if copies:
        joined = drop_copies(joined)
    out_cols = child.columns + ([c for c in parent.columns if c != key] if how in ("inner", "left") else [])
    return joined.select(*out_cols)


def _parent_keys(parent: DataFrame, key: str, parent_key: str | None) -> DataFrame:
    """Distinct non-NULL parent keys; repeated parents collapse on the map side first."""
    pk = parent_key or key
    return parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull()).distinct()


def fk_matched(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    parent_key: str | None = None,
    *,
    skew_aware: bool = True,
    partitions: int | None = None,
    hot: DataFrame | None = None,
    salt_by: list[str] | None = None,
    copies: bool = False,
) -> DataFrame:
    """Child rows whose ``key`` equals some parent key, each kept once (a semi join).

    Repeated parent keys never multiply child rows; NULL keys never match. ``hot`` may
    give precomputed hot keys (from ``hot_keys``, possibly over a cheaper superset of the
    child); ``salt_by`` names the child columns hashed to spread a hot key (by default
    all), ideally a unique key so that few columns are read. With ``copies`` one row of every
    group of identical child rows is kept.
    """
    keys = _parent_keys(parent, key, parent_key)
    if not skew_aware:
        return _plain_join(child, keys, key, "left_semi", copies)
    return _salted_join(child, keys, key, "left_semi", partitions, hot, salt_by, copies)


def fk_orphans(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    parent_key: str | None = None,
    *,
    skew_aware: bool = True,
    partitions: int | None = None,
    hot: DataFrame | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Child rows whose ``key`` is NULL or names no parent (an anti join).

    Rows with a NULL key are orphans by definition. They pass through the same join, spread
    over its tasks, so the child is read once, and once more to count its keys.
    """
    keys = _parent_keys(parent, key, parent_key)
    if not skew_aware:
        return _plain_join(child, keys, key, "left_anti")
    return _salted_join(child, keys, key, "left_anti", partitions, hot, salt_by)


def lookup(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    columns: list[str],
    *,
    skew_aware: bool = True,
    partitions: int | None = None,
    hot: DataFrame | None = None,
    salt_by: list[str] | None = None,
    copies: bool = False,
) -> DataFrame:
    """Child rows with ``columns`` of the parent row sharing ``key``; the parent key must be unique.

    Children without a parent are dropped (an inner join); child columns come first,
    then ``columns`` in the given order. With ``copies`` one row of every group of identical
    child rows is kept.
    """
    attrs = parent.select(F.col(key), *[F.col(c) for c in columns]).where(F.col(key).isNotNull())
    if not skew_aware:
        return _plain_join(child, attrs, key, "inner", copies)
    return _salted_join(child, attrs, key, "inner", partitions, hot, salt_by, copies)


def with_parent_mark(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    mark: str,
    parent_key: str | None = None,
    *,
    partitions: int | None = None,
    hot: DataFrame | None = None,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Every child row with the column ``mark``: true if ``key`` equals some parent key, else NULL.

    One join tells matched rows and orphans apart, where ``fk_matched`` and ``fk_orphans``
    would move the child twice.
    """
    keys = _parent_keys(parent, key, parent_key).withColumn(mark, F.lit(True))
    return _salted_join(child, keys, key, "left", partitions, hot, salt_by)


def orphan_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """One row, ``violations``: child rows whose ``key`` is NULL or names no parent.

    The child is first reduced to one row per key value with its row count (combined on
    the map side), so a key that owns a large share of the child costs one row in the
    join instead of all of its rows.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias(_ROWS))
    keys = _parent_keys(parent, key, parent_key)
    return per_key.join(keys, key, "left_anti").agg(
        F.coalesce(F.sum(_ROWS), F.lit(0)).cast("long").alias("violations")
    )
