"""Pack token runs into fixed-length training sequences by best-fit decreasing.

Documents longer than a sequence are first cut into full windows and a rest. Pieces are
dealt at random into shards of bounded size. Within a shard they are placed from longest to
shortest, each into the open sequence with the least room that still holds it; a segment
tree over room sizes finds that sequence. A shard leaves a few unfilled sequences at most,
so the padding does not depend on how many shards there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package, stored

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 5_000


class RoomTree:
    """Which room sizes have an open sequence: a segment tree over 0..capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.at[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(sequence, offset) of each length; the lengths must descend and fit the capacity."""
    rooms, used = RoomTree(capacity), 0
    sequences, offsets = [], []
    for length in lengths:
        found = rooms.take_tightest(length)
        if found is None:
            found, used = (capacity, used), used + 1
        room, sequence = found
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            rooms.add(room - length, sequence)
    return sequences, offsets


def cut_windows(tokens: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each row's ``ids``: full windows, then the rest.

    Adds ``start`` (ids before the piece), ``length`` and ``doc_tokens`` (all ids of the
    row); ``ids`` becomes the piece's own. Other columns are repeated. No ids, no pieces.
    """
    width = 4 * capacity
    total = F.octet_length("ids")
    windows = F.transform(
        F.sequence(F.lit(0), F.floor((total - 1) / width).cast("int")),
        lambda i: F.struct((i * capacity).cast("long").alias("start"), F.substring("ids", i * width + 1, F.lit(width)).alias("ids")),
    )
    rest = [c for c in tokens.columns if c != "ids"]
    return (
        tokens.where(total > 0)
        .select(*rest, (total / 4).cast("long").alias("doc_tokens"), F.explode(windows).alias("_piece"))
        .select(*rest, "_piece.start", (F.octet_length("_piece.ids") / 4).cast("long").alias("length"), "doc_tokens", "_piece.ids")
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES, apart: str | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``padded_length``, in any row order.

    ``length`` must be 1 to ``capacity`` in every row; all other columns are carried along.
    Offsets in a sequence run from 0 without gaps. ``padded_length`` is the length at which
    the sequence is stored: its own where that is a power of two, else ``capacity``. Equal
    rows are separate pieces. An empty table gives an empty result. Pieces that differ in the
    column ``apart``, such as a language, never share a sequence; NULL counts as a value.
    """
    ship_package(pieces.sparkSession)
    table = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "packing")
    if apart is None:
        dealt = table.withColumn("_shard", F.pmod(F.xxhash64("_piece"), F.lit(max(1, round(table.count() / shard_pieces)))))
    else:  # each kind gets shards of its own; there is one row a kind
        kinds = table.groupBy(F.col(apart).alias("_kind")).agg(F.greatest(F.lit(1), F.round(F.count("*") / shard_pieces)).cast("long").alias("_shards"))
        before = Window.orderBy("_kind").rowsBetween(Window.unboundedPreceding, -1)
        kinds = kinds.withColumn("_first", F.coalesce(F.sum("_shards").over(before), F.lit(0)))
        shard = F.col("_first") + F.pmod(F.xxhash64("_piece"), F.col("_shards"))
        dealt = table.join(F.broadcast(kinds), table[apart].eqNullSafe(kinds["_kind"])).withColumn("_shard", shard).select(*table.columns, "_shard")

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "_piece"], ascending=[False, True], ignore_index=True)
        sequences, offsets = best_fit(shard["length"].tolist(), capacity)
        filled = shard["length"].groupby(np.asarray(sequences)).transform("sum")
        shard["sequence_id"] = shard["_shard"] * 2**32 + sequences
        shard["offset"] = offsets
        shard["padded_length"] = filled.where((filled & (filled - 1)) == 0, capacity)
        return shard.drop(columns=["_piece", "_shard"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    return (
        dealt.groupBy("_shard")
        .applyInPandas(place, ", ".join([*fields, "sequence_id long", "offset long", "padded_length long"]))
    )
