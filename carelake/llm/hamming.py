"""Which 64-bit fingerprints differ in a few bits only, without comparing all of them.

The bits are cut into blocks. Two fingerprints with at most k differing bits agree in all
but k blocks, so they meet in an index with an entry for every choice of that many blocks
and the bits there. Those that meet are verified.

Entries are short, save where many near copies have slightly different fingerprints. Within
an entry, fingerprints already linked are never compared again, so near copies cost little.
Entries longer than ``entry_limit`` are not gathered at all: their fingerprints are linked
through the values half the distance away from each, which two of them share exactly when
they are close enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package, stored

ENTRY_LIMIT = 20_000


def linked_sets(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """(members, root) for each set of two or more distinct ``prints`` that links connect."""
    left = prints.view(np.uint64)
    while len(left) > 1:
        root, left, todo, members = left[0], left[1:], [left[0]], []
        while todo and len(left):
            near = np.bitwise_count(left ^ todo.pop()) <= max_bits
            members.append(left[near])
            todo.extend(left[near])
            left = left[~near]
        if members := [m for m in members if len(m)]:
            yield np.concatenate(members).view(np.int64), root.view(np.int64)


def close_pairs(prints: DataFrame, max_bits: int, blocks: int, entry_limit: int = ENTRY_LIMIT) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values, enough to connect all close ones.

    Two values are close if they differ in at most ``max_bits`` bits, fewer than ``blocks``.
    The links have the same connected components as all close pairs. Within one entry of the
    index, linked values point to the first of them, which may be further from some.
    """
    ship_package(prints.sparkSession)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - max_bits)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    entries = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(signed)]))
    index = (
        prints.select("fingerprint", entries.alias("entry"))
        .select("entry.n", "entry.bits", "fingerprint")
        .repartition("n", "bits")
        .sortWithinPartitions("n", "bits", "fingerprint")
    )

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        long_entry = None

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            cuts = np.flatnonzero(np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [rows.shape[1]]])
            values = rows[2]
            pairs = starts[ends - starts == 2]
            pairs = pairs[np.bitwise_count((values[pairs] ^ values[pairs + 1]).view(np.uint64)) <= max_bits]
            links = [(values[pairs + 1], values[pairs])]
            for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                links += [(m, np.full(len(m), root)) for m, root in linked_sets(values[a:b], max_bits)]
            yield batch_of(np.concatenate([m for m, _ in links]), np.concatenate([r for _, r in links]))

        def batch_of(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
            other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
            return pa.RecordBatch.from_arrays([pa.array(a), other], ["a", "b"])

        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if long_entry is not None:
                same = (new[0] == long_entry[0]) & (new[1] == long_entry[1])
                yield batch_of(new[2, same], None)
                new = new[:, ~same]
            held = np.concatenate([held, new], axis=1)
            if not held.shape[1]:
                continue
            long_entry = None if new.shape[1] else long_entry
            last = np.flatnonzero(np.any(held[:2] != held[:2, -1:], axis=0))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield from found(held[:, :cut])
            held = held[:, cut:]
            if held.shape[1] > entry_limit:
                long_entry = held[:2, 0]
                yield batch_of(held[2], None)
                held = held[:, :0]
        if held.shape[1]:
            yield from found(held)

    links = stored(index.mapInArrow(met, "a long, b long").distinct(), "close-pairs")

    far, near = (max_bits + 1) // 2, max_bits // 2
    flips = [bits for r in range(far + 1) for bits in combinations(range(64), r)]
    steps = np.array([sum(1 << b for b in bits) for bits in flips], np.uint64).view(np.int64)
    is_near = pa.array([len(bits) <= near for bits in flips])

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0).to_numpy():
                yield pa.RecordBatch.from_arrays([pa.array(steps ^ value), pa.array(np.full(len(steps), value)), is_near], ["hub", "a", "near"])

    crowded = links.where("b IS NULL").select("a").distinct().mapInArrow(around, "hub long, a long, near boolean")
    first = crowded.where("near").groupBy("hub").agg(F.min("a").alias("b"))
    through = crowded.join(first, "hub").where("a != b").select("a", "b")
    return links.where("b IS NOT NULL").union(through)
