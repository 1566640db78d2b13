"""Near-duplicate documents: those that share most of their word shingles.

1. Every document becomes a set of shingles, and equal sets become one.
2. Bands of minimum hashes put similar sets into common buckets. Two sets that meet compare
   further minimum hashes, batch by batch, and part as soon as, given the matches so far, the
   probability that they are similar enough falls below ``MISS``.
3. Sets that remain connected form a group. Within groups the full sets are compared, so every
   link is exact.

No step lists all pairs of a group: each returns just enough links to connect what belongs
together. Groups too large for one task are compared in slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.runs import whole_groups
from carelake.llm.storage import ship_package, stored
from carelake.operators.joins import lookup

BANDS, BAND_ROWS = 24, 6  # sets with 85 % in common share a bucket in all but 0.0012 % of cases
CHECKS, BATCH = 128, 32
MISS = 1e-5
BUCKET_ROWS = 20_000
SLICE_SHINGLES = 1 << 22
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(1).integers(0, 2**64, BANDS * BAND_ROWS + CHECKS, np.uint64) | np.uint64(1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of UTF-8 ``text``."""
    found = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    shingles = np.zeros(len(found) - width + 1 if width else 0, np.uint64)
    for at in range(width):
        shingles = (shingles + hashes[at : len(shingles) + at]) * _MIX
        shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return shingles[np.append(shingles[1:] != shingles[:-1], True)] if width else shingles


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 256):
        least = np.minimum(least, (shingles[at : at + 256, None] * _FACTORS).min(axis=0))
    return least


def bucket_names(least: np.ndarray) -> np.ndarray:
    """One 64-bit name for each band, made of the band's number and minimum hashes."""
    names = np.arange(BANDS, dtype=np.uint64)
    for column in least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
        names = (names + column) * _MIX
        names ^= names >> np.uint64(32)
    return names.view(np.int64)


def needed_matches(least_percent: int, miss: float = MISS) -> list[int]:
    """How many of the first 32, 64, ... hashes must match for sets to stay candidates.

    With every similarity equally likely beforehand, the probability that it is high enough
    after m matches of n is that of at most m successes in n + 1 draws at the limit. One byte
    of each hash is compared, so that 1 in 256 others match by chance.
    """
    limit = least_percent / 100 + (1 - least_percent / 100) / 256
    needed = []
    for n in range(BATCH, CHECKS + 1, BATCH):
        chance, matches = (1 - limit) ** (n + 1), 0
        while chance < miss:
            matches += 1
            chance += comb(n + 1, matches) * limit**matches * (1 - limit) ** (n + 1 - matches)
        needed.append(matches)
    return needed


def candidate_links(checks: np.ndarray, needed: list[int]) -> Iterator[tuple[np.ndarray, int]]:
    """(members, first member) for each set of rows that candidate pairs connect."""
    left = np.arange(len(checks))
    while len(left) > 1:
        root, left, todo = left[0], left[1:], [left[0]]
        while todo and len(left):
            of, near, matches = checks[todo.pop()], np.arange(len(left)), 0
            for at, least in enumerate(needed):
                part = slice(at * BATCH, (at + 1) * BATCH)
                matches = matches + (checks[left[near], part] == of[part]).sum(axis=1)
                near, matches = near[matches >= least], matches[matches >= least]
            if len(near):
                yield left[near], root
                todo.extend(left[near])
                left = np.delete(left, near)


def similar_links(sets: list[np.ndarray], least_percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """The same for pairs with at least ``least_percent`` of their union in common."""
    sizes = np.array([len(s) for s in sets])
    _, names = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(names, np.cumsum(sizes)[:-1])
    held, left = np.zeros(names.max() + 1, bool), np.arange(len(sets))
    while len(left) > 1:
        root, left, todo = left[0], left[1:], [left[0]]
        names = np.concatenate([own[i] for i in left])
        while todo and len(left):
            of = todo.pop()
            held[own[of]] = True
            common = np.add.reduceat(held[names], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
            held[own[of]] = False
            near = 100 * common >= least_percent * (sizes[of] + sizes[left] - common)
            if near.any():
                yield left[near], root
                todo.extend(left[near])
                names = names[np.repeat(~near, sizes[left])]
                left = left[~near]


def _sketches(documents: DataFrame, words: int) -> DataFrame:
    """Of each document: the size and name of its set, its buckets and the hashes to check."""

    def sketch(text: bytes) -> tuple:
        shingles = shingle_set(text, words)
        if not len(shingles):
            return 0, None, None, None
        least = minimum_hashes(shingles)
        checks = (least[-CHECKS:] >> np.uint64(32)).astype(np.uint8).tobytes()
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bucket_names(least), checks

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
        for batch in filter(len, batches):
            made = zip(*[sketch(text.as_py() or b"") for text in batch.column("text")])
            columns = [pa.array(list(column), kind) for column, kind in zip(made, types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), *columns], ["doc_id", "row_key", "n_shingles", "set_name", "buckets", "checks"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sketched, f"doc_id {kind}, row_key long, n_shingles long, set_name binary, buckets array<long>, checks binary")


def _candidate_groups(sets: DataFrame, least_percent: int) -> DataFrame:
    """(node, component): the sets that candidate pairs connect."""
    index = sets.select("node", F.explode("buckets").alias("bucket"))
    counts = index.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    met = stored(index.join(counts, "bucket"), "minhash-buckets")
    needed = needed_matches(least_percent)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in whole_groups(batches, 1):
            nodes, ends = table["node"].to_numpy(), ([], [])
            checks = np.frombuffer(b"".join(table["checks"].to_pylist()), np.uint8).reshape(-1, CHECKS)
            for start, end in groups:
                for members, root in candidate_links(checks[start:end], needed):
                    ends[0].append(nodes[start + members])
                    ends[1].append(np.full(len(members), nodes[start + root]))
            if ends[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in ends], ["a", "b"])

    usual = met.where(F.col("rows") <= BUCKET_ROWS).join(sets.select("node", "checks"), "node").select("bucket", "node", "checks")
    checked = usual.repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(linked, "a long, b long")
    # The rows of a crowded bucket are grouped unchecked: a larger group costs time, but loses no link.
    crowded = met.where(F.col("rows") > BUCKET_ROWS)
    centres = crowded.groupBy("bucket").agg(F.min("node").alias("b"))
    return connected_components(checked.union(crowded.join(centres, "bucket").select(F.col("node").alias("a"), "b")).distinct())


def _exact_links(documents: DataFrame, groups: DataFrame, sets: DataFrame, words: int, least_percent: int) -> DataFrame:
    """Links (a, b) that connect what similar sets connect, from the groups' full texts."""
    sized = stored(groups.join(sets.select("node", "n_shingles"), "node"), "minhash-groups")
    slices = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SLICE_SHINGLES).cast("int").alias("slices"))
    slice_of = F.pmod(F.xxhash64("node"), "slices").cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: (F.least(other, slice_of) * F.col("slices") + F.greatest(other, slice_of)).cast("long"))
    members = sized.join(slices, "component").select("component", "node", "slices")
    # Joined by sorting at every size: the members grow with the documents.
    texts = documents.select(F.col("row_key").alias("node"), "text").join(members.hint("merge"), "node").dropDuplicates(["node"])
    dealt = texts.select("component", F.explode(cells).alias("cell"), "node", "text")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cells in whole_groups(batches, 2):
            nodes = table["node"].to_numpy()
            for start, end in cells:
                sets = [shingle_set(text.as_py(), words) for text in table["text"][start:end]]
                for members, root in similar_links(sets, least_percent):
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[start + members]), pa.array(np.full(len(members), nodes[start + root]))], ["a", "b"])

    return dealt.repartition("component", "cell").sortWithinPartitions("component", "cell", "node").mapInArrow(linked, "a long, b long")


def similar_documents(documents: DataFrame, words: int = 3, least_percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    A document's set holds its distinct shingles of ``words`` words (a shorter text is one
    shingle), with ASCII capitals as small letters and words separated by ASCII white space.
    Documents are linked if their sets have at least ``least_percent`` of their union in
    common; ``component_id`` is the least doc_id that links reach, and ``kept`` marks its
    document. A NULL, empty or blank text has an empty set and no links. Repeated rows are
    returned as often as they occur. Rows without a doc_id take part; a group in which no row
    has one gets a NULL component_id and is kept.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    sketches = stored(_sketches(texts, words), "minhash-sketches")
    sets = stored(
        sketches.where("set_name IS NOT NULL")
        .groupBy("set_name")
        .agg(F.min("row_key").alias("node"), F.min("doc_id").alias("first_doc"), *[F.any_value(c).alias(c) for c in ("n_shingles", "buckets", "checks")]),
        "minhash-sets",
    )
    links = _exact_links(texts, _candidate_groups(sets, least_percent), sets, words, least_percent)
    reached = connected_components(links)
    named = sets.join(reached, "node", "left").select("set_name", "first_doc", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = lookup(
        sketches.select("set_name", "doc_id", "n_shingles"), stored(named.join(least, "component"), "minhash-components"), "set_name", ["component_id"], salt_by=["doc_id"]
    )
    alone = sketches.where("set_name IS NULL").select("set_name", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
