"""Document fingerprints from locally consistent parsing.

A text is cut into phrases at places that only the few characters before and after decide:
deterministic coin tossing turns each symbol into the position and value of the lowest bit
in which it differs from the symbol before it. After four rounds few labels are left, and
their local maxima are the cuts. Phrases get names and are parsed again in the same way. So
two texts that share a passage share the names of all phrases inside it, wherever it stands.

The fingerprint keeps the least phrase name in each of 64 classes, four hexadecimal digits
each, over all levels from the second up. The share of equal classes estimates how much of
their phrases two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package, stored

CLASSES = 64
LEVELS = 6
BATCH_CHARS = 500_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = 0xFFFF


def _mixed(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(31))) * _ODD
    return names ^ (names >> np.uint64(29))


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for each run of symbols from one start to the next."""
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    return _mixed(np.add.reduceat(_mixed(symbols + _mixed(place.astype(np.uint64) + np.uint64(1))), starts))


def _phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of one level, and which of them begin a text, as ``first`` does for symbols."""
    new = np.concatenate([[True], symbols[1:] != symbols[:-1]]) | first
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(symbols)).astype(np.uint64)
    symbols, first = symbols[starts], first[starts]
    symbols = np.where(lengths > 1, _mixed(symbols + lengths * _ODD), symbols)  # a repeated symbol is one

    labels = symbols
    for _ in range(4):
        before = np.where(first, ~labels, np.concatenate([labels[:1], labels[:-1]]))
        differ = labels ^ before
        bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = bit * np.uint64(2) + (labels >> bit & np.uint64(1))
    small = labels.astype(np.int8)
    left = np.where(first, 127, np.concatenate([[127], small[:-1]]))
    right = np.where(np.append(first[1:], True), 127, np.append(small[1:], 127))
    cuts = np.flatnonzero(first | (small > left) & (small > right))
    return _named(symbols, cuts), first[cuts]


def fingerprints(texts: list[str]) -> np.ndarray:
    """A row of 64 16-bit values for each text; a class without a phrase has the largest value."""
    result = np.full((len(texts), CLASSES), _NONE, np.uint16)
    filled = [i for i, t in enumerate(texts) if t]
    if not filled:
        return result
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    first = np.zeros(len(symbols), bool)
    first[np.cumsum([0, *(len(texts[i]) for i in filled[:-1])])] = True
    keys = []
    for level in range(LEVELS):
        symbols, first = _phrases(symbols, first)
        if level:
            owner = np.cumsum(first) - 1
            keys.append(owner.astype(np.uint64) << np.uint64(32) | symbols >> np.uint64(32))
    least = np.sort(np.concatenate(keys))
    slots = (least >> np.uint64(26)).astype(np.int64)  # text and class
    picked = np.flatnonzero(np.diff(slots, prepend=-1))
    result[np.array(filled)[slots[picked] >> 6], slots[picked] & 63] = np.minimum(least[picked] >> np.uint64(10) & np.uint64(0xFFFF), _NONE - 1)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values among the classes that either has; 1 for two empty fingerprints."""
    used = (a != _NONE) | (b != _NONE)
    return np.where(used.any(axis=-1), ((a == b) & used).sum(axis=-1) / np.maximum(used.sum(axis=-1), 1), 1.0)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


RESULT = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}


def _compared(ids: list, texts: list[str]) -> dict:
    """Results for all texts but the last, each with the one after it."""
    changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
    both = fingerprints(texts + changed)
    own, new = both[: len(texts)], both[len(texts) :]
    written = lambda prints: [p.astype(">u2").tobytes().hex() for p in prints]
    hashes = [sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed]
    return dict(zip(RESULT, [ids[:-1], list(map(len, texts[:-1])), hashes, written(own[:-1]), written(new), likeness(own[:-1], new), likeness(own[:-1], own[1:])]))


def compare_with_edits(documents: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprint every text, its edited text, and their likeness.

    Documents are taken by descending doc_id; the edited text ends with the beginning of the
    next document's, and the last document's next is the first. Returns the columns of
    ``RESULT``. A NULL text counts as empty. Repeated doc_ids follow each other in the order
    of their texts, and NULL ones come last. A table with one document is its own next.

    Only the first and last document of each partition meet outside it, in one small task.
    """
    spark = documents.sparkSession
    ship_package(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.desc("doc_id"), F.asc("text")]
    kinds = {**RESULT, "edge": pa.string(), "open": pa.bool_()}
    schema = pa.schema(list(kinds.items()))
    fields = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def rows(columns: dict) -> pa.RecordBatch:
        size = len(columns["doc_id"])
        return pa.RecordBatch.from_arrays([pa.array(columns[k], t) if k in columns else pa.nulls(size, t) for k, t in kinds.items()], schema=schema)

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, begun = [], [], 0, False
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if begun is False:
                    begun = (doc_id, text or "")
                ids.append(doc_id)
                texts.append(text or "")
                size += len(texts[-1])
                if size > BATCH_CHARS and len(ids) > 1:
                    yield rows(_compared(ids, texts))
                    ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])
                    begun = (*begun[:2], True)
        if len(ids) > 1:
            yield rows(_compared(ids, texts))
            begun = (*begun[:2], True)
        if ids:
            edges = [(*begun[:2], False)] if len(begun) > 2 else []
            doc_ids, ends, is_open = zip(*edges, (ids[-1], texts[-1], True))
            yield rows({"doc_id": doc_ids, "edge": ends, "open": is_open})

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = waiting = None
        for batch in batches:
            for doc_id, text, is_open in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "edge", "open"))):
                start = start or (doc_id, text)
                if waiting:
                    yield rows(_compared([waiting[0], None], [waiting[1], text]))
                waiting = (doc_id, text) if is_open else None
        if waiting:
            yield rows(_compared([waiting[0], None], [waiting[1], start[1]]))

    # Ranges of doc_id alone: Spark samples the values that it ranges over on the driver.
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, order[0]).sortWithinPartitions(*order)
    ordered = ordered.mapInArrow(inside, f"{fields}, edge string, open boolean").withColumn("place", F.monotonically_increasing_id())
    found = stored(ordered, "phrase-fingerprints")
    edges = found.where("edge IS NOT NULL").select("doc_id", "edge", "open", "place").repartition(1).sortWithinPartitions("place")
    ends = edges.mapInArrow(between, f"{fields}, edge string, open boolean")
    return found.where("edge IS NULL").select(*RESULT).union(ends.select(*RESULT))
