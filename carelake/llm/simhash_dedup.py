"""Near-duplicate documents by SimHash fingerprints and an index of their bytes.

A fingerprint has eight bytes, so two that differ in at most ``max_bits`` bits agree in at
least ``8 - max_bits`` byte positions. The inverted index has an entry for every choice of
that many positions with the bytes there: two fingerprints that meet in an entry share
enough positional bytes by construction, and those with a lower count never meet. The pairs
that meet are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.hamming import ENTRY_LIMIT, close_pairs
from carelake.llm.storage import ship_package, stored

SEED = 42
_BLOCK = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of UTF-8 ``text``: each bit is the majority of the shingles' hash bits."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    firsts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    lasts = ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(firsts), _BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(firsts[at : at + _BLOCK], lasts[at : at + _BLOCK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(firsts), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint): the SimHash of every whole text, as a signed 64-bit integer.

    ASCII capitals count as small letters, and words are separated by ASCII white space. A
    text shorter than a shingle is one shingle; an empty or NULL text has fingerprint 0.
    """
    ship_package(documents.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            prints = [simhash(texts[i].as_py() or b"", shingle_words) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(hashed, "doc_id long, fingerprint long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, entry_limit: int = ENTRY_LIMIT) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the least doc_id that links reach. Equal texts always share a
    component, and so do all empty ones. Repeated rows are returned as often as they occur.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    reached = connected_components(close_pairs(first.select("fingerprint"), max_bits, 8, entry_limit))
    groups = first.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    least = groups.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
