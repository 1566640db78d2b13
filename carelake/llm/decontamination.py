"""Find benchmark items that leaked into documents, allowing for edits.

Texts are compared as sequences of words, without case and punctuation. An item of m words
may differ by a fifth of m words. Split into one piece more than that budget, it must have a
piece that the document holds unchanged, so an Aho-Corasick automaton over all pieces finds
every candidate place in one pass over the text. Myers' bit-parallel distance verifies it.

Items are broadcast in blocks of bounded size, and all documents are read once a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.edits import closest, words_of
from carelake.llm.storage import ship_package

BLOCK_BYTES = 16 << 20
SIMILARITY = 0.8
LEAST_WORDS = 5


class Items:
    """Benchmark items with an automaton over the pieces that their error budgets leave."""

    def __init__(self, items: list[tuple[int | None, str | None]], similarity: float = SIMILARITY):
        self.items = []
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        for item_id, text in items:
            words = words_of(text)
            if len(words) < LEAST_WORDS:
                continue
            budget = int(len(words) * (1 - similarity) + 1e-9)
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(f" {' '.join(words[a:b])} ", []).append((len(self.items), a, b - a))
            self.items.append((item_id, words, budget))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def leaks(self, text: str | None) -> list[tuple[int | None, int, int, int, int]]:
        """(item_id, distance, item_words, first_word, last_word) of each item found in ``text``."""
        if not text or not self.items:
            return []
        words = words_of(text)
        joined = f" {' '.join(words)} "
        best: dict[int, tuple[int, int, int]] = {}
        seen: set[tuple[int, int]] = set()
        ends = None
        for at, places in self.pieces.iter(joined):
            if ends is None:
                ends = np.cumsum([len(w) + 1 for w in words])
            last = int(np.searchsorted(ends, at))
            for item, start, length in places:
                _, pattern, budget = self.items[item]
                low = max(0, last - length + 1 - start - budget)
                if (item, low) in seen:
                    continue
                seen.add((item, low))
                distance, end = closest(pattern, words[low : low + len(pattern) + 2 * budget])
                if distance <= budget and distance < best.get(item, (budget + 1,))[0]:
                    _, back = closest(pattern[::-1], words[low : low + end][::-1])
                    best[item] = (distance, low + end - back, low + end - 1)
        return [(self.items[i][0], d, len(self.items[i][1]), a, b) for i, (d, a, b) in best.items()]


def blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int | None, str | None]]]:
    """The benchmark's (item_id, text) in lists of about ``block_bytes`` of text, one at a time."""
    block, size = [], 0
    for item in benchmark.select("item_id", "text").toLocalIterator():
        block.append((item.item_id, item.text))
        size += len(item.text or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document and benchmark item whose text it holds, nearly or exactly.

    (doc_id, item_id, distance, item_words, first_word, last_word): the words that differ,
    the item's length, and where in the document its closest place begins and ends, as word
    numbers from 0. NULL or empty texts match nothing, nor do items under five words, which
    any document may hold by chance. Repeated documents or items are reported each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    columns = ["doc_id", "item_id", "distance", "item_words", "first_word", "last_word"]

    def scan(block: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value, similarity)
            for batch in batches:
                ids, texts = batch.columns
                rows = [(ids[i].as_py(), *leak) for i in range(len(ids)) for leak in items.leaks(texts[i].as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * len(columns)], columns)

        return documents.select("doc_id", "text").mapInArrow(search, ", ".join(f"{c} long" for c in columns))

    return reduce(DataFrame.union, map(scan, blocks(benchmark, block_bytes)))
