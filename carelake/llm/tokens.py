"""Token ids of whole texts, as little-endian unsigned 32-bit integers in a binary column."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.storage import ship_package

KNOWN_WORDS = 200_000
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class KnownWords:
    """The ids of recently used words, in two generations of about ``known_words`` each.

    When the newer generation is full it becomes the older one, whose words are forgotten unless
    they were used meanwhile. So frequent words stay and rare ones go.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], known_words: int = KNOWN_WORDS):
        self.encode, self.known_words = encode, known_words
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``words``."""
        if len(self.newer) > self.known_words:
            self.newer, self.older = {}, self.newer
        missing = [w for w in words if w not in self.newer]
        new = [w for w in missing if w not in self.older]
        found = {w: self.older[w] for w in missing if w in self.older}
        for start in range(0, len(new), 5000):
            part = new[start : start + 5000]
            found.update(zip(part, self.encode(part)))
        self.newer.update(found)
        return [self.newer[w] for w in words]


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str, known_words: int = KNOWN_WORDS) -> Callable[[pa.StringArray], list[bytes]]:
    """A function from texts to their ids' bytes, equal to encoding each whole text.

    A tokenizer that drops white space and case encodes every word on its own, and apart from
    the punctuation after it. So a batch's distinct words are encoded once, and remembered for
    later batches and tasks of the same worker. Any other tokenizer gets the whole texts.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = np.cumsum([0, *map(len, ids)]) * 4
        return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    known = KnownWords(encode, known_words)

    def encode_words(texts: pa.StringArray) -> list[bytes]:
        plain = pc.ascii_lower(pc.replace_substring(texts, "\n", " "))
        words = pc.split_pattern(pc.replace_substring_regex(plain, r"(\p{L})([.,;:!?])", r"\1 \2"), " ")
        named = words.flatten().dictionary_encode()
        ids = known.ids(named.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))[named.indices.to_numpy()]
        flat = memoryview(pa.array(ids, pa.large_binary()).take(named.indices).buffers()[2] or b"")
        ends = np.concatenate([[0], np.cumsum(sizes)])[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        return [bytes(flat[a:b]) for a, b in zip(ends, ends[1:])]

    spaced, *alone = encode(["Of  the,\nof?!", "of", "the", ",", "of", "?!"])
    return encode_words if spaced == b"".join(alone) else lambda texts: encode(texts.to_pylist())


def batch_encoder(spark: SparkSession, tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that replaces the last column of Arrow batches, texts, by ``ids``.

    Each text's ids are followed by ``end_id``; a NULL text counts as empty. The tokenizer
    file is read here and sent to the workers.
    """
    ship_package(spark)
    rules = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = text_encoder(rules.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                *kept, texts = batch.slice(start, 500).columns
                ids = [i + end for i in to_ids(texts.fill_null(""))]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(ids, pa.binary())], [*batch.schema.names[:-1], "ids"])

    return encode


def token_ids(documents: DataFrame, tokenizer_path: str, end_id: int, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(*keep, ids): every row's whole ``text`` as token ids followed by ``end_id``.

    A NULL text counts as empty and gives the end id alone. Rows keep their partition and
    order.
    """
    rows = documents.select(*keep, documents["text"].alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(batch_encoder(documents.sparkSession, tokenizer_path, end_id), f"{fields}, ids binary")
