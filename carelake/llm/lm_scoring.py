"""Score documents by cross-entropy difference between two matched language models.

One model is counted over the target documents, the other over all documents. Both are
interpolated character models of the same order, over the same hashed table of n-grams, and
the background counts are scaled to the target's total, so that neither has more evidence. A
document's score is its loss per character under the target model less that under the
background model: the lower, the more it resembles the target.

Counts cover every text. The table has 2**20 places at any corpus size, so both models can
be broadcast; n-grams that share a place share its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package, stored

ORDER = 4
TABLE_BITS = 20
BLEND = 8.0
_STEP = 200_000


def _places(text: str) -> list[np.ndarray]:
    """For each length up to ``ORDER``: the table place of the n-gram that ends at each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    grams, places = np.zeros(len(codes), np.uint64), []
    for back in range(ORDER):
        grams[back:] = grams[back:] * np.uint64(0x100000001B3) + codes[: len(codes) - back]
        hashed = (grams + np.uint64(back)) * np.uint64(0x9E3779B97F4A7C15)
        places.append((hashed >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
    return places


def _parts(text: str) -> Iterator[tuple[str, int]]:
    """``text`` in overlapping parts, each with the number of characters already seen."""
    for start in range(0, len(text), _STEP):
        seen = min(start, ORDER)
        yield text[start - seen : start + _STEP], seen


def count_n_grams(documents: DataFrame, target: Column) -> np.ndarray:
    """Counts of target and background n-grams, by place; the last column holds all characters."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (1 << TABLE_BITS) + 1), np.int64)
        for batch in batches:
            wanted, texts = batch.columns
            for of_target in (False, True):
                held, size = [], 0
                for i in np.flatnonzero(wanted.to_numpy(zero_copy_only=False) == of_target).tolist():
                    for part, seen in _parts(texts[i].as_py() or ""):
                        held += [p[seen:] for p in _places(part)]
                        size += len(part) - seen
                        if len(held) > 400:
                            counts[int(of_target), :-1] += np.bincount(np.concatenate(held), minlength=1 << TABLE_BITS)
                            held = []
                if held:
                    counts[int(of_target), :-1] += np.bincount(np.concatenate(held), minlength=1 << TABLE_BITS)
                counts[int(of_target), -1] += size
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[1, used]), pa.array(counts.sum(axis=0)[used])], ["place", "target", "background"])

    found = documents.select(F.coalesce(target, F.lit(False)), "text").mapInArrow(count, "place int, target long, background long")
    total = stored(found.groupBy("place").agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "n-grams").toArrow()
    counts = np.zeros((2, (1 << TABLE_BITS) + 1), np.float32)
    counts[:, total["place"].to_numpy()] = np.stack([total["target"].to_numpy(), total["background"].to_numpy()])
    return counts


def losses(text: str, models: list[np.ndarray]) -> np.ndarray:
    """The summed loss of ``text``, in nats, under each model."""
    total = np.zeros(len(models))
    for part, seen in _parts(text):
        places = _places(part)
        for m, counts in enumerate(models):
            chance = (counts[places[0]] + BLEND / 256) / (counts[-1] + BLEND)
            for shorter, longer in zip(places, places[1:]):
                chance[1:] = (counts[longer[1:]] + BLEND * chance[1:]) / (np.maximum(counts[shorter[:-1]], counts[longer[1:]]) + BLEND)
            total[m] -= np.log(chance[seen:]).sum(dtype=np.float64)
    return total


def score_documents(documents: DataFrame, target: Column) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, score) of every document.

    ``target`` is true for the documents to resemble; NULL counts as false. Losses are means
    per character. An empty or NULL text has no characters and NULL losses. Without any
    target document, all characters are equally likely under the target model.
    """
    counts = count_n_grams(documents, target)
    counts[1] *= max(counts[0, -1], 1) / max(counts[1, -1], 1)
    shared = documents.sparkSession.sparkContext.broadcast(list(counts))
    columns = ["doc_id", "n_tokens", "target_loss", "background_loss", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            rows = []
            for i in range(len(ids)):
                text = texts[i].as_py()
                means = (losses(text, shared.value) / len(text)).tolist() if text else [None, None]
                rows.append((ids[i].as_py(), len(text or ""), *means, means[0] - means[1] if text else None))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds], columns)

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")
