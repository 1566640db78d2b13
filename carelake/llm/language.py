"""Language identification by sparse logistic regression on character n-grams.

A text's features are the TF-IDF weights of its hashed character pairs and triples, taken
over its words in small letters. One multinomial model is trained with follow-the-
regularised-leader updates and an elastic-net penalty, which leaves most weights at zero. A
temperature fitted on rows that the training did not see turns its scores into probabilities.

The model is fitted in one task on a bounded sample: at most ``rows_per_language`` rows for
each language. Predictions cover every row.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package

ROWS_PER_LANGUAGE = 500
UNKNOWN = "und"
FEATURE_BITS = 18
EPOCHS = 4
RATE, L1, L2 = 2.0, 1e-4, 1e-6
_LETTERS = re.compile(r"[^\W\d_]+")


def n_grams(text: str | None) -> np.ndarray:
    """Hashed pairs and triples of characters, in text order; empty if ``text`` has no letter."""
    # The pattern also takes numeric signs such as ½, which are no letters.
    words = [w for w in _LETTERS.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))] if text else []
    if not words:
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]
    grams = np.concatenate([pairs, pairs[:-1] * np.uint64(0x85EBCA77) + codes[2:] + np.uint64(1)])
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str]) -> dict:
    """Fit the model on rows in the given order; every fifth one only sets the temperature."""
    names = sorted(set(languages))
    if not names:
        return {"names": [], "table": np.zeros((1 << FEATURE_BITS, 0), np.float32)}
    counted = [(np.unique(g, return_counts=True), names.index(x)) for t, x in zip(texts, languages) if len(g := n_grams(t))]
    rows = [(seen, times / times.sum(), y) for (seen, times), y in counted]
    held, used = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    size = 1 << FEATURE_BITS
    spread = np.bincount(np.concatenate([r[0] for r in used]), minlength=size) if used else np.zeros(size)
    idf = np.log((1 + len(used)) / (1 + spread)) + 1

    lean, steps = np.zeros((size, len(names))), np.zeros((size, len(names)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((1 + np.sqrt(n)) / RATE + L2), 0)

    for _ in range(EPOCHS):
        for seen, share, y in used:
            x = 10 * share * idf[seen]
            z, n = lean[seen], steps[seen]
            w = weights(z, n)
            slope = _softmax(x @ w)
            slope[y] -= 1
            g = np.outer(x, slope)
            lean[seen] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / RATE * w
            steps[seen] += g * g
    table = 10 * idf[:, None] * weights(lean, steps)

    scores = np.array([share @ table[seen] for seen, share, _ in held]).reshape(-1, len(names))
    truth = [y for *_, y in held]
    heats = np.geomspace(0.05, 20, 60)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).sum() for t in heats]
    return {"names": names, "table": (table / heats[int(np.argmin(losses))]).astype(np.float32)}


def fit(labelled: DataFrame, order: Column, rows_per_language: int = ROWS_PER_LANGUAGE) -> dict:
    """A model of the languages in ``labelled`` (text, lang); rows without either are left out.

    ``order`` ranks rows at random but reproducibly; the first of each language are used.
    """
    ship_package(labelled.sparkSession)
    ranked = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", order.alias("_order"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("_order"))
    sample = ranked.withColumn("_turn", turn).where(F.col("_turn") <= rows_per_language)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((o, x, t) for b in batches for t, x, o, _ in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: r[:2])
        model = train([t for *_, t in rows], [x for _, x, _ in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    found = sample.repartition(1).mapInArrow(learn, "model binary").collect()
    return pickle.loads(found[0].model) if found else train([], [])


def predict(documents: DataFrame, model: dict) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the probability of that language.

    Texts that are NULL or have no letter get ``und`` and 0, as do all if nothing was learned.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value["names"], shared.value["table"]
        for batch in batches:
            texts = batch.column("text")
            languages, scores = [], []
            for i in range(len(texts)):
                grams = n_grams(texts[i].as_py())
                if not len(grams) or not names:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = sum(table[grams[a : a + 65536]].sum(axis=0, dtype=np.float64) for a in range(0, len(grams), 65536))
                chances = _softmax(total / len(grams))
                languages.append(names[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])

    rows = documents.drop("lang_pred", "score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(name, ", ".join([*fields, "lang_pred string", "score double"]))
