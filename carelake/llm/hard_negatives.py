"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are integer inner products. To score few pairs, every vector is rotated and stored as
one-bit codes: its signs, then the signs of what they leave, and so on, each with the code's
alignment (inner product) with the vector. An anchor, rotated too, is cut into bit planes, so
that its product with a code is a few popcounts. By the Cauchy-Schwarz inequality, what codes
and planes leave out changes a score by no more than the product of the lengths. Each score
thus has a certain interval, and only pairs whose interval reaches a wanted one are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package, stored
from carelake.llm.vectors import matrix

LEVELS = 4
PLANES = 6
SLICE_ROWS = 1 << 17
BLOCK_ANCHORS = 1 << 16


@cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of ``size`` values into as many as whole 64-bit words need."""
    padded = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(size).standard_normal((padded, padded)))[0][:size]


class CodedRows:
    """The rows of one slice with their one-bit codes, each vec_id once."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, levels: int = LEVELS):
        self.ids, first = np.unique(ids, return_index=True)
        self.labels, self.vectors = labels[first], vectors[first]
        left = self.vectors @ rotation(vectors.shape[1])
        root = np.sqrt(left.shape[1])
        self.codes, self.alignments = [], []
        for _ in range(levels):
            positive = left >= 0
            alignment = np.abs(left).sum(axis=1) / root
            self.codes.append(np.packbits(positive, axis=1).view(np.uint64))
            self.alignments.append(alignment)
            left = left - np.where(positive, 1, -1) * (alignment / root)[:, None]
        self.length = np.linalg.norm(self.vectors, axis=1)
        self.left = np.linalg.norm(left, axis=1)

    def intervals(self, anchor: np.ndarray, planes: int = PLANES) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each row can have with ``anchor``."""
        turned = anchor @ rotation(len(anchor))
        least = turned.min()
        step = (turned.max() - least) / (2**planes - 1) or 1.0
        levels = np.rint((turned - least) / step).astype(np.int64)
        missed = np.linalg.norm(turned - least - step * levels)
        words = [np.packbits(levels >> at & 1).view(np.uint64) for at in range(planes)]
        estimate = np.zeros(len(self.ids))
        for code, alignment in zip(self.codes, self.alignments):
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
            held = sum(np.bitwise_count(code & word).sum(axis=1, dtype=np.int64) << at for at, word in enumerate(words))
            signed = least * (2 * ones - len(turned)) + step * (2 * held - levels.sum())
            estimate += alignment * signed / np.sqrt(len(turned))
        length = np.linalg.norm(anchor)
        width = (self.length + self.left) * missed + self.left * length + 1e-9 * self.length * length + 1e-6
        return estimate - width, estimate + width

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ anchor


def first_by_score(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def _compared(rows: DataFrame, anchors: DataFrame, work: Callable[[CodedRows, dict], Iterable[tuple]], schema: str) -> DataFrame:
    """``work`` done for every anchor with every row, in blocks of anchors and slices of rows.

    A task holds one slice and one block. There are as many slices as Spark runs tasks at
    once, or more if they would exceed SLICE_ROWS.
    """
    n, asked = rows.count(), anchors.count()
    slices = max(-(-n // SLICE_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // 1024)), 1)
    blocks = max(-(-asked // BLOCK_ANCHORS), 1)

    def place(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.select("vec_id", "label", "vector", place(slices).alias("slice"), every(blocks).alias("block"))
    right = anchors.select("*", place(blocks).alias("block"), every(slices).alias("slice"))
    names = [part.split()[0] for part in schema.split(", ")]

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and asking.num_rows:
            coded = CodedRows(held["vec_id"].to_numpy(), held["label"].to_numpy(), matrix(held["vector"].combine_chunks()))
            _, once = np.unique(asking["vec_id"].to_numpy(), return_index=True)
            for anchor in asking.take(pa.array(once)).to_pylist():
                found.extend(work(coded, anchor))
        columns = zip(*found) if found else [[]] * len(names)
        return pa.table([pa.array(column, pa.int64()) for column in columns], names)

    return left.groupBy("slice", "block").cogroup(right.groupBy("slice", "block")).applyInArrow(compare, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    """The first ``count`` rows for each of ``keys``, from those that the slices found, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` holds (vec_id, label, vector of integers); rows with a NULL label or vector
    take no part. An anchor's positives are the ``positives`` other rows of its label that
    score highest with it. For each of them, its hard negatives are the ``negatives`` highest
    scoring rows of other labels among those that score at most as high as the positive and
    at least ``least_percent`` of it. Ties go to the smaller vec_id. A vec_id names one row:
    repeated rows count once. A positive with a negative score has no hard negatives.
    """
    ship_package(vectors.sparkSession)
    rows = stored(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").select("vec_id", F.col("label").cast("long"), "vector", is_anchor.alias("is_anchor")), "negative-candidates")
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector")

    def same_label(held: CodedRows, anchor: dict) -> Iterable[tuple]:
        vector = np.array(anchor["vector"])
        low, high = held.intervals(vector)
        usable = np.flatnonzero((held.labels == anchor["label"]) & (held.ids != anchor["vec_id"]))
        if len(usable) > positives:
            sure = np.partition(low[usable], -positives)[-positives]
            usable = usable[high[usable] >= sure]
        scores = held.scores(usable, vector)
        for at in first_by_score(scores, held.ids[usable], positives):
            yield anchor["vec_id"], held.ids[usable[at]], scores[at]

    found = _compared(rows, anchors, same_label, "anchor_id long, positive_id long, positive_score long")
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = stored(anchors.join(chosen, "vec_id"), "anchors-with-positives")

    def other_label(held: CodedRows, anchor: dict) -> Iterable[tuple]:
        vector = np.array(anchor["vector"])
        low, high = held.intervals(vector)
        bounds = [p["positive_score"] for p in anchor["positives"]]
        usable = np.flatnonzero((held.labels != anchor["label"]) & (100 * high >= least_percent * min(bounds)) & (low <= max(bounds)))
        scores = held.scores(usable, vector)
        for positive, bound in zip(anchor["positives"], bounds):
            fits = np.flatnonzero((least_percent * bound <= 100 * scores) & (scores <= bound))
            for at in fits[first_by_score(scores[fits], held.ids[usable[fits]], negatives)]:
                yield anchor["vec_id"], positive["positive_id"], held.ids[usable[at]], bound, scores[at]

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    close = _ranked(_compared(rows, asking, other_label, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return close.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
