"""Vector operators on small tables made up for these tests, against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm.hard_negatives import CodedRows, hard_negatives
from carelake.llm.vector_codes import codebook_digest, encode_vectors, nearest_entries, with_label_error
from carelake.llm.vectors import integer_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, code int"


def rows(count: int, size: int, seed: int = 1) -> list[tuple]:
    draw = np.random.default_rng(seed)
    made = [(i, draw.normal(0, 0.3, size).astype(np.float32).tolist(), int(draw.integers(3)), "extra", 0) for i in range(count)]
    made[5] = (5, made[4][1], 1, None, None)  # equal vectors
    made[6] = (6, made[6][1], None, None, None)
    return [*made, (count, None, 1, None, None), (count + 1, [math.nan] * size, 1, None, None), (count + 2, [None] * size, 2, None, None)]


def integers(made: list[tuple]) -> dict[int, tuple[int | None, list[int]]]:
    usable = (r for r in made if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    return {r[0]: (r[2], [math.floor(256 * float(np.float32(x))) for x in r[1]]) for r in usable}


@pytest.mark.parametrize("width", [1, 3, 4, 6])
def test_nearest_entry_is_exact_with_ties_to_the_first(width):
    draw = np.random.default_rng(width)
    parts, entries = draw.integers(-6, 7, (400, width)), draw.integers(-6, 7, (20, width))
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    index, error = nearest_entries(parts, entries)
    assert index.tolist() == distance.argmin(axis=1).tolist() and error.tolist() == distance.min(axis=1).tolist()


def test_codes_equal_plain_rounds_of_assignment(spark):
    made = rows(90, 12)
    vectors = integers(made)
    books = [[vectors[i][1][3 * p : 3 * p + 3] for i in sorted(vectors)[:8]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, vector in vectors.values():
                members[nearest(vector[3 * p : 3 * p + 3], book)[1]].append(vector[3 * p : 3 * p + 3])
            for at, held in members.items():
                book[at] = [sum(values) // len(held) for values in zip(*held)]
    expected = {i: [nearest(v[3 * p : 3 * p + 3], books[p]) for p in range(4)] for i, (_, v) in vectors.items()}
    by_label = defaultdict(int)
    for i, found in expected.items():
        by_label[vectors[i][0]] += sum(d for d, _ in found)

    codes, codebooks = encode_vectors(spark.createDataFrame(made, SCHEMA).repartition(5), parts=4, entries=8)
    assert codebooks.tolist() == books
    assert codebook_digest(codebooks) == codebook_digest(np.array(books))
    got = {r.vec_id: r for r in with_label_error(codes).collect()}
    assert got.keys() == expected.keys()
    for i, found in expected.items():
        assert list(got[i].code) == [at for _, at in found]
        assert got[i].error == sum(d for d, _ in found) and got[i].label_error == by_label[vectors[i][0]]


def test_codes_of_empty_and_repeated_rows(spark):
    made = spark.createDataFrame(rows(10, 4), SCHEMA)
    codes, codebooks = encode_vectors(made.where("vec_id < 0"), parts=2)
    assert with_label_error(codes).count() == 0 and codebooks.size == 0
    assert with_label_error(encode_vectors(made.union(made), parts=2)[0]).count() == 20
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(made, parts=3)


def test_every_score_lies_in_its_interval():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-300, 300, (200, 70))
    held = CodedRows(np.arange(200), np.zeros(200), vectors)
    for anchor in [*vectors[:20], np.zeros(70, np.int64), np.full(70, 7)]:
        low, high = held.intervals(anchor)
        scores = vectors @ anchor
        assert (low <= scores).all() and (scores <= high).all()
        assert np.median(high - low) <= 0.5 * np.median(held.length) * np.linalg.norm(anchor) + 1e-5


def brute_force(vectors: dict, anchors: list[int], positives: int, negatives: int) -> set[tuple]:
    found = set()
    for a in anchors:
        label, vector = vectors[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in vectors.items() if i != a and other is not None)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            close = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:negatives]
            found |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(close, 1)}
    return found


@pytest.mark.parametrize("size", [3, 64])
def test_hard_negatives_equal_brute_force(spark, size):
    made = rows(300, size, seed=size)
    vectors = integers(made)
    anchors = [i for i, (label, _) in vectors.items() if i % 10 == 0 and label is not None]
    table = integer_vectors(spark.createDataFrame(made + made[:40], SCHEMA).repartition(4))
    got = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute_force(vectors, anchors, 5, 5)


def test_hard_negatives_of_empty_tables_and_few_rows(spark):
    table = integer_vectors(spark.createDataFrame(rows(7, 4), SCHEMA))
    assert hard_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
    vectors = integers(rows(7, 4))
    got = hard_negatives(table, F.lit(True)).collect()
    assert {tuple(r) for r in got} == brute_force(vectors, [i for i, v in vectors.items() if v[0] is not None], 5, 5)
