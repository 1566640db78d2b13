"""Global ranks and next-row lookups against a brute-force Python version."""

from __future__ import annotations

import datetime
import random

import pytest

from carelake.operators import ranking


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_next_time_matches_brute_force_with_a_hot_entity(spark, parts):
    rng = random.Random(5)
    base = datetime.datetime(2025, 1, 1)
    # Entity "hot" owns most rows, so its run of times crosses many range partitions.
    rows = [("hot", base + datetime.timedelta(hours=rng.randrange(5000))) for _ in range(600)]
    rows += [(f"p{i % 23}", base + datetime.timedelta(hours=rng.randrange(5000))) for i in range(200)]
    rows += rows[:40] + [(None, base), ("solo", None)]
    df = spark.createDataFrame(rows, "entity string, t timestamp_ntz")
    got = {(r.entity, r.t): r.next_time for r in ranking.next_time(df, "entity", "t", parts).collect()}
    expected = {}
    for entity in {e for e, t in rows if e is not None and t is not None}:
        times = sorted({t for e, t in rows if e == entity and t is not None})
        for a, b in zip(times, times[1:] + [None]):
            expected[(entity, a)] = b
    assert got == expected


def test_dense_index_over_two_columns(spark):
    rows = [("b", 2), ("a", 9), ("a", 1), ("b", 2), (None, 3), ("a", None)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = [tuple(r) for r in ranking.dense_index(df, ["k", "v"], 3).orderBy(ranking.IDX).collect()]
    assert got == [(0, "a", 1), (1, "a", 9), (2, "b", 2)]
