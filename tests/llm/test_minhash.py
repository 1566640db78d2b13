"""Near duplicates by shared shingles, on texts made up for these tests, against brute force."""

from __future__ import annotations

import random
from math import comb

import numpy as np
import pytest

from carelake.llm import minhash_dedup
from carelake.llm.minhash_dedup import needed_matches, shingle_set, similar_documents

SCHEMA = "doc_id long, text string, node long, component string"


def edited(words: list[str], edits: int, draw: random.Random) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[draw.randrange(len(out))] = f"new{draw.randrange(10**6)}"
    return out


def family_texts(seed: int) -> list[str | None]:
    """Groups of texts around a common one, whose members differ by more and more words."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One two", "one two", "É two three", "é two three"]
    for size in (8, 30, 90, 400):
        centre = [f"w{draw.randrange(5000)}" for _ in range(size)]
        texts += [" ".join(edited(centre, round(size * share), draw)) for share in (0, 0, 0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.08, 0.1) for _ in range(3)]
    return texts


def brute_force(docs: dict[int, str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in docs.items():
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = [w for w in lower.translate(dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if w]
        sets[i] = {tuple(words[a : a + 3]) for a in range(max(len(words) - 2, min(len(words), 1)))}
    first = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                if first[b] < first[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    first[a], changed = first[b], True
    return {i: (len(sets[i]), first[i]) for i in docs}


@pytest.mark.parametrize("setting", ["usual", "tiny slices", "crowded buckets"])
def test_groups_equal_brute_force(spark, monkeypatch, setting):
    if setting == "tiny slices":
        monkeypatch.setattr(minhash_dedup, "SLICE_SHINGLES", 500)
    if setting == "crowded buckets":
        monkeypatch.setattr(minhash_dedup, "BUCKET_ROWS", 4)
    docs = {3 * i + 1: text for i, text in enumerate(family_texts(4))}
    table = spark.createDataFrame([(i, t, 0, "extra") for i, t in docs.items()], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in similar_documents(table).collect()}
    expected = brute_force(docs)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
    assert all(r.kept == (i == expected[i][1]) for i, r in got.items())


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (2, "A B C D"), (None, None), (None, "only one of these"), (7, None)]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    got = sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id), r.kept) for r in similar_documents(table).collect())
    assert got == sorted([("4", 2, "2", False)] * 2 + [("None", 2, "2", False), ("2", 2, "2", True), ("None", 0, "None", True), ("None", 2, "None", True), ("7", 0, "7", True)])
    assert similar_documents(table.where("doc_id < 0")).count() == 0


def test_very_long_text(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    got = similar_documents(spark.createDataFrame([(1, long, 0, ""), (2, long + " end", 0, "")], SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(1, 299_998, 1), (2, 299_999, 1)]


def test_pruning_follows_the_posterior():
    """Integrated numerically over all similarities, the posterior crosses the limit at these counts."""
    p = np.linspace(0, 1, 200_001)
    limit = 0.85 + 0.15 / 256
    for batch, needed in enumerate(needed_matches(85, 1e-3), 1):
        n = 32 * batch
        for matches in (needed - 1, needed):
            density = comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            likely = density[p >= limit].sum() / density.sum() >= 1e-3
            assert likely == (matches >= needed)


def test_a_shingle_set_has_each_shingle_once():
    assert len(shingle_set(b"a b a b a b", 3)) == 2
    assert shingle_set(b"A\x0bb", 3).tolist() == shingle_set(b"a b", 3).tolist()
