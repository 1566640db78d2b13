"""Text operators on small tables made up for these tests, against brute-force versions."""

from __future__ import annotations

import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carelake.llm import decontamination, language, line_dedup, lm_scoring, packing, phrase_fingerprints, queries, simhash_dedup, site_style, token_planes, tokens
from carelake.llm.components import connected_components
from carelake.llm.edits import closest
from carelake.llm.hamming import close_pairs

#: Invented rows: NULL and empty texts, one word, a repeated text, white space only, special strings.
ODD = [(5, "One two three four five six."), (1, None), (2, ""), (9, "word"), (7, "One two three four five six."), (3, " \n\t "), (4, "<|endoftext|> É́\U0001f600 a b"), (8, "x " * 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", 0, 0) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int, length int").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def whole_ids(end: int) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokens.tokenizer_file())
    return {i: [*encoder.encode(t or "", add_special_tokens=False).ids, end] for i, t in ODD}


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_hold_all_ids_in_order(spark, docs, none, tmp_path, bits):
    token_planes.write_token_files(docs, f"{tmp_path}/a", tokens.tokenizer_file(), 2, plane_bits=bits, partitions=3)
    rows = sorted(token_planes.read_token_files(spark, f"{tmp_path}/a").collect())
    start = 0
    for row, (doc_id, ids) in zip(rows, sorted(whole_ids(2).items()), strict=True):
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    token_planes.write_token_files(none, f"{tmp_path}/b", tokens.tokenizer_file(), 2)
    assert token_planes.read_token_files(spark, f"{tmp_path}/b").count() == 0


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("size", [0, 1, 64, 1000])
def test_planes_round_trip(bits, size):
    ids = np.random.default_rng(size).integers(0, 2**32, size, np.uint32)
    if size:
        assert (token_planes.from_planes(token_planes.to_planes(ids, bits, 64), size, bits, 64) == ids).all()


def test_packing_places_every_id_once(docs, none):
    pieces = packing.cut_windows(tokens.token_ids(docs, tokens.tokenizer_file(), 1), 64)
    rows = packing.pack(pieces, 64, shard_pieces=50).collect()
    found: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.length == len(r.ids) // 4 and r.start == len(found.get(r.doc_id, []))
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert found == whole_ids(1)
    filled: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert packing.pack(packing.cut_windows(tokens.token_ids(none, tokens.tokenizer_file(), 1))).count() == 0


def test_best_fit_equals_a_linear_search():
    lengths = sorted(random.Random(1).choices(range(1, 65), k=500), reverse=True)
    rooms: list[int] = []
    for length in lengths:
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 64) - length)
    sequences, _ = packing.best_fit(lengths, 64)
    left = [64 - sum(n for n, s in zip(lengths, sequences) if s == i) for i in set(sequences)]
    assert sorted(left) == sorted(rooms)


def groups_of(pairs, nodes):
    name = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            name[a] = name[b] = min(name[a], name[b])
    return name


@pytest.mark.parametrize(("bits", "limit"), [(3, 20_000), (4, 20_000), (3, 3), (4, 3)])
def test_close_fingerprints_are_connected(spark, bits, limit):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(30)}
    for v in list(values)[:6]:
        for _ in range(12):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            values.add(v)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = [tuple(r) for r in close_pairs(table, bits, 8, limit).collect()]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits
    assert groups_of(links, signed) == groups_of([p for p in combinations(signed, 2) if near(*p)], signed)


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, 40), (40, 30), (50, 50), (None, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(21), 0), 30: 30, 40: 30, 50: 50}


def test_simhash_by_definition(docs, none):
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    for doc_id, text in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id].fingerprint & (1 << 64) - 1 == bits
    assert {i: found[i].component_id for i in (1, 2, 3, 5, 7)} == {1: 1, 2: 1, 3: 1, 5: 5, 7: 5}
    assert simhash_dedup.near_duplicates(none).count() == 0


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_repeated_lines_go_and_others_stay(spark, docs, none):
    line, short = prose(1, 60), "too short here"
    other = line[:30] + ["changed"] + line[31:]
    rows = [(1, " ".join(line) + "\n" + short), (2, short + "\n" + " ".join(line).upper() + "!"), (3, " ".join(prose(2, 60)))]
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("", 2), 3: (rows[2][1], 0)}
    assert line_dedup._alike(np.arange(60), np.where(np.arange(60) == 30, 99, np.arange(60)), 0.8) and other != line
    odd = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert odd == {**dict(ODD), 7: ""}
    assert line_dedup.drop_repeated_lines(none).count() == 0


@pytest.mark.parametrize("limit", [20_000, 2])
def test_edited_lines_are_connected_in_small_and_large_buckets(spark, limit):
    base = prose(3, 200)
    rows = [(i, " ".join(base[:i] + ["new" + str(i)] + base[i + 1 :])) for i in range(8)]
    left = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), bucket_lines=limit).collect()
    assert sorted(r.doc_id for r in left) == list(range(1, 8))


def test_similar_lines_are_all_found(spark):
    rng, vocabulary, lines = random.Random(30), prose(31, 300), []
    for n in range(240):
        line = rng.choices(vocabulary, k=rng.randint(4, 60))
        lines += [line, list(line)]
        for _ in range(rng.randint(1, len(line) // 4 + 1)):
            at = rng.randrange(len(lines[-1]))
            lines[-1][at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
    alike = [(i, j) for i, j in combinations(range(len(lines)), 2) if abs(len(lines[i]) - len(lines[j])) <= 15 and closest(lines[i], lines[j], whole=True)[0] <= 0.2 * max(len(lines[i]), len(lines[j])) + 1e-9]
    groups = groups_of(alike, range(len(lines)))
    rows = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(rows).collect()} == {i for i, first in groups.items() if i != first}
    assert len(alike) > 100


def test_only_lines_that_may_be_similar_are_compared():
    rng = np.random.default_rng(32)
    lines = [rng.integers(0, 1 << 16, rng.integers(5, 60)) for _ in range(600)]
    lines += [np.delete(line, len(line) // 2) for line in lines[:50]]
    sizes, words = np.array([len(line) for line in lines]), np.concatenate(lines)
    found = {tuple(sorted(p)) for a, b in line_dedup.near_pairs(line_dedup.outlines(words, sizes, 2), sizes, 0.8) for p in zip(a.tolist(), b.tolist())}
    assert {(i, 600 + i) for i in range(50)} <= found and len(found) < 100
    a, b = (rng.choice(650, 2000) for _ in "ab")
    least = line_dedup.least_edits(*(x for at in (a, b) for x in (np.concatenate([lines[i] for i in at]), sizes[at])))
    assert all(n <= closest(lines[i].tolist(), lines[j].tolist(), whole=True)[0] for n, i, j in zip(least, a, b))


def test_distances_are_computed_only_where_word_counts_allow(monkeypatch):
    rng, compared = np.random.default_rng(33), []
    shared = rng.permutation(1 << 16)[:120]
    lines = [np.concatenate([shared, rng.integers(0, 1 << 16, 45)]) for _ in range(40)]  # 27 % differ, 20 % may
    lines += [np.delete(line, 7) for line in lines[:5]]
    sizes, words = np.array([len(line) for line in lines]), np.concatenate(lines)
    alike = line_dedup._alike
    monkeypatch.setattr(line_dedup, "_alike", lambda *args: compared.append(1) or alike(*args))
    outline = np.zeros((len(lines), 1), np.uint64)  # tells nothing
    found = line_dedup._links(0, len(lines), outline, words, sizes, np.cumsum(sizes), 0.8)
    assert {tuple(sorted(link)) for link in found} == {(i, 40 + i) for i in range(5)} and len(compared) < 50


def test_short_lines_and_lines_without_spaces_repeat_exactly(spark):
    rows = spark.createDataFrame([(1, "同じ行です。\n\nYes"), (2, "同じ行です。\n\nyes!\nno")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()} == {1: "同じ行です。\n\nYes", 2: "\nno"}


def test_line_similarity_equals_edit_distance():
    rng = random.Random(4)
    for _ in range(500):
        a, b = (np.array([rng.randrange(3) for _ in range(rng.randint(1, 12))]) for _ in range(2))
        exact = closest(a.tolist(), b.tolist(), whole=True)[0] <= 0.5 * max(len(a), len(b)) + 1e-9
        assert line_dedup._alike(a, b, 0.5) == exact


def test_edit_distance_by_dynamic_programming():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.randrange(3) for _ in range(rng.randint(0, 9))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        assert closest(a, b, whole=True)[0] == row[-1]


def test_leaks_with_edits_are_found(spark, docs, none):
    item, rest = prose(6, 40), prose(7, 200)
    edited = item[:10] + ["other"] + item[12:30] + ["more"] + item[30:]
    rows = [(1, " ".join(rest)), (2, " ".join(rest[:50] + item + rest[50:]).upper()), (3, ", ".join(rest + edited)), (4, " ".join(item[:20])), (5, None)]
    items = spark.createDataFrame([(1, " ".join(item), "x"), (2, None, "x"), (3, "too short", "x"), (4, "", "x")], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id): (r.distance, r.first_word, r.last_word) for r in decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == {(2, 1): (0, 50, 89), (3, 1): (3, 200, 239)}
    assert decontamination.find_leaks(docs, items, block_bytes=1).count() == 0
    assert decontamination.find_leaks(none, items.where("item_id < 0")).count() == 0


def test_page_text(spark):
    #: An invented page with each kind of part that isn't its article.
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a href='/'>Menu</a></nav><div class='cookie-notice'>We care</div>"
        "<article><h1>A &amp; B</h1><p>One\n  <b>two</b><br>three<p>Four<script>if (a < b) {}</script><div class=ad>Buy</div><form>Mail</form>"
        "<ul><li>x<li>y</ul><section id=comments><p>Nice!</p></section></article><aside>Side</aside><footer>&copy;</footer>"
    )
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "nonsense", ""), (4, "http://a.example/2", "plain &lt; text"), (1, "http://a.example/1", page)]
    rows += [(n, f"http://b.example/{n}", f"<div class=box>Same on all</div><div class=body><p>Own text {n}</p></div>") for n in range(10, 20)]
    found = site_style.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[1] == "A & B\n\nOne two three\n\nFour\n\nx\n\ny"
    assert (texts[2], texts[3], texts[4]) == ("", "", "plain < text")
    assert all(texts[n] == f"Own text {n}" for n in range(10, 20))
    assert site_style.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<html><body class='single right-sidebar'><p>{}</p></body></html>",
        "<body><div class='has-comments'><nav><a href='/'>Menu</a></nav><p>{}</p></div></body>",
        "<body><form id=page><div class=menu><a href='/'>Home page of this large site</a></div><p>{}</p><div class=ad>Buy</div></form></body>",
        "<html><head><title>T</title><meta charset=utf-8><body><p>{}</p></body></html>",
        "<head><title>T</title><p>{}</p><footer>Contact</footer>",
    ],
)
def test_names_around_a_whole_page_remove_no_article(page):
    assert [text for _, text, important in site_style.blocks_of(page.format("The article's own text")) if important] == ["The article's own text"]


def test_templates_that_differ_on_a_few_pages_go(spark):
    notice = {3: "Closed today", 4: "Moved"}
    rows = [(n, f"http://c.example/{n}", f"<div class=box>{notice.get(n, 'Same on most')}</div><div class=body><p>Own text {n}</p></div>") for n in range(40)]
    found = site_style.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {n: f"Own text {n}" for n in range(40)}


def test_phrase_fingerprints(spark, docs, none):
    for parts in (1, 4):
        found = {r.doc_id: r for r in phrase_fingerprints.compare_with_edits(docs, parts).collect()}
        order = sorted(ODD, reverse=True)
        for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
            new = phrase_fingerprints.edited(text or "", after or "")
            assert found[doc_id].n_chars == len(text or "")
            assert found[doc_id].edited_fingerprint == phrase_fingerprints.fingerprints([new])[0].astype(">u2").tobytes().hex()
        assert found[5].fingerprint == found[7].fingerprint
    assert phrase_fingerprints.compare_with_edits(none).count() == 0
    passage, other = " ".join(prose(14, 400)), " ".join(prose(15, 50))
    a, b, c = phrase_fingerprints.fingerprints([passage, other + passage, " ".join(prose(16, 400))])
    assert phrase_fingerprints.likeness(a, b) > 0.7 and phrase_fingerprints.likeness(a, c) < 0.1


def test_language_on_rows_not_trained_on(spark, docs, none, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(table.where(~held), F.xxhash64("doc_id"), rows_per_language=60)
    right, n = language.predict(table.where(held), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.95 and n > 100
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(docs, model).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (1, 2, 3)) and 0 < odd[5][1] <= 1
    empty = language.fit(none.withColumn("lang", F.lit("en")), F.xxhash64("doc_id"))
    assert {r.lang_pred for r in language.predict(docs, empty).collect()} == {"und"}


def test_scores_prefer_the_target(spark, docs, none):
    rows = [(i, " ".join(prose(i, 50)), i % 2 == 0) for i in range(20)] + [(i, "%%% ### " * 50, None) for i in range(20, 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    score = {r.doc_id: r.score for r in lm_scoring.score_documents(table, F.col("good")).collect()}
    assert max(score[i] for i in range(20)) < min(score[i] for i in range(20, 30))
    odd = {r.doc_id: r for r in lm_scoring.score_documents(docs, F.lit(False)).collect()}
    assert odd[1].score is None and odd[2].n_tokens == 0 and odd[8].n_tokens == 18000
    assert lm_scoring.score_documents(none, F.lit(True)).count() == 0


def test_scored_texts_are_joined_by_sorting_at_any_size(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(lm_scoring, "score_documents", lambda documents, target: documents.select("doc_id", target))
    rows = queries.quality_scores(spark, str(tmp_path))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert {tuple(r) for r in rows.collect()} == {(1, True), (2, None)}


def test_checksums_of_binary_ids(docs):
    row = tokens.token_ids(docs.where("doc_id = 5"), tokens.tokenizer_file(), 2).select("ids", F.crc32("ids")).first()
    assert zlib.crc32(row[0]) == row[1]
