"""Remove lines that a corpus repeats, exactly or with small edits.

Lines are normalised to their words, and equal ones are repeats whatever their length. Two
lines are similar if the edit distance of their words allows it. An edit breaks two pairs of
neighbouring words at most, so similar lines share many pairs. If each line's pairs are
ranked by how rare their words are, two similar lines share one of their first few, and meet
there; none is missed. Of each group that such links connect, the first occurrence in
document order stays.

Words are compared by 16-bit hashes, which keeps the compared lines small.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.edits import closest
from carelake.llm.runs import whole_groups
from carelake.llm.storage import ship_package, stored

SIMILARITY = 0.8
BUCKET_LINES = 20_000
_ODD = 0x9E3779B97F4A7C15
_PUNCTUATION = string.punctuation.encode()
#: Up to so many lines that meet at one pair are compared two by two, more of them as a group.
_FEW = 16
#: A line's number of words, up to the largest that fits, shares 64 bits with a part of its outline.
_SIZE_BITS = np.uint64(16)
_LONGEST = np.uint64(0xFFFF)


class LineHasher:
    """Words and lines of many texts at once, named by hashes that depend on their bytes alone.

    A run's hash is a difference of running sums over powers of an odd number, divided by the
    power at its start, which 64-bit arithmetic can do exactly.
    """

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def runs(self, items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) < len(items):
            steps = [np.full(2 * len(items), x, np.uint64) for x in (_ODD, pow(_ODD, -1, 1 << 64))]
            self.powers, self.inverses = (np.multiply.accumulate(x) for x in steps)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(items * self.powers[: len(items)])])
        names = (sums[ends] - sums[starts]) * self.inverses[starts]
        names = (names ^ names >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return names ^ names >> np.uint64(32)

    def lines(self, texts: list[str | None], least_words: int) -> tuple[np.ndarray, ...]:
        """(text, line_no, hash, first word, end) of each line with enough words, and all word hashes."""
        clean = [(t or "").lower().encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION) + b"\n" for t in texts]
        data = np.frombuffer(b"".join(clean), np.uint8)
        gap = np.concatenate([[True], data <= 32])  # ASCII white space and control characters
        starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
        words = self.runs(data.astype(np.uint64), starts, ends)
        breaks = np.flatnonzero(data == 10)
        last = np.searchsorted(starts, breaks)
        first = np.concatenate([[0], last[:-1]])
        kept = np.flatnonzero(last - first >= least_words)
        sizes = np.array([c.count(b"\n") for c in clean])
        text = np.repeat(np.arange(len(texts)), sizes)
        number = np.arange(len(breaks)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first, last = first[kept], last[kept]
        return text[kept], number[kept], self.runs(words, first, last), first, last, words


def edits_allowed(words: np.ndarray, similarity: float) -> np.ndarray:
    """How many edits leave two lines similar, of which the longer has so many words."""
    return np.floor((1 - similarity) * words + 1e-9).astype(np.int64)


def pairs_needed(longest: int, similarity: float) -> tuple[int, np.ndarray]:
    """(width, needed): for lines of up to ``longest`` words, how many of the rarest runs of ``width`` words to look up.

    Runs are pairs, or single words where the similarity is so low that edits could break
    all pairs. Lines too short for any edit need none.
    """
    sizes = np.arange(int(longest / similarity) + 12)
    edits = edits_allowed(sizes, similarity)
    for width in (2, 1):
        shared = np.where(edits > 0, sizes - width + 1 - width * edits, len(sizes))
        if shared.min() > 0:
            break
    least = np.minimum.accumulate(shared[::-1])[::-1]  # with any partner that is as long or longer
    shortest = int((sizes - edits)[edits > 0].min(initial=len(sizes)))
    return width, np.where(sizes < shortest, 0, sizes - width + 1 - least + 1)[: longest + 1]


def rare_pairs(words: np.ndarray, sizes: np.ndarray, levels: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(line, pair) of the rarest pairs in each of the lines that ``words`` holds end to end."""
    width, needed = pairs_needed(int(sizes.max(initial=0)), similarity)
    line = np.repeat(np.arange(len(sizes)), sizes)
    pair = levels[words] << 32 | words.astype(np.int64)
    if width == 2:
        whole = line[1:] == line[:-1]
        line, pair = line[1:][whole], ((levels[words[1:]] + levels[words[:-1]]) << 32 | words[:-1].astype(np.int64) << 16 | words[1:])[whole]
    order = np.lexsort((pair, line))
    line, pair = line[order], pair[order]
    counts = np.bincount(line, minlength=len(sizes))
    rank = np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts)
    new = np.concatenate([[True], (line[1:] != line[:-1]) | (pair[1:] != pair[:-1])])[: len(line)]
    kept = (rank < needed[sizes[line]]) & new
    return line[kept], pair[kept]


def outlines(words: np.ndarray, sizes: np.ndarray, parts: int = 16) -> np.ndarray:
    """For each line, 64 * ``parts`` bits of which an edit changes two at most: is a kind of word there an odd number of times?"""
    ends, found = np.cumsum(sizes), np.zeros((len(sizes), parts), np.uint64)
    bits = np.uint64(1) << (words & 63).astype(np.uint64)
    for part in range(parts):
        sums = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(np.where((words >> 6) % parts == part, bits, np.uint64(0)))])
        found[:, part] = sums[ends] ^ sums[ends - sizes]
    return found


def least_edits(words: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, kinds: int = 256) -> np.ndarray:
    """How many edits each line needs at least to hold as many words of each kind as the other one."""
    found = np.zeros(len(sizes), np.int64)
    ends, other_ends = np.cumsum(sizes), np.cumsum(other_sizes)
    for start in range(0, len(sizes), 1000):
        part = slice(start, start + 1000)
        counts = []
        for all_words, all_sizes, all_ends in ((words, sizes, ends), (others, other_sizes, other_ends)):
            n, last = all_sizes[part], all_ends[part]
            line = np.repeat(np.arange(len(n)), n)
            counts.append(np.bincount(line * kinds + all_words[last[0] - n[0] : last[-1]] % kinds, minlength=len(n) * kinds).reshape(-1, kinds))
        missing = np.maximum(counts[1] - counts[0], 0).sum(axis=1)
        found[part] = np.maximum(missing, missing + sizes[part] - other_sizes[part])
    return found


def _lines_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All words of a column of lines, and each line's number of them."""
    codes = column.to_pylist()
    return np.frombuffer(b"".join(codes), "<u2"), np.fromiter(map(len, codes), np.int64, len(codes)) // 2


def _may_match(outline: np.ndarray, sizes: np.ndarray, a: np.ndarray | int, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines could be similar by their lengths and outlines; never false for similar ones."""
    edits = edits_allowed(np.maximum(sizes[a], sizes[b]), similarity)
    return (np.abs(sizes[a] - sizes[b]) <= edits) & (np.bitwise_count(outline[a] ^ outline[b]).sum(axis=-1, dtype=np.int64) <= 2 * edits)


def near_pairs(outline: np.ndarray, sizes: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (a, b) of all two lines that could be similar by their lengths and outlines, in blocks."""
    order = np.argsort(sizes, kind="stable")
    parts, sizes = outline[order].T.copy(), sizes[order]
    edits = edits_allowed(sizes, similarity)
    stops = np.searchsorted(sizes - edits, sizes, "right")  # lines from there on have too many words more
    for start in range(0, len(order), 256):
        end = min(start + 256, len(order))
        stop = int(stops[end - 1])
        differ = np.zeros((end - start, stop - start), np.uint16)
        for part in parts:
            differ += np.bitwise_count(part[start:end, None] ^ part[None, start:stop])
        a, b = np.nonzero(differ <= 2 * edits[start:stop])
        kept = (b > a) & (start + b < stops[start + a])
        yield order[start + a[kept]], order[start + b[kept]]


def line_table(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, words) of every line that has a word.

    ``line`` is a hash of the normalised line, ``words`` its words' 16-bit hashes.
    """
    ship_package(documents.sparkSession)
    columns = ["doc_id", "line_no", "line", "words"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = LineHasher()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                ids, texts = batch.slice(start, 256).columns
                text, number, line, first, last, words = hasher.lines(texts.to_pylist(), 1)
                if not len(text):
                    continue
                short = (words >> np.uint64(48)).astype("<u2").tobytes()
                codes = [short[2 * a : 2 * b] for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text)), pa.array(number, pa.int32()), pa.array(line.view(np.int64)), pa.array(codes, pa.binary())],
                    columns,
                )

    return documents.select("doc_id", "text").mapInArrow(split, "doc_id long, line_no int, line long, words binary")


def _word_levels(lines: DataFrame) -> np.ndarray:
    """How common each word hash is, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            total += np.bincount(_lines_of(batch.column(0))[0], minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["word", "n"])

    found = lines.select("words").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << 16, np.int64)
    total[found["word"].to_numpy()] = found["n"].to_numpy()
    return (64 * np.log2(1 + total)).astype(np.int64)


def _similar_lines(lines: DataFrame, similarity: float, bucket_lines: int) -> DataFrame:
    """Links (a, b) that connect all similar ones of the distinct ``lines`` (line, words).

    Lines meet at their rarest pairs of words, with their lengths and a short outline. Where
    few meet, each two that may be similar are compared once, wherever they met; where many
    do, those that may be similar to another are gathered with their words, and those already
    linked there are not compared again. A pair with more than ``bucket_lines`` is dealt into
    parts, and every two parts are compared in a task of their own, so no task holds more
    than two parts.
    """
    levels = lines.sparkSession.sparkContext.broadcast(_word_levels(lines))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes = _lines_of(batch.column(1))
            at, pair = rare_pairs(words, sizes, levels.value, similarity)
            names, outline = batch.column(0).to_numpy(), outlines(words, sizes, 2)
            outline[:, 1] = outline[:, 1] << _SIZE_BITS | np.minimum(sizes, _LONGEST).astype(np.uint64)
            first, second = outline.view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pair, names[at], first[at], second[at])], ["key", "line", "outline", "outline_size"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in whole_groups(batches, 1):
            key, line, *outline = (c.to_numpy() for c in rows.columns)
            outline = np.stack(outline, axis=1).view(np.uint64)
            sizes = (outline[:, 1] & _LONGEST).astype(np.int64)
            outline[:, 1] >>= _SIZE_BITS
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            counts = np.diff(np.append(starts, len(key)))
            many = np.repeat(counts > _FEW, counts)
            left, found = np.flatnonzero(~many), [(np.empty(0, np.int64),) * 2]
            for step in range(1, _FEW):
                left = left[left + step < len(key)]
                left = left[key[left] == key[left + step]]
                near = left[_may_match(outline, sizes, left, left + step, similarity)]
                found.append((line[near], line[near + step]))
            for start, count in zip(starts[counts > _FEW].tolist(), counts[counts > _FEW].tolist()):
                if count > bucket_lines:
                    continue
                group, near, pairs = slice(start, start + count), [], 0
                partnered = np.zeros(count, bool)
                for a, b in near_pairs(outline[group], sizes[group], similarity):
                    partnered[a] = partnered[b] = True
                    pairs += len(a)
                    if pairs <= _FEW * count:
                        near.append((line[start + a], line[start + b]))
                many[group] = partnered & (pairs > _FEW * count)
                found += near if pairs <= _FEW * count else []
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["key", "line", "other"])
            yield pa.RecordBatch.from_arrays([pa.array(key[many]), pa.array(line[many]), pa.nulls(int(many.sum()), pa.int64())], ["key", "line", "other"])

    entries = lines.select("line", "words").mapInArrow(look_up, "key long, line long, outline long, outline_size long")
    found = stored(entries.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "key long, line long, other long"), "line-pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (words, sizes), (others, other_sizes) = (_lines_of(batch.column(i)) for i in (2, 3))
            near = np.flatnonzero(least_edits(words, sizes, others, other_sizes) <= edits_allowed(np.maximum(sizes, other_sizes), similarity))
            ends, other_ends = np.cumsum(sizes), np.cumsum(other_sizes)
            alike = [i for i in near.tolist() if _alike(words[ends[i] - sizes[i] : ends[i]], others[other_ends[i] - other_sizes[i] : other_ends[i]], similarity)]
            yield batch.select([0, 1]).take(pa.array(alike, pa.int64()))

    pairs = found.where("other IS NOT NULL").select(F.col("line").alias("a"), F.col("other").alias("b")).distinct()
    named = [lines.select(F.col("line").alias(x), F.col("words").alias(f"{x}_words")) for x in "ab"]
    links = pairs.join(named[0], "a").join(named[1], "b").select("a", "b", "a_words", "b_words").mapInArrow(verify, "a long, b long")

    met = found.where("key IS NOT NULL").select("key", "line")
    large = met.groupBy("key").count().where(F.col("count") > bucket_lines)
    deals = F.coalesce(F.ceil(F.col("count") / bucket_lines), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("line"), deals).cast("int")
    dealt = (
        met.join(lines, "line")
        .join(F.broadcast(large), "key", "left")  # at most one key in bucket_lines rows
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), deals - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "line", "words")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, groups in whole_groups(batches, 3):
            names = rows.column("line").to_numpy()
            words, sizes = _lines_of(rows.column("words"))
            outline = outlines(words, sizes)
            links = [link for a, b in groups for link in _links(a, b, outline, words, sizes, np.cumsum(sizes), similarity)]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(names[pairs[:, 0]]), pa.array(names[pairs[:, 1]])], ["a", "b"])

    bucket = ["key", "low", "high"]
    return links.union(dealt.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(compare, "a long, b long"))


def _alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the edit distance of two lines allows this similarity; equal ends are cut off first."""
    size, budget = min(len(a), len(b)), (1 - similarity) * max(len(a), len(b)) + 1e-9
    other = np.flatnonzero(a[:size] != b[:size])
    if len(other) + abs(len(a) - len(b)) <= budget:
        return True
    start = int(other[0]) if len(other) else size
    other = np.flatnonzero(a[::-1][: size - start] != b[::-1][: size - start])
    end = int(other[0]) if len(other) else size - start
    return closest(a[start : len(a) - end].tolist(), b[start : len(b) - end].tolist(), whole=True)[0] <= budget


def _links(start: int, end: int, outline: np.ndarray, words: np.ndarray, sizes: np.ndarray, ends: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of similar rows from ``start`` to ``end``, enough to connect all that are similar."""
    lines = [words[b - n : b] for b, n in zip(ends[start:end].tolist(), sizes[start:end].tolist())]
    left = np.arange(start, end)
    while len(left) > 1:
        todo, left = [int(left[0])], left[1:]
        while todo and len(left):
            one = todo.pop()
            joined = np.zeros(len(left), bool)
            near = np.flatnonzero(_may_match(outline, sizes, one, left, similarity))
            if len(near) > 1:  # counting words is far cheaper than a distance
                own, others = np.full(len(near), sizes[one]), sizes[left[near]]
                least = least_edits(np.tile(lines[one - start], len(near)), own, np.concatenate([lines[i - start] for i in left[near].tolist()]), others)
                near = near[least <= edits_allowed(np.maximum(own, others), similarity)]
            for at in near.tolist():
                joined[at] = _alike(lines[one - start], lines[int(left[at]) - start], similarity)
            yield from ((int(x), one) for x in left[joined])
            todo.extend(left[joined].tolist())
            left = left[~joined]


def repeated_lines(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    bucket_lines: int = BUCKET_LINES,
) -> DataFrame:
    """(doc_id, line_no) of every line that repeats an earlier one; line numbers start at 0."""
    lines = stored(line_table(documents), "lines")
    distinct = lines.select("line", "words").dropDuplicates(["line"]).withColumn("number", F.monotonically_increasing_id())
    distinct = stored(distinct, "distinct-lines")  # numbers take less room than hashes where lines meet
    links = _similar_lines(distinct.select(F.col("number").alias("line"), "words"), similarity, bucket_lines)
    groups = connected_components(links).withColumnRenamed("node", "number").join(distinct, "number").select("line", F.col("component").alias("group"))
    named = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
    named = named.join(groups, "line", "left").withColumn("group", F.coalesce("group", "line"))
    kept = named.groupBy("group").agg(F.min("first").alias("kept"), F.sum("n").alias("all")).where("all > 1")
    repeats = named.join(kept, "group").select("line", "kept")
    return lines.select("doc_id", "line_no", "line").join(repeats, "line").where(~F.struct("doc_id", "line_no").eqNullSafe(F.col("kept"))).select("doc_id", "line_no")


def drop_repeated_lines(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` without repeated lines in ``text``, and with ``lines_removed``.

    Every document is returned with its other columns. Lines without any word stay, as do
    lines that nothing repeats; a text whose lines all occur earlier becomes empty, and a
    NULL text stays NULL. Rows with the same doc_id are treated as one document.
    ``settings`` are those of ``repeated_lines``.
    """
    gone = repeated_lines(documents, **settings).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    rows = documents.join(gone, documents["doc_id"].eqNullSafe(gone["doc_id"]), "left").drop(gone["doc_id"])
    kept = F.filter(F.split("text", "\n", -1), lambda _, n: ~F.array_contains("_gone", n))
    return rows.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).withColumn(
        "lines_removed", F.coalesce(F.size("_gone"), F.lit(0))
    ).drop("_gone")
