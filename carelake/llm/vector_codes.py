"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Everything is exact integer arithmetic. Parts and entries are padded with zeros to a power of
two and passed through the integer Walsh-Hadamard transform, which scales every squared
distance by the same factor. Its coefficients are compared in the order of their sequency
(sign changes), since the first ones hold most of a smooth part's energy: an entry is dropped
as soon as the differences added up so far exceed the distance of a known entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package, stored
from carelake.llm.vectors import integer_vectors, matrix


def sequency_transform(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix for ``size`` values, padded to a power of two, by sequency."""
    signs = np.ones((1, 1), np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))][:, :size].T


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each row of ``parts``, ties to the first."""
    transform = sequency_transform(parts.shape[1])
    rows, codes, scale = parts @ transform, entries @ transform, transform.shape[1]
    sums = (rows[:, :1] - codes[:, 0]) ** 2
    known = ((rows - codes[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= known[:, None])
    sums = sums[row, entry]
    for at in range(1, scale):
        sums += (rows[row, at] - codes[entry, at]) ** 2
        left = sums <= known[row]
        row, entry, sums = row[left], entry[left], sums[left]
    firsts = np.searchsorted(row, np.arange(len(parts)))
    best = np.minimum.reduceat(sums * len(entries) + entry, firsts)
    return best % len(entries), best // len(entries) // scale


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its values in every row, the nearest entries and their distances."""
    vectors = matrix(batch.column("vector"))
    if vectors.shape[1] != codebooks.shape[0] * codebooks.shape[2]:
        raise ValueError(f"vectors of {vectors.shape[1]} components do not fit codebooks for {codebooks.shape[0] * codebooks.shape[2]}")
    for values, entries in zip(np.split(vectors, len(codebooks), axis=1), codebooks):
        yield values, *nearest_entries(values, entries)


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` with every used entry moved to the floor of its parts' mean."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in filter(len, batches):
            for total, (values, nearest, _) in zip(sums, _assigned(batch, codebooks)):
                np.add.at(total, nearest, np.column_stack([values, np.ones(len(values), np.int64)]))
        place = np.flatnonzero(np.repeat(sums[..., -1:] > 0, width + 1, axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in vectors.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, position) for ``vectors`` (vec_id, vector of integers).

    They begin as the parts of the ``entries`` smallest vec_ids (all, if fewer). Each round
    assigns every part to its nearest entry and moves the entries to the floor of their
    parts' mean. The driver only sees sums per entry, whose number is fixed.
    """
    first = [row["vector"] for row in vectors.orderBy("vec_id", "vector").select("vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def encode_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable row of ``embeddings``, and the codebooks.

    ``code`` holds one byte for each part, the index of its entry (at most 256 entries);
    ``error`` is the squared distance between the vector and its entries. Rows whose vector is
    NULL or has a NULL or non-finite component are left out. Repeated rows are returned as
    often as they occur and count as often in the means. All vectors must have the same
    number of components, a multiple of ``parts``; an empty table gives an empty result.
    """
    ship_package(embeddings.sparkSession)
    vectors = stored(integer_vectors(embeddings), "integer-vectors")
    codebooks = fit_codebooks(vectors.select("vec_id", "vector"), parts, entries, rounds)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [(nearest, distance) for _, nearest, distance in _assigned(batch, codebooks)]
            codes = np.column_stack([nearest for nearest, _ in found]).astype(np.uint8)
            errors = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)],
                ["vec_id", "label", "code", "error"],
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encoded, f"vec_id long, label {label}, code binary, error long"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all rows of the same label (NULLs together).

    The codes are stored first, so that they are computed once and the sums' real size decides
    whether they are broadcast.
    """
    codes = stored(codes, "vector-codes")
    sums = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sums, codes["label"].eqNullSafe(sums["of_label"])).drop("of_label")
