"""Token files in shuffled planes: compact storage of token ids in document order.

Ids are grouped into blocks of fixed size. Each block is transposed, so that all lowest
bytes (or bits) stand together, then all second lowest, and so on; each plane of a chunk of
blocks is compressed on its own with zstandard. High planes are almost constant and nearly
vanish.

The files are Parquet: one row per chunk with its planes and the index of its documents. So
Spark commits them as a whole, on any file system, and a lost task leaves nothing behind.
``shards`` beside them holds the position of each shard's first id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.storage import ship_package
from carelake.llm.tokens import batch_encoder

BLOCK_IDS = 4096
CHUNK_IDS = 1 << 18
CHUNKS = (
    "shard int, chunk int, start_in_shard long, n_ids long, plane_bits int, block_ids int, "
    "doc_ids array<long>, lengths array<long>, planes array<binary>"
)


def to_planes(ids: np.ndarray, plane_bits: int = 8, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """The compressed planes of uint32 ``ids``, whose last block is filled up with zeros."""
    blocks = np.zeros((-(-len(ids) // block_ids), block_ids), "<u4")
    blocks.reshape(-1)[: len(ids)] = ids
    cells = blocks.view(np.uint8).reshape(len(blocks), block_ids, 4)
    if plane_bits == 1:
        cells = np.unpackbits(cells, axis=2, bitorder="little")
    planes = np.ascontiguousarray(cells.transpose(2, 0, 1))
    if plane_bits == 1:
        planes = np.packbits(planes, axis=2, bitorder="little")
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int = 8, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The uint32 ids that ``to_planes`` was given."""
    unpacker = zstandard.ZstdDecompressor()
    cells = np.stack([np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes])
    if plane_bits == 1:
        cells = np.unpackbits(cells.reshape(32, -1, block_ids // 8), axis=2, bitorder="little").reshape(32, -1)
        cells = np.packbits(cells, axis=0, bitorder="little")
    return np.ascontiguousarray(cells.T).view("<u4").reshape(-1)[:n_ids]


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, plane_bits: int = 8, partitions: int | None = None
) -> None:
    """Write the token ids of all ``documents`` under ``folder``, in ascending ``doc_id`` order.

    Each text's ids are followed by ``end_id``; a NULL text counts as empty. NULL doc_ids
    come first; repeated ones stay separate documents, in the order of their texts. A chunk
    holds whole documents, so each can be read alone.
    """
    spark = documents.sparkSession
    encoded = batch_encoder(spark, tokenizer_path, end_id)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes]] = []
        shard = chunk = size = start = 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(i for _, i in held), "<u4")
            row = (shard, chunk, start, len(ids), plane_bits, BLOCK_IDS, [d for d, _ in held], [len(i) // 4 for _, i in held])
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, [*row, to_planes(ids, plane_bits)]))], schema)

        for batch in encoded(batches):
            for shard, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                held.append((doc_id, ids))
                size += len(ids) // 4
                if size >= CHUNK_IDS:
                    yield close()
                    held, chunk, start, size = [], chunk + 1, start + size, 0
        if held:
            yield close()

    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    schema = pa.schema(list(zip([c.strip().split(" ")[0] for c in CHUNKS.split(", ")], kinds)))
    numbered = rows.select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    numbered.mapInArrow(chunks, CHUNKS).write.option("compression", "uncompressed").parquet(f"{folder}/chunks")

    sizes = spark.read.parquet(f"{folder}/chunks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    sizes.withColumn("shard_start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document; ``start`` counts the ids of all before it."""
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                c = batch.slice(row, 1).to_pylist()[0]
                ids = from_planes(c["planes"], c["n_ids"], c["plane_bits"], c["block_ids"]).tobytes()
                ends = np.cumsum([0, *c["lengths"]])
                starts = ends[:-1] + c["start_in_shard"] + c["shard_start"]
                parts = [ids[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(parts, pa.binary())], ["doc_id", "start", "ids"]
                )

    shards = spark.read.parquet(f"{folder}/shards").select("shard", "shard_start")
    chunks = spark.read.parquet(f"{folder}/chunks").join(F.broadcast(shards), "shard")  # a number for each shard
    return chunks.mapInArrow(documents, "doc_id long, start long, ids binary")
