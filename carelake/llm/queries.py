"""The operators applied to the tables of one folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import decontamination, language, line_dedup, lm_scoring, minhash_dedup, packing, phrase_fingerprints, simhash_dedup, site_style, token_planes, tokens, vector_codes
from carelake.runtime import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: position, size and checksum of each."""
    folder = scratch_folder(spark, "token-files")
    token_planes.write_token_files(_table(spark, sf_dir, "documents"), folder, tokens.tokenizer_file(), end_id=2)
    return token_planes.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier one holds, exactly or nearly."""
    return line_dedup.drop_repeated_lines(_table(spark, sf_dir, "documents")).select("doc_id", "text", "lines_removed")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with each benchmark item that it holds, and where."""
    return decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 2,048 tokens."""
    ids = tokens.token_ids(_table(spark, sf_dir, "documents"), tokens.tokenizer_file(), end_id=1)
    pieces = packing.cut_windows(ids).withColumn("ids_crc32", F.crc32("ids"))
    return packing.pack(pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit(documents.where(~held_out), F.xxhash64("doc_id"))
    return language.predict(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return site_style.main_texts(_table(spark, sf_dir, "pages"))


def text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they are."""
    return phrase_fingerprints.compare_with_edits(_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more each document resembles those labelled as good than the corpus."""
    good = _table(spark, sf_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    # Sorting both sides needs room in proportion to the texts at any size.
    documents = _table(spark, sf_dir, "documents").join(good.hint("merge"), "doc_id", "left")
    return lm_scoring.score_documents(documents, F.col("good"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and its group of near copies."""
    found = simhash_dedup.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, in hexadecimal, with what the code loses."""
    codes, codebooks = vector_codes.encode_vectors(_table(spark, sf_dir, "embeddings"))
    return vector_codes.with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of documents with mostly the same shingles, and which one is kept."""
    return minhash_dedup.similar_documents(_table(spark, sf_dir, "documents"))
