"""Reading the three feeds against their fixed schemas and stamping lineage.

Feeds are read with a declared schema, never an inferred one: columns bind by
position, a field that does not fit its type becomes NULL, short rows are padded with
NULLs and extra fields are dropped. Validation, not the reader, decides what is wrong.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from carelake.model import (
    ENCOUNTER,
    ENTITY_NAMES,
    PATIENT,
    SOURCE_SYSTEM,
    TREATMENT,
    Entity,
)

log = logging.getLogger(__name__)

# Options of the CSV dialect the feeds use: a header row, comma separator,
# double-quote quoting with doubled quotes inside quoted fields, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    strict_header: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read headered CSV files against ``schema``.

    By default header names are skipped and columns bind by position. With
    ``strict_header`` every file's header must name the schema's columns in order
    (case-insensitively); a mismatch fails the read with an error naming it.
    ``multi_line`` allows quoted fields with line breaks, at the cost of reading each
    file in one task.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    reader = reader.option("enforceSchema", "false" if strict_header else "true")
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    *,
    strict_header: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one feed stored as ``csv`` or a self-describing format (Parquet, ORC, JSON)."""
    if fmt == "csv":
        reader = spark.read.schema(schema).options(**{**CSV_OPTIONS, **(options or {})})
        reader = reader.option("enforceSchema", "false" if strict_header else "true")
        return reader.csv(path)
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(path)


def _run_timestamp(run_ts: datetime) -> Column:
    if run_ts.tzinfo is not None:
        return F.lit(run_ts).cast("timestamp")
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def _file_column(df: DataFrame) -> Column:
    try:
        df.select(F.col("_metadata.file_path")).schema
        return F.col("_metadata.file_path")
    except AnalysisException:
        return F.input_file_name()


def stamp_lineage(
    df: DataFrame,
    prefix: str,
    run_ts: datetime,
    *,
    system: str = SOURCE_SYSTEM,
    batch_id: str | None = None,
    source_file: str | Column | None = None,
) -> DataFrame:
    """Append ingestion_date, ingestion_ts, source_file, source_system and batch_id.

    ``run_ts`` is one fixed instant for the whole run, so every action that reads the
    frame sees the same value. ``source_file`` is taken from the file scan's metadata,
    so call this directly on a freshly read feed, before any shuffle.
    ``batch_id`` defaults to ``<prefix>_<yyyy-MM-dd of the run date>``.
    """
    if source_file is None:
        file_col = _file_column(df)
    elif isinstance(source_file, str):
        file_col = F.lit(source_file)
    else:
        file_col = source_file
    batch = batch_id if batch_id is not None else f"{prefix}_{run_ts.strftime('%Y-%m-%d')}"
    return df.select(
        *[F.col(c) for c in df.columns],
        F.lit(run_ts.date()).alias("ingestion_date"),
        _run_timestamp(run_ts).alias("ingestion_ts"),
        file_col.alias("source_file"),
        F.lit(system).alias("source_system"),
        F.lit(batch).alias("batch_id"),
    )


def ingest_feed(
    spark: SparkSession,
    entity: Entity,
    path: str,
    run_ts: datetime,
    fmt: str = "parquet",
    *,
    strict_header: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Load one feed with its fixed schema and stamp lineage; rows are left untouched.

    When an ``observation`` is given, the number of rows loaded is recorded by the
    first action that reads the frame (for example the bronze write), without an
    extra pass over the feed.
    """
    df = stamp_lineage(
        read_feed(spark, path, entity.feed_schema, fmt, strict_header=strict_header),
        entity.batch_prefix,
        run_ts,
    )
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    return df


def report_loaded_rows(df: DataFrame, name: str) -> DataFrame:
    """Log how many rows of ``name`` were loaded, counted by the first action that reads ``df``.

    The count rides along that action (an observation), so reporting costs no extra pass
    over the feed; a background thread logs it once the action has finished.
    """
    observation = Observation(f"loaded_{name}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))

    def wait_and_log() -> None:
        log_loaded_rows({name: observation})

    threading.Thread(target=wait_and_log, name=f"rows-loaded-{name}", daemon=True).start()
    return observed


def ingest_patients(spark: SparkSession, path: str, run_ts: datetime, fmt: str = "parquet") -> DataFrame:
    return report_loaded_rows(ingest_feed(spark, PATIENT, path, run_ts, fmt), PATIENT.name)


def ingest_encounters(spark: SparkSession, path: str, run_ts: datetime, fmt: str = "parquet") -> DataFrame:
    return report_loaded_rows(ingest_feed(spark, ENCOUNTER, path, run_ts, fmt), ENCOUNTER.name)


def ingest_treatments(spark: SparkSession, path: str, run_ts: datetime, fmt: str = "parquet") -> DataFrame:
    return report_loaded_rows(ingest_feed(spark, TREATMENT, path, run_ts, fmt), TREATMENT.name)


def ingest_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed (dataset, rows), every delivered row counted, in one job."""
    parts = [
        df.select(F.lit(1).alias("_one")).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("dataset"), F.col("rows"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_loaded_rows(observations: Mapping[str, Observation]) -> dict[str, int]:
    """Read and log the row counts recorded by ingest observations."""
    counts = {}
    for name in ENTITY_NAMES:
        if name not in observations:
            continue
        try:
            counts[name] = int(observations[name].get.get("rows", 0))
        except Py4JJavaError as error:
            # The scan of an empty feed reports no metrics, which fails an assertion of Spark's.
            if error.java_exception.getClass().getSimpleName() != "AssertionError":
                raise
            counts[name] = 0
        log.info("loaded %d rows from the %s feed", counts[name], name)
    return counts
