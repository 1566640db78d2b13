"""Streaming ingestion: arriving feed files appended with lineage to a bronze table.

The landing folder is read as a file stream with the feed's fixed schema; every
micro-batch is stamped with lineage (its own ingestion time, shared by all its rows)
and appended to the bronze table by the file sink. The sink's commit log and the
checkpoint's offset log together make each delivered row land exactly once: a restart
with the same checkpoint resumes after the last committed batch, and readers of the
table only see files of committed batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.model import ENCOUNTER, SOURCE_SYSTEM, Entity
from carelake.sources.feeds import CSV_OPTIONS


def stream_lineage(stream: DataFrame, prefix: str, system: str = SOURCE_SYSTEM) -> DataFrame:
    """Append the five lineage columns to a file stream.

    ``ingestion_ts`` is the micro-batch's time (one value per batch), ``ingestion_date``
    its date, and ``batch_id`` ``<prefix>_<yyyy-MM-dd>`` of that date.
    """
    ts = F.current_timestamp()
    return stream.select(
        *[F.col(c) for c in stream.columns],
        F.to_date(ts).alias("ingestion_date"),
        ts.alias("ingestion_ts"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(system).alias("source_system"),
        F.concat(F.lit(prefix + "_"), F.date_format(F.to_date(ts), "yyyy-MM-dd")).alias("batch_id"),
    )


def ingest_stream(
    spark: SparkSession,
    entity: Entity,
    landing_dir: str,
    bronze_path: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start appending files arriving in ``landing_dir`` to ``bronze_path``; returns the query.

    With ``available_now`` the query processes every file present, in bounded batches,
    then stops; otherwise it keeps running on ``processing_time``.
    """
    reader = spark.readStream.schema(entity.feed_schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stamped = stream_lineage(reader.load(landing_dir), entity.batch_prefix)
    writer = (
        stamped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", bronze_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_stream_encounters(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Append every encounter file not yet ingested to bronze encounters, then read the table."""
    query = ingest_stream(spark, ENCOUNTER, landing_dir, bronze_path, checkpoint_dir, fmt)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(bronze_path)


BRONZE_ENCOUNTER_SCHEMA = (
    "encounter_id string, patient_id bigint, encounter_timestamp string, encounter_type string, "
    "diagnosis string, doctor_id string, hospital_unit string, status string, ingestion_date date, "
    "ingestion_ts timestamp, source_file string, source_system string, batch_id string"
)


def _as_utc(wall_clock: Column) -> Column:
    """The instant at which UTC clocks show this time, so that no session zone shifts its hour."""
    parts = [f(wall_clock) for f in (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)]
    return F.when(wall_clock.isNotNull(), F.make_timestamp_ltz(*parts, F.lit("UTC")))


def _wall_clock(instant: Column) -> Column:
    """What UTC clocks show at ``instant``, as a time without a zone."""
    seconds = F.unix_seconds(instant).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def stream_unit_hourly(
    spark: SparkSession,
    bronze_path: str,
    out_path: str,
    checkpoint_dir: str,
    delay: str = "2 hours",
    *,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start counting encounters per hospital unit and hour from the streaming bronze table.

    Event time is the encounter's wall-clock time; rows without a valid time are left
    out. The watermark trails the latest event time seen by ``delay``: an hour is written
    once the watermark has passed its end, and a row arriving after the watermark has
    passed its hour is dropped as too late. State holds only the hours not yet final, so
    it stays bounded however long the stream runs. Returns the streaming query.
    """
    from carelake.functions.parsing import strict_timestamp

    events = (
        spark.readStream.schema(BRONZE_ENCOUNTER_SCHEMA)
        .parquet(bronze_path)
        .select("hospital_unit", _as_utc(strict_timestamp("encounter_timestamp")).alias("event_time"))
        .where(F.col("event_time").isNotNull())
    )
    hourly = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"), "hospital_unit")
        .agg(F.count(F.lit(1)).alias("encounters"))
        .select(
            _wall_clock(F.col("window.start")).alias("hour_start"),
            _wall_clock(F.col("window.end")).alias("hour_end"),
            "hospital_unit",
            "encounters",
        )
    )
    writer = (
        hourly.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def unit_hourly_counts(
    spark: SparkSession, bronze_path: str, out_path: str, checkpoint_dir: str, delay: str = "2 hours"
) -> DataFrame:
    """Bring the hourly counts up to date with every bronze file present, then read them."""
    query = stream_unit_hourly(spark, bronze_path, out_path, checkpoint_dir, delay)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(out_path)
