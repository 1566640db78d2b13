"""Hourly counts of arriving encounters that keep the rows arriving too late to be counted.

Deliveries are told apart by ``delivery_date``. When one arrives, every clock hour that ended
at or before the latest time in all earlier deliveries, less a delay, is closed. Rows of closed
hours are stored in full for a later batch run; all others are counted.

Each micro-batch overwrites folders of its own number: the late rows, the counts, and the
latest time of each delivery, from which later batches tell the closed hours. A batch that is
repeated after a stop thus replaces what it wrote before, and no row is lost or kept twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.parsing import strict_timestamp
from carelake.model import ENCOUNTER_FEED_SCHEMA
from carelake.runtime import path_exists
from carelake.sources.sinks import write_table

DELIVERY_SCHEMA = StructType([*ENCOUNTER_FEED_SCHEMA.fields]).add("delivery_date", "date").add("record_no", "long")
LATE_SCHEMA = StructType([*DELIVERY_SCHEMA.fields]).add("event_time", "timestamp_ntz").add("batch", "long")
COUNTS_SCHEMA = "hospital_unit string, hour_start timestamp_ntz, encounters long, batch long"
LATEST_SCHEMA = "delivery_date date, latest timestamp_ntz, batch long"


def _hour_start(time: Column) -> Column:
    """The clock hour of a time without a zone."""
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.second(time).cast("decimal(18,6)"))


def _parts(spark: SparkSession, out: str, table: str, schema: StructType | str) -> DataFrame:
    path = f"{out}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def closed_until(latest: dict, dates: list, delay: timedelta) -> list[tuple]:
    """(date, time) for each of ``dates``: hours that ended by that time were closed when it arrived.

    The time is None while no earlier delivery has brought one.
    """
    bounds = []
    for date in dates:
        earlier = [time for other, time in latest.items() if other < date]
        bounds.append((date, max(earlier) - delay if earlier else None))
    return bounds


def count_with_late_rows(spark: SparkSession, deliveries: str, out: str, checkpoint: str, delay: timedelta = timedelta(hours=2), *, files_per_batch: int | None = None) -> None:
    """Process every delivered file under ``deliveries`` that has not been processed yet.

    Rows without a valid time are left out. Files of one ``delivery_date`` must have arrived
    together, and dates in order; one micro-batch may hold several.
    """

    def process(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        timed = batch.withColumn("event_time", strict_timestamp("encounter_timestamp")).where("event_time IS NOT NULL")
        latest = timed.groupBy("delivery_date").agg(F.max("event_time").alias("latest"))
        write_table(latest, f"{out}/latest/batch={number}")
        # One row for each delivery so far.
        times = {r["delivery_date"]: r["latest"] for r in _parts(session, out, "latest", LATEST_SCHEMA).where(F.col("batch") <= number).orderBy("latest").collect()}
        here = [r["delivery_date"] for r in session.read.parquet(f"{out}/latest/batch={number}").collect()]
        bounds = session.createDataFrame(closed_until(times, here, delay), "delivery_date date, closed_until timestamp_ntz")
        marked = timed.join(F.broadcast(bounds), "delivery_date").withColumn("hour_start", _hour_start(F.col("event_time")))
        is_late = F.coalesce(F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= F.col("closed_until"), F.lit(False))
        write_table(marked.where(is_late).drop("closed_until", "hour_start"), f"{out}/late/batch={number}")
        write_table(marked.where(~is_late).groupBy("hospital_unit", "hour_start").agg(F.count("*").alias("encounters")), f"{out}/counts/batch={number}")

    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = reader.parquet(deliveries).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every row that arrived after its hour was closed, in full, ready to be run again."""
    return _parts(spark, out, "late", LATE_SCHEMA).drop("batch")


def hourly_counts(spark: SparkSession, out: str, delay: timedelta = timedelta(hours=2)) -> DataFrame:
    """(hospital_unit, hour_start, encounters, is_closed): rows counted for each unit and hour."""
    latest = _parts(spark, out, "latest", LATEST_SCHEMA).agg(F.max("latest") - F.lit(delay)).first()[0]
    closed = F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(latest).cast("timestamp_ntz")
    counts = _parts(spark, out, "counts", COUNTS_SCHEMA).groupBy("hospital_unit", "hour_start").agg(F.sum("encounters").alias("encounters"))
    return counts.withColumn("is_closed", closed)


def late_by_unit_and_day(late: DataFrame) -> DataFrame:
    """Late rows for each hospital unit and calendar day of their time."""
    return late.groupBy("hospital_unit", F.to_date("event_time").alias("day")).agg(F.count("*").alias("late_rows"))
