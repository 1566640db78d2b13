"""Streaming ingestion: each delivered row lands exactly once across restarts.

The encounter rows below are made up for the test.
"""

from __future__ import annotations

import datetime

from carelake.model import ENCOUNTER_FEED_SCHEMA
from carelake.streaming.ingest import ingest_stream_encounters


def _rows(start, n):
    return [
        (f"ENC{start + i:08d}", 1001 + i % 3, "2025-01-02 03:04:05", "OUTPATIENT", "Asthma", "DR100", "GENERAL",
         "COMPLETED")
        for i in range(n)
    ]


def test_stream_appends_each_file_once_across_restarts(spark, tmp_root):
    landing, bronze, checkpoint = f"{tmp_root}/landing", f"{tmp_root}/bronze", f"{tmp_root}/checkpoint"
    first = _rows(0, 20) + _rows(0, 1)  # one record delivered twice
    spark.createDataFrame(first, ENCOUNTER_FEED_SCHEMA).write.mode("append").parquet(landing)
    out = ingest_stream_encounters(spark, landing, bronze, checkpoint)
    assert out.count() == 21
    again = ingest_stream_encounters(spark, landing, bronze, checkpoint)
    assert again.count() == 21
    spark.createDataFrame(_rows(100, 7), ENCOUNTER_FEED_SCHEMA).write.mode("append").parquet(landing)
    final = ingest_stream_encounters(spark, landing, bronze, checkpoint)
    rows = final.collect()
    assert len(rows) == 28
    ids = [r.encounter_id for r in rows]
    assert ids.count("ENC00000000") == 2 and len(set(ids)) == 27
    for r in rows:
        assert r.source_system == "faker_healthcare"
        assert r.batch_id == "encounter_" + r.ingestion_date.isoformat()
        assert r.source_file and isinstance(r.ingestion_ts, datetime.datetime)
    assert final.columns[-5:] == ["ingestion_date", "ingestion_ts", "source_file", "source_system", "batch_id"]


def test_stream_reads_csv_landing_files(spark, tmp_root):
    from carelake.model import ENCOUNTER
    from carelake.sources.sinks import write_table
    from carelake.streaming.ingest import ingest_stream

    landing, bronze, checkpoint = f"{tmp_root}/landing", f"{tmp_root}/bronze", f"{tmp_root}/checkpoint"
    rows = _rows(0, 5) + [("ENC00000099", None, "", "Out-Patient", "note, with comma", None, " GENERAL", None)]
    write_table(spark.createDataFrame(rows, ENCOUNTER_FEED_SCHEMA), landing, "csv", "append")
    query = ingest_stream(spark, ENCOUNTER, landing, bronze, checkpoint, fmt="csv")
    query.awaitTermination()
    out = {r.encounter_id: r for r in spark.read.parquet(bronze).collect()}
    assert len(out) == 6
    odd = out["ENC00000099"]
    assert odd.patient_id is None and odd.diagnosis == "note, with comma" and odd.hospital_unit == " GENERAL"


def test_hourly_counts_close_hours_behind_the_watermark(spark, tmp_root):
    from carelake.streaming.ingest import ingest_stream_encounters, unit_hourly_counts

    landing, bronze = f"{tmp_root}/landing", f"{tmp_root}/bronze"

    def deliver(times):
        rows = [(f"ENC{t.replace(':', '').replace(' ', '').replace('-', '')}", 1001, t, "OUTPATIENT", "Asthma",
                 "DR100", "GENERAL", "COMPLETED") for t in times]
        spark.createDataFrame(rows, ENCOUNTER_FEED_SCHEMA).write.mode("append").parquet(landing)
        ingest_stream_encounters(spark, landing, bronze, f"{tmp_root}/ck_bronze")
        return unit_hourly_counts(spark, bronze, f"{tmp_root}/hourly", f"{tmp_root}/ck_hourly")

    first = deliver([f"2025-01-01 {h:02d}:10:00" for h in range(10)])
    # Latest time 09:10, so the watermark is 07:10: hours ending by then are final.
    assert sorted((r.hour_start.hour, r.encounters) for r in first.collect()) == [(h, 1) for h in range(7)]
    # 03:30 arrives after hour 03 was final and is dropped; 08:20 joins an open hour;
    # 12:00 moves the watermark to 10:00, closing hours 07 to 09.
    final = deliver(["2025-01-01 03:30:00", "2025-01-01 08:20:00", "2025-01-01 12:00:00"])
    got = sorted((r.hour_start.hour, r.hospital_unit, r.encounters) for r in final.collect())
    assert got == [(h, "GENERAL", 2 if h == 8 else 1) for h in range(10)]
    assert {r.hour_end - r.hour_start for r in final.collect()} == {datetime.timedelta(hours=1)}


def test_hours_do_not_shift_with_daylight_saving(spark):
    from pyspark.sql import functions as F

    from carelake.streaming.ingest import _as_utc, _wall_clock

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        time = F.lit("2025-03-09 02:10:00").cast("timestamp_ntz")
        row = spark.range(1).select(_wall_clock(_as_utc(time)).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2025-03-09 02:10:00"
