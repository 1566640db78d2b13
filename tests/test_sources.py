"""Feed readers, lineage, profiles and sinks on small files built by the tests.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from carelake.model import ENCOUNTER, PATIENT_FEED_SCHEMA, TREATMENT_FEED_SCHEMA
from carelake.sources import feeds, profiles, sinks

RUN_TS = datetime.datetime(2026, 1, 2, 3, 4, 5)

ODD_CSV = (
    "id,first,last,gender,dob,email,phone,insurance,registered\n"
    '1001,Ana," Li",F,2000-01-01,a@example.org,555,PRIVATE,2022-01-01\n'
    '1002,"Ruiz, Jr","He said ""hi""",M,,,,,\n'
    "abc,Bad,Id,F,x,y,z,w,v\n"
    "1004,Short\n"
    "1005,Extra,Fields,F,a,b,c,d,e,f,g\n"
    '1006,Ñandú,"",f ,1985-1-5,,,, \n'
    f"1007,Long,{'x' * 600},M,1,2,3,4,5\n"
)


@pytest.fixture()
def odd_csv(tmp_root):
    path = f"{tmp_root}/patients.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(ODD_CSV)
    return path


def test_scan_binds_by_position_and_nulls_bad_fields(spark, odd_csv):
    rows = {r.patient_id: r for r in feeds.scan_csv(spark, odd_csv, PATIENT_FEED_SCHEMA).collect()}
    assert len(rows) == 7 and None in rows
    assert rows[1001].last_name == " Li"
    assert rows[1002].first_name == "Ruiz, Jr" and rows[1002].last_name == 'He said "hi"'
    assert rows[1002].date_of_birth is None
    assert rows[None].first_name == "Bad"
    assert rows[1004].first_name == "Short" and rows[1004].last_name is None
    assert rows[1005].registration_date == "e"
    assert rows[1006].first_name == "Ñandú" and rows[1006].last_name is None and rows[1006].gender == "f "
    assert len(rows[1007].last_name) == 600


def test_strict_scan_refuses_a_wrong_header(spark, odd_csv, tmp_root):
    with pytest.raises(Exception, match="header"):
        feeds.scan_csv(spark, odd_csv, PATIENT_FEED_SCHEMA, strict_header=True).collect()
    good = f"{tmp_root}/good.csv"
    header = ",".join(f.name.upper() for f in PATIENT_FEED_SCHEMA.fields)
    with open(good, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ODD_CSV.split("\n", 1)[1])
    strict = feeds.scan_csv(spark, good, PATIENT_FEED_SCHEMA, strict_header=True).collect()
    loose = feeds.scan_csv(spark, good, PATIENT_FEED_SCHEMA).collect()
    assert sorted(map(repr, strict)) == sorted(map(repr, loose))
    short = f"{tmp_root}/short.csv"
    with open(short, "w", encoding="utf-8") as fh:
        fh.write("patient_id,first_name\n1,a\n")
    with pytest.raises(Exception):
        feeds.scan_csv(spark, short, PATIENT_FEED_SCHEMA, strict_header=True).collect()


def test_lineage_is_fixed_per_run(spark, odd_csv):
    df = feeds.stamp_lineage(feeds.scan_csv(spark, odd_csv, PATIENT_FEED_SCHEMA), "patient", RUN_TS)
    first, second = df.collect(), df.collect()
    assert first == second
    assert df.columns[-5:] == ["ingestion_date", "ingestion_ts", "source_file", "source_system", "batch_id"]
    for r in first:
        assert r.ingestion_ts == RUN_TS and r.ingestion_date == datetime.date(2026, 1, 2)
        assert r.batch_id == "patient_2026-01-02" and r.source_system == "faker_healthcare"
        assert r.source_file.endswith("patients.csv")
    custom = feeds.stamp_lineage(feeds.scan_csv(spark, odd_csv, PATIENT_FEED_SCHEMA), "patient", RUN_TS,
                                 batch_id="replay-7")
    assert {r.batch_id for r in custom.collect()} == {"replay-7"}


def _treatments(spark):
    rows = [
        ("T1", "E1", "MRI", datetime.date(2025, 1, 1), 10.5, "COMPLETED"),
        ("T2", None, None, None, None, None),
        ("T3", "E1", "MRI", datetime.date(2025, 1, 2), float("nan"), "x"),
        ("T4", "E2", "X" * 5000, datetime.date(2025, 1, 3), -0.0, " CANCELLED"),
        ("T4", "E2", "X" * 5000, datetime.date(2025, 1, 3), -0.0, " CANCELLED"),
    ]
    return spark.createDataFrame(rows, TREATMENT_FEED_SCHEMA)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else (repr(v) if isinstance(v, float) else v)
                 for v in row)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_write_table_round_trip(spark, tmp_root, fmt):
    df = _treatments(spark)
    path = f"{tmp_root}/t_{fmt}"
    sinks.write_table(df, path, fmt)
    sinks.write_table(df, path, fmt)
    back = sinks.read_table(spark, path, fmt, df.schema)
    assert back.schema == df.schema
    assert sorted(map(_key, back.collect())) == sorted(map(_key, df.collect()))
    sinks.write_table(df, path, fmt, "append")
    assert sinks.read_table(spark, path, fmt).count() == 10


def test_csv_round_trip_keeps_blanks(spark, tmp_root):
    df = _treatments(spark).where(F.col("cost").isNull() | (F.col("cost") > 0))
    sinks.write_table(df, f"{tmp_root}/csv", "csv")
    back = sinks.read_table(spark, f"{tmp_root}/csv", "csv", df.schema).collect()
    assert sorted(map(_key, back)) == sorted(map(_key, df.collect()))


def test_overwrite_partitions_keeps_other_partitions(spark, tmp_root):
    rows = [("E1", "A", 1), ("E2", "A", 2), ("E3", "B", 3), ("E4", None, 4)]
    df = spark.createDataFrame(rows, "id string, unit string, v int")
    path = f"{tmp_root}/parts"
    sinks.write_table(df, path, partition_by=["unit"])
    sinks.overwrite_partitions(df.where("id = 'E1'").withColumn("v", F.lit(9)), path, ["unit"])
    back = sorted((tuple(r) for r in sinks.read_table(spark, path, "parquet", df.schema).collect()), key=repr)
    assert back == sorted([("E1", "A", 9), ("E3", "B", 3), ("E4", None, 4)], key=repr)


def test_storage_profiles():
    config = {
        "local_raw_patients": "/data/p.csv",
        "local_raw_encounters": "/data/e.parquet",
        "local_raw_treatments": "/data/t.csv",
        "local_output_path": "/out/",
        "s3_raw_patients": "s3a://bucket/raw/patients.csv",
    }
    p = profiles.resolve_profile(config, "LOCAL")
    assert p.raw_format == {"patients": "csv", "encounters": "parquet", "treatments": "csv"}
    assert p.output_root == "/out" and p.output_format == "parquet" and p.write_mode == "overwrite"
    with pytest.raises(profiles.ConfigError):
        profiles.resolve_profile(config, "cloud")
    with pytest.raises(KeyError, match="s3_raw_encounters"):
        profiles.resolve_profile(config, "s3")
    rows = profiles.profile_locations(p, {"bronze": ["bronze_patients"]})
    assert ("local", "bronze", "bronze_patients", "/out/bronze/bronze_patients") in rows


def test_ingest_row_counts(spark, odd_csv):
    df = feeds.scan_csv(spark, odd_csv, PATIENT_FEED_SCHEMA)
    counts = {r.dataset: r.rows for r in feeds.ingest_row_counts({"patients": df, "again": df.union(df)}).collect()}
    assert counts == {"patients": 7, "again": 14}


def test_ingest_keeps_every_row_untouched(spark, data_dir):
    source = f"{data_dir}/odd/encounters.parquet"
    raw = spark.read.parquet(source)
    df = feeds.ingest_feed(spark, ENCOUNTER, source, RUN_TS)
    assert df.count() == raw.count()
    assert sorted(map(repr, df.select(*raw.columns).collect())) == sorted(map(repr, raw.collect()))


def test_ingest_reports_rows_loaded_without_an_extra_pass(spark, data_dir, caplog):
    import logging
    import time

    caplog.set_level(logging.INFO, logger="carelake.sources.feeds")
    df = feeds.ingest_patients(spark, f"{data_dir}/sf0.001/patients.parquet", RUN_TS)
    n = len(df.collect())
    for _ in range(50):
        if any(f"loaded {n} rows from the patients feed" in m for m in caplog.messages):
            break
        time.sleep(0.1)
    assert any(f"loaded {n} rows from the patients feed" in m for m in caplog.messages)


def test_storage_profile_query_locates_feeds_and_layers(spark, data_dir):
    from carelake.plans import catalog

    source = f"{data_dir}/sf0.001"
    rows = catalog.storage_profiles(spark, source).collect()
    places = {(r.profile, r.kind, r.dataset): r for r in rows}
    assert len(places) == len(rows) == 3 * (3 + 3 + 3 + 10)
    for name in ("patients", "encounters", "treatments"):
        local = places["local", "feed", name]
        assert local.location.endswith(f"{name}.parquet")
        assert local.rows == spark.read.parquet(f"{source}/{name}.parquet").count()
        assert places["s3", "silver", f"silver_{name}"].location == f"s3a://carelake/silver/silver_{name}"
        assert places["container", "feed", name].rows is None
