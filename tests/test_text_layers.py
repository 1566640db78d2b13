"""Layers stored as CSV or JSON hold the same rows, values and types as Parquet ones.

The odd values below are made up for the test.
"""

from __future__ import annotations

import datetime
import json
import math
from pathlib import Path

import pytest
from carelake.plans import pipeline
from carelake.sources.sinks import read_table, write_table
from tests.golden import write_feeds

RUN_TS = datetime.datetime(2026, 1, 2, 3, 4, 5)
TEXTS = [None, "", " ", ' padded "quotes", commas ', "back\\slash\\", '\\"', "two\nlines\r\nand\rmore", "\ttab", "é \U0001f600  ", "NaN", "null", "\\N", "#note", '"', ",", "'"]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_every_value_comes_back(spark, tmp_root, fmt):
    numbers = [0.1, 1 / 3, 1e-310, 1.7976931348623157e308, -0.0, math.nan, math.inf, -math.inf, None, 123456789.123456789]
    time = datetime.datetime(2025, 3, 30, 2, 30, 0, 123456)
    rows = [(t, numbers[i % len(numbers)], 2**62 + i, datetime.date(1900, 1, 1 + i), time, i % 2 == 0) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame([*rows, (None,) * 6], "t string, x double, n long, d date, at timestamp_ntz, yes boolean")
    for frame, place in ((df, "all"), (df.select("t"), "one")):
        write_table(frame, f"{tmp_root}/{place}", fmt)
        got = read_table(spark, f"{tmp_root}/{place}", fmt, frame.schema)
        assert got.dtypes == frame.dtypes
        assert sorted(map(repr, got.collect())) == sorted(map(repr, frame.collect()))


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_a_run_keeps_types_in_text_layers(spark, tmp_root, fmt):
    config = write_feeds(tmp_root)
    with open(config) as file:
        settings = json.load(file) | {"local_output_format": fmt}
    with open(config, "w") as file:
        json.dump(settings, file)
    pipeline.run_one_shot(spark, config, run_ts=RUN_TS)
    run = pipeline.settings_from_config(config, run_ts=RUN_TS)
    fact = pipeline._read(spark, run, "gold", ["gold_fact_treatments"])["gold_fact_treatments"]
    assert dict(fact.dtypes)["is_billable"] == "boolean" and dict(fact.dtypes)["procedure_date"] == "date"
    assert fact.count() == 7
