"""Strict parsing of text dates and times, including odd spellings."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from carelake.functions.parsing import strict_date, strict_timestamp


def test_strict_date(spark):
    cases = {
        "2024-01-05": datetime.date(2024, 1, 5),
        "2024-02-29": datetime.date(2024, 2, 29),
        "1985-1-5": None,
        "03/04/1977": None,
        "19800229": None,
        "2022-02-29": None,
        "2024/02/30": None,
        "unknown": None,
        "N/A": None,
        "": None,
        " 2024-01-05": None,
        "2024-01-05 ": None,
        "2099-12-31": datetime.date(2099, 12, 31),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.d for r in df.select("s", strict_date("s").alias("d")).collect()}
    assert got == {**cases, None: None}


def test_strict_timestamp_is_wall_clock(spark):
    cases = {
        "2025-01-02 03:04:05": datetime.datetime(2025, 1, 2, 3, 4, 5),
        "2025-03-09 02:30:00": datetime.datetime(2025, 3, 9, 2, 30),
        "2025-01-02T03:04:05": None,
        "2025-01-02": None,
        "2025-1-2 03:04:05": None,
        "2025-01-02 3:04:05": None,
        "2025-01-02 24:00:00": None,
        "2025-01-02 10:00:60": None,
        "2025-02-30 10:00:00": None,
        "14/07/2025 09:15": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    typed = df.select("s", strict_timestamp("s").alias("t"))
    assert typed.schema["t"].dataType.typeName() == "timestamp_ntz"
    assert {r.s: r.t for r in typed.collect()} == {**cases, None: None}


def _expected_date(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return datetime.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def _expected_timestamp(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime.datetime(int(text[:4]), int(text[5:7]), int(text[8:10]),
                                 int(text[11:13]), int(text[14:16]), int(text[17:19]))
    except ValueError:
        return None


def _near_miss_texts():
    from hypothesis import strategies as st

    digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
    sep = st.sampled_from(["-", "/", " ", ":", "T", ""])
    date_like = st.builds(lambda y, a, m, b, d: f"{y}{a}{m}{b}{d}", st.integers(1, 9999).map(lambda y: f"{y:04d}"),
                          sep, digits, sep, digits)
    time_like = st.builds(lambda d, s, h, m, x: f"{d}{s}{h}:{m}:{x}", date_like, sep, digits, digits, digits)
    return st.lists(st.one_of(date_like, time_like, st.text(max_size=25)), min_size=20, max_size=120)


def test_strict_parsing_agrees_with_python_calendar(spark):
    from hypothesis import given, settings

    @settings(max_examples=15, deadline=None)
    @given(_near_miss_texts())
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        rows = df.select("s", strict_date("s").alias("d"), strict_timestamp("s").alias("t")).collect()
        for r in rows:
            assert r.d == _expected_date(r.s), r.s
            assert r.t == _expected_timestamp(r.s), r.s

    check()


def test_a_trailing_line_break_is_not_a_time(spark):
    row = spark.range(1).select(strict_date(F.lit("2025-01-02\n")), strict_timestamp(F.lit("2025-01-02 03:04:05\n"))).first()
    assert tuple(row) == (None, None)
