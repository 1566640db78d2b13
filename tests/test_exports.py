"""Late rows, published copies, claims and releases against plain row-by-row versions.

The deliveries, claims and patients in these tests are made up.
"""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.plans import exports
from carelake.sources.profiles import ConfigError
from carelake.streaming import late
from tests.helpers import bag

HOURS = datetime.timedelta(hours=1)


def times_of(rows):
    """(row, time) of the rows whose text is a valid time."""
    for row in rows:
        text = row["encounter_timestamp"] or ""
        try:
            time = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        if time.strftime("%Y-%m-%d %H:%M:%S") == text:
            yield row, time


def plain_late(rows):
    """Late rows by unit and day, one delivery after the other."""
    found, latest, counted = Counter(), None, 0
    for date in sorted({r["delivery_date"] for r in rows}):
        arrived = list(times_of(r for r in rows if r["delivery_date"] == date))
        for row, time in arrived:
            end = time.replace(minute=0, second=0) + HOURS
            if latest and end <= latest - 2 * HOURS:
                found[(row["hospital_unit"], time.date())] += 1
            else:
                counted += 1
        latest = max([t for _, t in arrived] + ([latest] if latest else []), default=None)
    return found, counted


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_rows_survive_restarts_and_repeated_batches(spark, data_dir, tmp_root, scale):
    table = spark.read.parquet(f"{data_dir}/{scale}/encounter_deliveries.parquet")
    place = (spark, f"{tmp_root}/landing", f"{tmp_root}/out", f"{tmp_root}/checkpoint")
    dates = sorted(r[0] for r in table.select("delivery_date").distinct().collect())
    for wave in (dates[:1], dates[1:3], dates[3:]):  # waves of one and of several deliveries
        table.where(F.col("delivery_date").isin(wave)).coalesce(1).write.mode("append").parquet(place[1])
        late.count_with_late_rows(*place)
    # Without its last commit, the stream repeats the last wave.
    os.remove(f"{tmp_root}/checkpoint/commits/2")
    if os.path.exists(f"{tmp_root}/checkpoint/commits/.2.crc"):
        os.remove(f"{tmp_root}/checkpoint/commits/.2.crc")
    late.count_with_late_rows(*place)
    found, counted = plain_late(table.collect())
    assert found
    stored = late.late_rows(spark, place[2])
    assert {(r.hospital_unit, r.day): r.late_rows for r in late.late_by_unit_and_day(stored).collect()} == found
    assert set(table.columns) < set(stored.columns)
    hours = late.hourly_counts(spark, place[2])
    assert hours.agg(F.sum("encounters")).first()[0] == counted
    assert {r[0] for r in hours.select("is_closed").distinct().collect()} == {True, False}


def test_no_row_is_late_before_a_time_has_arrived(spark, tmp_root):
    assert late.late_rows(spark, f"{tmp_root}/nothing").count() == 0
    day = datetime.date(2026, 1, 1)
    bounds = late.closed_until({day: datetime.datetime(2026, 1, 1, 9)}, [day, day + datetime.timedelta(1)], 2 * HOURS)
    assert bounds == [(day, None), (day + datetime.timedelta(1), datetime.datetime(2026, 1, 1, 7))]


def test_published_copies_equal_the_originals(spark, tmp_root):
    table = spark.createDataFrame([(1, float("nan"), " é"), (None, -0.0, "")], "id long, cost double, name string")
    config = {"s3_output_path": f"{tmp_root}/s3", "doc_airflow_output_path": f"{tmp_root}/mount/"}
    for _ in range(2):  # the second copy replaces the first
        got = exports.publish(spark, {"gold_costs": table, "silver_none": table.limit(0)}, config, ["s3", "doc_airflow"])
    assert bag(got.collect()) == bag([(p, n, r) for p in ("s3", "doc_airflow") for n, r in (("gold_costs", 2), ("silver_none", 0))])
    assert bag(spark.read.parquet(f"{tmp_root}/mount/gold/gold_costs").collect()) == bag(table.collect())


def test_nothing_is_published_with_a_wrong_configuration(spark, tmp_root):
    table = {"gold_costs": spark.range(3)}
    config = {"local_output_path": f"{tmp_root}/local"}
    with pytest.raises(ConfigError):
        exports.publish(spark, table, config, ["local", "cloud"])
    with pytest.raises(KeyError, match="s3_output_path"):
        exports.publish(spark, table, config, ["local", "s3"])
    with pytest.raises(ValueError, match="share"):
        exports.publish(spark, table, config | {"s3_output_path": f"{tmp_root}/local/"}, ["local", "s3"])
    assert not os.listdir(tmp_root)


PATIENTS = "patient_id long, first_name string, last_name string, gender string, date_of_birth date, insurance_type string, registration_date date"
BORN = datetime.date(1936, 1, 1)


def test_claims_are_stored_apart_for_each_exact_type(spark, tmp_root):
    types = ["PRIVATE", "private", "", " PRIVATE", "a/b=ü", "UNKNOWN"]
    patients = spark.createDataFrame([(i, "A", "B", "F", BORN, t, None) for i, t in enumerate(types)], PATIENTS)
    costs = [10.5, None, float("nan"), 0.0, -1.0]
    rows = [(f"T{i}-{at}", f"E{i}", i, "U", "Asthma", "MRI", BORN, c, "COMPLETED", True) for i in range(len(types)) for at, c in enumerate(costs)]
    rows += [("T-x", "E0", 0, "U", "Asthma", "MRI", BORN, 5.0, "CANCELLED", False), ("T-y", "E0", 0, "U", "Asthma", "MRI", BORN, 5.0, None, None)]
    facts = spark.createDataFrame(rows, "treatment_id string, encounter_id string, patient_id long, hospital_unit string, diagnosis string, procedure_name string, procedure_date date, cost double, status string, is_billable boolean")
    for _ in range(2):
        claims = exports.export_claims(facts, patients, tmp_root)
    assert claims.columns == exports.CLAIM_COLUMNS
    assert sorted((r.treatment_id, r.insurance_type, r.cost) for r in claims.collect()) == [(f"T{i}-0", t, 10.5) for i, t in enumerate(types)]
    assert len([f for f in os.listdir(f"{tmp_root}/claims") if f.startswith("insurer=")]) == len(types)
    assert spark.read.parquet(f"{tmp_root}/unbillable").count() == 4 * len(types)


def test_released_encounters_name_no_patient(spark, tmp_root):
    as_of = datetime.date(2026, 1, 1)
    births = [BORN, datetime.date(1935, 6, 1), datetime.date(2000, 1, 2), as_of, datetime.date(2026, 1, 2), None]
    patients = spark.createDataFrame([(i, "A", "B", "F", b, "PRIVATE", None) for i, b in enumerate(births)], PATIENTS)
    notes = ["Asthma", " covid-19 ", "lives at 5 Elm St", None, "ASTHMA", "Diabetes"]
    time = datetime.datetime(2025, 12, 31, 23, 59)
    rows = [(f"E{i}-{n}", i, "DR1", "U", "INPATIENT", notes[i], time, "COMPLETED") for i in range(6) for n in range(2)]
    facts = spark.createDataFrame(rows, "encounter_id string, patient_id long, doctor_id string, hospital_unit string, encounter_type string, diagnosis string, encounter_timestamp timestamp_ntz, status string")
    secret = b"0123456789abcdef"
    got = exports.release_encounters(facts, patients, secret, as_of, f"{tmp_root}/a")
    assert got.columns == exports.RELEASE_COLUMNS
    keys = {r.patient_key: (r.age, r.diagnosis, r.encounter_year) for r in got.collect()}
    expected = [(90, "Asthma"), (90, "COVID-19"), (25, "OTHER"), (0, None), (None, "Asthma"), (None, "Diabetes")]
    assert got.count() == 12 and sorted(map(repr, keys.values())) == sorted(repr((*e, 2025)) for e in expected)
    again = {r.patient_key for r in exports.release_encounters(facts, patients, secret, as_of, f"{tmp_root}/b").collect()}
    other = {r.patient_key for r in exports.release_encounters(facts, patients, secret[::-1], as_of, f"{tmp_root}/c").collect()}
    assert again == keys.keys() and not again & other
    with pytest.raises(ValueError, match="secret"):
        exports.release_encounters(facts, patients, b"short", as_of, f"{tmp_root}/d")
