"""Synthetic tables: sizes, domains, parent draws, reproducibility and passing every check."""

from __future__ import annotations

import collections
import datetime

import pytest

from carelake.operators import generate, ranking
from carelake.plans import catalog, pipeline
from carelake.plans.datagen import generate_raw_files
from carelake.sources.profiles import resolve_profile
from tests.helpers import bag

AS_OF = datetime.date(2026, 1, 1)


def test_patients_domains(spark):
    rows = generate.generate_patients(spark, 500, seed=7, as_of=AS_OF).collect()
    assert [r.patient_id for r in sorted(rows, key=lambda r: r.patient_id)] == list(range(1001, 1501))
    assert len({r.email for r in rows}) == 500
    assert {r.gender for r in rows} == {"M", "F"}
    assert {r.insurance_type for r in rows} == set(generate.INSURANCE_TYPES)
    for r in rows:
        assert all(v not in (None, "") for v in r)
        born = datetime.date.fromisoformat(r.date_of_birth)
        age = AS_OF.year - born.year - ((AS_OF.month, AS_OF.day) < (born.month, born.day))
        assert 0 <= age <= 90
        registered = datetime.date.fromisoformat(r.registration_date)
        assert AS_OF - datetime.timedelta(days=5 * 366) < registered <= AS_OF


def test_generation_does_not_depend_on_partitioning(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    patients = catalog.raw_feed(spark, source, "patients")
    encounters = catalog.raw_feed(spark, source, "encounters")
    for make in (
        lambda p: generate.generate_patients(spark, 300, 3, AS_OF, partitions=p),
        lambda p: generate.generate_encounters(spark, patients, 700, 3, AS_OF, partitions=p),
        lambda p: generate.generate_treatments(spark, encounters, 900, 3, AS_OF, partitions=p),
    ):
        assert bag(make(1).collect()) == bag(make(7).collect())


def test_dense_index_numbers_distinct_keys_in_order(spark):
    keys = ["b", "a", None, "c", "a", "ENC1", "enc1", " a", "b"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for parts in (1, 3, 16):
        got = sorted((r[0], r[1]) for r in ranking.dense_index(df, ["k"], parts).collect())
        expected = list(enumerate(sorted({k for k in keys if k is not None})))
        assert got == expected


def test_encounters_draw_existing_patients_uniformly(spark, data_dir):
    patients = catalog.raw_feed(spark, f"{data_dir}/odd", "patients")
    ids = {r[0] for r in patients.select("patient_id").where("patient_id IS NOT NULL").distinct().collect()}
    rows = generate.generate_encounters(spark, patients, 20000, 11, AS_OF).collect()
    assert len(rows) == 20000 and len({r.encounter_id for r in rows}) == 20000
    assert {r.encounter_id for r in rows} >= {"ENC00001", "ENC20000"}
    assert {r.patient_id for r in rows} <= ids
    per_patient = collections.Counter(r.patient_id for r in rows)
    mean = 20000 / len(ids)
    assert max(per_patient.values()) < mean * 4
    assert {r.status for r in rows} == set(generate.ENCOUNTER_STATUSES)
    assert {r.doctor_id for r in rows} == {f"DR{i}" for i in range(100, 200)}
    for r in rows[:2000]:
        t = datetime.datetime.strptime(r.encounter_timestamp, "%Y-%m-%d %H:%M:%S")
        assert datetime.datetime(2025, 1, 1) <= t < datetime.datetime(2026, 1, 1)


def test_treatments_draw_existing_encounters(spark, data_dir):
    encounters = catalog.raw_feed(spark, f"{data_dir}/odd", "encounters")
    ids = {r[0] for r in encounters.select("encounter_id").distinct().collect()}
    rows = generate.generate_treatments(spark, encounters, 5000, 5, AS_OF).collect()
    assert {r.encounter_id for r in rows} <= ids
    assert sorted(r.treatment_id for r in rows)[:2] == ["TRT0001", "TRT0002"]
    for r in rows:
        assert 200.0 <= r.cost <= 20000.0 and abs(r.cost * 100 - round(r.cost * 100)) < 1e-6
        assert AS_OF - datetime.timedelta(days=365) <= r.procedure_date < AS_OF
        assert r.status in generate.TREATMENT_STATUSES and r.procedure_name in generate.PROCEDURES


def test_raw_files_pass_every_check(spark, tmp_root):
    counts = {r.file_name: r.rows for r in generate_raw_files(spark, f"{tmp_root}/raw", 300, 1200, 2500).collect()}
    assert counts == {"patients.csv": 300, "encounters.csv": 1200, "treatments.csv": 2500}
    config = {f"local_raw_{n}": f"{tmp_root}/raw/{n}.csv" for n in ("patients", "encounters", "treatments")}
    config["local_output_path"] = f"{tmp_root}/out"
    settings = pipeline.RunSettings(resolve_profile(config, "local"))
    report = pipeline.run_one_shot(spark, settings=settings).collect()
    assert len(report) == 11 and all(r.violations == 0 for r in report)
    assert spark.read.parquet(f"{tmp_root}/out/gold/gold_fact_treatments").count() == 2500


def test_no_parents_is_an_error(spark):
    empty = spark.createDataFrame([(None,)], "patient_id bigint")
    with pytest.raises(ValueError):
        generate.generate_encounters(spark, empty, 10)
