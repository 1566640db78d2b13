"""One broken rule at a time: which gate fires and which layers were written.

The rows added or changed below are made up for the tests.
"""

from __future__ import annotations

import datetime
import json
import os
from dataclasses import replace

import pytest

from carelake.plans import pipeline
from carelake.sources.profiles import CONFIG_ENV, ConfigError
from tests.golden import ENCOUNTERS_CSV, PATIENTS_CSV, TREATMENTS_CSV, add_line, change_line, write_feeds

RUN_TS = datetime.datetime(2026, 1, 2, 3, 4, 5)
HEADERS = {
    "patients": PATIENTS_CSV.splitlines()[0] + "\n",
    "encounters": ENCOUNTERS_CSV.splitlines()[0] + "\n",
    "treatments": TREATMENTS_CSV.splitlines()[0] + "\n",
}

CASES = [
    ("patients", add_line(PATIENTS_CSV, ",Eve,Null,F,1990-01-01,e@example.org,1,PRIVATE,2022-01-01"),
     ("patients", "not_null", "patient_id"), ()),
    ("patients", add_line(PATIENTS_CSV, "abc,Eve,Null,F,1990-01-01,e@example.org,1,PRIVATE,2022-01-01"),
     ("patients", "not_null", "patient_id"), ()),
    ("patients", add_line(PATIENTS_CSV, "1001,Ada,Stone,F,1980-02-29,ada@example.org,555-0101,PRIVATE,2022-01-15"),
     ("patients", "unique", "patient_id"), ()),
    ("encounters", add_line(ENCOUNTERS_CSV, ",1001,2025-03-01 08:00:00,OUTPATIENT,Asthma,DR100,GENERAL,COMPLETED"),
     ("encounters", "not_null", "encounter_id"), ()),
    ("encounters", add_line(ENCOUNTERS_CSV, ENCOUNTERS_CSV.splitlines()[1]),
     ("encounters", "unique", "encounter_id"), ()),
    ("encounters", change_line(ENCOUNTERS_CSV, "CARDIOLOGY,COMPLETED", "CARDIOLOGY,completed"),
     ("encounters", "allowed_values", "status"), ()),
    ("encounters", change_line(ENCOUNTERS_CSV, "CARDIOLOGY,COMPLETED", "CARDIOLOGY,SCHEDULED"),
     ("encounters", "allowed_values", "status"), ()),
    ("treatments", add_line(TREATMENTS_CSV, ",ENC00001,MRI,2025-03-01,10.00,COMPLETED"),
     ("treatments", "not_null", "treatment_id"), ()),
    ("treatments", add_line(TREATMENTS_CSV, TREATMENTS_CSV.splitlines()[1]),
     ("treatments", "unique", "treatment_id"), ()),
    ("treatments", change_line(TREATMENTS_CSV, "9000.00,CANCELLED", "9000.00,IN_PROGRESS"),
     ("treatments", "allowed_values", "status"), ()),
    ("treatments", change_line(TREATMENTS_CSV, "1000.10", "0"), ("treatments", "positive", "cost"), ()),
    ("treatments", change_line(TREATMENTS_CSV, "1000.10", "-1"), ("treatments", "positive", "cost"), ()),
    ("encounters", change_line(ENCOUNTERS_CSV, "ENC00003,1002", "ENC00003,9999"),
     ("encounters", "foreign_key", "patient_id"), ("bronze",)),
    ("encounters", change_line(ENCOUNTERS_CSV, "ENC00003,1002", "ENC00003,"),
     ("encounters", "foreign_key", "patient_id"), ("bronze",)),
    ("treatments", change_line(TREATMENTS_CSV, "TRT0002,ENC00002", "TRT0002,ENC99999"),
     ("treatments", "foreign_key", "encounter_id"), ("bronze",)),
    ("treatments", change_line(TREATMENTS_CSV, "TRT0002,ENC00002", "TRT0002,"),
     ("treatments", "foreign_key", "encounter_id"), ("bronze",)),
]


@pytest.mark.parametrize("feed,text,check,written", CASES)
def test_gate_fires_in_order(spark, tmp_root, feed, text, check, written):
    config = write_feeds(tmp_root, {feed: text})
    with pytest.raises(pipeline.PipelineError) as info:
        pipeline.run_one_shot(spark, config, run_ts=RUN_TS)
    err = info.value
    assert err.layers_written == written
    assert err.__cause__.check == check
    assert check[1] in str(err) and f"{check[0]}.{check[2]}" in str(err) or check[1] == "foreign_key"
    layers = set(os.listdir(f"{tmp_root}/out")) if os.path.isdir(f"{tmp_root}/out") else set()
    assert {"bronze", "silver", "gold"} & layers == set(written)


def test_orphan_error_lists_keys_only(spark, tmp_root):
    text = change_line(TREATMENTS_CSV, "TRT0002,ENC00002", "TRT0002,ENC99999")
    config = write_feeds(tmp_root, {"treatments": text})
    with pytest.raises(pipeline.PipelineError) as info:
        pipeline.run_one_shot(spark, config, run_ts=RUN_TS)
    message = str(info.value)
    assert "TRT0002 (encounter_id=ENC99999)" in message
    assert "MRI" not in message and "500.2" not in message


@pytest.mark.parametrize(
    "feeds",
    [
        dict(HEADERS),
        {"treatments": change_line(TREATMENTS_CSV, "1000.10", "NaN")},
        {"treatments": change_line(TREATMENTS_CSV, "1000.10", "lots")},
        {"patients": change_line(PATIENTS_CSV, "1001,Ada,Stone,F", "1001,Ada,Stone,X")},
        {"encounters": change_line(ENCOUNTERS_CSV, "OUTPATIENT,Hypertension,DR100,CARDIOLOGY,COMPLETED",
                                   "TELEHEALTH,Hypertension,DR100,ONCOLOGY,COMPLETED")},
    ],
)
def test_inputs_that_must_pass(spark, tmp_root, feeds):
    config = write_feeds(tmp_root, feeds)
    report = pipeline.run_one_shot(spark, config, run_ts=RUN_TS).collect()
    assert len(report) == 11 and all(r.violations == 0 for r in report)


def test_configuration_from_environment(spark, tmp_root, monkeypatch):
    monkeypatch.delenv(CONFIG_ENV, raising=False)
    with pytest.raises(ConfigError):
        pipeline.run_one_shot(spark, run_ts=RUN_TS)
    monkeypatch.setenv(CONFIG_ENV, f"{tmp_root}/missing.json")
    with pytest.raises(ConfigError):
        pipeline.run_one_shot(spark, run_ts=RUN_TS)
    monkeypatch.setenv(CONFIG_ENV, write_feeds(tmp_root))
    assert pipeline.run_one_shot(spark, run_ts=RUN_TS).count() == 11


def test_bronze_stage_writes_nothing_on_failure_and_rerun_is_stable(spark, tmp_root):
    bad = write_feeds(tmp_root, {"patients": add_line(PATIENTS_CSV, PATIENTS_CSV.splitlines()[1])})
    with pytest.raises(pipeline.PipelineError):
        pipeline.run_stage_bronze(spark, pipeline.settings_from_config(bad, run_ts=RUN_TS))
    assert not os.path.exists(f"{tmp_root}/out/bronze")
    good = pipeline.settings_from_config(write_feeds(tmp_root), run_ts=RUN_TS)
    pipeline.run_stage_bronze(spark, good)
    first = sorted(map(tuple, spark.read.parquet(f"{tmp_root}/out/bronze/bronze_treatments").collect()), key=repr)
    pipeline.run_stage_bronze(spark, good)
    second = sorted(map(tuple, spark.read.parquet(f"{tmp_root}/out/bronze/bronze_treatments").collect()), key=repr)
    assert first == second


def test_broken_rules_raise_value_errors(spark, tmp_root):
    config = write_feeds(tmp_root, {"patients": add_line(PATIENTS_CSV, PATIENTS_CSV.splitlines()[1])})
    with pytest.raises(ValueError):
        pipeline.run_one_shot(spark, config, run_ts=RUN_TS)


def test_append_mode_fails_before_anything_is_written(spark, tmp_root):
    config = write_feeds(tmp_root)
    with open(config) as file:
        settings = json.load(file) | {"local_write_mode": "append"}
    with open(config, "w") as file:
        json.dump(settings, file)
    with pytest.raises(ConfigError):
        pipeline.run_one_shot(spark, config, run_ts=RUN_TS)
    assert not os.path.exists(f"{tmp_root}/out")


def test_resume_rebuilds_what_follows_a_rerun_stage(spark, tmp_root):
    settings = pipeline.settings_from_config(write_feeds(tmp_root), run_ts=RUN_TS)
    pipeline.run_staged(spark, settings)
    assert set(pipeline.run_staged(spark, settings)) == {"extract"}
    lines = TREATMENTS_CSV.splitlines()
    write_feeds(tmp_root, {"treatments": "\n".join(lines[:-1]) + "\n"})
    pipeline.run_stage_bronze(spark, settings)
    assert set(pipeline.run_staged(spark, settings)) == {"extract", "silver", "gold", "kpis"}
    assert spark.read.parquet(f"{tmp_root}/out/gold/gold_fact_treatments").count() == len(lines) - 2


@pytest.mark.parametrize(
    ("stage", "written"),
    [("bronze", ()), ("silver", ("bronze",)), ("gold", ("bronze", "silver")), ("kpis", ("bronze", "silver", "gold"))],
)
def test_errors_name_the_layers_stored(spark, tmp_root, monkeypatch, stage, written):
    def fail(*_, **__):
        raise OSError("disk full")

    monkeypatch.setattr(pipeline, f"run_stage_{stage}", fail)
    with pytest.raises(pipeline.PipelineError) as info:
        pipeline.run_one_shot(spark, write_feeds(tmp_root), run_ts=RUN_TS)
    assert info.value.layers_written == written


def test_resume_after_another_run_into_the_same_place(spark, tmp_root):
    """The tables of the resumed run come from its own feeds, not from those of the run between."""
    first = pipeline.settings_from_config(write_feeds(f"{tmp_root}/first"), run_ts=RUN_TS)
    lines = TREATMENTS_CSV.splitlines()
    other_feeds = write_feeds(f"{tmp_root}/other", {"treatments": "\n".join(lines[:3]) + "\n"})
    other = pipeline.settings_from_config(other_feeds, run_ts=RUN_TS + datetime.timedelta(days=1))
    other.profile = replace(other.profile, output_root=first.profile.output_root)
    pipeline.run_staged(spark, first, stop_after="silver")
    pipeline.run_one_shot(spark, settings=other)
    assert set(pipeline.run_staged(spark, first)) == {"extract", "bronze", "silver", "gold", "kpis"}
    assert spark.read.parquet(f"{tmp_root}/first/out/gold/gold_fact_treatments").count() == len(lines) - 1
    pipeline.run_staged(spark, other, stop_after="bronze")
    assert set(pipeline.run_staged(spark, first)) == {"extract", "bronze", "silver", "gold", "kpis"}
