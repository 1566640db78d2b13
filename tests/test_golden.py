"""The one-shot run on the golden feed set: every stored table and KPI as expected."""

from __future__ import annotations

import datetime

import pytest

from carelake.plans import pipeline
from carelake.sources.sinks import read_table
from tests.golden import write_feeds

RUN_TS = datetime.datetime(2026, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def golden_run(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    config = write_feeds(root)
    report = pipeline.run_one_shot(spark, config, run_ts=RUN_TS)
    return root, [tuple(r) for r in report.collect()]


def _table(spark, root, layer, name):
    return read_table(spark, f"{root}/out/{layer}/{name}")


def test_report_has_eleven_zero_checks(golden_run):
    _, report = golden_run
    assert len(report) == 11
    assert all(v == 0 for *_, v in report)
    assert report[0] == ("patients", "not_null", "patient_id", 0)
    assert report[-1] == ("treatments", "foreign_key", "encounter_id", 0)


def test_dim_patient_keeps_all_patients_with_defaults(spark, golden_run):
    root, _ = golden_run
    rows = {r.patient_id: r for r in _table(spark, root, "gold", "gold_dim_patients").collect()}
    assert sorted(rows) == [1001, 1002, 1003, 1004]
    assert rows[1003].gender == "UNKNOWN" and rows[1003].insurance_type == "UNKNOWN"
    assert rows[1003].date_of_birth is None
    assert rows[1001].date_of_birth == datetime.date(1980, 2, 29)
    assert rows[1002].last_name == "Ruiz, Jr"


def test_dimensions_keep_null_members(spark, golden_run):
    root, _ = golden_run
    doctors = {r[0] for r in _table(spark, root, "gold", "gold_dim_doctor").collect()}
    units = {r[0] for r in _table(spark, root, "gold", "gold_dim_hospital_unit").collect()}
    assert doctors == {"DR100", "DR101", None}
    assert units == {"CARDIOLOGY", "ORTHOPEDICS", None}


def test_dim_date_at_instant_and_day_grain(spark, golden_run):
    root, _ = golden_run
    dates = _table(spark, root, "gold", "gold_dim_date").collect()
    assert len(dates) == 4
    days = [r for r in dates if r.date is not None]
    assert sorted((r.year, r.month, r.day) for r in days) == [(2025, 3, 1), (2025, 3, 1), (2025, 12, 31)]
    assert any(r.date is None and r.year is None for r in dates)
    from carelake.operators.star import dim_date

    silver = _table(spark, root, "silver", "silver_encounters")
    assert dim_date(silver, grain="day").count() == 3


def test_facts(spark, golden_run):
    root, _ = golden_run
    assert _table(spark, root, "gold", "gold_fact_encounters").count() == 4
    facts = _table(spark, root, "gold", "gold_fact_treatments").orderBy("treatment_id").collect()
    assert [r.is_billable for r in facts] == [True, True, False, None, True, False, False]
    assert facts[0].patient_id == 1001 and facts[0].hospital_unit == "CARDIOLOGY"


def test_kpis(spark, golden_run):
    root, _ = golden_run

    def kpi(name):
        return {tuple(r)[0]: tuple(r)[1:] for r in _table(spark, root, "gold", name).collect()}

    counts = {(r[0], r[1]): r[2] for r in _table(spark, root, "gold", "gold_kpi_encounter_counts").collect()}
    assert counts == {("CARDIOLOGY", "OUTPATIENT"): 2, ("ORTHOPEDICS", "EMERGENCY"): 1, (None, "INPATIENT"): 1}
    costs = kpi("gold_kpi_treatment_costs")
    assert costs.keys() == {"MRI", "X-RAY"}
    assert costs["MRI"][0] == pytest.approx(1500.30) and costs["X-RAY"][0] is None
    assert kpi("gold_kpi_cancellation_rate") == {
        "MRI": (4, 1, 0.25),
        "X-RAY": (1, 0, 0.0),
        "SURGERY": (1, 1, 1.0),
        "BLOOD TEST": (1, 0, 0.0),
    }
    assert kpi("gold_kpi_revenue_loss") == {"MRI": (250.0,), "SURGERY": (9000.0,)}


def test_lineage_is_one_run_time_in_bronze_and_silver(spark, golden_run):
    root, _ = golden_run
    for layer, table in (("bronze", "bronze_treatments"), ("silver", "silver_treatments")):
        df = _table(spark, root, layer, table)
        stamps = {(r.ingestion_date, r.ingestion_ts, r.batch_id, r.source_system) for r in df.collect()}
        assert stamps == {(datetime.date(2026, 1, 2), RUN_TS, "treatment_2026-01-02", "faker_healthcare")}
        assert all(r.source_file.endswith("treatments.csv") for r in df.select("source_file").collect())


def test_rerun_changes_nothing(spark, golden_run, tmp_path):
    root, _ = golden_run
    before = sorted(tuple(r) for r in _table(spark, root, "gold", "gold_fact_treatments").collect())
    pipeline.run_one_shot(spark, f"{root}/pipeline.json", run_ts=RUN_TS)
    after = sorted(tuple(r) for r in _table(spark, root, "gold", "gold_fact_treatments").collect())
    assert before == after


def test_staged_run_equals_one_shot(spark, golden_run, tmp_path):
    root, _ = golden_run
    staged_root = str(tmp_path)
    settings = pipeline.settings_from_config(write_feeds(staged_root), run_ts=RUN_TS)
    pipeline.run_staged(spark, settings, stop_after="silver")
    assert pipeline.stage_done(spark, settings, "silver")
    assert not pipeline.stage_done(spark, settings, "gold")
    resumed = pipeline.run_staged(spark, settings, resume=True)
    assert set(resumed) == {"extract", "gold", "kpis"}
    for name in pipeline.GOLD_TABLES + pipeline.KPI_TABLES:
        one = sorted(map(tuple, read_table(spark, f"{root}/out/gold/{name}").collect()), key=repr)
        two = sorted(map(tuple, read_table(spark, f"{staged_root}/out/gold/{name}").collect()), key=repr)
        assert one == two, name


def test_analytics_from_stored_gold(spark, golden_run):
    root, _ = golden_run
    settings = pipeline.settings_from_config(f"{root}/pipeline.json", run_ts=RUN_TS)
    counts = {r.table_name: r.rows for r in pipeline.run_analytics(spark, settings, datetime.date(2026, 1, 1)).collect()}
    assert set(counts) == set(pipeline.ANALYTICS_TABLES)
    assert counts["total_treatment_revenue"] == 1
    revenue = read_table(spark, f"{root}/out/analytics/total_treatment_revenue").first()[0]
    assert revenue == pytest.approx(1000.10 + 500.20)


def test_command_line_runs_stages_and_reports_failures(spark, tmp_path, capsys):
    from carelake.__main__ import main
    from tests.golden import PATIENTS_CSV, add_line

    config = write_feeds(str(tmp_path))
    assert main(["--config", config, "--stage", "bronze", "--run-id", RUN_TS.isoformat()]) == 0
    assert "patients\tnot_null\tpatient_id\t0" in capsys.readouterr().out
    assert main(["--config", config, "--stage", "all", "--resume", "--run-id", RUN_TS.isoformat()]) == 0
    assert (tmp_path / "out" / "gold" / "gold_kpi_revenue_loss").is_dir()
    bad = write_feeds(str(tmp_path / "bad"), {"patients": add_line(PATIENTS_CSV, PATIENTS_CSV.splitlines()[1])})
    assert main(["--config", bad]) == 1
