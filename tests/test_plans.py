"""Physical plans: no Python in the hot path, no cartesian products, one scan per feed."""

from __future__ import annotations

import contextlib
import io

import pytest

from carelake.plans import catalog, pipeline


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


# Catalog queries that only read (the writing ones store tables when called).
READ_ONLY = sorted(
    n for n in dir(catalog)
    if callable(getattr(catalog, n)) and not n.startswith(("_", "write", "run_", "analytics", "generate_raw", "raw_",
                                                           "typed_", "feed_", "storage", "incremental",
                                                           "encounter_history", "publish", "claims", "deidentified",
                                                           "unit_daily"))
    and getattr(getattr(catalog, n), "__module__", "") == catalog.__name__
)


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(catalog, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_table_checks_scan_each_feed_once(spark, data_dir):
    typed = {n: catalog.typed_feed(spark, f"{data_dir}/sf0.001", n) for n in ("patients", "encounters", "treatments")}
    report = pipeline.table_report(typed)
    text = _plan(report, "extended").split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert text.count("Relation [") == 3


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(catalog.kpi_treatment_costs(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,COMPLETED)" in plan
    assert "ReadSchema: struct<encounter_id:string>" in plan


def test_kpis_over_stored_facts_read_only_their_columns(spark, data_dir, tmp_root):
    from carelake.operators import metrics

    catalog.fact_treatments(spark, f"{data_dir}/sf0.001").write.parquet(f"{tmp_root}/facts")
    plan = _plan(metrics.kpi_treatment_costs(spark.read.parquet(f"{tmp_root}/facts")))
    assert "ReadSchema: struct<procedure_name:string,cost:double,status:string>" in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,COMPLETED)]" in plan


def test_dedupe_trims_before_the_shuffle(spark, data_dir):
    plan = _plan(catalog.dedupe_by_key(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
