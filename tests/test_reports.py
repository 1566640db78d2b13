"""Reports: the approximate visit counts stay within their error bounds; empty feeds give zeros."""

from __future__ import annotations

import pytest

from carelake.model import ENCOUNTER_FEED_SCHEMA, PATIENT_FEED_SCHEMA, TREATMENT_FEED_SCHEMA
from carelake.operators import metrics
from carelake.operators.casting import type_encounters, type_patients, type_treatments
from carelake.plans import catalog, pipeline


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approximate_distinct_patients_within_bounds(spark, data_dir, scale):
    facts = catalog.fact_encounters(spark, f"{data_dir}/{scale}")
    exact = {(r.month, r.hospital_unit): (r.encounters, r.patients) for r in metrics.hospital_visits(facts).collect()}
    approx = {(r.month, r.hospital_unit): (r.encounters, r.patients_approx)
              for r in metrics.hospital_visits_approx(facts).collect()}
    assert exact.keys() == approx.keys()
    within_5 = 0
    for key, (encounters, patients) in exact.items():
        assert approx[key][0] == encounters
        estimate = approx[key][1]
        if patients <= 1:
            assert estimate == patients
        assert abs(estimate - patients) <= 0.10 * patients
        within_5 += abs(estimate - patients) <= 0.05 * patients
    assert within_5 >= 0.95 * len(exact)


def test_quality_report_on_empty_feeds_is_all_zero(spark):
    typed = {
        "patients": type_patients(spark.createDataFrame([], PATIENT_FEED_SCHEMA)),
        "encounters": type_encounters(spark.createDataFrame([], ENCOUNTER_FEED_SCHEMA)),
        "treatments": type_treatments(spark.createDataFrame([], TREATMENT_FEED_SCHEMA)),
    }
    rows = pipeline.quality_report(typed).collect()
    assert len(rows) == 11 and all(r.violations == 0 for r in rows)
    assert metrics.total_treatment_revenue(spark.createDataFrame([], "is_billable boolean, cost double")).first()[0] is None


def test_quality_report_counts_every_check(spark, data_dir):
    rows = {(r.table_name, r.rule, r.column_name): r.violations
            for r in catalog.quality_report(spark, f"{data_dir}/odd").collect()}
    assert len(rows) == 11
    assert rows[("patients", "not_null", "patient_id")] > 0
    assert rows[("treatments", "foreign_key", "encounter_id")] > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rejected_and_kept_rows_add_up_to_the_feed(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    rejected = {}
    for r in catalog.silver_rejects(spark, source).collect():
        rejected[r.table_name] = rejected.get(r.table_name, 0) + r.rows
    kept = {
        "patients": catalog.silver_patients(spark, source).count(),
        "encounters": catalog.silver_encounters(spark, source).count(),
        "treatments": catalog.silver_treatments(spark, source).count(),
    }
    for table, n in kept.items():
        assert rejected.get(table, 0) + n == catalog.raw_feed(spark, source, table).count(), table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cost_limits_are_within_the_sketch_rank_error(spark, data_dir, scale):
    import bisect
    import math

    facts = catalog.fact_treatments(spark, f"{data_dir}/{scale}")
    costs: dict = {}
    for r in facts.select("treatment_id", "procedure_name", "cost").collect():
        if r.cost is not None and not math.isnan(r.cost):
            costs.setdefault(r.procedure_name, []).append((r.cost, r.treatment_id))
    outliers = metrics.cost_outliers(facts).collect()
    limits = {r.procedure_name: r.cost_limit for r in outliers}
    flagged = {r.treatment_id for r in outliers}
    for procedure, values in costs.items():
        values.sort()
        ordered = [c for c, _ in values]
        if procedure not in limits:
            continue
        limit = limits[procedure]
        rank = bisect.bisect_right(ordered, limit) / len(ordered)
        assert abs(rank - 0.99) <= 1 / 10_000 + 1 / len(ordered), procedure
        assert {t for c, t in values if c > limit} == {r.treatment_id for r in outliers if r.procedure_name == procedure}
    assert flagged <= {t for values in costs.values() for _, t in values}
