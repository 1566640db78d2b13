"""Each row of a child table is moved at most once to be cleaned and joined with its parents."""

from __future__ import annotations

import re

from carelake.operators import cleaning, joins, star
from tests.helpers import bag

TREATMENTS = "treatment_id string, encounter_id string, procedure_name string, procedure_date date, cost double, status string"


def _treatments(spark):
    rows = [(f"T{i % 40}", f"E{i % 40 % 12}" if i % 40 != 5 else None, "MRI", None, -0.0 if i % 40 == 1 else float("nan"), "COMPLETED") for i in range(60)]
    return spark.createDataFrame(rows, TREATMENTS)


def _encounters(spark):
    return spark.createDataFrame([(f"E{i}", i, "ICU", None) for i in range(10)], "encounter_id string, patient_id long, hospital_unit string, diagnosis string")


def _shuffles_of(df, column: str) -> int:
    """How many exchanges of the plan carry ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    return sum(bool(re.search(r"Exchange hashpartitioning", line)) and any(f"{column}#" in after for after in lines[i + 1 : i + 2]) for i, line in enumerate(lines))


def test_copies_are_dropped_in_the_join_with_the_parents(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        treatments, encounters = _treatments(spark), _encounters(spark)
        silver = cleaning.silver_treatments(treatments, encounters)
        fact = star.fact_treatments(cleaning.flag_billable(treatments), encounters, copies=True)
        for df in (silver, fact):
            assert _shuffles_of(df, "procedure_name") == 1
            expected = {f"T{i}" for i in range(40) if i != 5 and i % 12 < 10}
            assert sorted(r.treatment_id for r in df.collect()) == sorted(expected)
        assert bag(silver.collect()) == bag(fact.select(*silver.columns).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_parent_mark_keeps_every_row(spark):
    child = spark.createDataFrame([(1, "E1"), (1, "E1"), (2, "E99"), (3, None)], "id long, encounter_id string")
    marked = joins.with_parent_mark(child, _encounters(spark).union(_encounters(spark)), "encounter_id", "known")
    assert bag(marked.collect()) == bag([(1, "E1", True), (1, "E1", True), (2, "E99", None), (3, None, None)])
