"""Laws of the operators, on the test tables and on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.model import PATIENT
from carelake.operators import cleaning, joins
from carelake.plans import catalog
from tests.helpers import bag


@pytest.fixture(scope="module")
def feeds(spark, data_dir):
    source = f"{data_dir}/odd"
    return {n: catalog.raw_feed(spark, source, n) for n in ("patients", "encounters", "treatments")}


def test_matched_and_orphans_partition_the_child(feeds):
    child, parent = feeds["treatments"], feeds["encounters"]
    matched = joins.fk_matched(child, parent, "encounter_id")
    orphans = joins.fk_orphans(child, parent, "encounter_id")
    assert bag(matched.collect()) + bag(orphans.collect()) == bag(child.collect())
    assert orphans.where(F.col("encounter_id").isNull()).count() == child.where(F.col("encounter_id").isNull()).count()


@pytest.mark.parametrize("how", ["matched", "orphans", "lookup"])
def test_salted_joins_equal_plain_joins(feeds, how):
    # 64 target partitions make the hot encounter (a tenth of all treatments) and the
    # hot patient several partitions' worth of rows, so their keys are salted.
    child, parent = feeds["treatments"], feeds["encounters"].dropDuplicates(["encounter_id"])
    hot = joins.hot_keys(child, "encounter_id", partitions=64).collect()
    assert any(r["_fk_slices"] > 1 for r in hot)
    kwargs = dict(partitions=64)
    if how == "matched":
        salted = joins.fk_matched(child, parent, "encounter_id", **kwargs)
        plain = joins.fk_matched(child, parent, "encounter_id", skew_aware=False)
    elif how == "orphans":
        salted = joins.fk_orphans(child, parent, "encounter_id", **kwargs)
        plain = joins.fk_orphans(child, parent, "encounter_id", skew_aware=False)
    else:
        cols = ["patient_id", "hospital_unit"]
        salted = joins.lookup(child, parent, "encounter_id", cols, **kwargs)
        plain = joins.lookup(child, parent, "encounter_id", cols, skew_aware=False)
    assert salted.columns == plain.columns
    assert bag(salted.collect()) == bag(plain.collect())


def test_hot_keys_are_bounded_by_partitions(feeds):
    for p in (2, 8, 64):
        hot = joins.hot_keys(feeds["treatments"], "encounter_id", partitions=p).collect()
        assert len(hot) <= p
        assert all(1 <= r["_fk_slices"] <= p for r in hot)


def test_semi_join_never_multiplies_rows(spark):
    child = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    parent = spark.createDataFrame([("a",), ("a",), ("a",), ("c",)], "k string")
    assert sorted(r.v for r in joins.fk_matched(child, parent, "k").collect()) == [1, 2]
    assert sorted(r.v for r in joins.fk_orphans(child, parent, "k").collect()) == [3, 4]
    assert joins.orphan_count(child, parent, "k").first()[0] == 2


def test_dedupe_is_idempotent_and_keeps_one_row_per_key(feeds):
    from carelake.operators.casting import type_patients

    typed = type_patients(feeds["patients"])
    once = cleaning.dedupe_by_key(typed, ["patient_id"], PATIENT.columns)
    twice = cleaning.dedupe_by_key(once, ["patient_id"], PATIENT.columns)
    assert bag(once.collect()) == bag(twice.collect())
    distinct_keys = typed.select("patient_id").distinct().count()
    assert once.count() == distinct_keys


def test_dedupe_picks_first_in_order_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (1, "b", "y"), (1, "a", "z"), (None, "q", "n"), (None, "p", "m")],
        "k bigint, a string, b string",
    )
    out = {r.k: (r.a, r.b) for r in cleaning.dedupe_by_key(df, ["k"], ["a", "b"]).collect()}
    assert out == {1: ("a", "z"), None: ("p", "m")}


def test_silver_cleaning_is_idempotent(feeds):
    from carelake.operators.casting import type_encounters, type_patients

    patients = cleaning.silver_patients(type_patients(feeds["patients"]))
    again = cleaning.silver_patients(patients)
    assert bag(patients.collect()) == bag(again.collect())
    encounters = cleaning.silver_encounters(type_encounters(feeds["encounters"]), patients)
    again_e = cleaning.silver_encounters(
        encounters.select(*type_encounters(feeds["encounters"]).columns), patients
    )
    assert bag(encounters.collect()) == bag(again_e.collect())


def test_standardize_is_idempotent_and_case_blind(spark):
    # Made-up category spellings for the test.
    values = [("Out-Patient",), (" out-patient ",), ("OUTPATIENT",), ("",), ("   ",), (None,), ("straße",)]
    df = spark.createDataFrame(values, "t string")
    once = cleaning.standardize_categories(df, ["t"], {"out-patient": "outpatient", "o/p": "Out-Patient"})
    twice = cleaning.standardize_categories(once, ["t"], {"out-patient": "outpatient", "o/p": "Out-Patient"})
    got = [r.t for r in once.collect()]
    assert got == ["OUTPATIENT", "OUTPATIENT", "OUTPATIENT", None, None, None, "STRASSE"]
    assert [r.t for r in twice.collect()] == got


def test_standardize_rejects_synonym_cycles():
    from carelake.functions.text import resolve_synonyms

    with pytest.raises(ValueError):
        resolve_synonyms({"A": "B", "B": "A"})
    assert resolve_synonyms({"x": "y", "y": "z"}) == {"X": "Z", "Y": "Z"}


def test_fill_defaults_touches_only_nulls(spark):
    df = spark.createDataFrame([(None, ""), (" F", None), ("X", "OTHER")], "gender string, insurance_type string")
    out = [tuple(r) for r in cleaning.fill_defaults(df).collect()]
    assert out == [("UNKNOWN", ""), (" F", "UNKNOWN"), ("X", "OTHER")]


def test_flag_billable_three_values(spark):
    df = spark.createDataFrame([("COMPLETED",), ("completed",), (None,), (" COMPLETED",)], "status string")
    assert [r.is_billable for r in cleaning.flag_billable(df).collect()] == [True, False, None, False]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    one = catalog.kpi_cancellation_rate(spark, source).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        other = catalog.kpi_cancellation_rate(spark, source).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert bag(one) == bag(other)


def test_scale_settings():
    from carelake.runtime import scale_settings

    conf = scale_settings(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert scale_settings(1024, 8)["spark.sql.shuffle.partitions"] == "16"


def test_ordered_dedupe_matches_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    text = st.one_of(st.none(), st.text(alphabet="aAbé Ω1", max_size=3))
    rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), text, text), min_size=1, max_size=60)

    def null_last(value):
        return (value is None, value if value is not None else "")

    @settings(max_examples=12, deadline=None)
    @given(rows_strategy)
    def check(rows):
        df = spark.createDataFrame(rows, "k bigint, a string, b string")
        got = sorted((tuple(r) for r in cleaning.dedupe_by_key(df, ["k"], ["a", "b"]).collect()), key=repr)
        best = {}
        for k, a, b in rows:
            rank = (null_last(a), null_last(b))
            if k not in best or rank < best[k][0]:
                best[k] = (rank, (k, a, b))
        assert got == sorted((v for _, v in best.values()), key=repr)

    check()


def test_drop_copies_keeps_float_bits(spark):
    import math

    rows = [("T1", -0.0), ("T1", -0.0), ("T2", float("nan")), ("T2", float("nan")), ("T3", 0.0), ("T4", None)]
    out = {r.k: r.v for r in cleaning.drop_copies(spark.createDataFrame(rows, "k string, v double")).collect()}
    assert math.copysign(1.0, out["T1"]) == -1.0 and math.isnan(out["T2"]) and out["T3"] == 0.0
    assert out["T4"] is None and len(out) == 4


def test_salted_joins_equal_plain_joins_on_random_skew(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.sampled_from(["h", "a", "b", "c", "d"]))
    child_rows = st.lists(st.tuples(st.integers(0, 10**6), keys), min_size=1, max_size=80)
    parent_keys = st.lists(st.sampled_from(["h", "a", "b", "x"]), max_size=6)

    @settings(max_examples=10, deadline=None)
    @given(child_rows, parent_keys, st.integers(1, 32))
    def check(rows, parents, partitions):
        # A key is always "h" for half of the rows, so it is hot for most partition counts.
        rows = rows + [(i + 10**7, "h") for i in range(len(rows))]
        child = spark.createDataFrame(rows, "id bigint, k string")
        parent = spark.createDataFrame([(p, f"attr-{p}") for p in dict.fromkeys(parents)], "k string, attr string")
        opts = dict(partitions=partitions, salt_by=["id"])
        pairs = [
            (joins.fk_matched(child, parent, "k", **opts), joins.fk_matched(child, parent, "k", skew_aware=False)),
            (joins.fk_orphans(child, parent, "k", **opts), joins.fk_orphans(child, parent, "k", skew_aware=False)),
            (joins.lookup(child, parent, "k", ["attr"], **opts),
             joins.lookup(child, parent, "k", ["attr"], skew_aware=False)),
        ]
        for salted, plain in pairs:
            assert bag(salted.collect()) == bag(plain.collect())

    check()
