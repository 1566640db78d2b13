"""KPIs and analytics over the gold facts and dimensions.

Every metric is one grouped aggregate, partially combined on the map side, so the
shuffle carries at most one row per group per task however skewed the facts are.
Shares and running totals are computed on the aggregated rows, whose number is bounded
by the groups (units, types, procedures, calendar months), not by the data.

Costs are summed as doubles: NULL costs are skipped, a NaN cost makes its sum NaN, and
a group without any non-NULL cost sums to NULL. Categories compare exactly, and NULL is
a group of its own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.model import BILLABLE_STATUS, CANCELLED_STATUS, SCHEDULED_STATUS

AGE_BANDS = (("0-17", 0, 17), ("18-39", 18, 39), ("40-64", 40, 64), ("65+", 65, None))
UNKNOWN_BAND = "UNKNOWN"


def _count() -> Column:
    return F.count(F.lit(1))


def _is(status: str) -> Column:
    return F.col("status") == F.lit(status)


# --- the four KPIs -------------------------------------------------------------------


def kpi_encounter_counts(fact_encounters: DataFrame) -> DataFrame:
    """total_encounters per (hospital_unit, encounter_type), every status counted."""
    return fact_encounters.groupBy("hospital_unit", "encounter_type").agg(_count().alias("total_encounters"))


def kpi_treatment_costs(fact_treatments: DataFrame) -> DataFrame:
    """total_cost of COMPLETED treatments per procedure; procedures without one are absent."""
    return (
        fact_treatments.where(_is(BILLABLE_STATUS))
        .groupBy("procedure_name")
        .agg(F.sum("cost").alias("total_cost"))
    )


def kpi_cancellation_rate(fact_treatments: DataFrame) -> DataFrame:
    """Per procedure: all treatments, CANCELLED ones and their unrounded share."""
    return (
        fact_treatments.groupBy("procedure_name")
        .agg(_count().alias("total_treatments"), F.count_if(_is(CANCELLED_STATUS)).alias("cancelled_count"))
        .withColumn("cancellation_rate", F.col("cancelled_count") / F.col("total_treatments"))
    )


def kpi_revenue_loss(fact_treatments: DataFrame) -> DataFrame:
    """revenue_lost: cost of CANCELLED treatments per procedure; procedures without one are absent."""
    return (
        fact_treatments.where(_is(CANCELLED_STATUS))
        .groupBy("procedure_name")
        .agg(F.sum("cost").alias("revenue_lost"))
    )


# --- analytics -----------------------------------------------------------------------


def completed_years(born: Column, as_of: date) -> Column:
    """Whole years from ``born`` to ``as_of`` (a birthday not yet reached this year does not count)."""
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) < F.month(born)) | (
        (F.month(ref) == F.month(born)) & (F.dayofmonth(ref) < F.dayofmonth(born))
    )
    return F.year(ref) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(born: Column, as_of: date) -> Column:
    """'0-17', '18-39', '40-64' or '65+' at ``as_of``; 'UNKNOWN' for no or a future birth date."""
    age = completed_years(born, as_of)
    expr = F.when(born.isNull() | (born > F.lit(as_of)), F.lit(UNKNOWN_BAND))
    for label, low, high in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr


def patient_demographics(dim_patient: DataFrame, as_of: date) -> DataFrame:
    """Patients per (gender, insurance_type, age_band) at ``as_of``."""
    return (
        dim_patient.select("gender", "insurance_type", age_band(F.col("date_of_birth"), as_of).alias("age_band"))
        .groupBy("gender", "insurance_type", "age_band")
        .agg(_count().alias("patients"))
    )


def registration_trends(dim_patient: DataFrame) -> DataFrame:
    """New and cumulative registrations per calendar month; months without any are absent.

    The running total is a window over the aggregated months only (one row per month),
    so its single partition holds at most a few thousand rows whatever the table size.
    """
    monthly = (
        dim_patient.where(F.col("registration_date").isNotNull())
        .groupBy(F.trunc("registration_date", "month").alias("month"))
        .agg(_count().alias("new_patients"))
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_patients", F.sum("new_patients").over(running))


def _visit_month(fact_encounters: DataFrame) -> Column:
    return F.trunc(F.to_date("encounter_timestamp"), "month").alias("month")


def hospital_visits(fact_encounters: DataFrame) -> DataFrame:
    """Encounters and distinct patients per (month, hospital_unit)."""
    return fact_encounters.groupBy(_visit_month(fact_encounters), "hospital_unit").agg(
        _count().alias("encounters"), F.count_distinct("patient_id").alias("patients")
    )


def hospital_visits_approx(fact_encounters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``hospital_visits`` with a HyperLogLog++ estimate of distinct patients.

    A fixed-size sketch per group replaces the exact (group, patient) shuffle; with the
    default relative standard deviation of 1% estimates stay well within 5%, and small
    counts are exact.
    """
    return fact_encounters.groupBy(_visit_month(fact_encounters), "hospital_unit").agg(
        _count().alias("encounters"),
        F.approx_count_distinct("patient_id", rsd).alias("patients_approx"),
    )


def encounters_per_department(fact_encounters: DataFrame) -> DataFrame:
    """total_encounters per hospital_unit, every status counted."""
    return fact_encounters.groupBy("hospital_unit").agg(_count().alias("total_encounters"))


def encounter_type_distribution(fact_encounters: DataFrame) -> DataFrame:
    """Encounters per encounter_type and each type's share of all encounters."""
    per_type = fact_encounters.groupBy("encounter_type").agg(_count().alias("encounters"))
    everything = Window.partitionBy()
    return per_type.withColumn("share", F.col("encounters") / F.sum("encounters").over(everything))


def billable_split(fact_treatments: DataFrame) -> DataFrame:
    """Treatments and their cost per is_billable value (true, false, NULL)."""
    return fact_treatments.groupBy("is_billable").agg(
        _count().alias("treatments"), F.sum("cost").alias("total_cost")
    )


def encounter_cancellation_rate(fact_encounters: DataFrame) -> DataFrame:
    """Per hospital_unit: encounters, CANCELLED ones and their unrounded share."""
    return (
        fact_encounters.groupBy("hospital_unit")
        .agg(_count().alias("total_encounters"), F.count_if(_is(CANCELLED_STATUS)).alias("cancelled_count"))
        .withColumn("cancellation_rate", F.col("cancelled_count") / F.col("total_encounters"))
    )


def total_treatment_revenue(fact_treatments: DataFrame) -> DataFrame:
    """One row: total_revenue, the cost of all billable treatments."""
    return fact_treatments.agg(F.sum(F.when(F.col("is_billable"), F.col("cost"))).alias("total_revenue"))


def department_workload(fact_encounters: DataFrame, fact_treatments: DataFrame) -> DataFrame:
    """Per hospital_unit of the encounters: encounters, patients, doctors, treatments, encounters per doctor.

    Both facts are aggregated to one row per unit before they meet, so the join is
    between two tiny tables; NULL units match each other.
    """
    enc = fact_encounters.groupBy("hospital_unit").agg(
        _count().alias("encounters"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("doctor_id").alias("doctors"),
    )
    trt = fact_treatments.groupBy(F.col("hospital_unit").alias("_unit")).agg(_count().alias("treatments"))
    joined = enc.join(trt, enc["hospital_unit"].eqNullSafe(trt["_unit"]), "left")
    return joined.select(
        "hospital_unit",
        "encounters",
        "patients",
        "doctors",
        F.coalesce(F.col("treatments"), F.lit(0)).cast("long").alias("treatments"),
        F.try_divide(F.col("encounters").cast("double"), F.col("doctors").cast("double")).alias(
            "encounters_per_doctor"
        ),
    )


def financial_indicators(fact_treatments: DataFrame) -> DataFrame:
    """Per hospital_unit: completed, cancelled, scheduled and total cost, and the cancelled share of cost."""

    def cost_if(status: str) -> Column:
        return F.sum(F.when(_is(status), F.col("cost")))

    sums = fact_treatments.groupBy("hospital_unit").agg(
        cost_if(BILLABLE_STATUS).alias("completed_cost"),
        cost_if(CANCELLED_STATUS).alias("cancelled_cost"),
        cost_if(SCHEDULED_STATUS).alias("scheduled_cost"),
        F.sum("cost").alias("total_cost"),
    )
    share = F.when(
        F.col("cancelled_cost").isNotNull() & F.col("total_cost").isNotNull() & (F.col("total_cost") != 0),
        F.col("cancelled_cost") / F.col("total_cost"),
    )
    return sums.withColumn("cancelled_share", share)


# Day bands between an encounter and its treatment's procedure date.
LEAD_BANDS = (("before", None, -1), ("same day", 0, 0), ("1-7", 1, 7), ("8-30", 8, 30), ("31+", 31, None))


def treatment_lead_time(
    fact_treatments: DataFrame,
    fact_encounters: DataFrame,
    *,
    skew_aware: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Treatments per (procedure_name, lead_band): days from the encounter's date to the procedure date.

    Bands are 'before' (the procedure predates its encounter), 'same day', '1-7', '8-30'
    and '31+'; 'UNKNOWN' when either date is missing. The encounter time is looked up
    with the skew-aware join, since one encounter may own a large share of treatments.
    """
    from carelake.operators.joins import lookup

    joined = lookup(
        fact_treatments.select("treatment_id", "encounter_id", "procedure_name", "procedure_date"),
        fact_encounters,
        "encounter_id",
        ["encounter_timestamp"],
        skew_aware=skew_aware,
        partitions=partitions,
        salt_by=["treatment_id"],
    )
    days = F.datediff(F.col("procedure_date"), F.to_date("encounter_timestamp"))
    band = F.when(days.isNull(), F.lit(UNKNOWN_BAND))
    for label, low, high in LEAD_BANDS:
        if low is None:
            band = band.when(days <= high, F.lit(label))
        elif high is None:
            band = band.when(days >= low, F.lit(label))
        else:
            band = band.when(days.between(low, high), F.lit(label))
    return joined.groupBy("procedure_name", band.alias("lead_band")).agg(_count().alias("treatments"))


def doctor_monthly_load(fact_encounters: DataFrame) -> DataFrame:
    """Per (doctor_id, month): encounters, distinct patients and the CANCELLED share.

    NULL doctor and NULL month are groups of their own; doctor ids compare exactly.
    """
    return (
        fact_encounters.groupBy("doctor_id", _visit_month(fact_encounters))
        .agg(
            _count().alias("encounters"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_if(_is(CANCELLED_STATUS)).alias("_cancelled"),
        )
        .select(
            "doctor_id",
            "month",
            "encounters",
            "patients",
            (F.col("_cancelled") / F.col("encounters")).alias("cancelled_share"),
        )
    )


def unit_procedure_mix(fact_treatments: DataFrame) -> DataFrame:
    """Per (hospital_unit, procedure_name): treatments, their cost and its share of the unit's cost.

    The unit totals are a window over the aggregated rows (units x procedures), never over
    the facts; the share is NULL when either cost is NULL or the unit's cost is zero.
    """
    mix = fact_treatments.groupBy("hospital_unit", "procedure_name").agg(
        _count().alias("treatments"), F.sum("cost").alias("total_cost")
    )
    unit_cost = F.sum("total_cost").over(Window.partitionBy("hospital_unit"))
    share = F.when(
        F.col("total_cost").isNotNull() & unit_cost.isNotNull() & (unit_cost != 0), F.col("total_cost") / unit_cost
    )
    return mix.withColumn("cost_share", share)


def patient_timeline(dim_patient: DataFrame, fact_encounters: DataFrame, fact_treatments: DataFrame) -> DataFrame:
    """Per cleaned patient: first and last encounter time, encounters, treatments and billable cost.

    Both facts are aggregated per patient (map-side combined, so a patient with a large
    share of all encounters costs one row per task) before they meet the patient
    dimension; patients without encounters keep zero counts and NULL times and cost.
    """
    visits = fact_encounters.groupBy("patient_id").agg(
        F.min("encounter_timestamp").alias("first_encounter"),
        F.max("encounter_timestamp").alias("last_encounter"),
        _count().alias("encounters"),
    )
    care = fact_treatments.groupBy("patient_id").agg(
        _count().alias("treatments"),
        F.sum(F.when(F.col("is_billable"), F.col("cost"))).alias("billable_cost"),
    )
    return (
        dim_patient.select("patient_id")
        .join(visits, "patient_id", "left")
        .join(care, "patient_id", "left")
        .select(
            "patient_id",
            "first_encounter",
            "last_encounter",
            F.coalesce(F.col("encounters"), F.lit(0)).cast("long").alias("encounters"),
            F.coalesce(F.col("treatments"), F.lit(0)).cast("long").alias("treatments"),
            "billable_cost",
        )
    )


READMISSION_DAYS = 30


def readmissions(fact_encounters: DataFrame, days: int = READMISSION_DAYS, partitions: int | None = None) -> DataFrame:
    """Per (hospital_unit, month): COMPLETED encounters, those followed by a readmission, and the rate.

    A completed encounter with a time counts as readmitted when its patient has another
    encounter that is not CANCELLED, strictly later and at most ``days`` days later. The
    next visit of each (patient, time) comes from ``ranking.next_time``, which never
    gathers one patient's encounters into a single task, and is attached to the
    encounters by the skew-aware lookup on (patient, time).
    """
    from carelake.operators.joins import lookup
    from carelake.operators.ranking import next_time

    visits = fact_encounters.where(~F.coalesce(_is(CANCELLED_STATUS), F.lit(False))).select(
        "patient_id", F.col("encounter_timestamp").alias("t")
    )
    following = next_time(visits, "patient_id", "t", partitions).select(
        F.struct("patient_id", "t").alias("_visit"), "next_time"
    )
    index = fact_encounters.where(_is(BILLABLE_STATUS) & F.col("encounter_timestamp").isNotNull()).select(
        "encounter_id",
        "hospital_unit",
        "encounter_timestamp",
        F.struct(F.col("patient_id"), F.col("encounter_timestamp").alias("t")).alias("_visit"),
    )
    joined = lookup(index, following, "_visit", ["next_time"], partitions=partitions, salt_by=["encounter_id"])
    window_end = F.col("encounter_timestamp") + F.make_dt_interval(F.lit(days))
    readmitted = F.col("next_time").isNotNull() & (F.col("next_time") <= window_end)
    return (
        joined.groupBy("hospital_unit", _visit_month(joined))
        .agg(_count().alias("completed_encounters"), F.count_if(readmitted).alias("readmissions"))
        .withColumn("readmission_rate", F.col("readmissions") / F.col("completed_encounters"))
    )


def length_of_stay(fact_encounters: DataFrame, fact_treatments: DataFrame) -> DataFrame:
    """Per (hospital_unit, encounter_type): encounters with a dated treatment and their stay in days.

    The stay of an encounter is the number of days from its date to the latest procedure
    date among its treatments (negative when every procedure predates the encounter).
    Treatments are first reduced to one row per encounter, combined on the map side, so
    an encounter owning a large share of all treatments costs one row per task, and the
    join that follows is one-to-one.
    """
    last_procedure = (
        fact_treatments.where(F.col("procedure_date").isNotNull())
        .groupBy("encounter_id")
        .agg(F.max("procedure_date").alias("_last"))
    )
    stays = (
        fact_encounters.where(F.col("encounter_timestamp").isNotNull())
        .join(last_procedure, "encounter_id")
        .select(
            "hospital_unit",
            "encounter_type",
            F.datediff(F.col("_last"), F.to_date("encounter_timestamp")).alias("_stay"),
        )
    )
    return stays.groupBy("hospital_unit", "encounter_type").agg(
        _count().alias("encounters"),
        F.avg("_stay").alias("avg_stay_days"),
        F.min("_stay").alias("min_stay_days"),
        F.max("_stay").alias("max_stay_days"),
    )


def cost_outliers(fact_treatments: DataFrame, quantile: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Treatments whose cost lies above the approximate ``quantile`` of their procedure's costs.

    The limit per procedure (NULL is a procedure of its own) comes from a fixed-size
    quantile sketch whose rank error is at most ``1 / accuracy``; the sketches are combined
    on the map side, so the shuffle carries one per procedure and task. NULL and NaN costs
    take no part. Returns treatment_id, encounter_id, procedure_name, cost and cost_limit.
    """
    costs = fact_treatments.where(F.col("cost").isNotNull() & ~F.isnan("cost"))
    limits = costs.groupBy(F.col("procedure_name").alias("_procedure")).agg(
        F.percentile_approx("cost", quantile, accuracy).alias("cost_limit")
    )
    joined = costs.join(limits, costs["procedure_name"].eqNullSafe(limits["_procedure"]))
    return joined.where(F.col("cost") > F.col("cost_limit")).select(
        "treatment_id", "encounter_id", "procedure_name", "cost", "cost_limit"
    )
