"""Distributed generation of synthetic patients, encounters and treatments.

Every value is drawn from a hash of (seed, column, row id) (see
``carelake.functions.draws``), so the same parameters give the same rows whatever the
partitioning, and a retried task recomputes identical rows. Rows are produced by
``spark.range`` and never pass through the driver.

Children pick their parent uniformly with replacement from the distinct parent keys.
Those keys get a dense index 0..P-1 in key order (``carelake.operators.ranking``); a child
row draws an index in [0, P) and finds its parent by an equi-join on that index, which is
uniform and so never skewed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.draws import draw_index, pick
from carelake.operators.ranking import IDX as _IDX
from carelake.operators.ranking import dense_index
from carelake.model import (
    ENCOUNTER_FEED_SCHEMA,
    ENCOUNTER_STATUSES,
    PATIENT_FEED_SCHEMA,
    TREATMENT_FEED_SCHEMA,
    TREATMENT_STATUSES,
)

DEFAULT_AS_OF = date(2026, 1, 1)
DEFAULT_SEED = 42

# Category domains of the generated feeds.
GENDERS = ("M", "F")
INSURANCE_TYPES = ("PRIVATE", "MEDICARE", "MEDICAID", "SELF_PAY")
ENCOUNTER_TYPES = ("OUTPATIENT", "INPATIENT", "EMERGENCY")
DIAGNOSES = ("Hypertension", "Diabetes", "Asthma", "COVID-19", "Fracture", "Migraine")
HOSPITAL_UNITS = ("CARDIOLOGY", "NEUROLOGY", "ORTHOPEDICS", "GENERAL")
PROCEDURES = ("MRI", "X-RAY", "CT SCAN", "BLOOD TEST", "SURGERY")
FIRST_DOCTOR, DOCTORS = 100, 100
FIRST_PATIENT_ID = 1001
MIN_COST_CENTS, MAX_COST_CENTS = 20_000, 2_000_000

# Syllables that invented names are built from.
NAME_SYLLABLES = (
    "al", "an", "bel", "cor", "dan", "el", "fin", "gil", "har", "is", "jo", "ka",
    "lor", "mi", "nor", "os", "pe", "ra", "sol", "ta", "ul", "ven", "wen", "yor",
)



def _years_before(day: date, years: int) -> date:
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def _rows(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    if n < 0:
        raise ValueError("row count must not be negative")
    if partitions:
        return spark.range(0, n, 1, int(partitions))
    return spark.range(0, n)


def _name(seed: int, column: str, row: Column) -> Column:
    parts = [pick(seed, f"{column}:{i}", row, NAME_SYLLABLES) for i in range(3)]
    long_name = draw_index(seed, f"{column}:len", row, 2) == 1
    return F.initcap(F.concat(parts[0], parts[1], F.when(long_name, parts[2]).otherwise(F.lit(""))))


def _conform(df: DataFrame, like: StructType | None, default: StructType) -> DataFrame:
    schema = like or default
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def generate_patients(
    spark: SparkSession,
    n: int = 1000,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
    *,
    like: StructType | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` patients with ids 1001..1000+n, unique emails and ages 0-90 at ``as_of``.

    ``like`` gives the column names, order and types of the output (by default those
    of the patients feed); dates are yyyy-MM-dd text, as in the feed.
    """
    row = F.col("id")
    oldest = _years_before(as_of, 91)
    birth_span = (as_of - oldest).days
    reg_span = (as_of - _years_before(as_of, 5)).days
    first, last = _name(seed, "first_name", row), _name(seed, "last_name", row)
    df = _rows(spark, n, partitions).select(
        (row + FIRST_PATIENT_ID).alias("patient_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        pick(seed, "gender", row, GENDERS).alias("gender"),
        F.date_format(F.date_sub(F.lit(as_of), draw_index(seed, "date_of_birth", row, birth_span).cast("int")),
                      "yyyy-MM-dd").alias("date_of_birth"),
        F.lower(F.concat_ws(".", first, last, (row + FIRST_PATIENT_ID).cast("string"))).alias("_local"),
        F.format_string(
            "555-%03d-%04d", draw_index(seed, "phone:a", row, 1000), draw_index(seed, "phone:b", row, 10000)
        ).alias("phone_number"),
        pick(seed, "insurance_type", row, INSURANCE_TYPES).alias("insurance_type"),
        F.date_format(F.date_sub(F.lit(as_of), draw_index(seed, "registration_date", row, reg_span).cast("int")),
                      "yyyy-MM-dd").alias("registration_date"),
    ).withColumn("email", F.concat(F.col("_local"), F.lit("@example.org")))
    return _conform(df, like, PATIENT_FEED_SCHEMA)


def _draw_parent(
    children: DataFrame,
    parents: DataFrame | None,
    key: str,
    seed: int,
    parent_count: int | None,
    dense_value,
    partitions: int | None,
) -> DataFrame:
    """Attach ``key`` drawn uniformly with replacement from the parents."""
    if parents is None:
        if not parent_count:
            raise ValueError("no parents to draw from")
        drawn = draw_index(seed, key, F.col("id"), int(parent_count))
        return children.withColumn(key, dense_value(drawn))
    index = dense_index(parents, [key], partitions)
    size = index.count()
    if size == 0:
        raise ValueError(f"no non-NULL {key} values to draw parents from")
    drawn = children.withColumn(_IDX, draw_index(seed, key, F.col("id"), size))
    return drawn.join(index, _IDX).drop(_IDX)


def generate_encounters(
    spark: SparkSession,
    patients: DataFrame | None = None,
    n: int = 5000,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
    *,
    patient_count: int | None = None,
    like: StructType | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` encounters ENC00001.., each for a patient drawn uniformly from ``patients``.

    Without ``patients``, parents are the generated ids 1001..1000+``patient_count``.
    Times are whole seconds within the 365 days before ``as_of``, as text.
    """
    row = F.col("id")
    base = F.lit(as_of).cast("timestamp_ntz")
    seconds = draw_index(seed, "encounter_timestamp", row, 365 * 86400 - 1) + 1
    when = base - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    df = _rows(spark, n, partitions).select(
        row,
        F.format_string("ENC%05d", row + 1).alias("encounter_id"),
        F.date_format(when, "yyyy-MM-dd HH:mm:ss").alias("encounter_timestamp"),
        pick(seed, "encounter_type", row, ENCOUNTER_TYPES).alias("encounter_type"),
        pick(seed, "diagnosis", row, DIAGNOSES).alias("diagnosis"),
        F.concat(F.lit("DR"), (draw_index(seed, "doctor_id", row, DOCTORS) + FIRST_DOCTOR).cast("string")).alias(
            "doctor_id"
        ),
        pick(seed, "hospital_unit", row, HOSPITAL_UNITS).alias("hospital_unit"),
        pick(seed, "status", row, ENCOUNTER_STATUSES).alias("status"),
    )
    df = _draw_parent(
        df, patients, "patient_id", seed, patient_count, lambda i: i + FIRST_PATIENT_ID, partitions
    )
    return _conform(df, like, ENCOUNTER_FEED_SCHEMA)


def generate_treatments(
    spark: SparkSession,
    encounters: DataFrame | None = None,
    n: int = 2000,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
    *,
    encounter_count: int | None = None,
    like: StructType | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` treatments TRT0001.., each for an encounter drawn uniformly from ``encounters``.

    Without ``encounters``, parents are the generated ids ENC00001..``encounter_count``.
    Procedure dates fall within the year before ``as_of``; costs are whole cents in
    200.00-20,000.00.
    """
    row = F.col("id")
    cents = draw_index(seed, "cost", row, MAX_COST_CENTS - MIN_COST_CENTS + 1) + MIN_COST_CENTS
    df = _rows(spark, n, partitions).select(
        row,
        F.format_string("TRT%04d", row + 1).alias("treatment_id"),
        pick(seed, "procedure_name", row, PROCEDURES).alias("procedure_name"),
        F.date_sub(F.lit(as_of), (draw_index(seed, "procedure_date", row, 365) + 1).cast("int")).alias(
            "procedure_date"
        ),
        (cents.cast("double") / F.lit(100.0)).alias("cost"),
        pick(seed, "status", row, TREATMENT_STATUSES).alias("status"),
    )
    df = _draw_parent(
        df, encounters, "encounter_id", seed, encounter_count, lambda i: F.format_string("ENC%05d", i + 1), partitions
    )
    return _conform(df, like, TREATMENT_FEED_SCHEMA)
