"""The star schema: four dimensions and two facts over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import lookup

DIM_PATIENT_COLUMNS = [
    "patient_id",
    "first_name",
    "last_name",
    "gender",
    "date_of_birth",
    "insurance_type",
    "registration_date",
]
FACT_ENCOUNTER_COLUMNS = [
    "encounter_id",
    "patient_id",
    "doctor_id",
    "hospital_unit",
    "encounter_type",
    "diagnosis",
    "encounter_timestamp",
    "status",
]
FACT_TREATMENT_COLUMNS = [
    "treatment_id",
    "encounter_id",
    "patient_id",
    "hospital_unit",
    "diagnosis",
    "procedure_name",
    "procedure_date",
    "cost",
    "status",
    "is_billable",
]


def dim_patient(patients: DataFrame) -> DataFrame:
    """Seven descriptive attributes per cleaned patient; contact details left out."""
    return patients.select(*DIM_PATIENT_COLUMNS)


def dim_doctor(encounters: DataFrame) -> DataFrame:
    """Distinct doctor ids of cleaned encounters; NULL is a member."""
    return encounters.select("doctor_id").distinct()


def dim_hospital_unit(encounters: DataFrame) -> DataFrame:
    """Distinct hospital units of cleaned encounters; NULL is a member."""
    return encounters.select("hospital_unit").distinct()


def dim_date(encounters: DataFrame, column: str = "encounter_timestamp", grain: str = "instant") -> DataFrame:
    """Distinct observed instants (``grain='instant'``) or calendar days (``'day'``) with their parts.

    Days without encounters are absent; a NULL time gives one all-NULL row.
    """
    if grain == "instant":
        value = F.col(column)
    elif grain == "day":
        value = F.to_date(F.col(column))
    else:
        raise ValueError(f"unknown date grain {grain!r}; expected 'instant' or 'day'")
    dates = encounters.select(value.alias("date")).distinct()
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def fact_encounters(encounters: DataFrame) -> DataFrame:
    """Cleaned encounters (each names a cleaned patient), in fact column order."""
    return encounters.select(*FACT_ENCOUNTER_COLUMNS)


def fact_treatments(
    treatments: DataFrame,
    encounters: DataFrame,
    *,
    skew_aware: bool = True,
    partitions: int | None = None,
    hot: DataFrame | None = None,
    copies: bool = False,
) -> DataFrame:
    """Cleaned treatments with their encounter's patient_id, hospital_unit and diagnosis.

    status and is_billable stay the treatment's own. One encounter may own a large share
    of all treatments; the lookup join spreads such keys over several tasks. With ``copies``
    it also drops identical treatments but one.
    """
    joined = lookup(
        treatments.select(
            "treatment_id", "encounter_id", "procedure_name", "procedure_date", "cost", "status", "is_billable"
        ),
        encounters,
        "encounter_id",
        ["patient_id", "hospital_unit", "diagnosis"],
        skew_aware=skew_aware,
        partitions=partitions,
        hot=hot,
        salt_by=["treatment_id"],
        copies=copies,
    )
    return joined.select(*FACT_TREATMENT_COLUMNS)
