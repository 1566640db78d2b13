"""Declarations of the three entities of the hospital records model.

Schemas, keys, parse formats, rules and defaults live here so that operators stay
generic (they take column names) and jobs read one place for the rules they enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PATIENTS = "patients"
ENCOUNTERS = "encounters"
TREATMENTS = "treatments"
ENTITY_NAMES = (PATIENTS, ENCOUNTERS, TREATMENTS)

# Value written to every row's source_system lineage column.
SOURCE_SYSTEM = "faker_healthcare"

# Lineage columns appended at ingestion, in this order.
LINEAGE_COLUMNS = ("ingestion_date", "ingestion_ts", "source_file", "source_system", "batch_id")

# Allowed status values, case-sensitive, as the validation rules state them.
ENCOUNTER_STATUSES = ("IN_PROGRESS", "COMPLETED", "CANCELLED")
TREATMENT_STATUSES = ("SCHEDULED", "COMPLETED", "CANCELLED")

# Status that makes a treatment billable.
BILLABLE_STATUS = "COMPLETED"
CANCELLED_STATUS = "CANCELLED"
SCHEDULED_STATUS = "SCHEDULED"

# Text formats of the unparsed date and time columns.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Missing categorical values replaced in the silver patients table.
PATIENT_DEFAULTS = {"gender": "UNKNOWN", "insurance_type": "UNKNOWN"}


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


PATIENT_FEED_SCHEMA = StructType(
    [StructField("patient_id", LongType(), True)]
    + _strings(
        "first_name",
        "last_name",
        "gender",
        "date_of_birth",
        "email",
        "phone_number",
        "insurance_type",
        "registration_date",
    )
)

ENCOUNTER_FEED_SCHEMA = StructType(
    _strings("encounter_id")
    + [StructField("patient_id", LongType(), True)]
    + _strings(
        "encounter_timestamp",
        "encounter_type",
        "diagnosis",
        "doctor_id",
        "hospital_unit",
        "status",
    )
)

TREATMENT_FEED_SCHEMA = StructType(
    _strings("treatment_id", "encounter_id", "procedure_name")
    + [
        StructField("procedure_date", DateType(), True),
        StructField("cost", DoubleType(), True),
    ]
    + _strings("status")
)


@dataclass(frozen=True)
class Relation:
    """A foreign key: ``child.column`` must name a ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Entity:
    """One feed: its schema, key, parse rules and row-level checks."""

    name: str
    feed_schema: StructType
    key: str
    batch_prefix: str
    date_columns: tuple[str, ...] = ()
    timestamp_columns: tuple[str, ...] = ()
    allowed_values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    positive_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.feed_schema.fields]


PATIENT = Entity(
    name=PATIENTS,
    feed_schema=PATIENT_FEED_SCHEMA,
    key="patient_id",
    batch_prefix="patient",
    date_columns=("date_of_birth", "registration_date"),
)

ENCOUNTER = Entity(
    name=ENCOUNTERS,
    feed_schema=ENCOUNTER_FEED_SCHEMA,
    key="encounter_id",
    batch_prefix="encounter",
    timestamp_columns=("encounter_timestamp",),
    allowed_values={"status": ENCOUNTER_STATUSES},
)

TREATMENT = Entity(
    name=TREATMENTS,
    feed_schema=TREATMENT_FEED_SCHEMA,
    key="treatment_id",
    batch_prefix="treatment",
    allowed_values={"status": TREATMENT_STATUSES},
    positive_columns=("cost",),
)

ENTITIES = {e.name: e for e in (PATIENT, ENCOUNTER, TREATMENT)}

ENCOUNTER_PATIENT = Relation(ENCOUNTERS, "patient_id", PATIENTS, "patient_id")
TREATMENT_ENCOUNTER = Relation(TREATMENTS, "encounter_id", ENCOUNTERS, "encounter_id")
RELATIONS = (ENCOUNTER_PATIENT, TREATMENT_ENCOUNTER)

# Column order of the cleaned (silver) tables: the foreign key moves first.
SILVER_ENCOUNTER_COLUMNS = [
    "patient_id",
    "encounter_id",
    "encounter_timestamp",
    "encounter_type",
    "diagnosis",
    "doctor_id",
    "hospital_unit",
    "status",
]
SILVER_TREATMENT_COLUMNS = [
    "encounter_id",
    "treatment_id",
    "procedure_name",
    "procedure_date",
    "cost",
    "status",
    "is_billable",
]
