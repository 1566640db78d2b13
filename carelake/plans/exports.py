"""Copies of stored tables for others: other storage profiles, insurers, researchers."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.joins import lookup
from carelake.operators.metrics import completed_years
from carelake.sources.profiles import output_location
from carelake.sources.sinks import layer_path, write_table, write_tables

CLAIM_COLUMNS = ["insurance_type", "treatment_id", "patient_id", "first_name", "last_name", "date_of_birth", "diagnosis", "procedure_name", "procedure_date", "cost"]
RELEASE_COLUMNS = ["patient_key", "age", "gender", "insurance_type", "encounter_year", "encounter_type", "hospital_unit", "diagnosis", "status"]
# Diagnoses that say nothing about a patient beyond the condition.
CONDITIONS = ("Hypertension", "Diabetes", "Asthma", "COVID-19", "Fracture", "Migraine")
OLDEST_AGE = 90


class PublishError(RuntimeError):
    """A published table differs from the one that it was copied from."""


def _digest(df: DataFrame) -> tuple:
    """Rows and an order-free checksum of all their values."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], config: Mapping[str, Any], profiles: Sequence[str]) -> DataFrame:
    """Copy ``tables`` to the output location of each profile; returns (profile, table_name, rows).

    All locations are resolved first, so an unknown profile or a missing location fails before
    anything is written. A copy replaces the previous one at ``<location>/<layer>/<table>`` and
    is read back: its columns, types, rows and values must equal the original's.
    """
    roots = {profile: output_location(config, profile) for profile in profiles}
    if len(set(roots.values())) < len(roots):
        raise ValueError("profiles share an output location")
    originals = {name: _digest(df) for name, df in tables.items()}
    report = []
    for profile, root in roots.items():
        paths = {name: layer_path(root, name.split("_")[0], name) for name in tables}
        write_tables({paths[name]: df for name, df in tables.items()}, parallelism=8)
        for name, df in tables.items():
            copy = spark.read.parquet(paths[name])
            if copy.dtypes != df.dtypes or _digest(copy) != originals[name]:
                raise PublishError(f"{name} at {paths[name]} differs from the stored table")
            report.append((profile, name, originals[name][0]))
    return spark.createDataFrame(report, "profile string, table_name string, rows long")


def export_claims(fact_treatments: DataFrame, dim_patients: DataFrame, root: str) -> DataFrame:
    """Store every billable treatment as a claim, apart for each insurance type, and return the claims.

    Treatments whose cost is NULL, NaN, zero or negative cannot be billed; they are stored in
    full at ``<root>/unbillable``. Claims lie at ``<root>/claims/insurer=<type>``, with the type
    written as in a URL after ``type-``, so that empty, padded and differently spelled types
    keep folders of their own. Both replace the previous export.
    """
    spark = fact_treatments.sparkSession
    billable = fact_treatments.where("is_billable")
    has_cost = F.coalesce((F.col("cost") > 0) & ~F.isnan("cost"), F.lit(False))
    write_table(billable.where(~has_cost), f"{root}/unbillable")
    details = ["insurance_type", "first_name", "last_name", "date_of_birth"]
    claims = lookup(billable.where(has_cost), dim_patients, "patient_id", details, salt_by=["treatment_id"]).select(*CLAIM_COLUMNS)
    insurer = F.concat(F.lit("type-"), F.url_encode("insurance_type"))
    write_table(claims.withColumn("insurer", insurer), f"{root}/claims", partition_by=["insurer"])
    return spark.read.schema(claims.schema).parquet(f"{root}/claims").select(*CLAIM_COLUMNS)


def _patient_keys(patients: DataFrame, secret: bytes) -> DataFrame:
    """(patient_id, patient_key): a keyed hash of each id.

    The secret travels inside the function, so that it shows in no plan, log or event file.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            keys = [hmac.new(secret, str(i).encode(), hashlib.sha256).hexdigest() for i in ids.to_pylist()]
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.string())], ["patient_id", "patient_key"])

    return patients.select("patient_id").mapInArrow(keyed, "patient_id long, patient_key string")


def release_encounters(fact_encounters: DataFrame, dim_patients: DataFrame, secret: bytes, as_of: date, path: str) -> DataFrame:
    """Store encounters without anything that names a patient, and return them as stored.

    ``patient_key`` tells patients apart and cannot be computed without ``secret``; the same
    secret gives the same keys. Ages of 90 and more count as 90, times become years, and
    diagnoses other than the known conditions become ``OTHER``, since free text may describe
    the patient.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    born = F.col("date_of_birth")
    age = F.when(born <= F.lit(as_of), F.least(completed_years(born, as_of), F.lit(OLDEST_AGE))).cast("int")
    people = dim_patients.select("patient_id", age.alias("age"), "gender", "insurance_type").join(_patient_keys(dim_patients, secret), "patient_id")
    joined = lookup(fact_encounters, people, "patient_id", ["patient_key", "age", "gender", "insurance_type"], salt_by=["encounter_id"])
    plain = F.lower(F.trim("diagnosis"))
    diagnosis = F.when(F.col("diagnosis").isNotNull(), F.lit("OTHER"))
    for condition in CONDITIONS:
        diagnosis = F.when(plain == condition.lower(), F.lit(condition)).otherwise(diagnosis)
    released = joined.withColumns({"diagnosis": diagnosis, "encounter_year": F.year("encounter_timestamp")}).select(*RELEASE_COLUMNS)
    write_table(released, path)
    return fact_encounters.sparkSession.read.parquet(path)
