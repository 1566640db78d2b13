"""The data-creation job: three related synthetic feeds written as headered CSV."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.operators.generate import (
    DEFAULT_AS_OF,
    DEFAULT_SEED,
    generate_encounters,
    generate_patients,
    generate_treatments,
)
from carelake.sources.sinks import read_table, write_table

FEED_FILES = ("patients.csv", "encounters.csv", "treatments.csv")


def generate_raw_files(
    spark: SparkSession,
    out_dir: str,
    patients: int = 1000,
    encounters: int = 5000,
    treatments: int = 2000,
    seed: int = DEFAULT_SEED,
    as_of: date = DEFAULT_AS_OF,
    *,
    like: dict[str, StructType] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write patients.csv, encounters.csv and treatments.csv under ``out_dir``.

    Encounters draw their patients from the generated patients and treatments their
    encounters from the generated encounters, so every key has its parent and every row
    passes the pipeline's checks. Parents are addressed by their generated id directly,
    so no join is needed. Each output is one headered CSV file set (one file per task).
    Returns (file_name, rows) read back from the written files.
    """
    like = like or {}
    frames = {
        "patients.csv": generate_patients(spark, patients, seed, as_of, like=like.get("patients"),
                                          partitions=partitions),
        "encounters.csv": generate_encounters(spark, None, encounters, seed, as_of, patient_count=patients,
                                              like=like.get("encounters"), partitions=partitions),
        "treatments.csv": generate_treatments(spark, None, treatments, seed, as_of, encounter_count=encounters,
                                              like=like.get("treatments"), partitions=partitions),
    }
    for name, df in frames.items():
        write_table(df, f"{out_dir.rstrip('/')}/{name}", "csv", "overwrite")
    parts = [
        read_table(spark, f"{out_dir.rstrip('/')}/{name}", "csv", frames[name].schema)
        .groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("file_name"), F.col("rows"))
        for name in FEED_FILES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
