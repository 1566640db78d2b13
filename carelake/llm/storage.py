"""Intermediate tables on shared storage, and the package's code on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import carelake
from carelake.runtime import scratch_folder

_shipped: set[str] = set()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written as Parquet under the shared checkpoint folder and read back.

    This cuts lineage, survives lost executors, and tells Spark the table's real size, so
    that a later join broadcasts it only when it is small.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, purpose)
    rows.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the Python workers, once for each application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    root = Path(carelake.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="carelake-code-"), "carelake-code.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
