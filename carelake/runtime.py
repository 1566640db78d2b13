"""Session-level helpers: where scratch tables go.

Intermediate and scratch tables are written under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never under a machine-local temporary folder, so
that every executor sees them and a lost executor cannot take them with it. Only when
the session names no such folder (a local test session) is one created here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_made: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one only if none is set.

    The folder is also registered with the SparkContext, so that ``DataFrame.checkpoint``
    writes there. A session on a cluster must name one: its executors could not share a
    folder on the driver's local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage; a machine-local "
                "folder is only used by local sessions"
            )
        root = tempfile.mkdtemp(prefix="carelake-checkpoints-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    folder = f"{checkpoint_root(spark)}/carelake/{purpose}/{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``scratch_folder`` named in this run, once nothing reads it any more."""
    if folder not in _made:
        raise ValueError(f"not a scratch folder of this run: {folder}")
    delete_folder(spark, folder)
    _made.remove(folder)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which the caller must have written in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * 1024**2) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of feeds on ``total_cores`` cores.

    Shuffle partitions aim at ``target_partition_bytes`` of input per task (at least two
    waves of tasks over all cores), so that each partition fits comfortably in executor
    memory. Adaptive execution may then merge small partitions and split skewed ones at run
    time. Apply the result when building the session, for example
    ``SparkSession.builder.config(map=scale_settings(...))``.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
