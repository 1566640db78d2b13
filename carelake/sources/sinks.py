"""Table sinks: one writer for every layer, format and mode.

Layer tables live at ``<root>/<layer>/<table>``. The requested format, mode and options
are always honoured. Spark's file commit protocol makes each table write atomic on its
own; a run that fails between tables leaves earlier tables written, which the jobs
report by naming the layers already written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Takes about a third less room than Spark's default for Parquet.
_PACKED = {"parquet": {"compression": "zstd"}}

LAYERS = ("bronze", "silver", "gold")

# Text formats keep every value: padded text, line breaks, microseconds and infinite numbers.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
TEXT_OPTIONS = {
    "json": _TIMES,
    "csv": _TIMES
    | {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "positiveInf": "Infinity",
        "negativeInf": "-Infinity",
    },
}
# An empty field is NULL and a quoted one is empty text. Readers tell them apart only if NULL
# has a name of its own while reading, which must be no text that can occur.
_READ_OPTIONS = {**TEXT_OPTIONS, "csv": TEXT_OPTIONS["csv"] | {"nullValue": "\x00no value\x00"}}
# A CSV line whose only value is NULL would be empty, and readers skip empty lines.
_SPARE = "_row"


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    *,
    partition_by: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Save ``df`` at ``path`` in ``fmt`` and ``mode`` (defaults: Parquet, overwrite)."""
    if fmt == "csv" and len(df.columns) == 1:
        df = df.withColumn(_SPARE, F.lit(1))
    writer = df.write.format(fmt).mode(mode).options(**TEXT_OPTIONS.get(fmt, {}), **_PACKED.get(fmt, {}))
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace only the partitions present in ``df``; other stored partitions stay."""
    write_table(
        df,
        path,
        fmt,
        "overwrite",
        partition_by=partition_by,
        options={"partitionOverwriteMode": "dynamic", **(options or {})},
    )


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a stored table; with ``schema`` the stored columns are read in its order and types.

    Partition columns of a partitioned table are read with the schema's types instead of
    inferred ones and returned in the schema's column order.
    """
    reader = spark.read.format(fmt).options(**_READ_OPTIONS.get(fmt, {}))
    if schema is None:
        return reader.load(path).drop(_SPARE)
    stored = schema
    if fmt == "csv" and len(schema) == 1:
        stored = StructType([*schema.fields]).add(_SPARE, "integer")
    return reader.schema(stored).load(path).select(*[F.col(f.name) for f in schema.fields])


def write_layer(
    tables: Mapping[str, DataFrame],
    root: str,
    layer: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    parallelism: int = 4,
) -> dict[str, str]:
    """Write each named table to ``<root>/<layer>/<name>``; returns name -> path.

    Up to ``parallelism`` tables are written as concurrent Spark jobs, so that small
    tables (dimensions, KPIs) run alongside a large one instead of after it. Each table's
    write is atomic on its own; the first failure is raised once all writes have ended.
    """
    paths = {name: layer_path(root, layer, name) for name in tables}
    write_tables({paths[name]: df for name, df in tables.items()}, fmt, mode, options, parallelism)
    return paths


def write_tables(
    tables: Mapping[str, DataFrame],
    fmt: str = "parquet",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    parallelism: int = 4,
) -> None:
    """Write each table to the path that it is listed under, several at a time."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables))), thread_name_prefix="write") as pool:
        futures = [pool.submit(write_table, df, path, fmt, mode, options=options) for path, df in tables.items()]
    for future in futures:
        future.result()


def read_layer(
    spark: SparkSession,
    root: str,
    layer: str,
    names: Sequence[str],
    fmt: str = "parquet",
    schemas: Mapping[str, StructType] | None = None,
) -> dict[str, DataFrame]:
    """Read stored layer tables back by name."""
    schemas = schemas or {}
    return {
        n: read_table(spark, layer_path(root, layer, n), fmt, schemas.get(n)) for n in names
    }


def stored_row_counts(
    spark: SparkSession,
    root: str,
    layer: str,
    names: Sequence[str],
    fmt: str = "parquet",
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """(table_name, rows) for stored layer tables, read back from storage in one job."""
    frames = read_layer(spark, root, layer, names, fmt, schemas)
    parts = [
        frames[n].groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), F.col("rows")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
