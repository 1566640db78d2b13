"""Feed readers, lineage, storage profiles and table sinks."""

from carelake.sources.feeds import (
    ingest_encounters,
    ingest_feed,
    ingest_patients,
    ingest_row_counts,
    ingest_treatments,
    read_feed,
    scan_csv,
    stamp_lineage,
)
from carelake.sources.profiles import StorageProfile, load_config, resolve_profile
from carelake.sources.sinks import (
    layer_path,
    overwrite_partitions,
    read_layer,
    stored_row_counts,
    write_layer,
    write_table,
)

__all__ = [
    "StorageProfile",
    "ingest_encounters",
    "ingest_feed",
    "ingest_patients",
    "ingest_row_counts",
    "ingest_treatments",
    "layer_path",
    "load_config",
    "overwrite_partitions",
    "read_feed",
    "read_layer",
    "resolve_profile",
    "scan_csv",
    "stamp_lineage",
    "stored_row_counts",
    "write_layer",
    "write_table",
]
