"""Continuous ingestion of arriving feed files with Structured Streaming."""

from carelake.streaming.ingest import (
    ingest_stream,
    ingest_stream_encounters,
    stream_lineage,
    stream_unit_hourly,
    unit_hourly_counts,
)

__all__ = ["ingest_stream", "ingest_stream_encounters", "stream_lineage", "stream_unit_hourly", "unit_hourly_counts"]
