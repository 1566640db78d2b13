"""Storage profiles: where feeds are read and layers written.

A pipeline configuration is a flat JSON object. For each profile name (``local``,
``container``, ``s3``, or ``doc_airflow`` for a container run by a scheduler) it holds:

* ``<profile>_raw_patients``, ``<profile>_raw_encounters``, ``<profile>_raw_treatments``:
  feed locations (any Hadoop file-system URI: a path, ``file:``, ``hdfs:``, ``s3a:``);
* ``<profile>_output_path``: root under which ``<root>/<layer>/<table>`` is written;
* optional ``<profile>_raw_format`` (``csv``, ``parquet``, ``orc`` or ``json``; by
  default taken from the feed's file extension, CSV otherwise),
  ``<profile>_output_format`` (default ``parquet``) and ``<profile>_write_mode``
  (default ``overwrite``).

An unknown profile or a missing key is an error, never a silent no-op.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from carelake.model import ENTITY_NAMES

CONFIG_ENV = "PIPELINE_CONFIG_PATH"
PROFILES = ("local", "container", "s3")
# Every name that a configuration may use as a prefix.
NAMES = (*PROFILES, "doc_airflow")
_FORMATS = ("csv", "parquet", "orc", "json")


class ConfigError(RuntimeError):
    """The pipeline configuration is unset, missing or incomplete."""


@dataclass(frozen=True)
class StorageProfile:
    """Resolved locations for one profile."""

    name: str
    raw: dict[str, str]
    raw_format: dict[str, str]
    output_root: str
    output_format: str = "parquet"
    write_mode: str = "overwrite"


def load_config(path: str | None = None, spark: SparkSession | None = None) -> dict[str, Any]:
    """Load the JSON configuration named by ``path`` or by ``$PIPELINE_CONFIG_PATH``.

    A local path is read directly; a URI with a scheme other than ``file:`` is read
    through Spark, so the file may live on the cluster's shared storage.
    """
    path = path or os.environ.get(CONFIG_ENV)
    if not path:
        raise ConfigError(f"no pipeline configuration: set {CONFIG_ENV}")
    scheme = path.split(":", 1)[0] if "://" in path else ""
    if scheme in ("", "file"):
        local = path[len("file://"):] if scheme == "file" else path
        if not os.path.isfile(local):
            raise ConfigError(f"pipeline configuration not found: {path}")
        with open(local, encoding="utf-8") as fh:
            return json.load(fh)
    if spark is None:
        raise ConfigError(f"a Spark session is needed to read {path}")
    try:
        text = spark.read.text(path, wholetext=True).first()
    except Exception as exc:
        raise ConfigError(f"pipeline configuration not readable: {path}") from exc
    if text is None:
        raise ConfigError(f"pipeline configuration is empty: {path}")
    return json.loads(text[0])


def _format_of(path: str) -> str:
    stem = path.rstrip("/").rsplit("/", 1)[-1].lower()
    for fmt in _FORMATS:
        if stem.endswith("." + fmt):
            return fmt
    return "csv"


def _needed(config: Mapping[str, Any], profile: str, key: str) -> str:
    name = profile.lower()
    if name not in NAMES:
        raise ConfigError(f"unknown storage profile {profile!r}; expected one of {NAMES}")
    full = f"{name}_{key}"
    if config.get(full) in (None, ""):
        raise KeyError(f"configuration key {full!r} is missing")
    return str(config[full])


def output_location(config: Mapping[str, Any], profile: str) -> str:
    """The root under which ``profile`` keeps its layers; fail on unknown or missing keys."""
    return _needed(config, profile, "output_path").rstrip("/")


def resolve_profile(config: Mapping[str, Any], profile: str) -> StorageProfile:
    """Resolve one profile's feed and output locations; fail on unknown or missing keys."""
    name = profile.lower()
    raw = {entity: _needed(config, name, f"raw_{entity}") for entity in ENTITY_NAMES}
    fmt_override = config.get(f"{name}_raw_format")
    raw_format = {e: (fmt_override or _format_of(p)) for e, p in raw.items()}
    for fmt in raw_format.values():
        if fmt not in _FORMATS:
            raise ConfigError(f"unsupported feed format {fmt!r}")
    return StorageProfile(
        name=name,
        raw=raw,
        raw_format=raw_format,
        output_root=output_location(config, name),
        output_format=str(config.get(f"{name}_output_format", "parquet")),
        write_mode=str(config.get(f"{name}_write_mode", "overwrite")),
    )


def profile_locations(profile: StorageProfile, layers: dict[str, list[str]]) -> list[tuple[str, str, str, str]]:
    """Every (profile, kind, name, location) the profile resolves: feeds, then layer tables."""
    rows = [(profile.name, "feed", e, profile.raw[e]) for e in ENTITY_NAMES]
    for layer, tables in layers.items():
        rows += [(profile.name, layer, t, f"{profile.output_root}/{layer}/{t}") for t in tables]
    return rows
