"""Standardisation of categorical text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _normalise(value: str) -> str | None:
    out = value.strip(" ").upper()
    return out or None


def resolve_synonyms(synonyms: Mapping[str, str]) -> dict[str, str | None]:
    """Normalise both sides of a synonym table and follow chains to their end.

    ``{"OUT-PATIENT": "OUTPATIENT", "O/P": "OUT-PATIENT"}`` maps both spellings to
    ``OUTPATIENT``, so standardising twice gives the same result as once. A cycle has
    no canonical value and is rejected.
    """
    table: dict[str, str | None] = {}
    for left, right in synonyms.items():
        key = _normalise(left)
        if key is None:
            raise ValueError(f"synonym with an empty left side: {left!r}")
        table[key] = _normalise(right) if right is not None else None
    resolved: dict[str, str | None] = {}
    for key, value in table.items():
        seen = {key}
        while value is not None and value in table and table[value] != value:
            if value in seen:
                raise ValueError(f"synonym cycle through {value!r}")
            seen.add(value)
            value = table[value]
        if value != key:
            resolved[key] = value
    return resolved


def standardize_text(c: str | Column, synonyms: Mapping[str, str] | None = None) -> Column:
    """Trim spaces, upper-case, turn empty text into NULL, then map known synonyms.

    Trimming removes leading and trailing space characters; upper-casing follows the
    Unicode case mapping of the JVM. Synonyms are matched on whole normalised values.
    """
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.nullif(F.upper(F.trim(col)), F.lit(""))
    table = resolve_synonyms(synonyms or {})
    if not table:
        return cleaned
    lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.when(F.map_contains_key(lookup, cleaned), F.try_element_at(lookup, cleaned)).otherwise(
        cleaned
    )
