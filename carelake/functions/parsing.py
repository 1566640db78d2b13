"""Strict, non-failing parsing of text dates and times.

Feeds deliver dates and times as text in many shapes. Only the exact documented form
is accepted; anything else becomes NULL instead of failing the job (ANSI mode raises on
``to_date`` of bad text) or being silently reinterpreted (lenient parsers turn
``2024-1-5`` or ``2022-02-29`` into some date). A regular-expression guard fixes the
shape, so the result does not depend on the session's date parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with a four-digit year and zero-padded month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# yyyy-MM-dd HH:mm:ss on a 24-hour clock, every field zero-padded.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """Calendar date of text written exactly ``yyyy-MM-dd``; NULL for any other text."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def strict_timestamp(c: str | Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of text written exactly ``yyyy-MM-dd HH:mm:ss``.

    No time zone is applied, so a time that falls in a daylight-saving gap of the
    session zone is kept as written. Impossible dates (``2025-02-30``) give NULL.
    """
    text = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(
            years=part(1, 4),
            months=part(6, 2),
            days=part(9, 2),
            hours=part(12, 2),
            mins=part(15, 2),
            secs=part(18, 2),
        ),
    )
