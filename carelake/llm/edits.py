"""Edit distances between sequences of words, by Myers' bit-parallel method."""

from __future__ import annotations

import re
from collections.abc import Hashable, Sequence

_WORDS = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """The words of ``text`` in small letters, without punctuation."""
    return _WORDS.findall(text.lower()) if text else []


def closest(pattern: Sequence[Hashable], text: Sequence[Hashable], whole: bool = False) -> tuple[int, int]:
    """(distance, end): where in ``text`` a part ends that is closest to ``pattern``.

    Insertions, deletions and replacements of an item count 1. The first of equal ends wins.
    With ``whole``, all of ``text`` is compared, not a part.
    """
    if not pattern:
        return (len(text) if whole else 0), (len(text) if whole else 0)
    full = (1 << len(pattern)) - 1
    top = 1 << len(pattern) - 1
    places: dict[Hashable, int] = {}
    for i, item in enumerate(pattern):
        places[item] = places.get(item, 0) | 1 << i
    up, down, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, item in enumerate(text, 1):
        equal = places.get(item, 0)
        level = ((equal & up) + up ^ up) | equal
        more = down | full & ~(level | up)
        less = up & level
        distance += bool(more & top) - bool(less & top)
        more, less = (more << 1 | whole) & full, less << 1 & full
        up, down = less | full & ~(equal | down | more), more & (equal | down)
        if distance < best[0]:
            best = (distance, end)
    return (distance, len(text)) if whole else best
