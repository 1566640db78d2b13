"""Column expressions shared by the operators; all are built-in Spark functions."""

from carelake.functions.draws import draw_index, draw_unit, pick
from carelake.functions.parsing import strict_date, strict_timestamp
from carelake.functions.text import standardize_text

__all__ = [
    "draw_index",
    "draw_unit",
    "pick",
    "standardize_text",
    "strict_date",
    "strict_timestamp",
]
