"""Column expressions shared by the operators: white space, numbers, dates, export text."""

from linetally.functions.dates import calendar_month, month_token
from linetally.functions.export import pair_line, quote_word
from linetally.functions.numbers import is_finite, is_number, parse_number, parse_trimmed_number
from linetally.functions.text import WHITESPACE_CLASS, split_fields, split_ws, trim_ws

__all__ = [
    "WHITESPACE_CLASS",
    "calendar_month",
    "is_finite",
    "is_number",
    "month_token",
    "pair_line",
    "parse_number",
    "parse_trimmed_number",
    "quote_word",
    "split_fields",
    "split_ws",
    "trim_ws",
]
