"""Typed comma-separated scans of the customer and order files.

This is the permissive reading of the files: no header, no trimming, a missing or
empty field is NULL, extra fields are ignored and a bad value becomes NULL while
the row stays. Empty lines carry no record.

A field that starts with a double quote ends at the next quote, if only spaces or
tabs stand between that one and a comma or the line's end. Its commas do not
split and its outer quotes go. If anything else follows the quote, the field was
not quoted after all: it keeps all its quotes and ends at the next comma. If no
quote follows, the field takes the rest of the line. Between quotes a backslash
escapes a quote or a backslash. One pattern cuts the first fields of a line by
these rules, however long the line is, in the same stage as the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.numbers import parse_trimmed_number

#: From an opening quote to the next one that no backslash escapes.
_QUOTED = r'(?>"(?s:.*?)(?<!\\)(?:\\\\)*+")'
_CLOSED = rf"{_QUOTED}[ \t]*+"
_FIELD = rf'(?>{_CLOSED}(?=,|\z)|{_QUOTED}[^,]*+|"(?s:.*+)|[^,]*+)'


def _unquoted(field: Column) -> Column:
    """The text that a field stands for, NULL if it is empty."""
    closed, opened = field.rlike(rf"^{_CLOSED}\z"), ~field.rlike(f"^{_QUOTED}")
    inner = F.when(closed, F.regexp_extract(field, r'^"((?s:.*))"', 1)).when(opened, F.substring(field, 2, 2**31 - 1))
    quoted = F.coalesce(F.regexp_replace(inner, r'\\(["\\])', "$1"), field)
    return F.nullif(F.when(field.startswith('"'), quoted).otherwise(field), F.lit(""))


def _fields(lines: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``line_id`` and the first fields of every line that is not empty."""
    pattern = f"^({_FIELD})" + f"(?:,({_FIELD}))?" * (len(names) - 1)
    cut = [F.regexp_extract("line", pattern, i + 1).alias(name) for i, name in enumerate(names)]
    return lines.where(F.col("line") != "").select("line_id", *cut).select("line_id", *(_unquoted(F.col(name)).alias(name) for name in names))


def scan_customers(lines: DataFrame) -> DataFrame:
    """``line_id, id, start_date, name`` for every non-empty customer line."""
    return _fields(lines, ("id", "start_date", "name"))


def scan_orders(lines: DataFrame) -> DataFrame:
    """``line_id, id, total`` for every non-empty order line.

    The total is the second field read as a number (surrounding white space
    allowed), else NULL.
    """
    return _fields(lines, ("id", "total")).withColumn("total", parse_trimmed_number("total"))
