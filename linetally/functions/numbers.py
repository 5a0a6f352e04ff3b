"""Number parsing with one fixed grammar for every ingest path.

A number is an optional sign followed by digits with an optional fraction (or
a fraction alone) and an optional exponent, or one of ``nan``, ``inf`` and
``infinity`` in any case. Spark's own cast accepts more than that (``1.5d``,
hexadecimal floats) and less (a signed ``nan``), so the text is checked with a
regular expression first and only then converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import _col, trim_ws

NUMBER_PATTERN = (
    "^[+-]?(?:(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    "|(?i:nan|inf|infinity))$"
)
_NAN_PATTERN = "^[+-]?(?i:nan)$"


def is_number(c: str | Column) -> Column:
    """True where the (already trimmed) text is a number; NULL stays NULL."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Double value of already trimmed text, or NULL if it is not a number."""
    text = _col(c)
    return (
        F.when(~text.rlike(NUMBER_PATTERN), F.lit(None).cast("double"))
        .when(text.rlike(_NAN_PATTERN), F.lit(float("nan")))
        .otherwise(text.try_cast("double"))
    )


def parse_trimmed_number(c: str | Column) -> Column:
    """Double value of text after trimming white space, else NULL."""
    return parse_number(trim_ws(c))


def is_finite(c: str | Column) -> Column:
    """True for values other than NaN and the infinities (NULL for NULL)."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != float("inf"))
