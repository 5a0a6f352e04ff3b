"""Text form of ``(word, count)`` pairs for the exported frequency tables.

Each line reads like a Python tuple literal, ``('word', 3)``: the word is
quoted with single quotes, backslashes doubled and single quotes escaped,
unless it contains a single quote and no double quote, in which case it is
put between double quotes with backslashes doubled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import _col


def quote_word(c: str | Column) -> Column:
    word = _col(c)
    doubled = F.replace(word, F.lit("\\"), F.lit("\\\\"))
    use_double = F.contains(word, F.lit("'")) & ~F.contains(word, F.lit('"'))
    return F.when(use_double, F.concat(F.lit('"'), doubled, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(doubled, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def pair_line(word: str | Column, count: str | Column) -> Column:
    """``('word', 3)`` for one word and its count."""
    return F.concat(
        F.lit("("), quote_word(word), F.lit(", "), _col(count).cast("string"), F.lit(")")
    )
