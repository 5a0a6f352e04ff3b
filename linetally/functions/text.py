"""White-space aware string expressions.

Input files come from many editors and systems, so "white space" here is the
full set that a Python ``str.split()`` / ``str.strip()`` treats as space, not
just the ASCII blank. Everything is a JVM-side regular expression so that it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a Java regular-expression class.
WHITESPACE_CLASS = (
    "[\\u0009-\\u000D\\u001C-\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

_SPACE_RUN = f"{WHITESPACE_CLASS}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove white space at both ends (``F.trim`` only removes the blank)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def split_ws(c: str | Column) -> Column:
    """Tokens of a string: maximal runs of non-white-space characters.

    Splitting at white-space runs leaves an empty string in front of leading
    space and after trailing space (and one for a blank string); removing
    the empty strings gives exactly the tokens, in order, in one regex pass.
    """
    return F.array_remove(F.split(_col(c), _SPACE_RUN, -1), "")


def split_fields(c: str | Column, sep: str) -> Column:
    """Split at a literal one-character separator, keeping empty fields."""
    return F.split(_col(c), "\\" + sep if sep in "\\^$.|?*+()[]{}" else sep, -1)
