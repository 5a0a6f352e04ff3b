"""Day-first start dates as written in the customer file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.text import _col

# Day and month of one or two digits, a year of exactly four, nothing more.
DAY_FIRST_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def day_first_date(c: str | Column) -> Column:
    """The date of a real day/month/year text, else NULL.

    The shape check keeps out what the lenient date parser would accept
    (three-digit days, trailing times), and ``try_to_date`` rejects dates
    that do not exist such as 31/02.
    """
    text = _col(c)
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, "d/M/yyyy"))


def calendar_month(c: str | Column) -> Column:
    """Month 1-12 of a real day/month/year date, else NULL."""
    return F.month(day_first_date(c)).cast("int")


def calendar_year(c: str | Column) -> Column:
    """Year of a real day/month/year date, else NULL."""
    return F.year(day_first_date(c)).cast("int")


def month_token(c: str | Column) -> Column:
    """The raw text between the first and second slash of a date."""
    return F.get(F.split(_col(c), "/", -1), 1)
