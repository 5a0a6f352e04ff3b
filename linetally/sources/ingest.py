"""Validated ingest of landed lines, and the lines it rejects.

Validation keeps a line only if it has the expected shape, trims every field
and drops everything else; the matching ``*_rejects`` functions list the
dropped lines with the rule they break, so losses are visible. All checks are
column expressions evaluated in the scan stage: no shuffle, no Python.

Customer line: trimmed, it splits at commas into exactly three fields and the
second, trimmed, splits at ``/`` into exactly three parts (the date is not
checked against the calendar). Order line: trimmed, it splits at commas into
exactly two fields and the second, trimmed, is a number. Quotes carry no
meaning here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.numbers import is_finite, parse_number, parse_trimmed_number
from linetally.functions.text import split_fields, trim_ws


def _customer_parts(lines: DataFrame) -> DataFrame:
    fields = split_fields(trim_ws("line"), ",")
    date = trim_ws(F.get(fields, 1))
    return lines.select(
        "*",
        (F.size(fields) == 3).alias("_ok_fields"),
        (F.size(split_fields(date, "/")) == 3).alias("_ok_date"),
        trim_ws(F.get(fields, 0)).alias("_id"),
        date.alias("_date"),
        trim_ws(F.get(fields, 2)).alias("_name"),
    )


def valid_customer_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid customer lines as ``line_id, id, start_date, name`` plus ``keep`` columns."""
    parts = _customer_parts(lines)
    return parts.where(F.col("_ok_fields") & F.col("_ok_date")).select(
        "line_id",
        F.col("_id").alias("id"),
        F.col("_date").alias("start_date"),
        F.col("_name").alias("name"),
        *keep,
    )


def ingest_customers(lines: DataFrame) -> DataFrame:
    """One row per valid customer line: ``line_id, id, start_date, name``."""
    return valid_customer_rows(lines)


def customer_rejects(lines: DataFrame) -> DataFrame:
    """Customer lines that validation drops: ``line_id, reason, line``.

    ``reason`` is ``fields`` when the trimmed line does not have exactly three
    comma fields, else ``date``.
    """
    parts = _customer_parts(lines)
    return parts.where(~(F.col("_ok_fields") & F.col("_ok_date"))).select(
        "line_id",
        F.when(~F.col("_ok_fields"), F.lit("fields")).otherwise(F.lit("date")).alias("reason"),
        "line",
    )


def _order_parts(lines: DataFrame) -> DataFrame:
    fields = split_fields(trim_ws("line"), ",")
    return lines.select(
        "*",
        (F.size(fields) == 2).alias("_ok_fields"),
        trim_ws(F.get(fields, 0)).alias("_id"),
        parse_trimmed_number(F.get(fields, 1)).alias("_total"),
    )


def valid_order_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid order lines as ``line_id, id, total`` plus ``keep`` columns."""
    parts = _order_parts(lines)
    return parts.where(F.col("_ok_fields") & F.col("_total").isNotNull()).select(
        "line_id", F.col("_id").alias("id"), F.col("_total").alias("total"), *keep
    )


def ingest_orders(lines: DataFrame) -> DataFrame:
    """One row per valid order line (repeats kept): ``line_id, id, total``.

    NaN and the infinities are kept as values; an empty id stays ``''``.
    """
    return valid_order_rows(lines)


def order_rejects(lines: DataFrame) -> DataFrame:
    """Order lines that validation drops: ``line_id, reason, line``.

    ``reason`` is ``fields`` when the trimmed line does not have exactly two
    comma fields, else ``total``.
    """
    return checked_order_rows(lines).where("reason is not null").select("line_id", "reason", "line")


def checked_order_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, line, reason, id, total`` plus ``keep`` columns for every order line.

    ``reason`` is that of :func:`order_rejects`, NULL for a valid line. ``id`` and
    ``total`` are NULL for an invalid one.
    """
    reason = F.when(~F.col("_ok_fields"), "fields").when(F.col("_total").isNull(), "total")
    checked = _order_parts(lines).withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return checked.select("line_id", "line", "reason", F.when(valid, F.col("_id")).alias("id"), F.when(valid, F.col("_total")).alias("total"), *keep)


def numbers_lenient(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, value`` for every line that, trimmed, is a number.

    NaN and the infinities are kept; blank, junk and decimal-comma lines drop.
    """
    value = parse_trimmed_number("line")
    return lines.select("line_id", value.alias("value"), *keep).where(F.col("value").isNotNull())


def numbers_strict(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, value`` for every non-blank line; the job fails on any other line.

    The first bad line is looked for before any row is returned, and every row
    passes a filter on the outcome. So each use of the result fails, whichever
    columns or however few rows it takes.
    """
    text = trim_ws("line")
    first_bad = number_rejects(lines).agg(F.min("line_id")).scalar()
    failure = F.raise_error(F.concat(F.lit("not a number at line_id "), first_bad.cast("string"))).cast("boolean")
    good = lines.where(F.when(first_bad.isNotNull(), failure).otherwise(text != ""))
    return good.select("line_id", parse_number(text).alias("value"), *keep)


def number_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not numbers: ``line_id, line``."""
    text = trim_ws("line")
    return lines.where((text != "") & parse_number(text).isNull()).select("line_id", "line")


def finite_values(numbers: DataFrame, column: str = "value") -> DataFrame:
    """Rows whose value is finite; statistics skip NaN and the infinities."""
    return numbers.where(is_finite(column))
