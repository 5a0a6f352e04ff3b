"""Numeric-profile queries over ``number_lines`` (and over order totals).

The numeric series is every line that, trimmed, is a number; statistics use
its finite values. Each function takes the session and the data folder and
returns a lazy DataFrame; ``*_SQL`` constants restate the result in DuckDB
SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import histogram as H
from linetally.operators import stats as S
from linetally.operators.ranks import medians
from linetally.plans.sqltext import NUMBERS, VALID_ORDERS, finite, number, trimmed
from linetally.sources import ingest
from linetally.sources.lines import read_line_table, table_path


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "number_lines"))


def series(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The finite values of the numeric series: ``line_id, value`` plus ``keep``."""
    return ingest.finite_values(ingest.numbers_lenient(number_lines(spark, data_dir), keep))


# -- ingest -------------------------------------------------------------------


def numbers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, value`` for every line that is a number; others drop."""
    return ingest.numbers_lenient(number_lines(spark, data_dir))


PARSED_NUMBERS_SQL = f"WITH {NUMBERS} SELECT line_id, value FROM nums WHERE value IS NOT NULL"


def numbers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, value`` for every non-blank line, failing on any non-number."""
    return ingest.numbers_strict(number_lines(spark, data_dir))


def number_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, line`` for non-blank lines that are not numbers."""
    return ingest.number_rejects(number_lines(spark, data_dir))


REJECTED_NUMBER_LINES_SQL = f"""
SELECT line_id, line FROM number_lines
WHERE {trimmed('line')} <> '' AND ({number(trimmed('line'))}) IS NULL
"""


# -- single statistics ----------------------------------------------------------


def _moment(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    return S.moments(series(spark, data_dir)).select(*columns)


def value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n``: the number of finite values."""
    return _moment(spark, data_dir, "n")


VALUE_COUNT_SQL = f"WITH {NUMBERS} SELECT count(*) AS n FROM vals"


def value_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``total``: the sum of the finite values."""
    return _moment(spark, data_dir, "total")


VALUE_SUM_SQL = f"WITH {NUMBERS} SELECT sum(value) AS total FROM vals"


def value_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``mean``: the mean of the finite values to 4 places."""
    return _moment(spark, data_dir, F.round("mean", 4).alias("mean"))


VALUE_MEAN_SQL = f"WITH {NUMBERS} SELECT round(avg(value), 4) AS mean FROM vals"


def variance_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``var_pop``: population variance (divisor n)."""
    return _moment(spark, data_dir, "var_pop")


POPULATION_VARIANCE_SQL = f"WITH {NUMBERS} SELECT var_pop(value) AS var_pop FROM vals"


def stddev_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``stddev``: population standard deviation to 4 places."""
    return _moment(spark, data_dir, F.round("stddev_pop", 4).alias("stddev"))


POPULATION_STDDEV_SQL = f"WITH {NUMBERS} SELECT round(stddev_pop(value), 4) AS stddev FROM vals"


def stddev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``stddev``: sample standard deviation (divisor n - 1) to 4 places."""
    return _moment(spark, data_dir, F.round("stddev_samp", 4).alias("stddev"))


SAMPLE_STDDEV_SQL = f"WITH {NUMBERS} SELECT round(stddev_samp(value), 4) AS stddev FROM vals"


def value_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``minimum``: the smallest finite value."""
    return _moment(spark, data_dir, "minimum")


VALUE_MIN_SQL = f"WITH {NUMBERS} SELECT min(value) AS minimum FROM vals"


def value_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``maximum``: the largest finite value."""
    return _moment(spark, data_dir, "maximum")


VALUE_MAX_SQL = f"WITH {NUMBERS} SELECT max(value) AS maximum FROM vals"


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``value_range``: largest minus smallest finite value."""
    return _moment(spark, data_dir, "value_range")


VALUE_RANGE_SQL = f"WITH {NUMBERS} SELECT max(value) - min(value) AS value_range FROM vals"


def _median_row(values: DataFrame) -> DataFrame:
    """One row ``median_interpolated, median_discrete`` (NULL for no values)."""
    pair = medians(values, "value")
    return pair.select(
        ((F.col("median_low") + F.col("median_high")) / 2).alias("median_interpolated"),
        F.col("median_low").alias("median_discrete"),
    )


def median_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``median``: exact middle value, or mean of the two middle values."""
    return _median_row(series(spark, data_dir)).select(F.col("median_interpolated").alias("median"))


INTERPOLATED_MEDIAN_SQL = f"WITH {NUMBERS} SELECT median(value) AS median FROM vals"


def median_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``median``: the exact value at rank ceil(n/2)."""
    return _median_row(series(spark, data_dir)).select(F.col("median_discrete").alias("median"))


LOWER_MEDIAN_SQL = f"WITH {NUMBERS} SELECT quantile_disc(value, 0.5) AS median FROM vals"


def approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``median``: a value within rank error n/10000 of the median."""
    return S.approx_median(series(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``p, value`` for the deciles, each within rank error n/10000."""
    return S.approx_quantiles(series(spark, data_dir))


# -- histograms -----------------------------------------------------------------


def histogram_fixed(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """``lo, freq`` per non-empty bucket of ``width`` aligned to zero."""
    return H.fixed_histogram(series(spark, data_dir), width=width)


FIXED_WIDTH_HISTOGRAM_SQL = (
    f"WITH {NUMBERS} SELECT CAST(floor(value / 10) AS BIGINT) * 10 AS lo, count(*) AS freq "
    "FROM vals GROUP BY 1"
)


def histogram_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lo, width, freq`` with the width derived from the range (about 20 buckets)."""
    return H.adaptive_histogram(series(spark, data_dir))


_ADAPTIVE = """
w AS (SELECT greatest(10, CAST(floor((max(value) - min(value)) / 20) AS BIGINT)) AS width FROM vals),
h AS (
  SELECT CAST(floor(value / width) AS BIGINT) * width AS lo, width, count(*) AS freq
  FROM vals, w GROUP BY 1, 2
)"""

ADAPTIVE_HISTOGRAM_SQL = f"WITH {NUMBERS}, {_ADAPTIVE} SELECT lo, width, freq FROM h"

_REPORT = """
SELECT lo, lo + width - 1 AS hi, freq,
       round_even(CAST(freq * 10000 AS DOUBLE) / sum(freq) OVER (), 0) / 100 AS pct,
       repeat('#', CAST(floor(freq * 30 / max(freq) OVER ()) AS INTEGER)) AS bar
FROM h"""


def histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lo, hi, freq, pct, bar`` for the adaptive histogram of the series."""
    report = H.histogram_report(H.adaptive_histogram(series(spark, data_dir)))
    return report.select("lo", "hi", "freq", "pct", "bar")


HISTOGRAM_REPORT_SQL = f"WITH {NUMBERS}, {_ADAPTIVE} {_REPORT}"


# -- profiles -------------------------------------------------------------------


def value_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows ``summary, value``: count, mean, stddev, min, max."""
    return S.describe(series(spark, data_dir))


SUMMARY_TABLE_SQL = f"""
WITH {NUMBERS}, s AS (
  SELECT CAST(count(*) AS DOUBLE) AS c, avg(value) AS m, stddev_samp(value) AS sd,
         min(value) AS lo, max(value) AS hi FROM vals
)
SELECT 'count' AS summary, c AS value FROM s UNION ALL SELECT 'mean', m FROM s
UNION ALL SELECT 'stddev', sd FROM s UNION ALL SELECT 'min', lo FROM s UNION ALL SELECT 'max', hi FROM s
"""

PROFILE_COLUMNS = (
    "n",
    "total",
    "mean",
    "median_interpolated",
    "median_discrete",
    "var_pop",
    "stddev_pop",
    "stddev_samp",
    "minimum",
    "maximum",
    "value_range",
)


def number_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with every statistic of the series, unrounded."""
    return S.profile(series(spark, data_dir)).select(*PROFILE_COLUMNS)


FULL_PROFILE_SQL = f"""
WITH {NUMBERS}
SELECT count(*) AS n, sum(value) AS total, avg(value) AS mean, median(value) AS median_interpolated,
       quantile_disc(value, 0.5) AS median_discrete, var_pop(value) AS var_pop,
       stddev_pop(value) AS stddev_pop, stddev_samp(value) AS stddev_samp,
       min(value) AS minimum, max(value) AS maximum, max(value) - min(value) AS value_range
FROM vals
"""


def number_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_file, n, mean, median, stddev, minimum, maximum`` per file."""
    values = series(spark, data_dir, keep=("source_file",))
    prof = S.profile(values, group=("source_file",))
    return prof.select(
        "source_file",
        "n",
        "mean",
        F.col("median_interpolated").alias("median"),
        F.col("stddev_pop").alias("stddev"),
        "minimum",
        "maximum",
    )


PROFILE_PER_FILE_SQL = f"""
WITH {NUMBERS}
SELECT source_file, count(*) AS n, avg(value) AS mean, median(value) AS median,
       stddev_pop(value) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM vals GROUP BY source_file
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finite totals of the valid order rows, repeats included: ``value``."""
    lines = read_line_table(spark, table_path(data_dir, "order_lines"))
    orders = ingest.ingest_orders(lines).select(F.col("total").alias("value"))
    return ingest.finite_values(orders)


def order_total_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, mean, median, stddev, minimum, maximum`` of the valid order totals."""
    prof = S.profile(order_totals(spark, data_dir))
    return prof.select(
        "n",
        "mean",
        F.col("median_interpolated").alias("median"),
        F.col("stddev_pop").alias("stddev"),
        "minimum",
        "maximum",
    )


_TOTALS = f"{VALID_ORDERS}, vals AS (SELECT total AS value FROM ord WHERE {finite('total')})"

ORDER_TOTAL_PROFILE_SQL = f"""
WITH {_TOTALS}
SELECT count(*) AS n, avg(value) AS mean, median(value) AS median, stddev_pop(value) AS stddev,
       min(value) AS minimum, max(value) AS maximum
FROM vals
"""


def order_total_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lo, width, hi, freq, pct, bar`` for the valid order totals."""
    return H.histogram_report(H.adaptive_histogram(order_totals(spark, data_dir)))


ORDER_TOTAL_HISTOGRAM_REPORT_SQL = (
    f"WITH {_TOTALS}, {_ADAPTIVE} "
    + _REPORT.replace("SELECT lo, lo + width - 1 AS hi", "SELECT lo, width, lo + width - 1 AS hi")
)



LENIENT_PROFILE_SQL = f"""
WITH {NUMBERS}
SELECT count(*) AS n, round(avg(value), 4) AS mean, quantile_disc(value, 0.5) AS median,
       round(stddev_samp(value), 4) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM vals
"""
