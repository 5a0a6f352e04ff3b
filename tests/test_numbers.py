"""Numeric profile: the eight-value series, edge series, exact ranks, DuckDB statements."""

import math
import random
import statistics

import pytest
from compare import assert_same
from conftest import data_dir, duck, line_table
from linetally.operators import stats as S
from linetally.plans import numbers as P
from linetally.sources import ingest

EIGHT = ["-15", "-0.5", "0", "9.5", "10", "10", "25", "400"]


def _values(spark, lines):
    return ingest.finite_values(ingest.numbers_lenient(line_table(spark, lines)))


def test_profile_of_eight_values(spark):
    row = S.profile(_values(spark, EIGHT + ["", "  ", "abc", "1,5", "nan", "-inf"])).first()
    assert (row.n, row.total, row.mean) == (8, 439.0, 54.875)
    assert (row.minimum, row.maximum, row.value_range) == (-15.0, 400.0, 415.0)
    assert (row.median_interpolated, row.median_discrete) == (9.75, 9.5)
    assert row.var_pop == pytest.approx(17131.296875)
    assert round(row.stddev_pop, 4) == 130.8866
    assert round(row.stddev_samp, 4) == 139.9236


def test_approx_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    values = sorted(r.value for r in P.series(spark, folder).collect())
    n = len(values)
    err = math.ceil(0.001 * n)
    for row in P.approx_quantiles(spark, folder).collect():
        target = max(1, math.ceil(row.p * n))
        positions = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert positions and min(abs(p - target) for p in positions) <= err
    median = P.approx_median(spark, folder).first().median
    positions = [i + 1 for i, v in enumerate(values) if v == median]
    assert min(abs(p - math.ceil(n / 2)) for p in positions) <= err


def test_strict_ingest_fails_on_junk_and_passes_clean_lines(spark):
    clean = ingest.numbers_strict(line_table(spark, ["1", " 2 ", "", "  ", "3e1"]))
    assert sorted(r.value for r in clean.collect()) == [1.0, 2.0, 30.0]
    with pytest.raises(Exception, match="not a number"):
        ingest.numbers_strict(line_table(spark, ["1", "abc"])).collect()
    assert [tuple(r) for r in ingest.number_rejects(line_table(spark, ["1", "abc", "  ", "1,5"])).collect()] == [
        (2, "abc"),
        (4, "1,5"),
    ]


SQL_CASES = [
    ("numbers_lenient", P.PARSED_NUMBERS_SQL),
    ("number_ingest_rejects", P.REJECTED_NUMBER_LINES_SQL),
    ("value_count", P.VALUE_COUNT_SQL),
    ("value_sum", P.VALUE_SUM_SQL),
    ("value_mean", P.VALUE_MEAN_SQL),
    ("variance_population", P.POPULATION_VARIANCE_SQL),
    ("stddev_population", P.POPULATION_STDDEV_SQL),
    ("stddev_sample", P.SAMPLE_STDDEV_SQL),
    ("value_min", P.VALUE_MIN_SQL),
    ("value_max", P.VALUE_MAX_SQL),
    ("value_range", P.VALUE_RANGE_SQL),
    ("median_interpolated", P.INTERPOLATED_MEDIAN_SQL),
    ("median_discrete", P.LOWER_MEDIAN_SQL),
    ("histogram_fixed", P.FIXED_WIDTH_HISTOGRAM_SQL),
    ("histogram_adaptive", P.ADAPTIVE_HISTOGRAM_SQL),
    ("histogram_report", P.HISTOGRAM_REPORT_SQL),
    ("value_describe", P.SUMMARY_TABLE_SQL),
    ("number_profile", P.FULL_PROFILE_SQL),
    ("number_profile_by_file", P.PROFILE_PER_FILE_SQL),
    ("order_total_profile", P.ORDER_TOTAL_PROFILE_SQL),
    ("order_total_histogram_report", P.ORDER_TOTAL_HISTOGRAM_REPORT_SQL),
]


@pytest.mark.parametrize("name, sql", SQL_CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(P, name)(spark, folder), duck(folder), sql)


def test_profile_plan_has_no_python(spark):
    plan = P.number_profile(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
