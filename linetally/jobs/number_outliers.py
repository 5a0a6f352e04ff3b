"""Outlier job: sets far values of a numeric series apart and profiles the rest.

    python -m linetally.jobs.number_outliers NUMBERS OUTPUT

A few huge values make mean, deviation and histogram useless. Finite values
beyond 1.5 times the distance of the quartiles go to the table OUTPUT/outliers.
OUTPUT/profile and OUTPUT/histogram describe the remaining values.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.reports import run_from_command_line, write_reports
from linetally.operators import histogram as H
from linetally.operators import stats as S
from linetally.operators.outliers import mark_outliers
from linetally.session import materialize
from linetally.sources import ingest
from linetally.sources.lines import read_line_table


def run(spark: SparkSession, numbers_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Writes the tables ``outliers``, ``profile`` and ``histogram`` and returns them."""
    values = ingest.finite_values(ingest.numbers_lenient(read_line_table(spark, numbers_path)))
    marked = materialize(mark_outliers(values))
    rest = marked.where("side is null").select("value")
    profile = S.profile(rest).selectExpr("n", "mean", "median_interpolated AS median", "stddev_pop AS stddev", "minimum", "maximum")
    reports = {
        "outliers": marked.where("side is not null"),
        "profile": profile,
        "histogram": H.histogram_report(H.adaptive_histogram(rest)).orderBy("lo"),
    }
    return write_reports(reports, output_dir)


def main(argv: list[str] | None = None) -> int:
    return run_from_command_line("number-outliers", __doc__.splitlines()[0], ("numbers",), run, argv)


if __name__ == "__main__":
    sys.exit(main())
