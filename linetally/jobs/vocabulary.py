"""Vocabulary job: distinct words per day, week and month, from stored daily summaries.

    python -m linetally.jobs.vocabulary NEW_LINES OUTPUT

Summarizes the lines given by the day on which they landed and adds the summaries
to OUTPUT/daily_summaries: a few kilobytes a day, however many words it has. The
report is answered from all summaries stored so far. So each run needs only the
lines that are new, even if they belong to earlier days.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.reports import refresh_reports, run_from_command_line
from linetally.operators.vocabulary import daily_summaries, words_by_period
from linetally.sources.lines import read_line_table


def run(spark: SparkSession, new_lines_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Adds to the table ``daily_summaries``, writes the table ``by_period`` and returns the latter."""
    stored = f"{output_dir}/daily_summaries"
    daily_summaries(read_line_table(spark, new_lines_path)).write.mode("append").parquet(stored)
    return refresh_reports({"by_period": words_by_period(spark.read.parquet(stored))}, output_dir)


def main(argv: list[str] | None = None) -> int:
    return run_from_command_line("vocabulary", __doc__.splitlines()[0], ("new_lines",), run, argv)


if __name__ == "__main__":
    sys.exit(main())
