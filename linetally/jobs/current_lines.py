"""Current lines job: a corpus without the files that were delivered twice.

    python -m linetally.jobs.current_lines CORPUS OUTPUT

Writes the latest delivery of every line of every file to the new line table
OUTPUT/current_lines, which the word count jobs read like any other.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.reports import run_from_command_line, write_reports
from linetally.operators.words import current_lines
from linetally.sources.lines import read_line_table


def run(spark: SparkSession, corpus_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Writes the table ``current_lines`` and returns it."""
    return write_reports({"current_lines": current_lines(read_line_table(spark, corpus_path))}, output_dir)


def main(argv: list[str] | None = None) -> int:
    return run_from_command_line("current-lines", __doc__.splitlines()[0], ("corpus",), run, argv)


if __name__ == "__main__":
    sys.exit(main())
