"""Delivery check job: which corpus deliveries came whole, cut off or a second time.

    python -m linetally.jobs.delivery_check CORPUS LOG OUTPUT

Compares the landed lines with the sender's log. OUTPUT/deliveries has one row per
delivery and file. The lines of complete and repeated deliveries go to
OUTPUT/accepted with their delivery and its status, ready to be counted. Lines of
short deliveries, and lines that the log does not name, go to OUTPUT/quarantine,
where the status tells which. Running again rebuilds the tables from the input given.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.reports import refresh_reports, run_from_command_line
from linetally.operators.deliveries import delivery_states, landed_lines, lines_by_delivery
from linetally.session import materialize
from linetally.sources.lines import read_line_table


def run(spark: SparkSession, corpus_path: str, log_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Writes the tables ``deliveries``, ``accepted`` and ``quarantine`` and returns them."""
    lines, log = read_line_table(spark, corpus_path), spark.read.parquet(log_path)
    landed = materialize(landed_lines(log, lines))
    states = materialize(delivery_states(log, landed))
    judged = materialize(lines_by_delivery(lines, landed, states))
    whole = judged.status.isin("complete", "repeat")
    return refresh_reports({"deliveries": states, "accepted": judged.where(whole), "quarantine": judged.where(~whole)}, output_dir)


def main(argv: list[str] | None = None) -> int:
    return run_from_command_line("delivery-check", __doc__.splitlines()[0], ("corpus", "log"), run, argv)


if __name__ == "__main__":
    sys.exit(main())
