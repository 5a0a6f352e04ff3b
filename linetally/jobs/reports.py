"""What the stand-alone jobs share: report tables, previews and their session."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linetally.sources.tables import last_batch, read_last, write_batch

#: Rows printed of each report. The tables written hold all of them.
PREVIEW_ROWS = 20


def write_reports(reports: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Writes each report whole as a Parquet table ``output_dir/<name>``; returns the tables as written.

    Fails if a table exists already.
    """
    for name, report in reports.items():
        report.write.mode("errorifexists").parquet(f"{output_dir}/{name}")
    return {name: report.sparkSession.read.schema(report.schema).parquet(f"{output_dir}/{name}") for name, report in reports.items()}


def preview(reports: Mapping[str, DataFrame]) -> None:
    for name, report in reports.items():
        print(name.replace("_", " "))
        report.show(PREVIEW_ROWS, False)


def job_session(name: str) -> SparkSession:
    """A session without web UI, since jobs run unattended."""
    return SparkSession.builder.appName(f"linetally-{name}").config("spark.ui.enabled", "false").getOrCreate()


def refresh_reports(reports: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Writes each report whole as the new state of table ``output_dir/<name>``; returns the tables as they now read.

    Earlier states stay until the new one is complete, and equal input gives equal
    tables. Read one with :func:`linetally.sources.tables.read_last`.
    """
    for name, report in reports.items():
        path = f"{output_dir}/{name}"
        write_batch(report, path, last_batch(report.sparkSession, path) + 1, whole=True)
    return {name: read_last(report.sparkSession, f"{output_dir}/{name}", report.schema) for name, report in reports.items()}


def run_from_command_line(name: str, description: str, inputs: Sequence[str], run: Callable[..., Mapping[str, DataFrame]], argv: list[str] | None) -> int:
    """Calls ``run`` with a session, one path for each of ``inputs`` and the output folder; prints the first rows of its reports."""
    parser = argparse.ArgumentParser(description=description)
    for path in (*inputs, "output"):
        parser.add_argument(path)
    args = parser.parse_args(argv)
    spark = job_session(name)
    try:
        preview(run(spark, *(getattr(args, path) for path in (*inputs, "output"))))
    finally:
        spark.stop()
    return 0
