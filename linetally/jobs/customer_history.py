"""Customer history job: every version of every customer record, and when it was current.

    python -m linetally.jobs.customer_history CUSTOMERS OUTPUT

Writes the table OUTPUT/history. Running again rebuilds it from the lines given,
so the same input leaves it unchanged.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.reports import refresh_reports, run_from_command_line
from linetally.operators.customers import customer_versions
from linetally.sources.ingest import valid_customer_rows
from linetally.sources.lines import read_line_table


def run(spark: SparkSession, customers_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Writes the table ``history`` and returns it."""
    customers = valid_customer_rows(read_line_table(spark, customers_path), keep=("landed_at",))
    return refresh_reports({"history": customer_versions(customers)}, output_dir)


def main(argv: list[str] | None = None) -> int:
    return run_from_command_line("customer-history", __doc__.splitlines()[0], ("customers",), run, argv)


if __name__ == "__main__":
    sys.exit(main())
