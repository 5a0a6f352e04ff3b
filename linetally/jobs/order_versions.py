"""Order version job: every order with the customer record that was current when it landed.

    python -m linetally.jobs.order_versions CUSTOMERS ORDERS OUTPUT

Writes the table OUTPUT/orders. A customer line that lands later never changes an
order's row, so reports on past orders stay as they were. Running again rebuilds
the table from the lines given.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.reports import refresh_reports, run_from_command_line
from linetally.operators.customers import customer_versions, deduplicate_lines, orders_with_versions
from linetally.sources.ingest import valid_customer_rows, valid_order_rows
from linetally.sources.lines import read_line_table


def run(spark: SparkSession, customers_path: str, orders_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Writes the table ``orders`` and returns it."""
    versions = customer_versions(valid_customer_rows(read_line_table(spark, customers_path), keep=("landed_at",)))
    orders = valid_order_rows(deduplicate_lines(read_line_table(spark, orders_path)), keep=("landed_at",))
    return refresh_reports({"orders": orders_with_versions(versions, orders)}, output_dir)


def main(argv: list[str] | None = None) -> int:
    return run_from_command_line("order-versions", __doc__.splitlines()[0], ("customers", "orders"), run, argv)


if __name__ == "__main__":
    sys.exit(main())
