"""Order load job: a clean order table, and a quarantine for everything else.

    python -m linetally.jobs.order_load CUSTOMERS ORDERS OUTPUT

Each order line counts once, however often it was loaded. Valid orders of a
current customer go to the table OUTPUT/loaded with the customer's name. All
other lines go to OUTPUT/quarantine with their raw text and a status: ``fields``
or ``total`` for a malformed line, ``customer`` for an unknown customer id.
Running again rebuilds both tables from the lines given, so loading the same
lines again changes nothing, and an order leaves quarantine once its customer
is known.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.reports import refresh_reports, run_from_command_line
from linetally.operators import customers as C
from linetally.session import materialize
from linetally.sources import ingest
from linetally.sources.lines import read_line_table


def run(spark: SparkSession, customers_path: str, orders_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Writes the tables ``loaded`` and ``quarantine`` and returns them."""
    customers = C.latest_by_id(ingest.valid_customer_rows(read_line_table(spark, customers_path), keep=("landed_at",)))
    judged = materialize(C.judge_orders(customers, ingest.checked_order_rows(read_line_table(spark, orders_path))))
    loaded = judged.where("status = 'loaded'").select("line_id", "id", "name", "total")
    quarantine = judged.where("status != 'loaded'").select("line_id", "status", "id", "total", "line")
    return refresh_reports({"loaded": loaded, "quarantine": quarantine}, output_dir)


def main(argv: list[str] | None = None) -> int:
    return run_from_command_line("order-load", __doc__.splitlines()[0], ("customers", "orders"), run, argv)


if __name__ == "__main__":
    sys.exit(main())
