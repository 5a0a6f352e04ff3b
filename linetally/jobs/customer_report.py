"""Customer and order report job, in three readings of the same two files.

    python -m linetally.jobs.customer_report CUSTOMERS ORDERS OUTPUT [--mode validated|typed|sql]
        [--format parquet|text] [--encoding ISO-8859-1]

``validated``: parse both line files, dropping invalid lines; customers per
month token; average order per name rounded to the even cent.

``typed``: permissive comma-separated scans with fixed schemas; customers per
calendar month (NULL group for unreadable dates); average order per name (NULL
names form one group).

``sql``: the typed report answered as SQL statements over the two scans
registered as the views ``customer`` and ``orders``.

Each run writes four Parquet tables into the new folder OUTPUT, all of them
whole: ``month_counts``, ``customers_by_name``, ``joined_orders`` and
``average_per_name``. The command prints the first rows of each.
"""

from __future__ import annotations

import argparse
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.jobs.reports import job_session, preview, write_reports
from linetally.operators import customers as C
from linetally.plans import sql_forms
from linetally.sources import csv_scan, ingest
from linetally.sources.lines import read_lines

Reports = dict[str, DataFrame]


def validated_reports(spark: SparkSession, customer_lines: DataFrame, order_lines: DataFrame) -> Reports:
    customers, orders = ingest.ingest_customers(customer_lines), ingest.ingest_orders(order_lines)
    return {
        "month_counts": C.count_by_month_token(customers).orderBy("month"),
        "customers_by_name": C.customers_by_name(customers),
        "joined_orders": C.customer_orders(customers, orders),
        "average_per_name": C.avg_order_by_name_rounded(customers, orders).orderBy("name"),
    }


def typed_reports(spark: SparkSession, customer_lines: DataFrame, order_lines: DataFrame) -> Reports:
    customers, orders = csv_scan.scan_customers(customer_lines), csv_scan.scan_orders(order_lines)
    return {
        "month_counts": C.count_by_month(customers).orderBy("month"),
        "customers_by_name": C.customers_by_name(customers),
        "joined_orders": C.customer_orders(customers, orders),
        "average_per_name": C.avg_order_by_name(customers, orders).orderBy("name"),
    }


def sql_reports(spark: SparkSession, customer_lines: DataFrame, order_lines: DataFrame) -> Reports:
    sql_forms.register_scans(spark, customer_lines, order_lines)
    return {
        "month_counts": sql_forms.month_counts(spark).orderBy("month"),
        "customers_by_name": sql_forms.name_listing(spark),
        "joined_orders": sql_forms.joined_orders(spark),
        "average_per_name": sql_forms.mean_order_per_name(spark).orderBy("name"),
    }


MODES = {"validated": validated_reports, "typed": typed_reports, "sql": sql_reports}


def run(
    spark: SparkSession, customers_path: str, orders_path: str, output_dir: str, mode: str = "validated", fmt: str = "parquet", encoding: str | None = None
) -> Reports:
    """Writes all reports under ``output_dir`` and returns the written tables by name."""
    lines = [read_lines(spark, path, fmt, encoding) for path in (customers_path, orders_path)]
    return write_reports(MODES[mode](spark, *lines), output_dir)


def in_sections(reports: Reports) -> DataFrame:
    """The validated reports as one table: ``section, month, n, id, start_date, name, total``.

    ``section`` is ``month``, ``customer``, ``order`` or ``average``; columns that a
    section lacks are NULL.
    """
    parts = {
        "month": reports["month_counts"].select("month", "n"),
        "customer": reports["customers_by_name"].select("id", "start_date", "name"),
        "order": reports["joined_orders"].select("name", "total"),
        "average": reports["average_per_name"].select("name", F.col("avg_total").alias("total")),
    }
    named = [part.withColumn("section", F.lit(section)) for section, part in parts.items()]
    whole = reduce(lambda above, below: above.unionByName(below, allowMissingColumns=True), named)
    return whole.select("section", "month", "n", "id", "start_date", "name", "total")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("customers")
    parser.add_argument("orders")
    parser.add_argument("output")
    parser.add_argument("--mode", default="validated", choices=sorted(MODES))
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    parser.add_argument("--encoding")
    args = parser.parse_args(argv)
    spark = job_session(f"customer-report-{args.mode}")
    try:
        preview(run(spark, args.customers, args.orders, args.output, args.mode, args.format, args.encoding))
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
