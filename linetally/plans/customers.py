"""Customer and order queries over ``customer_lines`` and ``order_lines``.

Two readings of the same files exist. *Validated ingest* trims, keeps only
well-formed lines and drops the rest; *the typed scan* reads every non-empty
line permissively with NULLs for bad fields. Each function takes the session
and the data folder and returns a lazy DataFrame; ``*_SQL`` constants restate
the validated queries in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import customers as C
from linetally.plans.sqltext import (
    TYPED_CUSTOMERS,
    TYPED_ORDERS,
    VALID_CUSTOMERS,
    VALID_ORDERS,
    finite,
    number,
    trimmed,
)
from linetally.session import new_location
from linetally.sources import csv_scan, ingest
from linetally.sources.lines import read_line_table, table_path


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "customer_lines"))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "order_lines"))


def valid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_customers(customer_lines(spark, data_dir))


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_orders(order_lines(spark, data_dir))


# -- scans and ingest ---------------------------------------------------------


def csv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan: ``line_id, id, start_date, name`` for every non-empty line."""
    return csv_scan.scan_customers(customer_lines(spark, data_dir))


CUSTOMER_SCAN_SQL = f"WITH {TYPED_CUSTOMERS} SELECT line_id, id, start_date, name FROM tcust"


def csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan: ``line_id, id, total`` for every non-empty line."""
    return csv_scan.scan_orders(order_lines(spark, data_dir))


ORDER_SCAN_SQL = f"WITH {TYPED_ORDERS} SELECT line_id, id, total FROM tord"


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ingest: ``line_id, id, start_date, name`` per valid line."""
    return valid_customers(spark, data_dir)


VALID_CUSTOMER_ROWS_SQL = f"WITH {VALID_CUSTOMERS} SELECT line_id, id, start_date, name FROM cust"


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated ingest: ``line_id, id, total`` per valid line, repeats kept."""
    return valid_orders(spark, data_dir)


VALID_ORDER_ROWS_SQL = f"WITH {VALID_ORDERS} SELECT line_id, id, total FROM ord"


def customer_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, reason, line`` for customer lines that validation drops."""
    return ingest.customer_rejects(customer_lines(spark, data_dir))


REJECTED_CUSTOMER_LINES_SQL = f"""
WITH p AS (SELECT line_id, line, string_split({trimmed('line')}, ',') AS f FROM customer_lines)
SELECT line_id, CASE WHEN len(f) <> 3 THEN 'fields' ELSE 'date' END AS reason, line
FROM p WHERE NOT (len(f) = 3 AND len(string_split({trimmed('f[2]')}, '/')) = 3)
"""


def order_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, reason, line`` for order lines that validation drops."""
    return ingest.order_rejects(order_lines(spark, data_dir))


REJECTED_ORDER_LINES_SQL = f"""
WITH p AS (SELECT line_id, line, string_split({trimmed('line')}, ',') AS f FROM order_lines)
SELECT line_id, CASE WHEN len(f) <> 2 THEN 'fields' ELSE 'total' END AS reason, line
FROM p WHERE NOT (len(f) = 2 AND {number(trimmed('f[2]'))} IS NOT NULL)
"""


# -- the four report queries on validated rows --------------------------------


def count_by_month_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month, n``: valid customers per raw month text of the start date."""
    return C.count_by_month_token(valid_customers(spark, data_dir))


CUSTOMERS_PER_MONTH_TOKEN_SQL = f"""
WITH {VALID_CUSTOMERS}
SELECT string_split(start_date, '/')[2] AS month, count(*) AS n FROM cust GROUP BY 1
"""


def _calendar_month_sql(expr: str) -> str:
    parts = f"string_split({expr}, '/')"
    d, m, y = (f"CAST({parts}[{i}] AS INTEGER)" for i in (1, 2, 3))
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
        f"AND {d} <= day(last_day(make_date({y}, greatest(least({m}, 12), 1), 1))) "
        f"THEN {m} END"
    )


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month, n``: valid customers per calendar month, NULL for unreadable dates."""
    return C.count_by_month(valid_customers(spark, data_dir))


CUSTOMERS_PER_CALENDAR_MONTH_SQL = f"""
WITH {VALID_CUSTOMERS}
SELECT CAST({_calendar_month_sql('start_date')} AS INTEGER) AS month, count(*) AS n FROM cust GROUP BY 1
"""


def customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pos, id, start_date, name``: every valid customer row by name, id, date."""
    return C.customers_by_name(valid_customers(spark, data_dir))


CUSTOMER_LISTING_SQL = f"""
WITH {VALID_CUSTOMERS}
SELECT row_number() OVER (ORDER BY name, id, start_date) AS pos, id, start_date, name FROM cust
"""


def customers_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the customer listing by name."""
    return C.customers_first_page(valid_customers(spark, data_dir))


CUSTOMER_LISTING_FIRST_PAGE_SQL = f"""
WITH {VALID_CUSTOMERS}
SELECT row_number() OVER (ORDER BY name, id, start_date) AS pos, id, start_date, name
FROM cust ORDER BY pos LIMIT 20
"""


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, total`` for every joined pair of valid customer and order rows."""
    return C.customer_orders(valid_customers(spark, data_dir), valid_orders(spark, data_dir))


JOINED_ORDERS_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS}
SELECT c.name, o.total FROM cust c JOIN ord o ON c.id = o.id
"""


def avg_order_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_total``: mean joined order total per customer name."""
    return C.avg_order_by_name(valid_customers(spark, data_dir), valid_orders(spark, data_dir))


MEAN_ORDER_PER_NAME_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS}
SELECT c.name, avg(o.total) AS avg_total FROM cust c JOIN ord o ON c.id = o.id GROUP BY c.name
"""


def avg_order_by_name_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_total``: mean joined order total per name, to the even cent."""
    return C.avg_order_by_name_rounded(valid_customers(spark, data_dir), valid_orders(spark, data_dir))


MEAN_ORDER_PER_NAME_TO_THE_CENT_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS},
j AS (SELECT c.name, o.total FROM cust c JOIN ord o ON c.id = o.id),
g AS (
  SELECT name, count(*) AS n, avg(total) AS ieee,
         sum(CASE WHEN {finite('total')} THEN CAST(round(total * 100) AS HUGEINT) END) AS cents,
         count(CASE WHEN NOT {finite('total')} THEN 1 END) AS bad
  FROM j GROUP BY name
)
SELECT name, CASE WHEN bad > 0 THEN ieee ELSE round_even(CAST(cents AS DOUBLE) / n, 0) / 100 END AS avg_total
FROM g
"""


# -- per-id views and data quality --------------------------------------------


def customer_order_stats_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, n_orders, total_sum, avg_total`` per valid customer id with orders."""
    return C.order_stats_by_id(valid_customers(spark, data_dir), valid_orders(spark, data_dir))


ORDER_STATS_PER_CUSTOMER_ID_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS}
SELECT id, count(*) AS n_orders, sum(total) AS total_sum, avg(total) AS avg_total
FROM ord WHERE id IN (SELECT id FROM cust) GROUP BY id
"""


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, n_orders, total_sum`` per order id that no valid customer has."""
    return C.unmatched_orders(valid_customers(spark, data_dir), valid_orders(spark, data_dir))


ORPHAN_ORDERS_PER_ID_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS}
SELECT id, count(*) AS n_orders, sum(total) AS total_sum
FROM ord WHERE id NOT IN (SELECT id FROM cust) GROUP BY id
"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id``: distinct valid customer ids without any valid order."""
    return C.customers_without_orders(valid_customers(spark, data_dir), valid_orders(spark, data_dir))


CUSTOMER_IDS_WITHOUT_ORDERS_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS}
SELECT DISTINCT id FROM cust WHERE id NOT IN (SELECT id FROM ord)
"""


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, n_ids``: names shared by two or more distinct valid ids."""
    return C.namesakes(valid_customers(spark, data_dir))


SHARED_NAMES_SQL = f"""
WITH {VALID_CUSTOMERS}
SELECT name, count(DISTINCT id) AS n_ids FROM cust GROUP BY name HAVING count(DISTINCT id) > 1
"""


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed valid version of each customer id, merged into a keyed table.

    The table is a new one under the session's shared folder; merging into an
    existing table works the same way (:func:`C.merge_latest`).
    """
    lines = customer_lines(spark, data_dir)
    table = new_location(spark, "customers-by-id")
    C.merge_latest(ingest.valid_customer_rows(lines, keep=("landed_at",)), table)
    return C.current_customers(spark, table)


LATEST_CUSTOMER_VERSIONS_SQL = f"""
WITH {VALID_CUSTOMERS}
SELECT id, start_date, name, line_id, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) AS r FROM cust
) WHERE r = 1
"""


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``rank, id, name, total_sum``: the ``k`` ids with the largest finite spend."""
    return C.top_customers_by_spend(valid_customers(spark, data_dir), valid_orders(spark, data_dir), k)


TOP_SPENDING_CUSTOMERS_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS},
s AS (SELECT id, sum(total) AS total_sum FROM ord WHERE {finite('total')} GROUP BY id),
n AS (SELECT id, min(name) AS name FROM cust GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY total_sum DESC, s.id) AS BIGINT) AS rank, s.id, n.name, s.total_sum
FROM s JOIN n ON s.id = n.id ORDER BY total_sum DESC, s.id LIMIT 20
"""


def spend_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``start_year, n_customers, n_buyers, n_orders, total_sum`` over current customers."""
    current = C.latest_by_id(ingest.valid_customer_rows(customer_lines(spark, data_dir), keep=("landed_at",)))
    orders = ingest.ingest_orders(C.deduplicate_lines(order_lines(spark, data_dir)))
    return C.spend_by_start_year(current, orders)


SPEND_PER_START_YEAR_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS},
latest AS (
  SELECT id, CASE WHEN {_calendar_month_sql('start_date')} IS NOT NULL
             THEN CAST(string_split(start_date, '/')[3] AS INTEGER) END AS start_year
  FROM cust QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
),
once AS (SELECT DISTINCT line_id, id, total FROM ord)
SELECT start_year, count(DISTINCT c.id) AS n_customers, count(DISTINCT o.id) AS n_buyers, count(o.id) AS n_orders,
       coalesce(sum(CASE WHEN {finite('total')} THEN total END), 0) AS total_sum
FROM latest c LEFT JOIN once o ON c.id = o.id GROUP BY start_year
"""


def near_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name_a, name_b, n_ids_a, n_ids_b``: current names that differ by one typing error."""
    return C.near_names(C.latest_by_id(ingest.valid_customer_rows(customer_lines(spark, data_dir), keep=("landed_at",))))


NAMES_ONE_ERROR_APART_SQL = f"""
WITH {VALID_CUSTOMERS},
latest AS (SELECT name FROM cust QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1),
n AS (SELECT lower(name) AS name, count(*) AS n_ids FROM latest GROUP BY 1),
-- DuckDB measures edits in bytes, so its distance only narrows the pairs down.
p AS (
  SELECT a.name AS x, b.name AS y, a.n_ids AS n_ids_a, b.n_ids AS n_ids_b,
         list_filter(range(1, length(x) + 1), lambda i: x[i] <> y[i]) AS apart
  FROM n a JOIN n b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1 AND damerau_levenshtein(a.name, b.name) <= 8
)
SELECT x AS name_a, y AS name_b, n_ids_a, n_ids_b FROM p
WHERE CASE length(x) - length(y)
  WHEN 1 THEN len(list_filter(range(1, length(x) + 1), lambda i: x[:i - 1] || x[i + 1:] = y)) > 0
  WHEN -1 THEN len(list_filter(range(1, length(y) + 1), lambda i: y[:i - 1] || y[i + 1:] = x)) > 0
  ELSE len(apart) = 1 OR len(apart) = 2 AND apart[2] = apart[1] + 1 AND x[apart[1]] = y[apart[2]] AND x[apart[2]] = y[apart[1]]
END
"""


def order_lines_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with loaded-twice copies removed, written as a new table.

    Returns the written table: one row per ``line_id``, all five columns.
    """
    table = new_location(spark, "order-lines-dedup")
    C.deduplicate_lines(order_lines(spark, data_dir)).write.parquet(table)
    return spark.read.parquet(table)


DISTINCT_ORDER_LINES_SQL = "SELECT DISTINCT line_id, source_file, line_no, line, landed_at FROM order_lines"


# -- the typed-scan report, as the SQL forms answer it ---------------------------

TYPED_CUSTOMERS_PER_CALENDAR_MONTH_SQL = f"""
WITH {TYPED_CUSTOMERS}
SELECT CAST({_calendar_month_sql('start_date')} AS INTEGER) AS month, count(*) AS n FROM tcust GROUP BY 1
"""

TYPED_CUSTOMER_LISTING_SQL = f"""
WITH {TYPED_CUSTOMERS}
SELECT row_number() OVER (ORDER BY name NULLS FIRST, id NULLS FIRST, start_date NULLS FIRST) AS pos,
       id, start_date, name
FROM tcust
"""

TYPED_JOINED_ORDERS_SQL = f"""
WITH {TYPED_CUSTOMERS}, {TYPED_ORDERS}
SELECT c.name, o.total FROM tcust c JOIN tord o ON c.id = o.id
"""

TYPED_MEAN_ORDER_PER_NAME_SQL = f"""
WITH {TYPED_CUSTOMERS}, {TYPED_ORDERS}
SELECT c.name, avg(o.total) AS avg_total FROM tcust c JOIN tord o ON c.id = o.id GROUP BY c.name
"""
