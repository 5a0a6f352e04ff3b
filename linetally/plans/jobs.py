"""The stand-alone jobs run against a folder of line tables.

Each function takes the session and the data folder, runs a whole job of
:mod:`linetally.jobs` on the tables there and returns its result table. The
job writes all its reports into a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.jobs import (
    current_lines,
    customer_history,
    customer_report,
    delivery_check,
    number_outliers,
    number_profile,
    order_load,
    order_versions,
    vocabulary,
    word_index,
    wordcount,
    wordcount_letter,
)
from linetally.plans.customers import MEAN_ORDER_PER_NAME_TO_THE_CENT_SQL
from linetally.plans.sqltext import NUMBERS, VALID_CUSTOMERS, VALID_ORDERS, WS, number, trimmed
from linetally.session import new_location
from linetally.sources.lines import table_path


def wordcount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, line``: the whole ranked word count, also exported as text."""
    return wordcount.run(spark, table_path(data_dir, "corpus_lines"), new_location(spark, "wordcount")).select("rank", "line")


def wordcount_letter_job(spark: SparkSession, data_dir: str, prefix: str = "s") -> DataFrame:
    """``rank, line``: ranked counts of tokens starting with ``prefix``, also exported."""
    return wordcount_letter.run(spark, table_path(data_dir, "corpus_lines"), new_location(spark, "wordcount-letter"), prefix).select("rank", "line")


def _customer_report(spark: SparkSession, data_dir: str, mode: str) -> dict[str, DataFrame]:
    paths = table_path(data_dir, "customer_lines"), table_path(data_dir, "order_lines")
    return customer_report.run(spark, *paths, new_location(spark, "customer-report"), mode)


def customer_report_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four reports of validated ingest in one table, told apart by ``section``."""
    return customer_report.in_sections(_customer_report(spark, data_dir, "validated"))


def customer_orders_validated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_total`` to the even cent, from validated ingest."""
    return _customer_report(spark, data_dir, "validated")["average_per_name"].orderBy("name")


def customer_orders_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_total`` from the typed comma-separated scans."""
    return _customer_report(spark, data_dir, "typed")["average_per_name"].orderBy("name")


def customer_orders_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_total`` from SQL over the typed scans registered as views."""
    return _customer_report(spark, data_dir, "sql")["average_per_name"].orderBy("name")


def number_profile_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row strict profile; fails if any line is not a number."""
    return number_profile.run(spark, table_path(data_dir, "number_lines"), new_location(spark, "number-profile"), "strict")["profile"]


def number_profile_lenient_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row lenient profile: count, mean, lower median, sample deviation, extremes."""
    return number_profile.run(spark, table_path(data_dir, "number_lines"), new_location(spark, "number-profile"), "lenient")["profile"]


WHOLE_CUSTOMER_REPORT_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS},
pairs AS (SELECT c.name, o.total FROM cust c JOIN ord o ON c.id = o.id),
means AS ({MEAN_ORDER_PER_NAME_TO_THE_CENT_SQL})
SELECT 'month' AS section, string_split(start_date, '/')[2] AS month, count(*) AS n,
       NULL AS id, NULL AS start_date, NULL AS name, NULL AS total
FROM cust GROUP BY 2
UNION ALL SELECT 'customer', NULL, NULL, id, start_date, name, NULL FROM cust
UNION ALL SELECT 'order', NULL, NULL, NULL, NULL, name, total FROM pairs
UNION ALL SELECT 'average', NULL, NULL, NULL, NULL, name, avg_total FROM means
"""


def order_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, status, id, name, total``: every order line once, loaded or quarantined."""
    paths = table_path(data_dir, "customer_lines"), table_path(data_dir, "order_lines")
    tables = order_load.run(spark, *paths, new_location(spark, "order-load"))
    loaded = tables["loaded"].withColumn("status", F.lit("loaded"))
    whole = loaded.unionByName(tables["quarantine"].drop("line"), allowMissingColumns=True)
    return whole.select("line_id", "status", "id", "name", "total")


ORDER_LINE_STATUS_SQL = f"""
WITH {VALID_CUSTOMERS},
latest AS (
  SELECT id, name FROM cust QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
),
parts AS (SELECT DISTINCT line_id, string_split({trimmed('line')}, ',') AS f FROM order_lines),
checked AS (
  SELECT line_id, {trimmed('f[1]')} AS id, {number(trimmed('f[2]'))} AS total,
         CASE WHEN len(f) <> 2 THEN 'fields' WHEN {number(trimmed('f[2]'))} IS NULL THEN 'total' END AS reason
  FROM parts
)
SELECT o.line_id, coalesce(reason, CASE WHEN c.id IS NULL THEN 'customer' ELSE 'loaded' END) AS status,
       CASE WHEN reason IS NULL THEN o.id END AS id, CASE WHEN reason IS NULL THEN c.name END AS name,
       CASE WHEN reason IS NULL THEN total END AS total
FROM checked o LEFT JOIN latest c ON o.id = c.id
"""


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, version, start_date, name, valid_from, valid_to``: every version of every customer."""
    return customer_history.run(spark, table_path(data_dir, "customer_lines"), new_location(spark, "customer-history"))["history"]


CUSTOMER_VERSION_SPANS_SQL = f"""
WITH {VALID_CUSTOMERS},
compared AS (
  SELECT *, lag([start_date, name]) OVER (PARTITION BY id ORDER BY landed_at, line_id) AS previous FROM cust
),
changed AS (SELECT * FROM compared WHERE previous IS DISTINCT FROM [start_date, name])
SELECT id, row_number() OVER w AS version, start_date, name, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY id ORDER BY landed_at, line_id)
"""


def current_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with every line of every file once, from its latest delivery, and ``n_deliveries``."""
    return current_lines.run(spark, table_path(data_dir, "corpus_lines"), new_location(spark, "current-lines"))["current_lines"]


LATEST_DELIVERIES_SQL = """
SELECT line_id, source_file, line_no, line, landed_at, count(*) OVER (PARTITION BY source_file, line_no) AS n_deliveries
FROM corpus_lines
QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY landed_at DESC, line_id DESC) = 1
"""


def number_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, value, side`` for values far outside the middle half of the series."""
    return number_outliers.run(spark, table_path(data_dir, "number_lines"), new_location(spark, "number-outliers"))["outliers"]


OUTLYING_VALUES_SQL = f"""
WITH {NUMBERS},
ranked AS (SELECT value, row_number() OVER (ORDER BY value) AS r, count(*) OVER () AS n FROM vals),
q AS (
  SELECT max(CASE WHEN r = (n + 3) // 4 THEN value END) AS q1, max(CASE WHEN r = (3 * n + 3) // 4 THEN value END) AS q3
  FROM ranked
)
SELECT line_id, value, CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side
FROM vals, q
WHERE value < q1 - 1.5::DOUBLE * (q3 - q1) OR value > q3 + 1.5::DOUBLE * (q3 - q1)
"""


def delivery_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``delivery_id, source_file, n_sent, n_landed, n_repeated, status`` per delivery and file of the sender's log."""
    paths = table_path(data_dir, "corpus_lines"), table_path(data_dir, "corpus_deliveries")
    return delivery_check.run(spark, *paths, new_location(spark, "delivery-check"))["deliveries"]


DELIVERY_STATES_SQL = """
WITH landed AS (
  SELECT line_id, row_number() OVER (PARTITION BY source_file, line_no, line ORDER BY line_id) > 1 AS repeated FROM corpus_lines
),
counted AS (
  SELECT d.delivery_id, d.source_file, count(*) AS n_sent, count(l.line_id) AS n_landed, count(CASE WHEN repeated THEN 1 END) AS n_repeated
  FROM corpus_deliveries d LEFT JOIN landed l ON d.line_id = l.line_id GROUP BY 1, 2
)
SELECT *, CASE WHEN n_landed < n_sent THEN 'short' WHEN n_repeated = n_sent THEN 'repeat' ELSE 'complete' END AS status FROM counted
"""


def order_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, id, total, version, start_date, name``: orders with the customer record of their time."""
    paths = table_path(data_dir, "customer_lines"), table_path(data_dir, "order_lines")
    return order_versions.run(spark, *paths, new_location(spark, "order-versions"))["orders"]


ORDERS_WITH_VERSIONS_SQL = f"""
WITH {VALID_ORDERS}, versions AS ({CUSTOMER_VERSION_SPANS_SQL})
SELECT DISTINCT o.line_id, o.id, o.total, v.version, v.start_date, v.name
FROM ord o LEFT JOIN versions v ON o.id = v.id AND v.valid_from <= o.landed_at AND (v.valid_to > o.landed_at OR v.valid_to IS NULL)
"""


def vocabulary_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, n_tokens, n_words, n_words_7d, n_words_30d``, the distinct words within 5 %."""
    return vocabulary.run(spark, table_path(data_dir, "corpus_lines"), new_location(spark, "vocabulary"))["by_period"]


def word_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, source_file, freq, line_nos``: where every word of the corpus stands."""
    return word_index.run(spark, table_path(data_dir, "corpus_lines"), new_location(spark, "word-index"))["index"]


WORD_PLACES_SQL = f"""
WITH current AS ({LATEST_DELIVERIES_SQL}),
tokens AS (SELECT source_file, line_no, unnest(string_split_regex(line, '{WS}+')) AS token FROM current),
words AS (
  SELECT regexp_replace(lower(token), '^[^\\pL\\pM\\pN]+|[^\\pL\\pM\\pN]+$', '', 'g') AS word, source_file, line_no FROM tokens
)
SELECT word, source_file, count(*) AS freq, list_sort(list(DISTINCT line_no)) AS line_nos FROM words WHERE word <> '' GROUP BY 1, 2
"""
