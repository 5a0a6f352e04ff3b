"""The streaming queries run over a folder of line tables until its input is used up.

Each function starts its stream with a fresh result table and checkpoint
under the session's shared checkpoint folder, processes every available line
(``availableNow``) and returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.operators import customers as C
from linetally.plans.sqltext import NUMBERS, VALID_CUSTOMERS, VALID_ORDERS
from linetally.session import new_location
from linetally.sources.lines import table_path
from linetally.streaming import queries as Q
from linetally.streaming.source import run_to_end
from linetally.sources.tables import read_last, read_latest, read_sums


def _locations(spark: SparkSession, kind: str) -> tuple[str, str]:
    base = new_location(spark, kind)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, freq`` maintained as corpus lines arrive."""
    table, checkpoint = _locations(spark, "stream-word-count")
    run_to_end(Q.start_word_count(spark, table_path(data_dir, "corpus_lines"), table, checkpoint))
    return read_latest(spark, table, Q.WORD_COUNTS, ["word"])


def streaming_prefix_word_count(spark: SparkSession, data_dir: str, prefix: str = "s") -> DataFrame:
    """``word, freq`` of tokens starting with ``prefix``, maintained as lines arrive."""
    table, checkpoint = _locations(spark, "stream-prefix-word-count")
    source = table_path(data_dir, "corpus_lines")
    run_to_end(Q.start_word_count(spark, source, table, checkpoint, prefix=prefix))
    return read_latest(spark, table, Q.WORD_COUNTS, ["word"])


def streaming_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rank, word, freq``: the top 20 tokens, refreshed after every batch."""
    table, checkpoint = _locations(spark, "stream-top-words")
    run_to_end(Q.start_top_words(spark, table_path(data_dir, "corpus_lines"), table, checkpoint))
    return read_last(spark, table, Q.TOP_WORDS)


def streaming_customer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, id, start_date, name``: valid customer rows appended exactly once."""
    table, checkpoint = _locations(spark, "stream-customer-ingest")
    run_to_end(Q.start_customer_ingest(spark, table_path(data_dir, "customer_lines"), table, checkpoint))
    return spark.read.parquet(table).select("line_id", "id", "start_date", "name")


def streaming_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, id, total``: valid order rows appended exactly once."""
    table, checkpoint = _locations(spark, "stream-order-ingest")
    run_to_end(Q.start_order_ingest(spark, table_path(data_dir, "order_lines"), table, checkpoint))
    return spark.read.parquet(table).select("line_id", "id", "total")


def streaming_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, start_date, name, line_id, landed_at``: latest valid version per id."""
    table, checkpoint = _locations(spark, "stream-customer-upsert")
    run_to_end(Q.start_customer_upsert(spark, table_path(data_dir, "customer_lines"), table, checkpoint))
    return C.current_customers(spark, table)


def streaming_avg_order_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, avg_total`` maintained as order lines arrive; customers read whole."""
    table, checkpoint = _locations(spark, "stream-avg-order-by-name")
    customers = Q.valid_customer_names(spark, table_path(data_dir, "customer_lines"))
    source = table_path(data_dir, "order_lines")
    run_to_end(Q.start_avg_order_by_name(spark, source, customers, table, checkpoint))
    return read_sums(spark, table, Q.NAME_TOTALS, ["name"]).select("name", (F.col("total_sum") / F.col("n")).alias("avg_total"))


def streaming_count_by_month_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month, n`` maintained as customer lines arrive."""
    table, checkpoint = _locations(spark, "stream-count-by-month-token")
    run_to_end(Q.start_count_by_month_token(spark, table_path(data_dir, "customer_lines"), table, checkpoint))
    return read_latest(spark, table, Q.MONTH_COUNTS, ["month"])


def streaming_number_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n, total, mean, minimum, maximum`` maintained as number lines arrive."""
    table, checkpoint = _locations(spark, "stream-number-profile")
    run_to_end(Q.start_number_profile(spark, table_path(data_dir, "number_lines"), table, checkpoint))
    row = read_last(spark, table, Q.RUNNING_PROFILE)
    return row.select(
        "n",
        "total",
        (F.col("total") / F.when(F.col("n") > 0, F.col("n"))).alias("mean"),
        "minimum",
        "maximum",
    )


def streaming_histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lo, freq`` of the width-10 histogram maintained as number lines arrive."""
    table, checkpoint = _locations(spark, "stream-histogram-fixed")
    run_to_end(Q.start_histogram_fixed(spark, table_path(data_dir, "number_lines"), table, checkpoint))
    return read_latest(spark, table, Q.BUCKET_COUNTS, ["lo"])


def streaming_daily_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, word, freq`` per landing day, late lines beyond the watermark dropped."""
    table, checkpoint = _locations(spark, "stream-daily-word-count")
    run_to_end(Q.start_daily_word_count(spark, table_path(data_dir, "corpus_lines"), table, checkpoint))
    return read_latest(spark, table, Q.DAILY_COUNTS, ["day", "word"])


RUNNING_PROFILE_SQL = f"""
WITH {NUMBERS}
SELECT count(*) AS n, sum(value) AS total, avg(value) AS mean, min(value) AS minimum, max(value) AS maximum
FROM vals
"""


def streaming_waiting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, id, total, status, name, waited_s``: orders matched to customers that may land later."""
    table, checkpoint = _locations(spark, "stream-waiting-orders")
    run_to_end(Q.start_waiting_orders(spark, table_path(data_dir, "customer_lines"), table_path(data_dir, "order_lines"), table, checkpoint))
    return read_latest(spark, f"{table}/orders", Q.RELEASED_ORDERS, ["line_id"]).drop("landed_at")


RELEASED_ORDERS_SQL = f"""
WITH {VALID_CUSTOMERS}, {VALID_ORDERS},
once AS (SELECT DISTINCT line_id, id, total, landed_at FROM ord),
firsts AS (SELECT id, min(landed_at) AS first_at FROM cust GROUP BY id),
released AS (
  SELECT o.*, CASE WHEN first_at <= landed_at THEN landed_at WHEN first_at <= landed_at + INTERVAL 720 HOUR THEN first_at END AS released_at,
         CASE WHEN first_at <= landed_at THEN 'known' WHEN first_at <= landed_at + INTERVAL 720 HOUR THEN 'waited' ELSE 'unmatched' END AS status
  FROM once o LEFT JOIN firsts f ON o.id = f.id
)
SELECT r.line_id, r.id, r.total, status, c.name, (epoch_us(released_at) - epoch_us(r.landed_at)) / 1e6 AS waited_s
FROM released r LEFT JOIN cust c ON r.id = c.id AND c.landed_at <= released_at
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY c.landed_at DESC, c.line_id DESC) = 1
"""


def streaming_silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, last_order_at, n_orders, alert_at, back_at`` for every time that a customer stopped ordering."""
    table, checkpoint = _locations(spark, "stream-silent-customers")
    run_to_end(Q.start_silent_customers(spark, table_path(data_dir, "order_lines"), table, checkpoint))
    return read_last(spark, f"{table}/alerts", Q.SILENCES)


SILENCES_SQL = f"""
WITH {VALID_ORDERS},
times AS (
  SELECT id, landed_at, sum(count(*)) OVER w AS n_orders, lead(landed_at) OVER w AS back_at
  FROM (SELECT DISTINCT line_id, id, landed_at FROM ord) GROUP BY id, landed_at WINDOW w AS (PARTITION BY id ORDER BY landed_at)
)
SELECT id, landed_at AS last_order_at, CAST(n_orders AS BIGINT) AS n_orders, landed_at + INTERVAL 1440 HOUR AS alert_at, back_at
FROM times
WHERE (back_at IS NULL OR back_at > landed_at + INTERVAL 1440 HOUR)
  AND landed_at + INTERVAL 1440 HOUR < (SELECT max(landed_at) FROM order_lines)
"""
