"""Incremental versions of the word, customer and number queries.

Every ``start_*`` function reads a line table as a stream and starts a
Structured Streaming query that keeps a result table current under
``table``, with its progress (processed files, aggregation state, batch log)
under ``checkpoint``. Restarting with the same checkpoint resumes without
losing or repeating rows. Aggregations keep their running totals in Spark's
state store and emit, per micro-batch, only the keys that changed
(``update`` mode); those rows are added to the result table as a batch, so
the final table never depends on how the input was cut into batches. A write
that fails leaves the table as it was, and the restarted stream repeats it.

By default a query processes everything available and stops
(``availableNow``); pass ``every="1 minute"`` to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linetally.functions.dates import month_token
from linetally.functions.numbers import is_finite
from linetally.operators import customers as C
from linetally.operators import order_times as T
from linetally.operators import words as W
from linetally.operators.ordering import top_k
from linetally.session import materialize
from linetally.sources import ingest
from linetally.sources.lines import read_line_table
from linetally.streaming.source import line_stream
from linetally.sources.tables import compact, read_last, read_latest, read_sums, write_batch


def _trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


#: A stream's table is compacted after so many batches.
COMPACT_EVERY = 50

WORD_COUNTS = "word string, freq bigint"
TOP_WORDS = "rank bigint, word string, freq bigint"
NAME_TOTALS = "name string, total_sum double, n bigint"
MONTH_COUNTS = "month string, n bigint"
RUNNING_PROFILE = "n bigint, total double, minimum double, maximum double"
BUCKET_COUNTS = "lo bigint, freq bigint"
DAILY_COUNTS = "day date, word string, freq bigint"
CUSTOMER_ROWS = "line_id bigint, id string, name string, landed_at timestamp"
RELEASED_ORDERS = "line_id bigint, id string, total double, landed_at timestamp, status string, name string, waited_s double"
ORDER_SPELLS = "id string, spell bigint, first_at timestamp, last_at timestamp, n_orders bigint"
SILENCES = "id string, last_order_at timestamp, n_orders bigint, alert_at timestamp, back_at timestamp"


def _keep_totals(
    updates: DataFrame, table: str, checkpoint: str, schema: str, keys: list[str], every: str | None
) -> StreamingQuery:
    """Writes the keys that changed, with their running totals; the last batch holds for each key."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(read_latest(batch.sparkSession, table, schema, keys), table)

    writer = updates.writeStream.outputMode("update").foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def start_word_count(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    prefix: str | None = None, files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Running ``word, freq`` of every token (or of tokens starting with ``prefix``)."""
    tokens = W.tokens_only(line_stream(spark, source, files_per_batch))
    if prefix is not None:
        tokens = tokens.where(W.has_prefix("token", prefix))
    counts = W.word_count(tokens)
    return _keep_totals(counts, table, checkpoint, WORD_COUNTS, ["word"], every)


def start_top_words(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    k: int = 20, files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Running top ``k`` tokens: ``rank, word, freq``.

    Counts only grow, so the new top ``k`` is always among the previous top
    ``k`` and the words whose counts changed in this batch; each batch ranks
    just those rows instead of the whole vocabulary.
    """
    counts = W.word_count(W.tokens_only(line_stream(spark, source, files_per_batch)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = read_last(batch.sparkSession, table, TOP_WORDS, before=batch_id)
        candidates = batch.select("word", "freq").unionByName(previous.select("word", "freq"))
        best = candidates.groupBy("word").agg(F.max("freq").alias("freq"))
        ranked = top_k(best, [F.desc("freq"), F.asc("word")], k, "rank")
        write_batch(ranked.select("rank", "word", "freq"), table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def start_customer_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Append valid customer rows ``line_id, id, start_date, name`` to a Parquet table."""
    rows = ingest.ingest_customers(line_stream(spark, source, files_per_batch))
    writer = rows.writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", table)
    return _trigger(writer, every).start()


def start_order_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Append valid order rows ``line_id, id, total`` to a Parquet table."""
    rows = ingest.ingest_orders(line_stream(spark, source, files_per_batch))
    writer = rows.writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", table)
    return _trigger(writer, every).start()


def start_customer_upsert(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Keep the latest landed valid version of every customer id in a keyed table.

    A late row with an older ``landed_at`` never replaces a newer version.
    """
    lines = line_stream(spark, source, files_per_batch)
    rows = ingest.valid_customer_rows(lines, keep=("landed_at",))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(C.latest_by_id(batch), table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(C.current_customers(batch.sparkSession, table), table)

    writer = rows.writeStream.outputMode("append").foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def start_avg_order_by_name(
    spark: SparkSession, orders_source: str, customers: DataFrame, table: str, checkpoint: str,
    files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Running ``name, total_sum, n`` over arriving orders joined to ``customers``.

    ``customers`` (``id, name``, valid rows) is a static table read whole;
    the mean per name is ``total_sum / n``. Each micro-batch runs as a batch
    job: its orders are reduced to one row per id (a very frequent id becomes
    one row), that small table meets the customers, and the per-name sums and
    counts are added into the result table, once per batch id.
    """
    orders = ingest.ingest_orders(line_stream(spark, orders_source, files_per_batch))
    # Parsed once, not again in every batch.
    names = materialize(customers.select("id", "name"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        per_id = C.order_totals_by_id(batch)
        per_name = per_id.join(names, "id").groupBy("name").agg(
            F.sum("total_sum").alias("total_sum"), F.sum("n_orders").alias("n")
        )
        write_batch(per_name, table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(read_sums(batch.sparkSession, table, NAME_TOTALS, ["name"]), table)

    writer = orders.writeStream.outputMode("append").foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def start_count_by_month_token(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Running ``month, n``: valid customers per raw month text of the start date."""
    rows = ingest.ingest_customers(line_stream(spark, source, files_per_batch))
    counts = rows.groupBy(month_token("start_date").alias("month")).agg(F.count("*").alias("n"))
    return _keep_totals(counts, table, checkpoint, MONTH_COUNTS, ["month"], every)


def start_number_profile(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Running one-row ``n, total, mean, minimum, maximum`` of the finite values."""
    values = ingest.numbers_lenient(line_stream(spark, source, files_per_batch))
    finite = values.where(is_finite("value"))
    running = finite.agg(
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    writer = running.writeStream.outputMode("complete").foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def start_daily_word_count(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    lateness: str = "2 days", files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Running ``day, word, freq`` per landing day, in event time.

    Lines are windowed by ``landed_at`` into calendar days. The watermark
    trails the latest landing time seen by ``lateness``; lines that land
    before it arrive too late and are dropped, and the state of days behind
    it is discarded.
    """
    lines = line_stream(spark, source, files_per_batch).withWatermark("landed_at", lateness)
    tokens = W.tokens_only(lines, keep=("landed_at",))
    counts = tokens.groupBy(F.window("landed_at", "1 day").alias("w"), F.col("token").alias("word")).agg(
        F.count("*").alias("freq")
    )
    # Windows are aligned to UTC days; name each by its UTC date.
    daily = counts.select(W.utc_day("w.start").alias("day"), "word", "freq")
    return _keep_totals(daily, table, checkpoint, DAILY_COUNTS, ["day", "word"], every)


def start_waiting_orders(
    spark: SparkSession, customers_source: str, orders_source: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Match arriving orders to customers that may land later (see :func:`T.release_orders`).

    Both tables are one stream with one record of progress. ``table``/customers keeps
    the customer rows, ``table``/orders the state of every order. A batch settles its
    own orders, and again those whose customer has rows in it, since a late row can
    change them. So the result does not depend on how the input was cut into batches.
    """
    people_table, orders_table = f"{table}/customers", f"{table}/orders"
    people = line_stream(spark, customers_source, files_per_batch).withColumn("_order", F.lit(False))
    lines = people.unionByName(line_stream(spark, orders_source, files_per_batch).withColumn("_order", F.lit(True)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = ingest.valid_customer_rows(batch.where("not _order"), keep=("landed_at",)).select("line_id", "id", "name", "landed_at")
        write_batch(arrived, people_table, batch_id)
        customers = read_latest(session, people_table, CUSTOMER_ROWS, ["line_id"])
        new = ingest.valid_order_rows(C.deduplicate_lines(batch.where("_order")), keep=("landed_at",))
        settled = read_latest(session, orders_table, RELEASED_ORDERS, ["line_id"]).select(*new.columns)
        again = settled.join(arrived.select("id").distinct(), "id", "left_semi").select(*new.columns)
        # An order that was loaded twice may arrive in two batches.
        orders = materialize(C.deduplicate_lines(new.unionByName(again)))
        # A customer without orders here has nothing to release.
        wanted = customers.join(orders.select("id").distinct(), "id", "left_semi")
        write_batch(T.release_orders(wanted, orders), orders_table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(read_latest(session, people_table, CUSTOMER_ROWS, ["line_id"]), people_table)
            compact(read_latest(session, orders_table, RELEASED_ORDERS, ["line_id"]), orders_table)

    writer = lines.writeStream.outputMode("append").foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def start_silent_customers(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    files_per_batch: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Alerts for customers who stop ordering (see :func:`T.silences`), refreshed after every batch.

    Spark's state holds the line ids seen, so that each counts once, and a few rows
    per customer, from which ``table``/alerts is written anew. A late order that
    breaks a silence therefore takes its alert back.
    """
    spells_table, alerts_table = f"{table}/spells", f"{table}/alerts"
    lines = line_stream(spark, source, files_per_batch).dropDuplicates(["line_id"])
    spells = T.order_spells(ingest.checked_order_rows(lines, keep=("landed_at",)))

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, spells_table, batch_id)
        current = read_latest(batch.sparkSession, spells_table, ORDER_SPELLS, ["id", "spell"])
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(current, spells_table)
        write_batch(T.silences(current), alerts_table, batch_id)

    writer = spells.writeStream.outputMode("update").foreachBatch(apply)
    writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def valid_customer_names(spark: SparkSession, customer_lines_path: str) -> DataFrame:
    """``id, name`` of every valid customer line, for the order stream's join."""
    return ingest.ingest_customers(read_line_table(spark, customer_lines_path)).select("id", "name")
