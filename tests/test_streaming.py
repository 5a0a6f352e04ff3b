"""Streams: batch boundaries do not matter, and a restart neither loses nor repeats rows."""

import datetime
import os
import tempfile

import pytest
from compare import assert_same, rows_equal
from conftest import data_dir, duck, line_table
from pyspark.sql import functions as F

from linetally.operators import customers as C
from linetally.operators import order_times as T
from linetally.operators import words as W
from linetally.plans import streams as S
from linetally.plans import words as PW
from linetally.sources import ingest
from linetally.streaming import queries as Q
from linetally.streaming.source import run_to_end
from linetally.sources.tables import compact, read_last, read_latest, read_sums, write_batch


def _split(spark, table, parts, folder):
    """Write ``table`` as ``parts`` files in line_id order, one folder each."""
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
    bounds = df.agg(F.min("line_id"), F.max("line_id")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    chunks = []
    for i in range(parts):
        lo = bounds[0] + i * step
        chunk = df.where((F.col("line_id") >= lo) & (F.col("line_id") < lo + step))
        path = os.path.join(folder, f"chunk-{i:03d}")
        chunk.coalesce(1).write.parquet(path)
        chunks.append(path)
    return df, chunks


def _land(chunks, source):
    os.makedirs(source, exist_ok=True)
    for path in chunks:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(source, os.path.basename(path) + ".parquet"))


def _same(a, b):
    ok, why = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert ok, why


def test_word_count_survives_restart_and_small_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-words-")
    df, chunks = _split(spark, "corpus_lines", 4, os.path.join(work, "chunks"))
    source, table, checkpoint = (os.path.join(work, x) for x in ("source", "table", "checkpoint"))
    _land(chunks[:2], source)
    run_to_end(Q.start_word_count(spark, source, table, checkpoint, files_per_batch=1))
    _land(chunks[2:], source)
    run_to_end(Q.start_word_count(spark, source, table, checkpoint, files_per_batch=1))
    _same(read_latest(spark, table, Q.WORD_COUNTS, ["word"]), W.word_count(W.tokens_only(df)))

    top_table, top_checkpoint = os.path.join(work, "top"), os.path.join(work, "top-checkpoint")
    run_to_end(Q.start_top_words(spark, source, top_table, top_checkpoint, files_per_batch=1))
    _same(read_last(spark, top_table, Q.TOP_WORDS), PW.top_words(spark, data_dir("sf0.01")))


def test_customer_streams_resume(spark):
    work = tempfile.mkdtemp(prefix="stream-customers-")
    df, chunks = _split(spark, "customer_lines", 3, os.path.join(work, "chunks"))
    source = os.path.join(work, "source")
    runs = {
        "ingest": lambda t, c: Q.start_customer_ingest(spark, source, t, c, files_per_batch=1),
        "upsert": lambda t, c: Q.start_customer_upsert(spark, source, t, c, files_per_batch=1),
    }
    _land(chunks[:1], source)
    for name, start in runs.items():
        run_to_end(start(os.path.join(work, name), os.path.join(work, name + "-cp")))
    _land(chunks[1:], source)
    for name, start in runs.items():
        run_to_end(start(os.path.join(work, name), os.path.join(work, name + "-cp")))
    _same(spark.read.parquet(os.path.join(work, "ingest")), ingest.ingest_customers(df))
    latest = C.latest_by_id(ingest.valid_customer_rows(df, keep=("landed_at",)))
    _same(C.current_customers(spark, os.path.join(work, "upsert")).select(*latest.columns), latest)


def test_average_per_name_adds_each_batch_once(spark):
    work = tempfile.mkdtemp(prefix="stream-avg-")
    df, chunks = _split(spark, "order_lines", 3, os.path.join(work, "chunks"))
    customers_path = os.path.join(data_dir("sf0.01"), "customer_lines.parquet")
    customers = Q.valid_customer_names(spark, customers_path)
    source, table, checkpoint = (os.path.join(work, x) for x in ("source", "table", "checkpoint"))
    _land(chunks[:1], source)
    run_to_end(Q.start_avg_order_by_name(spark, source, customers, table, checkpoint, files_per_batch=1))
    _land(chunks[1:], source)
    run_to_end(Q.start_avg_order_by_name(spark, source, customers, table, checkpoint, files_per_batch=1))
    got = read_sums(spark, table, Q.NAME_TOTALS, ["name"]).select("name", (F.col("total_sum") / F.col("n")).alias("avg_total"))
    want = C.avg_order_by_name(
        ingest.ingest_customers(spark.read.parquet(customers_path)), ingest.ingest_orders(df)
    )
    _same(got, want)


def test_batches_count_once_and_only_when_complete(spark, tmp_path):
    table, keys = str(tmp_path / "sums"), ["name"]
    assert read_sums(spark, table, Q.NAME_TOTALS, keys).count() == 0
    one = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 1)], Q.NAME_TOTALS)
    two = spark.createDataFrame([("a", 10.0, 2)], Q.NAME_TOTALS)
    write_batch(one, table, 0)
    write_batch(two, table, 1)
    write_batch(two, table, 1)
    failing = two.withColumn("total_sum", F.raise_error(F.lit("made to fail")).cast("double"))
    with pytest.raises(Exception, match="made to fail"):
        write_batch(failing, table, 2)
    want = {"a": (11.0, 3), "b": (2.0, 1)}
    assert {r.name: (r.total_sum, r.n) for r in read_sums(spark, table, Q.NAME_TOTALS, keys).collect()} == want
    compact(read_sums(spark, table, Q.NAME_TOTALS, keys), table)
    assert {r.name: (r.total_sum, r.n) for r in read_sums(spark, table, Q.NAME_TOTALS, keys).collect()} == want
    write_batch(one, table, 2)
    assert read_sums(spark, table, Q.NAME_TOTALS, keys).where("name = 'a'").first().n == 4
    assert read_last(spark, table, Q.NAME_TOTALS).count() == 2


def test_top_words_survive_a_failed_write(spark, tmp_path, monkeypatch):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "top", "checkpoint"))
    line_table(spark, ["often " * 100]).coalesce(1).write.parquet(source)
    run_to_end(Q.start_top_words(spark, source, table, checkpoint))
    line_table(spark, ["rare"]).coalesce(1).write.mode("append").parquet(source)

    def fail(*_):
        raise OSError("made to fail")

    with monkeypatch.context() as broken:
        broken.setattr(Q, "write_batch", fail)
        with pytest.raises(Exception, match="made to fail"):
            run_to_end(Q.start_top_words(spark, source, table, checkpoint))
    run_to_end(Q.start_top_words(spark, source, table, checkpoint))
    assert [tuple(row) for row in read_last(spark, table, Q.TOP_WORDS).orderBy("rank").collect()] == [(1, "often", 100), (2, "rare", 1)]


def test_daily_counts_drop_late_rows_and_only_those(spark, tmp_path):
    source = str(tmp_path / "source")
    day = datetime.datetime(2024, 5, 10, 12)
    # Each file is a batch. A watermark drops rows that land a day behind what earlier batches saw.
    for lag, word in ((0, "first"), (0, "second"), (3, "late"), (0, "third")):
        line_table(spark, [word], landed=day - datetime.timedelta(days=lag)).coalesce(1).write.mode("append").parquet(source)
    for lateness, words in (("10 days", {"first", "second", "late", "third"}), ("1 day", {"first", "second", "third"})):
        table = str(tmp_path / lateness.replace(" ", "-"))
        run_to_end(Q.start_daily_word_count(spark, source, table, f"{table}-checkpoint", lateness=lateness, files_per_batch=1))
        assert {row.word for row in read_latest(spark, table, Q.DAILY_COUNTS, ["day", "word"]).collect()} == words


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_in_time_match_duckdb(spark, scale):
    assert_same(S.streaming_waiting_orders(spark, data_dir(scale)), duck(data_dir(scale)), S.RELEASED_ORDERS_SQL)
    assert_same(S.streaming_silent_customers(spark, data_dir(scale)), duck(data_dir(scale)), S.SILENCES_SQL)


def test_orders_in_time_do_not_depend_on_batches(spark):
    work = tempfile.mkdtemp(prefix="stream-times-")
    source = {name: os.path.join(work, name) for name in ("customer_lines", "order_lines")}
    chunks = {name: _split(spark, name, 4, os.path.join(work, f"{name}-chunks"))[1] for name in source}
    table, silent = os.path.join(work, "table"), os.path.join(work, "silent")
    for part in (slice(0, 2), slice(2, 4)):
        for name, folder in source.items():
            _land(chunks[name][part], folder)
        run_to_end(Q.start_waiting_orders(spark, source["customer_lines"], source["order_lines"], table, f"{table}-progress", files_per_batch=1))
        run_to_end(Q.start_silent_customers(spark, source["order_lines"], silent, f"{silent}-progress", files_per_batch=1))
    released = read_latest(spark, f"{table}/orders", Q.RELEASED_ORDERS, ["line_id"]).drop("landed_at")
    assert_same(released, duck(data_dir("sf0.01")), S.RELEASED_ORDERS_SQL)
    assert_same(read_last(spark, f"{silent}/alerts", Q.SILENCES), duck(data_dir("sf0.01")), S.SILENCES_SQL)


def test_silence_ends_with_the_sixtieth_day(spark):
    start = datetime.datetime(2024, 1, 1, 12)
    after = lambda days, micros=0: start + datetime.timedelta(days=days, microseconds=micros)
    rows = [("a", start), ("a", start), ("a", after(60)), ("a", after(121)), ("b", after(60, 1)), ("", after(121)), (None, after(120, 2))]
    orders = spark.createDataFrame(rows, "id string, landed_at timestamp")
    found = sorted((row.id, row.last_order_at, row.n_orders, row.back_at) for row in T.silences(T.order_spells(orders)).collect())
    assert found == [("a", after(60), 3, after(121)), ("b", after(60, 1), 1, None)]
