"""Merged vocabulary summaries, delivery checks, versions of the time and near names on hand-made rows."""

import datetime
from itertools import combinations

import pytest
from conftest import data_dir, duck, line_table
from compare import assert_same
from pyspark.sql import functions as F

from linetally.jobs import delivery_check, vocabulary
from linetally.operators import customers as C
from linetally.plans import customers as P
from linetally.sources import ingest


def day(month, number):
    return datetime.datetime(2024, month, number, 23, 59)


def test_summaries_of_new_lines_add_up(spark, tmp_path):
    words = [" ".join(f"w{i}" for i in range(first, first + 3000)) for first in (0, 2000, 2000, 9000)]
    landed = [day(1, 1), day(1, 7), day(1, 8), day(2, 1)]
    parts = [line_table(spark, [text, " "], landed=at) for text, at in zip(words, landed)] + [line_table(spark, ["", "\t"], landed=day(3, 30))]
    out = str(tmp_path / "out")
    for i, part in enumerate(parts + [line_table(spark, [words[1], "w1 w1"], landed=day(1, 8))]):
        part.write.parquet(str(tmp_path / f"lines-{i}"))
        found = vocabulary.run(spark, str(tmp_path / f"lines-{i}"), out)["by_period"]
    rows = [tuple(row) for row in found.orderBy("day").collect()]
    expected = [
        (day(1, 1), 3000, 3000, 3000, 3000),
        (day(1, 7), 3000, 3000, 5000, 5000),
        (day(1, 8), 6002, 3001, 3001, 5000),
        (day(2, 1), 3000, 3000, 3000, 6001),
        (day(3, 30), 0, 0, 0, 0),
    ]
    assert [row[:2] for row in rows] == [(at.date(), tokens) for at, tokens, *_ in expected]
    for row, (_, _, *counts) in zip(rows, expected):
        assert row[2:] == pytest.approx(counts, rel=0.05)


def test_delivery_check_separates_lines(spark, tmp_path):
    lines, log, out = (str(tmp_path / name) for name in ("lines", "log", "out"))
    first, again = line_table(spark, ["a", "", "c"], "f"), line_table(spark, ["a", "", "c"], "f").withColumn("line_id", F.col("line_id") + 10)
    first.union(again).union(line_table(spark, ["x", "y"], "g").withColumn("line_id", F.col("line_id") + 20)).write.parquet(lines)
    sent = [(1, 1, "f", 1), (2, 1, "f", 2), (3, 1, "f", 3), (4, 2, "f", 11), (5, 2, "f", 12), (6, 2, "f", 13), (7, 3, "g", 21), (8, 3, "g", None)]
    spark.createDataFrame(sent, "sent_id bigint, delivery_id bigint, source_file string, line_id bigint").write.parquet(log)
    for _ in range(2):
        tables = delivery_check.run(spark, lines, log, out)
        assert sorted(tuple(row) for row in tables["deliveries"].collect()) == [(1, "f", 3, 3, 0, "complete"), (2, "f", 3, 3, 3, "repeat"), (3, "g", 2, 1, 0, "short")]
        accepted = sorted((row.line_id, row.delivery_id, row.status) for row in tables["accepted"].collect())
        assert accepted == [(i, 1, "complete") for i in (1, 2, 3)] + [(i, 2, "repeat") for i in (11, 12, 13)]
        assert sorted((row.line_id, row.delivery_id, row.status) for row in tables["quarantine"].collect()) == [(21, 3, "short"), (22, None, "unlogged")]


def test_orders_keep_the_record_of_their_time(spark):
    at = datetime.datetime(2024, 1, 1)
    versions = [("7", 1, "d", "A", at), ("7", 2, "d", "B", at), ("7", 3, "d", "C", day(2, 1)), ("", 1, "d", "E", at), ("70", 1, "d", "Z", at)]
    orders = [(1, "7", 1.0, day(1, 1) - datetime.timedelta(days=9)), (2, "7", 2.0, at), (3, "7", float("nan"), day(2, 1)), (4, "", 4.0, day(3, 1)), (5, "07", 5.0, day(3, 1)), (6, "8", 6.0, day(3, 1))]
    found = C.orders_with_versions(
        spark.createDataFrame(versions, "id string, version bigint, start_date string, name string, valid_from timestamp"),
        spark.createDataFrame(orders * 1, "line_id bigint, id string, total double, landed_at timestamp"),
    )
    assert {row.line_id: row.name for row in found.collect()} == {1: None, 2: "B", 3: "C", 4: "E", 5: None, 6: None}


def one_error_apart(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_names_match_a_comparison_of_all_pairs(spark):
    names = ["", "a", "b", "ab", "ba", "abc", "acb", "bac", "aab", "aaab", "ANNE", "anne", "Anna", "Hanna", "naan", "José", "Jose", "é", "x" * 2000, "x" * 1999, "x" * 1999 + "y", "a b", "ab "]
    rows = spark.createDataFrame([(str(i), name) for i, name in enumerate(names)] + [("null", None)], "id string, name string")
    found = C.near_names(rows).collect()
    distinct = sorted({name.lower() for name in names})
    assert sorted((row.name_a, row.name_b) for row in found) == [pair for pair in combinations(distinct, 2) if one_error_apart(*pair)]
    assert {row.n_ids_a for row in found if row.name_a == "anna"} == {1} and {row.n_ids_b for row in found if row.name_b == "anne"} == {2}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_near_names_match_duckdb(spark, scale):
    assert_same(P.near_customer_names(spark, data_dir(scale)), duck(data_dir(scale)), P.NAMES_ONE_ERROR_APART_SQL)
