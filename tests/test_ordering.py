"""Global positions over many partitions, and top-k."""

import random

from pyspark.sql import functions as F

from linetally.operators.ordering import top_k, with_position


def test_positions_follow_the_sort_across_partitions(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["b", "a", "B", "é", "c", None]), rng.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "name string, v int").repartition(13)
    got = with_position(df, ["name", F.desc("v")], "pos").collect()
    assert sorted(r.pos for r in got) == list(range(1, len(rows) + 1))
    ordered = [(r.name, r.v) for r in sorted(got, key=lambda r: r.pos)]

    def key(t):
        return (t[0] is not None, (t[0] or "").encode("utf-8"), -t[1])

    assert ordered == sorted(rows, key=key)


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "name string")
    assert with_position(df, ["name"]).count() == 0


def test_top_k_numbers_the_first_rows(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "g int, i int")
    got = top_k(df, [F.desc("g"), "i"], 5, "rank").orderBy("rank").collect()
    assert [(r.rank, r.g, r.i) for r in got] == [(1, 6, 6), (2, 6, 13), (3, 6, 20), (4, 6, 27), (5, 6, 34)]


def test_top_k_plans_without_a_global_sort(spark):
    df = spark.range(1000).withColumn("g", F.col("id") % 10)
    plan = top_k(df, [F.desc("id")], 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_running_max_before_matches_a_loop(spark):
    from linetally.operators.ordering import running_max_before

    rng = random.Random(5)
    rows = [(i, rng.randint(0, 1000)) for i in rng.sample(range(10_000), 2000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(9)
    got = {r.k: r.m for r in running_max_before(df, "k", "v", "m").collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)
