"""Ordered listings: global positions and top-k.

A 1-based position over a whole table is a running count in sort order. A
``row_number()`` window without a partition would put every row in one task,
so positions are numbered the way ``zipWithIndex`` does it, but in the
DataFrame API: the table is range-partitioned and sorted by the key, each
partition counts its rows, the counts become per-partition offsets (one row
per partition, a bounded table that is broadcast), and every row adds its
index inside its partition to its partition's offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import materialize


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """``df`` plus column ``name``, the 1-based position of each row in ``order``.

    Rows that tie on every key get consecutive positions in arbitrary order.
    The sorted, tagged rows are checkpointed once so that the partition
    counts and the rows being numbered are the same rows even if a task is
    retried on another executor.
    """
    keys = _as_columns(order)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    sizes = tagged.groupBy("_part").agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return numbered.select(*df.columns, position.alias(name))


def top_k(df: DataFrame, order: Sequence[str | Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position ``name``.

    ``orderBy().limit(k)`` plans as a top-k (each task keeps k rows), and the
    numbering window then runs over at most ``k`` rows.
    """
    keys = _as_columns(order)
    head = df.orderBy(*keys).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("bigint"))


def _running_before(df: DataFrame, order: Sequence[str | Column], value: str, name: str, fold: Callable, combine: Callable) -> DataFrame:
    """``df`` plus ``name``: ``fold`` of ``value`` over the rows earlier in ``order``; NULL for the first row.

    Computed like :func:`with_position`: ``fold`` per range partition, a running
    one over those few rows for what lies before each partition, and a window
    inside each partition. ``combine`` joins the two.
    """
    keys = _as_columns(order)
    tagged = materialize(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id())
    )
    parts = tagged.groupBy("_part").agg(fold(value).alias("_whole"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("_part", fold("_whole").over(before).alias("_carried"))
    inside = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", fold(value).over(inside))
    joined = local.join(F.broadcast(carried), "_part")
    return joined.select(*df.columns, combine(F.col("_carried"), F.col("_local")).alias(name))


def running_max_before(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the largest ``value`` among rows earlier in ``order``; NULL for the first row."""
    return _running_before(df, [order], value, name, F.max, F.greatest)


def running_sum_before(df: DataFrame, order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over rows earlier in ``order``, which must not tie; 0 for the first row."""
    return _running_before(df, order, value, name, F.sum, lambda *sums: sum(F.coalesce(part, F.lit(0)) for part in sums))
