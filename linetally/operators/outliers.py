"""Values far outside the middle half of a numeric series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.ranks import pick, rank_index
from linetally.session import materialize

#: How many times the distance of the quartiles a value may lie beyond them.
REACH = 1.5


def mark_outliers(values: DataFrame, value: str = "value") -> DataFrame:
    """``values`` with ``side``: ``low`` or ``high`` beyond the limits, else NULL.

    The quartiles are exact: the values at ranks ceil(n/4) and ceil(3n/4).
    """
    values = materialize(values)
    index = rank_index(values.select(value), value)
    rank = F.explode(F.array(F.expr("(n + 3) div 4"), F.expr("(3 * n + 3) div 4")))
    # Both ranks may hold one value, so the smaller and the larger one serve for any n.
    quartiles = pick(index, index.totals().select(rank.alias("rank")).distinct()).agg(F.min("value").alias("q1"), F.max("value").alias("q3"))
    reach = REACH * (F.col("q3") - F.col("q1"))
    limits = quartiles.select((F.col("q1") - reach).alias("_low"), (F.col("q3") + reach).alias("_high"))
    side = F.when(F.col(value) < F.col("_low"), "low").when(F.col(value) > F.col("_high"), "high")
    # One row of limits.
    return values.join(F.broadcast(limits)).select(*values.columns, side.alias("side"))
