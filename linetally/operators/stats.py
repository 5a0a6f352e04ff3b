"""Profiles of a numeric column: moments, extremes, medians, quantiles, summary.

Single moments come from one aggregation (Spark's variance aggregates merge
partial results with a numerically stable update); full profiles with exact
medians come from the rank index of :mod:`linetally.operators.ranks`;
approximate quantiles from Spark's ``percentile_approx`` sketch. Callers pass
only the values that count; for the numeric series that means finite values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.ranks import RankIndex, median_pair, rank_index


def moment_columns(value: str) -> list[Column]:
    v = F.col(value)
    return [
        F.count(v).alias("n"),
        F.sum(v).alias("total"),
        F.avg(v).alias("mean"),
        F.var_pop(v).alias("var_pop"),
        F.stddev_pop(v).alias("stddev_pop"),
        F.stddev_samp(v).alias("stddev_samp"),
        F.min(v).alias("minimum"),
        F.max(v).alias("maximum"),
        (F.max(v) - F.min(v)).alias("value_range"),
    ]


def moments(values: DataFrame, value: str = "value", group: Sequence[str] = ()) -> DataFrame:
    """``*group, n, total, mean, var_pop, stddev_pop, stddev_samp, minimum, maximum, value_range``.

    Without ``group`` there is always exactly one row; for no values ``n`` is
    0 and the statistics are NULL.
    """
    return values.groupBy(*group).agg(*moment_columns(value))


def profile(values: DataFrame, value: str = "value", group: Sequence[str] = ()) -> DataFrame:
    """Moments, extremes and both exact medians per group, from one read of ``values``.

    The values are read once into the checkpointed rank index (distinct
    values with counts, sorted); the moments come from that index with the
    two-pass formula (mean first, then the squared deviations), and the
    medians are picked from it.
    """
    group = list(group)
    index = rank_index(values, value, group)
    c, v = F.col("_c"), F.col(value)
    sums = [
        F.coalesce(F.sum(c), F.lit(0)).alias("n"),
        F.sum(v * c).alias("total"),
        F.min(v).alias("minimum"),
        F.max(v).alias("maximum"),
    ]
    if group:
        # Spark's variance combines inside each task, so a large group moves as one row per task.
        return moments(values, value, group).join(_median_columns(index, group), group, "left")
    basic = index.counts.agg(*sums)
    mean = basic.select(F.col("total") / F.col("n")).scalar()
    squares = index.counts.agg(F.sum(c * F.pow(v - mean, 2))).scalar()
    stats = basic.select("*", mean.alias("mean"), squares.alias("_ss"))
    n, ss = F.col("n"), F.col("_ss")
    stats = stats.select(
        "n",
        "total",
        "mean",
        (ss / n).alias("var_pop"),
        F.sqrt(ss / n).alias("stddev_pop"),
        F.when(n > 1, F.sqrt(ss / (n - 1))).alias("stddev_samp"),
        "minimum",
        "maximum",
        (F.col("maximum") - F.col("minimum")).alias("value_range"),
    )
    # Both sides are one row; joining them on a constant picks the medians once.
    one = F.lit(0).alias("_one")
    return stats.select("*", one).join(_median_columns(index, []).select("*", one), "_one", "left").drop("_one")


def _median_columns(index: RankIndex, group: Sequence[str]) -> DataFrame:
    return median_pair(index).select(
        *group,
        ((F.col("median_low") + F.col("median_high")) / 2).alias("median_interpolated"),
        F.col("median_low").alias("median_discrete"),
    )


def describe(values: DataFrame, value: str = "value") -> DataFrame:
    """Five rows ``summary, value``: count, mean, stddev (n - 1), min, max as doubles."""
    v = F.col(value)
    row = values.agg(
        F.count(v).cast("double").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    )
    return row.unpivot([], ["count", "mean", "stddev", "min", "max"], "summary", "value")


DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def approx_quantiles(
    values: DataFrame,
    value: str = "value",
    probabilities: Sequence[float] = DECILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """``p, value``: elements of the column within rank error ``n / accuracy``.

    ``percentile_approx`` keeps a bounded quantile sketch per task and merges
    the sketches, so no task sees more than its own rows.
    """
    probs = [float(p) for p in probabilities]
    sketch = values.agg(
        F.percentile_approx(F.col(value), probs, accuracy).alias("_q")
    )
    return sketch.select(
        F.posexplode(F.coalesce("_q", F.array_repeat(F.lit(None).cast("double"), len(probs)))).alias(
            "_i", "value"
        )
    ).select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), "value")


def approx_median(values: DataFrame, value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """One row ``median``: an element within rank error ``n / accuracy`` of the median."""
    return values.agg(F.percentile_approx(F.col(value), 0.5, accuracy).alias("median"))
