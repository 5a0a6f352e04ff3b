"""Distinct words of any period, from summaries that can be merged.

Distinct counts of single days do not add up, since days share most words. A
HyperLogLog sketch of each day does: the union of sketches is the sketch of all
their words. Sketches here have 2^14 registers, a standard error of 0.8 %.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import split_ws
from linetally.operators.words import utc_day

REGISTER_BITS = 14
PERIODS = {"n_words": 1, "n_words_7d": 7, "n_words_30d": 30}


def daily_summaries(lines: DataFrame) -> DataFrame:
    """``day, n_tokens, words`` per UTC day on which a line landed; ``words`` is a sketch."""
    tokens = lines.select(utc_day("landed_at").alias("day"), F.explode_outer(split_ws("line")).alias("token"))
    counts = tokens.groupBy("day", "token").agg(F.count("token").alias("n"))
    return counts.groupBy("day").agg(F.sum("n").alias("n_tokens"), F.hll_sketch_agg("token", F.lit(REGISTER_BITS)).alias("words"))


def words_by_period(summaries: DataFrame, periods: Mapping[str, int] = PERIODS) -> DataFrame:
    """``day, n_tokens`` and, for each of ``periods``, the distinct words of so many days up to that day.

    Several summaries of a day are merged first. Days without one have no row but
    take their place in a period.
    """
    days = summaries.groupBy("day").agg(F.sum("n_tokens").alias("n_tokens"), F.hll_union_agg("words").alias("words"))
    # Each day's sketch goes to all days whose longest period holds it.
    reached = F.explode(F.sequence(F.lit(0), F.lit(max(periods.values()) - 1)))
    spread = days.select("day", "words", reached.alias("_ago")).select(F.date_add("day", F.col("_ago")).alias("day"), "_ago", "words")
    merged = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ago") < length, F.col("words")))).cast("double").alias(name)
        for name, length in periods.items()
    ]
    return days.select("day", "n_tokens").join(spread.groupBy("day").agg(*merged), "day")
