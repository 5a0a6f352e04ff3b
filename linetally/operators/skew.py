"""Equi-joins that stay balanced when one key holds a large share of the rows.

A join that must emit every matching pair cannot pre-aggregate, so a key
that carries a third of the big side would put a third of the work in one
task. Keys holding more than ``hot_share`` of the big side's rows are found
first by a partial aggregation; there are at most ``1 / hot_share`` of them,
so that key set has a proven size bound and is broadcast. Each hot key gets as
many sub-keys as its rows need for none to hold more than about ``hot_share``.
Its rows on the big side are spread over them by a hash of the whole row
(deterministic, so a retried task sends every row to the same place again);
the other side's rows for hot keys are repeated once per sub-key. Every pair
still meets exactly once. Keys that are not hot keep sub-key 0 and join as
usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import materialize

#: Most rows of the table that :func:`mark_likely` broadcasts, about 40 MB.
MARK_ROWS = 1 << 20
_SALT = "_salt"
_PARTS = "_parts"


def hot_keys(big: DataFrame, key: str, hot_share: float) -> DataFrame:
    """``key`` values holding more than ``hot_share`` of the rows of ``big``, and their number of sub-keys ``_parts``."""
    counts = big.groupBy(key).agg(F.count("*").alias("_rows"))
    # The total comes from the same per-key counts, so both reuse one aggregation.
    limit = counts.agg(F.sum("_rows") * hot_share).scalar()
    return counts.where(F.col("_rows") > limit).select(key, F.ceil(F.col("_rows") / limit).cast("int").alias(_PARTS))


def salted_join(small: DataFrame, big: DataFrame, key: str, hot_share: float = 0.0002, keep_unmatched: bool = False) -> DataFrame:
    """Equi-join of ``small`` and ``big`` on ``key`` with hot keys split.

    Inner, unless ``keep_unmatched``: then rows of ``big`` without a partner stay, too.
    """
    # Written once, since both sides of the join use it.
    hot = F.broadcast(materialize(hot_keys(big, key, hot_share)))
    salt = F.when(F.col(_PARTS).isNotNull(), F.pmod(F.xxhash64(*big.columns), F.col(_PARTS))).otherwise(F.lit(0))
    spread_big = big.join(hot, key, "left").withColumn(_SALT, salt.cast("int")).drop(_PARTS)
    copies = F.sequence(F.lit(0), F.coalesce(F.col(_PARTS), F.lit(1)) - 1)
    spread_small = small.join(hot, key, "left").withColumn(_SALT, F.explode(copies)).drop(_PARTS)
    return spread_small.join(spread_big, [key, _SALT], "right" if keep_unmatched else "inner").drop(_SALT)


def mark_likely(big: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """``big`` plus ``name``: false only for rows whose ``key`` is not in ``keys``, and for nearly all of these.

    Each key sets one of 64 bits in one of ``MARK_ROWS`` rows, so the table of bits that
    every task gets stays small however many keys there are.
    """
    hashed = F.xxhash64(key)
    row, bit = F.pmod(hashed, F.lit(MARK_ROWS)).alias("_row"), F.shiftrightunsigned(hashed, 58).cast("int")
    marks = keys.groupBy(row).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    found = big.withColumn("_row", row).join(F.broadcast(marks), "_row", "left")
    return found.select(*big.columns, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False)).alias(name))


def likely_matches(big: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``big`` whose ``key`` may be in ``keys``: all that are, and few others.

    Worth its pass over ``big`` before a join that few of its rows survive, since the
    rest is then not shuffled.
    """
    return mark_likely(big, keys, key, "_likely").where("_likely").drop("_likely")


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` may occur more than once, and rows whose key occurs once.

    Where most keys occur once, only the first part needs to be shuffled to compare rows of one key.
    """
    hashed = materialize(df.withColumn("_hash", F.xxhash64(key)))
    repeated = materialize(hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash"))
    marked = mark_likely(hashed, repeated, "_hash", "_repeated")
    return marked.where("_repeated").select(*df.columns), marked.where("not _repeated").select(*df.columns)
