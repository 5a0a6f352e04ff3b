"""Samples documents so that their tokens meet target shares of several margins.

Tokens are summed per cell, a combination of all margins such as source,
language and topic. Iterative proportional fitting scales the cells to each
margin's targets in turn until all hold, never above the tokens there are. The
ratio of fitted to present tokens is the probability with which a cell's
documents are drawn. Fitting works on the cell table, in Spark throughout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.session import materialize

#: Topics by the first pattern that a text holds.
TOPICS = {"legal": r"(?i)\blicen[cs]ed? |copyright", "contact": r"@[A-Za-z0-9]", "table": r" \| "}
OTHER_TOPIC = "prose"
#: Fitting ends when a cycle moves no larger share of the tokens than this.
TOLERANCE = 0.005
MOST_CYCLES = 25
#: Up to so many cells go to all tasks; more are joined by a shuffle.
BROADCAST_CELLS = 50_000


def topic(text: Column, patterns: Mapping[str, str] = TOPICS) -> Column:
    """Name of the first pattern that ``text`` matches."""
    names = [F.when(text.rlike(pattern), F.lit(name)) for name, pattern in patterns.items()]
    return F.coalesce(*names, F.lit(OTHER_TOPIC))


def byte_tokens(text: Column) -> Column:
    """Tokens of a text, estimated as a quarter of its bytes, one at least."""
    return F.greatest(F.lit(1.0), F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def tempered_targets(cells: DataFrame, margins: Sequence[str], power: float, amount: float) -> DataFrame:
    """Target shares (``margin``, ``value``, ``share``) of ``amount``, proportional to present tokens to a power.

    1 keeps the present shares, 0 makes all values of a margin equal. A value that
    has fewer tokens than that gives all it has, and the others make up for it.
    """
    parts = []
    for margin in margins:
        sums = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("tokens").alias("tokens"))
        sums = materialize(sums.withColumn("part", F.pow("tokens", F.lit(power))))
        level, limited = 0.0, -1
        while True:
            whole = F.col("tokens") <= F.col("part") * level
            given, rest, count = sums.agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0)), F.sum(F.when(~whole, F.col("part"))), F.count_if(whole)).first()
            # Raising the level can only exhaust more values, so this ends.
            if count == limited or not rest:
                break
            level, limited = (amount - given) / rest, count
        share = F.try_divide(F.least(F.col("tokens"), F.col("part") * level), F.lit(amount))
        parts.append(sums.select(F.lit(margin).alias("margin"), "value", share.alias("share")))
    return reduce(DataFrame.unionByName, parts)


def rake(cells: DataFrame, targets: DataFrame, margins: Sequence[str], amount: float) -> DataFrame:
    """``cells`` with ``weight``: tokens to draw, fitted to the targets' shares of ``amount``.

    No weight exceeds the cell's tokens. Values without a target get weight 0.
    Ends when a cycle over all margins moves no larger share than ``TOLERANCE``,
    which also happens where targets ask for more tokens than there are.
    """
    fitted = cells.withColumn("weight", F.col("tokens"))
    for margin in margins:
        wanted = targets.where(F.col("margin") == margin).select(F.col("value").alias(margin), (F.col("share") * amount).alias(f"wanted {margin}"))
        fitted = fitted.join(wanted, margin, "left")
    fitted = materialize(fitted.fillna(0.0))
    for _ in range(MOST_CYCLES):
        before = fitted.select(*margins, F.col("weight").alias("before"))
        for margin in margins:
            sums = fitted.groupBy(margin).agg(F.sum("weight").alias("sum"))
            scaled = F.col("weight") * F.coalesce(F.try_divide(f"wanted {margin}", "sum"), F.lit(0.0))
            fitted = materialize(fitted.join(sums, margin).withColumn("weight", F.least(scaled, "tokens")).drop("sum"))
        moved = fitted.join(before, list(margins)).agg(F.sum(F.abs(F.col("weight") - F.col("before")))).first()[0]
        if (moved or 0.0) <= TOLERANCE * amount:
            break
    return fitted.select(*cells.columns, "weight")


def sample_to_targets(
    docs: DataFrame,
    margins: Mapping[str, Column],
    tokens: Column,
    key: str = "doc_id",
    fraction: float = 0.5,
    power: float = 0.5,
    targets: DataFrame | None = None,
    seed: int = 11,
) -> DataFrame:
    """Rows of ``docs`` drawn to meet the targets, with the ``probability`` of each and ``unmet``.

    ``margins`` names expressions over ``docs``. About ``fraction`` of all ``tokens``
    are drawn. ``targets`` (``margin``, ``value``, ``share``) default to
    ``tempered_targets``. ``unmet`` is, in every row, the share of the wanted tokens
    that could not be fitted, because too few documents combine the values asked for. A null is a margin value of its own. A row is drawn by a
    hash of its key, so repeated runs and repeated rows agree. Columns of ``docs``
    stay, but for those named ``probability`` or ``unmet``. No rows give no rows.
    """
    names = list(margins)
    # Marked so that a null differs from any text and joins like one.
    marked = [F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("")).alias(name) for name, value in margins.items()]
    cells = materialize(docs.select(*marked, tokens.cast("double").alias("tokens")).groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    count, total = cells.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0.0))).first()
    if targets is None:
        targets = tempered_targets(cells, names, power, fraction * total)
    else:
        value = F.coalesce(F.concat(F.lit("="), F.col("value").cast("string")), F.lit(""))
        targets = targets.select("margin", value.alias("value"), "share")
    fitted = rake(cells, targets, names, fraction * total)
    unmet = 1 - fitted.agg(F.sum("weight")).first()[0] / (fraction * total) if count else 0.0
    chances = fitted.select(*names, F.coalesce(F.try_divide("weight", "tokens"), F.lit(0.0)).alias("probability"))
    if count <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    draw = F.pmod(F.xxhash64(F.col(f"_doc.{key}"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = docs.select(F.expr("struct(*)").alias("_doc"), *marked).join(chances, names).where(draw < F.col("probability"))
    kept = [name for name in docs.columns if name not in ("probability", "unmet")]
    return drawn.select(*(F.col("_doc")[name].alias(name) for name in kept), "probability", F.lit(unmet).alias("unmet"))
