"""Deliveries of corpus files, checked against the sender's log.

The log has one row per line sent: ``delivery_id``, ``source_file`` and the
``line_id`` under which the line landed, NULL if it never did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.skew import salted_join

DELIVERY = ("delivery_id", "source_file")


def landed_lines(log: DataFrame, lines: DataFrame) -> DataFrame:
    """``delivery_id, source_file, line_id, repeated`` for every log row whose line landed.

    A line is repeated if one with a smaller ``line_id`` has the same file, number and text.
    """
    firsts = lines.groupBy("source_file", "line_no", "line").agg(F.min("line_id").alias("line_id"))
    marked = lines.select("line_id").join(firsts.select("line_id", F.lit(False).alias("_first")), "line_id", "left")
    marked = marked.select("line_id", F.coalesce("_first", F.lit(True)).alias("repeated"))
    # Lines that never landed would all meet under one NULL.
    return log.where("line_id is not null").select(*DELIVERY, "line_id").join(marked, "line_id")


def delivery_states(log: DataFrame, landed: DataFrame) -> DataFrame:
    """``delivery_id, source_file, n_sent, n_landed, n_repeated, status`` per delivery and file of the log.

    ``status`` is ``short`` if lines are missing, ``repeat`` if all were there before,
    else ``complete``.
    """
    arrived = landed.groupBy(*DELIVERY).agg(F.count("*").alias("n_landed"), F.count_if("repeated").alias("n_repeated"))
    sent = log.groupBy(*DELIVERY).agg(F.count("*").alias("n_sent"))
    counted = sent.join(arrived, list(DELIVERY), "left").na.fill(0, ["n_landed", "n_repeated"])
    status = F.when(F.col("n_landed") < F.col("n_sent"), "short").when(F.col("n_repeated") == F.col("n_sent"), "repeat")
    return counted.select(*DELIVERY, "n_sent", "n_landed", "n_repeated", status.otherwise("complete").alias("status"))


def lines_by_delivery(lines: DataFrame, landed: DataFrame, states: DataFrame) -> DataFrame:
    """The line table with the ``delivery_id`` and ``status`` of every line.

    A line that several deliveries name appears for each. One that the log does not
    name has no ``delivery_id`` and the status ``unlogged``.
    """
    keyed = landed.select("line_id", "delivery_id", F.struct(*DELIVERY).alias("_delivery"))
    status = salted_join(states.select(F.struct(*DELIVERY).alias("_delivery"), "status"), keyed, "_delivery")
    named = lines.join(status.drop("_delivery"), "line_id", "left")
    return named.withColumn("status", F.coalesce("status", F.lit("unlogged")))
