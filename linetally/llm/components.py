"""Connected components of an edge table, by alternating stars.

Every round links the larger neighbours of each node to its smallest one, then
the smaller ones likewise. Components become stars around their smallest node
in a few rounds. Each round is a pair of partial minimum aggregations and
joins. The links of a node with many are spread over tasks, so no component is
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.operators.skew import salted_join
from linetally.session import materialize


def _with_minimum(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with ``m``, the smallest neighbour of u."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return salted_join(smallest, edges, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    linked = _with_minimum(both).where("v > u")
    return linked.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` must have u > v."""
    linked = _with_minimum(edges)
    to_smallest = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return linked.select(to_smallest.alias("u"), F.col("m").alias("v")).unionByName(linked.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``edges`` has two integer columns. Direction, repeats and self-links do not
    matter; edges with a null end are ignored; no edges give no rows.
    """
    a, b = (F.col(name) for name in edges.columns[:2])
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    stars, before = materialize(stars.distinct()), None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            break
        before = now
        stars = materialize(_small_star(_large_star(stars)))
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
