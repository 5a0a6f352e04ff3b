"""Orders in time: those that wait for their customer, and customers who stop ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.operators.ordering import running_max_before
from linetally.operators.skew import salted_join

DAY_MICROS = 24 * 60 * 60 * 1_000_000
#: Days that an order waits for its customer.
PATIENCE_DAYS = 30
#: Days without an order after which a customer counts as silent.
SILENT_DAYS = 60


def release_orders(customers: DataFrame, orders: DataFrame, patience_days: int = PATIENCE_DAYS) -> DataFrame:
    """``orders`` with ``status, name, waited_s``: when each one met its customer.

    Both have ``line_id``, ``id`` and ``landed_at``; ``customers`` has ``name``. An order
    is ``known`` if a customer row of its id had landed by then, ``waited`` if the first
    one landed within ``patience_days``, else ``unmatched``. ``name`` is the latest at
    that time. Customers and orders are put in one order by id and time, so that no
    order is compared with all rows of its id.
    """
    record = F.struct("id", "landed_at", "line_id", "name")
    landed = customers.select(F.struct("id", "landed_at", F.lit(0).alias("kind"), "line_id").alias("_at"), record.alias("_record"))
    placed = orders.select("*", F.struct("id", "landed_at", F.lit(1).alias("kind"), "line_id").alias("_at"))
    merged = running_max_before(placed.unionByName(landed, allowMissingColumns=True), "_at", "_record", "_last").where("_at.kind = 1")
    known = merged.select(*orders.columns, F.when(F.col("_last.id") == F.col("id"), F.col("_last.name")).alias("_known"), F.coalesce(F.col("_last.id") == F.col("id"), F.lit(False)).alias("_is_known"))
    # Without an earlier row, the next one is the id's very first.
    first = customers.groupBy("id").agg(F.min(F.struct("landed_at", (-F.col("line_id")).alias("tie"), "name")).alias("_first"))
    met = salted_join(first, known, "id", keep_unmatched=True)
    wait = F.unix_micros("_first.landed_at") - F.unix_micros("landed_at")
    in_time = F.coalesce(wait <= patience_days * DAY_MICROS, F.lit(False))
    return met.select(
        *orders.columns,
        F.when(F.col("_is_known"), "known").when(in_time, "waited").otherwise("unmatched").alias("status"),
        F.when(F.col("_is_known"), F.col("_known")).when(in_time, F.col("_first.name")).alias("name"),
        F.when(F.col("_is_known"), 0.0).when(in_time, wait / 1_000_000).alias("waited_s"),
    )


def order_spells(orders: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """``id, spell, first_at, last_at, n_orders`` per id and stretch of ``silent_days`` on the calendar.

    Orders of one stretch are too close for a silence between them. So these few
    rows tell all silences, however many orders an id has, and new orders only
    update them.
    """
    spell = F.floor(F.unix_micros("landed_at") / (silent_days * DAY_MICROS)).alias("spell")
    return orders.groupBy("id", spell).agg(F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at"), F.count("*").alias("n_orders"))


def silences(spells: DataFrame, silent_days: int = SILENT_DAYS) -> DataFrame:
    """``id, last_order_at, n_orders, alert_at, back_at`` for every time that an id stopped ordering.

    Silence begins at an order that no other of its id follows within ``silent_days``,
    once any row is later than that. Spells of a NULL id only show how late it is.
    """

    def deadline(at: str) -> Column:
        return F.timestamp_micros(F.unix_micros(at) + silent_days * DAY_MICROS)

    now = spells.agg(F.max("last_at")).scalar()
    own = Window.partitionBy("id").orderBy("spell")
    placed = spells.where("id is not null").select(
        "id",
        F.col("last_at").alias("last_order_at"),
        F.sum("n_orders").over(own).alias("n_orders"),
        deadline("last_at").alias("alert_at"),
        F.lead("first_at").over(own).alias("back_at"),
    )
    return placed.where((F.col("back_at").isNull() | (F.col("back_at") > F.col("alert_at"))) & (now > F.col("alert_at")))
