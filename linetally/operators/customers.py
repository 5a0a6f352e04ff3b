"""Customer and order reporting.

Customers are ``id, start_date, name`` and orders ``id, total``, where an
order's ``id`` is its customer's id compared as exact text. A few customer
ids carry a large share of all orders, so every query that needs per-customer
order figures aggregates the orders by id first (map-side partial
aggregation absorbs the hot ids) and joins the one-row-per-id result; no
join ever sees the raw hot key. Neither side is broadcast by hint: customers
grow with the data, and adaptive execution switches a join to broadcast only
when the runtime size is below its threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions.dates import calendar_month, calendar_year, month_token
from linetally.functions.numbers import is_finite
from linetally.operators.ordering import running_max_before, top_k, with_position
from linetally.operators.skew import likely_matches, mark_likely, salted_join, split_repeated
from linetally.session import materialize
from linetally.sources.tables import last_batch, read_latest, write_batch

NAME_ORDER = ("name", "id", "start_date")


def count_by_month_token(customers: DataFrame) -> DataFrame:
    """``month, n``: customers per raw month text (second ``/`` part of the date)."""
    return customers.groupBy(month_token("start_date").alias("month")).agg(F.count("*").alias("n"))


def count_by_month(customers: DataFrame) -> DataFrame:
    """``month, n``: customers per calendar month of a day/month/year date.

    Dates that are not real day-first dates form one NULL group.
    """
    return customers.groupBy(calendar_month("start_date").alias("month")).agg(F.count("*").alias("n"))


def customers_by_name(customers: DataFrame) -> DataFrame:
    """``pos, id, start_date, name`` for every row, by name, id, start date.

    Strings order by code point (upper case before lower case) and NULLs
    first; ``pos`` is the 1-based position in that order.
    """
    # Rows equal in every listed column (a line sent again) cannot be split by
    # the range partitioner; the line id, when there is one, tells them apart.
    tie = ["line_id"] if "line_id" in customers.columns else []
    rows = customers.select("id", "start_date", "name", *tie)
    listed = with_position(rows, [*NAME_ORDER, *tie], "pos")
    return listed.select("pos", "id", "start_date", "name")


def customers_first_page(customers: DataFrame, size: int = 20) -> DataFrame:
    """The first ``size`` rows of :func:`customers_by_name`."""
    page = top_k(customers.select("id", "start_date", "name"), NAME_ORDER, size, "pos")
    return page.select("pos", "id", "start_date", "name")


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``name, total`` for every pair of customer and order rows with equal ids.

    Both sides keep their repeats, so a customer sent twice doubles its
    orders. Rows with a NULL id never pair. Every pair must appear, so the
    orders cannot be reduced first; instead the ids that hold a large share
    of the orders are split over several sub-keys (:mod:`skew`).
    """
    order_cols = [c for c in ("line_id", "id", "total") if c in orders.columns]
    joined = salted_join(customers.select("id", "name"), orders.select(*order_cols), "id")
    return joined.select("name", "total")


def _exact(total: Column) -> Column:
    """The total as a decimal of six places; NULL for NaN, infinities and 10^14 or more."""
    return F.when(is_finite(total), total.try_cast("decimal(20, 6)"))


def order_totals_by_id(orders: DataFrame) -> DataFrame:
    """``id, n_orders, total_sum, exact_sum, n_inexact`` per order id.

    ``total_sum`` adds the non-NULL totals (IEEE rules for NaN and infinities),
    ``n_orders`` counts them. ``exact_sum`` adds them as decimals; ``n_inexact``
    counts those that have no such value.
    """
    total = F.col("total")
    return orders.groupBy("id").agg(
        F.count(total).alias("n_orders"),
        F.sum(total).alias("total_sum"),
        F.sum(_exact(total)).alias("exact_sum"),
        F.count(F.when(_exact(total).isNull(), total)).alias("n_inexact"),
    )


def _totals_by_name(customers: DataFrame, orders: DataFrame) -> DataFrame:
    per_id = order_totals_by_id(orders)
    joined = customers.select("id", "name").join(per_id, "id")
    return joined.groupBy("name").agg(
        F.sum("n_orders").alias("n"),
        F.sum("total_sum").alias("total_sum"),
        F.sum("exact_sum").alias("exact_sum"),
        F.sum("n_inexact").alias("n_inexact"),
    )


def avg_order_by_name(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``name, avg_total``: mean order total per customer name over the id join.

    Namesakes merge; NULL totals are skipped and a name whose joined totals
    are all NULL gets NULL. The orders are reduced to one row per id before
    the join: a customer row with ``k`` orders contributes their sum and
    count, exactly what joining every pair would contribute.
    """
    by_name = _totals_by_name(customers, orders)
    return by_name.select("name", (F.col("total_sum") / F.col("n")).alias("avg_total"))


def _mean_to_the_cent(total: Column, count: Column) -> Column:
    """``total / count`` rounded to two places, halves to even, without rounding before."""
    cents = (total * 100).cast("decimal(30, 6)")
    whole = F.floor(cents / count).cast("decimal(24, 0)")
    rest = cents - whole * count
    # Decimal division rounds, so its floor can be one too high or too low.
    whole = whole + F.when(rest < 0, -1).when(rest >= count, 1).otherwise(0)
    twice = (cents - whole * count) * 2
    up = (twice > count) | ((twice == count) & (whole % 2 != 0))
    return ((whole + F.when(up, 1).otherwise(0)) / 100).cast("double")


def avg_order_by_name_rounded(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``name, avg_total`` rounded to the cent, halves to the even cent.

    The mean is exact for totals of up to six decimal places under 10^14. A name
    with another total, such as NaN or an infinity, gets the mean of doubles.
    """
    by_name = _totals_by_name(customers, orders).where(F.col("n") > 0)
    exact = _mean_to_the_cent(F.col("exact_sum"), F.col("n").cast("decimal(14, 0)"))
    ieee = F.col("total_sum") / F.col("n")
    return by_name.select("name", F.when(F.col("n_inexact") > 0, ieee).otherwise(exact).alias("avg_total"))


def customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("id").distinct()


def order_stats_by_id(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``id, n_orders, total_sum, avg_total`` per customer id that has orders.

    A customer id sent on several lines still counts each order once (a
    semi-join against the distinct ids).
    """
    per_id = order_totals_by_id(orders).where(F.col("n_orders") > 0)
    matched = per_id.join(customer_ids(customers), "id", "left_semi")
    return matched.select(
        "id", "n_orders", "total_sum", (F.col("total_sum") / F.col("n_orders")).alias("avg_total")
    )


def unmatched_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``id, n_orders, total_sum`` per order id that no customer has."""
    per_id = orders.groupBy("id").agg(F.count("*").alias("n_orders"), F.sum("total").alias("total_sum"))
    return per_id.join(customer_ids(customers), "id", "left_anti")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``id``: distinct customer ids that no order carries."""
    return customer_ids(customers).join(orders.select("id").distinct(), "id", "left_anti")


def namesakes(customers: DataFrame) -> DataFrame:
    """``name, n_ids`` for names held by at least two distinct ids."""
    pairs = customers.select("name", "id").distinct()
    return pairs.groupBy("name").agg(F.count("*").alias("n_ids")).where(F.col("n_ids") > 1)


def latest_by_id(customers: DataFrame) -> DataFrame:
    """``id, start_date, name, line_id, landed_at``: the latest version per id.

    Latest means greatest ``landed_at``, then greatest ``line_id``; arrival
    order does not matter.
    """
    newest = F.max_by(
        F.struct("start_date", "name", "line_id", "landed_at"),
        F.struct("landed_at", "line_id"),
    )
    return customers.groupBy("id").agg(newest.alias("_v")).select(
        "id", "_v.start_date", "_v.name", "_v.line_id", "_v.landed_at"
    )


def merge_latest(customers: DataFrame, table: str) -> None:
    """Add the latest version of each id to the customer table at ``table``.

    Read back by greatest ``landed_at``, then ``line_id``, a version replaces only
    older ones, so merging the same input again leaves the table unchanged.
    """
    write_batch(latest_by_id(customers), table, last_batch(customers.sparkSession, table) + 1)


CUSTOMER_VERSIONS = "id string, start_date string, name string, line_id bigint, landed_at timestamp"


def current_customers(spark: SparkSession, table: str) -> DataFrame:
    """The latest landed version of every id in the customer table at ``table``."""
    return read_latest(spark, table, CUSTOMER_VERSIONS, ["id"], ["landed_at", "line_id"])


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: copies of a line loaded twice are dropped.

    Rows that share a ``line_id`` are identical, so which copy stays does not
    matter; equal text under different ids stays.
    """
    return lines.dropDuplicates(["line_id"])


def top_customers_by_spend(customers: DataFrame, orders: DataFrame, k: int = 20) -> DataFrame:
    """``rank, id, name, total_sum``: the ``k`` ids with the largest finite spend.

    ``name`` is the smallest of the id's names in code point order.
    """
    finite_orders = orders.where(is_finite("total"))
    spend = finite_orders.groupBy("id").agg(F.sum("total").alias("total_sum"))
    names = customers.groupBy("id").agg(F.min("name").alias("name"))
    ranked = spend.join(names, "id")
    return top_k(ranked, [F.desc("total_sum"), F.asc("id")], k, "rank").select(
        "rank", "id", "name", "total_sum"
    )


def customer_versions(customers: DataFrame) -> DataFrame:
    """``id, version, start_date, name, valid_from, valid_to``: all versions of every customer.

    An id's rows are taken by landing time, then line id. One whose date and name
    equal those just before it starts no version. ``valid_to`` is when the next
    version landed, NULL for the current one. Rows meet their neighbours by their
    position in one global order, so an id with very many rows is spread like any other.
    An id with a single row has a single version, and needs no position.
    """
    order = ["id", "landed_at", "line_id"]
    repeated, single = split_repeated(customers.select(*order, "start_date", "name"), "id")
    placed = with_position(repeated, order, "_at")
    before = placed.select((F.col("_at") + 1).alias("_at"), F.col("id").alias("_id"), F.struct("start_date", "name").alias("_before"))
    compared = placed.join(before, "_at", "left").withColumn("_opens", ~F.col("id").eqNullSafe(F.col("_id")))
    changed = compared.where(F.col("_opens") | ~F.struct("start_date", "name").eqNullSafe(F.col("_before")))
    versions = with_position(changed.drop("_at", "_id", "_before"), order, "_at")
    after = versions.where(~F.col("_opens")).select((F.col("_at") - 1).alias("_at"), F.col("landed_at").alias("valid_to"))
    first = versions.where("_opens").select("id", F.col("_at").alias("_start"))
    numbered = salted_join(first, versions, "id").join(after, "_at", "left")
    several = numbered.select(
        "id", (F.col("_at") - F.col("_start") + 1).alias("version"), "start_date", "name", F.col("landed_at").alias("valid_from"), "valid_to"
    )
    one = single.where("id is not null").select("id", F.lit(1).cast("bigint").alias("version"), "start_date", "name", F.col("landed_at").alias("valid_from"))
    return several.unionByName(one, allowMissingColumns=True)


def judge_orders(customers: DataFrame, checked: DataFrame) -> DataFrame:
    """``line_id, status, id, name, total, line`` for every line of ``checked``, repeated loads once.

    ``checked`` comes from :func:`linetally.sources.ingest.checked_order_rows` and
    ``customers`` has one row per id. ``status`` is the reason why a line is
    invalid, ``customer`` if no customer has its id, else ``loaded``.
    """
    orders = materialize(deduplicate_lines(checked))
    names = customers.select("id", "name", F.lit("loaded").alias("_found"))
    valid = salted_join(names, orders.where("reason is null"), "id", keep_unmatched=True)
    judged = valid.withColumn("status", F.coalesce("_found", F.lit("customer"))).drop("_found", "reason")
    invalid = orders.where("reason is not null").withColumnRenamed("reason", "status")
    return judged.unionByName(invalid, allowMissingColumns=True).select("line_id", "status", "id", "name", "total", "line")


def spend_by_start_year(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``start_year, n_customers, n_buyers, n_orders, total_sum`` per year in which customers started.

    ``customers`` has one row per id. Dates that are not real day-first dates form
    one NULL group. ``total_sum`` adds finite totals only.
    """
    spent = F.sum(F.when(is_finite("total"), F.col("total")))
    per_id = orders.groupBy("id").agg(F.count("*").alias("n"), spent.alias("spent"))
    years = customers.select("id", calendar_year("start_date").alias("start_year")).join(per_id, "id", "left")
    return years.groupBy("start_year").agg(
        F.count("*").alias("n_customers"),
        F.count("n").alias("n_buyers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_orders"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("total_sum"),
    )


def orders_with_versions(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """``line_id, id, total, version, start_date, name``: each order with the version current when it landed.

    ``versions`` come from :func:`customer_versions`. An order that landed before its
    id's first version, or whose id no customer has, keeps NULLs.

    Where an id has several versions, these and its orders are put in one order by id and
    time, in which the last version so far is the one wanted. So neither a frequent id nor
    one with very many versions costs more than others. The other orders are joined by id.
    """
    versions = materialize(versions)
    several = versions.where("version > 1")
    # Written once, since both ways and the join's search for frequent ids read them.
    orders = materialize(mark_likely(orders.select("line_id", "id", "total", "landed_at"), several, "id", "_several"))

    record = F.struct("id", "version", "start_date", "name")
    started = likely_matches(versions, several, "id").select(F.struct("id", F.col("valid_from").alias("at"), F.lit(0).alias("kind"), F.col("version").alias("tie")).alias("_at"), record.alias("_record"))
    placed = orders.where("_several").select(F.struct("id", F.col("landed_at").alias("at"), F.lit(1).alias("kind"), F.col("line_id").alias("tie")).alias("_at"), "total")
    known = running_max_before(started.unionByName(placed, allowMissingColumns=True), "_at", "_record", "_last")
    own = F.when(F.col("_last.id") == F.col("_at.id"), F.col("_last"))
    by_time = known.where("_at.kind = 1").withColumn("_own", own).select(F.col("_at.tie").alias("line_id"), "_at.id", "total", "_own.version", "_own.start_date", "_own.name")

    only = mark_likely(versions, several, "id", "_several").where("not _several").select("id", "valid_from", F.struct("version", "start_date", "name").alias("_only"))
    joined = salted_join(only, orders.where("not _several").drop("_several"), "id", keep_unmatched=True)
    # A version without a time is older than any order, as in the order by time.
    began = F.coalesce(F.col("valid_from") <= F.col("landed_at"), F.col("valid_from").isNull())
    by_id = joined.withColumn("_own", F.when(began, F.col("_only"))).select("line_id", "id", "total", "_own.version", "_own.start_date", "_own.name")
    return by_time.unionByName(by_id)


def near_names(customers: DataFrame) -> DataFrame:
    """``name_a, name_b, n_ids_a, n_ids_b`` for all pairs of lower-case names that differ by one typing error.

    ``customers`` has one row per id. An error adds, drops or replaces a character, or
    swaps two neighbours. Names are not compared with each other. Each gives the texts
    that remain without one of its characters, and those with two neighbours swapped.
    Names that differ by a replacement leave the same text at the same place; in the
    other cases the text is the other name itself. So every match is a pair.
    """
    names = customers.groupBy(F.lower("name").alias("name")).agg(F.count("*").alias("n_ids"))
    names = materialize(names.where("name is not null").withColumn("_id", F.monotonically_increasing_id()))
    places = names.withColumn("_i", F.explode(F.sequence(F.lit(0), F.length("name"))))

    def key(kind: Column, text: Column) -> Column:
        # Two independent hashes, so that no two texts meet by chance.
        return F.struct(F.xxhash64(kind, text), F.xxhash64(text, kind)).alias("_key")

    def part(start: Column | int, length: Column | int) -> Column:
        return F.substring("name", F.lit(start) if isinstance(start, int) else start, F.lit(length) if isinstance(length, int) else length)

    at, whole = F.col("_i"), F.lit(-1)
    rest = part(at + 2, 2**31 - 1)
    without = F.concat(part(1, at), rest)
    swapped = F.concat(part(1, at), part(at + 2, 1), part(at + 1, 1), part(at + 3, 2**31 - 1))
    inside = places.where(at < F.length("name"))
    replaced = inside.select("_id", key(at, without))
    changed = inside.select("_id", F.explode(F.array(key(whole, without), key(whole, swapped))).alias("_key"))
    found = replaced.unionByName(changed).withColumnRenamed("_id", "_a").join(
        replaced.unionByName(names.select("_id", key(whole, F.col("name")))).withColumnRenamed("_id", "_b"), "_key"
    )
    pairs = found.where("_a != _b").select(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")).distinct()
    first = names.select(F.col("_id").alias("_a"), F.struct("name", "n_ids").alias("_x"))
    second = names.select(F.col("_id").alias("_b"), F.struct("name", "n_ids").alias("_y"))
    both = pairs.join(first, "_a").join(second, "_b").select(F.least("_x", "_y").alias("_x"), F.greatest("_x", "_y").alias("_y"))
    return both.select(
        F.col("_x.name").alias("name_a"), F.col("_y.name").alias("name_b"), F.col("_x.n_ids").alias("n_ids_a"), F.col("_y.n_ids").alias("n_ids_b")
    )
