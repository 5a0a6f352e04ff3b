"""Customers and orders: hand-made lines, DuckDB statements, typed scan, SQL forms."""

import csv
import io
import math

import pytest
from compare import assert_same, rows_equal
from conftest import data_dir, duck, line_table

from linetally.operators import customers as C
from linetally.plans import customers as P
from linetally.sources import csv_scan, ingest

# Made-up customer lines for the test, one per validation case.
CUSTOMER_LINES = [
    "1,21/08/1984,ADA ONE",
    " 2 ,\t1/2/1984, BO TWO",
    "3,31/02/1984,CY THREE",
    "4,a/b/c,ADA ONE",
    "5,1984-08-21,DI FIVE",
    "6,21/08/1984,SIX, ED",
    "",
]
ORDER_ROWS = [("1", "10"), ("1", "10"), ("4", "40"), ("2", "5"), ("2", "NaN x"), ("01", "7"), ("9", "99")]


def _customers(spark):
    return ingest.ingest_customers(line_table(spark, CUSTOMER_LINES))


def _orders(spark, rows=ORDER_ROWS):
    return ingest.ingest_orders(line_table(spark, [f"{i},{t}" for i, t in rows], "input/orders.txt"))


def test_validated_customer_ingest_and_rejects(spark):
    lines = line_table(spark, CUSTOMER_LINES)
    got = sorted(tuple(r) for r in ingest.ingest_customers(lines).collect())
    assert got == [
        (1, "1", "21/08/1984", "ADA ONE"),
        (2, "2", "1/2/1984", "BO TWO"),
        (3, "3", "31/02/1984", "CY THREE"),
        (4, "4", "a/b/c", "ADA ONE"),
    ]
    rejects = sorted((r.line_id, r.reason) for r in ingest.customer_rejects(lines).collect())
    assert rejects == [(5, "date"), (6, "fields"), (7, "fields")]


def test_validated_order_ingest_and_rejects(spark):
    texts = ["1,10", " 2 , 20 ", "3,abc", "4", "5,50,extra", "", '"6,x",60', ",70", "8,", "9, -1.5e2 ", "10,inf"]
    lines = line_table(spark, texts)
    got = {r.line_id: (r.id, r.total) for r in ingest.ingest_orders(lines).collect()}
    assert got == {1: ("1", 10.0), 2: ("2", 20.0), 8: ("", 70.0), 10: ("9", -150.0), 11: ("10", math.inf)}
    rejects = {r.line_id: r.reason for r in ingest.order_rejects(lines).collect()}
    assert rejects == {3: "total", 4: "fields", 5: "fields", 6: "fields", 7: "fields", 9: "total"}


def test_month_keys(spark):
    customers = _customers(spark)
    assert {r.month: r.n for r in C.count_by_month_token(customers).collect()} == {"08": 1, "2": 1, "02": 1, "b": 1}
    assert {r.month: r.n for r in C.count_by_month(customers).collect()} == {8: 1, 2: 1, None: 2}


def test_join_keeps_duplicates_and_exact_ids(spark):
    joined = C.customer_orders(_customers(spark), _orders(spark))
    assert sorted(tuple(r) for r in joined.collect()) == [
        ("ADA ONE", 10.0), ("ADA ONE", 10.0), ("ADA ONE", 40.0), ("BO TWO", 5.0),
    ]
    averages = {r.name: r.avg_total for r in C.avg_order_by_name(_customers(spark), _orders(spark)).collect()}
    assert averages == {"ADA ONE": 20.0, "BO TWO": 5.0}


def test_rounded_average_takes_halves_to_even_cents(spark):
    customers = ingest.ingest_customers(line_table(spark, ["1,1/1/2000,A", "2,1/1/2000,B", "3,1/1/2000,C"]))
    orders = _orders(spark, [("1", "10.01"), ("1", "10.02"), ("2", "0.05"), ("2", "0.10"), ("3", "1"), ("3", "inf")])
    got = {r.name: r.avg_total for r in C.avg_order_by_name_rounded(customers, orders).collect()}
    assert got["A"] == 10.02  # mean 10.015: half a cent, to the even cent
    assert got["B"] == 0.08  # mean 0.075
    assert got["C"] == math.inf


def test_namesakes_and_latest_version(spark):
    lines = line_table(spark, ["17,1/1/1990,SAME NAME", "111,2/2/1991,SAME NAME", "17,3/3/1993,NEW NAME", "5,1/1/2000,X"])
    customers = ingest.valid_customer_rows(lines, keep=("landed_at",))
    assert [tuple(r) for r in C.namesakes(customers).collect()] == [("SAME NAME", 2)]
    latest = {r.id: (r.name, r.line_id) for r in C.latest_by_id(customers).collect()}
    assert latest == {"17": ("NEW NAME", 3), "111": ("SAME NAME", 2), "5": ("X", 4)}


def test_per_id_views(spark):
    customers = ingest.ingest_customers(line_table(spark, ["1,1/1/2000,A", "1,1/1/2000,A", "2,1/1/2000,B", "3,1/1/2000,C"]))
    orders = _orders(spark, [("1", "10"), ("1", "30"), ("2", "5"), ("9", "1"), ("9", "2"), ("01", "7")])
    stats = {r.id: (r.n_orders, r.total_sum, r.avg_total) for r in C.order_stats_by_id(customers, orders).collect()}
    assert stats == {"1": (2, 40.0, 20.0), "2": (1, 5.0, 5.0)}
    orphans = {r.id: (r.n_orders, r.total_sum) for r in C.unmatched_orders(customers, orders).collect()}
    assert orphans == {"9": (2, 3.0), "01": (1, 7.0)}
    assert [r.id for r in C.customers_without_orders(customers, orders).collect()] == ["3"]
    top = C.top_customers_by_spend(customers, orders, 2).orderBy("rank").collect()
    assert [(r.rank, r.id, r.name, r.total_sum) for r in top] == [(1, "1", "A", 40.0), (2, "2", "B", 5.0)]


SQL_CASES = [
    ("ingest_customers", P.VALID_CUSTOMER_ROWS_SQL),
    ("ingest_orders", P.VALID_ORDER_ROWS_SQL),
    ("customer_ingest_rejects", P.REJECTED_CUSTOMER_LINES_SQL),
    ("order_ingest_rejects", P.REJECTED_ORDER_LINES_SQL),
    ("count_by_month_token", P.CUSTOMERS_PER_MONTH_TOKEN_SQL),
    ("count_by_month", P.CUSTOMERS_PER_CALENDAR_MONTH_SQL),
    ("customers_by_name", P.CUSTOMER_LISTING_SQL),
    ("customers_first_page", P.CUSTOMER_LISTING_FIRST_PAGE_SQL),
    ("customer_orders", P.JOINED_ORDERS_SQL),
    ("avg_order_by_name", P.MEAN_ORDER_PER_NAME_SQL),
    ("avg_order_by_name_rounded", P.MEAN_ORDER_PER_NAME_TO_THE_CENT_SQL),
    ("customer_order_stats_by_id", P.ORDER_STATS_PER_CUSTOMER_ID_SQL),
    ("unmatched_orders", P.ORPHAN_ORDERS_PER_ID_SQL),
    ("customers_without_orders", P.CUSTOMER_IDS_WITHOUT_ORDERS_SQL),
    ("namesakes", P.SHARED_NAMES_SQL),
    ("latest_customers", P.LATEST_CUSTOMER_VERSIONS_SQL),
    ("top_customers_by_spend", P.TOP_SPENDING_CUSTOMERS_SQL),
    ("order_lines_dedup", P.DISTINCT_ORDER_LINES_SQL),
    ("spend_by_start_year", P.SPEND_PER_START_YEAR_SQL),
]


@pytest.mark.parametrize("name, sql", SQL_CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(P, name)(spark, folder), duck(folder), sql)


TYPED_SQL_CASES = [
    (P.csv_customers, P.CUSTOMER_SCAN_SQL),
    (P.csv_orders, P.ORDER_SCAN_SQL),
]


@pytest.mark.parametrize("query, sql", TYPED_SQL_CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_scan_queries_match_duckdb_statement(spark, query, sql, scale):
    folder = data_dir(scale)
    assert_same(query(spark, folder), duck(folder), sql)


def _python_scan(lines, width):
    """Brute-force typed scan with the standard csv module."""
    out = []
    for line_id, text in lines:
        if text == "":
            continue
        fields = next(csv.reader(io.StringIO(text.replace("\r", "\x00")))) if text else []
        fields = [f.replace("\x00", "\r") for f in fields][:width]
        fields += [None] * (width - len(fields))
        out.append((line_id, *[f if f != "" else None for f in fields]))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_customer_scan_matches_python_csv(spark, scale):
    lines = P.customer_lines(spark, data_dir(scale))
    raw = [(r.line_id, r.line) for r in lines.collect()]
    got = [tuple(r) for r in csv_scan.scan_customers(lines).collect()]
    ok, why = rows_equal(got, _python_scan(raw, 3))
    assert ok, why


def test_typed_order_scan(spark):
    texts = ["1,10", " 2 , 20 ", "3,abc", "4", "5,50,extra", "", '"6,x",60', ",70", "8,", "9,\t1e2\t"]
    got = [tuple(r) for r in csv_scan.scan_orders(line_table(spark, texts)).collect()]
    assert sorted(got, key=lambda r: r[0]) == [
        (1, "1", 10.0), (2, " 2 ", 20.0), (3, "3", None), (4, "4", None), (5, "5", 50.0),
        (7, "6,x", 60.0), (8, None, 70.0), (9, "8", None), (10, "9", 100.0),
    ]


def test_average_joins_orders_reduced_per_id(spark):
    folder = data_dir("sf0.001")
    plan = P.avg_order_by_name(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [id" in plan[join_at:], plan


def test_merge_latest_is_idempotent_and_keeps_newer_versions(spark, tmp_path):
    import datetime

    table = str(tmp_path / "customers")
    first = ingest.valid_customer_rows(
        line_table(spark, ["1,1/1/1990,OLD", "2,2/2/1992,TWO"], landed=datetime.datetime(2024, 5, 1)),
        keep=("landed_at",),
    )
    C.merge_latest(first, table)
    C.merge_latest(first, table)
    def rows():
        return {r.id: r.name for r in C.current_customers(spark, table).collect()}

    assert rows() == {"1": "OLD", "2": "TWO"}
    later = ingest.valid_customer_rows(
        line_table(spark, ["1,1/1/1990,NEW", "3,3/3/1993,THREE"], landed=datetime.datetime(2024, 6, 1)),
        keep=("landed_at",),
    )
    C.merge_latest(later, table)
    earlier = ingest.valid_customer_rows(
        line_table(spark, ["2,2/2/1992,STALE"], landed=datetime.datetime(2024, 1, 1)), keep=("landed_at",)
    )
    C.merge_latest(earlier, table)
    assert rows() == {"1": "NEW", "2": "TWO", "3": "THREE"}


def _python_number(text):
    try:
        return float(text)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validated_ingest_matches_plain_python(spark, scale):
    folder = data_dir(scale)
    customers, orders = [], []
    for r in P.customer_lines(spark, folder).collect():
        parts = r.line.strip().split(",")
        if len(parts) == 3 and len(parts[1].strip().split("/")) == 3:
            customers.append((r.line_id, *[p.strip() for p in parts]))
    for r in P.order_lines(spark, folder).collect():
        parts = r.line.strip().split(",")
        # Python's float also reads "1_000" and non-ASCII digits; the grammar here does not.
        if len(parts) == 2 and "_" not in parts[1] and parts[1].strip().isascii():
            total = _python_number(parts[1].strip())
            if total is not None:
                orders.append((r.line_id, parts[0].strip(), total))
    ok, why = rows_equal([tuple(r) for r in P.ingest_customers(spark, folder).collect()], customers)
    assert ok, why
    ok, why = rows_equal([tuple(r) for r in P.ingest_orders(spark, folder).collect()], orders)
    assert ok, why


def test_salted_join_splits_a_hot_key_and_keeps_every_pair(spark):
    from collections import Counter

    from linetally.operators.skew import hot_keys, salted_join

    # A third of the orders belong to id 17, which two customer rows share.
    orders = [(i, "17" if i % 3 == 0 else str(i % 50), float(i % 7)) for i in range(3000)]
    customers = [("17", "HOT ONE"), ("17", "HOT TWO")] + [(str(i), f"N{i}") for i in range(1, 50)]
    o = spark.createDataFrame(orders, "line_id long, id string, total double")
    c = spark.createDataFrame(customers, "id string, name string")
    assert [r.id for r in hot_keys(o, "id", 0.1).collect()] == ["17"]
    got = Counter(tuple(r) for r in salted_join(c, o, "id", hot_share=0.1).select("name", "total").collect())
    want = Counter(tuple(r) for r in c.join(o, "id").select("name", "total").collect())
    assert got == want
    # Id 0 has orders but no customer.
    kept = salted_join(c, o, "id", hot_share=0.1, keep_unmatched=True)
    assert Counter(tuple(r) for r in kept.where("name is not null").select("name", "total").collect()) == want
    assert kept.where("name is null").count() == o.where("id = '0'").count() > 0
