"""Whole jobs: every report is written in full and read back."""

from random import Random

import pytest
from compare import assert_same
from conftest import data_dir, duck, line_table
from pyspark.sql import functions as F

from linetally.jobs import customer_history, customer_report, number_outliers, order_load, wordcount
from linetally.operators import customers as C
from linetally.operators import words as W
from linetally.plans import jobs as J
from linetally.sources import csv_scan, ingest


@pytest.mark.parametrize("mode", ["validated", "typed", "sql"])
def test_customer_report_is_whole(spark, tmp_path, mode):
    people = [f"{i},0{i % 9 + 1}/{i % 12 + 1:02d}/2001,NAME {i:02d}" for i in range(45)]
    orders = [f"{i % 45},{i}.5" for i in range(90)]
    paths = [str(tmp_path / name) for name in ("customers", "orders")]
    for path, lines in zip(paths, (people, orders)):
        line_table(spark, lines).write.parquet(path)
    reports = customer_report.run(spark, *paths, str(tmp_path / "out"), mode)
    assert sorted(row.n for row in reports["month_counts"].collect()) == [3] * 3 + [4] * 9
    listed = reports["customers_by_name"].orderBy("pos").collect()
    assert [(row.pos, row.name) for row in listed] == [(i + 1, f"NAME {i:02d}") for i in range(45)]
    joined = sorted((row.name, row.total) for row in reports["joined_orders"].collect())
    assert joined == sorted((f"NAME {i % 45:02d}", i + 0.5) for i in range(90))
    assert {row.name: row.avg_total for row in reports["average_per_name"].collect()} == {f"NAME {i:02d}": i + 23.0 for i in range(45)}


def test_word_count_reads_eight_bit_text(spark, tmp_path):
    (tmp_path / "book.txt").write_bytes("été  été\nça".encode("latin-1"))
    lines = wordcount.run(spark, str(tmp_path / "book.txt"), str(tmp_path / "out"), "text", encoding="ISO-8859-1", partitions=2)
    assert [row.line for row in lines.orderBy("rank").collect()] == ["('été', 2)", "('ça', 1)"]


def test_strict_numbers_fail_however_little_is_read(spark):
    dirty = ingest.numbers_strict(line_table(spark, ["1", " ", "x", "2"]))
    for use in (lambda: dirty.count(), lambda: dirty.select("line_id").collect(), lambda: dirty.limit(1).collect()):
        with pytest.raises(Exception, match="not a number at line_id 3"):
            use()
    assert [row.value for row in ingest.numbers_strict(line_table(spark, ["1", " ", "2"])).collect()] == [1.0, 2.0]


def test_twenty_top_words_where_all_are_equally_frequent(spark):
    tokens = W.tokens_only(line_table(spark, [" ".join(f"w{i}" for i in range(5000))] * 3))
    found = W.approx_top_words(tokens).collect()
    assert len(found) == 20 and all(0 <= row.freq <= 3 for row in found)


def test_typed_scan_has_no_field_limit_in_reach(spark):
    lines = ["1,a," + "b" + "," * 30000, '2,"x,y",n', 'O"NEIL, JR,z']
    rows = csv_scan.scan_customers(line_table(spark, lines)).orderBy("line_id").collect()
    assert [tuple(row)[1:] for row in rows] == [("1", "a", "b"), ("2", "x,y", "n"), ('O"NEIL', " JR", "z")]


def test_typed_scan_keeps_quoted_fields_with_very_many_commas(spark):
    many = "," * 250_000
    lines = [f'1,"a{many}b",n,x', f'2,d,"open{many}', f'3,"a \\"{many}\\" b",n{many}', f'"4" x,d,n{many}', f'"5",,"n" {many}']
    rows = csv_scan.scan_customers(line_table(spark, lines)).orderBy("line_id").collect()
    expected = [("1", f"a{many}b", "n"), ("2", "d", f"open{many}"), ("3", f'a "{many}" b', "n"), ('"4" x', "d", "n"), ("5", None, "n")]
    assert [tuple(row)[1:] == fields for row, fields in zip(rows, expected, strict=True)] == [True] * 5


def fields_by_character(line):
    """The first three fields, read one character at a time."""
    fields, at = [], 0
    while len(fields) < 3:
        start, text = at, []
        if line[at : at + 1] == '"':
            at += 1
            while at < len(line) and line[at] != '"':
                at += line[at] == "\\" and line[at + 1 : at + 2] in ('"', "\\")
                text.append(line[at])
                at += 1
            after = line[at + 1 :].lstrip(" \t")
            if after[:1] not in ("", ","):
                at = (line + ",").index(",", at)
                text = [line[start:at]]
            else:
                at = len(line) - len(after)
        else:
            at = (line + ",").index(",", at)
            text = [line[start:at]]
        fields.append("".join(text) or None)
        if at >= len(line):
            return (*fields, None, None)[:3]
        at += 1
    return tuple(fields)


def test_typed_scan_follows_the_quoting_rule(spark):
    # Made-up lines, corrupted on purpose.
    random = Random(11)
    lines = ['"a"",b,c', '1,"open\\', '"A ""B"" C",x', '"A \\"B, C\\" D" \t,x', '""', '"', '"\\\\",x']
    lines += ["".join(random.choice('"",,\\\\ab \t') for _ in range(random.randint(1, 15))) for _ in range(3000)]
    found = [tuple(row)[1:] for row in csv_scan.scan_customers(line_table(spark, lines)).orderBy("line_id").collect()]
    assert found[:5] == [('"a""', "b", "c"), ("1", "open\\", None), ('"A ""B"" C"', "x", None), ('A "B, C" D', "x", None), (None,) * 3]
    assert found == [fields_by_character(line) for line in lines]


def test_rounded_means_are_exact(spark):
    people = ingest.ingest_customers(line_table(spark, [f"{i},1/1/2001,N{i}" for i in range(4)]))
    orders = ["0,0.006", "0,0.006", "0,0", "1,1e30", "2,0.005", "3,0.015", "3,0.015"]
    found = C.avg_order_by_name_rounded(people, ingest.ingest_orders(line_table(spark, orders))).collect()
    assert {row.name: row.avg_total for row in found} == {"N0": 0.0, "N1": 1e30, "N2": 0.0, "N3": 0.02}


SQL_CASES = [
    (J.customer_report_full_job, J.WHOLE_CUSTOMER_REPORT_SQL),
    (J.order_load_job, J.ORDER_LINE_STATUS_SQL),
    (J.customer_history_job, J.CUSTOMER_VERSION_SPANS_SQL),
    (J.current_lines_job, J.LATEST_DELIVERIES_SQL),
    (J.number_outliers_job, J.OUTLYING_VALUES_SQL),
    (J.delivery_check_job, J.DELIVERY_STATES_SQL),
    (J.order_versions_job, J.ORDERS_WITH_VERSIONS_SQL),
    (J.word_index_job, J.WORD_PLACES_SQL),
]


@pytest.mark.parametrize("job, sql", SQL_CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb_statement(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_order_load_quarantines_the_rest_and_can_run_again(spark, tmp_path):
    people, orders, out = (str(tmp_path / name) for name in ("people", "orders", "out"))
    line_table(spark, ["1,1/1/2001,OLD", "1,1/1/2001,NEW", "2,1/1/2001,TWO"]).write.parquet(people)
    lines = line_table(spark, ["1,5", "01,6", "2,x", "2", "2,nan"])
    lines.union(lines).write.parquet(orders)
    for _ in range(2):
        tables = order_load.run(spark, people, orders, out)
        assert sorted((row.line_id, row.name, str(row.total)) for row in tables["loaded"].collect()) == [(1, "NEW", "5.0"), (5, "TWO", "nan")]
        rejected = sorted((row.line_id, row.status, row.line) for row in tables["quarantine"].collect())
        assert rejected == [(2, "customer", "01,6"), (3, "total", "2,x"), (4, "fields", "2")]


def test_customer_history_skips_unchanged_lines_but_keeps_returns(spark, tmp_path):
    people, out = str(tmp_path / "people"), str(tmp_path / "out")
    names = ["A", "A", "B", "A"]
    line_table(spark, [f"7,1/1/2001,{name}" for name in names] + ["8,1/1/2001,A"]).write.parquet(people)
    for _ in range(2):
        found = customer_history.run(spark, people, out)["history"].orderBy("id", "version").collect()
        assert [(row.id, row.version, row.name) for row in found] == [("7", 1, "A"), ("7", 2, "B"), ("7", 3, "A"), ("8", 1, "A")]
        assert [row.valid_to for row in found] == [found[1].valid_from, found[2].valid_from, None, None]


def test_outliers_stay_out_of_the_profile(spark, tmp_path):
    numbers = str(tmp_path / "numbers")
    # Eight finite values with quartiles 2 and 6, so the limits are -4 and 12; a value at a limit is no outlier.
    line_table(spark, ["-4.5", "2", "2", "5", "6", "6", "12", "1e9", "inf"]).write.parquet(numbers)
    tables = number_outliers.run(spark, numbers, str(tmp_path / "out"))
    assert sorted((row.value, row.side) for row in tables["outliers"].collect()) == [(-4.5, "low"), (1e9, "high")]
    assert tables["profile"].first().n == 6 == sum(row.freq for row in tables["histogram"].collect())


def test_outliers_of_no_values(spark, tmp_path):
    numbers = str(tmp_path / "numbers")
    line_table(spark, ["", "x"]).write.parquet(numbers)
    tables = number_outliers.run(spark, numbers, str(tmp_path / "out"))
    assert tables["outliers"].count() == tables["histogram"].count() == 0 and tables["profile"].first().n == 0


def test_lateness_counts_only_other_files(spark):
    rows = [(1, "a", 50), (2, "a", 10), (3, "b", 20), (4, "a", 60), (5, "a", 30), (6, "b", 60), (7, "c", 70)]
    lines = spark.createDataFrame(rows, "line_id bigint, source_file string, seconds bigint").selectExpr(
        "line_id", "source_file", "timestamp_seconds(seconds) AS landed_at"
    )
    found = {row.source_file: (row.n_lines, row.late, row.n_late_lines, row.max_delay_s) for row in W.late_files(lines).collect()}
    # Line 2 trails only its own file; line 3 trails line 1 by 30; line 5 is later than all lines of b.
    assert found == {"a": (4, False, 0, 0.0), "b": (2, True, 1, 30.0), "c": (1, False, 0, 0.0)}


def test_distinctive_words_rank_common_ones_last(spark):
    lines = line_table(spark, ["the sun the sun sun"], "a").union(line_table(spark, ["the sea the"], "b"))
    found = [(row.source_file, row.rank, row.word, row.score) for row in W.distinctive_words(W.tokens_only(lines, ("source_file",))).collect()]
    assert sorted(found) == [("a", 1, "sun", 2.079442), ("a", 2, "the", 0.0), ("b", 1, "sea", 0.693147), ("b", 2, "the", 0.0)]


def test_larger_tables_get_more_tasks_not_larger_ones(spark):
    lines = line_table(spark, ["x" * 100] * 50)
    current = W.current_lines(W.dealt_lines(lines, task_bytes=100))
    assert current.count() == 50 and current.rdd.getNumPartitions() == 50
    assert W.dealt_lines(lines.limit(0)).count() == 0


def test_index_words_have_no_punctuation_around_them(spark):
    lines = line_table(spark, ["«L'Eau, l'eau» — peut-être!", "", "(où) ou OU... e\u0301t", "-" * 100_000 + "a" + "-" * 100_000 + "b"], "f")
    found = {row.word: (row.freq, row.line_nos) for row in W.word_index(lines).collect()}
    long = found.pop("a" + "-" * 100_000 + "b")
    assert long == (1, [4])
    assert found == {"l'eau": (2, [1]), "peut-être": (1, [1]), "où": (1, [3]), "ou": (2, [3]), "e\u0301t": (1, [3])}


CUSTOMER_ROWS = "line_id bigint, id string, start_date string, name string, landed_at int"
ORDER_ROWS = "line_id bigint, id string, total double, landed_at int"


def rows_with_times(spark, rows, schema):
    table = spark.createDataFrame(rows, schema)
    return table.withColumn("landed_at", table.landed_at.cast("timestamp"))


def test_only_ids_with_several_versions_are_put_in_order(spark, monkeypatch):
    ordered = []

    def counting(df, *args, place=C.running_max_before):
        ordered.append(df.count())
        return place(df, *args)

    monkeypatch.setattr(C, "running_max_before", counting)
    customers = [(i, str(i), "1/1/2020", "A", 10) for i in range(200)] + [(900, "7", "1/1/2020", "B", 20)]
    orders = [(i, str(i % 250), 1.0, 15 + 10 * (i >= 250)) for i in range(500)]
    found = C.orders_with_versions(C.customer_versions(rows_with_times(spark, customers, CUSTOMER_ROWS)), rows_with_times(spark, orders, ORDER_ROWS))
    expected = {i: None if i % 250 >= 200 else "B" if i == 257 else "A" for i in range(500)}
    assert {row.line_id: row.name for row in found.collect()} == expected
    # Two versions and two orders of one id.
    assert ordered == [4]


def test_order_versions_with_missing_values(spark):
    customers = [(1, "a", "d", "A", None), (2, "b", "d", "B", 10), (3, "b", None, None, 20), (4, "b", None, None, 30), (5, None, "d", "N", 10), (6, "c", None, "C", 10), (7, "", "d", "E", 10), (8, "e", "d", "F", None), (9, "e", "d", "G", 10)]
    versions = C.customer_versions(rows_with_times(spark, customers, CUSTOMER_ROWS)).select("id", "version", "name", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"))
    assert {tuple(row) for row in versions.collect()} == {("a", 1, "A", None, None), ("b", 1, "B", 10, 20), ("b", 2, None, 20, None), ("c", 1, "C", 10, None), ("", 1, "E", 10, None), ("e", 1, "F", None, 10), ("e", 2, "G", 10, None)}
    ids = ["a", "b", "c", "", "e", None, "x"]
    orders = [(10 * k + j, id, 1.0, at) for k, id in enumerate(ids) for j, at in enumerate([None, 9, 10, 25])]
    found = C.orders_with_versions(C.customer_versions(rows_with_times(spark, customers, CUSTOMER_ROWS)), rows_with_times(spark, orders, ORDER_ROWS))
    by_id = {id: [1, 1, 1, 1] if id == "a" else [None, None, 1, 2] if id == "b" else [None, None, 1, 1] if id in ("c", "") else [1, 1, 2, 2] if id == "e" else [None] * 4 for id in ids}
    assert {row.line_id: (row.id, row.version) for row in found.collect()} == {10 * k + j: (id, by_id[id][j]) for k, id in enumerate(ids) for j in range(4)}
