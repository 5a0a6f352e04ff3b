"""Word frequencies: small hand-made lines, the DuckDB statements, approximations, export."""

import os
import tempfile
from collections import Counter

import pytest
from compare import assert_same
from conftest import data_dir, duck, line_table

from linetally.jobs import wordcount
from linetally.operators import words as W
from linetally.plans import words as P

FOUR_LINES = ["Sun sun sun, sea", "", "  sun\tmoon\xa0sea ", "(sea) l'eau"]


def test_word_count_keeps_case_and_punctuation(spark):
    counts = W.word_count(W.tokens_only(line_table(spark, FOUR_LINES)))
    got = {r.word: r.freq for r in counts.collect()}
    assert got == {"sea": 2, "sun": 2, "(sea)": 1, "Sun": 1, "l'eau": 1, "moon": 1, "sun,": 1}


@pytest.mark.parametrize("prefix", ["s", "S"])
def test_prefix_filter_ignores_case_grouping_does_not(spark, prefix):
    counts = W.prefix_word_count(W.tokens_only(line_table(spark, FOUR_LINES)), prefix)
    assert {r.word: r.freq for r in counts.collect()} == {"sea": 2, "sun": 2, "Sun": 1, "sun,": 1}
    assert W.vocabulary_size(counts).first().n_words == 4


def test_top_k_breaks_ties_by_word(spark):
    counts = W.word_count(W.tokens_only(line_table(spark, FOUR_LINES)))
    top = W.ranked_words(counts, 3).orderBy("rank").collect()
    assert [(r.rank, r.word) for r in top] == [(1, "sea"), (2, "sun"), (3, "(sea)")]


def test_tokenize_positions_rebuild_lines(spark):
    lines = line_table(spark, FOUR_LINES + ["one", "　two three\r"])
    rows = W.tokenize(lines).collect()
    rebuilt = {}
    for r in sorted(rows, key=lambda r: (r.line_id, r.pos)):
        rebuilt.setdefault(r.line_id, []).append(r.token)
    for i, text in enumerate(FOUR_LINES + ["one", "　two three\r"], start=1):
        assert " ".join(rebuilt.get(i, [])) == " ".join(text.split())


def test_vocabulary_by_initial_totals(spark):
    tokens = W.tokens_only(line_table(spark, FOUR_LINES + ["Éte été Straße"]))
    rows = {r.initial: (r.n_words, r.n_tokens) for r in W.vocabulary_by_initial(tokens).collect()}
    assert rows["s"] == (5, 7)
    assert rows["é"] == (2, 2)
    assert sum(t for _, t in rows.values()) == 12


@pytest.mark.parametrize(
    "name, sql",
    [
        ("text_lines", P.TEXT_LINES_SQL),
        ("tokenize", P.TOKEN_OCCURRENCES_SQL),
        ("word_count", P.WORD_FREQUENCIES_SQL),
        ("top_words", P.TOP_WORDS_SQL),
        ("prefix_word_count", P.PREFIX_WORD_FREQUENCIES_SQL),
        ("prefix_vocabulary_size", P.PREFIX_VOCABULARY_SIZE_SQL),
        ("vocabulary_by_initial", P.VOCABULARY_BY_INITIAL_SQL),
        ("word_count_by_file", P.WORD_FREQUENCIES_BY_FILE_SQL),
        ("daily_word_count", P.DAILY_WORD_FREQUENCIES_SQL),
        ("watermark_lateness", P.WATERMARK_LATENESS_SQL),
        ("ranked_frequency_lines", P.RANKED_EXPORT_LINES_SQL),
        ("distinctive_words_by_file", P.DISTINCTIVE_WORDS_PER_FILE_SQL),
        ("late_file_report", P.LATE_FILES_SQL),
        ("reused_passages", P.SHARED_PASSAGES_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, name, sql, scale):
    folder = data_dir(scale)
    assert_same(getattr(P, name)(spark, folder), duck(folder), sql)


def test_approximations_within_their_bounds(spark):
    folder = data_dir("sf0.01")
    exact = Counter(dict(P.word_count(spark, folder).rdd.map(tuple).collect()))
    total = sum(exact.values())
    n_words = P.approx_distinct_words(spark, folder).first().n_words
    assert abs(n_words - len(exact)) <= 0.02 * len(exact)

    top = P.approx_top_words(spark, folder).orderBy("rank").collect()
    f20 = sorted(exact.values(), reverse=True)[19]
    assert len(top) == 20
    assert all(a.freq >= b.freq for a, b in zip(top, top[1:]))
    listed = {r.word for r in top}
    for r in top:
        assert abs(r.freq - exact[r.word]) <= 0.001 * total
        assert exact[r.word] >= f20 - 0.002 * total
    assert all(w in listed for w, c in exact.items() if c > f20 + 0.002 * total)


def test_approx_top_words_is_exact_when_few_words(spark):
    tokens = W.tokens_only(line_table(spark, FOUR_LINES))
    top = W.approx_top_words(tokens, k=3).orderBy("rank").collect()
    assert [(r.word, r.freq) for r in top] == [("sea", 2), ("sun", 2), ("(sea)", 1)]


def test_wordcount_job_exports_ranked_tuples_and_refuses_existing_folder(spark):
    folder = tempfile.mkdtemp(prefix="wc-src-")
    source = os.path.join(folder, "lines.parquet")
    line_table(spark, FOUR_LINES).write.parquet(source)
    out = os.path.join(tempfile.mkdtemp(prefix="wc-out-"), "export")
    ranked = wordcount.run(spark, source, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines[:3] == ["('sea', 2)", "('sun', 2)", "('(sea)', 1)"]
    assert "(\"l'eau\", 1)" in lines
    assert [r.line for r in ranked.orderBy("rank").collect()] == lines
    with pytest.raises(Exception):
        wordcount.run(spark, source, out)


def test_wordcount_job_reads_plain_text(spark, tmp_path):
    source = tmp_path / "corpus.txt"
    source.write_text("\n".join(FOUR_LINES) + "\n", encoding="utf-8")
    ranked = wordcount.run(spark, str(source), str(tmp_path / "out"), fmt="text", prefix="S")
    assert [r.line for r in ranked.orderBy("rank").collect()] == ["('sea', 2)", "('sun', 2)", "('Sun', 1)", "('sun,', 1)"]


def test_text_lines_decode_latin1(spark, tmp_path):
    from linetally.sources.lines import read_text_lines

    source = tmp_path / "latin1.txt"
    source.write_bytes("été déjà\nçà\n".encode("latin-1"))
    lines = read_text_lines(spark, str(source), encoding="ISO-8859-1").orderBy("line_id").collect()
    assert [r.line for r in lines] == ["été déjà", "çà"]
    assert all(r.source_file.endswith("latin1.txt") for r in lines)


def test_current_lines_of_deliveries_with_missing_values(spark):
    rows = [(1, "a", 1, "old", 5), (2, "a", 1, "new", 6), (3, "a", 1, "undated", None), (4, "a", 2, "first", 7), (5, "a", 2, None, 7), (6, None, None, "x", None), (7, None, None, "y", None)]
    lines = spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, line string, landed_at int")
    found = W.current_lines(lines.withColumn("landed_at", lines.landed_at.cast("timestamp"))).select("line_id", "source_file", "line_no", "line", "n_deliveries")
    assert {tuple(row) for row in found.collect()} == {(2, "a", 1, "new", 3), (5, "a", 2, None, 2), (7, None, None, "y", 2)}
