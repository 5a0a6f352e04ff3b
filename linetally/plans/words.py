"""Word-frequency queries over the ``corpus_lines`` table of a data folder.

Each function takes the session and the folder holding ``<table>.parquet``
and returns a lazy DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL over the same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.operators import passages, phrases
from linetally.operators import words as W
from linetally.plans.jobs import LATEST_DELIVERIES_SQL
from linetally.plans.sqltext import TOKENS, WS
from linetally.sources.lines import read_line_table, table_path


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "corpus_lines"))


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus line as stored, blank ones included: ``line_id, line``."""
    return read_line_table(spark, table_path(data_dir, "corpus_lines")).select("line_id", "line")


TEXT_LINES_SQL = "SELECT line_id, line FROM corpus_lines"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, pos, token`` for every token occurrence of the corpus."""
    return W.tokenize(corpus(spark, data_dir))


TOKEN_OCCURRENCES_SQL = f"""
WITH t AS (
  SELECT line_id, string_split_regex(s, '{WS}+') AS arr
  FROM (SELECT line_id, regexp_replace(line, '^{WS}+|{WS}+$', '', 'g') AS s FROM corpus_lines)
  WHERE s <> ''
)
SELECT line_id, CAST(generate_subscripts(arr, 1) AS INTEGER) AS pos, unnest(arr) AS token FROM t
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, freq`` for every distinct token, case-sensitive."""
    return W.word_count(W.tokens_only(corpus(spark, data_dir)))


WORD_FREQUENCIES_SQL = f"WITH {TOKENS} SELECT token AS word, count(*) AS freq FROM tok GROUP BY token"


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``rank, word, freq`` for the ``k`` most frequent tokens."""
    return W.ranked_words(W.word_count(W.tokens_only(corpus(spark, data_dir))), k)


TOP_WORDS_SQL = f"""
WITH {TOKENS}, c AS (SELECT token AS word, count(*) AS freq FROM tok GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS BIGINT) AS rank, word, freq
FROM c ORDER BY freq DESC, word LIMIT 20
"""


def prefix_word_count(spark: SparkSession, data_dir: str, prefix: str = "s") -> DataFrame:
    """``word, freq`` for tokens starting with ``prefix`` regardless of case."""
    return W.prefix_word_count(W.tokens_only(corpus(spark, data_dir)), prefix)


PREFIX_WORD_FREQUENCIES_SQL = f"""
WITH {TOKENS}
SELECT token AS word, count(*) AS freq FROM tok WHERE starts_with(lower(token), 's') GROUP BY token
"""


def prefix_vocabulary_size(spark: SparkSession, data_dir: str, prefix: str = "s") -> DataFrame:
    """One row ``n_words``: distinct tokens starting with ``prefix`` regardless of case."""
    return W.vocabulary_size(prefix_word_count(spark, data_dir, prefix))


PREFIX_VOCABULARY_SIZE_SQL = f"""
WITH {TOKENS}
SELECT count(DISTINCT token) AS n_words FROM tok WHERE starts_with(lower(token), 's')
"""


def vocabulary_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """``initial, n_words, n_tokens`` per lower-cased first character."""
    return W.vocabulary_by_initial(W.tokens_only(corpus(spark, data_dir)))


VOCABULARY_BY_INITIAL_SQL = f"""
WITH {TOKENS}
SELECT lower(substring(token, 1, 1)) AS initial, count(DISTINCT token) AS n_words, count(*) AS n_tokens
FROM tok GROUP BY 1
"""


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_file, word, freq``: a frequency table per delivered file."""
    lines = corpus(spark, data_dir)
    return W.word_count(W.tokens_only(lines, keep=("source_file",)), by=("source_file",))


WORD_FREQUENCIES_BY_FILE_SQL = f"""
WITH {TOKENS}
SELECT source_file, token AS word, count(*) AS freq FROM tok GROUP BY source_file, token
"""


def daily_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, word, freq``: token counts per UTC landing day, every line counted."""
    return W.daily_word_count(corpus(spark, data_dir))


DAILY_WORD_FREQUENCIES_SQL = f"""
WITH tok AS (
  SELECT landed_at, unnest(string_split_regex(s, '{WS}+')) AS token
  FROM (SELECT landed_at, regexp_replace(line, '^{WS}+|{WS}+$', '', 'g') AS s FROM corpus_lines)
  WHERE s <> ''
)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, token AS word, count(*) AS freq FROM tok GROUP BY 1, 2
"""


def watermark_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """``delay_hours, n_lines, n_late, late_share``: lines each watermark delay would drop."""
    return W.watermark_lateness(read_line_table(spark, table_path(data_dir, "corpus_lines")))


WATERMARK_LATENESS_SQL = """
WITH l AS (
  SELECT line_id, landed_at,
         max(landed_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM corpus_lines
),
g AS (SELECT greatest(coalesce(epoch(seen) - epoch(landed_at), 0), 0) AS late FROM l),
d AS (SELECT unnest([1, 6, 24, 48, 168, 336]) AS delay_hours)
SELECT CAST(delay_hours AS INTEGER) AS delay_hours, (SELECT count(*) FROM g) AS n_lines,
       (SELECT count(*) FROM g WHERE late > delay_hours * 3600) AS n_late,
       (SELECT count(*) FROM g WHERE late > delay_hours * 3600) / (SELECT count(*) FROM g) AS late_share
FROM d
"""


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n_words``: estimated number of distinct tokens (within 2 %)."""
    return W.approx_distinct_words(W.tokens_only(corpus(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """``rank, word, freq``: estimated top ``k`` tokens from mergeable summaries."""
    return W.approx_top_words(W.tokens_only(corpus(spark, data_dir)), k)


def ranked_frequency_lines(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """``rank, line``: the whole ranked frequency table in export form."""
    tokens = W.tokens_only(corpus(spark, data_dir))
    counts = W.word_count(tokens) if prefix is None else W.prefix_word_count(tokens, prefix)
    return W.frequency_lines(W.ranked_words(counts, None))


def _export_lines_sql(where: str) -> str:
    quoted = (
        "CASE WHEN contains(word, '''') AND NOT contains(word, '\"') "
        "THEN '\"' || replace(word, '\\', '\\\\') || '\"' "
        "ELSE '''' || replace(replace(word, '\\', '\\\\'), '''', '\\''') || '''' END"
    )
    return f"""
WITH {TOKENS}, c AS (SELECT token AS word, count(*) AS freq FROM tok {where} GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS BIGINT) AS rank,
       '(' || {quoted} || ', ' || CAST(freq AS VARCHAR) || ')' AS line
FROM c
"""


RANKED_EXPORT_LINES_SQL = _export_lines_sql("")
PREFIX_RANKED_EXPORT_LINES_SQL = _export_lines_sql("WHERE starts_with(lower(token), 's')")


def distinctive_words_by_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``source_file, rank, word, freq, n_files, score``: the words that best tell each file from the others."""
    return W.distinctive_words(W.tokens_only(corpus(spark, data_dir), keep=("source_file",)), k)


DISTINCTIVE_WORDS_PER_FILE_SQL = f"""
WITH {TOKENS},
c AS (SELECT source_file, token AS word, count(*) AS freq FROM tok GROUP BY source_file, token),
h AS (SELECT word, count(*) AS n_files FROM c GROUP BY word),
s AS (
  SELECT source_file, word, freq, n_files,
         round(freq * ln((SELECT count(DISTINCT source_file) FROM c) / n_files), 6) AS score
  FROM c JOIN h USING (word)
)
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY score DESC, word) AS rank, word, freq, n_files, score
FROM s QUALIFY rank <= 10
"""


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, its lines, landing span and how late it arrived behind other files."""
    return W.late_files(corpus(spark, data_dir))


LATE_FILES_SQL = """
WITH d AS (
  SELECT a.line_id, a.source_file, a.landed_at,
         coalesce(epoch_us(max(b.landed_at)) - epoch_us(a.landed_at), 0) / 1e6 AS delay
  FROM corpus_lines a LEFT JOIN corpus_lines b
    ON b.line_id < a.line_id AND b.source_file <> a.source_file AND b.landed_at > a.landed_at
  GROUP BY a.line_id, a.source_file, a.landed_at
)
SELECT source_file, count(*) AS n_lines, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       max(delay) > 0 AS late, count(*) FILTER (delay > 0) AS n_late_lines, CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM d GROUP BY source_file
"""


def frequent_phrases(spark: SparkSession, data_dir: str, least: int = 20) -> DataFrame:
    """``phrase, n_tokens, freq``: phrases of any length that start at ``least`` places of the corpus or more."""
    return phrases.frequent_phrases(W.current_lines(corpus(spark, data_dir)), least)


def reused_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_file, start, line_no, n_tokens, passage``: quotations, copies and notices that a text shares with another."""
    return passages.reused_passages(W.current_lines(corpus(spark, data_dir)))


SHARED_PASSAGES_SQL = f"""
WITH current AS ({LATEST_DELIVERIES_SQL}),
split AS (SELECT source_file, line_no, string_split_regex(line, '{WS}+') AS arr FROM current),
tokens AS (SELECT source_file, line_no, generate_subscripts(arr, 1) AS i, unnest(arr) AS token FROM split),
placed AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no, i) AS p FROM tokens WHERE token <> ''),
runs AS (
  SELECT *, CASE WHEN count(*) OVER w = 8 THEN string_agg(token, ' ') OVER w END AS run
  FROM placed WINDOW w AS (PARTITION BY source_file ORDER BY p ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
shared AS (SELECT run FROM runs WHERE run IS NOT NULL GROUP BY run HAVING count(DISTINCT source_file) > 1),
marked AS (
  SELECT r.*, bool_or(s.run IS NOT NULL) OVER (PARTITION BY source_file ORDER BY p ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS inside
  FROM runs r LEFT JOIN shared s ON r.run = s.run
),
stretches AS (SELECT *, p - row_number() OVER (PARTITION BY source_file ORDER BY p) AS stretch FROM marked WHERE inside)
SELECT source_file, min(p) AS start, min(line_no) AS line_no, count(*) AS n_tokens, string_agg(token, ' ' ORDER BY p) AS passage
FROM stretches GROUP BY source_file, stretch
"""
