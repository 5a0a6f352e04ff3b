"""Word frequencies over text lines.

A token is a maximal run of non-white-space characters; case, punctuation and
accents are kept and tokens compare by exact code points. Tokenizing is a
JVM-side regular-expression split followed by ``posexplode``; every count is a
hash aggregation with map-side partial aggregation, so a very frequent word
is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.export import pair_line
from linetally.functions.text import split_ws
from linetally.operators.ordering import running_max_before, top_k, with_position
from linetally.operators.skew import salted_join
from linetally.session import materialize


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``line_id, pos, token`` plus ``keep``.

    ``pos`` is the 1-based position of the token in its line. Lines without
    tokens give no rows.
    """
    exploded = lines.select(
        "line_id", *keep, F.posexplode(split_ws("line")).alias("_pos", "token")
    )
    return exploded.select(
        "line_id", (F.col("_pos") + 1).cast("int").alias("pos"), "token", *keep
    )


def tokens_only(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token occurrences without positions: ``token`` plus ``keep``."""
    return lines.select(*keep, F.explode(split_ws("line")).alias("token"))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def has_prefix(token: str | Column, prefix: str) -> Column:
    """True where the token's lower-case form starts with the lower-case prefix."""
    col = F.col(token) if isinstance(token, str) else token
    return F.startswith(F.lower(col), F.lower(F.lit(prefix)))


def word_count(tokens: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, word, freq``: occurrences of each distinct token (per ``by`` group)."""
    return tokens.groupBy(*by, F.col("token").alias("word")).agg(F.count("*").alias("freq"))


def daily_word_count(lines: DataFrame) -> DataFrame:
    """``day, word, freq``: token counts per UTC landing day of the lines."""
    tokens = tokens_only(lines, keep=("landed_at",))
    return word_count(tokens.select(utc_day("landed_at").alias("day"), "token"), by=("day",))


WATERMARK_DELAYS_HOURS = (1, 6, 24, 48, 168, 336)


def lateness(lines: DataFrame) -> DataFrame:
    """``line_id, landed_at, late_seconds`` for every line.

    ``late_seconds`` is how far the line's landing time trails the latest
    landing time among lines that arrived before it (smaller ``line_id``);
    0 when nothing earlier landed later.
    """
    seen = running_max_before(lines.select("line_id", "landed_at"), "line_id", "landed_at", "_seen")
    gap = F.unix_seconds("_seen") - F.unix_seconds("landed_at")
    return seen.select("line_id", "landed_at", F.greatest(F.coalesce(gap, F.lit(0)), F.lit(0)).alias("late_seconds"))


def watermark_lateness(lines: DataFrame, delays_hours=WATERMARK_DELAYS_HOURS) -> DataFrame:
    """``delay_hours, n_lines, n_late, late_share`` for each candidate watermark delay.

    ``n_late`` counts lines that trail an earlier arrival by more than the
    delay: the lines an event-time stream with that watermark delay would
    drop if it saw one line per batch. One aggregate over the lateness.
    """
    late = lateness(lines)
    counts = late.agg(
        F.count("*").alias("n_lines"),
        *[F.count(F.when(F.col("late_seconds") > h * 3600, 1)).alias(f"d{h}") for h in delays_hours],
    )
    stacked = counts.select(
        "n_lines",
        F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"d{h}").alias("c")) for h in delays_hours])).alias("_d"),
    )
    return stacked.select(
        F.col("_d.h").cast("int").alias("delay_hours"),
        "n_lines",
        F.col("_d.c").alias("n_late"),
        F.try_divide("_d.c", "n_lines").alias("late_share"),
    )


def prefix_word_count(tokens: DataFrame, prefix: str = "s") -> DataFrame:
    """``word, freq`` for tokens whose lower-case form starts with ``prefix``.

    The filter ignores case, the grouping does not: ``Sun`` and ``sun`` are
    two rows. The filter runs before the aggregation, in the scan stage.
    """
    return word_count(tokens.where(has_prefix("token", prefix)))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """One row ``n_words``: the number of distinct words in a count table."""
    return counts.agg(F.count("*").alias("n_words"))


def vocabulary_by_initial(tokens: DataFrame) -> DataFrame:
    """``initial, n_words, n_tokens`` for every lower-cased first character.

    Counts distinct words first, then rolls the (much smaller) vocabulary up
    by initial, so no distinct-count aggregate is needed.
    """
    counts = word_count(tokens)
    initial = F.lower(F.substring("word", 1, 1))
    return counts.groupBy(initial.alias("initial")).agg(
        F.count("*").alias("n_words"), F.sum("freq").alias("n_tokens")
    )


def ranked_words(counts: DataFrame, k: int | None = 20) -> DataFrame:
    """``rank, word, freq`` by frequency descending, ties by word ascending.

    With ``k`` only the first ``k`` rows (a top-k without a global sort);
    with ``k=None`` every word, numbered by a distributed global sort.
    """
    order = [F.desc("freq"), F.asc("word")]
    if k is None:
        return with_position(counts, order, "rank").select("rank", "word", "freq")
    return top_k(counts, order, k, "rank").select("rank", "word", "freq")


def frequency_lines(ranked: DataFrame) -> DataFrame:
    """``rank, line`` with each line in the ``('word', freq)`` export form."""
    return ranked.select("rank", pair_line("word", "freq").alias("line"))


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``n_words``: HyperLogLog++ estimate of the distinct tokens.

    ``rsd`` 0.005 puts a 2 % error four standard errors away.
    """
    return tokens.agg(F.approx_count_distinct("token", rsd).cast("bigint").alias("n_words"))


def approx_top_words(tokens: DataFrame, k: int = 20, error: float = 0.001) -> DataFrame:
    """``rank, word, freq``: the ``k`` most frequent tokens, estimated.

    Each task keeps a Misra-Gries summary of at most ``capacity`` counters
    (``capacity + 1 > 1 / error``), so at most that many rows per task are
    shuffled instead of the task's whole vocabulary. Summaries merge by adding
    counters and subtracting the (capacity+1)-th largest sum (Agarwal et al.,
    *Mergeable Summaries*, 2012). Every estimate undercounts by less than
    ``error`` times the number of tokens. The per-task summary runs on Arrow
    batches with Arrow's compute kernels.
    """
    capacity = math.ceil(1.0 / error)
    prune_at = 10 * capacity

    # Defined inside so that it ships to the Python workers by value.
    def summarize(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        def reduce(table: pa.Table) -> pa.Table:
            """Misra-Gries reduction: subtract the (capacity+1)-th largest count; words at zero may stay."""
            if table.num_rows <= capacity:
                return table
            counts = table.column("count")
            first = pc.select_k_unstable(table, capacity + 1, [("count", "descending"), ("word", "ascending")])
            floor_count = counts[first[capacity].as_py()]
            kept = table.take(first[:capacity])
            return pa.table({"word": kept.column("word"), "count": pc.subtract(kept.column("count"), floor_count)})

        acc = None
        for batch in batches:
            counted = pc.value_counts(batch.column(0))
            part = pa.table(
                {"word": counted.field("values"), "count": pc.cast(counted.field("counts"), pa.int64())}
            )
            if acc is not None:
                part = pa.concat_tables([acc, part]).group_by("word").aggregate([("count", "sum")])
                part = part.rename_columns(["word", "count"])
            acc = reduce(part) if part.num_rows > prune_at else part
        if acc is not None and acc.num_rows:
            yield from reduce(acc).to_batches()

    summaries = tokens.select("token").mapInArrow(summarize, "word string, count bigint")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count"))
    head = merged.orderBy(F.desc("count"), F.asc("word")).limit(capacity + 1)
    everything = Window.partitionBy()
    cut = F.when(F.count("*").over(everything) > capacity, F.min("count").over(everything))
    estimated = head.select("word", (F.col("count") - F.coalesce(cut, F.lit(0))).alias("freq"))
    return top_k(estimated, [F.desc("freq"), F.asc("word")], k, "rank").select(
        "rank", "word", "freq"
    )


def distinctive_words(tokens: DataFrame, k: int = 10) -> DataFrame:
    """``source_file, rank, word, freq, n_files, score``: the ``k`` words that best tell each file from the others.

    ``score`` is the word's count in the file times the logarithm of all files
    over those that hold it, to 6 places; ties go to the smaller word. Each task
    keeps at most ``k`` words of a file before they are shuffled.
    """
    counts = materialize(word_count(tokens, by=("source_file",)))
    holders = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    files = counts.select(F.count_distinct("source_file")).scalar()
    score = F.round(F.col("freq") * F.ln(files / F.col("n_files")), 6)
    scored = salted_join(holders, counts, "word").withColumn("score", score)
    best = Window.partitionBy("source_file").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("source_file", F.col("rank").cast("bigint").alias("rank"), "word", "freq", "n_files", "score")


def current_lines(lines: DataFrame) -> DataFrame:
    """The line table with each line of each file once, from its latest delivery, and ``n_deliveries``.

    Rows with equal ``source_file`` and ``line_no`` are deliveries of one line. The
    latest has the greatest ``landed_at``, then ``line_id``.
    """
    latest = F.max(F.struct("landed_at", "line_id", "line"))
    found = lines.groupBy("source_file", "line_no").agg(latest.alias("_last"), F.count("*").alias("n_deliveries"))
    return found.select("_last.line_id", "source_file", "line_no", "_last.line", "_last.landed_at", "n_deliveries")


def dealt_lines(lines: DataFrame, task_bytes: int = 8 << 20) -> DataFrame:
    """The line table dealt to tasks by file and line number, each with about ``task_bytes`` of text.

    Where every word becomes a row, a task needs many times the memory of its text. So
    larger tables get more tasks, not larger ones.
    """
    size = lines.agg(F.coalesce(F.sum(F.octet_length("line")), F.lit(0))).first()[0]
    tasks = max(-(-size // task_bytes), lines.sparkSession.sparkContext.defaultParallelism)
    return lines.repartition(tasks, "source_file", "line_no")


#: Characters that no word begins or ends with: all but letters, marks and numbers.
_EDGE = r"[^\p{L}\p{M}\p{N}]"


def bare_word(token: str | Column) -> Column:
    """The token in lower case, without punctuation at either end; empty if nothing else remains."""
    col = F.col(token) if isinstance(token, str) else token
    # Only after a letter can the last punctuation begin, so each run of it is read once.
    return F.regexp_replace(F.lower(col), rf"^{_EDGE}++|(?<!{_EDGE}){_EDGE}++$", "")


def word_index(lines: DataFrame) -> DataFrame:
    """``word, source_file, freq, line_nos``: every word of every file, with the lines that hold it.

    Occurrences are counted per line first, so that a frequent word reaches its
    list of lines as one row a line.
    """
    tokens = lines.select("source_file", "line_no", F.explode(split_ws("line")).alias("token"))
    words = tokens.select("source_file", "line_no", bare_word("token").alias("word")).where(F.col("word") != "")
    per_line = words.groupBy("word", "source_file", "line_no").agg(F.count("*").alias("n"))
    return per_line.groupBy("word", "source_file").agg(F.sum("n").alias("freq"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def late_files(lines: DataFrame) -> DataFrame:
    """How late each file's lines arrived behind lines of other files.

    Returns ``source_file, n_lines, first_landed_at, last_landed_at, late,
    n_late_lines, max_delay_s``. Lines arrive in ``line_id`` order. A line's delay is
    how far it trails the latest landing among earlier lines of other files.

    Two running maxima give that landing: the latest so far with its file, and the
    latest so far of any other file than that one.
    """
    rows = lines.select("line_id", "source_file", "landed_at").withColumn("_own", F.struct("landed_at", "source_file"))
    rows = running_max_before(rows, "line_id", "_own", "_top")
    elsewhere = F.col("_top.source_file") != F.col("source_file")
    # Whether or not this line takes the lead, the earlier of the two is then the best of the others.
    rows = rows.withColumn("_other", F.when(elsewhere, F.least("landed_at", "_top.landed_at")))
    rows = running_max_before(rows, "line_id", "_other", "_second")
    ahead = F.when(elsewhere, F.col("_top.landed_at")).otherwise(F.col("_second"))
    delay = F.greatest(F.coalesce(F.unix_micros(ahead) - F.unix_micros("landed_at"), F.lit(0)), F.lit(0))
    return rows.withColumn("_delay", delay).groupBy("source_file").agg(
        F.count("*").alias("n_lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        (F.max("_delay") > 0).alias("late"),
        F.count_if(F.col("_delay") > 0).alias("n_late_lines"),
        (F.max("_delay") / 1_000_000).alias("max_delay_s"),
    )
