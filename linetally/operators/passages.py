"""Passages that texts share with other texts.

The tokens of all texts are numbered in one sequence and cut into blocks. Each
block also holds the first tokens of the next, so every run of a few tokens lies
whole in one block, and no text, however long, is gathered in one task. Runs are
compared by two independent 64-bit hashes, and texts by a hash of their name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import split_ws
from linetally.operators.ordering import running_max_before, running_sum_before
from linetally.operators.skew import likely_matches, salted_join
from linetally.session import materialize


def text_blocks(lines: DataFrame, overlap: int, size: int) -> DataFrame:
    """``source_file, block, first, tokens, lines``: every text in blocks of ``size`` tokens and the ``overlap`` tokens after them.

    ``first`` is the number of the block's first token in the sequence of all texts;
    ``lines`` has the number of each line's first token here, and its ``line_no``.
    """
    split = lines.select("source_file", "line_no", split_ws("line").alias("tokens")).where(F.size("tokens") > 0)
    # Text moves between tasks as strings, which are smaller than arrays, and is not sorted with the line numbers.
    text = F.array_join("tokens", " ").alias("text")
    filled = materialize(split.select(F.monotonically_increasing_id().alias("_id"), "source_file", "line_no", F.size("tokens").cast("bigint").alias("n"), text))
    starts = running_sum_before(filled.drop("text"), ["source_file", "line_no"], "n", "start")
    placed = filled.join(starts.select("_id", "start"), "_id")
    blocks = F.expr(f"sequence(greatest(start - {overlap}, 0) div {size}, (start + n - 1) div {size})")
    parts = placed.select("*", F.explode(blocks).alias("block"))
    since = F.greatest(F.col("start"), F.col("block") * size)
    until = F.least(F.col("start") + F.col("n"), (F.col("block") + 1) * size + overlap)
    piece = F.slice(F.split("text", " "), (since - F.col("start") + 1).cast("int"), (until - since).cast("int"))
    gathered = parts.groupBy("source_file", "block").agg(
        F.sort_array(F.collect_list(F.struct(since.alias("start"), "line_no", F.array_join(piece, " ").alias("text")))).alias("pieces")
    )
    return gathered.select(
        "source_file",
        "block",
        F.col("pieces")[0]["start"].alias("first"),
        F.split(F.array_join("pieces.text", " "), " ").alias("tokens"),
        F.transform("pieces", lambda piece: F.struct(piece["start"], piece["line_no"])).alias("lines"),
    )


def in_several_texts(runs: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that stand in more than one ``source_file``."""
    text = F.xxhash64("source_file")
    return runs.groupBy(key).agg(F.min(text).alias("least"), F.max(text).alias("most")).where("least < most").select(key)


def reused_passages(lines: DataFrame, least: int = 8, block_size: int = 4096) -> DataFrame:
    """``source_file, start, line_no, n_tokens, passage``: the longest stretches of each text that other texts hold, too.

    A token is shared if ``least`` consecutive tokens around it also stand in the text
    of another ``source_file``. A text is its tokens by ``line_no``, across line ends.
    ``start`` counts from 1; ``line_no`` is the line of the first token.
    """
    blocks = materialize(text_blocks(lines, least - 1, block_size))
    # Runs that start in the overlap belong to the next block.
    owned = F.least(F.size("tokens") - least, ((F.col("block") + 1) * block_size - 1 - F.col("first")).cast("int"))
    starts = blocks.withColumn("last", owned).where("last >= 0").select("source_file", "block", "tokens", F.explode(F.sequence(F.lit(0), "last")).alias("at"))
    run = F.slice("tokens", F.col("at") + 1, least)
    runs = starts.select("source_file", "block", "at", F.struct(F.xxhash64(run).alias("a"), F.xxhash64(F.lit(1), run).alias("b")).alias("run"))
    # Most runs stand in one text only. One of the hashes is enough to leave nearly all of these out.
    likely = in_several_texts(runs.select("source_file", F.col("run.a").alias("hash")), "hash")
    runs = materialize(likely_matches(runs.withColumn("hash", F.col("run.a")), likely, "hash").drop("hash"))
    found = salted_join(materialize(in_several_texts(runs, "run")), runs, "run").groupBy("source_file", "block").agg(F.sort_array(F.collect_list("at")).alias("at"))

    # Within a block: stretches of shared tokens, each from the first run to the end of the last.
    breaks = F.expr(f"filter(at, (x, i) -> i = 0 OR x > at[i - 1] + {least})")
    ends = F.expr(f"filter(at, (x, i) -> i = size(at) - 1 OR at[i + 1] > x + {least})")
    stretches = found.select("source_file", "block", F.explode(F.arrays_zip(breaks.alias("from"), ends.alias("to"))).alias("_s"))
    stretches = stretches.select("source_file", "block", F.col("_s")["from"].alias("from"), (F.col("_s")["to"] + least).alias("to"))
    by_block = materialize(stretches.groupBy("source_file", "block").agg(F.collect_list(F.struct("from", "to")).alias("stretches")))
    cut = likely_matches(blocks, by_block, "block").join(by_block, ["source_file", "block"]).select("source_file", "first", "tokens", "lines", F.explode("stretches").alias("_s"))
    begin, end = F.col("first") + F.col("_s.from"), F.col("first") + F.col("_s.to")
    parts = cut.select(
        "source_file",
        begin.alias("begin"),
        F.struct(end.alias("end"), "source_file").alias("_own"),
        F.array_max(F.filter("lines", lambda line: line["start"] <= begin))["line_no"].alias("line_no"),
        F.slice("tokens", F.col("_s.from") + 1, F.col("_s.to") - F.col("_s.from")).alias("tokens"),
    )

    # Across blocks: a stretch goes on where the one before it in the same text reaches it.
    parts = running_max_before(parts, "begin", "_own", "_before")
    goes_on = F.coalesce((F.col("_before.source_file") == F.col("source_file")) & (F.col("_before.end") >= F.col("begin")), F.lit(False))
    parts = parts.withColumn("_opens", F.when(~goes_on, F.col("begin")))
    parts = parts.withColumn("_seen", F.when(goes_on, F.col("_before.end") - F.col("begin")).otherwise(0).cast("int"))
    parts = running_max_before(parts, "begin", "_opens", "_opened").withColumn("opened", F.coalesce("_opens", "_opened"))
    new = F.expr("slice(tokens, _seen + 1, size(tokens))")
    passages = parts.groupBy("source_file", "opened").agg(F.sort_array(F.collect_list(F.struct("begin", "line_no", new.alias("tokens")))).alias("parts"))
    words = F.flatten("parts.tokens")
    texts = blocks.groupBy("source_file").agg(F.min("first").alias("text_start"))
    return salted_join(texts, passages, "source_file").select(
        "source_file",
        (F.col("opened") - F.col("text_start") + 1).alias("start"),
        F.col("parts")[0]["line_no"].alias("line_no"),
        F.size(words).cast("bigint").alias("n_tokens"),
        F.array_join(words, " ").alias("passage"),
    )
