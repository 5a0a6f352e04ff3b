"""Word count job: count every token of a corpus and export the ranked table.

    python -m linetally.jobs.wordcount INPUT OUTPUT [--format parquet|text] [--prefix s]
        [--encoding ISO-8859-1] [--partitions N]

INPUT is a line table (Parquet, the default) or plain text files; OUTPUT is a
new folder that receives the whole ranked table as text part files, one
``('word', freq)`` line per distinct token, most frequent first (ties by word).
The job refuses to run if OUTPUT exists. With ``--prefix`` only tokens whose
lower-case form starts with the prefix are counted (the per-letter variant).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.functions.export import pair_line
from linetally.jobs.reports import PREVIEW_ROWS, job_session, preview
from linetally.operators import words as W
from linetally.session import materialize
from linetally.sources.lines import read_lines


def ranked_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """``rank, word, freq, line`` for every distinct (qualifying) token."""
    tokens = W.tokens_only(lines)
    counts = W.word_count(tokens) if prefix is None else W.prefix_word_count(tokens, prefix)
    return W.ranked_words(counts, None).withColumn("line", pair_line("word", "freq"))


def export(ranked: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column in rank order; fails if ``output_dir`` exists.

    The ranked rows are already range-partitioned by rank (partition i holds
    the ranks after those of partition i - 1), so sorting inside each
    partition gives part files in rank order without another shuffle.
    """
    ranked.sortWithinPartitions("rank").select("line").write.mode("errorifexists").text(output_dir)


def run(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    fmt: str = "parquet",
    prefix: str | None = None,
    encoding: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Count, preview and export; returns ``rank, word, freq, line`` for every exported line."""
    lines = read_lines(spark, input_path, fmt, encoding, partitions)
    # The preview, the export and the caller share one count of the corpus.
    ranked = materialize(ranked_lines(lines, prefix))
    if prefix is not None:
        print(f"Distinct tokens starting with {prefix!r} (any case): {ranked.count()}")
    preview({"most_frequent_tokens": ranked.where(ranked["rank"] <= PREVIEW_ROWS).orderBy("rank").select("rank", "word", "freq")})
    export(ranked, output_dir)
    return ranked


def main(argv: list[str] | None = None, prefix: str | None = None) -> int:
    parser = argparse.ArgumentParser(description="Count every token of a corpus and export the ranked table.")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    parser.add_argument("--prefix", default=prefix)
    parser.add_argument("--encoding", help="charset of text files, such as ISO-8859-1")
    parser.add_argument("--partitions", type=int, help="tasks to deal the lines to, for a few large files")
    args = parser.parse_args(argv)
    spark = job_session("wordcount")
    try:
        run(spark, args.input, args.output, args.format, args.prefix, args.encoding, args.partitions)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
