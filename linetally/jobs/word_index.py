"""Word index job: for every word, the texts and lines in which it stands.

    python -m linetally.jobs.word_index CORPUS OUTPUT

Writes the table OUTPUT/index, sorted by word over its files. Each file states its
first and last word, so a reader that filters by one word opens only the files that
can hold it. A corpus file that was delivered twice is indexed once. Running again
rebuilds the table from the lines given.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs.reports import refresh_reports, run_from_command_line
from linetally.operators.words import current_lines, dealt_lines, word_index
from linetally.sources.lines import read_line_table


def run(spark: SparkSession, corpus_path: str, output_dir: str) -> dict[str, DataFrame]:
    """Writes the table ``index`` and returns it."""
    index = word_index(current_lines(dealt_lines(read_line_table(spark, corpus_path))))
    by_word = ("word", "source_file")
    return refresh_reports({"index": index.repartitionByRange(*by_word).sortWithinPartitions(*by_word)}, output_dir)


def main(argv: list[str] | None = None) -> int:
    return run_from_command_line("word-index", __doc__.splitlines()[0], ("corpus",), run, argv)


if __name__ == "__main__":
    sys.exit(main())
