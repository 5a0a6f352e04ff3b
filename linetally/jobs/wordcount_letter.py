"""Per-letter word count job: tokens starting with a letter, regardless of case.

    python -m linetally.jobs.wordcount_letter INPUT OUTPUT [--prefix s] [--format parquet|text]

Reports how many distinct qualifying tokens there are, shows the most
frequent ones and writes every qualifying token with its count, ranked, as
text part files in the new folder OUTPUT (the job fails if it exists). The
grouping keeps case: ``Sun`` and ``sun`` are two rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from linetally.jobs import wordcount


def run(spark: SparkSession, input_path: str, output_dir: str, prefix: str = "s", fmt: str = "parquet", encoding: str | None = None) -> DataFrame:
    """Returns ``rank, word, freq, line`` for every qualifying token, as exported."""
    return wordcount.run(spark, input_path, output_dir, fmt, prefix, encoding)


if __name__ == "__main__":
    sys.exit(wordcount.main(prefix="s"))
