"""Landed line tables and plain text files.

Every input of the library is a table of raw lines, one row per line of a
landed file: ``line_id, source_file, line_no, line, landed_at``. Such tables
are read from Parquet; plain text files can be read into the same shape so
that the operators never care where lines came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A line table stored as Parquet (one file or a folder of part files)."""
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_text_lines(spark: SparkSession, path: str, encoding: str | None = None) -> DataFrame:
    """Plain text files as a line table; blank lines are kept.

    ``line_id`` is unique but not dense; ``line_no`` is not known for text
    input and is NULL. With ``encoding`` (for example ``ISO-8859-1``) the raw
    bytes are decoded with that charset instead of UTF-8.
    """
    raw = spark.read.text(path)
    if encoding is None:
        lines = raw.select(F.col("value").alias("line"), "_metadata")
    else:
        # The text source keeps each line's bytes as read; decode them again.
        lines = raw.select(F.decode(F.col("value").cast("binary"), encoding).alias("line"), "_metadata")
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        "line",
        F.current_timestamp().alias("landed_at"),
    )


def read_lines(
    spark: SparkSession, path: str, fmt: str = "parquet", encoding: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Read a line table (``fmt='parquet'``) or plain text files (``fmt='text'``, in ``encoding``).

    ``partitions`` deals the lines to so many tasks, at the cost of a shuffle. That
    pays off if few large files that cannot be split meet heavy work on each line.
    """
    if fmt == "parquet":
        lines = read_line_table(spark, path)
    elif fmt == "text":
        lines = read_text_lines(spark, path, encoding)
    else:
        raise ValueError(f"unknown line format {fmt!r}; use 'parquet' or 'text'")
    return lines.repartition(partitions) if partitions else lines
