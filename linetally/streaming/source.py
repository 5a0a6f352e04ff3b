"""Line tables read as streams, and running a stream to the end of its input.

A line table is a folder of Parquet files (or one Parquet file); new files
landing in the folder are new lines. The file source records which files it
has processed in the checkpoint, so a restarted query resumes where it stopped
without losing or repeating rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame of the lines in ``path``, in the table's schema.

    ``files_per_batch`` caps how many new files one micro-batch reads.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
    if single_file:
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; re-raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
