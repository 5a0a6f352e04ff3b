"""Result tables that grow by batches and survive failed writes.

A table is a folder of Parquet folders, one for each batch written, named by
the batch's number. Nothing is replaced or deleted: a batch counts once its
write is complete, and a failed one leaves the table as it was. A batch that is
written again after a restart counts once, too. What a reader makes of the
batches depends on the table:

* :func:`read_latest`: one row per key, the one with the greatest values of
  some columns, for tables of running totals and of versions;
* :func:`read_sums`: one row per key with summed columns, for increments;
* :func:`read_last`: the rows of the last batch, for results that are rewritten.

:func:`compact` writes the combined rows as a new start, so that reading stays
cheap however long a stream runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "_batch"
#: Ends the names of folders that hold everything up to their batch.
WHOLE = "whole"


def _complete_batches(spark: SparkSession, path: str) -> dict[int, tuple[str, bool]]:
    """Folder of every complete batch by number, and whether it holds all before it."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, tuple[str, bool]] = {}
    if not files.exists(folder):
        return found
    for name in sorted(entry.getPath().getName() for entry in files.listStatus(folder)):
        number, _, kind = name.partition("-")
        if number.isdigit() and files.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")):
            whole = kind.startswith(WHOLE)
            if whole or not found.get(int(number), ("", False))[1]:
                found[int(number)] = (f"{path}/{name}", whole)
    return found


def last_batch(spark: SparkSession, path: str) -> int:
    """Number of the last complete batch, -1 for none."""
    return max(_complete_batches(spark, path), default=-1)


def write_batch(rows: DataFrame, path: str, batch_id: int, whole: bool = False) -> None:
    """Adds ``rows`` as batch ``batch_id``; an earlier write of that batch no longer counts."""
    kind = f"{WHOLE}-" if whole else ""
    rows.write.parquet(f"{path}/{batch_id:012d}-{kind}{uuid.uuid1().time:020d}")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that count, each with the number of its batch."""
    batches = _complete_batches(spark, path)
    start = max((number for number, (_, whole) in batches.items() if whole), default=-1)
    rows = spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    for number, (folder, _) in batches.items():
        if number >= start:
            rows = rows.unionByName(spark.read.schema(schema).parquet(folder).withColumn(BATCH, F.lit(number).cast("bigint")))
    return rows


def read_last(spark: SparkSession, path: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """Rows of the last complete batch, or of the last one before number ``before``."""
    batches = _complete_batches(spark, path)
    number = max((n for n in batches if before is None or n < before), default=None)
    if number is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batches[number][0])


def read_latest(spark: SparkSession, path: str, schema: str, keys: Sequence[str], prefer: Sequence[str] = (BATCH,)) -> DataFrame:
    """One row per key: the one with the greatest ``prefer`` values, by default of the last batch."""
    rows = _read_batches(spark, path, schema)
    values = [name for name in rows.columns if name not in (*keys, BATCH)]
    best = F.max_by(F.struct(*values), F.struct(*prefer))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(*keys, *(f"_best.{name}" for name in values))


def read_sums(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """One row per key with the sums of all other columns over the batches."""
    rows = _read_batches(spark, path, schema)
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in rows.columns if name not in (*keys, BATCH)))


def compact(rows: DataFrame, path: str) -> None:
    """Writes ``rows``, the combined table as read, so that readers start there."""
    write_batch(rows, path, last_batch(rows.sparkSession, path), whole=True)
