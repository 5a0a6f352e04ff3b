"""Whitens embeddings: uncorrelated components of variance one.

Equal vectors are common in embedding tables, since copies of a text embed
alike. They are grouped first, so each distinct vector is measured, multiplied
and whitened once, and its count serves as weight. Whitened vectors are joined
back to the rows, where a vector with very many copies is spread over tasks.

Entries are compared and summed as whole numbers, so the mean is exact. The
covariance comes from weighted products of centred vectors, one matrix for each
task; these are added in Spark. Only sums of the size of that matrix reach the
driver, which finds the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.skew import salted_join
from linetally.session import materialize

#: Steps to one unit, and the shift that keeps usual entries positive.
SCALE = 1024
SHIFT = 100_000
#: Larger entries are no embeddings; without them the sums of billions of rows stay exact.
LARGEST = float(2**20)
#: A direction with a smaller share of the variance holds rounding errors only.
LEAST_SHARE = 1e-12


def whole_entries(vector: Column) -> Column:
    """``floor(1024 * c) + 100000`` for every entry ``c``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("bigint") + SHIFT)


def _usable(vector: Column) -> Column:
    usual = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) <= LARGEST), F.lit(False)))
    return F.coalesce(usual & (F.size(vector) > 0), F.lit(False))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A list column of equal lengths, one row per vector."""
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of the matrix that ``measure`` gives.

    Each task adds its own first, then the matrices' rows are added by number.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], names=["i", "entries"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for i, entries in zip(batch["i"].to_pylist(), _matrix(batch, "entries")):
                    sums[i] = sums[i] + entries if i in sums else entries
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([row.tolist() for row in sums.values()])], names=["i", "entries"])

    schema = f"i int, entries array<{kind}>"
    summed = rows.mapInArrow(add, schema).repartition("i").mapInArrow(merge, schema).toPandas()
    return np.stack(summed.sort_values("i")["entries"])


def _main_directions(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues that hold variance, largest first, and their unit vectors as columns."""
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:count]
    order = order[values[order] > LEAST_SHARE * np.trace(covariance)]
    vectors = vectors[:, order]
    # Either sign is right; this one is the same in every run.
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs


def whiten_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8, count_copies: bool = True) -> DataFrame:
    """The first ``components`` whitened components of every vector of ``rows``.

    Vectors are measured in whole steps of 1/1024. Returns the key, ``n`` (vectors
    fitted), ``deviation`` (exact squared distance between ``n`` times the vector and
    the sum of all), ``whitened`` and ``explained`` (arrays by component, largest
    variance first) and ``identity_error``, the largest entry by which the covariance
    of the result differs from the identity. A vector weighs as much as it has
    copies, or one without ``count_copies``.

    Vectors that are null or empty, or hold null, non-finite or huge entries, take
    no part and get no row; nor do those of another length than most (ties: the
    longer). Repeated rows and null keys each get a row. Directions without variance
    have no component, so a single distinct vector gets empty arrays. Other columns
    are ignored; no rows give no rows.
    """
    whole = rows.where(_usable(F.col(vector))).select(F.col(key).alias("_key"), whole_entries(F.col(vector)).alias("x"))
    # Equal entries have equal text, whose digest stands for the vector in joins.
    named = whole.withColumn("_id", F.unhex(F.sha2(F.array_join("x", ","), 256)))
    distinct = materialize(named.groupBy("_id").agg(F.first("x").alias("x"), F.count("*").alias("copies")))
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.sum("copies").alias("copies"))
    usual = lengths.orderBy(F.desc("copies"), F.desc("size")).first()
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    fitted = distinct.where(F.size("x") == (usual["size"] if usual else 0)).select("_id", "x", weight.alias("weight"))

    def weights(batch: pa.RecordBatch) -> np.ndarray:
        return batch["weight"].to_numpy()[:, None]

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        counted = np.column_stack((np.ones(batch.num_rows, dtype=np.int64), _matrix(batch, "x")))
        return (counted * weights(batch)).sum(axis=0, keepdims=True)

    n, *total = _total(fitted, sums, "bigint")[0].tolist() if usual else (0,)
    # The mean in two parts, since only their difference from an entry is small enough to be precise.
    floors, rests = np.array([s // n for s in total], dtype=np.int64), np.array([s % n / n for s in total])

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (_matrix(batch, "x") - floors) - rests

    def products(batch: pa.RecordBatch) -> np.ndarray:
        difference = centred(batch)
        return (difference * weights(batch)).T @ difference

    covariance = _total(fitted, products, "double") / n if usual else np.zeros((1, 1))
    variances, directions = _main_directions(covariance, components)
    explained = (variances / np.trace(covariance)).tolist()

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                exact = n * _matrix(batch, "x").astype(object) - np.array(total, dtype=object)
                deviation = pa.array([Decimal(d) for d in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))
                whitened = pa.array((centred(batch) @ directions / np.sqrt(variances)).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch["_id"], batch["weight"], deviation, whitened], names=["_id", "weight", "deviation", "whitened"])

    whitened = materialize(fitted.mapInArrow(whiten, "_id binary, weight bigint, deviation decimal(38, 0), whitened array<double>"))

    def whitened_sums(batch: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack((np.ones(batch.num_rows), _matrix(batch, "whitened")))
        return (values * weights(batch)).T @ values

    error = 0.0
    if explained:
        moments = _total(whitened, whitened_sums, "double") / n
        error = float(np.abs(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(len(explained))).max())
    joined = salted_join(whitened.drop("weight"), named.select("_key", "_id"), "_id")
    return joined.select(
        F.col("_key").alias(key),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_components(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row per vector and component, numbered from 1; a ``deviation`` too large for a long is null."""
    found = whiten_vectors(rows, key, vector, components)
    pairs = F.posexplode(F.arrays_zip("whitened", "explained"))
    listed = found.select(key, "n", F.col("deviation").try_cast("bigint").alias("deviation"), "identity_error", pairs.alias("_at", "_pair"))
    return listed.select(key, (F.col("_at") + 1).alias("component"), "n", "deviation", "_pair.whitened", "_pair.explained", "identity_error")
