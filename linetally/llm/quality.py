"""Quality scores for texts: a Gaussian-kernel ridge model over document statistics.

Every text becomes a short vector of statistics: sizes, shares of character
kinds, variety of words and lines, entropy of bytes. Random Fourier features map
it to cosines whose inner products approximate a Gaussian kernel, so a linear
ridge fit on them is a kernel fit at linear cost. Its normal equations are sums
over rows: each task sums its own part, and only matrices of fixed size are
added up. Isotonic regression on labelled rows kept out of the fit then turns
raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import CODE_POINT_STARTS, WHITE_SPACE, byte_histograms, byte_mask, text_bytes, text_slices
from linetally.session import materialize

#: Character kinds whose share of a text is a statistic.
KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>",
    b"!?",
    b".,;:",
    b"()[]{}=_/\\\"'@+-~^`",
    WHITE_SPACE,
)
STATISTICS = len(KINDS) + 9
#: Standardized statistics are cut here, so one odd value cannot leave the fitted range.
REACH = 6.0
#: Raw scores from -0.5 to 1.5 fall into this many calibration bins.
BINS = 1000


@dataclass(frozen=True)
class KernelSettings:
    """``features`` random cosines of a Gaussian kernel of width ``width``; ``ridge`` is the penalty."""

    features: int = 256
    width: float = 5.0
    ridge: float = 0.1
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray
    settings: KernelSettings

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of a good label. A small linear share keeps the order within a calibrated step."""
        raw = fourier_features(statistics, self.centre, self.scale, self.settings) @ self.weights
        return 0.99 * np.interp(raw, self.raw, self.calibrated) + 0.01 * np.clip((raw + 0.5) / 2, 0, 1)


def document_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` numbers for each text; all finite, for empty texts too."""
    histograms = byte_histograms(texts)
    characters = histograms @ byte_mask(CODE_POINT_STARTS)
    some = np.maximum(characters, 1)
    columns = [np.log1p(characters)]
    columns += [histograms @ byte_mask(kind) / some for kind in KINDS]
    words, distinct, lines, distinct_lines = (np.zeros(len(texts)) for _ in range(4))
    for row, text in enumerate(texts):
        own = text.split()
        full = [line for line in text.split(b"\n") if line.strip()]
        words[row], distinct[row] = len(own), len(set(own))
        lines[row], distinct_lines[row] = len(full), len(set(full))
    some_words, some_lines = np.maximum(words, 1), np.maximum(lines, 1)
    shares = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    columns += [
        np.log1p(words),
        distinct / some_words,
        distinct / some_words**0.8,
        characters / some_words / 10,
        np.log1p(lines),
        1 - distinct_lines / some_lines,
        np.log1p(words / some_lines),
        -(shares * np.log(np.where(shares > 0, shares, 1))).sum(axis=1),
    ]
    return np.column_stack(columns)


def fourier_features(statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray, settings: KernelSettings) -> np.ndarray:
    """Random cosines of the standardized statistics, and a constant."""
    random = np.random.default_rng(settings.seed)
    directions = random.normal(size=(len(centre), settings.features)) / settings.width
    phases = random.uniform(0, 2 * np.pi, settings.features)
    standard = np.clip((statistics - centre) / scale, -REACH, REACH)
    cosines = np.sqrt(2 / settings.features) * np.cos(standard @ directions + phases)
    return np.column_stack([cosines, np.ones(len(cosines))])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Closest non-decreasing sequence by weighted squares, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            last, before = blocks.pop(), blocks.pop()
            weight = last[1] + before[1]
            blocks.append([(last[0] * last[1] + before[0] * before[1]) / weight, weight, last[2] + before[2]])
    return np.repeat([block[0] for block in blocks], [int(block[2]) for block in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def measure(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``_key`` and the list ``statistics`` for every row."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            statistics = document_statistics(text_bytes(batch.column("_text")))
            lists = pa.ListArray.from_arrays(np.arange(len(statistics) + 1, dtype=np.int32) * statistics.shape[1], statistics.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("_key"), lists], names=["_key", "statistics"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return rows.mapInArrow(count, f"_key {rows.schema['_key'].dataType.simpleString()}, statistics array<double>")


def fit(labelled: DataFrame, settings: KernelSettings) -> QualityModel | None:
    """Fits the model to ``statistics`` and ``label`` (0 or 1); None without rows.

    A quarter of the rows, chosen by a hash of the key, calibrates; the others fit.
    The driver receives one matrix of the features' size and at most ``BINS`` + 1 counts.
    """
    width = settings.features + 1
    places = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = labelled.agg(F.count("*"), *map(F.avg, places), *map(F.stddev_pop, places)).first()
    if not moments[0]:
        return None
    centre = np.array(moments[1 : STATISTICS + 1])
    scale = np.maximum(np.array(moments[STATISTICS + 1 :]), 0.01)

    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            if batch.num_rows:
                features = fourier_features(_matrix(batch.column("statistics")), centre, scale, settings)
                total += features.T @ np.column_stack([features, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array([row.tobytes() for row in total])], names=["row", "sums"])

    def add_up(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(sums, dtype=float) for sums in table.column("sums").to_pylist())
        return pa.table({"row": table.column("row")[:1], "sums": [total.tobytes()]})

    calibrating = F.pmod(F.xxhash64("_key", F.lit("calibration")), F.lit(4)) == 0
    sums = labelled.where(~calibrating).select("statistics", "label").mapInArrow(partial_sums, "row bigint, sums binary")
    rows = sums.groupBy("row").applyInArrow(add_up, "row bigint, sums binary").collect()
    equations = np.zeros((width, width + 1))
    for row in rows:
        equations[row["row"]] = np.frombuffer(row["sums"], dtype=float)
    weights = np.linalg.solve(equations[:, :width] + settings.ridge * np.eye(width), equations[:, width])

    def bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = fourier_features(_matrix(batch.column("statistics")), centre, scale, settings) @ weights
                place = np.clip(np.floor((raw + 0.5) / 2 * BINS), 0, BINS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place), batch.column("label")], names=["bin", "label"])

    placed = labelled.where(calibrating).select("statistics", "label").mapInArrow(bins, "bin bigint, label double")
    counts = sorted(placed.groupBy("bin").agg(F.count("*"), F.sum("label")).collect())
    if not counts:
        return QualityModel(centre, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]), settings)
    place, size, good = np.array(counts, dtype=float).T
    steps = isotonic(good / size, size)
    return QualityModel(centre, scale, weights, (place + 0.5) / BINS * 2 - 0.5, steps, settings)


def learn_quality(measured: DataFrame, labels: DataFrame, key: str, label: str, settings: KernelSettings | None = None) -> QualityModel | None:
    """A model of ``labels`` (0 or 1 by key) over the rows of ``measure``; None if no row has a label."""
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label")).where("label in (0, 1)")
    return fit(measured.join(known, "_key"), settings or KernelSettings())


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    settings: KernelSettings | None = None,
) -> DataFrame:
    """The key and ``score``, the probability of label 1, for every row of ``docs``.

    ``labels`` holds the key and a label of 0 or 1 for the rows to learn from;
    other labels, nulls and keys without a row in ``docs`` are ignored. Null
    texts count as empty and get a score; repeated rows each get one; other
    columns are never read. Without any label every score is 0.5.
    """
    measured = materialize(measure(docs, key, text))
    model = learn_quality(measured, labels, key, label, settings)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_matrix(batch.column("statistics"))) if model else np.full(batch.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(scores)], names=[key, "score"])

    return measured.mapInArrow(score, f"`{key}` {measured.schema['_key'].dataType.simpleString()}, score double")


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    least: float = 0.5,
) -> DataFrame:
    """The rows of ``docs`` whose score is ``least`` or more, with all their columns.

    Learns like ``score_quality``. Texts are filtered where they are read and never
    shuffled.
    """
    model = learn_quality(materialize(measure(docs, key, text)), labels, key, label)
    place = docs.columns.index(text)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, place):
            if batch.num_rows:
                yield batch.filter(pa.array(model.score(document_statistics(text_bytes(batch.column(place)))) >= least))

    return docs.mapInArrow(keep, docs.schema) if model else docs
