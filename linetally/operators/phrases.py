"""Phrases of any length that recur, found by growing their length.

A phrase can only be frequent where all its parts are. So each round looks at the
places where a frequent phrase of ``width`` tokens may start, counts the longer phrases
there, and goes on with the widest. A few rounds reach phrases of any length. Equal
lines are counted once, with their number.

Most phrases are rare, so each round first adds up its phrases by a short hash. Only
those whose hash is frequent are counted by their text, which makes the counts exact.
The frequent hashes are kept as a bitmap of bounded size, and every task gets it whole.
The lines themselves never move between rounds.

Work grows with the length of a recurring phrase times the places inside it, so texts
that share notices of thousands of tokens cost more than their size suggests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.functions.text import split_ws
from linetally.operators.skew import split_repeated
from linetally.session import materialize

#: The bitmap has one bit for each byte of text, within these powers of two: 8 KB to 32 MB.
BITMAP_POWERS = (16, 28)
#: Bytes of phrases handed to Spark at once.
PHRASE_BYTES = 16 << 20
#: An odd number, so that its powers can be divided out again.
_BASE = 0x9E3779B97F4A7C15


class _Tokens:
    """The tokens of a batch of lines, which stand in ``text`` with single spaces between them."""

    def __init__(self, batch: pa.RecordBatch):
        split = pc.split_pattern(batch.column("text").cast(pa.large_string()), " ")
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        tokens = split.flatten().dictionary_encode()
        words = [int.from_bytes(blake2b(word.encode(), digest_size=8).digest()) for word in tokens.dictionary.to_pylist()]
        index = tokens.indices.to_numpy(zero_copy_only=False)
        self.n_lines = np.repeat(batch.column("n_lines").to_numpy(), sizes)
        #: Tokens from each one to the end of its line.
        self.left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(index))
        lengths = pc.binary_length(tokens.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)[index]
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        powers = np.cumprod(np.full(len(index), _BASE, dtype=np.uint64))
        self._sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(np.array(words, dtype=np.uint64)[index] * powers)))
        self._shift = np.cumprod(np.full(len(index), pow(_BASE, -1, 1 << 64), dtype=np.uint64))

    def hashes(self, at: np.ndarray, n_tokens: int, power: int) -> np.ndarray:
        """A hash below ``2 ** power`` of the ``n_tokens`` tokens from each place in ``at``."""
        whole = (self._sums[at + n_tokens] - self._sums[at]) * self._shift[at]
        whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(_BASE)
        return (whole >> np.uint64(64 - power)).astype(np.int64)


def _added_up(hashes: np.ndarray, n_lines: np.ndarray) -> pa.RecordBatch:
    """``hash, n_lines``: every hash once, in order, so that fewer and more alike rows are shuffled."""
    found, index = np.unique(hashes, return_inverse=True)
    sums = np.zeros(len(found), dtype=np.int64)
    np.add.at(sums, index, n_lines)
    return pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums)], names=["hash", "n_lines"])


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitmap[hashes >> 3] >> (hashes & 7).astype(np.uint8)) & 1 == 1


def _longer(tokens: _Tokens, bitmap: np.ndarray | None, power: int, width: int, widest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, places and hashes of phrases longer than ``width``, up to ``widest``, whose every part of ``width`` tokens is marked."""
    size = len(tokens.left)
    usable = tokens.left >= width
    if bitmap is not None:
        at = np.flatnonzero(usable)
        usable[at] = _marked(bitmap, tokens.hashes(at, width, power))
    places = np.arange(size)
    # The first place after each one that is not usable bounds the phrase, as does the end of the line.
    stop = np.minimum.accumulate(np.where(usable, size, places)[::-1])[::-1]
    longest = np.minimum(stop - places + width - 1, tokens.left)
    at = np.flatnonzero(usable)
    for n_tokens in range(width + 1, widest + 1):
        at = at[longest[at] >= n_tokens]
        if not at.size:
            return
        yield n_tokens, at, tokens.hashes(at, n_tokens, power)


def _frequent_hashes(counts: DataFrame, least: int, power: int) -> np.ndarray:
    """One bit for every hash, set if its ``n_lines`` add up to ``least`` or more."""
    often = counts.groupBy("hash").agg(F.sum("n_lines").alias("freq")).where(F.col("freq") >= least)
    # These functions count from 1.
    number = F.col("hash") + 1
    parts = often.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    bitmap = np.zeros(1 << power - 3, dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """``text, n_lines``: equal texts once. Only those that may be repeated are shuffled."""
    repeated, single = split_repeated(texts, "text")
    counted = repeated.groupBy("text").agg(F.count("*").alias("n_lines"))
    return counted.unionByName(single.withColumn("n_lines", F.lit(1).cast("bigint")))


def _shortened(phrase: Column, n_tokens: Column) -> Column:
    """The phrase without its last and without its first token."""
    return F.array(*(F.call_function("substring_index", phrase, F.lit(" "), sign * (n_tokens - 1)) for sign in (1, -1)))


def frequent_phrases(lines: DataFrame, least: int = 20) -> DataFrame:
    """``phrase, n_tokens, freq``: runs of two or more tokens of a line that start at ``least`` places or more.

    Overlapping places count. A phrase that is part of a longer one with the same
    ``freq`` is left out. Tokens are joined by one space.
    """
    context = lines.sparkSession.sparkContext
    texts = lines.select(F.array_join(split_ws("line"), " ").alias("text")).where(F.contains("text", F.lit(" ")))
    distinct = materialize(_distinct_lines(texts))
    size = distinct.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    power = min(max(size.bit_length(), BITMAP_POWERS[0]), BITMAP_POWERS[1])
    width, marked, rounds = 1, context.broadcast(None), []
    while True:
        # Most phrases end at three or four tokens, so these lengths get a round each.
        widest = width + 1 if width < 4 else 2 * width

        def hashes(batches: Iterable[pa.RecordBatch], marked=marked, width=width, widest=widest) -> Iterator[pa.RecordBatch]:
            for tokens in map(_Tokens, batches):
                for _, at, found in _longer(tokens, marked.value, power, width, widest):
                    yield _added_up(found, tokens.n_lines[at])

        often = context.broadcast(_frequent_hashes(distinct.mapInArrow(hashes, "hash bigint, n_lines bigint"), least, power))

        def phrases(batches: Iterable[pa.RecordBatch], marked=marked, often=often, width=width, widest=widest) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens, text = _Tokens(batch), " ".join(batch.column("text").to_pylist()).encode()
                for n_tokens, at, found in _longer(tokens, marked.value, power, width, widest):
                    at = at[_marked(often.value, found)]
                    starts, ends = tokens.starts[at], tokens.ends[at + n_tokens - 1]
                    for part in np.array_split(np.arange(len(at)), 1 + int((ends - starts).sum()) // PHRASE_BYTES):
                        found_here = pa.array([text[a:b] for a, b in zip(starts[part].tolist(), ends[part].tolist())], type=pa.binary()).cast(pa.string())
                        n = pa.array(np.full(len(part), n_tokens, dtype=np.int32))
                        yield pa.RecordBatch.from_arrays([found_here, n, pa.array(tokens.n_lines[at[part]])], names=["phrase", "n_tokens", "n_lines"])

        counts = distinct.mapInArrow(phrases, "phrase string, n_tokens int, n_lines bigint").groupBy("phrase", "n_tokens")
        rounds.append(materialize(counts.agg(F.sum("n_lines").alias("freq")).where(F.col("freq") >= least)))
        if rounds[-1].where(F.col("n_tokens") == widest).isEmpty():
            break
        width, marked = widest, often
    found = reduce(DataFrame.unionByName, rounds)
    # If any longer phrase is as frequent, so is one that is longer by a single token.
    parts = found.where("n_tokens > 2").select(F.explode(_shortened(F.col("phrase"), F.col("n_tokens"))).alias("phrase"), "freq")
    return found.join(parts, ["phrase", "freq"], "left_anti").select("phrase", "n_tokens", "freq")
