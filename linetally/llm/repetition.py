"""Rejects texts that repeat themselves, by suffix arrays over their words.

A suffix array sorts all suffixes of a text. Suffixes that share a prefix stand
next to each other, so the longest common prefix of neighbours gives, for each
word, the longest passage starting there that occurs again. The union of these
passages is the repeated part of the text. A text is kept if that part and its
longest passage stay under stated limits.

All texts of a slice are sorted together by prefix doubling in numpy. Only
suffixes that still tie are sorted again, so plain prose costs little more than
one sort. A text is never split over slices and no rows move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linetally.llm.batches import (
    CODE_POINT_STARTS,
    WHITE_SPACE,
    byte_histograms,
    byte_mask,
    encode_words,
    text_bytes,
    text_slices,
)

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RepetitionLimits:
    """When a text counts as repetitive.

    ``min_words``: shorter repeats are ordinary language and are ignored.
    ``max_fraction``: largest part of the words that may lie in repeats.
    ``max_repeat``: longest single repeat allowed, in words, however long the text is.
    ``few_words``, ``base_fraction``: the basic rule, too short or mostly repeated.
    """

    min_words: int = 8
    max_fraction: float = 0.3
    max_repeat: int = 50
    few_words: int = 20
    base_fraction: float = 0.3


def doubled_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their first 1, 2, 4, ... symbols, until no two tie.

    ``symbols`` must end every text with a symbol that occurs nowhere else, and
    no symbol may occur in two texts.
    """
    size = len(symbols)
    positions = np.arange(size)
    rank = np.zeros(size, dtype=np.int64)
    active, keys, old = positions, symbols, np.zeros(size, dtype=np.int64)
    levels: list[np.ndarray] = []
    reach = 1
    while active.size:
        order = np.argsort(keys, kind="stable")
        active, keys, old = active[order], keys[order], old[order]
        index = positions[: active.size]
        opens = np.concatenate(([True], keys[1:] != keys[:-1]))
        opens_old = np.concatenate(([True], old[1:] != old[:-1]))
        first = np.maximum.accumulate(np.where(opens, index, 0))
        first_old = np.maximum.accumulate(np.where(opens_old, index, 0))
        rank = rank.copy()
        rank[active] = old + first - first_old
        levels.append(rank.astype(np.int32) if size < 2**31 else rank)
        alone = opens & np.concatenate((opens[1:], [True]))
        active = active[~alone]
        old = rank[active]
        keys = old * (size + 1) + rank[active + reach] if active.size else old
        reach *= 2
    return levels


def longest_repeats(symbols: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a repeat of ``min_words`` or more starts, and its greatest length."""
    levels = doubled_ranks(symbols)
    level = min_words.bit_length() - 1
    if level >= len(levels):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    shared = levels[level]
    positions = np.flatnonzero(np.bincount(shared, minlength=len(symbols))[shared] > 1)
    suffixes = positions[np.argsort(levels[-1][positions])]
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), dtype=np.int64)
    for power in range(len(levels) - 1, -1, -1):
        # A position past the end is only reached by pairs that differ earlier.
        a, b = left + common, right + common
        common += (levels[power][a] == levels[power][b]) << power
    # Without any repeat, there are no suffixes here and no neighbours.
    longest = np.zeros(len(suffixes), dtype=np.int64)
    longest[:-1] = common
    longest[1:] = np.maximum(longest[1:], common)
    wanted = longest >= min_words
    return suffixes[wanted], longest[wanted]


def repeat_cover(texts_words: np.ndarray, counts: np.ndarray, min_words: int):
    """Per text: covered words, longest repeat, and the merged spans of repeats in words."""
    texts = len(counts)
    owner = np.repeat(np.arange(texts), counts + 1)
    starts = np.concatenate(([0], np.cumsum(counts + 1)))[:-1]
    ends = starts + counts
    vocabulary = int(texts_words.max(initial=-1)) + 2
    symbols = np.full(len(owner), vocabulary - 1, dtype=np.int64)
    inside = np.ones(len(owner), dtype=bool)
    inside[ends] = False
    symbols[inside] = texts_words
    symbols += owner * vocabulary
    found, lengths = longest_repeats(symbols, min_words)
    steps = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(steps, found, 1)
    np.add.at(steps, found + lengths, -1)
    covered = np.cumsum(steps) > 0
    edges = np.diff(np.concatenate(([0], covered.astype(np.int8))))
    opened, closed = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    longest = np.zeros(texts, dtype=np.int64)
    np.maximum.at(longest, owner[found], lengths)
    total = np.bincount(owner[opened], weights=closed - opened, minlength=texts).astype(np.int64)
    spans: list[list[dict]] = [[] for _ in range(texts)]
    for text, start, end in zip(owner[opened], opened, closed):
        spans[text].append({"start": int(start - starts[text]), "end": int(end - starts[text])})
    return total, longest, spans


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def score_repetition(docs: DataFrame, key: str = "doc_id", text: str = "text", limits: RepetitionLimits | None = None) -> DataFrame:
    """Repetition figures and a verdict for every row of ``docs``.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``longest_repeat`` and
    ``repeat_spans`` (merged, in words, end exclusive). Words are runs of
    anything but ASCII white space. A null or empty text has no words and fails
    the basic rule; repeated rows each get a row; other columns are ignored; no
    rows give no rows.
    """
    limits = limits or RepetitionLimits()
    rows = docs.select(docs[key].alias("_key"), docs[text].alias("_text"))
    in_words = byte_mask(bytes(set(CODE_POINT_STARTS) - set(WHITE_SPACE)))
    symbols = byte_mask(SYMBOLS)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            texts = text_bytes(batch.column("_text"))
            histograms = byte_histograms(texts)
            words, counts = encode_words(texts)
            repeated, longest, spans = repeat_cover(words, counts, limits.min_words)
            failed = (counts < limits.few_words) | (100 * repeated > round(100 * limits.base_fraction) * counts)
            kept = ~failed & (repeated <= limits.max_fraction * counts) & (longest <= limits.max_repeat)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_key"),
                    pa.array(counts),
                    pa.array((histograms @ in_words).astype(np.int64)),
                    pa.array((histograms @ symbols).astype(np.int64)),
                    pa.array(list(map(repeated_lines, texts)), type=pa.int64()),
                    pa.array(repeated),
                    pa.array(failed),
                    pa.array(kept),
                    pa.array(longest),
                    pa.array(spans, type=pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=names,
            )

    fields = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, longest_repeat bigint, repeat_spans array<struct<start: bigint, end: bigint>>"
    )
    names = [key, *(field.split()[0] for field in fields.split(", ")[:8]), "repeat_spans"]
    return rows.mapInArrow(score, f"`{key}` {rows.schema['_key'].dataType.simpleString()}, {fields}")
