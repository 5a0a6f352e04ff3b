"""Finds runs: stretches of text that say the same few words over and over.

A run of period q is a stretch in which words q apart are identical. Its last
square, two equal halves of q words, is followed by a word that breaks the
period. So the suffixes at the two halves share exactly q words, and in the
suffix array they lie in one interval of common prefix length q, under
different children. It is enough to take the suffixes of the smaller child and
to look up whether the one q words on, or q words back, lies in the other child.
All such squares are found by about n log n lookups, without building a tree.

Each square found is then rotated left as far as the words allow, which gives
the start of its run; squares of one stretch are merged under the least period.

All texts of a slice share one suffix array, built with numpy. A text is never
split over slices and no rows move between tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import encode_words, text_bytes, text_slices
from linetally.llm.repetition import doubled_ranks

#: Suffixes looked up at once, which bounds memory.
LOOKUPS = 4 << 20


@dataclass(frozen=True)
class RunLimits:
    """A run has ``repeats`` periods or more, two at least, and ``words`` words or more."""

    repeats: int = 4
    words: int = 6


def common_prefix(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``left`` and ``right`` share."""
    common = np.zeros(len(left), dtype=np.int64)
    for power in range(len(levels) - 1, -1, -1):
        common += (levels[power][left + common] == levels[power][right + common]).astype(np.int64) << power
    return common


class Minima:
    """A tree of minima over ``values``, to find the nearest smaller value in logarithmic time."""

    def __init__(self, values: np.ndarray):
        self.leaves = 1 << (len(values) - 1).bit_length()
        self.tree = np.full(2 * self.leaves, -1, dtype=np.int32)
        self.tree[self.leaves : self.leaves + len(values)] = values
        level = self.leaves
        while level > 1:
            self.tree[level // 2 : level] = np.minimum(self.tree[level : 2 * level : 2], self.tree[level + 1 : 2 * level : 2])
            level //= 2

    def nearest_below(self, at: np.ndarray, bound: np.ndarray, before: bool) -> np.ndarray:
        """The nearest index on one side of each of ``at`` whose value is under ``bound``; there must be one."""
        node = at + self.leaves
        active = np.arange(len(at))
        while active.size:
            current = node[active]
            hit = ((current & 1) == before) & (self.tree[current ^ 1] < bound[active])
            node[active] = np.where(hit, current ^ 1, current >> 1)
            active = active[~hit]
        active = np.flatnonzero(node < self.leaves)
        while active.size:
            near = 2 * node[active] + before
            node[active] = np.where(self.tree[near] < bound[active], near, near ^ 1)
            active = active[node[active] < self.leaves]
        return node - self.leaves


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose next word breaks its period."""
    place = levels[-1].astype(np.int64)
    size = len(place)
    suffixes = np.empty(size, dtype=np.int64)
    suffixes[place] = np.arange(size)
    # The prefix shared with the suffix before; nothing at both ends.
    shared = np.full(size + 1, -1, dtype=np.int64)
    shared[1:size] = common_prefix(levels, suffixes[:-1], suffixes[1:])
    inner = np.flatnonzero(shared > 0)
    depth = shared[inner]
    minima = Minima(shared)
    first = minima.nearest_below(inner, depth, True)
    last = minima.nearest_below(inner, depth + 1, False)
    # The suffixes from first to inner and from inner to last share exactly ``depth`` words.
    left_smaller = inner - first <= last - inner
    start, stop = np.where(left_smaller, first, inner), np.where(left_smaller, inner, last)
    other, other_stop = np.where(left_smaller, inner, first), np.where(left_smaller, last, inner)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    ends = np.cumsum(stop - start)
    done = 0
    while done < len(inner):
        reached = ends[done - 1] if done else 0
        upto = max(done + 1, int(np.searchsorted(ends, reached + LOOKUPS, side="right")))
        sizes = (stop - start)[done:upto]
        interval = np.repeat(np.arange(done, upto), sizes)
        offset = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        suffix, half = suffixes[start[interval] + offset], depth[interval]
        for square, partner in ((suffix, suffix + half), (suffix - half, suffix - half)):
            inside = (partner >= 0) & (partner < size)
            at = place[np.where(inside, partner, 0)]
            hit = inside & (at >= other[interval]) & (at < other_stop[interval])
            found.append((square[hit], half[hit]))
        done = upto
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate([square for square, _ in found]), np.concatenate([half for _, half in found])


def find_text_runs(words: np.ndarray, counts: np.ndarray, limits: RunLimits) -> tuple[np.ndarray, ...]:
    """Text, start, end and period of all runs, by text, start and period.

    ``words`` numbers the words of all texts one after another, ``counts`` of each.
    """
    nothing = (np.empty(0, dtype=np.int64),) * 4
    if not len(words):
        return nothing
    # Every text gets its own symbols and an end that occurs nowhere else.
    owner = np.repeat(np.arange(len(counts)), counts + 1)
    starts = np.cumsum(counts + 1) - (counts + 1)
    vocabulary = int(words.max()) + 2
    symbols = np.full(len(owner), vocabulary - 1, dtype=np.int64)
    inside = np.ones(len(owner), dtype=bool)
    inside[starts + counts] = False
    symbols[inside] = words
    levels = doubled_ranks(symbols + owner * vocabulary)
    square, period = branching_squares(levels)
    end = square + 2 * period
    # A long enough run holds its first ``repeats`` periods before that end.
    early = end - limits.repeats * period
    possible = early >= starts[owner[square]]
    square, period, end, early = square[possible], period[possible], end[possible], early[possible]
    whole = common_prefix(levels, early, early + period) >= end - early - period
    period, end, late = period[whole], end[whole], early[whole]
    # Rotate left: the least start from which the period holds up to the end.
    low = starts[owner[late]]
    while (low < late).any():
        middle = (low + late) // 2
        holds = common_prefix(levels, middle, middle + period) >= end - middle - period
        late, low = np.where(holds, middle, late), np.where(holds, low, np.minimum(middle + 1, late))
    order = np.lexsort((period, end, late))
    late, end, period = late[order], end[order], period[order]
    fresh = np.ones(len(late), dtype=bool)
    fresh[1:] = (late[1:] != late[:-1]) | (end[1:] != end[:-1])
    fresh &= end - late >= limits.words
    late, end, period = late[fresh], end[fresh], period[fresh]
    order = np.lexsort((period, late))
    late, end, period = late[order], end[order], period[order]
    text = owner[late]
    return text, late - starts[text], end - starts[text], period


def collapse(words: list[bytes], runs: Iterable[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run cut down to its first period."""
    kept = np.ones(len(words), dtype=bool)
    for start, end, period in runs:
        kept[start + period : end] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", limits: RunLimits | None = None) -> DataFrame:
    """The runs of every row of ``docs``, and its text with each run cut to one period.

    Returns the key, ``runs`` (structs of ``start``, ``length`` and ``period`` in words,
    by start, then period) and ``collapsed``, the words left, joined by single
    spaces. Words are runs of anything but ASCII white space and compare by their
    bytes. A null or empty text has no runs and an empty ``collapsed``. Repeated rows
    each get a row; other columns are ignored; no rows give no rows.
    """
    limits = limits or RunLimits()
    rows = docs.select(docs[key].alias("_key"), docs[text].alias("_text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            texts = text_bytes(batch.column("_text"))
            found: dict[int, list[tuple[int, int, int]]] = {}
            for owner, *run in zip(*(column.tolist() for column in find_text_runs(*encode_words(texts), limits))):
                found.setdefault(owner, []).append(tuple(run))
            runs = [[{"start": s, "length": e - s, "period": p} for s, e, p in found.get(i, ())] for i in range(len(texts))]
            left = pa.array([collapse(body.split(), found.get(i, ())) for i, body in enumerate(texts)], type=pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(runs, type=run_type), left.cast(pa.string())], names=[key, "runs", "collapsed"])

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    schema = f"`{key}` {rows.schema['_key'].dataType.simpleString()}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return rows.mapInArrow(find, schema)


def _run_line(run: Column) -> Column:
    return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: how many runs it has, the longest of them, and digests of all runs and of what is left.

    The longest run is the first of greatest length; a text without runs has nulls for it.
    """
    found = collapse_runs(docs, key, text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("_longest", longest).select(
        key,
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        "_longest.length",
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", _run_line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
