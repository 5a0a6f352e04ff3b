"""Packs tokenized texts into sequences of fixed length with little padding.

Texts longer than a sequence fill whole sequences first. What is left is dealt to
windows by multiway Karmarkar-Karp differencing: partial partitions are merged in
order of their imbalance, the fullest window of one with the emptiest of the other.
The windows come out nearly equal, so as many as the tokens need are usually
enough, and most texts stay whole. Where windows exceed the capacity, a few texts are
cut, and the count of windows rises if that is not enough.

Each task packs what it has tokenized, in groups of a fixed number of tokens.
No tokens are shuffled, and an input of any size or skew packs alike.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import text_slices

#: How the vocabulary's byte pairs expect texts to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Longer white space can exceed the stack of the splitting pattern. These are the characters that its ``\s`` matches.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Id that ends every text.
END = 0
#: Windows dealt at a time. Merging costs grow with it, padding shrinks with it.
WINDOWS = 96
#: Times that pieces are halved before the count of windows rises.
MOST_HALVINGS = 4


@cache
def encoder_of(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a vocabulary; each process builds it once."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens=SPECIAL)


def ranks_of_json(tokenizer: bytes) -> bytes:
    """The vocabulary of a byte-level JSON tokenizer as lines of base64 token and rank.

    Its tokens write each byte as a character: printable ones of Latin-1 as themselves,
    the others, in order, as the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(byte): byte for byte in printable}
    byte_of |= {chr(0x100 + i): byte for i, byte in enumerate(sorted(set(range(0x100)) - set(printable)))}
    content = json.loads(tokenizer)
    special = {token["content"] for token in content["added_tokens"]}
    pairs = [(rank, bytes(byte_of[c] for c in token)) for token, rank in content["model"]["vocab"].items() if token not in special]
    return b"\n".join(base64.b64encode(token) + b" %d" % rank for rank, token in sorted(pairs))


class Vocabulary:
    """Byte pairs from a JSON tokenizer or a file of ranks, which only the session's driver has to reach."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self._ranks = spark.sparkContext.broadcast(ranks_of_json(content) if path.endswith(".json") else content)

    def encoder(self) -> tiktoken.Encoding:
        return encoder_of(self._ranks.value)


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text, ending in ``END``."""
    try:
        parts = [encoder.encode_to_numpy(text, allowed_special="all")]
    except ValueError:
        parts, start = [], 0
        for space in LONG_SPACE.finditer(text):
            # The last white space before a word belongs to what follows.
            end = space.end() - (space.end() < len(text))
            parts.append(encoder.encode_to_numpy(text[start : space.start()], allowed_special="all"))
            parts.append(np.array(encoder._encode_single_piece(text[space.start() : end]), dtype=np.uint32))
            start = end
        parts.append(encoder.encode_to_numpy(text[start:], allowed_special="all"))
    return np.concatenate([*parts, [END]]).astype("<u4")


def deal(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each piece, with nearly equal totals, by multiway differencing.

    A partial partition holds its window totals, fullest first, and the pieces of
    each window as a chain. Merging adds the totals in opposite order.
    """
    pieces = len(sizes)
    after = np.full(pieces + 1, pieces)
    nobody = np.full(windows, pieces)
    order = count()
    partitions = []
    for piece, size in enumerate(sizes):
        totals, heads = np.zeros(windows, dtype=np.int64), nobody.copy()
        totals[0], heads[0] = size, piece
        partitions.append((-int(size), next(order), totals, heads, heads))
    heapify(partitions)
    while len(partitions) > 1:
        _, _, totals, heads, tails = heappop(partitions)
        _, _, other, other_heads, other_tails = heappop(partitions)
        totals, other_heads, other_tails = totals + other[::-1], other_heads[::-1], other_tails[::-1]
        joined = (tails < pieces) & (other_heads < pieces)
        after[tails[joined]] = other_heads[joined]
        heads = np.where(heads < pieces, heads, other_heads)
        tails = np.where(other_tails < pieces, other_tails, tails)
        fullest = np.argsort(-totals, kind="stable")
        totals = totals[fullest]
        heappush(partitions, (int(totals[-1] - totals[0]), next(order), totals, heads[fullest], tails[fullest]))
    window = np.zeros(pieces, dtype=np.int64)
    at, number = partitions[0][3], np.arange(windows)
    while (here := at < pieces).any():
        at, number = at[here], number[here]
        window[at] = number
        at = after[at]
    return window


def fill_windows(sizes: Sequence[int], capacity: int) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Pieces (text, start, length) of texts of at most ``capacity`` tokens, and the window of each.

    Whole texts are dealt first. Where a window exceeds the capacity by more than a
    sixteenth, its largest piece is halved and all are dealt again; if that does not
    help, the count of windows rises. A smaller excess is cut off and fills free places.
    """
    pieces = [(text, 0, size) for text, size in enumerate(sizes)]
    windows, halvings = -(-sum(sizes) // capacity), 0
    while True:
        lengths = np.array([length for _, _, length in pieces])
        window = deal(lengths, windows).tolist()
        excess = (np.bincount(window, weights=lengths, minlength=windows) - capacity).astype(np.int64).tolist()
        # Later entries win, so each full window keeps its largest piece.
        largest = {window[piece]: piece for piece in np.argsort(lengths, kind="stable").tolist() if excess[window[piece]] > 0}
        beyond = [piece for at, piece in largest.items() if 16 * excess[at] > capacity]
        if not beyond:
            break
        if halvings == MOST_HALVINGS:
            windows, halvings = windows + 1, 0
            continue
        halvings += 1
        for piece in beyond:
            text, start, length = pieces[piece]
            pieces[piece] = text, start, length // 2
            pieces.append((text, start + length // 2, length - length // 2))
    free = [at for at in range(windows) if excess[at] < 0]
    for at, piece in largest.items():
        text, start, length = pieces[piece]
        pieces[piece] = text, start, length - excess[at]
        start += length - excess[at]
        while excess[at]:
            moved = min(excess[at], -excess[free[-1]])
            pieces.append((text, start, moved))
            window.append(free[-1])
            start, excess[at], excess[free[-1]] = start + moved, excess[at] - moved, excess[free[-1]] + moved
            if not excess[free[-1]]:
                free.pop()
    return pieces, window


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", capacity: int = 1024) -> DataFrame:
    """Every text as pieces of sequences of at most ``capacity`` tokens.

    Returns a row for each piece: the key, ``start`` (the text's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the
    id 0 that ends each text), ``sequence_id`` and ``offset``, without gaps from 0.
    A null or empty text is that single id. Repeated rows are packed each; other
    columns are ignored; no rows give no rows.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        sequence = count(TaskContext.get().partitionId() << 40)
        done: list[tuple] = []
        waiting: list[tuple] = []
        held = 0

        def ready() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(values, type=kind) for values, kind in zip(columns, kinds)], names=names)

        def deal_waiting() -> None:
            pieces, windows = fill_windows([len(ids) for _, _, ids, _ in waiting], capacity)
            # Numbers without gaps, also where a window stays empty.
            numbers = {at: next(sequence) for at in sorted(set(windows))}
            filled = dict.fromkeys(numbers, 0)
            for (text, start, length), at in zip(pieces, windows):
                name, before, ids, tokens = waiting[text]
                done.append((name, before + start, length, ids[start : start + length].tobytes(), tokens, numbers[at], filled[at]))
                filled[at] += length
            waiting.clear()

        for batch in text_slices(batches, "_text"):
            for name, each in zip(batch.column("_key").to_pylist(), batch.column("_text").to_pylist()):
                ids = token_ids(encoder, each or "")
                rest = len(ids) - len(ids) % capacity
                for start in range(0, rest, capacity):
                    done.append((name, start, capacity, ids[start : start + capacity].tobytes(), len(ids), next(sequence), 0))
                if rest < len(ids):
                    waiting.append((name, rest, ids[rest:].copy(), len(ids)))
                    held += len(ids) - rest
                if held >= WINDOWS * capacity:
                    deal_waiting()
                    held = 0
                if len(done) >= 4096:
                    yield ready()
        if waiting:
            deal_waiting()
        if done:
            yield ready()

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    long = pa.int64()
    kinds = [None, long, long, pa.binary(), long, long, long]
    return rows.mapInArrow(
        pack,
        f"`{key}` {rows.schema['_key'].dataType.simpleString()}, start bigint, length bigint, ids binary, "
        "doc_tokens bigint, sequence_id bigint, offset bigint",
    )
