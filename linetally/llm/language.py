"""Scores texts by a language model that mixes predictors of single bits.

A text is a sequence of lower-cased words and one end. Every token has a code of
ten bits, hashed from its letters, and the model predicts the code bit by bit.
One predictor knows how often each bit follows the bits before it; the others
know the same after the word before, the word before that, and the last short
word, which tells languages apart. One more learns from the text itself, which
repeats its own words. Their logits are combined by weights. Each bit
has weights of its own, picked by how much evidence the word before brings, and
learns online from every bit seen. A last stage refines the result: it adapts to
how often bits of each predicted probability really were set.

Words that share a code are told apart by their counts, which cover every word of
the texts learned from, however many. So the model gives the probability of whole
words. A word never seen counts as one unknown word of its code.

What is learned: word counts, which are joined to the texts' rarer words and of
which only a bounded list of frequent words is sent to every task; and the codes'
counts by context, a table of fixed size. The words of a text are predicted in
blocks that run side by side. A block knows the words before it, but weights start
afresh.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import text_bytes, text_slices
from linetally.operators.skew import salted_join
from linetally.session import materialize

CODE_BITS = 10
CODES = 1 << CODE_BITS
#: Leading bits of a code that tell contexts apart.
CONTEXT_BITS = 8
#: Kinds of context: the word before, the one before that, the last short word.
CONTEXTS = 3
SHORT = 3
SEED = 42
#: The end of a text; no word is empty.
END = b""
#: A word with a larger share of all tokens is frequent, so there are at most half a million.
FREQUENT = 2e-6


@dataclass(frozen=True)
class MixingSettings:
    """How bit predictors are combined.

    ``smoothing``: occurrences that the context-free prediction is worth in a context.
    ``evidence``: occurrences from which on other weights apply.
    ``start``: first weight of what a context adds to the context-free logit.
    ``rate``, ``own_rate``, ``refining_rate``: steps in which the weights, the text's own
    predictor and the last stage learn.
    ``block``: words predicted one after another.
    """

    smoothing: float = 20.0
    evidence: tuple[int, ...] = (100, 10_000)
    start: float = 0.6
    rate: float = 0.015
    own_rate: float = 0.1
    refining_rate: float = 0.02
    block: int = 1024


@dataclass
class Tokens:
    """The tokens of a slice of texts: numbers in ``words``, codes, and ``counts`` per text."""

    words: pa.Array
    numbers: np.ndarray
    codes: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray


def tokenize(texts: list[bytes]) -> Tokens:
    """All texts' words and ends with their codes, and the rows of the context table that apply to each."""
    split = [[*text.lower().split(), END] for text in texts]
    counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    encoded = pa.array(chain.from_iterable(split), type=pa.large_binary()).dictionary_encode()
    numbers, words = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary
    code_of = np.fromiter((xxhash.xxh64_intdigest(word, SEED) & (CODES - 1) for word in words.to_pylist()), dtype=np.int64, count=len(words))
    codes = code_of[numbers]
    place = np.arange(len(codes))
    starts = np.repeat(np.cumsum(counts) - counts, counts)
    short = (pc.binary_length(words).to_numpy(zero_copy_only=False) <= SHORT)[numbers]
    last_short = np.maximum.accumulate(np.where(short, place, -1))
    earlier = (place - 1, place - 2, np.concatenate(([-1], last_short[:-1])))
    # Before a text stands an end.
    end = xxhash.xxh64_intdigest(END, SEED) & (CODES - 1)
    seen = np.stack([np.where(at >= starts, codes[np.maximum(at, 0)], end) for at in earlier], axis=1)
    contexts = (seen >> (CODE_BITS - CONTEXT_BITS)) + (np.arange(CONTEXTS) << CONTEXT_BITS)
    return Tokens(words, numbers, codes, contexts, counts)


def _learn(rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``word`` and ``n``, the count of every token, and how often each code follows each context."""
    empty = [pa.array([], type) for type in (pa.string(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()))]
    names = ["word", "n", "context", "codes", "counts"]

    def batch_of(size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[name] if name in columns else pa.nulls(size, kind.type) for name, kind in zip(names, empty)], names=names)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CONTEXTS << CONTEXT_BITS) * CODES, dtype=np.int64)
        for batch in text_slices(batches, "_text"):
            tokens = tokenize(text_bytes(batch.column("_text")))
            yield batch_of(len(tokens.words), word=tokens.words.cast(pa.binary()).cast(pa.string()), n=pa.array(np.bincount(tokens.numbers, minlength=len(tokens.words))))
            table += np.bincount((tokens.contexts * CODES + tokens.codes[:, None]).ravel(), minlength=len(table))
        cells = np.flatnonzero(table)
        contexts, first = np.unique(cells // CODES, return_index=True)
        offsets = pa.array(np.append(first, len(cells)), pa.int32())
        codes = pa.ListArray.from_arrays(offsets, pa.array(cells % CODES, pa.int32()))
        yield batch_of(len(contexts), context=pa.array(contexts, pa.int32()), codes=codes, counts=pa.ListArray.from_arrays(offsets, pa.array(table[cells])))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CONTEXTS << CONTEXT_BITS, CODES), dtype=np.int64)
        for batch in batches:
            context = np.repeat(batch["context"].to_numpy(), pc.list_value_length(batch["codes"]).to_numpy())
            np.add.at(table, (context, batch["codes"].flatten().to_numpy()), batch["counts"].flatten().to_numpy())
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(table[used].tolist(), pa.list_(pa.int64()))], names=["context", "counts"])

    gathered = materialize(rows.mapInArrow(gather, "word string, n bigint, context int, codes array<int>, counts array<bigint>"))
    counts = materialize(gathered.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    merged = gathered.where("context is not null").select("context", "codes", "counts").repartition("context")
    table = np.zeros((CONTEXTS << CONTEXT_BITS, CODES), dtype=np.int64)
    for row in merged.mapInArrow(merge, "context int, counts array<bigint>").toLocalIterator():
        table[row["context"]] = row["counts"]
    return counts, table


class BitPredictors:
    """Logits of every bit of a code: free of context, and what each context adds."""

    def __init__(self, table: np.ndarray, settings: MixingSettings):
        # Node 1 is the first bit; nodes 2n and 2n + 1 follow a 0 and a 1 at node n.
        seen = np.concatenate((np.zeros_like(table), table), axis=1)
        for depth in range(CODE_BITS - 1, -1, -1):
            low, high = 1 << depth, 2 << depth
            seen[:, low:high] = seen[:, 2 * low : 2 * high : 2] + seen[:, 2 * low + 1 : 2 * high : 2]
        total, ones = seen[:, :CODES].astype(np.float64), seen[:, 1::2].astype(np.float64)
        ones[:, 0] = 0  # There is no node 0.
        first = slice(0, 1 << CONTEXT_BITS)
        free = (ones[first].sum(axis=0) + 0.5) / (total[first].sum(axis=0) + 1)
        inside = (ones + settings.smoothing * free) / (total + settings.smoothing)
        self.free = np.log(free / (1 - free)).astype(np.float32)
        self.added = (np.log(inside / (1 - inside)) - self.free).astype(np.float32)
        self.level = np.searchsorted(settings.evidence, total[first], side="right").astype(np.int8)


def code_log_probabilities(tokens: Tokens, predictors: BitPredictors, settings: MixingSettings) -> np.ndarray:
    """Per text, the natural logarithm of the probability of its codes."""
    blocks = -(-tokens.counts // settings.block)
    text = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = (np.cumsum(tokens.counts) - tokens.counts)[text] + number * settings.block
    size = np.minimum(tokens.counts[text] - number * settings.block, settings.block)
    order = np.argsort(-size, kind="stable")
    text, start, size = text[order], start[order], size[order]
    depth = np.arange(CODE_BITS)
    levels = len(settings.evidence) + 1
    predicted = CONTEXTS + 2
    weights = np.full((len(text) * CODE_BITS * levels, predicted), settings.start, dtype=np.float32)
    weights[:, [0, -1]] = 1
    own = np.zeros(len(text) * CODES, dtype=np.float32)
    own_weights = (np.arange(len(text))[:, None] * CODE_BITS + depth) * levels
    # The last stage holds a probability for each of 17 logits from -8 to 8, for every bit.
    cells = np.arange(-8, 9)
    refined = np.tile((1 / (1 + np.exp(-cells))).astype(np.float32), len(text) * CODE_BITS)
    own_cells = (np.arange(len(text))[:, None] * CODE_BITS + depth) * len(cells) + 8
    found = np.zeros(len(text))
    inputs = np.empty((len(text), CODE_BITS, predicted), dtype=np.float32)
    for step in range(int(size.max(initial=0))):
        running = int(np.searchsorted(-size, -step, side="left"))
        at = start[:running] + step
        code = tokens.codes[at][:, None]
        node, bit = (CODES | code) >> (CODE_BITS - depth), ((code >> (CODE_BITS - 1 - depth)) & 1).astype(np.float32)
        x = inputs[:running]
        x[..., 0] = predictors.free[node]
        for kind in range(CONTEXTS):
            x[..., kind + 1] = predictors.added[tokens.contexts[at, kind][:, None], node]
        mine = np.arange(running)[:, None] * CODES + node
        x[..., -1] = own[mine]
        chosen = own_weights[:running] + predictors.level[tokens.contexts[at, 0][:, None], node]
        weight = weights[chosen]
        logit = np.clip(np.einsum("bdk,bdk->bd", weight, x), -8, 8)
        mixed = 1 / (1 + np.exp(-logit))
        weights[chosen] = weight + (settings.rate * (bit - mixed))[..., None] * x
        own[mine] += settings.own_rate * (bit - mixed)
        cell = own_cells[:running] + np.rint(logit).astype(np.int64)
        adapted = refined[cell]
        # The refined cell shifts the prediction by as much as it has learned.
        final = np.clip(mixed + (adapted - 1 / (1 + np.exp(-np.rint(logit)))) / 2, 1e-4, 1 - 1e-4)
        refined[cell] = adapted + settings.refining_rate * (bit - mixed)
        found[:running] += np.log(np.abs(1 - bit - final)).sum(axis=1)
    return np.bincount(text, weights=found, minlength=len(tokens.counts))


def score_language(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", settings: MixingSettings | None = None) -> DataFrame:
    """How likely a language model finds every text of ``docs``, learned from the rows where ``learn`` holds.

    Returns the key, ``n_tokens``, ``n_known`` (tokens that occur in the texts learned
    from), ``train_tokens``, ``base_score`` (log10 probability by word counts alone,
    each plus one), ``score`` (the model's) and ``bits_per_byte`` of the text and its
    end. Words are runs of anything but ASCII white space; only A to Z are
    lower-cased. A null or empty text has just its end. Where ``learn`` is null the row
    is not learned from. Repeated rows each get a row and count each time; other
    columns are ignored; no rows give no rows.
    """
    settings = settings or MixingSettings()
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), learn.alias("_learn"))
    counts, table = _learn(rows.where("_learn").select("_text"))
    code = F.pmod(F.xxhash64("word"), F.lit(CODES))
    by_code = counts.groupBy(code.alias("code")).agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).toPandas()
    tokens_learned, words_learned = int(by_code["tokens"].sum()), int(by_code["words"].sum())
    mass = np.ones(CODES)
    mass[by_code["code"]] += by_code["tokens"] + by_code["words"]
    frequent = counts.where(F.col("n") > FREQUENT * tokens_learned).toArrow()
    known_words = frequent["word"].combine_chunks().cast(pa.binary()).cast(pa.large_binary())
    sent = docs.sparkSession.sparkContext.broadcast((known_words, frequent["n"].to_numpy(), BitPredictors(table, settings), np.log10(mass)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, word_counts, predictors, log_mass = sent.value
        for batch in text_slices(batches, "_text"):
            texts = text_bytes(batch.column("_text"))
            tokens = tokenize(texts)
            owner = np.repeat(np.arange(len(texts)), tokens.counts)
            found = pc.fill_null(pc.index_in(tokens.words, value_set=words), -1).to_numpy()
            count = np.where(found >= 0, np.append(word_counts, 0)[found], 0)
            known = np.bincount(owner, weights=(found >= 0)[tokens.numbers], minlength=len(texts))
            log_counts = np.bincount(owner, weights=np.log10(count + 1)[tokens.numbers], minlength=len(texts))
            log_codes = code_log_probabilities(tokens, predictors, settings) / np.log(10)
            log_codes -= np.bincount(owner, weights=log_mass[tokens.codes], minlength=len(texts))
            rare = (found < 0)[tokens.numbers]
            pairs, times = np.unique(owner[rare] * len(tokens.words) + tokens.numbers[rare], return_counts=True)
            offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(tokens.words))
            names = tokens.words.take(pa.array(pairs % len(tokens.words))).cast(pa.binary()).cast(pa.string())
            others = pa.StructArray.from_arrays([names, pa.array(times, pa.int64())], names=["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_key"),
                    pa.array(tokens.counts),
                    pa.array(known.astype(np.int64)),
                    pa.array(log_counts),
                    pa.array(log_codes),
                    pa.array([len(body) + 1 for body in texts], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), others),
                ],
                names=["_key", "n_tokens", "known", "log_counts", "log_codes", "bytes", "rare"],
            )

    schema = (
        f"_key {rows.schema['_key'].dataType.simpleString()}, n_tokens bigint, known bigint, log_counts double, "
        "log_codes double, bytes bigint, rare array<struct<word: string, times: bigint>>"
    )
    scored = materialize(rows.select("_key", "_text").mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()))
    met = salted_join(counts, scored.select("_row", F.inline("rare")), "word")
    rest = met.groupBy("_row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log"))
    whole = scored.drop("rare").join(rest, "_row", "left")
    log_counts = F.col("log_counts") + F.coalesce("more_log", F.lit(0.0))
    result = log_counts + F.col("log_codes")
    return whole.select(
        F.col("_key").alias(key),
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens_learned).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(tokens_learned + words_learned + 1))).alias("base_score"),
        result.alias("score"),
        (-result * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )
