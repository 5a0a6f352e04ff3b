"""The language model's counts against plain Python, and its probabilities against their laws."""

import math
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from linetally.llm.language import CODES, BitPredictors, MixingSettings, code_log_probabilities, score_language, tokenize

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lowered), ""]


def chained(random, words):
    """Text in which every word mostly decides the next."""
    at, out = 0, []
    for _ in range(words):
        at = (3 * at + 1) % 50 if random.random() < 0.9 else int(random.integers(50))
        out.append(f"w{at}")
    return " ".join(out)


def test_counts_and_held_out_scores(spark):
    random = np.random.default_rng(2)
    texts = [chained(random, 300) for _ in range(60)] + [None, "", " \n", "É Éa unseen W1\x0bw2", "x" * 50_000, "only here " * 3000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id int, text string, score string").repartition(3)
    learned = Counter(token for i, text, _ in rows + rows[:2] if i % 3 for token in tokens_of(text))
    total = sum(learned.values())
    found = score_language(docs, F.col("doc_id") % 3 != 0).collect()
    assert Counter(row.doc_id for row in found) == Counter(i for i, _, _ in rows + rows[:2])
    for row in found:
        tokens = tokens_of(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(token in learned for token in tokens), total)
        base = sum(math.log10((learned[token] + 1) / (total + len(learned) + 1)) for token in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert math.isclose(row.bits_per_byte, -row.score / math.log10(2) / (len((texts[row.doc_id] or "").encode()) + 1), rel_tol=1e-9)
        if row.doc_id < 60:
            assert row.score > 0.75 * row.base_score
    assert score_language(docs.limit(0), F.lit(True)).count() == 0
    assert {row.n_known for row in score_language(docs, F.lit(None).cast("boolean")).collect()} == {0}


def test_code_probabilities_sum_to_one():
    random = np.random.default_rng(4)
    settings = MixingSettings()
    table = random.integers(0, 300, (768, CODES)) * (random.random((768, CODES)) < 0.2)
    predictors = BitPredictors(table, settings)
    word_of = {}
    while len(word_of) < CODES:
        word = b"w%d" % random.integers(1 << 40)
        word_of.setdefault(xxhash.xxh64_intdigest(word, 42) % CODES, word)
    past = b"the cat sat on the mat and the cat slept "
    every = tokenize([past + word for word in word_of.values()])
    # Without its last token, a text is scored up to the word that varies.
    kept = np.ones(len(every.codes), dtype=bool)
    kept[np.cumsum(every.counts) - 1] = False
    every.codes, every.contexts, every.counts = every.codes[kept], every.contexts[kept], every.counts - 1
    before = tokenize([past])
    before.codes, before.contexts, before.counts = before.codes[:-1], before.contexts[:-1], before.counts - 1
    joint, earlier = (code_log_probabilities(tokens, predictors, settings) for tokens in (every, before))
    assert math.isclose(np.exp(joint - earlier[0]).sum(), 1, rel_tol=1e-3)
