"""Periodic runs against a search of every stretch and period."""

import hashlib
import re

import numpy as np

from linetally.llm.runs import run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """Every period's maximal stretches, the least period of each stretch kept."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_runs_match_a_search_of_all_periods(spark):
    random = np.random.default_rng(5)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "é\tb\n" * 4, "a b a b a b a b a c", "x " * 5000, "a\x00 a\x00 a\x00 a\x00 a\x00 a\x00"]
    texts += ["ab ab ab ab ab ab " * 2 + "c d " * 9 + "ab " * 7] * 3
    for size in (30, 60, 200):
        for letters in ("ab", "abc"):
            texts += [" ".join(random.choice(list(letters), size)) for _ in range(25)]
    for _ in range(40):
        period, before = int(random.integers(1, 30)), random.integers(0, 90, int(random.integers(0, 40)))
        cycle = np.tile(random.integers(0, 90, period), 9)[: int(random.integers(1, 9 * period + 1))]
        texts.append(" ".join(map(str, [*before, *cycle, *random.integers(0, 90, 5)])))
    rows = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id int, text string, runs int")
    found = run_digests(rows.repartition(3)).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(texts)))
    for row in found:
        words = WORD.findall(texts[row.doc_id] or "")
        runs = all_runs(words)
        longest = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert row.runs_sha256 == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed_sha256 == sha(" ".join(word for i, word in enumerate(words) if i not in dropped))
    assert run_digests(rows.limit(0)).count() == 0
