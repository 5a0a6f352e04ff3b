"""Recurring phrases and shared passages, against plain Python over small texts."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from conftest import line_table

from linetally.operators import passages, phrases
from linetally.operators.passages import reused_passages
from linetally.operators.phrases import frequent_phrases
from linetally.operators.skew import likely_matches


def phrases_by_counting(lines, least):
    counts = Counter()
    for tokens in map(str.split, lines):
        counts.update(tuple(tokens[i:j]) for i in range(len(tokens)) for j in range(i + 2, len(tokens) + 1))
    found = {phrase: n for phrase, n in counts.items() if n >= least}
    covered = {(part, n) for phrase, n in found.items() for part in (phrase[1:], phrase[:-1])}
    return sorted((" ".join(phrase), len(phrase), n) for phrase, n in found.items() if (phrase, n) not in covered)


def test_frequent_phrases_match_plain_counting(spark):
    random = Random(3)
    notice = " ".join(f"n{i}" for i in range(37))
    lines = ["", " ", "one", "a a a", "a  a a", *[f"{random.choice('xy')} {notice} {random.choice('xy')}" for _ in range(6)], *[notice] * 2]
    lines += [" ".join(random.choices("abcdE", k=random.randint(0, 12))) for _ in range(150)]
    for least in (2, 5, 20):
        found = frequent_phrases(line_table(spark, lines), least)
        assert sorted(map(tuple, found.collect())) == phrases_by_counting(lines, least)


def test_only_phrases_with_a_frequent_hash_are_counted_by_text(spark):
    tokens = phrases._Tokens(pa.RecordBatch.from_pydict({"text": ["a b x", "a b y"], "n_lines": [1, 1]}))
    [(n_tokens, places, hashes)] = phrases._longer(tokens, None, 16, 1, 2)
    assert (n_tokens, places.tolist()) == (2, [0, 1, 3, 4])
    counts = spark.createDataFrame([(hash, 1) for hash in hashes.tolist()], "hash bigint, n_lines bigint")
    assert places[phrases._marked(phrases._frequent_hashes(counts, 2, 16), hashes)].tolist() == [0, 3]


def test_bitmap_marks_the_frequent_hashes_and_no_others(spark):
    often = [0, 7, 8, 32767, 32768, 65535]
    counts = spark.createDataFrame([(hash, 2) for hash in often] + [(hash + 1, 1) for hash in often[:5]], "hash bigint, n_lines bigint")
    bitmap = phrases._frequent_hashes(counts, 2, 16)
    assert np.flatnonzero(phrases._marked(bitmap, np.arange(1 << 16))).tolist() == [0, 7, 8, 32767, 32768, 65535]


def test_hashes_are_added_up_before_they_are_shuffled():
    added = phrases._added_up(np.array([7, 3, 7, 9, 3, 7]), np.array([1, 20, 1, 1, 5, 2]))
    assert added.to_pydict() == {"hash": [3, 7, 9], "n_lines": [25, 4, 1]}


def test_equal_lines_are_counted_once(spark):
    lines = [f"line {i}" for i in range(300)] + ["", "again and again"] * 40 + ["twice"] * 2
    texts = spark.createDataFrame([(line,) for line in lines], "text string")
    assert sorted(map(tuple, phrases._distinct_lines(texts).collect())) == sorted(Counter(lines).items())


def test_no_lines_hold_no_phrases_or_passages(spark):
    lines = line_table(spark, ["", "one"])
    assert frequent_phrases(lines).count() == reused_passages(lines).count() == frequent_phrases(lines.limit(0)).count() == reused_passages(lines.limit(0)).count() == 0


def passages_by_marking(texts, least):
    tokens = {name: [(token, no) for no, line in enumerate(lines, 1) for token in line.split()] for name, lines in texts.items()}
    runs = {name: [tuple(t for t, _ in text[i : i + least]) for i in range(len(text) - least + 1)] for name, text in tokens.items()}
    rows = []
    for name, text in tokens.items():
        others = {run for other in texts if other != name for run in runs[other]}
        shared = {i + k for i, run in enumerate(runs[name]) if run in others for k in range(least)}
        for start in sorted(i for i in shared if i - 1 not in shared):
            end = start
            while end in shared:
                end += 1
            rows.append((name, start + 1, text[start][1], end - start, " ".join(t for t, _ in text[start:end])))
    return sorted(rows)


@pytest.mark.parametrize("block_size", [5, 16, 4096])
def test_shared_passages_match_plain_marking(spark, block_size):
    random = Random(5)
    notice = [f"n{i}" for i in range(60)]
    texts = {}
    for name in "abcdefg":
        words = random.choices("pqr", k=random.randint(0, 200)) + notice[random.randint(0, 9) :] + random.choices("pqr", k=40)
        lines = []
        while words:
            size = random.choice([0, 1, 3, 30])
            lines.append(" ".join(words[:size]))
            words = words[size:]
        texts[name] = lines
    # Neighbours in order of name that share their end and beginning, and repeats within one text only.
    texts["h"], texts["i"], texts["j"] = [" ".join(notice)], [" ".join(notice), "", "own"], ["s t u v w x y z " * 3]
    table = None
    for name, lines in texts.items():
        part = line_table(spark, lines, name)
        table = part if table is None else table.union(part)
    found = reused_passages(table, 8, block_size)
    assert sorted(map(tuple, found.collect())) == passages_by_marking(texts, 8)


def test_only_runs_that_texts_may_share_are_joined(spark, monkeypatch):
    joined = []

    def counting(small, big, key, join=passages.salted_join):
        joined.append(big.count())
        return join(small, big, key)

    monkeypatch.setattr(passages, "salted_join", counting)
    notice = " ".join(f"n{i}" for i in range(10))
    texts = [line_table(spark, [f"{' '.join(f'{name}{i}' for i in range(500))} {notice}"], name) for name in "ab"]
    assert sorted(map(tuple, reused_passages(texts[0].union(texts[1])).collect())) == [(name, 501, 1, 10, notice) for name in "ab"]
    # Ten tokens hold three runs of eight, and each text has one passage.
    assert joined == [6, 2]


def test_passages_of_texts_with_missing_values(spark):
    notice = " ".join(f"n{i}" for i in range(9))
    rows = [("a", None, "x y"), ("a", 1, None), ("a", 2, ""), ("a", 3, notice), (None, 1, notice), ("b", 5, f"z {notice}"), ("c", 1, f"{notice[:-1]}X")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    # A text without a name counts as another text, but has no row itself.
    assert sorted(map(tuple, reused_passages(lines).collect())) == [("a", 3, 3, 9, notice), ("b", 2, 5, 9, notice), ("c", 1, 1, 8, notice[:-3])]


def test_likely_matches_keep_every_match_and_few_other_rows(spark):
    big = spark.range(20000).selectExpr("if(id = 0, null, id) AS id", "id AS n")
    found = {row.n for row in likely_matches(big, spark.range(5000, 6000), "id").collect()}
    assert found >= set(range(5000, 6000)) and len(found) < 1100
    assert likely_matches(big, spark.range(0), "id").count() == 0
