"""Operators on document texts, against plain Python over small rows that the tests build."""

import hashlib
import os
import re
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linetally.llm.mixing import byte_tokens, sample_to_targets, topic
from linetally.llm.packing import Vocabulary, fill_windows, pack_documents, token_ids
from linetally.llm.queries import vocabulary
from linetally.llm.quality import isotonic, keep_good, score_quality
from linetally.llm.repetition import score_repetition
from linetally.llm.secrets import MASK, mask_secrets, scan_secrets, span_list
from linetally.llm.simhash import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id bigint, text string, source string, lang string, score string, spans int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdeilmnorst"), 5)) for _ in range(words))


def documents(spark, texts):
    """Rows with columns whose names also occur in results."""
    return spark.createDataFrame([(i, text, f"s{i % 5}", "en", "x", 0) for i, text in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "one", prose(1, 400), "é ü \x0b z", "ab " * 3000]


def repeated_words(text: str, width: int = 8) -> int:
    words, seen = WORD.findall(text), {}
    for at in range(len(words) - width + 1):
        seen.setdefault(tuple(words[at : at + width]), []).append(at)
    return len({at + i for places in seen.values() if len(places) > 1 for at in places for i in range(width)})


def test_repetition_matches_window_search(spark):
    passage = prose(2, 60)
    texts = [*ODD, f"{prose(3, 90)} {passage} {prose(4, 80)} {passage}", prose(5, 300) + "\n" + passage[:50] + "\n" + passage[:50], "#a $b"]
    rows = {row["doc_id"]: row for row in score_repetition(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        assert rows[i]["n_words"] == len(words)
        assert rows[i]["word_chars"] == sum(map(len, words))
        assert rows[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert rows[i]["n_repeat_words"] == repeated_words(text or "")
        assert rows[i]["base_failed"] == (len(words) < 20 or 100 * repeated_words(text or "") > 30 * len(words))
    assert rows[8]["longest_repeat"] == 60 and not rows[8]["kept"]
    assert [(s["start"], s["end"]) for s in rows[8]["repeat_spans"]] == [(90, 150), (230, 290)]
    assert rows[9]["n_dup_lines"] == 1 and rows[9]["kept"]


def test_repeats_shorter_than_the_limit_alone_are_no_repeats(spark):
    row = score_repetition(documents(spark, ["a b c d e x a b c d e y"])).first()
    assert (row.n_words, row.n_repeat_words, row.longest_repeat, row.repeat_spans) == (12, 0, 0, [])


def test_long_repeat_is_rejected_in_a_text_of_any_length(spark):
    passage, short = prose(7, 990), prose(8, 40)
    texts = [f"{prose(9, 9000)} {again} {prose(10, 9000)} {again}" for again in (passage, short)]
    rows = {row["doc_id"]: row for row in score_repetition(documents(spark, texts)).collect()}
    assert [(rows[i]["longest_repeat"], rows[i]["base_failed"], rows[i]["kept"]) for i in (0, 1)] == [(990, False, False), (40, False, True)]


def simhash(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = prose(6, 300).split()
    copies = [" ".join([*base[:at], "changed", *base[at + 1 :]]) for at in range(0, 300, 7)]
    texts = [*ODD, " ".join(base).upper(), *copies, *(prose(seed, 12) for seed in range(100, 160))]
    prints = [simhash(text or "") for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, left in enumerate(prints):
            group[a] = min(group[b] for b, right in enumerate(prints) if (left ^ right).bit_count() <= 4)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {row["doc_id"]: row["fingerprint"] % 2**64 for row in rows} == dict(enumerate(prints))
    assert {row["doc_id"]: row["component_id"] for row in rows} == dict(enumerate(group))
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(group))


def test_packing_is_gapless_and_whole(spark):
    texts = [*ODD, "x<|endoftext|>y", " " * 1_500_000 + "end", *(prose(seed, 40 + 37 * seed) for seed in range(60))]
    own = vocabulary(spark)
    rows = pack_documents(documents(spark, texts).repartition(2), own, capacity=256).collect()
    encoder = own.encoder()
    for i, text in enumerate(texts):
        pieces = sorted((row for row in rows if row["doc_id"] == i), key=lambda row: row["start"])
        assert b"".join(piece["ids"] for piece in pieces) == token_ids(encoder, text or "").tobytes()
        assert [piece["start"] for piece in pieces] == [sum(p["length"] for p in pieces[:at]) for at in range(len(pieces))]
        assert all(piece["doc_tokens"] == sum(p["length"] for p in pieces) for piece in pieces)
    sequences = {}
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.97 * 256 * len(sequences)


def test_long_white_space_gets_the_ids_of_the_splitting_pattern(spark):
    encoder = vocabulary(spark).encoder()
    endless = " \xa0" * 600_000
    assert encoder.decode(token_ids(encoder, endless)[:-1].tolist()) == endless
    texts = [f"a{space * 12000}{end}" for space in ("\u3000", " \xa0", "\x85\u2003", "\n") for end in ("", "b", " b", "\xa0!")]

    class Shallow:
        """An encoder whose pattern fails on long white space."""

        _encode_single_piece = encoder._encode_single_piece

        def encode_to_numpy(self, text, **options):
            if len(text) > 5000:
                raise ValueError
            return encoder.encode_to_numpy(text, **options)

    for text in texts:
        assert token_ids(Shallow(), text).tolist() == token_ids(encoder, text).tolist()


def test_quality_is_learned_and_calibrated(spark):
    # Made up: shouted lines stand for bad documents.
    texts = [prose(seed, 50 + seed % 90) if seed % 3 else (prose(seed, 40).upper() + "!! ") * 3 for seed in range(400)] + ODD
    docs = documents(spark, texts)
    labels = [(i, int(i % 3 > 0)) for i in range(0, 400, 2)] + [(0, None), (None, 1), (9999, 1), (1, 7)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    scores = {row["doc_id"]: row["score"] for row in score_quality(docs, labels).collect()}
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(1, 400, 2)]) > 0.98
    kept = keep_good(docs, labels)
    assert kept.schema == docs.schema
    assert {row["doc_id"] for row in kept.collect()} == {i for i, score in scores.items() if score >= 0.5}
    assert {row["score"] for row in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_isotonic_pools_violators():
    assert isotonic(np.array([0.0, 1.0, 0.0, 1.0]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == [0, 0.25, 0.25, 1]


# All credentials below are made up for the tests.
def test_secrets_match_regular_expressions(spark):
    key = "Zk3" + "9aQ7xLmW2bT5" * 2
    texts = [
        *ODD,
        'é password: "hunter22" API_KEY=abc secret=token: abcdefgh',
        "AKIA" + "B7" * 8 + " deadbeef" * 4 + " " + "0f" * 14,
        *[f"example {key} here {prose(seed, 20)}" for seed in range(70, 75)],
        f"only mine {key[::-1]} x",
        "token=" + "ab12" * 6,
    ]
    rows = {row["doc_id"]: row for row in scan_secrets(documents(spark, texts)).withColumn("listed", span_list(F.col("spans"))).collect()}
    assert len(rows) == len(texts)
    kinds = [
        (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 2, 6, "assign"),
        (re.compile("AKIA[A-Z0-9]+"), 0, 20, "access"),
        (re.compile("[0-9a-f]+"), 0, 24, "hex"),
    ]
    for i, text in enumerate(texts):
        found = [(m.start(), rank, m.end(), name) for rank, (p, group, least, name) in enumerate(kinds) for m in p.finditer(text or "") if len(m[group]) >= least]
        expected = ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))
        if f"only mine {key[::-1]} x" == text:
            expected = f"opaque:10:{10 + len(key)}"
        assert rows[i]["listed"] == expected
    docs = documents(spark, texts)
    masked = mask_secrets(docs.union(docs.limit(9)))
    assert masked.columns == docs.columns and masked.count() == len(texts) + 9
    texts_after = {row["doc_id"]: row["text"] for row in masked.collect()}
    assert texts_after[5] == texts[5] and texts_after[0] is None
    assert texts_after[8] == f'é {MASK}" API_KEY=abc secret=token: abcdefgh'
    assert texts_after[len(texts) - 1] == MASK
    assert hashlib.sha256(texts_after[10].encode()).digest() == hashlib.sha256(texts[10].encode()).digest()


def test_thousands_of_secrets_in_one_text(spark):
    # Made-up keys.
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(5000)]
    docs = documents(spark, ["é " + " ".join(keys) + " end"])
    assert scan_secrets(docs).select(span_list(F.col("spans"))).first()[0] == ",".join(f"hex:{2 + 33 * i}:{34 + 33 * i}" for i in range(5000))
    assert mask_secrets(docs).first()["text"] == "é " + " ".join([MASK] * 5000) + " end"


def test_links_paths_and_slugs_are_no_secrets(spark):
    clean = [
        "see https://www.example.com/en/some-article-2024 and https://www.youtube.com/embed/dQw4w9WgXcQ",
        "edit src/main/utils/parser2 or lib/getHttpResponseCode200Ok",
        "state-of-the-art-results-in-2023, doi.org/10.1038/nature/s41586-020-2649-2",
        "uploads/550e8400-e29b-41d4-a716-446655440000/IMG_20240102_123456",
    ]
    keys = [
        "Zk39aQ7xLmW2bT5u8RfY",
        "q7Rk/2LmX9v+Tb4Wz8Ns1Yc6/Hd3Jf5Gp0KuVaEi",
        "services/T01/B02/x8Kq2Lw9Zr4Tn6Vb1Ym3",
        "ghp_abcdefghijklmnopqrstuvwxyzabcdefghi1",
        "JBSW4Y3DPE2HPK3PXP5QZ7RT",
    ]
    texts = [*clean, *(f"use {key} now" for key in keys)]
    docs = documents(spark, texts)
    assert [row["text"] for row in mask_secrets(docs).orderBy("doc_id").collect()] == [*clean, *[f"use {MASK} now"] * len(keys)]


def test_copied_texts_hide_no_secret_and_one_owner_can_copy_an_example(spark):
    live, example = "Zk39aQ7xLmW2bT5u8RfY", "x8Kq2Lw9Zr4Tn6Vb1Ym3"
    copy = f"{prose(80, 60)} {live} {prose(81, 60)}"
    texts = [*[copy] * 9, *(f"{prose(seed, 30)} set {example} here" for seed in range(100, 130))]
    rows = [(i, text, "s0" if i >= 9 else f"s{i}", "en", "x", 0) for i, text in enumerate(texts)]
    found = scan_secrets(spark.createDataFrame(rows, SCHEMA)).select("doc_id", span_list(F.col("spans")).alias("listed")).collect()
    start = copy.index(live)
    assert {row["doc_id"]: row["listed"] for row in found} == {i: f"opaque:{start}:{start + 20}" if i < 9 else "" for i in range(len(texts))}


def test_mixing_meets_targets(spark):
    rows = [(i, "x" * 40, f"s{min(i % 10, 3)}" if i % 50 else None, ("en", "fr")[i % 3 == 0], "x", 0) for i in range(20000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("probability", F.lit(9))
    targets = spark.createDataFrame(
        [("source", "s0", 0.2), ("source", "s1", 0.2), ("source", "s2", 0.2), ("source", "s3", 0.39), ("source", None, 0.01), ("lang", "en", 0.5), ("lang", "fr", 0.5)],
        "margin string, value string, share double",
    )
    margins = {"source": F.col("source"), "lang": F.col("lang")}
    drawn = sample_to_targets(docs, margins, byte_tokens(F.col("text")), fraction=0.3, targets=targets)
    assert set(drawn.columns) == {*docs.columns, "unmet"}
    found = drawn.toPandas()
    assert len(found) == pytest.approx(6000, rel=0.05)
    shares = found.source.fillna("none").value_counts(normalize=True)
    assert shares["s0"] == pytest.approx(0.2, abs=0.02) and shares["s3"] == pytest.approx(0.39, abs=0.02)
    assert (found.lang == "fr").mean() == pytest.approx(0.5, abs=0.02)
    assert documents(spark, ["licensed under", "a@b", None]).select(topic(F.col("text"))).collect()[2][0] == "prose"


def test_mixing_draws_all_tokens_asked_or_says_so(spark):
    # Equal shares are out of reach for the two small sources, so the large ones give more.
    rows = [(i, "x" * 40, "small" if i < 200 else "tiny" if i < 250 else f"s{i % 2}", ("en", "fr")[i % 3 == 0], "x", 0) for i in range(20000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    margins = {"source": F.col("source"), "lang": F.col("lang")}
    found = sample_to_targets(docs, margins, byte_tokens(F.col("text")), fraction=0.5, power=0.0).toPandas()
    assert len(found) == pytest.approx(10000, rel=0.03) and abs(found.unmet[0]) < 0.02
    assert (found.source == "s0").mean() == pytest.approx((found.source == "s1").mean(), abs=0.02)
    # All French texts are a third of the table.
    targets = spark.createDataFrame([("lang", "fr", 1.0)], "margin string, value string, share double")
    found = sample_to_targets(docs, {"lang": F.col("lang")}, byte_tokens(F.col("text")), fraction=0.5, targets=targets).toPandas()
    assert set(found.lang) == {"fr"} and found.unmet[0] == pytest.approx(1 / 3, abs=0.01)


def test_only_few_texts_that_fit_are_cut(spark):
    lengths = Random(7).choices(range(5, 1000), k=3000)
    for sizes in (lengths[:190], [700] * 140, [1024] * 5, [1], [513] * 190):
        pieces, windows = fill_windows(sizes, 1024)
        whole = {text: [] for text in range(len(sizes))}
        for (text, start, length), _ in zip(pieces, windows, strict=True):
            whole[text].append((start, length))
        for text, parts in whole.items():
            ends = [0, *(start + length for start, length in sorted(parts))]
            assert [start for start, _ in sorted(parts)] == ends[:-1] and ends[-1] == sizes[text]
        totals = np.bincount(windows, weights=[length for _, _, length in pieces])
        assert totals.max() <= 1024 and len(totals) <= -(-sum(sizes) // 1024) + 1
        if sizes == lengths[:190]:
            assert sum(len(parts) > 1 for parts in whole.values()) < 60


def test_ids_match_the_tokenizer_of_the_same_file(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, encoder = Tokenizer.from_file(path), Vocabulary(spark, path).encoder()
    for text in ["", "Élan vital, naïve café's 12345", " \n\n  a\tb ", "日本語 🙂 <|endoftext|> x", prose(3, 400)]:
        assert token_ids(encoder, text).tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0]


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    results = [
        score_repetition(docs),
        near_duplicates(docs),
        drop_near_duplicates(docs),
        pack_documents(docs, vocabulary(spark)),
        score_quality(docs, labels),
        keep_good(docs, labels),
        scan_secrets(docs),
        mask_secrets(docs),
        sample_to_targets(docs, {"lang": F.col("lang")}, byte_tokens(F.col("text"))),
    ]
    assert [result.count() for result in results] == [0] * len(results)
