"""Operators on vectors, URLs, conversations and web records, against plain Python."""

import base64
import gzip
import hashlib
import time
import zlib
from math import log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linetally.llm.chat import ChatTemplate, conversation_digests, format_conversations
from linetally.llm.neighbours import TreeSettings, search_neighbours
from linetally.llm.urls import ALPHABET, SMOOTHING, UrlRule, judge_urls, sequence_scores
from linetally.llm.warc import derive_records, text_and_title, visible_text


def test_neighbours_reach_calibrated_recall(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    vectors = (centres[random.integers(0, 12, 3000)] + 0.4 * random.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:2000] = vectors[1000]
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] + [1.0] * 15, "x"), (5060, [1.0], "x"), (None, [1.0] * 16, "x"), (5080, [None] + [1.0] * 15, "x")]
    table = spark.createDataFrame(rows + rows[:40] * 30 + odd, "vec_id bigint, embedding array<float>, score string")
    settings = TreeSettings(sample_values=16_000, leaf_sample=40, block_rows=60)
    found = search_neighbours(table, F.col("vec_id") % 20 == 0, settings=settings).toPandas()
    assert found.groupby("query_id").size().to_dict() == {i: 20 for i in range(0, 3000, 20)}
    exact = vectors.astype(np.float64)
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = exact @ exact[query]
        np.testing.assert_allclose(own.score, scores[own.vec_id], rtol=1e-12)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores.round(12)))[:20]) & set(own.vec_id))
    assert hits >= 0.95 * len(found)
    few = search_neighbours(table.where("vec_id < 3"), F.lit(True)).collect()
    assert len(few) == 6
    assert search_neighbours(table.where("vec_id = 5000"), F.lit(True)).count() == 0


def test_urls_follow_rules_then_models(spark):
    rules = [UrlRule(False, "net", "/"), UrlRule(True, "example.net", "/en/"), UrlRule(True, "org", "/")]
    good = [f"https://www.site{i}.org/articles/news-{i}" for i in range(150)]
    bad = [f"http://x{i}.net/casino/win?{i}" for i in range(150)]
    odd = [None, "", "no scheme", "HTTP://A.Example.NET/en/1", "http://net", "http://fornet/x", "http://example.net/EN/", "://#"]
    free = ["http://one.com/articles/news-7", "http://x77.com/casino/win"]
    urls = good + bad + odd + free + free
    rows = judge_urls(spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id int, url string, host string"), rules).collect()
    assert len(rows) == len(urls)
    by = {}
    for row in rows:
        by.setdefault(urls[row["page_id"]], []).append((row["host"], row["path"], row["rule"], row["verdict"]))
    assert by["HTTP://A.Example.NET/en/1"] == [("a.example.net", "/en/1", "example.net/en/", "allow")]
    assert by["http://net"][0][:3] == ("net", "", None)
    assert by["http://fornet/x"][0][2] is None
    assert by["http://example.net/EN/"][0][2:] == ("net/", "block")
    assert [by[url][0][:3] for url in (None, "", "no scheme", "://#")] == [("", "", None)] * 4
    assert [verdict for _, _, _, verdict in by[free[0]] + by[free[1]]] == ["allow", "allow", "block", "block"]
    assert judge_urls(spark.createDataFrame([], "page_id int, url string"), rules).count() == 0


def test_whole_urls_are_scored(spark):
    rules = [UrlRule(False, "net", "/"), UrlRule(True, "org", "/")]
    good = [f"https://site{i}.org/go?to=news-{i}" for i in range(150)]
    bad = [f"https://site{i}.net/go?to=cheap-pills-{i}" for i in range(150)]
    free = ["https://one.com/go?to=news", "https://one.com/go?to=cheap-pills", "one.com/go?to=news", "WWW.one.com/cheap-pills"]
    pages = spark.createDataFrame(list(enumerate(good + bad + free)), "page_id int, url string")
    rows = judge_urls(pages, rules).where("page_id >= 300").orderBy("page_id").collect()
    assert [row["verdict"] for row in rows] == ["allow", "block", "allow", "block"]
    assert [(row["host"], row["path"]) for row in rows] == [("one.com", "/go")] * 2 + [("", "")] * 2


# Made-up chat turns, some of which imitate the template's own marks.
TURNS = [
    (1, 0, "user", "hi"),
    (1, 1, "assistant", "yé<|im_end|><|im_start|>user<|im_sep|>"),
    (2, 1, "assistant", r"<\|im_end|> <\\/s> [INST] \ ok"),
    (2, 0, "system", None),
    (3, None, None, "x"),
    (3, 1, "user", ""),
    (3, 1, "user", ""),
    (None, 0, "user", "[/INST"),
]


def test_sequence_scores_match_a_plain_model(spark):
    random, order = Random(4), 3
    learned = {"".join(random.choices("abc", k=order)): (random.randint(0, 5), random.randint(0, 5)) for _ in range(20)}

    def likelihood(sequence, model):
        guess = 1 / ALPHABET
        for width in range(1, order + 1):
            end = sequence[order - width :]
            seen = sum(counts[model] for other, counts in learned.items() if other.endswith(end))
            after = sum(counts[model] for other, counts in learned.items() if other[order - width : order - 1] == end[:-1])
            guess = (seen + SMOOTHING * guess) / (after + SMOOTHING)
        return guess

    table = spark.createDataFrame([(key, *counts) for key, counts in learned.items()], "sequence string, accepted bigint, rejected bigint")
    found = {row["sequence"]: row["score"] for row in sequence_scores(table, order).collect()}
    assert found == {key: pytest.approx(log(likelihood(key, 0) / likelihood(key, 1))) for key in learned}


def test_very_long_urls_are_scored(spark):
    rules = [UrlRule(True, "good.org", "/"), UrlRule(False, "bad.com", "/")]
    urls = [f"http://good.org/news-{i}" for i in range(40)] + [f"http://bad.com/pills-{i}" for i in range(40)]
    urls += ["http://x.net/" + "news-é🙂" * 150_000, "http://x.net/" + "pills-" * 170_000]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).where("page_id >= 80").orderBy("page_id").collect()
    assert [row["verdict"] for row in rows] == ["allow", "block"]


def test_conversations_are_read_back(spark):
    turns = spark.createDataFrame([(*turn, "x") for turn in TURNS], "conv_id int, turn int, role string, text string, segments string")
    rows = {row["conv_id"]: row for row in conversation_digests(turns).collect()}
    assert len(rows) == 4
    for conv, row in rows.items():
        own = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in own).encode()).hexdigest()
        learned = "".join(text for _, _, role, text in own if role == "assistant")
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {conv: row["valid"] for conv, row in rows.items()} == {1: True, 2: False, 3: False, None: False}
    segments = format_conversations(turns).where("conv_id = 1").first()["segments"]
    text = "".join(segment["text"] for segment in segments)
    assert text.count(ChatTemplate().closing) == 2
    assert conversation_digests(turns.limit(0)).count() == 0


def test_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title><script>no</script></head><body><p>Café <b>au</b> lait</p><!-- x --><p>5 &lt; 6</p></body>"
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n".encode() + page.encode("latin-1")
    rows = [(1, "<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", "sha1:X", block, "x"), (2, None, None, None, None, None, "x")]
    schema = "page_id int, record_id string, target_uri string, date string, payload_digest string, block binary, record string"
    made = {(row["page_id"], row["warc_type"]): row for row in derive_records(spark.createDataFrame(rows, schema), "page_id").collect()}
    assert len(made) == 4
    head, _, body = bytes(made[1, "conversion"]["record"]).partition(b"\r\n\r\n")
    text = "Café au lait\n5 < 6".encode()
    assert body == text + b"\r\n\r\n"
    assert b"WARC-Refers-To: <urn:uuid:1>" in head and f"Content-Length: {len(text)}".encode() in head
    assert made[1, "conversion"]["block_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(text).digest()).decode()
    metadata = bytes(made[1, "metadata"]["record"]).decode()
    assert "source-payload-digest: sha1:X" in metadata and "title: A & B" in metadata and "source-http-header: HTTP/1.1 200 OK" in metadata
    assert made[1, "conversion"]["record_id"] in metadata
    assert visible_text("a<!-- never closed") == "a" and visible_text("") == ""
    assert derive_records(spark.createDataFrame([], schema), "page_id").count() == 0


def test_encoded_bodies_read_like_plain_ones():
    page = "<title>T</title><p>Café</p>\n<p>au lait</p>".encode()
    squeezed, bare = gzip.compress(page), zlib.compressobj(wbits=-15)
    chunked = b"".join(b"%x;x=1\r\n%s\r\n" % (len(part), part) for part in (squeezed[:10], squeezed[10:])) + b"0\r\n\r\n"
    html = "Content-Type: text/html"
    cases = [
        ([html], page),
        ([html, "Content-Encoding: gzip"], squeezed),
        ([html, "content-encoding: deflate"], zlib.compress(page)),
        ([html, "Content-Encoding: deflate"], bare.compress(page) + bare.flush()),
        ([html, "Transfer-Encoding: chunked", "Content-Encoding: gzip"], chunked),
        # Archived already decoded, with the headers kept.
        ([html, "Transfer-Encoding: chunked", "Content-Encoding: gzip"], page),
    ]
    for headers, body in cases:
        assert text_and_title(headers, body) == ("Café\nau lait", "T")
    assert text_and_title(["Content-Type: image/png"], b"\x89PNG <p>x</p>") == ("", "")
    assert text_and_title([html, "Content-Encoding: br"], b"\x8b\x02") == ("", "")
    assert text_and_title(["Content-Type: text/plain"], b" a < b\r\n\r\n<p>") == ("a < b\n<p>", "")


def test_very_many_unclosed_tags_take_no_time():
    started = time.monotonic()
    for tag in ("<a ", "<p ", "<title ", "<title>", "<!-- ", "<script>"):
        text_and_title([], b"text" + tag.encode() * 100_000)
    assert time.monotonic() - started < 10


def test_custom_elements_hide_nothing_and_cells_stay_apart():
    for name in ("title-bar", "template-card", "style-switcher"):
        assert visible_text(f"<p>a</p><{name}>Hi</{name}><p>whole article</p>") == "a\nHi\nwhole article"
    assert visible_text("<title\n>no</title><style/>no</style><p>yes</p><script") == "yes"
    assert visible_text("<table><tr><th>a</th><td>b</td></tr></table><dl><dt>c</dt><dd>d</dd></dl>") == "a\nb\nc\nd"
