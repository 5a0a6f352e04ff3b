"""The operators over whole tables: every function takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.language import score_language
from linetally.llm.mixing import byte_tokens, sample_to_targets, topic
from linetally.llm.neighbours import search_neighbours
from linetally.llm.packing import Vocabulary, pack_documents
from linetally.llm.quality import score_quality
from linetally.llm.repetition import score_repetition
from linetally.llm.secrets import KINDS, scan_secrets, span_list
from linetally.llm.simhash import near_duplicates
from linetally.llm.urls import UrlRule, judge_urls
from linetally.llm.whitening import whitened_components
from linetally.session import materialize

VOCABULARY_FILE = "byte_bpe_50k.json"


#: What is known about hosts; everything else is left to the language models.
URL_RULES = (
    UrlRule(False, "net", "/"),
    UrlRule(True, "example.net", "/en/"),
    UrlRule(False, "example.com", "/de/"),
    UrlRule(True, "org", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> Vocabulary:
    """The byte pairs in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Vocabulary(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def held_out(key: Column) -> Column:
    """A third of the documents, from which no label is learned."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def repetitive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict for every document."""
    return score_repetition(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as hexadecimal digits, and component of every document."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed sequences, its ids as a checksum."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary(spark), capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    scored = score_quality(table(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = scan_secrets(table(spark, folder, "documents"))
    base = F.filter("spans", lambda span: span["rank"] < len(KINDS))

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda span: span["rank"] == rank)).cast("bigint")

    counts = [count(rank).alias(f"n_{kind.name}") for rank, kind in enumerate(KINDS)]
    copied = F.size(F.filter("spans", lambda span: span["copied"])).cast("bigint")
    return found.select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"), copied.alias("n_copied")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that source, language and topic shares are tempered, about half of all tokens."""
    docs = table(spark, folder, "documents")
    measured = materialize(docs.select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"), byte_tokens(F.col("text")).alias("tokens")))
    margins = {name: F.col(name) for name in ("source", "lang", "topic")}
    return sample_to_targets(measured, margins, F.col("tokens"), fraction=0.5, power=0.5)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every vector."""
    return whitened_components(table(spark, folder, "embeddings"), components=8)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, by a model that never saw a seventh of them."""
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = table(spark, folder, "documents")
    # A document without an id belongs to no part, so nothing is learned from it.
    found = score_language(docs, ~held)
    return found.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)
