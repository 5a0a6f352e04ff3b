"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) and works on all documents
that the one before it kept. All but the last return the columns of the
documents. Between stages the documents are written as Parquet to the shared
folder of the session and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.mixing import byte_tokens, sample_to_targets, topic
from linetally.llm.packing import pack_documents
from linetally.llm.quality import keep_good
from linetally.llm.queries import table, vocabulary
from linetally.llm.secrets import mask_secrets
from linetally.llm.simhash import drop_near_duplicates
from linetally.session import new_location


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, folder, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks credentials in the texts; ``n_chars`` follows."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def balanced_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws four fifths of the tokens so that large sources, languages and topics weigh less."""
    margins = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(F.col("text"))}
    return sample_to_targets(docs, margins, byte_tokens(F.col("text")), fraction=0.8, power=0.8).drop("probability", "unmet")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary(spark), capacity=1024)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("mixing", balanced_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_location(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
