"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

``STAGES`` lists the stages in order. Each takes (spark, documents, folder) and returns the documents it
keeps, with their columns; the last one returns token ids. Every stage's result is written before the next
one reads it, so a failed stage restarts from its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe_stream, quality_ledger, secret_scan, simhash_dedup, source_mix
from tickwise.llm.common import land, small_batches, text_of
from tickwise.llm.jobs import SOURCE_WEIGHTS


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule of the strict policy."""
    return quality_ledger.keep_good(docs, "strict-1")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return simhash_dedup.keep_one(docs, shingle=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark and bring the lengths up to date."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take or repeat documents so that each source has its share of the words."""
    return source_mix.mix(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by its token ids, and check that they decode to the same text."""
    # Texts are compared by digest, so that none has to travel along with its ids.
    digest = lambda text: F.sha2(text, 256)
    rows = docs.select("doc_id", "source", "lang", digest(text_of("text")).alias("digest"), F.col("text").alias("ids"))
    coded = bpe_stream.decode(bpe_stream.encode(rows, text="ids"), text="decoded")
    checked = coded.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"), (digest(F.col("decoded")) == F.col("digest")).alias("exact"))
    with small_batches(spark):
        return land(checked, "encoded")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
