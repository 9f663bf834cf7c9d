"""Corpus jobs over the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe_stream, fill_middle, hash_shards, html_text, language_id, packing, quality_ledger, secret_scan, simhash_dedup, source_mix, url_filter
from tickwise.llm.common import land

#: Host and path rules of the URL filter, with their verdicts.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Relative weights of the sources in a mix, in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Most bytes of text in a shard.
SHARD_BYTES = 64 << 20


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes of each document."""
    sizes = land(source_mix.sized(_documents(spark, folder)), "mix-sizes")
    return source_mix.take(sizes, land(source_mix.cuts(sizes, SOURCE_WEIGHTS), "mix-cuts"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language; a quarter of the documents is held out from learning."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    classifier = language_id.fit(docs.filter("lang is not null and not coalesce(held_out, false)"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), classifier)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document and decide whether the strict policy keeps it."""
    docs = _documents(spark, folder).select("doc_id", quality_ledger.ledger(F.col("text")).alias("ledger"))
    measured = [F.col(f"ledger.m.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    failures = F.col("ledger.failures")
    return docs.select("doc_id", *measured, (~quality_ledger.passes(failures, "base")).alias("base_failed"), quality_ledger.passes(failures, "strict-1").alias("kept"), failures.alias("failures"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents into shards of at most SHARD_BYTES."""
    return hash_shards.shard(_documents(spark, folder), SHARD_BYTES)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = html_text.extract(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its class of near duplicates."""
    found = simhash_dedup.near_duplicates(_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, with digests of ids and text."""
    coded = bpe_stream.round_trip(_documents(spark, folder))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's certain secrets and list the spans of all."""
    found = secret_scan.secrets(_documents(spark, folder))
    certain = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.CERTAIN))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_scan.CERTAIN), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each document for filling in the middle, with digests of the result and of the text rebuilt from it."""
    texts = fill_middle.rewrite(_documents(spark, folder))
    restored = fill_middle.restore(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.sequences(_documents(spark, folder))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
