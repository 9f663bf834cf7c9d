"""Deal documents into shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash. A shard that exceeds its byte limit is split on
one more bit, and only such shards are. The directory maps hash prefixes to shards; it is built from
byte totals per prefix, several bits at a time, and documents look their shard up in it.

A document larger than the limit, and rows equal in id and text, cannot be split further: they stay
together in a shard that may exceed the limit. Null texts have no bytes. An empty table gives an
empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import land, row_key, text_of

STEP_BITS = 12


def keyed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, bytes and hash bits (as text of 64 digits) of every document."""
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.octet_length(text_of(text)).cast("long").alias("n_bytes"),
        F.lpad(F.bin(row_key(F.lit("shard"), F.col(doc_id), text_of(text))), 64, "0").alias("bits"),
    )


def _prefix(bits: str, depth: Column) -> Column:
    return F.substring(bits, F.lit(1), depth)


def directory(rows: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Map each prefix of ``depth + STEP_BITS`` bits to its shard's depth and bytes.

    Both are null where even the longest prefix exceeds the limit and can still be split.
    """
    end = min(64, depth + STEP_BITS)
    cells = rows.groupBy(_prefix("bits", F.lit(end)).alias("cell")).agg(F.sum("n_bytes").alias("n"), F.min("bits").alias("low"), F.max("bits").alias("high"))
    levels = cells.select("cell", "n", "low", "high", F.explode(F.sequence(F.lit(depth), F.lit(end))).alias("depth"))
    node = Window.partitionBy("depth", _prefix("cell", F.col("depth")))
    sums = levels.select("cell", "depth", F.sum("n").over(node).alias("n"), (F.min("low").over(node) == F.max("high").over(node)).alias("single"))
    fits = F.when((F.col("n") <= max_bytes) | F.col("single"), F.struct("depth", "n"))
    return sums.groupBy("cell").agg(F.min(fits).alias("shard"))


def shard(docs: DataFrame, max_bytes: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's bytes, its shard (the shard's hash prefix) and that shard's bytes."""
    rows, depth, placed = land(keyed(docs, doc_id, text), "shard-keys"), 0, []
    while True:
        cells = land(directory(rows, depth, max_bytes), "shard-directory")
        depth = min(64, depth + STEP_BITS)
        found = rows.join(cells, _prefix("bits", F.lit(depth)) == F.col("cell"))
        placed.append(found.filter("shard is not null").select("doc_id", "n_bytes", _prefix("bits", F.col("shard.depth")).alias("shard"), F.col("shard.n").alias("shard_bytes")))
        if cells.filter("shard is null").isEmpty():
            return reduce(DataFrame.union, placed)
        rows = land(found.filter("shard is null").select("doc_id", "n_bytes", "bits"), "shard-keys")
