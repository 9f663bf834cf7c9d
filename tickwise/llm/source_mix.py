"""Mix sources to target weights by cutting each source at its exact word budget.

Every document has a random but repeatable key. Within a source, documents are taken in key order
until the budget is used up; a budget above the source's size takes whole passes first. Because
keys are uniform, the top key bits deal a source into slices of even size: prefix sums run over
slice totals, and only the one slice that holds the cut is summed document by document. No source
is ever sorted in one task, and the result is one small row per source.

Null sources form a source of their own, ordered last. Documents without words are never taken.
Rows that are equal in id and text have the same key; if the cut falls on them, they share what is
left of the budget evenly. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import land, row_key, text_of, words

SLICE_BITS = 12


def sized(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Id, source, size in words and random key of every document."""
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        F.size(words(text_of(text))).cast("long").alias("size"),
        _key(doc_id, text).alias("key"),
    )


def _key(doc_id: str, text: str) -> Column:
    return row_key(F.lit("mix"), F.col(doc_id), text_of(text))


def targets(sources: DataFrame, weights: tuple[float, ...], max_passes: int) -> DataFrame:
    """Add ``target``, the words to take from each source, to rows of (source, source_size).

    Weights go to the sources in order, repeating. The mix is as large as all sources together.
    No target exceeds ``max_passes`` times its source; what is cut off is shared again by weight.
    In order of room per unit of weight, full sources come first, and the level at which the
    others fill up is the highest that any position gives.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    fullest = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(fullest), F.lit(0))
    total = lambda c: F.sum(c).over(everything)
    return (
        sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights)))
        .withColumn("room", F.col("source_size") * F.lit(float(max_passes)))
        .withColumn("level", (total("source_size") - before("room")) / (total("weight") - before("weight")))
        .withColumn("target", F.least("room", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "room", "level")
    )


def cuts(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_passes: int = 3) -> DataFrame:
    """One row per source: its size and target, whole passes, and where the last pass ends."""
    part = F.shiftright("key", 64 - SLICE_BITS)
    slices = land(sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words")), "mix-slices")
    wanted = targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_passes)
    budget = F.round("target").cast("long")
    plan = wanted.withColumn("passes", F.coalesce(F.expr("cast(round(target) as bigint) div nullif(source_size, 0)"), F.lit(0))).withColumn("rest", budget - F.col("passes") * F.col("source_size"))

    def around_cut(rows: DataFrame, order: str) -> DataFrame:
        """Of each source, the row in which the running total passes the rest of its budget."""
        earlier = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).filter("before <= rest and rest < before + words")

    rests = plan.select(F.col("source").alias("rest_source"), "rest")
    cut_slice = around_cut(slices.join(rests, F.col("source").eqNullSafe(F.col("rest_source"))), "part")
    cut_slice = cut_slice.select(F.col("source").alias("cut_source"), F.col("part").alias("cut_part"), (F.col("rest") - F.col("before")).alias("rest"))
    inside = sizes.join(cut_slice, F.col("source").eqNullSafe(F.col("cut_source")) & (part == F.col("cut_part")))
    cut = around_cut(inside.groupBy("source", "rest", "key").agg(F.sum("size").alias("words"), F.count("*").alias("copies")), "key")
    cut = cut.select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"), F.expr("(rest - before) div copies").alias("cut_words"))
    return plan.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("cut_source"), "source_size", "target", "passes", "cut_key", "cut_words"
    )


def _taken(size: Column, key: Column) -> Column:
    last = F.when(key < F.col("cut_key"), size).when(key == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    return F.col("passes") * size + last


def take(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("cut_source"))).select(
        "doc_id", "size", "source_size", "target", _taken(F.col("size"), F.col("key")).alias("taken")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_passes: int = 3, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    Texts stay whole, so the document at a source's cut is taken if at least half of it fits.
    """
    # Written first, so that Spark knows its size before it plans the join: few sources need no shuffle of texts.
    plan = land(cuts(land(sized(docs, doc_id, text, source), "mix-sizes"), weights, max_passes), "mix-cuts")
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("mix_source"), F.size(words(text_of(text))).alias("mix_size"), _key(doc_id, text).alias("mix_key"))
    copies = F.round(_taken(F.col("mix_size"), F.col("mix_key")) / F.nullif("mix_size", F.lit(0))).cast("int")
    joined = rows.join(plan, F.col("mix_source").eqNullSafe(F.col("cut_source")))
    return joined.withColumn("copies", copies).filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
