"""Near-duplicate documents by SimHash fingerprints compared around anchor points.

Two 64-bit fingerprints within two bits of each other are within one bit in at least one half. Each
half is covered by anchors: the 32-bit words whose set bit positions XOR to zero. Every word is at
most one bit from an anchor, so two words within one bit of each other are both within two bits of
a common anchor. Fingerprints are replicated to every anchor in that reach (17 per half at most) and
compared per anchor only.

An anchor with many fingerprints is not compared as one group. Its fingerprints go to a finer set of
anchors, all 64-bit words within one bit: any two fingerprints within two bits share such a word, and
no word can have more than 65 distinct fingerprints around it. So no group grows with the data and no
link is lost.

Equal fingerprints are compared once, however many documents share them. Null and empty texts have
fingerprint zero and are linked like any other. Rows with a null id take part; a class takes the
smallest id that is not null.

Both sides of every join grow with the documents, so none is ever broadcast: memory stays constant on
the machine that runs the job, however many fingerprints there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import land, let, lower_ascii, row_key, text_of, words
from tickwise.llm.components import components

#: Distinct fingerprints around one anchor that are compared directly.
CROWD = 64
#: Hashes whose bits are counted at once.
BLOCK = 1 << 17


def shingle_hashes(text: Column, length: int) -> Column:
    """XXH64 (seed 42) of every run of ``length`` words; of the whole sequence if it is shorter."""

    def hashes(w: Column) -> Column:
        run = lambda x, i: F.xxhash64(F.concat_ws(" ", x, *(F.get(w, i + n) for n in range(1, length))))
        return F.when(F.size(w) >= length, F.slice(F.transform(w, run), 1, F.size(w) - length + 1)).when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.array().cast("array<bigint>"))

    return let(words(lower_ascii(text)), hashes)


def majority_bits(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each list of 64-bit hashes, the word of bits that are set in over half of them."""
    counts = np.zeros((len(offsets) - 1, 64), np.int64)
    for start in range(offsets[0], offsets[-1], BLOCK):
        end = min(start + BLOCK, offsets[-1])
        rows = np.flatnonzero((offsets[:-1] < end) & (offsets[1:] > start) & (offsets[:-1] < offsets[1:]))
        bits = np.unpackbits(values[start:end].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts[rows] += np.add.reduceat(bits, np.maximum(offsets[rows], start) - start, axis=0, dtype=np.int32)
    return np.packbits(2 * counts > np.diff(offsets)[:, None], axis=1, bitorder="little").view(np.int64).ravel()


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column("hashes")
        found = majority_bits(hashes.values.to_numpy(), hashes.offsets.to_numpy())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(found)], ["doc_id", "key", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Id, row key and 64-bit SimHash of every document."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), row_key(F.col(doc_id), text_of(text)).alias("key"), shingle_hashes(text_of(text), shingle).alias("hashes"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_fold, f"doc_id {id_type}, key bigint, fingerprint bigint")


def _flip(word: Column, bit: Column) -> Column:
    return word.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int")))


def half_anchors(fingerprint: Column) -> Column:
    """Anchors within two bits of either half; bit 32 tells the halves apart."""
    low = F.lit(0xFFFFFFFF)

    def around(word: Column, half: int) -> Column:
        odd = lambda j: F.bit_count(word.bitwiseAND(sum(1 << i for i in range(32) if i >> j & 1))) % 2
        positions = sum((odd(j) * (1 << j) for j in range(1, 5)), odd(0))
        pairs = lambda s: F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: _flip(_flip(word, i), i.bitwiseXOR(s)))
        anchors = let(positions.cast("int"), lambda s: F.array_distinct(F.array_append(pairs(s), _flip(word, s))))
        return F.transform(anchors, lambda a: a + (half << 32))

    return F.concat(let(fingerprint.bitwiseAND(low), lambda w: around(w, 0)), let(F.shiftrightunsigned(fingerprint, 32), lambda w: around(w, 1)))


def one_bit_words(fingerprint: Column) -> Column:
    """The fingerprint and the 64 words that differ from it in one bit."""
    return F.array_append(F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: _flip(fingerprint, i)), fingerprint)


def _compare(anchored: DataFrame, max_distance: int) -> DataFrame:
    """Links between fingerprints that share an anchor and differ in few enough bits."""
    near = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= max_distance
    partners = lambda g: F.flatten(F.transform(g, lambda x: F.transform(F.filter(g, lambda y: (y < x) & near(x, y)), lambda y: F.struct(x.alias("a"), y.alias("b")))))
    groups = anchored.groupBy("anchor").agg(F.collect_set("fingerprint").alias("group")).filter(F.size("group") > 1)
    return groups.select(F.inline(let(F.col("group"), partners)))


def links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_distance`` bits."""
    if not 0 <= max_distance <= 2:
        raise ValueError("the anchors cover distances of 0 to 2 bits")
    anchored = prints.select("fingerprint").distinct().select("fingerprint", F.explode(half_anchors(F.col("fingerprint"))).alias("anchor"))
    counts = anchored.groupBy("anchor").count().filter("count > 1")
    shared = land(anchored.join(counts.hint("merge"), "anchor"), "anchored")
    crowded = shared.filter(F.col("count") > CROWD).select("fingerprint").distinct()
    finer = crowded.select("fingerprint", F.explode(one_bit_words(F.col("fingerprint"))).alias("anchor"))
    return _compare(shared.filter(F.col("count") <= CROWD), max_distance).union(_compare(finer, max_distance))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, row key, fingerprint and ``component_id``, its class's smallest id."""
    prints = land(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(prints, max_distance))
    rooted = distinct.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = land(rooted.join(lowest.hint("merge"), "root").select("fingerprint", "root", "component_id"), "classes")
    return prints.join(classes.hint("merge"), "fingerprint").select("doc_id", "key", "fingerprint", "root", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns."""
    members = near_duplicates(docs, shingle, max_distance, doc_id, text)
    firsts = members.groupBy("root", "doc_id", "key").agg(F.count("*").alias("copies")).groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key", "copies")).alias("first"))
    kept = land(firsts.select(F.col("first.key").alias("kept_key"), "first.copies"), "kept")
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col(doc_id), text_of(text)).alias("row_key"))
    matching = lambda condition: rows.join(kept.filter(condition).hint("merge"), F.col("row_key") == F.col("kept_key"), "left_semi")
    once = matching("copies = 1").select("row.*")
    if kept.filter("copies > 1").isEmpty():
        return once
    return once.union(matching("copies > 1").dropDuplicates(["row_key"]).select("row.*"))
