"""Spelling variants: words one typing error apart, grouped under the most frequent spelling.

Two words are near if one inserted, deleted or replaced character turns one into the other. They are found by
walking all words down a trie at once. The trie is a distributed table of edges (node, label, child), where nodes
are beginnings that several words share, and labels are the characters between two nodes. The frontier holds
states (word, position, node, edits). Each step joins it with the edges: a state follows the edge that continues
its word, or spends its only edit on another edge. States that end a word with one edit are neighbours.

An edit in the first half of a word leaves its second half as it is. So words enter the trie both as they are and
reversed, and edits are only tried in the second half. The crowded nodes near the root then take no part.

Steps follow nodes, not characters: a word of a million letters needs no more of them than words that share its
beginning. Counts are summed before they are shuffled, so a frequent word is one row per task.

Null words are left out. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import land, lower_ascii

#: A word of letters of the Latin alphabet, accented ones included.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"


def letter_runs(text: Column) -> Column:
    """The maximal runs of letters in a text, with A to Z lower-cased."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(LETTERS), F.lit(0))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, read forwards and backwards: digests of its beginnings from just below half its length
    on, and the character after each (0 after the last)."""
    for batch in batches:
        for at in range(0, len(batch), 4096):
            words = batch.column("word").slice(at, 4096).to_pylist()
            for back in (False, True):
                read = [w[::-1] for w in words] if back else words
                lengths = np.array([len(w) for w in read])
                ends = np.cumsum(lengths)
                codes = np.frombuffer("".join(read).encode("utf-32-le"), np.uint32).astype(np.uint64)
                place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
                # The digest of a beginning is the sum of well-mixed digests of its characters and their places.
                mixed = (codes + (place.astype(np.uint64) << np.uint64(21)) + np.uint64(back << 20)) * np.uint64(0x9E3779B97F4A7C15)
                for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
                    mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
                sums = np.append(np.uint64(0), np.cumsum(mixed))
                first = (lengths - 1) // 2
                counts = lengths - first + 1
                offsets = np.append(0, np.cumsum(counts))
                depth = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first, counts)
                start = np.repeat(ends - lengths, counts)
                nodes = (sums[start + depth] - sums[start]).view(np.int64)
                following = np.append(codes, 0)[start + depth].astype(np.int32)
                following[offsets[1:] - 1] = 0
                lists = [pa.ListArray.from_arrays(offsets.astype(np.int32), values) for values in (nodes, following)]
                columns = [pa.array(read, pa.string()), pa.array([back] * len(read)), pa.array(nodes[offsets[1:] - 1]), pa.array(first.astype(np.int32)), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["word", "back", "id", "first", "nodes", "following"])


def _bit(character: Column) -> Column:
    """One of 64 bits for a character; the first is for the end of a word only."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.when(character == 0, 0).otherwise(character % 63 + 1))


def _goes_on(position: Column) -> Column:
    """The bit of the word's next character, if its node may go on with it."""
    return F.col("next").bitwiseAND(_bit(F.ascii(F.substring("word", position + 1, F.lit(1)))))


def _trie(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges of the trie, and each word at the first node from half its length on."""
    beginnings = read.select("id", "first", F.posexplode(F.arrays_zip("nodes", "following")).alias("i", "at")).select("id", (F.col("first") + F.col("i")).alias("depth"), F.col("at.nodes").alias("node"), "at.following")
    # Nodes are the beginnings that are words or go on in several ways.
    nodes = beginnings.groupBy("node").agg(F.min("following").alias("low"), F.max("following").alias("high"), F.bit_or(_bit(F.col("following"))).alias("next"))
    nodes = nodes.filter("low = 0 or low < high").select("node", "next")
    passed = beginnings.join(nodes, "node").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("depth", "node", "next"))).alias("path"))
    paths = land(read.select("word", "back", "id").join(passed, "id").select("word", "back", "path"), "paths")
    pairs = paths.select("word", F.inline(F.arrays_zip(F.slice("path", 1, F.size("path") - 1).alias("up"), F.slice("path", 2, F.size("path")).alias("down"))))
    label = F.substring("word", F.col("up.depth") + 1, F.col("down.depth") - F.col("up.depth"))
    edges = pairs.select(F.col("up.node").alias("node"), F.col("down.node").alias("child"), label.alias("label"), F.col("down.next").alias("child_next"))
    edges = edges.groupBy("node", "child").agg(F.first("label").alias("label"), F.first("child_next").alias("child_next"))
    start = F.get(F.filter("path", lambda x: x["depth"] >= F.floor(F.length("word") / 2)), F.lit(0))
    states = paths.select("word", "back", start.alias("at")).select("word", "back", F.col("at.depth").alias("position"), "at.node", F.lit(0).alias("edits"), "at.next")
    return edges, states


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further. A state follows the edge that goes on like its word; without an edit so far
    it also tries the other edges, with the next character replaced, inserted or deleted."""
    rest = lambda skip, size: F.substring("word", F.col("position") + 1 + skip, size)
    size, after_first = F.length("label"), F.substring("label", F.lit(2), F.length("label"))
    same = rest(0, F.lit(1)) == F.substring("label", 1, 1)
    other = ~same & (F.col("edits") == 0)
    ways = [
        ((same & (rest(0, size) == F.col("label"))) | (other & (rest(1, size - 1) == after_first)), size),
        (other & (rest(0, size - 1) == after_first), size - 1),
        (other & (rest(1, size) == F.col("label")), size + 1),
    ]
    reached = F.explode(F.array(*(F.when(fits, F.col("position") + by) for fits, by in ways)))
    moved = frontier.drop("next").join(edges, "node").select("word", "back", reached.alias("position"), F.col("child").alias("node"), F.when(same, F.col("edits")).otherwise(1).alias("edits"), F.col("child_next").alias("next"))
    # Without an edit left, a state lives on only where the trie goes on, or ends, like its word.
    return moved.filter((F.col("position") <= F.length("word")) & ((F.col("edits") == 0) | (_goes_on(F.col("position")) != 0)))


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``), both ways, of words one edit apart; ``words`` holds each ``word`` once."""
    read = land(words.select("word").mapInArrow(_prefixes, "word string, back boolean, id long, first int, nodes array<long>, following array<int>"), "beginnings")
    edges, frontier = _trie(read)
    edges, frontier = land(edges, "edges"), land(frontier, "frontier")
    forwards = F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))
    found = []
    while not frontier.isEmpty():
        # One edit spent at the end of the word, or none before its last character, which is then deleted.
        ended = (F.col("position") + 1 - F.col("edits") == F.length("word")) & (_goes_on(F.length("word")) != 0)
        found.append(frontier.filter(ended).select(forwards.alias("word"), "node"))
        frontier = land(_step(frontier, edges), "frontier")
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = reduce(DataFrame.union, found).join(read.select(forwards.alias("near"), F.col("id").alias("node")), "node")
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Each word's last form, found by doubling the links that are followed at once."""
    links = land(forms.filter("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = land(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.filter("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def variants(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every distinct value of the column ``word`` that is long and frequent enough, with its count ``n``.

    ``n_near`` counts its near words. ``form`` is the most frequent of them (``form_n``; the first in code-point
    order if tied) if it is at least ``ratio`` times as frequent; ``root`` is the end of the chain of forms."""
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    counts = land(words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count), "words")
    near = neighbours(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("m")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "near")).alias("best"))
    follows = -F.col("best.m") >= ratio * F.col("n")
    forms = land(counts.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.near")).alias("form"), F.when(follows, -F.col("best.m")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
