"""Document fingerprints that tell which paragraphs changed between two versions.

A text is cut into passages: paragraphs, within them the parts between punctuation marks of any script, and
long parts without such marks into stretches. A fingerprint is an invertible Bloom lookup sketch of the passages' digests: each digest is added to three
cells, which keep a count, the sum of their digests and the sum of a check value (modulo 2^64). Subtracting two sketches
cancels what the versions share. What is left is peeled: a cell with a single digest reveals it, and
removing it may free others. If digests remain, the sketches were too small, and the comparison is
repeated with four times the cells until it succeeds.

The likeness of two texts is the share of passages they have in common, from 0 to 1; two texts without
passages are alike. Repeated passages count as often as they occur. Null texts are empty. Repeated rows give
equal fingerprints, each next to the other; an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import text_of

#: Line ends and the marks that end sentences and clauses.
MARKS = r"\n.,;:!?|¡¿،؛؟۔।॥։።፣。．、，；：！？｡､\u2028\u2029"
#: At most 60 characters up to a mark. A stretch without marks that is changed leaves the ones before it alone.
PASSAGE = re.compile(rf"[^{MARKS}]{{0,60}}[{MARKS}]*")
HASHES = 3
#: Cells of the fingerprints that are kept, and of a comparison's first try.
CELLS = 24
#: Most text worked on at once, in documents and code points.
DOCUMENTS, CHARACTERS = 256, 1 << 20
#: Cells of doc_id ranges for each shuffle partition.
RANGES = 8
#: Quantiles of the ids that ranges are made from.
QUANTILES = 64


def _mix(keys: np.ndarray, salt: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(16)


def digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Passage digests of all texts and the text that each belongs to. A passage's second
    occurrence has another digest than its first, and so on."""
    found = [[xxhash.xxh64_intdigest(p) for p in PASSAGE.findall(t) if p] for t in texts]
    owners = np.repeat(np.arange(len(texts)), [len(x) for x in found])
    keys = np.fromiter((k for x in found for k in x), np.uint64, len(owners))
    order = np.lexsort((keys, owners))
    keys, owners = keys[order], owners[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    at = np.arange(len(keys))
    occurrence = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return _mix(keys + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 7), owners


def of_texts(found: tuple, chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The digests of chosen texts, with their place in ``chosen`` as owner."""
    keys, owners = found
    first, end = (np.searchsorted(owners, chosen, side) for side in ("left", "right"))
    lengths = end - first
    at = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
    return keys[at], np.repeat(np.arange(len(chosen)), lengths)


class Sketches:
    """Sketches of several texts, all with the same number of cells."""

    def __init__(self, n: int, cells: int):
        self.cells = cells // HASHES * HASHES
        self.count = np.zeros(n * self.cells, np.int64)
        self.keys = np.zeros(n * self.cells, np.uint64)
        self.checks = np.zeros(n * self.cells, np.uint64)

    def add(self, keys: np.ndarray, owners: np.ndarray, signs: np.ndarray) -> None:
        signs = signs.astype(np.int64)
        signed, checks = keys * signs.view(np.uint64), _mix(keys, 99) * signs.view(np.uint64)
        third = self.cells // HASHES
        for h in range(HASHES):
            at = owners * self.cells + h * third + (_mix(keys, h + 1) % np.uint64(third)).astype(np.int64)
            np.add.at(self.count, at, signs)
            np.add.at(self.keys, at, signed)
            np.add.at(self.checks, at, checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Digests found, their owners and signs, and which owners are not fully peeled."""
        keys, owners, signs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while True:
            single = np.flatnonzero(abs(self.count) == 1)
            sign = self.count[single].view(np.uint64)
            single = single[self.checks[single] * sign == _mix(self.keys[single] * sign, 99)]
            if not len(single):
                break
            # A digest can be alone in several of its cells; it is taken out once.
            _, once = np.unique(self.keys[single] ^ _mix((single // self.cells).astype(np.uint64), 5), return_index=True)
            single = single[once]
            keys.append(self.keys[single] * self.count[single].view(np.uint64)), owners.append(single // self.cells), signs.append(self.count[single])
            self.add(keys[-1], owners[-1], -signs[-1])
        left = ((self.count != 0) | (self.keys != 0)).reshape(-1, self.cells).any(axis=1)
        return np.concatenate(keys), np.concatenate(owners), np.concatenate(signs), left

    def rows(self) -> list[str]:
        """Each sketch as text."""
        cells = np.rec.fromarrays([self.count.astype("<i4"), self.keys.astype("<u8"), (self.checks & np.uint64(0xFFFF)).astype("<u2")])
        raw, size = cells.tobytes(), self.cells * cells.dtype.itemsize
        return [base64.b85encode(raw[i : i + size]).decode() for i in range(0, len(raw), size)]


def differences(old: tuple, new: tuple, n: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage digests that only one of two versions has, for ``n`` pairs at once.

    ``old`` and ``new`` are ``digests`` with the pair as owner. Returns digests, pairs and signs (1:
    only in the new version). Pairs that cannot be peeled are tried again with more cells.
    """
    out, todo = [], np.arange(n)
    while len(todo):
        place = np.full(n, -1)
        place[todo] = np.arange(len(todo))
        sketches = Sketches(len(todo), cells)
        for (keys, owners), sign in ((old, -1), (new, 1)):
            mine = place[owners] >= 0
            sketches.add(keys[mine], place[owners[mine]], np.full(mine.sum(), sign))
        keys, owners, signs, left = sketches.peel()
        done = ~left[owners]
        out.append((keys[done], todo[owners[done]], signs[done]))
        todo, cells = todo[left], cells * 4
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))


def likeness(old: tuple, new: tuple, n: int) -> np.ndarray:
    """Share of passages that two versions have in common, for ``n`` pairs at once."""
    _, pairs, _ = differences(old, new, n)
    different = np.bincount(pairs, minlength=n)
    total = np.bincount(old[1], minlength=n) + np.bincount(new[1], minlength=n)
    return np.where(total == 0, 1.0, (total - different) / np.maximum(total + different, 1))


def fingerprints(found: tuple, n: int) -> list[str]:
    """The fingerprints of ``n`` texts from their digests."""
    sketches = Sketches(n, CELLS)
    sketches.add(*found, np.ones(len(found[0])))
    return sketches.rows()


RESULT = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(ids: list, texts: list[str], following: list[str], edit: Callable[[str, str], str], schema: pa.Schema) -> pa.RecordBatch:
    n, changed = len(ids), [edit(a, b) for a, b in zip(texts, following)]
    # Most following texts are among the texts already; each is cut into passages once.
    distinct = {id(t): t for t in [*texts, *changed, *following]}
    place = {key: i for i, key in enumerate(distinct)}
    found = digests(list(distinct.values()))
    own, new, after = (of_texts(found, [place[id(t)] for t in part]) for part in (texts, changed, following))
    sha = [hashlib.sha256(t.encode()).hexdigest() for t in changed]
    columns = [ids, [len(t) for t in texts], sha, fingerprints(own, n), fingerprints(new, n), likeness(own, new, n), likeness(own, after, n)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each document with the text after it. Rows come sorted by range; guests only end a range."""
    before = None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("part", "guest", "doc_id", "text"))):
            if before and before[0] == row[0] and not before[1]:
                yield before[2], before[3], row[3]
            before = row


def _ranges(rows: DataFrame, n: int) -> Column:
    """Number of the range, of about ``n`` in the order of ids, that a row's ``doc_id`` is in. Ranges hold about
    equally many documents: the ids' quantiles are the borders, and ids are spread evenly between two of them."""
    place = F.col("doc_id").cast("double")
    if rows.schema["doc_id"].dataType.simpleString() == "string":
        # Text is placed by its first bytes behind what all ids begin with.
        ends = [x or "" for x in rows.agg(F.min("doc_id"), F.max("doc_id")).first()]
        shared = len(os.path.commonprefix([x.encode() for x in ends]))
        place = F.conv(F.rpad(F.hex(F.substring(F.encode("doc_id", "UTF-8"), shared + 1, 6)), 12, "0"), 16, 10).cast("double")
    borders = sorted(set(rows.agg(F.percentile_approx(place, [i / QUANTILES for i in range(QUANTILES + 1)], F.lit(10_000))).first()[0] or [0.0]))
    each = max(1, n // QUANTILES)
    spans = F.array(*(F.struct(F.lit(a).alias("low"), F.lit(b - a).alias("width")) for a, b in zip(borders, [*borders[1:], borders[-1] + 1])))
    number = F.greatest(F.size(F.filter(F.lit(borders).cast("array<double>"), lambda x: x <= place)) - 1, F.lit(0))
    within = (place - F.get(spans, number)["low"]) / F.get(spans, number)["width"] * each
    return F.coalesce(number * each + F.greatest(F.least(F.floor(within), F.lit(each - 1)), F.lit(0)), F.lit(-1))


def compare_edits(docs: DataFrame, edit: Callable[[str, str], str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and another version of it, and say how alike it is to that and to the next one.

    ``edit`` makes the other version from a text and the next document's. That is the one with the next higher id
    (nulls first, then by text), after the last one the first. Texts are shuffled once, by ranges of ids; the
    first document of each range also goes to the range before it, as a guest.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    spark, kind = docs.sparkSession, rows.schema["doc_id"].dataType.simpleString()
    part = _ranges(rows, int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES)
    rows = rows.select(part.alias("part"), F.lit(False).alias("guest"), "doc_id", "text")
    starts = rows.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    order = Window.orderBy("part")
    last = F.max("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    starts = starts.select("first_id", F.coalesce(F.lag("part").over(order), last).alias("before"))
    guests = rows.join(F.broadcast(starts), F.col("doc_id").eqNullSafe(F.col("first_id"))).select(F.col("before").alias("part"), F.lit(True).alias("guest"), "doc_id", "text")
    sorted_rows = rows.union(guests).repartition("part").sortWithinPartitions("part", "guest", "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "int": pa.int32()}
        fields = [f.split() for f in f"doc_id {kind}, {RESULT}".split(", ")]
        schema = pa.schema([(name, types[t]) for name, t in fields])
        held, size = [], 0
        for found in _neighbours(batches):
            held.append(found)
            size += len(found[1]) + len(found[2])
            if len(held) == DOCUMENTS or size >= CHARACTERS:
                yield _compare(*map(list, zip(*held)), edit, schema)
                held, size = [], 0
        if held:
            yield _compare(*map(list, zip(*held)), edit, schema)

    return sorted_rows.mapInArrow(run, f"doc_id {kind}, {RESULT}")
