"""Fill-in-the-middle training texts: a document's middle moves to its end, between marks.

Each text is cut at two places into prefix, middle and suffix. The places, and which texts are rewritten in
which form, follow from a digest of the document's id, so reruns agree and repeated rows give equal results:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is. Empty texts and those that hold one of the marks are always plain.

Texts are cut column by column in Arrow: every batch becomes one flat list of code points that know their text
and their place in it; each part keeps the code points of its role and joins them again. Long texts go through
in stretches, so memory does not grow with them.

Null texts are empty. Rows without an id are treated like an empty id. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import text_of

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Bytes of text cut at once, and rows at once.
STRETCH, ROWS = 1 << 20, 4096


def code_points(texts: pa.StringArray) -> pa.ListArray:
    """The code points of each text, as a list of strings over the same bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    starts = offsets[0] + np.flatnonzero((data[offsets[0] :] & 0xC0) != 0x80)
    ends = np.append(starts, offsets[-1]).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), texts.buffers()[2])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets).astype(np.int32)), units)


def cut(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> list[pa.StringArray]:
    """Prefix, middle and suffix of each text: its code points before ``first``, before ``second``, and the rest."""
    lists = code_points(texts)
    units, parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, parent))
    past = [pc.cast(pc.greater_equal(ordinal, pc.take(pa.array(place), parent)), pa.int8()) for place in (first, second)]
    role, pieces = pc.add(*past), []
    for part in range(3):
        mine = pc.equal(role, part)
        sizes = np.bincount(pc.filter(parent, mine).to_numpy(), minlength=len(texts))
        rebuilt = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pc.filter(units, mine))
        pieces.append(pc.binary_join(rebuilt, ""))
    return pieces


def _cut_long(text: str, first: int, second: int) -> list[pa.StringArray]:
    """``cut`` of one long text, stretch by stretch."""
    at = range(0, len(text), STRETCH)
    found = [cut(pa.array([text[i : i + STRETCH]]), np.array([first - i]), np.array([second - i])) for i in at]
    return [pa.array(["".join(pieces[part][0].as_py() for pieces in found)]) for part in range(3)]


def _slices(texts: pa.StringArray) -> Iterator[slice]:
    """Runs of rows that hold at most STRETCH bytes, or a single row."""
    sizes, start, held = pc.binary_length(texts).to_numpy(), 0, 0
    for i, size in enumerate(sizes):
        if i > start and (held + size > STRETCH or i - start == ROWS):
            yield slice(start, i)
            start, held = i, 0
        held += size
    if len(sizes):
        yield slice(start, len(sizes))


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _slices(batch.column("text_")):
            part = batch.slice(rows.start, rows.stop - rows.start)
            text, form = part.column("text_"), part.column("form")
            first, second = (part.column(c).to_numpy() for c in ("first_", "second_"))
            if len(part) == 1 and text.nbytes > STRETCH:
                prefix, middle, suffix = _cut_long(text[0].as_py(), first[0], second[0])
            else:
                prefix, middle, suffix = cut(text, first, second)
            psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
            spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
            output = pc.if_else(pc.equal(form, "psm"), psm, pc.if_else(pc.equal(form, "spm"), spm, text))
            yield pa.RecordBatch.from_arrays([*map(part.column, ("doc_id", "n", "form", "prefix_chars", "middle_chars")), output], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def rewrite(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Every document's fill-in-the-middle text (``output``) with its length in code points, form and the
    lengths of prefix and middle (null if plain). ``percent`` of the texts are rewritten, ``spm_percent``
    of these with the suffix first; ``seed`` draws anew."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    drawn = lambda i: F.conv(F.substring("digest_", 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text_"), digest.alias("digest_"))
    rows = rows.withColumn("n", F.length("text_").cast("long"))
    places = [drawn(i) % (F.col("n") + 1) for i in (0, 1)]
    marked = F.greatest(*(F.instr("text_", mark) for mark in MARKS)) > 0
    plain = (F.col("n") == 0) | marked | (drawn(2) % 100 >= percent)
    form = F.when(plain, "plain").when(drawn(3) % 100 < spm_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text_", "n", form.alias("form"), F.least(*places).alias("first_"), F.greatest(*places).alias("second_"))
    moved: Column = F.col("form") != "plain"
    lengths = [F.when(moved, F.col("first_")).alias("prefix_chars"), F.when(moved, F.col("second_") - F.col("first_")).alias("middle_chars")]
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("*", *lengths).mapInArrow(_rewrite, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The original text of a rewritten one."""
    parts = F.split(output, "<[PSM]>")
    place = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(place(1), place(3), place(2))).when(form == "spm", F.concat(place(2), place(3), place(1))).otherwise(output)
