"""Packing documents into training sequences of several lengths, with no padding.

Documents become token ids, each with an end token behind it. What a document holds beyond full longest windows
is routed to the shortest window length (tier) that holds it. Tiers are packed from the longest down: the longest
piece opens a window, the longest shorter ones that fit fill its gap, and what is left of the gap takes the first
ids of one more piece, whose rest waits for another window. So every window is full, most documents stay whole,
and at most one is cut per window.

Windows of one length are dealt into steps of about equal numbers of tokens and equal attention cost.

Documents are packed where they are read: no text or id is shuffled, and a task holds only a bounded number of ids
besides its current document. The last ids of a task fill ever shorter windows, each a power of two.

Null and empty texts are an end token alone. Repeated rows are packed like any others; an empty table gives no
sequences. Sequence ids are unique within a table and agree in reruns over the same files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import bpe_stream
from tickwise.llm.common import text_of

#: Window lengths, each a power of two.
WINDOWS = (1024, 512, 256, 128)
#: Ids of a training step, and ids that a task holds before it packs them.
STEP, HELD = 1 << 14, 1 << 20
#: Words whose ids are kept for the next time.
REMEMBERED = 400_000
RESULT = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step long"


class Piece(NamedTuple):
    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Waiting:
    """Pieces by length, with a bit for every length that has some."""

    def __init__(self, longest: int):
        self._pieces: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self._lengths = 0

    def add(self, piece: Piece) -> None:
        self._pieces[len(piece.ids)].append(piece)
        self._lengths |= 1 << len(piece.ids)

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            self._lengths ^= 1 << length
        return piece

    def longest(self, most: int, over: int = 0) -> Piece | None:
        """The longest piece of at most ``most`` ids, if it has more than ``over``."""
        length = (self._lengths & ((2 << most) - 1)).bit_length() - 1
        return self._take(length) if length > over else None

    def shortest(self, least: int) -> Piece | None:
        """The shortest piece of at least ``least`` ids."""
        fit = self._lengths >> least
        return self._take((fit & -fit).bit_length() - 1 + least) if fit else None


def pack(waiting: Waiting, windows: tuple[int, ...] = WINDOWS) -> tuple[dict[int, list[list[Piece]]], list[Piece]]:
    """Full windows by length, and the pieces left over, which hold too few ids for one more."""
    packed: dict[int, list[list[Piece]]] = {window: [] for window in windows}
    for window, shorter in zip(windows, (*windows[1:], 0)):
        while opening := waiting.longest(window, shorter):
            pieces, gap = [opening], window - len(opening.ids)
            while gap and (filler := waiting.longest(gap)):
                pieces.append(filler)
                gap -= len(filler.ids)
            if gap and (cut := waiting.shortest(gap)):
                head, rest = cut.split(gap)
                pieces.append(head)
                waiting.add(rest)
                gap = 0
            if gap:
                return packed, pieces
            packed[window].append(pieces)
    return packed, []


def last_windows(pieces: list[Piece]) -> dict[int, list[list[Piece]]]:
    """The last pieces of a task in windows that are the binary digits of their length."""
    left, packed = sum(len(p.ids) for p in pieces), {}
    pieces = pieces[::-1]
    while left:
        window = gap = 1 << left.bit_length() - 1
        packed[window] = [filled := []]
        while gap:
            piece = pieces.pop()
            if len(piece.ids) > gap:
                piece, rest = piece.split(gap)
                pieces.append(rest)
            filled.append(piece)
            gap -= len(piece.ids)
        left -= window
    return packed


def steps(windows: list[list[Piece]], window: int, size: int = STEP) -> Iterator[list[list[Piece]]]:
    """Windows of one length dealt into steps of about ``size`` ids, dearest first and to and fro."""
    n = -(-len(windows) * window // size)
    dearest = sorted(windows, key=lambda pieces: -sum(len(p.ids) ** 2 for p in pieces))
    turns = [i if i < n else 2 * n - 1 - i for i in range(2 * n)]
    dealt: list[list[list[Piece]]] = [[] for _ in range(n)]
    for i, pieces in enumerate(dearest):
        dealt[turns[i % (2 * n)]].append(pieces)
    yield from filter(None, dealt)


class _Words(dict):
    """The packed ids of words seen lately: those since the dictionary was last full, and those of the time before."""

    def __init__(self, spell: Callable[[str], Iterable[int]]):
        super().__init__()
        self._spell, self._older = spell, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word) or np.fromiter(self._spell(word), "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class _Encoder(bpe_stream.Encoder):
    """Encodes whole texts as packed ids; the bytes of ordinary words are merged in compiled code."""

    def __init__(self, vocabulary: bpe_stream.Vocabulary):
        super().__init__(vocabulary)
        merges = tiktoken.Encoding("words", pat_str=bpe_stream.SPLIT, mergeable_ranks=vocabulary.ids, special_tokens={})
        self._packed = _Words(lambda word: merges.encode_ordinary(word) if len(word) <= vocabulary.reach else self.word(word.encode()))

    def packed(self, text: str) -> bytes:
        parts, at = [], 0
        for found in self._special.finditer(text):
            parts += self._stretches(text, at, found.start())
            parts.append(np.array([self.vocabulary.special[found[0]]], "<u4").tobytes())
            at = found.end()
        return b"".join([*parts, *self._stretches(text, at, len(text))])

    def _stretches(self, text: str, at: int, end: int) -> Iterator[bytes]:
        while at < end:
            cut = self._cut.search(text, at + bpe_stream.STRETCH, end)
            stop = cut.end() if cut else end
            words = self._words if self._beyond_latin.search(text, at, stop) else self._latin_words
            yield b"".join(map(self._packed.__getitem__, words.findall(text, at, stop)))
            at = stop


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(bpe_stream.Vocabulary(definition))


def sequences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end: int = 0, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """The pieces of all documents: their ids (little-endian unsigned 32-bit), where they start in their document,
    and their sequence, offset in it, its length (``window``) and its training step.

    ``tokenizer`` is a byte-level BPE definition (JSON); the default is ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names. ``end`` is the id behind each document."""
    if list(windows) != sorted({1 << w.bit_length() - 1 for w in windows}, reverse=True):
        raise ValueError("window lengths must be falling powers of two")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, longest, last = _encoder(definition), windows[0], np.array([end], "<u4").tobytes()
        next_id = next_step = TaskContext.get().partitionId() << 33
        waiting, full, held, id_type = Waiting(longest), [], 0, None

        def batch_of(packed: dict[int, list[list[Piece]]]) -> pa.RecordBatch:
            nonlocal next_id, next_step
            made = []
            for window, found in packed.items():
                for step in steps(found, window):
                    for pieces in step:
                        offset = 0
                        for p in pieces:
                            made.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, next_id, offset, window, next_step))
                            offset += len(p.ids)
                        next_id += 1
                    next_step += 1
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", *(field.split()[0] for field in RESULT.split(", "))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made) if made else [[]] * 9, types)], names)

        for batch in batches:
            id_type = batch.column("doc_id").type
            for name, document in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.frombuffer(encoder.packed(document.as_py()) + last, "<u4")
                whole = len(ids) - len(ids) % longest
                full += [[Piece(name, at, ids[at : at + longest], len(ids))] for at in range(0, whole, longest)]
                if whole < len(ids):
                    waiting.add(Piece(name, whole, ids[whole:].copy(), len(ids)))
                held += len(ids)
                if held >= HELD:
                    packed, left = pack(waiting, windows)
                    packed[longest] += full
                    yield batch_of(packed)
                    full, held = [], 0
                    for piece in left:
                        waiting.add(piece)
        if id_type is not None:
            packed, left = pack(waiting, windows)
            packed[longest] += full
            yield batch_of(packed)
            yield batch_of(last_windows(left))

    return rows.mapInArrow(run, f"doc_id {kind}, {RESULT}")
