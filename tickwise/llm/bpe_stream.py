"""Byte-level BPE as a stream: tokens leave as soon as no later byte can change them.

A sequence of tokens is what the merge list makes of its bytes exactly if that holds for each two
neighbours alone. So every prefix of a word has one last token, found from the last tokens of shorter
prefixes, and the encoder needs only those. No token is longer than the longest one of the vocabulary:
whatever follows, the next token starts within that reach. Tokens on which all starts within reach agree
are final and are emitted; memory stays constant however long a word is.

Between words the same holds for the split pattern: it never looks past white space that follows
another character, so texts are cut there. Ids turn back into text byte by byte, with a decoder that
keeps an unfinished character until its last byte arrives.

Null and empty texts have no tokens. Special tokens in a text become their own ids.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tickwise.llm.common import text_of

#: How byte-level BPE splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters with the Unicode property White_Space, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters of text handled at once.
STRETCH = 1 << 16
#: Spellings kept for words seen before.
REMEMBERED = 150_000
#: Documents turned into Arrow columns at once.
ROWS = 512


def _byte_characters() -> dict[str, int]:
    """The printable stand-in of every byte in vocabulary files: itself, or the next free character from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _latin_split() -> str:
    """SPLIT for texts of the first 256 characters, with its classes spelt out for the faster ``re``."""
    of = lambda kind: "".join(re.escape(c) for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind)
    letters, digits = of("L"), of("N")
    space = "\\t-\\r \\x85\\xa0"
    spelt = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letters}{digits}]")
    return spelt.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{digits}]").replace(r"\s", f"[{space}]").replace(r"\S", f"[^{space}]")


class Vocabulary:
    """Tokens as bytes, merge ranks, and which tokens can stand side by side."""

    def __init__(self, definition: str):
        spec, to_byte = json.loads(definition), _byte_characters()
        raw = lambda token: bytes(to_byte[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.reach = max(map(len, self.ids))
        self._stands: dict[tuple, bool] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """A short word after all merges, lowest rank and leftmost first."""
        pieces = [word[i : i + 1] for i in range(len(word))]
        none, rank_of = len(self.ranks), self.ranks.get
        ranks = [rank_of(pair, none) for pair in zip(pieces, pieces[1:])]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((pieces[at - 1], pieces[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((pieces[at], pieces[at + 1]), none)
        return pieces

    def stands(self, before: bytes, token: bytes) -> bool:
        """Whether merging leaves ``token`` whole after ``before`` (empty at the start of a word)."""
        key = (before, token)
        if (known := self._stands.get(key)) is None:
            if len(self._stands) >= 4 * REMEMBERED:
                self._stands.clear()
            known = self._stands[key] = self.merged(before + token) == [t for t in key if t]
        return known


class Encoder:
    """Turns text into ids, one stretch at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._words, self._latin_words, self._beyond_latin = regex.compile(SPLIT), re.compile(_latin_split()), re.compile(r"[^\x00-\xff]")
        self._cut = re.compile(f"[^{SPACE}](?=[{SPACE}])")
        self._special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")
        self._known = _Spellings(lambda word: tuple(self.word(word.encode())))

    def encode(self, text: str) -> Iterator[list[int]]:
        """The ids of a text, stretch by stretch."""
        at = 0
        for found in self._special.finditer(text):
            yield from self._plain(text, at, found.start())
            yield [self.vocabulary.special[found[0]]]
            at = found.end()
        yield from self._plain(text, at, len(text))

    def _plain(self, text: str, at: int, end: int) -> Iterator[list[int]]:
        while at < end:
            cut = self._cut.search(text, at + STRETCH, end)
            stop = cut.end() if cut else end
            words = self._words if self._beyond_latin.search(text, at, stop) else self._latin_words
            yield list(chain.from_iterable(map(self._known.__getitem__, words.findall(text, at, stop))))
            at = stop

    def word(self, word: bytes) -> Iterable[int]:
        """The ids of one word. If its end is within reach from the start, all are final at once."""
        if len(word) <= self.vocabulary.reach:
            return map(self.vocabulary.ids.__getitem__, self.vocabulary.merged(word))
        return self._long_word(word)

    def _long_word(self, word: bytes) -> Iterator[int]:
        """The ids of one word, each as soon as it is final."""
        ids, stands, reach = self.vocabulary.ids, self.vocabulary.stands, self.vocabulary.reach
        last: list[tuple[bytes, int]] = [(b"", 0)]  # of each prefix since the last final token: its last token, and where that starts
        base = 0
        for end in range(1, len(word) + 1):
            for start in range(max(base, end - reach), end):
                token = word[start:end]
                if token in ids and stands(last[start - base][0], token):
                    last.append((token, start))
                    break
            if end - base >= 4 * reach:
                done = self._final(last, base, end - reach)
                yield from (ids[t] for t in self._tokens(last, base, done))
                last, base = last[done - base :], done
        yield from (ids[t] for t in self._tokens(last, base, len(word)))

    @staticmethod
    def _tokens(last: list[tuple[bytes, int]], base: int, end: int) -> list[bytes]:
        tokens = []
        while end > base:
            token, end = last[end - base]
            tokens.append(token)
        return tokens[::-1]

    @staticmethod
    def _final(last: list[tuple[bytes, int]], base: int, oldest: int) -> int:
        """The latest boundary that all prefixes ending after ``oldest`` have in common."""
        ends = set(range(oldest + 1, base + len(last)))
        while len(ends) > 1:
            ends.add(last[(latest := max(ends)) - base][1])
            ends.remove(latest)
        return ends.pop()


class _Spellings(dict):
    """Ids of words seen lately: those since the dictionary was last full, and those of the time before."""

    def __init__(self, spell):
        super().__init__()
        self._spell, self._older = spell, {}

    def __missing__(self, unit: str) -> tuple[int, ...]:
        ids = self._older.get(unit) or self._spell(unit)
        if len(unit) <= 64:
            if len(self) >= REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[unit] = ids
        return ids


class Decoder:
    """Turns ids back into text; bytes that are no valid UTF-8 become replacement characters."""

    def __init__(self, definition: str):
        spec, to_byte = json.loads(definition), _byte_characters()
        self._bytes = {i: bytes(map(to_byte.__getitem__, token)) for token, i in spec["model"]["vocab"].items()}
        self._bytes |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, ids: Iterable[int], block: int = 4096) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), block):
            yield state.decode(b"".join(map(self._bytes.__getitem__, ids[at : at + block])))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(Vocabulary(definition))


@lru_cache(maxsize=1)
def _decoder(definition: str) -> Decoder:
    return Decoder(definition)


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _map_column(df: DataFrame, source: str, target: str, kind, convert) -> DataFrame:
    """``df`` with ``target`` added (or replaced): ``convert`` of a few values of ``source`` at a time."""

    others = [c for c in df.columns if c != target]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([*map(part.column, others), convert(part.column(source))], [*others, target])

    schema = StructType([df.schema[c] for c in others]).add(target, kind)
    return df.mapInArrow(run, schema)


def encode(df: DataFrame, text: str = "text", ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Add the token ids of a text column. ``tokenizer`` is a byte-level BPE definition (JSON);
    the default is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    definition = _definition(tokenizer)

    def convert(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        found = [np.fromiter(chain.from_iterable(encoder.encode(t or "")), np.int32) for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.zeros(0, np.int32)]))

    return _map_column(df, text, ids, ArrayType(IntegerType()), convert)


def decode(df: DataFrame, ids: str = "ids", text: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """Add the text of a column of token ids; null ids give empty text."""
    definition = _definition(tokenizer)

    def convert(lists: pa.Array) -> pa.Array:
        decoder = _decoder(definition)
        return pa.array(["".join(decoder.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else [])) for x in lists], pa.string())

    return _map_column(df, ids, text, StringType(), convert)


def round_trip(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Id, token ids and decoded text of every document."""
    ids = encode(docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text")), tokenizer=tokenizer).drop("text")
    return decode(ids, tokenizer=tokenizer)
