"""Language identification in two steps: the language family first, then the language within it.

Texts are described by how often their letter pairs and triples occur, hashed to a fixed number of
features. Linear support vector machines decide one against one: first between families, then only
between the languages of the chosen family, so that close relatives get classifiers of their own.

The machines are fitted on a bounded sample of labelled documents, up to a set number per language,
which is collected as feature vectors of fixed size; every document is then classified where it lies.

Texts that are null or have no letter are ``und`` with score 0. If no labelled document exists, all are.
Repeated rows get equal answers; repeated labelled rows count as often as they occur, so that copies of one row
can take a language's sample beyond its limit. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import text_of

#: Languages by family. A language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
FEATURES = 2048
#: Most labelled documents per language that the classifiers are fitted on.
SAMPLE = 400
#: Most languages told apart: the most frequent ones among the labelled documents.
LANGUAGES = 200
UNKNOWN = "und"
#: Code points whose features are counted at once.
BLOCK = 1 << 18


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray | None:
    """Unit vector of the square roots of pair and triple frequencies; null without letters."""
    if not any(map(str.isalpha, text)):
        return None
    counts = np.zeros(FEATURES)
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[max(0, at - 2) : at + BLOCK].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where((codes < 65) | ((codes > 90) & (codes < 97)) | ((codes > 122) & (codes < 192)), np.uint32(32), codes)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        for hashed in (pairs[codes[:-1] + codes[1:] != 64], triples[pairs[:-1] != pairs[1:]]):
            counts += np.bincount(hashed >> np.uint32(21), minlength=FEATURES)
    counts = np.sqrt(counts)
    return counts / max(np.linalg.norm(counts), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, rounds: int = 200, cost: float = 30.0) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss, by accelerated
    gradient steps. Both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    weights = ahead = np.zeros(x.shape[1])
    step = 1 / (1 + 4 * cost)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ahead - 2 * cost * x.T @ (share * slack * y))
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights


class Classifier:
    """One-against-one machines between families, and between the languages of each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family(l) for l in languages], dtype=object)
        self.members = {f: sorted(set(languages[families == f])) for f in sorted(set(families))}
        self.between = self._fit(x, families, list(self.members))
        self.within = {f: self._fit(x[families == f], languages[families == f], m) for f, m in self.members.items()}

    @staticmethod
    def _fit(x: np.ndarray, labels: np.ndarray, classes: list[str]) -> dict:
        pairs = combinations(range(len(classes)), 2)
        rows = lambda a, b: (labels == classes[a]) | (labels == classes[b])
        return {(a, b): fit_machine(x[rows(a, b)], labels[rows(a, b)] == classes[a]) for a, b in pairs}

    @staticmethod
    def _vote(x: np.ndarray, machines: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most duels, by margin if tied, and the chance that its closest duel is right."""
        votes, closest = np.zeros((len(x), n)), np.full((len(x), n), np.inf)
        for (a, b), w in machines.items():
            margin = x @ w[:-1] + w[-1]
            for c, m in ((a, margin), (b, -margin)):
                votes[:, c] += (m > 0) + np.tanh(m) / (2 * n)
                closest[:, c] = np.minimum(closest[:, c], m)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.minimum(closest[np.arange(len(x)), best], 50)))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row of features."""
        chosen, score = self._vote(x, self.between, len(self.members))
        languages = np.empty(len(x), dtype=object)
        for i, (f, members) in enumerate(self.members.items()):
            mine = np.flatnonzero(chosen == i)
            best, sure = self._vote(x[mine], self.within[f], len(members))
            languages[mine] = np.array(members, dtype=object)[best]
            score[mine] *= sure
        return languages, score


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if (x := features(text)) is not None:
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([x.astype(np.float32).tobytes()])], ["lang", "x"])


def fit(labelled: DataFrame, per_language: int = SAMPLE, languages: int = LANGUAGES) -> Classifier | None:
    """Learn from rows of ``doc_id``, ``text`` and ``lang``; at most ``per_language`` of each of the most frequent
    ``languages``, those whose ids have the smallest hashes. Null if there are none."""
    luck = F.xxhash64(F.lit("sample"), "doc_id") / 2.0**64 + 0.5
    below = lambda limits: luck <= F.element_at(F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)), F.col("lang"))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    if not counts:
        return None
    # Most rows are left out where they lie, so a language that most documents are in is never gathered.
    few = labelled.filter(below({r.lang: (2 * per_language + 20) / r["count"] for r in counts})).select("lang", luck.alias("luck"), "doc_id")
    ranked = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("luck", "doc_id")))
    bounds = dict(ranked.filter(F.col("place") <= per_language).groupBy("lang").agg(F.max("luck")).collect())
    if not bounds:
        return None
    sample = labelled.filter(below(bounds)).select("lang", text_of("text").alias("text")).mapInArrow(_vectors, "lang string, x binary").collect()
    if not sample:
        return None
    sample.sort()
    return Classifier(np.stack([np.frombuffer(r.x, np.float32) for r in sample]).astype(float), np.array([r.lang for r in sample], dtype=object))


def identify(texts: DataFrame, classifier: Classifier | None, text: str = "text") -> DataFrame:
    """``texts`` with ``lang_pred`` and ``score`` added; the text column itself is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [features(t) for t in part.column("text_").to_pylist()]
                known = [i for i, x in enumerate(found) if x is not None and classifier]
                languages, scores = np.full(len(found), UNKNOWN, dtype=object), np.zeros(len(found))
                if known:
                    languages[known], scores[known] = classifier.predict(np.stack([found[i] for i in known]))
                yield pa.RecordBatch.from_arrays([part.column("row_"), pa.array(languages, pa.string()), pa.array(scores)], ["row_", "lang_", "score_"])

    others = [c for c in texts.columns if c != text]
    rows = texts.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row_"), text_of(text).alias("text_"))
    made = rows.mapInArrow(run, f"row_ {rows.schema['row_'].dataType.simpleString()}, lang_ string, score_ double")
    return made.select(*(F.col("row_")[c].alias(c) for c in others if c not in ("lang_pred", "score")), F.col("lang_").alias("lang_pred"), F.col("score_").alias("score"))
