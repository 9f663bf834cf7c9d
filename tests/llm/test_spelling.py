"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tickwise.llm import spelling


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _expected(words, least_length, least_count, ratio):
    counts = {w: n for w, n in Counter(w for w in words if w is not None and len(w) >= least_length).items() if n >= least_count}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_variants_match_all_pairs(spark):
    random.seed(8)
    made = []
    for _ in range(40):
        base = "".join(random.choice("abé") for _ in range(random.randrange(3, 12)))
        for _ in range(12):
            at = random.randrange(len(base))
            made += [base[:at] + random.choice(["", "a", "b", "ÿ", base[at]]) + base[at + random.randrange(2) :]] * random.choice([1, 1, 2, 3, 9])
    # Chains of forms, shared beginnings, a very long word and its misspellings, and null.
    made += ["lettering"] * 300 + ["letterinq"] * 20 + ["letterinqs"] * 2 + ["letter"] * 3 + ["letters"] * 40 + [None, ""]
    long = "".join(random.choice("abcdefgh") for _ in range(30_000))
    made += [long] * 30 + [long[:-1]] * 2 + [long[1:]] * 2 + [long[:9000] + "x" + long[9001:]] * 3 + ["a" * 50_000] * 2 + ["a" * 49_999] * 2
    frame = spark.createDataFrame([(w,) for w in made], "word string").repartition(5)
    found = spelling.variants(frame, least_length=2, least_count=2, ratio=2)
    assert {tuple(r) for r in found.collect()} == _expected(made, 2, 2, 2)


def test_no_words_give_no_rows(spark):
    found = spelling.variants(spark.createDataFrame([], "word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.isEmpty()


def test_runs_are_of_latin_letters(spark):
    text = spark.createDataFrame([("ÉTÉ Don't x1Y\n漢字naïve",), (None,)], "text string")
    assert [r[0] for r in text.select(spelling.letter_runs(F.col("text"))).collect()] == [["ÉtÉ", "don", "t", "x", "y", "naïve"], []]
