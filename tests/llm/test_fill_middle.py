"""Fill-in-the-middle texts against plain string slices, and back."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickwise.llm import fill_middle

random.seed(2)
#: Odd texts; some hold marks that are made up for the test.
TEXTS = [None, "", "a", "é漢🙂", "no <M> here", "almost < P> <", "".join(random.choice("aé漢🙂 \n<>PSM") for _ in range(5000)), *("word %d " % i * (i % 9 + 1) for i in range(200))]


def _expected(doc_id, text, percent=90):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in fill_middle.MARKS) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("stretch", [7, 1 << 20])
def test_texts_are_cut_and_restored(spark, monkeypatch, stretch):
    monkeypatch.setattr(fill_middle, "STRETCH", stretch)
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "repeated"), (None, "no id at all", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    found = fill_middle.rewrite(docs)
    found = found.withColumn("back", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, found)) == sorted(str(r) for r in found if tuple(r)[1:-1] == _expected(r.doc_id, r.back))
    assert sorted((str(r.doc_id), r.back) for r in found) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_cut_handles_slices_and_long_texts():
    import numpy as np
    import pyarrow as pa

    texts = pa.array(["skipped é", "héllo", "", "漢字🙂"]).slice(1)
    pieces = fill_middle.cut(texts, np.array([1, 0, 1]), np.array([3, 0, 9]))
    assert [p.to_pylist() for p in pieces] == [["h", "", "漢"], ["él", "", "字🙂"], ["lo", "", ""]]
    assert [p[0].as_py() for p in fill_middle._cut_long(TEXTS[6] * 300, 10, 1_400_000)] == [(TEXTS[6] * 300)[:10], (TEXTS[6] * 300)[10:1_400_000], (TEXTS[6] * 300)[1_400_000:]]


def test_an_empty_table_gives_no_texts(spark):
    assert fill_middle.rewrite(spark.createDataFrame([], "doc_id string, text string")).isEmpty()
