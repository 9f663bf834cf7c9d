"""Corpus jobs as users call them, on small tables written for the test, against plain Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickwise.llm import hash_shards, jobs

GAP = r"[^\x20\x09-\x0D]+"
# Texts with credentials that are made up for the test, copies, odd characters and nulls.
STORY = "The harbour was quiet that morning, and nobody on the pier expected the old ferry to return before noon. "
TEXTS = [
    STORY + "Gulls circled above the crates while two men argued about the price of rope, salt, lamp oil and a broken compass. " + "A bell rang twice, far out, and every head turned towards the grey line where water met the sky.",
    None, "", " \n ", "password = hunter2hunter2 then AKIA" + "Q7" * 8, "deadbeef" * 5, "Ünï 漢字 🙂 short", "same line\nsame line\nother", "x " * 80,
]
TEXTS += [TEXTS[0], TEXTS[0] + " Indeed"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 2 else None, "ab"[i % 2], len(t or ""), "k", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, key string, size int")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    docs.limit(0).write.parquet(f"{path}/empty/documents.parquet")
    docs.union(docs).write.parquet(f"{path}/twice/documents.parquet")
    return path


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_tokens_and_pieces(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    found = _by_id(jobs.encode_documents(spark, folder))
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (len(x), _sha(",".join(map(str, x))), _sha(TEXTS[i] or "")) for i, x in enumerate(ids)}
    pieces = jobs.pack_documents(spark, folder).collect()
    for r in pieces:
        mine = (ids[r.doc_id] + [0])[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in mine)) and r.doc_tokens == len(ids[r.doc_id]) + 1
    assert sum(r.length for r in pieces) == sum(len(x) + 1 for x in ids)


def test_secrets(spark, folder):
    patterns = {"assign": r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 8, "access": 16, "hex": 32}
    found = _by_id(jobs.find_secrets(spark, folder))
    for i, text in enumerate(TEXTS):
        spans = [(m.start(), order, kind, m.end()) for order, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if len(m[m.re.groups and 2]) >= least[kind]]
        assert [found[i][f"n_{kind}"] for kind in patterns] == [sum(s[2] == kind for s in spans) for kind in patterns]
        assert found[i].base_sha256 == _sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))


def test_quality_mix_and_languages(spark, folder):
    words = [len(re.findall(GAP, t or "")) for t in TEXTS]
    quality, mixed, languages = (_by_id(job(spark, folder)) for job in (jobs.judge_quality, jobs.mix_sources, jobs.identify_languages))
    sources = defaultdict(list)
    for i, n in enumerate(words):
        assert quality[i].n_words == mixed[i]["size"] == n and (n >= 50 or quality[i].base_failed) and not (quality[i].base_failed and quality[i].kept)
        assert languages[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert languages[i].lang_pred == ("en" if any(map(str.isalpha, TEXTS[i] or "")) else "und")
        sources["ab"[i % 2]].append(mixed[i])
    for rows in sources.values():
        assert {r.source_size for r in rows} == {sum(r["size"] for r in rows)} and abs(sum(r.taken for r in rows) - rows[0].target) <= 2


def test_near_duplicates_and_middles(spark, folder):
    found = _by_id(jobs.find_near_duplicates(spark, folder))
    assert found[0].fingerprint == found[9].fingerprint and found[9].component_id == 0
    assert {found[i].fingerprint for i in (1, 2, 3)} == {"0" * 16} and {found[i].component_id for i in (1, 2, 3)} == {1}
    assert all(_sha(TEXTS[i] or "") == r.restored_sha256 for i, r in _by_id(jobs.move_middles(spark, folder)).items())


def _shards(rows, limit, prefix=""):
    """Shard of each row, by halving a set of rows until its bytes fit."""
    if sum(r.n_bytes for r in rows) <= limit or len({r.bits for r in rows}) == 1:
        return {r.doc_id: prefix for r in rows}
    halves = ([r for r in rows if r.bits[len(prefix)] == bit] for bit in "01")
    return {i: shard for bit, half in zip("01", halves) if half for i, shard in _shards(half, limit, prefix + bit).items()}


@pytest.mark.parametrize("limit", [jobs.SHARD_BYTES, 400, 50])
def test_shards(spark, folder, monkeypatch, limit):
    monkeypatch.setattr(jobs, "SHARD_BYTES", limit)
    found, rows = _by_id(jobs.shard_documents(spark, folder)), hash_shards.keyed(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    assert {i: r.shard for i, r in found.items()} == _shards(rows, limit)
    for r in found.values():
        assert r.n_bytes == len((TEXTS[r.doc_id] or "").encode()) and r.shard_bytes == sum(o.n_bytes for o in found.values() if o.shard == r.shard)


# Made-up addresses, and the rule that decides each.
PAGES = [
    ("https://www.example.org/en/12?x=/es/", "example.org/en/1"), ("http://EXAMPLE.org/es/a#b", "example.org/es/"), ("https://a.org/en/2", "org/"),
    ("https://notexample.org/es/1", "org/"), ("https://b.com/de/x", "com/de/"), ("https://b.com/DE/x", None), ("https://b.com?/de/", None), ("b.com/de/x", None), ("", None), (None, None),
]


def test_urls_and_page_texts(spark, tmp_path):
    html = "<html><body><nav><a href='/'>Home</a> <a href='/n'>News</a></nav><article><h1>Tides &amp; ferries</h1><p>{}</p></article><footer>Imprint</footer></body></html>"
    rows = [(i, url, html.format(f"{STORY}\n {i}") if url else None) for i, (url, _) in enumerate(PAGES)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    judged = {r.page_id: r for r in jobs.filter_urls(spark, str(tmp_path)).collect()}
    for i, (url, rule) in enumerate(PAGES):
        parts = re.match(r"[^:]*://([^/?#]*)([^?#]*)", url or "")
        assert (judged[i].host, judged[i].path) == ((parts[1].lower(), parts[2]) if parts else ("", ""))
        assert judged[i].rule == rule and judged[i].verdict in ({jobs.URL_RULES[rule]} if rule else {"allow", "block"})
    pages = {r.page_id: r for r in jobs.extract_pages(spark, str(tmp_path)).collect()}
    assert len(judged) == len(pages) == len(PAGES)
    for i, (url, _) in enumerate(PAGES):
        assert pages[i].text == (f"Tides & ferries {STORY}{i}" if url else "") and pages[i].url == url and pages[i].n_chars == len(pages[i].text)


def test_the_pipeline_keeps_each_good_text_and_its_ids(spark, folder):
    for name in ("", "/twice"):
        rows = corpus_pipeline.run(spark, f"{folder}{name}").collect()
        assert rows and all(r.exact and r.n_tokens == len(r.ids) for r in rows)
        # Copies of the story count once, but the mix may repeat what it keeps.
        assert {r.doc_id for r in rows} <= {0, 10} and 0 in {r.doc_id for r in rows}
    assert corpus_pipeline.run(spark, f"{folder}/empty").isEmpty()
