"""Corpus operators on small made-up rows: brute force, round trips, and odd inputs."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import bpe_stream, common, components, hash_shards, html_text, language_id, paragraph_sketch, quality_ledger, secret_scan, simhash_dedup, source_mix, url_filter

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, fingerprint string, size int, row string"
WORDS = "the of and to in is that for it was on are as with his they be at one have this from or had by".split()


def _rows(spark, texts, **columns):
    rows = [(i, t, *(columns.get(c, [None] * len(texts))[i] for c in ("lang", "source")), len(t or ""), "k", "f", 1, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    text = lambda n: " ".join(random.choice(WORDS) + str(random.randrange(40)) + random.choice(["", "", ",", ".\n"]) for _ in range(n))
    made = [text(n) for n in (1, 3, 60, 200, 400, 900)]
    return [*made, None, "", " \n\t ", "Ünï © 漢字 🙂", made[3], made[3] + " end", "a b " * 300, "x" * 5000, "#$% " * 80]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = _rows(spark, texts, source=[None, "a", "b", "b", "c"] * 3)
    # Repeated rows and missing ids.
    nameless = rows.filter("doc_id in (4, 5)").withColumn("doc_id", F.lit(None).cast("long"))
    return rows.union(rows.filter("doc_id in (3, 6)")).union(nameless)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measurements_match_a_plain_count(docs):
    for r in docs.select("text", quality_ledger.ledger(F.col("text")).alias("l")).collect():
        w, m = _words(r.text), r.l.m
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if _words(x)]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (m.n_symbols, m.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)))
        assert bool(r.l.failures & 1) == (len(w) < 50)


def test_policies_and_ablation_are_bit_arithmetic(spark, docs):
    bits = spark.createDataFrame([(0b1,), (0b1,), (0b11,), (0b100,), (0,)], "failures long")
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_ledger.ablation(bits, "base").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}
    kept = quality_ledger.keep_good(docs, "base")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 4, 5, 10, 11, None}


def test_near_duplicates_match_all_pairs(docs):
    found = simhash_dedup.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = {r.fingerprint & (2**64 - 1) for r in found}
    groups = {p: {q for q in prints if (p ^ q).bit_count() <= 2} for p in prints}
    for _ in prints:
        groups = {p: set().union(*(groups[q] for q in g)) for p, g in groups.items()}
    for r in found:
        group = groups[r.fingerprint & (2**64 - 1)]
        assert r.component_id == min((x.doc_id for x in found if x.doc_id is not None and x.fingerprint & (2**64 - 1) in group), default=None)


def test_fingerprint_bits_are_the_majority_of_the_hashes(docs):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for r in docs.select("text", simhash_dedup.shingle_hashes(F.coalesce("text", F.lit("")), 3).alias("h")).collect():
        w = _words((r.text or "").translate(low))
        runs = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        assert [h & (2**64 - 1) for h in r.h] == [xxhash.xxh64_intdigest(x, 42) for x in runs]
    values, offsets = np.array([1, 3, 2, 7], np.int64), np.array([0, 3, 3, 4])
    assert simhash_dedup.majority_bits(values, offsets).tolist() == [3, 0, 7]


def test_crowded_anchors_lose_no_link(spark, monkeypatch):
    random.seed(5)
    center = random.getrandbits(63)
    near = {center ^ sum(1 << b for b in random.sample(range(63), random.randrange(5))) for _ in range(250)}
    frame = spark.createDataFrame([(p,) for p in near], "fingerprint bigint")
    want = {(max(a, b), min(a, b)) for a in near for b in near if a != b and (a ^ b).bit_count() <= 2}
    for crowd in (4, 10_000):
        monkeypatch.setattr(simhash_dedup, "CROWD", crowd)
        assert {(max(r.a, r.b), min(r.a, r.b)) for r in simhash_dedup.links(frame).collect()} == want


def test_near_duplicates_are_never_joined_by_broadcast(docs, monkeypatch):
    plans = []

    def landed(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return common.land(df, name)

    for module in (simhash_dedup, components):
        monkeypatch.setattr(module, "land", landed)
    simhash_dedup.keep_one(docs).count()
    found = simhash_dedup.near_duplicates(docs)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_workers_get_long_texts_in_small_batches(spark):
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 1000).alias("text"))
    before = spark.conf.get(common.BATCH_BYTES)
    with common.small_batches(spark, "100k"):
        found = [r.n for r in texts.mapInArrow(sizes, "n long").collect()]
    assert max(found) < 200_000 and sum(found) >= 3_000_000 and spark.conf.get(common.BATCH_BYTES) == before


def test_one_document_of_each_class_stays(docs):
    kept = simhash_dedup.keep_one(docs)
    classes = simhash_dedup.near_duplicates(docs).select("root").distinct().count()
    assert kept.columns == docs.columns and kept.count() == classes


def test_bpe_matches_the_library_and_round_trips(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    more = docs.union(docs.limit(1).withColumn("text", F.lit("a<|endoftext|> b's\x1c  \x85 ½²x")))
    for r in bpe_stream.decode(bpe_stream.encode(more)).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_long_words_stream_as_they_encode():
    definition = bpe_stream._definition(None)
    encoder, decoder = bpe_stream._encoder(definition), bpe_stream._decoder(definition)
    random.seed(1)
    for alphabet in ("ab", "etaoin", "-=", "é漢"):
        word = "".join(random.choice(alphabet) for _ in range(3000)).encode()
        ids = list(encoder.word(word))
        whole = encoder.vocabulary.merged(word)
        assert ids == [encoder.vocabulary.ids[t] for t in whole]
        assert "".join(decoder.decode(ids, block=7)) == word.decode()


def test_secrets_are_found_linked_and_redacted(spark):
    key, access = "aB3" * 13 + "Z", "AKIA" + "Q7" * 6  # made up for the test
    far = " word" * 100
    made = [f"é password = hunter2hunter2 {access} x", f"{access} then {key}", f"{key}{far}", f"login: bob {far} {key}", "deadbeef" * 4, "token=short", None, ""]
    docs = _rows(spark, made)
    docs = docs.union(docs.filter("doc_id = 1"))
    found = {r.doc_id: [(s.kind, made[r.doc_id][s.start : s.end]) for s in r.spans] for r in secret_scan.secrets(docs).collect()}
    assert found[0] == [("assign", "password = hunter2hunter2"), ("access", access)]
    assert found[1] == [("access", access), ("key", key)]
    assert found[2] == found[3] == found[5] == found[6] == found[7] == []
    assert found[4] == [("hex", "deadbeef" * 4)]
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns and clean.count() == 9
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == "é [SECRET] [SECRET] x" and texts[1] == "[SECRET] then [SECRET]" and texts[2] == made[2] and texts[6] is None


def test_a_mix_meets_each_target(docs):
    sizes = source_mix.sized(docs)
    rows = source_mix.take(sizes, source_mix.cuts(sizes)).collect()
    by_target = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(rows) == docs.count()
    for (size, target), taken in by_target.items():
        assert abs(sum(taken) - target) <= 2 and target <= 3 * size
    assert sum(t for _, t in by_target) == pytest.approx(sum(r.size for r in rows))
    assert source_mix.mix(docs).columns == docs.columns


def test_full_sources_pass_their_excess_on(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size bigint")
    found = {r.source: r.target for r in source_mix.targets(sources, (5, 2, 1), 3).collect()}
    assert found == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 970 / 3, None: 0})


def test_shards_fit_and_split_only_where_needed(spark, docs):
    rows = hash_shards.shard(docs, 3000).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
    assert len(rows) == docs.count()
    for name, members in shards.items():
        total = sum(r.n_bytes for r in members)
        assert total == members[0].shard_bytes and (total <= 3000 or len({r.n_bytes for r in members}) == 1)
        assert not any(other != name and other.startswith(name) for other in shards)
        parent = sum(r.n_bytes for s, m in shards.items() if s.startswith(name[:-1]) for r in m)
        assert not name or parent > 3000
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    assert hash_shards.shard(many, 2).groupBy("shard").count().agg(F.max("count")).first()[0] <= 2


def test_changed_passages_are_recovered_exactly():
    old, new = "one. two. three. three. four", "one. two. three. five. six. " + "seven. " * 400
    a, b = paragraph_sketch.digests([old, "same"]), paragraph_sketch.digests([new, "same"])
    keys, pairs, signs = paragraph_sketch.differences(a, b, 2)
    want = set(a[0][a[1] == 0].tolist()) ^ set(b[0][b[1] == 0].tolist())
    assert set(keys.tolist()) == want and set(pairs.tolist()) == {0} and len(keys) == len(want)
    assert paragraph_sketch.likeness(a, b, 2)[1] == 1


def _edited(text, following):
    return text[: len(text) - len(text) // 4] + following[: len(text) // 4]


def test_each_text_is_compared_with_its_edit(spark, texts):
    # Texts without punctuation and in another script are made up for the test, as are text ids.
    random.seed(9)
    texts = [*texts, " ".join(random.choices(WORDS, k=400)), "".join(chr(random.randrange(0x4E00, 0x5000)) + "。" * (i % 12 == 11) for i in range(500))]
    want = {}
    for i, text in enumerate(t or "" for t in texts):
        following = texts[(i + 1) % len(texts)] or ""
        found = [Counter(p for p in paragraph_sketch.PASSAGE.findall(t) if p) for t in (text, _edited(text, following), following)]
        alike = lambda a, b: 1.0 if not a and not b else (a & b).total() / (a | b).total()
        want[i] = (hashlib.sha256(_edited(text, following).encode()).hexdigest(), alike(*found[:2]), alike(*found[::2]))
    edit = lambda text, following: text[: len(text) - len(text) // 4] + following[: len(text) // 4]
    numbered = _rows(spark, texts)
    for docs, name in ((numbered, int), (numbered.withColumn("doc_id", F.format_string("doc-%05d", "doc_id")), lambda x: int(x[4:]))):
        rows = {name(r.doc_id): r for r in paragraph_sketch.compare_edits(docs, edit).collect()}
        for i, (sha, near_edited, near_next) in want.items():
            assert (rows[i].edited_sha256, rows[i].near_edited, rows[i].near_next) == (sha, pytest.approx(near_edited), pytest.approx(near_next))
        assert rows[3].fingerprint == rows[10].fingerprint
        assert all(rows[i].near_edited > 0.3 > rows[i].near_next for i in (5, len(texts) - 2, len(texts) - 1))


def test_ranges_hold_alike_many_documents(spark):
    ids = spark.range(4000).select((F.col("id") + F.when(F.col("id") % 2 == 0, 10**12).otherwise(0)).alias("doc_id"))
    counts = [r["count"] for r in ids.groupBy(paragraph_sketch._ranges(ids, 64)).count().collect()]
    assert len(counts) > 50 and max(counts) < 200


def test_held_out_languages_are_recognised(spark):
    random.seed(2)
    syllables = {"de": "ung ver sch ein ich keit", "en": "the ing tion er wh ou", "fr": "eau que ment oi aux ré", "es": "ción os ado ll ñe mente"}
    text = lambda lang: " ".join("".join(random.choices(syllables[lang].split(), k=3)) for _ in range(30))
    langs = [random.choice(list(syllables)) for _ in range(300)]
    docs = _rows(spark, [*map(text, langs), None, "12 34 !"], lang=[*langs, "de", None])
    classifier = language_id.fit(docs.filter("doc_id < 150 and lang is not null"))
    rows = language_id.identify(docs, classifier).filter("doc_id >= 150").collect()
    right = [r.lang_pred == r.lang for r in rows if r.doc_id < 300]
    assert sum(right) > 0.97 * len(right) and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id >= 300} == {"und"}
    assert language_id.fit(docs.limit(0)) is None
    assert language_id.identify(docs, None).filter("lang_pred <> 'und'").isEmpty()


def test_urls_follow_the_longest_rule_then_the_model(spark):
    urls = [f"https://Good{i}.example.org/news/{i}?q=1" for i in range(60)] + [f"http://spam{i}.example.com/de/x{i}" for i in range(60)]
    urls += ["http://example.org/es/1", "http://notorg/x", "nothing", None, "x://a.com", "https://good7.net/news/7?q=1", "http://spam9.net/de/x9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    found = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("good0.example.org", "/news/0", "org/", "allow")
    assert (found[120].rule, found[120].verdict) == ("example.org/es/", "block")
    assert [found[i].rule for i in range(121, 127)] == [None] * 6
    assert [(found[i].host, found[i].path) for i in (122, 123, 124)] == [("", ""), ("", ""), ("a.com", "")]
    assert (found[125].verdict, found[126].verdict) == ("allow", "block")
    assert {r.verdict for r in url_filter.judge(pages.filter("page_id > 120"), rules).collect()} == {"allow"}


def test_a_digit_tells_urls_apart(spark):
    urls = [f"http://{host}.example.org/en/{i}" for host in ("news", "newsnews") for i in range(100, 300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_filter.judge(pages, {"news.example.org/en/2": "allow", "news.example.org/en/1": "block"}).filter("rule is null").collect()
    scores = {digit: [r.score for r in found if r.path.startswith(f"/en/{digit}")] for digit in (1, 2)}
    assert len(scores[1]) == len(scores[2]) == 100 and max(scores[1]) < 0 < min(scores[2])
    assert {r.verdict for r in found if r.score < 0} == {"block"}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site <a href=/>Home</a></header><nav><a href=1>One</a></nav>
<div class="cookie-notice">We use cookies</div><div id=wrap><h1>Big &amp; small</h1><p>First <b>par</b>t of the story,
with a <a href="x>y">link</a> in it.<p>Yes.</p><script>var a="</p>";</script><form>Name <input></form><aside>See also</aside>
<div class="ad">Buy</div><p>Last words of the story &lt;here&gt;.</p></div><section class="comments"><p>I liked the story very much</p></section><footer>&copy; me</footer>"""


def test_only_the_article_is_extracted():
    want = "Big & small First part of the story, with a link in it. Yes. Last words of the story <here>."
    assert html_text.main_text(PAGE) == want
    assert html_text.main_text(PAGE.replace("<div id=wrap>", "<article>").replace("</div><section", "</article><section")) == want
    for odd in ("", "<", "<p", "<!-- ", "<script>x", "</p></p>"):
        assert html_text.main_text(odd) in ("", "<")


def test_names_that_mention_a_part_do_not_hide_the_article():
    story = "<h1>Title</h1><p>A story of some words that stays.</p>"
    want = "Title A story of some words that stays."
    for opened in ("div class='site has-sidebar'", "main class='content no-sidebar'", "article class='post comments-open'", "div class=responsive", "div aria-label='How to share a flat'", "article class=header"):
        assert html_text.main_text(f"<{opened}>{story}</{opened.split()[0]}>") == want
    assert html_text.main_text(f"<div class='page sidebar'><article>{story}</article></div>") == want
    replies = "<div id=comments><article class=comment><p>I liked the story very much</p></article></div>"
    for part in (replies, "<div class='site-header'>Our site has many words</div>", "<aside><article>Another story of ours</article></aside>", "<p><span class=ad>Buy these fine words</span></p>"):
        assert html_text.main_text(f"<main><article>{story}</article>{part}</main>") == want


def test_a_story_outside_of_article_tags_is_read():
    story = "<div>The story starts with a block of some words.</div><div>It goes on with another block of words.</div>"
    teasers = "<article><a href=1>Read about something else</a></article><article><a href=2>And about a third thing</a></article>"
    want = "The story starts with a block of some words. It goes on with another block of words."
    assert html_text.main_text(f"<div>{story}</div>{teasers}") == html_text.main_text(f"{teasers}<div>{story}</div>") == want


def test_missing_end_tags_and_links_keep_the_article():
    story = "<p>The story starts with a paragraph of some words here.</p><p>It goes on with another paragraph of words, and ends.</p>"
    plain = "The story starts with a paragraph of some words here. It goes on with another paragraph of words, and ends."
    menu = "<ul><li><a href=1>One</a><li><a href=2>Two</a></ul>"
    cases = [
        (f"<article><a name=top>{story}</article>", plain),
        (f"<p class=ad>Buy{story}", plain),
        (f"<ul><li class=share>Share<li>First point of the story in words<li>Second point of the story in words</ul>", "First point of the story in words Second point of the story in words"),
        (f"{menu}<h1><a href=x>What the story is about</a></h1>{story}", f"What the story is about {plain}"),
        (f"<main>{story}<ul><li><a href=1>The first source we used</a><li><a href=2>The second source we used</a></ul>{story}</main>{menu}", f"{plain} The first source we used The second source we used {plain}"),
        (f"<table><tr><td class=ad>Buy<td>{story}</table>", plain),
    ]
    for page, want in cases:
        assert html_text.main_text(page) == want


def test_the_tree_alone_tells_text_from_menus():
    # Pages without any telling names or tags, made up for the test.
    random.seed(4)
    words = lambda n: " ".join(random.choices(WORDS, k=n))
    linked = lambda n: f"<div><a href=x>{words(n)}</a></div>"
    right = total = 0
    for _ in range(200):
        made = [(linked(random.randint(1, 3)), False) for _ in range(random.randint(2, 8))]
        made += [(f"<div>{words(random.randint(4, 10))}</div>", True), *((f"<div>{words(random.randint(15, 120))}</div>", True) for _ in range(random.randint(2, 9)))]
        made += [(linked(random.randint(2, 12)), False) for _ in range(random.randint(2, 8))]
        found = html_text.blocks("".join(block for block, _ in made))
        verdicts = [html_text.is_text(shape) for shape in html_text.shapes([b[1:] for b in found])]
        right += sum(v == label for v, (_, label) in zip(verdicts, made, strict=True))
        total += len(made)
    assert right > 0.97 * total


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    sizes = source_mix.sized(none)
    results = [simhash_dedup.near_duplicates(none), simhash_dedup.keep_one(none), secret_scan.secrets(none), secret_scan.redact(none), source_mix.take(sizes, source_mix.cuts(sizes)), source_mix.mix(none),
               hash_shards.shard(none, 10), paragraph_sketch.compare_edits(none, _edited), bpe_stream.round_trip(none), url_filter.judge(pages, {"org/": "allow"}), html_text.extract(pages)]
    assert all(r.isEmpty() for r in results)
