"""Tokens, mixing, nearest vectors, archives, page texts and classifiers on invented rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import byte_bpe, mixing, nearest, quality, toxicity, web_archive
from tarmac.llm.labelled import training_texts
from tarmac.llm.main_text import extract_main_text, main_text, train_blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_ids_equal_the_tokenizer_and_decode_to_the_text(spark, rank_file):
    rng = random.Random(3)
    texts = ["".join(rng.choice("aab cdeeer\n\t'sthinéß12.,!\U0001f600　漢\x1c\x85") for _ in range(rng.randint(0, 200))) for _ in range(300)]
    texts += ["a" * 3000, "the" * 500, " " * 700, "don't  stop", None, ""]
    docs = spark.createDataFrame([(i, t, [9]) for i, t in enumerate(texts)], "doc_id long, text string, token_ids array<int>")
    known = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_file), special_tokens={})
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, rank_file), rank_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == known.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_embeddings_with_odd_components_take_no_part(spark, fresh_dir):
    noise = np.random.default_rng(3)
    rows = [(i, noise.standard_normal(6).tolist()) for i in range(300)]
    rows += [(300, None), (320, [1.0, None]), (340, [float("nan")]), (360, [float("inf"), 1.0]), (380, [9.0] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{fresh_dir}/embeddings.parquet")
    usable = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows if i < 300 or i == 380}
    want = []
    for i in (i for i in usable if i % 20 == 0):
        scores = sorted((-int(v @ usable[i]), j) for j, v in usable.items() if j != i)[:20]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, nearest.nearest_embeddings(spark, fresh_dir).collect())) == sorted(want)


@pytest.mark.parametrize("weights", [None, {"a": 5, "b": 3, "c": 2}])
def test_every_prefix_of_the_mix_is_within_one_block(spark, weights):
    rows = [(i, "a" if i % 3 else "b" if i % 2 else "c", 1) for i in range(12_000)] + [(None, None, 1), (5, "a", 1)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, slot int"), weights).collect()
    assert len(mixed) == len(rows) and len({(r.slot, r.place) for r in mixed}) == len(rows)
    owner = {}
    for r in mixed:
        assert owner.setdefault(r.slot, r.source) == r.source
    counts = spark.createDataFrame([(f"={k}", n) for k, n in Counter(r[1] for r in rows if r[1]).items()] + [("", 1)], "source string, rows long")
    slots = {r.source[1:]: r.slots for r in mixing.source_shares(counts, weights).collect()}
    assert sum(slots.values()) == mixing.CYCLE_SLOTS
    if weights:
        assert abs(slots["a"] / slots["c"] - 2.5) < 0.05
    every_source_has_blocks = range(min(max(s for s, o in owner.items() if o == name) for name in "abc"))
    for name in "abc":
        had = 0
        for s in every_source_has_blocks:
            had += owner.get(s) == name
            assert abs(had - (s + 1) * slots[name] / mixing.CYCLE_SLOTS) < 1


def test_rows_without_an_id_are_spread_and_names_may_clash(spark, fresh_dir):
    names = [f"mix_{n}" for n in ("source", "part", "at", "start", "slots", "cycle", "block", "turn", "slot")]
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"), F.lit("a").alias("source"),
                                      *[F.col("id").alias(n) for n in names])
    rows.repartition(4).write.parquet(f"{fresh_dir}/docs")
    docs = spark.read.parquet(f"{fresh_dir}/docs")
    sizes = [r["count"] for r in docs.groupBy(mixing.dealt_part(docs, "doc_id", 40)).count().collect()]
    assert len(sizes) == 40 and max(sizes) < 700
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "slot", "place"]
    assert mixed.select("slot", "place").distinct().count() == 20_000
    assert mixed.where(" or ".join(f"{n} <> mix_at" for n in names)).count() == 0
    assert mixed.select("mix_at").distinct().count() == 20_000
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_token_table_keeps_the_mixed_order(spark, fresh_dir):
    rows = [(i, "abac"[i % 4] if i < 8000 else "a", "word " * (i % 50)) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        corpus_pipeline.mix(spark, docs, "").write.option("maxRecordsPerFile", 700).parquet(f"{fresh_dir}/mixed")
        corpus_pipeline.tokenize(spark, spark.read.parquet(f"{fresh_dir}/mixed"), "").write.parquet(f"{fresh_dir}/tokens")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tokens = spark.read.parquet(f"{fresh_dir}/tokens")
    assert tokens.select("mix_file").distinct().count() > 8
    order = [r.source for r in tokens.orderBy("mix_file", "mix_row").select("source").collect()]
    assert len(order) == len(rows)
    weight = {s: n ** 0.5 for s, n in Counter(order).items()}
    for start in range(0, 6400, 800):
        had = Counter(order[start:start + 800])
        for source in "abc":
            assert abs(had[source] - 800 * weight[source] / sum(weight.values())) <= 2 * mixing.BLOCK_ROWS


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 100)
    rng = np.random.RandomState(1)
    rows = [(i, rng.randint(-9, 9, 8).tolist()) for i in range(500)] + [(600, [0] * 8), (601, [1, 2]), (602, None), (None, [1] * 8)]
    got = defaultdict(list)
    for r in nearest.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    usable = [(i, v + [0] * (8 - len(v))) for i, v in rows if i is not None and v is not None]
    for q, v in usable:
        if q % 20 == 0:
            want = sorted(((i, int(np.dot(v, w))) for i, w in usable if i != q), key=lambda x: (-x[1], x[0]))[:7]
            assert got.pop(q) == want
    assert not got


def test_archive_round_trip_and_lookup(spark, fresh_dir):
    pages = [(1, "http://a.example.org/x?b=1", "<p>one\r\n\r\ntwo</p>"), (2, "http://www.example.org/", None), (3, "https://b.example.org:81/", ""),
             (4, "http://a.example.org/x?b=1", "<p>one\r\n\r\ntwo</p>"), (5, None, "é"), (6, "http://[broken", "six"), (6, "http://[broken", "six")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(df, fresh_dir)
    rows = web_archive.read_archive(spark, fresh_dir, df).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows) == Counter([
        ("1", "revisit", "4", 17), ("4", "response", None, 17), ("2", "revisit", "3", 0), ("3", "response", None, 0),
        ("5", "response", None, 2), ("6", "response", None, 3), ("6", "response", None, 3)])
    index = web_archive.CaptureIndex(fresh_dir)
    assert sorted(line[1] for line in index.find("http://a.example.org/x?b=1")) == ["1", "4"]
    assert list(index.find("http://a.example.org/other")) == []


def test_archive_lookup_keeps_the_directory_of_wanted_urls_only(spark, fresh_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 5)
    often = "http://often.example.org/"
    pages = [(i, f"http://h{i % 40}.example.org/{i}" if i % 3 else often, f"page {i}") for i in range(300)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(df, fresh_dir)
    rows = web_archive.read_archive(spark, fresh_dir, df).collect()
    assert Counter((int(r.page_id), r.url, r.payload.decode()) for r in rows) == Counter(pages)
    index = web_archive.CaptureIndex(fresh_dir)
    index.expect([web_archive.url_key(pages[1][1]), web_archive.url_key(pages[299][1])])
    assert 1 <= len(index.blocks) <= 4
    for url in (pages[1][1], often, pages[299][1], "http://zz.example.org/"):
        assert sorted(int(line[1]) for line in index.find(url)) == [i for i, u, _ in pages if u == url]
    assert web_archive.read_archive(spark, fresh_dir, df.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header><a href=/>Home</a></header>
<div class="cookie-notice">We use cookies.</div><nav><ul><li><a href="/a">A</a></li></ul></nav><article><h1>Title &amp; more</h1>
<p>First <b>bold</b>
text with a <a href="x">link</a>.<p>Short.<form><input value="q">Search</form><section id="comments"><p>Nice post, thanks for writing it!</p></section></article>
<aside>Related things to read</aside><footer>&copy; nobody</footer></body></html>"""


def test_main_text_leaves_furniture_out(spark):
    rows = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "plain words without any markup but enough of them to be a text of its own, clearly so, as the reader sees at once"), (5, "u", "<nav>x")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1].text == "Title & more\n\nFirst bold text with a link.\n\nShort."
    assert [got[i].text for i in (2, 3, 5)] == ["", "", ""] and got[4].text == rows[3][2]
    assert all(r.n_chars == len(r.text) for r in got.values())


STORY = "<h1>A day at the gate</h1><p>The first flight left on time and the second one waited for its crew until noon.</p><p>Nobody minded.</p>"


@pytest.mark.parametrize("before, after", [
    ('<div class="content has-sidebar">', "</div>"), ('<article class="post no-sidebar">', "</article>"), ('<main id="with-header">', "</main>"),
    ('<div class="sidebar-right"><article>', "</article></div>"), ('<main class="sidebar"><div class="side-nav"><article class="share">', "</article></div></main>"),
    ('<div class="layout-sidebar"><div class="content-sidebar">', "</div></div>"), ('<div id="content" class="sidebar-right">', "</div>")])
def test_names_of_the_layout_do_not_hide_an_article(before, after):
    """The comment and the page are made up for this test."""
    around = ('<div class="site-header"><p>The daily paper of the airport and its many friends</p></div>',
              '<div id="comments" class="post-comments"><article class="comment-body"><p>What a nice story, thank you for it!</p></article></div>'
              '<div class="cookie-notice"><p>We would like to store a few cookies on your device.</p></div>')
    text = main_text(around[0] + before + STORY + after + around[1], train_blocks())
    assert text == "A day at the gate\n\nThe first flight left on time and the second one waited for its crew until noon.\n\nNobody minded."


PARAGRAPH = " ".join(["Plain words of a long paragraph that tells a story in many sentences."] * 4)


@pytest.mark.parametrize("page", [
    f"<body><p>{PARAGRAPH}</p><p><a href=x>See the full report</a></p></body>",
    f"<body><div><p>{PARAGRAPH}</p></div><nav><a href=x>Home</a></nav></body>",
    f"<html><head><title>Name</title><meta charset=utf-8><body><article><p>{PARAGRAPH}</p></article></body>",
    f"<body><svg class=mark /><article><p>{PARAGRAPH}</p></article>",
    f"<body><button>Menu<div><p>{PARAGRAPH}</p></div>",
    f"<body><form id=page><div><p>{PARAGRAPH}</p></div><select><option>One<option>Two</select></form>",
    f"<body><form class=search><input> Find</form><article><p>{PARAGRAPH}</p></article><object data=x>",
])
def test_loose_markup_loses_no_article(page):
    assert main_text(page, train_blocks()) == PARAGRAPH


def test_classifiers_on_held_out_texts(spark):
    """The insults and the junk are made up for this test."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8)))
    docs, labels = [], []
    for i in range(1500):
        words = [word() for _ in range(rng.randint(5, 80))]
        toxic, poor = i % 7 == 0, i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zzgrumpf", "qqblork"])
        if poor:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame([*docs, (5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held = docs.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = quality.train_quality(docs, labels)
    right = quality.add_quality(held, model).select(((F.col("quality_score") >= 0.3) == (F.col("quality") == 1)).cast("double").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.97
    lexicon, trees = toxicity.train_toxicity(docs, labels)
    right = toxicity.add_toxicity(held, lexicon, trees).select(((F.col("toxicity_score") >= 0.5) == (F.col("toxic") == 1)).cast("double").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.97
    assert all(0 <= r.quality_score <= 1 for r in quality.add_quality(docs.where("doc_id >= 5000"), model).collect())
    none = labels.limit(0)
    assert {r.quality_score for r in quality.add_quality(docs, quality.train_quality(docs, none)).collect()} == {0.5}
    assert toxicity.add_toxicity(docs.limit(0), *toxicity.train_toxicity(docs, none)).count() == 0


def test_training_texts_stay_within_their_limit(spark):
    docs = spark.createDataFrame([(1, f"copy {i}") for i in range(500)] + [(i, None) for i in range(2, 60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)] * 2, "doc_id long, toxic int")
    assert training_texts(docs, labels, "toxic", 10).count() <= 10
    every = {r.doc_id: r.text for r in training_texts(docs, labels, "toxic").collect()}
    assert len(every) == training_texts(docs, labels, "toxic").count() > 30 and every.get(1, "copy 0") == "copy 0"


def test_a_filter_by_quality_keeps_all_columns(spark):
    docs = spark.createDataFrame([(1, "some text", 7.0)], "doc_id long, text string, quality_score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.drop_low_quality(docs, quality.train_quality(docs, none)).collect() == docs.collect()
