"""Ranked lexical search against brute force on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tarmac.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or ""))


def expected(docs: list[tuple], queries: set[tuple], k: int) -> Counter:
    held = [(i, terms(t)) for i, t, *_ in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = Counter()
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 20 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out.update((item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["the", "The", "a", "x1", "42", "naïve", "漢字", "ÀB", "rare", "word-with-parts", "under_score", "it's"] + [f"w{k}" for k in range(40)]
    text = lambda n: " ".join(rng.choice(words[:rng.choice([4, 12, 52])]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 20, 20, 20, 300])), "m", "s") for i in range(300)]
    docs += [(900, None, None, None), (901, "", "m", "s"), (902, "... !!", "m", "s"), (None, "rare naïve", "m", "s"), docs[3], (3, "rare rare", "m", "s")]
    queries = [(i, text(rng.randint(1, 12))) for i in range(20)] + [(50, None), (51, ""), (52, "unknownterm"), (None, "rare"), (1, "another rare text"), (2, "the"), (2, "the")]
    return docs, queries


@pytest.mark.parametrize(("segment", "block"), [(1024, 20_000), (7, 30)])
def test_best_documents_match_brute_force(spark, rows, monkeypatch, segment, block):
    monkeypatch.setattr(lexical, "SEGMENT_DOCS", segment)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    docs, queries = rows
    index = lexical.build_index(spark.createDataFrame(docs, "doc_id long, text string, m string, segment string"))
    got = lexical.search(index, spark.createDataFrame(queries, "item_id long, text string"), k=10)
    assert Counter(map(tuple, got.collect())) == expected(docs, set(queries), 10)


def test_empty_tables(spark, rows):
    docs, queries = rows
    empty = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert lexical.search(lexical.build_index(empty), asked).collect() == []
    index = lexical.build_index(spark.createDataFrame(docs, "doc_id long, text string, m string, segment string"))
    assert lexical.search(index, asked.limit(0)).collect() == []


def test_benchmark_table(spark, small):
    found = lexical.benchmark_matches(spark, small)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert found.where("rank = 1").count() == spark.read.parquet(f"{small}/benchmark.parquet").count()
