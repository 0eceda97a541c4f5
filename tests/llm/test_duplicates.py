"""Exact and near duplicates and repeated passages against brute force, on invented texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import near_duplicates as near
from tarmac.llm import repeats
from tarmac.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tarmac.llm.near_duplicates import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, component_id string, run string"


def invented(seed: int = 5) -> list[tuple]:
    """Texts of random words with exact copies, edited copies and shared passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7)))
    texts = [[word() for _ in range(rng.randint(8, 160))] for _ in range(40)]
    for source in texts[:12]:
        for edits in (0, 1, 2, 4, 9):
            copy = list(source)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    texts += [texts[0][:60] * 3, ["again"] * 400]
    rows = [" ".join(t) for t in texts] + ["  Two\tWORDS ", "two words", "", " \n ", "one two three four FIVE", "İstanbul", "istanbul"]
    return [(i, t, "x", None) for i, t in enumerate(rows)] + [(900, None, None, "y"), (None, "no id at all", "x", "y"), (None, rows[0], "x", "y"), (7, rows[7], "x", None)]


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingle_set(text: str | None) -> frozenset:
    words = lower(text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_match_brute_force(spark, keep):
    rows = invented()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lower(text or "")].append(doc_id)
    best = {t: (min if keep == "smallest" else max)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter((i, best[t], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), keep=keep).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_one_row_of_each_text_stays_with_all_columns(spark):
    docs = spark.createDataFrame(invented(), SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [lower(r.text or "") for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({lower(r[1] or "") for r in invented()})


def template_versions() -> list[tuple]:
    """Invented pages of one template with a few words changed, and a chain of texts that drift away from it."""
    rng, words = random.Random(7), [f"t{i}" for i in range(150)]
    rows = [(1000 + i, " ".join(f"v{i}" if k in (at, at + 1) else w for k, w in enumerate(words)), "x", None)
            for i in range(60) for at in [rng.randrange(150)]]
    return rows + [(2000 + i, " ".join([*words[4 * i:], *(f"n{k}" for k in range(4 * i))]), "x", None) for i in range(30)]


@pytest.mark.parametrize("percent, block", [(85, None), (80, None), (85, 8), (80, 5)])
def test_near_duplicate_components_match_brute_force(spark, monkeypatch, percent, block):
    rows = [r for r in invented() if r[0] is not None]
    if block:  # groups far larger than what one task compares
        monkeypatch.setattr(near, "SET_BLOCK", block)
        rows += template_versions()
    sets = [shingle_set(r[1]) for r in rows]
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = defaultdict(lambda: 10 ** 9)
    for i, row in enumerate(rows):
        least[root(i)] = min(least[root(i)], row[0])
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), percent=percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter(
        (row[0], len(sets[i]), least[root(i)]) for i, row in enumerate(rows))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_corpus_drops_documents_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    other = [*words[:94], *(f"x{i}" for i in range(10))]  # 90 of 110 shingles in common: 0.82
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]
    assert drop_near_duplicates(docs).count() == 2


def test_documents_without_an_id_leave_one_of_a_group(spark):
    words = [f"w{i}" for i in range(120)]
    near = [" ".join([*words[:120 - n], *["end"] * n]) for n in range(4)]
    far = [" ".join(f"{x}{i}" for i in range(40)) for x in "yz"]
    docs = spark.createDataFrame([(None, t) for t in [*near, near[0], near[1], *far, far[0] + " more"]] + [(3, far[1] + " more")], "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    assert len(left) == 3 and sum(t in near for _, t in left) == 1 and (3, far[1] + " more") in left


def test_near_duplicates_leave_one_document_of_a_group(spark):
    docs = spark.createDataFrame(invented(), SCHEMA)
    left = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    kept = {r.doc_id for r in near_duplicates(docs).collect() if r.kept}
    assert set(left) == kept and len([i for i in left if i is not None]) == len({i for i in kept if i is not None})


@pytest.mark.parametrize("group", [4096, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", group)
    rows = invented()
    windows = Counter(b[i:i + 200] for r in rows for b in [(r[1] or "").encode()] for i in range(len(b) - 199))
    want = Counter()
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if windows[data[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        want[(doc_id, bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone))] += 1
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.doc_id, bytes(r.kept), sum(s.stop - s.start for s in r.spans)) for r in got) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for made in (exact_duplicates(docs), near_duplicates(docs), repeats.remove_repeats(docs), drop_exact_duplicates(docs), drop_near_duplicates(docs)):
        assert made.count() == 0


def test_copies_beyond_one_range_are_one_group(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same text").otherwise(F.col("id").cast("string")).alias("text"))
    got = exact_duplicates(docs).where("group_size > 1").agg(F.count(F.lit(1)), F.max("group_size"), F.sum(F.col("kept").cast("int"))).first()
    assert tuple(got) == (1000, 1000, 1)


def test_one_string_in_many_surroundings_makes_no_work(spark, monkeypatch):
    """A phrase shorter than a passage may occur everywhere: nothing around it is compared window by window."""
    made, keep = {}, repeats.stored
    monkeypatch.setattr(repeats, "GROUP_STRETCHES", 10)
    monkeypatch.setattr(repeats, "stored", lambda df, purpose: made.setdefault(purpose, keep(df, purpose)))
    rng = random.Random(6)
    noise = lambda: "".join(rng.choice("abcdefghij ") for _ in range(260))
    docs = spark.createDataFrame([(i, f"{noise()}the same forty bytes stand in every text{noise()}") for i in range(300)], "doc_id long, text string")
    assert repeats.remove_repeats(docs).where("size(spans) > 0").count() == 0
    assert made["half-stretches"].count() > 0 and made["repeated-windows"].count() == 0
