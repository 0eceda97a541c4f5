"""Line removal with an index that documents join and leave, against brute force on invented texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tarmac.llm.cuckoo import FILL, CuckooFilter
from tarmac.llm.lines import LineIndex, lines_without_repeats

SCHEMA = "doc_id long, text string, keys string, doc string"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(held_by: list[tuple], docs: list[tuple]) -> list[tuple]:
    """What is left of ``docs`` when the index holds ``held_by``."""
    name = lambda i, text: (i is None, i or 0, text or "" if i is None else "")
    holders = defaultdict(set)
    for i, text, *_ in held_by:
        for line in (text or "").split("\n"):
            holders[key(line)].add(name(i, text))
    out = []
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == name(i, text)]
        out.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out, key=str)


def invented(seed: int, first: int) -> list[tuple]:
    rng = random.Random(seed)
    pool = ["A shared line of text", "a SHARED line of text\t ", "  short ", "ten chars!", "nine char", "überall gleich", "漢字漢字漢字漢字漢字", "", "x\x85y no break here"]
    pool += [f"rare line number {k}" for k in range(60)]
    rows = [(first + k, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 9))), "k", "d") for k in range(40)]
    return rows + [(first + 90, None, None, None), (first + 91, "", "k", None), rows[0]]


def result(index: LineIndex, docs) -> list[tuple]:
    return sorted(map(tuple, index.clean(docs).collect()), key=str)


def test_documents_join_and_leave(spark, fresh_dir):
    old, new = invented(1, 100), invented(2, 0) + [(None, "A shared line of text\nonly here, without id", "k", "d"), (None, "only here, without id", "k", "d")]
    first, second = (spark.createDataFrame(rows, SCHEMA) for rows in (old, new))
    index = LineIndex(spark, fresh_dir)
    assert result(index, first) == expected([], old)  # an empty index drops nothing
    index.add(first)
    assert result(index, first) == expected(old, old)
    index.add(second)
    index.add(second)  # documents that are there already change nothing
    both = old + new
    assert result(LineIndex(spark, fresh_dir), first.union(second)) == expected(both, both)
    index.remove(second.select("doc_id"))
    stay = old + [r for r in new if r[0] is None]
    assert result(index, first) == expected(stay, old)
    index.add(second)
    assert result(index, first.union(second)) == expected(both, both)


def test_empty_table(spark, fresh_dir):
    none = spark.createDataFrame([], SCHEMA)
    index = LineIndex(spark, fresh_dir)
    index.add(none)
    index.remove(none)
    assert index.clean(none).collect() == []


def test_filter_holds_what_was_inserted():
    hashes = np.random.default_rng(4).integers(0, 2 ** 64, FILL, dtype=np.uint64)
    held = CuckooFilter()
    held.insert(hashes)
    held.insert(hashes[:1000])
    held = CuckooFilter(held.tobytes())
    assert (held.count(hashes) >= 1).all() and (held.count(hashes[:1000]) >= 2).all()
    others = np.random.default_rng(5).integers(0, 2 ** 64, 100_000, dtype=np.uint64)
    assert (held.count(others) > 0).mean() < 0.001
    held.remove(hashes)
    assert len(held) == 1000 and (held.count(hashes[:1000]) >= 1).all()
    with pytest.raises(KeyError):
        CuckooFilter().remove(hashes[:1])


def test_documents_table(spark, small):
    rows = lines_without_repeats(spark, small)
    assert rows.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert rows.where("n_dropped > 0 and n_dropped < n_lines").count() > 0
