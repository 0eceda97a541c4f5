"""Long passages that repeat anywhere in a corpus, byte-exact.

Strings at chosen positions get names, at growing lengths; a position whose name is unique
drops out, and what is still shared at the full length repeats.

1. Every window of ``LENGTH`` bytes owns the 16-byte string in it that hashes lowest, so equal
   windows own equal strings at the same offset. About one position in ninety is owned. Those
   whose 16 bytes occur once have no repeated window.
2. The next name covers the whole stretch of windows that own one position. If it is shared,
   all these windows repeat.
3. The rest may be edges of repeated passages, and with them goes one example of each shared
   stretch. Half of a stretch's windows hold the 92 bytes before the owned string, the others
   those after it. These 108 bytes get the next name, and a half whose name is unique drops out.
4. The halves that are left meet by that name, and only there does every single window get a name.

Names are 64-bit hashes. The first three steps count by partial aggregation. In the fourth, 108
bytes with very many different surroundings are dealt out to several groups, whose names are
then counted across the groups as well, at most 93 for each half.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import words
from tarmac.llm.tables import column, read_table, ship, stored, whole_groups

LENGTH, GRAM = 200, 16
#: Each window holds so many bytes more before or after the string that it owns.
REACH = (LENGTH - GRAM) // 2
#: Stretches around the same bytes that one group compares, on average.
GROUP_STRETCHES = 4096


def hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``."""
    _, down = words.powers(len(prefix))
    return words.mix((prefix[ends] - prefix[starts]) * down[starts])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def owned_stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, first window, last window, name of the owned 16 bytes, name of the stretch, place) of each owned position."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    prefix = words.prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(len(data).bit_length())
    gram = hashes(prefix, at, at + GRAM)
    owned = sliding_least(gram >> bits << bits | at.astype(np.uint64), LENGTH - GRAM + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    whole = np.zeros(n + 1, np.int64)  # windows that lie in one document
    sizes = np.diff(offsets)
    long = sizes >= LENGTH
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(whole)[:-1] > 0)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    own = owned[windows].astype(np.int64)
    new = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
    first, last = windows[new], windows[np.r_[new[1:] - 1, len(windows) - 1]]
    return np.searchsorted(offsets, first, "right") - 1, first, last, gram[own[new]], hashes(prefix, first, last + LENGTH), own[new]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for row, data, offsets in words.text_slices(batch.column(1)):
            doc, first, last, gram, stretch, own = owned_stretches(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[row + doc]), pa.array((first - offsets[doc]).astype(np.int32)), pa.array((last - offsets[doc]).astype(np.int32)),
                 pa.array(gram.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array((own - first).astype(np.int16))],
                ["doc", "first", "last", "gram", "stretch", "ahead"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The two halves of each listed stretch (column ``open``: first, last, ahead, times), those with windows.

    ``data`` holds the bytes of the half's windows, from ``first``; ``core`` is where the bytes begin that all of them hold.
    """
    for batch in batches:
        for i in range(0, batch.num_rows, 64):
            part = batch.slice(i, 64)
            texts, rows = [text.as_buffer() for text in part.column(1).cast(pa.binary())], part.column(2).flatten()
            owner = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(part.column(2)).to_numpy())
            first, last, ahead, times = (rows.field(k).to_numpy().astype(np.int64) for k in ("first", "last", "ahead", "times"))
            own = first + ahead
            turn = own - REACH  # the first window without all of the bytes before
            halves = [(first, np.minimum(last, turn - 1), turn), (np.maximum(first, turn), last, own)]
            row = np.tile(np.arange(len(owner)), 2)
            start, end, core = (np.concatenate(x) for x in zip(*halves, strict=True))
            has = start <= end
            row, start, end, core = row[has], start[has], end[has], core[has]
            data = [texts[k][a:b].to_pybytes() for k, a, b in zip(owner[row].tolist(), start.tolist(), (end + LENGTH).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owner[row])), pa.array(start.astype(np.int32)), pa.array(times[row]), pa.array((core - start).astype(np.int32)),
                 pa.array(data, pa.binary())], ["doc", "first", "times", "core", "data"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows (no name), and each distinct window of a gram that several groups share (by name)."""
    for table in whole_groups(batches, "group"):
        found = table.combine_chunks().to_batches()[0]
        place, first, times, parts, group = (found.column(k).to_numpy() for k in ("doc", "first", "times", "parts", "group"))
        for row, data, offsets in words.text_slices(found.column("data"), len(found.column("data").buffers()[2] or b"") + 1):
            size = np.diff(offsets) - LENGTH + 1
            owner = np.repeat(np.arange(len(size)), size)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            at = offsets[owner] + inner
            name = hashes(words.prefix_sums(data), at, at + LENGTH)
            start = first[owner].astype(np.int64) + inner
            spot = words.mix(place[owner].view(np.uint64) + words.mix(start.astype(np.uint64)))
            # Counted within a group only, whatever else is in this table: every run must tell the same.
            own = words.mix(name + group[owner].view(np.uint64))
            order = np.argsort(own, kind="stable")
            new = np.flatnonzero(np.r_[True, own[order][1:] != own[order][:-1]])
            many = np.minimum.reduceat(spot[order], new) != np.maximum.reduceat(spot[order], new)
            many |= np.maximum.reduceat(times[owner][order], new) > 1
            again = np.zeros(len(name), bool)
            again[order] = np.repeat(many, np.diff(np.append(new, len(name))))
            hit = np.flatnonzero(again & (times[owner] == 1))
            head = np.r_[True, (owner[hit][1:] != owner[hit][:-1]) | (hit[1:] != hit[:-1] + 1)][:len(hit)]
            tail = np.r_[head[1:], True][:len(hit)]
            runs = [place[owner[hit[head]]], start[hit[head]], start[hit[tail]], np.ones(head.sum(), np.int64)]
            yield pa.RecordBatch.from_arrays([pa.nulls(len(runs[0]), pa.int64()), *map(pa.array, runs)], ["name", "doc", "first", "last", "times"])
            left = np.flatnonzero((parts[owner] > 1) & (~again | (times[owner] > 1)))
            example = order[new[many]]
            left = np.union1d(left, example[parts[owner[example]] > 1])
            known = np.where(again[left], 2, times[owner[left]])
            named = [name[left].view(np.int64), place[owner[left]], start[left], start[left], known]
            yield pa.RecordBatch.from_arrays([*map(pa.array, named)], ["name", "doc", "first", "last", "times"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the windows listed in ``found`` (first, last) from each text."""
    schema = pa.schema([("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())])
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            spans, kept = [], []
            for text, found in zip(part.column(1), part.column(2), strict=True):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                if not found.is_valid:
                    spans.append([])
                    kept.append(text)
                    continue
                change = np.zeros(len(text) + 1, np.int32)
                np.add.at(change, found.values.field(0).to_numpy(), 1)
                np.add.at(change, found.values.field(1).to_numpy() + LENGTH, -1)
                removed = np.cumsum(change[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.r_[False, removed, False])).reshape(-1, 2)
                spans.append([{"start": a, "stop": b} for a, b in edges.tolist()])
                kept.append(np.frombuffer(text, np.uint8)[~removed].tobytes())
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, t) for x, t in zip((spans, kept), schema.types, strict=True))],
                                             ["doc_id", *schema.names])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, spans (removed byte ranges, start and stop), kept (the remaining bytes).

    A byte goes if a string of 200 bytes over it also starts anywhere else in any row, its own
    included. Every occurrence goes. Texts are whole, in UTF-8; null counts as empty. Texts
    shorter than 200 bytes stay as they are. Rows that repeat each other remove each other.
    """
    source = docs.select(column(docs, id_col).alias("doc_id"), column(docs, text_col).alias("text"))
    keyed = source.withColumn("doc", F.xxhash64("doc_id", "text"))
    stretches = stored(keyed.select("doc", "text").mapInArrow(_stretches, "doc long, first int, last int, gram long, stretch long, ahead short"), "stretches")
    # Counts that are joined back are written first: Spark can split a hot key of a join only where it reads both sides anew.
    grams = stored(stretches.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "shared-grams")
    shared = stored(stretches.join(grams, "gram"), "shared-stretches")
    classes = stored(shared.groupBy("gram", "stretch").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "first", "last", "ahead")).alias("example")),
                     "stretch-classes")
    edges = classes.groupBy("gram").agg(F.min("times").alias("least")).where("least = 1").select("gram")
    opened = (classes.join(edges, "gram").groupBy("example.doc")
              .agg(F.collect_list(F.struct("example.first", "example.last", "example.ahead", "times")).alias("open")))
    # The id goes along unused, so that this join and the last one share one shuffle of the texts.
    around = (keyed.join(opened, "doc").select("doc", "text", "open", "doc_id")
              .mapInArrow(_surroundings, "doc long, first int, times long, core int, data binary"))
    halves = stored(around.select("doc", "first", "times", F.xxhash64(F.substring("data", F.col("core") + 1, F.lit(GRAM + REACH))).alias("core"), "data"), "half-stretches")
    cores = stored(halves.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core", F.ceil(F.col("n") / GROUP_STRETCHES).alias("parts")),
                   "shared-cores")
    group = F.xxhash64("core", F.pmod(F.xxhash64("doc", "first"), "parts"))
    windows = stored(halves.join(cores, "core").select("doc", "first", "times", "parts", "data", group.alias("group")).repartition("group")
                     .sortWithinPartitions("group").mapInArrow(_windows, "name long, doc long, first long, last long, times long"), "repeated-windows")
    single = windows.where("name is null").select("doc", "first", "last")
    if cores.where("parts > 1").limit(1).count():
        named = windows.where("name is not null")
        place = F.xxhash64("doc", "first")
        again = (named.groupBy("name").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.max("times").alias("times"))
                 .where("low <> high or times > 1").select("name"))
        single = single.union(named.join(again, "name", "left_semi").select("doc", "first", "last"))
    whole = shared.join(classes.where("times > 1").select("gram", "stretch"), ["gram", "stretch"], "left_semi").select("doc", "first", "last")
    found = single.union(whole).distinct().groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return (keyed.join(found, "doc", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "found")
            .mapInArrow(_cut, f"doc_id {id_type}, spans array<struct<start: long, stop: long>>, kept binary"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the removal of repeated 200-byte strings leaves of each document: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    done = remove_repeats(read_table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return done.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


ship(sys.modules[__name__])
