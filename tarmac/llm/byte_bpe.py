"""Byte-level BPE over a whole corpus by replaying the merges.

Texts are split into pieces by the tokenizer's pattern. The distinct new pieces of a slice of
the corpus are laid out as one row of byte tokens, with an index of the places where a
mergeable token pair stands. The merges are replayed over all pieces at once in rank order;
each merge touches only its two neighbours, whose new pairs enter the index. Short pieces do
this in numpy, each at its own lowest rank in every step; long ones through a queue of ranks.
Pieces stay encoded while a worker lives, up to a bound; texts are then looked up.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from tarmac.llm.tables import column, free_name, read_table, ship

RANK_FILE = "byte_bpe_50k.tiktoken"
#: White space as Unicode defines it; \s would also take the separators U+001C to U+001F.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for texts of Latin letters, where the plain expression engine is faster.
LATIN = [chr(c) for c in range(0x250)]
_letters, _numbers, _spaces = (re.escape("".join(filter(regex.compile(p).match, LATIN)))
                               for p in (r"\p{L}", r"\p{N}", r"\p{White_Space}"))
LATIN_PATTERN = (PATTERN.replace(r"[^\p{White_Space}\p{L}\p{N}]", f"[^{_spaces}{_letters}{_numbers}]")
                 .replace(r"\p{L}", f"[{_letters}]").replace(r"\p{N}", f"[{_numbers}]")
                 .replace(r"\p{White_Space}", f"[{_spaces}]").replace(r"\P{White_Space}", f"[^{_spaces}]"))
SHORT_PIECE = 200
NO_RANK = 1 << 30
#: Pieces that a worker remembers; beyond, it starts anew.
REMEMBERED_PIECES = 1_000_000
SLICE_CHARS = 1 << 20


_split_latin, _split_any = re.compile(LATIN_PATTERN).findall, regex.compile(PATTERN).findall
_beyond_latin = re.compile("[^\\x00-\u024f]").search


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded each by itself."""
    return (_split_any if _beyond_latin(text) else _split_latin)(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (one base64 token and its rank in each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def replay_merges(pieces: Iterable[bytes], ranks: dict[bytes, int], names: dict[int, bytes]) -> list[list[int]]:
    """The token ids of each piece; ``names`` gives a rank's token.

    All pieces are merged together, in rank order. Within a piece the order is that of encoding
    it alone: lowest rank first, then leftmost.
    """
    pieces = list(pieces)
    token: list[bytes | None] = []
    for piece in pieces:
        token.extend(piece[i:i + 1] for i in range(len(piece)))
        token.append(None)
    after = list(range(1, len(token) + 1))
    before = list(range(-1, len(token) - 1))
    places: dict[int, list[int]] = {}
    rank_of = ranks.get
    for i, (left, right) in enumerate(zip(token, token[1:], strict=False)):
        if left is not None and right is not None and (rank := rank_of(left + right)) is not None:
            places.setdefault(rank, []).append(i)
    queue = list(places)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        found = places.pop(rank, None)
        if not found:
            continue
        merged = names[rank]
        found.sort()
        for k, i in enumerate(found):
            left = token[i]
            if left is None or (j := after[i]) >= len(token) or (right := token[j]) is None or left + right != merged:
                continue
            token[i], token[j] = merged, None
            after[i] = n = after[j]
            after[j] = -1
            before[n] = i
            lower = False
            if (right := token[n]) is not None and (new := rank_of(merged + right)) is not None:
                if new not in places:
                    places[new] = []
                    heapq.heappush(queue, new)
                places[new].append(i)
                lower = new < rank
            if (b := before[i]) >= 0 and (left := token[b]) is not None and (new := rank_of(left + merged)) is not None:
                if new not in places:
                    places[new] = []
                    heapq.heappush(queue, new)
                places[new].append(b)
                lower = lower or new < rank
            if lower:  # the pair just made comes before the places that are left
                places.setdefault(rank, []).extend(found[k + 1:])
                heapq.heappush(queue, rank)
                break
    out, i = [], 0
    for piece in pieces:
        ids, end = [], i + len(piece)
        while i < end:
            ids.append(ranks[token[i]])
            i = after[i]
        out.append(ids)
        i = end + 1
    return out


class PairTable:
    """Ranks of the mergeable pairs of token ids, for arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.int64(1 << 62)), np.append(values[order], NO_RANK)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.values[at], NO_RANK)


def merge_short(pieces: list[bytes], byte_ids: np.ndarray, table: PairTable) -> list[bytes]:
    """The ids of each piece as int32 bytes. In each step every piece merges its leftmost pair of lowest rank."""
    sizes = np.array([len(p) for p in pieces])
    token = np.append(byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], 0)
    owner = np.append(np.repeat(np.arange(len(pieces)), sizes), len(pieces))
    rank = np.full(len(token), NO_RANK)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    rank[inner] = table.rank(token[inner], token[inner + 1])
    out: list[bytes] = [b""] * len(pieces)
    while len(owner) > 1:
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])[:-1]
        first = np.minimum.reduceat(rank[:-1] << 32 | np.arange(len(rank) - 1), starts)
        done = first >= NO_RANK << 32
        at = first[~done] & 0xFFFFFFFF
        token[at] = rank[at]
        keep = np.ones(len(token), bool)
        keep[at + 1] = False
        if done.any():
            ends = np.append(starts[1:], len(owner) - 1)
            ids = token.astype(np.int32)
            for a, b in zip(starts[done].tolist(), ends[done].tolist(), strict=True):
                out[owner[a]] = ids[a:b].tobytes()
            keep[:-1] &= ~np.repeat(done, ends - starts)
        at = np.cumsum(keep)[at] - 1
        token, owner, rank = token[keep], owner[keep], rank[keep]
        for i in (at, at[at > 0] - 1):
            same = owner[i] == owner[i + 1]
            rank[i] = np.where(same, table.rank(token[i], token[i + 1]), NO_RANK)
    return out


class Encoder:
    """Encodes texts slice by slice; remembers the pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.names = ranks, {rank: name for name, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = PairTable(ranks)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        pieces = [split(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = list(set().union(*pieces) - self.known.keys())
        short, long = [], []
        for piece in new:
            name = piece.encode()
            rank = self.ranks.get(name)
            if rank is None:
                (short if len(name) <= SHORT_PIECE else long).append(piece)
            else:
                self.known[piece] = np.int32(rank).tobytes()
        if short:
            self.known.update(zip(short, merge_short([p.encode() for p in short], self.byte_ids, self.pairs), strict=True))
        for piece, ids in zip(long, replay_merges([p.encode() for p in long], self.ranks, self.names), strict=True):
            self.known[piece] = np.array(ids, np.int32).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in pieces]


def text_groups(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts in groups of about SLICE_CHARS characters; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= SLICE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


_encoders: dict[str, Encoder] = {}


def encode_documents(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text, without special tokens.

    Null and empty texts have no tokens. The vocabulary, whose size is fixed, travels with the
    tasks, so only the driver reads ``rank_file``. A column that already has the name
    ``ids_col`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    text = free_name(docs, "text_to_encode")
    kept = [column(docs, c) for c in docs.columns if c.lower() != ids_col.lower()]
    source = docs.select(*kept, column(docs, text_col).alias(text))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(rank_file, Encoder(ranks.value))
        for batch in batches:
            first = 0
            for texts in text_groups(batch.column(batch.num_columns - 1)):
                ids = encoder.encode(texts)
                part = batch.slice(first, len(texts))
                first += len(texts)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], [*part.schema.names[:-1], ids_col])

    schema = source.drop(text).schema.add(ids_col, ArrayType(IntegerType()))
    return source.mapInArrow(encode, schema)


def decode_documents(docs: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the ids in ``ids_col`` stand for; null ids give no bytes."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    tokens = free_name(docs, "ids_to_decode")
    kept = [column(docs, c) for c in docs.columns if c.lower() != bytes_col.lower()]
    source = docs.select(*kept, column(docs, ids_col).alias(tokens))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for name, _ in sorted(ranks.value.items(), key=lambda x: x[1])]
        for batch in batches:
            texts = [b"".join(map(names.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b""
                     for ids in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())],
                                             [*batch.schema.names[:-1], bytes_col])

    return source.mapInArrow(decode, source.drop(tokens).schema.add(bytes_col, BinaryType()))


def token_digests(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, and digests of the ids and of the decoded bytes.

    ``rank_file`` defaults to the 50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    done = decode_documents(encode_documents(docs, rank_file).select("doc_id", "token_ids"), rank_file)
    return done.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


ship(sys.modules[__name__])
