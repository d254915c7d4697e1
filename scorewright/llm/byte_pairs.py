"""Byte-level BPE token ids of texts, and texts from token ids.

A text is split by a pattern, and each piece is merged by itself. The distinct pieces of a
batch are put into padded numpy matrices by length, one row each. In every round each row
merges its leftmost pair of lowest rank; a hash table holds the rank of every pair of
tokens that may merge, and merged rows are closed up.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
#: Cells of one matrix; more pieces of a length take several matrices.
CELLS = 1 << 20
#: Pieces looked up together, and those whose ids a worker remembers before it starts afresh.
CHUNK_PIECES = 1 << 18
KNOWN_PIECES = 1 << 18
#: Texts whose ids a worker holds at a time.
ROWS = 256


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id in each line."""
    lines = (r[0].split() for r in spark.read.text(path).collect() if r[0])
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start[0], start[0] + 1 and so on for size[0] steps, then those of start[1]."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


class PairTable:
    """Open-addressing hash table from a pair of token ids to the merged token's id."""

    def __init__(self, pairs: dict[int, int]):
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        ids = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        size = 1 << (64 - int(self.bits))
        self.keys, self.ids = np.full(size, 2**64 - 1, np.uint64), np.full(size, NO_PAIR, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self.ids[slot] == NO_PAIR
            self.keys[slot[free]], self.ids[slot[free]] = keys[free], ids[free]
            left = self.keys[slot] != keys
            keys, ids, slot = keys[left], ids[left], (slot[left] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, NO_PAIR where the two don't merge."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ids[slot], NO_PAIR)
        open_ = np.flatnonzero((out == NO_PAIR) & (self.ids[slot] != NO_PAIR))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            here = slot[open_]
            same = self.keys[here] == keys[open_]
            out[open_[same]] = self.ids[here[same]]
            open_ = open_[~same & (self.ids[here] != NO_PAIR)]
        return out


class BytePairs:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_ = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens: dict[int, bytes] = {i: t for t, i in ranks.items()}
        self.pairs = PairTable({
            ranks[t[:k]] << 32 | ranks[t[k:]]: i
            for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        })
        self.split = regex.compile(SPLIT)
        self._forget()

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' ids one after the other, and how many each piece has."""
        size = np.ones(len(pieces), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []  # numbers of pieces, and their ids end to end
        whole, by_length = [], {}
        for n, piece in enumerate(pieces):
            if piece in self.ranks:
                whole.append(n)
            elif len(piece) > 512:
                ids = self._merge_long(piece)
                size[n] = len(ids)
                parts.append((np.array([n]), ids))
            else:
                by_length.setdefault((len(piece) + 3) // 4 * 4, []).append(n)
        parts.append((np.array(whole, np.int64), np.array([self.ranks[pieces[n]] for n in whole], np.int32)))
        for width, rows in by_length.items():
            for at in range(0, len(rows), max(1, CELLS // width)):
                own = np.array(rows[at : at + max(1, CELLS // width)])
                for done, ids, length in self._merge([pieces[n] for n in own], width):
                    size[own[done]] = length
                    parts.append((own[done], ids))
        start = np.cumsum(size) - size
        flat = np.empty(int(size.sum()), np.int32)
        for own, ids in parts:
            flat[spread(start[own], size[own])] = ids
        return flat, size

    def _merge(self, pieces: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merges pieces of at most ``width`` bytes; yields the rows done, their ids end to end, their sizes."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = self.bytes_[raw]
        rank = np.full(ids.shape, NO_PAIR, np.int32)  # of each token with the next one
        row, col = np.nonzero(np.arange(width - 1) < length[:, None] - 1)
        rank[row, col] = self.pairs.rank(ids[row, col], ids[row, col + 1])
        left = np.arange(len(pieces))
        columns = np.arange(width)
        while True:
            at = rank.argmin(1)
            least = rank[np.arange(len(rank)), at]
            done = least == NO_PAIR
            if done.any():
                yield left[done], ids[done][columns < length[done, None]], length[done]
                if done.all():
                    return
                left, ids, rank, length, at, least = (x[~done] for x in (left, ids, rank, length, at, least))
            rows = np.arange(len(ids))
            ids[rows, at] = least
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, rank = np.take_along_axis(ids, source, 1), np.take_along_axis(rank, source, 1)
            length = length - 1
            rank[rows, length - 1] = NO_PAIR
            rank[:, -1] = NO_PAIR
            for shift in (-1, 0):
                first = at + shift
                ok = np.flatnonzero((first >= 0) & (first < length - 1))
                rank[ok, first[ok]] = self.pairs.rank(ids[ok, first[ok]], ids[ok, first[ok] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same for one long piece: a matrix of one row, closed up in place."""
        ids = self.bytes_[np.frombuffer(piece, np.uint8)]
        rank = np.append(self.pairs.rank(ids[:-1], ids[1:]), NO_PAIR)
        n = len(ids)
        while (least := rank[at := int(rank[:n].argmin())]) != NO_PAIR:
            ids[at] = least
            ids[at + 1 : n - 1] = ids[at + 2 : n]
            rank[at : n - 1] = rank[at + 1 : n]
            n -= 1
            first, last = max(at - 1, 0), min(at + 1, n - 1)
            rank[first:last] = self.pairs.rank(ids[first:last], ids[first + 1 : last + 1])
        return ids[:n].copy()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        rows: list[np.ndarray] = []
        held = 0
        for text in texts:
            pieces = self.split.findall(text) if text else []
            rows.append(np.fromiter(map(self.number.__getitem__, pieces), np.int32, len(pieces)))
            held += len(pieces)
            if held >= CHUNK_PIECES:
                out += self._looked_up(rows)
                rows, held = [], 0
        return out + self._looked_up(rows)

    def _looked_up(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """Ids of texts given as numbers of pieces; merges the pieces that are new first."""
        new = [p.encode() for p in islice(self.number, len(self.size), None)]
        if new:
            flat, size = self.encode_pieces(new)
            self.flat, self.size = np.r_[self.flat, flat], np.r_[self.size, size]
        start = np.cumsum(self.size) - self.size
        out = [self.flat[spread(start[row], self.size[row])] for row in rows]
        if len(self.number) > KNOWN_PIECES:
            self._forget()
        return out

    def _forget(self) -> None:
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.flat, self.size = np.empty(0, np.int32), np.empty(0, np.int64)

    def decode(self, ids: np.ndarray | None) -> bytes | None:
        return None if ids is None else b"".join(map(self.tokens.__getitem__, ids.tolist()))


class Tokenizer:
    """Encodes and decodes columns with the ranks of one file."""

    def __init__(self, spark: SparkSession, path: str):
        self.shared = spark.sparkContext.broadcast(read_ranks(spark, path))  # the vocabulary: fixed size

    def encode(self, text: Column) -> Column:
        """Token ids, an array of int; empty for null and empty texts."""
        return self.round_trip(text)["ids"]

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for."""
        shared = self.shared

        @F.pandas_udf("binary")
        def text(rows: pd.Series) -> pd.Series:
            return pd.Series([_loaded(shared).decode(r) for r in rows])

        return text(ids)

    def round_trip(self, text: Column) -> Column:
        """Token ids and the bytes decoded from them, as a struct of ``ids`` and ``decoded``.

        A worker holds the result of few texts at a time, whatever the size of Spark's batches.
        """
        shared = self.shared

        @F.pandas_udf("ids array<int>, decoded binary")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _loaded(shared)
            for texts in batches:
                for at in range(0, len(texts), ROWS):
                    ids = model.encode(list(texts[at : at + ROWS]))
                    yield pd.DataFrame({"ids": ids, "decoded": [model.decode(x) for x in ids]})

        return both.asNondeterministic()(text)  # so that Spark runs it once for all that read its fields


_models: dict[int, BytePairs] = {}


def _loaded(shared) -> BytePairs:
    """The model of a broadcast vocabulary, built once in each Python worker."""
    key = id(shared.value)
    if key not in _models:
        _models.clear()
        _models[key] = BytePairs(shared.value)
    return _models[key]


def token_report(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Each text's token count and digests of its ids and of the text decoded from them.

    One row per row of ``docs``: doc_id, n_tokens, ids_sha256 (decimal ids, comma-joined),
    decoded_sha256. Null texts count as empty: no tokens.
    """
    model = Tokenizer(docs.sparkSession, ranks_path)
    return docs.select("doc_id", model.round_trip(F.col("text")).alias("own")).select("doc_id", "own.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
