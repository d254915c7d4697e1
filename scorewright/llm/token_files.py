"""Token ids of a corpus in compressed binary files, readable from any document.

The ids of documents in order of doc_id are cut into shards, and each shard is compressed by
itself with Re-Pair: frequent pairs of neighbouring ids get a symbol of their own, then pairs of
those symbols, and so on. The file keeps each symbol's pair and the number of ids that it
stands for, so the symbols that hold any range of ids are found by running sums, and only
those are turned back.

File layout, all little-endian: the magic bytes; six 64-bit numbers (documents, symbols, rules,
ids in the vocabulary, bytes a symbol, ids); the rules' left and right symbols (32 bits each);
the number of ids that each rule stands for (64 bits); the documents' doc_ids (64 bits), whether
they have one (a byte each), and where each ends, in symbols and in ids (64 bits); the symbols.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.byte_pairs import spread
from scorewright.llm.chunk_ids import BYTE_CHUNK, ByteVocabulary, KnownChunks, encode_chunks, share, split_words, turn_space
from scorewright.llm.common import cut

MAGIC = b"IDPAIRS1"
#: Closes each document.
END_ID = 2
#: Words that a worker remembers before it starts afresh.
KNOWN_WORDS = 1 << 20
#: Ids after which a new shard begins; a longer document has one of its own.
SHARD_IDS = 1 << 22
#: Passes over a shard, and the fewest places where a pair must stand to get a symbol.
PASSES = 4
LEAST_PLACES = 8
#: Bits of the table of hashed pairs in which frequent ones are looked for.
TABLE_BITS = 21


class Grammar(NamedTuple):
    """Symbols below ``ids`` are ids; each later one stands for the pair in its row of ``rules``."""

    ids: int
    rules: np.ndarray
    sizes: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for."""
        symbols = symbols.astype(np.int64)
        while len(long := np.flatnonzero(symbols >= self.ids)):
            size = np.ones(len(symbols), np.int64)
            size[long] = 2
            start = np.cumsum(size) - size
            pairs = self.rules[symbols[long] - self.ids]
            symbols = np.repeat(symbols, size)
            symbols[start[long]], symbols[start[long] + 1] = pairs.T
        return symbols


def compress(ids: np.ndarray, vocabulary: int, end_id: int = END_ID) -> tuple[Grammar, np.ndarray]:
    """A grammar and the symbols that stand for ``ids``; no symbol holds ``end_id`` and something else.

    Each pass gives symbols to the most frequent pairs. Where two of them overlap, the more
    frequent one is replaced, so a pass does the work of many steps that take one pair each.
    There are as many rules as symbols of two bytes (or four, for a large vocabulary) allow.
    """
    room = (1 << 16 if vocabulary < 60_000 else 1 << 32) - vocabulary
    symbols, rules, sizes = ids.astype(np.uint32), np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
    for n in range(PASSES):
        most = min((room - len(rules)) // (PASSES - n), 1 << 14)
        key = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        closing = symbols == end_id
        slot = (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
        slot[closing[:-1] | closing[1:]] = 0
        held = np.bincount(slot, minlength=1 << TABLE_BITS)
        held[0] = 0
        best = np.argpartition(-held, most)[:most] if most else held[:0]
        best = best[held[best] >= LEAST_PLACES]
        best = best[np.argsort(-held[best], kind="stable")]
        rank_of = np.full(1 << TABLE_BITS, len(best), np.int32)
        rank_of[best] = np.arange(len(best))
        rank = np.append(rank_of[slot], np.int32(len(best)))  # of the pair that begins here; the last place has none
        at = np.flatnonzero(rank < len(best))
        pairs = np.zeros(len(best), np.uint64)
        pairs[rank[at]] = key[at]  # pairs that share a slot with this one wait for a later pass
        rank[at[pairs[rank[at]] != key[at]]] = len(best)
        chosen = at[(rank[at] < len(best)) & (rank[at] < np.r_[np.int32(len(best)), rank][at]) & (rank[at] <= rank[at + 1])]
        used = np.bincount(rank[chosen], minlength=len(best)) >= LEAST_PLACES
        chosen = chosen[used[rank[chosen]]]
        if not len(chosen):
            break
        number = vocabulary + len(rules) + np.cumsum(used) - 1
        new = pairs[used]
        new = np.stack([new >> np.uint64(32), new & np.uint64(2**32 - 1)], 1).astype(np.int64)
        length = np.where(new < vocabulary, 1, np.r_[sizes, 0][np.maximum(new - vocabulary, -1)]).sum(1)
        rules, sizes = np.r_[rules, new], np.r_[sizes, length]
        symbols[chosen] = number[rank[chosen]]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols = symbols[keep]
    return Grammar(vocabulary, rules, sizes), symbols


class Shard:
    """A file of token ids, of which only the documents asked for are read and turned back."""

    def __init__(self, file: BinaryIO):
        self.file = file
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a file of token ids")
        docs, self.symbols, rules, ids, self.width, self.n_ids = self._numbers("<i8", 6).tolist()
        pairs = self._numbers("<u4", 2 * rules).astype(np.int64).reshape(-1, 2)
        self.grammar = Grammar(ids, pairs, self._numbers("<i8", rules))
        self.doc_ids, self.has_id = self._numbers("<i8", docs), self._numbers("u1", docs) > 0
        self.symbol_ends, self.id_ends = self._numbers("<i8", docs), self._numbers("<i8", docs)
        self.at = file.tell()

    def _numbers(self, kind: str, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read(n * np.dtype(kind).itemsize), kind)

    def documents(self, first: int, last: int) -> np.ndarray:
        """Ids of the documents numbered first to last - 1, end to end."""
        start, stop = (int(self.symbol_ends[n - 1]) if n else 0 for n in (first, last))
        self.file.seek(self.at + start * self.width)
        return self.grammar.expand(self._numbers(f"<u{self.width}", stop - start))

    def between(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` of the shard up to place ``last`` - 1, of whatever documents."""
        a, b = np.searchsorted(self.id_ends, [first, last - 1], "right").tolist()
        start = int(self.id_ends[a - 1]) if a else 0
        own = int(self.symbol_ends[a - 1]) if a else 0
        self.file.seek(self.at + own * self.width)
        symbols = self._numbers(f"<u{self.width}", int(self.symbol_ends[min(b, len(self.id_ends) - 1)]) - own)
        rule = symbols >= self.grammar.ids
        size = np.ones(len(symbols), np.int64)
        size[rule] = self.grammar.sizes[symbols[rule].astype(np.int64) - self.grammar.ids]
        end = start + np.cumsum(size)
        i, j = np.searchsorted(end, [first, last - 1], "right")
        begin = int(end[i] - size[i])
        return self.grammar.expand(symbols[i : j + 1])[first - begin : last - begin]


def write_shard(file: BinaryIO, doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray, vocabulary: int) -> None:
    """``ids`` are those of all documents end to end, each closed by END_ID."""
    grammar, symbols = compress(ids, vocabulary)
    width = 2 if vocabulary + len(grammar.rules) <= 1 << 16 else 4
    length = np.ones(len(symbols), np.int64)
    rule = symbols >= vocabulary
    length[rule] = grammar.sizes[symbols[rule].astype(np.int64) - vocabulary]
    ends = np.cumsum(sizes)
    head = [len(doc_ids), len(symbols), len(grammar.rules), vocabulary, width, len(ids)]
    file.write(MAGIC)
    for kind, numbers in (
        ("<i8", head), ("<u4", grammar.rules), ("<i8", grammar.sizes),
        ("<i8", [d or 0 for d in doc_ids]), ("u1", [d is not None for d in doc_ids]),
        ("<i8", np.searchsorted(np.cumsum(length), ends) + 1), ("<i8", ends), (f"<u{width}", symbols),
    ):
        file.write(np.asarray(numbers).astype(kind).tobytes())


class DocumentIds:
    """Token ids of texts, each followed by END_ID.

    A worker remembers the ids of words with the marks around them, and those of the parts that
    these consist of, so that the vocabulary itself sees each part once.
    """

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        self.parts, self.words = Numbers(), Numbers()
        self.known_parts = KnownChunks(self._learn_parts, self.parts.clear, BYTE_CHUNK.findall)
        self.known_words = KnownChunks(self._learn_words, self.words.clear, split_words, KNOWN_WORDS)

    def _learn_parts(self, parts: list[str]) -> None:
        self.parts.add(*encode_chunks(self.vocabulary, parts))

    def _learn_words(self, words: list[str]) -> None:
        for _, _, parts, count in self.known_parts.slices(list(map(turn_space, words))):
            ids, ends = self.parts.of(parts, count)
            self.words.add(ids, np.diff(ends, prepend=0))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first, last, ids, sizes): ids of texts[first:last] end to end, and how many each text has."""
        for first, last, words, count in self.known_words.slices(texts):
            ids, ends = self.words.of(words, count)
            yield first, last, np.insert(ids, ends, END_ID), np.diff(ends, prepend=0) + 1


class Numbers:
    """Ids of numbered chunks, end to end."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = np.r_[self.ids, ids], np.r_[self.sizes, sizes]

    def of(self, chunks: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of runs of ``count`` chunks each, and where those of each run end."""
        own = self.sizes[chunks]
        return self.ids[spread((np.cumsum(self.sizes) - self.sizes)[chunks], own)], np.r_[0, np.cumsum(own)][np.cumsum(count)]


#: The vocabulary's bytes and their encoder, kept by a worker for its next tasks.
_last: list = [None, None]


def _loaded(shared: Broadcast) -> DocumentIds:
    if _last[0] is not shared.value:
        _last[:] = None, None  # frees the old one first
        _last[:] = shared.value, DocumentIds(ByteVocabulary(shared.value.decode()))
    return _last[1]


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Writes the token ids of all texts under ``folder``, a URI that all executors reach.

    Returns a row for each file: path, its documents, its ids, and ``start``, the ids of all
    files before it. Documents are in order of doc_id, null ids last; equal ids are ordered by
    their texts' hashes. Null texts have no ids but the closing one.
    """
    shared = share(docs.sparkSession, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        model = _loaded(shared)
        part, shard, held = TaskContext.get().partitionId(), 0, []

        def close() -> pa.RecordBatch:
            doc_ids, ids, sizes = ([x for row in held for x in row[0]], *(np.concatenate(x) for x in list(zip(*held))[1:]))
            name = f"{uuid.uuid4().hex}.ids"  # a repeated task writes other files; only returned ones count
            with store.open_output_stream(f"{base}/{name}") as out:
                write_shard(out, doc_ids, ids, sizes, len(model.vocabulary.tokens))
            return pa.RecordBatch.from_pylist([{"part": part, "shard": shard, "path": name, "documents": len(doc_ids), "ids": len(ids)}])

        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for first, last, ids, sizes in model.encode(batch["text"].to_pylist()):
                held.append((doc_ids[first:last], ids, sizes))
                if sum(len(row[1]) for row in held) >= shard_ids:
                    yield close()
                    shard, held = shard + 1, []
        if held:
            yield close()

    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.monotonically_increasing_id()]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", *[c.alias(f"order{n}") for n, c in enumerate(order[1:])])
    keys = [order[0], F.col("order0"), F.col("order1")]
    dealt = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select("doc_id", "text")
    files = cut(dealt.mapInArrow(write, "part long, shard long, path string, documents long, ids long"))

    # Ids before a file: those of earlier parts, of which there are few, and of earlier files of its part.
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda *by: F.coalesce(F.sum("ids").over(earlier(*by)), F.lit(0))
    parts_before = files.groupBy("part").agg(F.sum("ids").alias("ids")).select("part", sum_before("part").alias("before"))
    return files.join(parts_before, "part").select(
        "path", "documents", "ids", (F.col("before") + sum_before("part", "shard")).alias("start")
    )


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens and ids_crc32 (of the ids as 32-bit numbers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{base}/{row['path']}") as file:
                shard = Shard(file)
                ends = np.r_[0, shard.id_ends]
                for first in range(0, len(shard.doc_ids), 1000):
                    last = min(first + 1000, len(shard.doc_ids))
                    ids = shard.documents(first, last).astype("<u4")
                    own = ends[first : last + 1] - ends[first]
                    if len(ids) != own[-1]:
                        raise ValueError(f"damaged file {row['path']}: {len(ids)} ids instead of {own[-1]}")
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(shard.doc_ids[first:last], mask=~shard.has_id[first:last]),
                        "start": row["start"] + ends[first:last],
                        "n_tokens": np.diff(own),
                        "ids_crc32": pa.array([zlib.crc32(ids[i:j]) for i, j in zip(own.tolist(), own[1:].tolist())], pa.int64()),
                    })

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
