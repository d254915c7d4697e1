"""Compares how two tokenizers cut the same texts.

Each distinct text is encoded by a byte-level vocabulary (A) and a vocabulary of pieces (B).
The byte offsets where tokens of both end cut a text into groups, and two tokens are linked
where their bytes overlap. How often two ids are linked in the whole corpus tells which ids
stand for the same text: an embedding table can be carried over by these counts.

Copies are found by shuffling whole texts, so that a text is aligned once and counts as often
as it occurs. The texts lie in blocks. A block keeps which chunks its texts have and which pairs
of ids those link. It sends each pair once and gets its total back, however many of its texts
have it, so no frequent pair gathers rows in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.byte_pairs import spread
from scorewright.llm.chunk_ids import ByteVocabulary, KnownChunks, PieceVocabulary, encode_chunks, share
from scorewright.session import written

#: Texts in a block, as a power of two.
BLOCK_BITS = 11
#: Chunks that a worker remembers with their alignments before it starts afresh.
REMEMBERED = 1 << 18
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
MEASURES = [*COUNTS, "n_best", "count_sum"]


class Aligner:
    """Alignments of chunks of text, kept by chunk number; those of a text follow from its chunks."""

    def __init__(self, a: ByteVocabulary, b: PieceVocabulary):
        self.a, self.b = a, b
        ids = range(max(len(a.tokens), len(b.tokens)))
        self.written = {end: np.array([f"{i}{end}" for i in ids], object) for end in ",|;"}
        self.chunks = KnownChunks(self._learn, self._forget, most=REMEMBERED, slice_chars=1 << 20)
        self._forget()

    def _forget(self) -> None:
        self.groups: list[str] = []  # of each chunk, as text
        self.sizes = np.zeros((0, 4), np.int64)  # A ids, B ids, groups, links
        self.pairs = np.zeros(0, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        b, b_size = encode_chunks(self.b, chunks)
        a, a_size = encode_chunks(self.a, chunks)
        same = b_size > 0  # others don't keep their text, so neither side has tokens
        a, a_size = a[np.repeat(same, a_size)], np.where(same, a_size, 0)
        a_end, b_end = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        ends = np.zeros(a_end.max(initial=0) + 1, bool)  # both sides end at the same byte
        ends[a_end] = ends[b_end] = True
        end = np.flatnonzero(ends)
        a_at, b_at = np.searchsorted(a_end, end), np.searchsorted(b_end, end)
        shared = end[(a_end[a_at] == end) & (b_end[b_at] == end)]

        # Tokens in the order in which the groups list them: A's, then B's.
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        text = np.r_[
            np.where(a_end == shared[a_group], self.written["|"][a], self.written[","][a]),
            np.where(b_end == shared[b_group], self.written[";"][b], self.written[","][b]),
        ][order].tolist()
        stop = np.cumsum(a_size + b_size)
        self.groups += ["".join(text[i:j])[:-1] for i, j in zip([0, *stop[:-1].tolist()], stop.tolist())]

        limit = np.r_[0, a_end][np.cumsum(a_size)]  # bytes up to the end of each chunk
        per_chunk = lambda ends: np.diff(np.searchsorted(ends, limit, "right"), prepend=0)
        self.sizes = np.r_[self.sizes, np.stack([a_size, b_size, per_chunk(shared), per_chunk(end)], 1)]
        self.pairs = np.r_[self.pairs, a[a_at].astype(np.int64) << 32 | b[b_at]]

    def _links(self, chunks: np.ndarray) -> np.ndarray:
        """Where in ``pairs`` the links of these chunks stand, end to end."""
        size = self.sizes[:, 3]
        return spread((np.cumsum(size) - size)[chunks], size[chunks])

    def _whole(self, texts: list[str]):
        """(first, last, chunks, sizes, kept) of slices of texts; ``kept`` is false for texts without tokens."""
        for first, last, chunks, size in self.chunks.slices([" " + t for t in texts]):
            yield first, last, chunks, size, np.minimum.reduceat(self.sizes[chunks, 0], np.cumsum(size) - size) > 0

    def align(self, texts: list[str], copies: np.ndarray) -> pa.Table:
        """A row with its number, COUNTS, groups_sha256 and the numbers of its chunks for each text.

        What all these chunks share is dealt out over the rows, as one long array a block would
        strain the executors: ``links`` of each chunk, the numbers of their ``linked`` pairs, and the
        ``pairs`` (A's id in the upper half) with the ``times`` that each is linked.
        """
        rows, digests, numbers, lengths, sizes, times, pairs = ([] for _ in range(7))
        for first, last, chunks, size, kept in self._whole(texts):
            used, place = np.unique(chunks, return_inverse=True)
            start = np.cumsum(size) - size
            rows.append(np.where(kept[:, None], np.add.reduceat(self.sizes[chunks], start), 0))
            for i, n, whole in zip(start.tolist(), size.tolist(), kept.tolist()):
                groups = ";".join(map(self.groups.__getitem__, chunks[i : i + n].tolist())) if whole else None
                digests.append(hashlib.sha256(groups.encode()).hexdigest() if whole else "")
            numbers.append((place + sum(map(len, sizes)))[np.repeat(kept, size)])
            lengths.append(np.where(kept, size, 0))
            times.append(_sums(place, np.repeat(np.where(kept, copies[first:last], 0), size), len(used)))
            sizes.append(self.sizes[used, 3])
            pairs.append(self.pairs[self._links(used)])
        sizes = np.concatenate(sizes)
        pairs, linked = np.unique(np.concatenate(pairs), return_inverse=True)
        shared = {
            "links": (sizes, pa.int32()), "linked": (linked, pa.int32()), "pairs": (pairs, pa.int64()),
            "times": (_sums(linked, np.repeat(np.concatenate(times), sizes), len(pairs)), pa.int64()),
        }
        even = lambda n: (np.arange(len(texts) + 1) * n // len(texts)).astype(np.int32)
        return pa.table({
            "row": np.arange(len(texts), dtype=np.int32),
            **dict(zip(COUNTS, np.concatenate(rows).T)),
            "groups_sha256": pa.array(digests, pa.string()),
            "chunks": pa.ListArray.from_arrays(
                np.r_[0, np.cumsum(np.concatenate(lengths))].astype(np.int32), pa.array(np.concatenate(numbers), pa.int32())
            ),
            **{k: pa.ListArray.from_arrays(even(len(v)), pa.array(v, kind)) for k, (v, kind) in shared.items()},
        })


def weigh(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Adds n_best and count_sum to the rows that ``align`` made of one block, from its pairs' corpus-wide totals."""
    texts = texts.sort_by("row")
    whole = {c: texts[c].combine_chunks().flatten().to_numpy() for c in ("chunks", "links", "linked", "pairs")}
    place = np.searchsorted(whole["pairs"], totals["pair"].to_numpy())
    added = {}
    for name, column in (("n_best", "best"), ("count_sum", "total")):
        of_pair = np.zeros(len(whole["pairs"]), np.int64)
        of_pair[place] = totals[column].to_numpy()
        of_chunk = _runs(of_pair[whole["linked"]], whole["links"])
        added[name] = _runs(of_chunk[whole["chunks"]], pc.list_value_length(texts["chunks"]).to_numpy())
    return pa.table({**{c: texts[c] for c in ("digest", *COUNTS, "groups_sha256")}, **added})


def _runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, some of which may be empty."""
    return np.diff(np.r_[0, np.cumsum(values)][np.cumsum(lengths)], prepend=0)


def _sums(place: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Exact sums of whole ``values`` by place."""
    out = np.zeros(size, np.int64)
    np.add.at(out, place, values.astype(np.int64))
    return out


#: The vocabularies' bytes and their aligner, kept by a worker for its next tasks.
_last: list = [None, None, None]


def _loaded(a: Broadcast, b: Broadcast) -> Aligner:
    if _last[0] is not a.value or _last[1] is not b.value:
        _last[:] = None, None, None  # frees the old one first
        _last[:] = a.value, b.value, Aligner(ByteVocabulary(a.value.decode()), PieceVocabulary(b.value))
    return _last[2]


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers cut each distinct text of ``docs``, and how often their ids are linked.

    The first table has a row for each text: digest (SHA-256), MEASURES and groups_sha256 (the
    groups as ``a1,a2|b1;a3|b2,b3``). n_best counts the links whose pair is linked as often as
    any pair of their B id, and count_sum adds up the totals of all links' pairs. Texts that are
    null or empty are left out; texts that one vocabulary doesn't give back byte by byte have
    zeros and an empty groups_sha256. The second table has a row for each linked pair: a, b,
    total, best.
    """
    spark = docs.sparkSession
    a, b = share(spark, byte_vocabulary), share(spark, piece_vocabulary)
    texts = docs.select("text").where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(
        "text", "copies", F.sha2("text", 256).alias("digest"), F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")
    )

    def align(batches):
        for table in _blocks(batches):
            aligned = _loaded(a, b).align(table["text"].to_pylist(), table["copies"].to_numpy())
            for column in ("digest", "block"):
                aligned = aligned.add_column(0, column, table[column])
            yield from aligned.combine_chunks().to_batches()

    measures = ", ".join(f"{m} long" for m in COUNTS)
    numbers = "chunks array<int>, links array<int>, linked array<int>, pairs array<long>, times array<long>"
    aligned = written(texts.mapInArrow(align, f"block long, digest string, row int, {measures}, groups_sha256 string, {numbers}"))

    links = aligned.select(F.col("block").alias("home"), F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("n")))).where("n > 0")
    best = F.max("total").over(Window.partitionBy("b"))  # at most a row for each A id
    totals = links.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(2**32 - 1).cast("int"))
    totals = written(totals.withColumn("best", F.col("total") == best))

    wanted = links.join(totals, "pair").select("home", "pair", "total", "best").groupBy("home")
    return (
        aligned.drop("times").groupBy("block").cogroup(wanted)
        .applyInArrow(weigh, f"digest string, {measures}, groups_sha256 string, n_best long, count_sum long"),
        totals.select(F.shiftright("pair", 32).cast("int").alias("a"), "b", "total", "best"),
    )


def _blocks(batches):
    """Tables of the consecutive rows of one block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch["block"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
        for i, j in zip(edges, edges[1:]):
            if held and j > i and held[-1]["block"][0].as_py() != block[i]:
                yield pa.Table.from_batches(held)
                held = []
            if j > i:
                held.append(batch.slice(i, j - i))
    if held:
        yield pa.Table.from_batches(held)


def alignment_report(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """The measures of ``align_tokenizers`` for every row of ``docs``, with its doc_id.

    Repeated rows and null ids are kept. Texts that are null or empty have zeros and an empty
    groups_sha256, like those that a vocabulary doesn't give back.
    """
    measures, _ = align_tokenizers(docs, byte_vocabulary, piece_vocabulary)
    rows = docs.select("doc_id", F.sha2("text", 256).alias("digest")).join(measures, "digest", "left")
    return rows.select(
        "doc_id", *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
