"""Finds passages of benchmark items in documents by multi-pattern search.

Texts are reduced to their lower-cased words with one space between. Every run of
``window`` words of an item is a pattern. The search follows Wu and Manber: a table
tells for the block of bytes at the end of the current position how far the search may
jump without missing a pattern; where it may not jump, the block and the position's first
bytes select the patterns to compare directly. Many positions of a batch move at once in
numpy. Patterns of similar length share tables, so one short item doesn't slow down the
search for the rest.
"""

from __future__ import annotations

import pandas as pd
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.common import cut, fresh_name

#: Keeps digits, letters and all bytes above ASCII; A-Z become a-z, the rest spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
BLOCK = 8
TABLE_BITS = 20
#: Bytes that one position of a batch walks through.
LANE = 1024
#: Benchmark bytes searched for in one pass; a larger benchmark takes several passes.
PASS_BYTES = 32 << 20
CHUNK_BYTES = 8 << 20
FOUND = "n_words long, spans array<long>, items array<string>"


def text_words(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


def item_windows(items: list[tuple[str | None, str | None]], window: int) -> dict[bytes, set[str | None]]:
    """Every window's words in one string, with the ids of the items that hold it."""
    found: dict[bytes, set[str | None]] = {}
    for name, text in items:
        words = text_words(text)
        for i in range(max(min(1, len(words)), len(words) - window + 1)):
            found.setdefault(b" " + b" ".join(words[i : i + window]) + b" ", set()).add(name)
    return found


def _slots(blocks: np.ndarray) -> np.ndarray:
    return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


class PatternTables:
    """Shift table and buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.least = min(map(len, patterns))
        self.block = min(BLOCK, self.least)
        self.shift = np.full(1 << TABLE_BITS, self.least - self.block + 1, np.int32)
        heads = np.frombuffer(b"".join(b" " * BLOCK + p[: self.least] for p in patterns), np.uint8)
        heads = heads.reshape(len(patterns), -1)
        for end in range(self.block, self.least + 1):
            np.minimum.at(self.shift, _slots(self._blocks(heads, end)), self.least - end)
        keys = self._keys(self._blocks(heads, self.block), self._blocks(heads, self.least))
        order = np.argsort(keys, kind="stable")
        self.keys, self.order = keys[order], order

    def _blocks(self, heads: np.ndarray, end: int) -> np.ndarray:
        cut_out = np.ascontiguousarray(heads[:, end : end + BLOCK]).view("<u8")[:, 0]
        return cut_out >> np.uint64(8 * (BLOCK - self.block))

    @staticmethod
    def _keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return first * np.uint64(0xC2B2AE3D27D4EB4F) + last

    def search(self, data: bytes) -> list[tuple[int, int]]:
        """(start, pattern) of every occurrence in ``data``, which starts with BLOCK spare bytes."""
        eight = np.ndarray(len(data) - BLOCK + 1, "<u8", data, strides=(1,))  # the 8 bytes from each byte on
        spare = np.uint64(8 * (BLOCK - self.block))
        end = np.arange(BLOCK + self.least, len(data) + 1, LANE)
        stop = np.minimum(end + LANE, len(data) + 1)
        stops = []
        while len(end):
            move = self.shift[_slots(eight[end - BLOCK] >> spare)]
            stops.append(end[move == 0])
            end = end + np.maximum(move, 1)
            on = end < stop
            end, stop = end[on], stop[on]
        at = np.concatenate(stops) if stops else np.empty(0, np.int64)
        start = at - self.least
        keys = self._keys(eight[start + self.block - BLOCK] >> spare, eight[at - BLOCK] >> spare)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        out = []
        for s, a, b in zip(start[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
            out += [(s, p) for p in self.order[a:b].tolist() if data.startswith(self.patterns[p], s)]
        return out


class BenchmarkSearch:
    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        windows = item_windows(items, window)
        lengths: dict[int, list[bytes]] = {}
        for p in windows:
            lengths.setdefault(min(len(p) // 16, 2), []).append(p)
        self.windows = windows
        self.tables = [PatternTables(p) for _, p in sorted(lengths.items())]

    def search(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], set[str | None]]]:
        """For each text its word count, the word ranges of occurrences, and the items found."""
        found: list[tuple[int, list[tuple[int, int]], set[str | None]]] = []
        data, at, held = [b"\n" * BLOCK], [BLOCK], BLOCK
        for n, text in enumerate(texts):
            words = text_words(text)
            found.append((len(words), [], set()))
            data.append(b" " + b" ".join(words) + b" \n")
            held += len(data[-1])
            at.append(held)
            if held >= CHUNK_BYTES or n == len(texts) - 1:
                self._chunk(b"".join(data), np.array(at), found[-len(at) + 1 :])
                data, at, held = [b"\n" * BLOCK], [BLOCK], BLOCK
        return found

    def _chunk(self, data: bytes, at: np.ndarray, found: list) -> None:
        hits = [(s, t.patterns[p]) for t in self.tables for s, p in t.search(data)]
        if not hits:
            return
        spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
        start = np.array([s for s, _ in hits])
        doc = np.searchsorted(at, start, "right") - 1
        word = np.searchsorted(spaces, start) - np.searchsorted(spaces, at[doc])
        for d, w, (_, pattern) in zip(doc.tolist(), word.tolist(), hits):
            found[d][1].append((w, w + pattern.count(b" ") - 1))
            found[d][2].update(self.windows[pattern])


def merged(spans: list[tuple[int, int]]) -> list[int]:
    """Ranges joined where they touch, as start, end, start, end and so on."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def with_passages(docs: DataFrame, benchmark: DataFrame, name: str, window: int = 10) -> DataFrame:
    """``docs`` with a column ``name``: word count, word ranges of passages, ids of their items.

    The benchmark is a set of test texts: it is collected in parts of at most about
    ``PASS_BYTES``, and the documents are searched once for each part.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    docs = docs.withColumn(name, F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    for k in range(passes):
        own = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        tables = sc.broadcast(BenchmarkSearch([tuple(r) for r in own.collect()], window))
        docs = docs.withColumn(name, _search(tables)(F.col("text"), F.col(name)))
        if passes > 1:
            docs = cut(docs)
    return docs


def _search(tables):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for (n, spans, items), old, names in zip(
            tables.value.search(list(texts)), earlier["spans"], earlier["items"]
        ):
            if old is not None and len(old):
                spans = [*spans, *zip(old[::2].tolist(), old[1::2].tolist())]
                items = items | set(names)
            rows.append((n, merged(spans), sorted(i for i in items if i is not None)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search.asNondeterministic()  # so that it runs once though several columns read its result


def hit_words(spans: Column) -> Column:
    """Number of words inside the ranges."""
    return F.aggregate(
        F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda s, x: s + x
    )


def benchmark_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document occurs in benchmark items.

    One row per row of ``docs``: doc_id, n_words, n_hit (words inside an occurrence of any
    item's window), n_items, items_sha256 (of the sorted ids, comma-joined), contaminated. An
    item shorter than the window is one window; one without words, or a null text, matches
    nothing. Items without an id mark words but aren't listed. Rows may repeat.
    """
    docs = with_passages(docs.select("doc_id", "text"), benchmark, "found", window)
    n_hit = hit_words(F.col("found.spans"))
    return docs.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, unchanged, whose texts hold no passage of the benchmark."""
    name = fresh_name(docs, "passages")
    return with_passages(docs, benchmark, name, window).where(F.size(F.col(name)["spans"]) == 0).drop(name)
