"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Each text gets a 64-bit fingerprint: a bit is set if it is set in more than half of
the hashes of the text's word shingles. Fingerprints that differ in at most ``radius``
bits are linked, and documents joined by chains of links form one component.

Comparing every fingerprint with every other grows with the square of the corpus, so
they first meet in buckets. The 64 bits are cut into ``radius + 2`` blocks; two
fingerprints within the radius agree on at least two whole blocks, so each is filed
under every pair of blocks and no link is lost. Inside a bucket the comparison is
exact: tiles sorted by population count, exclusive-or and bit counts, leaving out tile
pairs whose population counts alone differ by more than the radius. Buckets above
``TILE_ROWS`` fingerprints are dealt over several tasks as pairs of parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.common import cut, fresh_name

SEED = 42
TILE = 1024
TILE_ROWS = 8192


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """Unsigned fingerprint of one text; 0 if it is null or has no words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, SEED)
    hashes = np.fromiter(
        (digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[shingle:])), "<u8"
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return of(text)


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of each pair a[i], b[i] under their smallest member."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root] != root).any():
            root[up] = root[root[up]]


def tile_roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a bucket, the index of one that its chain of links reaches."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    sorted_prints, ones = prints[order], ones[order].astype(np.int16)
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[min(i + TILE, len(prints)) - 1] > radius:
                break
            apart = np.bitwise_count(sorted_prints[i : i + TILE, None] ^ sorted_prints[None, j : j + TILE])
            a, b = np.nonzero(apart <= radius)
            root = join_roots(root, a + i, b + j)
    out = np.empty(len(prints), np.int64)
    out[order] = order[root]
    return out


def _bucket_links(radius: int):
    """Links of buckets that arrive as runs of rows: each fingerprint with its group's first."""

    def found(run: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        start = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        size = np.diff(np.r_[start, len(run)])
        two = start[size == 2]
        near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius]
        left, right = [prints[near]], [prints[near + 1]]
        for s, n in zip(start[size > 2], size[size > 2]):
            own = prints[s : s + n]
            root = tile_roots(own, radius)
            moved = own != own[root]
            left.append(own[root][moved])
            right.append(own[moved])
        a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            run = np.r_[run, batch["bucket"].to_numpy()]
            prints = np.r_[prints, batch["print"].to_numpy().view(np.uint64)]
            last = int(np.flatnonzero(np.r_[True, run[1:] != run[:-1]])[-1])
            if last:
                yield found(run[:last], prints[:last])
                run, prints = run[last:], prints[last:]
        if len(run):
            yield found(run, prints)

    return links


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect every two values of ``print`` within ``radius`` bits.

    Pairs inside a bucket come as one tree of links, not as all their pairs.
    """
    edges = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in two) for two in combinations(range(radius + 2), 2)]
    filed = prints.select(
        "print",
        F.explode(F.array(*(
            F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
            for n, m in enumerate(masks)
        ))).alias("bucket"),
    )
    sizes = filed.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / TILE_ROWS).cast("int")
    part = F.pmod(F.xxhash64("print", "bucket"), parts).cast("int")
    dealt = (
        filed.join(sizes, "bucket")
        .select("print", "bucket", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("print", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"))
    )
    return (
        dealt.repartition("bucket").sortWithinPartitions("bucket")
        .mapInPandas(_bucket_links(radius), "a long, b long").distinct()
    )


def star_forest(links: DataFrame) -> DataFrame:
    """Each linked node ``b`` with the smallest node ``a`` that its links reach.

    Alternates large-star and small-star steps, which at most square-logarithmically
    often replace every node's links by links to its smallest neighbour.
    """
    links, before = cut(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b").where("a < b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select(
            F.explode(F.array(F.struct("m", "a"), F.struct("m", F.col("b").alias("a")))).alias("s")
        )
        links = cut(small.select(F.col("s.m").alias("a"), F.col("s.a").alias("b")).where("a < b").distinct())


def with_roots(prints: DataFrame, radius: int) -> DataFrame:
    """``prints``, which has each ``print`` once, with the ``root`` that names its component."""
    forest = star_forest(near_links(prints.select("print"), radius)).select(F.col("b").alias("print"), F.col("a").alias("root"))
    return prints.join(forest, "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its component.

    One row per row of ``docs``: doc_id, fingerprint (16 hex digits), component_id. Null
    and empty texts have fingerprint zero and are linked like any other. Repeated rows give
    repeated results. A null doc_id never names a component that has another id.
    """
    prints = cut(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    firsts = cut(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    rooted = with_roots(firsts, radius)
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = cut(rooted.join(least, "root").select("print", "component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each component, unchanged: that with the smallest doc_id, nulls last.

    Rows are told apart by a key of their own, so different texts stay even if they share a
    doc_id or have none.
    """
    key = fresh_name(docs, "key")
    rows = cut(docs.withColumn(key, F.monotonically_increasing_id()))  # kept, as another run could number them otherwise
    place = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col(key).alias("key"))
    prints = rows.select(place.alias("first"), fingerprint(F.col("text"), shingle).alias("print"))
    firsts = cut(prints.groupBy("print").agg(F.min("first").alias("first")))
    kept = with_roots(firsts, radius).groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.key").alias(key))
    return rows.join(kept, key, "left_semi").select(*docs.columns)
