"""Shard sizes and places are exact, and the deal is even."""

import random
import zlib
from collections import Counter

import numpy as np

from scorewright.llm import shards


def test_hypergeometric_has_its_distribution():
    rng = random.Random(2)
    drawn = Counter(shards.hypergeometric(rng, 6, 10, 5) for _ in range(20_000))
    want = {0: 252, 1: 1260, 2: 1800, 3: 900, 4: 150, 5: 6}  # of 4368 hands
    assert all(abs(drawn[k] / 20_000 - n / 4368) < 0.012 for k, n in want.items())
    big = [shards.hypergeometric(rng, 10**10, 9 * 10**10, 10**7) for _ in range(200)]
    assert abs(sum(big) / 200 - 10**6) < 400


def test_matrix_sums_are_exact():
    parts, sizes = [0, 7, 100, 3, 50], [40, 40, 40, 40]
    matrix = shards.communication_matrix(parts, sizes, 1)
    assert [sum(row) for row in matrix] == parts and [sum(column) for column in zip(*matrix)] == sizes


def test_every_row_gets_one_place(spark):
    texts = [None, "", "É", "x" * 500_000] + [f"t{n % 7}" for n in range(3000)]
    rows = [(None if n % 50 == 3 else n % 2000, t, 5) for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    for parts in (None, 100):
        got = shards.shuffle_into_shards(docs, 24, parts).collect()
        want = Counter((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, _ in rows)
        assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
        slots = {k: sorted(r.slot for r in got if r.shard == k) for k in range(24)}
        assert all(s == list(range(len(s))) for s in slots.values())
        assert {len(s) for s in slots.values()} == {125, 126}
        even = Counter(r.shard for r in got if r.doc_id is not None and r.doc_id < 1000)
        assert min(even.values()) > 35
    few = shards.shuffle_into_shards(docs.limit(3), 24).collect()
    assert sorted((r.shard, r.slot) for r in few) == [(0, 0), (1, 0), (2, 0)]
    assert shards.shuffle_into_shards(docs.limit(0), 24).count() == 0


def test_whole_documents_reach_their_shards(spark):
    rows = [(n, None if n % 9 == 0 else f"text {n % 5}", f"source {n}") for n in range(200)]
    got = shards.shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 6).collect()
    assert sorted((tuple(r.document) for r in got), key=lambda d: d[0]) == rows
    assert all(r.text_crc32 == zlib.crc32((r.document.text or "").encode()) for r in got)


def test_neighbouring_partitions_draw_apart(spark):
    docs = spark.range(0, 24_000, 1, 8).selectExpr("id AS doc_id", "'' AS text")
    got = {r.doc_id: (r.shard, r.slot) for r in shards.shuffle_into_shards(docs, 24, 8).collect()}
    shard, slot = np.array([got[k] for k in range(24_000)]).T.reshape(2, 8, 3000)
    for one in (shard, slot):
        for other in (shard, slot):
            for apart in (1, 2):
                assert abs(np.corrcoef(one[:-apart].ravel(), other[apart:].ravel())[0, 1]) < 0.05
    assert abs(np.corrcoef(shard.ravel(), slot.ravel())[0, 1]) < 0.05
