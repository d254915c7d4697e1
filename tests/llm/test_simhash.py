"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from scorewright.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    h = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0


def components(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeÉß", k=rng.randint(1, 6)))
    texts = [None, "", "  ", "One", "one", "One two  Three", "one two three"]
    for _ in range(60):
        base = [word() for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    rows = [(3 * n + 5, t, "x") for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    groups = components(prints, 4)
    assert len(set(groups)) < len(groups) - 20
    assert [got[d].fingerprint for d, *_ in rows] == [f"{p:016x}" for p in prints]
    assert [got[d].component_id for d, *_ in rows] == [rows[g][0] for g in groups]


def test_large_buckets_are_dealt_out_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 7)
    monkeypatch.setattr(simhash, "TILE", 4)
    rng = random.Random(1)
    prints = [1 << 63]
    while len(prints) < 150:  # a long chain and some strays
        p = rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(20), rng.choice([3, 4, 12])))
        prints.append(p)
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "print long")
    forest = {r.b: r.a for r in simhash.star_forest(simhash.near_links(frame, 4)).collect()}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    groups = components(prints, 4)
    least = {g: min(s for s, k in zip(signed, groups) if k == g) for g in groups}
    assert [forest.get(s, s) for s in signed] == [least[g] for g in groups]


def test_long_text_and_null_and_repeated_ids(spark):
    long = " ".join(f"w{i % 977}" for i in range(200_000))
    docs = spark.createDataFrame([(None, long), (4, long), (4, long), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id is None, r.component_id is None) for r in simhash.near_duplicates(docs).collect()))
    assert got == [(False, False), (False, False), (True, False), (True, True)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(9)
    a, b, c, d, e = (" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(80)) for _ in range(5))
    rows = [(None, a, 1), (None, b, 2), (None, c, 3), (None, c, 3), (7, d, 4), (7, e, 5), (3, e, 6), (8, a, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(3)
    kept = sorted(r.key for r in simhash.keep_first_of_each(docs).collect())
    assert kept == [2, 3, 4, 6, 7]


def test_tiles_skip_nothing_within_radius():
    prints = np.random.default_rng(0).integers(0, 2**10, 3000, dtype=np.uint64)
    prints = np.unique(prints << np.uint64(3))
    root = simhash.tile_roots(prints, 1)
    assert len(set(root)) == 1
