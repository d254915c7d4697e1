"""Bins chosen from the label, against searches over plain lists. All rows are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from scorewright.operators import supervised


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(4), []
    for k in range(1200):
        a, t = rng.choice([None, *range(12)]), rng.choice([None, "x", "é", "X", " x", "zz", "only rejects"])
        label = None if t == "only rejects" or rng.random() < 0.2 else int(rng.random() < 0.1 + 0.06 * ((a or 0) % 5) + 0.2 * (t == "é"))
        out.append((k, label, None if a is None else float(a), 3, t, None if k % 2 else rng.choice([1.5, 2.5])))
    return out


SCHEMA, NUMBERS, TEXTS = "id long, label int, a double, same int, t string, half double", ["a", "same", "half"], ["t"]


def in_order(rows, column):
    """(value, bads, goods) of accepted rows in the order of the search, and the counts of nulls."""
    counts = {}
    for r in rows:
        if r[1] is not None:
            own = counts.setdefault(r[column], [0, 0])
            own[1 - r[1]] += 1
    nulls = counts.pop(None, [0, 0])
    key = (lambda v: (counts[v][0] / sum(counts[v]), v)) if column == 4 else None
    return [(v, *counts[v]) for v in sorted(counts, key=key)], nulls


def plain_bins(rows, column):
    """Value -> weight, by trying every split of every bin."""
    values, nulls = in_order(rows, column)
    B, G = sum(v[1] for v in values) + nulls[0], sum(v[2] for v in values) + nulls[1]
    sizes = lambda part: (sum(v[1] for v in part), sum(v[2] for v in part))
    weight = lambda b, g: math.log((b / B) / (g / G)) if b and g else 0.0
    iv = lambda bins: sum((b / B - g / G) * weight(b, g) for b, g in [*map(sizes, bins), nulls])
    bins = [values]
    while len(bins) < 8:
        tried = []
        for n, part in enumerate(bins):
            for k in range(1, len(part)):
                new = [*bins[:n], part[:k], part[k:], *bins[n + 1 :]]
                if min(sum(sizes(part[:k])), sum(sizes(part[k:]))) >= 0.05 * (B + G):
                    tried.append((round(iv(new), 12), -sum(map(len, bins[:n])) - k, new))
        if not tried or max(tried)[0] - iv(bins) <= max(1e-12, 0.1 * iv(bins)):
            break
        bins = max(tried)[2]
    return {v[0]: weight(*sizes(part)) for part in bins for v in part} | ({None: weight(*nulls)} if sum(nulls) else {})


def test_bins_equal_a_search_over_all_splits(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    weights, bins = supervised.fit_bins(df, NUMBERS, TEXTS)
    got = supervised.encode(df, weights, bins, NUMBERS, TEXTS, ["id"]).collect()
    assert len(got) == len(rows)
    for name, column in (("a", 2), ("same", 3), ("t", 4), ("half", 5)):
        want = plain_bins(rows, column)
        assert len(set(want.values())) > (name != "same")
        for r in got:
            value = want.get(rows[r.id][column])
            assert r[f"{name}_woe"] == (None if value is None else pytest.approx(value, abs=1e-12)), (name, rows[r.id])
    accepted = sum(r[1] is not None for r in rows)
    assert {r["n"] for r in bins.groupBy("feature").agg(F.sum("n").alias("n")).collect()} == {accepted}


def test_numbers_between_and_beyond_the_accepted_ones_have_a_bin(spark):
    rows = [(1, 0, 1.0)] * 40 + [(1, 1, 2.0)] * 30 + [(1, 0, 2.0)] * 10 + [(2, None, -9.0), (3, None, 1.5), (4, None, 1e9), (5, None, None)]
    df = spark.createDataFrame(rows, "id long, label int, a double")
    weights, bins = supervised.fit_bins(df, ["a"], [])
    got = {r.id: r.a_woe for r in supervised.encode(df, weights, bins, ["a"], [], ["id"]).where("id > 1").collect()}
    assert got[2] == 0.0 and got[3] == got[4] == pytest.approx(math.log(1 / (10 / 50))) and got[5] is None
    none = df.where("label IS NULL")  # nothing to learn from
    weights, bins = supervised.fit_bins(none, ["a"], [])
    assert bins.count() == 0
    assert [r.a_woe for r in supervised.encode(none, weights, bins, ["a"], [], ["id"]).collect()] == [None] * 4


def plain_groups(values):
    """Groups of (value, bads, goods) by recursive cuts."""
    def bits(b, g):
        return -sum(c / (b + g) * math.log2(c / (b + g)) for c in (b, g) if c)

    total = lambda part: (sum(v[1] for v in part), sum(v[2] for v in part))
    k_of = lambda p: sum(c > 0 for c in p)
    whole, n = total(values), sum(total(values))
    tried = [
        (round(sum(sum(total(p)) * bits(*total(p)) for p in (values[:k], values[k:])) / n, 12), k) for k in range(1, len(values))
    ]
    if tried:
        left, k = min(tried)
        parts = total(values[:k]), total(values[k:])
        cost = math.log2(n - 1) + math.log2(3 ** k_of(whole) - 2) - k_of(whole) * bits(*whole) + sum(k_of(p) * bits(*p) for p in parts)
        if bits(*whole) - left > cost / n:
            return plain_groups(values[:k]) + plain_groups(values[k:])
    return [[v[0] for v in values]]


def test_groups_equal_recursive_cuts(spark):
    rng = random.Random(6)
    rows = [(int(rng.random() < [0.1, 0.1, 0.5, 0.52, 0.9, 0.3][v]), float(v), float(rng.randint(0, 5)), 1.0) for v in rng.choices(range(6), k=3000)]
    df = spark.createDataFrame(rows, "label int, strong double, noise double, same double")
    got = supervised.reliable_groups(supervised.value_places(df, ["strong", "noise", "same"], []))
    for n, name in enumerate(["strong", "noise", "same"], 1):
        counts = {}
        for r in rows:
            counts.setdefault(r[n], [0, 0])[1 - r[0]] += 1
        want = [max(g) for g in plain_groups([(v, *counts[v]) for v in sorted(counts)])]
        assert [e.number for e in got[name][1:]] == want
    assert len(got["strong"]) > 3 and len(got["noise"]) == len(got["same"]) == 2
