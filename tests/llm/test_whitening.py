"""Whitened vectors against numpy on each distinct vector, and exact deviations."""

import numpy as np

from scorewright.llm import whitening


def plain(vectors, components):
    """(n, deviations, absolute whitened values, explained) by vector, as numpy gives them."""
    distinct = sorted(set(vectors))
    x = np.array(distinct, float)
    n, sums = len(distinct), [sum(v) for v in zip(*distinct)]
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    top = np.argsort(-values)[:components]
    white = (x - x.mean(0)) @ directions[:, top] / np.sqrt(values[top])
    deviation = [sum((n * e - s) ** 2 for e, s in zip(v, sums)) for v in distinct]
    return n, dict(zip(distinct, deviation)), dict(zip(distinct, np.abs(white))), values[top] / values.sum()


def test_equals_numpy_with_a_hot_vector(spark):
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50
    vectors = [tuple(int(e) for e in v) for v in np.floor(mixed) + 1_000_000]
    vectors += [vectors[7]] * 300
    rows = [(None if n == 5 else n % 600, list(v), 9) for n, v in enumerate(vectors)] + [(1, None, 9), (2, [5, 6], 9), (3, [7], 9)]
    df = spark.createDataFrame(rows, "vec_id long, x array<long>, weight int").repartition(7)
    got = whitening.whiten(df, "x", 4).collect()
    n, deviation, white, explained = plain(vectors, 4)
    assert len(got) == 4 * len(vectors) and {r.n for r in got} == {n} and {r.weight for r in got} == {9}
    by_id = {}
    for (vec_id, *_), v in zip(rows, vectors):
        by_id.setdefault(vec_id, []).append(v)
    for r in got:
        match = [v for v in by_id[r.vec_id] if deviation[v] == r.deviation]
        assert any(abs(abs(r.whitened) - white[v][r.component - 1]) < 1e-9 for v in match)
        assert abs(r.explained - explained[r.component - 1]) < 1e-12 and r.identity_error < 1e-9
    # Signs are the same for all rows: the whitened values of the distinct vectors sum to nothing.
    firsts = {(r.deviation, r.component): r.whitened for r in got}
    assert all(abs(sum(w for (_, c), w in firsts.items() if c == k)) < 1e-7 for k in (1, 2, 3, 4))


def test_copies_as_weights(spark):
    vectors = [(0, 0), (0, 0), (0, 0), (4, 0), (0, 8), (4, 9)]
    df = spark.createDataFrame([(n, list(v)) for n, v in enumerate(vectors)], "vec_id long, x array<long>")
    got = whitening.whiten(df, "x", by_copies=True).collect()
    white = np.array([[r.whitened for r in got if r.vec_id == n and r.component == c][0] for n in range(6) for c in (1, 2)]).reshape(6, 2)
    assert np.allclose(white.T @ white / 6, np.eye(2)) and np.allclose(white.mean(0), 0)
    assert {r.n for r in got} == {6}


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.5]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, []), (7, [3e38, 0.01])]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>")
    x = {r.vec_id: r.x for r in df.select("vec_id", whitening.fixed_point(df.v, 64, 1_000_000).alias("x")).collect()}
    assert x == {1: [1_000_032, 999_968], 2: None, 3: None, 4: None, 5: None, 6: None, 7: [2**52 + 1_000_000, 1_000_000]}
    whole = df.select("vec_id", whitening.fixed_point(df.v, 64, 1_000_000).alias("x"))
    got = whitening.whiten(whole, "x").collect()  # two vectors: one component has variance
    assert [(r.vec_id, r.component, r.whitened is None, r.deviation) for r in sorted(got)] == [
        (1, 1, False, None), (1, 2, True, None), (7, 1, False, None), (7, 2, True, None)]
    one = whitening.whiten(whole.where("vec_id = 1"), "x").collect()
    assert [(r.whitened, r.deviation, r.explained) for r in one] == [(None, 0, 0.0)] * 2
    assert whitening.whiten(whole.where("vec_id = 2"), "x").count() == 0


def test_deviation_is_exact_for_large_entries(spark):
    rows = [(1, [3_000_000_000, 1]), (2, [1, 2])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>"), "x").collect()
    assert {r.deviation for r in got} == {2_999_999_999**2 + 1}
