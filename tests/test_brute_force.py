"""Queries and operators without a SQL statement, checked against brute-force versions.

Inputs are small frames built here (with odd rows: a hot key, exact copies, nulls, ties)
or the smallest scale of the test tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewright.operators import cleaning, neighbours, sampling
from scorewright.operators.order import ordered_rank
from scorewright.plans import base, features, jobs, modelling, modelling_data
from scorewright.schemas import KEY, LABEL, LOGISTIC_FEATURES


def _rows_with_hot_key(spark, n=300):
    # Made-up rows: key 7 holds a third of them, keys 1..5 repeat, some values are null.
    rng = np.random.default_rng(5)
    keys = [7] * (n // 3) + [int(k) for k in rng.integers(1, 60, n - n // 3)]
    vals = [None if i % 17 == 0 else float(rng.integers(0, 9)) for i in range(n)]
    return spark.createDataFrame(list(zip(range(n), keys, vals)), "id long, k long, v double")


def test_drop_repeated_keys_removes_every_copy(spark):
    df = _rows_with_hot_key(spark)
    kept, removed = cleaning.drop_repeated_keys(df, "k")
    pdf = df.toPandas()
    counts = pdf["k"].value_counts()
    want_kept = set(pdf.loc[pdf["k"].map(counts) == 1, "id"])
    assert {r["id"] for r in kept.collect()} == want_kept
    assert removed.count() + kept.count() == len(pdf)


def test_ordered_rank_across_ranges_matches_a_single_sort(spark):
    df = _rows_with_hot_key(spark)
    ranked = ordered_rank(
        df, [F.col("v").desc_nulls_last(), F.col("id").asc()], partition_by=["k"],
        sums={"cum_v": F.coalesce(F.col("v"), F.lit(0.0))}, rank_col="r",
    ).toPandas()
    pdf = df.toPandas().sort_values(["k", "v", "id"], ascending=[True, False, True], na_position="last")
    pdf["r"] = pdf.groupby("k").cumcount() + 1
    pdf["cum_v"] = pdf["v"].fillna(0.0).groupby(pdf["k"]).cumsum()
    got = ranked.set_index("id").sort_index()
    want = pdf.set_index("id").sort_index()
    assert (got["r"] == want["r"]).all()
    assert np.allclose(got["cum_v"], want["cum_v"])


def _vectors(spark):
    # Made-up discrete vectors with repeats, as weights of evidence are.
    rng = np.random.default_rng(11)
    grid = rng.integers(0, 4, size=(80, 3)).astype(float) * np.array([0.5, 1.5, 0.25])
    rows = [(int(i), *map(float, grid[i])) for i in range(len(grid))]
    return spark.createDataFrame(rows, "id long, a double, b double, c double"), grid


@pytest.mark.parametrize("sizes", [{}, {"ROWS_PER_CELL": 6, "TILE_ROWS": 4, "BLOCK_ROWS": 20}])
def test_nearest_neighbours_are_exact(spark, monkeypatch, sizes):
    # The second case has many cells, tiles and blocks, as large inputs do.
    for name, size in sizes.items():
        monkeypatch.setattr(neighbours, name, size)
    df, grid = _vectors(spark)
    k = 5
    found = neighbours.nearest_rows(df, "id", ["a", "b", "c"], k).collect()
    nbs = {r["id"]: [n["id"] for n in r["neighbours"]] for r in found}
    scaled = grid / (grid.max(axis=0) - grid.min(axis=0))
    dist = np.sqrt(((scaled[:, None, :] - scaled[None, :, :]) ** 2).sum(-1))
    for i in range(len(grid)):
        others = np.delete(np.arange(len(grid)), i)
        want = np.sort(dist[i, others])[:k]
        got = np.sort(dist[i, list(nbs[i])])
        assert len(nbs[i]) == k and i not in nbs[i]
        assert np.allclose(got, want), i


def test_only_near_pairs_get_an_exact_distance():
    points = np.random.default_rng(5).random((2000, 27))
    near = neighbours._distances(points[:300], points) <= 1.5
    found = np.zeros_like(near)
    found[neighbours._near_pairs(points[:300], points, np.full(300, 1.5))] = True
    assert found[near].all() and near.sum() > 300 and found.sum() <= 1.02 * near.sum()


def test_a_search_opens_few_cells():
    # Made-up rows of 20 features with few values each, which depend on each other.
    rng = np.random.default_rng(5)
    points = np.round(1 / (1 + np.exp(-rng.normal(size=(20_000, 3)) @ rng.normal(size=(3, 20)))), 1)
    cells, order = neighbours._cut(points[::32], 15)
    cell = cells.of(points)
    numbers, sizes = np.unique(cell, return_counts=True)
    ends = np.array([[f(points[cell == c], axis=0) for c in numbers] for f in (np.min, np.max)])
    cells = neighbours._with_ends(cells, order, pd.DataFrame({"cell": numbers, "n": sizes}), ends, 2_000)
    dist = neighbours._distances(points[:200], points)
    bound = np.partition(dist, 5, axis=1)[:, 5]
    row, opened = cells.within(points[:200], bound)
    searched = np.zeros((200, len(cells.left)), bool)
    searched[row, opened] = True
    assert searched[:, cell][dist <= bound[:, None]].all()
    assert searched[:, cell].mean() < 0.08


def test_neighbours_of_few_equal_or_no_rows(spark):
    def found(rows):
        df = spark.createDataFrame(rows, "id long, a double, b double")
        return {r["id"]: [n["id"] for n in r["neighbours"]] for r in neighbours.nearest_rows(df, "id", ["a", "b"], 2).collect()}

    assert found([]) == {}
    assert found([(1, 0.0, 5.0)]) == {1: []}
    assert found([(i, 3.0, 5.0) for i in range(1, 6)]) == {1: [2, 3], 2: [1, 3], 3: [1, 2], 4: [1, 2], 5: [1, 2]}


def test_smote_rows_lie_between_parent_and_neighbour(spark):
    df, grid = _vectors(spark)
    syn = sampling.smote(df, "id", ["a", "b", "c"], per_row=3, seed=3).toPandas()
    assert len(syn) == 3 * len(grid)
    assert (syn.groupby("parent_id").size() == 3).all()
    for f, j in (("a", 0), ("b", 1), ("c", 2)):
        lo = np.minimum(grid[syn["parent_id"], j], grid[syn["neighbour_id"], j])
        hi = np.maximum(grid[syn["parent_id"], j], grid[syn["neighbour_id"], j])
        assert ((syn[f] >= lo - 1e-12) & (syn[f] <= hi + 1e-12)).all()


def test_random_split_has_exact_count_under_any_partitioning(spark, sf0001):
    a = modelling_data.random_split(spark, sf0001).toPandas()
    n = len(a)
    assert (a["split"] == "train").sum() == int(0.7 * n)
    ab = base.application_base(spark, sf0001).where(F.col(LABEL).isNotNull()).select(KEY).repartition(5)
    b = sampling.random_split(ab, KEY, modelling_data.RANDOM_SPLIT_SEED).toPandas()
    assert a.sort_values(KEY).reset_index(drop=True).equals(b[[KEY, "split"]].sort_values(KEY).reset_index(drop=True))


def test_stratified_split_keeps_each_class_share(spark, sf0001):
    s = modelling_data.stratified_split(spark, sf0001).toPandas()
    for _, g in s.groupby(LABEL):
        assert (g["split"] == "train").sum() == int(np.ceil(0.7 * len(g) - 1e-9))


def test_logistic_fit_matches_newton_iterations(spark, sf0001):
    fit = {r["term"]: r["estimate"] for r in modelling.logistic_fit(spark, sf0001).collect()}
    table = features.woe_model_table(spark, sf0001).select(LABEL, *LOGISTIC_FEATURES).toPandas()
    x = np.column_stack([np.ones(len(table)), table[LOGISTIC_FEATURES].to_numpy(float)])
    y = table[LABEL].to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    got = np.array([fit[t] for t in ["intercept", *LOGISTIC_FEATURES]])
    assert np.allclose(got, beta, atol=1e-4), (got, beta)


def test_column_modes_match_pandas(spark):
    # Made-up text column: ties on the top count go to the smallest value.
    vals = ["b", "a", None, "b", "a", "c", None, None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    row = cleaning.column_modes(df, ["t"]).first()
    counts = pd.Series([v for v in vals if v is not None]).value_counts()
    assert row["mode"] == min(counts[counts == counts.max()].index)
    assert row["filled"] == 3


def test_rows_of_repeated_keys_are_set_aside(spark, odd, tmp_path):
    setting = "spark.scorewright.outputDir"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(tmp_path))
    try:
        jobs.application_base(spark, odd)
    finally:
        spark.conf.set(setting, before)
    (run,) = (tmp_path / "application_base").iterdir()
    for name in ("demographics", "bureau"):
        keys = spark.read.parquet(f"{odd}/{name}.parquet").select(KEY).toPandas()[KEY]
        assert spark.read.parquet(f"{run}/repeated/{name}").count() == keys.duplicated(keep=False).sum() > 0
