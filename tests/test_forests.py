"""Forests on bootstrap samples. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scorewright.operators import models


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    data = [(rng.randint(0, 9) / 1.0, rng.random(), rng.random(), rng.random()) for _ in range(3000)]
    data = [(a, b, c, int(u < (0.9 if a > 5 and b > 0.4 else 0.1))) for a, b, c, u in data]
    return spark.createDataFrame(data, "a double, b double, c double, label int").cache()


def test_a_forest_draws_its_rows_anew_for_each_tree_and_predicts_alike_however_they_lie(rows):
    names = ["a", "b", "c"]
    forest = models.fit_forest(rows, names, "label", 20, 7)
    again = models.fit_forest(rows.repartition(5), names, "label", 20, 7)
    assert all(np.array_equal(x, y) for x, y in zip(forest, again))
    sizes = (forest.goods + forest.bads)[:20]
    assert len(set(sizes)) > 10 and abs(sizes.mean() - 3000) < 100
    scored = models.predict_bad(forest, rows, names, ["a", "b"]).toPandas()
    inside = (scored.a > 5) & (scored.b > 0.4)
    assert scored.p_bad.between(0, 1).all() and scored.p_bad[inside].mean() > 0.8 and scored.p_bad[~inside].mean() < 0.2
    importances = models.forest_importances(forest, names)
    assert sum(importances) == pytest.approx(1) and importances[2] == min(importances)
