"""Model fitting on Spark MLlib and the small model state derived from it.

Logistic regression is MLlib's iteratively reweighted least squares
(``GeneralizedLinearRegression``, binomial, no penalty); forests are grown by
``operators.growth``, and single trees are in ``operators.trees``.  Coefficients
and importances are bounded by the number of features, and a forest by its trees
and their depth, so they are read on the driver and turned into column expressions
or small tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.scoring import logistic
from scorewright.operators.growth import Grown, grow

FOREST_FEATURES_PER_SPLIT = 5
FOREST_MAX_DEPTH = 6
# Rows that a forest scores at a time.
SCORED_ROWS = 4_096


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def fit_logistic(df: DataFrame, features: Sequence[str], label: str = "label"):
    """Unpenalised logistic regression with intercept (relative tolerance 1e-8)."""
    data = assemble(df.select(*features, F.col(label).cast("double").alias("_y")), features)
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", regParam=0.0, tol=1e-8, maxIter=100,
        fitIntercept=True, featuresCol="features", labelCol="_y",
    )
    return glr.fit(data)


def logistic_terms(model, features: Sequence[str]) -> list[dict]:
    """Per term: estimate, std_error, z, p_value (intercept first); NaN when the fit is singular."""
    s = model.summary
    try:
        se, z, p = list(s.coefficientStandardErrors), list(s.tValues), list(s.pValues)
    except Exception:
        n = len(features) + 1
        se, z, p = [float("nan")] * n, [float("nan")] * n, [float("nan")] * n
    coefs = [float(c) for c in model.coefficients] + [float(model.intercept)]
    names = list(features) + ["intercept"]
    rows = [
        {"term": names[i], "estimate": coefs[i], "std_error": float(se[i]), "z": float(z[i]), "p_value": float(p[i])}
        for i in range(len(names))
    ]
    return rows[-1:] + rows[:-1]


def logistic_fit_stats(model) -> dict:
    s = model.summary
    return {"null_deviance": float(s.nullDeviance), "residual_deviance": float(s.deviance), "aic": float(s.aic)}


def linear_predictor(intercept: float, coefs: dict[str, float]) -> Column:
    z = F.lit(float(intercept))
    for name, b in coefs.items():
        z = z + F.lit(float(b)) * F.col(name)
    return z


def logistic_probability(intercept: float, coefs: dict[str, float]) -> Column:
    """1 / (1 + exp(-(b0 + sum b x))); NULL when any input is NULL."""
    return logistic(linear_predictor(intercept, coefs))


def information_matrix(df: DataFrame, intercept: float, coefs: dict[str, float]) -> np.ndarray:
    """X'WX with W = p(1 - p) at the fitted probabilities, intercept first, in one aggregate."""
    names = list(coefs)
    p = logistic_probability(intercept, coefs)
    cols = [F.lit(1.0)] + [F.col(n) for n in names]
    w = p * (F.lit(1.0) - p)
    k = len(cols)
    aggs = [F.sum(w * cols[i] * cols[j]).alias(f"m{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).first()
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = row[f"m{i}_{j}"]
    return m


def aliased_term(info: np.ndarray, names: Sequence[str]) -> str | None:
    """The first term that is a linear combination of the intercept and the terms before it."""
    size = np.sqrt(np.diag(info))
    for k, name in enumerate(names, 1):
        own = slice(0, k + 1)
        if not size[k] or np.linalg.eigvalsh(info[own, own] / np.outer(size[own], size[own]))[0] < 1e-9:
            return name
    return None


def variance_inflation(info: np.ndarray) -> list[float]:
    """Diagonal of the inverse of the correlation matrix of inverse(X'WX), intercept dropped."""
    v = np.linalg.inv(info)[1:, 1:]
    d = np.sqrt(np.diag(v))
    r = v / np.outer(d, d)
    return list(np.diag(np.linalg.inv(r)))


def fit_forest(df: DataFrame, features: Sequence[str], label: str, trees: int, seed: int, max_depth: int = FOREST_MAX_DEPTH) -> Grown:
    """Trees on bootstrap samples, with five features drawn for each split."""
    return grow(df, features, label, trees, seed, max_depth, FOREST_FEATURES_PER_SPLIT, bootstrap=True)


def forest_table(spark: SparkSession, forest: Grown, features: Sequence[str]) -> DataFrame:
    """The forest's nodes. The first ``trees`` are roots; rows with ``feature`` up to ``threshold`` go to
    the node ``left_child``, others to the next one; a leaf has neither feature nor child."""
    inner = ~forest.is_leaf()
    return spark.createDataFrame(
        [
            (forest.trees, n, features[f], float(t), int(left), int(g), int(b), float(gain)) if split else (forest.trees, n, None, None, None, int(g), int(b), 0.0)
            for n, (split, f, t, left, g, b, gain) in enumerate(zip(inner, *forest[1:]))
        ],
        "trees int, node int, feature string, threshold double, left_child int, goods long, bads long, gain double",
    )


def forest_importances(forest: Grown, features: Sequence[str]) -> list[float]:
    """Each feature's share of the impurity that the splits take off, every tree counting the same."""
    root = np.arange(len(forest.left))
    inner = np.flatnonzero(~forest.is_leaf())
    for n in inner:  # children come after their parents
        root[forest.left[n]] = root[forest.left[n] + 1] = root[n]
    by_tree = np.zeros((forest.trees, len(features)))
    np.add.at(by_tree, (root[inner], forest.feature[inner]), forest.gain[inner])
    total = by_tree.sum(1, keepdims=True)
    mean = np.divide(by_tree, total, out=np.zeros_like(by_tree), where=total > 0).sum(0)
    return list(map(float, mean / (mean.sum() or 1.0)))


def _depth(forest: Grown) -> int:
    """The most splits above a leaf."""
    level, depth = np.arange(forest.trees), 0
    while len(level := level[~forest.is_leaf()[level]]):
        level, depth = np.concatenate([forest.left[level], forest.left[level] + 1]), depth + 1
    return depth


def predict_bad(model: Grown, df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus p_bad, the mean bad share of the leaves that a row reaches; features must not be null."""
    size = model.goods + model.bads
    share = np.divide(model.bads, size, out=np.full(len(size), 0.5), where=size > 0)
    width, depth = len(features), _depth(model)

    def score(rows: np.ndarray) -> np.ndarray:
        flat, at, total = rows.ravel(), np.arange(len(rows)) * width, np.zeros(len(rows))
        for tree in range(model.trees):
            node = np.full(len(rows), tree)
            for _ in range(depth):
                node = model.left.take(node) + (flat.take(at + model.feature.take(node)) > model.threshold.take(node))
            total += share.take(node)
        return total / model.trees

    @F.pandas_udf("double")
    def p_bad(*columns: pd.Series) -> pd.Series:
        rows = np.column_stack(columns).astype(float)
        if np.isnan(rows).any():
            raise ValueError("a feature is null")
        return pd.Series(np.concatenate([score(rows[n : n + SCORED_ROWS]) for n in range(0, len(rows), SCORED_ROWS)] or [np.empty(0)]))

    return df.select(*keep, p_bad(*features).alias("p_bad"))
