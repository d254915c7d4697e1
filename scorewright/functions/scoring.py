"""Scorecard scaling: default probability to points, and the stand-in score."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewright.functions.columns import as_col

# Points scale: 400 points at good-to-bad odds of 10, and 20 more per doubling of the odds.
BASE_POINTS = 400.0
BASE_ODDS = 10.0
PDO = 20.0


def scale_factor(pdo: float = PDO) -> float:
    return pdo / math.log(2.0)


def scale_offset(base: float = BASE_POINTS, odds: float = BASE_ODDS, pdo: float = PDO) -> float:
    return base - scale_factor(pdo) * math.log(odds)


def points(p_bad, base: float = BASE_POINTS, odds: float = BASE_ODDS, pdo: float = PDO) -> Column:
    """``offset + factor * ln((1 - p) / p)``; +inf for p = 0, -inf for p = 1, NULL stays NULL."""
    p = as_col(p_bad)
    factor, offset = scale_factor(pdo), scale_offset(base, odds, pdo)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(None).cast("double"))
        .when(p <= 0, F.lit(float("inf")))
        .when(p >= 1, F.lit(float("-inf")))
        .otherwise(F.lit(offset) + F.lit(factor) * F.ln((F.lit(1.0) - p) / p))
    )


def logistic(z) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-as_col(z)))


def standin_probability(dpd30_12m, utilization, income) -> Column:
    """A fixed-formula default probability used where a fitted model is not wanted:
    z = (-3500 + 350 dpd30_12m + 3 utilization - 8 income) / 1000, rounded to 6 places."""
    z = (
        F.lit(-3500.0)
        + F.lit(350.0) * as_col(dpd30_12m).cast("double")
        + F.lit(3.0) * as_col(utilization).cast("double")
        - F.lit(8.0) * as_col(income).cast("double")
    ) / F.lit(1000.0)
    return F.round(logistic(z), 6)


def decision(score, cutoff: float) -> Column:
    """'approve' above the cut-off, 'decline' at or below it, NULL for NULL or NaN."""
    s = as_col(score)
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
        .when(s > F.lit(float(cutoff)), F.lit("approve"))
        .otherwise(F.lit("decline"))
    )
