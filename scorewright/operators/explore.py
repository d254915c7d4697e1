"""Exploratory tables behind the usual charts: histograms, kernel densities, box plots.

All work on a long ``(*groups, value)`` DataFrame, so many features are handled
by one aggregate per step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.operators.quantiles import quantile_columns

# exp(-z^2 / 2) underflows to exactly 0.0 in double precision beyond this many
# bandwidths, so grid points further away receive no contribution at all.
KERNEL_REACH = 39.0


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(F.broadcast(r), cond, how).drop(*[f"_r_{k}" for k in keys])


def histogram(long: DataFrame, groups: Sequence[str], value: str, width: float) -> DataFrame:
    """Right-closed bins centred on multiples of ``width``: centre, n, density, mean."""
    g = list(groups)
    v = F.col(value).cast("double")
    vals = long.where(v.isNotNull())
    centre = F.lit(width) * F.ceil(v / F.lit(width) - F.lit(0.5))
    counts = vals.groupBy(*g, centre.alias("centre")).agg(F.count(F.lit(1)).alias("n"))
    stats = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("_N"), F.avg(v).alias("mean"))
    joined = _null_safe_join(counts, stats, g)
    return joined.select(
        *g, F.col("centre").cast("double").alias("centre"), F.col("n").cast("bigint").alias("n"),
        (F.col("n") / (F.col("_N") * F.lit(width))).alias("density"), "mean",
    )


def group_stats(long: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """N, mean, sample sd, min, max and type-7 quartiles per group (non-null values)."""
    g = list(groups)
    v = F.col(value).cast("double")
    vals = long.where(v.isNotNull() & ~F.isnan(v))
    basic = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_N"), F.stddev_samp(v).alias("_sd"), F.min(v).alias("_min"), F.max(v).alias("_max")
    )
    quart = quantile_columns(vals, g, value, {"_q1": 0.25, "_q3": 0.75})
    return _null_safe_join(basic, quart, g, "left")


def silverman_bandwidth() -> Column:
    """0.9 * min(sd, IQR / 1.34) * N^-0.2, falling back to sd when that is 0."""
    sd = F.col("_sd")
    iqr = (F.col("_q3") - F.col("_q1")) / F.lit(1.34)
    h = F.lit(0.9) * F.least(sd, iqr) * F.pow(F.col("_N").cast("double"), F.lit(-0.2))
    return F.when((h == 0) | h.isNull(), sd).otherwise(h)


def kernel_density(long: DataFrame, groups: Sequence[str], value: str, points: int = 512, extend: float = 0.0) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` per group, summed exactly.

    The grid runs from min - extend*h to max + extend*h.  Each distinct value adds
    its weighted kernel to the grid points within reach (contributions beyond it
    are exactly zero in double precision), so no value-by-grid product is built.
    """
    g = list(groups)
    v = F.col(value).cast("double")
    stats = group_stats(long, g, value).withColumn("bandwidth", silverman_bandwidth())
    stats = stats.withColumns(
        {
            "_lo": F.col("_min") - F.lit(extend) * F.col("bandwidth"),
            "_hi": F.col("_max") + F.lit(extend) * F.col("bandwidth"),
        }
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
    counts = long.where(v.isNotNull() & ~F.isnan(v)).groupBy(*g, v.alias("_x")).agg(F.count(F.lit(1)).alias("_w"))
    j = _null_safe_join(counts, stats, g)
    reach = F.lit(KERNEL_REACH) * F.col("bandwidth")
    first = F.when(F.col("_step") > 0, F.greatest(F.ceil((F.col("_x") - reach - F.col("_lo")) / F.col("_step")), F.lit(0))).otherwise(F.lit(0))
    last = F.when(
        F.col("_step") > 0, F.least(F.floor((F.col("_x") + reach - F.col("_lo")) / F.col("_step")), F.lit(points - 1))
    ).otherwise(F.lit(points - 1))
    exploded = j.where(F.col("bandwidth") > 0).select(
        *g, "_x", "_w", "_N", "bandwidth", "_lo", "_step",
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("i"),
    )
    x_at = F.col("_lo") + F.col("i") * F.col("_step")
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    z = (x_at - F.col("_x")) / F.col("bandwidth")
    contrib = F.col("_w") * F.exp(-(z * z) / F.lit(2.0)) * norm / (F.col("_N") * F.col("bandwidth"))
    summed = exploded.groupBy(*g, "i").agg(F.sum(contrib).alias("density"))
    grid = stats.select(*g, "bandwidth", "_lo", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    out = _null_safe_join(grid, summed, g + ["i"], "left")
    return out.select(
        *g, F.col("i").cast("int").alias("i"), (F.col("_lo") + F.col("i") * F.col("_step")).alias("x"),
        F.coalesce(F.col("density"), F.lit(0.0)).alias("density"), "bandwidth",
    )


def box_stats(long: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside 1.5 IQR, and outlier counts."""
    g = list(groups)
    v = F.col(value).cast("double")
    vals = long.where(v.isNotNull() & ~F.isnan(v)).select(*g, v.alias("_v"))
    q = quantile_columns(vals, g, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumns({"iqr": F.col("q3") - F.col("q1")}).withColumns(
        {"_lf": F.col("q1") - F.lit(1.5) * F.col("iqr"), "_uf": F.col("q3") + F.lit(1.5) * F.col("iqr")}
    )
    j = _null_safe_join(vals, q, g)
    agg = j.groupBy(*g).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_uf"), F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < F.col("_lf")) | (F.col("_v") > F.col("_uf"))).cast("bigint").alias("outliers"),
    )
    return agg
