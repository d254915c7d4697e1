"""Exploratory queries over the clean base: frequencies, grouped means and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.operators import explore
from scorewright.plans import base
from scorewright.schemas import LABEL, NUMERIC_FEATURES, TEXT_FEATURES

# (x, y) pairs whose mean of y per value of x and label the analysis charts.
GROUPED_MEAN_PAIRS = [
    ("utilization", "pl_trades_12m"), ("dpd90_6m", "utilization"), ("total_trades", "balance"),
    ("income", "balance"), ("income", "utilization"), ("income", "dpd90_6m"),
    ("income", "inquiries_12m"), ("dependents", "income"), ("inquiries_12m", "total_trades"),
]
HISTOGRAM_FEATURES = ["age", "income", "months_in_residence", "months_in_company", "utilization", "balance"]
DENSITY_FEATURES = ["age", "income", "utilization"]
BALANCE_UNIT = 10_000.0


def _long(df: DataFrame, cols, keep=(), cast: str = "double", scale: dict | None = None) -> DataFrame:
    scale = scale or {}
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                (F.col(c).cast(cast) / F.lit(scale[c]) if c in scale else F.col(c).cast(cast)).alias("value"),
            )
            for c in cols
        ]
    )
    return df.select(*keep, F.explode(pairs).alias("_e")).select(*keep, "_e.feature", "_e.value")


def frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percent of all applicants per value of each text feature."""
    ab = base.application_base(spark, folder)
    long = _long(ab, TEXT_FEATURES, cast="string")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy("feature")))


def counts_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw numeric value (as repaired) and label, for choosing breaks."""
    ab = base.application_base(spark, folder)
    long = _long(ab, NUMERIC_FEATURES, keep=(LABEL,))
    return long.groupBy("feature", "value", LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and shares of goods and bads among accepted applicants."""
    ab = base.application_base(spark, folder).where(F.col(LABEL).isNotNull())
    counts = ab.groupBy(LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select(LABEL, "n", share.alias("share"), F.bround(F.lit(100.0) * share, 2).alias("pct"))


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each education value's share of its label group (rejects form the NULL group)."""
    ab = base.application_base(spark, folder)
    counts = ab.groupBy(LABEL, "education").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy(LABEL)))


def grouped_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of y per value of x and label for the charted feature pairs."""
    ab = base.application_base(spark, folder)
    pairs = F.array(
        *[
            F.struct(F.lit(f"{x}:{y}").alias("pair"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
            for x, y in GROUPED_MEAN_PAIRS
        ]
    )
    long = ab.select(LABEL, F.explode(pairs).alias("_e")).select(LABEL, "_e.*")
    return long.groupBy("pair", "x", LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("y").alias("mean_y"))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of width 0.5 with density and mean (balance in units of 10,000)."""
    ab = base.application_base(spark, folder)
    long = _long(ab, HISTOGRAM_FEATURES, scale={"balance": BALANCE_UNIT})
    return explore.histogram(long, ["feature"], "value", 0.5)


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density at 512 points for age, income and utilization."""
    ab = base.application_base(spark, folder)
    long = _long(ab, DENSITY_FEATURES)
    return explore.kernel_density(long, ["feature"], "value", 512, 0.0)


def density_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density per label group, the grid extended three bandwidths past the data."""
    ab = base.application_base(spark, folder)
    long = _long(ab, DENSITY_FEATURES, keep=(LABEL,))
    return explore.kernel_density(long, ["feature", LABEL], "value", 512, 3.0).select(
        "feature", LABEL, "i", "x", "density", "bandwidth"
    )


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per numeric feature and label group."""
    ab = base.application_base(spark, folder)
    long = _long(ab, NUMERIC_FEATURES, keep=(LABEL,))
    return explore.box_stats(long, ["feature", LABEL], "value").select(
        "feature", LABEL, "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )
