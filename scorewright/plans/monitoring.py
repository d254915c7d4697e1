"""Reports on the scorecard in use: drift of its inputs, approval and bad rates per score
band, the reasons behind a low total, and approval rates of applicant groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.operators.woe import bin_sort_key, long_bins
from scorewright.plans import base
from scorewright.plans.evaluation import points_crossing
from scorewright.plans.features import woe_table
from scorewright.plans.modelling import SCORECARD_FEATURES, bin_points, scorecard_apply, scorecard_table, scorecard_total
from scorewright.schemas import BUREAU_FILLS, FEATURES, KEY, LABEL, NUMERIC_FEATURES
from scorewright.session import written
from scorewright.sources import tables

BAND_POINTS = 20
PARITY_ATTRIBUTES = ("gender", "marital_status", "age")
# Fill values that stand for a missing answer and so have no place in a feature's order.
MISSING_MARKERS = {f: BUREAU_FILLS[f] for f in ("utilization", "home_loan")}


def utc_month(time: str) -> Column:
    """First day of the UTC calendar month, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.trunc(day, "month")


def bins_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """``feature_bins`` with the month of application; rows without a time are left out."""
    times = tables.demographics(spark, folder).where(F.col("applied_at").isNotNull())
    return base.feature_bins(spark, folder).join(times.select(KEY, utc_month("applied_at").alias("month")), KEY)


def psi_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of each feature per month, against the first month and the one before."""
    long = long_bins(bins_by_month(spark, folder), FEATURES, keep=("month",))
    return stability_index(long.groupBy("feature", "bin", "month").agg(F.count(F.lit(1)).alias("n")))


def stability_index(counts: DataFrame) -> DataFrame:
    """(feature, month, n, psi_first, psi_previous) from rows per feature, bin and month.

    A bin that only one of two months has counts as half a row in the other.
    """
    counts = written(counts)
    by_month = Window.orderBy("month")
    sizes = counts.groupBy("feature", "month").agg(F.sum("n").alias("size")).groupBy("month").agg(F.max("size").alias("size"))
    months = sizes.select(
        "month", "size", F.first("month").over(by_month).alias("first"), F.first("size").over(by_month).alias("first_size"),
        F.lag("month").over(by_month).alias("previous"), F.lag("size").over(by_month).alias("previous_size"),
    )
    pairs = written(months.select("month", "size", F.explode(F.array(
        F.struct(F.lit("first").alias("against"), F.col("first").alias("other"), F.col("first_size").alias("other_size")),
        F.struct(F.lit("previous").alias("against"), F.col("previous").alias("other"), F.col("previous_size").alias("other_size")),
    )).alias("p")).select("month", "size", "p.*"))
    keys = ["feature", "bin", "month", "against", "size", "other_size"]
    here = counts.join(pairs, "month").select(*keys, "n", F.lit(0).alias("other_n"))
    there = counts.withColumnRenamed("month", "other").join(pairs, "other").select(*keys, F.lit(0).alias("n"), F.col("n").alias("other_n"))
    both = here.unionByName(there).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("other_n").alias("other_n"))
    p = F.greatest(F.col("n").cast("double"), F.lit(0.5)) / F.col("size")
    q = F.greatest(F.col("other_n").cast("double"), F.lit(0.5)) / F.col("other_size")
    term = (p - q) * F.ln(p / q)
    # Every month is compared with the first one, which therefore has all of its rows.
    return both.groupBy("feature", "month").agg(
        F.sum(F.when(F.col("against") == "first", F.col("n"))).cast("bigint").alias("n"),
        F.sum(F.when(F.col("against") == "first", term)).alias("psi_first"),
        F.sum(F.when((F.col("against") == "previous") & F.col("other_size").isNotNull(), term)).alias("psi_previous"),
    )


def woe_monotonicity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each numeric feature's weight of evidence moves in one direction across its bins."""
    return weight_directions(woe_table(spark, folder))


def weight_directions(table: DataFrame) -> DataFrame:
    """Rises and falls of the weights between neighbouring bins of each numeric feature.

    Weights are compared by n_bad / n_good in whole numbers, so equal ratios stay equal.
    Null bins, bins of missing-value markers and bins without goods or bads don't take part.
    """
    lower = F.regexp_extract("bin", r"^\((.*),", 1).try_cast("double")
    upper = F.regexp_extract("bin", r",(.*)\]$", 1).try_cast("double")
    marker = F.lit(False)
    for feature, value in MISSING_MARKERS.items():
        marker = marker | ((F.col("feature") == feature) & (lower < value) & (upper >= value))
    used = table.where(F.col("feature").isin(NUMERIC_FEATURES) & F.col("bin").isNotNull() & (F.col("n_bad") > 0) & (F.col("n_good") > 0) & ~marker)
    order = Window.partitionBy("feature").orderBy(*bin_sort_key(NUMERIC_FEATURES))
    bad, good = (F.col(c).cast("decimal(19,0)") for c in ("n_bad", "n_good"))
    change = F.signum(bad * F.lag(good).over(order) - F.lag(bad).over(order) * good)
    moves = used.select("feature", change.alias("change")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_bins"), F.count_if(F.col("change") > 0).alias("rises"), F.count_if(F.col("change") < 0).alias("falls")
    )
    features = table.sparkSession.createDataFrame([(f,) for f in NUMERIC_FEATURES], "feature string")
    counts = features.join(moves, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("n_bins", "rises", "falls")])
    up, down = F.col("rises") > 0, F.col("falls") > 0
    direction = F.when(up & down, "mixed").when(up, "rising").when(down, "falling").otherwise("flat")
    return counts.withColumn("direction", direction).withColumn("monotonic", F.col("direction") != "mixed")


def score_band_report(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, past approvals and bads per 20-point band of the scorecard's total."""
    lower = (F.floor(F.col("total") / BAND_POINTS) * BAND_POINTS).cast("int")
    counts = scorecard_apply(spark, folder).groupBy(lower.alias("lower")).agg(
        F.count(F.lit(1)).alias("applications"), F.count(LABEL).alias("accepted"), F.count_if(F.col(LABEL) == 1).alias("bads")
    )
    return counts.select(
        "*", (100.0 * F.col("accepted") / F.col("applications")).alias("approval_rate"),
        F.when(F.col("accepted") > 0, 100.0 * F.col("bads") / F.col("accepted")).alias("bad_rate"),
    )


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, the features whose bins cost it points, the costliest first."""
    card = scorecard_table(spark, folder).collect()
    most = {f: max((r["points"] for r in card if r["feature"] == f), default=0) for f in SCORECARD_FEATURES}
    losses = F.array(*[
        F.struct((bin_points(card, f) - most[f]).alias("change"), F.lit(f).alias("feature"), F.col(f"{f}_bin").alias("bin"),
                 bin_points(card, f).alias("points"))
        for f in SCORECARD_FEATURES
    ])
    scored = base.feature_bins(spark, folder).where(scorecard_total(card).isNotNull())
    lost = F.array_sort(F.filter(losses, lambda x: x["change"] < 0))
    return scored.select(KEY, F.posexplode(lost).alias("place", "x")).select(
        KEY, (F.col("place") + 1).alias("reason"), "x.feature", "x.bin", "x.points", (-F.col("x.change")).alias("points_lost")
    )


def approval_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Approval rates of the scorecard per gender, marital status and age, beside the largest group's."""
    card = scorecard_table(spark, folder).collect()
    bins = base.feature_bins(spark, folder).select(
        LABEL, scorecard_total(card).alias("total"), *[f"{a}_bin" for a in PARITY_ATTRIBUTES]).where("total is not null")
    scored = written(bins)
    crossing = points_crossing(scored.where(F.col(LABEL).isNotNull()), LABEL, "total").first()
    long = long_bins(scored, PARITY_ATTRIBUTES, keep=("total",)).withColumnsRenamed({"feature": "attribute", "bin": "value"})
    counts = long.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("total") > F.lit(crossing["cutoff"] if crossing else None)).alias("approved"),
    ).withColumn("approval_rate", 100.0 * F.col("approved") / F.col("applications"))
    largest = Window.partitionBy("attribute").orderBy(F.desc("applications"), F.asc_nulls_last("value"))
    top = F.first("approval_rate").over(largest)
    return counts.withColumn("top", top).select("*", F.when(F.col("top") != 0, F.col("approval_rate") / F.col("top")).alias("ratio")).drop("top")
