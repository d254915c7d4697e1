"""Scoring and evaluation queries over the stand-in (fixed-formula) default probability.

The stand-in score lets every evaluation, scaling and decision step be checked
without a fitted model; the same operators take any model's ``p_bad`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.scoring import decision, points, standin_probability
from scorewright.operators import metrics
from scorewright.operators.quantiles import quantile_columns
from scorewright.plans import base
from scorewright.plans.profiling import population
from scorewright.schemas import KEY, LABEL
from scorewright.session import output_root

PROBABILITY_CUTOFF = 0.05
POINTS_CUTOFF = 400.0
TOP_K = 100


def scale_score(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in p_bad per application and its scorecard points (400 at odds 10, PDO 20)."""
    ab = base.application_base(spark, folder)
    p = standin_probability("dpd30_12m", "utilization", "income")
    return ab.select(
        KEY, LABEL, population(F.col(LABEL)).alias("population"), p.alias("p_bad")
    ).withColumn("score", points("p_bad"))


def threshold_classify(spark: SparkSession, folder: str, cutoff: float = PROBABILITY_CUTOFF, strict: bool = False) -> DataFrame:
    """Predicted class 1 when p_bad reaches the cut-off (0.05)."""
    s = scale_score(spark, folder)
    return s.select(KEY, "p_bad", metrics.classify("p_bad", cutoff, strict).alias("prediction"))


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scored_rows(scale_score(spark, folder), LABEL, "p_bad")


def confusion_matrix(spark: SparkSession, folder: str, cutoff: float = PROBABILITY_CUTOFF) -> DataFrame:
    """tn, fn, fp, tp of the stand-in score at the cut-off, bad as positive."""
    rows = _labelled(spark, folder)
    return metrics.confusion(rows, LABEL, metrics.classify("p_bad", cutoff))


def classification_metrics(spark: SparkSession, folder: str, cutoff: float = PROBABILITY_CUTOFF) -> DataFrame:
    """Accuracy, sensitivity, specificity and the rest of the report at one cut-off."""
    return metrics.classification_report(confusion_matrix(spark, folder, cutoff))


def probability_grid(lo: float = 0.01, hi: float = 0.95, n: int = 100) -> list[float]:
    """Cut-offs ``lo + i * (hi - lo) / (n - 1)``, the product evaluated before the division."""
    span = hi - lo
    return [lo + i * span / (n - 1) for i in range(n)]


def cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Sensitivity, specificity and accuracy at 100 cut-offs from 0.01 to 0.95."""
    return metrics.cutoff_sweep(_labelled(spark, folder), LABEL, "p_bad", probability_grid())


def balanced_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep cut-offs where sensitivity and specificity differ by under 0.01, and the closest."""
    return metrics.balanced_cutoff(cutoff_sweep(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """False and true positive rates at every distinct stand-in score."""
    return metrics.roc_curve(scale_score(spark, folder), LABEL, "p_bad")


def ks_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """Largest gap between true and false positive rates."""
    return metrics.ks_statistic(roc_curve(spark, folder))


def auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in score, ties counted half."""
    return metrics.auc(scale_score(spark, folder), LABEL, "p_bad")


def gini(spark: SparkSession, folder: str) -> DataFrame:
    """Twice the AUC minus one."""
    return auc(spark, folder).select((F.lit(2.0) * F.col("auc") - F.lit(1.0)).alias("gini"))


def approx_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC from scores grouped into at most 1,000 bins (MLlib's binned curve)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = _labelled(spark, folder).select(F.col(LABEL).cast("double").alias("label"), F.col("p_bad").alias("raw"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", metricName="areaUnderROC", numBins=1000)
    value = ev.evaluate(rows)
    return spark.range(1).select(F.lit(float(value)).alias("auc_approx"))


def score_ntile(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-count buckets by descending p_bad (ties by key), bucket 1 riskiest."""
    return metrics.deciles(scale_score(spark, folder), KEY, LABEL, "p_bad").select(KEY, "bucket")


def _gain(spark: SparkSession, folder: str) -> DataFrame:
    buckets = metrics.deciles(scale_score(spark, folder), KEY, LABEL, "p_bad")
    return metrics.gain_table(buckets, LABEL, "p_bad")


def gain_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Bads captured per decile of descending risk: gain and cumulative lift."""
    return _gain(spark, folder).select("bucket", "n", "n_bad", "cum_bad", "gain", "lift")


def gain_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Gain table with predicted bads per decile and running predicted over running actual."""
    return _gain(spark, folder).select(
        "bucket", "n", "cum_n", "n_bad", "cum_bad", "gain", "lift", "predicted", "cum_predicted", "ratio"
    )


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows and bads over the risk deciles."""
    return _gain(spark, folder).select("bucket", "n", "cum_n", "n_bad", "cum_bad")


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The gain table written as headed CSV (no row numbers) and read back by its header."""
    from scorewright.sources.csv import read_headed_csv, write_headed_csv

    table = gain_lift(spark, folder)
    path = f"{output_root(spark)}/gain_lift_csv"
    write_headed_csv(table, path)
    return read_headed_csv(spark, path, table.schema)


def top_scores(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k safest applications by score (+inf first, ties by key), with rank 1..k."""
    s = scale_score(spark, folder).where(F.col("score").isNotNull() & ~F.isnan("score"))
    top = s.orderBy(F.desc("score"), F.asc(KEY)).limit(k)
    w = Window.orderBy(F.desc("score"), F.asc(KEY))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, LABEL, "p_bad", "score")


def _finite(c):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < F.lit(float("inf")))


def finite_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest finite score per label group and the number of infinite scores."""
    s = scale_score(spark, folder)
    return s.groupBy(LABEL).agg(
        F.max(F.when(_finite("score"), F.col("score"))).alias("max_score"),
        F.count_if(F.abs(F.col("score")) == F.lit(float("inf"))).cast("bigint").alias("n_infinite"),
    )


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Six-number summary of finite scores overall, per label and per population."""
    return score_summary(scale_score(spark, folder))


def score_summary(scored: DataFrame) -> DataFrame:
    """Six-number summary of the finite ``score`` overall, per ``label`` and per ``population``."""
    s = scored.where(F.col("score").isNotNull() & ~F.isnan("score"))
    groups = F.array(
        F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("label").alias("grouping"), F.col(LABEL).cast("string").alias("value")),
        F.struct(F.lit("population").alias("grouping"), F.col("population").alias("value")),
    )
    long = s.select(F.explode(groups).alias("_g"), "score").select("_g.*", "score")
    fin = F.when(_finite("score"), F.col("score"))
    basic = long.groupBy("grouping", "value").agg(
        F.count(fin).cast("bigint").alias("n"),
        F.count_if(F.abs(F.col("score")) == F.lit(float("inf"))).cast("bigint").alias("n_infinite"),
        F.min(fin).alias("min"),
        F.avg(fin).alias("mean"),
        F.max(fin).alias("max"),
    )
    finite = long.where(_finite("score"))
    quart = quantile_columns(finite, ["grouping", "value"], "score", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = quart.select(*[F.col(c).alias(f"_q_{c}") for c in ("grouping", "value")], "q1", "median", "q3")
    joined = basic.join(
        q, basic["grouping"].eqNullSafe(q["_q_grouping"]) & basic["value"].eqNullSafe(q["_q_value"]), "left"
    )
    return joined.select("grouping", "value", "n", "n_infinite", "min", "q1", "median", "mean", "q3", "max")


def score_cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """At each whole-point cut-off: bads scoring below it and goods scoring above it."""
    s = scale_score(spark, folder)
    rows = s.where(F.col(LABEL).isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))
    return points_sweep(rows, LABEL, "score")


def points_sweep(rows: DataFrame, label: str, score: str) -> DataFrame:
    """Strict counts at integer cut-offs spanning the finite scores.

    A bad scoring s is below every cut-off c >= floor(s) + 1, and a good is above
    every c <= ceil(s) - 1, so each row is counted once at that edge and the
    integer grid (bounded by the score range) carries the running sums.
    """
    bounds = rows.agg(
        F.floor(F.min(F.when(_finite(score), F.col(score)))).alias("lo"),
        F.ceil(F.max(F.when(_finite(score), F.col(score)))).alias("hi"),
    ).first()
    spark = rows.sparkSession
    if bounds["lo"] is None:
        return spark.createDataFrame([], "cutoff int, bads_below bigint, goods_above bigint")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    s = F.col(score)
    bad_edge = F.when(s == F.lit(float("-inf")), F.lit(lo)).when(s == F.lit(float("inf")), F.lit(None)).otherwise(
        F.greatest(F.floor(s) + 1, F.lit(lo))
    )
    good_edge = F.when(s == F.lit(float("inf")), F.lit(hi)).when(s == F.lit(float("-inf")), F.lit(None)).otherwise(
        F.least(F.ceil(s) - 1, F.lit(hi))
    )
    bads = rows.where(F.col(label) == 1).groupBy(bad_edge.cast("int").alias("c")).agg(F.count(F.lit(1)).alias("nb"))
    goods = rows.where(F.col(label) == 0).groupBy(good_edge.cast("int").alias("c")).agg(F.count(F.lit(1)).alias("ng"))
    grid = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("cutoff"))
    j = grid.join(F.broadcast(bads), grid["cutoff"] == bads["c"], "left").drop("c")
    j = j.join(F.broadcast(goods), j["cutoff"] == goods["c"], "left").drop("c")
    up = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.orderBy(F.desc("cutoff")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        "cutoff",
        F.sum(F.coalesce("nb", F.lit(0))).over(up).cast("bigint").alias("bads_below"),
        F.sum(F.coalesce("ng", F.lit(0))).over(down).cast("bigint").alias("goods_above"),
    )


def score_cutoff_crossing(spark: SparkSession, folder: str) -> DataFrame:
    """The cut-off where the share of bads below meets the share of goods above."""
    s = scale_score(spark, folder)
    return points_crossing(s.where(F.col(LABEL).isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")), LABEL, "score")


def points_crossing(rows: DataFrame, label: str, score: str) -> DataFrame:
    """The cut-off of ``points_sweep`` with the smallest gap between both shares, ties to the smallest."""
    totals = rows.agg(F.count_if(F.col(label) == 1).alias("B"), F.count_if(F.col(label) == 0).alias("G")).first()
    B, G = int(totals["B"]), int(totals["G"])
    sweep = points_sweep(rows, label, score)
    bad_share = (F.col("bads_below") / F.lit(B)) if B else F.lit(None).cast("double")
    good_share = (F.col("goods_above") / F.lit(G)) if G else F.lit(None).cast("double")
    shares = sweep.select("cutoff", bad_share.alias("bad_share"), good_share.alias("good_share")).withColumn(
        "gap", F.abs(F.col("bad_share") - F.col("good_share"))
    )
    best = Window.orderBy(F.asc_nulls_last("gap"), F.asc("cutoff"))
    return shares.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r")


def score_decision(spark: SparkSession, folder: str, cutoff: float = POINTS_CUTOFF) -> DataFrame:
    """Approve above the points cut-off (400), decline at or below it."""
    s = scale_score(spark, folder)
    return s.select(KEY, LABEL, "population", "score", decision("score", cutoff).alias("decision"))


def swap_set(spark: SparkSession, folder: str, cutoff: float = POINTS_CUTOFF) -> DataFrame:
    """Past decision against model decision per population: swap-ins and swap-outs."""
    return swap_counts(score_decision(spark, folder, cutoff))


def swap_counts(decided: DataFrame) -> DataFrame:
    """Rows per ``population`` (the past decision) and ``decision`` (the model's), null decisions left out."""
    d = decided.where(F.col("decision").isNotNull())
    counts = d.groupBy("population", "decision").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    swap = (
        F.when((F.col("population") == "reject") & (F.col("decision") == "approve"), "swap_in")
        .when((F.col("population") == "accepted") & (F.col("decision") == "decline"), "swap_out")
        .otherwise("same")
    )
    return counts.select(
        "population", "decision", swap.alias("swap"), "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy("population"))).alias("pct"),
    )


def financial_impact(spark: SparkSession, folder: str, cutoff: float = POINTS_CUTOFF) -> DataFrame:
    """Credit loss before and after, loss saved, revenue loss and approval rate (head counts)."""
    d = score_decision(spark, folder, cutoff).where(F.col(LABEL).isNotNull() & F.col("decision").isNotNull())
    return impact_report(d, LABEL, "decision")


def impact_report(d: DataFrame, label: str, decision_col: str) -> DataFrame:
    y, dec = F.col(label), F.col(decision_col)
    c = d.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(y == 0).cast("bigint").alias("goods"),
        F.count_if(y == 1).cast("bigint").alias("bads"),
        F.count_if(dec == "approve").cast("bigint").alias("approved"),
        F.count_if((dec == "approve") & (y == 1)).cast("bigint").alias("approved_bads"),
        F.count_if((dec == "decline") & (y == 0)).cast("bigint").alias("declined_goods"),
    )

    def pct(a, b):
        return F.when(F.col(b) != 0, F.lit(100.0) * F.col(a) / F.col(b))

    return c.select(
        "n", "goods", "bads", "approved", "approved_bads", "declined_goods",
        pct("bads", "n").alias("loss_before"),
        pct("approved_bads", "n").alias("loss_after"),
        (pct("bads", "n") - pct("approved_bads", "n")).alias("loss_saved"),
        pct("declined_goods", "goods").alias("revenue_loss"),
        pct("declined_goods", "n").alias("declined_goods_share"),
        pct("approved", "n").alias("approval_rate"),
        pct("approved_bads", "approved").alias("approved_bad_rate"),
    )


def score_rejects(spark: SparkSession, folder: str, cutoff: float = PROBABILITY_CUTOFF) -> DataFrame:
    """Share of rejects the stand-in score flags as bad, beside the accepted rows' share."""
    s = scale_score(spark, folder)
    rej = F.col("population") == "reject"
    acc = F.col("population") == "accepted"
    has = F.col("p_bad").isNotNull()
    flag = F.col("p_bad") >= F.lit(cutoff)
    c = s.agg(
        F.count_if(rej).cast("bigint").alias("rejects"),
        F.count_if(rej & has).cast("bigint").alias("scored"),
        F.count_if(rej & has & flag).cast("bigint").alias("flagged"),
        F.count_if(acc & has).alias("_as"),
        F.count_if(acc & has & flag).alias("_af"),
    )
    return c.select(
        "rejects", "scored", "flagged",
        F.when(F.col("scored") != 0, F.col("flagged") / F.col("scored")).alias("share"),
        F.when(F.col("_as") != 0, F.col("_af") / F.col("_as")).alias("accepted_share"),
    )
