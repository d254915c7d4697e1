"""Model evaluation over any ``(key, label, score)`` DataFrame.

Bad (label 1) is the positive class.  Every metric is one or two aggregates:
cut-off sweeps count rows per grid cell once and accumulate over the (small)
grid; ROC, KS and AUC group by distinct score and accumulate in score order
with ``ordered_rank``; deciles come from a range-partitioned rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.functions.columns import grid_cell
from scorewright.functions.stats import clopper_pearson_udf
from scorewright.operators.order import ntile_bucket, ordered_rank
from scorewright.session import checkpoint_dir


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def scored_rows(df: DataFrame, label: str, score: str) -> DataFrame:
    """Rows with both a label and a score (rejects and unscored rows left out)."""
    s = F.col(score)
    return df.where(F.col(label).isNotNull() & s.isNotNull() & ~F.isnan(s))


def classify(score, cutoff: float, strict: bool = False) -> Column:
    """Class 1 when the score reaches the cut-off (``>``, or ``>=`` unless strict)."""
    s = F.col(score) if isinstance(score, str) else score
    hit = s > F.lit(cutoff) if strict else s >= F.lit(cutoff)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise(hit.cast("int"))


def confusion(df: DataFrame, label: str, prediction: Column) -> DataFrame:
    """One row: tn, fn, fp, tp (zeros included)."""
    y, p = F.col(label), prediction
    return df.agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def classification_report(cm: DataFrame) -> DataFrame:
    """The standard report from a one-row confusion matrix; NULL on zero denominators."""
    tn, fn, fp, tp = (F.col(c).cast("double") for c in ("tn", "fn", "fp", "tp"))
    n = tn + fn + fp + tp
    acc = _div(tp + tn, n)
    sens = _div(tp, tp + fn)
    spec = _div(tn, tn + fp)
    pe = _div((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), n * n)
    ci = clopper_pearson_udf((F.col("tp") + F.col("tn")).cast("bigint"), (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).cast("bigint"))
    return cm.select(
        acc.alias("accuracy"),
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        _div(tp, tp + fp).alias("pos_pred_value"),
        _div(tn, tn + fn).alias("neg_pred_value"),
        _div(tp + fn, n).alias("prevalence"),
        _div(tp, n).alias("detection_rate"),
        _div(tp + fp, n).alias("detection_prevalence"),
        ((sens + spec) / 2).alias("balanced_accuracy"),
        _div(F.greatest(tp + fn, tn + fp), n).alias("no_information_rate"),
        F.when(F.lit(1.0) - pe != 0, (acc - pe) / (F.lit(1.0) - pe)).alias("kappa"),
        _div((F.abs(fp - fn) - 1) * (F.abs(fp - fn) - 1), fp + fn).alias("mcnemar"),
        ci["lower"].alias("accuracy_lower"),
        ci["upper"].alias("accuracy_upper"),
    )


def cutoff_sweep(df: DataFrame, label: str, score: str, grid: Sequence[float]) -> DataFrame:
    """Sensitivity, specificity and accuracy at each cut-off (class 1 when score >= cut-off).

    Rows are counted once per grid cell; the grid (not the data) is then scanned.
    """
    rows = scored_rows(df, label, score)
    cells = rows.groupBy(grid_cell(score, grid).alias("cell")).agg(
        F.count_if(F.col(label) == 1).alias("b"), F.count_if(F.col(label) == 0).alias("g")
    )
    spark = df.sparkSession
    pts = F.array(*[F.lit(float(c)) for c in grid])
    # Index -1 holds scores below the first cut-off: counted in the totals only.
    grid_df = spark.range(-1, len(grid)).select(F.col("id").cast("int").alias("i"))
    joined = grid_df.join(F.broadcast(cells), grid_df["i"] == cells["cell"], "left")
    down = Window.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    b, g = F.coalesce("b", F.lit(0)), F.coalesce("g", F.lit(0))
    out = joined.select(
        "i",
        F.sum(b).over(down).alias("tp"),
        F.sum(g).over(down).alias("fp"),
        F.sum(b).over(whole).alias("B"),
        F.sum(g).over(whole).alias("G"),
    ).where(F.col("i") >= 0).withColumn("cutoff", F.element_at(pts, F.col("i") + 1))
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("B") - tp, F.col("G") - fp
    return out.select(
        "i", "cutoff",
        _div(tp, tp + fn).alias("sensitivity"),
        _div(tn, tn + fp).alias("specificity"),
        _div(tp + tn, F.col("B") + F.col("G")).alias("accuracy"),
    )


def balanced_cutoff(sweep: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Sweep rows with |sensitivity - specificity| under the tolerance, plus the closest."""
    rated = sweep.where(F.col("sensitivity").isNotNull() & F.col("specificity").isNotNull()).withColumn(
        "gap", F.abs(F.col("sensitivity") - F.col("specificity"))
    )
    best = Window.orderBy(F.asc("gap"), F.asc("cutoff"))
    ranked = rated.withColumn("_r", F.row_number().over(best))
    return ranked.where((F.col("gap") < tolerance) | (F.col("_r") == 1)).select(
        "i", "cutoff", "sensitivity", "specificity", "gap",
        (F.col("gap") < tolerance).alias("within"), (F.col("_r") == 1).alias("closest"),
    )


def score_points(df: DataFrame, label: str, score: str) -> tuple[DataFrame, int, int]:
    """Distinct scores in descending order with running bads and goods (ties form one point)."""
    checkpoint_dir(df.sparkSession)
    per = scored_rows(df, label, score).groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("nb"), F.count_if(F.col(label) == 0).alias("ng")
    ).checkpoint()
    B, G = per.agg(F.coalesce(F.sum("nb"), F.lit(0)), F.coalesce(F.sum("ng"), F.lit(0))).first()
    run = ordered_rank(per, [F.desc("threshold")], sums={"cb": F.col("nb"), "cg": F.col("ng")}, rank_col="_r")
    return run, B, G


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) at +inf and at every distinct score."""
    run, B, G = score_points(df, label, score)
    pts = run.select(
        "threshold",
        (F.col("cg") / F.lit(G)).alias("fpr") if G else F.lit(None).cast("double").alias("fpr"),
        (F.col("cb") / F.lit(B)).alias("tpr") if B else F.lit(None).cast("double").alias("tpr"),
    )
    start = df.sparkSession.createDataFrame(
        [(float("inf"), 0.0 if G else None, 0.0 if B else None)], "threshold double, fpr double, tpr double"
    )
    return start.unionByName(pts)


def ks_statistic(roc: DataFrame) -> DataFrame:
    """max(tpr - fpr) and the largest threshold reaching it."""
    gap = F.col("tpr") - F.col("fpr")
    return roc.agg(
        F.max(gap).alias("ks"),
        F.max_by("threshold", F.struct(gap, F.col("threshold"))).alias("threshold"),
    )


def auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact trapezoid AUC over all rows (ties count half): n_bad, n_good, auc."""
    run, B, G = score_points(df, label, score)
    area = run.agg(F.sum(F.col("ng") * (F.col("cb") - F.col("nb") * 0.5)).alias("a"))
    value = (F.col("a") / F.lit(float(B) * float(G))) if B and G else F.lit(None).cast("double")
    return area.select(F.lit(B).cast("bigint").alias("n_bad"), F.lit(G).cast("bigint").alias("n_good"), value.alias("auc"))


def auc_and_ks_by(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """(group, auc, ks) over each group's scored rows; both NULL without both goods and bads."""
    checkpoint_dir(df.sparkSession)
    per = scored_rows(df, label, score).groupBy(group, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("nb"), F.count_if(F.col(label) == 0).alias("ng")
    ).checkpoint()
    run = ordered_rank(per, [F.desc("threshold")], partition_by=[group], sums={"cb": F.col("nb"), "cg": F.col("ng")}, rank_col="_r")
    totals = per.groupBy(group).agg(F.sum("nb").alias("_bads"), F.sum("ng").alias("_goods")).where("_bads > 0 and _goods > 0")
    return run.join(totals, group).groupBy(group).agg(
        (F.sum(F.col("ng") * (F.col("cb") - F.col("nb") * 0.5)) / (F.first("_bads").cast("double") * F.first("_goods"))).alias("auc"),
        F.greatest(F.lit(0.0), F.max(F.col("cb") / F.col("_bads") - F.col("cg") / F.col("_goods"))).alias("ks"),
    )


def deciles(df: DataFrame, key: str, label: str, score: str, groups: int = 10) -> DataFrame:
    """``bucket`` 1..groups by descending score (ties by key), larger buckets first."""
    checkpoint_dir(df.sparkSession)
    rows = scored_rows(df, label, score).checkpoint()
    n = rows.count()
    ranked = ordered_rank(rows, [F.desc(score), F.asc(key)], rank_col="_r")
    return ranked.withColumn("bucket", ntile_bucket(F.col("_r"), F.lit(n), groups)).drop("_r")


def gain_table(buckets: DataFrame, label: str, score: str, groups: int = 10) -> DataFrame:
    """Per bucket: n, cum_n, n_bad, cum_bad, gain, lift, predicted, cum_predicted, ratio."""
    per = buckets.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("n_bad"),
        F.sum(score).alias("predicted"),
    )
    run = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    t = per.select(
        "bucket", "n", "n_bad", "predicted",
        F.sum("n").over(run).cast("bigint").alias("cum_n"),
        F.sum("n_bad").over(run).cast("bigint").alias("cum_bad"),
        F.sum("predicted").over(run).alias("cum_predicted"),
        F.sum("n_bad").over(whole).alias("_tb"),
    )
    gain = F.when(F.col("_tb") > 0, F.lit(100.0) * F.col("cum_bad") / F.col("_tb"))
    return t.select(
        F.col("bucket").cast("int"), "n", "cum_n", "n_bad", "cum_bad",
        gain.alias("gain"),
        (gain / (F.col("bucket") * F.lit(100.0 / groups))).alias("lift"),
        "predicted", "cum_predicted",
        F.when(F.col("cum_bad") != 0, F.col("cum_predicted") / F.col("cum_bad")).alias("ratio"),
    )
