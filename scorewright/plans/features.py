"""Feature queries: right-closed bins, weights of evidence, information value and
the encoded model tables, plus other per-feature scores of the binned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.operators import supervised, woe
from scorewright.operators.quantiles import exact_quantiles
from scorewright.plans import base
from scorewright.plans.profiling import population
from scorewright.schemas import FEATURES, KEY, LABEL, NUMERIC_FEATURES, TEXT_FEATURES, WOE_COLUMNS
from scorewright.session import saved, written

IV_SCREEN = 0.01


def feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature of the clean base mapped to its bin."""
    return base.feature_bins(spark, folder)


def woe_table(spark: SparkSession, folder: str) -> DataFrame:
    """WOE and IV per feature and bin, fitted on accepted applicants."""
    return base.fitted_woe(base.feature_bins(spark, folder))


def information_value(spark: SparkSession, folder: str) -> DataFrame:
    """Total IV of each feature."""
    return woe.information_value(woe_table(spark, folder))


def iv_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by descending IV (ties by name): which attributes predict default."""
    return woe.rank_by_iv(information_value(spark, folder)).select("feature", "iv", "rank")


def iv_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature with a flag for IV above 0.01; nothing is dropped."""
    return information_value(spark, folder).withColumn("passes", F.col("iv") > F.lit(IV_SCREEN))


def encoded_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(woe table, encoded accepted rows, encoded rejects), the weights fitted once."""
    bins = written(base.feature_bins(spark, folder))
    table = written(base.fitted_woe(bins))
    return table, base.woe_model_rows(bins, table), base.reject_rows(bins, table)


def woe_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted applicant's 27 features replaced by their weight of evidence."""
    return encoded_tables(spark, folder)[1]


def reject_woe_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected applicants encoded with the weights fitted on accepted applicants."""
    return encoded_tables(spark, folder)[2]


def union_populations(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded accepted and rejected applicants stacked by column name."""
    _, acc, rej = encoded_tables(spark, folder)
    stacked = acc.unionByName(rej, allowMissingColumns=True)
    return stacked.select(KEY, LABEL, population(F.col(LABEL)).alias("population"), *WOE_COLUMNS)


def frequency_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count and both percents per feature, bin and label (rejects as label NULL)."""
    bins = base.feature_bins(spark, folder)
    long = woe.long_bins(bins, FEATURES, keep=(LABEL,))
    counts = long.groupBy("feature", "bin", LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    per_feature = Window.partitionBy("feature")
    per_bin = Window.partitionBy("feature", "bin")
    return counts.select(
        "feature", "bin", LABEL, "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(per_feature)).alias("pct_total"),
        (F.lit(100.0) * F.col("n") / F.sum("n").over(per_bin)).alias("pct_within"),
    )


def _accepted_counts(spark: SparkSession, folder: str) -> DataFrame:
    bins = base.feature_bins(spark, folder)
    return woe.bin_counts(bins, FEATURES, LABEL)


def information_gain(spark: SparkSession, folder: str) -> DataFrame:
    """H(label) + H(bin) - H(bin, label) per feature, in nats, over accepted rows."""
    counts = _accepted_counts(spark, folder)
    return entropy_gain(counts)


def entropy_gain(counts: DataFrame) -> DataFrame:
    """Information gain from ``(feature, bin, n, n_bad, n_good)`` counts."""
    per_feature = Window.partitionBy("feature")
    c = counts.withColumns(
        {"_N": F.sum("n").over(per_feature), "_B": F.sum("n_bad").over(per_feature), "_G": F.sum("n_good").over(per_feature)}
    )

    def plogp(x, total):
        p = x / total
        return F.when(x > 0, -p * F.ln(p)).otherwise(F.lit(0.0))

    terms = c.select(
        "feature",
        plogp(F.col("n"), F.col("_N")).alias("h_bin"),
        (plogp(F.col("n_bad"), F.col("_N")) + plogp(F.col("n_good"), F.col("_N"))).alias("h_joint"),
        (plogp(F.col("_B"), F.col("_N")) + plogp(F.col("_G"), F.col("_N"))).alias("h_label"),
    )
    g = terms.groupBy("feature").agg(
        (F.first("h_label") + F.sum("h_bin") - F.sum("h_joint")).alias("gain"),
        F.count(F.lit(1)).alias("_bins"),
    )
    return g.select("feature", F.when(F.col("_bins") == 1, F.lit(0.0)).otherwise(F.greatest(F.col("gain"), F.lit(0.0))).alias("gain"))


def chi_squared(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson chi-squared of each binned feature against the label, with Cramer's V."""
    return pearson_chi2(_accepted_counts(spark, folder))


def pearson_chi2(counts: DataFrame) -> DataFrame:
    """chi2 and Cramer's V from per-bin good and bad counts, empty cells included."""
    per_feature = Window.partitionBy("feature")
    c = counts.withColumns(
        {"_N": F.sum("n").over(per_feature), "_B": F.sum("n_bad").over(per_feature), "_G": F.sum("n_good").over(per_feature)}
    )
    e_bad = F.col("n") * F.col("_B") / F.col("_N")
    e_good = F.col("n") * F.col("_G") / F.col("_N")

    def cell(obs, exp):
        return F.when(exp > 0, (obs - exp) * (obs - exp) / exp).otherwise(F.lit(0.0))

    t = c.select("feature", "_N", (cell(F.col("n_bad"), e_bad) + cell(F.col("n_good"), e_good)).alias("x"))
    g = t.groupBy("feature").agg(F.sum("x").alias("chi2"), F.first("_N").alias("_N"), F.count(F.lit(1)).alias("_bins"))
    return g.select(
        "feature", "chi2",
        F.when(F.col("_bins") <= 1, F.lit(0.0)).otherwise(F.sqrt(F.col("chi2") / F.col("_N"))).alias("cramers_v"),
    )


def bin_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-frequency bins of ten per numeric feature, fitted on accepted applicants."""
    ab = base.application_base(spark, folder).where(F.col(LABEL).isNotNull())
    return quantile_bins(ab, NUMERIC_FEATURES, 10)


def quantile_bins(df: DataFrame, features, n_bins: int) -> DataFrame:
    """Edges at the min, the 1/n .. (n-1)/n quantiles and the max (repeats kept once);
    bin j covers (e[j-1], e[j]], the first also holding the minimum; empty bins listed."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    long = df.select(F.explode(pairs).alias("_e")).select("_e.*").where(F.col("value").isNotNull())
    probs = [j / n_bins for j in range(n_bins + 1)]
    q = exact_quantiles(long, ["feature"], "value", probs)
    edges = q.groupBy("feature").agg(F.array_distinct(F.array_sort(F.collect_list("q"))).alias("edges"))
    uppers = F.when(F.size("edges") == 1, F.col("edges")).otherwise(F.slice("edges", 2, F.size("edges") - 1))
    spans = edges.select(
        "feature",
        F.posexplode(uppers).alias("j", "upper"),
        "edges",
    ).select(
        "feature",
        (F.col("j") + 1).cast("int").alias("bin_index"),
        F.when(F.size("edges") == 1, F.col("edges")[0]).otherwise(F.col("edges")[F.col("j")]).alias("lower"),
        "upper",
        (F.col("j") == 0).alias("_first"),
    )
    counted = long.join(F.broadcast(edges), "feature").select(
        "feature",
        F.greatest(
            F.lit(1),
            F.aggregate(
                F.slice("edges", 2, F.greatest(F.size("edges") - 1, F.lit(1))),
                F.lit(1),
                lambda acc, e: acc + F.when(F.col("value") > e, 1).otherwise(0),
            ),
        ).alias("bin_index"),
    ).groupBy("feature", "bin_index").agg(F.count(F.lit(1)).alias("n"))
    return spans.join(counted, ["feature", "bin_index"], "left").select(
        "feature", "bin_index", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def _supervised_bins(applications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Weights and bins of all features, chosen from the label; the bins are also written to the outputs."""
    weights, bins = supervised.fit_bins(applications, NUMERIC_FEATURES, TEXT_FEATURES, LABEL)
    return weights, saved(bins, "supervised_bins")


def bin_supervised(spark: SparkSession, folder: str) -> DataFrame:
    """Bins of every feature chosen from the label by greedy IV splits, with counts, weights and IV."""
    return _supervised_bins(base.application_base(spark, folder))[1]


def supervised_woe_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every applicant's features replaced by the weights of bins that were chosen from the label."""
    applications = written(base.application_base(spark, folder))
    weights, bins = _supervised_bins(applications)
    encoded = supervised.encode(applications, weights, bins, NUMERIC_FEATURES, TEXT_FEATURES, [KEY, LABEL])
    return encoded.select(KEY, LABEL, *WOE_COLUMNS)


def information_gain_merged(spark: SparkSession, folder: str) -> DataFrame:
    """What each feature tells about default once bins that don't differ reliably are merged.

    Weights that only rounding sets apart count as equal. The groups, with the range of their
    weights and their counts, are also written to the outputs.
    """
    rows = woe_model_table(spark, folder).select(LABEL, *[(F.rint(F.col(f"{f}_woe") * 1e9) / 1e9).alias(f) for f in FEATURES])
    groups = [
        (f, str(n), low.number, high.number, high.bads + high.goods - low.bads - low.goods, high.bads - low.bads, high.goods - low.goods)
        for f, edges in supervised.reliable_groups(supervised.value_places(rows, FEATURES, [], LABEL)).items()
        for n, (low, high) in enumerate(zip(edges, edges[1:]), 1)
    ]
    columns = "feature string, bin string, above double, upto double, n long, n_bad long, n_good long"
    table = saved(spark.createDataFrame(groups, columns), "merged_groups")
    sizes = table.groupBy("feature").agg(F.count(F.lit(1)).cast("int").alias("groups"))
    strength = pearson_chi2(table).select("feature", "cramers_v")
    return sizes.join(entropy_gain(table), "feature").join(strength, "feature").select("feature", "groups", "gain", "cramers_v")
