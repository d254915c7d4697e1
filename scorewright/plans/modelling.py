"""Model queries: logistic scorecards, trees, forests, reject inference and the scorecard.

Fitted models are small and are kept per (folder, model) until a file of the feeds
changes, so queries that share a model fit it once.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.scoring import decision, points, scale_factor, scale_offset
from scorewright.functions.stats import normal_two_sided_p
from scorewright.operators import logistic, metrics, models, trees
from scorewright.plans import base
from scorewright.plans.features import encoded_tables
from scorewright.plans.modelling_data import (
    RANDOM_SPLIT_SEED,
    LOGISTIC_SPLIT_SEED,
    TREE_SPLIT_SEED,
    rebalanced,
    split_model_table,
)
from scorewright.schemas import DEMOGRAPHIC_WOE, KEY, LABEL, LOGISTIC_FEATURES, WOE_COLUMNS
from scorewright.session import output_root, saved, written
from scorewright.sources.tables import table_path

FOREST_TREES = 1000
REFIT_TREES = 2000
FOREST_SEED = 3033
REJECT_CUTOFF = 0.2673737
SCORECARD_CUTOFF = 356.0
STEP_P_VALUE = 0.05
SCORECARD_FEATURES = [f.removesuffix("_woe") for f in LOGISTIC_FEATURES]

_fitted: dict[tuple, tuple[int, object]] = {}


def feed_state(spark: SparkSession, folder: str) -> int:
    """A number that changes when a file of the feeds is added, removed or written anew."""
    paths = [table_path(folder, name) for name in ("demographics", "bureau", "feature_breaks")]
    files = spark.read.format("binaryFile").load(paths)
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def _memo(key: tuple, build):
    """What ``build`` returns, kept under (name, folder, ...) while the folder's feeds stay the same."""
    spark = SparkSession.getActiveSession()
    state = feed_state(spark, key[1])
    key = (spark.sparkContext.applicationId, *key)
    if key not in _fitted or _fitted[key][0] != state:
        _fitted[key] = state, build()
    return _fitted[key][1]


def _encoded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _memo(("encoded", folder), lambda: encoded_tables(spark, folder))


def _model_table(spark: SparkSession, folder: str) -> DataFrame:
    return _memo(("model_table", folder), lambda: written(_encoded(spark, folder)[1]))


def _reject_table(spark: SparkSession, folder: str) -> DataFrame:
    return _memo(("reject_table", folder), lambda: written(_encoded(spark, folder)[2]))


def _logistic(spark: SparkSession, folder: str, features=tuple(LOGISTIC_FEATURES)):
    return _memo(("logistic", folder, features), lambda: models.fit_logistic(_model_table(spark, folder), list(features)))


def _coefs(model, features) -> tuple[float, dict[str, float]]:
    return float(model.intercept), {f: float(b) for f, b in zip(features, model.coefficients)}


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised logistic regression of default on four WOE features: term, estimate."""
    model = _logistic(spark, folder)
    rows = models.logistic_terms(model, LOGISTIC_FEATURES)
    return spark.createDataFrame([(r["term"], r["estimate"]) for r in rows], "term string, estimate double")


def logistic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, standard error, z and p per term, with deviances and AIC."""
    model = _logistic(spark, folder)
    stats = models.logistic_fit_stats(model)
    rows = [
        (r["term"], r["estimate"], r["std_error"], r["z"], stats["null_deviance"], stats["residual_deviance"],
         stats["residual_deviance"] + 2.0 * (len(LOGISTIC_FEATURES) + 1))
        for r in models.logistic_terms(model, LOGISTIC_FEATURES)
    ]
    df = spark.createDataFrame(
        rows, "term string, estimate double, std_error double, z double, null_deviance double, residual_deviance double, aic double"
    )
    return df.select("term", "estimate", "std_error", "z", normal_two_sided_p("z").alias("p_value"),
                     "null_deviance", "residual_deviance", "aic")


def vif(spark: SparkSession, folder: str) -> DataFrame:
    """Variance inflation of each term from the fitted model's weighted information matrix."""
    model = _logistic(spark, folder)
    b0, coefs = _coefs(model, LOGISTIC_FEATURES)
    info = models.information_matrix(_model_table(spark, folder), b0, coefs)
    values = models.variance_inflation(info)
    return spark.createDataFrame(list(zip(LOGISTIC_FEATURES, [float(v) for v in values])), "term string, vif double")


def _fit_aic(table: DataFrame, feats: list[str]) -> tuple[float, list[dict], object]:
    model = models.fit_logistic(table, feats)
    dev = models.logistic_fit_stats(model)["residual_deviance"]
    return dev + 2.0 * (len(feats) + 1), models.logistic_terms(model, feats), model


def backward_elimination(spark: SparkSession, folder: str) -> DataFrame:
    """Refit on shrinking feature sets, dropping the least significant term (p > 0.05) each step."""
    rows = eliminate(_model_table(spark, folder), WOE_COLUMNS)
    return spark.createDataFrame(rows, "step int, n_terms int, dropped string, aic double")


def eliminate(table: DataFrame, features: Sequence[str]) -> list[tuple[int, int, str | None, float]]:
    """(step, terms, dropped term, AIC) of each fit of a backward elimination.

    Where terms depend on each other the fit is singular and has no p-values: a warning names
    the first term that the others replace, and that one is dropped.
    """
    feats = list(features)
    rows, dropped, step = [], None, 0
    while True:
        aic, terms, model = _fit_aic(table, feats)
        rows.append((step, len(feats), dropped, aic))
        alias = None
        if any(math.isnan(t["p_value"]) for t in terms):
            alias = models.aliased_term(models.information_matrix(table, *_coefs(model, feats)), feats)
            if alias is None:
                raise ValueError(f"no p-values for the fit on {feats}, though no term depends on others")
            warnings.warn(f"singular fit: {alias} is a linear combination of other terms")
        worst = max((t for t in terms if t["term"] != "intercept"), key=lambda t: t["p_value"])
        if alias is None and worst["p_value"] <= STEP_P_VALUE:
            break
        dropped, step = alias or worst["term"], step + 1
        feats.remove(dropped)
        if not feats:
            aic, _, _ = _fit_aic_intercept(table)
            rows.append((step, 0, dropped, aic))
            break
    return rows


def _fit_aic_intercept(table: DataFrame):
    counts = table.agg(F.count_if(F.col(LABEL) == 1).alias("b"), F.count(F.lit(1)).alias("n")).first()
    b, n = counts["b"], counts["n"]
    p = b / n
    ll = (b * math.log(p) if b else 0.0) + ((n - b) * math.log(1 - p) if n - b else 0.0)
    return -2.0 * ll + 2.0, [], None


def stepwise_aic(spark: SparkSession, folder: str) -> DataFrame:
    """Add or drop one feature at a time while AIC falls, from the full model; final terms."""
    fit = step_by_aic(logistic.Rows(_model_table(spark, folder), WOE_COLUMNS, LABEL), WOE_COLUMNS)
    return spark.createDataFrame(list(fit.estimates.items()), "term string, estimate double")


def step_by_aic(rows: logistic.Rows, features: Sequence[str]) -> logistic.Fit:
    """The model that no single added or dropped feature improves by AIC, from that with all ``features``.

    All moves of a step are fitted together, starting from the present model.
    """
    (now,) = rows.fit([list(features)])
    tried = {frozenset(features)}
    while True:
        present = [f for f in features if f in now.estimates]
        moves = [[f for f in features if (f in present) != (f == moved)] for moved in features]
        moves = [m for m in moves if frozenset(m) not in tried]
        tried |= set(map(frozenset, moves))
        best = min(rows.fit(moves, now.estimates), key=lambda fit: fit.aic, default=now)
        if best.aic >= now.aic:
            return now
        now = best


def _populations(spark: SparkSession, folder: str) -> DataFrame:
    acc = _model_table(spark, folder).select(KEY, F.lit("accepted").alias("population"), *WOE_COLUMNS)
    rej = _reject_table(spark, folder).select(KEY, F.lit("reject").alias("population"), *WOE_COLUMNS)
    return acc.unionByName(rej)


def logistic_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Default probability per applicant from the four-feature logistic coefficients."""
    b0, coefs = _coefs(_logistic(spark, folder), LOGISTIC_FEATURES)
    return _populations(spark, folder).select(KEY, "population", models.logistic_probability(b0, coefs).alias("p_bad"))


def applicant_scoring_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score every application with the logistic scorecard; decide at 356 points; write the table."""
    scored = logistic_predict(spark, folder).withColumn("score", points("p_bad"))
    out = scored.withColumn("decision", decision("score", SCORECARD_CUTOFF))
    path = f"{output_root(spark)}/applicant_scoring_batch"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scorecard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Base points and points per bin of the four logistic features (whole points, half to even)."""
    b0, coefs = _coefs(_logistic(spark, folder), LOGISTIC_FEATURES)
    factor, offset = scale_factor(), scale_offset()
    table = base.fitted_woe(base.feature_bins(spark, folder))
    coef_col = F.lit(None).cast("double")
    for name, b in coefs.items():
        coef_col = F.when(F.col("feature") == name.removesuffix("_woe"), F.lit(b)).otherwise(coef_col)
    feats = [n.removesuffix("_woe") for n in coefs]
    bins = table.where(F.col("feature").isin(*feats)).select(
        "feature", "bin", "woe", F.bround(F.lit(-factor) * coef_col * F.col("woe"), 0).cast("int").alias("points")
    )
    base_row = spark.range(1).select(
        F.lit("base").alias("feature"), F.lit(None).cast("string").alias("bin"), F.lit(None).cast("double").alias("woe"),
        F.bround(F.lit(offset - factor * b0), 0).cast("int").alias("points"),
    )
    return base_row.unionByName(bins)


def bin_points(card: list, feature: str) -> Column:
    """The card's points for the row's ``<feature>_bin``; NULL for a bin that has none."""
    entries = [r for r in card if r["feature"] == feature]
    mapped = [F.lit(x) for r in entries if r["bin"] is not None for x in (r["bin"], r["points"])]
    null_points = next((r["points"] for r in entries if r["bin"] is None), None)
    found = F.try_element_at(F.create_map(*mapped), F.col(f"{feature}_bin")) if mapped else F.lit(None)
    return F.when(F.col(f"{feature}_bin").isNull(), F.lit(null_points)).otherwise(found).cast("int")


def scorecard_total(card: list) -> Column:
    """Base points plus the points of the row's bins."""
    total = F.lit(next(r["points"] for r in card if r["feature"] == "base"))
    for f in SCORECARD_FEATURES:
        total = total + bin_points(card, f)
    return total.cast("int")


def scorecard_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's total: base points plus the points of its four bins."""
    card = scorecard_table(spark, folder).collect()
    return base.feature_bins(spark, folder).select(KEY, LABEL, scorecard_total(card).alias("total"))


def _full_tree(spark: SparkSession, folder: str, impurity: str = "gini") -> trees.Node:
    build = lambda: trees.grow(_train_rows(spark, folder), WOE_COLUMNS, LABEL, impurity, TREE_SPLIT_SEED)
    return _memo(("tree", folder, impurity), build)


def _tree(spark: SparkSession, folder: str, impurity: str = "gini") -> trees.Node:
    """The grown tree without the splits that don't pay."""
    return trees.pruned_trees(_full_tree(spark, folder, impurity))[-1][1]


def _split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _memo(("tree_split", folder), lambda: written(split_model_table(_model_table(spark, folder))))


def _test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _split_rows(spark, folder).where("split = 'test'").drop("split")


def _train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _memo(("train_rows", folder), lambda: written(rebalanced(_split_rows(spark, folder).where("split = 'train'"))))


def tree_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Pruned Gini classification tree on the rebalanced training rows, scored on held-out rows."""
    return _test_rows(spark, folder).select(KEY, LABEL, trees.bad_share(_tree(spark, folder, "gini")).alias("p_bad"))


def tree_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """The same tree grown on information gain, scored on held-out rows."""
    return _test_rows(spark, folder).select(KEY, LABEL, trees.bad_share(_tree(spark, folder, "entropy")).alias("p_bad"))


def segments(rows: DataFrame, tree: trees.Node) -> DataFrame:
    """Rows, bads, bad rate and conditions of each leaf that ``rows`` reach."""
    number = trees.leaf_number(tree)
    counts = rows.groupBy(number.alias("_leaf")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("n_bad"))
    rules = rows.sparkSession.createDataFrame([(n, rule) for n, (_, rule) in enumerate(tree.leaves())], "_leaf int, rule string")
    return counts.join(F.broadcast(rules), "_leaf").select(
        F.concat(F.lit("leaf_"), F.col("_leaf").cast("string")).alias("leaf"), "n", "n_bad", (F.col("n_bad") / F.col("n")).alias("bad_rate"), "rule"
    )


def tree_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bads, bad rate and conditions per leaf of the Gini tree over its training rows."""
    return segments(_train_rows(spark, folder), _tree(spark, folder))


def tree_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Training and cross-validated error of every size of the Gini tree; the best one's leaves are written to the outputs."""
    rows = _train_rows(spark, folder)
    sizes, best = tree_sizes(rows, _full_tree(spark, folder), WOE_COLUMNS, "source_id", TREE_SPLIT_SEED)
    saved(segments(rows, best), "chosen_tree")
    return spark.createDataFrame(sizes, "splits int, cp double, rel_error double, cv_error double, chosen boolean")


def tree_sizes(rows: DataFrame, tree: trees.Node, features: Sequence[str], source: str, seed: int) -> tuple[list[tuple], trees.Node]:
    """(splits, charge for a split, error, cross-validated error, chosen) of each pruned tree, and the chosen tree.

    Errors are shares of those that the tree without splits makes. The lowest cross-validated
    error wins, and of equal ones the smallest tree.
    """
    pruned = trees.pruned_trees(tree)
    held_out = trees.cross_validated_misses(rows, features, LABEL, source, [c for c, _ in pruned], seed=seed)
    whole, best = max(1, tree.own_misses), held_out.index(min(held_out))
    sizes = [
        (t.size()[0], float(charge), t.size()[1] / whole if t.feature else 1.0, misses / whole, n == best)
        for n, ((charge, t), misses) in enumerate(zip(pruned, held_out))
    ]
    return sizes, pruned[best][1]


def _forest(spark: SparkSession, folder: str):
    def build():
        return models.fit_forest(_train_rows(spark, folder), WOE_COLUMNS, LABEL, FOREST_TREES, FOREST_SEED)

    return _memo(("forest", folder), build)


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """1,000-tree bootstrap forest, five features per split; p_bad on held-out rows."""
    return models.predict_bad(_forest(spark, folder), _test_rows(spark, folder), WOE_COLUMNS, [KEY, LABEL])


def _usable_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _reject_table(spark, folder).dropna(subset=WOE_COLUMNS)


def reject_rows_without_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects with a bin that no accepted applicant had, which no model can score."""
    return _reject_table(spark, folder).where(F.exists(F.array(*WOE_COLUMNS), lambda w: w.isNull()))


def tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Forest class and probability for held-out rows ('test') and usable rejects ('reject')."""
    forest = _forest(spark, folder)
    test = models.predict_bad(forest, _test_rows(spark, folder), WOE_COLUMNS, [KEY]).withColumn("population", F.lit("test"))
    rej = models.predict_bad(forest, _usable_rejects(spark, folder), WOE_COLUMNS, [KEY]).withColumn("population", F.lit("reject"))
    both = test.unionByName(rej)
    return both.select(KEY, "population", "p_bad", (F.col("p_bad") > 0.5).cast("int").alias("prediction"))


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 features ranked by the forest's normalised impurity importance."""
    imp = models.forest_importances(_forest(spark, folder), WOE_COLUMNS)
    df = spark.createDataFrame(list(zip(WOE_COLUMNS, imp)), "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int"))


def reject_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows unchanged plus usable rejects labelled by the forest at 0.2673737."""
    acc = _model_table(spark, folder).select(KEY, LABEL, F.lit(False).alias("is_inferred"), *WOE_COLUMNS)
    rej = _usable_rejects(spark, folder)
    scored = models.predict_bad(_forest(spark, folder), rej, WOE_COLUMNS, [KEY, *WOE_COLUMNS])
    inferred = scored.select(
        KEY, (F.col("p_bad") >= F.lit(REJECT_CUTOFF)).cast("int").alias(LABEL), F.lit(True).alias("is_inferred"), *WOE_COLUMNS
    )
    return acc.unionByName(inferred)


def refitted_forest(spark: SparkSession, folder: str):
    """A forest fit on reject-augmented data, and that data with its ``split``."""
    def build():
        split = written(split_model_table(written(reject_inference(spark, folder))))
        rows = written(rebalanced(split.where("split = 'train'")))
        return models.fit_forest(rows, WOE_COLUMNS, LABEL, REFIT_TREES, FOREST_SEED), split

    return _memo(("refitted_forest", folder), build)


def forest_refit_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """A 2,000-tree forest refit on reject-augmented data, scored on its held-out rows."""
    forest, split = refitted_forest(spark, folder)
    return models.predict_bad(forest, split.where("split = 'test'"), WOE_COLUMNS, [KEY, LABEL, "is_inferred"])


def _logistic_split_model(spark, folder, feats, split_seed, stratified: bool):
    from scorewright.operators import sampling

    table = _model_table(spark, folder)
    if stratified:
        split = sampling.stratified_split(table, KEY, LABEL, split_seed)
    else:
        split = sampling.random_split(table, KEY, split_seed)
    split = written(split)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = models.fit_logistic(train, feats)
    b0, coefs = _coefs(model, feats)
    return test.select(KEY, LABEL, models.logistic_probability(b0, coefs).alias("p_bad"))


def _evaluate(scored: DataFrame, cutoff: float | None, grid_hi: float) -> dict:
    a = metrics.auc(scored, LABEL, "p_bad").first()
    ks = metrics.ks_statistic(metrics.roc_curve(scored, LABEL, "p_bad")).first()
    if cutoff is None:
        grid = [0.01 + i * (grid_hi - 0.01) / 99 for i in range(100)]
        best = metrics.balanced_cutoff(metrics.cutoff_sweep(scored, LABEL, "p_bad", grid)).where("closest").first()
        cutoff = best["cutoff"] if best else 0.5
    cm = metrics.confusion(metrics.scored_rows(scored, LABEL, "p_bad"), LABEL, metrics.classify("p_bad", cutoff)).first()
    n = cm["tn"] + cm["fn"] + cm["fp"] + cm["tp"]
    return {
        "n_test": n, "n_bad": a["n_bad"], "auc": a["auc"], "ks": ks["ks"], "cutoff": cutoff,
        "accuracy": (cm["tp"] + cm["tn"]) / n if n else None,
    }


def model_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split, rebalance, fit the 1,000-tree forest and evaluate it on held-out rows.

    Writes the test predictions, the fitted model and the evaluation tables.
    """
    root = f"{output_root(spark)}/model_training_job"
    scored = forest_fit(spark, folder)
    scored.write.mode("overwrite").parquet(f"{root}/test_predictions")
    models.forest_table(spark, _forest(spark, folder), WOE_COLUMNS).write.mode("overwrite").parquet(f"{root}/forest_model")
    scored = spark.read.parquet(f"{root}/test_predictions")
    ev = _evaluate(scored, None, 0.99)
    metrics.cutoff_sweep(scored, LABEL, "p_bad", [0.01 + i * 0.98 / 99 for i in range(100)]).write.mode("overwrite").parquet(f"{root}/cutoff_sweep")
    metrics.roc_curve(scored, LABEL, "p_bad").write.mode("overwrite").parquet(f"{root}/roc_curve")
    row = (int(ev["n_test"]), int(ev["n_bad"]), ev["auc"], ev["ks"], 2 * ev["auc"] - 1 if ev["auc"] is not None else None, float(ev["cutoff"]))
    out = spark.createDataFrame([row], "n_test bigint, n_bad bigint, auc double, ks double, gini double, cutoff double")
    out.write.mode("overwrite").parquet(f"{root}/evaluation")
    return spark.read.parquet(f"{root}/evaluation")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, KS and accuracy at each model's cut-off on its own held-out rows."""
    runs = {
        "logistic_demographic": (_logistic_split_model(spark, folder, DEMOGRAPHIC_WOE, RANDOM_SPLIT_SEED, False), 0.5, 0.95),
        "logistic_combined": (_logistic_split_model(spark, folder, LOGISTIC_FEATURES, LOGISTIC_SPLIT_SEED, True), 0.5, 0.95),
        "tree_gini": (tree_gini(spark, folder), None, 0.95),
        "tree_entropy": (tree_entropy(spark, folder), None, 0.95),
        "forest_1000": (forest_fit(spark, folder), None, 0.99),
    }
    rows = []
    for name, (scored, cutoff, hi) in runs.items():
        ev = _evaluate(scored, cutoff, hi)
        rows.append((name, int(ev["n_test"]), ev["auc"], ev["ks"], ev["accuracy"]))
    return spark.createDataFrame(rows, "model string, n_test bigint, auc double, ks double, accuracy double")

