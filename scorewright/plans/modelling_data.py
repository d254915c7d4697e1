"""Splits and rebalanced training sets over the encoded model table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import sampling
from scorewright.plans import base
from scorewright.plans.features import encoded_tables
from scorewright.schemas import KEY, LABEL, WOE_COLUMNS
from scorewright.session import written

RANDOM_SPLIT_SEED = 100
LOGISTIC_SPLIT_SEED = 111
TREE_SPLIT_SEED = 3033
OVER_PER_ROW = 3          # 300% over-sampling: three synthetic bads per bad
UNDER_RATIO = (3, 2)      # 150% under-sampling: 1.5 goods drawn per synthetic bad
SMOTE_SEED = 3033
DRAW_SEED = 3033


def random_split(spark: SparkSession, folder: str, seed: int = RANDOM_SPLIT_SEED) -> DataFrame:
    """Seeded 70/30 split of accepted applicants with exactly floor(0.7 N) training rows."""
    ab = base.application_base(spark, folder).where(F.col(LABEL).isNotNull()).select(KEY)
    return sampling.random_split(written(ab), KEY, seed).select(KEY, "split")


def stratified_split(spark: SparkSession, folder: str, seed: int = LOGISTIC_SPLIT_SEED) -> DataFrame:
    """Seeded 70/30 split within each class: ceil(0.7 N_c) training rows per class."""
    ab = base.application_base(spark, folder).where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    return sampling.stratified_split(written(ab), KEY, LABEL, seed).select(KEY, LABEL, "split")


def split_model_table(model_table: DataFrame, seed: int = TREE_SPLIT_SEED, label: str = LABEL) -> DataFrame:
    """The model table with a ``split`` column from the stratified split of its keys."""
    return sampling.stratified_split(model_table, KEY, label, seed)


def synthetic_bads(train: DataFrame, seed: int = SMOTE_SEED) -> DataFrame:
    """SMOTE rows for the training bads: parent_id, neighbour_id, label 1 and the WOE features."""
    bads = train.where(F.col(LABEL) == 1).select(KEY, *WOE_COLUMNS)
    syn = sampling.smote(bads, KEY, WOE_COLUMNS, per_row=OVER_PER_ROW, seed=seed)
    return syn.select("parent_id", "neighbour_id", F.lit(1).cast("int").alias(LABEL), *WOE_COLUMNS)


def rebalanced(train: DataFrame, seed: int = SMOTE_SEED) -> DataFrame:
    """Training bads, their synthetic rows and goods drawn with replacement.

    Columns: source_id, origin ('minority', 'synthetic', 'majority'), label and the
    WOE features.  With m bads: 4m bads and floor(4.5 m) goods.
    """
    train = train.select(KEY, LABEL, *WOE_COLUMNS)
    m = train.where(F.col(LABEL) == 1).count()
    syn = synthetic_bads(train, seed)
    n_draws = (OVER_PER_ROW * m * UNDER_RATIO[0]) // UNDER_RATIO[1]
    goods = train.where(F.col(LABEL) == 0)
    draws = sampling.draw_with_replacement(goods.select(KEY), KEY, n_draws, DRAW_SEED)
    drawn = draws.join(goods.withColumnRenamed(KEY, "source_id"), "source_id")
    parts = [
        train.where(F.col(LABEL) == 1).select(F.col(KEY).alias("source_id"), F.lit("minority").alias("origin"), LABEL, *WOE_COLUMNS),
        syn.select(F.col("parent_id").alias("source_id"), F.lit("synthetic").alias("origin"), LABEL, *WOE_COLUMNS),
        drawn.select("source_id", F.lit("majority").alias("origin"), LABEL, *WOE_COLUMNS),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def tree_training_rows(spark: SparkSession, folder: str, seed: int = TREE_SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """(rebalanced training rows, held-out test rows) of the encoded accepted applicants."""
    _, model_table, _ = encoded_tables(spark, folder)
    split = written(split_model_table(written(model_table), seed))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return written(rebalanced(train)), test


def smote(spark: SparkSession, folder: str) -> DataFrame:
    """Three synthetic bads per training bad, between it and one of its five nearest bads."""
    _, model_table, _ = encoded_tables(spark, folder)
    split = written(split_model_table(written(model_table), TREE_SPLIT_SEED))
    train = split.where(F.col("split") == "train").drop("split")
    return synthetic_bads(train)


def rebalance(spark: SparkSession, folder: str) -> DataFrame:
    """Bads, synthetic bads and goods drawn with replacement (300% over, 150% under)."""
    rows, _ = tree_training_rows(spark, folder)
    return rows.select("source_id", "origin", LABEL)
