"""The modelling base and its derived tables, built from a folder of feeds.

``folder`` holds ``demographics.parquet``, ``bureau.parquet`` and
``feature_breaks.parquet``.  Each function returns a lazy DataFrame; Catalyst
prunes the columns and pushes the filters of whatever consumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.columns import right_closed_bin
from scorewright.operators import cleaning, woe
from scorewright.schemas import (
    BUREAU_FEATURES,
    BUREAU_FILLS,
    DEMOGRAPHIC_FEATURES,
    FEATURES,
    FLOORS,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    TEXT_FILLS,
)
from scorewright.sources import tables

BASE_COLUMNS = [KEY] + DEMOGRAPHIC_FEATURES + BUREAU_FEATURES + [LABEL]


def unique_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both feeds with tokens made null and every row of a repeated key removed."""
    demo, _ = cleaning.drop_repeated_keys(tables.demographics(spark, folder), KEY)
    bur, _ = cleaning.drop_repeated_keys(tables.bureau(spark, folder), KEY)
    return demo, bur


def join_on_key_and_label(demo: DataFrame, bur: DataFrame, demo_cols, bur_cols) -> DataFrame:
    """Inner join on the key where the labels are equal or both NULL (rejects survive)."""
    d = demo.select(KEY, LABEL, *demo_cols)
    b = bur.select(F.col(KEY).alias("_bk"), F.col(LABEL).alias("_bl"), *bur_cols)
    joined = d.join(b, (d[KEY] == b["_bk"]) & d[LABEL].eqNullSafe(b["_bl"]), "inner")
    return joined.drop("_bk", "_bl")


def application_base(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned row per application found once in each feed with matching labels."""
    demo, bur = unique_feeds(spark, folder)
    medians = {
        "dependents": cleaning.median_subquery(demo, "dependents"),
        "trades_6m": cleaning.median_subquery(bur, "trades_6m"),
    }
    demo = cleaning.floor_values(demo, FLOORS)
    demo = cleaning.fill_values(demo.withColumn("dependents", F.col("dependents").cast("double")),
                                {**TEXT_FILLS, "dependents": medians["dependents"]})
    bur = cleaning.fill_values(bur.withColumn("trades_6m", F.col("trades_6m").cast("double")),
                               {**BUREAU_FILLS, "trades_6m": medians["trades_6m"]})
    joined = join_on_key_and_label(demo, bur, DEMOGRAPHIC_FEATURES, BUREAU_FEATURES)
    cast = {"age": "int", "income": "double", "utilization": "int", "home_loan": "int", "balance": "bigint"}
    return joined.select(*[F.col(c).cast(cast[c]).alias(c) if c in cast else F.col(c) for c in BASE_COLUMNS])


def bin_columns(base: DataFrame, breaks: dict[str, list[float]]) -> DataFrame:
    """``application_id``, ``label`` and one ``<feature>_bin`` per feature."""
    exprs = []
    for f in FEATURES:
        if f in TEXT_FEATURES:
            exprs.append(F.col(f).alias(f"{f}_bin"))
        else:
            exprs.append(right_closed_bin(f, breaks[f]).alias(f"{f}_bin"))
    return base.select(KEY, LABEL, *exprs)


def feature_bins(spark: SparkSession, folder: str) -> DataFrame:
    return bin_columns(application_base(spark, folder), tables.load_breaks(spark, folder))


def fitted_woe(bins: DataFrame) -> DataFrame:
    """WOE table fitted on the accepted (labelled) rows of a binned table."""
    return woe.woe_table(bins, FEATURES, NUMERIC_FEATURES, LABEL)


def woe_model_rows(bins: DataFrame, table: DataFrame) -> DataFrame:
    accepted = bins.where(F.col(LABEL).isNotNull())
    return woe.woe_encode(accepted, table, NUMERIC_FEATURES, TEXT_FEATURES, keep=[KEY, LABEL])


def reject_rows(bins: DataFrame, table: DataFrame) -> DataFrame:
    rejects = bins.where(F.col(LABEL).isNull())
    return woe.woe_encode(rejects, table, NUMERIC_FEATURES, TEXT_FEATURES, keep=[KEY])
