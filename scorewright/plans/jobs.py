"""Whole jobs that write their tables: the feature build and the feed validation.

Each step reads what the previous one wrote, which cuts the lineage (a lost
executor recomputes from the last written table, not from the raw feeds) and
lets the small fitted tables be reused.  Earlier outputs are replaced whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.operators import cleaning, woe
from scorewright.plans import base
from scorewright.schemas import FEATURES, KEY, LABEL, NUMERIC_FEATURES
from scorewright.session import output_root
from scorewright.sources import tables

IV_SCREEN = 0.01


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def application_base(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the clean modelling base: one repaired row per application found once in each feed.

    All rows of keys that a feed repeats are set aside in ``repeated`` beside the base. Each run
    writes into a folder of its own.
    """
    root = f"{output_root(spark)}/application_base/{uuid.uuid4().hex}"
    for name, feed in (("demographics", tables.demographics), ("bureau", tables.bureau)):
        _, repeated = cleaning.drop_repeated_keys(feed(spark, folder), KEY)
        repeated.write.parquet(f"{root}/repeated/{name}")
    return _write(base.application_base(spark, folder), f"{root}/base")


def scorecard_build(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feeds to the clean base, bins, WOE, encoded tables and the ranked IV."""
    root = f"{output_root(spark)}/scorecard_build"
    clean = _write(base.application_base(spark, folder), f"{root}/application_base")
    bins = base.bin_columns(clean, tables.load_breaks(spark, folder))
    table = _write(woe.woe_table(bins, FEATURES, NUMERIC_FEATURES, LABEL), f"{root}/woe_table")
    _write(base.woe_model_rows(bins, table), f"{root}/woe_model_table")
    _write(base.reject_rows(bins, table), f"{root}/reject_woe_encoding")
    per_feature = table.groupBy("feature").agg(F.sum("iv_part").alias("iv"), F.count(F.lit(1)).cast("int").alias("n_bins"))
    ranking = woe.rank_by_iv(per_feature).select(
        "feature", "iv", "rank", "n_bins", (F.col("iv") > F.lit(IV_SCREEN)).alias("passes")
    )
    return _write(ranking, f"{root}/iv_ranking")


def key_outcomes(demo: DataFrame, bur: DataFrame) -> DataFrame:
    """Per key: row counts in each feed and the outcome of that key's rows in each feed.

    One aggregate over both feeds' keys; a key repeated in a feed is
    'repeated_key', one missing from the other feed 'unmatched', one whose other
    feed's only row has another label 'label_mismatch', otherwise 'clean'.
    """
    both = demo.select(KEY, F.lit("d").alias("_f"), LABEL).unionByName(bur.select(KEY, F.lit("b").alias("_f"), LABEL))
    k = both.groupBy(KEY).agg(
        F.count_if(F.col("_f") == "d").alias("n_d"),
        F.count_if(F.col("_f") == "b").alias("n_b"),
        F.first(F.when(F.col("_f") == "d", F.struct(F.col(LABEL).alias("v"))), ignorenulls=True).alias("l_d"),
        F.first(F.when(F.col("_f") == "b", F.struct(F.col(LABEL).alias("v"))), ignorenulls=True).alias("l_b"),
    )

    def outcome(n_self, n_other):
        return (
            F.when(F.col(n_self) > 1, "repeated_key")
            .when(F.col(n_other) == 0, "unmatched")
            .when((F.col(n_other) == 1) & ~F.col("l_d.v").eqNullSafe(F.col("l_b.v")), "label_mismatch")
            .otherwise("clean")
        )

    return k.select(KEY, "n_d", "n_b", outcome("n_d", "n_b").alias("outcome_d"), outcome("n_b", "n_d").alias("outcome_b"))


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check both feeds, write clean and quarantined rows, and count rows per outcome."""
    root = f"{output_root(spark)}/feed_validation"
    demo = tables.demographics(spark, folder)
    bur = tables.bureau(spark, folder)
    keys = _write(key_outcomes(demo, bur), f"{root}/key_outcomes")
    for name, df, col in (("demographics", demo, "outcome_d"), ("bureau", bur, "outcome_b")):
        tagged = df.join(keys.select(KEY, F.col(col).alias("outcome")), KEY)
        tagged.where(F.col("outcome") == "clean").drop("outcome").write.mode("overwrite").parquet(f"{root}/clean/{name}")
        tagged.where(F.col("outcome") != "clean").write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
    counts = (
        keys.where(F.col("n_d") > 0).groupBy(F.col("outcome_d").alias("outcome")).agg(F.sum("n_d").alias("rows"))
        .select(F.lit("demographics").alias("feed"), "outcome", F.col("rows").cast("bigint"))
        .unionByName(
            keys.where(F.col("n_b") > 0).groupBy(F.col("outcome_b").alias("outcome")).agg(F.sum("n_b").alias("rows"))
            .select(F.lit("bureau").alias("feed"), "outcome", F.col("rows").cast("bigint"))
        )
    )
    return _write(counts, f"{root}/counts")
