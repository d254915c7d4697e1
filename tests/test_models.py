"""Singular fits and kept models on small tables built here."""

import pytest

from pyspark.sql import functions as F

from scorewright.plans import modelling


def test_a_singular_fit_names_and_drops_the_dependent_term(spark):
    unit = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) / 1000
    df = spark.range(2000).select(unit(1).alias("a"), unit(2).alias("b"), unit(3).alias("u"))
    df = df.withColumn("c", 2 * F.col("a") - F.col("b")).withColumn("label", (F.col("u") < (F.col("a") + F.col("b")) / 2).cast("int"))
    with pytest.warns(UserWarning, match="singular fit: c "):
        steps = modelling.eliminate(df.cache(), ["a", "b", "c"])
    assert [s[:3] for s in steps] == [(0, 3, None), (1, 2, "c")]


def test_kept_models_follow_their_files(spark, tmp_path):
    for name in ("demographics", "bureau", "feature_breaks"):
        spark.range(3).write.parquet(f"{tmp_path}/{name}.parquet")
    built = []
    build = lambda: built.append(1) or len(built)
    assert [modelling._memo(("count", str(tmp_path)), build) for _ in range(2)] == [1, 1]
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/bureau.parquet")
    assert modelling._memo(("count", str(tmp_path)), build) == 2
