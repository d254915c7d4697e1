"""Seeded splits: exact counts per class, lowest hashes first, without moving the rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scorewright.operators import sampling, woe
from scorewright.session import written


def _expected(rows, share=0.7):
    """Training keys of each class: those with the lowest hashes."""
    out = {}
    for label in {r["label"] for r in rows}:
        own = sorted((r["h"], r["k"] is not None, r["k"] or 0) for r in rows if r["label"] == label)
        out[label] = sorted(k for _, _, k in own[: math.ceil(len(own) * round(share * 10) / 10)])
    return out


# Without copies; one key with a third of all rows, which the split parts; rows without a key.
@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 7L, id)", "if(id % 5 = 0, NULL, id)"])
def test_each_class_has_its_lowest_hashes_in_training(spark, key):
    df = written(spark.range(3001).select(F.expr(key).alias("k"), F.expr("if(id % 11 = 0, NULL, int(id % 4 = 0))").alias("label")))
    expected = _expected(df.withColumn("h", F.xxhash64(F.lit(5), "k")).collect())
    split = sampling.stratified_split(df, "k", "label", 5).collect()
    assert len(split) == 3001
    for label, keys in expected.items():
        assert sorted(r["k"] or 0 for r in split if r["label"] == label and r["split"] == "train") == keys


def test_a_split_does_not_move_the_rows(spark):
    df = written(spark.range(1000).select("id", (F.col("id") % 2).cast("int").alias("label")))
    for split in (sampling.stratified_split(df, "id", "label", 5), sampling.random_split(df, "id", 5)):
        plan = split._jdf.queryExecution().executedPlan().toString()
        assert "partitioning(" not in plan and "Window" not in plan


def test_weights_of_null_and_unknown_bins(spark):
    rows = [("(0,1]", "a", 1), ("(0,1]", "b", 0), (None, "a", 0), (None, None, 1), (None, None, 1), ("(1,2]", None, None)]
    bins = spark.createDataFrame(rows, "x_bin string, t_bin string, label int")
    table = written(woe.woe_table(bins, ["x", "t"], ["x"]))
    counts = {(r["feature"], r["bin"]): (r["n"], r["n_bad"], r["n_good"]) for r in table.collect()}
    assert counts == {("x", "(0,1]"): (2, 1, 1), ("x", None): (3, 2, 1), ("t", "a"): (2, 1, 1), ("t", "b"): (1, 0, 1), ("t", None): (2, 2, 0)}
    found = woe.woe_encode(bins, table, ["x"], ["t"], ["label"]).where("label IS NULL").first()
    assert found["x_woe"] is None and found["t_woe"] == 0
