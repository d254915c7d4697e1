"""Scorecard reports and model decisions, checked against pandas or against laws they must keep."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewright.operators import metrics
from scorewright.plans import features, modelling, monitoring
from scorewright.schemas import FEATURES, KEY, LABEL, NUMERIC_FEATURES


def test_stability_index_matches_pandas(spark, sf0001):
    bins = features.feature_bins(spark, sf0001).toPandas()
    times = spark.read.parquet(f"{sf0001}/demographics.parquet").select(KEY, F.unix_micros("applied_at").alias("t")).toPandas()
    rows = bins.merge(times.dropna(), on=KEY)
    rows["month"] = pd.to_datetime(rows["t"], unit="us").dt.to_period("M")
    months = sorted(rows["month"].unique())

    def psi(feature, a, b):
        shares = []
        for m in (a, b):
            of_month = rows.loc[rows["month"] == m, f"{feature}_bin"].fillna("null bin")
            shares.append((of_month.value_counts(), len(of_month)))
        (ca, na), (cb, nb) = shares
        total = 0.0
        for v in set(ca.index) | set(cb.index):
            p, q = ca.get(v, 0.5) / na, cb.get(v, 0.5) / nb
            total += (p - q) * np.log(p / q)
        return total

    got = {(r["feature"], r["month"]): r for r in monitoring.psi_drift(spark, sf0001).collect()}
    assert len(got) == len(FEATURES) * len(months)
    for f in FEATURES:
        for i, m in enumerate(months):
            r = got[f, m.start_time.date()]
            assert r["n"] == (rows["month"] == m).sum()
            assert r["psi_first"] == pytest.approx(psi(f, m, months[0]), abs=1e-9)
            assert (r["psi_previous"] is None) if i == 0 else r["psi_previous"] == pytest.approx(psi(f, m, months[i - 1]), abs=1e-9)


def test_weight_directions(spark):
    # Made-up bins: equal ratios (1/3 and 2/6), a marker bin, a null bin and a bin without bads.
    rows = [
        ("age", "(-inf,20]", 1, 3), ("age", "(20,30]", 2, 6), ("age", "(30,inf]", 3, 6), ("age", None, 9, 1),
        ("utilization", "(-inf,5]", 1, 2), ("utilization", "(5,100]", 1, 4), ("utilization", "(100,199]", 9, 1),
        ("income", "(0,5]", 1, 2), ("income", "(5,6]", 0, 4), ("income", "(6,10]", 2, 2), ("income", "(10,11]", 1, 9),
    ]
    table = spark.createDataFrame(rows, "feature string, bin string, n_bad bigint, n_good bigint")
    got = {r["feature"]: tuple(r)[1:] for r in monitoring.weight_directions(table).collect()}
    assert set(got) == set(NUMERIC_FEATURES)
    assert got["age"] == (3, 1, 0, "rising", True)
    assert got["utilization"] == (2, 0, 1, "falling", True)
    assert got["income"] == (3, 1, 1, "mixed", False)
    assert got["balance"] == (0, 0, 0, "flat", True)


def test_score_reports_agree_with_the_totals(spark, sf0001):
    totals = modelling.scorecard_apply(spark, sf0001).toPandas().set_index(KEY)
    bands = monitoring.score_band_report(spark, sf0001).toPandas().set_index("lower")
    want = totals.assign(lower=(totals["total"] // 20) * 20).groupby("lower", dropna=False)
    assert bands["applications"].sort_index().tolist() == want.size().tolist()
    assert bands["accepted"].sort_index().tolist() == want[LABEL].count().tolist()
    assert bands["bads"].sort_index().tolist() == want[LABEL].sum().tolist()

    lost = monitoring.score_reasons(spark, sf0001).toPandas()
    scored = totals["total"].dropna()
    best = scored.add(lost.groupby(KEY)["points_lost"].sum(), fill_value=0)
    card = modelling.scorecard_table(spark, sf0001).toPandas()
    assert set(best) == {card.groupby("feature")["points"].max().sum()}
    ordered = lost.sort_values([KEY, "points_lost", "feature"], ascending=[True, False, True])
    assert (ordered["reason"] == ordered.groupby(KEY).cumcount() + 1).all()

    parity = monitoring.approval_parity(spark, sf0001).toPandas()
    sums = parity.groupby("attribute")[["applications", "approved"]].sum()
    assert len(sums) == 3 and (sums["applications"] == len(scored)).all() and sums["approved"].nunique() == 1
    assert (parity.sort_values("applications").groupby("attribute")["ratio"].last() == 1).all()


def test_auc_and_ks_by_group_match_the_whole_table_versions(spark):
    unit = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(50)) / 50
    df = spark.range(900).select((F.col("id") % 3).alias("g"), unit(1).alias("p"), (unit(2) < unit(1)).cast("int").alias("y"))
    df = df.unionByName(spark.createDataFrame([(7, 0.5, 1), (8, None, 0)], "g long, p double, y int"))
    got = {r["g"]: r for r in metrics.auc_and_ks_by(df, "g", "y", "p").collect()}
    assert set(got) == {0, 1, 2}
    for g, r in got.items():
        part = df.where(F.col("g") == g)
        assert r["auc"] == pytest.approx(metrics.auc(part, "y", "p").first()["auc"])
        assert r["ks"] == pytest.approx(metrics.ks_statistic(metrics.roc_curve(part, "y", "p")).first()["ks"])
