"""Upserts over several runs, casts and header names, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.sources import csv
from scorewright.streaming.keyed import KeyedTable
from scorewright.streaming.upsert import merge_by_arrival


def test_later_late_and_grown_days_are_merged(spark, tmp_path, monkeypatch):
    day = lambda n: dt.datetime(2024, 1, 1 + n, 12)
    rows = [(1, day(3), 1), (2, day(4), 1), (1, day(5), 2), (3, day(0), 1), (4, day(4), 5), (2, day(1), 9), (5, None, 1)]
    frame = lambda k: spark.createDataFrame(rows[:k], "application_id long, at timestamp, v int")
    state = lambda name: f"{tmp_path}/{name}"
    for k in (2, 3, 4, 4, 5, 6):
        merge_by_arrival(spark, frame(k), "at", state("runs"), 1)
    apply = KeyedTable.apply
    with monkeypatch.context() as patch:  # a stop before the last merge
        patch.setattr(KeyedTable, "apply", lambda *a: None)
        merge_by_arrival(spark, frame(7), "at", state("runs"), 1)
    assert KeyedTable.apply is apply
    got = {tuple(r) for r in merge_by_arrival(spark, frame(7), "at", state("runs"), 1).collect()}
    once = {tuple(r) for r in merge_by_arrival(spark, frame(7), "at", state("once"), 92).collect()}
    assert got == once == {(1, day(5), 2), (2, day(4), 1), (3, day(0), 1), (4, day(4), 5), (5, None, 1)}


def test_only_numbers_become_doubles(spark):
    texts = ["12d", "12f", " 1.5 ", "-.5e3", "1.", "x", "", "1e999", "NaN", None]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    got = [r.v for r in rows.select("n", csv.safe_cast(F.col("t"), T.DoubleType()).alias("v")).orderBy("n").collect()]
    assert got == [None, None, 1.5, -500.0, 1.0, None, None, None, None, None]


def test_header_names_are_unique(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text("a,a,a_2,,A b,9\n1,2,3,4,5,6\n")
    got = [r.name for r in csv.header_names(spark, str(path)).orderBy("position").collect()]
    assert got == ["a", "a_3", "a_2", "col", "a_b", "c_9"]
