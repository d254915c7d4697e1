"""The stream jobs against plain batch results, over files whose rows come in no order of time."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from scorewright.schemas import KEY, LABEL
from scorewright.sources import tables
from scorewright.streaming import streams


def scattered(spark, folder, target):
    """A copy of both feeds as folders of several part files, dealt without regard to time."""
    for name in ("demographics", "bureau"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(5, F.xxhash64(KEY, F.lit(name))).write.parquet(
            f"{target}/{name}.parquet"
        )
    return str(target)


def batch_pairs(spark, folder):
    d, b = tables.demographics(spark, folder).alias("d"), tables.bureau(spark, folder).alias("b")
    near = F.abs(F.unix_micros("d.loaded_at") - F.unix_micros("b.pulled_at")) <= 90 * 86_400_000_000
    same = (F.col(f"d.{KEY}") == F.col(f"b.{KEY}")) & F.col(f"d.{LABEL}").eqNullSafe(F.col(f"b.{LABEL}"))
    return d.join(b, same & near).select(
        f"d.{KEY}", f"d.{LABEL}", "loaded_at", "pulled_at", "age", "income", "dpd30_12m", "utilization"
    )


def test_joins_lose_no_pair_of_scattered_files(spark, sf0001, tmp_path):
    folder = scattered(spark, sf0001, tmp_path)
    pairs = batch_pairs(spark, folder)
    for _ in range(2):  # the second run starts from the saved progress and finds nothing new
        assertDataFrameEqual(streams.stream_feed_join(spark, folder), pairs)
        assertDataFrameEqual(streams.stream_score_applications(spark, folder), streams.score_pairs(streams.latest_pair(pairs)))


def test_scattered_files_give_each_row_and_day_once(spark, sf0001, tmp_path):
    folder = scattered(spark, sf0001, tmp_path)
    for _ in range(2):
        assertDataFrameEqual(streams.stream_bureau_dedup(spark, folder), tables.bureau(spark, folder, clean=False).distinct())
        dated = tables.demographics(spark, folder).where("applied_at IS NOT NULL")
        days = dated.groupBy(F.to_date("applied_at").alias("day")).agg(
            F.count_distinct(KEY).alias("applications"),
            F.count_distinct(F.when(F.col(LABEL) == 1, F.col(KEY))).alias("bads"),
            F.count_distinct(F.when(F.col(LABEL).isNull(), F.col(KEY))).alias("rejects"),
        )
        assertDataFrameEqual(streams.stream_daily_applications(spark, folder), days)


def test_a_day_of_application_is_a_utc_day(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    late = spark.sql(f"SELECT timestamp '2024-03-05 23:30:00Z' AS applied_at, 1L AS {KEY}, 1 AS {LABEL}")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert streams.daily_counts(late).first().day == dt.date(2024, 3, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
