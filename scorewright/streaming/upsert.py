"""Current-state tables of the feeds, merged in batches of arrival days.

A feed's rows arrive by UTC day of their arrival time.  A run merges the days that
are new, or have more rows than when they were merged, into a keyed table that keeps,
per application, the row with the latest arrival (ties go to the greater row in table
order).  A run that finds many such days merges up to ``days_per_merge`` at a time.
The merge rule is a maximum, so the final table does not depend on the order of the
days, on how many are merged at a time, or on a stop and restart.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.schemas import KEY
from scorewright.session import output_root
from scorewright.sources import tables
from scorewright.streaming.keyed import KeyedTable, latest_per_key

DAYS_PER_MERGE = 92
#: Stands for the day of rows without an arrival time.
NO_DAY = -(2**31)


def arrival_day(ts_col: str):
    """Whole UTC days from the epoch to a row's arrival."""
    day = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("long")
    return F.coalesce(day, F.lit(NO_DAY).cast("long"))


def merge_by_arrival(
    spark: SparkSession, feed: DataFrame, arrival: str, state_path: str, days_per_merge: int = DAYS_PER_MERGE
) -> DataFrame:
    """Merge the days of ``feed`` that changed, oldest first, into the keyed table at ``state_path``."""
    table = KeyedTable(spark, state_path, latest_per_key(KEY, [arrival], feed.columns))
    dated = feed.withColumn("_day", arrival_day(arrival))
    merged = table.merged()
    counts = {r["_day"]: r["count"] for r in dated.groupBy("_day").count().collect()}
    pending = sorted(day for day, n in counts.items() if merged.get(day) != n)
    for at in range(0, len(pending), days_per_merge):
        days = pending[at : at + days_per_merge]
        table.apply({d: counts[d] for d in days}, dated.where(F.col("_day").isin(days)).drop("_day"))
    out = table.current()
    return out.select(*feed.columns) if out is not None else feed.limit(0)


def _state_path(spark: SparkSession, job: str, folder: str) -> str:
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def application_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current demographics: one row per application, the latest by loaded_at."""
    demo = tables.demographics(spark, folder, clean=False)
    return merge_by_arrival(spark, demo, "loaded_at", _state_path(spark, "application_upsert", folder))


def bureau_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current bureau pulls: one row per application, the latest by pulled_at."""
    bur = tables.bureau(spark, folder, clean=False)
    return merge_by_arrival(spark, bur, "pulled_at", _state_path(spark, "bureau_upsert", folder))
