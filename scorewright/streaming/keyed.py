"""A keyed table maintained by merging batches, with a commit log for exactly-once merges.

Each merge writes a new version folder and then logs the version's number, with the
days it merged and their row counts.  The highest logged number is the current
version, in whatever order the days came.  A merge interrupted before its log entry
is written again on the next run, so merges survive a stop and restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyedTable:
    """Versioned table under ``path``, one row per key after each merge."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge_rows = merge

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/_log")
        except AnalysisException:
            return None

    def merged(self) -> dict[int, int]:
        """Days merged so far, with the rows each had when it was last merged."""
        log = self._log()
        if log is None:
            return {}
        last = log.groupBy("day").agg(F.max_by("rows", "version").alias("rows"))
        return {r["day"]: r["rows"] for r in last.collect()}

    def version(self) -> int:
        """Number of the current version; 0 before the first merge."""
        log = self._log()
        return 0 if log is None else log.agg(F.max("version")).first()[0]

    def current(self) -> DataFrame | None:
        last = self.version()
        return self.spark.read.parquet(f"{self.path}/v={last}") if last else None

    def apply(self, days: dict[int, int], rows: DataFrame) -> None:
        """Merge ``rows``, which are all rows of ``days``; merging a row again changes nothing."""
        last, cur = self.version(), self.current()
        both = rows if cur is None else cur.unionByName(rows.select(*cur.columns))
        self.merge_rows(both).write.mode("overwrite").parquet(f"{self.path}/v={last + 1}")
        entries = [(last + 1, day, n) for day, n in days.items()]
        entries = self.spark.createDataFrame(entries, "version long, day long, rows long")
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/_log")


def latest_per_key(key: str, order: Sequence[str], columns: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Keep, per key, the greatest row by ``order`` then the remaining columns (NULL lowest).

    A max over a struct is a partial aggregate, so a key with many rows is
    reduced on each task before the shuffle.
    """
    rest = [c for c in columns if c != key and c not in order]

    def pick(df: DataFrame) -> DataFrame:
        best = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_m"))
        return best.select(key, *[F.col(f"_m.{c}").alias(c) for c in [*order, *rest]]).select(*columns)

    return pick
