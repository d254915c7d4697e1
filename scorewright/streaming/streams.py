"""Structured Streaming jobs over the feeds.

Each feed is read as a file stream from its folder (only the feed's own files,
by name).  A run takes all files that are new since the last one in one trigger, so
their order and number don't matter, also where a watermark drops old state.  Every
query keeps a checkpoint, so a stopped query resumes without losing or
repeating rows; results go to file sinks (or keyed tables) and are read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.functions.scoring import decision, points, standin_probability
from scorewright.schemas import BUREAU_SCHEMA, DEMOGRAPHICS_SCHEMA, KEY, LABEL
from scorewright.session import output_root
from scorewright.sources.tables import clean_tokens
from scorewright.streaming.keyed import KeyedTable

JOIN_WINDOW_DAYS = 90
WATERMARK = "1 day"
POINTS_CUTOFF = 400.0
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The files of feed ``name`` in ``folder`` as a stream."""
    return spark.readStream.schema(schema).parquet(f"{folder}/{name}*.parquet")  # one file, or a folder of part files


def _paths(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    root = f"{output_root(spark)}/{job}/{tag}"
    return f"{root}/checkpoint", f"{root}/sink"


def _use_rocksdb(spark: SparkSession) -> None:
    """Large streaming state lives in RocksDB rather than the executor heap, unless configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, STATE_STORE)
        except Exception:
            pass


def _run_to_end(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Pass each distinct row on once; copies are dropped however late they come."""
    return stream.dropDuplicates()


def stream_bureau_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The bureau feed as a stream with exact copies dropped; distinct rows land in a sink."""
    _use_rocksdb(spark)
    ckpt, sink = _paths(spark, "stream_bureau_dedup", folder)
    q = (
        distinct_rows(feed_stream(spark, folder, "bureau", BUREAU_SCHEMA))
        .writeStream.format("parquet").option("checkpointLocation", ckpt).option("path", sink)
        .outputMode("append").start()
    )
    _run_to_end(q)
    return spark.read.schema(BUREAU_SCHEMA).parquet(sink)


def daily_counts(stream: DataFrame) -> DataFrame:
    """Distinct applications, bads and rejects per UTC day of application.

    Each row becomes (day, key, kind) tokens, deduplicated in state, then
    counted, so repeats and resubmissions count once and late rows still count.
    """
    kinds = F.array(
        F.lit("application"),
        F.when(F.col(LABEL) == 1, F.lit("bad")),
        F.when(F.col(LABEL).isNull(), F.lit("reject")),
    )
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("applied_at") / 86_400_000_000).cast("int"))
    tokens = stream.where(F.col("applied_at").isNotNull()).select(
        utc_day.alias("day"), KEY, F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind")
    )
    once = tokens.dropDuplicates(["day", KEY, "kind"])
    return once.groupBy("day").agg(
        F.count_if(F.col("kind") == "application").cast("bigint").alias("applications"),
        F.count_if(F.col("kind") == "bad").cast("bigint").alias("bads"),
        F.count_if(F.col("kind") == "reject").cast("bigint").alias("rejects"),
    )


def stream_daily_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of applications per day of application, late rows included."""
    _use_rocksdb(spark)
    ckpt, sink = _paths(spark, "stream_daily_applications", folder)
    demo = clean_tokens(feed_stream(spark, folder, "demographics", DEMOGRAPHICS_SCHEMA))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = daily_counts(demo).writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", ckpt).start()
    _run_to_end(q)
    return spark.read.parquet(sink).select("day", "applications", "bads", "rejects")


def feed_pairs(demo: DataFrame, bur: DataFrame) -> DataFrame:
    """Stream-stream join: same key, labels equal or both NULL, pulled within 90 days of loading.

    The time bound lets both sides' state be dropped once the watermarks pass it.  A watermark
    moves after a trigger, so only rows that come in a later run than rows more than ``WATERMARK``
    younger are too late.
    """
    d = demo.withWatermark("loaded_at", WATERMARK).select(
        F.col(KEY).alias("d_key"), F.col(LABEL).alias("d_label"), "loaded_at", "age", "income"
    )
    b = bur.withWatermark("pulled_at", WATERMARK).select(
        F.col(KEY).alias("b_key"), F.col(LABEL).alias("b_label"), "pulled_at", "dpd30_12m", "utilization"
    )
    window = F.expr(f"INTERVAL {JOIN_WINDOW_DAYS} DAYS")
    cond = (
        (F.col("d_key") == F.col("b_key"))
        & F.col("d_label").eqNullSafe(F.col("b_label"))
        & (F.col("pulled_at") >= F.col("loaded_at") - window)
        & (F.col("pulled_at") <= F.col("loaded_at") + window)
    )
    return d.join(b, cond, "inner").select(
        F.col("d_key").alias(KEY), F.col("d_label").alias(LABEL), "loaded_at", "pulled_at", "age", "income", "dpd30_12m", "utilization"
    )


def _pair_streams(spark: SparkSession, folder: str) -> DataFrame:
    demo = clean_tokens(feed_stream(spark, folder, "demographics", DEMOGRAPHICS_SCHEMA))
    bur = feed_stream(spark, folder, "bureau", BUREAU_SCHEMA)
    return feed_pairs(demo, bur)


def stream_feed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Application forms matched to their bureau pulls as two streams."""
    _use_rocksdb(spark)
    ckpt, sink = _paths(spark, "stream_feed_join", folder)
    q = (
        _pair_streams(spark, folder).writeStream.format("parquet").option("checkpointLocation", ckpt)
        .option("path", sink).outputMode("append").start()
    )
    _run_to_end(q)
    return spark.read.parquet(sink)


PAIR_COLUMNS = [KEY, LABEL, "loaded_at", "pulled_at", "age", "income", "dpd30_12m", "utilization"]


def latest_pair(df: DataFrame) -> DataFrame:
    """Per key: latest loaded_at, then latest pulled_at, then smallest (age, income, dpd30_12m, utilization)."""
    rank = F.struct(
        (-F.unix_micros("loaded_at")).alias("a"), (-F.unix_micros("pulled_at")).alias("b"),
        F.col("age").alias("c"), F.col("income").alias("d"), F.col("dpd30_12m").alias("e"), F.col("utilization").alias("f"),
    )
    best = df.groupBy(KEY).agg(F.min_by(F.struct(*[F.col(c) for c in PAIR_COLUMNS if c != KEY]), rank).alias("_p"))
    return best.select(KEY, *[F.col(f"_p.{c}").alias(c) for c in PAIR_COLUMNS if c != KEY])


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Stand-in score on raw values (negative income as 0, missing utilization as 199)."""
    income = F.when(F.col("income") < 0, F.lit(0.0)).otherwise(F.col("income"))
    util = F.coalesce(F.col("utilization"), F.lit(199))
    p = standin_probability(F.col("dpd30_12m"), util, income)
    scored = pairs.select(KEY, LABEL, p.alias("p_bad")).withColumn("score", points("p_bad"))
    return scored.withColumn(
        "decision", F.when(F.col("p_bad").isNull(), F.lit(None).cast("string")).otherwise(decision("score", POINTS_CUTOFF))
    )


def stream_score_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Score each application once both its form and a bureau pull have arrived.

    Every micro-batch of new pairs is merged into a keyed table that keeps the
    latest pair per application, so a later pair replaces an earlier result.
    """
    _use_rocksdb(spark)
    ckpt, sink = _paths(spark, "stream_score_applications", folder)
    table = KeyedTable(spark, sink, latest_pair)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in table.merged():
            table.apply({batch_id: 0}, batch.select(*PAIR_COLUMNS))

    q = _pair_streams(spark, folder).writeStream.foreachBatch(merge).option("checkpointLocation", ckpt).start()
    _run_to_end(q)
    current = table.current()
    if current is None:
        return spark.createDataFrame([], "application_id bigint, label int, p_bad double, score double, decision string")
    return score_pairs(current)
