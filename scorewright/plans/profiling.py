"""Data-quality and cleaning queries over the raw feeds.

Each public function takes ``(spark, folder)`` where ``folder`` holds the feeds,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewright.functions.columns import clamp_floor
from scorewright.operators import cleaning, quality
from scorewright.operators.quantiles import exact_quantiles
from scorewright.plans import base
from scorewright.schemas import BUREAU_FILLS, KEY, LABEL, TEXT_FEATURES
from scorewright.session import output_root
from scorewright.sources import tables


def _feeds(spark: SparkSession, folder: str, clean: bool = True) -> dict[str, DataFrame]:
    return {
        "demographics": tables.demographics(spark, folder, clean),
        "bureau": tables.bureau(spark, folder, clean),
    }


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that repeat an earlier row in every column, per raw feed."""
    parts = [
        quality.duplicate_rows(df).select(F.lit(name).alias("table_name"), "rows", "duplicate_rows")
        for name, df in _feeds(spark, folder).items()
    ]
    return parts[0].unionByName(parts[1])


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus occurrences of the application key per raw feed."""
    parts = [
        quality.key_repeats(df, KEY).select(F.lit(name).alias("table_name"), "*")
        for name, df in _feeds(spark, folder).items()
    ]
    return parts[0].unionByName(parts[1])


def distinct_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-insensitive distinct count of each text column, NULL counted as a value."""
    demo = tables.demographics(spark, folder)
    long = quality.long_values(demo, quality.string_columns(demo))
    return long.groupBy("column_name").agg(
        (F.count_distinct(F.lower("value")) + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("distinct_values")
    )


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Second and later rows of every repeated key in the bureau feed."""
    bur = tables.bureau(spark, folder)
    order = ["pulled_at"] + [c for c in bur.columns if c not in (KEY, "pulled_at")]
    out = quality.later_occurrences(bur, KEY, order)
    return out.select(*bur.columns, F.col("occurrence").cast("int"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column, a has-null flag and the table total, for both feeds."""
    parts = []
    for name, df in _feeds(spark, folder).items():
        nc = quality.null_counts(df).withColumn("table_nulls", F.sum("nulls").over(Window.partitionBy(F.lit(0))))
        parts.append(
            nc.select(
                F.lit(name).alias("table_name"), "column_name", "nulls",
                (F.col("nulls") > 0).alias("has_null"), F.col("table_nulls").cast("bigint"),
            )
        )
    return parts[0].unionByName(parts[1])


def select_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each feed (repeated keys removed) that hold at least one null."""
    demo, bur = base.unique_feeds(spark, folder)
    parts = [
        quality.null_counts(df).where(F.col("nulls") > 0).select(F.lit(name).alias("table_name"), "column_name", "nulls")
        for name, df in (("demographics", demo), ("bureau", bur))
    ]
    return parts[0].unionByName(parts[1])


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Value domain of the demographic text columns, NULL included, with row counts."""
    demo = tables.demographics(spark, folder)
    long = quality.long_values(demo, quality.string_columns(demo))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Min, quartiles, mean, max and nulls of every numeric column of both feeds."""
    parts = []
    for name, df in _feeds(spark, folder).items():
        summ = quality.numeric_summary(df, quality.numeric_columns(df))
        parts.append(summ.select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def quantile_grid(spark: SparkSession, folder: str) -> DataFrame:
    """1,001 exact quantiles of age, income and months_in_company."""
    demo = tables.demographics(spark, folder)
    long = quality.long_values(demo, ["age", "income", "months_in_company"], cast="double")
    probs = [i / 1000 for i in range(1001)]
    q = exact_quantiles(long, ["column_name"], "value", probs)
    return q.select("column_name", "p", F.col("q").alias("value"))


def approx_quantile_grid(spark: SparkSession, folder: str) -> DataFrame:
    """1,001 approximate quantiles of raw balance and utilization (rank error 1e-4 N)."""
    bur = tables.bureau(spark, folder)
    long = quality.long_values(bur, ["balance", "utilization"], cast="double")
    probs = [i / 1000 for i in range(1001)]
    grid = long.groupBy("column_name").agg(F.percentile_approx("value", probs, 10000).alias("qs"))
    return grid.select(
        "column_name",
        F.posexplode("qs").alias("i", "value"),
    ).select("column_name", (F.col("i") / F.lit(1000.0)).alias("p"), F.col("value").cast("double"))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct keys per feed (about 1% error)."""
    parts = [
        df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.approx_count_distinct(KEY, 0.01).cast("bigint").alias("approx_keys"),
        ).select(F.lit(name).alias("feed"), "rows", "approx_keys")
        for name, df in _feeds(spark, folder).items()
    ]
    return parts[0].unionByName(parts[1])


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, and each column's position, type, non-null count and an example value."""
    frames = dict(_feeds(spark, folder, clean=False))
    frames["feature_breaks"] = tables.feature_breaks(spark, folder)
    parts = []
    for name, df in frames.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs += [F.count(c).alias(f"_nn{i}"), F.first(F.col(c), ignorenulls=True).cast("string").alias(f"_ex{i}")]
        row = df.agg(*aggs)
        stacked = F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                    F.col(f"_nn{i}").cast("bigint").alias("non_null"),
                    F.col(f"_ex{i}").alias("example"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
        parts.append(
            row.select(F.col("_rows").cast("bigint").alias("rows"), F.explode(stacked).alias("_e")).select(
                F.lit(name).alias("table_name"), "_e.position", "_e.column_name", "_e.data_type", "rows", "_e.non_null", "_e.example"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def columns_identical(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the two feeds' labels agree on every application joined by key alone."""
    joined = join_reconcile(spark, folder)
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("joined"),
        F.count_if(~F.col("agree")).cast("bigint").alias("differing"),
    ).withColumn("identical", F.col("differing") == 0)


def column_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Strict and null-skipping totals of the bureau's integer columns."""
    bur = tables.bureau(spark, folder)
    cols = [c for c in quality.numeric_columns(bur) if c != KEY]
    return quality.strict_and_skip_sums(bur, cols)


def drop_duplicated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau rows whose key occurs exactly once; the removed rows go to a quarantine."""
    kept, removed = cleaning.drop_repeated_keys(tables.bureau(spark, folder), KEY)
    write_quarantine(removed, f"{output_root(spark)}/drop_duplicated_keys")
    return kept


def write_quarantine(removed: DataFrame, path: str) -> int:
    """Write removed rows (with the reason) and their count; replaces earlier output."""
    flagged = removed.withColumn("reason", F.lit("repeated_key"))
    flagged.write.mode("overwrite").parquet(f"{path}/quarantine")
    n = removed.sparkSession.read.parquet(f"{path}/quarantine").count()
    removed.sparkSession.createDataFrame([(n,)], "rows bigint").write.mode("overwrite").json(f"{path}/quarantine_count")
    return n


def clamp_floor_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ages below 18 raised to 18 and negative incomes to 0, nulls kept."""
    demo = tables.demographics(spark, folder)
    return demo.select(KEY, clamp_floor("age", 18).alias("age"), clamp_floor("income", 0.0).alias("income"))


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of each demographic text column and the nulls it fills."""
    demo, _ = base.unique_feeds(spark, folder)
    return cleaning.column_modes(demo, TEXT_FEATURES)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Medians of dependents and of 6-month trades, and the nulls they fill."""
    demo, bur = base.unique_feeds(spark, folder)
    parts = []
    for df, col in ((demo, "dependents"), (bur, "trades_6m")):
        med = exact_quantiles(df.select(F.lit(col).alias("column_name"), F.col(col)), ["column_name"], col, [0.5])
        nulls = df.agg(F.count_if(F.col(col).isNull()).cast("bigint").alias("filled")).select(
            F.lit(col).alias("column_name"), "filled"
        )
        parts.append(nulls.join(med, "column_name", "left").select("column_name", F.col("q").alias("median"), "filled"))
    return parts[0].unionByName(parts[1])


def impute_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Bureau nulls filled with fixed markers (utilization 199, home_loan 99, balance 0)."""
    _, bur = base.unique_feeds(spark, folder)
    return cleaning.fill_values(bur, BUREAU_FILLS).select(KEY, "utilization", "home_loan", "balance")


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Population of each application: 'reject' for a null label, else 'accepted'."""
    ab = base.application_base(spark, folder)
    return ab.select(KEY, LABEL, population(F.col(LABEL)).alias("population"))


def population(label) -> F.Column:
    return F.when(label.isNull(), F.lit("reject")).otherwise(F.lit("accepted"))


def join_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Join of the feeds on key and label, NULL matching NULL, with both arrival times."""
    demo, bur = base.unique_feeds(spark, folder)
    joined = base.join_on_key_and_label(demo, bur, ["loaded_at"], ["pulled_at"])
    return joined.select(KEY, LABEL, "loaded_at", "pulled_at")


def join_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Join of the feeds on key alone, with both labels and whether they agree."""
    demo, bur = base.unique_feeds(spark, folder)
    d = demo.select(KEY, F.col(LABEL).alias("label_demographics"))
    b = bur.select(KEY, F.col(LABEL).alias("label_bureau"))
    j = d.join(b, KEY, "inner")
    return j.select(
        KEY, "label_demographics", "label_bureau",
        F.col("label_demographics").eqNullSafe(F.col("label_bureau")).alias("agree"),
        F.col("label_bureau").alias(LABEL),
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The six rows of the clean base with the smallest application key."""
    ab = base.application_base(spark, folder)
    return ab.select(KEY, "age", "income", "dpd30_12m", "utilization", "balance", LABEL).orderBy(KEY).limit(6)
