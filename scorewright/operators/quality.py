"""Data-quality aggregates over raw feeds: repeats, nulls, domains and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.operators.order import ordered_rank
from scorewright.operators.quantiles import quantile_columns


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def long_values(df: DataFrame, cols: Sequence[str], cast: str = "string", name: str = "column_name") -> DataFrame:
    """``(column_name, value)``: one row per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias("value")) for c in cols])
    return df.select(F.explode(pairs).alias("_e")).select("_e.*")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``rows`` and ``duplicate_rows`` = rows minus distinct rows (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


def key_repeats(df: DataFrame, key: str) -> DataFrame:
    """``rows, distinct_keys, surplus, repeated_keys`` of one key column."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("surplus"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_keys"),
    )


def later_occurrences(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Rows after the first of each repeated key, numbered by ``occurrence`` (1 = first).

    Only keys that repeat are ranked, and the ranking is a range-partitioned
    row number, so a key holding a large share of the rows is split across tasks.
    """
    reps = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    repeated = df.join(reps, key, "left_semi")
    ranked = ordered_rank(repeated, [F.col(c).asc_nulls_first() for c in order], partition_by=[key], rank_col="occurrence")
    return ranked.where(F.col("occurrence") >= 2)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, position, nulls)`` for every column, in one aggregate."""
    cols = list(cols or df.columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(c).cast("bigint").alias("nulls")) for i, c in enumerate(cols)]
    )
    return row.select(F.explode(stacked).alias("_e")).select("_e.*")


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """min, q1, median, mean, q3, max and nulls per numeric column (exact quantiles)."""
    long = long_values(df, cols, cast="double")
    basic = long.groupBy("column_name").agg(
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("nulls"),
    )
    quart = quantile_columns(long, ["column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return basic.join(quart, "column_name", "left").select(
        "column_name", "min", "q1", "median", "mean", "q3", "max", "nulls"
    )


def strict_and_skip_sums(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: sum that is NULL if any value is NULL, and sum over non-null values."""
    aggs = []
    for c in cols:
        aggs += [
            F.sum(F.col(c).cast("bigint")).alias(f"{c}__s"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__n"),
        ]
    row = df.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.when(F.col(f"{c}__n") == 0, F.col(f"{c}__s")).cast("bigint").alias("sum_strict"),
                F.col(f"{c}__s").cast("bigint").alias("sum_skip"),
            )
            for c in cols
        ]
    )
    return row.select(F.explode(stacked).alias("_e")).select("_e.*")
