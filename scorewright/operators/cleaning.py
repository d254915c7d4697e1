"""Key checks and repairs: repeated keys, floors, and fills by mode, median or marker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.functions.columns import clamp_floor


def repeated_keys(df: DataFrame, key: str = "application_id") -> DataFrame:
    """Keys that occur more than once, with their row counts.

    A partial (map-side) count per key keeps a hot key from landing on one task.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def drop_repeated_keys(df: DataFrame, key: str = "application_id") -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, removed): every row of a repeated key is removed, the first too.

    The kept rows come from one aggregate, which reads the table once and shrinks a
    hot key to one row per task before the shuffle. Rows without a key are removed
    if there are several.
    """
    # The largest value of a single row is its own; that takes less state than any_value.
    others = [F.max(c).alias(c) for c in df.columns if c != key]
    single = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *others).where(F.col("_rows") == 1)
    reps = repeated_keys(df, key).select(key)
    return single.select(*df.columns), df.join(reps, df[key].eqNullSafe(reps[key]), "left_semi")


def floor_values(df: DataFrame, floors: dict[str, object]) -> DataFrame:
    """Raise values below each column's floor to the floor; NULL stays NULL."""
    return df.withColumns({c: clamp_floor(c, lo) for c, lo in floors.items()})


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column (ties: smallest in code-point order) and nulls."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("e")
    ).select("e.*")
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    # Ties on the count go to the smallest value, so take min(v) among the top counts.
    top = counts.where(F.col("v").isNotNull()).groupBy("column_name").agg(F.max("n").alias("top"))
    mode = (
        counts.join(top, "column_name")
        .where(F.col("n") == F.col("top"))
        .groupBy("column_name")
        .agg(F.min("v").alias("mode"))
    )
    nulls = counts.where(F.col("v").isNull()).select("column_name", F.col("n").alias("filled"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(mode, "column_name", "left")
        .join(nulls, "column_name", "left")
        .select("column_name", "mode", F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"))
    )


def median_subquery(df: DataFrame, col: str) -> Column:
    """Exact median of a column as a scalar subquery.

    Nothing runs while the plan is built; the
    subquery is a single partial-then-final aggregate executed with the query.
    """
    return df.agg(F.median(F.col(col).cast("double"))).scalar()


def fill_values(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Fill nulls of each column with a value or a scalar column; other values unchanged."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), v if isinstance(v, Column) else F.lit(v)) for c, v in fills.items()}
    )
