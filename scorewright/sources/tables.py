"""Parquet feeds read with declared schemas, raw missing-value tokens made null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorewright.functions.columns import null_tokens
from scorewright.schemas import BUREAU_SCHEMA, DEMOGRAPHICS_SCHEMA, FEATURE_BREAKS_SCHEMA

# Raw text that stands for a missing value in the feeds.
NULL_TOKENS = ("NA", "", " ")


def clean_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn the missing-value tokens of every string column into SQL NULL."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df
    return df.withColumns({c: null_tokens(c, tokens) for c in strings})


def read_feed(spark: SparkSession, path: str, schema: T.StructType, clean: bool = True) -> DataFrame:
    """Read one parquet feed with a declared schema (never inferred)."""
    df = spark.read.schema(schema).parquet(path)
    return clean_tokens(df) if clean else df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def demographics(spark: SparkSession, folder: str, clean: bool = True) -> DataFrame:
    return read_feed(spark, table_path(folder, "demographics"), DEMOGRAPHICS_SCHEMA, clean)


def bureau(spark: SparkSession, folder: str, clean: bool = True) -> DataFrame:
    return read_feed(spark, table_path(folder, "bureau"), BUREAU_SCHEMA, clean)


def feature_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, "feature_breaks"), FEATURE_BREAKS_SCHEMA, False)


def load_breaks(spark: SparkSession, folder: str) -> dict[str, list[float]]:
    """The bin breaks per numeric feature; the table is fixed and small."""
    rows = feature_breaks(spark, folder).collect()
    return {r["feature"]: sorted(float(b) for b in r["breaks"]) for r in rows}
