"""Headed CSV feeds: declared-schema reads, safe casts, header normalisation, writes.

Fields are read as text first, so that the missing-value tokens (``NA``, empty,
one space) become NULL in every column and unparseable text becomes NULL
instead of failing the job; only then are the declared types applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.sources.tables import NULL_TOKENS


NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )


def safe_cast(c, dtype: T.DataType) -> Column:
    """Cast text to ``dtype``; surrounding spaces are allowed, anything else gives NULL.

    Non-finite doubles only arise from overflowing text here, so they become NULL too.
    Text such as ``12d``, which Spark would read as a double, isn't a number.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, T.StringType):
        return col
    text = F.trim(col)
    out = text.try_cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        out = F.when(~text.rlike(NUMBER) | F.isnan(out) | (F.abs(out) == F.lit(float("inf"))), F.lit(None).cast(dtype)).otherwise(out)
    return out


def cast_text_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Apply declared types to text columns of the same names."""
    return df.select(*[safe_cast(f.name, f.dataType).alias(f.name) for f in schema.fields])


def read_headed_csv(
    spark: SparkSession, path: str, schema: T.StructType, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Read a headed CSV folder or file with declared types (never inferred)."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = _reader(spark).schema(text_schema).csv(path)
    cleaned = raw.select(
        *[F.when(F.col(f.name).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(f.name)).alias(f.name) for f in schema.fields]
    )
    return cast_text_columns(cleaned, schema)


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder without row numbers; replaces earlier output at ``path``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def safe_name(title: Column) -> Column:
    """Lower case, runs of other characters as one underscore, trimmed, never empty or numeric-led."""
    s = F.regexp_replace(F.lower(F.coalesce(title, F.lit(""))), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    s = F.when(s == "", F.lit("col")).otherwise(s)
    return F.when(s.rlike("^[0-9]"), F.concat(F.lit("c_"), s)).otherwise(s)


def header_names(spark: SparkSession, path: str) -> DataFrame:
    """``(position, title, name)`` for the header line of a CSV file.

    Repeated names get ``_2``, ``_3`` ... in column order, leaving out names that other titles have.
    """
    first = (
        spark.read.option("header", False).option("multiLine", True).option("escape", '"').csv(path).limit(1)
    )
    cols = first.columns
    titles = F.array(*[F.col(c) for c in cols])
    long = first.select(F.posexplode(titles).alias("i", "title")).select(
        (F.col("i") + 1).cast("int").alias("position"), "title"
    )
    rows = long.select("position", "title", safe_name(F.col("title")).alias("name")).orderBy("position").collect()
    taken, named = {r["name"] for r in rows}, []
    seen: set[str] = set()
    for position, title, base in rows:
        name, k = base, 1
        while name in seen or (k > 1 and name in taken):
            k += 1
            name = f"{base}_{k}"
        seen.add(name)
        named.append((position, title, name))
    return spark.createDataFrame(named, "position int, title string, name string")
