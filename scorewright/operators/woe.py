"""Weight of evidence (WOE) and information value (IV) per feature and bin.

With ``b``/``g`` the bads and goods in a bin and ``B``/``G`` their totals,
``woe = ln((b/B) / (g/G))`` (0 when ``b`` or ``g`` is 0, so positive is
riskier) and ``iv = sum((b/B - g/G) * woe)``.  A NULL bin is its own group.

All features are scored in one pass: each batch of rows is counted by the bins of each
feature before the shuffle, so no row is repeated for its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def long_bins(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ("label",), suffix: str = "_bin") -> DataFrame:
    """One row per input row and feature: ``(*keep, feature, bin)``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"{f}{suffix}").cast("string").alias("bin")) for f in features])
    return df.select(*keep, F.explode(pairs).alias("_e")).select(*keep, "_e.feature", "_e.bin")


def bin_counts(df: DataFrame, features: Sequence[str], label: str = "label", suffix: str = "_bin") -> DataFrame:
    """``(feature, bin, n, n_bad, n_good)`` over rows with a non-null label."""
    bins = [F.col(f"{f}{suffix}").cast("string").alias(f"_{n}") for n, f in enumerate(features)]
    flags = [(F.col(label) == value).cast("long").alias(name) for value, name in ((1, "n_bad"), (0, "n_good"))]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad, good = batch["n_bad"].to_numpy(), batch["n_good"].to_numpy()
            for n, f in enumerate(features):
                found = batch[f"_{n}"].dictionary_encode(null_encoding="encode")
                at, size = found.indices.to_numpy(), len(found.dictionary)
                sums = [np.bincount(at, w, size).astype(np.int64) for w in (None, bad, good)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f] * size, pa.string()), found.dictionary, *map(pa.array, sums)], ["feature", "bin", "n", "n_bad", "n_good"])

    parts = df.where(F.col(label).isNotNull()).select(*bins, *flags).mapInArrow(counted, "feature string, bin string, n long, n_bad long, n_good long")
    return parts.groupBy("feature", "bin").agg(*[F.sum(c).alias(c) for c in ("n", "n_bad", "n_good")])


def bin_sort_key(numeric: Sequence[str]):
    """Order of bins within a feature: numeric by lower break, text by code point, NULL last."""
    lower = F.regexp_extract(F.col("bin"), r"^\((-?(?:inf|[0-9.eE+]+)),", 1)
    is_num = F.col("feature").isin(*numeric) if numeric else F.lit(False)
    return [
        F.col("bin").isNull().asc(),
        F.when(is_num, lower.try_cast("double")).asc_nulls_last(),
        F.col("bin").asc(),
    ]


def woe_table(df: DataFrame, features: Sequence[str], numeric: Sequence[str], label: str = "label", suffix: str = "_bin") -> DataFrame:
    """Fit WOE on rows with a non-null label.

    Columns: feature, bin, n, n_bad, n_good, pct, woe, iv_part, iv_cum.
    """
    counts = bin_counts(df, features, label, suffix)
    per_feature = Window.partitionBy("feature")
    tot = counts.withColumns(
        {
            "_N": F.sum("n").over(per_feature),
            "_B": F.sum("n_bad").over(per_feature),
            "_G": F.sum("n_good").over(per_feature),
        }
    )
    bad_share = F.col("n_bad") / F.col("_B")
    good_share = F.col("n_good") / F.col("_G")
    woe = F.when((F.col("n_bad") == 0) | (F.col("n_good") == 0), F.lit(0.0)).otherwise(F.ln(bad_share / good_share))
    scored = tot.withColumns(
        {
            "pct": F.col("n") / F.col("_N"),
            "woe": woe,
        }
    ).withColumn(
        "iv_part",
        F.when(F.col("woe") == 0, F.lit(0.0)).otherwise((bad_share - good_share) * F.col("woe")),
    )
    ordered = Window.partitionBy("feature").orderBy(*bin_sort_key(numeric)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return scored.withColumn("iv_cum", F.sum("iv_part").over(ordered)).select(
        "feature", "bin",
        F.col("n").cast("bigint").alias("n"),
        F.col("n_bad").cast("bigint").alias("n_bad"),
        F.col("n_good").cast("bigint").alias("n_good"),
        "pct", "woe", "iv_part", "iv_cum",
    )


def information_value(table: DataFrame) -> DataFrame:
    """Total IV per feature from a WOE table."""
    return table.groupBy("feature").agg(F.sum("iv_part").alias("iv"))


def rank_by_iv(iv: DataFrame) -> DataFrame:
    """Rank features by descending IV, ties by name; the input has one row per feature."""
    w = Window.orderBy(F.desc("iv"), F.asc("feature"))
    return iv.withColumn("rank", F.row_number().over(w).cast("int"))


def woe_encode(
    df: DataFrame, table: DataFrame, numeric: Sequence[str], text: Sequence[str], keep: Sequence[str], suffix: str = "_bin"
) -> DataFrame:
    """``keep``, then each ``<feature>_bin`` replaced by its ``<feature>_woe`` from a fitted table.

    A bin (or a NULL bin) absent from the table gives NULL.  Numeric features have as many
    bins as breaks, so their weights are looked up in place.  Text features have a
    bin per spelling, which grows with the data, so theirs are joined; pass a table that was
    ``written``, so that Catalyst knows its size.
    """
    fitted = table.select("feature", "bin", "woe")
    weights: dict[str, list] = {f: [] for f in numeric}
    for r in fitted.where(F.col("feature").isin(*numeric)).collect():
        weights[r["feature"]].append((r["bin"], r["woe"]))
    carried = list(dict.fromkeys([*keep, *(f"{f}{suffix}" for f in text)]))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {f: (pa.array([b for b, _ in w], pa.string()), pa.array([x for _, x in w], pa.float64())) for f, w in weights.items()}
        for batch in batches:
            found = [woes.take(pc.index_in(batch[f"{f}{suffix}"], value_set=bins)) for f, (bins, woes) in known.items()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), *found], [*carried, *(f"{f}_woe" for f in known)])

    rows = df.select(*carried, *[F.col(f"{f}{suffix}").cast("string").alias(f"{f}{suffix}") for f in numeric])
    schema = T.StructType([rows.schema[c] for c in carried] + [T.StructField(f"{f}_woe", T.DoubleType()) for f in numeric])
    out = rows.mapInArrow(weighed, schema)
    for f in text:
        part = fitted.where(F.col("feature") == f).select(F.col("bin").alias("_b"), F.col("woe").alias(f"{f}_woe"))
        out = out.join(part, F.col(f"{f}{suffix}").eqNullSafe(F.col("_b")), "left").drop("_b")
    names = [c.removesuffix(suffix) for c in df.columns if c.endswith(suffix)]
    return out.select(*keep, *[f"{f}_woe" for f in names if f in numeric or f in text])
