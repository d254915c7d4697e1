"""Seeded splits and class rebalancing (SMOTE over-sampling, under-sampling with replacement).

Randomness comes from hashing the seed with the key, never from ``rand()``, so
a split or a draw depends only on the seed and the data, not on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.operators.neighbours import nearest_rows
from scorewright.operators.order import ordered_rank

MAX_NEIGHBOURS = 5
# Hashes are counted by so many leading bits; only those of one such part a group reach the driver.
HASH_PART_BITS = 13


def unit_hash(seed: int, *cols) -> Column:
    """A uniform value in [0, 1) from the seed and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def random_split(df: DataFrame, key: str, seed: int, train_share: float = 0.7, out: str = "split") -> DataFrame:
    """Exactly floor(share * N) rows marked 'train' (those with the lowest hashes), the rest 'test'."""
    share = Fraction(str(train_share))
    return _split(df, key, F.lit(0), seed, lambda n: n * share.numerator // share.denominator, out)


def stratified_split(df: DataFrame, key: str, label: str, seed: int, train_share: float = 0.7, out: str = "split") -> DataFrame:
    """ceil(share * N_c) rows of each class marked 'train' (those with the lowest hashes), the rest 'test'."""
    share = Fraction(str(train_share))
    return _split(df, key, F.col(label), seed, lambda n: -(-n * share.numerator // share.denominator), out)


def _split(df: DataFrame, key: str, group: Column, seed: int, train_rows: Callable[[int], int], out: str) -> DataFrame:
    """``train_rows(n)`` of the n rows of each group marked 'train', lowest hash of the key first.

    The last training row of each group is found by counting hashes, so that the rows themselves
    are neither sorted nor moved. ``df`` is read three times: pass a table that was ``written``.
    """
    spark, place = df.sparkSession, F.xxhash64(F.lit(int(seed)), F.col(key))
    keys = df.select(group.alias("_group"), place.alias("_hash"), F.col(key).alias("_key"))
    keys = keys.withColumn("_part", F.shiftright("_hash", 64 - HASH_PART_BITS))
    parts: dict = {}
    for r in keys.groupBy("_group", "_part").count().collect():
        parts.setdefault(r["_group"], []).append((r["_part"], r["count"]))
    last = {}  # by group: the part that holds its last training row, and that row's place there
    for g, counts in parts.items():
        left = train_rows(sum(n for _, n in counts))
        for part, n in sorted(counts):
            if 0 < left <= n:
                last[g] = part, left
            left -= n
    types = {f.name: f.dataType.simpleString() for f in keys.schema}
    wanted = spark.createDataFrame([(g, part) for g, (part, _) in last.items()], f"_g {types['_group']}, _p {types['_part']}")
    near = keys.join(F.broadcast(wanted), F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")), "left_semi")
    rows: dict = {}
    for r in near.groupBy("_group", "_hash", "_key").count().collect():
        rows.setdefault(r["_group"], []).append((r["_hash"], r["_key"] is not None, r["_key"], r["count"]))
    ends = []
    for g, (_, left) in last.items():
        for h, _, k, n in sorted(rows[g]):
            if 0 < left < n:  # rows with the same key on both sides
                return _split_by_rank(df, key, group, seed, train_rows, out)
            if left == n:
                ends.append((g, h, k))
            left -= n
    ends = spark.createDataFrame(ends, f"_g {types['_group']}, _h long, _k {types['_key']}")
    before = (place < F.col("_h")) | ((place == F.col("_h")) & F.coalesce(F.col(key) <= F.col("_k"), F.col(key).isNull()))
    joined = df.join(F.broadcast(ends), group.eqNullSafe(F.col("_g")), "left")
    return joined.withColumn(out, F.when(before, "train").otherwise("test")).drop("_g", "_h", "_k")


def _split_by_rank(df: DataFrame, key: str, group: Column, seed: int, train_rows: Callable[[int], int], out: str) -> DataFrame:
    """The same split by sorting all rows, which can also part rows with the same key."""
    df = df.withColumn("_group", group)
    sizes = [(r["_group"], train_rows(r["count"])) for r in df.groupBy("_group").count().collect()]
    sizes = df.sparkSession.createDataFrame(sizes, f"_g {df.schema['_group'].dataType.simpleString()}, _size long")
    order = [F.xxhash64(F.lit(int(seed)), F.col(key)).asc(), F.col(key).asc()]
    ranked = ordered_rank(df, order, partition_by=["_group"], rank_col="_r")
    joined = ranked.join(F.broadcast(sizes), F.col("_group").eqNullSafe(F.col("_g")))
    return joined.withColumn(out, F.when(F.col("_r") <= F.col("_size"), "train").otherwise("test")).drop("_r", "_size", "_g", "_group")


def smote(
    minority: DataFrame, key: str, features: Sequence[str], per_row: int = 3, k: int = MAX_NEIGHBOURS, seed: int = 1
) -> DataFrame:
    """``per_row`` synthetic rows per minority row: x + u (n - x), n one of x's k nearest rows.

    Output: parent_id, neighbour_id and the features.  A row without any other row gets none.
    """
    found = nearest_rows(minority, key, features, k).where(F.size("neighbours") > 0)
    draws = found.select(
        F.col(key).alias("parent_id"), "vec", "neighbours", F.explode(F.sequence(F.lit(0), F.lit(per_row - 1))).alias("_s")
    )
    pick = F.floor(unit_hash(seed, F.col("parent_id"), F.col("_s"), F.lit(1)) * F.size("neighbours")).cast("int")
    draws = draws.select(
        "parent_id", "vec", F.get("neighbours", pick).alias("_n"),
        unit_hash(seed, F.col("parent_id"), F.col("_s"), F.lit(2)).alias("_u"),
    )
    return draws.select(
        "parent_id", F.col("_n.id").alias("neighbour_id"),
        *[(F.col("vec")[i] + F.col("_u") * (F.col("_n.vec")[i] - F.col("vec")[i])).alias(f) for i, f in enumerate(features)],
    )


def draw_with_replacement(majority: DataFrame, key: str, draws: int, seed: int) -> DataFrame:
    """``draws`` rows drawn uniformly with replacement: ``(draw, source_id)``.

    Rows are numbered by key, and draw d takes number 1 + hash(seed, d) mod N,
    an equi-join rather than a scan per draw.
    """
    spark = majority.sparkSession
    n = majority.count()
    if n == 0 or draws <= 0:
        return spark.createDataFrame([], "draw long, source_id long")
    numbered = ordered_rank(majority.select(key), [F.col(key).asc()], rank_col="_r")
    picks = spark.range(draws).select(
        F.col("id").alias("draw"), (F.pmod(F.xxhash64(F.lit(int(seed)), F.col("id")), F.lit(n)) + 1).alias("_r")
    )
    return picks.join(numbered, "_r").select("draw", F.col(key).alias("source_id"))
