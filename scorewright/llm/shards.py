"""Deals the documents of a corpus uniformly at random over training shards of exact sizes.

A shuffle by sorting on random numbers needs one global order. Here the rows lie in parts,
and a communication matrix says how many rows of each part go to each shard. It is drawn
from the multivariate hypergeometric distribution, which is how a uniform permutation would
have divided them, so that every shard gets exactly its size. Each part is permuted by
itself, its rows go to the shards by the matrix, and each shard is permuted again. This is
settled on row numbers; the documents then go to their places in one exchange.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.common import cut
from scorewright.session import written


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """Number of good items among ``draws`` from ``good`` + ``bad`` without replacement.

    Walks from the likeliest number outwards, so the steps grow with the standard deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    up = down = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - up
    a = b = mode
    while left > 0 and (a < high or b > low):
        if a < high:
            up *= (good - a) / (a + 1) * (draws - a) / (bad - draws + a + 1)
            a += 1
            if (left := left - up) <= 0:
                return a
        if b > low:
            down *= b / (good - b + 1) * (bad - draws + b) / (draws - b + 1)
            b -= 1
            if (left := left - down) <= 0:
                return b
        if up + down < 1e-300:
            break
    return mode


def communication_matrix(parts: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each part sends to each shard; both sums are exact."""
    rng, room, matrix = random.Random(seed), list(shards), []
    for size in parts:
        row, left, total = [], size, sum(room)
        for space in room:
            n = hypergeometric(rng, space, total - space, left)
            row.append(n)
            left, total = left - n, total - space
        room = [space - n for space, n in zip(room, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 24, parts: int | None = None, seed: int = 7) -> DataFrame:
    """Every row of ``docs`` at a random place of a random shard; shard sizes differ by one at most.

    One row per row: doc_id, size (UTF-8 bytes of the text and 8 more), text_crc32, law
    (``rows``), shard, slot (0, 1 and so on in each shard), grown_shard (null: this law has no
    stable assignment when shards are added), document (the row with all its columns). Null texts count as empty; repeated rows and null
    ids are dealt like others. ``parts`` is how many parts are permuted by themselves, by
    default the session's shuffle partitions; their counts alone reach the driver.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark adds a partition's number to the seed, so seeds must lie further apart than there are partitions.
    draw = lambda k: F.rand(seed + (k << 32))
    documents = written(docs.select(
        F.struct(*docs.columns).alias("document"),
        F.monotonically_increasing_id().alias("row"),
        F.floor(draw(0) * parts).cast("int").alias("part"),
        draw(1).alias("first"),
        draw(2).alias("second"),
    ))
    rows = documents.drop("document")
    counts = dict(rows.groupBy("part").count().collect())
    held = [counts.get(k, 0) for k in range(parts)]
    total = sum(held)
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    edges = [[sum(row[: k + 1]) for k in range(shards)] for row in communication_matrix(held, sizes, seed)]

    place = F.row_number().over(Window.partitionBy("part").orderBy("first", "second", "row"))
    sent = rows.withColumn("place", place).withColumn("shard", _shard_of(F.col("place"), F.col("part"), edges))

    # The second permutation orders a shard by ``second``. Cut into even ranges of it, a shard
    # needs no task of its own: rows count on from the ranges before theirs.
    ranges = max(1, math.ceil(parts / shards))
    sent = cut(sent.select(
        "row", "shard", "second", F.floor(F.col("second") * ranges).cast("int").alias("range")
    ))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "range").count().select(
        "shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("second", "row"))
    places = sent.withColumn("within", within).join(starts, ["shard", "range"]).select(
        "row", "shard", (F.col("start") + F.col("within") - 1).alias("slot")
    )
    text = F.coalesce("document.text", F.lit(""))
    return documents.select("row", "document").join(places, "row").select(
        "document.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "document",
    )


def _shard_of(place: Column, part: Column, edges: list[list[int]]) -> Column:
    """The first shard whose running count in the row's part reaches ``place``."""
    table = F.from_json(F.lit(json.dumps(edges)), "array<array<long>>")
    return F.size(F.filter(F.get(table, part), lambda edge: edge < place))
