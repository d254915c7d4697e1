"""Bins chosen from the label, over every distinct value of a feature.

The values of a feature are put in order: numbers by size, text by its bad share. Good and
bad counts run along that order in one table (``value_places``), so what a split at any value
would give follows from that value's row and the ends of its bin. Each step of a search is one
aggregate over the table, and only the best split of each feature comes to the driver.

``greedy_bins`` looks for the highest information value. ``reliable_groups`` cuts by entropy,
as long as a cut tells more than it costs to describe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.operators.order import ordered_rank
from scorewright.operators.woe import woe_encode
from scorewright.session import written

MIN_SHARE = 0.05
MAX_BINS = 8
MIN_RISE = 0.10
#: Splits whose measure differs by less count as equal, so that rounding doesn't choose between them.
EQUAL = 1e-12


class Edge(NamedTuple):
    """The end of a bin: a value's place in its feature's order, the rows up to there, and its number."""

    place: int
    bads: int
    goods: int
    number: float | None


START = Edge(0, 0, 0, None)


def value_places(df: DataFrame, numbers: Sequence[str], texts: Sequence[str], label: str = "label") -> DataFrame:
    """Each feature's distinct values in order: feature, number, text, place (from 1), bads, goods.

    ``bads`` and ``goods`` count the labelled rows up to and with that value. Numbers ascend; texts
    ascend by their bad share, equal ones by code point. Null values and labels are left out.
    """
    value = lambda f: F.struct(
        F.lit(f).alias("feature"),
        (F.col(f).cast("double") if f in numbers else F.lit(None).cast("double")).alias("number"),
        (F.col(f) if f in texts else F.lit(None).cast("string")).alias("text"),
    )
    long = df.where(F.col(label).isNotNull()).select(F.col(label).alias("_y"), F.inline(F.array(*map(value, [*numbers, *texts]))))
    counts = long.where("number IS NOT NULL OR text IS NOT NULL").groupBy("feature", "number", "text").agg(
        F.count_if(F.col("_y") == 1).alias("b"), F.count_if(F.col("_y") == 0).alias("g")
    )
    order = [F.coalesce("number", F.col("b") / (F.col("b") + F.col("g"))).asc(), F.col("text").asc_nulls_first()]
    ranked = ordered_rank(counts, order, ["feature"], {"bads": F.col("b"), "goods": F.col("g")}, "place")
    return written(ranked.select("feature", "number", "text", "place", "bads", "goods"))


def _ends(places: DataFrame) -> dict[str, Edge]:
    last = places.groupBy("feature").agg(F.max(F.struct("place", "bads", "goods", "number")).alias("end"))
    return {r.feature: Edge(*r.end) for r in last.collect()}


def _best_splits(places: DataFrame, bins: list[tuple], measure: Column, allowed: Column, by: list[str]) -> list:
    """The split with the highest ``measure`` (the earliest of equal ones) of each feature, or of each of its bins.

    ``bins`` are (feature, lower Edge, upper Edge, rest); ``measure`` and ``allowed`` may use the
    counts b1, g1 below a split and b2, g2 above it, and ``rest``.
    """
    edge = "struct<place: long, bads: long, goods: long, number: double>"
    table = places.sparkSession.createDataFrame(bins, f"feature string, low {edge}, high {edge}, rest double")
    inside = places.join(F.broadcast(table), "feature").where("place > low.place AND place < high.place").withColumns({
        "b1": F.expr("bads - low.bads"), "g1": F.expr("goods - low.goods"),
        "b2": F.expr("high.bads - bads"), "g2": F.expr("high.goods - goods"),
    })
    worth = F.struct(F.rint(measure / EQUAL).alias("steps"), (-F.col("place")).alias("early"))
    split = F.struct("low", "high", F.struct("place", "bads", "goods", "number").alias("at"), measure.alias("measure"))
    return inside.where(allowed).groupBy(*by).agg(F.max_by(split, worth).alias("best")).select("feature", "best.*").collect()


def _iv(b, g, bads: int, goods: int) -> Column:
    """What a bin of b bads and g goods adds to the information value."""
    share = lambda n, total: n / F.lit(float(max(1, total)))
    apart = (share(b, bads) - share(g, goods)) * F.ln(share(b, bads) / share(g, goods))
    return F.when((b > 0) & (g > 0), apart).otherwise(0.0)


def bin_worth(b: int, g: int, bads: int, goods: int) -> tuple[float, float]:
    """Weight of evidence of a bin and what it adds to the information value; 0 without goods or bads."""
    if not b or not g:
        return 0.0, 0.0
    woe = math.log((b / bads) / (g / goods))
    return woe, (b / bads - g / goods) * woe


def greedy_bins(
    places: DataFrame, bads: int, goods: int, min_share: float = MIN_SHARE, max_bins: int = MAX_BINS, min_rise: float = MIN_RISE
) -> dict[str, list[Edge]]:
    """The edges of each feature's bins, from START to its last value.

    Starts with one bin and makes the split that gives the feature's highest information value,
    nulls being a bin of their own. Both parts keep ``min_share`` of all ``bads`` + ``goods``
    rows. Stops at ``max_bins``, or when no split raises the value by more than ``min_rise`` of it.
    """
    edges = {f: [START, end] for f, end in _ends(places).items()}
    part = lambda low, high: bin_worth(high.bads - low.bads, high.goods - low.goods, bads, goods)[1]
    nulls = {f: bin_worth(bads - e[-1].bads, goods - e[-1].goods, bads, goods)[1] for f, e in edges.items()}
    least = math.ceil(min_share * (bads + goods) - 1e-9)
    allowed = (F.col("b1") + F.col("g1") >= least) & (F.col("b2") + F.col("g2") >= least)
    measure = F.col("rest") + _iv(F.col("b1"), F.col("g1"), bads, goods) + _iv(F.col("b2"), F.col("g2"), bads, goods)
    growing = set(edges) if max_bins > 1 else set()
    while growing:
        bins, now = [], {}
        for f in growing:
            pairs = list(zip(edges[f], edges[f][1:]))
            now[f] = nulls[f] + sum(part(*p) for p in pairs)
            bins += [(f, *p, now[f] - part(*p)) for p in pairs]
        growing = set()
        for r in _best_splits(places, bins, measure, allowed, ["feature"]):
            if r.measure - now[r.feature] > max(EQUAL, min_rise * now[r.feature]):
                edges[r.feature] = sorted([*edges[r.feature], Edge(*r.at)])
                growing |= {r.feature} if len(edges[r.feature]) <= max_bins else set()
    return edges


def bin_rows(edges: dict[str, list[Edge]], features: Sequence[str], bads: int, goods: int) -> list[tuple]:
    """(feature, bin, upper, n, n_bad, n_good, woe, iv_part) of each bin; the bin of nulls has the number null.

    ``upper`` is the highest number of a numeric bin, infinite for the last one.
    """
    rows = []
    for f in features:
        own = edges.get(f, [START])
        for k, (low, high) in enumerate(zip(own, own[1:]), 1):
            upper = None if high.number is None else high.number if k < len(own) - 1 else math.inf
            b, g = high.bads - low.bads, high.goods - low.goods
            rows.append((f, k, upper, b + g, b, g, *bin_worth(b, g, bads, goods)))
        b, g = bads - own[-1].bads, goods - own[-1].goods
        if b or g:
            rows.append((f, None, None, b + g, b, g, *bin_worth(b, g, bads, goods)))
    return rows


BIN_COLUMNS = "feature string, bin int, upper double, n long, n_bad long, n_good long, woe double, iv_part double"


def place_bins(df: DataFrame, bins: Sequence[tuple], numbers: Sequence[str], texts: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and a ``<feature>_bin`` for each feature: the number of a numeric value's bin, a text itself."""
    out = []
    for f in numbers:
        uppers = [(b[1], b[2]) for b in bins if b[0] == f and b[1] is not None]
        found = F.lit(None).cast("string")
        for k, upper in reversed(uppers):
            inside = F.col(f).isNotNull() if upper == math.inf else F.col(f) <= F.lit(upper)
            found = F.when(inside, F.lit(str(k))).otherwise(found)
        out.append(found.alias(f"{f}_bin"))
    # A number without any bin must not count as null, so it gets a bin that no weight exists for.
    out = [F.when(F.col(f).isNotNull(), F.coalesce(c, F.lit("none"))).alias(f"{f}_bin") for f, c in zip(numbers, out)]
    return df.select(*keep, *out, *[F.col(f).alias(f"{f}_bin") for f in texts])


def bin_weights(places: DataFrame, bins: DataFrame, edges: dict[str, list[Edge]], texts: Sequence[str]) -> DataFrame:
    """The weight of every ``<feature>_bin`` of ``place_bins``: feature, bin, woe."""
    ranges = [(f, k, low.place, high.place) for f in texts for k, (low, high) in enumerate(zip(edges.get(f, []), edges.get(f, [])[1:]), 1)]
    spans = places.sparkSession.createDataFrame(ranges, "feature string, bin int, low long, high long").join(bins, ["feature", "bin"])
    of_text = places.join(F.broadcast(spans), "feature").where("place > low AND place <= high").select("feature", F.col("text").alias("bin"), "woe")
    others = bins.where(~F.col("feature").isin(*texts) | F.col("bin").isNull())
    return written(others.select("feature", F.col("bin").cast("string").alias("bin"), "woe").unionByName(of_text))


def _entropy(*counts: Column) -> Column:
    """Entropy in bits of a group with these counts."""
    total = sum(counts[1:], counts[0])
    return sum((F.when(c > 0, -c / total * F.log2(c / total)).otherwise(0.0) for c in counts), F.lit(0.0))


def _bits(b: int, g: int) -> float:
    return -sum(c / (b + g) * math.log2(c / (b + g)) for c in (b, g) if c)


def reliable_groups(places: DataFrame) -> dict[str, list[Edge]]:
    """The edges of each feature's groups after cuts by entropy that the description length allows.

    A cut between two neighbouring values leaves the least entropy of the label; it holds if what
    it tells exceeds the cost of describing it, and both parts are then cut likewise.
    """
    edges = {f: [START, end] for f, end in _ends(places).items()}
    n1, n2 = F.col("b1") + F.col("g1"), F.col("b2") + F.col("g2")
    left = (n1 * _entropy(F.col("b1"), F.col("g1")) + n2 * _entropy(F.col("b2"), F.col("g2"))) / (n1 + n2)
    growing = [(f, *e, 0.0) for f, e in edges.items()]
    while growing:
        cuts, growing = _best_splits(places, growing, -left, F.lit(True), ["feature", "low.place"]), []
        for r in cuts:
            low, at, high = Edge(*r.low), Edge(*r.at), Edge(*r.high)
            parts = [(y.bads - x.bads, y.goods - x.goods) for x, y in ((low, high), (low, at), (at, high))]
            (k, h), *two = [(sum(c > 0 for c in p), _bits(*p)) for p in parts]
            n = sum(parts[0])
            cost = math.log2(n - 1) + math.log2(3**k - 2) - k * h + sum(k * h for k, h in two)
            if h + r.measure > cost / n + EQUAL:
                edges[r.feature] = sorted([*edges[r.feature], at])
                growing += [(r.feature, low, at, 0.0), (r.feature, at, high, 0.0)]
    return edges


def fit_bins(df: DataFrame, numbers: Sequence[str], texts: Sequence[str], label: str = "label") -> tuple[DataFrame, DataFrame]:
    """(weights, bins): greedy bins fitted on the labelled rows of ``df``, for ``encode``.

    ``bins`` has BIN_COLUMNS, and ``weights`` the weight of each numeric bin and of each text.
    """
    total = df.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    places = value_places(df, numbers, texts, label)
    edges = greedy_bins(places, *total)
    bins = df.sparkSession.createDataFrame(bin_rows(edges, [*numbers, *texts], *total), BIN_COLUMNS)
    return bin_weights(places, bins, edges, texts), bins


def encode(df: DataFrame, weights: DataFrame, bins: DataFrame, numbers: Sequence[str], texts: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and a ``<feature>_woe`` for each feature of every row.

    A number lies in the bin with the lowest upper end that isn't below it. Text and nulls that no
    labelled row had give null.
    """
    rows = [tuple(r) for r in bins.orderBy("feature", "bin").collect()]
    return woe_encode(place_bins(df, rows, numbers, texts, keep), weights, numbers, texts, keep)
