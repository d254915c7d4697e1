"""Exact nearest neighbours of numeric rows, with few exact comparisons.

Equal rows share one search.  Cuts at the medians of a bounded sample put every distinct
vector into one of many small cells, and neighbouring cells make up blocks.  The rows of its
own block give a vector an upper bound on the distance it has to search, so that it is sent
only to blocks with a cell within that distance.  There a matrix product per cell finds the few
pairs near enough to be worth an exact distance.

The cells and the products only decide how much work is skipped, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.session import checkpoint_dir

ROWS_PER_CELL = 256
# The cells are cut by one row in 32, of at most so many.
SAMPLED_PER_CELL = 8
MAX_SAMPLE = 100_000
# Rows of its own cell that give a vector its first bound.
TILE_ROWS = 1_000
# The most rows of a block, and the most searching vectors that meet them in one task.
BLOCK_ROWS = 50_000
SEARCHING_ROWS = 200_000
# Searching vectors compared with the cells at a time, and pairs with a cell's rows.
BATCH_ROWS = 4_096
BATCH_PAIRS = 1 << 22
# Room for rounding when distances are compared with bounds.
SLACK = 1e-9
# The same for distances in single precision.
SINGLE_SLACK = 1e-6


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of a to every row of b; equal pairs round alike."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += np.subtract.outer(a[:, i], b[:, i]) ** 2
    return np.sqrt(total)


class _Cells(NamedTuple):
    """A tree of cells. Rows with ``feature`` up to ``cut`` are in the cell ``left``, others in the next one.

    A smallest cell has itself as ``left``. ``low`` and ``high`` are the ends of the rows in each cell,
    and ``first`` and ``last`` the blocks that it reaches into.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The smallest cell of each vector."""
        cell, each = np.zeros(len(vectors), int), np.arange(len(vectors))
        while (self.left[cell] != cell).any():
            cell = self.left[cell] + (vectors[each, self.feature[cell]] > self.cut[cell])
        return cell

    def within(self, vectors: np.ndarray, bound: np.ndarray, block: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(place of the vector, smallest cell) wherever a cell, of ``block`` if given, can hold a row within the vector's bound."""
        rows, cells = [np.empty(0, int)], [np.empty(0, int)]
        vectors, limit = vectors.astype(np.float32), ((bound + SINGLE_SLACK) ** 2 * (1 + 1e-5)).astype(np.float32)
        for start in range(0, len(vectors), BATCH_ROWS):
            row = np.arange(start, min(start + BATCH_ROWS, len(vectors)))
            cell = np.zeros(len(row), int)
            while len(row):
                if block is not None:
                    own = (self.first[cell] <= block) & (block <= self.last[cell])
                    row, cell = row[own], cell[own]
                x = vectors[row]
                gap = np.maximum(np.maximum(self.low[cell] - x, x - self.high[cell]), 0)
                near = np.einsum("ij,ij->i", gap, gap) <= limit[row]
                row, cell = row[near], cell[near]
                end = self.left[cell] == cell
                rows.append(row[end])
                cells.append(cell[end])
                row, cell = np.repeat(row[~end], 2), (self.left[cell[~end]][:, None] + [0, 1]).ravel()
        return np.concatenate(rows), np.concatenate(cells)


def _cut(sample: np.ndarray, size: int) -> tuple[_Cells, list[int]]:
    """Cells, still without ends, of up to ``size`` of the sampled vectors; and the smallest cells in their order in the tree."""
    feature, cut, left, order = [0], [np.inf], [0], []
    waiting = [(0, sample)]
    while waiting:
        cell, rows = waiting.pop()
        widest = int(rows.var(0).argmax()) if len(rows) > size else 0
        values = np.sort(rows[:, widest])
        # The change of value that is nearest to the middle.
        changes = np.flatnonzero(values[1:] > values[:-1])
        if len(rows) <= size or not len(changes):
            order.append(cell)
            continue
        feature[cell], cut[cell], left[cell] = widest, values[changes[np.abs(changes + 1 - len(rows) / 2).argmin()]], len(left)
        below = rows[:, widest] <= cut[cell]
        waiting += [(len(left) + 1, rows[~below]), (len(left), rows[below])]
        feature, cut, left = feature + [0, 0], cut + [np.inf] * 2, left + [len(left), len(left) + 1]
    none = np.empty(0)
    return _Cells(np.array(feature), np.array(cut), np.array(left), none, none, none, none), order


def _with_ends(cells: _Cells, order: list[int], found: pd.DataFrame, ends: np.ndarray, block_rows: int) -> _Cells:
    """The cells with the ends of their rows, dealt in order into blocks of about ``block_rows``.

    ``found`` has ``cell`` and ``n``, its number of rows; ``ends`` their least and greatest vectors.
    """
    low, high = np.full((2, len(cells.left), ends.shape[2]), np.inf, np.float32)
    high = -high
    low[found["cell"]], high[found["cell"]] = ends
    rows = np.zeros(len(low), int)
    rows[found["cell"]] = found["n"]
    first = np.zeros(len(low), int)
    first[order] = (rows[order].cumsum() - rows[order]) // block_rows
    last = first.copy()
    for cell in np.flatnonzero(cells.left != np.arange(len(low)))[::-1]:  # inner cells come before those in them
        a, b = cells.left[cell], cells.left[cell] + 1
        low[cell], high[cell] = np.minimum(low[a], low[b]), np.maximum(high[a], high[b])
        first[cell], last[cell] = first[a], last[b]
    return cells._replace(low=low, high=high, first=first, last=last)


def _near_pairs(a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs within each a's limit, and of a few beyond; all values are from 0 to 1."""
    slack = 1e-6 * max(1, a.shape[1]) ** 2  # more than single precision can lose
    theirs = np.column_stack([-2 * b, (b**2).sum(1)]).astype(np.float32)
    ours = np.column_stack([a, np.ones(len(a))]).astype(np.float32)
    return np.nonzero(ours @ theirs.T <= (limit**2 - (a**2).sum(1) + slack).astype(np.float32)[:, None])


def _first_of_each(row: np.ndarray, dist: np.ndarray, by_id: np.ndarray, n: int) -> np.ndarray:
    """Places of the n nearest of each row, ties by id."""
    order = np.lexsort((by_id, dist, row))
    return order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < n]


class _Search(NamedTuple):
    """The search for n nearest rows, by features divided by ``spans`` and with ``shift`` as their least values."""

    cells: _Cells
    spans: np.ndarray
    shift: np.ndarray
    n: int

    def scaled(self, vectors: pd.Series) -> np.ndarray:
        return np.stack(vectors.to_numpy()) / self.spans

    def nearest(self, ours: np.ndarray, bound: np.ndarray, held: pd.DataFrame, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of ours, distance, place of theirs): the n nearest of a block's rows within each bound, ties by id.

        ``held`` has the ``block``, ``cell`` and ``id`` of the block's rows, sorted by cell.
        """
        by_id, limit = held["id"].rank(method="first").to_numpy(), bound * (1 + SLACK) + SLACK
        row, cell = self.cells.within(ours - self.shift, bound, held["block"].iloc[0])
        by_cell = np.argsort(cell, kind="stable")
        row, cell = row[by_cell], cell[by_cell]
        numbers, starts = np.unique(cell, return_index=True)
        edges = np.searchsorted(held["cell"], numbers), np.searchsorted(held["cell"], numbers, "right")
        found = [(np.empty(0, int), np.empty(0), np.empty(0, int))]
        for first, last, start, end in zip(*edges, starts, [*starts[1:], len(row)]):
            tile, step = theirs[first:last], max(1, BATCH_PAIRS // max(1, last - first))
            for asking in (row[k : min(k + step, end)] for k in range(start, end, step)):
                near, col = _near_pairs(ours[asking] - self.shift, tile - self.shift, limit[asking])
                near = asking[near]
                d = np.sqrt(sum((ours[near, i] - tile[col, i]) ** 2 for i in range(tile.shape[1])))
                kept = d <= limit[near]
                near, d, col = near[kept], d[kept], col[kept] + first
                kept = _first_of_each(near, d, by_id[col], self.n)
                found.append((near[kept], d[kept], col[kept]))
        row, d, col = map(np.concatenate, zip(*found))
        kept = _first_of_each(row, d, by_id[col], self.n)
        return row[kept], d[kept], col[kept]

    def routed(self, held: pd.DataFrame) -> pd.DataFrame:
        """Each distinct vector of a block, with a bound on the distance of its n nearest rows, for each block that can hold one."""
        held = held.sort_values("cell", ignore_index=True)
        theirs, asking = self.scaled(held["vec"]), np.flatnonzero(held["copy"] == 1)
        bound = np.full(len(held), math.sqrt(len(self.spans)))
        starts = np.unique(held["cell"], return_index=True)[1]
        for own in map(slice, starts, [*starts[1:], len(held)]):
            others = theirs[own][:TILE_ROWS]
            if len(others) >= self.n:
                bound[own] = np.partition(_distances(theirs[own], others), self.n - 1, 1)[:, self.n - 1]
        ours, bound = theirs[asking], bound[asking]
        row, d, _ = self.nearest(ours, bound, held, theirs)
        farthest = np.zeros(len(ours))
        np.maximum.at(farthest, row, d)
        bound = np.where(np.bincount(row, minlength=len(ours)) == self.n, farthest, bound)
        row, cell = self.cells.within(ours - self.shift, bound)
        row, block = np.unique(np.stack([row, self.cells.first[cell]]), axis=1)
        sent = held.iloc[asking[row]]
        return pd.DataFrame({"vid": sent["id"].to_numpy(), "vec": sent["vec"].to_numpy(), "bound": bound[row], "block": block})

    def found(self, searching: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The n nearest rows of a block for each vector that was sent there."""
        if not len(searching) or not len(held):
            return pd.DataFrame({"vid": [], "dist": [], "id": [], "vec": []}, dtype=object)
        held = held.sort_values("cell", ignore_index=True)
        row, d, col = self.nearest(self.scaled(searching["vec"]), searching["bound"].to_numpy(), held, self.scaled(held["vec"]))
        rows = held.iloc[col]
        return pd.DataFrame({"vid": searching["vid"].to_numpy()[row], "dist": d, "id": rows["id"].to_numpy(), "vec": rows["vec"].to_numpy()})


def nearest_rows(df: DataFrame, key: str, features: Sequence[str], k: int) -> DataFrame:
    """``(key, vec, neighbours)``: each row's k nearest other rows, nearest first, ties by key.

    ``vec`` holds the features; ``neighbours`` is an array of (id, vec).  Distance is Euclidean
    after dividing each feature by its range; features without a range don't count.  Keys must
    be unique and features not null.  With fewer than k other rows, all of them are returned.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(key).alias("id"), F.array(*[F.col(f).cast("double") for f in features]).alias("vec"))
    rows = rows.checkpoint(eager=True)
    id_type = rows.schema["id"].dataType.simpleString()
    ends = [f(F.col("vec")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(len(features))]
    lo, hi = np.array(rows.agg(*ends).first(), dtype=float).reshape(2, -1)
    spans = np.where(hi > lo, hi - lo, np.inf)
    shift = np.where(hi > lo, lo / spans, 0.0)

    # A row's neighbours among its own copies are the smallest keys, so k + 1 copies of a vector suffice.
    n = k + 1
    copy = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    points = rows.withColumn("copy", copy).where(F.col("copy") <= n).checkpoint(eager=True)
    vectors = points.where("copy = 1").select(F.col("id").alias("vid"), "vec")
    n_points = points.count()
    sampled = min(MAX_SAMPLE, math.ceil(n_points * SAMPLED_PER_CELL / ROWS_PER_CELL))
    picked = vectors.orderBy(F.xxhash64("vid"), "vid").limit(sampled).select("vec").toPandas()["vec"]
    cells, order = _cut(np.array(picked.to_list(), dtype=float).reshape(-1, len(features)) / spans - shift, 2 * SAMPLED_PER_CELL - 1)

    @F.pandas_udf("int")
    def cell_of(vec: pd.Series) -> pd.Series:
        return pd.Series(cells.of(np.stack(vec.to_numpy()) / spans - shift) if len(vec) else [], dtype="int32")

    filed = points.withColumn("cell", cell_of("vec")).checkpoint(eager=True)
    sizes = filed.groupBy("cell").agg(F.count("id").alias("n"), *ends).toPandas()
    # Small tables still keep all cores busy.
    block_rows = min(BLOCK_ROWS, max(2_000, math.ceil(n_points / (3 * df.sparkSession.sparkContext.defaultParallelism))))
    cell_ends = sizes.iloc[:, 2:].to_numpy(float).reshape(-1, 2, len(features)).swapaxes(0, 1) / spans - shift
    cells = _with_ends(cells, order, sizes, cell_ends, block_rows)
    search = _Search(cells, spans, shift, n)

    blocks = df.sparkSession.createDataFrame([(int(b), int(cells.first[b])) for b in sizes["cell"]], "cell int, block int")
    filed = filed.join(F.broadcast(blocks), "cell").select("id", "vec", "copy", "cell", "block")
    searching = filed.groupBy("block").applyInPandas(lambda rows: search.routed(rows), f"vid {id_type}, vec array<double>, bound double, block int").checkpoint(eager=True)

    # Blocks that many vectors are sent to meet them in several tasks.
    parts = searching.groupBy("block").agg(F.ceil(F.count("vid") / SEARCHING_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(df.sparkSession.createDataFrame(parts.collect(), "block int, parts int"))
    searching = searching.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("vid"), F.col("parts")).cast("int")).drop("parts")
    held = filed.join(parts, "block").select("id", "vec", "cell", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    found = searching.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInPandas(
        lambda a, b: search.found(a, b), f"vid {id_type}, dist double, id {id_type}, vec array<double>"
    )
    place = F.row_number().over(Window.partitionBy("vid").orderBy("dist", "id"))
    nearest = found.withColumn("place", place).where(F.col("place") <= n).groupBy("vid").agg(
        F.sort_array(F.collect_list(F.struct("place", "id", F.col("vec").alias("v")))).alias("nearest")
    )
    nearest = vectors.join(nearest, "vid").select("vec", "nearest").checkpoint(eager=True)
    others = F.filter("nearest", lambda x: x["id"] != F.col("id"))
    neighbours = F.transform(F.slice(others, 1, k), lambda x: F.struct(x["id"].alias("id"), x["v"].alias("vec")))
    return rows.join(nearest, "vec").select(F.col("id").alias(key), "vec", neighbours.alias("neighbours"))
