"""Whitens embedding vectors: uncorrelated components of equal variance, largest first.

Crawled embeddings repeat, so equal vectors are grouped first. The mean and the covariance are
fitted on each distinct vector with its number of copies as weight, or with weight one, each
distinct vector is whitened once, and the result is joined back to the rows. Vectors are whole
numbers (fixed-point entries), so that equal vectors are found exactly and sums have no rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.common import cut

#: Entries beyond this are held at it, so that they stay whole numbers of a double.
LARGEST = 2.0**52


def fixed_point(vector: Column, scale: float, offset: int) -> Column:
    """floor(scale * entry) + offset of each entry; null if the vector or an entry is null or not finite."""
    number = vector.cast("array<double>")
    usable = F.forall(number, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN exceeds infinity
    entry = lambda c: F.floor(F.least(F.greatest(c * scale, F.lit(-LARGEST)), F.lit(LARGEST))) + F.lit(offset).cast("long")
    return F.when(usable & (F.size(number) > 0), F.transform(number, entry))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _added(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``part`` makes of a batch: an array as large as a vector or its covariance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = table.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("place").collect()])


def _centred_product(rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return (rows * weight[:, None]).T @ rows


def whiten(rows: DataFrame, vector: str, components: int = 16, by_copies: bool = False) -> DataFrame:
    """``rows`` without ``vector``, once for each component, with its whitened value.

    Adds component (from 1, by falling variance), n (the weight of the vectors fitted on),
    deviation (the sum over entries x of (n*x - S)**2, S being the entry's weighted sum; null beyond
    the range of long), whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity at most).

    The fit weighs distinct vectors alike, or by their copies if ``by_copies``. Rows whose vector
    is null, or whose length isn't the commonest among distinct vectors (the longer of equally
    common ones), are left out. Components without variance have whitened null.
    """
    given = rows.where(F.col(vector).isNotNull())
    distinct = cut(given.groupBy(F.col(vector).alias("x")).agg(F.count(F.lit(1)).alias("copies")))
    length = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 0
    fit = distinct.where(F.size("x") == size).select("x", (F.col("copies") if by_copies else F.lit(1)).cast("long").alias("weight"))

    sums = _added(fit, lambda b: np.r_[b["weight"].to_numpy() @ _matrix(b, "x"), b["weight"].to_numpy().sum()], "long").tolist() or [1]
    n = sums.pop()
    # The mean is base + rest / n. Taking off the whole part first loses no digits.
    base, rest = np.array([s // n for s in sums], np.int64), [s % n for s in sums]
    shift = np.array([r / n for r in rest])
    centred = lambda batch: _matrix(batch, "x") - base - shift
    covariance = _added(fit, lambda b: _centred_product(centred(b), b["weight"].to_numpy()), "double").reshape(size, size) / n
    variance, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    top = np.argsort(-variance, kind="stable")[:components]
    total = float(np.trace(covariance))
    spread = variance[top] > max(total, 1e-300) * 1e-12
    turn = directions[:, top] / np.sqrt(np.where(spread, variance[top], np.inf))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch, "x") - base if batch.num_rows else np.zeros((0, size), np.int64)
            far = int(np.abs(own).max(initial=1))
            exact = own if far * max(far, n) * size < 2**62 else own.astype(object)
            # (n*x - S)**2 summed over entries, with n*x - S = n*own - rest.
            squares, mixed = (exact * exact).sum(1).tolist(), (exact @ np.array(rest, exact.dtype)).tolist()
            constant = sum(r * r for r in rest)
            deviation = [n * n * q - 2 * n * m + constant for q, m in zip(squares, mixed)]
            white = (own - shift) @ turn
            yield pa.RecordBatch.from_pydict({
                "x": batch["x"],
                "weight": batch["weight"],
                "deviation": pa.array([d if d < 2**63 else None for d in deviation], pa.int64()),
                "white": pa.FixedSizeListArray.from_arrays(white.ravel(), max(1, white.shape[1])).cast(pa.list_(pa.float64())),
            })

    done = cut(fit.mapInArrow(apply, "x array<long>, weight long, deviation long, white array<double>"))
    mean = _added(done, lambda b: b["weight"].to_numpy() @ _matrix(b, "white"), "double") / n
    again = _added(done, lambda b: _centred_product(_matrix(b, "white") - mean, b["weight"].to_numpy()), "double")
    error = np.abs(again.reshape(len(top), len(top)) / n - np.eye(len(top)))[np.ix_(spread, spread)].max(initial=0.0)

    facts = [
        F.struct(
            F.lit(k + 1).alias("component"),
            (F.get("white", F.lit(k)) if spread[k] else F.lit(None).cast("double")).alias("whitened"),
            F.lit(float(max(0.0, variance[j]) / total) if total else 0.0).alias("explained"),
        )
        for k, j in enumerate(top)
    ] or [F.struct(F.lit(0).alias("component"), F.lit(0.0).alias("whitened"), F.lit(0.0).alias("explained"))]
    kept = [c for c in rows.columns if c != vector]
    joined = given.select(F.col(vector).alias("x"), F.struct(*kept).alias("own")).join(done, "x")
    return joined.select("own", "deviation", F.inline(F.array(*facts))).select(
        *[F.col("own").getField(c).alias(c) for c in kept], "component", F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", "explained", F.lit(float(error)).alias("identity_error"),
    )
