"""Scalar column expressions: null tokens, floors, right-closed bins, grids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c, tokens: Sequence[str]) -> Column:
    """NULL where the text is exactly one of ``tokens``; other text unchanged."""
    col = as_col(c)
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def clamp_floor(c, floor) -> Column:
    """Raise values below ``floor`` to it; NULL stays NULL (unlike ``greatest``)."""
    col = as_col(c)
    return F.when(col < F.lit(floor), F.lit(floor)).otherwise(col)


def format_break(b: float) -> str:
    """A bin edge as text: whole numbers without a decimal point."""
    b = float(b)
    if math.isfinite(b) and b == int(b):
        return str(int(b))
    return repr(b)


def interval_label(lo: float, hi: float) -> str:
    return f"({format_break(lo)},{format_break(hi)}]"


def right_closed_bin(c, breaks: Sequence[float]) -> Column:
    """Label of the interval ``(a,b]`` holding the value.

    NULL for a NULL value, for a value at or below the first break and for one
    above the last break.
    """
    col = as_col(c)
    ks = sorted(float(b) for b in breaks)
    if len(ks) < 2:
        return F.lit(None).cast("string")
    expr = None
    for lo, hi in zip(ks[:-1], ks[1:]):
        cond = col <= F.lit(hi)
        label = F.lit(interval_label(lo, hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    inside = (col > F.lit(ks[0])) & (col <= F.lit(ks[-1]))
    return F.when(inside, expr.otherwise(F.lit(None).cast("string")))


def grid_cell(c, grid: Sequence[float]) -> Column:
    """Index of the last grid point ``<=`` the value (-1 below the first point).

    The grid must be evenly spaced; the arithmetic guess is corrected by
    comparing with the exact points, so ties never move to a neighbouring cell.
    """
    col = as_col(c).cast("double")
    n = len(grid)
    lo = float(grid[0])
    step = (float(grid[-1]) - lo) / (n - 1) if n > 1 else 1.0
    pts = F.array(*[F.lit(float(g)) for g in grid])
    guess = F.least(F.greatest(F.floor((col - F.lit(lo)) / F.lit(step)), F.lit(-1)), F.lit(n - 1)).cast("int")

    def at(i):
        return F.try_element_at(pts, i + 1)

    down = F.when((guess >= 0) & (col < at(guess)), guess - 1).otherwise(guess)
    up = F.when((down + 1 <= n - 1) & (col >= at(down + 1)), down + 1).otherwise(down)
    return F.when(col.isNull() | F.isnan(col), F.lit(None)).otherwise(up)
