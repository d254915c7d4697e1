"""Row numbers and running sums in a total order, without a single-task window.

``Window.orderBy`` with no partition moves every row to one task, and a window
partitioned by a hot key moves that key's rows to one task.  ``ordered_rank``
instead range-partitions the rows on the full sort key (which callers make
unique, so even a value held by a third of the rows is split), pins that
assignment with a checkpoint, totals each range, and adds the totals of the
earlier ranges to a window that runs inside each range.  There are as many ranges
as the session has shuffle partitions, and only their totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.session import checkpoint_dir


def _pk_cond(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = left["_range"] == right["_range"]
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"_o_{c}"])
    return cond


def ordered_rank(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    sums: dict[str, Column] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` = row_number() over (partition_by, order), and running sums.

    ``order`` must be a total order (end it with a unique key) for the result to
    be deterministic.  ``sums`` maps output names to columns summed from the
    first row of the partition through the current row.
    """
    sums = dict(sums or {})
    order = list(order)
    pk = list(partition_by)
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(df.sparkSession)
    sort_key = [F.col(c).asc_nulls_first() for c in pk] + order
    tmp = {f"_s_{k}": v for k, v in sums.items()}
    ranged = (
        df.withColumns(tmp)
        .repartitionByRange(n_ranges, *sort_key)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    # Totals of each range, and of each partition key that crosses a range edge.
    agg_exprs = [F.count(F.lit(1)).alias("_n")] + [F.sum(c).alias(c) for c in tmp]
    if pk:
        edges = ranged.groupBy("_range").agg(
            F.min(F.struct(*pk)).alias("lo"), F.max(F.struct(*pk)).alias("hi")
        )
        cands = edges.select(F.explode(F.array("lo", "hi")).alias("k")).select("k.*").distinct()
        stats = (
            ranged.join(F.broadcast(cands.toDF(*[f"_o_{c}" for c in pk])),
                        [ranged[c].eqNullSafe(F.col(f"_o_{c}")) for c in pk])
            .groupBy("_range", *pk)
            .agg(*agg_exprs)
        )
    else:
        stats = ranged.groupBy("_range").agg(*agg_exprs)
    rows = stats.collect()

    running: dict[tuple, list] = {}
    offsets = []
    for r in sorted(rows, key=lambda r: r["_range"]):
        key = tuple(r[c] for c in pk)
        acc = running.setdefault(key, [0] + [0] * len(tmp))
        offsets.append((r["_range"], *key, acc[0], *acc[1:]))
        acc[0] += r["_n"]
        for i, c in enumerate(tmp):
            acc[i + 1] += r[c] or 0
    spark = df.sparkSession
    off_names = ["_range"] + [f"_o_{c}" for c in pk] + ["_off_n"] + [f"_off{c}" for c in tmp]
    sum_types = {c: ranged.schema[c].dataType.simpleString() for c in tmp}
    pk_types = {c: ranged.schema[c].dataType.simpleString() for c in pk}
    ddl = ", ".join(
        ["_range int"]
        + [f"_o_{c} {pk_types[c]}" for c in pk]
        + ["_off_n bigint"]
        + [f"_off{c} {sum_types[c]}" for c in tmp]
    )
    # Offsets start at the integer 0; fractional sums need them as floats.
    frac = [i for i, c in enumerate(tmp) if sum_types[c] in ("double", "float")]
    first = 2 + len(pk)
    offsets = [
        tuple(float(v) if i - first in frac else v for i, v in enumerate(o)) for o in offsets
    ]
    off_df = spark.createDataFrame(offsets, ddl) if offsets else spark.createDataFrame([], ddl)
    off_df = off_df.toDF(*off_names)

    w = Window.partitionBy("_range", *pk).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.row_number().over(w)).withColumns(
        {f"_run{c}": F.sum(c).over(run) for c in tmp}
    )
    joined = local.join(F.broadcast(off_df), _pk_cond(local, off_df, pk), "left")
    out = joined.withColumn(rank_col, (F.coalesce(F.col("_off_n"), F.lit(0)) + F.col("_local")).cast("bigint"))
    out = out.withColumns(
        {k: F.coalesce(F.col(f"_off_s_{k}"), F.lit(0)) + F.col(f"_run_s_{k}") for k in sums}
    )
    drop = ["_range", "_local", "_off_n"] + [c for c in off_names if c.startswith("_o_")]
    drop += list(tmp) + [f"_run{c}" for c in tmp] + [f"_off{c}" for c in tmp]
    return out.drop(*drop)


def ntile_bucket(rank: Column, total: Column, groups: int) -> Column:
    """ntile(groups) from a 1-based rank: larger buckets first, sizes differ by one."""
    r = rank - 1
    q = F.floor(total / groups)
    rem = total - q * groups
    big = rem * (q + 1)
    return (
        F.when(r < big, F.floor(r / (q + 1)) + 1)
        .otherwise(rem + F.floor((r - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
