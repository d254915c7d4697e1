"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewright.session import checkpoint_dir

#: Stands for a null document id where ids are ordered: after every real one.
LAST_ID = 2**63 - 1


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps then read those files, so a lost executor never repeats the work
    before them, and both sides of a following join are plain exchanges whose
    large partitions adaptive execution can split.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
