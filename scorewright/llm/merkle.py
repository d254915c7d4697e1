"""Document fingerprints that show where two versions of a text differ.

A text is a Merkle tree: its paragraphs, cut into sentences so that one long line still has
branches, are the leaves; runs of leaves form sections; the root is hashed from the
sections. Where a section ends depends only on the leaf before it, so an insertion changes
the sections around it and no others. Equal roots mean equal texts, and differing branches
locate the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.common import LAST_ID, cut

#: Behind the line end or space, so that the leaves together are the whole text.
LEAF_END = r"(?<=\n|[.!?] )(?!\z)"
#: A leaf with this last hex digit ends its section: one in eight.
SECTION_END = "(?<=[08]) "


def leaves(text: Column) -> Column:
    """A hash of each sentence of each paragraph, in their order."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), LEAF_END, -1), lambda part: F.xxhash64(part))


def fingerprint(of_leaves: Column) -> Column:
    """Root and leaves as text: the root's 64 hex digits, then each section after a bar."""
    digits = F.array_join(F.transform(of_leaves, lambda x: F.lpad(F.hex(x), 16, "0")), " ")
    sections = F.split(F.lower(digits), SECTION_END, -1)
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.sha2(s, 256)), ""), 256)
    return F.concat_ws("|", root, sections)


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger tree's distinct leaves that both trees have."""
    larger = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.size(F.array_intersect(a, b)) / larger


def following(ids: DataFrame) -> DataFrame:
    """``ids`` with a column ``next``: the next larger ``key``, after the last the first.

    Keys are range-partitioned; a window runs inside each range, and only the first key of
    each range is looked at across ranges.
    """
    ranged = cut(ids.repartitionByRange("key").withColumn("range", F.spark_partition_id()))
    heads = ranged.groupBy("range").agg(F.min("key").alias("head"))
    after = heads.select(
        "range",
        F.coalesce(F.lead("head").over(Window.orderBy("range")), F.min("head").over(Window.partitionBy(F.lit(0)))).alias("after"),
    )
    inside = F.lead("key").over(Window.partitionBy("range").orderBy("key"))
    return (
        ranged.withColumn("inside", inside).join(after, "range")
        .withColumn("next", F.coalesce("inside", "after")).drop("range", "inside", "after")
    )


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edit puts the start of the next document, by ascending doc_id, in place of the last
    quarter of the text. One row per row of ``docs``: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next. Null texts count as empty. A null
    doc_id comes last. Rows that share a doc_id have the same next document; where they are
    that next document, the text with the smallest start stands for them.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = rows.groupBy("key").agg(F.max(F.length("text")).alias("chars"))
    wanted = following(sizes).select(
        F.col("next").alias("key"), F.col("key").alias("for"), F.floor(F.col("chars") / 4).cast("int").alias("need")
    )
    starts = (
        rows.join(wanted, "key")
        .select(F.col("for").alias("key"), F.expr("substring(text, 1, need)").alias("start"), leaves(F.col("text")).alias("leaves"))
        .groupBy("key").agg(F.min(F.struct("start", "leaves")).alias("next"))
    )
    edited = rows.join(starts, "key").select(
        "key", "text", F.length("text").alias("n"), F.col("next.leaves").alias("next_leaves"),
        F.expr("concat(substring(text, 1, length(text) - length(text) div 4), substring(next.start, 1, int(length(text) div 4)))")
        .alias("edited"),
    )
    hashed = edited.select(
        F.expr(f"nullif(key, {LAST_ID})").alias("doc_id"), F.col("n").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        leaves(F.col("text")).alias("own"), leaves(F.col("edited")).alias("new"), "next_leaves",
    )
    return hashed.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("new")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_leaves")).alias("near_next"),
    )
