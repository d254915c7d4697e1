"""Removes passages that repeat across documents, keeping the first copy.

Seeds are winnowed anchors: of the word runs inside every window of ``window`` words the one
with the smallest hash is picked, so equal windows pick equal anchors wherever they stand.
Neighbouring windows mostly pick the same anchor; together they extend it to both sides into
its context. Documents meet on (anchor, context), one row instead of one for each window:

- a context seen in an earlier document or earlier in the same one repeats whole;
- where an anchor has several contexts, the copies end or differ close to it. There the
  first of each context are compared window by window, which finds the exact end.

The windows found overlap into maximal repeats, whose words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewright.llm.common import LAST_ID, cut, fresh_name
from scorewright.llm.words import BYTE_VALUES, chunks, mix, run_hashes, word_places

#: Words of an anchor.
ANCHOR = 6
#: Documents looked at for common anchors, and the share of them that makes an anchor common.
SAMPLE_ROWS = 2000
COMMON_SHARE = 0.01


class Contexts(NamedTuple):
    """The contexts of a run of texts, in order: windows first..last of text ``text`` share one."""

    words: np.ndarray  # hash of every word
    word_text: np.ndarray
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    context: np.ndarray

    def windows(self, chosen: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(owner, start, hash) of each window of the chosen contexts."""
        size = self.last[chosen] - self.first[chosen] + 1
        owner = np.repeat(chosen, size)
        start = np.repeat(self.first[chosen] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return owner, start, run_hashes(self.words, start, start + window)


def find_contexts(data: np.ndarray, ends: np.ndarray, window: int) -> Contexts:
    start, end = word_places(data)
    text = np.searchsorted(ends, start, "right")
    words = run_hashes(BYTE_VALUES[data], start, end)
    if len(words) < window:
        none = np.empty(0, np.int64)
        return Contexts(words, text, none, none, none, none.view(np.uint64), none.view(np.uint64))
    at = np.arange(len(words) - ANCHOR + 1)
    runs = run_hashes(words, at, at + ANCHOR)
    picked = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR + 1).argmin(1)
    inside = np.flatnonzero(text[: len(picked)] == text[window - 1 :])
    picked = picked[inside] + inside
    new = np.flatnonzero(np.r_[True, (np.diff(picked) != 0) | (np.diff(text[inside]) != 0)][: len(inside)])
    first, last = inside[new], inside[np.r_[new[1:], len(inside)][: len(new)] - 1]
    # 48 bits do for anchors: two that fall together only cause needless comparisons.
    anchor = runs[picked[new]] >> np.uint64(16)
    return Contexts(words, text, text[first], first, last, anchor, run_hashes(words, first, last + window))


def earliest(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether each value is the first of its kind in its text."""
    out = np.zeros(len(value), bool)
    out[np.unique(mix(value + text.astype(np.uint64)), return_index=True)[1]] = True
    return out


def listed(text: np.ndarray, value: np.ndarray, lists) -> np.ndarray:
    """Whether each value is in its text's list."""
    lists = [np.empty(0, np.int64) if x is None else x for x in lists]
    owner = np.repeat(np.arange(len(lists), dtype=np.uint64), [len(x) for x in lists])
    known = np.concatenate(lists).astype(np.int64).view(np.uint64) if lists else owner
    return np.isin(mix(value + mix(text.astype(np.uint64))), mix(known + mix(owner)))


def _context_rows(window: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, found = batch["key"].to_numpy(), []
            for first, _, data, ends in chunks(list(batch["text"])):
                c = find_contexts(data, ends, window)
                own = earliest(c.text, c.context)
                found.append(pd.DataFrame({
                    "key": keys[c.text[own] + first],
                    "anchor": c.anchor[own].view(np.int64), "context": c.context[own].view(np.int64),
                }))
            if found:  # of copies in one batch the first is enough
                yield pd.concat(found).sort_values("key", kind="stable").drop_duplicates(["anchor", "context"])

    return rows


def first_contexts(rows: DataFrame, window: int) -> DataFrame:
    """(key, context, several): the first document of each context, and whether its anchor has others.

    Rows are dealt out by anchor. Anchors that a sample finds in many documents would fill one
    task, so theirs are dealt out by context and taken to have several.
    """
    kind = "key long, anchor long, context long"
    sample = rows.sample(min(1.0, SAMPLE_ROWS / max(1, rows.count())), seed=3)
    often = (
        sample.mapInPandas(_context_rows(window), kind)
        .groupBy("anchor").count().where(F.col("count") >= SAMPLE_ROWS * COMMON_SHARE).select("anchor").collect()
    )
    common = F.col("anchor").isin([r.anchor for r in often])
    dealt = (
        rows.mapInPandas(_context_rows(window), kind)
        .withColumn("part", F.when(common, F.col("context")).otherwise(F.col("anchor"))).repartition("part")
    )
    same_anchor = F.count("*").over(Window.partitionBy("part", "anchor"))
    return (
        dealt.groupBy("part", "anchor", "context").agg(F.min("key").alias("key"))
        .select("key", "context", ((same_anchor > 1) | common).alias("several"))
    )


def _window_rows(window: int, key: str, name: str):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for first, last, data, ends in chunks(list(batch["text"])):
                c = find_contexts(data, ends, window)
                open_ = np.flatnonzero(listed(c.text, c.context, batch[name][first:last]) & earliest(c.text, c.context))
                owner, _, value = c.windows(open_, window)
                yield pd.DataFrame({
                    "key": keys[c.text[owner] + first],
                    "anchor": c.anchor[owner].view(np.int64), "window": value.view(np.int64),
                }).drop_duplicates()

    return rows


def joined_words(text: str, keep: np.ndarray) -> str:
    """The kept words of a text, joined by single spaces."""
    words = text.encode().split()
    return b" ".join(words if keep.all() else [words[k] for k in np.flatnonzero(keep)]).decode()


def cut_words(text: str, keep: np.ndarray) -> str:
    """A text without the words that aren't kept, and otherwise as it was.

    Of the white space before and after a removed passage one stays: at the text's ends the
    outer one, else that with more line breaks, so that paragraphs stay apart.
    """
    if keep.all():
        return text
    data = text.encode()
    start, end = word_places(np.frombuffer(data, np.uint8))
    firsts, lasts = np.flatnonzero(~keep & np.r_[True, keep[:-1]]), np.flatnonzero(~keep & np.r_[keep[1:], True])
    parts, at = [], 0
    for first, last in zip(firsts, lasts):
        left = end[first - 1] if first else 0
        right = start[last + 1] if last + 1 < len(start) else len(data)
        before, after = data[left : start[first]], data[end[last] : right]
        outer = first == 0 or (right < len(data) and before.count(b"\n") > after.count(b"\n"))
        parts += [data[at:left], before if outer else after]
        at = right
    return b"".join([*parts, data[at:]]).decode()


def _removal(window: int, rest):
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def removed(texts: pd.Series, firsts: pd.Series, opens: pd.Series, windows: pd.Series) -> pd.DataFrame:
        out = []
        for first, last, data, ends in chunks(list(texts)):
            c = find_contexts(data, ends, window)
            new = listed(c.text, c.context, firsts[first:last]) & earliest(c.text, c.context)
            open_ = np.flatnonzero(new & listed(c.text, c.context, opens[first:last]))
            owner, start, value = c.windows(open_, window)
            again = ~(listed(c.text[owner], value, windows[first:last]) & earliest(c.text[owner], value))
            cover = np.zeros(len(c.words) + 1, np.int64)
            np.add.at(cover, np.r_[c.first[~new], start[again]], 1)
            np.add.at(cover, np.r_[c.last[~new], start[again]] + window, -1)
            keep = np.cumsum(cover)[:-1] == 0
            edge = np.searchsorted(c.word_text, np.arange(last - first + 1))
            for text, a, b in zip(texts[first:last], edge, edge[1:]):
                own = keep[a:b]
                out.append((b - a, b - a - own.sum(), rest(text or "", own)))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return removed.asNondeterministic()  # so that it runs once though several columns read its result


def with_repeats_removed(docs: DataFrame, name: str, window: int = 20, rest=cut_words) -> DataFrame:
    """``docs`` with a column ``name``: n_words, n_removed and what ``rest`` makes of the text and its kept words.

    A word goes if a window of ``window`` words over it also starts earlier: in a document with
    a smaller doc_id, or earlier in the same one. Null texts have no words. A null doc_id comes
    after all others. Rows that share a doc_id are versions of one document: no repeats of each
    other, but judged by the same earlier documents.
    """
    key = fresh_name(docs, "key")
    docs = docs.withColumn(key, F.coalesce("doc_id", F.lit(LAST_ID)))
    rows = docs.select(F.col(key).alias("key"), "text")
    marks = cut(
        first_contexts(rows, window).groupBy("key")
        .agg(F.collect_list("context").alias("firsts"), F.collect_list(F.when(F.col("several"), F.col("context"))).alias("open"))
    )
    # All columns go along, so that the texts are shuffled once for this join and the last one.
    open_ = marks.where(F.size("open") > 0).select(F.col("key").alias(key), F.col("open").alias(name))
    windows = (
        docs.join(open_, key).mapInPandas(_window_rows(window, key, name), "key long, anchor long, window long")
        .groupBy("anchor", "window").agg(F.min("key").alias("key"))
        .groupBy("key").agg(F.collect_list("window").alias("windows"))
    )
    known = marks.join(windows, "key", "left").select(
        F.col("key").alias(key), F.struct("firsts", "open", "windows").alias(name)
    )
    joined = docs.join(known, key, "left")
    own = F.col(name)
    return joined.withColumn(name, _removal(window, rest)(F.col("text"), own["firsts"], own["open"], own["windows"])).drop(key)


def repeat_report(docs: DataFrame, window: int = 20) -> DataFrame:
    """Words of each text, how many were removed as repeats, and a digest of the rest.

    One row per row of ``docs``: doc_id, n_words, n_removed, kept_sha256.
    """
    own = with_repeats_removed(docs.select("doc_id", "text"), "own", window, joined_words)
    return own.select("doc_id", "own.n_words", "own.n_removed", F.sha2("own.kept", 256).alias("kept_sha256"))


def drop_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` without repeated passages; documents left without any word go.

    What is left of a text keeps its paragraphs, indentation and line breaks. Where the table has ``n_chars``, it is counted anew.
    """
    name = fresh_name(docs, "own")
    own = F.col(name)
    left = with_repeats_removed(docs, name, window).where((own["n_removed"] == 0) | (own["n_removed"] < own["n_words"]))
    left = left.withColumn("text", F.when(own["n_removed"] == 0, F.col("text")).otherwise(own["kept"]))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
