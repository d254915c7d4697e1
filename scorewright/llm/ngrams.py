"""Stupid-backoff language-model scores of documents, from counts over all of them.

A word scores the share count(run) / count(run without the word) of the longest run of up to
``order`` words that ends in it and that another text has too; each word by which the run had
to be shortened costs a factor of BACKOFF. A text's own counts are taken off first: with
them every run would be known, and a text of words that nobody else uses would predict
itself perfectly.

Every word and every run counts, however rare. Texts are dealt into parts. Each part sends
its distinct runs, as hashes with their counts, to the tasks that own those ranges of
hashes; they add up the counts of all parts and send the sums back, where the texts are
scored. As a part names a run only once, common runs burden no task more than rare ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.common import cut
from scorewright.llm.words import BYTE_VALUES, LOWER, chunks, run_hashes, word_places

ORDER = 3
BACKOFF = 0.4
#: Stands before the first word of each text.
START = np.uint64(1)
#: Bytes of text that are scored together; a task takes about thirty times as many.
PART_BYTES = 10 << 20
#: Bits of a run's hash. Among ten billion different runs, one in 450,000 shares its hash.
HASH_BITS = 52


def pack(values: np.ndarray) -> bytes:
    """64-bit integers with their first bytes together, then their second: small ones compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


class Runs(NamedTuple):
    """The runs of some texts. Words include the start marks; runs[k] holds those of k + 1 words."""

    text: np.ndarray  # of each word
    place: np.ndarray  # of each word in its text; 0 is the start mark
    runs: list[np.ndarray]
    last: list[np.ndarray]  # the word that each run ends in


def find_runs(texts: list[str | None], order: int) -> Runs:
    text, words = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, _, data, ends in chunks(texts):
        start, end = word_places(data)
        text.append(np.searchsorted(ends, start, "right") + first)
        words.append(run_hashes(BYTE_VALUES[LOWER[data]], start, end))
    text, words = np.concatenate(text), np.concatenate(words)
    heads = np.flatnonzero(np.diff(text, prepend=-1))
    text, words = np.insert(text, heads, text[heads]), np.insert(words, heads, START)
    heads = heads + np.arange(len(heads))
    place = np.arange(len(text)) - np.repeat(heads, np.diff(np.r_[heads, len(text)]))
    last = [np.flatnonzero(place >= k) for k in range(order)]
    runs = [run_hashes(words, at - k, at + 1) >> np.uint64(64 - HASH_BITS) for k, at in enumerate(last)]
    return Runs(text.astype(np.int32), place.astype(np.int32), runs, [at.astype(np.int32) for at in last])


def _part_counts(order: int, owners: list[int]):
    """The distinct runs of a part and their counts, a row for each owner of a range of hashes."""
    edges = np.array([(k << HASH_BITS) // len(owners) for k in range(1, len(owners))], np.uint64)

    def rows(part: pd.DataFrame) -> pd.DataFrame:
        run, n = np.unique(np.concatenate(find_runs(list(part["text"]), order).runs), return_counts=True)
        cuts = np.r_[0, np.searchsorted(run, edges), len(run)]
        found = [
            (owner, k, part["part"].iloc[0], pack(np.diff(run[a:b], prepend=np.uint64(0))), pack(n[a:b]))
            for k, (owner, a, b) in enumerate(zip(owners, cuts, cuts[1:])) if a < b
        ]
        return pd.DataFrame(found, columns=["owner", "range", "part", "steps", "counts"])

    return rows


def _sums(asked: pd.DataFrame) -> pd.DataFrame:
    """The counts of all parts together, for each part in the order of its runs."""
    runs = [np.cumsum(unpack(x), dtype=np.uint64) for x in asked["steps"]]
    known, at = np.unique(np.concatenate(runs), return_inverse=True)
    counts = np.concatenate([unpack(x) for x in asked["counts"]])
    sums = np.bincount(at, counts, len(known)).astype(np.int64)[at]
    parts = np.split(sums, np.cumsum([len(x) for x in runs])[:-1])
    return pd.DataFrame({"part": asked["part"], "range": asked["range"], "sums": [pack(x) for x in parts]})


def counts_elsewhere(found: Runs, sums: np.ndarray) -> list[np.ndarray]:
    """For each number of words, how often other texts have the run that ends in each word.

    ``sums`` are the counts over all texts of the distinct runs, in ascending order of their hashes.
    """
    out = []
    runs, text = np.concatenate(found.runs), np.concatenate([found.text[at] for at in found.last])
    order = np.argsort(runs, kind="stable")  # so that the runs of one text stay together
    runs, text = runs[order], text[order]
    new = np.diff(runs, prepend=~runs[:1]) != 0
    own = np.flatnonzero(new | (np.diff(text, prepend=-1) != 0))
    size = np.diff(np.r_[own, len(runs)])
    others = np.empty(len(runs), np.int64)
    others[order] = sums[np.cumsum(new) - 1] - np.repeat(size, size)
    for at, part in zip(found.last, np.split(others, np.cumsum([len(at) for at in found.last])[:-1])):
        out.append(np.zeros(len(found.text), np.int64))
        out[-1][at] = part
    return out


def _scores(order: int):
    def rows(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = find_runs(list(part["text"]), order)
        sums = [unpack(x).view(np.int64) for x in answers.sort_values("range")["sums"]]
        others = counts_elsewhere(found, np.concatenate([np.empty(0, np.int64), *sums]))
        score, used = np.log(np.maximum(others[0], 1)), np.ones(len(found.text), np.int64)
        for k in range(1, order):
            at = np.flatnonzero(others[k])
            score[at], used[at] = np.log(others[k][at] / others[k - 1][at - 1]), k + 1
        score += np.log(BACKOFF) * (np.minimum(found.place + 1, order) - used)
        word = found.place > 0
        text, score, alone = found.text[word], score[word], used[word] == 1
        return pd.DataFrame({
            "doc_id": part["doc_id"].astype("Int64"), "n_words": np.bincount(text, minlength=len(part)),
            "n_alone": np.bincount(text, alone, len(part)).astype(np.int64), "score": np.bincount(text, score, len(part)),
        })

    return rows


def _one_for_each_partition(spark: SparkSession, n: int) -> list[int]:
    """Numbers that repartition(n, ...) deals to n different partitions."""
    numbers = spark.range(40 * n).select(F.col("id").cast("int").alias("number"))
    rows = numbers.groupBy(F.pmod(F.hash("number"), F.lit(n))).agg(F.min("number")).collect()
    return sorted(r[1] for r in rows)


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Words and log-probabilities of each document: doc_id, n_words, log_prob, per_word, perplexity.

    Words are what white space separates, with A-Z lower-cased; the first follows a start mark.
    A word without a known run before it scores its share of the words of all other texts, and
    one that no other text has counts as seen once. Texts without words have log_prob 0 and
    neither per_word nor perplexity. The scores of rows that share a doc_id are added up.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    owners = _one_for_each_partition(spark, n)
    dealt = F.element_at(F.lit(owners), (F.pmod(F.xxhash64("doc_id", "text"), F.lit(len(owners))) + 1).cast("int"))
    texts = docs.select("doc_id", "text", dealt.alias("part")).repartition(n, "part")
    asked = texts.groupBy("part").applyInPandas(
        _part_counts(order, owners), "owner int, range int, part int, steps binary, counts binary"
    )
    sums = asked.repartition(n, "owner").groupBy("owner").applyInPandas(_sums, "part int, range int, sums binary")
    scored = cut(
        texts.groupBy("part").cogroup(sums.repartition(n, "part").groupBy("part"))
        .applyInPandas(_scores(order), "doc_id long, n_words long, n_alone long, score double")
    )
    total = scored.agg(F.sum("n_words")).first()[0] or 0
    elsewhere = F.greatest(F.lit(total) - F.col("n_words"), F.lit(1))
    summed = scored.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), F.sum(F.col("score") - F.col("n_alone") * F.log(elsewhere)).alias("log_prob")
    )
    per_word = F.when(F.col("n_words") > 0, F.col("log_prob") / F.col("n_words"))
    return summed.withColumn("per_word", per_word).withColumn("perplexity", F.exp(-F.col("per_word")))
