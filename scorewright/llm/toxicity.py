"""Toxicity scores of texts from a factorization machine over hashed terms.

The terms of a text are its distinct words and the beginnings of its words, hashed. Besides
a weight for each term, the model has a short vector for each, and the product of two
vectors is the weight of the pair: an insult near the mention of a group can count for
more than both do alone, which a sum of weights can't express.

The model is fitted in one task on a sample of labelled texts of bounded size. Terms enter it
that tell the labels apart in that sample, be it alone or together with another term, so it
stays small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.words import BYTE_VALUES, LOWER, chunks, mix, run_hashes, word_places

#: All but letters and bytes above ASCII separate terms.
SEPARATORS = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b > 127) for b in range(256)])
BEGINNINGS = (4, 6)
TERM_BITS = 22
#: Labelled texts that the model is fitted on, at most.
SAMPLE_ROWS = 12_000
#: How many standard errors a term's shares in toxic and other texts must lie apart.
APART = 4.5
LEAST_TEXTS = 3
#: The same for texts that have two terms, and how much more that must be than for either term alone.
PAIR_APART, PAIR_GAIN = 6.0, 2.0
#: Terms whose pairs are looked at: those that split the texts most evenly. A rarer term that matters in pairs
#: is much commoner in toxic texts than in others, and so is found alone.
PAIRED_TERMS = 2048
LEAST_PAIRS = 20
FACTORS = 4


class Machine(NamedTuple):
    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, text: np.ndarray, term: np.ndarray, texts: int) -> np.ndarray:
        """Probability for each of ``texts`` texts; ``term`` numbers the model's terms in text[i]."""
        logit = self.bias + np.bincount(text, self.weights[term], texts)
        for f in self.factors.T:
            logit += (np.bincount(text, f[term], texts) ** 2 - np.bincount(text, f[term] ** 2, texts)) / 2
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def text_terms(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, text, term): distinct hashed terms of texts[first:last]; text 0 is the first."""
    for first, last, data, ends in chunks(texts):
        start, end = word_places(data, SEPARATORS)
        values = BYTE_VALUES[LOWER[data]]
        text = np.searchsorted(ends, start, "right").astype(np.uint64)
        found = [(text, run_hashes(values, start, end))]
        for n in BEGINNINGS:
            long = end - start >= n
            found.append((text[long], mix(run_hashes(values, start[long], start[long] + n) + np.uint64(n))))
        keys = np.concatenate([t << np.uint64(TERM_BITS) | h >> np.uint64(64 - TERM_BITS) for t, h in found])
        keys = np.unique(keys)
        yield first, last, (keys >> np.uint64(TERM_BITS)).astype(np.int64), (keys & np.uint64((1 << TERM_BITS) - 1)).astype(np.int32)


def _apart(ones: np.ndarray, others: np.ndarray, toxic: float, clean: float) -> np.ndarray:
    """Standard errors between the shares of toxic and of clean texts that have something, from the texts with it."""
    share = (ones + others) / (toxic + clean)
    return np.abs(ones / toxic - others / clean) / (np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean)) + 1e-12)


def telling_terms(text: np.ndarray, term: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The terms that tell toxic texts from others, alone or with another term in the same text."""
    n, size = len(toxic), 1 << TERM_BITS
    labels = max(1, toxic.sum()), max(1, n - toxic.sum())
    ones, texts = np.bincount(term, toxic[text], size), np.bincount(term, minlength=size)
    alone = _apart(ones, texts - ones, *labels)
    single = np.flatnonzero((alone > APART) & (texts >= LEAST_TEXTS))

    common = np.argsort(-texts * (n - texts), kind="stable")[:PAIRED_TERMS]
    column = np.full(size, -1, np.int32)
    column[common] = np.arange(PAIRED_TERMS)
    both = np.zeros((2, PAIRED_TERMS, PAIRED_TERMS), np.float32)  # clean and toxic texts with both terms
    for first in range(0, n, 2000):
        own = (text >= first) & (text < first + 2000) & (column[term] >= 0)
        has = np.zeros((min(2000, n - first), PAIRED_TERMS), np.float32)
        has[text[own] - first, column[term[own]]] = 1
        for label in (0, 1):
            rows = has[toxic[first : first + 2000] == label]
            both[label] += rows.T @ rows
    either = np.maximum(alone[common][:, None], alone[common])
    together = _apart(both[1], both[0], *labels)
    telling = (together > PAIR_APART) & (together > either + PAIR_GAIN) & (both.sum(0) >= LEAST_PAIRS)
    return np.union1d(single, common[telling.any(1)])


def fit(text: np.ndarray, term: np.ndarray, toxic: np.ndarray, steps: int = 300) -> Machine:
    """Fits the machine by gradient descent with Adam steps."""
    terms = telling_terms(text, term, toxic)
    own = np.isin(term, terms)
    text, term = text[own], np.searchsorted(terms, term[own])

    n, rng = len(toxic), np.random.default_rng(1)
    rate = min(max(toxic.mean() if n else 0, 1e-3), 1 - 1e-3)
    state = [np.array([np.log(rate / (1 - rate))]), np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS))]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1 if n else 1):
        _, weights, factors = state
        miss = (Machine(terms, state[0][0], weights, factors).scores(text, term, n) - toxic) / n
        sums = np.stack([np.bincount(text, f[term], n) for f in factors.T], 1)
        linear = np.bincount(term, miss[text], len(terms))
        pairs = np.stack([np.bincount(term, (miss * s)[text], len(terms)) for s in sums.T], 1)
        slopes = [np.array([miss.sum()]), linear + 1e-4 * weights, pairs - factors * linear[:, None] + 1e-3 * factors]
        for x, slope, m, v in zip(state, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            x -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Machine(terms, float(state[0][0]), state[1], state[2])


def _fit_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    text, term, toxic, rows = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0)], 0
    for batch in batches:
        for first, _, own, terms in text_terms(list(batch["text"])):
            text.append(own + first + rows)
            term.append(terms)
        toxic.append(batch["toxic"].to_numpy(float))
        rows += len(batch)
    model = fit(np.concatenate(text), np.concatenate(term), np.concatenate(toxic))
    yield pd.DataFrame({
        "terms": [model.terms], "bias": [model.bias], "weights": [model.weights], "factors": [model.factors.ravel()]
    })


def learn(labelled: DataFrame) -> Machine:
    """Fits a machine on rows of text and ``toxic`` (0 or 1); rows without a label are left out.

    Of more than SAMPLE_ROWS rows, those with the smallest hashes of their doc_id are used.
    """
    sample = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    chosen = sample.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).distinct()
    rows = sample.join(F.broadcast(chosen), sample["doc_id"].eqNullSafe(chosen["doc_id"]), "left_semi")
    fitted = rows.select("text", "toxic").repartition(1).sortWithinPartitions("text", "toxic").mapInPandas(
        _fit_rows, "terms array<long>, bias double, weights array<double>, factors array<double>"
    ).first()
    if fitted is None:  # no rows at all
        return fit(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0))
    terms = np.array(fitted.terms, np.int64)
    return Machine(terms, fitted.bias, np.array(fitted.weights), np.array(fitted.factors).reshape(len(terms), FACTORS))


def score(text: Column, model: Machine) -> Column:
    """Probability that a text is toxic; for null, empty and unknown words that of a text without terms."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts))
        lookup = np.full(1 << TERM_BITS, -1, np.int32)
        lookup[model.terms] = np.arange(len(model.terms))
        for first, last, own, terms in text_terms(list(texts)):
            known = lookup[terms]
            out[first:last] = model.scores(own[known >= 0], known[known >= 0], last - first)
        return pd.Series(out)

    return scores.asNondeterministic()(text)  # so that it runs once for the score and the decision
