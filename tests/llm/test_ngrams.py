"""Language-model scores against plain counting."""

import math
import random
from collections import Counter

import pytest

from scorewright.llm import ngrams


def plain(rows, order):
    texts = [("".join(c.lower() if c.isascii() else c for c in t or "")).split() for _, t in rows]
    total = sum(map(len, texts))
    marked = [["^", *t] if t else [] for t in texts]
    runs = [Counter(tuple(t[i : i + k]) for k in range(1, order + 1) for i in range(len(t) - k + 1)) for t in marked]
    everywhere = sum(runs, Counter())
    out = {}
    for (doc_id, _), t, own in zip(rows, marked, runs):
        others, score = lambda run: everywhere[run] - own[run], 0.0
        for i in range(1, len(t)):
            run = tuple(t[max(0, i - order + 1) : i + 1])
            while len(run) > 1 and not others(run):
                run, score = run[1:], score + math.log(0.4)
            score += math.log(others(run) / others(run[:-1]) if len(run) > 1 else max(others(run), 1) / max(total - len(t) + 1, 1))
        out[doc_id] = (max(len(t) - 1, 0), score)
    return out


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_plain_counts(spark, order):
    rng = random.Random(2)
    pool = ["".join(rng.choices("abÉ", k=rng.randint(1, 5))) for _ in range(300)]
    rows = [(0, None), (1, " \n"), (2, "A")] + [(n, " ".join(rng.choices(pool, k=rng.randint(1, 90)))) for n in range(3, 300)]
    rows += [(300 + n, rows[9][1] + f" only{n}") for n in range(3)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int").repartition(5)
    got = {r.doc_id: r for r in ngrams.score_documents(docs, order).collect()}
    want = plain(rows, order)
    assert len(got) == len(want)
    for doc_id, (words, score) in want.items():
        assert got[doc_id].n_words == words and got[doc_id].log_prob == pytest.approx(score)
        assert (got[doc_id].perplexity is None) == (words == 0)


def test_texts_of_rare_words_are_the_least_fluent(spark):
    rng = random.Random(5)
    words = "the cat sat on a mat and saw one dog run by".split()
    rows = [(n, " ".join(rng.choices(words, k=40))) for n in range(200)]
    # Garbage made up for the test: words that no other text has.
    rows += [(1000 + n, " ".join(f"{rng.getrandbits(60):x}" for _ in range(40))) for n in range(20)]
    scored = ngrams.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    by_perplexity = [r.doc_id for r in scored.orderBy("perplexity").collect()]
    assert min(by_perplexity[-20:]) >= 1000


def test_shared_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "w " * 300_000)], "doc_id long, text string")
    assert {(r.doc_id, r.n_words) for r in ngrams.score_documents(docs).collect()} == {(1, 4), (None, 300_000)}
    assert ngrams.score_documents(docs.limit(0)).count() == 0
