"""Held-out accuracy of the toxicity model. All words and labels are made up for the tests."""

import random

from pyspark.sql import functions as F

from scorewright.llm import toxicity


def labelled_rows(rng, n):
    rows = []
    for k in range(n):
        words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(rng.randint(5, 200))]
        bad, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["zorp"] * bad + ["quimbies"] * group
        rng.shuffle(words)
        rows.append((k, " ".join(words), int(bad and group), "x"))
    return rows


def test_pairs_decide_held_out_labels(spark):
    docs = spark.createDataFrame(labelled_rows(random.Random(3), 3000), "doc_id long, text string, toxic int, score string")
    model = toxicity.learn(docs.where("doc_id % 3 > 0"))
    scored = docs.where("doc_id % 3 = 0").withColumn("p", toxicity.score(F.col("text"), model))
    right = scored.where("(p >= 0.3) = (toxic = 1)").count() / scored.count()
    assert right > 0.97  # a sum of weights reaches 0.75 at best


def test_pairs_of_words_that_tell_nothing_alone(spark):
    rng, rows = random.Random(5), []
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    for k in range(6000):
        toxic = rng.random() < 0.1
        both = toxic and rng.random() < 0.5  # half of all texts of either label have each word
        marks = ["zorp", "quimbies"] if both else ["vilewort"] if toxic else [rng.choice(["zorp", "quimbies"])]
        rows.append((k, " ".join(rng.sample(vocabulary, rng.randint(20, 80)) + marks), int(toxic), both))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, both boolean")
    model = toxicity.learn(docs.where("doc_id % 3 > 0"))
    scored = docs.where("doc_id % 3 = 0").withColumn("flagged", toxicity.score(F.col("text"), model) >= 0.3)
    caught = {r.both: r.share for r in scored.where("toxic = 1").groupBy("both").agg(F.avg(F.col("flagged").cast("int")).alias("share")).collect()}
    assert caught[True] > 0.95 and caught[False] > 0.95
    assert scored.where("toxic = 0 AND flagged").count() <= 5


def test_odd_tables(spark):
    rows = [(1, None, 1), (1, "", 0), (None, "a b", None), (2, "word " * 200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for labels in (docs, docs.limit(0)):
        model = toxicity.learn(labels)
        got = [r.p for r in docs.select(toxicity.score(F.col("text"), model).alias("p")).collect()]
        assert len(got) == 4 and all(0 <= p <= 1 for p in got)
    assert docs.limit(0).select(toxicity.score(F.col("text"), model)).count() == 0
