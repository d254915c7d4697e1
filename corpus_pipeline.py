"""Turns a table of raw documents into clean training tokens, stage by stage.

Each stage reads what the one before it kept. ``run`` writes every stage's result as Parquet
below the session's output folder and goes on from those files, so a stage that fails can be
repeated without those before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm import byte_pairs, decontaminate, passages, simhash, toxicity
from scorewright.llm.common import fresh_name
from scorewright.llm.queries import RANKS, TOXIC_FROM, read
from scorewright.session import output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a model fitted on the labelled ones takes for toxic."""
    labels = read(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    name = fresh_name(docs, "toxicity")
    return docs.withColumn(name, toxicity.score(F.col("text"), model)).where(F.col(name) < TOXIC_FROM).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group with nearly equal fingerprints."""
    return simhash.keep_first_of_each(docs, shingle=4, radius=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts runs of 20 or more words that an earlier document has already."""
    return passages.drop_repeats(docs, window=20)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold 10 words in a row of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids, and whether they decode to the text."""
    model = byte_pairs.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    own, ids, same = (fresh_name(docs, n) for n in ("own", "token_ids", "decodes"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumn(own, model.round_trip(F.col("text"))).select(
        *docs.columns, F.col(own)["ids"].alias(ids), (F.col(own)["decoded"] == text).alias(same)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_text),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean documents of ``sf_dir`` with their token ids."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for n, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
