"""Token ids against the tiktoken library with the same ranks."""

import os

import pytest
import tiktoken

from scorewright.llm import byte_pairs


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, path, sf0001):
    ranks = byte_pairs.read_ranks(spark, path)
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    texts += ["", " ", "a", "I'll we've  it's\n\n x", "<|endoftext|>", "日本語のテキスト 🙂🙂 ñandú\t\r\n ", "0" * 700,
              "antidisestablishmentarianism" * 40, "ab" * 40_000, "\x00\x01é́", "!" * 1500]
    model = byte_pairs.BytePairs(ranks)
    got = model.encode([None, *texts])
    assert len(got[0]) == 0
    for text, ids in zip(texts, got[1:]):
        assert ids.tolist() == other.encode_ordinary(text)
        assert model.decode(ids).decode() == text


def test_report_has_a_row_for_each_row(spark, path):
    rows = [(1, None), (1, ""), (None, "one two"), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = byte_pairs.token_report(docs.selectExpr("*", "1 AS ids"), path).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (0, 2), (1, 0), (1, 0)]
    assert len({r.decoded_sha256 for r in got}) == 2
    assert byte_pairs.token_report(docs.limit(0), path).count() == 0


def test_columns_decode_to_the_text(spark, path):
    docs = spark.createDataFrame([(n, "é" * (n % 5) + f" text {n}") for n in range(1000)], "doc_id long, text string")
    model = byte_pairs.Tokenizer(spark, path)
    back = docs.withColumn("ids", model.encode(docs.text)).withColumn("back", model.decode("ids").cast("string"))
    assert back.where("back = text AND size(ids) > 0").count() == 1000
