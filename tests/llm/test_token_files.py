"""Token id files: exact round trips of ids, ranges of a shard, and documents in order."""

import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorewright.llm import chunk_ids, token_files


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_grammar_gives_all_ids_back():
    rng = np.random.default_rng(3)
    words = [rng.integers(3, 500, rng.integers(1, 9)) for _ in range(60)]
    ids = np.concatenate([words[w] for w in rng.integers(0, 60, 20_000)] + [np.full(999, 7), [2, 2, 7]]).astype(np.int32)
    ids[rng.integers(0, len(ids), 300)] = 2
    grammar, symbols = token_files.compress(ids, 500)
    assert len(symbols) < 0.35 * len(ids)
    assert (grammar.expand(symbols) == ids).all()
    assert all(len(grammar.expand(np.array([500 + n]))) == size for n, size in enumerate(grammar.sizes))
    for few in ([2], [5, 2], [5] * 40):
        grammar, symbols = token_files.compress(np.array(few, np.int32), 500)
        assert grammar.expand(symbols).tolist() == few


@pytest.mark.parametrize("vocabulary", [600, 70_000])
def test_any_range_of_a_shard_can_be_read(vocabulary):
    rng = np.random.default_rng(4)
    sizes = np.array([1, 400, 1, 2000, 37])
    ids = np.concatenate([np.append(np.tile(rng.integers(3, 600, 5), 400)[: n - 1], 2) for n in sizes])
    file = io.BytesIO()
    token_files.write_shard(file, [4, None, 5, 9, 2**40], ids, sizes, vocabulary)
    file.seek(0)
    shard = token_files.Shard(file)
    assert len(file.getvalue()) < 2 * len(ids) and shard.has_id.tolist() == [True, False, True, True, True]
    ends = np.r_[0, np.cumsum(sizes)]
    for first in range(5):
        for last in range(first, 6):
            assert (shard.documents(first, last) == ids[ends[first] : ends[last]]).all()
    for _ in range(200):
        first, last = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
        if first < last:
            assert (shard.between(first, last) == ids[first:last]).all()


def test_documents_read_back_in_order(spark, path, sf0001, tmp_path):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    rows = rows[::-1] + [(3, None), (3, None), (10**12, ""), (None, "last one"), (-4, "x" * 50_000 + "<|endoftext|>  \n")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, part int")
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    ids = lambda text: np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
    own = sorted(((d is None, d or 0), len(i := ids(t)), zlib.crc32(i.tobytes())) for d, t in rows)
    for shard_ids in (token_files.SHARD_IDS, 3000):
        folder = f"file://{tmp_path}/{shard_ids}"
        files = token_files.write_token_files(docs, path, folder, shard_ids)
        got = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
        starts = np.cumsum([0] + [r.n_tokens for r in got])
        assert [r.start for r in got] == starts[:-1].tolist()
        assert [(r.doc_id is None, r.doc_id or 0) for r in got] == [d for d, *_ in own]
        assert sorted(((r.doc_id is None, r.doc_id or 0), r.n_tokens, r.ids_crc32) for r in got) == own
        assert files.count() > (4 if shard_ids == 3000 else 0)
    empty = token_files.write_token_files(docs.limit(0), path, f"file://{tmp_path}/none")
    assert token_files.read_token_files(empty, f"file://{tmp_path}/none").count() == 0


def test_cut_texts_have_their_ids(path):
    vocabulary, rng = chunk_ids.ByteVocabulary(open(path).read()), random.Random(8)
    parts = ["a", "Éx", "don't", "'s", "'", " ", "  ", "\n", "\n\n", "\t", "\r\n", ".", "?!", "_", "²", "7", "日本", "e\u0301", "\x1c", "\x85", "\xa0", "\u2003", "ǆ", "ßt", "<|endoftext|>", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    got = [row for _, _, ids, sizes in token_files.DocumentIds(vocabulary).encode(texts) for row in np.split(ids, np.cumsum(sizes)[:-1])]
    assert [row.tolist() for row in got] == [[*ids, 2] for ids in vocabulary.encode(texts)]
