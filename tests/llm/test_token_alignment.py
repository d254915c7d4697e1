"""Alignments of two tokenizers against a plain version that encodes each whole text by itself."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from scorewright.llm import chunk_ids, token_alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows, paths):
    """doc_id and measures of (doc_id, text) rows, token by token."""
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_bytes, b_bytes = chunk_ids.ByteVocabulary(open(paths[0]).read()).tokens, chunk_ids.PieceVocabulary(open(paths[1], "rb").read()).tokens
    aligned, counts = [], Counter()
    for doc_id, text in rows:
        ia, ib = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        whole = b"".join(a_bytes[i] for i in ia) == b"".join(b_bytes[i] for i in ib) == (" " + (text or "")).encode()
        if not text or not whole:
            aligned.append((doc_id, [], [], [], []))
            continue
        ends, at = ([], []), [0, 0]
        for side, (ids, size) in enumerate(((ia, a_bytes), (ib, b_bytes))):
            for i in ids:
                at[side] += len(size[i])
                ends[side].append(at[side])
        links, groups, x, y, gx, gy = [], [], 0, 0, 0, 0
        while x < len(ia):
            links.append((ia[x], ib[y]))
            ex, ey = ends[0][x], ends[1][y]
            x, y = x + (ex <= ey), y + (ey <= ex)
            if ex == ey:
                groups.append(",".join(map(str, ia[gx:x])) + "|" + ",".join(map(str, ib[gy:y])))
                gx, gy = x, y
        counts.update(links)
        aligned.append((doc_id, ia, ib, groups, links))
    highest = Counter()
    for (_, b_id), n in counts.items():
        highest[b_id] = max(highest[b_id], n)
    return Counter(
        (doc_id, len(ia), len(ib), len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
         sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, ia, ib, groups, links in aligned
    )


def test_equals_the_plain_version(spark, paths, sf0001, monkeypatch):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    odd = ["", None, " ", "  ", " \n x  y\n\n  z \t", "<s>a</s> <|endoftext|> <unk>", "日本語 のテキスト 🙂🙂 ñandú", "a▁b c", "x" * 30_000,
           "tail  ", "\n\n", "é é ﬁ", "\x00\x1c a\x1cb \x1c c", "same text", "same text", "0x0A <0x0A>", "one  two three"]
    rows += [(None if n == 3 else 10_000 + n // 2, text) for n, text in enumerate(odd)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, block int, n_a int")
    want = plain(rows, paths)
    assert Counter(map(tuple, token_alignment.alignment_report(docs, *paths).collect())) == want
    monkeypatch.setattr(token_alignment, "BLOCK_BITS", 3)  # many blocks
    assert Counter(map(tuple, token_alignment.alignment_report(docs, *paths).collect())) == want
    assert token_alignment.alignment_report(docs.limit(0), *paths).count() == 0
    assert [r.n_links for r in token_alignment.alignment_report(docs.where("text = ''"), *paths).collect()] == [0]


def test_chunks_of_a_text_have_its_ids(paths, monkeypatch):
    vocabulary = chunk_ids.ByteVocabulary(open(paths[0]).read())
    texts = ["Hello  world\n\n  again and again", None, "", " x ", "\t\ty  \n", "it's I'll\n 's"] * 3
    found, known = [], []
    monkeypatch.setattr(chunk_ids, "KNOWN_CHUNKS", 5)  # starts afresh for each slice
    monkeypatch.setattr(chunk_ids, "SLICE_CHARS", 20)
    chunks = chunk_ids.KnownChunks(lambda new: known.extend(
        ids.tolist() for new_one in new for ids, _ in [chunk_ids.encode_chunks(vocabulary, [new_one])]), known.clear)
    for first, last, numbers, sizes in chunks.slices(texts):
        own = iter(numbers.tolist())
        found += [[i for _ in range(n) for i in known[next(own)]] for n in sizes.tolist()]
    assert found == [vocabulary.encode([t or ""])[0] for t in texts]
