"""Fingerprints of texts and edited texts against plain string handling."""

import hashlib
import random

from scorewright.llm import merkle


def test_edits_and_likeness(spark):
    rng = random.Random(4)
    sentence = lambda: " ".join("".join(rng.choices("abcé🙂", k=4)) for _ in range(6)) + "."
    texts = [None, "", "ab", "abcd", "x" * 300_000] + [
        "\n".join(" ".join(sentence() for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(4, 30))) for _ in range(60)
    ]
    texts += texts[20:23]
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 9) for i, t in zip(ids, texts)], "doc_id long, text string, key int")
    got = {r.doc_id: r for r in merkle.edit_report(docs).collect()}
    text = {i: t or "" for i, t in zip(ids, texts)}
    order = sorted(text)
    for a, b in zip(order, order[1:] + order[:1]):
        own, quarter = text[a], len(text[a]) // 4
        edited = own[: len(own) - quarter] + text[b][:quarter]
        assert got[a].n_chars == len(own) and got[a].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[a].fingerprint == got[a].edited_fingerprint) == (own == edited)
        assert (got[a].near_next == 1) == (own == text[b])
        if len(own) > 500 and "." in own:
            assert got[a].near_edited > 0.5 and got[a].near_next < 0.1
    assert len({r.fingerprint for r in got.values()}) == len(set(text.values()))


def test_line_breaks_and_spaces_count(spark):
    texts = ["One.\nTwo. Three.", "One. Two.\nThree.", "One. Two. Three.", "One. Two. Three. ", "One. Two. Three.\n", "\nOne. Two. Three."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = merkle.edit_report(docs).collect()
    assert len({r.fingerprint for r in got}) == len(texts)
    assert all(r.near_next < 1 for r in got)


def test_one_row_repeated_and_null_ids_and_no_rows(spark):
    rows = [(None, "a. b. c. d."), (3, "e. f."), (3, "e. f."), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in merkle.edit_report(docs).collect()) == ["3", "3", "3", "None"]
    assert merkle.edit_report(docs.limit(1)).first().near_next == 1
    assert merkle.edit_report(docs.limit(0)).count() == 0
