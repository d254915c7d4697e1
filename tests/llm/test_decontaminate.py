"""Benchmark passages against a plain search of every window."""

import hashlib
import random
import re

from scorewright.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items, window):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        own = words(item)
        runs = [own[i : i + window] for i in range(max(1, len(own) - window + 1))] if own else []
        for run in runs:
            for i in range(len(doc) - len(run) + 1):
                if doc[i : i + len(run)] == run:
                    hit.update(range(i, i + len(run)))
                    found.add(str(name))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def made_up_tables(rng):
    word = lambda: "".join(rng.choices("abÉ1", k=rng.randint(1, 3)))
    items = [(n, " ".join(word() for _ in range(rng.randint(8, 30)))) for n in range(30)]
    items += [(30, "Ab1"), (31, "..."), (32, None), (33, ""), (34, items[3][1]), (2, items[2][1])]
    texts = [None, "", "!", "ab1", "AB1,x"]
    for _ in range(150):
        own = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            item = words(rng.choice(items[:30])[1])
            a = rng.randrange(len(item))
            own[rng.randint(0, len(own)):0] = item[a : a + rng.randint(5, 30)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(own))
    return items, texts


def test_report_equals_plain_search(spark, monkeypatch):
    items, texts = made_up_tables(random.Random(3))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {n: plain(t, items, 10) for n, t in enumerate(texts)}
    got = {r[0]: tuple(r[1:]) for r in decontaminate.benchmark_report(docs, bench).collect()}
    assert got == want
    assert 20 < sum(w[-1] for w in want.values()) < len(texts)
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 400)
    monkeypatch.setattr(decontaminate, "CHUNK_BYTES", 500)
    got = {r[0]: tuple(r[1:]) for r in decontaminate.benchmark_report(docs, bench).collect()}
    assert got == want


def test_long_text_empty_tables_and_clashing_columns(spark):
    item = " ".join(f"q{i}" for i in range(12))
    long = "x " * 300_000 + item + " y" * 10
    docs = spark.createDataFrame([(1, long, 7), (None, "a b", 8)], "doc_id long, text string, passages long")
    bench = spark.createDataFrame([(None, item)], "item_id long, text string")
    kept = decontaminate.drop_contaminated(docs, bench).collect()
    assert [tuple(r) for r in kept] == [(None, "a b", 8)]
    report = decontaminate.benchmark_report(docs, bench).where("doc_id = 1").first()
    assert (report.n_words, report.n_hit, report.n_items) == (300_022, 12, 0)
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 2
    assert decontaminate.benchmark_report(docs.limit(0), bench).count() == 0
