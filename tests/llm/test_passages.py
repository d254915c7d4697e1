"""Repeated passages against a comparison of every window."""

import hashlib
import random

from scorewright.llm import passages


def plain(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words, gone = (text or "").split(), set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_removal_equals_all_windows(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["a", "b", "é", "ño", "c,"])
    pool = [[word() for _ in range(rng.randint(18, 70))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "z " * 90), (None, " ".join(pool[0] + pool[1]))]
    for n in range(3, 160):
        words = []
        for _ in range(rng.randint(0, 6)):
            run = rng.choice(pool)
            a = rng.randrange(len(run))
            words += run[a : a + rng.randint(1, 70)] if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 40))]
        rows.append((n * 7 % 1000, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(2000 + n, rows[20][1]) for n in range(30)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(7)
    got = {r.doc_id: tuple(r)[1:] for r in passages.repeat_report(docs).collect()}
    want = plain(rows, 20)
    assert got == want
    assert 30 < sum(0 < w[1] < w[0] for w in want.values())


def test_cleaned_table(spark):
    run = " ".join(f"w{n}" for n in range(40))
    rows = [(5, f"x\n{run}", 1, "k"), (7, f"tail  of {run} it", 1, "k"), (7, "other version", 1, "k"), (8, run, 1, None),
            (9, "short  text", 1, None), (9, "short  text", 1, None), (10, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, own string")
    got = sorted((r.doc_id, r.text or "", r.n_chars) for r in passages.drop_repeats(docs).collect())
    assert got == [(5, f"x\n{run}", len(run) + 2), (7, "other version", 13), (7, "tail  of it", 11),
                   (9, "short  text", 11), (9, "short  text", 11), (10, "", None)]
    assert passages.drop_repeats(docs).columns == docs.columns
    assert passages.repeat_report(docs.limit(0)).count() == 0


def test_what_is_left_keeps_its_layout(spark):
    run = " ".join(f"w{n}" for n in range(30))
    texts = {2: (f"é  a\n\n    b {run}\n\n  c\td\n", "é  a\n\n    b\n\n  c\td\n"), 3: (f"a\n\n{run} b\n c", "a\n\nb\n c"),
             4: (f"  {run}\na\n b", "  a\n b"), 5: (f"g\n h {run}\n", "g\n h\n"), 6: (f"i\tj {run} x\n{run}", "i\tj x")}
    docs = spark.createDataFrame([(1, run), *((n, t) for n, (t, _) in texts.items())], "doc_id long, text string")
    got = {r.doc_id: r.text for r in passages.drop_repeats(docs).collect()}
    assert got == {1: run} | {n: left for n, (_, left) in texts.items()}


def test_very_long_text(spark):
    text = " ".join(f"v{n % 150_000}" for n in range(300_000))
    assert passages.repeat_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().n_removed == 150_000


def test_common_anchors_are_dealt_out_without_loss(spark, monkeypatch):
    monkeypatch.setattr(passages, "COMMON_SHARE", 0.001)
    test_removal_equals_all_windows(spark)
