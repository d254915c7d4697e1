"""The whole pipeline on a small made-up corpus: what must go goes, clean documents stay."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_only(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=rng.randint(3, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    rows, labels = [], []
    for n in range(400):  # "zorp" is made up for the test and marks toxic texts
        toxic = n % 8 == 0
        rows.append((n, text(300) + (" zorp zorped" if toxic else ""), "en", "s", 0))
        labels.append((n, 1, int(toxic)))
    item, passage = text(40), text(60)
    rows += [(1000, rows[1][1] + " end", "en", "s", 0), (1001, rows[1][1], "en", "s", 0)]
    rows += [(1002, text(30) + " " + item, "en", "s", 0), (1003, text(300) + " zorp zorped", "en", "s", 0)]
    rows += [(1004, text(200) + " " + passage, "en", "s", 0), (1005, passage + "  " + text(200), "en", "s", 0)]
    rows += [(1006, None, None, None, None), (1007, "", "en", "s", 0)]
    write = lambda name, data, kind: spark.createDataFrame(data, kind).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", labels, "doc_id long, quality int, toxic int")
    write("benchmark", [(1, item)], "item_id long, text string")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {n for n in range(400) if n % 8} | {1004, 1005, 1006}
    assert set(got) == clean  # the null and the empty text are one group
    assert all(r.decodes for r in got.values())
    assert got[1005].text == " ".join(rows[-3][1].split()[60:]) and got[1004].text == rows[-4][1]
