"""URL verdicts against plain string handling."""

from scorewright.llm import url_filter
from scorewright.llm.url_filter import Rule

RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    stop = min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])
    return rest[:end].lower(), rest[end:stop]


def verdict(url, listed):
    host, path = parts(url)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "block" if listed else "allow"


def test_verdicts_and_listing(spark):
    listed = ["https://WWW.bad.net/a/", "http://bad.net/b.html?x#y", None, "nothing"]
    urls = [
        None, "", "example.org/es/", "http://example.org", "http://org/", "http://a.EXAMPLE.org/es/x", "http://xexample.org/es/",
        "https://example.org/en/12?q=/es/", "http://example.org/en/2", "http://a.com/fr/1", "http://a.com/de/1#/fr/", "http://a.com/",
        "ftp://bad.net/a?z=1", "http://m.bad.net/b/", "http://bad.net/c", "http://bad.net/A", "x://y://com/de/", "http://bad.net?/a",
        "http://" + "long." * 5000 + "com/de/", "http://a.com/de/1#/fr/",
    ] + [f"http://site{n}.net/{n}" for n in range(3000)]
    known = {"ftp://bad.net/a?z=1", "http://m.bad.net/b/"}
    pages = spark.createDataFrame([(n, u, True) for n, u in enumerate(urls)], "page_id long, url string, listed boolean")
    frame = spark.createDataFrame([(u,) for u in listed], "url string")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge(pages, frame, RULES).collect()}
    assert got == {n: verdict(u, u in known) for n, u in enumerate(urls)}
    assert url_filter.judge(pages, frame.limit(0), ()).where("verdict = 'block'").count() == 0
    assert url_filter.judge(pages.limit(0), frame, RULES).count() == 0


def test_full_filter_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FILTER_WORDS", 2)
    pages = spark.range(2000).selectExpr("id AS page_id", "concat('http://h.net/', id) AS url")
    found = url_filter.judge(pages, pages.where("page_id % 3 = 0"), ())
    assert found.where("(verdict = 'block') != (page_id % 3 = 0)").count() == 0 and found.count() == 2000
