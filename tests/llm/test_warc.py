"""Round trips through web archives."""

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scorewright.llm import warc


def b32(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("least", [0, 3])
def test_records_come_back(spark, tmp_path, least):
    html = [None, "", "é", "<p>\r\n\r\n</p>", "x" * 3_000_000, "same", "same", "same", "", "é"] + [f"page {n}" for n in range(300)]
    rows = [(100 - n if n < 10 else n + 200, None if n == 3 else f"http://a/{n} ü\n", t, "x") for n, t in enumerate(html)]
    rows.append((None, "u", "same", "x"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string")
    folder = f"file://{tmp_path}/new/archives"
    packages = warc.write_packages(pages, folder, least)
    assert packages.agg({"records": "sum"}).first()[0] == len(rows)
    got = {r.page_id: r for r in warc.read_packages(packages, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, text, _ in rows:
        data, r = (text or "").encode(), got[page_id]
        same = [p for p, _, t, _ in rows if (t or "") == (text or "") and p is not None]
        first = min(same) if len(data) >= least else page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), b32(data))
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert r.payload == (data if first == page_id else None)
    empty = warc.write_packages(pages.limit(0), folder)
    assert warc.read_packages(empty, folder).count() == 0


def test_archives_are_read_by_as_many_tasks_as_wrote_them(spark, tmp_path):
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "concat('page ', id) AS html")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # merges the few rows of this test into one task
    spark.conf.set(merging, "false")
    try:
        packages = warc.write_packages(pages, f"file://{tmp_path}/many")
    finally:
        spark.conf.unset(merging)
    readers = warc.read_packages(packages, f"file://{tmp_path}/many").groupBy(F.spark_partition_id()).count().collect()
    assert len(readers) == packages.count() > 3 and sum(r["count"] for r in readers) == 400


def test_damaged_payloads_are_refused():
    record = warc.record_bytes(1, "http://a/", b"some page", b32(b"some page"), None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(record)[-1] == b"some page"
    # Damage made up for the test: another byte, and a byte less.
    for damaged in (record.replace(b"some page", b"same page"), record[: -len(b"e\r\n\r\n")]):
        with pytest.raises(ValueError, match="damaged record"):
            warc.parse_record(damaged)


def test_members_of_zip64_packages_are_found(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.comment = b"made up for this test"
        package.writestr("one", b"1" * 50)
        package.writestr("packed", b"2" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("two", b"3" * 60)
    members = warc.zip_members(pa.BufferReader(out.getvalue()))
    assert {n: out.getvalue()[a : a + k] for n, (a, k) in members.items()} == {"one": b"1" * 50, "two": b"3" * 60}
