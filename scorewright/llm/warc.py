"""Web archives: WARC records in ZIP packages, written and read by many tasks.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, in which each
record is a gzip member of its own, and ``indexes/index.cdxj``, with the place of each
record. The reader never unpacks a package. It finds the members through the ZIP central
directory (or its ZIP64 form) and reads the byte ranges of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.common import LAST_ID, cut

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of records after which a task starts a new package, and bytes of one range read.
PACKAGE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20
RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def record_bytes(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))).replace("%", "") + "%")
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http + (payload if refers_to is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """Fields of RECORD from one record; an error if a response's payload isn't what its headers say."""
    top, rest = data.split(b"\r\n\r\n", 1)
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    block = rest[: int(head["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
    page = lambda field: int(v) if (v := head.get(field, "")[len("<urn:page:") : -1]) else None
    revisit = head["WARC-Type"] == "revisit"
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged record {head['WARC-Record-ID']}: its payload differs from its length or digest")
    return (
        page("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], size,
        digest, page("WARC-Refers-To"), None if revisit else payload,
    )


def _packages(folder: str, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        row = next(rows, None)
        while row is not None:
            path = f"{base}/{uuid.uuid4().hex}.wacz"  # a repeated task writes another file; only returned ones count
            index, at = [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w") as package:
                with package.open(DATA, "w", force_zip64=True) as member:
                    while row is not None and at < PACKAGE_BYTES:
                        page_id, url, html, sha1, refers_to = row
                        page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                        digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                        record = record_bytes(page_id, url, html.encode(), digest, refers_to, date)
                        packed = gzip.compress(record, 4, mtime=0)
                        member.write(packed)
                        index.append(json.dumps({"page": page_id, "offset": at, "length": len(packed)}))
                        at += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"path": [path.rsplit("/", 1)[1]], "records": [len(index)]})

    return write


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html); returns path and records.

    Of records with equal payloads of at least ``least_bytes`` bytes, that with the smallest
    page_id keeps the payload and the others refer to it. Null html counts as empty. A null
    page_id comes last; rows that repeat the smallest page_id all keep their payload.
    ``folder`` is a URI that every executor can write to, such as ``file:///shared/archives``.
    """
    key = F.coalesce("page_id", F.lit(LAST_ID))
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    # Kept on its own, so that the join below can split the partition of a payload that many pages share.
    firsts = cut(
        pages.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.min(key).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("sha1", "first")
    )
    refers_to = F.when(key != F.col("first"), F.col("first"))
    records = pages.join(firsts, "sha1", "left").select("page_id", "url", "html", "sha1", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    return cut(records.mapInPandas(_packages(folder, date), "path string, records long"))


def zip_members(source) -> dict[str, tuple[int, int]]:
    """Start and size of each stored member of a ZIP file that is open for random access."""
    size = source.size()
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        (at,) = struct.unpack("<Q", source.read_at(20, tail_at + end - 20)[8:16])  # the ZIP64 locator stands before
        count, length, start = struct.unpack("<QQQ", source.read_at(56, at)[32:56])
    directory, at, members = source.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, full, name_n, extra_n, note_n = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        while extra:  # the ZIP64 field has those values, in this order, that don't fit in 32 bits
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + n :]
        if method == 0:
            own_name_n, own_extra_n = struct.unpack("<HH", source.read_at(4, header + 26))
            members[name] = (header + 30 + own_name_n + own_extra_n, packed)
        at += 46 + name_n + extra_n + note_n
    return members


def _records(folder: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch["path"]):
            with store.open_input_file(f"{base}/{path}") as source:
                members = zip_members(source)
                (data, _), (index, size) = members[DATA], members[INDEX]
                places = [(x["offset"], x["length"]) for x in map(json.loads, source.read_at(size, index).splitlines())]
                first = 0
                for n, (offset, length) in enumerate(places):
                    start = places[first][0]
                    if n == len(places) - 1 or offset + length - start >= RANGE_BYTES:
                        block = source.read_at(offset + length - start, data + start)
                        rows = [parse_record(gzip.decompress(block[o - start : o - start + k])) for o, k in places[first : n + 1]]
                        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
                        yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})
                        first = n + 1

    return read


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """The records of the packages that ``path`` names in ``folder``: a row with RECORD's columns each.

    A task reads the packages of one partition of ``packages``. Those that ``write_packages``
    returns lie as they were written, so as many tasks read archives as wrote them.
    """
    return packages.select("path").mapInPandas(_records(folder), RECORD)
