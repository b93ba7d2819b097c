"""Archives against a plain reader of their files, and the job's figures against the pages."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from ledgerloom.llm import jobs, warc
from ledgerloom.session import new_workspace, prepare

LONG = "long page " * 200
# Made up for the test: payloads that look like records, line ends of all kinds, copies, and nulls.
PAGES = [
    (1, "http://a.example/1", LONG),
    (2, "http://a.example/2", LONG),
    (3, None, LONG),
    (4, "http://a.example/4", "short"),
    (5, "http://a.example/5", "short"),
    (6, "http://a.example/6", None),
    (7, "http://a.example/7", ""),
    (8, "http://a.example/8", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n" * 3),
    (9, "http://a.example/\r\n9", "\r\n\r\n ends with line feeds é漢\n\n\r\n\r\n"),
    (10, "http://a.example/10", "WARC/1."),
]
COLUMNS = "page_id long, url string, html string"


def plain_records(folder: str) -> list[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, read one after the other by their lengths."""
    found = []
    for file in Path(folder.removeprefix("file:")).glob("*.gz"):
        data, at = gzip.decompress(file.read_bytes()), 0
        while at < len(data):
            assert data[at:].startswith(b"WARC/1.1\r\n")
            end = data.index(b"\r\n\r\n", at)
            headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
            begin, length = end + 4, int(headers["Content-Length"])
            assert data[begin + length : begin + length + 4] == b"\r\n\r\n"
            found.append((headers, data[begin : begin + length]))
            at = begin + length + 4
    return found


def expected() -> dict[int, tuple]:
    """By page: size, digest, kind of record and the page it refers to."""
    payloads = {page: (html or "").encode() for page, _, html in PAGES}
    rows = {}
    for page, payload in payloads.items():
        newest = max(p for p, other in payloads.items() if other == payload) if len(payload) >= 1000 else page
        kind = ("response", None) if newest == page else ("revisit", newest)
        rows[page] = (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    return rows


def test_archives_equal_a_plain_reading(spark):
    prepare(spark)
    folder = new_workspace(spark, "archive")
    warc.write_captures(spark.createDataFrame(PAGES, COLUMNS).repartition(3), folder, "2024-04-01T00:00:00Z")
    plain = plain_records(folder)
    assert len(plain) == 3 * len(PAGES)
    read = {r.record_id: r for r in warc.read_records(spark, folder).collect()}
    assert len(read) == len(plain)
    for headers, block in plain:
        record = read[headers["WARC-Record-ID"]]
        assert (record.kind, record.concurrent_to, record.refers_to, record.target_uri) == tuple(
            headers.get(h) for h in ("WARC-Type", "WARC-Concurrent-To", "WARC-Refers-To", "WARC-Target-URI")
        )
        if record.kind == "response":
            assert bytes(record.payload) == block.partition(b"\r\n\r\n")[2] and record.payload_bytes == len(record.payload)
    captures = warc.assemble(warc.read_records(spark, folder)).collect()
    assert len(captures) == len(PAGES) and all(c.response and c.request and c.metadata for c in captures)


def test_job_tells_where_each_payload_is(spark):
    prepare(spark)
    root = new_workspace(spark, "pages")
    spark.createDataFrame(PAGES, COLUMNS).write.parquet(f"{root}/pages.parquet")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in jobs.web_archive(spark, root).collect()}
    assert got == expected()


def test_no_pages_no_records(spark):
    folder = new_workspace(spark, "archive")
    warc.write_captures(spark.createDataFrame([], COLUMNS), folder, "2024-04-01T00:00:00Z")
    assert warc.assemble(warc.read_records(spark, folder)).count() == 0
