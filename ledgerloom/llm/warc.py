"""Web archives (WARC 1.1): writing page captures and assembling them again.

A capture is a transaction of three records: the request, the response (or a
revisit, when the same payload is archived already) and metadata.  Request
and metadata name the response in ``WARC-Concurrent-To``; reading the archive
joins them through it into one nested row per capture.

Records are ASCII headers around UTF-8 text, so Spark's own text writer and
reader move them: files are committed with the job, lie wherever Spark can
write, and are never held whole in memory.  Archives are gzip files, each
read by one task from start to end.

Defined cases: a null payload is an empty one; a null address is left out of
the headers; rows equal in id, address and payload are one capture; a payload
that contains the start of a record is read back whole, by its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize

_OPENING = "WARC/1."
_END = "\r\n"
RECORDS_PER_FILE = 30_000
RECORD = ("kind string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "payload_bytes long, payload_digest string, fields map<string,string>, payload binary")


def _record(kind: Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A whole record; a header whose value is null is left out.  The text
    writer adds the last line feed."""
    lines = [F.concat(F.lit(name + ": "), value, F.lit(_END)) for name, value in
             [("WARC-Type", kind), ("WARC-Record-ID", record_id), *headers]]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END + _END))
    return F.concat(F.lit("WARC/1.1" + _END), *[F.coalesce(x, F.lit("")) for x in lines], length, block, F.lit(_END + "\r"))


def _urn(*parts: Column) -> Column:
    """A record id that follows from what it names, so a task run again writes the same one."""
    h = F.md5(F.concat_ws("|", *parts))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def write_captures(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 1000) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files
    in the new folder ``path``.  Of equal payloads of at least
    ``min_revisit_bytes`` the capture with the largest id holds the payload,
    the others revisit it."""
    page = pages.select(
        F.col("page_id").cast("string").alias("id"), "page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    narrow = materialize(page.select("page_id", "url", "digest", "bytes"), "page-digests")
    record_id = lambda kind: _urn(F.lit(kind), F.coalesce("id", F.lit("")), F.coalesce("url", F.lit("")), F.col("digest"))
    newest = F.max(F.struct(F.col("page_id").isNotNull(), F.col("page_id").alias("page_id"), F.col("url").alias("url")))
    groups = (
        narrow.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
        .agg(newest.alias("of"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    revisits = (
        narrow.where(F.col("bytes") >= min_revisit_bytes).join(groups, "digest")
        .where(~(F.col("page_id").eqNullSafe(F.col("of.page_id")) & F.col("url").eqNullSafe(F.col("of.url"))))
        .select(
            F.col("page_id").alias("_id"), F.col("url").alias("_url"), F.col("digest").alias("_digest"),
            _urn(F.lit("response"), F.coalesce(F.col("of.page_id").cast("string"), F.lit("")), F.coalesce("of.url", F.lit("")), F.col("digest")).alias("refers_to"),
        ).distinct()
    )
    same = F.col("page_id").eqNullSafe(F.col("_id")) & F.col("url").eqNullSafe(F.col("_url")) & (F.col("digest") == F.col("_digest"))
    all_pages = page.join(revisits, same, "left")
    again = F.col("refers_to").isNotNull()
    response_id = record_id("response")
    shared = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    joined = [*shared, ("WARC-Concurrent-To", response_id)]
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    records = F.array(
        _record(F.lit("request"), record_id("request"), [*joined, ("Content-Type", F.lit("application/http; msgtype=request"))],
                F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))),
        _record(F.when(again, "revisit").otherwise("response"), response_id,
                [*shared, ("WARC-Refers-To", F.col("refers_to")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
                 ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                 ("Content-Type", F.lit("application/http; msgtype=response"))],
                F.concat(http, F.when(again, "").otherwise(F.col("html")))),
        _record(F.lit("metadata"), record_id("metadata"), [*joined, ("Content-Type", F.lit("application/warc-fields"))],
                F.concat(F.coalesce(F.concat(F.lit("page-id: "), "id", F.lit(_END)), F.lit("")),
                         F.lit("payload-bytes: "), F.col("bytes").cast("string"), F.lit(_END))),
    )
    all_pages.select(F.explode(records)).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip", lineSep="\n")


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode("utf-8", "replace").split(_END))
    return {name.lower(): value for name, colon, value in lines if colon}


def _parse(head: bytes, block: bytes, with_payload: bool) -> dict:
    h = _fields(head)
    kind = h.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
    return {
        "kind": kind, "record_id": h.get("warc-record-id"), "concurrent_to": h.get("warc-concurrent-to"),
        "refers_to": h.get("warc-refers-to"), "target_uri": h.get("warc-target-uri"),
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest() if payload is not None else (h.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
        "fields": list(_fields(block).items()) if kind == "metadata" else None,
        "payload": payload if with_payload else None,
    }


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the gzipped archives in ``path``, in the columns of :data:`RECORD`."""
    types = pa.schema([
        *[(c, pa.string()) for c in ("kind", "record_id", "concurrent_to", "refers_to", "target_uri")], ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[bytes] = []
        head, missing = b"", 0
        for batch in batches:
            found = []
            for piece in batch.column(0).to_pylist():
                if missing > 0:  # the payload itself held the opening of a record
                    piece = _OPENING.encode() + piece
                    parts.append(piece)
                    missing -= len(piece)
                elif b"\r\n\r\n" in piece:
                    head, _, block = piece.partition(b"\r\n\r\n")
                    length = int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)[1])
                    parts, missing = [block], length - len(block)
                else:
                    continue  # what precedes the first record
                if missing <= 0:
                    found.append(_parse(head, b"".join(parts)[:length], with_payload))
                    parts = []
            if found:
                yield pa.RecordBatch.from_pylist(found, types)

    text = spark.read.text(path, lineSep=_OPENING)
    return text.select(F.col("value").cast("binary")).mapInArrow(run, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id`` and the ``response`` (or
    revisit), ``request`` and ``metadata`` records, null where one is missing."""
    part = F.struct(*[F.col(c) for c in records.columns if c != "fields"], F.to_json("fields").alias("fields"))
    one = lambda *kinds: F.max(F.when(F.col("kind").isin(*kinds), part))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        one("response", "revisit").alias("response"), one("request").alias("request"), one("metadata").alias("metadata")
    )
