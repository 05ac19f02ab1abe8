"""Web pages in WARC archives: one record for each page, repeats as revisits, long records in segments.

Writing: pages become HTTP responses in chunked transfer coding. Pages with
equal payload refer to the first of them. Records longer than a segment go on
in continuation records.

Reading: continuation records are grouped by the record they continue, put in
order of segment number and checked against the total length, then the HTTP
framing is taken off and the payload checked against its digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import listed as written, map_batches
from marketlake.llm.files import open_file, read_files, write_files
from marketlake.session import find_package

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
RECORD_ID = "urn:x-page:"
#: Header fields of our own; other readers skip them.
PAGE_ID, REFERS_TO_PAGE = "X-Page-ID", "X-Refers-To-Page-ID"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = pa.schema(
    [
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to_record", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("segment", pa.int64()),
        ("total_length", pa.int64()),
        ("url", pa.string()),
        ("content", pa.binary()),
    ]
)
PAGE_COLUMNS = (
    "record_id string, page_id long, record_type string, refers_to_record string, refers_to long, "
    "payload_digest string, segment long, total_length long, url string, content binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    chunks = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; an error if a chunk or the end is missing. Chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size, start = int(body[at:line_end].split(b";")[0], 16), line_end + 2
        if size == 0:
            return b"".join(parts)
        if body[start + size : start + size + 2] != b"\r\n":
            raise ValueError("a chunk has another length than stated")
        parts.append(body[start : start + size])
        at = start + size + 2


def record(fields: dict[str, str | int | None], content: bytes) -> bytes:
    """One compressed WARC record; fields without a value are left out."""
    fields = fields | {"Content-Length": len(content)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n", 4, mtime=0)


def page_records(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to_record: str | None,
    refers_to: int | None,
    date: str,
    segment_bytes: int = SEGMENT_BYTES,
) -> Iterator[bytes]:
    """The records of a page: a revisit if it refers to another page's record, else a response and its continuations."""
    fields = {
        "WARC-Type": "response" if refers_to_record is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        PAGE_ID: page_id,
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to_record is not None:
        reference = {"WARC-Refers-To": f"<{refers_to_record}>", REFERS_TO_PAGE: refers_to}
        yield record(fields | {"WARC-Profile": SAME_PAYLOAD} | reference, HTTP_HEAD)
        return
    content = HTTP_HEAD + chunked(payload)
    segments = [content[at : at + segment_bytes] for at in range(0, len(content), segment_bytes)]
    if len(segments) == 1:
        yield record(fields, content)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield record(
            {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{record_id}:{number}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": f"<{record_id}>",
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(content) if number == len(segments) else None,
            },
            segment,
        )


def records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and content of every record of a compressed archive."""
    with gzip.GzipFile(fileobj=file) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError("a record doesn't start where the one before ends")
            fields = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            content = lines.read(int(fields["content-length"]))
            if lines.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields['warc-record-id']} has another length than stated")
            yield fields, content


def _number(field: str | None) -> int | None:
    return None if field is None else int(field)


def payload_of(content: bytes, digest: str | None) -> bytes:
    """Payload of an HTTP response; an error if it doesn't match the digest."""
    head, _, body = content.partition(b"\r\n\r\n")
    payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    if digest is not None and payload_digest(payload) != digest:
        raise ValueError("a payload doesn't match its digest")
    return payload


def first_pages(pages: DataFrame) -> DataFrame:
    """payload_sha1, first_id and first_record of every payload that several ``pages`` share.

    ``first_id`` is the smallest page_id, null if none has any, and ``first_record`` the first record_id with it.
    """
    return (
        pages.where("payload_sha1 is not null")
        .groupBy("payload_sha1")
        .agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id")).alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("payload_sha1", F.col("first.page_id").alias("first_id"), F.col("first.record_id").alias("first_record"))
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Writes every row of ``pages`` (page_id, url, html) and returns the list of archives.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with the
    smallest page_id is written in full and the others refer to it. Rows that
    repeat this page_id are written in full too, as are pages without page_id
    where no page with equal html has one. Null html counts as empty. The rows
    are stored with their record ids first, so that references stay right when
    a task runs again.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    record_id = F.concat(F.lit(f"{RECORD_ID}{uuid.uuid4().hex}:"), F.monotonically_increasing_id())
    pages = written(
        pages.select(
            record_id.alias("record_id"),
            F.col("page_id").cast("long"),
            "url",
            html.cast("binary").alias("html"),
            F.when(F.octet_length(html) >= least_bytes, F.sha1(html)).alias("payload_sha1"),
        ),
        "pages",
        compression="zstd",
    )
    marked = pages.join(first_pages(pages), "payload_sha1", "left")

    def write(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        count = 0
        for row in (dict(zip(b.schema.names, (c[i].as_py() for c in b.columns), strict=True)) for b in batches for i in range(b.num_rows)):
            for part in page_records(**row, date=date, segment_bytes=segment_bytes):
                file.write(part)
            count += 1
        return count

    other = ~F.col("first_id").eqNullSafe(F.col("page_id")) & F.col("first_record").isNotNull()
    rows = marked.select(
        "record_id",
        "page_id",
        "url",
        F.col("html").alias("payload"),
        F.when(other, F.col("first_record")).alias("refers_to_record"),
        F.when(other, F.col("first_id")).alias("refers_to"),
    )
    return write_files(rows, folder, ".warc.gz", write)


def read_archives(listed: DataFrame) -> DataFrame:
    """Every page in the listed archives: page_id, url, record_type, refers_to, payload_digest, payload and record ids.

    A revisit has no payload of its own: ``refers_to_record`` is the record_id
    of the page that has it, ``refers_to`` its page_id. The segments of a record
    may lie in any of the archives.
    """

    def read(path: str, _: int) -> Iterator[tuple]:
        with open_file(path) as file:
            for fields, content in records(file):
                digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                segment = int(fields.get("warc-segment-number", 0)) or None
                origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
                total = int(fields.get("warc-segment-total-length", 0)) or None
                kind, refers_to = fields["warc-type"], fields.get("warc-refers-to")
                page_id, refers_to_page = (_number(fields.get(name.lower())) for name in (PAGE_ID, REFERS_TO_PAGE))
                if kind == "revisit":
                    content = None
                elif segment is None:
                    content = payload_of(content, digest)
                url = fields.get("warc-target-uri")
                yield origin, page_id, kind, refers_to, refers_to_page, digest, segment, total, url, content

    def joined(segments: pa.Table) -> pa.Table:
        rows = sorted(segments.to_pylist(), key=lambda r: r["segment"])
        content = b"".join(r["content"] for r in rows)
        if [r["segment"] for r in rows] != list(range(1, len(rows) + 1)) or rows[-1]["total_length"] != len(content):
            raise ValueError(f"segments of record {rows[0]['record_id']} are missing or of another length than stated")
        whole = rows[0] | {"content": payload_of(content, rows[0]["payload_digest"]), "total_length": len(content)}
        return pa.Table.from_pylist([whole], PAGE)

    find_package(listed.sparkSession)
    found = read_files(listed, read, PAGE, PAGE_COLUMNS)
    whole = found.where("segment is null")
    rejoined = found.where("segment is not null").groupBy("record_id").applyInArrow(joined, PAGE_COLUMNS)
    return whole.unionByName(rejoined).select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_digest",
        F.col("content").alias("payload"),
        "record_id",
        "refers_to_record",
    )
