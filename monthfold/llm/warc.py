"""WARC archives with an index, and reading of selected records by byte range.

Tasks write archive files and, first of all, an index row per record: file,
offset, length, URL and digest.  Readers sort the index rows they are given,
join neighbouring records into one read, and never scan an archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.llm import shared_files
from monthfold.llm.pieces import text_slices

#: One read spans at most so many bytes, and skips at most so many between records.
MOST_READ, MOST_GAP = 8 << 20, 64 << 10
#: Bytes of records that one task reads.
TASK_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, record_type string, path string, offset long, length long"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes, digest: str, response_id: int | None, date: str
) -> bytes:
    """One record, compressed by itself: a response, or a revisit where ``response_id`` is another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fresh = response_id == page_id
    block = http.encode() + (payload if fresh else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if fresh else 'revisit'}",
        f"WARC-Record-ID: {record_name(page_id)}",
        f"WARC-Date: {date}",
        # White space and control characters can't stand in a header.
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=''.join(map(chr, range(33, 127))))}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if not fresh:
        head += [f"WARC-Refers-To: {record_name(response_id)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    record = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(record, compresslevel=4, mtime=0)


def parse_record(data: bytes) -> dict:
    """Headers (by lower-case name) and payload of a record; a revisit has no payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not the start of a record")
    record = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
    http, _, payload = rest[: int(record["content-length"])].partition(b"\r\n\r\n")
    record["payload_bytes"] = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    record["payload"] = payload if record["warc-type"] == "response" else None
    return record


def write_archives(pages: DataFrame, folder: str, date: str, revisit_from: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the index.

    Of equal payloads with ``revisit_from`` bytes or more, the row with the
    smallest page_id is a response and the others revisit it.  NULL html is an
    empty payload, a NULL URL ``about:blank``.  A page_id may be NULL too; it
    counts as larger than all others.  Rows that repeat a page_id with its
    payload have the same type.  Other columns aren't read.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("sha1"), F.length(payload).alias("size"))
    first = rows.groupBy("sha1", "size").agg(F.min("page_id").alias("first"))
    rows = rows.join(first, ["sha1", "size"]).select(
        "page_id", "url", "html", F.when(F.col("size") >= revisit_from, F.col("first")).otherwise(F.col("page_id"))
        .alias("response_id"),
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = out = None
        offset = 0
        for batch in batches:
            for part in text_slices(batch, "html"):
                if out is None:
                    path, out = shared_files.create(f"{folder}/archives", ".warc.gz")
                index = []
                for page_id, url, html, response_id in zip(*(column.to_pylist() for column in part.columns)):
                    body = (html or "").encode()
                    digest = payload_digest(body)
                    record = record_bytes(page_id, url, body, digest, response_id, date)
                    out.write(record)
                    kind = "response" if response_id == page_id else "revisit"
                    index.append((page_id, url, digest, kind, path, offset, len(record)))
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(names, row)) for row in index], schema=pa.schema(list(zip(names, kinds)))
                )
        if out is not None:
            out.close()

    names = [field.split()[0] for field in INDEX.split(", ")]
    kinds = [pa.int64() if field.endswith("long") else pa.string() for field in INDEX.split(", ")]
    rows.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def ranges(records: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[int]]]:
    """Join records, sorted by path and offset, into reads: path, start, end, record numbers."""
    current = None
    for i, (path, offset, length) in enumerate(records):
        end = offset + length
        if current and path == current[0] and offset - current[2] <= MOST_GAP and end - current[1] <= MOST_READ:
            current = (path, current[1], max(end, current[2]), [*current[3], i])
            continue
        if current:
            yield current
        current = (path, offset, end, [i])
    if current:
        yield current


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records that rows of an index name, with or without their payloads.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to (a
    revisit's response) and, if asked for, payload.  Payloads are checked
    against their digests.
    """
    rows = index.select("path", "offset", "length")
    tasks = 1 + (rows.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    rows = rows.repartitionByRange(int(tasks), "path", "offset")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = list(zip(*(column.to_pylist() for column in batch.columns)))
            for path, start, end, members in ranges(records):
                with shared_files.open_at(path) as source:
                    source.seek(start)
                    data = source.read(end - start)
                found = []
                for _, offset, length in (records[i] for i in members):
                    record = parse_record(data[offset - start : offset - start + length])
                    digest = record["warc-payload-digest"].removeprefix("sha1:")
                    if record["payload"] is not None and payload_digest(record["payload"]) != digest:
                        raise ValueError(f"damaged payload in {path} at {offset}")
                    refers = record.get("warc-refers-to")
                    found.append(
                        (
                            page_of(record["warc-record-id"]),
                            record["payload_bytes"],
                            digest,
                            record["warc-type"],
                            page_of(refers) if refers else None,
                            *([record["payload"]] if payload else []),
                        )
                    )
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*found), kinds)], names=names
                )

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema += ", payload binary" * payload
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.sortWithinPartitions("path", "offset").mapInArrow(run, schema)
