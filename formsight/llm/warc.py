"""WARC archives with an index: write pages once, then read just the records you want.

Archives are gzip files with one member per record, so that a record can be read by its
offset and length alone. Every task writes files of its own under a shared folder and
returns an index row per record. The stored index is what commits a write: files that a
lost or repeated task left behind are in no index, and no one reads them.

To read, the selected index rows are sorted by file and offset, and records that lie
close together are fetched in one request.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsight.llm.common import map_batches, small_side, whole_text
from formsight.operators.joins import spread_join
from formsight.runtime import freeze

_INDEX = "page_id long, url string, digest string, file string, offset long, length long"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload string")
_NAME = "urn:page:"


def _first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload another page with a smaller id has."""
    long = freeze(pages.where(F.octet_length("html") >= min_bytes).select("page_id", "digest"))
    copies = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return (spread_join(long, freeze(copies.drop("n")), "digest")
            .where("page_id > refers_to").distinct())


def _record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    # Spaces and control characters have no place in a header.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{_NAME}{page_id}")
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <{_NAME}{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_NAME}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}\r\n\r\n"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100, max_file_bytes: int = 1 << 30) -> DataFrame:
    """Write every page (``page_id, url, html``) as a record under ``folder``; returns the stored index.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id
    is a response and the others are revisits that refer to it and hold no payload of
    their own. A null html counts as empty, a page without an id is always a response,
    and repeated rows get a record each. Other columns are ignored. ``folder`` must be
    one that all executors reach; archives are closed at ``max_file_bytes``.
    """
    pages = pages.select("page_id", "url", whole_text("html").alias("html")).withColumn(
        "digest", F.sha2(F.col("html").cast("binary"), 256))
    records = pages.join(small_side(_first_copies(pages, min_bytes)), ["page_id", "digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                member = _record(page_id, url, html, digest, refers_to, date)
                out.write(member)
                index.append((page_id, url, digest, f"{folder}/{name}", offset, len(member)))
                offset += len(member)
                if offset >= max_file_bytes:
                    out.close()
                    out = None
            if index:
                yield pa.record_batch(list(map(list, zip(*index))), schema=_arrow_schema(_INDEX))
        if out is not None:
            out.close()
    return freeze(map_batches(records.select("page_id", "url", "html", "digest", "refers_to"), write, _INDEX))


def _arrow_schema(columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _parse(member: bytes, with_payload: bool) -> tuple:
    head, block = zlib.decompress(member, wbits=31).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    ids = [fields.get(name, "None").strip("<>").removeprefix(_NAME) for name in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (None if x == "None" else int(x) for x in ids)
    return (page_id, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, size, digest,
            payload.decode() if response and with_payload else None)


def read_records(index: DataFrame, with_payload: bool = True, max_gap: int = 1 << 16,
                 max_read: int = 1 << 23) -> DataFrame:
    """The records of the given index rows, each checked against its digest.

    Select rows of the index first, by URL for instance. Records at most ``max_gap``
    bytes apart share a read of up to ``max_read`` bytes. A revisit has the size and
    digest of the full payload, but the payload itself is with the record it refers to.
    """
    def fetch(rows: list[tuple]) -> pa.RecordBatch:
        system, path = fs.FileSystem.from_uri(rows[0][0])
        start = rows[0][1]
        with system.open_input_file(path) as file:
            held = file.read_at(max(offset + length for _, offset, length in rows) - start, start)
        found = [_parse(held[offset - start:offset - start + length], with_payload) for _, offset, length in rows]
        return pa.record_batch(list(map(list, zip(*found))), schema=_arrow_schema(_RECORDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting:
                    file, offset, length = waiting[-1]
                    far = row[0] != file or row[1] > offset + length + max_gap
                    if far or row[1] + row[2] - waiting[0][1] > max_read:
                        yield fetch(waiting)
                        waiting = []
                waiting.append(row)
        if waiting:
            yield fetch(waiting)

    spark = index.sparkSession
    total = index.agg(F.sum("length")).first()[0] or 0
    # Index rows are small, but each stands for a record: deal them out by the bytes behind them.
    parts = max(spark.sparkContext.defaultParallelism, total >> 26)
    places = (index.select("file", "offset", "length").repartitionByRange(parts, "file", "offset")
              .sortWithinPartitions("file", "offset"))
    return map_batches(places, read, _RECORDS)
