"""WARC archives: pages come back as written, copies as revisits, and damage is noticed."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from formsight.llm import warc

# Made-up pages: copies, short texts, nulls, odd characters and a long one.
COPY = "<p>copy</p>" * 20
PAGES = [(5, "http://a.example/1", COPY), (3, "http://a.example/2", COPY), (9, None, COPY), (3, "http://a.example/2", COPY),
         (1, "http://a.example/a b\r\nX: y", "short"), (2, "http://b.example/", "short"), (4, "", None), (6, "u", ""),
         (7, "http://é.example/", "\r\n\r\nContent-Length: 5\r\n\r\né\U0001F600"), (None, "n", COPY), (8, "long", "ab\n" * 700_000)]
SCHEMA = "page_id long, url string, html string"


def _expected():
    out = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        revisit = html == COPY and page_id not in (3, None)
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                    3 if revisit else None, None if revisit else html or ""))
    return sorted(out, key=str)


def test_pages_come_back_as_written(spark, scratch):
    pages = spark.createDataFrame(PAGES, SCHEMA).withColumn("digest", F.lit("x")).withColumn("offset", F.lit(1))
    for case, (size, gap, read) in enumerate([(1 << 30, 1 << 16, 1 << 23), (300, 0, 1)]):
        index = warc.write_archives(pages.repartition(3), f"{scratch}/{case}", max_file_bytes=size)
        found = warc.read_records(index, max_gap=gap, max_read=read).select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
        assert sorted(map(tuple, found), key=str) == _expected()


def test_selected_records_are_read_by_their_place_alone(spark, scratch):
    index = warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), scratch)
    row = index.where("url = 'http://b.example/'").first()
    assert warc.read_records(index.where("url = 'http://b.example/'")).first()["payload"] == "short"
    with open(row["file"].removeprefix("file:"), "rb") as file:
        file.seek(row["offset"])
        text = gzip.decompress(file.read(row["length"])).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith("\r\n\r\nshort\r\n\r\n")


def test_damaged_records_are_noticed():
    member = warc._record(1, "u", "text", "0" * 64, None, "2026-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged record"):
        warc._parse(member, True)


def test_no_pages(spark, scratch):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert warc.read_records(index).count() == 0
