"""Archives of web captures: round trip, revisits and assembly."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from intakeflow.llm import captures
from intakeflow.session import new_work_dir

PAGE = "page_id long, url string, html string"


def report(spark, pages):
    path = new_work_dir(spark, "archives-test")
    captures.write_archives(pages, path)
    return captures.payload_report(captures.read_captures(spark, path))


def expected(pages):
    first = {}
    for number, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0] or 0)):
        first.setdefault(html or "", number)
    for number, _, html in pages:
        payload = (html or "").encode()
        again = len(payload) >= 100 and first[html] != number
        yield number, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[html] if again else None


def test_pages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = [tuple(row) for row in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(tuple(row)[:5] for row in captures.page_captures(spark, folder).collect()) == sorted(expected(pages))


def test_odd_pages(spark):
    # Made-up payloads; one holds text that looks like another record.
    trap = "x" * 100 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [
        (5, "http://a.example/x", trap), (3, None, trap), (9, "http://b.example/\r\nEvil: 1", "small"), (8, "http://c.example", "small"),
        (7, "u", None), (6, "u", ""), (4, "u", "é" * 50), (2, "u", "é" * 50), (10, "u", "y" * 200), (10, "u", "y" * 200), (None, "u", trap),
    ]
    got = report(spark, spark.createDataFrame(pages, PAGE)).collect()
    assert sorted(str(tuple(row)[:5]) for row in got) == sorted(map(str, expected(pages)))
    assert all(row.request_id for row in got)


def test_nested_captures(spark):
    path = new_work_dir(spark, "archives-test")
    captures.write_archives(spark.createDataFrame([(1, "http://a.example/x", "<p>")], PAGE), path)
    row = captures.read_captures(spark, path).first()
    assert row.request.head.startswith("GET http://a.example/x HTTP/1.1\r\nHost: a.example")
    assert (bytes(row.payload), row.metadata.content, row.url) == (b"<p>", "page-id: 1\r\n", "http://a.example/x")


def test_gzipped_archives_and_lone_responses(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\n\r\n\xff\x00body"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <r>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    record %= len(block), block
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(record) + gzip.compress(record.replace(b"<r>", b"<s>")))
    rows = captures.read_captures(spark, str(tmp_path)).collect()
    assert [(row.record_id, bytes(row.payload), row.request) for row in sorted(rows)] == [(name, b"\xff\x00body", None) for name in ("<r>", "<s>")]


def test_broken_archives_are_reported():
    with pytest.raises(ValueError):
        list(captures.parse_archive(memoryview(b"no archive")))


def test_empty_table(spark):
    assert report(spark, spark.createDataFrame([], PAGE)).count() == 0
