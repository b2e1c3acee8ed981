"""Archives give back what went in. All pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from eventide.llm.web_archive import archived_pages, read_chunks, read_records, write_archives

PAGES = "page_id long, url string, html string"
ODD = [
    (5, "http://a.example/1", "<p>" + "same text " * 20),
    (3, "http://a.example/2", "<p>" + "same text " * 20),
    (9, "http://a.example/3", "<p>" + "same text " * 20),
    (None, "http://a.example/4", "<p>" + "same text " * 20),
    (1, "http://a.example/5", "short"),
    (2, "http://a.example/6", "short"),
    (4, None, None),
    (6, "http://a.example/\r\nWARC-Type: response", ""),
    (7, "http://a.example/7", "ends with a carriage return\r"),
    (8, "http://a.example/8", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
    (10, "http://a.example/9", "é𝒳日\x00\n" * 3000),
    (10, "http://a.example/9", "é𝒳日\x00\n" * 3000),
    (11, "http://a.example/10", "\r\n" * 2000),
]


def expected(rows):
    groups = {}
    for page, _, html in rows:
        groups.setdefault(html or "", []).append(page)
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        first = min(p for p in groups[html or ""] if p is not None)
        revisit = len(data) >= 100 and page != first
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None, True))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk_bytes", [64, 1000, 1 << 18])
def test_odd_pages_come_back(spark, tmp_path, chunk_bytes):
    pages = spark.createDataFrame(ODD, PAGES).selectExpr("*", "'x' as data", "1 as chunk")
    write_archives(pages, str(tmp_path / "a"), chunk_bytes)
    found = read_records(spark, str(tmp_path / "a")).collect()
    named = [(int(r.record_id[9:]) if r.record_id[9:].isdigit() else None, r.payload_bytes, r.payload_digest, r.record_type,
              r.refers_to and int(r.refers_to[9:]), r.intact) for r in found]
    assert sorted(named, key=str) == expected(ODD)
    whole = {}
    for r in sorted(read_chunks(spark, str(tmp_path / "a")).where("record_id <> 'urn:page:10'").collect(), key=lambda r: r.chunk):
        whole[r.record_id] = whole.get(r.record_id, b"") + bytes(r.data)
    texts = {f"urn:page:{page}": html for page, _, html in ODD}
    assert all(data == texts[name].encode() for name, data in whole.items())
    assert {"urn:page:3", "urn:page:7", "urn:page:8", "urn:page:11"} <= set(whole)


def test_query_form(spark, tmp_path):
    assert sorted(map(tuple, archived_pages(spark.createDataFrame(ODD, PAGES), str(tmp_path / "a")).collect()), key=str) == expected(ODD)


def test_no_pages(spark, tmp_path):
    assert archived_pages(spark.createDataFrame([], PAGES), str(tmp_path / "a")).collect() == []


def test_changed_archives_are_noticed(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "a page of text"), (2, "v", "another page")], PAGES).coalesce(1), str(tmp_path / "a"))
    (tmp_path / "b").mkdir()
    for number, file in enumerate((tmp_path / "a").glob("*.gz")):
        (tmp_path / "b" / f"{number}.gz").write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"another", b"one more")[:-1] + b"\n"))
    assert {r.record_id: r.intact for r in read_records(spark, str(tmp_path / "b")).collect()}["urn:page:1"]
    assert not all(r.intact for r in read_records(spark, str(tmp_path / "b")).collect())
