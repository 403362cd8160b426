"""Archives written, normalised and read back; all pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import pytest

from pickwise.llm import warc

LONG = "<p>é</p>" * 40
PAGES = [
    (5, "http://a.net/x y\r\nWARC-Type: no", LONG),
    (3, None, LONG),
    (9, "http://a.net/ü", LONG),
    (None, "http://a.net/", LONG),
    (4, "http://b.net/", "short"),
    (6, "http://b.net/", "short"),
    (7, "http://c.net/", None),
    (8, "http://c.net/", ""),
    (10, "http://d.net/", "\r\n\r\nWARC/1.1\r\n" * 20),
    (11, "http://e.net/", "x" * 3_000_000),
    (-2, "http://f.net/", "y" * 100),
    (-2, "http://f.net/", "y" * 100),
]


def test_pages_come_back_with_their_first_copies(spark):
    pages = spark.createDataFrame([(*p, "own", 1) for p in PAGES], "page_id long, url string, html string, payload string, archive int")
    found = warc.page_records(pages.repartition(3)).collect()
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = min((p for p, _, h in PAGES if p is not None and (h or "").encode() == data), default=None)
        refers = first if len(data) >= 100 and first != page else None
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert warc.page_records(pages.limit(0)).count() == 0


def test_each_record_is_a_member_at_its_indexed_offset(spark, scratch):
    rows = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    pages = warc.with_first_copies(rows, scratch).coalesce(1)
    crawled = warc.write_archives(pages, f"{scratch}/crawled", archive_bytes=5000)
    assert crawled.count() > 1
    for archive in warc.normalise(crawled, f"{scratch}/normalised").collect():
        path = archive["archive"]
        data = open(path, "rb").read()
        places = [line.split("\t") for line in open(f"{path}.idx").read().splitlines()]
        assert len(places) == archive["records"]
        assert sum(int(length) for _, length, *_ in places) == len(data)
        for offset, length, kind, name in places:
            one = gzip.decompress(data[int(offset) : int(offset) + int(length)])
            assert one.startswith(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n".encode()) and one.endswith(b"\r\n\r\n")


def test_records_pass_in_pieces_and_cut_files_fail(monkeypatch):
    monkeypatch.setattr(warc, "PIECE", 7)
    page = {"page_id": 1, "url": "u", "payload": os.urandom(500), "digest": "d", "refers_to": None}
    plain = b"".join(warc.record(page | {"page_id": n}, "2024-01-01T00:00:00Z") for n in range(4))
    for crawled in (gzip.compress(plain), gzip.compress(plain[:900]) + gzip.compress(plain[900:])):
        target, index = io.BytesIO(), io.BytesIO()
        assert warc.split_members(io.BytesIO(crawled), target, index) == 4
        assert gzip.decompress(target.getvalue()) == plain
    with pytest.raises(ValueError):
        warc.split_members(io.BytesIO(gzip.compress(plain[:-200])), io.BytesIO(), io.BytesIO())
