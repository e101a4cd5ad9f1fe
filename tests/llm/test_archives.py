"""Archives survive the round trip; the ZIP directory is read as Python's own module writes it."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile
from collections import Counter

import pytest

from segmenta.llm import archives
from segmenta.llm.archives import members, read_packages, write_packages

PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b.example/ x", ""), (4, "u", None),
         (5, "u", "é\r\n\r\n" * 30_000), (-6, "u", "low"), (None, "u", "low"), (7, "u", "own"), (7, "u", "own")]


def _expected(least):
    payloads = [(i, (h or "").encode()) for i, _, h in PAGES]
    for i, p in payloads:
        newest = max(j for j, q in payloads if q == p and j is not None)
        revisit = len(p) >= least and i != newest
        digest = base64.b32encode(hashlib.sha1(p).digest()).decode()
        yield i, len(p), digest, "revisit" if revisit else "response", newest if revisit else None, None if revisit else p


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, monkeypatch, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    packages = write_packages(pages, f"file://{tmp_path}/some", least)
    got = read_packages(packages).drop("url").collect()
    assert Counter((*r[:5], None if r.payload is None else bytes(r.payload)) for r in got) == Counter(_expected(least))


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_packages(write_packages(none, f"file://{tmp_path}")).count() == 0


def test_members_of_plain_and_zip64_files(monkeypatch):
    for limit in (None, 10):  # a small limit makes Python write ZIP64 fields everywhere
        if limit:
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
            monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as package:
            package.comment = b"PK made up for the test"
            package.writestr("a.txt", b"first")
            package.writestr("b/é.bin", b"second" * 9)
            package.writestr("c", b"packed" * 50, zipfile.ZIP_DEFLATED)
        found = members(file, len(file.getvalue()))
        assert [(m.name, m.method) for m in found] == [("a.txt", 0), ("b/é.bin", 0), ("c", 8)]
        assert file.getvalue()[found[1].start :][: found[1].length] == b"second" * 9


def test_damaged_files_are_refused():
    with pytest.raises(ValueError, match="not a ZIP"):
        members(io.BytesIO(b"made up"), 7)
    record = archives.warc_record(1, "u", b"text", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        archives.parse_record(record.replace(b"\r\n\r\ntext", b"\r\n\r\ntexd"))
