"""WARC archives: what is written reads back, and equal rows give equal files."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest

from oddsboard.llm import archives

PAYLOADS = ["<p>a</p>", "b", None, "", "é" * 3000]
ROWS = ([(i, f"http://x.example/{i} é\r\n", PAYLOADS[i % 5] if i % 3 else f"own {i}", 1) for i in range(600)]
        + [(None, None, "b", 2), (700, "u", "b", 3), (700, "u", "b", 3)])


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(ROWS, "page_id long, url string, html string, digest int")


@pytest.mark.parametrize("least_bytes", [0, 1])
@pytest.mark.parametrize("hot", [100, 10])  # repeats dealt out over the shards, or not
def test_records_read_back(spark, pages, tmp_path, monkeypatch, least_bytes, hot):
    monkeypatch.setattr(archives, "_HOT_LEAST", hot)
    path = str(tmp_path / "warc")
    archives.write_archives(pages, path, file_bytes=3000, least_bytes=least_bytes)
    got = archives.read_archives(spark, path).collect()
    largest = {}
    for i, _, text, _ in ROWS:
        largest[digest(text)] = max(largest.get(digest(text), -1), -1 if i is None else i)
    want, first = Counter(), set()
    for i, _, text, _ in ROWS:
        code, size = digest(text), len((text or "").encode())
        alone = size < least_bytes or i == largest[code] and code not in first
        first |= {code} if i == largest[code] else set()
        want[(None if i is None else str(i), size, code, "response" if alone else "revisit", None if alone else str(largest[code]))] += 1
    assert Counter((r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == want
    assert all(digest(r.payload.decode()) == r.payload_digest for r in got if r.record_type == "response")
    assert len({r.file for r in got}) > 8  # rolled by size
    a = next(r for r in got if r.offset > 1000)
    with open(f"{path}/{a.file}", "rb") as f:  # each record is a gzip member of its own
        assert gzip.decompress(f.read()[a.offset:]).split(b"\r\n")[2].startswith(f"WARC-Record-ID: <urn:record:{a.id}:".encode())


def test_equal_rows_give_equal_files(spark, pages, tmp_path):
    for name, df in (("a", pages), ("b", pages.repartition(5, "url"))):
        archives.write_archives(df, str(tmp_path / name), shards=3)
    files = [{p.name: p.read_bytes() for p in (tmp_path / name).glob("*.warc.gz")} for name in "ab"]
    assert len(files[0]) == 3 and files[0] == files[1]
    assert {p.name for p in (tmp_path / "a").iterdir()} == {*files[0], "manifest"}


def test_damage_is_found_and_no_rows_are_an_empty_archive(spark, pages, tmp_path):
    archives.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0
    archives.write_archives(pages.limit(3), str(tmp_path / "cut"), shards=1)
    file = next((tmp_path / "cut").glob("*.warc.gz"))
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(Exception, match="ends within a record"):
        archives.read_archives(spark, str(tmp_path / "cut")).count()
