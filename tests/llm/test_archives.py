"""Web archives: pages written and read back, and archives made by other tools."""

import gzip
import hashlib
import os
import zipfile

import pytest

from tandem.llm import archives, queries

SCHEMA = "page_id long, url string, html string, size_ string, digest long"


def pages():
    """Copies of a page, short copies, null, empty and very long pages, a null id, and a row twice."""
    shared, short = "<p>été " * 30, "x" * 99
    return [
        (7, "http://a/1", shared), (3, "http://a/2", shared), (9, None, shared), (None, "http://a b/\n", shared), (3, "http://a/2", shared),
        (4, "u", short), (5, "u", short), (6, "u", None), (8, "u", ""), (10, "u", "long \r\n\r\n" * 300_000), (11, "u", "y" * 100), (12, "u", "y" * 100),
    ]


def expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(first.get(html, page), page)
    for page, _, html in rows:
        data = (html or "").encode()
        to = first.get(html) if first.get(html, page) != page else None
        yield page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if to is not None else "response", to


def comparable(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture()
def folder(spark, scratch):
    rows = [(*page, "extra", 1) for page in pages()]  # columns with the names of the library's own
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    return scratch


def test_pages_come_back_from_their_archives(spark, folder):
    assert comparable(queries.archived_pages(spark, folder).collect()) == comparable(expected(pages()))


def test_archives_are_split_by_size_and_read_by_range(spark, folder, monkeypatch):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 600)
    listed = archives.write_archives(spark.read.parquet(f"{folder}/pages.parquet").coalesce(1))
    assert listed.count() > 1
    monkeypatch.setattr(archives, "RANGE_BYTES", 200)
    found = [list(archives.ranges(row.path)) for row in listed.collect()]
    assert max(map(len, found)) > 1 and all(a[1] == b[0] for one in found for a, b in zip(one, one[1:]))
    assert archives.read_archives(listed).count() == len(pages())


def test_archives_without_index_or_compression(spark, scratch):
    body = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    for name, data in (("plain.warc", body * 2), ("packed.warc.gz", gzip.compress(body) * 3)):
        with zipfile.ZipFile(os.path.join(scratch, f"{name}.zip"), "w") as archive:
            archive.writestr("notes.txt", "not an archive")
            archive.writestr(name, data)
    listed = spark.createDataFrame([(os.path.join(scratch, f"{n}.zip"),) for n in ("plain.warc", "packed.warc.gz")] + [(None,)], "path string")
    rows = archives.read_archives(listed).collect()
    assert len(rows) == 5 and set(map(tuple, rows)) == {("urn:x:1", "resource", None, 5, hashlib.sha256(b"hello").hexdigest(), None)}


def test_records_compressed_with_their_archive_are_refused(scratch):
    path = os.path.join(scratch, "a.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("data.warc", b"WARC/1.0\r\n")
    with pytest.raises(ValueError, match="compressed as a whole"):
        list(archives.ranges(path))


def test_no_pages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert archives.read_archives(archives.write_archives(empty)).count() == 0


def test_archives_of_the_given_tables(spark, data_dir):
    for name in filter(lambda n: os.path.isdir(os.path.join(data_dir, n)), ("sf0.001", "odd")):
        tables = os.path.join(data_dir, name)
        rows = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html").collect()
        assert comparable(queries.archived_pages(spark, tables).collect()) == comparable(expected(rows))
