"""Web archives packed in ZIP files: writing pages to them, and reading their records in place.

An archive holds a WARC file, each record compressed by itself, and an index of the records' places.  Both are
stored in the ZIP file as they are, so a record can be read without extracting anything: the ZIP file's
central directory (with its ZIP64 part for large ones) says where the WARC file lies, the index where its
records start, and tasks read ranges of whole records from there.

Equal payloads are written once.  Later pages with the same payload refer to the first one.

Files are opened through ``pyarrow.fs``, which knows local paths, HDFS, S3 and others by their URI.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.words import bounded
from tandem.session import materialize, new_path

#: Payloads below this size are written in full each time.
LEAST_SHARED = 100
#: An archive is closed once it has this many bytes; a range that one task reads has about as many as this.
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 1 << 26

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FIELDS = ["record_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to"]
SCHEMA = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string"


def record(page: tuple, date: str) -> bytes:
    """One WARC record, as ``response`` with the payload or as ``revisit`` with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.size_}\r\n\r\n".encode()
    name = f"urn:uuid:{uuid.uuid4()}" if pd.isna(page.page_id) else f"urn:page:{int(page.page_id)}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", page.url or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = http + (page.payload or b"")
    if not pd.isna(page.refers_to):
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{int(page.refers_to)}>", "WARC-Profile": SAME_PAYLOAD}
        block = http
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives under ``folder`` and return their ``path, records``.

    ``folder`` is a new one in the shared folder unless given.  The payload is the html in UTF-8, null as an empty one.  Of pages with equal
    payloads of ``LEAST_SHARED`` bytes or more, that with the smallest page_id holds it and the others revisit it;
    rows that repeat this page_id hold it too.  A page without id can refer to another one, but not be referred to.

    The result lists the archives of completed tasks.  A task that was lost may leave a file that is not
    in the list, so read archives by the list rather than by the folder.
    """
    spark = pages.sparkSession
    folder = folder or new_path(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "size_": F.octet_length("payload")}
    )
    shared = rows.where(F.col("size_") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = shared.where("n > 1 and first is not null")
    shared = materialize(shared.select("digest", "first"), "shared-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(bounded(shared), "digest", "left").withColumn("refers_to", refers_to)
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("first")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record(page, date) for batch in batches for page in batch.itertuples(index=False))
        for first in records:
            path = posixpath.join(folder, f"{uuid.uuid4().hex}.zip")
            target, at = fs.FileSystem.from_uri(path)
            target.create_dir(posixpath.dirname(at), recursive=True)
            index, place = [], 0
            with target.open_output_stream(at) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                    while first is not None:
                        packed = gzip.compress(first, compresslevel=1, mtime=0)
                        warc.write(packed)
                        index.append({"offset": str(place), "length": str(len(packed)), "filename": posixpath.basename(WARC_MEMBER)})
                        place += len(packed)
                        first = next(records, None) if place < ARCHIVE_BYTES else None
                archive.writestr(INDEX_MEMBER, "".join(f"{i} {json.dumps(entry)}\n" for i, entry in enumerate(index)))
            yield pd.DataFrame({"path": [path], "records": [len(index)]})

    return materialize(rows.mapInPandas(write, "path string, records long"), "archive-list")


class Section(io.RawIOBase):
    """The bytes of an open file from ``start`` to ``end`` as a file of their own."""

    def __init__(self, file, start: int, end: int):
        self.file, self.at, self.end = file, start, end

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read_at(min(len(buffer), self.end - self.at), self.at)
        buffer[: len(data)] = data
        self.at += len(data)
        return len(data)


def ranges(path: str) -> Iterator[tuple[int, int]]:
    """Where runs of whole records lie in the archive ``path``, each of ``RANGE_BYTES`` or little more.

    WARC files are found by their names and must be stored uncompressed in the ZIP file (records may be
    compressed, of course).  One that no index describes is a single range.
    """
    source, at = fs.FileSystem.from_uri(path)
    with source.open_input_file(at) as file, zipfile.ZipFile(file) as archive:
        starts: dict[str, list[int]] = {}
        for member in archive.infolist():
            if re.search(r"\.cdxj?$", member.filename):
                with archive.open(member) as lines:
                    for line in lines:
                        entry = json.loads(line[line.index(b"{") :])
                        starts.setdefault(entry["filename"], []).append(int(entry["offset"]))
        for member in archive.infolist():
            if not re.search(r"\.warc(\.gz)?$", member.filename):
                continue
            if member.compress_type != zipfile.ZIP_STORED:
                raise ValueError(f"{member.filename} in {path} is compressed as a whole, so its records cannot be read in place")
            # A member's data follow its local header, whose name and extra field have lengths of their own.
            name, extra = struct.unpack("<HH", file.read_at(4, member.header_offset + 26))
            first = member.header_offset + 30 + name + extra
            offsets = np.unique([0, *starts.get(posixpath.basename(member.filename), [])])
            cuts = offsets[np.append(True, np.diff(offsets // RANGE_BYTES) > 0)]
            for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), member.file_size]):
                if start < end:
                    yield first + start, first + end


def records(stream: io.BufferedReader) -> Iterator[tuple]:
    """The records of a WARC stream, compressed or not, as rows of ``FIELDS``."""
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        if not line.strip():
            continue  # between records
        fields = {}
        while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")):
            key, _, value = line.partition(":")
            fields[key.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        head, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if fields["warc-type"] == "revisit":  # the payload lies elsewhere
            length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size = int(length[1]) if length else None
            digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
        refers_to = fields.get("warc-refers-to")
        yield (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), size, digest, refers_to and refers_to.strip("<>"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all ``archives`` (``path``): ``record_id, record_type, url, payload_bytes, payload_digest, refers_to``.

    Size and SHA-256 are those of the payload behind any HTTP headers; those of a revisit, whose payload lies in the record
    that it refers to, are what its headers say.  A null path has no records; a damaged archive is an error.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield pd.DataFrame([(path, *found) for found in ranges(path)], columns=["path", "start", "end"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in batch.itertuples(index=False):
                source, at = fs.FileSystem.from_uri(path)
                with source.open_input_file(at) as file:
                    rows = records(io.BufferedReader(Section(file, start, end), 1 << 20))
                    while some := [row for _, row in zip(range(10_000), rows)]:
                        yield pd.DataFrame(some, columns=FIELDS).astype({"payload_bytes": "Int64"})

    found = archives.where("path is not null").select("path").mapInPandas(locate, "path string, start long, end long")
    found = materialize(found, "record-ranges")
    # The number of tasks is set because ranges are tiny as rows, which Spark would read in one task.
    return found.repartition(max(1, min(found.count(), 10_000))).mapInPandas(read, SCHEMA)
