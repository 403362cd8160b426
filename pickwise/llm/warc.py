"""Web archives: writing pages as WARC records, and making every record readable on its own.

Some crawlers compress an archive as one gzip stream, so that its last record
can only be read by inflating everything before it. ``normalise`` inflates
such a file once, from front to end, writes every record as a gzip member of
its own and puts an index beside the archive: one line for each record with
the offset and length of its member. Records pass through in pieces, so
neither archives nor records need to fit into memory.

Archives are written and read by the tasks, on any file system that pyarrow
opens by URI. A file gets a new name in every attempt of a task, and only the
files of finished attempts are listed, so a lost executor leaves no half-written
archive in the results.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import delete_folder, read_columns
from pickwise.session import new_work_dir

# Payloads of this size or more are stored once; later copies refer to the first.
LEAST_SHARED = 100

# A new archive begins after this many bytes of records.
ARCHIVE_BYTES = 1 << 28

PIECE = 1 << 20
LEVEL = 4
GZIP = 16 + zlib.MAX_WBITS

ARCHIVES = "archive string, records long"
RECORDS = (
    "archive string, offset long, record_type string, record_id string, target string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:x-page:"
URL_CHARACTERS = "".join(map(chr, range(33, 127)))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record(page: dict, date: str) -> bytes:
    """One WARC record with the HTTP answer that held the page; a revisit leaves the payload out."""
    refers = page["refers_to"]
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}"]
    lines += [f"WARC-Record-ID: <{PAGE}{'' if page['page_id'] is None else page['page_id']}>", f"WARC-Date: {date}"]
    if page["url"]:
        lines.append(f"WARC-Target-URI: {quote(page['url'], safe=URL_CHARACTERS)}")
    lines.append(f"WARC-Payload-Digest: sha256:{page['digest']}")
    if refers is not None:
        lines += [f"WARC-Refers-To: <{PAGE}{refers}>", f"WARC-Profile: {REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def fields_of(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header, names in lower case."""
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _listed(archives: Iterator[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    for archive, records in archives:
        yield pa.RecordBatch.from_pydict({"archive": [archive], "records": [records]})


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page into archives that are one gzip stream each; one row per archive.

    ``pages`` has the columns page_id, url, payload, digest and refers_to (the
    page that holds an equal payload, else null).
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
        system, root = _open(folder)
        system.create_dir(root)
        out, name, stream, size, records = None, "", None, 0, 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    name, stream, size, records = f"{uuid4().hex}.warc.gz", zlib.compressobj(LEVEL, wbits=GZIP), 0, 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                data = record(page, date)
                out.write(stream.compress(data))
                size, records = size + len(data), records + 1
                if size >= archive_bytes:
                    out.write(stream.flush())
                    out.close()
                    out = None
                    yield f"{folder}/{name}", records
        if out is not None:
            out.write(stream.flush())
            out.close()
            yield f"{folder}/{name}", records

    return _kept(pages.mapInArrow(lambda batches: _listed(archives(batches)), ARCHIVES), folder)


def _kept(archives: DataFrame, folder: str) -> DataFrame:
    """``archives`` written as a table beside the files, so that they are made only once."""
    archives.write.parquet(f"{folder}/_archives")
    return archives.sparkSession.read.schema(ARCHIVES).parquet(f"{folder}/_archives")


class Inflated:
    """The plain bytes of a gzip file of one or more members, read once from front to end."""

    def __init__(self, file: BinaryIO):
        self.file, self.stream, self.rest, self.ahead = file, zlib.decompressobj(GZIP), b"", bytearray()

    def more(self) -> bool:
        """Inflate another piece; False at the end of the file."""
        while True:
            data = self.rest or self.file.read(PIECE)
            if not data:
                return False
            if self.stream.eof:
                self.stream = zlib.decompressobj(GZIP)
            plain = self.stream.decompress(data, PIECE)
            self.rest = self.stream.unconsumed_tail or self.stream.unused_data
            if plain:
                self.ahead += plain
                return True

    def head(self) -> bytes:
        """The next header with its empty line, or nothing at the end."""
        start = 0
        while (at := self.ahead.find(b"\r\n\r\n", start)) < 0:
            start = max(len(self.ahead) - 3, 0)
            if not self.more():
                if self.ahead.strip():
                    raise ValueError("the archive ends inside a record")
                return b""
        head = bytes(self.ahead[: at + 4])
        del self.ahead[: at + 4]
        return head

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.ahead and not self.more():
                raise ValueError("the archive ends inside a record")
            piece = bytes(self.ahead[:size])
            del self.ahead[:size]
            size -= len(piece)
            yield piece


def split_members(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Copy all records of ``source`` into gzip members of their own and their places into ``index``; returns their number."""
    plain = Inflated(source)
    offset = records = 0
    while head := plain.head():
        fields = fields_of(head)
        member, size = zlib.compressobj(LEVEL, wbits=GZIP), 0
        size += target.write(member.compress(head))
        # The empty lines that end a record belong to it.
        for piece in plain.pieces(int(fields["content-length"]) + 4):
            size += target.write(member.compress(piece))
        size += target.write(member.flush())
        index.write(f"{offset}\t{size}\t{fields['warc-type']}\t{fields['warc-record-id']}\n".encode())
        offset, records = offset + size, records + 1
    return records


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the WARC files named in the column archive, each record as a gzip member; one row per new archive.

    The index of ``x.warc.gz`` is ``x.warc.gz.idx``: offset, length, type and
    id of every record, tab-separated. The old files stay. A file that ends
    inside a record fails the job.
    """

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
        system, root = _open(folder)
        system.create_dir(root)
        for batch in batches:
            for path in batch["archive"].to_pylist():
                old, source = _open(path)
                name = f"{uuid4().hex}.warc.gz"
                with old.open_input_stream(source, compression=None, buffer_size=PIECE) as plain:
                    with system.open_output_stream(f"{root}/{name}", compression=None, buffer_size=PIECE) as target:
                        with system.open_output_stream(f"{root}/{name}.idx", buffer_size=PIECE) as index:
                            records = split_members(plain, target, index)
                yield f"{folder}/{name}", records

    files = archives.select("archive")
    spread = files.repartition(max(files.count(), 1))
    return _kept(spread.mapInArrow(lambda batches: _listed(rewritten(batches)), ARCHIVES), folder)


def parsed(data: bytes) -> dict:
    """The columns of one inflated record; the payload of a revisit is null, its size and digest are those of the full one."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = fields_of(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    return {
        "record_type": kind,
        "record_id": fields["warc-record-id"].strip("<>"),
        "target": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
        "payload_bytes": int(fields_of(http).get("content-length", len(payload))),
        "payload": None if kind == "revisit" else payload,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the normalised archives, each read by its place in the index."""
    schema = pa.schema(
        [("archive", pa.string()), ("offset", pa.int64())]
        + [(name, pa.string()) for name in ("record_type", "record_id", "target", "refers_to", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                system, path = _open(archive)
                with system.open_input_file(path) as file, system.open_input_stream(f"{path}.idx") as index:
                    rows, size = [], 0
                    for line in index.read().decode().splitlines():
                        offset, length = map(int, line.split("\t")[:2])
                        data = zlib.decompress(file.read_at(length, offset), wbits=GZIP)
                        rows.append({"archive": archive, "offset": offset} | parsed(data))
                        size += len(data)
                        if size >= 16 * PIECE:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = archives.select("archive")
    return files.repartition(max(files.count(), 1)).mapInArrow(records, RECORDS)


def with_first_copies(pages: DataFrame, folder: str, least: int = LEAST_SHARED) -> DataFrame:
    """page_id, url, payload, digest and refers_to, ready to be written; the table of first copies is kept in ``folder``.

    ``pages`` has the columns page_id, url and html; null html is an empty
    payload. Of equal payloads of ``least`` bytes or more the smallest page_id
    keeps its own; all others refer to it, those without an id too.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = sized.where(F.octet_length("payload") >= least)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # As a written table it has a known size: while it is small, the pages join it without a shuffle.
    firsts.write.parquet(f"{folder}/firsts")
    firsts = pages.sparkSession.read.schema("digest string, first long").parquet(f"{folder}/firsts")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return sized.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def page_records(pages: DataFrame) -> DataFrame:
    """Archive the pages, normalise the archives and read all records back; one row per page.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to. Size and digest of a response are
    taken from the payload as it was read.
    """
    spark = pages.sparkSession
    folder = new_work_dir(spark, "warc")
    archives = normalise(write_archives(with_first_copies(pages, folder), f"{folder}/crawled"), f"{folder}/normalised")
    delete_folder(spark, f"{folder}/crawled")
    page = lambda column: F.expr(f"try_cast(nullif(substring({column}, {len(PAGE) + 1}), '') as bigint)")
    return read_archives(archives).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of the stored pages hold for each page."""
    return page_records(read_columns(spark, root, "pages", "page_id", "url", "html"))
