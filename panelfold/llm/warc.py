"""Write web archives and read them back, damaged ones included.

Archives follow WARC 1.1: one gzip member per record, so a reader can start at
any record.  Equal payloads are stored once; later captures are ``revisit``
records that refer to the first.

The reader checks each record: the gzip checksum, the version line, the lengths
and the payload digest.  After a failed check it searches for the next gzip
member or version line that opens a valid record, goes on from there, and
reports the bytes in between as a gap with the reason.  It reads one record at a
time, so memory follows the largest record, not the archive.

Files are read and written through ``pyarrow.fs``, which takes the same paths as
Spark (local, HDFS, S3 and others).  A retried task writes a new file; only
files in the returned list count.  Defined cases: a missing page is an empty
payload; a missing identifier is kept as missing; among equal payloads the
smallest identifier is the response, and further rows with that identifier are
responses too; an empty table writes no archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from ..session import checkpoint_root
from ..sources.tables import read_table
from .common import stage_table, text_or_empty

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = re.compile(r"<urn:x-page:(.*)>")
RECORDS = (
    "path string, start long, stop long, problem string, record_id string, record_type string, refers_to string, "
    "url string, payload_bytes long, payload_digest string, payload binary"
)


def record_bytes(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or for a revisit only its headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:x-page:{'' if record_id is None else quote(record_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{quote(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    block = http + payload if refers_to is None else http
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``records`` (``record_id``, ``url``, ``payload``, ``refers_to``, all strings) and list the archives.

    Each task fills archives of about ``archive_bytes``.
    """
    ship_package()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, n = None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, n = store.open_output_stream(f"{root}/{name}", compression=None), 0
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                record = record_bytes(row.record_id, row.url, (row.payload or "").encode(), row.refers_to, date)
                out.write(member.compress(record) + member.flush())
                n += 1
                if out.tell() >= archive_bytes:
                    size = out.tell()
                    out.close()
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size], "records": [n]})
                    out = None
        if out is not None:
            size = out.tell()
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size], "records": [n]})

    columns = [F.col(c).cast("string").alias(c) for c in ("record_id", "url", "payload", "refers_to")]
    return stage_table(records.select(*columns).mapInPandas(write, "path string, bytes long, records long"), "archives")


class Damaged(Exception):
    """A record that fails a check."""


def page_of(record_id: str | None) -> str | None:
    """The page named by a record identifier of ours; another archive's identifier as it is."""
    own = ID.fullmatch(record_id or "")
    return unquote(own[1]) or None if own else record_id


def parse_record(data: bytes) -> tuple[dict, int]:
    """The record at the start of ``data`` and its length in bytes."""
    end = data.find(b"\r\n\r\n")
    if not data.startswith(VERSION) or end < 0:
        raise Damaged("no version line" if end >= 0 else "cut off in its header")
    fields = {}
    for line in data[:end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no length")
    stop = end + 4 + int(fields["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise Damaged("cut off or of another length")
    block = data[end + 4 : stop]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    size = re.search(rb"(?i)content-length:\s*(\d+)", http)
    if fields.get("warc-type") == "revisit":
        n = int(size[1]) if size else None
    else:
        n, actual = len(payload), hashlib.sha256(payload).hexdigest()
        if len(digest) == 64 and digest != actual:
            raise Damaged("payload differs from its digest")
        digest = actual
    return {
        "record_id": page_of(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
        "refers_to": page_of(fields.get("warc-refers-to")),
        "url": fields.get("warc-target-uri"), "payload_bytes": n, "payload_digest": digest, "payload": payload,
    }, stop + 4


class Archive:
    """Random access to the records of one archive, compressed or not."""

    def __init__(self, file):
        self.file, self.size = file, file.size()

    def record_at(self, at: int) -> tuple[dict, int]:
        """The record at ``at`` and where it ends."""
        if self.file.read_at(len(MEMBER), at) == MEMBER:
            member, data = zlib.decompressobj(31), []
            to = at
            try:
                while not member.eof and to < self.size:
                    data.append(member.decompress(self.file.read_at(CHUNK, to)))
                    to += CHUNK
                    if len(data) == 1 and not data[0].startswith(VERSION[: len(data[0])]):
                        raise Damaged("no version line")
            except zlib.error as error:
                raise Damaged(str(error)) from error
            if not member.eof:
                raise Damaged("cut off")
            return parse_record(b"".join(data))[0], min(to, self.size) - len(member.unused_data)
        data = self.file.read_at(CHUNK, at)
        while True:
            try:
                record, length = parse_record(data)
                return record, at + length
            except Damaged:
                need = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", data[: data.find(b"\r\n\r\n") + 1])
                whole = data.find(b"\r\n\r\n") + 8 + int(need[1]) if need else 0
                if whole <= len(data) or at + whole > self.size:
                    raise
                data = self.file.read_at(whole, at)

    def next_mark(self, at: int) -> int:
        """Where the next gzip member or version line may begin, from ``at`` on."""
        while at < self.size:
            data = self.file.read_at(CHUNK, at)
            places = [p for p in (data.find(MEMBER), data.find(VERSION)) if p >= 0]
            if places:
                return at + min(places)
            at += max(1, len(data) - len(VERSION) + 1)
        return self.size

    def entries(self) -> Iterator[dict]:
        """Records and gaps in file order."""
        at, gap, problem = 0, None, None
        while at < self.size:
            try:
                record, stop = self.record_at(at)
            except Damaged as error:
                if gap is None:
                    gap, problem = at, str(error)
                at = self.next_mark(at + 1)
                continue
            if gap is not None:
                yield {"start": gap, "stop": at, "problem": problem}
                gap = None
            yield {"start": at, "stop": stop, "problem": None} | record
            at = stop
        if gap is not None:
            yield {"start": gap, "stop": self.size, "problem": problem}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in column ``path``, and every gap (``problem`` says what was wrong)."""
    ship_package()
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for path in batch["path"]:
                store, place = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(place) as file:
                    for entry in Archive(file).entries():
                        held += len(entry.get("payload") or b"")
                        rows.append({"path": path} | entry | ({} if with_payload else {"payload": None}))
                        if held > 8 * CHUNK or len(rows) >= 10_000:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    # An explicit number keeps Spark from merging the few short rows, each of which is a whole archive, into one task.
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInPandas(read, RECORDS)


def with_first_capture(pages: DataFrame, least_bytes: int = 100, page_id: str = "page_id", page: str = "html") -> DataFrame:
    """``pages`` with ``refers_to``: for a payload seen before, the smallest identifier that holds it."""
    digest = F.sha2(text_or_empty(page), 256)
    seen = stage_table(
        pages.filter(F.octet_length(text_or_empty(page)) >= least_bytes)
        .groupBy(digest.alias("_digest")).agg(F.min(page_id).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1").drop("_n"),
        "first-captures",
    )
    return (
        pages.withColumn("_digest", digest).join(seen, "_digest", "left")
        .withColumn("refers_to", F.when(~F.col("_first").eqNullSafe(F.col(page_id)), F.col("_first")))
        .drop("_digest", "_first")
    )


def archive_pages_job(spark, data_dir: str) -> DataFrame:
    """Archive every page, then report each record as read back from the archives."""
    pages = with_first_capture(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    folder = f"{checkpoint_root(spark).rstrip('/')}/panelfold-archives/{uuid.uuid4().hex}"
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"), "refers_to")
    found = read_archives(write_archives(records, folder), with_payload=False).filter("problem is null")
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
