"""Web pages as WARC archives, and a sequential reader for them.

Every record is a gzip member of its own, so a reader needs one record in
memory and can stop or resume between members.  Tasks write archives into the
shared work folder and report them in a manifest, which Spark commits; files
of attempts that failed are never in it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.work_tables import written
from tagloom.session import new_work_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BrokenArchive(ValueError):
    """An archive that is cut short, wrongly framed or fails its digest."""


@dataclass
class Record:
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def urn_page(urn: str | None) -> int | None:
    digits = urn[len("<urn:page:"):-1] if urn else ""
    return int(digits) if digits else None


def encode_record(page_id, url, payload: bytes, digest: str, refers_to, date: str, level: int = 6) -> bytes:
    """One gzip member: a response with its payload, or a revisit without."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {page_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {re.sub(r'[^!-~]', lambda m: quote(m[0]), url)}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {page_urn(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    head = "\r\n".join(headers).encode() + b"\r\n\r\n"
    return packer.compress(head) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def decode_record(content: bytes) -> Record:
    """Frame one record by its content length and verify its digests."""
    head, found, rest = content.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].startswith("WARC/"):
        raise BrokenArchive("a member does not start with a WARC header")
    headers = _fields(lines[1:])
    length = int(headers["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise BrokenArchive(f"{headers.get('warc-record-id')}: the block does not match its content length")
    if headers["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise BrokenArchive(f"{headers.get('warc-record-id')}: wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    if headers["warc-type"] == "response":
        if headers["warc-payload-digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
            raise BrokenArchive(f"{headers.get('warc-record-id')}: wrong payload digest")
    return Record(headers, _fields(http.decode("utf-8").split("\r\n")[1:]), payload)


def read_records(stream, step: int = 1 << 18) -> Iterator[Record]:
    """Read an archive from front to back, one member at a time."""
    waiting = stream.read(step)
    while waiting:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not waiting:
                waiting = stream.read(step)
                if not waiting:
                    raise BrokenArchive("the archive ends inside a record")
            parts.append(member.decompress(waiting))
            waiting = b""
        waiting = member.unused_data or stream.read(step)
        yield decode_record(b"".join(parts))


def write_archives(pages: DataFrame, least_shared: int = 100, archive_bytes: int = 256 << 20) -> DataFrame:
    """Archive every page; returns the manifest (``path``, ``records``).

    Of the pages with the same payload of at least ``least_shared`` bytes, the
    smallest ``page_id`` is stored as a response and larger ones revisit it;
    rows that repeat the smallest id are responses too.  A null page has an
    empty payload; a null ``page_id`` never counts as the smallest.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    repeated = written(
        payloads.where(F.octet_length("html") >= least_shared).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    records = payloads.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.coalesce(F.col("page_id") > F.col("first_id"), F.col("first_id").isNotNull()), F.col("first_id"))
    ).select("page_id", "url", "html", "digest", "refers_to")
    folder = new_work_path(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, count, size = None, "", 0, 0

        def closed():
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

        for batch in batches:
            columns = [batch.column(name) for name in ("page_id", "url", "html", "digest", "refers_to")]
            for page_id, url, html, digest, refers_to in zip(*columns):
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out, count, size = store.open_output_stream(path, compression=None), 0, 0
                member = encode_record(
                    page_id.as_py(), url.as_py(), html.as_py().encode("utf-8"), digest.as_py(), refers_to.as_py(), date
                )
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    manifest = written(records.mapInArrow(rows, "path STRING, records BIGINT"), "warc-manifest")
    return manifest.withColumn("folder", F.lit(folder))


def read_archives(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of all archives of a manifest, one task per archive.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and, if asked for, the ``payload``
    of responses.
    """
    archives = max(1, manifest.count())
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = (
        "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_bytes BIGINT, "
        "payload_digest STRING, payload BINARY"
    )
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def row(record: Record):
        h = record.headers
        return (
            urn_page(h["warc-record-id"]), h.get("warc-target-uri"), h["warc-type"], urn_page(h.get("warc-refers-to")),
            int(record.http_headers["content-length"]), h["warc-payload-digest"].removeprefix("sha256:"),
            record.payload if with_payload and h["warc-type"] == "response" else None,
        )

    def rows(batches):
        for batch in batches:
            for folder, path, expected in zip(*(batch.column(name) for name in ("folder", "path", "records"))):
                store, _ = fs.FileSystem.from_uri(folder.as_py())
                found, count = [], 0
                with store.open_input_stream(path.as_py(), compression=None) as stream:
                    for record in read_records(stream):
                        found.append(row(record))
                        count += 1
                        if len(found) == 512:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                            found = []
                if count != expected.as_py():
                    raise BrokenArchive(f"{path}: {count} records, {expected} were written")
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    records = manifest.coalesce(1).repartition(archives).mapInArrow(rows, schema)
    return records if with_payload else records.drop("payload")
