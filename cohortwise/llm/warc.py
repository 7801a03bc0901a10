"""WARC archives: writing, normalising to one gzip member per record, and reading by offset.

Crawlers often leave archives that are a single gzip stream, which can only be read from
the start. ``normalise_archives`` inflates such a file once, writes every record as a
gzip member of its own, and puts an index of offsets beside it; from then on any task can
read any part of the archive.

Files are written by the tasks themselves, under names that no other attempt uses. The
tables of names that these steps return are written by Spark, so they list the files of
successful attempts only and a lost executor leaves nothing half-read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.scratch import scratch_folder, written

GZIP = 31  # zlib's window setting for gzip members
CHUNK = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, record_id string"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path in it."""
    return fs.FileSystem.from_uri(plain_address(folder))


def plain_address(folder: str) -> str:
    """A folder's address as others than Spark write it: Spark has names of its own for S3, and drops slashes."""
    return re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "file:///", folder))


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", *[f"WARC-Target-URI: {target}"] * bool(target), f"WARC-Payload-Digest: sha1:{digest}",
             *[f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{refers_to}>"] * bool(refers_to),
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def header_fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, in bounded pieces."""
    member = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield member.decompress(data, CHUNK)
            data = member.unconsumed_tail
            if member.eof:
                data = member.unused_data
                member = zlib.decompressobj(GZIP)
    yield member.flush()


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, cut by their stated lengths."""
    kept = bytearray()
    need, body = 0, None
    for piece in pieces:
        kept += piece
        while True:
            if body is None:
                body = kept.find(b"\r\n\r\n")
                if body < 0:
                    body = None
                    break
                need = body + 4 + int(header_fields(bytes(kept[:body]))["content-length"]) + 4
            if len(kept) < need:
                break
            yield bytes(kept[:need])
            del kept[:need]
            body = None
    if kept.strip():
        raise ValueError("the archive ends inside a record")


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (``record_id``, ``uri``, ``payload``, ``refers_to``) as WARC files; returns their names.

    There is one file a partition, each a single gzip stream. A null payload is empty; a
    row with ``refers_to`` becomes a revisit.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        system.create_dir(path)
        name, stream, pack = f"{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(6, wbits=GZIP)
        for pdf in batches:
            stream = stream or system.open_output_stream(f"{path}/{name}", compression=None)
            for record_id, uri, payload, refers_to in pdf.itertuples(index=False):
                stream.write(pack.compress(record_bytes(record_id, uri, (payload or "").encode(), refers_to, date)))
        if stream:
            stream.write(pack.flush())
            stream.close()
            yield pd.DataFrame({"file": [name]})

    rows = pages.select("record_id", "uri", "payload", "refers_to")
    return written(rows.mapInPandas(write, "file string"), "archive-names")


def normalise_archives(files: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite gzipped WARC files of ``source`` in ``target`` with a gzip member per record.

    ``files`` names them in column ``file``. Beside each new file lies its index, with the
    offset, length and id of every record, tab-separated. Returns the new names.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(target)
        old, old_path = open_folder(source)
        system.create_dir(path)
        for name in (name for pdf in batches for name in pdf["file"]):
            new, offset = f"{uuid.uuid4().hex}.warc.gz", 0
            with (old.open_input_stream(f"{old_path}/{name}", compression=None) as whole,
                  system.open_output_stream(f"{path}/{new}", compression=None) as stream,
                  system.open_output_stream(f"{path}/{new}.index", compression=None) as index):
                for record in split_records(inflated(whole)):
                    pack = zlib.compressobj(6, wbits=GZIP)
                    member = pack.compress(record) + pack.flush()
                    record_id = header_fields(record[:record.index(b"\r\n\r\n")])["warc-record-id"].strip("<>")
                    stream.write(member)
                    index.write(f"{offset}\t{len(member)}\t{record_id}\n".encode())
                    offset += len(member)
            yield pd.DataFrame({"file": [new]})

    return written(_a_task_each(files).mapInPandas(rewrite, "file string"), "archive-names")


def _a_task_each(files: DataFrame) -> DataFrame:
    return files.repartitionByRange(max(1, files.count()), "file")


def read_index(files: DataFrame, folder: str) -> DataFrame:
    """``file``, ``offset``, ``length`` and ``record_id`` of every record, from the index files."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        for name in (name for pdf in batches for name in pdf["file"]):
            with system.open_input_stream(f"{path}/{name}.index", compression=None) as stream:
                rows = [line.split("\t") for line in stream.read().decode().splitlines()]
            if rows:
                yield pd.DataFrame({"file": name, "offset": [int(r[0]) for r in rows],
                                    "length": [int(r[1]) for r in rows], "record_id": [r[2] for r in rows]})

    return _a_task_each(files).mapInPandas(read, INDEX)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """What each indexed record says, its response payload measured and digested anew.

    Only the members that ``index`` lists are read, each by itself.
    """
    schema = "record_id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(folder)
        name, file = None, None
        for pdf in batches:
            rows = []
            for own, offset, length in pdf[["file", "offset", "length"]].itertuples(index=False):
                if own != name:
                    if file:
                        file.close()
                    name, file = own, system.open_input_file(f"{path}/{own}")
                file.seek(offset)
                record = zlib.decompress(file.read(length), GZIP)
                head, _, rest = record.partition(b"\r\n\r\n")
                said = header_fields(head)
                http, _, payload = rest[:int(said["content-length"])].partition(b"\r\n\r\n")
                refers_to = said.get("warc-refers-to", "").strip("<>") or None
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if refers_to:  # the payload is with another record; its header tells the size
                    size, digest = int(header_fields(http)["content-length"]), said["warc-payload-digest"].removeprefix("sha1:")
                rows.append((said["warc-record-id"].strip("<>"), said.get("warc-target-uri"), said["warc-type"], refers_to,
                             size, digest))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
        if file:
            file.close()

    return index.mapInPandas(read, schema)


def archive_pages(pages: DataFrame, *, id: str = "page_id", uri: str = "url", payload: str = "html",
                  folder: str | None = None, least_revisit: int = 0) -> DataFrame:
    """Archive pages, normalise the archives, and read them back: one row per page.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
    smallest id is a response and the others revisit it. Returns ``record_id`` (``urn:page:``
    and the id), ``uri``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest``. Null payloads are empty. Ids must be whole numbers; rows that repeat
    an id become records of their own.
    """
    folder = folder or scratch_folder(pages.sparkSession, "archives")
    rows = pages.select(F.col(f"`{id}`").alias("id"), F.col(f"`{uri}`").alias("uri"),
                        F.coalesce(F.col(f"`{payload}`"), F.lit("")).alias("payload"))
    digest = F.unhex(F.sha1(F.encode("payload", "utf-8")))
    digests = written(rows.filter(F.octet_length("payload") >= least_revisit).select("id", digest.alias("digest")), "payload-digests")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = written(digests.join(first, "digest").filter("id != first").select(
        F.col("id").alias("again"), "first", "digest").distinct(), "revisits")
    named = rows.join(again, (F.col("id") == F.col("again")) & (digest == F.col("digest")), "left").select(
        F.concat(F.lit("urn:page:"), "id").alias("record_id"), "uri", "payload",
        F.concat(F.lit("urn:page:"), "first").alias("refers_to"))
    files = normalise_archives(write_archives(named, f"{folder}/streams"), f"{folder}/streams", f"{folder}/records")
    return read_records(read_index(files, f"{folder}/records"), f"{folder}/records")
