"""WARC archives: writing, making every record reachable on its own, and reading back.

Crawlers often leave archives compressed as one gzip stream, in which a record
can only be reached by inflating all before it. ``normalise_archives`` inflates
such a stream once, writes every record as its own gzip member and puts an index
of their places beside it, so that readers can jump to any record.

One record at a time is in memory. Files appear under their final name only when
complete, and a task that runs again replaces its file by an equal one.

Defined cases: a NULL payload counts as empty; a record without a URL gets an
empty target; an empty table gives no archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.session import materialize

RECORD_SCHEMA = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: WARC needs a date; archives made from a table get this one, so that writing again gives equal files.
_DATE = "1970-01-01T00:00:00Z"


def mark_revisits(payloads: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``payloads`` (record, url, payload binary) with ``refers_to``: the smallest record of equal payload, unless it is the row's own.

    Payloads under ``min_bytes`` refer to none. Records repeated with equal payload all stay responses.
    """
    keyed = payloads.select("record", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    keyed = keyed.withColumn("_digest", F.sha2("payload", 256))
    first = keyed.where(F.length("payload") >= min_bytes).groupBy("_digest").agg(F.min("record").alias("_first"), F.count("*").alias("_n"))
    first = first.where("_n > 1").drop("_n")
    other = F.when(F.col("_first") != F.col("record"), F.col("_first"))
    return keyed.join(first, "_digest", "left").select("record", "url", "payload", other.alias("refers_to"))


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` (record, url, payload, refers_to) to one gzip stream a task; return the stored list of files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = f"{folder}/crawl-{TaskContext.get().partitionId():06d}.warc.gz"
        rows = (row for batch in batches for part in range(0, batch.num_rows, 100) for row in batch.slice(part, 100).to_pylist())
        first = next(rows, None)
        if first is None:
            return
        with _Draft(target) as sink, gzip.GzipFile("", "wb", 1, sink, 0) as stream:
            stream.write(_record(first))
            for row in rows:
                stream.write(_record(row))
        yield pa.record_batch({"file": [target]})

    return materialize(records.select("record", "url", "payload", "refers_to").mapInArrow(write, "file string"))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite the archives in ``file`` with a gzip member for each record; return the stored list of new files and indexes."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for batch in batches for f in batch.column(0).to_pylist()):
            target = file.removesuffix(".warc.gz") + ".members.warc.gz"
            store, path = fs.FileSystem.from_uri(_uri(file))
            with store.open_input_stream(path, compression=None) as raw, _Draft(target) as sink, _Draft(f"{target}.index") as index:
                at = 0
                for header, block in _records(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                    member = gzip.compress(header + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)
                    sink.write(member)
                    index.write(json.dumps({"record_id": _fields(header)["warc-record-id"], "offset": at, "length": len(member)}).encode() + b"\n")
                    at += len(member)
            yield pa.record_batch({"file": [target], "index": [f"{target}.index"]})

    return materialize(_spread(archives).mapInArrow(normalise, "file string, index string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each read through its entry in the index.

    A revisit has no payload of its own: it tells the digest and length of the one it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(_uri(place["file"]))
            _, index = fs.FileSystem.from_uri(_uri(place["index"]))
            with store.open_input_stream(index, compression=None) as entries, store.open_input_file(path) as archive:
                rows = []
                for entry in map(json.loads, io.BufferedReader(entries)):
                    archive.seek(entry["offset"])
                    rows.append(_parsed(gzip.decompress(archive.read(entry["length"]))))
                    if len(rows) == 100:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    return _spread(archives).mapInArrow(read, RECORD_SCHEMA)


def _spread(files: DataFrame) -> DataFrame:
    """A task for each few files, however few tasks hold their names."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")


def _uri(path: str) -> str:
    return path if ":" in path else f"file://{path}"


class _Draft:
    """A file that takes its final name when it is complete."""

    def __init__(self, target: str):
        self.store, self.path = fs.FileSystem.from_uri(_uri(target))
        self.draft = f"{self.path}.{uuid.uuid4().hex}"

    def __enter__(self):
        self.store.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.stream = self.store.open_output_stream(self.draft, compression=None)
        return self.stream

    def __exit__(self, failed, *_):
        self.stream.close()
        if not failed:
            self.store.move(self.draft, self.path)


def _record(row: dict) -> bytes:
    payload, revisit = row["payload"], row["refers_to"] is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = "".join((row["url"] or "").split())
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:record:{row['record']}>",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        fields[2:2] = [f"WARC-Refers-To: <urn:record:{row['refers_to']}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _records(stream: io.BufferedReader) -> Iterator[tuple[bytes, bytes]]:
    """Header lines and block of each record in an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        header = [line]
        while (line := stream.readline()).strip():
            header.append(line)
        header = b"".join(header)
        length = int(_fields(header)["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise EOFError("the archive ends inside a record")
        yield header, block


def _fields(header: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in header.decode().splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(member: bytes) -> dict:
    header, _, block = member.partition(b"\r\n\r\n")
    fields = _fields(header)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields["warc-target-uri"],
        "payload_digest": stated if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {name: {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind] for name, kind in (f.split() for f in RECORD_SCHEMA.split(", "))}
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))
