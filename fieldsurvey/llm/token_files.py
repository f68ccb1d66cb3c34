"""Token ids in Arrow files of equal-length sequences, for random access by training loaders.

The ids of all documents, in ascending ``doc_id`` order, form one stream. Every
file holds a contiguous part of it, cut into sequences of ``length`` ids::

    ids        fixed_size_list<uint16 or uint32>[length]   padded with 0 at the file's end
    mask       fixed_size_list<bool>[length]               false on padding
    documents  list<struct<doc_id, at>>                    documents that begin in the sequence

Files are uncompressed, so a memory-mapped file gives sequence ``i`` and its
mask without copying or decoding. A file's name carries its place in the order.

Defined cases: a NULL text counts as empty, so its document holds only the end
id; a NULL ``doc_id`` sorts first; repeated ids stay separate documents; an
empty table gives no files and an empty index.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.llm.encoding import library_encoder, text_blocks
from fieldsurvey.session import materialize

INDEX_SCHEMA = "part int, file string, n_documents long, n_ids long"
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into Arrow files below ``folder``; return the stored index of files.

    ``tokenizer`` is a tokenizers file whose vocabulary ignores white space,
    and ``end_id`` is appended to every document. Documents are dealt by ranges
    of ``doc_id``, so each task writes one file and keeps one block of texts in
    memory. A task that runs again replaces its file by an equal one.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder = library_encoder(tokenizer, False)
        end = np.uint32(end_id).tobytes()
        sink = None
        for block in text_blocks(batches):
            sink = sink or _SequenceWriter(folder, part, length, _id_type(tokenizer))
            ids = encoder.encode(block.column(1))
            sink.add(block.column(0).to_pylist(), [found + end for found in ids.to_pylist()])
        if sink:
            yield sink.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, INDEX_SCHEMA))


def read_token_files(index: DataFrame) -> DataFrame:
    """Every document of the files in ``index``: doc_id, start (ids of all documents before it), ids (32-bit, little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _documents_of(row["file"], row["first"])

    # One row per file: the running total meets in one task as a few numbers per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.select("part", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    files = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(files, "part").mapInArrow(read, DOCUMENT_SCHEMA)


def _id_type(tokenizer: str) -> pa.DataType:
    """The narrowest unsigned type that holds every id of the vocabulary."""
    from tokenizers import Tokenizer

    return pa.uint16() if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else pa.uint32()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(use_mmap=True), path)


class _SequenceWriter:
    """Cuts a stream of documents into sequences and writes them in batches."""

    def __init__(self, folder: str, part: int, length: int, kind: pa.DataType):
        self.part, self.length, self.kind = part, length, kind
        self.target = f"{folder}/tokens-{part:06d}.arrow"
        self.files, self.path = _open(self.target)
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.draft = f"{self.path}.{uuid.uuid4().hex}"
        self.schema = pa.schema({
            "ids": pa.list_(kind, length),
            "mask": pa.list_(pa.bool_(), length),
            "documents": pa.list_(pa.struct({"doc_id": pa.int64(), "at": pa.int32()})),
        })
        self.stream = self.files.open_output_stream(self.draft)
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.left = np.empty(0, kind.to_pandas_dtype())
        self.waiting: list[tuple[int | None, int]] = []  # documents that begin in what is left, and where
        self.n_documents = self.n_ids = 0

    def add(self, doc_ids: list, ids: list[bytes]) -> None:
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        begins = len(self.left) + np.concatenate(([0], np.cumsum(sizes)[:-1]))
        self.waiting += zip(doc_ids, begins.tolist())
        stream = np.concatenate((self.left, np.frombuffer(b"".join(ids), "<u4").astype(self.left.dtype)))
        self.n_documents += len(ids)
        self.n_ids += int(sizes.sum())
        whole = len(stream) // self.length * self.length
        self._write(stream[:whole], whole)
        self.left = stream[whole:].copy()
        self.waiting = [(doc, at - whole) for doc, at in self.waiting if at >= whole]

    def _write(self, ids: np.ndarray, real: int) -> None:
        rows = len(ids) // self.length
        if not rows:
            return
        begun: list[list[dict]] = [[] for _ in range(rows)]
        for doc, at in self.waiting:
            if at < len(ids):
                begun[at // self.length].append({"doc_id": doc, "at": at % self.length})
        mask = np.arange(len(ids)) < real
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids, self.kind), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.array(begun, self.schema.field("documents").type),
        ]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> pa.RecordBatch:
        padded = np.zeros(-(-len(self.left) // self.length) * self.length, self.left.dtype)
        padded[: len(self.left)] = self.left
        self._write(padded, len(self.left))
        self.writer.close()
        self.stream.close()
        self.files.move(self.draft, self.path)
        return pa.record_batch({
            "part": pa.array([self.part], pa.int32()),
            "file": [self.target],
            "n_documents": pa.array([self.n_documents], pa.int64()),
            "n_ids": pa.array([self.n_ids], pa.int64()),
        })


def _documents_of(file: str, first: int) -> Iterator[pa.RecordBatch]:
    """A file's documents; one that runs over batches is put together before it is returned."""
    files, path = _open(file)
    doc, start, parts, ready = None, None, [], []
    with files.open_input_file(path) as source:
        reader = pa.ipc.open_file(source)
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            length = batch.schema.field("ids").type.list_size
            real = batch.column("mask").flatten().true_count
            ids = batch.column("ids").flatten().to_numpy()[:real].astype("<u4")
            at = 0
            for row, begun in enumerate(batch.column("documents").to_pylist()):
                for d in begun:
                    here = row * length + d["at"]
                    parts.append(ids[at:here].tobytes())
                    if start is not None:
                        ready.append((doc, start, b"".join(parts)))
                    doc, start, parts, at = d["doc_id"], first + here, [], here
            parts.append(ids[at:].tobytes())
            first += real
            yield _document_batch(ready)
            ready = []
    if start is not None:
        yield _document_batch([(doc, start, b"".join(parts))])


def _document_batch(rows: list[tuple]) -> pa.RecordBatch:
    docs, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])
