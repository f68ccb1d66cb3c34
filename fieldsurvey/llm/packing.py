"""Packing documents into training sequences of equal length with little padding.

A document's ids are cut into pieces of a whole sequence and one shorter rest.
Only the histogram of piece lengths decides how pieces are combined: lengths are
placed longest first, each into the emptiest combination that still has room,
many pieces at a time. Every piece then finds its sequence from its rank among
the pieces of its length, so no task ever sees more than its own pieces.

Defined cases: a NULL or empty text is one piece holding only the end id; equal
documents and repeated ids are packed like any others; an empty table gives no
pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsurvey.llm.encoding import text_blocks
from fieldsurvey.llm.merge_replay import SPLIT_PATTERN, load_ranks
from fieldsurvey.session import materialize

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


@lru_cache(maxsize=2)
def _encoding(ranks: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(ranks), special_tokens={})


def cut_documents(docs: DataFrame, ranks: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every whole text: doc_id, start, length, doc_tokens and ids (32-bit, little-endian).

    ``ranks`` is a byte-level vocabulary as a file of ranks; ``end_id`` is
    appended to every document before it is cut every ``capacity`` ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        end = np.uint32(end_id).tobytes()
        for block in text_blocks(batches):
            for at in range(0, block.num_rows, 500):
                pieces = []
                for doc, text in zip(block.column(0)[at : at + 500].to_pylist(), block.column(1)[at : at + 500].to_pylist()):
                    ids = np.array(encoding.encode_ordinary(text), "<u4").tobytes() + end
                    n = len(ids) // 4
                    pieces += [(doc, s, min(capacity, n - s), n, ids[4 * s : 4 * (s + capacity)]) for s in range(0, n, capacity)]
                yield pa.record_batch([pa.array(c) for c in zip(*pieces)], names=["doc_id", "start", "length", "doc_tokens", "ids"]).cast(
                    pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def combine_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences hold which lengths, from how many pieces there are of each length.

    Longest lengths first; each goes to the combinations with the most room
    left, and only opens new sequences when nothing fits.
    """
    open_by_room: list[Counter] = [Counter() for _ in range(capacity + 1)]
    for length in sorted(histogram, reverse=True):
        count, room = histogram[length], capacity
        while count:
            while room >= length and not open_by_room[room]:
                room -= 1
            if room < length:
                open_by_room[capacity - length][(length,)] += count
                break
            held, n = open_by_room[room].popitem()
            used = min(n, count)
            if n > used:
                open_by_room[room][held] += n - used
            # Parked below ``room``: a second piece of this length may still join it.
            open_by_room[room - length][(*held, length)] += used
            count -= used
    return [(n, held) for combinations in open_by_room for held, n in combinations.items()]


def _slots(combinations: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, which ranks go to which sequences, and where in them."""
    slots, ranked, sequence = [], Counter(), 0
    for n, held in combinations:
        offset = 0
        for length in held:
            slots.append((length, ranked[length], ranked[length] + n, sequence - ranked[length], offset))
            ranked[length] += n
            offset += length
        sequence += n
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``capacity``) with sequence_id and offset.

    Sequence ids run from 0 without gaps, and so do the pieces in a sequence.
    """
    spark = pieces.sparkSession
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_part", "_nth")]
    schema = T.StructType([*pieces.select(*own).schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("_nth", T.LongType())])

    def count_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(own.index("length")).to_numpy()
            order, nth = np.argsort(length, kind="stable"), np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            added = [pa.array(np.full(len(length), part, np.int32)), pa.array(seen[length] + nth)]
            yield pa.record_batch([*batch.columns, *added], names=[*own, "_part", "_nth"])
            seen += np.bincount(length, minlength=capacity + 1)

    counted = materialize(pieces.select(*own).mapInArrow(count_in_task, schema))
    by_task = materialize(counted.groupBy("length", "_part").agg(F.count("*").alias("n")))
    # At most one number for each possible length comes to the driver.
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(combine_lengths(histogram, capacity)), "length long, first long, last long, shift long, offset long")
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = counted.join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    # The slots stay few: their number depends on the capacity, not on the documents.
    s = F.broadcast(slots).alias("s")
    fits = (F.col("r.length") == F.col("s.length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("last"))
    return ranked.alias("r").join(s, fits).select(*[F.col(f"r.{c}") for c in own], (F.col("_rank") + F.col("shift")).alias("sequence_id"), "offset")
