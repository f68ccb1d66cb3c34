"""The exact k largest inner products of integer vectors, by branch and bound.

Candidates are laid out by dimension. Products with a group of queries grow a
few dimensions at a time, and after each step the lengths of what is left of
both vectors bound what can still be added. Candidates that can no longer reach
the k-th best score of any query in the group are cut out of the layout, so
later dimensions are only read for the rest.

Queries are taken in blocks of bounded size, each sent to all tasks and held
against every candidate, and its answers are stored before the next block is
fetched. A bounded sample of candidates gives every query a score to beat before
the scan begins; it never changes the answer.

Defined cases: a vector that is NULL, empty or holds a NULL takes no part, and
shorter vectors count as ending in zeros. Queries that share an id are one
query, with the vector that sorts first; of other rows that share an id each is
a candidate. Ties go to the smaller id. Scores outside the range of a long
become its limit. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.session import materialize, new_work_folder

#: Queries sent to all tasks at a time (some 4 MB at 64 dimensions), and how many are answered together.
QUERY_BLOCK, QUERY_GROUP = 8_192, 32
#: Candidates laid out together, dimensions added between two bounds, and candidates sampled for first scores.
CANDIDATE_BLOCK, STEP, SAMPLED = 8_192, 8, 4_096
#: Where the sample is cut: the first few candidates give scores that most of the others already fail to reach.
SAMPLE_CUTS = (64, 512)

#: Products of whole numbers are exact as doubles below this.
EXACT = 2.0**53

_ANSWER = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width, ending in zeros."""
    flat, limits = vectors.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(vectors.value_lengths().to_numpy()))
    if (np.diff(limits) == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(vectors), width), np.int64)
    sizes = np.diff(limits)
    rows[np.repeat(np.arange(len(rows)), sizes), np.arange(len(flat)) - np.repeat(limits[:-1], sizes)] = flat
    return rows


def _left_over(rows: np.ndarray) -> np.ndarray:
    """The length of what is left of each vector before dimension 0, STEP, 2 * STEP ... and at the end (0)."""
    squares = np.add.reduceat(rows.astype(float) ** 2, np.arange(0, rows.shape[1], STEP), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(rows), 1)), axis=1))


def _best(q: np.ndarray, c: np.ndarray, scores: np.ndarray, k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The k best candidates ``c`` of each query ``q``, best first, and their places from 0."""
    order = np.lexsort((c, -scores, q))
    q = q[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    best = place < k
    return [q[best], c[order][best], scores[order][best]], place[best]


class Answers:
    """The k best candidates found so far for each of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.left = _left_over(queries)
        self.floor = np.full(len(ids), -np.inf)
        self.found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, object)]

    def meet(self, ids: np.ndarray, candidates: np.ndarray) -> None:
        """Hold all queries against one block of candidates."""
        left = _left_over(candidates)
        exact = len(left) and float(left.max()) * float(self.left.max(initial=0)) < EXACT
        kind = float if exact else object
        queries, layout = self.queries.astype(kind), np.ascontiguousarray(candidates.T.astype(kind))
        fresh = []
        for start in range(0, len(self.ids), QUERY_GROUP):
            group = slice(start, start + QUERY_GROUP)
            scores, at = self._products(queries[group], self.left[group], self.floor[group], layout, left, exact)
            near = (scores >= self.floor[group, None]) & (ids[at] != self.ids[group, None])
            q, c = np.nonzero(near)
            # Cut to k at once: without a floor, or among equal vectors, every candidate is near.
            (q, c, scores), _ = _best(q + start, ids[at[c]], scores[q, c], self.k)
            fresh.append((q, c, scores.astype(object)))
        self._keep([np.concatenate(c) for c in zip(self.found, *fresh)])

    def _products(self, queries, query_left, floor, layout, left, exact) -> tuple[np.ndarray, np.ndarray]:
        """Scores of a group of queries with the candidates that can still reach any of their floors, and which those are."""
        at, width = np.arange(layout.shape[1]), len(layout)
        if not exact:
            return queries @ layout, at
        scores = np.zeros((len(queries), len(at)))
        for step, dims in enumerate(range(0, width, STEP)):
            scores += queries[:, dims : dims + STEP] @ layout[dims : dims + STEP]
            most = scores + query_left[:, step + 1, None] * left[at, step + 1] * (1 + 1e-9) + 1e-6
            alive = (most >= floor[:, None]).any(0)
            if alive.sum() < 0.8 * len(at):
                at, scores, layout = at[alive], scores[:, alive], layout[:, alive]
        return scores, at

    def _keep(self, found: list[np.ndarray]) -> None:
        self.found, place = _best(*found, self.k)
        q, _, scores = self.found
        full = place == self.k - 1
        self.floor[q[full]] = np.maximum(self.floor[q[full]], scores[full].astype(float))

    def rows(self) -> pa.RecordBatch:
        q, c, scores = self.found
        limits = np.iinfo(np.int64)
        scores = [min(max(int(s), limits.min), limits.max) for s in scores]
        return pa.record_batch([pa.array(self.ids[q]), pa.array(c), pa.array(scores, pa.int64())], names=["query_id", "vec_id", "score"])


def search(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The ``k`` largest inner products with other rows for each row of ``vectors`` that ``queries`` selects.

    ``vectors`` has vec_id and vector (array of long). Returns query_id, rank
    (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    sound = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>").alias("vector")).where(
        "vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    )
    asked = materialize(sound.where(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    blocks = -(-asked.count() // QUERY_BLOCK)
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = sound.agg(F.max(F.size("vector"))).first()[0]
    # Dimensions that hold most come first: bounds tighten sooner.
    sample = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED).toArrow().combine_chunks()
    sample_ids, sampled = sample.column(0).to_numpy(), _matrix(sample.column(1).combine_chunks(), width)
    order = np.argsort(-(sampled.astype(float) ** 2).sum(0), kind="stable")

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    work = new_work_folder(spark, "products")

    def answer(block: int) -> str:
        """Store the answers to one block of queries; returns their path."""
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        first = Answers(own.column(0).to_numpy(), _matrix(own.column(1).combine_chunks(), width)[:, order], k)
        for begin, end in pairwise((0, *SAMPLE_CUTS, SAMPLED)):
            if begin < min(end, len(sample_ids)):
                first.meet(sample_ids[begin:end], sampled[begin:end, order])
        sent = spark.sparkContext.broadcast((first.ids, first.queries, first.floor))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted, floor = sent.value
            answers = Answers(ids, wanted, k)
            answers.floor = floor.copy()
            for batch in batches:
                for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
                    part = batch.slice(at, CANDIDATE_BLOCK)
                    answers.meet(part.column(0).to_numpy(), _matrix(part.column(1), width)[:, order])
            yield answers.rows()

        found = sound.mapInArrow(scan, _ANSWER).select("query_id", rank.alias("rank"), "vec_id", "score")
        found.where(F.col("rank") <= k).write.parquet(f"{work}/{block}")
        sent.destroy()
        return f"{work}/{block}"

    return spark.read.parquet(*[answer(block) for block in range(blocks)])
