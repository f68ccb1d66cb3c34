"""Nearest neighbours by largest inner product, through a neighbour graph.

Equal vectors become one node. A first graph links nodes that share a nearby
pivot; NN-descent then improves it: at every node its neighbours meet, in both
directions, and pairs that are nearer than the farthest link of one of them
become links. A query walks the graph greedily from its own node, always opening
the nearest nodes it has found and not yet opened.

Inner products are turned into angles by one more coordinate that gives all
vectors the same length, so the graph also serves vectors of different lengths.
Graph and walk use vectors rounded to one byte a coordinate; the nodes that a
walk found best are scored again exactly, on the original vectors.

Defined cases: vectors that are NULL, zero, or hold NULL or non-finite numbers
take no part, neither as queries nor as answers; with fewer candidates than
asked for all that are found are returned; ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.session import materialize

#: Links of a node, and nodes that one meeting compares at most; more are split into several meetings.
LINKS = 48
MEETING = 160
#: Fewest pivots of the first graph, how many of them a node is listed under, and how many listed nodes are compared at a time.
PIVOTS, LISTED, STRETCH = 256, 3, 1024
#: The graph is done once a round replaces no more than this share of its links, and the search once no more than this share of walks goes on.
SETTLED = 0.01


def _rows(values: pa.Array, width: int) -> np.ndarray:
    """Vectors of one byte a coordinate as rows of length 1."""
    x = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that take part."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return table.where("embedding is not null").where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def _nearest(links: DataFrame, key: str, k: int, *ties: str) -> DataFrame:
    """The ``k`` links of highest score for each ``key``."""
    best = Window.partitionBy(key).orderBy(F.desc("score"), *ties)
    return links.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k).drop("_r")


def _links(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(score, pa.float32())], names=["a", "b", "score"])


def _first_links(nodes: DataFrame, width: int) -> DataFrame:
    """Links between nodes listed under the same pivots, each list compared in stretches.

    Pivots grow with the square root of the number of nodes, and so do the lists.
    """
    wanted = max(PIVOTS, 2 * math.isqrt(nodes.count()))
    pivots = np.array([r["unit"] for r in nodes.orderBy(F.xxhash64("node")).limit(wanted).collect()], np.float32)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def enlist(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = -(_rows(batch.column(1), width) @ pivots.T)
            listed = min(LISTED, len(pivots))
            lists = np.argpartition(near, listed - 1, axis=1)[:, :listed]
            of = pa.array(np.repeat(np.arange(len(near)), listed))
            place = pa.array(np.take_along_axis(near, lists, 1).ravel())
            yield pa.record_batch([pa.array(lists.ravel().astype(np.int32)), place, batch.column(0).take(of), batch.column(1).take(of)], names=["pivot", "place", "node", "unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STRETCH):
                part = batch.slice(at, STRETCH)
                x, ids = _rows(part.column(1), width), part.column(0).to_numpy()
                scores = np.where(ids[:, None] == ids, -2, x @ x.T)
                k = min(LINKS, len(ids))
                near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                a, b, score = np.repeat(ids, k), ids[near].ravel(), np.take_along_axis(scores, near, 1).ravel()
                yield _links(a[a != b], b[a != b], score[a != b])

    lists = materialize(nodes.mapInArrow(enlist, "pivot int, place float, node long, unit array<tinyint>"))
    lists = lists.repartitionByRange("pivot", "place", "node").sortWithinPartitions("pivot", "place", "node")
    found = lists.select("node", "unit").mapInArrow(compare, "a long, b long, score float")
    return materialize(_nearest(found.groupBy("a", "b").agg(F.max("score").alias("score")), "a", LINKS, "b"))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Links (a, b, score) from each of ``nodes`` (node, unit: one byte a coordinate) to its nearest found by NN-descent.

    Rounds go on until hardly any link changes. Two nodes that were both linked
    to their host before the last round have met, so a host without a new link
    invites nobody.
    """
    first = nodes.first()
    if first is None:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0.0).cast("float").alias("score"))
    width = len(first["unit"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            guests = batch.column(0)
            ids, least, new = (guests.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
            x, limits = _rows(guests.flatten().field(1), width), guests.offsets.to_numpy() - guests.offsets[0].as_py()
            for start, end in zip(limits[:-1].tolist(), limits[1:].tolist()):
                own, scores = ids[start:end], x[start:end] @ x[start:end].T
                fresh = new[start:end]
                i, j = np.nonzero((scores > least[start:end, None]) & (own[:, None] != own) & (fresh[:, None] | fresh))
                yield _links(own[i], own[j], scores[i, j])

    graph = _first_links(nodes, width).withColumn("new", F.lit(True))
    for turn in count():
        least = graph.groupBy("a").agg(F.when(F.count("*") >= LINKS, F.min("score")).otherwise(F.lit(-2.0)).cast("float").alias("least"))
        guests = nodes.join(least, nodes["node"] == least["a"], "left").select("node", "unit", F.coalesce("least", F.lit(-2.0).cast("float")).alias("least"))
        both = graph.select(F.col("a").alias("host"), F.col("b").alias("guest"), "new").unionByName(graph.select(F.col("b").alias("host"), F.col("a").alias("guest"), "new"))
        both = both.groupBy("host", "guest").agg(F.max("new").alias("new"))
        size = both.groupBy("host").agg(F.ceil(F.count("*") / MEETING).alias("tables"), F.max("new").alias("any")).where("any")
        seated = both.join(size, "host").select("host", "guest", "new", F.pmod(F.xxhash64("guest", F.lit(turn)), "tables").alias("table"))
        meetings = seated.join(guests, seated["guest"] == guests["node"]).groupBy("host", "table").agg(F.collect_list(F.struct("node", "unit", "least", "new")).alias("guests"))
        nearer = meetings.select("guests").mapInArrow(meet, "a long, b long, score float")
        # A pair may come from several meetings, with scores that differ in the last digit.
        links = graph.withColumn("new", F.lit(False)).unionByName(nearer.withColumn("new", F.lit(True)))
        graph = materialize(_nearest(links.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("new").alias("new")), "a", LINKS, "b"))
        if graph.where("new").count() <= SETTLED * graph.count():
            return graph.drop("new")


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def search(vectors: DataFrame, queries: Column, k: int = 20, opened: int = 10) -> DataFrame:
    """The ``k`` nearest other rows for each row of ``vectors`` (vec_id, embedding) that ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score. At each step a walk opens
    up to ``opened`` nodes; it ends once the ``k`` nearest it found are all opened.
    """
    rows = materialize(usable_vectors(vectors))
    own = F.col("embedding")
    lengths = rows.agg(F.max(_product(own, own)).alias("most"), F.min(_product(own, own)).alias("least")).first()
    longest = lengths["most"] or 1.0
    level = F.sqrt(F.greatest(F.lit(longest) - _product(own, own), F.lit(0.0)))
    whole = F.array_append("embedding", level)
    largest = F.array_max(F.transform(whole, F.abs))
    classes = rows.groupBy("embedding").agg(F.min("vec_id").alias("node")).select("node", "embedding", whole.alias("whole"), largest.alias("top"))
    nodes = materialize(classes.select("node", "embedding", F.transform("whole", lambda x: F.round(x / F.col("top") * 127).cast("tinyint")).alias("unit")))
    member = materialize(rows.join(nodes.select("embedding", "node"), "embedding").select("vec_id", "node"))
    graph = neighbour_graph(nodes.select("node", "unit"))

    # Queries with equal vectors walk together; their last coordinate is 0, which leaves the inner product.
    asked = member.where(queries)
    walkers = materialize(asked.select("node").distinct().join(nodes, "node").select(F.col("node").alias("q"), F.slice("unit", 1, F.size("unit") - 1).alias("way"), "embedding"))
    walks = walkers.count()
    places = nodes.select("node", "unit", F.sqrt(_product(F.col("unit"), F.col("unit"))).alias("length"))
    found = materialize(walkers.select("q", F.col("q").alias("node"), F.lit(0.0).alias("score"), F.lit(False).alias("opened")))
    # The longest vectors are likely answers anywhere: walks start from them too, unless all are about as long.
    uneven = longest > 1.02 * (lengths["least"] or longest)
    starts = [r["node"] for r in nodes.orderBy(F.desc(_product(own, own)), "node").limit(opened).collect()] if uneven else []
    for step in count():
        front = _nearest(_nearest(found, "q", k, "node").where("not opened"), "q", opened, "node").select("q", "node")
        if step == 0 and starts:
            front = front.unionByName(walkers.select("q", F.explode(F.array(*map(F.lit, starts))).alias("node"))).distinct()
        front = materialize(front)
        if front.select("q").distinct().count() <= SETTLED * walks:
            break
        reached = front.join(graph, front["node"] == graph["a"]).select("q", F.col("b").alias("node")).distinct()
        reached = reached.join(found.select("q", "node"), ["q", "node"], "left_anti").join(places, "node").join(walkers.select("q", "way"), "q")
        scored = reached.select("q", "node", (_product(F.col("way"), F.slice("unit", 1, F.size("way"))) / F.col("length")).alias("score"), F.lit(False).alias("opened"))
        seen = found.join(front.withColumn("_now", F.lit(True)), ["q", "node"], "left")
        found = materialize(seen.select("q", "node", "score", (F.col("opened") | F.coalesce("_now", F.lit(False))).alias("opened")).unionByName(scored))

    best = _nearest(found.where("q != node"), "q", 2 * k, "node").select("q", "node").unionByName(walkers.select("q", F.col("q").alias("node")))
    exact = best.join(nodes.select("node", "embedding"), "node").join(walkers.select("q", F.col("embedding").alias("other")), "q")
    exact = exact.select("q", "node", _product(F.col("embedding"), F.col("other")).alias("score"))
    # Of equal vectors an answer holds no more than the k + 1 smallest ids, the query's own among them.
    smallest = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = member.withColumn("_r", smallest).where(F.col("_r") <= k + 1).drop("_r")
    nearest = materialize(_nearest(exact.join(members, "node"), "q", k + 1, "vec_id").select("q", "vec_id", "score"))
    answers = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("q")).join(nearest, "q").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
