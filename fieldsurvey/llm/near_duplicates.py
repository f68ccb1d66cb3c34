"""Near-duplicate documents by the weighted Jaccard similarity of their word runs.

A document is the multiset of its runs of ``SHINGLE`` words. Its BagMinHash
signature imagines a Poisson process over time and weight for every run: each
point falls into one slot, and a slot keeps its earliest point. Weights are cut
into intervals that double in size, each with its own process, so a run that
occurs w times takes part with exactly its first w units of weight, and few
points are ever drawn. Two slots agree with the probability of the similarity.

Texts with equal multisets are joined first. Signatures are then cut into bands;
texts that share a band are held against one text at the centre of their
bucket, first by signature and, if that agrees, in full, and again from another
centre while that finds many links. Texts in buckets that still hold several
groups are then searched by their rarest runs: two texts as similar as asked for
always share one of them, also among thousands that resemble each other a little
less. Every such pair is compared, unless its texts are linked already. No bucket
or group is ever held by one task.

Defined cases: letter case and the amount of white space make no difference; a
text of fewer words than ``SHINGLE`` is one run; NULL, empty and blank texts are
copies of each other; rows that share a ``doc_id`` are one document, the union
of their links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.llm.encoding import text_blocks
from fieldsurvey.llm.sharing import release_shuffles
from fieldsurvey.session import materialize

SHINGLE = 5
#: Bands and slots in each: of pairs at 0.8, fewer than 1 in 10,000 share no band.
BANDS, BAND_SLOTS = 24, 5
#: Bins in which the texts that hold a run are counted.
RARITY_BINS = 1 << 20

#: Texts and characters whose runs a task holds at a time: signing needs many times the memory of a text.
BLOCK_ROWS, BLOCK_CHARS = 500, 1_000_000

#: Links that one task holds while they are connected.
LINKS_IN_TASK = 200_000

#: Ids of paired documents that are sent to every task at most, some 30 MB.
SENT_IDS = 500_000

_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = x + _U(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Random bits as numbers in (0, 1]."""
    return ((x >> _U(11)) + _U(1)) * 2.0**-53


def weighted_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text's distinct word runs: the text's position, the run's hash (sorted within a text) and its count."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), _U, len(coded.dictionary))
    flat = hashes[coded.indices.to_numpy()]
    begin = words.offsets.to_numpy().astype(np.int64)
    begin, end = begin[:-1], begin[1:]
    runs = np.zeros(len(flat), _U)
    for step in range(SHINGLE):
        runs[: len(flat) - step] = _mix(runs[: len(flat) - step] ^ flat[step:])
    owner = np.repeat(np.arange(len(texts)), end - begin)
    last = np.maximum(end - SHINGLE, begin)
    inside = np.arange(len(flat)) <= last[owner]
    for text in np.flatnonzero((end - begin > 0) & (end - begin < SHINGLE)):
        runs[begin[text]] = xxhash.xxh3_64_intdigest(flat[begin[text] : end[text]].tobytes())
    runs, owner = runs[inside], owner[inside]
    limits = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
        runs[a:b].sort()
    first = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))[: len(runs)])
    return owner[first], runs[first], np.diff(np.append(first, len(runs)))


def signatures(n: int, owner: np.ndarray, runs: np.ndarray, counts: np.ndarray, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """The BagMinHash signature of each of ``n`` texts: the time of the earliest point in each slot."""
    # Weight intervals [0, 1), [1, 2), [2, 4), [4, 8) ... as far as the count reaches.
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    owner, weight = np.repeat(owner, levels), np.repeat(counts, levels).astype(float)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    state = _mix(np.repeat(runs, levels) ^ (level.astype(_U) << _U(56)))
    time = np.zeros(len(state))
    earliest = np.full(n * slots, np.inf)
    while len(state):
        state = _mix(state)
        time = time - np.log(_unit(state)) / width
        open_until = earliest.reshape(n, slots).max(1)
        going = time < open_until[owner]
        owner, weight, low, width, state, time = (x[going] for x in (owner, weight, low, width, state, time))
        place = _mix(state ^ _U(0xA5A5A5A5A5A5A5A5))
        taken = low + width * _unit(_mix(place)) <= weight
        slot = owner * slots + (place % _U(slots)).astype(np.int64)
        np.minimum.at(earliest, slot[taken], time[taken])
    return earliest.reshape(n, slots)


def _signed(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[bytes]]:
    """A digest of each text's multiset, its band keys and its sketch: one byte for each slot."""
    owner, runs, counts = weighted_runs(texts)
    digest = np.zeros((len(texts), 2), _U)
    for i, salt in enumerate((1, 2)):
        np.add.at(digest[:, i], owner, _mix(_mix(runs ^ _U(salt)) + counts.astype(_U)))
    times = signatures(len(texts), owner, runs, counts).view(_U).reshape(len(texts), BANDS, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=_U), (len(texts), BANDS)).copy()
    for i in range(BAND_SLOTS):
        keys = _mix(keys ^ times[:, :, i])
    sketch = _mix(times).astype(np.uint8).reshape(len(texts), -1)
    return digest.view(np.int64), list(keys.view(np.int64)), [row.tobytes() for row in sketch]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_blocks(batches, rows=BLOCK_ROWS, size=BLOCK_CHARS):
        digest, keys, sketch = _signed(part.column(1))
        bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, np.concatenate(keys))
        yield pa.record_batch([part.column(0), pa.array(digest[:, 0]), pa.array(digest[:, 1]), bands, pa.array(sketch, pa.binary())], names=["doc_id", "d1", "d2", "bands", "sketch"])


def sign_documents(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the multiset of runs, band keys and sketch of every whole text."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sign, "doc_id long, d1 long, d2 long, bands array<long>, sketch binary")


def weighted_similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    """The weighted Jaccard similarity of each text in ``a`` with its partner in ``b``."""
    (oa, ra, ca), (ob, rb, cb) = weighted_runs(a), weighted_runs(b)
    total = np.bincount(oa, ca, len(a)) + np.bincount(ob, cb, len(a))
    ends_a, ends_b = (np.searchsorted(o, np.arange(len(a) + 1)) for o in (oa, ob))
    shared = np.zeros(len(a))
    for i in range(len(a)):
        x, y = slice(ends_a[i], ends_a[i + 1]), slice(ends_b[i], ends_b[i + 1])
        _, at, bt = np.intersect1d(ra[x], rb[y], assume_unique=True, return_indices=True)
        shared[i] = np.minimum(ca[x][at], cb[y][bt]).sum()
    return np.where(total > 0, shared / np.maximum(total - shared, 1), 1.0)


def similar_pairs(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole texts are at least ``threshold`` similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                alike = weighted_similarity(part.column(2), part.column(3)) >= threshold
                yield part.select([0, 1]).filter(pa.array(alike))

    # Only texts that are in a pair are moved; their ids are sent to the documents while they are few.
    ids = materialize(pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct())
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(ids, "doc_id", "left_semi")
    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def promising(met: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Those of ``met`` (id, centre) whose sketches agree well enough, with the number of slots that agree.

    A pair at the threshold agrees in four standard deviations fewer slots than
    expected less than once in 10,000 times, as rarely as it shares no band.
    """
    slots = BANDS * BAND_SLOTS
    least = slots * threshold - 4 * (slots * threshold * (1 - threshold)) ** 0.5

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, slots) for i in (2, 3))
            same = (a == b).sum(1).astype(np.int32)
            yield pa.record_batch([*batch.columns[:2], pa.array(same)], names=["id", "centre", "same"]).filter(pa.array(same >= least))

    both = met.join(sketches.select(F.col("copy_of").alias("id"), F.col("sketch").alias("own")), "id")
    both = both.join(sketches.select(F.col("copy_of").alias("centre"), F.col("sketch").alias("other")), "centre")
    return both.select("id", "centre", "own", "other").mapInArrow(agree, "id long, centre long, same int")


def connected(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as member and group: every linked id with the smallest id it is connected to.

    Alternates between linking larger and smaller neighbours to the smallest
    one, until every id is linked to the smallest of its group.
    """

    def to_smallest(edges: DataFrame, larger: bool, tasks: int) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).coalesce(tasks)
        moved = edges.join(smallest, "a")
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else (
            moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.select("a", F.col("m").alias("b")))
        )
        return moved.where("a != b").coalesce(tasks).distinct().coalesce(tasks)

    state = lambda edges: edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, state(edges)
    while now != before:
        # Links get fewer, so the tasks that share them do too: many short steps would else leave many tiny files.
        tasks = 1 + now[0] // LINKS_IN_TASK
        edges = materialize(to_smallest(to_smallest(edges.coalesce(tasks), larger=True, tasks=tasks), larger=False, tasks=tasks))
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("member"), F.col("b").alias("group")).unionByName(
        edges.select(F.col("b").alias("member"), F.col("b").alias("group")).distinct()
    )


def merged(groups: DataFrame, found: DataFrame) -> DataFrame:
    """``groups`` (member, group) and newly ``found`` pairs as links (a, b) of one graph."""
    return groups.select(F.col("member").alias("a"), F.col("group").alias("b")).unionByName(found)


def rarest_runs(docs: DataFrame, threshold: float) -> DataFrame:
    """The rarest runs of each of ``docs`` (doc_id, text): run, id, size of the multiset, place by rarity and whether it is an early one.

    Every text ranks its runs by one common order, the rarest first; the second
    occurrence of a run is a run of its own. Texts that are at least
    ``threshold`` similar share one of these runs, an early one of the smaller text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(RARITY_BINS, np.int64)
        for part in text_blocks(batches, rows=BLOCK_ROWS, size=BLOCK_CHARS):
            _, runs, _ = weighted_runs(part.column(1))
            np.add.at(held, (runs % _U(RARITY_BINS)).astype(np.int64), 1)
        used = np.flatnonzero(held)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(held[used])], names=["bin", "n"])

    counted = docs.mapInArrow(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    # Any common order gives the same pairs, so rarity may be rough: powers of two, over runs that share a bin.
    rarity = np.zeros(RARITY_BINS, np.uint8)
    rarity[counted.column(0).to_numpy()] = np.ceil(np.log2(counted.column(1).to_numpy()))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, rows=BLOCK_ROWS, size=BLOCK_CHARS):
            owner, runs, counts = weighted_runs(part.column(1))
            first = np.repeat(np.cumsum(counts) - counts, counts)
            owner, runs = np.repeat(owner, counts), np.repeat(runs, counts)
            level = rarity[(runs % _U(RARITY_BINS)).astype(np.int64)]
            runs = _mix(runs ^ _mix((np.arange(len(runs)) - first).astype(_U)))
            order = np.lexsort((runs, level, owner))
            owner, runs, level = owner[order], runs[order], level[order]
            size = np.bincount(owner, minlength=part.num_rows)
            place = np.arange(len(runs)) - (np.cumsum(size) - size)[owner]
            size = size[owner]
            left = size - place + 1e-6
            # A run that no other text holds (level 0) cannot be shared.
            kept = (left >= threshold * size) & (level > 0)
            early = left >= 2 * threshold / (1 + threshold) * size
            columns = [runs.view(np.int64), part.column(0).to_numpy()[owner], size.astype(np.int32), place.astype(np.int32), early]
            yield pa.record_batch([pa.array(c[kept]) for c in columns], names=["run", "id", "size", "place", "early"])

    return docs.mapInArrow(rank, "run long, id long, size int, place int, early boolean")


def possible_pairs(docs: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of ``docs`` from different ``groups`` (member, group) that can be at least ``threshold`` similar."""
    runs = rarest_runs(docs, threshold)
    runs = materialize(runs.join(groups, runs["id"] == groups["member"], "left").select(*runs.columns, F.coalesce("group", "id").alias("group")))
    between = runs.groupBy("run").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("run")
    runs = materialize(runs.join(between, "run"))
    small, large = runs.where("early").alias("s"), runs.alias("l")
    # From their first common run on, both texts must be long enough to share what the threshold asks for.
    enough = F.least(F.expr("s.size - s.place"), F.expr("l.size - l.place")) * (1 + threshold) + 1e-6 >= threshold * F.expr("s.size + l.size")
    met = small.join(large, (F.col("s.run") == F.col("l.run")) & (F.col("s.group") != F.col("l.group")) & (F.col("s.size") <= F.col("l.size")) & enough)
    return met.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct()


def group_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, copy_of (smallest id with the same multiset of runs) and group_id (smallest id of the near-duplicates linked to it)."""
    signed = materialize(sign_documents(docs))
    copies = materialize(signed.groupBy("d1", "d2").agg(F.min("doc_id").alias("copy_of"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")))
    buckets = copies.select(F.col("copy_of").alias("id"), F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = materialize(buckets.join(shared, "bucket"))
    tried = groups = None
    turn = 0
    while True:
        members = buckets.withColumn("group", F.col("id")) if groups is None else (
            buckets.join(groups, buckets["id"] == groups["member"], "left").select("bucket", "id", F.coalesce("group", "id").alias("group"))
        )
        # Each pass draws another text of a bucket as its centre; only texts outside the centre's group are left to compare.
        order = F.col("id") if turn == 0 else F.xxhash64("id", "bucket", F.lit(turn))
        centres = members.groupBy("bucket").agg(
            F.min(F.struct(order.alias("o"), F.col("id").alias("centre"), F.col("group").alias("near"))).alias("c"), F.min("group").alias("x"), F.max("group").alias("y")
        )
        met = members.join(centres.where("x != y").select("bucket", "c.centre", "c.near"), "bucket").where("group != near")
        met = met.select("id", "centre").distinct()
        if tried is not None:
            known = tried.select(F.col("a").alias("id"), F.col("b").alias("centre"))
            met = met.join(known.unionByName(tried.select(F.col("b").alias("id"), F.col("a").alias("centre"))), ["id", "centre"], "left_anti")
        # Of the centres that a document meets it is compared with the likeliest; the others have their turn later.
        best = promising(met, copies, threshold).groupBy("id").agg(F.max(F.struct("same", "centre")).alias("c"))
        pairs = materialize(best.select(F.least("c.centre", "id").alias("a"), F.greatest("c.centre", "id").alias("b")).distinct())
        found = materialize(similar_pairs(pairs, docs, threshold))
        tried = pairs if tried is None else tried.unionByName(pairs)
        groups = materialize(connected(found if groups is None else merged(groups, found)))
        release_shuffles(docs.sparkSession)
        turn += 1
        if turn > 1 and 10 * found.count() <= pairs.count():
            break

    # Centres find most links at little cost. What they leave between the groups of a bucket is searched without loss.
    members = buckets.join(groups, buckets["id"] == groups["member"], "left").select("bucket", "id", F.coalesce("group", "id").alias("group"))
    several = members.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("bucket")
    unsettled = materialize(members.join(several, "bucket").select(F.col("id").alias("doc_id")).distinct())
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).join(unsettled, "doc_id", "left_semi")
    possible = possible_pairs(texts, groups, threshold).join(tried, ["a", "b"], "left_anti")
    untried = materialize(promising(possible.select(F.col("a").alias("id"), F.col("b").alias("centre")), copies, threshold).distinct())
    likeliest = 1
    while True:
        # One link joins two groups, so their likeliest pairs come first, and four times as many each time.
        for end in ("id", "centre"):
            own = groups.select(F.col("member").alias(end), F.col("group").alias(f"{end}_group"))
            untried = untried.join(own, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
        apart = [F.least("id_group", "centre_group"), F.greatest("id_group", "centre_group")]
        order = F.row_number().over(Window.partitionBy(*apart).orderBy(F.desc("same"), "id", "centre"))
        ranked = materialize(untried.where("id_group != centre_group").select("id", "centre", "same", order.alias("order")))
        if ranked.isEmpty():
            break
        pairs = ranked.where(F.col("order") <= likeliest).select(F.col("id").alias("a"), F.col("centre").alias("b"))
        found = materialize(similar_pairs(pairs, docs, threshold))
        untried = ranked.where(F.col("order") > likeliest).drop("order")
        likeliest *= 4
        if not found.isEmpty():
            groups = materialize(connected(merged(groups, found)))
        release_shuffles(docs.sparkSession)
    own = signed.select("doc_id", "d1", "d2").join(copies.select("d1", "d2", "copy_of"), ["d1", "d2"])
    return own.join(groups, own["copy_of"] == groups["member"], "left").select("doc_id", "copy_of", F.coalesce("group", "copy_of").alias("group_id"))
