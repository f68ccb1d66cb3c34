"""Byte-level BPE by replaying merges over many words at once.

A task's texts are cut into words, and every distinct word is laid into one
array of symbols. An inverted index leads from each merge, by rank, to the word
positions where its pair stands. Merges are then applied in rank order, each at
all of its positions together, and only the pairs next to a merged one are
looked up again. Words are independent, so each task replays the merges over
its own part of the corpus, with no shuffle, and the ids are the same.

Defined cases: a NULL or empty text has no ids; a word without spaces as long
as the whole text is one run of symbols like any other; ids unknown to the
vocabulary raise an error on decoding.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.encoding import TextEncoder, text_blocks

#: How the public rank files expect text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts and characters whose words are replayed together.
BLOCK_ROWS, BLOCK_CHARS = 2_000, 4_000_000
#: Words whose ids a worker keeps at most.
REMEMBERED_WORDS = 300_000

NO_MERGE = np.iinfo(np.int64).max


class MergeTable:
    """Ranks of a vocabulary, as pairs of token ids and the token each pair makes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self._keys = np.append(keys[order], -1)  # the last entry answers searches beyond the end
        self._made = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], NO_MERGE)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank, which is also the id, of what each pair makes; NO_MERGE if nothing."""
        keys = left << 32 | right
        at = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[at] == keys, self._made[at], NO_MERGE)


def replay(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words, one after the other, and where each word's end. No word may be empty."""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    size = int(ends[-1])
    # One more symbol at the end stands for "no neighbour" and never merges.
    ids = np.append(table.byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
    after, before = np.arange(1, size + 2), np.arange(-1, size)
    after[ends - 1] = before[ends - sizes] = size
    alive = np.ones(size + 1, bool)
    word_of = np.repeat(np.arange(len(words)), sizes)

    index: dict[int, list[np.ndarray]] = {}  # from the merge's rank to where its pair begins
    due: list[int] = []

    def enter(positions: np.ndarray, ranks: np.ndarray) -> None:
        found = ranks != NO_MERGE
        positions, ranks = positions[found], ranks[found]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        begins = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[: len(ranks)])
        for rank, begin, end in zip(ranks[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(ranks)]):
            if rank not in index:
                index[rank] = []
                heapq.heappush(due, rank)
            index[rank].append(positions[begin:end])

    def pair_ranks(positions: np.ndarray) -> np.ndarray:
        return table.merged(ids[positions], ids[after[positions]])

    enter(np.arange(size), pair_ranks(np.arange(size)))
    while due:
        rank = heapq.heappop(due)
        groups = index.pop(rank)
        at = groups[0] if len(groups) == 1 else np.unique(np.concatenate(groups))
        at = at[alive[at]]
        at = at[pair_ranks(at) == rank]  # merges of lower rank may have taken a symbol
        if not len(at):
            continue
        # In a run such as "aaaa" the pairs overlap: take every second one from the left.
        linked = np.append(False, after[at[:-1]] == at[1:])
        if linked.any():
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(linked, 0, place))) % 2 == 0]
        # A merge may open one of lower rank, which comes first in its word: then take one place a word.
        beyond = after[after[at]]
        opened = np.minimum(table.merged(np.full(len(at), rank), ids[beyond]), table.merged(ids[before[at]], np.full(len(at), rank)))
        if (opened < rank).any():
            first = np.append(True, word_of[at[1:]] != word_of[at[:-1]])
            later = at[~first]
            at, beyond = at[first], beyond[first]
            enter(later, np.full(len(later), rank))
        alive[after[at]] = False
        ids[at] = rank
        after[at] = beyond
        before[beyond] = at
        touched = np.concatenate((at, before[at]))
        touched = np.unique(touched[touched != size])
        enter(touched, pair_ranks(touched))
    alive[size] = False
    return ids[alive], np.cumsum(np.bincount(word_of[alive[:-1]], minlength=len(words)))


def _unreached(words: list[bytes], ends: np.ndarray, table: MergeTable) -> list[int]:
    """Words of several ids that the vocabulary has as one token."""
    several = np.flatnonzero(np.diff(ends, prepend=0) > 1).tolist()
    return [i for i in several if words[i] in table.ranks]


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file as the tiktoken library reads it."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def replay_encoder(path: str, pattern: str) -> TextEncoder:
    """An encoder on a file of ranks, one per worker."""
    import regex

    split, table = regex.compile(pattern).findall, MergeTable(load_ranks(path))

    def encode_cuts(cuts: list[str]) -> Iterator[bytes]:
        pieces = [split(cut) for cut in cuts]
        words = [piece.encode() for own in pieces for piece in own]
        ids, ends = replay(words, table)
        # A word that is a token itself is that token, even if no merges lead there.
        whole = {i: table.ranks[words[i]] for i in _unreached(words, ends, table)}
        data, begin, at = ids.astype("<u4").tobytes(), 0, 0
        ends = [0, *(4 * ends).tolist()]
        for own in pieces:
            at += len(own)
            if whole and any(i in whole for i in range(at - len(own), at)):
                yield b"".join(array("I", (whole[i],)).tobytes() if i in whole else data[ends[i] : ends[i + 1]] for i in range(at - len(own), at))
            else:
                yield data[begin : ends[at]]
            begin = ends[at]

    return TextEncoder(encode_cuts, keeps_space=True, remembered=REMEMBERED_WORDS)


def encode_texts(docs: DataFrame, ranks: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (32-bit, little-endian) of every whole text.

    ``ranks`` is a file of base64 tokens with their ranks, as the tiktoken
    library reads it, and ``pattern`` splits texts before merging.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, rows=BLOCK_ROWS, size=BLOCK_CHARS):
            ids = replay_encoder(ranks, pattern).encode(block.column(1))
            for at in range(0, block.num_rows, 1_000):
                yield pa.record_batch([block.column(0)[at : at + 1_000], ids[at : at + 1_000]], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``bytes``: the text that the ids stand for, in UTF-8."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in load_ranks(ranks).items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                block = batch.slice(at, 1_000)
                ids = block.column(1)
                texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in ids.to_pylist()]
                yield pa.record_batch([block.column(0), ids, pa.array(texts, pa.binary())], names=["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, bytes binary")
