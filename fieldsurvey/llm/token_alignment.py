"""Aligning the tokens of two vocabularies on the same texts.

Tokens of a byte-level BPE vocabulary (A) and of a sentencepiece vocabulary (B)
are laid over a text's bytes. Places where tokens of both end cut the text into
groups, and all A and B tokens of a group are linked. Counting in how many
documents each pair of ids is linked tells which B tokens stand for an A token.

Texts are cut in front of a space or line break that follows another character:
no token of either vocabulary reaches over such a place, so each distinct cut is
aligned once. Tokens are measured by their decoded bytes.

Both vocabularies see the text behind one space, which sentencepiece adds by
itself. Defined cases: a text that is NULL or empty, or whose bytes the tokens of
either vocabulary do not give back, has no tokens; strings of special tokens in a
text are ordinary text; rows that share an id count as separate documents.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.encoding import text_blocks

#: White space at the end stays with the last word: sentencepiece adds no space to an empty text.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\s*\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

#: Cuts a worker remembers at most, and the characters up to which it remembers them.
REMEMBERED_CUTS, REMEMBERED_LENGTH = 200_000, 40
#: Texts and characters aligned together.
BLOCK_ROWS, BLOCK_CHARS = 2_000, 4_000_000

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


#: A cut's A tokens, B tokens and groups, the groups as text and the linked pairs (A id << 32 | B id) as 64-bit integers.
AlignedCut = tuple[int, int, int, str, bytes]


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


_UNKNOWN = object()


class Aligner:
    """Aligns strings by two vocabulary files, each distinct string once while it is remembered."""

    def __init__(self, bytes_path: str, pieces_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(bytes_path)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=pieces_path)
        alphabet = byte_alphabet()
        self._a_bytes = {i: bytes(alphabet[c] for c in token) for token, i in self._a.get_vocab(with_added_tokens=False).items() if all(c in alphabet for c in token)}
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._b_bytes = [bytes([int(p[3:5], 16)]) if _BYTE_PIECE.fullmatch(p) else p.replace("▁", " ").encode() for p in pieces]
        # The second holds what was remembered before the first was last emptied.
        self._known: dict[str, AlignedCut | None] = {}
        self._earlier: dict[str, AlignedCut | None] = {}

    def align(self, cuts: list[str]) -> list[AlignedCut | None]:
        """The alignment of each cut; None where the tokens do not give its bytes back."""
        if len(self._known) > REMEMBERED_CUTS:
            self._known, self._earlier = {}, self._known
        found = [self._known.get(cut, _UNKNOWN) for cut in cuts]
        missing = []
        for i, own in enumerate(found):
            if own is _UNKNOWN:
                own = self._earlier.get(cuts[i], _UNKNOWN)
                if own is _UNKNOWN:
                    missing.append(i)
                else:
                    found[i] = self._known[cuts[i]] = own
        for at in range(0, len(missing), 5_000):
            part = missing[at : at + 5_000]
            encoded = self._a.encode_batch_fast([cuts[i] for i in part], add_special_tokens=False)
            # The space that sentencepiece adds is the cut's own first one, if it has one.
            pieces = self._b.encode([cuts[i].removeprefix(" ") for i in part], out_type=int, num_threads=1)
            for i, a, b in zip(part, encoded, pieces):
                found[i] = own = self._aligned(cuts[i], a.ids, b)
                if len(cuts[i]) <= REMEMBERED_LENGTH:
                    self._known[cuts[i]] = own
        return found

    def _aligned(self, cut: str, a: list[int], b: list[int]) -> AlignedCut | None:
        if cut[0] != " ":
            b = b[1:]  # the added space, a token of its own before a line break
        data, a_bytes, b_bytes = cut.encode(), [self._a_bytes[i] for i in a], [self._b_bytes[i] for i in b]
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            return None
        if len(a) == 1 or len(b) == 1:  # one group
            return len(a), len(b), 1, f"{','.join(map(str, a))}|{','.join(map(str, b))}", array("q", [x << 32 | y for x in a for y in b]).tobytes()
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        groups, pairs, i, j = [], array("q"), 0, 0
        shared = b_ends if len(b_ends) < 20 else set(b_ends)
        for end_a, end in enumerate(a_ends, 1):
            if end not in shared:
                continue
            end_b = b_ends.index(end, j) + 1
            if end_a == i + 1 and end_b == j + 1:
                groups.append(f"{a[i]}|{b[j]}")
                pairs.append(a[i] << 32 | b[j])
            else:
                groups.append(f"{','.join(map(str, a[i:end_a]))}|{','.join(map(str, b[j:end_b]))}")
                pairs.extend([x << 32 | y for x in a[i:end_a] for y in b[j:end_b]])
            i, j = end_a, end_b
        return len(a), len(b), len(groups), ";".join(groups), pairs.tobytes()


@lru_cache(maxsize=2)
def shared_aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """An aligner on two vocabulary files, one per worker."""
    return Aligner(bytes_path, pieces_path)


def _align_block(aligner: Aligner, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """The aligned documents of one block, in the columns of ``ALIGNED``."""
    n = len(texts)
    cuts = [_CUT.split(f" {text}") if text else [] for text in texts]
    coded = pa.array([cut for own in cuts for cut in own], pa.string()).dictionary_encode()
    at, limits = coded.indices.to_numpy(), np.append(0, np.cumsum([*map(len, cuts)]))
    aligned = aligner.align(coded.dictionary.to_pylist())
    owner = np.repeat(np.arange(n), np.diff(limits))
    lost = np.array([cut is None for cut in aligned], bool)
    sound = np.bincount(owner[lost[at]] if len(at) else owner, minlength=n) == 0
    aligned = [cut or (0, 0, 0, "", b"") for cut in aligned]
    at, owner = at[sound[owner]], owner[sound[owner]]
    totals = [np.bincount(owner, np.array([cut[i] for cut in aligned])[at] if len(at) else None, n).astype(np.int64) for i in range(3)]
    names = [cut[3] for cut in aligned]
    groups, steps = [], np.searchsorted(owner, np.arange(n + 1)).tolist()
    places = at.tolist()
    for begin, end in zip(steps[:-1], steps[1:]):
        groups.append(";".join([names[i] for i in places[begin:end]]))
    # Each document's distinct pairs, with how often they are linked in it.
    linked = np.frombuffer(b"".join([cut[4] for cut in aligned]), np.int64)
    size = np.array([len(cut[4]) // 8 for cut in aligned], np.int64)
    own = size[at] if len(at) else np.empty(0, np.int64)
    pair_of = np.repeat((np.cumsum(size) - size)[at] - (np.cumsum(own) - own), own) + np.arange(own.sum()) if len(at) else np.empty(0, np.int64)
    distinct, code = np.unique(linked, return_inverse=True)
    keys, times = np.unique(np.repeat(owner, own) * max(len(distinct), 1) + code[pair_of], return_counts=True)
    limits = pa.array(np.searchsorted(keys, np.arange(n + 1) * max(len(distinct), 1)), pa.int32())
    pairs = pa.ListArray.from_arrays(limits, pa.array(distinct[keys % max(len(distinct), 1)] if len(keys) else keys, pa.int64()))
    times = pa.ListArray.from_arrays(limits, pa.array(times, pa.int32()))
    links = np.bincount(owner, own, n).astype(np.int64)
    columns = [ids, *map(pa.array, totals), pa.array(links), pa.array(groups, pa.string()), pairs, times]
    return pa.record_batch(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align_texts(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """Every whole text of ``docs`` (doc_id, text) with its aligned tokens.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3`` (decimal ids),
    ``pairs`` the distinct linked ids (A id << 32 | B id) and ``times`` how
    often each is linked. ``bytes_path`` is a file of the tokenizers library,
    ``pieces_path`` one of sentencepiece.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, rows=BLOCK_ROWS, size=BLOCK_CHARS):
            yield _align_block(shared_aligner(bytes_path, pieces_path), block.column(0), block.column(1).to_pylist())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids: in how many documents it is linked, and whether no other pair of its A id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    own = F.shiftright("pair", 32)
    most = counts.groupBy(own.alias("a")).agg(F.max("n_docs").alias("most"))
    return counts.join(most, own == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row`` of ``aligned``: how many links are the best of their A id, and the sum of all links' document counts."""
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", "l.pairs", "l.times")
    known = links.join(counts, links["pairs"] == counts["pair"])
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    return known.groupBy("row").agg(F.sum(best).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
