"""Encoding whole texts quickly by encoding each distinct word once.

A byte-pair vocabulary never joins characters across the gap between a word and
the white space after it. Texts are therefore cut there, each distinct cut of a
block of texts is encoded once, and a text's ids are its cuts' ids strung
together. The result equals encoding the text in one call.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
_SPACE_THEN_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

#: Cuts a worker remembers at most, and the length up to which it remembers them.
REMEMBERED_CUTS = 600_000
REMEMBERED_LENGTH = 40

#: Texts encoded together: rows, and characters after which a block closes.
BLOCK_ROWS = 10_000
BLOCK_CHARS = 24_000_000


class TextEncoder:
    """Turns texts into ids, each id as a little-endian unsigned 32-bit integer.

    ``encode_cuts`` gives the ids of many strings. ``keeps_space`` says that
    white space has ids of its own; otherwise the vocabulary ignores it.
    ``remembered`` limits the cuts whose ids are kept.
    """

    def __init__(self, encode_cuts: Callable[[list[str]], Iterable[bytes]], keeps_space: bool, remembered: int = REMEMBERED_CUTS):
        self._encode_cuts = encode_cuts
        self._keeps_space = keeps_space
        self._remembered = remembered
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as a binary array."""
        if self._keeps_space:
            cuts = pa.array([_SPACE_THEN_WORD.findall(text) for text in texts.to_pylist()], pa.list_(pa.string()))
        else:
            cuts = pc.split_pattern(texts, " ")
        words = cuts.flatten().dictionary_encode()
        ids = pa.array(self._ids_of(words.dictionary.to_pylist()), pa.binary()).take(words.indices)
        # The ids of a text's cuts are neighbours, so only the limits between texts change.
        limits = np.frombuffer(ids.buffers()[1], np.int32)[cuts.offsets.to_numpy()] if len(ids) else np.zeros(len(texts) + 1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(limits), ids.buffers()[2]])

    def _ids_of(self, cuts: list[str]) -> list[bytes]:
        if len(self._known) > self._remembered:
            self._known.clear()
        ids = list(map(self._known.get, cuts))
        missing = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(missing, self._encode_cuts([cuts[i] for i in missing])):
            ids[i] = found
            if len(cuts[i]) <= REMEMBERED_LENGTH:
                self._known[cuts[i]] = found
        return ids


@lru_cache(maxsize=4)
def library_encoder(path: str, keeps_space: bool) -> TextEncoder:
    """An encoder on a vocabulary file of the tokenizers library, one per worker.

    Strings of special tokens that occur in a text are encoded as ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_cuts(cuts: list[str]) -> Iterator[bytes]:
        for i in range(0, len(cuts), 10_000):
            for found in tokenizer.encode_batch_fast(cuts[i : i + 10_000], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    return TextEncoder(encode_cuts, keeps_space)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", rows: int = BLOCK_ROWS, size: int = BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of ``rows`` rows and about ``size`` characters at most, with NULL texts made empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        chars = np.cumsum(pc.binary_length(batch.column(at)).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = chars[start - 1] if start else 0
            end = min(start + rows, max(start + 1, int(np.searchsorted(chars, before + size, "right"))))
            yield batch.slice(start, end - start)
            start = end
