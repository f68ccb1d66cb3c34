import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from fieldsurvey.llm import merge_replay, packing, token_files
from fieldsurvey.llm.encoding import library_encoder
from fieldsurvey.llm.sharing import share_package

# Made-up texts with odd white space, long runs, special strings and other scripts.
ODD = ["", "   ", " a  b ", "\n\n x\n", "a" * 3000, "ab" * 2000, "a b  c ", "\x1c.\x1d!x", "<|endoftext|> hi", "don't  stop\n \n now", "日本語 テキスト🎉🎉 ok", "The cat sat."]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    share_package(spark)
    rows = [(i, text, "extra") for i, text in enumerate([*ODD, None, *[f"word{i} " * (i * 7) for i in range(60)]])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)


@pytest.mark.parametrize("name, keeps_space", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_word_by_word_encoding_equals_the_library(name, keeps_space):
    library = Tokenizer.from_file(vocabulary(name))
    library.encode_special_tokens = True
    found = library_encoder(vocabulary(name), keeps_space).encode(pa.array(ODD)).to_pylist()
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [e.ids for e in library.encode_batch(ODD, add_special_tokens=False)]


def test_merge_replay_equals_the_library_and_decodes(docs):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in merge_replay.decode_ids(merge_replay.encode_texts(docs, path), path).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(texts[r["doc_id"]])
        assert r["bytes"].decode() == texts[r["doc_id"]]


def test_token_files_round_trip(docs, tmp_path):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    index = token_files.write_token_files(docs, str(tmp_path), path, end_id=1, length=16)
    with pa.memory_map(index.first()["file"]) as source:
        assert pa.ipc.open_file(source).schema.field("ids").type == pa.list_(pa.uint16(), 16)
    start = 0
    for r in sorted(token_files.read_token_files(index).collect()):
        text = next(d["text"] for d in docs.collect() if d["doc_id"] == r["doc_id"])
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_packing_places_every_id_once(docs):
    pieces = packing.cut_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), end_id=0, capacity=64)
    packed = packing.pack_pieces(pieces, capacity=64).toPandas()
    assert packed["length"].sum() == packed.groupby("doc_id")["doc_tokens"].first().sum()
    for _, own in packed.sort_values("start").groupby("doc_id"):
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
    sequences = packed.sort_values("offset").groupby("sequence_id")
    assert sorted(sequences.groups) == list(range(packed["sequence_id"].max() + 1))
    for _, own in sequences:
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 64
    assert all(zlib.crc32(x) >= 0 and len(x) == 4 * n for x, n in zip(packed["ids"], packed["length"]))


def test_lengths_go_to_the_emptiest_sequence():
    assert sorted(packing.combine_lengths({6: 2, 4: 1, 3: 2}, 10)) == [(1, (3,)), (1, (6, 3)), (1, (6, 4))]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    index = token_files.write_token_files(none, str(tmp_path), vocabulary("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(index).count() == 0
    assert packing.pack_pieces(packing.cut_documents(none, vocabulary("byte_bpe_50k.tiktoken"), 0, 64), 64).count() == 0
