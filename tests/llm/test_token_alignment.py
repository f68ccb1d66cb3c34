"""Aligned tokens against both libraries run on whole texts."""

import os
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from fieldsurvey.llm import token_alignment
from fieldsurvey.llm.sharing import share_package

# Made-up texts: white space of all kinds, characters of several bytes, strings of special tokens and a sign that sentencepiece reads as a space.
TEXTS = [
    None, "", " ", "   ", "\n", "a", " lead  and   more  ", "tab\tand\r\nline \n\n end\n", "naïve café — “quotes”", "日本語 テキスト🎉🎉 ok 👩‍👩‍👧",
    "<s> </s> <|endoftext|> <0x41>", "has ▁ sign", "\x00 \x1c x\x85y", "antidisestablishmentarianism " * 30, "x" * 500, "don't stop", "don't stop",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_groups(text):
    """Groups of one whole text, from byte lengths alone."""
    a = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    full = f" {text}".encode()
    own_a, own_b = a.encode(f" {text}", add_special_tokens=False), b.encode(text)
    # In the byte-level alphabet, each character stands for one byte.
    assert decoders.ByteLevel().decode(own_a.tokens).encode() == full
    sizes_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in own_b]
    if sum(sizes_b) != len(full):
        return []
    ends_a, ends_b = list(accumulate(map(len, own_a.tokens))), list(accumulate(sizes_b))
    groups, i, j = [], 0, 0
    for end in sorted({*ends_a} & {*ends_b}):
        next_i, next_j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((own_a.ids[i:next_i], own_b[j:next_j]))
        i, j = next_i, next_j
    return groups


def test_equals_the_libraries_on_whole_texts(spark, tmp_path):
    share_package(spark)
    docs = spark.createDataFrame([(i, text, "other") for i, text in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    token_alignment.align_texts(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(str(tmp_path / "aligned"))
    aligned = spark.read.parquet(str(tmp_path / "aligned"))
    counts = token_alignment.pair_counts(aligned)
    strength = {r["row"]: (r["n_best"], r["count_sum"]) for r in token_alignment.link_strength(aligned, counts).collect()}

    groups = [plain_groups(text) if text else [] for text in TEXTS]
    links = [[(a, b) for own_a, own_b in own for a in own_a for b in own_b] for own in groups]
    held = Counter(link for own in links for link in set(own))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert {(r["pair"] >> 32, r["pair"] & 0xFFFFFFFF): r["n_docs"] for r in counts.collect()} == dict(held)
    for r in aligned.collect():
        own, linked = groups[r["doc_id"]], links[r["doc_id"]]
        assert r["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(linked))
        assert strength.get(r["row"], (0, 0)) == (sum(held[x] == most[x[0]] for x in linked), sum(held[x] for x in linked))
    assert not groups[TEXTS.index("has ▁ sign")] and groups[TEXTS.index("\x00 \x1c x\x85y")]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_texts(none, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    assert token_alignment.pair_counts(aligned).count() == 0


def test_alignment_asks_the_libraries_for_ids_alone(monkeypatch):
    aligner = token_alignment.Aligner(vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    encode, asked = aligner._b.encode, []
    monkeypatch.setattr(aligner._b, "encode", lambda texts, **how: asked.append(how) or encode(texts, **how))
    words = ["antidisestablishmentarianism", "naïve", "the"]
    expected = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in plain_groups(word)) for word in words]
    assert [cut[3] for cut in aligner.align([f" {word}" for word in words])] == expected
    assert asked and not any("return_type" in how for how in asked)  # spans cost more than the ids themselves
