"""The stages of the corpus pipeline on small made-up corpora with repeated rows and ids."""

import random

import pytest

import corpus_pipeline
from fieldsurvey.llm.sharing import share_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled documents in which one word is toxic."""
    share_package(spark)
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, prose(i) + " dreadfulword" * (i % 3 == 0), "en", "web", 0) for i in range(400)]
    # A repeated row, and an id shared by a toxic and a clean document.
    rows += [rows[1], rows[1], (900, prose(900), "en", "web", 0), (900, prose(901) + " dreadfulword", "en", "web", 0)]
    rows += [(901, prose(1), "en", "web", 0), (None, prose(902), "en", "web", 0), (902, None, None, None, None), (903, "", "en", "web", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_judges_rows_by_their_own_content(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    left = [(r["doc_id"], r["text"]) for r in clean.collect()]
    assert not [text for _, text in left if text and "dreadfulword" in text]
    assert left.count((1, prose(1))) == 3 and (900, prose(900)) in left and (None, prose(902)) in left
    usual = corpus_pipeline.drop_unusual(spark, clean, folder)
    assert {r["doc_id"] for r in clean.collect()} - {r["doc_id"] for r in usual.collect()} == {902, 903}
    single = corpus_pipeline.drop_near_duplicates(spark, usual, folder)
    ids = [r["doc_id"] for r in single.collect()]
    assert ids.count(1) == 1 and 901 not in ids and ids.count(900) == 1 and None in ids
    assert single.columns == docs.columns and len(ids) == len({*ids})


def test_whole_run_and_empty_table(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 200 and "sequence_id" in packed.columns
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
