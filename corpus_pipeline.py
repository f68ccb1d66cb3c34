"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All but the last return
the columns of ``documents``. ``folder`` holds the corpus tables, of which
``labels`` teaches the toxicity model.

Defined cases: NULL and empty texts leave at the quality stage; an empty table
passes through all stages; columns beyond those of ``documents`` are kept until
the last stage, whatever their names. Rows that share an id, or have none, are
judged each by its own content; of rows that are repeated one stays after the
near-duplicate stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey.llm import near_duplicates, packing, quality, reports, toxicity
from fieldsurvey.session import join_path, materialize, new_work_folder


def _content(docs: DataFrame) -> Column:
    """A number that stands for a document by all that stages look at."""
    return F.xxhash64(*[docs[c] for c in ("doc_id", "text", "lang", "source")])


def _by_content(docs: DataFrame) -> DataFrame:
    """``docs`` with their content's number as id, for operators that tell documents apart by it."""
    return docs.select(_content(docs).alias("doc_id"), "text", "lang", "source")


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose content's number is a ``doc_id`` in ``kept``."""
    return docs.join(kept.select(F.col("doc_id").alias("_kept")).distinct(), _content(docs) == F.col("_kept"), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not find toxic."""
    return _keep(docs, toxicity.score_texts(_by_content(docs), reports.toxicity_model(spark, folder)).where("score < 0.5"))


def drop_unusual(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the counts and are no outliers of their language and source."""
    return _keep(docs, quality.judge_documents(_by_content(docs)).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    grouped = materialize(near_duplicates.group_duplicates(_by_content(docs)).select("doc_id", "group_id"))
    ids = docs.select(_content(docs).alias("doc_id"), F.col("doc_id").alias("own"))
    first = ids.join(grouped.distinct(), "doc_id").groupBy("group_id").agg(F.min(F.struct("own", "doc_id"))["doc_id"].alias("doc_id"))
    kept = materialize(first.join(grouped.groupBy("doc_id").agg(F.count("*").alias("n")), "doc_id"))
    # Only rows that are repeated need to be compared whole.
    repeated = _keep(docs, kept.where("n > 1")).dropDuplicates(["doc_id", "text", "lang", "source"])
    return _keep(docs, kept.where("n = 1")).unionByName(repeated)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in the training sequences."""
    return reports.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_unusual),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    work = new_work_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
