"""The corpus operators applied to a folder of corpus tables.

Each function takes (spark, folder) and returns a DataFrame; the folder holds
``documents``, ``pages``, ``embeddings`` and ``labels`` as ``<table>.parquet``.
Vocabulary files are looked up in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey.llm import exact_search, main_text, merge_replay, near_duplicates, neighbours, packing, quality, token_alignment, token_files, toxicity, url_rules, warc
from fieldsurvey.llm.sharing import share_package
from fieldsurvey.session import join_path, new_work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its place and digest in the token files written for the corpus."""
    index = token_files.write_token_files(
        _table(spark, folder, "documents"), new_work_folder(spark, "token-files"), _vocabulary("word_bpe_49k.json"), end_id=1
    )
    read = token_files.read_token_files(index)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Per piece of a document, the training sequence of 1024 ids that holds it and where."""
    pieces = packing.cut_documents(docs, _vocabulary("byte_bpe_50k.tiktoken"), end_id=0, capacity=1024)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of the whole corpus."""
    return pack_documents(_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its byte-pair ids and of the text decoded from them."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    decoded = merge_replay.decode_ids(merge_replay.encode_texts(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


#: Hosts and paths whose pages are wanted or not; a rule holds for subdomains too, and the longest one decides.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, whether its URL is wanted."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its record in the WARC archives written for the crawl."""
    pages = _table(spark, folder, "pages").select(F.col("page_id").alias("record"), "url", F.encode("html", "UTF-8").alias("payload"))
    written = warc.write_archives(warc.mark_revisits(pages), new_work_folder(spark, "archives"))
    records = warc.read_archives(warc.normalise_archives(written))
    page_of = lambda urn: F.substring_index(urn, ":", -1).cast("long")
    return records.select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the text of its article."""
    return main_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _held_out() -> Column:
    """A fifth of all documents, by the hash of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.FactorizationMachine:
    """The toxicity model learned from the labels that are not held out."""
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", "toxic")
    return toxicity.train(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is toxic."""
    scores = toxicity.score_texts(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts over its text and whether it is kept."""
    judged = quality.judge_documents(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the exact copy and the group of near-duplicates it belongs to."""
    return near_duplicates.group_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 nearest others."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the 5 others of largest inner product, on coordinates rounded down to 1/256."""
    table = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(F.col("embedding").isNotNull()).where(finite).select("vec_id", whole.alias("vector"))
    return exact_search.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """``word_runs.collapse_runs`` output as digests, with the run that holds most copies of its period."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    copies = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("copies"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run")))
    most = F.array_max(copies)["run"]
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most["start"].alias("start"),
        most["length"].alias("length"),
        most["period"].alias("period"),
        F.floor(1000 * most["length"] / most["period"]).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of two vocabularies are linked, and how usual its links are in the corpus."""
    aligned = token_alignment.align_texts(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    work = new_work_folder(spark, "aligned")
    aligned.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups").write.parquet(f"{work}/documents")
    aligned = spark.read.parquet(f"{work}/documents")
    # Stored, so that Spark knows its size when it plans the join.
    token_alignment.pair_counts(aligned).write.parquet(f"{work}/pairs")
    strength = token_alignment.link_strength(aligned, spark.read.parquet(f"{work}/pairs"))
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(strength, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *counted, "groups_sha256")
