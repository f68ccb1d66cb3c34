"""Residents' statements that resemble those from other audited sites."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.session import materialize

WORD = r"[\p{L}\p{Nd}]+"
#: Similarities down to which one search after another goes; texts that have enough similar ones stop there.
LEVELS = (0.7, 0.4, 0.2, 0.1, 0.0)
#: Texts listed under one word that are held in one place.
LISTED = 20_000


def distinct_texts(audit: DataFrame) -> DataFrame:
    """Statements with the same set of words as one row: statement, words and n_sites."""
    words = F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all("statements", F.lit(WORD), F.lit(0)), F.lower)))
    said = audit.select("location_id", "statements", words.alias("words")).where(F.size("words") > 0)
    # Sites come first, so a statement heard everywhere is counted by many tasks.
    sites = said.groupBy("words", "location_id").agg(F.min("statements").alias("statement"))
    return sites.groupBy("words").agg(F.min("statement").alias("statement"), F.count("location_id").alias("n_sites"))


def _weight(words: Column | str, texts: int) -> Column:
    """Total weight of ``words`` (n, word), where n texts hold the word."""
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.log(F.lit(float(texts)) / w["n"]))


def _word_index(texts: DataFrame, n: int) -> DataFrame:
    """Every word of every text that has weight, with the weight of the text from this word on, the rarest words first."""
    at = F.posexplode("words").alias("at", "w")
    rest = _weight(F.expr("slice(words, at + 1, size(words))"), n)
    return texts.select("id", "words", "weight", at).where(F.col("w.n") < n).select("id", "weight", "w.word", "w.n", rest.alias("rest"))


def copied_statements(audit: DataFrame, k: int = 3) -> DataFrame:
    """Each text with its ``k`` most similar other texts, by the weight of the words they share.

    Two texts whose similarity reaches a level share one of the words that make
    up the text's weight down to that level, counted from the rarest word. So
    texts with close copies are found by rare words alone, and common words are
    looked up only for texts that resemble no ``k`` others more.
    """
    said = materialize(distinct_texts(audit).withColumn("id", F.monotonically_increasing_id()))
    n = said.count()
    held = said.select("id", F.explode("words").alias("word"))
    common = held.groupBy("word").agg(F.count("*").alias("n"))
    ranked = held.join(common, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("words"))
    texts = materialize(ranked.withColumn("weight", _weight("words", n)))
    index = materialize(_word_index(texts, n))

    # A word that many texts hold is listed in several parts, and looked up in each.
    parts = F.ceil(F.col("n") / LISTED).cast("int")
    listed = index.select("word", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), F.struct("id", "weight", "rest").alias("y"))
    looking = texts.select("id", F.lit(0.0).alias("known"))
    settled = []
    for level in LEVELS:
        asked = looking.select("id", F.greatest("known", F.lit(level)).alias("least"))
        lookups = index.join(asked, "id").where(F.col("rest") + 1e-9 >= F.col("least") * F.col("weight"))
        lookups = lookups.select("word", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "least", F.struct("id", "weight", "rest").alias("x"))
        # From their first shared word on, both texts must weigh enough to be as similar as asked for.
        enough = F.least("x.rest", "y.rest") * (1 + F.col("least")) + 1e-9 >= F.col("least") * (F.col("x.weight") + F.col("y.weight"))
        met = lookups.join(listed, ["word", "part"]).where((F.col("x.id") != F.col("y.id")) & enough)
        met = met.select(F.col("x.id").alias("id"), F.col("y.id").alias("other")).distinct()
        both = met.join(texts, "id").join(texts.select(F.col("id").alias("other"), F.col("words").alias("words_2"), F.col("weight").alias("weight_2")), "other")
        shared = _weight(F.array_intersect("words", "words_2"), n)
        scored = both.select("id", "other", shared.alias("shared"), (F.col("weight") + F.col("weight_2")).alias("sum"))
        scored = scored.select("id", "other", F.least(F.col("shared") / (F.col("sum") - F.col("shared")), F.lit(1.0)).alias("similarity"))
        place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "other"))
        best = materialize(scored.withColumn("position", place).where(F.col("position") <= k))
        last = best.groupBy("id").agg(F.count("*").alias("found"), F.min("similarity").alias("lowest"))
        reached = looking.join(last, "id", "left").select(
            "id", (F.coalesce(F.col("found") >= k, F.lit(False))).alias("full"), F.coalesce("lowest", F.lit(0.0)).alias("lowest"), F.greatest("known", F.lit(level)).alias("least")
        )
        # Everything at least as similar as asked for has been found; the last level asks for all.
        done = (F.col("full") & (F.col("lowest") + 1e-9 >= F.col("least"))) if level else F.lit(True)
        reached = materialize(reached.withColumn("done", done))
        settled.append(reached.where("done").select("id").join(best, "id", "left"))
        looking = reached.where("not done").select("id", F.when(F.col("full"), F.col("lowest")).otherwise(0.0).alias("known"))
        if looking.isEmpty():
            break
    links = reduce(DataFrame.unionByName, settled)
    named = said.select("id", "statement", "n_sites")
    others = said.select(F.col("id").alias("other"), F.col("statement").alias("similar_statement"))
    return links.join(named, "id").join(others, "other", "left").select(
        "statement", F.coalesce("position", F.lit(1)).alias("position"), "n_sites", "similar_statement", "similarity"
    )
