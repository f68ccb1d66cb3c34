"""Judging URLs by listed host rules, and the others by mined combinations of URL parts.

Listed rules give labels to the URLs they fit. Frequent-pattern mining then finds
which combinations of host and path parts go with a label; combinations of too
little support or confidence are dropped. An inverted index from part to
combinations finds those that a URL holds completely, and the most confident one
decides. URLs with the same indexed parts are judged once.

Defined cases: a NULL URL or one without ``://`` has an empty host and path, fits
no rule and no combination, and gets the default verdict; so does every URL
if no URL is labelled; an empty table gives no rows; rows that share an id, or
are repeated, are judged each by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.session import materialize

Rule = tuple[str, str, str]  # host, path, verdict

#: Labelled URLs that must share a part before it is combined with others, and parts of one URL that are combined at most.
LEAST_URLS, COMBINED = 5, 10


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(rules: Sequence[Rule]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, as a struct of rule and verdict; NULL if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_parts() -> Column:
    """The labels of ``host`` and the segments of ``path`` that are not numbers, each marked with where it stands."""
    hosts = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.filter(F.split("path", "/"), lambda x: (x != "") & ~x.rlike("^[0-9]+([.][a-z]+)?$"))
    return F.array_distinct(F.concat(hosts, F.transform(segments, lambda x: F.concat(F.lit("path:"), x))))


def telling_parts(labelled: DataFrame, min_support: float) -> list[str]:
    """Parts that are frequent among ``labelled`` URLs (parts, verdict), those that go most often with one verdict first."""
    least = max(min_support * labelled.count(), LEAST_URLS)
    held = labelled.select(F.explode("parts").alias("part"), "verdict").groupBy("part", "verdict").agg(F.count("*").alias("n"))
    frequent = held.groupBy("part").agg(F.sum("n").alias("n"), F.max("n").alias("most")).where(F.col("n") >= least)
    return [r["part"] for r in frequent.orderBy(F.desc(F.col("most") / F.col("n")), F.desc("n"), "part").collect()]


def mine_combinations(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Combinations of parts that go with a verdict: parts, verdict, confidence, support.

    ``labelled`` has ``parts`` and ``verdict``. Combinations are made of the
    ``COMBINED`` most telling parts of a URL, so long URLs cannot multiply them.
    One is left out if a smaller part of it leads to the same verdict with at
    least its confidence.
    """
    mark = "verdict:"
    # How many parts are frequent depends on the support, not on the number of URLs.
    telling = F.array(*map(F.lit, telling_parts(labelled, min_support))).cast("array<string>")
    labelled = labelled.withColumn("parts", F.slice(F.array_intersect(telling, "parts"), 1, COMBINED))
    items = labelled.select(F.array_append("parts", F.concat(F.lit(mark), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    rules = rules.where(F.col("consequent")[0].startswith(mark) & ~F.exists("antecedent", lambda x: x.startswith(mark)))
    rules = materialize(rules.select(F.col("antecedent").alias("parts"), F.substr(F.col("consequent")[0], F.lit(len(mark) + 1)).alias("verdict"), "confidence", "support"))
    # Both sides hold only frequent combinations, whose number the support bounds.
    a, b = rules.alias("a"), rules.select(F.explode("parts").alias("part"), F.col("parts").alias("small"), "verdict", F.col("confidence").alias("c")).alias("b")
    inside = (
        F.array_contains("a.parts", F.col("b.part")) & (F.col("a.verdict") == F.col("b.verdict")) & (F.col("c") >= F.col("a.confidence"))
        & (F.size("small") < F.size("a.parts")) & (F.size(F.array_except("small", "a.parts")) == 0)
    )
    return a.join(b, inside, "left_anti")


def judge_parts(urls: DataFrame, combinations: DataFrame, default: str) -> DataFrame:
    """``urls`` with ``mined``: the verdict of the most confident combination whose parts are all in ``parts``."""
    rules = combinations.select(F.md5(F.array_join(F.sort_array("parts"), "\n")).alias("rule_id"), "parts", "verdict", "confidence", "support")
    index = materialize(rules.select(F.explode("parts").alias("part"), "rule_id", F.size("parts").alias("needed"), "verdict", "confidence", "support"))
    # How many parts are indexed depends on the support, not on the number of URLs.
    indexed = F.array(*[F.lit(r["part"]) for r in index.select("part").distinct().collect()]).cast("array<string>")
    keyed = urls.withColumn("_key", F.array_sort(F.array_intersect("parts", indexed)))
    keys = keyed.select("_key").distinct()
    complete = (
        keys.select("_key", F.explode("_key").alias("part")).join(index, "part")
        .groupBy("_key", "rule_id", "verdict").agg(F.count("*").alias("n"), F.first("needed").alias("needed"), F.first("confidence").alias("c"), F.first("support").alias("s"))
        .where("n = needed")
    )
    # Ties in confidence go to the larger support, then to the verdict that comes last in the alphabet.
    best = complete.groupBy("_key").agg(F.max(F.struct("c", "s", "verdict")).alias("best"))
    return keyed.join(best.select("_key", F.col("best.verdict").alias("_found")), "_key", "left").withColumn("mined", F.coalesce("_found", F.lit(default))).drop("_key", "_found")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], min_support: float = 0.01, min_confidence: float = 0.8, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("listed", listed_rule(rules)).withColumn("parts", url_parts())
    labelled = urls.where("listed is not null").select("parts", F.col("listed.verdict").alias("verdict"))
    judged = judge_parts(urls, mine_combinations(labelled, min_support, min_confidence), default)
    return judged.select("page_id", "host", "path", F.col("listed.rule").alias("rule"), F.coalesce("listed.verdict", "mined").alias("verdict"))
