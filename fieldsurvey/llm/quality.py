"""Rejecting unusual documents by robust multivariate outlier tests, in built-in Spark functions only.

Counts over the whole text reject short and repetitive documents. The others are
described by transformed shares (word length, symbols, capitals, repeated words
and lines) and compared with documents of the same language and source. Centre
and spread come from the minimum covariance determinant: from several starts,
estimate, keep the central half of the group, estimate again from it, and take
the result with the smallest determinant. Mahalanobis distance to that centre
decides, so junk that makes up less than half cannot make itself look normal.

Defined cases: a NULL text has no words and fails the counts; NULL languages and
sources are groups of their own; groups of under ``min_group`` documents are
judged together by language, and then all together; if even those are too few,
nothing is rejected by distance; repeated ids keep their rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.session import materialize

_SPACE = r"[\x20\x09-\x0D]+"

#: The shares compared, and the difference in each that is too small to matter.
SHARES = {"length": 0.05, "symbols": 0.1, "capitals": 0.1, "words": 0.1, "lines": 0.1}

#: The part of a group that its estimate rests on: just over half, so that junk of nearly half cannot be all in it.
CENTRAL = 0.52
#: Random subsets that estimates start from, and documents in each.
SUBSETS, SUBSET = 10, 12


def text_counts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Counts over each whole text.

    n_words, word_chars (characters in words), n_symbols, n_capitals (runs of
    capital letters), n_lines (lines with a word), n_dup_lines (those equal to
    an earlier one) and n_repeat_words (words in a run of three that the text
    holds twice or more; runs are told apart by 64-bit hashes).
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(*keep, text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_capitals"),
        lines.alias("lines"),
        # Equal runs stand next to each other once sorted, each with its place in the text.
        F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))).alias("runs"),
    )
    same = lambda run, i: (run["run"] == F.get("runs", i - 1)["run"]) | (run["run"] == F.get("runs", i + 1)["run"])
    repeated = F.filter("runs", lambda run, i: F.coalesce(same(run, i), F.lit(False)))
    placed = counted.withColumn("places", F.sort_array(F.transform(repeated, lambda run: run["at"])))
    # A repeated run adds the words up to the next one, three at most.
    added = F.transform("places", lambda at, i: F.coalesce(F.least(F.get("places", i + 1) - at, F.lit(3)), F.lit(3)))
    return placed.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )


def _shares() -> dict[str, Column]:
    """The transformed statistics: logarithms of lengths and roots of shares are nearly normal."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "length": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "capitals": F.sqrt(F.col("n_capitals") / words),
        "words": F.sqrt(F.col("n_repeat_words") / words),
        "lines": F.sqrt(F.col("n_dup_lines") / lines),
    }


def _grouped(shares: DataFrame, min_group: int) -> DataFrame:
    """``shares`` with ``group``: language and source, or wider where there are too few documents; NULL if all are too few."""
    key = lambda *c: F.to_json(F.struct(*c), {"ignoreNullFields": "false"})
    for columns in (("lang", "source"), ("lang",), ()):
        own = shares.withColumn("_key", key(F.lit(len(columns)).alias("n"), *columns))
        if "group" in shares.columns:
            own = own.withColumn("_key", F.when(F.col("group").isNull(), F.col("_key")))
        large = own.groupBy("_key").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_group).where("_key is not null").select("_key", F.col("_key").alias("_group"))
        before = F.coalesce("group", "_group") if "group" in shares.columns else F.col("_group")
        shares = own.join(large, "_key", "left").withColumn("group", before).drop("_key", "_group")
    return shares


def chi_square_share(x: float, degrees: int) -> float:
    """The share of a chi-square distribution with an odd number of ``degrees`` that lies below ``x``."""
    share, term = math.erf(math.sqrt(x / 2)), math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    for k in range(3, degrees + 1, 2):
        share, term = share - term, term * x / k
    return share


def chi_square_limit(share: float, degrees: int) -> float:
    """The value below which ``share`` of that distribution lies."""
    low, high = 0.0, 1_000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return high


def _rooted(moments: DataFrame) -> DataFrame:
    """``moments`` (centre m_i, covariances c_i_j) with the lower triangle l_i_j of the covariance's Cholesky root and its ``volume``, the log determinant."""
    names = list(SHARES)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            rest = F.col(f"c_{a}_{b}")
            for c in names[:j]:
                rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
            # The square of what is too small to matter keeps constant shares from having no spread.
            root = F.sqrt(F.greatest(rest + SHARES[a] ** 2, F.lit(SHARES[a] ** 2))) if a == b else rest / F.col(f"l_{b}_{b}")
            moments = moments.withColumn(f"l_{a}_{b}", root)
    volume = sum(2 * F.log(f"l_{a}_{a}") for a in names)
    return materialize(moments.withColumn("volume", volume).drop(*[c for c in moments.columns if c.startswith("c_")]))


def _estimate(rows: DataFrame, scale: float = 1.0) -> DataFrame:
    """For each group and start, the centre of ``rows`` and the root of their covariance times ``scale``."""
    names = list(SHARES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    return _rooted(rows.groupBy("group", "start").agg(
        *[F.avg(a).alias(f"m_{a}") for a in names], *[(F.covar_pop(a, b) * scale).alias(f"c_{a}_{b}") for a, b in pairs]
    ))


def _starts(rows: DataFrame) -> DataFrame:
    """First estimates for each group: medians and quartiles (start 0), and small random subsets."""
    names = list(SHARES)
    quartiles = rows.groupBy("group").agg(F.count("*").alias("n"), *[F.percentile_approx(a, [0.25, 0.5, 0.75], 1_000).alias(a) for a in names])
    quartiles = materialize(quartiles)
    # The quartiles of a normal distribution are 1.349 standard deviations apart.
    spread = lambda a: ((F.get(a, F.lit(2)) - F.get(a, F.lit(0))) / 1.349) ** 2
    middle = _rooted(quartiles.select(
        "group", F.lit(0).alias("start"), *[F.get(a, F.lit(1)).alias(f"m_{a}") for a in names],
        *[(spread(a) if a == b else F.lit(0.0)).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]],
    ))
    one_in = F.greatest(F.ceil(F.col("n") / SUBSET), F.lit(1))
    drawn = F.filter(F.sequence(F.lit(1), F.lit(SUBSETS)), lambda start: F.pmod(F.xxhash64("text_id", start), one_in) == 0)
    subsets = rows.join(quartiles.select("group", "n"), "group").select("group", *names, F.explode(drawn).alias("start"))
    return middle.unionByName(_estimate(subsets))


def _distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``rows`` with ``start`` and ``distance``: the squared Mahalanobis distance to each estimated centre of their group."""
    names = list(SHARES)
    joined = rows.join(estimate, "group", "left")
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        joined = joined.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return joined.select(*rows.columns, "start", sum(F.col(f"z_{a}") ** 2 for a in names).alias("distance"))


def _central_estimate(rows: DataFrame) -> DataFrame:
    """For each group, the estimate from its central part that has the smallest determinant."""
    # A normal group's central part spreads less than the whole; this makes up for it.
    scale = CENTRAL / chi_square_share(chi_square_limit(CENTRAL, len(SHARES)), len(SHARES) + 2)

    def refined(estimate: DataFrame) -> DataFrame:
        near = _distance(rows, estimate)
        limits = near.groupBy("group", "start").agg(F.percentile_approx("distance", CENTRAL, 1_000).alias("_limit"))
        return _estimate(near.join(limits, ["group", "start"]).where(F.col("distance") <= F.col("_limit")), scale)

    tried = refined(refined(_starts(rows)))
    smallest = lambda found: found.groupBy("group").agg(F.min_by(F.struct(*found.columns), F.struct("volume", "start")).alias("e")).select("e.*")
    best = materialize(smallest(tried))
    while True:
        better = refined(best)
        before = best.select("group", F.col("volume").alias("before"))
        if better.join(before, "group").where(F.col("volume") < F.col("before") - 1e-3).isEmpty():
            return best
        best = materialize(smallest(best.unionByName(better)))


def judge_documents(docs: DataFrame, usual: float = 0.999999, min_group: int = 100) -> DataFrame:
    """The counts of each document (doc_id, text, lang, source) with base_failed, distance and kept.

    A document is rejected if its squared distance is beyond that of the share
    ``usual`` of normally distributed documents.
    """
    counts = text_counts(docs.withColumn("text_id", F.xxhash64("text")), ("doc_id", "lang", "source", "text_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = materialize(counts.withColumn("base_failed", failed).withColumns(_shares()))
    rows = materialize(_grouped(counts.where("not base_failed"), min_group))
    # Copies count once, so a text does not become usual by being copied.
    estimate = _central_estimate(materialize(rows.where(F.col("group").isNotNull()).select("group", "text_id", *SHARES).distinct()))
    limit = chi_square_limit(usual, len(SHARES))
    judged = _distance(rows, estimate).withColumn("kept", F.coalesce(F.col("distance") <= limit, F.lit(True)))
    rejected = counts.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.drop("group", "start").unionByName(rejected).drop("text_id", *SHARES)
