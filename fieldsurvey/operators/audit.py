"""Reconciling surveyors' quality scores with the independent audit.

All queries start from the audited sites joined to first visits: the audit
covers a small share of sites, and the first-visit filter is pushed into the
visits scan, so the big join inputs are reduced before they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.functions import folded, mean_of, percent, sequential_number
from fieldsurvey.session import materialize
from fieldsurvey.sources import named_view


def audited_visits(audit: DataFrame, visits: DataFrame, qual: DataFrame, first_only: bool = True) -> DataFrame:
    """Audit rows joined to the visits of their site (first visits by default)
    and to the surveyor's score. Repeated rows multiply, as in any inner join."""
    v = visits.where(F.col("visit_count") == 1) if first_only else visits
    v = v.select("location_id", "record_id", "source_id", "assigned_employee_id")
    a = audit.select(
        "location_id",
        F.col("type_of_water_source").alias("auditor_source"),
        F.col("true_water_source_score").alias("auditor_score"),
        "statements",
    )
    q = qual.select("record_id", F.col("subjective_quality_score").alias("surveyor_score"))
    return a.join(v, "location_id").join(q, "record_id")


def _scores_differ() -> F.Column:
    return (
        F.col("auditor_score").isNotNull()
        & F.col("surveyor_score").isNotNull()
        & (F.col("auditor_score") != F.col("surveyor_score"))
    )


def _with_names(df: DataFrame, emp: DataFrame) -> DataFrame:
    return df.join(emp.select("assigned_employee_id", "employee_name"), "assigned_employee_id")


_AUDIT_JOIN_SQL = """
FROM auditor_report a
JOIN visits v ON a.location_id = v.location_id
JOIN water_quality wq ON v.record_id = wq.record_id
"""


def audit_source_type_check(audit: DataFrame, visits: DataFrame, qual: DataFrame, src: DataFrame) -> DataFrame:
    """Audited first visits whose two scores differ, with both source types shown."""
    rows = audited_visits(audit, visits, qual).where(_scores_differ())
    types = src.select("source_id", F.col("type_of_water_source").alias("survey_source"))
    return rows.join(types, "source_id").select(
        "location_id", "auditor_source", "survey_source", "record_id", "auditor_score", "surveyor_score"
    )


AUDIT_SOURCE_TYPE_CHECK_SQL = (
    "SELECT a.location_id, a.type_of_water_source AS auditor_source, "
    "ws.type_of_water_source AS survey_source, v.record_id, "
    "a.true_water_source_score AS auditor_score, wq.subjective_quality_score AS surveyor_score "
    + _AUDIT_JOIN_SQL
    + " JOIN water_source ws ON ws.source_id = v.source_id "
    "WHERE v.visit_count = 1 AND a.true_water_source_score <> wq.subjective_quality_score"
)


def incorrect_records(audit: DataFrame, visits: DataFrame, qual: DataFrame, emp: DataFrame) -> DataFrame:
    """Audited first visits where the surveyor's score disagrees with the auditor's."""
    rows = audited_visits(audit, visits, qual).where(_scores_differ())
    return _with_names(rows, emp).select(
        "location_id", "record_id", "employee_name", "auditor_score", "surveyor_score", "statements"
    )


INCORRECT_RECORDS_SQL = (
    "SELECT a.location_id, v.record_id, e.employee_name, "
    "a.true_water_source_score AS auditor_score, wq.subjective_quality_score AS surveyor_score, a.statements "
    + _AUDIT_JOIN_SQL
    + " JOIN employee e ON e.assigned_employee_id = v.assigned_employee_id "
    "WHERE v.visit_count = 1 AND a.true_water_source_score <> wq.subjective_quality_score"
)


def audit_score_pairs(audit: DataFrame, visits: DataFrame, qual: DataFrame, emp: DataFrame) -> DataFrame:
    """Every visit to an audited site with both scores side by side, unfiltered."""
    rows = _with_names(audited_visits(audit, visits, qual, first_only=False), emp)
    return rows.select(
        "location_id",
        "record_id",
        "employee_name",
        "auditor_score",
        F.col("surveyor_score").alias("employee_score"),
    )


AUDIT_SCORE_PAIRS_SQL = (
    "SELECT a.location_id, v.record_id, e.employee_name, "
    "a.true_water_source_score AS auditor_score, wq.subjective_quality_score AS employee_score "
    + _AUDIT_JOIN_SQL
    + " JOIN employee e ON e.assigned_employee_id = v.assigned_employee_id"
)


def mistakes_per_employee(incorrect: DataFrame) -> DataFrame:
    """Mismatches per surveyor name (namesakes merge)."""
    return (
        incorrect.where(F.col("employee_name").isNotNull())
        .groupBy("employee_name")
        .agg(F.count(F.lit(1)).alias("number_of_mistakes"))
    )


MISTAKES_PER_EMPLOYEE_SQL = (
    "WITH incorrect AS (" + INCORRECT_RECORDS_SQL + ") "
    "SELECT employee_name, count(*) AS number_of_mistakes FROM incorrect "
    "WHERE employee_name IS NOT NULL GROUP BY employee_name"
)


def suspect_list(mistakes: DataFrame) -> DataFrame:
    """Names whose mismatch count is strictly above the mean count.

    The mean is a scalar subquery over the per-name counts, evaluated once
    and compared as a literal: no join and no single-partition window.
    """
    mean = mistakes.agg(F.avg("number_of_mistakes")).scalar()
    return mistakes.where(F.col("number_of_mistakes") > mean).select("employee_name", "number_of_mistakes")


SUSPECT_LIST_SQL = (
    "WITH m AS (" + MISTAKES_PER_EMPLOYEE_SQL + ") "
    "SELECT employee_name, number_of_mistakes FROM m "
    "WHERE number_of_mistakes > (SELECT avg(number_of_mistakes) FROM m)"
)


def suspect_statements(incorrect: DataFrame, suspects: DataFrame, keyword: str = "cash") -> DataFrame:
    """Statements mentioning ``keyword`` (ignoring case) on records of suspect surveyors."""
    return (
        incorrect.where(F.col("statements").ilike(f"%{keyword}%"))
        .join(suspects.select("employee_name"), "employee_name", "left_semi")
        .select("employee_name", "location_id", "statements")
    )


SUSPECT_STATEMENTS_SQL = (
    "WITH incorrect AS (" + INCORRECT_RECORDS_SQL + "), s AS (" + SUSPECT_LIST_SQL + ") "
    "SELECT employee_name, location_id, statements FROM incorrect "
    "WHERE employee_name IN (SELECT employee_name FROM s) AND lower(statements) LIKE '%cash%'"
)


def audit_suspect_evidence(
    audit: DataFrame,
    visits: DataFrame,
    qual: DataFrame,
    emp: DataFrame,
    keyword: str = "cash",
    view_prefix: str = "",
) -> DataFrame:
    """From audit to evidence: mismatched records, suspects above the mean,
    and the suspects' statements mentioning ``keyword``.

    The mismatched records are computed once and stored (three branches read
    them: the counts, their mean and the evidence), then published with the
    suspect list as temporary views (``incorrect_records`` and
    ``suspect_list``) for follow-up SQL.
    """
    incorrect = named_view(
        materialize(incorrect_records(audit, visits, qual, emp)), f"{view_prefix}incorrect_records"
    )
    suspects = named_view(suspect_list(mistakes_per_employee(incorrect)), f"{view_prefix}suspect_list")
    return (
        incorrect.where(F.col("statements").ilike(f"%{keyword}%"))
        .join(suspects, "employee_name")
        .select("employee_name", "location_id", "record_id", "statements", "number_of_mistakes")
    )


AUDIT_SUSPECT_EVIDENCE_SQL = (
    "WITH incorrect AS (" + INCORRECT_RECORDS_SQL + "), s AS (" + SUSPECT_LIST_SQL + ") "
    "SELECT i.employee_name, i.location_id, i.record_id, i.statements, s.number_of_mistakes "
    "FROM incorrect i JOIN s ON s.employee_name = i.employee_name "
    "WHERE lower(i.statements) LIKE '%cash%'"
)


def audit_type_mismatch(audit: DataFrame, visits: DataFrame, src: DataFrame) -> DataFrame:
    """Audited first visits where the auditor saw another source type than recorded
    (compared trimmed and ignoring case)."""
    v = visits.where(F.col("visit_count") == 1).select("location_id", "source_id")
    a = audit.select("location_id", F.col("type_of_water_source").alias("auditor_source"))
    s = src.select("source_id", F.col("type_of_water_source").alias("survey_source"))
    rows = a.join(v, "location_id").join(s, "source_id")
    return rows.where(folded("auditor_source") != folded("survey_source")).select(
        "location_id", "source_id", "auditor_source", "survey_source"
    )


AUDIT_TYPE_MISMATCH_SQL = """
SELECT a.location_id, v.source_id, a.type_of_water_source AS auditor_source,
       ws.type_of_water_source AS survey_source
FROM auditor_report a
JOIN visits v ON a.location_id = v.location_id
JOIN water_source ws ON ws.source_id = v.source_id
WHERE v.visit_count = 1
  AND lower(trim(a.type_of_water_source, ' ')) <> lower(trim(ws.type_of_water_source, ' '))
"""


def audit_score_gap_histogram(audit: DataFrame, visits: DataFrame, qual: DataFrame) -> DataFrame:
    """How often each auditor-minus-surveyor score difference occurs on audited first visits."""
    rows = audited_visits(audit, visits, qual).where(
        F.col("auditor_score").isNotNull() & F.col("surveyor_score").isNotNull()
    )
    return rows.groupBy(
        (F.col("auditor_score") - F.col("surveyor_score")).alias("score_gap")
    ).agg(F.count(F.lit(1)).alias("n_records"))


AUDIT_SCORE_GAP_HISTOGRAM_SQL = (
    "SELECT CAST(a.true_water_source_score - wq.subjective_quality_score AS INTEGER) AS score_gap, "
    "count(*) AS n_records "
    + _AUDIT_JOIN_SQL
    + " WHERE v.visit_count = 1 AND a.true_water_source_score IS NOT NULL "
    "AND wq.subjective_quality_score IS NOT NULL GROUP BY 1"
)


def employee_accuracy_scorecard(emp: DataFrame, visits: DataFrame, audit: DataFrame, qual: DataFrame) -> DataFrame:
    """Per staff member: visits, audited first visits, mismatches and the mismatch rate.

    Both measures are aggregated per surveyor id before they meet the staff
    table, so the joins carry one row per id (partial aggregation absorbs
    the busiest surveyor's share of visits).
    """
    made = visits.groupBy("assigned_employee_id").agg(F.count(F.lit(1)).alias("n_visits"))
    audited = (
        audited_visits(audit, visits, qual)
        .where(F.col("auditor_score").isNotNull() & F.col("surveyor_score").isNotNull())
        .groupBy("assigned_employee_id")
        .agg(
            F.count(F.lit(1)).alias("n_audited"),
            F.count(F.when(F.col("auditor_score") != F.col("surveyor_score"), 1)).alias("n_mistakes"),
        )
    )
    staff = emp.select("assigned_employee_id", "employee_name")
    card = staff.join(made, "assigned_employee_id", "left").join(audited, "assigned_employee_id", "left")
    return card.select(
        "assigned_employee_id",
        "employee_name",
        F.coalesce("n_visits", F.lit(0)).alias("n_visits"),
        F.coalesce("n_audited", F.lit(0)).alias("n_audited"),
        F.coalesce("n_mistakes", F.lit(0)).alias("n_mistakes"),
        mean_of(F.col("n_mistakes"), F.col("n_audited")).alias("mistake_rate"),
    )


EMPLOYEE_ACCURACY_SCORECARD_SQL = (
    "WITH made AS (SELECT assigned_employee_id, count(*) AS n FROM visits GROUP BY 1), "
    "aud AS (SELECT v.assigned_employee_id, count(*) AS n_audited, "
    "count(CASE WHEN a.true_water_source_score <> wq.subjective_quality_score THEN 1 END) AS n_mistakes "
    + _AUDIT_JOIN_SQL
    + " WHERE v.visit_count = 1 AND a.true_water_source_score IS NOT NULL "
    "AND wq.subjective_quality_score IS NOT NULL GROUP BY 1) "
    "SELECT e.assigned_employee_id, e.employee_name, coalesce(made.n, 0) AS n_visits, "
    "coalesce(aud.n_audited, 0) AS n_audited, coalesce(aud.n_mistakes, 0) AS n_mistakes, "
    "aud.n_mistakes / NULLIF(aud.n_audited, 0) AS mistake_rate "
    "FROM employee e LEFT JOIN made ON made.assigned_employee_id = e.assigned_employee_id "
    "LEFT JOIN aud ON aud.assigned_employee_id = e.assigned_employee_id"
)


def surveyor_revisit_drift(visits: DataFrame, qual: DataFrame) -> DataFrame:
    """Per surveyor, how often a revisit's quality score differs from the score
    recorded on the first visit of the same source at the same site: a
    consistency signal that needs no audit.

    Copies of a visit or a score (same ``record_id``) count once. When a site
    and source have several first-visit records, the one with the lowest
    ``record_id`` gives the reference score. Revisits without a surveyor, and
    pairs with a missing score, are left out.
    """
    scores = qual.dropDuplicates(["record_id"]).where(F.col("subjective_quality_score").isNotNull()).select(
        "record_id", F.col("subjective_quality_score").alias("score")
    )
    v = visits.dropDuplicates(["record_id"]).select(
        "record_id", "location_id", "source_id", "visit_count", "assigned_employee_id"
    )
    first = (
        v.where(F.col("visit_count") == 1)
        .join(scores, "record_id")
        .groupBy("location_id", "source_id")
        .agg(F.min_by("score", "record_id").alias("first_score"))
    )
    revisits = v.where((F.col("visit_count") > 1) & F.col("assigned_employee_id").isNotNull()).join(
        scores, "record_id"
    )
    pairs = revisits.join(first, ["location_id", "source_id"])
    per_surveyor = pairs.groupBy("assigned_employee_id").agg(
        F.count(F.lit(1)).alias("n_revisits"),
        F.count(F.when(F.col("score") != F.col("first_score"), 1)).alias("n_changed"),
    )
    return per_surveyor.withColumn("pct_changed", percent(F.col("n_changed"), F.col("n_revisits")))


SURVEYOR_REVISIT_DRIFT_SQL = """
WITH s AS (
  SELECT DISTINCT record_id, subjective_quality_score AS score FROM water_quality
  WHERE subjective_quality_score IS NOT NULL
), v AS (
  SELECT DISTINCT record_id, location_id, source_id, visit_count, assigned_employee_id FROM visits
), f AS (
  SELECT v.location_id, v.source_id, arg_min(s.score, v.record_id) AS first_score
  FROM v JOIN s ON s.record_id = v.record_id WHERE v.visit_count = 1 GROUP BY 1, 2
)
SELECT v.assigned_employee_id, count(*) AS n_revisits,
       count(CASE WHEN s.score <> f.first_score THEN 1 END) AS n_changed,
       100 * count(CASE WHEN s.score <> f.first_score THEN 1 END) / count(*) AS pct_changed
FROM v JOIN s ON s.record_id = v.record_id
JOIN f ON f.location_id = v.location_id AND f.source_id = v.source_id
WHERE v.visit_count > 1 AND v.assigned_employee_id IS NOT NULL
GROUP BY 1
"""


#: Chances below this are given as 0.
NEGLIGIBLE = 1e-12


def _log_factorial(n: Column) -> Column:
    """ln(n!): exact sums for small numbers, Stirling's series beyond."""
    small = [math.lgamma(i + 1) for i in range(20)]
    x = n.cast("double") + 1
    series = (x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return F.when(n < len(small), F.get(F.array(*map(F.lit, small)), n.cast("int"))).otherwise(series)


def chance_of_at_least(k: Column, n: Column, rate: Column) -> Column:
    """The chance of ``k`` or more successes in ``n`` independent trials at ``rate``.

    Terms are added from ``k`` outwards, away from the likeliest number, until
    they no longer count: a multiple of the standard deviation, not of ``n``.
    """
    odds = rate / (1 - rate)
    upper = k > n * rate
    start = F.when(upper, k).otherwise(k - 1)
    first = F.exp(_log_factorial(n) - _log_factorial(start) - _log_factorial(n - start) + start * F.ln(rate) + (n - start) * F.ln(1 - rate))
    terms = F.least(F.when(upper, n - k).otherwise(k - 1), F.ceil(60 + 12 * F.sqrt(n * rate * (1 - rate))))
    i = lambda step: F.when(upper, start + step).otherwise(start - step)
    ratio = lambda step: F.when(upper, (n - i(step)) / (i(step) + 1) * odds).otherwise(i(step) / (n - i(step) + 1) / odds)
    total = F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), terms.cast("bigint")),
        F.struct(F.lit(0.0).alias("sum"), first.alias("term")),
        lambda held, step: F.struct((held["sum"] + held["term"]).alias("sum"), (held["term"] * ratio(step)).alias("term")),
        lambda held: held["sum"],
    )
    chance = F.least(F.when(upper, total).otherwise(1 - total), F.lit(1.0))
    return F.when((k <= 0) | (rate >= 1), F.lit(1.0)).when(chance < NEGLIGIBLE, F.lit(0.0)).otherwise(chance)


def surveyor_mistake_significance(audit: DataFrame, visits: DataFrame, qual: DataFrame, emp: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Which staff make more mistakes than chance explains.

    A mistake is a first visit whose score differs from the one score that the
    audit gives its site. Each surveyor's mistakes are held against the rate
    of all, and of those flagged a share of ``false_share`` is expected to be
    there by chance (Benjamini and Hochberg). Repeated rows change nothing.
    """
    score = F.col("true_water_source_score")
    sites = audit.groupBy("location_id").agg(F.min(score).alias("true_score"), F.max(score).alias("_other")).where("true_score = _other")
    scores = qual.where("subjective_quality_score is not null").select("record_id", "subjective_quality_score").dropDuplicates(["record_id"])
    staff = emp.select("assigned_employee_id", "employee_name").dropDuplicates(["assigned_employee_id"])
    first = visits.where("visit_count = 1 and assigned_employee_id is not null").select("record_id", "location_id", "assigned_employee_id")
    audited = first.join(sites, "location_id").dropDuplicates(["record_id"]).join(scores, "record_id")
    counts = audited.groupBy("assigned_employee_id").agg(
        F.count("*").alias("n_audited"), F.count(F.when(F.col("subjective_quality_score") != F.col("true_score"), 1)).alias("n_mistakes")
    )
    known = materialize(staff.join(counts, "assigned_employee_id", "left").na.fill(0, ["n_audited", "n_mistakes"]))
    rate = known.agg(F.try_divide(F.sum("n_mistakes"), F.sum("n_audited"))).scalar()
    judged = known.withColumn("_rate", rate)
    chance = F.when(F.col("n_audited") > 0, chance_of_at_least(F.col("n_mistakes"), F.col("n_audited"), F.col("_rate")))
    judged = materialize(judged.withColumn("p_value", chance).drop("_rate"))
    ranked = sequential_number(judged.where("p_value is not null").select("p_value"), [F.asc("p_value")], name="place")
    allowed = false_share * F.col("place") / F.lit(ranked.count())
    limit = ranked.where(F.col("p_value") <= allowed).agg(F.max("p_value")).scalar()
    return judged.withColumn("flagged", F.coalesce(F.col("p_value") <= limit, F.lit(False)))
