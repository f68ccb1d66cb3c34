"""Counting, summing and ranking water sources by the people they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import percent, sequential_number, whole_round


def distinct_source_types(src: DataFrame) -> DataFrame:
    """Distinct source type values exactly as stored."""
    return src.select("type_of_water_source").distinct()


DISTINCT_SOURCE_TYPES_SQL = "SELECT DISTINCT type_of_water_source FROM water_source"


def records_per_source(src: DataFrame) -> DataFrame:
    """Rows per source id, largest first: a duplicate-key check."""
    return (
        src.groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("num"))
        .orderBy(F.col("num").desc(), F.col("source_id"))
    )


RECORDS_PER_SOURCE_SQL = """
SELECT source_id, count(*) AS num FROM water_source GROUP BY source_id
"""


def total_people_served(src: DataFrame) -> DataFrame:
    """Grand total of people served over all stored source rows."""
    return src.agg(F.sum("number_of_people_served").cast("bigint").alias("people_served"))


TOTAL_PEOPLE_SERVED_SQL = """
SELECT CAST(sum(number_of_people_served) AS BIGINT) AS people_served FROM water_source
"""


def sources_per_type(src: DataFrame) -> DataFrame:
    """Stored source rows per type value, largest first."""
    return (
        src.groupBy("type_of_water_source")
        .agg(F.count(F.lit(1)).alias("count_of_sources"))
        .orderBy(F.col("count_of_sources").desc())
    )


SOURCES_PER_TYPE_SQL = """
SELECT type_of_water_source, count(*) AS count_of_sources
FROM water_source GROUP BY type_of_water_source
"""


def avg_people_per_type(src: DataFrame) -> DataFrame:
    """Mean people served per source of each type, unrounded."""
    people = F.col("number_of_people_served")
    return src.groupBy("type_of_water_source").agg(
        F.try_divide(F.sum(people), F.count(people)).alias("average_people_served")
    )


AVG_PEOPLE_PER_TYPE_SQL = """
SELECT type_of_water_source,
       sum(number_of_people_served) / NULLIF(count(number_of_people_served), 0) AS average_people_served
FROM water_source GROUP BY type_of_water_source
"""


def people_share_per_type(src: DataFrame, population: int | None = None) -> DataFrame:
    """People served per type and their whole-number percentage of the population.

    Without ``population`` the denominator is the total over all rows, taken as
    a scalar subquery over the per-type totals (one small extra aggregate).
    """
    per_type = src.groupBy("type_of_water_source").agg(
        F.sum("number_of_people_served").cast("bigint").alias("people_served")
    )
    total = F.lit(population) if population is not None else per_type.agg(F.sum("people_served")).scalar()
    return per_type.select(
        "type_of_water_source",
        "people_served",
        whole_round(percent(F.col("people_served"), total)).alias("percentage_people_per_source"),
    ).orderBy(F.col("people_served").desc_nulls_last())


PEOPLE_SHARE_PER_TYPE_SQL = """
WITH t AS (
  SELECT type_of_water_source, CAST(sum(number_of_people_served) AS BIGINT) AS people_served
  FROM water_source GROUP BY type_of_water_source
)
SELECT type_of_water_source, people_served,
       CAST(round(100 * people_served / NULLIF((SELECT sum(people_served) FROM t), 0)) AS BIGINT)
         AS percentage_people_per_source
FROM t
"""


def source_type_rank(src: DataFrame) -> DataFrame:
    """Types ranked by total people served; ties share a rank and leave a gap.

    The window runs over the per-type totals (one row per type value), not
    over source rows.
    """
    totals = src.groupBy("type_of_water_source").agg(
        F.sum("number_of_people_served").cast("bigint").alias("total_population_served")
    )
    by_total = Window.orderBy(F.col("total_population_served").desc_nulls_last())
    return totals.withColumn("rank_by_population", F.rank().over(by_total).cast("int"))


SOURCE_TYPE_RANK_SQL = """
WITH t AS (
  SELECT type_of_water_source, CAST(sum(number_of_people_served) AS BIGINT) AS total_population_served
  FROM water_source GROUP BY type_of_water_source
)
SELECT type_of_water_source, total_population_served,
       CAST(rank() OVER (ORDER BY total_population_served DESC NULLS LAST) AS INTEGER) AS rank_by_population
FROM t
"""


def source_priority(src: DataFrame) -> DataFrame:
    """Number sources 1..n within each type by people served (descending, NULL
    last), ties by source id.

    There are only a handful of types, so a window partitioned by type would
    sort each type in a single task; the numbering is spread over range
    partitions of the whole sort key instead.
    """
    ranked = sequential_number(
        src.select("source_id", "type_of_water_source", "number_of_people_served"),
        order_by=[
            F.col("number_of_people_served").desc_nulls_last(),
            F.col("source_id").asc_nulls_first(),
        ],
        partition_by=["type_of_water_source"],
        name="priority_rank",
    )
    return ranked.withColumn("priority_rank", F.col("priority_rank").cast("int"))


SOURCE_PRIORITY_SQL = """
SELECT source_id, type_of_water_source, number_of_people_served,
       CAST(row_number() OVER (PARTITION BY type_of_water_source
                               ORDER BY number_of_people_served DESC NULLS LAST, source_id ASC NULLS FIRST)
            AS INTEGER) AS priority_rank
FROM water_source
"""


def revisited_top_quality(qual: DataFrame, min_visit: int = 2, score: int = 10) -> DataFrame:
    """Scores of ``score`` given on visit ``min_visit`` or later."""
    return qual.where(
        (F.col("visit_count") >= min_visit) & (F.col("subjective_quality_score") == score)
    )


REVISITED_TOP_QUALITY_SQL = """
SELECT * FROM water_quality WHERE visit_count >= 2 AND subjective_quality_score = 10
"""


def top_quality_taps(visits: DataFrame, qual: DataFrame, src: DataFrame, score: int = 10) -> DataFrame:
    """Home-tap sources (type starting with 'tap', ignoring case) that got a top
    score, one row per such visit. Both filters run before the joins."""
    top = qual.where(F.col("subjective_quality_score") == score).select(
        "record_id", "subjective_quality_score"
    )
    taps = src.where(F.col("type_of_water_source").ilike("tap%"))
    return (
        visits.select("record_id", "source_id")
        .join(top, "record_id")
        .join(taps, "source_id")
        .select("source_id", "type_of_water_source", "number_of_people_served", "subjective_quality_score")
    )


TOP_QUALITY_TAPS_SQL = """
SELECT ws.source_id, ws.type_of_water_source, ws.number_of_people_served, wq.subjective_quality_score
FROM visits v
JOIN water_quality wq ON v.record_id = wq.record_id
JOIN water_source ws ON ws.source_id = v.source_id
WHERE wq.subjective_quality_score = 10 AND lower(ws.type_of_water_source) LIKE 'tap%'
"""
