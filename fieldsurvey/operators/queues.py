"""Queue times and visit activity: long queues, means by hour and weekday,
running averages per site, survey span and surveyor workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import (
    DAY_NAMES_FROM_MONDAY,
    DAY_NAMES_FROM_SUNDAY,
    date_label,
    folded,
    hour_label,
    mean_of,
    order_position,
    pick,
    queued,
    weekday_name,
    whole_round,
)


def long_queue_visits(visits: DataFrame, minutes: int = 500) -> DataFrame:
    """Visits whose queue was strictly longer than ``minutes`` (pushed into the scan)."""
    return visits.where(F.col("time_in_queue") > minutes)


LONG_QUEUE_VISITS_SQL = "SELECT * FROM visits WHERE time_in_queue > 500"


def survey_duration(visits: DataFrame) -> DataFrame:
    """First and last visit times and the calendar days between them."""
    span = visits.agg(
        F.min("time_of_record").alias("start_date"), F.max("time_of_record").alias("end_date")
    )
    return span.withColumn(
        "survey_duration_in_days",
        F.datediff(F.to_date("end_date"), F.to_date("start_date")).cast("int"),
    )


SURVEY_DURATION_SQL = """
SELECT min(time_of_record) AS start_date, max(time_of_record) AS end_date,
       CAST(date_diff('day', CAST(min(time_of_record) AS DATE), CAST(max(time_of_record) AS DATE)) AS INTEGER)
         AS survey_duration_in_days
FROM visits
"""


def _queued_mean():
    q = queued()
    return mean_of(F.sum(q), F.count(q))


def avg_queue_time(visits: DataFrame) -> DataFrame:
    """Mean queue minutes over visits that had a queue (0 means none)."""
    return visits.agg(_queued_mean().alias("average_queue_time"))


AVG_QUEUE_TIME_SQL = """
SELECT sum(NULLIF(time_in_queue, 0)) / NULLIF(count(NULLIF(time_in_queue, 0)), 0) AS average_queue_time
FROM visits
"""


def queue_by_weekday(visits: DataFrame) -> DataFrame:
    """Rounded mean queue per weekday, Monday first; a day with no queue shows NULL."""
    per_day = visits.groupBy(weekday_name("time_of_record").alias("day_of_week")).agg(
        whole_round(_queued_mean()).alias("avg_queue_time")
    )
    return per_day.orderBy(order_position("day_of_week", DAY_NAMES_FROM_MONDAY))


QUEUE_BY_WEEKDAY_SQL = """
SELECT dayname(time_of_record) AS day_of_week,
       CAST(round(sum(NULLIF(time_in_queue, 0)) / NULLIF(count(NULLIF(time_in_queue, 0)), 0)) AS BIGINT)
         AS avg_queue_time
FROM visits GROUP BY 1
"""


def queue_by_hour(visits: DataFrame) -> DataFrame:
    """Rounded mean queue per clock hour ('HH:00'); an hour with no queue shows NULL."""
    return (
        visits.groupBy(hour_label("time_of_record").alias("hour_of_day"))
        .agg(whole_round(_queued_mean()).alias("avg_queue_time"))
        .orderBy("hour_of_day")
    )


QUEUE_BY_HOUR_SQL = """
SELECT strftime(time_of_record, '%H:00') AS hour_of_day,
       CAST(round(sum(NULLIF(time_in_queue, 0)) / NULLIF(count(NULLIF(time_in_queue, 0)), 0)) AS BIGINT)
         AS avg_queue_time
FROM visits GROUP BY 1
"""


def queue_hour_weekday_pivot(visits: DataFrame) -> DataFrame:
    """Rounded mean queue per hour (rows) and weekday (columns Sunday..Saturday).

    Zero and NULL queues are filtered before grouping, so an hour with only
    zeros has no row. One aggregate computes all seven cells: a partial
    aggregate per task, one shuffle of at most 24 groups per task, no pivot
    discovery pass.
    """
    kept = visits.where((F.col("time_in_queue") != 0)).select(
        hour_label("time_of_record").alias("hour_of_day"),
        F.dayofweek("time_of_record").alias("_dow"),
        F.col("time_in_queue"),
    )
    cells = []
    for number, day in enumerate(DAY_NAMES_FROM_SUNDAY, start=1):
        q = F.when(F.col("_dow") == number, F.col("time_in_queue"))
        cells.append(whole_round(mean_of(F.sum(q), F.count(q))).alias(day))
    return kept.groupBy("hour_of_day").agg(*cells).orderBy("hour_of_day")


def _pivot_cell_sql(day: str) -> str:
    q = f"CASE WHEN dayname(time_of_record) = '{day}' THEN time_in_queue END"
    return f"CAST(round(sum({q}) / NULLIF(count({q}), 0)) AS BIGINT) AS {day}"


QUEUE_HOUR_WEEKDAY_PIVOT_SQL = (
    "SELECT strftime(time_of_record, '%H:00') AS hour_of_day, "
    + ", ".join(_pivot_cell_sql(d) for d in DAY_NAMES_FROM_SUNDAY)
    + " FROM visits WHERE time_in_queue <> 0 GROUP BY 1"
)


def running_queue_avg(visits: DataFrame) -> DataFrame:
    """For revisits, each row's queue and the site's running mean queue over
    visits up to and including its ordinal (ties included).

    One window per site: its partitions are as small as a site's revisits.
    """
    upto = Window.partitionBy("location_id").orderBy("visit_count").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = mean_of(F.sum("time_in_queue").over(upto), F.count("time_in_queue").over(upto))
    return visits.where(F.col("visit_count") > 1).select(
        "record_id", "location_id", "visit_count", "time_in_queue", running.alias("total_avg_queue_time")
    )


RUNNING_QUEUE_AVG_SQL = """
SELECT record_id, location_id, visit_count, time_in_queue,
       avg(time_in_queue) OVER (PARTITION BY location_id ORDER BY visit_count
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_avg_queue_time
FROM visits WHERE visit_count > 1
"""


def visit_date_labels(visits: DataFrame) -> DataFrame:
    """A readable date label such as '6 January 2022' for every visit."""
    return visits.select("record_id", "time_of_record", date_label("time_of_record").alias("date_label"))


VISIT_DATE_LABELS_SQL = """
SELECT record_id, time_of_record,
       CAST(day(time_of_record) AS VARCHAR) || ' ' || monthname(time_of_record) || ' '
         || lpad(CAST(year(time_of_record) AS VARCHAR), 4, '0') AS date_label
FROM visits
"""


def visits_per_weekday_ordered(visits: DataFrame) -> DataFrame:
    """Visits per weekday with the day's position in the Monday..Sunday order."""
    per_day = visits.groupBy(weekday_name("time_of_record").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("n_visits")
    )
    return order_by_list(per_day, "day_of_week", DAY_NAMES_FROM_MONDAY)


VISITS_PER_WEEKDAY_ORDERED_SQL = """
SELECT dayname(time_of_record) AS day_of_week, count(*) AS n_visits,
       CAST(coalesce(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'],
                                   dayname(time_of_record)), 0) AS INTEGER) AS sort_position
FROM visits GROUP BY 1
"""


def visits_per_employee(visits: DataFrame) -> DataFrame:
    """Visits per surveyor id (NULL and unknown ids included), fewest first."""
    return (
        visits.groupBy("assigned_employee_id")
        .agg(F.count(F.lit(1)).alias("number_of_visits"))
        .orderBy("number_of_visits")
    )


VISITS_PER_EMPLOYEE_SQL = """
SELECT assigned_employee_id, count(*) AS number_of_visits FROM visits GROUP BY assigned_employee_id
"""


def employee_visit_top_k(visits: DataFrame, k: int = 3, by: str = "id") -> DataFrame:
    """Visit counts of the ``k`` lowest surveyor ids (NULL sorts lowest), or
    with ``by="visits"`` of the ``k`` busiest ids (ties by id). A distributed
    top-k over the per-id counts."""
    counts = visits.groupBy("assigned_employee_id").agg(F.count(F.lit(1)).alias("number_of_visits"))
    if by == "id":
        order = [F.col("assigned_employee_id").asc_nulls_first()]
    elif by == "visits":
        order = [F.col("number_of_visits").desc(), F.col("assigned_employee_id").asc_nulls_first()]
    else:
        raise ValueError("by must be 'id' or 'visits'")
    return counts.orderBy(*order).limit(k)


def order_by_list(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """``df`` sorted by the position of ``column`` in ``values``, returned as
    ``sort_position`` (values outside the list and NULL get 0 and come first)."""
    return df.withColumn("sort_position", order_position(column, values)).orderBy("sort_position")


EMPLOYEE_VISIT_TOP_K_SQL = """
SELECT assigned_employee_id, count(*) AS number_of_visits FROM visits
GROUP BY assigned_employee_id ORDER BY assigned_employee_id NULLS FIRST LIMIT 3
"""


def busiest_surveyors(visits: DataFrame, emp: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` surveyors with most visits (ties at the boundary kept), with names.

    The k-th largest count is found with a distributed top-k; only the ids at
    or above it are ranked, so the ranking window sees about k rows.
    """
    counts = (
        visits.where(F.col("assigned_employee_id").isNotNull())
        .groupBy("assigned_employee_id")
        .agg(F.count(F.lit(1)).alias("number_of_visits"))
    )
    threshold = (
        counts.orderBy(F.col("number_of_visits").desc()).limit(k).agg(F.min("number_of_visits")).scalar()
    )
    kept = counts.where(F.col("number_of_visits") >= threshold)
    ranked = kept.withColumn(
        "visit_rank", F.rank().over(Window.orderBy(F.col("number_of_visits").desc())).cast("int")
    )
    names = emp.select("assigned_employee_id", "employee_name")
    return ranked.join(names, "assigned_employee_id", "left").select(
        "assigned_employee_id", "employee_name", "number_of_visits", "visit_rank"
    )


BUSIEST_SURVEYORS_SQL = """
WITH c AS (
  SELECT assigned_employee_id, count(*) AS number_of_visits FROM visits
  WHERE assigned_employee_id IS NOT NULL GROUP BY assigned_employee_id
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY number_of_visits DESC) AS INTEGER) AS visit_rank FROM c
)
SELECT r.assigned_employee_id, e.employee_name, r.number_of_visits, r.visit_rank
FROM r LEFT JOIN employee e ON e.assigned_employee_id = r.assigned_employee_id
WHERE r.visit_rank <= 3
"""


def shared_tap_queue_profile(visits: DataFrame, src: DataFrame) -> DataFrame:
    """Per shared tap: visits, mean queue and the weekday with the longest mean queue.

    A source counts as a shared tap when any of its rows says so; the
    membership test is a semi join, so repeated source rows do not multiply
    visits. Queues are summed per (source, weekday) with map-side partial
    aggregation, which keeps a very busy tap from overloading one task; the
    busiest day is then a max over at most seven rows per source.
    """
    taps = src.where(folded("type_of_water_source") == "shared_tap").select("source_id")
    tap_visits = visits.join(taps, "source_id", "left_semi")
    q = queued()
    per_day = tap_visits.groupBy("source_id", F.dayofweek("time_of_record").alias("_dow")).agg(
        F.count(F.lit(1)).alias("_visits"), F.sum(q).alias("_sum"), F.count(q).alias("_n")
    )
    day = pick(DAY_NAMES_FROM_SUNDAY, F.col("_dow"))
    candidate = F.when(
        F.col("_n") > 0,
        F.struct(
            mean_of(F.col("_sum"), F.col("_n")).alias("mean"),
            (-order_position(day, DAY_NAMES_FROM_MONDAY)).alias("earlier"),
            day.alias("day"),
        ),
    )
    per_source = per_day.groupBy("source_id").agg(
        F.sum("_visits").alias("n_visits"),
        mean_of(F.sum("_sum"), F.sum("_n")).alias("avg_queue"),
        F.max(candidate).alias("_best"),
    )
    return per_source.select(
        "source_id",
        F.col("n_visits").cast("bigint"),
        "avg_queue",
        F.when(F.col("_best").isNotNull(), F.col("_best.day")).alias("busiest_day"),
    )


SHARED_TAP_QUEUE_PROFILE_SQL = """
WITH taps AS (
  SELECT DISTINCT source_id FROM water_source
  WHERE lower(trim(type_of_water_source, ' ')) = 'shared_tap'
), v AS (
  SELECT v.* FROM visits v WHERE v.source_id IN (SELECT source_id FROM taps)
), d AS (
  SELECT source_id, dayname(time_of_record) AS day_name,
         sum(NULLIF(time_in_queue, 0)) / NULLIF(count(NULLIF(time_in_queue, 0)), 0) AS m
  FROM v GROUP BY 1, 2
), b AS (
  SELECT source_id, day_name,
         row_number() OVER (PARTITION BY source_id ORDER BY m DESC,
           list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day_name)) AS rn
  FROM d WHERE m IS NOT NULL
)
SELECT s.source_id, s.n_visits, s.avg_queue, b.day_name AS busiest_day
FROM (SELECT source_id, count(*) AS n_visits,
             sum(NULLIF(time_in_queue, 0)) / NULLIF(count(NULLIF(time_in_queue, 0)), 0) AS avg_queue
      FROM v GROUP BY source_id) s
LEFT JOIN b ON b.source_id = s.source_id AND b.rn = 1
"""


def tanker_schedule_by_town(visits: DataFrame, loc: DataFrame, src: DataFrame) -> DataFrame:
    """Per province, town, weekday and hour, visits to shared taps and their
    mean non-zero queue: when and where extra water tankers help most.

    Shared taps are sources with any row typed 'shared_tap' (a semi join, so
    repeated source rows do not multiply visits); every visit counts, and
    visits without a known site drop out.
    """
    taps = src.where(folded("type_of_water_source") == "shared_tap").select("source_id")
    tap_visits = visits.join(taps, "source_id", "left_semi").join(
        loc.select("location_id", "province_name", "town_name").dropDuplicates(["location_id"]), "location_id"
    )
    q = queued()
    return (
        tap_visits.where(F.col("province_name").isNotNull() & F.col("town_name").isNotNull())
        .groupBy(
            "province_name",
            "town_name",
            weekday_name("time_of_record").alias("day_of_week"),
            hour_label("time_of_record").alias("hour_of_day"),
        )
        .agg(F.count(F.lit(1)).alias("n_visits"), mean_of(F.sum(q), F.count(q)).alias("avg_queue"))
    )


TANKER_SCHEDULE_BY_TOWN_SQL = """
WITH taps AS (
  SELECT DISTINCT source_id FROM water_source WHERE lower(trim(type_of_water_source, ' ')) = 'shared_tap'
), l AS (SELECT DISTINCT location_id, province_name, town_name FROM locations)
SELECT l.province_name, l.town_name, dayname(v.time_of_record) AS day_of_week,
       strftime(v.time_of_record, '%H:00') AS hour_of_day, count(*) AS n_visits,
       sum(NULLIF(v.time_in_queue, 0)) / NULLIF(count(NULLIF(v.time_in_queue, 0)), 0) AS avg_queue
FROM visits v JOIN l ON l.location_id = v.location_id
WHERE v.source_id IN (SELECT source_id FROM taps) AND l.province_name IS NOT NULL AND l.town_name IS NOT NULL
GROUP BY 1, 2, 3, 4
"""
