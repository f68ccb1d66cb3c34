"""Streaming jobs over arriving visits and quality scores.

The ingest counts each ``record_id`` once: re-sent rows are identical, so a
streaming de-duplication on the key drops them, and its state is restored from
the checkpoint after a stop. The running tables read what the ingest has
written, so only one job keeps state for each visit. Aggregates are emitted in
update mode to a change log (see ``common.start_changelog``), which makes a
replayed batch harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldsurvey.functions import hour_label, mean_of, queued
from fieldsurvey.sources import stored_rows
from fieldsurvey.sources.schemas import VISITS, WATER_QUALITY
from fieldsurvey.streaming.common import start_batches


def distinct_visits(stream: DataFrame) -> DataFrame:
    """Arriving visits with re-sent rows dropped; no row is dropped for lateness."""
    return stream.dropDuplicates(["record_id"])


def hourly_queue_updates(visits: DataFrame) -> DataFrame:
    """Running count and sum of non-zero queues per hour of day, over distinct visits.

    There is no watermark: a late visit counts whenever it arrives.
    """
    q = queued()
    return visits.groupBy(hour_label("time_of_record").alias("hour_of_day")).agg(
        F.count(q).alias("n_queues"), F.sum(q).alias("queue_total")
    )


def hourly_queue_table(latest: DataFrame) -> DataFrame:
    """The hourly table from the latest change-log rows."""
    return latest.select(
        "hour_of_day",
        "n_queues",
        mean_of(F.col("queue_total"), F.col("n_queues")).alias("average_queue_time"),
    )


def daily_queue_updates(visits: DataFrame) -> DataFrame:
    """Running visit count and queue totals per calendar day, over distinct visits.

    However late a visit arrives, it counts in its own day; the state holds one
    row per day.
    """
    q = queued()
    return visits.groupBy(F.to_date("time_of_record").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.count(q).alias("n_queued"), F.sum(q).alias("queue_total")
    )


def daily_queue_table(latest: DataFrame) -> DataFrame:
    return latest.select(
        "visit_date", "n_visits", "n_queued", mean_of(F.col("queue_total"), F.col("n_queued")).alias("avg_queue")
    )


def surveyor_daily_updates(visits: DataFrame) -> DataFrame:
    """Running visits and queue minutes per surveyor and calendar day, over distinct visits.

    Grouping keys are (surveyor, day), so the surveyor with a large share of
    visits is spread over one group per day; partial aggregation runs before
    the state shuffle.
    """
    return (
        visits.where(F.col("assigned_employee_id").isNotNull())
        .groupBy("assigned_employee_id", F.to_date("time_of_record").alias("visit_date"))
        .agg(
            F.count(F.lit(1)).alias("n_visits"),
            F.coalesce(F.sum("time_in_queue"), F.lit(0)).cast("bigint").alias("total_queue"),
        )
    )


VISIT_FIELDS = ["source_id", "assigned_employee_id", "time_of_record"]
# Scores as stored by the enrichment: with their visit if it was found.
CHECKED_SCORES = T.StructType(
    [*WATER_QUALITY.fields, *[VISITS[c] for c in VISIT_FIELDS], T.StructField("batch_id", T.LongType()), T.StructField("found", T.BooleanType())]
)


def start_score_enrichment(
    scores: DataFrame, visits: Callable[[], DataFrame], target_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Attach arriving quality scores to their visits.

    ``visits`` is called for each batch to read the visits known by then; only
    those that the batch asks for are joined. Scores without a visit wait and
    are tried again with every later batch. All rows of a batch go to
    ``target_path``, marked as found or not, in one write.
    """

    def enrich(batch: DataFrame, batch_id: int) -> None:
        stored = stored_rows(batch.sparkSession, target_path, CHECKED_SCORES)
        waiting = stored.where((F.col("batch_id") == batch_id - 1) & ~F.col("found")).select(*batch.columns)
        asked = batch.unionByName(waiting).distinct()
        wanted = visits().select("record_id", *VISIT_FIELDS).join(asked.select("record_id"), "record_id", "left_semi")
        # Rows that share a record id are copies.
        wanted = wanted.dropDuplicates(["record_id"]).withColumn("_found", F.lit(True))
        rows = asked.join(wanted, "record_id", "left").withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "found": F.col("_found").isNotNull()}
        )
        rows.drop("_found").write.mode("append").partitionBy("batch_id", "found").parquet(target_path)

    return start_batches(scores, enrich, checkpoint_path, available_now)


def enriched_scores(spark: SparkSession, target_path: str) -> DataFrame:
    """Scores with their visit; scores sent or written repeatedly count once."""
    found = stored_rows(spark, target_path, CHECKED_SCORES).where("found")
    return found.select(*WATER_QUALITY.fieldNames(), *VISIT_FIELDS).distinct()


def waiting_scores(spark: SparkSession, target_path: str) -> DataFrame:
    """Scores that had no visit when the last batch was written, with the reason."""
    stored = stored_rows(spark, target_path, CHECKED_SCORES)
    last = stored.agg(F.max("batch_id")).scalar()
    waiting = stored.where((F.col("batch_id") == last) & ~F.col("found")).select(*WATER_QUALITY.fieldNames()).distinct()
    return waiting.withColumn("quarantine_reason", F.lit("unknown_record"))


# What the streams converge to, as SQL over the stored tables.
DISTINCT_VISITS_SQL = "SELECT DISTINCT * FROM visits"

HOURLY_QUEUE_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM visits)
SELECT strftime(time_of_record, '%H:00') AS hour_of_day, count(NULLIF(time_in_queue, 0)) AS n_queues,
       sum(NULLIF(time_in_queue, 0)) / NULLIF(count(NULLIF(time_in_queue, 0)), 0) AS average_queue_time
FROM d GROUP BY 1
"""

DAILY_QUEUE_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM visits)
SELECT CAST(time_of_record AS DATE) AS visit_date, count(*) AS n_visits,
       count(NULLIF(time_in_queue, 0)) AS n_queued,
       sum(NULLIF(time_in_queue, 0)) / NULLIF(count(NULLIF(time_in_queue, 0)), 0) AS avg_queue
FROM d GROUP BY 1
"""

SURVEYOR_DAILY_TABLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM visits)
SELECT assigned_employee_id, CAST(time_of_record AS DATE) AS visit_date, count(*) AS n_visits,
       CAST(coalesce(sum(time_in_queue), 0) AS BIGINT) AS total_queue
FROM d WHERE assigned_employee_id IS NOT NULL GROUP BY 1, 2
"""

ENRICHED_SCORES_SQL = """
WITH s AS (SELECT DISTINCT * FROM water_quality),
     v AS (SELECT DISTINCT record_id, source_id, assigned_employee_id, time_of_record FROM visits)
SELECT s.record_id, s.subjective_quality_score, s.visit_count, v.source_id, v.assigned_employee_id,
       v.time_of_record
FROM s JOIN v ON s.record_id = v.record_id
"""
