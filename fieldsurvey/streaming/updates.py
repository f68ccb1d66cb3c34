"""Merging repair teams' status updates into a lasting status table.

Every batch of updates, from a stream or from a batch job, goes through
``merge_updates``: it is checked and appended to the table of received updates,
and the sources it touches get a new row in the status table, worked out from
all valid updates ever received for them. A late update therefore never
replaces a later one, a re-sent one counts once, and a batch that is applied
again, whole or after a failure half way, changes nothing.

Below the target folder, ``received`` holds the checked updates and ``status``
the log of status rows; both are only ever appended to. One folder belongs to
one stream or to a series of batch runs, as each numbers its batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldsurvey.operators.repairs import classify_updates, latest_valid_updates
from fieldsurvey.session import join_path
from fieldsurvey.sources import stored_rows
from fieldsurvey.streaming.common import latest_rows, start_batches

STATUS_FIELDS = ["improvement", "source_status", "date_of_completion", "comments", "updated_at", "n_updates"]


def merge_updates(updates: DataFrame, src: DataFrame, target_folder: str, batch_id: int) -> None:
    """Merge one batch of updates into the status table below ``target_folder``."""
    spark = updates.sparkSession
    received, number = join_path(target_folder, "received"), F.lit(batch_id).cast("bigint")
    classify_updates(updates, src).withColumn("batch_id", number).write.mode("append").parquet(received)
    valid = spark.read.parquet(received).where((F.col("batch_id") <= batch_id) & F.col("reject_reason").isNull())
    touched = valid.where(F.col("batch_id") == batch_id).select("source_id").distinct()
    merged = latest_valid_updates(valid.join(touched, "source_id", "left_semi"))
    merged.withColumn("batch_id", number).write.mode("append").parquet(join_path(target_folder, "status"))


def next_batch(spark: SparkSession, target_folder: str) -> int:
    """The number for the next batch run on a status table: one after the last that was finished."""
    status = stored_rows(spark, join_path(target_folder, "status"), T.StructType([T.StructField("batch_id", T.LongType())]))
    return status.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]


def start_project_updates_stream(
    updates: DataFrame, src: DataFrame, target_folder: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each arriving batch of updates into the status table below ``target_folder``."""
    return start_batches(
        updates, lambda batch, batch_id: merge_updates(batch, src, target_folder, batch_id), checkpoint_path, available_now
    )


def project_status(spark: SparkSession, target_folder: str) -> DataFrame:
    """The current status table: per source, its latest valid update and update count."""
    return latest_rows(spark, join_path(target_folder, "status"), ["source_id"], STATUS_FIELDS)


def rejected_updates(spark: SparkSession, target_folder: str) -> DataFrame:
    """Invalid updates with their reason."""
    received = spark.read.parquet(join_path(target_folder, "received"))
    return received.where(F.col("reject_reason").isNotNull()).drop("canonical_status", "batch_id").distinct()
