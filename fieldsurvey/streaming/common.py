"""Shared pieces of the streaming jobs: sources, change-log sinks and reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldsurvey.session import join_path


def table_glob(folder: str, table: str) -> str:
    """A path glob matching exactly one stored table file, usable as a stream source."""
    return join_path(folder, "{" + f"{table}.parquet" + "}")


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or glob) as a stream,
    oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_batches(
    rows: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_path: str, available_now: bool = True, mode: str = "append"
) -> StreamingQuery:
    """Call ``apply`` with each micro-batch and its number.

    After a failure the last batch comes again with the same number and rows,
    so ``apply`` must do no harm when repeated.
    """
    writer = rows.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_changelog(
    updates: DataFrame, log_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append each micro-batch's updated aggregate rows to a change log,
    tagged with the batch id.

    A batch that is replayed after a failure recomputes the same rows (same
    offsets, same state version), so a replay only adds identical copies;
    ``latest_rows`` reads the log as a table.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log_path)

    return start_batches(updates, append, checkpoint_path, available_now, mode="update")


def start_append(
    rows: DataFrame, target_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table with the exactly-once file sink."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(target_path)


def latest_rows(spark: SparkSession, log_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table behind a change log: per key, the row of the latest batch.

    A max over (batch_id, values) per key, so it aggregates map-side and no
    single key's history is gathered in one task.
    """
    log = spark.read.parquet(log_path)
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise the first failure."""
    for query in [queries] if isinstance(queries, StreamingQuery) else queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error


def compact_changelog(
    spark: SparkSession, log_path: str, keys: Sequence[str], values: Sequence[str], target_path: str
) -> DataFrame:
    """Write the latest row per key of a change log, with its batch id, to a new log.

    While the stream is stopped, point it at ``target_path`` afterwards: the
    new log gives the same current table and later batches append to it.
    """
    log = spark.read.parquet(log_path)
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    compacted = latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in ["batch_id", *values]])
    compacted.select(*log.columns).write.mode("errorifexists").parquet(target_path)
    return spark.read.parquet(target_path)
