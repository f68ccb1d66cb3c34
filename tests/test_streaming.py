"""Streams fed in several files and stopped between runs must converge to the
batch result: no row lost, none counted twice."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldsurvey.operators import repairs
from fieldsurvey.plans import jobs
from fieldsurvey.sources import read_table
from fieldsurvey.sources import schemas as S
from fieldsurvey.streaming import updates as update_stream
from fieldsurvey.streaming import visits as visit_stream
from fieldsurvey.streaming.common import latest_rows, read_stream, run, start_append, start_changelog
from helpers import rows_of


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "odd")


def _chunks(df, parts, order_col):
    """``df`` cut into ``parts`` pieces in ``order_col`` order (the arrival order)."""
    n = df.count()
    size = n // parts + 1
    numbered = df.withColumn("_pos", F.row_number().over(Window.orderBy(order_col)))
    return [
        numbered.where((F.col("_pos") > i * size) & (F.col("_pos") <= (i + 1) * size)).drop("_pos")
        for i in range(parts)
    ]


def _restarting_run(start, landing, chunks):
    """Run the query over the first half of the files, stop, let the rest
    arrive, and run it again from its checkpoint."""
    half = len(chunks) // 2
    for i, chunk in enumerate(chunks[:half]):
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"part-{i:03d}"))
    run(start(landing + "/*"))
    for i, chunk in enumerate(chunks[half:], start=half):
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"part-{i:03d}"))
    run(start(landing + "/*"))


def test_visits_ingest_restarts_without_loss_or_duplicates(spark, folder):
    work = tempfile.mkdtemp(prefix="visits-stream-")
    visits = read_table(spark, folder, "visits")
    # Re-send some visits in a later file, and keep a late row for the end.
    resent = visits.orderBy("record_id").limit(50)
    chunks = _chunks(visits.unionByName(resent), 6, "record_id")
    target = os.path.join(work, "out")

    def start(path):
        stream = read_stream(spark, path, S.VISITS, max_files_per_trigger=1)
        return start_append(visit_stream.distinct_visits(stream), target, os.path.join(work, "ckpt"))

    _restarting_run(start, os.path.join(work, "landing"), chunks)
    assert rows_of(spark.read.parquet(target)) == rows_of(visits.distinct())


def test_hourly_and_daily_tables_converge(spark, folder):
    work = tempfile.mkdtemp(prefix="queue-stream-")
    visits = read_table(spark, folder, "visits")
    chunks = _chunks(visits, 5, "record_id")

    def start_hourly(path):
        stream = read_stream(spark, path, S.VISITS, max_files_per_trigger=2)
        return start_changelog(
            visit_stream.hourly_queue_updates(visit_stream.distinct_visits(stream)), os.path.join(work, "hourly"), os.path.join(work, "ck1")
        )

    _restarting_run(start_hourly, os.path.join(work, "landing-h"), chunks)
    hourly = visit_stream.hourly_queue_table(
        latest_rows(spark, os.path.join(work, "hourly"), ["hour_of_day"], ["n_queues", "queue_total"])
    )
    d = visits.distinct()
    q = F.when(F.col("time_in_queue") != 0, F.col("time_in_queue"))
    want = d.groupBy(F.format_string("%02d:00", F.hour("time_of_record")).alias("hour_of_day")).agg(
        F.count(q).alias("n_queues"), (F.sum(q) / F.count(q)).alias("average_queue_time")
    )
    assert rows_of(hourly) == rows_of(want)

    def start_daily(path):
        stream = read_stream(spark, path, S.VISITS, max_files_per_trigger=1)
        return start_changelog(
            visit_stream.daily_queue_updates(visit_stream.distinct_visits(stream)), os.path.join(work, "daily"), os.path.join(work, "ck2")
        )

    _restarting_run(start_daily, os.path.join(work, "landing-d"), chunks)
    daily = visit_stream.daily_queue_table(
        latest_rows(spark, os.path.join(work, "daily"), ["visit_date"], ["n_visits", "n_queued", "queue_total"])
    )
    want_daily = d.groupBy(F.to_date("time_of_record").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.count(q).alias("n_queued"), (F.sum(q) / F.count(q)).alias("avg_queue")
    )
    assert rows_of(daily) == rows_of(want_daily)


def test_project_updates_stream_equals_batch(spark, folder):
    work = tempfile.mkdtemp(prefix="updates-stream-")
    updates = read_table(spark, folder, "project_updates")
    src = read_table(spark, folder, "water_source")
    # Files in update_id order: arrival order, so late rows arrive late.
    chunks = _chunks(updates, 6, "update_id")
    out = os.path.join(work, "status")

    def start(path):
        stream = read_stream(spark, path, S.PROJECT_UPDATES, max_files_per_trigger=1)
        return update_stream.start_project_updates_stream(stream, src, out, os.path.join(work, "ckpt"))

    _restarting_run(start, os.path.join(work, "landing"), chunks)
    got = update_stream.project_status(spark, out)
    assert rows_of(got) == rows_of(repairs.apply_project_updates(updates, src))
    rejected = update_stream.rejected_updates(spark, out)
    want_rejected = repairs.classify_updates(updates, src).where(F.col("reject_reason").isNotNull())
    assert rows_of(rejected.drop("canonical_status")) == rows_of(want_rejected.drop("canonical_status"))


def test_updates_merge_by_time_not_by_arrival(spark):
    """Made-up updates: a late one never replaces a later one, and repeats count once."""
    folder = tempfile.mkdtemp(prefix="merge-updates-")
    src = spark.createDataFrame([("a", "river", 1), ("b", "well", 1)], S.WATER_SOURCE)
    day = lambda d: datetime.datetime(2024, 1, d)
    done = (1, "a", "Drill well", "complete ", datetime.date(2024, 1, 9), None, day(9))
    late = (2, "a", "Drill well", "In progress", None, None, day(3))
    resent = (3, *done[1:])
    other = (4, "b", "Install RO filter", "Backlog", None, None, day(2))
    bad = (5, "b", "Install RO filter", "Done", None, None, day(8))
    for rows in ([done], [late], [resent], [other, bad], [other, bad]):
        out = jobs.apply_project_updates_job(spark.createDataFrame(rows, S.PROJECT_UPDATES), src, folder)
    got = {r.source_id: (r.source_status, r.updated_at, r.n_updates) for r in out.latest.collect()}
    assert got == {"a": ("Complete", day(9), 2), "b": ("Backlog", day(2), 1)}
    assert [(r.update_id, r.reject_reason) for r in out.rejected.collect()] == [(5, "bad_status")]


def test_surveyor_daily_and_score_enrichment_restart(spark, folder):
    work = tempfile.mkdtemp(prefix="activity-stream-")
    visits = read_table(spark, folder, "visits")
    chunks = _chunks(visits, 4, "record_id")

    def start_activity(path):
        stream = read_stream(spark, path, S.VISITS, max_files_per_trigger=1)
        return start_changelog(
            visit_stream.surveyor_daily_updates(visit_stream.distinct_visits(stream)), os.path.join(work, "activity"), os.path.join(work, "ck1")
        )

    _restarting_run(start_activity, os.path.join(work, "landing-a"), chunks)
    got = latest_rows(
        spark, os.path.join(work, "activity"), ["assigned_employee_id", "visit_date"], ["n_visits", "total_queue"]
    )
    d = visits.distinct().where(F.col("assigned_employee_id").isNotNull())
    want = d.groupBy("assigned_employee_id", F.to_date("time_of_record").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("n_visits"), F.coalesce(F.sum("time_in_queue"), F.lit(0)).alias("total_queue")
    )
    assert rows_of(got) == rows_of(want)

    scores = read_table(spark, folder, "water_quality")
    target, known = os.path.join(work, "scores"), os.path.join(work, "visits")
    # Half of the visits arrive only before the stream starts again.
    early = visits.where(F.col("record_id") % 2 == 0)
    early.write.parquet(os.path.join(known, "early"))

    def start_scores(path):
        stream = read_stream(spark, path, S.WATER_QUALITY, max_files_per_trigger=1)
        return visit_stream.start_score_enrichment(
            stream, lambda: spark.read.schema(S.VISITS).parquet(known + "/*"), target, os.path.join(work, "ck2")
        )

    parts = _chunks(scores, 4, "record_id")
    landing = os.path.join(work, "landing-s")
    for i, part in enumerate(parts[:3]):
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    run(start_scores(landing + "/*"))
    first = visit_stream.enriched_scores(spark, target)
    assert first.count() and first.where(F.col("record_id") % 2 == 1).count() == 0
    visits.where(F.col("record_id") % 2 == 1).write.parquet(os.path.join(known, "late"))
    parts[3].coalesce(1).write.parquet(os.path.join(landing, "part-3"))
    run(start_scores(landing + "/*"))
    keys = visits.select("record_id", *visit_stream.VISIT_FIELDS).distinct()
    assert rows_of(visit_stream.enriched_scores(spark, target)) == rows_of(scores.distinct().join(keys, "record_id"))
    orphans = scores.distinct().join(keys, "record_id", "left_anti")
    assert rows_of(visit_stream.waiting_scores(spark, target).drop("quarantine_reason")) == rows_of(orphans)


def test_replayed_batch_leaves_the_table_unchanged(spark):
    work = tempfile.mkdtemp(prefix="changelog-")
    log = os.path.join(work, "log")
    first = spark.createDataFrame([("a", 1, 0), ("b", 2, 0)], "k string, v int, batch_id bigint")
    second = spark.createDataFrame([("a", 5, 1)], "k string, v int, batch_id bigint")
    for batch in (first, second, second):  # the second batch is replayed once
        batch.write.mode("append").parquet(log)
    got = {r.k: r.v for r in latest_rows(spark, log, ["k"], ["v"]).collect()}
    assert got == {"a": 5, "b": 2}


def test_late_visits_count_in_their_own_day(spark):
    work = tempfile.mkdtemp(prefix="late-visits-")
    # One file per batch; the late rows come after batches that a watermark would have moved on.
    times = ["2023-05-01 00:00:00", "2023-05-02 12:00:00", "2023-06-01 12:00:00", "2023-05-02 13:00:00", "2023-05-02 12:00:00", "2022-04-27 12:00:00", "2023-06-01 13:00:00"]
    rows = [(i, "s", "w", t, 1, 10, 1) for i, t in enumerate(times)]
    table = spark.createDataFrame(rows, "record_id long, location_id string, source_id string, t string, visit_count int, time_in_queue int, assigned_employee_id long")
    visits = table.withColumn("time_of_record", F.to_timestamp_ntz("t")).select(*S.VISITS.fieldNames())

    def start(path):
        stream = read_stream(spark, path, S.VISITS, max_files_per_trigger=1)
        return start_changelog(visit_stream.daily_queue_updates(stream), os.path.join(work, "log"), os.path.join(work, "ck"))

    _restarting_run(start, os.path.join(work, "landing"), [visits.where(F.col("record_id") == i) for i in range(len(rows))])
    got = latest_rows(spark, os.path.join(work, "log"), ["visit_date"], ["n_visits", "n_queued", "queue_total"])
    assert {str(r.visit_date): r.n_visits for r in got.collect()} == {"2023-05-01": 1, "2023-05-02": 3, "2023-06-01": 2, "2022-04-27": 1}


def test_compacted_changelog_gives_the_same_table(spark):
    from fieldsurvey.streaming.common import compact_changelog

    work = tempfile.mkdtemp(prefix="compact-")
    log = os.path.join(work, "log")
    for batch_id, rows in enumerate([[("a", 1), ("b", 2)], [("a", 3)], [("c", 4), ("a", 5)]]):
        spark.createDataFrame([(k, v, batch_id) for k, v in rows], "k string, v int, batch_id bigint").write.mode(
            "append"
        ).parquet(log)
    compacted = compact_changelog(spark, log, ["k"], ["v"], os.path.join(work, "log2"))
    assert compacted.count() == 3
    before = {r.k: r.v for r in latest_rows(spark, log, ["k"], ["v"]).collect()}
    after = {r.k: r.v for r in latest_rows(spark, os.path.join(work, "log2"), ["k"], ["v"]).collect()}
    assert before == after == {"a": 5, "b": 2, "c": 4}
