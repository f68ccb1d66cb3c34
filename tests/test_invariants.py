"""Laws the reports must keep on the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from fieldsurvey.functions import SOURCE_TYPES, folded
from fieldsurvey.plans import reports
from fieldsurvey.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, root):
    return os.path.join(root, request.param)


def test_province_shares_sum_to_about_100(spark, folder):
    src = read_table(spark, folder, "water_source")
    if src.where(~folded("type_of_water_source").isin(SOURCE_TYPES)).count():
        pytest.skip("some source types are outside the five")
    for row in reports.province_source_share(spark, folder).collect():
        cells = [row[t] for t in SOURCE_TYPES]
        if None not in cells:
            assert 97 <= sum(cells) <= 103


def test_backlog_ids_are_1_to_n_and_pass_the_rules(spark, folder):
    backlog = reports.project_backlog(spark, folder)
    ids = sorted(r.project_id for r in backlog.select("project_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    rules = {r.rule for r in reports.project_violations(spark, folder).select("rule").distinct().collect()}
    # Addresses over 50 characters exist in the survey; every other rule holds.
    assert rules <= {"too_long"}


def test_priority_ranks_have_no_gaps(spark, folder):
    ranked = reports.source_priority(spark, folder)
    stats = ranked.groupBy("type_of_water_source").agg(
        F.count(F.lit(1)).alias("n"), F.max("priority_rank").alias("top"), F.countDistinct("priority_rank").alias("d")
    )
    for r in stats.collect():
        assert r.n == r.top == r.d


def test_counts_sum_to_table_rows(spark, folder):
    n_loc = read_table(spark, folder, "locations").count()
    for name, col in [
        ("locations_per_town", "records_per_town"),
        ("locations_per_province", "records_per_province"),
        ("locations_per_province_town", "records_per_town"),
        ("locations_per_type", "num_sources"),
    ]:
        assert getattr(reports, name)(spark, folder).agg(F.sum(col)).first()[0] == n_loc
    n_visits = read_table(spark, folder, "visits").count()
    assert reports.visits_per_employee(spark, folder).agg(F.sum("number_of_visits")).first()[0] == n_visits
    incorrect = reports.incorrect_records(spark, folder).count()
    mistakes = reports.mistakes_per_employee(spark, folder).agg(F.sum("number_of_mistakes")).first()[0]
    assert (mistakes or 0) == incorrect


def test_ingest_report_balances(spark, folder):
    for r in reports.ingest_survey_tables(spark, folder).collect():
        assert r.rows_written + r.rows_quarantined + r.duplicates_dropped == r.rows_read


def test_cascades_keep_their_laws(spark, folder):
    backlog = reports.project_backlog(spark, folder)
    src = read_table(spark, folder, "water_source")
    rekeyed = reports.cascade_source_rekey(spark, folder)
    assert rekeyed.count() == backlog.count()
    kept = reports.cascade_source_delete(spark, folder)
    deleted = src.where(F.coalesce(F.col("number_of_people_served"), F.lit(0)) == 0).select("source_id")
    assert kept.join(deleted, "source_id", "left_semi").count() == 0


def test_progress_summary_covers_the_backlog(spark, folder):
    total = reports.project_progress_summary(spark, folder).agg(F.sum("n_projects")).first()[0]
    assert total == reports.project_backlog(spark, folder).count()


def test_reports_run_on_the_clean_tables(spark, folder):
    import tempfile

    from fieldsurvey.plans import jobs

    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "run")
    report = {r.table_name: r for r in jobs.ingest_survey_tables(spark, folder, target).collect()}
    clean = os.path.join(target, "clean")
    visits = read_table(spark, clean, "visits")
    assert visits.count() == report["visits"].rows_written
    assert visits.where(F.col("time_in_queue") < 0).count() == 0
    assert visits.groupBy("record_id").count().where(F.col("count") > 1).count() == 0
    quarantined = spark.read.parquet(os.path.join(target, "quarantine", "visits.parquet"))
    assert quarantined.where(F.col("quarantine_reason").isNull()).count() == 0
    assert reports.queue_hour_weekday_pivot(spark, clean).count() > 0


def test_refresh_runs_every_step_on_stored_outputs(spark, folder):
    import tempfile

    from fieldsurvey.plans import jobs

    target = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "run")
    out = jobs.refresh_survey(spark, folder, target, "water.example.org")
    assert out.ingest_report.count() == 9
    assert out.repairs.snapshot.count() == out.repairs.repaired.count()
    assert out.staff.where(F.col("email").isNull() & F.col("employee_name").isNotNull()).count() == 0
    assert out.projects.count() == out.backlog.projects.count()
    assert {r.rule for r in out.backlog.violations.select("rule").distinct().collect()} <= {"too_long"}
    for r in out.updates.rejected.select("reject_reason").distinct().collect():
        assert r.reject_reason in {"bad_status", "unknown_source"}
