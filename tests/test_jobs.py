"""Jobs that write: new locations only, diagnostics taken before repairs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldsurvey.operators import cleaning
from fieldsurvey.plans import jobs
from fieldsurvey.sources import read_table


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "odd")


def test_repair_job_reports_before_repairing(spark, folder):
    raw = read_table(spark, folder, "well_pollution")
    out = jobs.repair_well_pollution_job(raw, os.path.join(tempfile.mkdtemp(prefix="repair-"), "run"))
    assert out.false_clean.count() == cleaning.false_clean_wells(raw).count() > 0
    assert out.mislabelled.count() == cleaning.mislabelled_wells(raw).count()
    assert cleaning.false_clean_wells(out.repaired).count() == 0
    assert sorted(out.snapshot.collect(), key=str) == sorted(out.repaired.collect(), key=str)


def test_jobs_never_overwrite(spark, folder):
    target = os.path.join(tempfile.mkdtemp(prefix="staff-"), "employee.parquet")
    emp = read_table(spark, folder, "employee")
    first = jobs.clean_employee_records_job(emp, "water.example.org", target)
    assert first.count() == emp.count()
    with pytest.raises(Exception):
        jobs.clean_employee_records_job(emp, "water.example.org", target)
    assert jobs.write_table(emp.limit(0), target + "-empty").count() == 0


def test_backlog_job_checks_the_written_table(spark, folder):
    t = {n: read_table(spark, folder, n) for n in ("visits", "water_source", "locations", "well_pollution")}
    out = jobs.project_backlog_job(
        t["visits"], t["water_source"], t["locations"], cleaning.repair_well_pollution(t["well_pollution"]),
        os.path.join(tempfile.mkdtemp(prefix="backlog-"), "run"),
    )
    assert out.projects.where(F.col("source_status") != "Backlog").count() == 0
    assert out.projects.select("project_id").distinct().count() == out.projects.count()
