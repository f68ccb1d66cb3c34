"""Every report runs on empty tables (a new survey, or a filter that keeps nothing)."""

import inspect
import os
import tempfile

import pytest

from fieldsurvey.plans import reports
from fieldsurvey.sources import SURVEY_SCHEMAS
from fieldsurvey.sources.schemas import REPAIR_COSTS

NAMES = sorted(
    n for n, f in inspect.getmembers(reports, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == reports.__name__
)

# Reports that return one row even without input (global aggregates).
ONE_ROW = {"survey_duration", "avg_queue_time", "total_people_served", "country_population", "national_headline_figures"}


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="empty-survey-")
    for name, schema in (SURVEY_SCHEMAS | {"repair_costs": REPAIR_COSTS}).items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_report_on_empty_tables(spark, empty_folder, name):
    rows = getattr(reports, name)(spark, empty_folder).collect()
    if name in ("table_inventory", "publish_report_tables"):
        assert {r.n_rows for r in rows} == {0}
    elif name == "ingest_survey_tables":
        assert {r.rows_read for r in rows} == {0}
    elif name in ONE_ROW:
        assert len(rows) == 1
    else:
        assert rows == []
