"""Plan checks: built-in expressions only, no cartesian products, filters and
column pruning reaching the Parquet scan."""

import inspect
import os

import pytest

from fieldsurvey.plans import reports

SKIP = {"ingest_survey_tables"}
NAMES = sorted(
    n for n, f in inspect.getmembers(reports, inspect.isfunction)
    if not n.startswith("_") and f.__module__ == reports.__name__ and n not in SKIP
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf_or_cartesian_product(spark, folder, name):
    plan = physical_plan(getattr(reports, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_filter_pushed_into_scan(spark, folder):
    plan = physical_plan(reports.long_queue_visits(spark, folder))
    assert "GreaterThan(time_in_queue,500)" in plan


def test_first_visit_filter_pushed_and_columns_pruned(spark, folder):
    plan = physical_plan(reports.province_source_share(spark, folder))
    assert "EqualTo(visit_count,1)" in plan
    visits_scan = [line for line in plan.splitlines() if "visits.parquet" in line]
    assert visits_scan and all("time_of_record" not in line for line in visits_scan)


def test_pivot_reads_two_columns(spark, folder):
    plan = physical_plan(reports.queue_hour_weekday_pivot(spark, folder))
    assert "ReadSchema: struct<time_of_record:timestamp_ntz,time_in_queue:int>" in plan


AGGREGATES = {"HashAggregateExec", "SortAggregateExec", "ObjectHashAggregateExec"}


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _unpartitioned_windows_over_raw_rows(node) -> list[str]:
    """Windows without partition keys whose input is not an aggregate (or a checkpointed table)."""
    found = []
    name = node.getClass().getSimpleName()
    if name == "WindowExec" and node.partitionSpec().size() == 0:
        stack, ok = _children(node), False
        while stack:
            child = stack.pop()
            kind = child.getClass().getSimpleName()
            if kind in AGGREGATES:
                ok = True
                break
            if kind in ("FileSourceScanExec", "BatchScanExec"):
                continue
            stack.extend(_children(child))
        if not ok:
            found.append(node.toString()[:120])
    for child in _children(node):
        found.extend(_unpartitioned_windows_over_raw_rows(child))
    return found


@pytest.mark.parametrize("name", [n for n in NAMES if "stream" not in n])
def test_no_unpartitioned_window_over_raw_rows(spark, folder, name):
    plan = getattr(reports, name)(spark, folder)._jdf.queryExecution().sparkPlan()
    assert _unpartitioned_windows_over_raw_rows(plan) == []
