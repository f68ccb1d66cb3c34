"""Queue alarms, queues around repairs, repairs within a budget and the
significance of mistakes, on small made-up tables."""

import itertools
import os
import random
import tempfile
from datetime import datetime, timedelta
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from fieldsurvey.operators import audit, repairs
from fieldsurvey.plans import reports
from fieldsurvey.sources import read_table
from fieldsurvey.sources import schemas as S
from fieldsurvey.streaming import alarms
from fieldsurvey.streaming.common import latest_rows, read_stream, run, start_changelog
from helpers import rows_of


def plain_alarms(visits):
    """All alarms of (record, source, time, queue) rows, one visit after the other."""
    found = []
    for source, own in itertools.groupby(sorted((v for v in visits if v[3] is not None and v[3] >= 0), key=lambda v: (v[1], v[2], v[0])), key=lambda v: v[1]):
        row = []
        for visit in [*own, None]:
            if visit and visit[3] >= 30:
                row.append(visit)
                continue
            if len(row) >= 3:
                found.append((row[2][0], source, row[2][2], visit and visit[2], len(row), max(v[3] for v in row)))
            row = []
    return sorted(found)


def test_alarms_follow_late_visits_and_survive_a_stop(spark):
    draw = random.Random(1)
    start = datetime(2022, 1, 1)
    # Few times, so that some are equal; rows of long queues run over months, and one source has most visits.
    visits = [
        (i, draw.choice("aaab"), start + timedelta(days=draw.randrange(400), microseconds=draw.randrange(2)), draw.choice([None, -1, 0, 29, 30, 31, 90, 90, 90, 90, 200]))
        for i in range(400)
    ]
    assert len(plain_alarms(visits)) > 20
    work = tempfile.mkdtemp(prefix="alarms-")
    landing, log = os.path.join(work, "landing"), os.path.join(work, "log")

    def arrive(part):
        rows = [(i, "site", source, at, 1, queue, 1) for i, source, at, queue in visits[part::4]]
        spark.createDataFrame(rows, S.VISITS).coalesce(1).write.parquet(os.path.join(landing, str(part)))

    def table():
        stream = read_stream(spark, landing + "/*", S.VISITS, max_files_per_trigger=1)
        run(start_changelog(alarms.long_queue_updates(stream), log, os.path.join(work, "checkpoint")))
        return sorted(map(tuple, alarms.alarm_table(latest_rows(spark, log, ["source_id", "month"], alarms.MONTH_VALUES)).collect()))

    arrive(0), arrive(1)
    assert table() == plain_alarms(visits[0::4] + visits[1::4])
    arrive(2), arrive(3)  # earlier and later visits between those already counted
    assert table() == plain_alarms(visits)


def test_keeping_alarms_calls_no_python_for_each_source(spark, tmp_path):
    updates = alarms.long_queue_updates(read_stream(spark, str(tmp_path), S.VISITS))
    plan = updates._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_reopened_repairs_count_as_neither_before_nor_after(spark):
    day = lambda n: datetime(2022, 1, 1) + timedelta(days=n)
    periods = [("a", "Backlog", 0, 10), ("a", "Complete", 10, 20), ("a", "In progress", 20, 500), ("a", "Complete", 500, None), ("b", "Complete", 5, None), ("c", "Backlog", 0, None)]
    history = spark.createDataFrame([(s, k, day(x), None if y is None else day(y)) for s, k, x, y in periods], "source_id string, source_status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    seen = [("a", -300, 60), ("a", 9, 0), ("a", 10, 7), ("a", 20, 99), ("a", 499, 99), ("a", 500, 8), ("a", 900, 9), ("a", 901, None), ("a", 902, -5), ("c", 1, 1)]
    rows = [(i, "site", s, day(n), 1, q, 1) for i, (s, n, q) in enumerate(seen)]
    found = repairs.queues_around_repairs(spark.createDataFrame([*rows, rows[0]], S.VISITS), history)
    assert sorted(map(tuple, found.collect())) == [("a", day(10), 2, 3, 30.0, 8.0, -22.0), ("b", day(5), 0, 0, None, None, None)]


@pytest.fixture(scope="module")
def open_repairs(spark):
    draw = random.Random(2)
    kinds = ["Drill well", "Install 2 taps nearby", "Install 7 taps nearby", "Unpriced", "Free"]
    rows = [(i, "p", f"s{i}", "t", draw.choice(kinds), "Backlog", draw.choice([0, 3, 50, 51, 2_000])) for i in range(1, 300)]
    costs = [("Drill well", 700), ("Install taps nearby", 50), ("Unpriced", None), ("Free", 0)]
    schema = "project_id long, province string, source_id string, town string, improvement string, source_status string, people_served long"
    return spark.createDataFrame(rows, schema), spark.createDataFrame(costs, "work string, unit_cost int")


def test_a_larger_budget_only_adds_repairs_at_the_end(open_repairs):
    price = {"Drill well": 700, "Install 2 taps nearby": 100, "Install 7 taps nearby": 350, "Free": 0}
    priced = [(r["project_id"], r["people_served"], price[r["improvement"]]) for r in open_repairs[0].collect() if r["improvement"] in price]
    priced.sort(key=lambda r: (-Fraction(r[1], r[2]) if r[2] else float("-inf"), r[0]))
    for budget in (0, 99, 5_000, 20_000, 10**9):
        funded = sorted(repairs.fund_repairs(*open_repairs, budget).collect(), key=lambda r: r["position"])
        totals = list(itertools.accumulate(cost for _, _, cost in priced))
        assert [(r["project_id"], r["cost_so_far"]) for r in funded] == [(p[0], total) for p, total in zip(priced, totals) if total <= budget]
        assert [r["position"] for r in funded] == list(range(1, len(funded) + 1))


def test_nothing_to_fund(open_repairs):
    assert repairs.fund_repairs(open_repairs[0].where("false"), open_repairs[1]).count() == 0


def test_chances_equal_exact_sums(spark):
    rates = [Fraction(1, 50), Fraction(1, 3), Fraction(9, 10)]
    cases = [(k, n, rate) for rate in rates for n in (1, 7, 40, 300) for k in {0, 1, n // 3, n // 2, n - 1, n}]
    rows = spark.createDataFrame([(k, n, float(rate)) for k, n, rate in cases], "k long, n long, rate double").coalesce(1)
    found = rows.select(audit.chance_of_at_least(F.col("k"), F.col("n"), F.col("rate")).alias("p")).collect()
    for (k, n, rate), row in zip(cases, found):
        exact = float(sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k, n + 1)))
        assert row["p"] == pytest.approx(0 if exact < 1e-12 else exact, abs=1e-11), (k, n, rate)


def test_honest_staff_are_rarely_flagged_and_careless_ones_are(spark):
    # Made-up audit: 40 staff of 200 visits each, of whom two err five times as often.
    draw = random.Random(3)
    visits, scores, sites = [], [], []
    for i in range(8_000):
        surveyor = i % 40
        visits.append((i, f"l{i}", "s", datetime(2022, 1, 1), 1, 0, surveyor))
        scores.append((i, 5 if draw.random() > (0.25 if surveyor < 2 else 0.05) else 6, 1))
        sites.append((f"l{i}", "well", 5, None))
    staff = [(i, f"name {i}", None, None, "Field Surveyor", "t") for i in range(41)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((sites, S.AUDITOR_REPORT), (visits, S.VISITS), (scores, S.WATER_QUALITY), (staff, S.EMPLOYEE))]
    found = {r["assigned_employee_id"]: r for r in audit.surveyor_mistake_significance(*tables).collect()}
    assert {i for i, r in found.items() if r["flagged"]} == {0, 1}
    assert found[40]["n_audited"] == 0 and found[40]["p_value"] is None and not found[40]["flagged"]
    doubled = [t.unionByName(t) for t in tables]
    assert rows_of(audit.surveyor_mistake_significance(*doubled)) == rows_of(audit.surveyor_mistake_significance(*tables))


def test_visits_without_a_time_still_get_their_projects(spark, root, tmp_path):
    folder = os.path.join(root, "sf0.001")
    for name in ("water_source", "locations", "well_pollution"):
        read_table(spark, folder, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    untimed = F.when(F.col("record_id") % 10 != 0, F.col("time_of_record"))
    read_table(spark, folder, "visits").withColumn("time_of_record", untimed).write.parquet(str(tmp_path / "visits.parquet"))
    grown, whole = (report(spark, str(tmp_path)).drop("project_id") for report in (reports.extend_project_backlog, reports.project_backlog))
    assert rows_of(grown) == rows_of(whole)
