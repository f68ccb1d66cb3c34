"""Hand-written rows for the edge cases that the stored tables may not reach:
NULLs, ties, boundaries and empty groups.

All names, phone numbers, addresses and resident statements below are made
up for the tests.
"""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldsurvey.functions import sequential_number
from fieldsurvey.operators import access, audit, cleaning, locations, planning, queues, repairs, water_sources
from fieldsurvey.sources import schemas as S

TS = dt.datetime


def visits_df(spark, rows):
    """rows: (record_id, location_id, source_id, time, visit_count, queue, employee)."""
    return spark.createDataFrame(rows, S.VISITS)


def poll_df(spark, rows):
    return spark.createDataFrame(rows, S.WELL_POLLUTION)


def test_long_queue_boundary(spark):
    v = visits_df(spark, [(1, "L", "S", TS(2022, 1, 3, 8), 1, q, 1) for q in (500, 501, None)])
    assert [r.time_in_queue for r in queues.long_queue_visits(v).collect()] == [501]


def test_mislabelled_needs_text_after_clean(spark):
    p = poll_df(spark, [("a", "Clean", 0.0, "Clean"), ("b", "Clean x", 0.0, "Clean")])
    assert [r.source_id for r in cleaning.mislabelled_wells(p).collect()] == ["b"]


def test_result_repair_boundaries(spark):
    p = poll_df(spark, [("a", "Clean", 0.01, "Clean"), ("b", "Clean", 0.011, "clean"), ("c", "Clean", None, "Clean")])
    fixed = {r.source_id: r.results for r in cleaning.fix_pollution_results(p).collect()}
    assert fixed == {"a": "Clean", "b": "Contaminated: Biological", "c": "Clean"}


def test_repair_is_idempotent_and_leaves_no_false_clean(spark):
    p = poll_df(
        spark,
        [
            ("a", "CLEAN Bacteria: E. coli", 0.5, "Clean"),
            ("b", "Clean Bacteria: Giardia Lamblia", 0.0, "Clean"),
            ("c", "Clean", 2.0, "CLEAN"),
            ("d", None, None, None),
        ],
    )
    once = cleaning.repair_well_pollution(p)
    twice = cleaning.repair_well_pollution(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert cleaning.false_clean_wells(once).count() == 0
    assert {r.source_id: r.description for r in once.collect()}["a"] == "Bacteria: E. coli"


def test_tipoff_matches_surname_initial(spark):
    emp = spark.createDataFrame(
        [
            (1, "Sara Otto", "+99986000000", None, "Field Surveyor", "T"),
            (2, "Joe Moyo", "+99986000001", None, "field surveyor", "T"),
            (3, "Ann Ámadi", "+99911000000", None, "Field Surveyor", "T"),
        ],
        S.EMPLOYEE,
    )
    assert [r.employee_name for r in cleaning.tipoff_employees(emp).collect()] == ["Joe Moyo"]
    loose = {r.employee_name for r in cleaning.tipoff_employees(emp, literal=True).collect()}
    assert loose == {"Sara Otto", "Joe Moyo", "Ann Ámadi"}


def test_emails_from_names(spark):
    emp = spark.createDataFrame(
        [(1, "Ana De Wet", " +9991 ", "old@x", "Field Surveyor", "T"), (2, None, "\t+9992 ", None, "Engineer", "T")],
        S.EMPLOYEE,
    )
    rows = {r.assigned_employee_id: r for r in cleaning.employee_emails(emp, "w.example.org").collect()}
    assert rows[1].new_email == "ana.de.wet@w.example.org"
    assert rows[2].new_email is None
    cleaned = cleaning.clean_employee_records(emp, "w.example.org")
    again = cleaning.clean_employee_records(cleaned, "w.example.org")
    assert sorted(cleaned.collect()) == sorted(again.collect())
    phones = {r.assigned_employee_id: r.phone_number for r in cleaned.collect()}
    assert phones == {1: "+9991", 2: "\t+9992"}


def test_survey_duration_ignores_time_of_day(spark):
    v = visits_df(spark, [(1, "L", "S", TS(2024, 1, 5, 23, 59), 1, 0, 1), (2, "L", "S", TS(2024, 1, 6, 7, 45), 2, 0, 1)])
    assert queues.survey_duration(v).first().survey_duration_in_days == 1


def test_avg_queue_skips_zero_and_null(spark):
    v = visits_df(spark, [(i, "L", "S", TS(2024, 1, 5, 8), 1, q, 1) for i, q in enumerate([0, 10, 20, None])])
    assert queues.avg_queue_time(v).first().average_queue_time == 15.0


def test_weekday_rounding_half_up(spark):
    # 2024-01-01 is a Monday.
    v = visits_df(spark, [(1, "L", "S", TS(2024, 1, 1, 8), 1, 2, 1), (2, "L", "S", TS(2024, 1, 1, 9), 1, 3, 1)])
    assert queues.queue_by_weekday(v).first().asDict() == {"day_of_week": "Monday", "avg_queue_time": 3}


def test_all_zero_hour_kept_in_report_dropped_in_pivot(spark):
    v = visits_df(spark, [(1, "L", "S", TS(2024, 1, 1, 6), 1, 0, 1), (2, "L", "S", TS(2024, 1, 1, 7), 1, 5, 1)])
    by_hour = {r.hour_of_day: r.avg_queue_time for r in queues.queue_by_hour(v).collect()}
    assert by_hour == {"06:00": None, "07:00": 5}
    pivot = queues.queue_hour_weekday_pivot(v).collect()
    assert [r.hour_of_day for r in pivot] == ["07:00"] and pivot[0].Monday == 5 and pivot[0].Sunday is None


def test_hour_label_ignores_session_time_zone(spark):
    v = visits_df(spark, [(1, "L", "S", TS(2024, 3, 10, 2, 30), 1, 5, 1)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert queues.queue_by_hour(v).first().hour_of_day == "02:00"
        assert queues.visit_date_labels(v).first().date_label == "10 March 2024"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rank_ties_leave_gap(spark):
    src = spark.createDataFrame([("a", "x", 9), ("b", "y", 9), ("c", "z", 4), ("d", "w", None)], S.WATER_SOURCE)
    ranks = {r.type_of_water_source: r.rank_by_population for r in water_sources.source_type_rank(src).collect()}
    assert ranks == {"x": 1, "y": 1, "z": 3, "w": 4}


def test_access_change(spark):
    gwa = spark.createDataFrame([("C", 2015, 1.0, 50.0), ("C", 2020, 1.0, 60.0)], S.GLOBAL_WATER_ACCESS)
    assert [r.arc for r in access.access_change(gwa).orderBy("year").collect()] == [None, 10.0]


def test_running_queue_average_includes_ties(spark):
    rows = [(1, "L", "S", TS(2024, 1, 1), 1, 100, 1), (2, "L", "S", TS(2024, 1, 2), 2, 2, 1),
            (3, "L", "S", TS(2024, 1, 3), 2, 4, 1), (4, "L", "S", TS(2024, 1, 4), 3, 9, 1)]
    out = queues.running_queue_avg(visits_df(spark, rows)).orderBy("record_id").collect()
    assert [r.total_avg_queue_time for r in out] == [3.0, 3.0, 5.0]


def _audit_inputs(spark):
    audit_rows = [("L1", "well", 5, "Saw CASH change hands"), ("L2", "well", None, "x"), ("L3", "well", 4, None)]
    a = spark.createDataFrame(audit_rows, S.AUDITOR_REPORT)
    v = visits_df(
        spark,
        [
            (11, "L1", "S1", TS(2024, 1, 1), 1, 0, 7),
            (21, "L2", "S2", TS(2024, 1, 1), 1, 0, 7),
            (31, "L3", "S3", TS(2024, 1, 1), 1, 0, 8),
            (32, "L3", "S3", TS(2024, 1, 2), 2, 0, 8),
        ],
    )
    q = spark.createDataFrame([(11, 3, 1), (21, 3, 1), (31, 4, 1), (32, 9, 2)], S.WATER_QUALITY)
    e = spark.createDataFrame(
        [(7, "Amy Bello", None, None, "Field Surveyor", "T"), (8, "Ben Zulu", None, None, "Field Surveyor", "T")],
        S.EMPLOYEE,
    )
    return a, v, q, e


def test_incorrect_records_skip_null_scores_and_revisits(spark):
    a, v, q, e = _audit_inputs(spark)
    rows = audit.incorrect_records(a, v, q, e).collect()
    assert [(r.location_id, r.record_id) for r in rows] == [("L1", 11)]
    pairs = audit.audit_score_pairs(a, v, q, e)
    assert pairs.count() == 4


def test_suspects_strictly_above_mean(spark):
    m = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "employee_name string, number_of_mistakes bigint")
    assert [r.employee_name for r in audit.suspect_list(m).collect()] == ["c"]
    same = spark.createDataFrame([("a", 2), ("b", 2)], "employee_name string, number_of_mistakes bigint")
    assert audit.suspect_list(same).count() == 0


def test_combined_keeps_sources_without_test(spark):
    v = visits_df(spark, [(1, "L", "S", TS(2024, 1, 1), 1, 5, 1)])
    loc = spark.createDataFrame([("L", "1 Road", "T", "P", "Rural")], S.LOCATIONS)
    src = spark.createDataFrame([("S", "river", 10)], S.WATER_SOURCE)
    p = poll_df(spark, [])
    rows = planning.combined_analysis(v, p, loc, src).collect()
    assert len(rows) == 1 and rows[0].results is None


def test_share_zero_when_type_missing_and_null_when_no_taps(spark):
    combined = spark.createDataFrame(
        [("well", "T", "P", "Rural", 10, 0, None), (" Shared_Tap ", "T", "P", "Rural", 30, 0, None)],
        "source_type string, town_name string, province_name string, location_type string, "
        "number_of_people_served int, time_in_queue int, results string",
    )
    row = planning.province_source_share(combined).first()
    assert (row.river, row.shared_tap, row.well) == (0, 75, 25)
    town = planning.town_source_share(combined)
    assert planning.broken_tap_share(town).first().pct_broken_taps is None


def test_improvement_taps_boundaries(spark):
    df = spark.createDataFrame([("shared_tap", None, q) for q in (29, 30, 65)], "t string, r string, q int")
    got = [r[0] for r in df.select(repairs.improvement_rule(F.col("t"), F.col("r"), F.col("q"))).collect()]
    assert got == [None, "Install 1 taps nearby", "Install 2 taps nearby"]


def test_violations_null_status_passes(spark):
    projects = spark.createDataFrame(
        [
            (1, "S1", "a", "t", "p", "well", "x", "Done", None, None),
            (2, "S1", "a", "t", "p", "well", "x", None, None, None),
            (2, "S9", "a" * 60, "t", "p", "well", "x", "Backlog", None, None),
            (None, None, "a", "t", "p", "well", "x", "Backlog", None, None),
        ],
        S.PROJECT_PROGRESS,
    )
    src = spark.createDataFrame([("S1", "well", 1)], S.WATER_SOURCE)
    got = {(r.project_id, r.rule) for r in repairs.project_violations(projects, src).collect()}
    assert got == {
        (1, "bad_status"), (2, "duplicate_id"), (2, "unknown_source"), (2, "too_long"),
        (None, "null_id"), (None, "null_source"),
    }


def test_latest_update_ignores_arrival_order(spark):
    src = spark.createDataFrame([("S1", "well", 1), ("S2", "river", 1)], S.WATER_SOURCE)
    t = TS(2023, 7, 1)
    rows = [
        (1, "S1", "Drill well", "Backlog", None, None, t),
        (2, "S1", "Drill well", " in progress", None, "c", t + dt.timedelta(days=2)),
        (3, "S1", "Drill well", "Complete", dt.date(2023, 7, 2), None, t + dt.timedelta(days=1)),
        (4, "S1", "Drill well", "Backlog", None, None, t),
        (5, "S2", "Drill well", "Done", None, None, t),
        (6, "S3", "Drill well", "Backlog", None, None, t),
    ]
    u = spark.createDataFrame(rows, S.PROJECT_UPDATES)
    out = repairs.apply_project_updates(u, src).collect()
    assert len(out) == 1
    assert (out[0].source_id, out[0].source_status, out[0].n_updates) == ("S1", "In progress", 3)
    reversed_out = repairs.apply_project_updates(spark.createDataFrame(rows[::-1], S.PROJECT_UPDATES), src)
    assert reversed_out.collect() == out
    reasons = {r.update_id: r.reject_reason for r in repairs.classify_updates(u, src).collect()}
    assert reasons[5] == "bad_status" and reasons[6] == "unknown_source" and reasons[1] is None


def test_sequential_number_matches_row_number(spark):
    rows = [("t%d" % (i % 3), i % 7 if i % 11 else None, "id%03d" % (i % 40)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int, id string")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc_nulls_first()]
    ours = sequential_number(df, order, ["k"], name="n", num_ranges=5)
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    def key(r):
        return (r.k, r.n)

    assert sorted(ours.collect(), key=key) == sorted(ref.select(*ours.columns).collect(), key=key)
    whole = sequential_number(df, order, name="n", start=10, num_ranges=4)
    assert sorted(r.n for r in whole.collect()) == list(range(10, 310))


def test_location_share_sums_to_100(spark):
    loc = spark.createDataFrame(
        [("a", None, None, None, "Rural"), ("b", None, None, None, "rural"), ("c", None, None, None, None)],
        S.LOCATIONS,
    )
    assert abs(sum(r.pct for r in locations.location_type_share(loc).collect()) - 100) < 1e-9


def test_top_k_by_id_or_by_visits(spark):
    rows = [(i, "L", "S", TS(2024, 1, 1), 1, 0, e) for i, e in enumerate([None, 5, 5, 5, 2, 9, 9])]
    v = visits_df(spark, rows)
    assert [r.assigned_employee_id for r in queues.employee_visit_top_k(v, 3).collect()] == [None, 2, 5]
    assert [r.assigned_employee_id for r in queues.employee_visit_top_k(v, 2, by="visits").collect()] == [5, 9]


def test_order_by_list_puts_unlisted_first(spark):
    df = spark.createDataFrame([("b",), ("x",), ("a",), (None,)], "c string")
    out = queues.order_by_list(df, "c", ["a", "b"]).collect()
    assert [r.sort_position for r in out] == [0, 0, 1, 2]
    assert [r.c for r in out][2:] == ["a", "b"]


def test_busiest_surveyors_keep_boundary_ties(spark):
    rows = [(i, "L", "S", TS(2024, 1, 1), 1, 0, e) for i, e in enumerate([1, 1, 1, 2, 2, 3, 3, 4, None, None, None, None])]
    emp = spark.createDataFrame([(1, "A B", None, None, "Field Surveyor", "T")], S.EMPLOYEE)
    got = {(r.assigned_employee_id, r.employee_name, r.visit_rank) for r in queues.busiest_surveyors(visits_df(spark, rows), emp, 2).collect()}
    assert got == {(1, "A B", 1), (2, None, 2), (3, None, 2)}


def test_trend_slope_matches_least_squares(spark):
    import numpy as np

    pts = [(2000, 1.0), (2001, 3.0), (2003, 7.5), (2010, 20.25)]
    gwa = spark.createDataFrame(
        [("C", y, 1.0, w) for y, w in pts] + [("C", 2000, 1.0, 1.0), ("D", 2005, 1.0, 4.0), ("E", 2006, 1.0, None)],
        S.GLOBAL_WATER_ACCESS,
    )
    got = {r.name: (r.n_years, r.slope) for r in access.access_trend_slope(gwa).collect()}
    want = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)[0]
    assert got["C"][0] == 4 and abs(got["C"][1] - want) < 1e-9
    assert got["D"] == (1, None)
    assert "E" not in got


def test_revisit_drift_counts_each_record_once(spark):
    v = visits_df(
        spark,
        [
            (1, "L", "S", TS(2024, 1, 1), 1, 0, 7),
            (2, "L", "S", TS(2024, 1, 2), 2, 0, 7),
            (2, "L", "S", TS(2024, 1, 2), 2, 0, 7),
            (3, "L", "S", TS(2024, 1, 3), 3, 0, 8),
            (4, "L", "S2", TS(2024, 1, 3), 2, 0, 8),
            (5, "L", "S", TS(2024, 1, 4), 4, 0, None),
        ],
    )
    q = spark.createDataFrame([(1, 5, 1), (2, 5, 2), (2, 5, 2), (3, 9, 3), (4, 9, 2), (5, 1, 4)], S.WATER_QUALITY)
    got = {r.assigned_employee_id: (r.n_revisits, r.n_changed, r.pct_changed) for r in audit.surveyor_revisit_drift(v, q).collect()}
    assert got == {7: (1, 0, 0.0), 8: (1, 1, 100.0)}
