"""Every report against SQL that states what it returns, on two data sets:
a regular one and a small one with NULLs, repeated rows and repeated keys."""

import os

import pytest

from fieldsurvey.operators import access, audit, broken_taps, cleaning, locations, planning, queues, repairs, water_sources
from fieldsurvey.plans import jobs, reports
from fieldsurvey.sources import tables
from fieldsurvey.streaming import alarms
from fieldsurvey.streaming import visits as visit_stream
from helpers import assert_same, duck

CASES = {
    "ingest_survey_tables": jobs.INGEST_REPORT_SQL,
    "preview_visits": tables.PREVIEW_VISITS_SQL,
    "table_inventory": tables.TABLE_INVENTORY_SQL,
    "false_clean_wells": cleaning.FALSE_CLEAN_WELLS_SQL,
    "mislabelled_wells": cleaning.MISLABELLED_WELLS_SQL,
    "clean_labelled_wells": cleaning.CLEAN_LABELLED_WELLS_SQL,
    "biological_watchlist": cleaning.BIOLOGICAL_WATCHLIST_SQL,
    "repair_well_pollution": cleaning.REPAIRED_WELL_POLLUTION_SQL,
    "clean_employee_records": cleaning.CLEAN_EMPLOYEE_RECORDS_SQL,
    "employee_emails": cleaning.EMPLOYEE_EMAILS_SQL,
    "phone_profile": cleaning.PHONE_PROFILE_SQL,
    "tipoff_employees": cleaning.TIPOFF_EMPLOYEES_SQL,
    "employees_per_town": cleaning.EMPLOYEES_PER_TOWN_SQL,
    "distinct_source_types": water_sources.DISTINCT_SOURCE_TYPES_SQL,
    "records_per_source": water_sources.RECORDS_PER_SOURCE_SQL,
    "total_people_served": water_sources.TOTAL_PEOPLE_SERVED_SQL,
    "sources_per_type": water_sources.SOURCES_PER_TYPE_SQL,
    "avg_people_per_type": water_sources.AVG_PEOPLE_PER_TYPE_SQL,
    "people_share_per_type": water_sources.PEOPLE_SHARE_PER_TYPE_SQL,
    "source_type_rank": water_sources.SOURCE_TYPE_RANK_SQL,
    "source_priority": water_sources.SOURCE_PRIORITY_SQL,
    "revisited_top_quality": water_sources.REVISITED_TOP_QUALITY_SQL,
    "top_quality_taps": water_sources.TOP_QUALITY_TAPS_SQL,
    "locations_per_town": locations.LOCATIONS_PER_TOWN_SQL,
    "locations_per_province": locations.LOCATIONS_PER_PROVINCE_SQL,
    "locations_per_province_town": locations.LOCATIONS_PER_PROVINCE_TOWN_SQL,
    "locations_per_type": locations.LOCATIONS_PER_TYPE_SQL,
    "location_type_share": locations.LOCATION_TYPE_SHARE_SQL,
    "long_queue_visits": queues.LONG_QUEUE_VISITS_SQL,
    "survey_duration": queues.SURVEY_DURATION_SQL,
    "avg_queue_time": queues.AVG_QUEUE_TIME_SQL,
    "queue_by_weekday": queues.QUEUE_BY_WEEKDAY_SQL,
    "queue_by_hour": queues.QUEUE_BY_HOUR_SQL,
    "queue_hour_weekday_pivot": queues.QUEUE_HOUR_WEEKDAY_PIVOT_SQL,
    "running_queue_avg": queues.RUNNING_QUEUE_AVG_SQL,
    "visit_date_labels": queues.VISIT_DATE_LABELS_SQL,
    "visits_per_weekday_ordered": queues.VISITS_PER_WEEKDAY_ORDERED_SQL,
    "visits_per_employee": queues.VISITS_PER_EMPLOYEE_SQL,
    "employee_visit_top_k": queues.EMPLOYEE_VISIT_TOP_K_SQL,
    "busiest_surveyors": queues.BUSIEST_SURVEYORS_SQL,
    "shared_tap_queue_profile": queues.SHARED_TAP_QUEUE_PROFILE_SQL,
    "incorrect_records": audit.INCORRECT_RECORDS_SQL,
    "audit_source_type_check": audit.AUDIT_SOURCE_TYPE_CHECK_SQL,
    "audit_score_pairs": audit.AUDIT_SCORE_PAIRS_SQL,
    "mistakes_per_employee": audit.MISTAKES_PER_EMPLOYEE_SQL,
    "suspect_list": audit.SUSPECT_LIST_SQL,
    "suspect_statements": audit.SUSPECT_STATEMENTS_SQL,
    "audit_suspect_evidence": audit.AUDIT_SUSPECT_EVIDENCE_SQL,
    "audit_type_mismatch": audit.AUDIT_TYPE_MISMATCH_SQL,
    "audit_score_gap_histogram": audit.AUDIT_SCORE_GAP_HISTOGRAM_SQL,
    "employee_accuracy_scorecard": audit.EMPLOYEE_ACCURACY_SCORECARD_SQL,
    "country_population": access.COUNTRY_POPULATION_SQL,
    "access_change": access.ACCESS_CHANGE_SQL,
    "country_access_rank": access.COUNTRY_ACCESS_RANK_SQL,
    "access_trend_slope": access.ACCESS_TREND_SLOPE_SQL,
    "combined_analysis": planning.COMBINED_ANALYSIS_SQL,
    "province_source_share": planning.PROVINCE_SOURCE_SHARE_SQL,
    "town_source_share": planning.TOWN_SOURCE_SHARE_SQL,
    "broken_tap_share": planning.BROKEN_TAP_SHARE_SQL,
    "source_site_details": planning.SOURCE_SITE_DETAILS_SQL,
    "improvement_plan": repairs.IMPROVEMENT_PLAN_SQL,
    "project_backlog": repairs.PROJECT_BACKLOG_SQL,
    "project_violations": repairs.PROJECT_VIOLATIONS_SQL,
    "cascade_source_delete": repairs.CASCADE_SOURCE_DELETE_SQL,
    "cascade_source_rekey": repairs.CASCADE_SOURCE_REKEY_SQL,
    "repair_demand_by_town": repairs.REPAIR_DEMAND_BY_TOWN_SQL,
    "apply_project_updates": repairs.APPLY_PROJECT_UPDATES_SQL,
    "project_progress_summary": repairs.PROJECT_PROGRESS_SUMMARY_SQL,
    "contaminated_wells_by_town": planning.CONTAMINATED_WELLS_BY_TOWN_SQL,
    "long_queue_share_by_town": planning.LONG_QUEUE_SHARE_BY_TOWN_SQL,
    "province_access_summary": planning.PROVINCE_ACCESS_SUMMARY_SQL,
    "visits_stream_ingest": visit_stream.DISTINCT_VISITS_SQL,
    "queue_by_hour_stream": visit_stream.HOURLY_QUEUE_TABLE_SQL,
    "daily_queue_stream": visit_stream.DAILY_QUEUE_TABLE_SQL,
    "surveyor_daily_activity_stream": visit_stream.SURVEYOR_DAILY_TABLE_SQL,
    "scores_stream_enrich": visit_stream.ENRICHED_SCORES_SQL,
    "project_updates_stream": repairs.APPLY_PROJECT_UPDATES_SQL,
    "river_reliance_by_province": planning.RIVER_RELIANCE_BY_PROVINCE_SQL,
    "shared_tap_crowding_by_town": planning.SHARED_TAP_CROWDING_BY_TOWN_SQL,
    "tanker_schedule_by_town": queues.TANKER_SCHEDULE_BY_TOWN_SQL,
    "surveyor_revisit_drift": audit.SURVEYOR_REVISIT_DRIFT_SQL,
    "clean_place_names": locations.CLEAN_PLACE_NAMES_SQL,
    "crew_work_list": repairs.CREW_WORK_LIST_SQL,
    "extend_project_backlog": repairs.EXTEND_PROJECT_BACKLOG_SQL,
    "national_headline_figures": planning.NATIONAL_HEADLINE_FIGURES_SQL,
    "fund_repairs_within_budget": repairs.FUND_REPAIRS_SQL,
    "queue_alarms_stream": alarms.QUEUE_ALARMS_SQL,
    "backlog_after_audit": repairs.BACKLOG_AFTER_AUDIT_SQL,
    "repair_duration_by_work": repairs.REPAIR_DURATION_BY_WORK_SQL,
    "broken_tap_clusters": broken_taps.BROKEN_TAP_CLUSTERS_SQL,
    "project_status_history": repairs.PROJECT_STATUS_HISTORY_SQL,
    "province_repair_cost": repairs.PROVINCE_REPAIR_COST_SQL,
    "publish_report_tables": jobs.PUBLISHED_TABLES_SQL,
}

DATA_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def data(request, root):
    folder = os.path.join(root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} data")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data, name):
    folder, con = data
    df = getattr(reports, name)(spark, folder)
    assert_same(df, con, CASES[name])
