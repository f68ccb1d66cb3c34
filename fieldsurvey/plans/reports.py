"""Every report of the library as a function of (spark, data folder).

Each function reads the survey tables it needs from ``<folder>/<table>.parquet``
with their declared schemas, runs one analysis and returns its DataFrame.
Reports that write tables put them in a new folder under the session's
shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldsurvey.operators import (
    access,
    approx,
    audit,
    broken_taps,
    cleaning,
    contamination,
    locations,
    planning,
    queues,
    repairs,
    statements,
    water_sources,
)
from fieldsurvey.plans import jobs
from fieldsurvey.session import join_path, materialize, new_work_folder
from fieldsurvey.sources import SURVEY_SCHEMAS, named_view, preview_rows, read_table, scan_table, stored_rows, table_path
from fieldsurvey.sources import table_inventory as inventory
from fieldsurvey.sources.schemas import PROJECT_PROGRESS, PROJECT_UPDATES, REPAIR_COSTS, VISITS, WATER_QUALITY
from fieldsurvey.streaming import alarms
from fieldsurvey.streaming import updates as update_stream
from fieldsurvey.streaming import visits as visit_stream
from fieldsurvey.streaming.common import latest_rows, read_stream, run, start_append, start_changelog, table_glob

# Mail domain of the staff addresses.
EMAIL_DOMAIN = "water.example.org"
# The surveyed country in the country table.
SURVEYED_COUNTRY = "Tandoria"


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# Tables and previews


def ingest_survey_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine raw tables with declared schemas, drop exact repeats, quarantine rows that break references or value ranges, write clean tables and report the counts."""
    return jobs.ingest_survey_tables(spark, folder, new_work_folder(spark, "ingest"))


def preview_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten visits in record_id order, to inspect the table."""
    (visits,) = _t(spark, folder, "visits")
    return preview_rows(visits, "record_id", 10)


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Row and stored column count of each survey table."""
    return inventory({n: scan_table(spark, table_path(folder, n)) for n in SURVEY_SCHEMAS})


# Well tests and staff records


def false_clean_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Well tests labelled clean although the reading is above the limit and the description starts with Clean."""
    return cleaning.false_clean_wells(*_t(spark, folder, "well_pollution"))


def mislabelled_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Well tests whose description wrongly starts with Clean plus more text, or whose clean result contradicts the reading."""
    return cleaning.mislabelled_wells(*_t(spark, folder, "well_pollution"))


def clean_labelled_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Well tests described as Clean plus more text, or labelled clean with a reading below the limit."""
    return cleaning.clean_labelled_wells(*_t(spark, folder, "well_pollution"))


def biological_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Well tests to watch for biological risk: listed findings, or clean labels above the limit."""
    return cleaning.biological_watchlist(*_t(spark, folder, "well_pollution"))


def repair_well_pollution(spark: SparkSession, folder: str) -> DataFrame:
    """Report, repair and snapshot the well tests; returns the repaired table."""
    out = jobs.repair_well_pollution_job(
        *_t(spark, folder, "well_pollution"), new_work_folder(spark, "repair_well_pollution")
    )
    return out.repaired


def clean_employee_records(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill staff emails, trim phone numbers and write the cleaned staff table."""
    target = join_path(new_work_folder(spark, "clean_employee_records"), "employee")
    return jobs.clean_employee_records_job(*_t(spark, folder, "employee"), EMAIL_DOMAIN, target)


def employee_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Each staff member's email address derived from the name, step by step."""
    return cleaning.employee_emails(*_t(spark, folder, "employee"), EMAIL_DOMAIN)


def phone_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone number with its byte length and trimmed form, to find stray spaces."""
    return cleaning.phone_profile(*_t(spark, folder, "employee"))


def tipoff_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Field surveyors matching the tip-off: phone with 86 or 11, surname starting with A or M."""
    return cleaning.tipoff_employees(*_t(spark, folder, "employee"))


# Sources and sites


def distinct_source_types(spark: SparkSession, folder: str) -> DataFrame:
    """Source type values as stored, to spot spelling variants."""
    return water_sources.distinct_source_types(*_t(spark, folder, "water_source"))


def records_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source id, largest first, to find sources stored more than once."""
    return water_sources.records_per_source(*_t(spark, folder, "water_source"))


def total_people_served(spark: SparkSession, folder: str) -> DataFrame:
    """People served over all stored source rows."""
    return water_sources.total_people_served(*_t(spark, folder, "water_source"))


def sources_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Stored source rows per type value."""
    return water_sources.sources_per_type(*_t(spark, folder, "water_source"))


def avg_people_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean people served per source, by type."""
    return water_sources.avg_people_per_type(*_t(spark, folder, "water_source"))


def people_share_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """People served per type and their whole-number share of the population."""
    return water_sources.people_share_per_type(*_t(spark, folder, "water_source"))


def source_type_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Source types ranked by the people they serve."""
    return water_sources.source_type_rank(*_t(spark, folder, "water_source"))


def source_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Sources numbered within their type by people served, to pick which to fix first."""
    return water_sources.source_priority(*_t(spark, folder, "water_source"))


def revisited_top_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Top quality scores given on a second or later visit."""
    return water_sources.revisited_top_quality(*_t(spark, folder, "water_quality"))


def top_quality_taps(spark: SparkSession, folder: str) -> DataFrame:
    """Home-tap sources that received a top score, one row per such visit."""
    return water_sources.top_quality_taps(*_t(spark, folder, "visits", "water_quality", "water_source"))


def locations_per_town(spark: SparkSession, folder: str) -> DataFrame:
    """Site rows per town name."""
    return locations.locations_per_town(*_t(spark, folder, "locations"))


def locations_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """Site rows per province."""
    return locations.locations_per_province(*_t(spark, folder, "locations"))


def locations_per_province_town(spark: SparkSession, folder: str) -> DataFrame:
    """Site rows per province and town."""
    return locations.locations_per_province_town(*_t(spark, folder, "locations"))


def locations_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Site rows per location type."""
    return locations.locations_per_type(*_t(spark, folder, "locations"))


def location_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each location type's share of all site rows."""
    return locations.location_type_share(*_t(spark, folder, "locations"))


def employees_per_town(spark: SparkSession, folder: str) -> DataFrame:
    """Staff per home town."""
    return cleaning.employees_per_town(*_t(spark, folder, "employee"))


# Queues and visits


def long_queue_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose queue was longer than 500 minutes."""
    return queues.long_queue_visits(*_t(spark, folder, "visits"))


def survey_duration(spark: SparkSession, folder: str) -> DataFrame:
    """First and last visit times and the survey's length in days."""
    return queues.survey_duration(*_t(spark, folder, "visits"))


def avg_queue_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean queue minutes over visits that had a queue."""
    return queues.avg_queue_time(*_t(spark, folder, "visits"))


def queue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean queue per weekday, Monday first."""
    return queues.queue_by_weekday(*_t(spark, folder, "visits"))


def queue_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean queue per hour of day."""
    return queues.queue_by_hour(*_t(spark, folder, "visits"))


def queue_hour_weekday_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean queue per hour and weekday, for scheduling tankers at the busiest times."""
    return queues.queue_hour_weekday_pivot(*_t(spark, folder, "visits"))


def running_queue_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Each revisit's queue with the site's running mean queue."""
    return queues.running_queue_avg(*_t(spark, folder, "visits"))


def visit_date_labels(spark: SparkSession, folder: str) -> DataFrame:
    """A readable date label for every visit."""
    return queues.visit_date_labels(*_t(spark, folder, "visits"))


def visits_per_weekday_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per weekday with the day's position from Monday."""
    return queues.visits_per_weekday_ordered(*_t(spark, folder, "visits"))


def visits_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per surveyor id."""
    return queues.visits_per_employee(*_t(spark, folder, "visits"))


def employee_visit_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Visit counts of the three lowest surveyor ids."""
    return queues.employee_visit_top_k(*_t(spark, folder, "visits"))


def busiest_surveyors(spark: SparkSession, folder: str) -> DataFrame:
    """The three surveyors with most visits, with their names."""
    return queues.busiest_surveyors(*_t(spark, folder, "visits", "employee"))


def shared_tap_queue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per shared tap: visits, mean queue and the weekday with the longest queues."""
    return queues.shared_tap_queue_profile(*_t(spark, folder, "visits", "water_source"))


# Audit


def _audit_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return _t(spark, folder, "auditor_report", "visits", "water_quality", "employee")


def incorrect_records(spark: SparkSession, folder: str) -> DataFrame:
    """Audited first visits whose surveyor score disagrees with the auditor's; published as a view."""
    return named_view(audit.incorrect_records(*_audit_inputs(spark, folder)), "incorrect_records")


def audit_source_type_check(spark: SparkSession, folder: str) -> DataFrame:
    """Score mismatches on audited first visits with both source types shown."""
    return audit.audit_source_type_check(
        *_t(spark, folder, "auditor_report", "visits", "water_quality", "water_source")
    )


def audit_score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit to an audited site with both scores."""
    return audit.audit_score_pairs(*_audit_inputs(spark, folder))


def mistakes_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Score mismatches per surveyor name."""
    return audit.mistakes_per_employee(audit.incorrect_records(*_audit_inputs(spark, folder)))


def suspect_list(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyors with more mismatches than the average."""
    mistakes = materialize(audit.mistakes_per_employee(audit.incorrect_records(*_audit_inputs(spark, folder))))
    return audit.suspect_list(mistakes)


def suspect_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Residents' statements mentioning cash about suspect surveyors."""
    incorrect = materialize(audit.incorrect_records(*_audit_inputs(spark, folder)))
    return audit.suspect_statements(incorrect, audit.suspect_list(audit.mistakes_per_employee(incorrect)))


def audit_suspect_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """From audit to suspects to their statements mentioning cash, publishing the steps as views."""
    return audit.audit_suspect_evidence(*_audit_inputs(spark, folder))


def audit_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Audited first visits where the auditor saw another source type."""
    return audit.audit_type_mismatch(*_t(spark, folder, "auditor_report", "visits", "water_source"))


def audit_score_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How often each auditor-minus-surveyor score difference occurs."""
    return audit.audit_score_gap_histogram(*_t(spark, folder, "auditor_report", "visits", "water_quality"))


def employee_accuracy_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per staff member: visits, audited visits, mismatches and mismatch rate."""
    return audit.employee_accuracy_scorecard(
        *_t(spark, folder, "employee", "visits", "auditor_report", "water_quality")
    )


# Country access


def country_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population of the surveyed country over its stored years."""
    return access.country_population(*_t(spark, folder, "global_water_access"), SURVEYED_COUNTRY)


def access_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change in each country's basic water access."""
    return access.access_change(*_t(spark, folder, "global_water_access"))


def country_access_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's ranking of countries by basic water access."""
    return access.country_access_rank(*_t(spark, folder, "global_water_access"))


def access_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the least-squares yearly trend in basic water access."""
    return access.access_trend_slope(*_t(spark, folder, "global_water_access"))


# Planning


def combined_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per first visit; published as a view."""
    visits, poll, loc, src = _t(spark, folder, "visits", "well_pollution", "locations", "water_source")
    return named_view(planning.combined_analysis(visits, poll, loc, src), "combined_analysis_table")


def _share_rows(spark: SparkSession, folder: str) -> DataFrame:
    return planning.share_rows(*_t(spark, folder, "visits", "locations", "water_source"))


def province_source_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per province, the share of people on each kind of source."""
    return planning.province_source_share(_share_rows(spark, folder))


def town_source_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per town, the share of people on each kind of source; published as a view."""
    return named_view(planning.town_source_share(_share_rows(spark, folder)), "town_aggregated_water_access")


def broken_tap_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per town, the share of home taps that are broken."""
    return planning.broken_tap_share(planning.town_source_share(_share_rows(spark, folder)))


def source_site_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit's place with its source and well test result."""
    src, poll, visits, loc = _t(spark, folder, "water_source", "well_pollution", "visits", "locations")
    return planning.source_site_details(src, cleaning.repair_well_pollution(poll), visits, loc)


def improvement_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The rule-based repair action for every visited source."""
    src, poll, visits, loc = _t(spark, folder, "water_source", "well_pollution", "visits", "locations")
    return repairs.improvement_plan(src, cleaning.repair_well_pollution(poll), visits, loc)


def _backlog(spark: SparkSession, folder: str, check: bool = False) -> jobs.BacklogOutputs:
    # Reports that only read the project table skip the rule check.
    visits, src, loc, poll = _t(spark, folder, "visits", "water_source", "locations", "well_pollution")
    repaired = cleaning.repair_well_pollution(poll)
    return jobs.project_backlog_job(visits, src, loc, repaired, new_work_folder(spark, "project_backlog"), check)


def project_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and check the repair project table."""
    return _backlog(spark, folder, check=True).projects


def project_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the project table's rules."""
    return _backlog(spark, folder, check=True).violations


def cascade_source_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Projects left after deleting sources that serve nobody."""
    (src,) = _t(spark, folder, "water_source")
    return repairs.cascade_source_delete(_backlog(spark, folder).projects, repairs.deleted_source_ids(src))


def cascade_source_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Projects with river source ids replaced by their new ids."""
    (src,) = _t(spark, folder, "water_source")
    return repairs.cascade_source_rekey(_backlog(spark, folder).projects, repairs.river_rekey_map(src))


def repair_demand_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Projects and taps to install per town and kind of work."""
    return repairs.repair_demand_by_town(_backlog(spark, folder).projects)


def extend_project_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Grow the project table year by year, each year's visits adding the projects it lacks; visits without a time come last."""
    visits, src, loc, poll = _t(spark, folder, "visits", "water_source", "locations", "well_pollution")
    path = join_path(new_work_folder(spark, "project_table"), "project_progress")
    repaired = cleaning.repair_well_pollution(poll)
    projects = stored_rows(spark, path, PROJECT_PROGRESS)
    years = {r[0] for r in visits.select(F.year("time_of_record")).distinct().collect()}
    for year in sorted(years, key=lambda y: (y is None, y)):
        of_year = F.col("time_of_record").isNull()
        if year is not None:
            start, end = (F.lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
            of_year = (F.col("time_of_record") >= start) & (F.col("time_of_record") < end)
        projects = jobs.extend_project_backlog_job(visits.where(of_year), src, loc, repaired, path)
    return projects


def apply_project_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's latest valid status update, merged into the status table."""
    updates, src = _t(spark, folder, "project_updates", "water_source")
    return jobs.apply_project_updates_job(updates, src, new_work_folder(spark, "project_updates")).latest


def _updated_projects(spark: SparkSession, folder: str) -> DataFrame:
    return repairs.merge_project_updates(_backlog(spark, folder).projects, apply_project_updates(spark, folder))


def project_progress_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Projects per province and status after the updates."""
    return repairs.project_progress_summary(_updated_projects(spark, folder))


def crew_work_list(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's open projects, those that help most people first."""
    return repairs.crew_work_list(_updated_projects(spark, folder), *_t(spark, folder, "water_source"))


def fund_repairs_within_budget(spark: SparkSession, folder: str) -> DataFrame:
    """The open projects that a tenth of the money for all of them pays for, most people for the money first."""
    costs = scan_table(spark, table_path(folder, "repair_costs"), REPAIR_COSTS, "repair_costs")
    return repairs.fund_repairs(repairs.open_projects(_updated_projects(spark, folder), *_t(spark, folder, "water_source")), costs)


def surveyor_mistake_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Which staff make more mistakes than chance explains."""
    return audit.surveyor_mistake_significance(*_t(spark, folder, "auditor_report", "visits", "water_quality", "employee"))


def project_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which repair status each source held from when to when."""
    history = repairs.project_status_history(repairs.classify_updates(*_t(spark, folder, "project_updates", "water_source")))
    return jobs.write_table(history, new_work_folder(spark, "project_status_history"))


def repair_duration_by_work(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind of work, the share of repairs still open after so many days."""
    return repairs.repair_duration_by_work(repairs.classify_updates(*_t(spark, folder, "project_updates", "water_source")))


def backlog_after_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the project table with the source types auditors saw, and list the projects that come and go."""
    tables = _t(spark, folder, "auditor_report", "visits", "water_source", "locations", "well_pollution")
    return jobs.backlog_after_audit_job(*tables[:-1], cleaning.repair_well_pollution(tables[-1]), new_work_folder(spark, "audited_backlog"))


def province_repair_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per province and kind of work, the projects and what they cost."""
    costs = scan_table(spark, table_path(folder, "repair_costs"), REPAIR_COSTS, "repair_costs")
    return repairs.province_repair_cost(_backlog(spark, folder).projects, costs)


def national_headline_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The survey's headline figures for the whole country."""
    loc, src, poll, visits = _t(spark, folder, "locations", "water_source", "well_pollution", "visits")
    return planning.national_headline_figures(loc, src, cleaning.repair_well_pollution(poll), visits)


def clean_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site, with one spelling for each town, province and location type."""
    return jobs.clean_place_names_job(*_t(spark, folder, "locations"), new_work_folder(spark, "place_names"))


def segment_water_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of sources alike in people served, queues and contamination."""
    tables = _t(spark, folder, "water_source", "visits", "well_pollution")
    return jobs.segment_water_sources_job(*tables, new_work_folder(spark, "segments"))


def publish_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store and publish the three relations that later analysis reads by name, and report their size."""
    visits, poll, loc, src = _t(spark, folder, "visits", "well_pollution", "locations", "water_source")
    relations = {
        "incorrect_records": audit.incorrect_records(*_audit_inputs(spark, folder)),
        "combined_analysis_table": planning.combined_analysis(visits, poll, loc, src),
        "town_aggregated_water_access": planning.town_source_share(_share_rows(spark, folder)),
    }
    return inventory(jobs.publish_tables(relations, new_work_folder(spark, "published")))


def expected_queue_by_tap_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The queue to expect at each shared tap and hour of day."""
    tables = _t(spark, folder, "visits", "water_source", "locations")
    return jobs.expected_queue_job(*tables, new_work_folder(spark, "queue_forecast")).expected


def broken_tap_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring broken home taps that probably share one cause, and the people on them."""
    return broken_taps.broken_tap_clusters(*_t(spark, folder, "visits", "water_source", "locations"))


def access_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's periods of steady progress in water access."""
    return access.access_trend_breaks(*_t(spark, folder, "global_water_access"))


def copied_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Residents' statements with the most similar ones from the rest of the audit."""
    return statements.copied_statements(*_t(spark, folder, "auditor_report"))


def well_contamination_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Traits of wells by how much they tell about contamination."""
    visits, loc, src, poll = _t(spark, folder, "visits", "locations", "water_source", "well_pollution")
    factors = contamination.well_contamination_factors(contamination.tested_wells(visits, loc, src, cleaning.repair_well_pollution(poll)))
    return factors.where("accuracy is not null")  # without wells there is nothing to tell


def contaminated_wells_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and contaminated first-visited wells per town, and the people on contaminated ones."""
    visits, loc, src, poll = _t(spark, folder, "visits", "locations", "water_source", "well_pollution")
    return planning.contaminated_wells_by_town(visits, loc, src, cleaning.repair_well_pollution(poll))


def long_queue_share_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Per town, the share of shared taps whose queue reaches 30 minutes."""
    return planning.long_queue_share_by_town(*_t(spark, folder, "visits", "locations", "water_source"))


def province_access_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: sources, people served, mean queue and rural share."""
    return planning.province_access_summary(*_t(spark, folder, "visits", "locations", "water_source"))


# Approximate profiles


def approx_distinct_sites_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sites per province."""
    return approx.approx_distinct_sites_per_province(*_t(spark, folder, "locations"))


def approx_distinct_sources_per_surveyor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sources visited per surveyor."""
    return approx.approx_distinct_sources_per_surveyor(*_t(spark, folder, "visits"))


def approx_queue_quantiles_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of queues per hour."""
    return approx.approx_queue_quantiles_by_hour(*_t(spark, folder, "visits"))


# Streams: each reads its table as a stream of arriving files, runs until the
# available input is consumed, and returns the resulting table.


def _stream(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    return read_stream(spark, table_glob(folder, table), schema)


def _ingest_visits(spark: SparkSession, folder: str, work: str) -> str:
    """Append arriving visits to a table without re-sent rows; returns its path."""
    target = join_path(work, "visits")
    rows = visit_stream.distinct_visits(_stream(spark, folder, "visits", VISITS))
    run(start_append(rows, target, join_path(work, "_ingest_checkpoint")))
    return target


def visits_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the visits, drop re-sent rows and append new ones to the visits table."""
    return spark.read.schema(VISITS).parquet(_ingest_visits(spark, folder, new_work_folder(spark, "visits_stream_ingest")))


def _distinct_visits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The ingested visits table as a stream: what reads it keeps no state for each visit."""
    return read_stream(spark, _ingest_visits(spark, folder, new_work_folder(spark, "visits_table")), VISITS)


def _changelog_table(
    spark: SparkSession, updates: DataFrame, label: str, keys: list[str], values: list[str]
) -> DataFrame:
    work = new_work_folder(spark, label)
    log = join_path(work, "changelog")
    run(start_changelog(updates, log, join_path(work, "_checkpoint")))
    return latest_rows(spark, log, keys, values)


def queue_by_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the hourly mean queue current as visits stream in."""
    updates = visit_stream.hourly_queue_updates(_distinct_visits_stream(spark, folder))
    latest = _changelog_table(
        spark, updates, "queue_by_hour_stream", ["hour_of_day"], ["n_queues", "queue_total"]
    )
    return visit_stream.hourly_queue_table(latest)


def daily_queue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep daily visit counts and mean queue current as visits stream in."""
    updates = visit_stream.daily_queue_updates(_distinct_visits_stream(spark, folder))
    latest = _changelog_table(
        spark, updates, "daily_queue_stream", ["visit_date"], ["n_visits", "n_queued", "queue_total"]
    )
    return visit_stream.daily_queue_table(latest)


def surveyor_daily_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Keep visits per surveyor and day current as visits stream in."""
    updates = visit_stream.surveyor_daily_updates(_distinct_visits_stream(spark, folder))
    return _changelog_table(
        spark,
        updates,
        "surveyor_daily_activity_stream",
        ["assigned_employee_id", "visit_date"],
        ["n_visits", "total_queue"],
    )


def queue_alarms_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Open and close alarms for sources with long queues as visits stream in."""
    updates = alarms.long_queue_updates(_distinct_visits_stream(spark, folder))
    return alarms.alarm_table(_changelog_table(spark, updates, "queue_alarms_stream", ["source_id", "month"], alarms.MONTH_VALUES))


def scores_stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Attach each arriving quality score to its visit; scores without one wait for it."""
    work = new_work_folder(spark, "scores_stream_enrich")
    target = join_path(work, "scores")
    scores = _stream(spark, folder, "water_quality", WATER_QUALITY)
    visits = lambda: read_table(spark, folder, "visits")
    run(visit_stream.start_score_enrichment(scores, visits, target, join_path(work, "_checkpoint")))
    return visit_stream.enriched_scores(spark, target)


def project_updates_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Merge repair teams' status updates into the status table as they stream in."""
    work = new_work_folder(spark, "project_updates_stream")
    (src,) = _t(spark, folder, "water_source")
    arriving = _stream(spark, folder, "project_updates", PROJECT_UPDATES)
    run(update_stream.start_project_updates_stream(arriving, src, work, join_path(work, "_checkpoint")))
    return update_stream.project_status(spark, work)


def river_reliance_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Per province, river sources and the people relying on them, ranked."""
    return planning.river_reliance_by_province(*_t(spark, folder, "visits", "locations", "water_source"))


def shared_tap_crowding_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Per town, shared taps, the people on them and the mean queue."""
    return planning.shared_tap_crowding_by_town(*_t(spark, folder, "visits", "locations", "water_source"))


def tanker_schedule_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-tap visits and mean queue per town, weekday and hour."""
    return queues.tanker_schedule_by_town(*_t(spark, folder, "visits", "locations", "water_source"))


def surveyor_revisit_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per surveyor, how often revisit scores differ from the first visit's score."""
    return audit.surveyor_revisit_drift(*_t(spark, folder, "visits", "water_quality"))
