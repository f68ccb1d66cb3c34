"""End-to-end jobs that write tables.

Each job writes into a folder it is given and never overwrites. Most outputs
go to a path that must not exist yet, so a rerun uses a new folder and a
half-finished run leaves the previous outputs intact; the project table and
the status table last, and runs append to them. Outputs are read back
from storage, which also cuts the lineage of later steps.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey.operators import audit, cleaning, forecast, locations, planning, repairs, segments
from fieldsurvey.session import join_path, materialize
from fieldsurvey.sources import SURVEY_SCHEMAS, named_view, read_table, snapshot_table, stored_rows
from fieldsurvey.sources.schemas import PROJECT_PROGRESS
from fieldsurvey.streaming.updates import merge_updates, next_batch, project_status, rejected_updates


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and return the stored table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Reference rules of the ingest, per table: (column, referenced table,
# referenced column, rule name). The column must be NULL or present there.
_REFERENCE_RULES = {
    "visits": [
        ("location_id", "locations", "location_id", "unknown_location"),
        ("source_id", "water_source", "source_id", "unknown_source"),
    ],
    "water_quality": [("record_id", "visits", "record_id", "unknown_record")],
    "well_pollution": [("source_id", "water_source", "source_id", "unknown_source")],
    "project_updates": [("source_id", "water_source", "source_id", "unknown_source")],
    "auditor_report": [("location_id", "locations", "location_id", "unknown_location")],
}


# Columns the clean tables are sorted by within each written file, so Parquet
# row-group statistics let later scans skip data: most reports read first
# visits only and join visits on their site, scores on their record.
_WRITE_ORDER = {
    "visits": ["visit_count", "location_id"],
    "water_quality": ["record_id"],
}


def _range_rules(table: str) -> list[tuple[str, Column]]:
    if table == "visits":
        return [("negative_queue", F.col("time_in_queue") < 0)]
    if table == "water_quality":
        score = F.col("subjective_quality_score")
        return [("score_out_of_range", score.isNotNull() & ((score < 1) | (score > 10)))]
    return []


def check_rows(table: str, distinct_rows: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``table`` with ``quarantine_reason``: the broken rules
    joined by ',' or NULL when the row passes.

    References are tested with left joins to the distinct referenced keys,
    which are small next to the rows they check and are shuffled once.
    """
    checked = distinct_rows
    reasons = [F.when(cond, F.lit(name)) for name, cond in _range_rules(table)]
    for i, (column, ref_table, ref_column, name) in enumerate(_REFERENCE_RULES.get(table, [])):
        flag = f"_known_{i}"
        keys = raw[ref_table].select(F.col(ref_column).alias(column)).distinct().withColumn(flag, F.lit(True))
        checked = checked.join(keys, column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(), F.lit(name)))
    reason = F.concat_ws(",", *reasons) if reasons else F.lit("")
    flags = [c for c in checked.columns if c.startswith("_known_")]
    return checked.withColumn("quarantine_reason", F.nullif(reason, F.lit(""))).drop(*flags).select(
        *distinct_rows.columns, "quarantine_reason"
    )


def ingest_survey_tables(
    spark: SparkSession, source_folder: str, target_folder: str, parallel_tables: int = 4
) -> DataFrame:
    """Load the nine raw tables with their declared schemas, drop exact repeats,
    quarantine rows breaking references or value ranges, and write
    ``<target>/clean/<table>.parquet`` and ``<target>/quarantine/<table>.parquet``.
    The clean folder has the layout of a data folder, so every report can run
    on it.

    Returns the count report: rows_read, duplicates_dropped,
    rows_quarantined and rows_written per table.
    """
    raw = {name: read_table(spark, source_folder, name) for name in SURVEY_SCHEMAS}

    def process(name: str) -> DataFrame:
        table = raw[name]
        checked = check_rows(name, table.dropDuplicates(), raw).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            passed = checked.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
            if name in _WRITE_ORDER:
                passed = passed.sortWithinPartitions(*_WRITE_ORDER[name])
            clean = write_table(passed, join_path(target_folder, "clean", f"{name}.parquet"))
            quarantined = write_table(
                checked.where(F.col("quarantine_reason").isNotNull()),
                join_path(target_folder, "quarantine", f"{name}.parquet"),
            )
        finally:
            checked.unpersist()
        # Each count is a scalar subquery: three one-row aggregates, no join.
        written = clean.agg(F.count(F.lit(1))).scalar()
        held = quarantined.agg(F.count(F.lit(1))).scalar()
        return table.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"),
            "rows_read",
            (F.col("rows_read") - written - held).alias("duplicates_dropped"),
            held.alias("rows_quarantined"),
            written.alias("rows_written"),
        )

    # The tables are independent, so their jobs are submitted concurrently;
    # small tables then no longer wait for the large ones.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        rows = list(pool.map(process, raw))
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return write_table(report, join_path(target_folder, "report"))


@dataclass(frozen=True)
class RepairOutputs:
    false_clean: DataFrame
    mislabelled: DataFrame
    repaired: DataFrame
    snapshot: DataFrame


def repair_well_pollution_job(raw_poll: DataFrame, target_folder: str) -> RepairOutputs:
    """Report false-clean and mislabelled wells from the raw table, write the
    repaired table, and store a snapshot copy of it that later changes to the
    repaired table's inputs do not affect."""
    false_clean = write_table(cleaning.false_clean_wells(raw_poll), join_path(target_folder, "false_clean_wells"))
    mislabelled = write_table(cleaning.mislabelled_wells(raw_poll), join_path(target_folder, "mislabelled_wells"))
    repaired = write_table(cleaning.repair_well_pollution(raw_poll), join_path(target_folder, "well_pollution"))
    snapshot = snapshot_table(repaired, join_path(target_folder, "well_pollution_copy"))
    return RepairOutputs(false_clean, mislabelled, repaired, snapshot)


def clean_employee_records_job(emp: DataFrame, domain: str, target_path: str) -> DataFrame:
    """Write the cleaned staff table (emails backfilled, phones trimmed) to a new path."""
    return write_table(cleaning.clean_employee_records(emp, domain), target_path)


@dataclass(frozen=True)
class BacklogOutputs:
    projects: DataFrame
    violations: DataFrame | None


def project_backlog_job(
    visits: DataFrame,
    src: DataFrame,
    loc: DataFrame,
    repaired_poll: DataFrame,
    target_folder: str,
    check: bool = True,
) -> BacklogOutputs:
    """Build the backlog from repaired well tests, write the project table and
    check the written table against the project rules (the check is written
    as ``project_violations``; ``check=False`` leaves it out, with
    ``violations`` then None)."""
    projects = write_table(
        repairs.project_backlog(visits, src, loc, repaired_poll), join_path(target_folder, "project_progress")
    )
    violations = (
        write_table(repairs.project_violations(projects, src), join_path(target_folder, "project_violations"))
        if check
        else None
    )
    return BacklogOutputs(projects, violations)


def backlog_after_audit_job(
    audit: DataFrame, visits: DataFrame, src: DataFrame, loc: DataFrame, repaired_poll: DataFrame, target_folder: str
) -> DataFrame:
    """Write the project table built with the source types that auditors saw, and return what changes by it.

    Only projects of sources with an audited type can change, so only those are
    built a second time with the surveyed types.
    """
    audited = materialize(repairs.audited_source_types(audit, visits))
    projects = project_backlog_job(visits, repairs.with_audited_types(src, audited), loc, repaired_poll, target_folder, check=False).projects
    of_audited = lambda rows: rows.join(audited, "source_id", "left_semi")
    return repairs.backlog_changes(repairs.needed_projects(visits, of_audited(src), loc, repaired_poll), of_audited(projects), src)


@dataclass(frozen=True)
class QueueForecast:
    expected: DataFrame
    errors: DataFrame


def expected_queue_job(visits: DataFrame, src: DataFrame, loc: DataFrame, target_folder: str) -> QueueForecast:
    """Write the queue to expect at each shared tap and hour, and how far it is off on visits held out, beside plain means."""
    cells = materialize(forecast.queue_cells(visits, src))
    expected = write_table(forecast.expected_queues(cells, loc), join_path(target_folder, "expected_queue"))
    return QueueForecast(expected, write_table(forecast.held_out_errors(cells, expected), join_path(target_folder, "held_out_errors")))


def extend_project_backlog_job(
    visits: DataFrame, src: DataFrame, loc: DataFrame, repaired_poll: DataFrame, projects_path: str
) -> DataFrame:
    """Append the projects that ``visits`` call for and the stored project table lacks.

    New projects take the ids after the highest one; stored ones keep their
    id, status and comments. Running the job again adds nothing.
    """
    projects = stored_rows(visits.sparkSession, projects_path, PROJECT_PROGRESS)
    last_id = projects.agg(F.coalesce(F.max("project_id"), F.lit(0))).first()[0]
    missing = repairs.missing_projects(repairs.needed_projects(visits, src, loc, repaired_poll), projects)
    repairs.number_projects(missing, last_id + 1).write.mode("append").parquet(projects_path)
    return stored_rows(visits.sparkSession, projects_path, PROJECT_PROGRESS)


@dataclass(frozen=True)
class UpdateOutputs:
    latest: DataFrame
    rejected: DataFrame


def apply_project_updates_job(updates: DataFrame, src: DataFrame, status_folder: str) -> UpdateOutputs:
    """Merge updates into the lasting status table below ``status_folder``.

    The table keeps each source's latest valid update; invalid ones are kept
    with the reason. Late updates never replace later ones, and running the
    job again, or after a stop, applies nothing twice.
    """
    spark = updates.sparkSession
    merge_updates(updates, src, status_folder, next_batch(spark, status_folder))
    return UpdateOutputs(project_status(spark, status_folder), rejected_updates(spark, status_folder))


def publish_tables(relations: dict[str, DataFrame], target_folder: str) -> dict[str, DataFrame]:
    """Store each relation and publish it under its name, replacing what was published before."""
    return {name: named_view(write_table(df, join_path(target_folder, name)), name) for name, df in relations.items()}


PUBLISHED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS n_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE SELECT * FROM ({sql}))) AS n_columns"
    for name, sql in {
        "incorrect_records": audit.INCORRECT_RECORDS_SQL,
        "combined_analysis_table": planning.COMBINED_ANALYSIS_SQL,
        "town_aggregated_water_access": planning.TOWN_SOURCE_SHARE_SQL,
    }.items()
)


def clean_place_names_job(loc: DataFrame, target_folder: str) -> DataFrame:
    """Write the sites with one spelling for each place, and the list of replaced spellings."""
    spellings = write_table(locations.place_spellings(loc), join_path(target_folder, "spellings"))
    write_table(locations.replaced_spellings(spellings), join_path(target_folder, "replaced_spellings"))
    return write_table(locations.clean_place_names(loc, spellings), join_path(target_folder, "locations.parquet"))


def segment_water_sources_job(src: DataFrame, visits: DataFrame, poll: DataFrame, target_folder: str) -> DataFrame:
    """Write the segmented sources and each segment's size and means."""
    found = segments.segment_water_sources(segments.source_measures(src, visits, poll))
    stored = write_table(found, join_path(target_folder, "segments"))
    write_table(segments.segment_profile(stored), join_path(target_folder, "segment_profile"))
    return stored


def _quarantine_condition_sql(table: str) -> str:
    conds = []
    if table == "visits":
        conds.append("time_in_queue < 0")
    if table == "water_quality":
        conds.append("(subjective_quality_score IS NOT NULL AND "
                     "(subjective_quality_score < 1 OR subjective_quality_score > 10))")
    for column, ref_table, ref_column, _ in _REFERENCE_RULES.get(table, []):
        conds.append(
            f"({column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {ref_column} FROM {ref_table} WHERE {ref_column} IS NOT NULL))"
        )
    return " OR ".join(conds) if conds else "FALSE"


INGEST_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicates_dropped, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE {_quarantine_condition_sql(t)}) "
    f"AS rows_quarantined, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE NOT ({_quarantine_condition_sql(t)}) "
    f"OR ({_quarantine_condition_sql(t)}) IS NULL) AS rows_written"
    for t in SURVEY_SCHEMAS
)


@dataclass(frozen=True)
class RefreshOutputs:
    ingest_report: DataFrame
    repairs: RepairOutputs
    staff: DataFrame
    backlog: BacklogOutputs
    updates: UpdateOutputs
    projects: DataFrame


def refresh_survey(spark: SparkSession, source_folder: str, target_folder: str, email_domain: str) -> RefreshOutputs:
    """The whole batch refresh, each step reading the previous step's stored output.

    Raw tables are ingested into ``<target>/ingest/clean``; the well tests are
    repaired and snapshotted, staff records cleaned, the project backlog built
    from the clean tables (with repaired well tests) and checked, and the repair
    teams' updates merged into it. Every output lands below ``target_folder``.
    """
    ingest_report = ingest_survey_tables(spark, source_folder, join_path(target_folder, "ingest"))
    clean = join_path(target_folder, "ingest", "clean")

    def table(name: str) -> DataFrame:
        return read_table(spark, clean, name)

    repaired = repair_well_pollution_job(table("well_pollution"), join_path(target_folder, "repair"))
    staff = clean_employee_records_job(
        table("employee"), email_domain, join_path(target_folder, "staff", "employee.parquet")
    )
    backlog = project_backlog_job(
        table("visits"), table("water_source"), table("locations"), repaired.repaired,
        join_path(target_folder, "backlog"),
    )
    updates = apply_project_updates_job(
        table("project_updates"), table("water_source"), join_path(target_folder, "updates")
    )
    projects = write_table(
        repairs.merge_project_updates(backlog.projects, updates.latest), join_path(target_folder, "project_progress")
    )
    return RefreshOutputs(ingest_report, repaired, staff, backlog, updates, projects)
