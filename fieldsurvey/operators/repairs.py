"""From findings to repairs: rule-based improvements, the project backlog
and its integrity checks, cascades of source changes, and repair teams'
status updates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import folded, sequential_number
from fieldsurvey.operators.planning import (
    FIRST_VISIT_SITES_FROM_SQL,
    QUEUE_LIMIT,
    SOURCE_VISITS_FROM_SQL,
    first_visit_sites,
    source_visits,
)
from fieldsurvey.session import materialize
from fieldsurvey.sources.schemas import PROJECT_STATUSES, PROJECT_TEXT_LIMITS


def improvement_rule(source_type: Column, results: Column, queue: Column, queue_limit: int = QUEUE_LIMIT) -> Column:
    """The repair action for one source, first matching rule; NULL when none applies."""
    kind = folded(source_type)
    result = F.lower(results)
    taps = F.floor(queue / F.lit(queue_limit)).cast("bigint").cast("string")
    return (
        F.when(kind == "river", F.lit("Drill well"))
        .when((kind == "well") & (result == "contaminated: chemical"), F.lit("Install RO filter"))
        .when((kind == "well") & (result == "contaminated: biological"), F.lit("Install UV and RO filter"))
        .when((kind == "shared_tap") & (queue >= queue_limit), F.concat(F.lit("Install "), taps, F.lit(" taps nearby")))
        .when(kind == "tap_in_home_broken", F.lit("Diagnose local infrastructure"))
    )


def _improvement_rule_sql(kind: str, result: str, queue: str) -> str:
    k = f"lower(trim({kind}, ' '))"
    r = f"lower({result})"
    return (
        f"CASE WHEN {k} = 'river' THEN 'Drill well' "
        f"WHEN {k} = 'well' AND {r} = 'contaminated: chemical' THEN 'Install RO filter' "
        f"WHEN {k} = 'well' AND {r} = 'contaminated: biological' THEN 'Install UV and RO filter' "
        f"WHEN {k} = 'shared_tap' AND {queue} >= 30 THEN "
        f"'Install ' || CAST(CAST(floor({queue} / 30) AS BIGINT) AS VARCHAR) || ' taps nearby' "
        f"WHEN {k} = 'tap_in_home_broken' THEN 'Diagnose local infrastructure' END"
    )


def improvement_plan(
    src: DataFrame,
    repaired_poll: DataFrame,
    visits: DataFrame,
    loc: DataFrame,
    queue_limit: int = QUEUE_LIMIT,
    first_visit_only: bool = False,
) -> DataFrame:
    """Every visited source with its rule-based improvement (NULL rows kept)."""
    rows = source_visits(src, repaired_poll, visits, loc)
    if first_visit_only:
        rows = rows.where(F.col("visit_count") == 1)
    return rows.select(
        "address",
        "town_name",
        "province_name",
        "source_id",
        "type_of_water_source",
        "results",
        improvement_rule(
            F.col("type_of_water_source"), F.col("results"), F.col("time_in_queue"), queue_limit
        ).alias("improvements"),
    )


IMPROVEMENT_PLAN_SQL = (
    "SELECT l.address, l.town_name, l.province_name, ws.source_id, ws.type_of_water_source, wp.results, "
    + _improvement_rule_sql("ws.type_of_water_source", "wp.results", "v.time_in_queue")
    + " AS improvements "
    + SOURCE_VISITS_FROM_SQL
)


# What makes two projects the same project, in the order that projects are numbered.
PROJECT_CONTENT = ["source_id", "improvement", "address", "town", "province", "source_type"]


def needed_projects(
    visits: DataFrame, src: DataFrame, loc: DataFrame, repaired_poll: DataFrame, queue_limit: int = QUEUE_LIMIT
) -> DataFrame:
    """The distinct projects (``PROJECT_CONTENT``) that first-visited sources need.

    ``repaired_poll`` must be the repaired pollution table, otherwise wells
    mislabelled clean get no filter.
    """
    first = first_visit_sites(visits, loc, src).join(
        repaired_poll.select("source_id", "results"), "source_id", "left"
    )
    improvement = improvement_rule(F.col("type_of_water_source"), F.col("results"), F.col("time_in_queue"), queue_limit)
    return (
        first.select(
            "source_id",
            improvement.alias("improvement"),
            "address",
            F.col("town_name").alias("town"),
            F.col("province_name").alias("province"),
            F.col("type_of_water_source").alias("source_type"),
        )
        .where(F.col("improvement").isNotNull())
        .distinct()
    )


def number_projects(needed: DataFrame, start_id: int = 1) -> DataFrame:
    """``needed`` as new rows of the project table, in the backlog.

    Ids run from ``start_id`` in ``PROJECT_CONTENT`` order, assigned by
    range-partitioned numbering rather than a single-task window.
    """
    order = [F.col(c).asc_nulls_first() for c in PROJECT_CONTENT]
    return sequential_number(needed, order_by=order, name="project_id", start=start_id).select(
        F.col("project_id").cast("bigint"),
        "source_id",
        "address",
        "town",
        "province",
        "source_type",
        "improvement",
        F.lit("Backlog").alias("source_status"),
        F.lit(None).cast("date").alias("date_of_completion"),
        F.lit(None).cast("string").alias("comments"),
    )


def project_backlog(
    visits: DataFrame,
    src: DataFrame,
    loc: DataFrame,
    repaired_poll: DataFrame,
    queue_limit: int = QUEUE_LIMIT,
    start_id: int = 1,
) -> DataFrame:
    """The project table: one project per first-visited source needing work."""
    return number_projects(needed_projects(visits, src, loc, repaired_poll, queue_limit), start_id)


def missing_projects(needed: DataFrame, projects: DataFrame) -> DataFrame:
    """Those of ``needed`` that the project table lacks; NULL equals NULL."""
    known = projects.select(*[F.col(c).alias(f"_{c}") for c in PROJECT_CONTENT])
    same = reduce(lambda a, b: a & b, [needed[c].eqNullSafe(known[f"_{c}"]) for c in PROJECT_CONTENT])
    return needed.join(known, same, "left_anti")


PROJECT_BACKLOG_SQL = (
    "WITH rp AS (" + "SELECT source_id, CASE WHEN lower(results) = 'clean' AND biological > 0.01 "
    "THEN 'Contaminated: Biological' ELSE results END AS results FROM well_pollution), "
    "p AS (SELECT DISTINCT v.source_id, l.address, l.town_name AS town, l.province_name AS province, "
    "ws.type_of_water_source AS source_type, "
    + _improvement_rule_sql("ws.type_of_water_source", "rp.results", "v.time_in_queue")
    + " AS improvement "
    + FIRST_VISIT_SITES_FROM_SQL
    + " LEFT JOIN rp ON rp.source_id = ws.source_id WHERE v.visit_count = 1) "
    "SELECT CAST(row_number() OVER (ORDER BY source_id NULLS FIRST, improvement NULLS FIRST, "
    "address NULLS FIRST, town NULLS FIRST, province NULLS FIRST, source_type NULLS FIRST) AS BIGINT) "
    "AS project_id, source_id, address, town, province, source_type, improvement, "
    "'Backlog' AS source_status, CAST(NULL AS DATE) AS date_of_completion, "
    "CAST(NULL AS VARCHAR) AS comments FROM p WHERE improvement IS NOT NULL"
)


def project_violations(projects: DataFrame, src: DataFrame) -> DataFrame:
    """One (project_id, rule) row per breach of the project table's declared rules."""
    p = projects
    dup_ids = (
        p.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("project_id", F.lit("duplicate_id").alias("rule"))
    )
    known = src.select("source_id").distinct()
    unknown = (
        p.where(F.col("source_id").isNotNull())
        .join(known, "source_id", "left_anti")
        .select("project_id", F.lit("unknown_source").alias("rule"))
    )
    too_long = F.lit(False)
    for column, limit in PROJECT_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))
    row_rules = p.select(
        "project_id",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("project_id").isNull(), F.lit("null_id")),
                    F.when(F.col("source_id").isNull(), F.lit("null_source")),
                    F.when(
                        F.col("source_status").isNotNull() & ~F.col("source_status").isin(*PROJECT_STATUSES),
                        F.lit("bad_status"),
                    ),
                    F.when(too_long, F.lit("too_long")),
                ),
                lambda r: r.isNotNull(),
            )
        ).alias("rule"),
    )
    return row_rules.unionByName(dup_ids).unionByName(unknown).distinct()


def _project_violations_sql(projects: str) -> str:
    long_checks = " OR ".join(
        f"coalesce(length({c}) > {n}, false)" for c, n in PROJECT_TEXT_LIMITS.items()
    )
    statuses = ", ".join(f"'{s}'" for s in PROJECT_STATUSES)
    return (
        f"WITH p AS ({projects}) "
        "SELECT DISTINCT project_id, rule FROM ("
        "SELECT project_id, 'duplicate_id' AS rule FROM p WHERE project_id IS NOT NULL "
        "GROUP BY project_id HAVING count(*) > 1 "
        "UNION ALL SELECT project_id, 'null_id' FROM p WHERE project_id IS NULL "
        "UNION ALL SELECT project_id, 'null_source' FROM p WHERE source_id IS NULL "
        "UNION ALL SELECT project_id, 'unknown_source' FROM p WHERE source_id IS NOT NULL "
        "AND source_id NOT IN (SELECT source_id FROM water_source WHERE source_id IS NOT NULL) "
        f"UNION ALL SELECT project_id, 'bad_status' FROM p WHERE source_status NOT IN ({statuses}) "
        f"UNION ALL SELECT project_id, 'too_long' FROM p WHERE {long_checks}) x"
    )


PROJECT_VIOLATIONS_SQL = _project_violations_sql(PROJECT_BACKLOG_SQL)


def cascade_source_delete(projects: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Projects whose source was not deleted (``deleted_ids`` has ``source_id``)."""
    return projects.join(deleted_ids.select("source_id").distinct(), "source_id", "left_anti").select(
        *projects.columns
    )


def deleted_source_ids(src: DataFrame) -> DataFrame:
    """Sources that serve nobody (people NULL or 0): the deletion set of the cascade check."""
    people = F.col("number_of_people_served")
    return src.where(people.isNull() | (people == 0)).select("source_id").distinct()


CASCADE_SOURCE_DELETE_SQL = (
    "WITH p AS (" + PROJECT_BACKLOG_SQL + ") SELECT * FROM p WHERE source_id NOT IN ("
    "SELECT source_id FROM water_source WHERE number_of_people_served IS NULL "
    "OR number_of_people_served = 0)"
)


def cascade_source_rekey(projects: DataFrame, id_map: DataFrame) -> DataFrame:
    """Projects with ``source_id`` replaced through ``id_map`` (old_source_id, new_source_id).

    The map must give one new id per old id; it is joined on the old id
    (a left join, so the row count is unchanged).
    """
    m = id_map.select("old_source_id", "new_source_id").distinct()
    joined = projects.join(m, projects["source_id"] == m["old_source_id"], "left")
    return joined.select(
        *[
            F.coalesce(m["new_source_id"], projects["source_id"]).alias("source_id")
            if c == "source_id"
            else projects[c]
            for c in projects.columns
        ]
    )


def river_rekey_map(src: DataFrame, suffix: str = "-R") -> DataFrame:
    """A rekey map for river sources: each id gets ``suffix`` appended."""
    rivers = src.where(folded("type_of_water_source") == "river").select("source_id").distinct()
    return rivers.select(
        F.col("source_id").alias("old_source_id"), F.concat("source_id", F.lit(suffix)).alias("new_source_id")
    )


CASCADE_SOURCE_REKEY_SQL = (
    "WITH p AS (" + PROJECT_BACKLOG_SQL + "), m AS (SELECT DISTINCT source_id AS old_id, "
    "source_id || '-R' AS new_id FROM water_source WHERE lower(trim(type_of_water_source, ' ')) = 'river') "
    "SELECT p.project_id, coalesce(m.new_id, p.source_id) AS source_id, p.address, p.town, p.province, "
    "p.source_type, p.improvement, p.source_status, p.date_of_completion, p.comments "
    "FROM p LEFT JOIN m ON m.old_id = p.source_id"
)


def _canonical_status(status: Column) -> Column:
    key = folded(status)
    expr = None
    for s in PROJECT_STATUSES:
        cond = key == F.lit(s.lower())
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr


def classify_updates(updates: DataFrame, src: DataFrame) -> DataFrame:
    """Updates with ``canonical_status`` and ``reject_reason`` (NULL when valid)."""
    known = src.select("source_id").distinct().withColumn("_known", F.lit(True))
    tagged = updates.join(known, "source_id", "left").withColumn(
        "canonical_status", _canonical_status(F.col("source_status"))
    )
    reason = (
        F.when(F.col("canonical_status").isNull(), F.lit("bad_status"))
        .when(F.col("_known").isNull(), F.lit("unknown_source"))
    )
    return tagged.withColumn("reject_reason", reason).drop("_known").select(
        *updates.columns, "canonical_status", "reject_reason"
    )


# The columns that make two updates the same update (a re-sent update differs only in update_id).
UPDATE_CONTENT = ["source_id", "improvement", "source_status", "date_of_completion", "comments", "updated_at"]


def latest_valid_updates(classified: DataFrame) -> DataFrame:
    """Each source's latest valid update and its number of distinct valid updates.

    Re-sent updates (equal except for ``update_id``) collapse first. The
    latest is a max over (updated_at, update_id) in the same aggregate as the
    count, so arrival order never matters and a source with very many
    updates is reduced by map-side partial aggregation.
    """
    valid = classified.where(F.col("reject_reason").isNull())
    collapsed = valid.groupBy(*UPDATE_CONTENT).agg(
        F.max("update_id").alias("update_id"), F.first("canonical_status").alias("canonical_status")
    )
    latest = collapsed.groupBy("source_id").agg(
        F.max(
            F.struct(
                "updated_at",
                "update_id",
                "improvement",
                "canonical_status",
                "date_of_completion",
                "comments",
            )
        ).alias("_u"),
        F.count(F.lit(1)).alias("n_updates"),
    )
    return latest.select(
        "source_id",
        F.col("_u.improvement").alias("improvement"),
        F.col("_u.canonical_status").alias("source_status"),
        F.col("_u.date_of_completion").alias("date_of_completion"),
        F.col("_u.comments").alias("comments"),
        F.col("_u.updated_at").alias("updated_at"),
        "n_updates",
    )


def apply_project_updates(updates: DataFrame, src: DataFrame) -> DataFrame:
    """Latest valid status update per source (see ``latest_valid_updates``)."""
    return latest_valid_updates(classify_updates(updates, src))


APPLY_PROJECT_UPDATES_SQL = """
WITH c AS (
  SELECT u.*, CASE lower(trim(u.source_status, ' '))
                WHEN 'backlog' THEN 'Backlog' WHEN 'in progress' THEN 'In progress'
                WHEN 'complete' THEN 'Complete' END AS canonical_status
  FROM project_updates u
  WHERE u.source_id IN (SELECT source_id FROM water_source WHERE source_id IS NOT NULL)
), v AS (
  SELECT source_id, improvement, source_status, date_of_completion, comments, updated_at,
         max(update_id) AS update_id, any_value(canonical_status) AS canonical_status
  FROM c WHERE canonical_status IS NOT NULL
  GROUP BY source_id, improvement, source_status, date_of_completion, comments, updated_at
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY updated_at DESC, update_id DESC) AS rn,
         count(*) OVER (PARTITION BY source_id) AS n_updates
  FROM v
)
SELECT source_id, improvement, canonical_status AS source_status, date_of_completion, comments,
       updated_at, n_updates
FROM r WHERE rn = 1
"""


def merge_project_updates(projects: DataFrame, latest: DataFrame) -> DataFrame:
    """The project table with each project's status, completion date and
    comments taken from its source's latest valid update, if any."""
    u = latest.select(
        F.col("source_id").alias("_u_source_id"),
        F.col("source_status").alias("_u_status"),
        F.col("date_of_completion").alias("_u_date"),
        F.col("comments").alias("_u_comments"),
    )
    joined = projects.join(u, projects["source_id"] == u["_u_source_id"], "left")
    has_update = F.col("_u_source_id").isNotNull()
    replaced = {
        "source_status": F.when(has_update, F.col("_u_status")).otherwise(projects["source_status"]),
        "date_of_completion": F.when(has_update, F.col("_u_date")).otherwise(projects["date_of_completion"]),
        "comments": F.when(has_update, F.col("_u_comments")).otherwise(projects["comments"]),
    }
    return joined.select(*[replaced.get(c, projects[c]).alias(c) for c in projects.columns])


def project_progress_summary(updated_projects: DataFrame) -> DataFrame:
    """Projects per (province, status) and how many are complete with a date."""
    done = (F.col("source_status") == "Complete") & F.col("date_of_completion").isNotNull()
    return updated_projects.groupBy("province", "source_status").agg(
        F.count(F.lit(1)).alias("n_projects"), F.count(F.when(done, 1)).alias("n_completed_with_date")
    )


PROJECT_PROGRESS_SUMMARY_SQL = (
    "WITH p AS (" + PROJECT_BACKLOG_SQL + "), u AS (" + APPLY_PROJECT_UPDATES_SQL + ") "
    "SELECT p.province, coalesce(u.source_status, p.source_status) AS source_status, "
    "count(*) AS n_projects, "
    "count(CASE WHEN u.source_status = 'Complete' AND u.date_of_completion IS NOT NULL THEN 1 END) "
    "AS n_completed_with_date "
    "FROM p LEFT JOIN u ON u.source_id = p.source_id GROUP BY 1, 2"
)


# Improvement text of a tap installation; the first group is the number of taps.
_TAPS_PATTERN = r"^Install (\d+) taps nearby$"


def _work_and_taps() -> tuple[Column, Column]:
    """The kind of work a project needs, and how many taps (NULL for other work)."""
    is_taps = F.col("improvement").rlike(_TAPS_PATTERN)
    taps = F.when(is_taps, F.regexp_extract("improvement", _TAPS_PATTERN, 1).cast("bigint"))
    return F.when(is_taps, F.lit("Install taps nearby")).otherwise(F.col("improvement")), taps


def repair_demand_by_town(projects: DataFrame) -> DataFrame:
    """Projects and taps to install per (province, town, kind of work)."""
    work, taps = _work_and_taps()
    return (
        projects.select("province", "town", work.alias("work"), F.coalesce(taps, F.lit(0)).alias("_taps"))
        .groupBy("province", "town", "work")
        .agg(F.count(F.lit(1)).alias("n_projects"), F.sum("_taps").cast("bigint").alias("taps_needed"))
    )


REPAIR_DEMAND_BY_TOWN_SQL = (
    "WITH p AS (" + PROJECT_BACKLOG_SQL + ") "
    "SELECT province, town, CASE WHEN regexp_matches(improvement, '^Install (\\d+) taps nearby$') "
    "THEN 'Install taps nearby' ELSE improvement END AS work, count(*) AS n_projects, "
    "CAST(sum(CASE WHEN regexp_matches(improvement, '^Install (\\d+) taps nearby$') "
    "THEN CAST(regexp_extract(improvement, '^Install (\\d+) taps nearby$', 1) AS BIGINT) ELSE 0 END) "
    "AS BIGINT) AS taps_needed FROM p GROUP BY 1, 2, 3"
)


# The first year in which a project's source was seen decides when the project joined the table.
EXTEND_PROJECT_BACKLOG_SQL = (
    "WITH rp AS (SELECT source_id, CASE WHEN lower(results) = 'clean' AND biological > 0.01 "
    "THEN 'Contaminated: Biological' ELSE results END AS results FROM well_pollution), "
    "p AS (SELECT v.source_id, l.address, l.town_name AS town, l.province_name AS province, "
    "ws.type_of_water_source AS source_type, year(v.time_of_record) AS y, "
    + _improvement_rule_sql("ws.type_of_water_source", "rp.results", "v.time_in_queue")
    + " AS improvement "
    + FIRST_VISIT_SITES_FROM_SQL
    + " LEFT JOIN rp ON rp.source_id = ws.source_id WHERE v.visit_count = 1), "
    "f AS (SELECT source_id, improvement, address, town, province, source_type, min(y) AS y FROM p "
    "WHERE improvement IS NOT NULL GROUP BY ALL) "
    "SELECT CAST(row_number() OVER (ORDER BY y, source_id NULLS FIRST, improvement NULLS FIRST, "
    "address NULLS FIRST, town NULLS FIRST, province NULLS FIRST, source_type NULLS FIRST) AS BIGINT) "
    "AS project_id, source_id, address, town, province, source_type, improvement, "
    "'Backlog' AS source_status, CAST(NULL AS DATE) AS date_of_completion, "
    "CAST(NULL AS VARCHAR) AS comments FROM f"
)


def open_projects(updated_projects: DataFrame, src: DataFrame) -> DataFrame:
    """Projects that are not complete, with the most people that any row of their source lists (0 if none does)."""
    people = src.groupBy(F.col("source_id").alias("_source_id")).agg(F.max("number_of_people_served").alias("_people"))
    still_open = updated_projects.where(~F.col("source_status").eqNullSafe("Complete"))
    return still_open.join(people, still_open["source_id"] == people["_source_id"], "left").select(
        "project_id", "province", "source_id", "town", "improvement", "source_status",
        F.coalesce(F.col("_people"), F.lit(0)).cast("bigint").alias("people_served"),
    )


def crew_work_list(updated_projects: DataFrame, src: DataFrame) -> DataFrame:
    """Open projects of each province, those that help most people first.

    ``people_so_far`` are the people reached once a crew has worked down to
    that position. Positions and totals are built over ranges of rows, so a
    province with very many projects is not held by one task.
    """
    rows = open_projects(updated_projects, src)
    ordered = sequential_number(
        rows, [F.desc("people_served"), F.asc("project_id")], ["province"], "position", running={"people_so_far": "people_served"}
    )
    return ordered.select(
        "project_id", "province", F.col("position").cast("bigint").alias("position"), "source_id", "town",
        "improvement", "source_status", "people_served", "people_so_far",
    )


CREW_WORK_LIST_SQL = (
    "WITH p AS (" + PROJECT_BACKLOG_SQL + "), u AS (" + APPLY_PROJECT_UPDATES_SQL + "), "
    "s AS (SELECT source_id, max(number_of_people_served) AS people FROM water_source GROUP BY 1), "
    "o AS (SELECT p.project_id, p.province, p.source_id, p.town, p.improvement, "
    "coalesce(u.source_status, p.source_status) AS source_status, CAST(coalesce(s.people, 0) AS BIGINT) AS people_served "
    "FROM p LEFT JOIN u ON u.source_id = p.source_id LEFT JOIN s ON s.source_id = p.source_id "
    "WHERE coalesce(u.source_status, p.source_status) <> 'Complete') "
    "SELECT project_id, province, row_number() OVER w AS position, source_id, town, improvement, source_status, "
    "people_served, CAST(sum(people_served) OVER w AS BIGINT) AS people_so_far FROM o "
    "WINDOW w AS (PARTITION BY province ORDER BY people_served DESC, project_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)


def project_status_history(classified: DataFrame) -> DataFrame:
    """Which status each source held from when to when, from its valid updates.

    Of updates with the same time the one with the greatest ``update_id``
    counts; neighbouring updates with the same status form one period.
    """
    valid = classified.where(F.col("reject_reason").isNull())
    moments = valid.groupBy("source_id", "updated_at").agg(
        F.max(F.struct("update_id", "canonical_status"))["canonical_status"].alias("source_status")
    )
    in_time = Window.partitionBy("source_id").orderBy("updated_at")
    starts = moments.withColumn("_before", F.lag("source_status").over(in_time)).where(
        ~F.col("source_status").eqNullSafe(F.col("_before"))
    )
    return starts.select(
        "source_id",
        "source_status",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(in_time).alias("valid_to"),
    )


PROJECT_STATUS_HISTORY_SQL = """
WITH c AS (
  SELECT source_id, updated_at, update_id,
         CASE lower(trim(source_status, ' '))
           WHEN 'backlog' THEN 'Backlog' WHEN 'in progress' THEN 'In progress'
           WHEN 'complete' THEN 'Complete' END AS source_status
  FROM project_updates
  WHERE source_id IN (SELECT source_id FROM water_source WHERE source_id IS NOT NULL)
), m AS (
  SELECT source_id, updated_at, arg_max(source_status, update_id) AS source_status
  FROM c WHERE source_status IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, lag(source_status) OVER (PARTITION BY source_id ORDER BY updated_at) AS before FROM m
)
SELECT source_id, source_status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY source_id ORDER BY updated_at) AS valid_to
FROM s WHERE before IS DISTINCT FROM source_status
"""


def province_repair_cost(projects: DataFrame, costs: DataFrame) -> DataFrame:
    """Projects, units of work and their cost per (province, kind of work), with the province's total.

    Work without a price has no cost and adds nothing to the total.
    """
    work, taps = _work_and_taps()
    demand = (
        projects.select("province", work.alias("work"), F.coalesce(taps, F.lit(1)).alias("units"))
        .groupBy("province", "work")
        .agg(F.count(F.lit(1)).alias("n_projects"), F.sum("units").alias("units"))
    )
    priced = demand.join(costs.select("work", "unit_cost"), "work", "left").withColumn("cost", F.col("units") * F.col("unit_cost"))
    return priced.select(
        "province", "work", "n_projects", "units", "unit_cost", "cost",
        F.sum("cost").over(Window.partitionBy("province")).alias("province_cost"),
    )


PROVINCE_REPAIR_COST_SQL = (
    "WITH p AS (" + PROJECT_BACKLOG_SQL + "), t AS (SELECT province, improvement, "
    "TRY_CAST(regexp_extract(improvement, '^Install (\\d+) taps nearby$', 1) AS BIGINT) AS taps FROM p), "
    "d AS (SELECT province, CASE WHEN taps IS NULL THEN improvement ELSE 'Install taps nearby' END AS work, "
    "count(*) AS n_projects, CAST(sum(coalesce(taps, 1)) AS BIGINT) AS units FROM t GROUP BY 1, 2) "
    "SELECT d.*, c.unit_cost, d.units * c.unit_cost AS cost, "
    "CAST(sum(d.units * c.unit_cost) OVER (PARTITION BY d.province) AS BIGINT) AS province_cost "
    "FROM d LEFT JOIN repair_costs c ON c.work = d.work"
)


def fund_repairs(open_repairs: DataFrame, costs: DataFrame, budget: int | None = None) -> DataFrame:
    """The open projects that a budget pays for, those that help most people for the money first.

    The list ends before the first project that would exceed ``budget``, by
    default a tenth of what all priced projects cost. Costs summed by size of
    the benefit show first how far down the money can reach; only projects
    above that are put in order, over ranges of rows.
    """
    work, taps = _work_and_taps()
    cost = F.coalesce(taps, F.lit(1)) * F.col("unit_cost")
    priced = open_repairs.withColumn("work", work).join(costs.select("work", "unit_cost"), "work").withColumn("cost", cost.cast("bigint")).where("cost >= 0")
    benefit = F.when(F.col("cost") == 0, F.lit(float("inf"))).otherwise(F.col("people_served") / F.col("cost"))
    # Eight steps each time the benefit doubles; whoever helps nobody comes last.
    step = F.when(F.col("cost") == 0, F.lit(1 << 20)).when(F.col("people_served") > 0, F.floor(8 * F.log2(benefit))).otherwise(F.lit(-(1 << 20)))
    priced = materialize(priced.withColumns({"_benefit": benefit, "_step": step.cast("int")}))
    by_step = sorted(((r["_step"], r["cost"]) for r in priced.groupBy("_step").agg(F.sum("cost").alias("cost")).collect()), reverse=True)
    budget = sum(cost for _, cost in by_step) // 10 if budget is None else budget
    spent, reached = 0, []
    for at, step_cost in by_step:
        reached.append(at)
        spent += step_cost
        if spent > budget:
            break
    within = priced.where(F.col("_step") >= min(reached, default=0))
    ranked = sequential_number(within, [F.desc("_benefit"), F.asc("project_id")], name="position", running={"cost_so_far": "cost"})
    return ranked.where(F.col("cost_so_far") <= budget).select(
        "project_id", F.col("position").cast("bigint").alias("position"), "source_id", "province", "improvement", "people_served", "cost", "cost_so_far"
    )


FUND_REPAIRS_SQL = (
    "WITH o AS (" + CREW_WORK_LIST_SQL + "), t AS (SELECT *, "
    "TRY_CAST(regexp_extract(improvement, '^Install (\\d+) taps nearby$', 1) AS BIGINT) AS taps FROM o), "
    "c AS (SELECT t.*, CAST(coalesce(taps, 1) * r.unit_cost AS BIGINT) AS cost FROM t JOIN repair_costs r "
    "ON r.work = CASE WHEN taps IS NULL THEN improvement ELSE 'Install taps nearby' END WHERE r.unit_cost >= 0), "
    "n AS (SELECT project_id, row_number() OVER w AS position, source_id, province, improvement, people_served, cost, "
    "CAST(sum(cost) OVER w AS BIGINT) AS cost_so_far FROM c WINDOW w AS (ORDER BY CASE WHEN cost = 0 THEN 'infinity'::DOUBLE "
    "ELSE people_served / cost END DESC, project_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT * FROM n WHERE cost_so_far <= (SELECT sum(cost) // 10 FROM c)"
)


def queues_around_repairs(visits: DataFrame, history: DataFrame, bucket_days: int = 180) -> DataFrame:
    """Each repaired source's queues before its first completion and while it was complete.

    ``history`` holds status periods as ``project_status_history`` gives them.
    Visits meet periods by source and stretch of ``bucket_days`` days, so the
    visits of one busy source are spread over tasks. Time between a
    completion that was taken back and the next one counts as neither.
    """
    known = visits.where("time_in_queue >= 0").select("record_id", "source_id", "time_of_record", "time_in_queue").dropDuplicates(["record_id"])
    bucket = lambda at: F.floor(F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")) / bucket_days)
    complete = history.where(F.col("source_status") == "Complete")
    first = complete.groupBy("source_id").agg(F.min("valid_from").alias("completed_at"))
    # The span of all visits closes periods that are open at an end.
    first_visit, last_visit = (visits.agg(limit("time_of_record")).scalar() for limit in (F.min, F.max))
    before = first.select("source_id", F.lit(None).cast("timestamp_ntz").alias("from"), F.col("completed_at").alias("to"), F.lit(False).alias("after"))
    after = complete.select("source_id", F.col("valid_from").alias("from"), F.col("valid_to").alias("to"), F.lit(True).alias("after"))
    periods = before.unionByName(after).select("*", bucket(F.greatest("from", first_visit)).alias("begin"), bucket(F.least("to", last_visit)).alias("end"))
    periods = periods.where("begin <= end").select("source_id", "from", "to", "after", F.explode(F.sequence("begin", "end")).alias("bucket"))
    inside = (F.col("from").isNull() | (F.col("time_of_record") >= F.col("from"))) & (F.col("to").isNull() | (F.col("time_of_record") < F.col("to")))
    met = known.withColumn("bucket", bucket("time_of_record")).join(periods, ["source_id", "bucket"]).where(inside)
    queue = lambda after: F.when(F.col("after") == after, F.col("time_in_queue"))
    means = met.groupBy("source_id").agg(
        F.count(queue(False)).alias("n_before"), F.count(queue(True)).alias("n_after"),
        F.avg(queue(False)).alias("queue_before"), F.avg(queue(True)).alias("queue_after"),
    )
    return first.join(means, "source_id", "left").select(
        "source_id", "completed_at", F.coalesce("n_before", F.lit(0)).alias("n_before"), F.coalesce("n_after", F.lit(0)).alias("n_after"),
        "queue_before", "queue_after", (F.col("queue_after") - F.col("queue_before")).alias("change"),
    )


def audited_source_types(audit: DataFrame, visits: DataFrame) -> DataFrame:
    """The source types that auditors saw, as ``source_id`` and ``audited_type`` (trimmed, lower case).

    Only sites count that hold a single source and whose audits agree. Sources
    for which several sites name different types are left out.
    """

    def settled(rows: DataFrame, key: str, value: str) -> DataFrame:
        found = rows.groupBy(key).agg(F.min(value).alias(value), F.max(value).alias("_last"))
        return found.where(F.col(value) == F.col("_last")).drop("_last")

    sites = settled(audit.select("location_id", folded("type_of_water_source").alias("audited_type")), "location_id", "audited_type")
    sources = settled(visits.join(sites, "location_id", "left_semi"), "location_id", "source_id")
    return settled(sources.join(sites, "location_id"), "source_id", "audited_type")


def with_audited_types(src: DataFrame, audited: DataFrame) -> DataFrame:
    """``src`` with the type that auditors saw, where there is one."""
    return src.join(audited, "source_id", "left").select(
        "source_id", F.coalesce("audited_type", "type_of_water_source").alias("type_of_water_source"), "number_of_people_served"
    )


def backlog_changes(needed: DataFrame, corrected: DataFrame, src: DataFrame) -> DataFrame:
    """Each (source, improvement) that only one of two project lists holds: added if ``corrected`` does, else dropped."""
    listed = needed.select("source_id", "improvement", F.lit(False).alias("new")).unionByName(
        corrected.select("source_id", "improvement", F.lit(True).alias("new"))
    )
    found = listed.groupBy("source_id", "improvement").agg(F.min("new").alias("_all_new"), F.max("new").alias("_any_new"))
    changed = found.where(F.col("_all_new") == F.col("_any_new"))
    people = src.join(changed, "source_id", "left_semi").groupBy("source_id").agg(F.max("number_of_people_served").alias("people"))
    return changed.join(people, "source_id", "left").select(
        "source_id",
        "improvement",
        F.when(F.col("_any_new"), "added").otherwise("dropped").alias("change"),
        F.coalesce("people", F.lit(0)).cast("bigint").alias("people_served"),
    )


BACKLOG_AFTER_AUDIT_SQL = (
    "WITH a AS (SELECT location_id, min(lower(trim(type_of_water_source, ' '))) AS kind FROM auditor_report "
    "GROUP BY 1 HAVING count(DISTINCT lower(trim(type_of_water_source, ' '))) = 1), "
    "o AS (SELECT location_id, min(source_id) AS source_id FROM visits GROUP BY 1 HAVING count(DISTINCT source_id) = 1), "
    "t AS (SELECT source_id, min(kind) AS kind FROM a JOIN o USING (location_id) GROUP BY 1 HAVING count(DISTINCT kind) = 1), "
    "audited_source AS (SELECT w.source_id, coalesce(t.kind, w.type_of_water_source) AS type_of_water_source, "
    "number_of_people_served FROM water_source w LEFT JOIN t ON t.source_id = w.source_id), "
    "b AS (SELECT DISTINCT source_id, improvement FROM (" + PROJECT_BACKLOG_SQL + ")), "
    "c AS (SELECT DISTINCT source_id, improvement FROM (" + PROJECT_BACKLOG_SQL.replace("water_source ws", "audited_source ws") + ")), "
    "d AS (SELECT *, 'added' AS change FROM (FROM c EXCEPT FROM b) UNION ALL SELECT *, 'dropped' FROM (FROM b EXCEPT FROM c)) "
    "SELECT source_id, improvement, change, CAST(coalesce((SELECT max(number_of_people_served) FROM water_source w "
    "WHERE w.source_id = d.source_id), 0) AS BIGINT) AS people_served FROM d"
)


def repair_duration_by_work(classified: DataFrame) -> DataFrame:
    """For each kind of work, the share of repairs still open after so many days.

    A repair runs from its source's first valid update to the first one that
    completes it. Unfinished repairs count up to the last update of any source
    (the Kaplan-Meier estimate), so slow repairs do not go missing. There is
    one row for each number of days after which a repair finished.
    """
    valid = classified.where(F.col("reject_reason").isNull())
    last_seen = valid.agg(F.max("updated_at")).scalar()
    # Of updates with the same time the latest id counts, as in the status history.
    moments = valid.groupBy("source_id", "updated_at").agg(F.max(F.struct("update_id", "canonical_status", "improvement")).alias("_u"))
    repairs = moments.groupBy("source_id").agg(
        F.min("updated_at").alias("_start"),
        F.min(F.when(F.col("_u.canonical_status") == "Complete", F.col("updated_at"))).alias("_finish"),
        F.max(F.struct("updated_at", "_u.improvement"))["improvement"].alias("improvement"),
    )
    work, _ = _work_and_taps()
    taken = F.coalesce("_finish", last_seen) - F.col("_start")
    by_days = repairs.groupBy(work.alias("work"), F.extract(F.lit("DAY"), taken).cast("bigint").alias("days")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("_finish").alias("n_finished")
    )
    # From here on there is a row for each work and day, however many repairs there are.
    at_least = Window.partitionBy("work").orderBy(F.desc("days"))
    up_to = Window.partitionBy("work").orderBy("days")
    finished = by_days.withColumn("n_open", F.sum("_n").over(at_least)).where("n_finished > 0")
    return finished.select(
        "work", "days", "n_open", "n_finished", F.product(1 - F.col("n_finished") / F.col("n_open")).over(up_to).alias("share_open")
    )


REPAIR_DURATION_BY_WORK_SQL = (
    "WITH h AS (" + PROJECT_STATUS_HISTORY_SQL + "), u AS (" + APPLY_PROJECT_UPDATES_SQL + "), "
    "r AS (SELECT source_id, min(valid_from) AS began, min(valid_from) FILTER (source_status = 'Complete') AS finished "
    "FROM h GROUP BY 1), "
    "d AS (SELECT regexp_replace(u.improvement, '^Install \\d+ taps nearby$', 'Install taps nearby') AS work, finished, "
    "datesub('day', began, coalesce(finished, (SELECT max(updated_at) FROM u))) AS days FROM r JOIN u USING (source_id)), "
    "n AS (SELECT work, days, count(finished) AS n_finished, "
    "(SELECT count(*) FROM d o WHERE o.work = d.work AND o.days >= d.days) AS n_open FROM d GROUP BY work, days) "
    "SELECT work, days, n_open, n_finished, product(1 - n_finished / n_open) OVER (PARTITION BY work ORDER BY days) AS share_open "
    "FROM n WHERE n_finished > 0"
)
