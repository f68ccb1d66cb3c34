"""From the survey to where help is needed: the joined first-visit table,
access shares by province and town, well contamination, queue standards and
headline tables per province.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import SOURCE_TYPES, folded, mean_of, percent, queued, whole_round

# Queue length (minutes) from which a shared tap needs more taps: the 30-minute standard.
QUEUE_LIMIT = 30


def first_visit_sites(visits: DataFrame, loc: DataFrame, src: DataFrame) -> DataFrame:
    """First visits joined to their site and source (inner joins, exact keys)."""
    first = visits.where(F.col("visit_count") == 1).select("location_id", "source_id", "time_in_queue")
    return first.join(
        loc.select("location_id", "address", "town_name", "province_name", "location_type"), "location_id"
    ).join(src.select("source_id", "type_of_water_source", "number_of_people_served"), "source_id")


def combined_analysis(visits: DataFrame, poll: DataFrame, loc: DataFrame, src: DataFrame) -> DataFrame:
    """One wide row per first visit: source type, place, people served, queue and
    well test result (NULL for sources without a test)."""
    rows = first_visit_sites(visits, loc, src).join(
        poll.select("source_id", "results"), "source_id", "left"
    )
    return rows.select(
        F.col("type_of_water_source").alias("source_type"),
        "town_name",
        "province_name",
        "location_type",
        "number_of_people_served",
        "time_in_queue",
        "results",
    )


FIRST_VISIT_SITES_FROM_SQL = """
FROM visits v
JOIN locations l ON v.location_id = l.location_id
JOIN water_source ws ON v.source_id = ws.source_id
"""


COMBINED_ANALYSIS_SQL = (
    "SELECT ws.type_of_water_source AS source_type, l.town_name, l.province_name, l.location_type, "
    "ws.number_of_people_served, v.time_in_queue, wp.results "
    + FIRST_VISIT_SITES_FROM_SQL
    + " LEFT JOIN well_pollution wp ON ws.source_id = wp.source_id WHERE v.visit_count = 1"
)


def source_share(combined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-number percentage of people on each of the five source types per group.

    ``combined`` needs ``source_type``, ``number_of_people_served`` and the
    group keys: ``share_rows`` (first visits with site and source) or
    ``combined_analysis``.

    One aggregate computes the five type sums and the total together, so the
    total is never joined back. Types are compared trimmed and ignoring case;
    the total includes every type; NULL group keys drop out.
    """
    people = F.coalesce(F.col("number_of_people_served"), F.lit(0))
    kind = folded("source_type")
    sums = [F.sum(F.when(kind == t, people).otherwise(0)).alias(f"_{t}") for t in SOURCE_TYPES]
    grouped = (
        combined.where(_all_not_null(keys))
        .groupBy(*keys)
        .agg(F.sum("number_of_people_served").alias("_total"), *sums)
    )
    return grouped.select(
        *keys, *[whole_round(percent(F.col(f"_{t}"), F.col("_total"))).alias(t) for t in SOURCE_TYPES]
    )


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def share_rows(visits: DataFrame, loc: DataFrame, src: DataFrame) -> DataFrame:
    """First visits with the place and source columns the share reports need.

    Well tests are not joined: they do not change the shares, and a repeated
    test row would otherwise multiply its source's people.
    """
    return first_visit_sites(visits, loc, src).select(
        F.col("type_of_water_source").alias("source_type"), "town_name", "province_name", "number_of_people_served"
    )


def province_source_share(combined: DataFrame) -> DataFrame:
    """Per province, the percentage of people served by each source type."""
    return source_share(combined, ["province_name"])


def town_source_share(combined: DataFrame) -> DataFrame:
    """Per province and town, the percentage of people served by each source type."""
    return source_share(combined, ["province_name", "town_name"])


def _source_share_sql(keys: str) -> str:
    cells = ", ".join(
        f"CAST(round(100 * sum(CASE WHEN lower(trim(source_type, ' ')) = '{t}' "
        f"THEN coalesce(number_of_people_served, 0) ELSE 0 END) "
        f"/ NULLIF(sum(number_of_people_served), 0)) AS BIGINT) AS {t}"
        for t in SOURCE_TYPES
    )
    where = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    rows = (
        "SELECT ws.type_of_water_source AS source_type, l.town_name, l.province_name, "
        "ws.number_of_people_served " + FIRST_VISIT_SITES_FROM_SQL + " WHERE v.visit_count = 1"
    )
    return f"WITH c AS ({rows}) SELECT {keys}, {cells} FROM c WHERE {where} GROUP BY {keys}"


PROVINCE_SOURCE_SHARE_SQL = _source_share_sql("province_name")


TOWN_SOURCE_SHARE_SQL = _source_share_sql("province_name, town_name")


def broken_tap_share(town_share: DataFrame) -> DataFrame:
    """Share of home taps that are broken per town, from the rounded town percentages."""
    b, w = F.col("tap_in_home_broken"), F.col("tap_in_home")
    return town_share.select(
        "province_name", "town_name", whole_round(percent(b, b + w)).alias("pct_broken_taps")
    )


BROKEN_TAP_SHARE_SQL = (
    "WITH t AS (" + TOWN_SOURCE_SHARE_SQL + ") "
    "SELECT province_name, town_name, "
    "CAST(round(100 * tap_in_home_broken / NULLIF(tap_in_home_broken + tap_in_home, 0)) AS BIGINT) "
    "AS pct_broken_taps FROM t"
)


def source_visits(src: DataFrame, poll: DataFrame, visits: DataFrame, loc: DataFrame) -> DataFrame:
    """Every visit with its source, the source's well test (if any) and its site.

    The visits meet the sources and the tests on ``source_id`` (one shuffle
    key for both joins), then the sites on ``location_id``.
    """
    v = visits.select("source_id", "location_id", "visit_count", "time_in_queue")
    rows = v.join(src.select("source_id", "type_of_water_source"), "source_id").join(
        poll.select("source_id", "results"), "source_id", "left"
    )
    return rows.join(loc.select("location_id", "address", "town_name", "province_name"), "location_id")


def source_site_details(src: DataFrame, repaired_poll: DataFrame, visits: DataFrame, loc: DataFrame) -> DataFrame:
    """Every visit's address and place with its source id, type and well test result."""
    return source_visits(src, repaired_poll, visits, loc).select(
        "address", "town_name", "province_name", "source_id", "type_of_water_source", "results"
    )


SOURCE_VISITS_FROM_SQL = """
FROM water_source ws
LEFT JOIN (
  SELECT source_id, CASE WHEN lower(results) = 'clean' AND biological > 0.01 THEN 'Contaminated: Biological'
                         ELSE results END AS results
  FROM well_pollution
) wp ON ws.source_id = wp.source_id
JOIN visits v ON ws.source_id = v.source_id
JOIN locations l ON v.location_id = l.location_id
"""


SOURCE_SITE_DETAILS_SQL = (
    "SELECT l.address, l.town_name, l.province_name, ws.source_id, ws.type_of_water_source, wp.results "
    + SOURCE_VISITS_FROM_SQL
)


def contaminated_wells_by_town(
    visits: DataFrame, loc: DataFrame, src: DataFrame, repaired_poll: DataFrame
) -> DataFrame:
    """First-visited wells per town: clean, biological, chemical, and people on contaminated ones."""
    rows = combined_analysis(visits, repaired_poll, loc, src).where(
        (folded("source_type") == "well") & F.col("province_name").isNotNull() & F.col("town_name").isNotNull()
    )
    result = F.lower(F.col("results"))
    bio = result == "contaminated: biological"
    chem = result == "contaminated: chemical"
    return rows.groupBy("province_name", "town_name").agg(
        F.count(F.lit(1)).alias("n_wells"),
        F.count(F.when(bio, 1)).alias("n_biological"),
        F.count(F.when(chem, 1)).alias("n_chemical"),
        F.count(F.when(result == "clean", 1)).alias("n_clean"),
        F.coalesce(
            F.sum(F.when(bio | chem, F.col("number_of_people_served"))), F.lit(0)
        ).cast("bigint").alias("people_on_contaminated"),
    )


CONTAMINATED_WELLS_BY_TOWN_SQL = (
    "WITH rp AS (SELECT source_id, CASE WHEN lower(results) = 'clean' AND biological > 0.01 "
    "THEN 'Contaminated: Biological' ELSE results END AS results FROM well_pollution), "
    "c AS (SELECT ws.type_of_water_source AS source_type, l.town_name, l.province_name, "
    "ws.number_of_people_served, lower(rp.results) AS r "
    + FIRST_VISIT_SITES_FROM_SQL
    + " LEFT JOIN rp ON rp.source_id = ws.source_id WHERE v.visit_count = 1) "
    "SELECT province_name, town_name, count(*) AS n_wells, "
    "count(CASE WHEN r = 'contaminated: biological' THEN 1 END) AS n_biological, "
    "count(CASE WHEN r = 'contaminated: chemical' THEN 1 END) AS n_chemical, "
    "count(CASE WHEN r = 'clean' THEN 1 END) AS n_clean, "
    "CAST(coalesce(sum(CASE WHEN r IN ('contaminated: biological', 'contaminated: chemical') "
    "THEN number_of_people_served END), 0) AS BIGINT) AS people_on_contaminated "
    "FROM c WHERE lower(trim(source_type, ' ')) = 'well' AND province_name IS NOT NULL "
    "AND town_name IS NOT NULL GROUP BY 1, 2"
)


def long_queue_share_by_town(
    visits: DataFrame, loc: DataFrame, src: DataFrame, limit: int = QUEUE_LIMIT
) -> DataFrame:
    """Per town, the share of first-visited shared taps whose queue reaches ``limit``."""
    rows = first_visit_sites(visits, loc, src).where(
        (folded("type_of_water_source") == "shared_tap")
        & F.col("province_name").isNotNull()
        & F.col("town_name").isNotNull()
    )
    agg = rows.groupBy("province_name", "town_name").agg(
        F.count(F.lit(1)).alias("n_taps"), F.count(F.when(F.col("time_in_queue") >= limit, 1)).alias("n_over")
    )
    return agg.withColumn("pct_over", percent(F.col("n_over"), F.col("n_taps")))


LONG_QUEUE_SHARE_BY_TOWN_SQL = (
    "SELECT l.province_name, l.town_name, count(*) AS n_taps, "
    "count(CASE WHEN v.time_in_queue >= 30 THEN 1 END) AS n_over, "
    "100 * count(CASE WHEN v.time_in_queue >= 30 THEN 1 END) / count(*) AS pct_over "
    + FIRST_VISIT_SITES_FROM_SQL
    + " WHERE v.visit_count = 1 AND lower(trim(ws.type_of_water_source, ' ')) = 'shared_tap' "
    "AND l.province_name IS NOT NULL AND l.town_name IS NOT NULL GROUP BY 1, 2"
)


def province_access_summary(visits: DataFrame, loc: DataFrame, src: DataFrame) -> DataFrame:
    """Per province: first-visited sources, people served, mean queue and rural share."""
    rows = first_visit_sites(visits, loc, src).where(F.col("province_name").isNotNull())
    q = queued()
    rural = folded("location_type") == "rural"
    agg = rows.groupBy("province_name").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.coalesce(F.sum("number_of_people_served"), F.lit(0)).cast("bigint").alias("people_served"),
        mean_of(F.sum(q), F.count(q)).alias("avg_queue"),
        F.count(F.when(rural, 1)).alias("_rural"),
    )
    return agg.select(
        "province_name", "n_sources", "people_served", "avg_queue",
        percent(F.col("_rural"), F.col("n_sources")).alias("pct_rural"),
    )


PROVINCE_ACCESS_SUMMARY_SQL = (
    "SELECT l.province_name, count(*) AS n_sources, "
    "CAST(coalesce(sum(ws.number_of_people_served), 0) AS BIGINT) AS people_served, "
    "sum(NULLIF(v.time_in_queue, 0)) / NULLIF(count(NULLIF(v.time_in_queue, 0)), 0) AS avg_queue, "
    "100 * count(CASE WHEN lower(trim(l.location_type, ' ')) = 'rural' THEN 1 END) / count(*) AS pct_rural "
    + FIRST_VISIT_SITES_FROM_SQL
    + " WHERE v.visit_count = 1 AND l.province_name IS NOT NULL GROUP BY 1"
)


def river_reliance_by_province(visits: DataFrame, loc: DataFrame, src: DataFrame) -> DataFrame:
    """Per province, river sources and the people relying on them among first
    visits, ranked: where to send water trucks and well-drilling crews first."""
    rows = first_visit_sites(visits, loc, src).where(F.col("province_name").isNotNull())
    river = folded("type_of_water_source") == "river"
    people = F.col("number_of_people_served")
    agg = rows.groupBy("province_name").agg(
        F.count(F.when(river, 1)).alias("n_river_sources"),
        F.coalesce(F.sum(F.when(river, people)), F.lit(0)).cast("bigint").alias("people_on_rivers"),
        F.sum(people).alias("_people"),
    )
    by_people = Window.orderBy(F.col("people_on_rivers").desc())
    return agg.select(
        "province_name",
        "n_river_sources",
        "people_on_rivers",
        percent(F.col("people_on_rivers"), F.col("_people")).alias("pct_people_on_rivers"),
        F.rank().over(by_people).cast("int").alias("river_rank"),
    )


RIVER_RELIANCE_BY_PROVINCE_SQL = (
    "WITH a AS (SELECT l.province_name, "
    "count(CASE WHEN lower(trim(ws.type_of_water_source, ' ')) = 'river' THEN 1 END) AS n_river_sources, "
    "CAST(coalesce(sum(CASE WHEN lower(trim(ws.type_of_water_source, ' ')) = 'river' "
    "THEN ws.number_of_people_served END), 0) AS BIGINT) AS people_on_rivers, "
    "sum(ws.number_of_people_served) AS people "
    + FIRST_VISIT_SITES_FROM_SQL
    + " WHERE v.visit_count = 1 AND l.province_name IS NOT NULL GROUP BY 1) "
    "SELECT province_name, n_river_sources, people_on_rivers, "
    "100 * people_on_rivers / NULLIF(people, 0) AS pct_people_on_rivers, "
    "CAST(rank() OVER (ORDER BY people_on_rivers DESC) AS INTEGER) AS river_rank FROM a"
)


def shared_tap_crowding_by_town(visits: DataFrame, loc: DataFrame, src: DataFrame) -> DataFrame:
    """Per town, first-visited shared taps, the people on them, people per tap
    and the mean queue: towns where many people share few taps."""
    rows = first_visit_sites(visits, loc, src).where(
        (folded("type_of_water_source") == "shared_tap")
        & F.col("province_name").isNotNull()
        & F.col("town_name").isNotNull()
    )
    people = F.col("number_of_people_served")
    q = queued()
    return rows.groupBy("province_name", "town_name").agg(
        F.count(F.lit(1)).alias("n_shared_taps"),
        F.coalesce(F.sum(people), F.lit(0)).cast("bigint").alias("people_on_shared_taps"),
        mean_of(F.sum(people), F.count(people)).alias("avg_people_per_tap"),
        mean_of(F.sum(q), F.count(q)).alias("avg_queue"),
    )


SHARED_TAP_CROWDING_BY_TOWN_SQL = (
    "SELECT l.province_name, l.town_name, count(*) AS n_shared_taps, "
    "CAST(coalesce(sum(ws.number_of_people_served), 0) AS BIGINT) AS people_on_shared_taps, "
    "sum(ws.number_of_people_served) / NULLIF(count(ws.number_of_people_served), 0) AS avg_people_per_tap, "
    "sum(NULLIF(v.time_in_queue, 0)) / NULLIF(count(NULLIF(v.time_in_queue, 0)), 0) AS avg_queue "
    + FIRST_VISIT_SITES_FROM_SQL
    + " WHERE v.visit_count = 1 AND lower(trim(ws.type_of_water_source, ' ')) = 'shared_tap' "
    "AND l.province_name IS NOT NULL AND l.town_name IS NOT NULL GROUP BY 1, 2"
)


def national_headline_figures(loc: DataFrame, src: DataFrame, repaired_poll: DataFrame, visits: DataFrame) -> DataFrame:
    """One row of figures for the whole country, over all stored rows.

    Shares of people weigh each source by the people it serves; broken home
    taps are a share of the people on home taps.
    """
    kind, people = folded("type_of_water_source"), F.col("number_of_people_served")
    on = lambda *kinds: F.coalesce(F.sum(F.when(kind.isin(*kinds), people)), F.lit(0))
    share = lambda part, whole: whole_round(percent(part, whole))
    rows = F.count(F.lit(1))
    parts = [
        loc.agg(share(F.count(F.when(folded("location_type") == "rural", 1)), rows).alias("pct_rural")),
        src.agg(
            share(on("shared_tap"), F.sum(people)).alias("pct_shared_tap"),
            F.avg(F.when(kind == "shared_tap", people)).alias("people_per_shared_tap"),
            share(on("tap_in_home", "tap_in_home_broken"), F.sum(people)).alias("pct_home_tap"),
            share(on("tap_in_home_broken"), on("tap_in_home", "tap_in_home_broken")).alias("pct_home_tap_broken"),
            share(on("well"), F.sum(people)).alias("pct_well"),
        ),
        repaired_poll.agg(share(F.count(F.when(F.lower("results") == "clean", 1)), rows).alias("pct_wells_clean")),
        visits.agg(F.avg(queued()).alias("avg_queue")),
    ]
    figures = [c for part in parts for c in part.columns]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    return together.agg(*[F.max(c).alias(c) for c in figures])


NATIONAL_HEADLINE_FIGURES_SQL = """
WITH s AS (
  SELECT lower(trim(type_of_water_source, ' ')) AS kind, number_of_people_served AS people FROM water_source
), t AS (
  SELECT sum(people) AS everyone, coalesce(sum(people) FILTER (kind = 'shared_tap'), 0) AS shared,
         avg(people) FILTER (kind = 'shared_tap') AS per_tap,
         coalesce(sum(people) FILTER (kind IN ('tap_in_home', 'tap_in_home_broken')), 0) AS home,
         coalesce(sum(people) FILTER (kind = 'tap_in_home_broken'), 0) AS broken,
         coalesce(sum(people) FILTER (kind = 'well'), 0) AS well
  FROM s
)
SELECT (SELECT CAST(round(100.0 * count(*) FILTER (lower(trim(location_type, ' ')) = 'rural') / nullif(count(*), 0)) AS BIGINT)
        FROM locations) AS pct_rural,
       CAST(round(100.0 * shared / nullif(everyone, 0)) AS BIGINT) AS pct_shared_tap,
       per_tap AS people_per_shared_tap,
       CAST(round(100.0 * home / nullif(everyone, 0)) AS BIGINT) AS pct_home_tap,
       CAST(round(100.0 * broken / nullif(home, 0)) AS BIGINT) AS pct_home_tap_broken,
       CAST(round(100.0 * well / nullif(everyone, 0)) AS BIGINT) AS pct_well,
       (SELECT CAST(round(100.0 * count(*) FILTER (lower(results) = 'clean' AND NOT coalesce(biological > 0.01, false))
                    / nullif(count(*), 0)) AS BIGINT) FROM well_pollution) AS pct_wells_clean,
       (SELECT avg(nullif(time_in_queue, 0)) FROM visits) AS avg_queue
FROM t
"""
