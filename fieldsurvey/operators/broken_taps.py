"""Broken home taps that are neighbours and so probably share one broken pipe or reservoir."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import folded
from fieldsurvey.operators.locations import CLEAN_PLACE_NAMES_SQL, clean_place_names, place_spellings
from fieldsurvey.session import materialize

STREET = ["province", "town", "street"]

# A house number and the street after it, up to the first comma.
_ADDRESS_PATTERN = r"(?U)^\s*([0-9]+)\s*([^,]*?)\s*(?:,|\z)"


def street_addresses(sites: DataFrame) -> DataFrame:
    """Sites with house number and street (lower case) read from their address; sites lacking a part are left out."""
    part = lambda group: F.regexp_extract("address", _ADDRESS_PATTERN, group)
    rows = sites.select(
        "location_id",
        F.col("province_name").alias("province"),
        F.col("town_name").alias("town"),
        F.lower(part(2)).alias("street"),
        part(1).try_cast("bigint").alias("number"),
    )
    return rows.where("number IS NOT NULL AND street <> '' AND town <> '' AND province <> ''")


def broken_tap_clusters(visits: DataFrame, src: DataFrame, loc: DataFrame, max_gap: int = 10) -> DataFrame:
    """Groups of two or more broken home taps along a street, with the people one repair would help.

    Taps belong together if their house numbers differ by at most ``max_gap``,
    also through taps between them. Groups are cut where the next house number
    is further away; only the street's distinct numbers are put in order, so
    many taps at one address do not meet in one task.
    """
    people = F.greatest(F.max("number_of_people_served"), F.lit(0)).cast("bigint")
    taps = src.groupBy("source_id").agg(
        F.max(folded("type_of_water_source") == "tap_in_home_broken").alias("_broken"), people.alias("people")
    )
    placed = visits.where("visit_count = 1").select("source_id", "location_id").join(taps.where("_broken"), "source_id")
    # Only sites of broken taps are parsed, but spellings are counted over all sites, once.
    sites = street_addresses(clean_place_names(loc, materialize(place_spellings(loc))))
    at = placed.join(sites, "location_id").select("source_id", "people", *STREET, "number")

    in_order = Window.partitionBy(*STREET).orderBy("number")
    numbers = at.select(*STREET, "number").distinct().withColumn("_before", F.lag("number").over(in_order))
    opens = F.when(F.col("_before").isNull() | (F.col("number") - F.col("_before") > max_gap), F.col("number"))
    numbers = numbers.withColumn("_opens", opens).withColumn("first_number", F.max("_opens").over(in_order))

    group = [*STREET, "first_number"]
    members = at.join(numbers, [*STREET, "number"]).groupBy(*group, "source_id").agg(
        F.max("number").alias("last_number"), F.max("people").alias("people")
    )
    found = members.groupBy(*group).agg(
        F.max("last_number").alias("last_number"), F.count(F.lit(1)).alias("n_taps"), F.sum("people").alias("people")
    )
    return found.where("n_taps > 1").select(*group, "last_number", "n_taps", "people")


BROKEN_TAP_CLUSTERS_SQL = (
    "WITH l AS (" + CLEAN_PLACE_NAMES_SQL + "), s AS ("
    "SELECT location_id, province_name AS province, town_name AS town, "
    "lower(trim(regexp_extract(trim(address), '^[0-9]+([^,]*)', 1))) AS street, "
    "TRY_CAST(regexp_extract(trim(address), '^[0-9]+') AS BIGINT) AS number FROM l), "
    "p AS (SELECT source_id, coalesce(max(number_of_people_served), 0) AS people FROM water_source GROUP BY 1 "
    "HAVING bool_or(lower(trim(type_of_water_source)) = 'tap_in_home_broken')), "
    "t AS (SELECT DISTINCT province, town, street, number, source_id, people FROM visits "
    "JOIN p USING (source_id) JOIN s USING (location_id) "
    "WHERE visit_count = 1 AND number IS NOT NULL AND street <> '' AND town <> '' AND province <> ''), "
    # A group opens at each number without another one in the ten before it.
    "o AS (SELECT DISTINCT province, town, street, number FROM t a WHERE NOT EXISTS (SELECT 1 FROM t b WHERE "
    "b.province = a.province AND b.town = a.town AND b.street = a.street AND b.number < a.number AND b.number >= a.number - 10)), "
    "g AS (SELECT t.*, (SELECT max(o.number) FROM o WHERE o.province = t.province AND o.town = t.town "
    "AND o.street = t.street AND o.number <= t.number) AS first_number FROM t), "
    "d AS (SELECT province, town, street, first_number, source_id, max(number) AS number, max(people) AS people FROM g GROUP BY ALL) "
    "SELECT province, town, street, first_number, max(number) AS last_number, count(*) AS n_taps, "
    "CAST(sum(people) AS BIGINT) AS people FROM d GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"
)
