"""Counting surveyed sites by town, province and location type, and one spelling for each place."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import percent


def _count_by(loc: DataFrame, keys: list[str], alias: str) -> DataFrame:
    return loc.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def locations_per_town(loc: DataFrame) -> DataFrame:
    """Site rows per town name, largest first; same-named towns merge."""
    return _count_by(loc, ["town_name"], "records_per_town").orderBy(F.col("records_per_town").desc())


LOCATIONS_PER_TOWN_SQL = """
SELECT town_name, count(*) AS records_per_town FROM locations GROUP BY town_name
"""


def locations_per_province(loc: DataFrame) -> DataFrame:
    """Site rows per province, largest first."""
    return _count_by(loc, ["province_name"], "records_per_province").orderBy(
        F.col("records_per_province").desc()
    )


LOCATIONS_PER_PROVINCE_SQL = """
SELECT province_name, count(*) AS records_per_province FROM locations GROUP BY province_name
"""


def locations_per_province_town(loc: DataFrame) -> DataFrame:
    """Site rows per (province, town); province ascending (NULL first), count descending."""
    return _count_by(loc, ["province_name", "town_name"], "records_per_town").orderBy(
        F.col("province_name").asc_nulls_first(), F.col("records_per_town").desc()
    )


LOCATIONS_PER_PROVINCE_TOWN_SQL = """
SELECT province_name, town_name, count(*) AS records_per_town
FROM locations GROUP BY province_name, town_name
"""


def locations_per_type(loc: DataFrame) -> DataFrame:
    """Site rows per location type value, smallest first."""
    return _count_by(loc, ["location_type"], "num_sources").orderBy("num_sources")


LOCATIONS_PER_TYPE_SQL = """
SELECT location_type, count(*) AS num_sources FROM locations GROUP BY location_type
"""


def location_type_share(loc: DataFrame) -> DataFrame:
    """Each location type's count and percentage of all site rows, unrounded."""
    per_type = _count_by(loc, ["location_type"], "num_sources")
    total = per_type.agg(F.sum("num_sources")).scalar()
    return per_type.withColumn("pct", percent(F.col("num_sources"), total))


LOCATION_TYPE_SHARE_SQL = """
SELECT location_type, count(*) AS num_sources,
       100 * count(*) / (SELECT count(*) FROM locations) AS pct
FROM locations GROUP BY location_type
"""


def _stripped(name: Column) -> Column:
    return F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")


def without_accents(text: Column) -> Column:
    """``text`` without accents. Spark has no Unicode decomposition, so this runs in Python."""

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: x and "".join(c for c in unicodedata.normalize("NFD", x) if not unicodedata.category(c).startswith("M")))

    return plain(text)


def place_spellings(loc: DataFrame) -> DataFrame:
    """Every stored (province, town, location type) with the spellings to use and its number of sites.

    Names are alike if they are equal without white space at the ends, letter
    case and accents. Alike names take the commonest spelling, counted over
    sites; ties go to the first by code point. Towns are alike within their
    province only. The table has one row per distinct place, not per site.
    """
    names = ["province_name", "town_name", "location_type"]
    places = loc.dropDuplicates(["location_id"]).groupBy(*names).agg(F.count(F.lit(1)).alias("n_sites"))
    places = places.select(
        "*", *[_stripped(F.col(c)).alias(f"_text_{c}") for c in names]
    ).select("*", *[without_accents(F.lower(f"_text_{c}")).alias(f"_key_{c}") for c in names])
    for name, alike in {
        "province_name": ["_key_province_name"],
        "town_name": ["_key_province_name", "_key_town_name"],
        "location_type": ["_key_location_type"],
    }.items():
        text = f"_text_{name}"
        places = places.withColumn("_n", F.sum("n_sites").over(Window.partitionBy(*alike, text)))
        commonest = Window.partitionBy(*alike).orderBy(F.desc("_n"), text)
        places = places.withColumn(f"clean_{name}", F.first(text).over(commonest))
    return places.select(*names, *[f"clean_{c}" for c in names], "n_sites")


def clean_place_names(loc: DataFrame, spellings: DataFrame) -> DataFrame:
    """One row per site, with its place names in the spellings of ``place_spellings``."""
    sites = loc.dropDuplicates(["location_id"])
    names = ["province_name", "town_name", "location_type"]
    stored = spellings.select(*[F.col(c).alias(f"_{c}") for c in names], *[f"clean_{c}" for c in names])
    same = sites[names[0]].eqNullSafe(stored[f"_{names[0]}"])
    for c in names[1:]:
        same = same & sites[c].eqNullSafe(stored[f"_{c}"])
    return sites.join(stored, same).select(
        "location_id", "address", *[F.col(f"clean_{c}").alias(c) for c in ("town_name", "province_name", "location_type")]
    )


def replaced_spellings(spellings: DataFrame) -> DataFrame:
    """Each spelling that was replaced: column, province (for towns), spelling, replacement and number of sites."""
    parts = [
        spellings.where(~F.col(c).eqNullSafe(F.col(f"clean_{c}")))
        .groupBy(
            F.lit(c).alias("column_name"),
            (F.col("clean_province_name") if c == "town_name" else F.lit(None).cast("string")).alias("province_name"),
            F.col(c).alias("spelling"),
            F.col(f"clean_{c}").alias("replacement"),
        )
        .agg(F.sum("n_sites").alias("n_sites"))
        for c in ("province_name", "town_name", "location_type")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CLEAN_PLACE_NAMES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (location_id) *, trim(town_name) AS t, trim(province_name) AS p, trim(location_type) AS l FROM locations
), k AS (
  SELECT *, strip_accents(lower(t)) AS tk, strip_accents(lower(p)) AS pk, strip_accents(lower(l)) AS lk FROM s
), n AS (
  SELECT *, count(*) OVER (PARTITION BY pk, p) AS pn, count(*) OVER (PARTITION BY pk, tk, t) AS tn,
         count(*) OVER (PARTITION BY lk, l) AS ln
  FROM k
)
SELECT location_id, address,
       first_value(t) OVER (PARTITION BY pk, tk ORDER BY tn DESC, t) AS town_name,
       first_value(p) OVER (PARTITION BY pk ORDER BY pn DESC, p) AS province_name,
       first_value(l) OVER (PARTITION BY lk ORDER BY ln DESC, l) AS location_type
FROM n
"""
