"""Country-level basic water access: population, yearly change, ranks, trend.

The country table is small and fixed in size; these are plain aggregates and
windows partitioned by country or year.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def country_population(gwa: DataFrame, name: str = "Tandoria", year: int | None = None) -> DataFrame:
    """Population of one country (name ignoring case) in people, summed over
    its stored rows (every year unless ``year`` is given), to 2 decimals."""
    rows = gwa.where(F.lower(F.col("name")) == F.lit(name.lower()))
    if year is not None:
        rows = rows.where(F.col("year") == year)
    return rows.agg(F.round(F.sum("pop_n") * 1000, 2).alias("total_population"))


COUNTRY_POPULATION_SQL = """
SELECT round(sum(pop_n) * 1000, 2) AS total_population
FROM global_water_access WHERE lower(name) = 'tandoria'
"""


def access_change(gwa: DataFrame) -> DataFrame:
    """Change in basic access since the country's previous stored row."""
    by_year = Window.partitionBy("name").orderBy("year")
    return gwa.select(
        "name", "year", (F.col("wat_bas_r") - F.lag("wat_bas_r").over(by_year)).alias("arc")
    )


ACCESS_CHANGE_SQL = """
SELECT name, year, wat_bas_r - lag(wat_bas_r) OVER (PARTITION BY name ORDER BY year) AS arc
FROM global_water_access
"""


def _distinct_measured(gwa: DataFrame) -> DataFrame:
    return gwa.dropDuplicates().where(F.col("wat_bas_r").isNotNull())


def country_access_rank(gwa: DataFrame) -> DataFrame:
    """Each year's ranking of countries by basic access (ties share a rank)."""
    rows = _distinct_measured(gwa).select("name", "year", "wat_bas_r")
    in_year = Window.partitionBy("year")
    return rows.select(
        "name",
        "year",
        "wat_bas_r",
        F.rank().over(in_year.orderBy(F.col("wat_bas_r").desc())).cast("int").alias("access_rank"),
        F.count(F.lit(1)).over(in_year).alias("n_ranked"),
    )


COUNTRY_ACCESS_RANK_SQL = """
WITH d AS (SELECT DISTINCT * FROM global_water_access WHERE wat_bas_r IS NOT NULL)
SELECT name, year, wat_bas_r,
       CAST(rank() OVER (PARTITION BY year ORDER BY wat_bas_r DESC) AS INTEGER) AS access_rank,
       count(*) OVER (PARTITION BY year) AS n_ranked
FROM d
"""


def _ordered_sum(values: F.Column) -> F.Column:
    # Sum in ascending order, so the result does not depend on row order.
    return F.aggregate(F.array_sort(values), F.lit(0.0), lambda acc, v: acc + v)


def access_trend_slope(gwa: DataFrame) -> DataFrame:
    """Least-squares slope of basic access against year, per country, in points per year.

    slope = (n*Sxy - Sx*Sy) / (n*Sxx - Sx^2). The year sums are exact integers;
    the two sums involving access values are taken in ascending order of the
    summands so they are reproducible. After repeats are removed a country has
    at most one row per year, so the per-country lists are bounded by the
    number of years.
    """
    rows = _distinct_measured(gwa)
    agg = rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum(F.col("year").cast("bigint")).alias("_sx"),
        F.sum(F.col("year").cast("bigint") * F.col("year")).alias("_sxx"),
        _ordered_sum(F.collect_list("wat_bas_r")).alias("_sy"),
        _ordered_sum(F.collect_list(F.col("year") * F.col("wat_bas_r"))).alias("_sxy"),
        F.countDistinct("year").alias("_years"),
    )
    numerator = F.col("n_years") * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    denominator = (F.col("n_years") * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast("double")
    return agg.select(
        "name", "n_years", F.when(F.col("_years") >= 2, numerator / denominator).alias("slope")
    )


ACCESS_TREND_SLOPE_SQL = """
WITH d AS (SELECT DISTINCT * FROM global_water_access WHERE wat_bas_r IS NOT NULL),
a AS (
  SELECT name, count(*) AS n, sum(CAST(year AS BIGINT)) AS sx, sum(CAST(year AS BIGINT) * year) AS sxx,
         list_reduce(list_sort(list(wat_bas_r)), lambda acc, v: acc + v, 0.0) AS sy,
         list_reduce(list_sort(list(year * wat_bas_r)), lambda acc, v: acc + v, 0.0) AS sxy,
         count(DISTINCT year) AS years
  FROM d GROUP BY name
)
SELECT name, n AS n_years,
       CASE WHEN years >= 2 THEN (n * sxy - sx * sy) / CAST(n * sxx - sx * sx AS DOUBLE) END AS slope
FROM a
"""


SAME_TOTAL = 1e-6


def steady_runs(years: np.ndarray, shares: np.ndarray, break_cost: float, min_years: int) -> list[tuple[int, int, float | None]]:
    """The best split of one series into runs with a straight line each, as (first position, end, slope).

    It has the least total of squared residuals plus ``break_cost`` for each
    break. Among equal totals fewer breaks win, then earlier ones.
    """
    n = len(years)

    def line(i: int, j: int) -> tuple[float, float | None]:
        x, y = years[i:j] - years[i:j].mean(), shares[i:j] - shares[i:j].mean()
        if j - i < 2:
            return 0.0, None
        slope = float(x @ y / (x @ x))
        return float(((y - slope * x) ** 2).sum()), slope

    if n < 2 * min_years:
        return [(0, n, line(0, n)[1])]
    error = {(i, j): line(i, j)[0] for i in range(n) for j in range(i + min_years, n + 1)}
    # rest[b][i]: the least error of the years from i on with b breaks.
    rest = [{i: error[i, n] for i in range(n - min_years + 1)}]
    while len(rest) < n // min_years:
        fewer = rest[-1]
        ways = {i: [error[i, j] + fewer[j] for j in fewer if (i, j) in error] for i in range(n)}
        rest.append({i: min(totals) for i, totals in ways.items() if totals})
    totals = [by_start[0] + breaks * break_cost for breaks, by_start in enumerate(rest)]
    limit = min(totals) + SAME_TOTAL
    breaks = next(b for b, total in enumerate(totals) if total <= limit)
    runs, start, spent = [], 0, breaks * break_cost
    for left in range(breaks, 0, -1):
        end = next(j for j in sorted(rest[left - 1]) if (start, j) in error and spent + error[start, j] + rest[left - 1][j] <= limit)
        runs.append((start, end, line(start, end)[1]))
        spent += error[start, end]
        start = end
    return [*runs, (start, n, line(start, n)[1])]


def access_trend_breaks(gwa: DataFrame, break_cost: float = 5.0, min_years: int = 3) -> DataFrame:
    """Each country's periods of steady progress in basic water access, with their yearly change in points.

    A new period starts where the pace changed enough to be worth
    ``break_cost``. Countries are spread over tasks; each has one row a year.
    """

    def split(country: pd.DataFrame) -> pd.DataFrame:
        country = country.sort_values("year")
        years = country["year"].to_numpy()
        runs = steady_runs(years.astype(float), country["share"].to_numpy(), break_cost, min_years)
        return pd.DataFrame(
            [
                (country["name"].iloc[0], number, years[i], years[j - 1], j - i, None if slope is None else round(slope, 6) + 0.0)
                for number, (i, j, slope) in enumerate(runs, start=1)
            ],
            columns=["name", "segment", "from_year", "to_year", "n_years", "slope"],
        )

    yearly = gwa.where("wat_bas_r IS NOT NULL").groupBy("name", "year").agg(F.max("wat_bas_r").alias("share"))
    return yearly.groupBy("name").applyInPandas(
        split, "name string, segment int, from_year int, to_year int, n_years bigint, slope double"
    )
