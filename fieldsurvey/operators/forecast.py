"""The queue to expect at each shared tap and hour of day, also where a tap was rarely visited.

An estimate is the tap's usual level times the hour's factor. The level leans
on the tap's town, and the fewer visits a tap has, the more it does. How much
to lean is learnt from the visits: each is predicted from the others.

Visits are read once, into one row of sums for each tap and hour; squared
errors follow from those sums, so no later step touches single visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsurvey.functions import folded, hour_label
from fieldsurvey.session import materialize

# How many visits the town's level may count for in the level of a tap.
LEANINGS = [0.25, 1, 4, 16, 64, 256, 1024, 4096]
# The overall mean counts as this many visits in the level of a town and the factor of an hour.
STEADYING_VISITS = 10


def queue_cells(visits: DataFrame, src: DataFrame, hold_out_every: int = 10) -> DataFrame:
    """Per shared tap and hour, the number, sum and sum of squares of queues.

    Visits whose record id is divisible by ``hold_out_every`` are summed apart
    (``held_...``), to measure errors with.
    """
    taps = src.where(folded("type_of_water_source") == "shared_tap").select("source_id").distinct()
    rows = visits.where("time_in_queue > 0").dropDuplicates(["record_id"]).join(taps, "source_id", "left_semi")
    held = F.col("record_id") % hold_out_every == 0
    queue = F.col("time_in_queue").cast("double")

    def sums(of: Column, prefix: str) -> list[Column]:
        total = lambda value: F.sum(F.when(of, value).otherwise(0.0))
        return [F.count(F.when(of, 1)).alias(f"{prefix}n"), total(queue).alias(f"{prefix}total"), total(queue * queue).alias(f"{prefix}squares")]

    return rows.groupBy("source_id", hour_label("time_of_record").alias("hour_of_day")).agg(
        *sums(~held, ""), *sums(held, "held_"), F.min("location_id").alias("location_id")
    )


def _squared_error(estimate: Column, prefix: str = "") -> Column:
    """Sum of squared differences between a cell's queues and one estimate for all of them."""
    n, total, squares = (F.col(prefix + c) for c in ("n", "total", "squares"))
    return squares - 2 * estimate * total + n * estimate * estimate


def expected_queues(cells: DataFrame, loc: DataFrame) -> DataFrame:
    """The expected queue for every tap and every hour among ``cells``; held-out queues have no influence."""
    hours = {r["hour_of_day"]: r for r in cells.groupBy("hour_of_day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()}
    n_visits, total = (sum(r[c] for r in hours.values()) for c in ("n", "total"))
    overall = total / n_visits if n_visits else 1.0
    steady = lambda total, n: (total + STEADYING_VISITS * overall) / (n + STEADYING_VISITS)
    # At most 24 hours; an empty survey gets a table of its own type.
    factors = [F.struct(F.lit(h).alias("hour_of_day"), F.lit(steady(r["total"], r["n"]) / overall).alias("factor")) for h, r in sorted(hours.items())]
    factors = F.array(*factors) if factors else F.lit(None).cast("array<struct<hour_of_day:string,factor:double>>")
    factor = F.map_from_entries(factors)[F.col("hour_of_day")]

    # "weight" is the number of visits, each counted by the factor of its hour.
    taps = cells.groupBy("source_id").agg(
        F.sum("total").alias("tap_total"),
        F.sum(F.col("n") * factor).alias("tap_weight"),
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "n"))).alias("counts"),
        F.min("location_id").alias("location_id"),
    )
    places = loc.select("location_id", F.struct(folded("province_name"), folded("town_name")).cast("string").alias("place")).dropDuplicates(["location_id"])
    taps = taps.join(places, "location_id", "left").withColumn("place", F.coalesce("place", F.lit("")))
    towns = taps.groupBy("place").agg(steady(F.sum("tap_total"), F.sum("tap_weight")).alias("town_level"))
    taps = materialize(taps.join(towns, "place").drop("place", "location_id"))

    def error_without_itself(leaning: float) -> Column:
        # A visit with queue q is predicted as factor * (all - q) / others; both are linear in q.
        per_queue = factor / (F.col("tap_weight") - factor + leaning)
        known = F.col("tap_total") + leaning * F.col("town_level")
        return F.sum(F.when(F.col("n") > 0, (1 + per_queue) ** 2 * _squared_error(per_queue * known / (1 + per_queue))))

    errors = cells.join(taps, "source_id").agg(*[error_without_itself(k).alias(str(i)) for i, k in enumerate(LEANINGS)]).first()
    leaning = min(zip(errors, LEANINGS))[1] if n_visits else LEANINGS[0]
    level = (F.col("tap_total") + leaning * F.col("town_level")) / (F.col("tap_weight") + leaning)
    return taps.select("source_id", "counts", level.alias("level"), F.explode(factors).alias("hour")).select(
        "source_id",
        F.col("hour.hour_of_day").alias("hour_of_day"),
        F.coalesce(F.col("counts")[F.col("hour.hour_of_day")], F.lit(0)).cast("bigint").alias("n_visits"),
        (F.col("level") * F.col("hour.factor")).alias("expected_queue"),
    )


def held_out_errors(cells: DataFrame, expected: DataFrame) -> DataFrame:
    """Mean squared error on held-out visits: of the expected queue, of each tap's mean and of each hour's mean.

    Only visits count whose tap and hour both have other visits.
    """
    mean = lambda key: cells.groupBy(key).agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias(f"mean_of_{key}"))
    methods = {"expected_queue": "expected_queue", "tap_mean": "mean_of_source_id", "hour_mean": "mean_of_hour_of_day"}
    rows = cells.where("held_n > 0").join(mean("source_id"), "source_id").join(mean("hour_of_day"), "hour_of_day")
    rows = rows.where("mean_of_source_id IS NOT NULL AND mean_of_hour_of_day IS NOT NULL").join(expected.drop("n_visits"), ["source_id", "hour_of_day"])
    found = rows.agg(F.sum("held_n").alias("n_visits"), *[F.sum(_squared_error(F.col(c), "held_")).alias(m) for m, c in methods.items()])
    return found.select("n_visits", *[(F.col(m) / F.col("n_visits")).alias(m) for m in methods])
