"""Approximate profiles that stay cheap on very large tables.

Distinct counts use HyperLogLog sketches and quantiles use Greenwald-Khanna
summaries; both are merged map-side, so a skewed group (one surveyor with a
large share of all visits) never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.functions import hour_label

# Binary logarithm of the sketch's buckets. The reports allow 5% error in every
# group, small ones included; 14 keeps the largest error seen under 2%.
SKETCH_SIZE = 14
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_sites_per_province(loc: DataFrame, lg_buckets: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct site ids per province (NULL province dropped)."""
    return (
        loc.where(F.col("province_name").isNotNull())
        .groupBy("province_name")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("location_id", lg_buckets)).alias("approx_sites"))
    )


def approx_distinct_sources_per_surveyor(visits: DataFrame, lg_buckets: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct source ids visited by each surveyor (NULL id dropped)."""
    return (
        visits.where(F.col("assigned_employee_id").isNotNull())
        .groupBy("assigned_employee_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("source_id", lg_buckets)).alias("approx_sources"))
    )


def approx_queue_quantiles_by_hour(visits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of non-zero queues per hour."""
    kept = visits.where(F.col("time_in_queue") != 0)
    agg = kept.groupBy(hour_label("time_of_record").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_queues"),
        F.percentile_approx("time_in_queue", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "hour_of_day",
        "n_queues",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )
