"""Approximate profiles against exact answers computed with Spark."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from fieldsurvey.functions import hour_label
from fieldsurvey.operators import approx
from fieldsurvey.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, root):
    return os.path.join(root, request.param)


def test_distinct_sites_within_5_percent(spark, folder):
    loc = read_table(spark, folder, "locations")
    got = {r.province_name: r.approx_sites for r in approx.approx_distinct_sites_per_province(loc).collect()}
    exact = {
        r.province_name: r.n
        for r in loc.where(F.col("province_name").isNotNull())
        .groupBy("province_name")
        .agg(F.countDistinct("location_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_distinct_sources_within_5_percent(spark, folder):
    visits = read_table(spark, folder, "visits")
    got = {r[0]: r[1] for r in approx.approx_distinct_sources_per_surveyor(visits).collect()}
    exact = {
        r[0]: r[1]
        for r in visits.where(F.col("assigned_employee_id").isNotNull())
        .groupBy("assigned_employee_id")
        .agg(F.countDistinct("source_id"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_queue_quantiles_within_rank_tolerance(spark, folder):
    visits = read_table(spark, folder, "visits")
    got = {r.hour_of_day: r for r in approx.approx_queue_quantiles_by_hour(visits).collect()}
    values = (
        visits.where(F.col("time_in_queue") != 0)
        .groupBy(hour_label("time_of_record").alias("h"))
        .agg(F.sort_array(F.collect_list("time_in_queue")).alias("v"))
        .collect()
    )
    assert set(got) == {r.h for r in values}
    for r in values:
        v, n = r.v, len(r.v)
        row = got[r.h]
        assert row.n_queues == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = bisect.bisect_left(v, value), bisect.bisect_right(v, value) - 1
            target = q * n
            assert lo <= hi
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n + 1


@pytest.mark.parametrize("sources", [15, 19])
def test_distinct_counts_of_many_small_groups(spark, sources):
    visits = spark.range(2_000 * sources).select(
        (F.col("id") % 2_000).alias("assigned_employee_id"), F.concat(F.lit("s"), F.col("id").cast("string")).alias("source_id")
    )
    counts = approx.approx_distinct_sources_per_surveyor(visits)
    assert counts.where(F.abs(F.col("approx_sources") - sources) > 0.05 * sources).count() == 0
