"""Segments of water sources: every source near its segment's mean, close to the best division."""

import numpy as np
from pyspark.sql import functions as F

from fieldsurvey.operators import segments
from fieldsurvey.sources import schemas as S


def test_measures_ignore_repeats_and_invalid_values(spark):
    src = spark.createDataFrame([("a", "river", 5), ("a", "river", 9), ("b", "well", None)], S.WATER_SOURCE)
    rows = [(1, "a", 10), (1, "a", 10), (2, "a", 40), (3, "a", None), (4, "b", -5)]
    visits = spark.createDataFrame(rows, "record_id long, source_id string, time_in_queue int")
    poll = spark.createDataFrame([("b", "Clean", -0.5, "Clean")], S.WELL_POLLUTION)
    got = {r.source_id: (r.people, r.queue, r.biological) for r in segments.source_measures(src, visits, poll).collect()}
    assert got == {"a": (9, 25.0, 0.0), "b": (0, 0.0, 0.0)}


def test_separate_groups_are_found(spark):
    draw = np.random.default_rng(1)
    centres = [(0, 0, 0), (8, 0, 0), (0, 8, 0), (0, 0, 8), (8, 8, 8)]
    points = [(f"{g}-{i}", *np.expm1(np.abs(draw.normal(c, 0.2)))) for g, c in enumerate(centres) for i in range(40)]
    table = spark.createDataFrame(
        [(n, int(p), float(q), float(b)) for n, p, q, b in points], "source_id string, people long, queue double, biological double"
    )
    found = segments.segment_water_sources(table).groupBy(F.substring("source_id", 1, 1).alias("g")).agg(F.collect_set("segment").alias("s"))
    groups = [tuple(r.s) for r in found.collect()]
    assert sorted(groups) == [(1,), (2,), (3,), (4,), (5,)]


def test_equal_sources_share_a_segment(spark):
    table = spark.createDataFrame([("a", 3, 1.0, 0.0), ("b", 3, 1.0, 0.0)], "source_id string, people long, queue double, biological double")
    assert len({r.segment for r in segments.segment_water_sources(table).collect()}) == 1
