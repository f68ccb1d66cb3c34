"""Factors of well contamination on made-up wells whose cause is known."""

import random

import pytest

from fieldsurvey.operators import contamination

SCHEMA = "source_id string, location_type string, province_name string, town_name string, number_of_people_served int, time_in_queue int, contaminated int"


def factors(spark, n, cause, seed=1):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        town = draw.randrange(60)
        well = (["Rural", "Urban"][town % 2], f"p{town % 7}", f"t{town}", draw.choice([None, *range(100, 900)]), draw.choice([None, *range(0, 500, 7)]))
        rows.append((f"s{i}", *well, int(cause(*well, draw))))
    found = contamination.well_contamination_factors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.factor for r in found) == sorted(contamination.FACTORS)
    assert [r.position for r in found] == [1, 2, 3, 4, 5]
    assert [r.importance for r in found] == sorted((r.importance for r in found), reverse=True)
    bad = sum(r[-1] for r in rows)
    assert all(r.baseline == (max(bad, n - bad) / n if n else None) for r in found)
    return found


@pytest.mark.parametrize(
    "factor, cause",
    [
        ("province_name", lambda kind, province, town, people, queue, draw: province == "p3"),
        ("town_name", lambda kind, province, town, people, queue, draw: town != "t8"),
        ("number_of_people_served", lambda kind, province, town, people, queue, draw: (people or 0) > 640),
        ("time_in_queue", lambda kind, province, town, people, queue, draw: queue == 210),
        ("time_in_queue", lambda kind, province, town, people, queue, draw: queue is None),
    ],
)
def test_single_cause_is_found(spark, factor, cause):
    found = factors(spark, 8000, cause)
    assert found[0].factor == factor and found[0].importance > 2 * abs(found[1].importance)
    assert found[0].accuracy >= 0.99


def test_chance_is_no_cause(spark):
    found = factors(spark, 3000, lambda *well: well[-1].random() < 0.4)
    assert found[0].accuracy >= found[0].baseline - 0.05
    assert all(abs(r.importance) < 0.03 for r in found)


def test_few_wells_and_none(spark):
    assert factors(spark, 9, lambda *well: True)[0].accuracy == 1.0
    assert [(r.importance, r.accuracy) for r in factors(spark, 0, None)] == [(0.0, None)] * 5
