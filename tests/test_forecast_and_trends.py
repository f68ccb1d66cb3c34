"""Expected queues, breaks in access trends and groups of broken taps, on small made-up tables."""

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldsurvey.operators import access, broken_taps, forecast
from fieldsurvey.sources import schemas as S
from helpers import rows_of


def all_splits(years, shares, cost):
    """Every split into runs of three or more years: its total, breaks and first positions."""
    n = len(years)
    for breaks in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), breaks):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in itertools.pairwise(edges)):
                fits = [np.polyfit(years[a:b] - years[a], shares[a:b], 1, full=True)[1] for a, b in itertools.pairwise(edges)]
                yield sum(float(f[0]) if len(f) else 0.0 for f in fits) + cost * breaks, breaks, cuts


def test_runs_are_the_best_of_all_splits():
    draw = random.Random(4)
    seen = set()
    for _ in range(60):
        n = draw.randrange(6, 14)
        years = np.array(sorted(draw.sample(range(2000, 2023), n)), dtype=float)
        steps = np.cumsum([draw.choice([0, 0, 0, 3, -4]) for _ in years])
        shares = steps + np.array([draw.choice([0, 0, 0.5]) for _ in years])
        splits = list(all_splits(years, shares, 5.0))
        limit = min(total for total, _, _ in splits) + 1e-6
        _, breaks, cuts = min((s for s in splits if s[0] <= limit), key=lambda s: s[1:])
        assert tuple(start for start, _, _ in access.steady_runs(years, shares, 5.0, 3))[1:] == cuts
        seen.add(breaks)
    assert len(seen) > 2


def test_of_equal_splits_the_earlier_break_wins():
    # Up and down again, the same from either end: one break after three years costs as much as one after six.
    shares = np.array([0.0, 0, 0, 50, 50, 50, 0, 0, 0])
    runs = lambda cost: [r[:2] for r in access.steady_runs(np.arange(9.0), shares, cost, 3)]
    assert (runs(10.0), runs(3_000.0), runs(9_000.0)) == ([(0, 3), (3, 6), (6, 9)], [(0, 3), (3, 9)], [(0, 9)])


def test_planted_breaks_are_found_and_steady_countries_have_none(spark):
    share = {
        "steady": lambda y: 20 + 1.5 * (y - 2000),
        "faster from 2010": lambda y: 20.0 if y < 2010 else 20.0 + 4 * (y - 2010),
    }
    rows = [(name, year, 1.0, f(year)) for name, f in share.items() for year in range(2000, 2021)]
    rows += [("one year", 2005, 1.0, 7.0), ("steady", 2021, 1.0, None), ("unknown", 2000, 1.0, None), rows[0]]
    found = access.access_trend_breaks(spark.createDataFrame(rows, S.GLOBAL_WATER_ACCESS)).collect()
    by_country = {name: [tuple(r)[1:] for r in sorted(found) if r["name"] == name] for name in {r["name"] for r in found}}
    assert by_country == {
        "steady": [(1, 2000, 2020, 21, 1.5)],
        "faster from 2010": [(1, 2000, 2009, 10, 0.0), (2, 2010, 2020, 11, 4.0)],
        "one year": [(1, 2005, 2005, 1, None)],
    }


@pytest.fixture(scope="module")
def tap_visits(spark):
    """Made-up visits to 40 taps whose queues differ by tap and are twice as long in the morning."""
    draw = random.Random(5)
    visits, start = [], datetime(2022, 1, 1)
    for i in range(6_000):
        tap, hour = min(draw.randrange(60), 39), draw.choice([7, 8, 13])
        queue = round((20 + 5 * tap) * (2 if hour < 12 else 1) * draw.uniform(0.8, 1.2))
        visits.append((i, f"l{tap}", f"s{tap}", start + timedelta(days=draw.randrange(300), hours=hour), 1, queue, 1))
    visits += [(6_010, "l50", "s50", start, 1, 60, 1), (6_011, "l39", "s39", start, 1, 0, 1), (6_013, "l39", "river", start, 1, 90, 1), visits[0]]
    src = [(f"s{tap}", " Shared_tap" if tap % 2 else "shared_tap", 10) for tap in (*range(40), 50)] + [("river", "river", 1)]
    loc = [(f"l{tap}", None, f"town {tap // 20}", "p", "Rural") for tap in range(40)]
    return spark.createDataFrame(visits, S.VISITS), spark.createDataFrame(src, S.WATER_SOURCE), spark.createDataFrame(loc, S.LOCATIONS)


def test_expected_queues_beat_plain_means_where_tap_and_hour_matter(tap_visits):
    visits, src, loc = tap_visits
    cells = forecast.queue_cells(visits, src)
    expected = forecast.expected_queues(cells, loc)
    error = forecast.held_out_errors(cells, expected).first()
    assert error["expected_queue"] < 0.3 * min(error["tap_mean"], error["hour_mean"])

    # The same errors from single visits.
    rows = [r for r in visits.distinct().collect() if r["time_in_queue"] > 0 and r["source_id"] not in ("river", "s50")]
    known, held = [r for r in rows if r["record_id"] % 10], [r for r in rows if r["record_id"] % 10 == 0]
    mean = lambda of: sum(r["time_in_queue"] for r in of) / len(of)
    by_tap = {s: mean([r for r in known if r["source_id"] == s]) for s in {r["source_id"] for r in known}}
    table = {(r["source_id"], r["hour_of_day"]): r for r in expected.collect()}
    squared = lambda guess: sum((r["time_in_queue"] - guess(r)) ** 2 for r in held) / len(held)
    assert error["n_visits"] == len(held)
    assert error["tap_mean"] == pytest.approx(squared(lambda r: by_tap[r["source_id"]]))
    assert error["expected_queue"] == pytest.approx(squared(lambda r: table[r["source_id"], f"{r['time_of_record'].hour:02d}:00"]["expected_queue"]))

    # A tap seen only in a held-out visit still has every hour.
    assert len(table) == 41 * 4 and min(r["expected_queue"] for r in table.values()) > 0
    assert {r["n_visits"] for (s, _), r in table.items() if s == "s50"} == {0}


def test_held_out_queues_have_no_influence(tap_visits):
    visits, src, loc = tap_visits
    other = visits.withColumn("time_in_queue", F.when(F.col("record_id") % 10 == 0, 5_000).otherwise(F.col("time_in_queue")))
    other = other.where("record_id <> 6011")
    first, second = (rows_of(forecast.expected_queues(forecast.queue_cells(v, src), loc)) for v in (visits, other))
    assert first == second


def test_taps_along_a_street(spark):
    addresses = ["2 Oak Road, North", " 12  oak road ", "22 OAK ROAD,", "33 Oak Road", "43 Oak Road", "12 Elm Road", "Oak Road", "14", "13 Oak Road", "15 Oak Road"]
    loc = [(f"l{i}", a, "Town" if i != 8 else None, "P", "Rural") for i, a in enumerate(addresses)]
    visits = [(i, f"l{i}", f"s{i}", datetime(2022, 1, 1), 1, 0, 1) for i in range(len(addresses))]
    # One tap with two sites in a group counts once; a later visit places nothing.
    visits += [(90, "l1", "s0", datetime(2022, 1, 1), 1, 0, 1), (91, "l3", "s0", datetime(2022, 1, 1), 2, 0, 1), visits[0]]
    src = [(f"s{i}", "well" if i == 9 else "tap_in_home_broken ", 100 + i) for i in range(len(addresses))]
    src += [("s2", "tap_in_home", 500), ("s1", "tap_in_home_broken", None)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((visits, S.VISITS), (src, S.WATER_SOURCE), (loc, S.LOCATIONS))]
    found = sorted(map(tuple, broken_taps.broken_tap_clusters(*tables).collect()))
    assert found == [("P", "Town", "oak road", 2, 22, 3, 100 + 101 + 500), ("P", "Town", "oak road", 33, 43, 2, 103 + 104)]
