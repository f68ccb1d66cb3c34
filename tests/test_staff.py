"""Staff stored twice, against comparing every two of many made-up names."""

import itertools
import random

from fieldsurvey.operators import staff
from fieldsurvey.sources import schemas as S


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_equal_those_of_comparing_all(spark):
    draw = random.Random(6)
    rows = []
    for i in range(250):
        # Few letters and short names, so that many are alike and some are empty.
        name = "".join(draw.choice("ab ") for _ in range(draw.randrange(9))).strip()
        rows.append((i, " ".join(name.split()), draw.choice([None, "1", "2", "3"]), draw.choice("xy")))
    # The stored rows are written differently: capitals, accents, spaces, and signs in phone numbers.
    stored = [(i, f" {n.upper().replace('A', 'Á').replace(' ', '  ')}", p and f"+{p} ", None, "Surveyor", f"{t.upper()} ") for i, n, p, t in rows]
    found = staff.staff_stored_twice(spark.createDataFrame([*stored, (999, None, "1", None, "Surveyor", "x")], S.EMPLOYEE))
    want = set()
    for (i, a, p, t), (j, b, q, u) in itertools.combinations(rows, 2):
        if (p == q if p and q else t == u) and edits_between(a, b) <= 2:
            want.add((i, j, edits_between(a, b)))
    assert len(want) > 500
    got = list(map(tuple, found.collect()))
    assert len(got) == len(want) and set(got) == want


def test_no_staff(spark):
    assert staff.staff_stored_twice(spark.createDataFrame([], S.EMPLOYEE)).collect() == []
