"""The search for largest inner products against a plain search over all pairs."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldsurvey.llm import exact_search
from fieldsurvey.llm.sharing import share_package

SCHEMA = "vec_id long, vector array<long>, score string"


def plain_search(rows, k):
    """Every query's k best other rows; vectors are as Python numbers, so nothing overflows."""
    usable = [(i, v) for i, v in rows if i is not None and v and None not in v]
    answers = []
    for query in sorted({i for i, _ in usable if i % 3 == 0}):
        own = min(v for i, v in usable if i == query)
        scores = [(-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != query]
        answers += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return answers


def found(spark, rows, k):
    share_package(spark)
    table = spark.createDataFrame([(i, v, "other column") for i, v in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, exact_search.search(table, F.col("vec_id") % 3 == 0, k).collect()))


@pytest.mark.parametrize("spread", [1, 40, 3_000])
def test_equals_a_plain_search(spark, monkeypatch, spread):
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 50)  # several passes
    monkeypatch.setattr(exact_search, "SAMPLED", 10)
    draw = np.random.default_rng(spread)
    lengths = np.exp(draw.normal(0, 1, (400, 1)))  # long vectors cut many candidates off early
    rows = [(i, v) for i, v in enumerate((draw.normal(0, spread, (400, 19)) * lengths).astype(int).tolist())]
    assert found(spark, rows, 4) == plain_search(rows, 4)


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (3, [1, 2]), (4, [1, 2]), (4, [1, 2]), (5, [7]), (6, None), (7, [None, 1]), (8, []), (None, [1, 1]), (9, [0, 0, 0]), (12, [0, -5, 2]), (12, [0, 1, 2])]
    assert found(spark, rows, 3) == plain_search(rows, 3)


def test_products_beyond_double_precision(spark):
    rows = [(0, [2**31, 3]), (1, [2**31, 1]), (2, [2**31, 2]), (4, [2**31 - 1, 5])]
    assert found(spark, rows, 3) == plain_search(rows, 3)
    assert found(spark, [(0, [2**40]), (1, [2**40])], 1) == [(0, 1, 1, 2**63 - 1)]


def test_fewer_candidates_than_asked_for(spark):
    assert found(spark, [(0, [1]), (1, [2])], 5) == [(0, 1, 1, 2)]
    assert found(spark, [(0, [1])], 5) == []
    assert found(spark, [], 5) == []


@pytest.mark.parametrize("same", [False, True])
def test_memory_does_not_grow_with_all_pairs(same):
    draw = np.random.default_rng(1)
    queries, candidates = (np.ones((n, 8), np.int64) if same else draw.integers(-99, 99, (n, 8)) for n in (1_000, 4_000))
    answers = exact_search.Answers(np.arange(1_000), queries, 5)
    tracemalloc.start()
    answers.meet(np.arange(1_000, 5_000), candidates)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(answers.found[0]) == 5_000
    assert peak < 30e6  # one number for each pair would take 32 MB
