"""Repeated stretches of words against a search by every period."""

import numpy as np
from pyspark.sql import functions as F

from fieldsurvey.llm import word_runs
from fieldsurvey.llm.sharing import share_package


def plain_runs(words):
    """Every maximal stretch with some period that is long enough, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_texts():
    """Made-up texts: few different words, planted repeats of all sizes, nested repeats and odd white space."""
    draw = np.random.default_rng(0)
    texts = [None, "", "  \n ", "one", "a " * 24, "a " * 23, "a b " * 200, " ".join("aab" * 40), "x\x0by\x85z \tx " * 20, "word " * 5000]
    for n in range(200):
        words = draw.integers(0, draw.integers(2, 50), draw.integers(1, 120)).tolist()
        for _ in range(draw.integers(0, 4)):
            at, period = draw.integers(0, len(words)), draw.integers(1, 12)
            part = words[at : at + period]
            words[at : at + period] = part * int(draw.integers(1, 14)) + part[: draw.integers(0, len(part) + 1)]
        texts.append(" ".join(map(str, words)))
    return texts


def test_equals_a_search_by_every_period(spark):
    share_package(spark)
    texts = made_texts()
    docs = spark.createDataFrame([(i % 150, text, "other") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in word_runs.collapse_runs(docs.repartition(3)).collect())
    wanted = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [] if i == 9 else plain_runs(words)
        if i == 9:  # too long for the plain search
            runs = [(0, 5000, 1)]
        repeats = {place for start, length, period in runs for place in range(start + period, start + length)}
        wanted.append((i % 150, runs, b" ".join(w for place, w in enumerate(words) if place not in repeats).decode()))
    assert found == sorted(wanted)
    assert sum(len(runs) for _, runs, _ in found) > 100


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert word_runs.collapse_runs(none).where(F.size("runs") > 0).count() == 0
