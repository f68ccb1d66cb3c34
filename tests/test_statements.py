"""Resembling statements, against comparing every two of many made-up texts."""

import math
import random

from fieldsurvey.operators import statements
from fieldsurvey.sources import schemas as S


def by_comparing_all(texts: list[frozenset]) -> dict[frozenset, list[float]]:
    """Each text's similarities to all others above 0, the highest first."""
    held = {w: sum(w in t for t in texts) for t in texts for w in t}
    weight = lambda words: sum(math.log(len(texts) / held[w]) for w in words)
    alike = lambda a, b: weight(a & b) / weight(a | b) if weight(a & b) > 0 else 0.0
    return {a: sorted(filter(None, (alike(a, b) for b in texts if b != a)), reverse=True) for a in texts}


def words_of(text: str) -> frozenset:
    return frozenset("".join(c if c.isalnum() else " " for c in text.lower()).split())


def check(spark, rows, k=3):
    found = statements.copied_statements(spark.createDataFrame(rows, S.AUDITOR_REPORT), k).collect()
    shown, sites = {}, {}
    for site, _, _, text in rows:
        if words := words_of(text or ""):
            shown[words] = min(shown.get(words, text), text)
            sites.setdefault(words, set()).add(site)
    want = by_comparing_all(list(shown))
    got = {}
    for row in found:
        got.setdefault(words_of(row.statement), []).append(row)
    assert got.keys() == want.keys()
    for words, links in got.items():
        links.sort(key=lambda r: r.position)
        assert {(r.statement, r.n_sites) for r in links} == {(shown[words], len(sites[words]))}
        assert [r.position for r in links] == list(range(1, len(links) + 1))
        if not want[words]:
            assert [(r.similar_statement, r.similarity) for r in links] == [(None, None)]
            continue
        assert len({r.similar_statement for r in links}) == len(links) == min(k, len(want[words]))
        assert all(abs(r.similarity - s) < 1e-9 for r, s in zip(links, want[words]))
    return found


def test_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(statements, "LISTED", 50)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(400):
        # Rare words are drawn less often; "the" is in most texts, and some texts are changed copies.
        text = [words[min(int(draw.expovariate(0.04)), 119)] for _ in range(draw.randrange(1, 12))] + ["the"] * (draw.random() < 0.7)
        if rows and draw.random() < 0.3:
            text = words_of(draw.choice(rows)[3]) | {draw.choice(words)}
        text = sorted(text, key=lambda _: draw.random())
        rows.append((f"s{i % 150}", "well", 5, draw.choice([" ", ", ", "!  "]).join(w.upper() if draw.random() < 0.2 else w for w in text)))
    check(spark, rows)


def test_odd_statements(spark):
    rows = [
        ("a", "well", 1, "Nobody came."), ("b", "well", 1, "nobody CAME"), ("b", "well", 2, "came, nobody!"),
        ("c", "well", 1, None), ("d", "well", 1, " ... "), ("e", "well", 1, "Élan 12"), ("f", "well", 1, "Nobody left"),
    ]
    found = check(spark, rows)
    assert {(r.statement, r.n_sites) for r in found} == {("Nobody came.", 2), ("Élan 12", 1), ("Nobody left", 1)}


def test_one_text_and_none(spark):
    assert len(check(spark, [("a", "well", 1, "Alone")])) == 1
    assert check(spark, []) == []
