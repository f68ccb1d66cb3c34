"""Scoring texts for toxicity with a factorization machine over hashed terms.

A term is a word, the beginning of a word (insults are inflected and compounded)
or the note that such a beginning comes back in the text. Terms are hashed to 32
bits; those that go with toxic or clean labels become features. The machine has
a weight for each feature and a weight for each pair of them, through the
product of two short vectors, so that words which are only toxic together count
only together.

Labels are learned from a bounded sample for each class, while every text is
scored whole. Defined cases: a NULL or empty text has no terms and gets the
score of a text about which nothing is known; without texts of both labels every
score is the share of toxic ones (0 without any); NULL labels are not learned
from; rows that share an id, or have none, are scored each by its own text, and
of those that share a labelled one only one is learned from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.session import materialize

_WORDS = re.compile(r"\w+").findall
#: Lengths of word beginnings that are terms, and how often one must occur to count as coming back.
STEMS = (4, 5, 6, 7)
COMES_BACK = 3
REMEMBERED_WORDS = 200_000


def _hashed(term: str) -> int:
    return xxhash.xxh32_intdigest(term)


def text_terms(text: str | None) -> set[int]:
    """The hashed terms of a text."""
    stems: Counter = Counter()
    words = Counter(_WORDS((text or "").lower()))
    for word, n in words.items():
        for length in STEMS:
            if len(word) >= length:
                stems[word[:length]] += n
    back = (f"{stem}\n" for stem, n in stems.items() if n >= COMES_BACK)
    return {_hashed(t) for t in (*(f" {word}" for word in words), *stems, *back)}


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of the product of their factors)."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    _known: dict[str, tuple] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """The score of a whole text, from 0 to 1."""
        found: set[int] = set()
        stems: Counter = Counter()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        for word, n in Counter(_WORDS((text or "").lower())).items():
            known = self._known.get(word)
            if known is None:
                known = self._known[word] = self._features(word)
            if known:
                found.update(known[0])
                for stem in known[1]:
                    stems[stem] += n
        found.update(self.terms[h] for h in (_hashed(f"{s}\n") for s, n in stems.items() if n >= COMES_BACK) if h in self.terms)
        return self.score_features(sorted(found))

    def _features(self, word: str) -> tuple:
        """The features of a word itself, and its beginnings that are features when they come back; () if none."""
        stems = [word[:length] for length in STEMS if len(word) >= length]
        own = tuple(self.terms[h] for h in (_hashed(t) for t in (f" {word}", *stems)) if h in self.terms)
        back = tuple(s for s in stems if _hashed(f"{s}\n") in self.terms)
        return (own, back) if own or back else ()

    def score_features(self, found: list[int]) -> float:
        v = self.factors[found]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        z = self.bias + float(self.weights[found].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 5_000, n_features: int = 1_000, min_evidence: float = 25.0) -> FactorizationMachine:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``per_class`` documents of each label are read, drawn by the hash of
    their id before any text is touched. A term becomes a feature if its
    chi-square with the labels is at least ``min_evidence``, the ``n_features``
    strongest at most.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    total = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    drawn = [labels.where(F.col("toxic") == y).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                terms = pa.array([sorted(text_terms(text)) for text in part.column(2).to_pylist()], pa.list_(pa.int64()))
                yield pa.record_batch([*part.columns[:2], terms], names=["doc_id", "toxic", "terms"])

    # The drawn ids go to the documents, so their texts stay spread over the tasks that read them.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(materialize(drawn[0].unionByName(drawn[1]))), "doc_id")
    terms = texts.select("doc_id", "toxic", "text").mapInArrow(terms_of, "doc_id long, toxic int, terms array<long>")
    sample = materialize(terms.groupBy("doc_id", "toxic").agg(F.min("terms").alias("terms")))
    size = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(size) < 2:
        share = float(1 in size)
        return FactorizationMachine({}, float(np.log((share + 1e-12) / (1 - share + 1e-12))), np.zeros(0), np.zeros((0, 1)))
    with_term = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("n"))
    a, b, p, n = F.col("p").cast("double"), F.col("n").cast("double"), size[1], size[0]
    evidence = (p + n) * (a * (n - b) - b * (p - a)) ** 2 / ((a + b) * (p + n - a - b + 1) * p * n)
    chosen = with_term.select("term", evidence.alias("evidence")).where(F.col("evidence") >= min_evidence)
    terms = {r["term"]: i for i, r in enumerate(chosen.orderBy(F.desc("evidence"), "term").limit(n_features).collect())}
    wanted = F.array(*[F.lit(t) for t in terms]).cast("array<long>")
    rows = sample.orderBy("doc_id", "toxic").select("toxic", F.array_intersect("terms", wanted).alias("terms")).collect()
    y = np.array([r["toxic"] for r in rows], np.float32)
    found = [[terms[t] for t in r["terms"]] for r in rows]
    weight = np.where(y == 1, total[1] / size[1], total[0] / size[0]).astype(np.float32)
    return FactorizationMachine(terms, *_fit(found, y, weight / weight.mean(), len(terms)))


def _fit(found: list[list[int]], y: np.ndarray, weight: np.ndarray, width: int, factors: int = 8, epochs: int = 30, decay: float = 1e-4) -> tuple:
    """Weights and factors that minimise the weighted log loss, by Adam on small batches."""
    draw = np.random.default_rng(0)
    state = [np.zeros(1), np.zeros(width), draw.normal(0, 0.02, (width, factors))]
    first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    step = 0
    for epoch in range(epochs):
        for batch in np.array_split(draw.permutation(len(y)), max(1, len(y) // 256)):
            x = np.zeros((len(batch), width))
            for i, row in enumerate(batch):
                x[i, found[row]] = 1
            bias, w, v = state
            sums = x @ v
            z = bias[0] + x @ w + 0.5 * (sums**2 - x @ v**2).sum(1)
            error = weight[batch] * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[batch]) / len(batch)
            slopes = [np.array([error.sum()]), x.T @ error + decay * w, x.T @ (error[:, None] * sums) - v * (x.T @ error)[:, None] + decay * v]
            step += 1
            for s, m, q, g in zip(state, first, second, slopes):
                m += 0.1 * (g - m)
                q += 0.001 * (g * g - q)
                s -= 0.02 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.999**step)) + 1e-8)
    return float(state[0][0]), state[1], state[2]


def score_texts(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most n_features weights and factors

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = [shared.value.score(text) for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
