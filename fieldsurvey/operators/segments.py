"""Segmenting water sources by how many people use them, how long they queue and how contaminated they are."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.session import materialize

MEASURES = ["people", "queue", "biological"]


def source_measures(src: DataFrame, visits: DataFrame, poll: DataFrame) -> DataFrame:
    """Per source: people served, mean queue and biological reading; 0 where nothing valid is known."""
    people = src.groupBy("source_id").agg(F.max("number_of_people_served").alias("people"))
    # Sorting rows to their source first lets dropping repeats and averaging share one shuffle.
    stays = visits.select("source_id", "record_id", "time_in_queue").repartition("source_id").dropDuplicates(["source_id", "record_id"])
    queue = stays.where("time_in_queue >= 0").groupBy("source_id").agg(F.avg("time_in_queue").alias("queue"))
    tests = poll.groupBy("source_id").agg(F.max("biological").alias("biological"))
    rows = people.join(queue, "source_id", "left").join(tests, "source_id", "left")
    known = lambda c, kind: F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast(kind).alias(c)
    return rows.select("source_id", known("people", "bigint"), known("queue", "double"), known("biological", "double"))


def segment_water_sources(measures: DataFrame, k: int = 5, starts: int = 3) -> DataFrame:
    """``measures`` with a ``segment`` from 1 to ``k``: k-means over the scaled logarithms of the three measures.

    The best of ``starts`` runs from different starting points is used. With no
    more than ``k`` different rows of measures, each has a segment of its own.
    """
    measures = materialize(measures)
    kinds = measures.select(*MEASURES).distinct().limit(k + 1).collect()
    if len(kinds) <= k:
        alone = [F.when(reduce(and_, [F.col(c) == row[c] for c in MEASURES]), i) for i, row in enumerate(sorted(kinds), start=1)]
        return measures.withColumn("segment", F.coalesce(*alone, F.lit(None)).cast("int"))
    logs = [F.log1p(c).alias(f"_{c}") for c in MEASURES]
    table = VectorAssembler(inputCols=[f"_{c}" for c in MEASURES], outputCol="_logs").transform(measures.select("*", *logs))
    scaler = StandardScaler(inputCol="_logs", outputCol="_scaled", withMean=True, withStd=True).fit(table)
    scaled = materialize(scaler.transform(table).select("source_id", *MEASURES, "_scaled"))
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-4, featuresCol="_scaled", predictionCol="_group").fit(scaled) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(scaled).select("source_id", *MEASURES, (F.col("_group") + 1).cast("int").alias("segment"))


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size and mean measures of each segment."""
    return segments.groupBy("segment").agg(F.count(F.lit(1)).alias("n_sources"), *[F.avg(c).alias(f"mean_{c}") for c in MEASURES])
