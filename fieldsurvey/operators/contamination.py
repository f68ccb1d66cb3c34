"""Which known traits of a well go with contamination, by decision trees judged on wells they have not seen."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.functions import folded
from fieldsurvey.operators.planning import first_visit_sites
from fieldsurvey.session import materialize

# Of factors that explain contamination equally well the first is used, so those of few values lead.
FACTORS = ["location_type", "province_name", "town_name", "number_of_people_served", "time_in_queue"]
NUMBERS = {"number_of_people_served", "time_in_queue"}
FOLDS = 5
#: Wells that a leaf of a tree holds at least.
LEAF = 20
#: Wells of average contamination that are added to each value of a factor, so that rare values say little.
PRIOR = 5
#: Wells among which the values of a factor are exchanged.
EXCHANGED = 10_000


def tested_wells(visits: DataFrame, loc: DataFrame, src: DataFrame, poll: DataFrame) -> DataFrame:
    """First-visited wells with a test result, each once: source_id, the factors and whether the well is contaminated."""
    wells = src.where(folded("type_of_water_source") == "well")
    tests = poll.where("results IS NOT NULL").select("source_id", (F.lower("results") != "clean").cast("int").alias("contaminated"))
    return first_visit_sites(visits, loc, wells).join(tests, "source_id").select("source_id", *FACTORS, "contaminated").dropDuplicates(["source_id"])


def _with_counts(wells: DataFrame) -> DataFrame:
    """``wells`` with, for each factor, the wells and the contaminated ones of each fold that have the same value."""
    for factor in FACTORS:
        in_fold = lambda what: F.array(*[F.sum(F.when(F.col("fold") == i, what).otherwise(0)) for i in range(FOLDS)])
        counts = wells.groupBy(F.col(factor).alias("_value")).agg(F.struct(in_fold(F.lit(1)).alias("n"), in_fold(F.col("contaminated")).alias("bad")).alias(f"{factor}_counts"))
        wells = wells.join(counts, wells[factor].eqNullSafe(counts["_value"])).drop("_value")
    return wells


def _traits(factor: str, fold: int, average: float) -> list[Column]:
    """What a tree sees of a factor: how contaminated other wells of the same value are and, of numbers, the number too.

    Neither the wells the tree is judged on nor those of the well's own fold are counted.
    """
    total = lambda part: F.aggregate(f"{factor}_counts.{part}", F.lit(0).cast("long"), lambda a, b: a + b) - F.get(f"{factor}_counts.{part}", F.lit(fold)) - F.when(
        F.col("fold") != fold, F.get(f"{factor}_counts.{part}", F.col("fold"))
    ).otherwise(0)
    rate = (total("bad") + PRIOR * average) / (total("n") + PRIOR)
    # A missing number stands below all others.
    return [rate, F.coalesce(F.col(factor).cast("double"), F.lit(-1e12))] if factor in NUMBERS else [rate]


def _judged(wells: DataFrame, fold: int, n: int, bad: int, size: int) -> DataFrame:
    """For the wells of a fold, whether a tree fitted on the other folds is right: as they are, and with each factor exchanged.

    ``n`` and ``bad`` count the wells of the other folds, ``size`` those of this one.
    """
    average = bad / max(n, 1)
    traits = {f: F.array(*_traits(f, fold, average)) for f in FACTORS}
    seen = wells.select("source_id", "fold", "contaminated", *[t.alias(f) for f, t in traits.items()])
    test = seen.where(F.col("fold") == fold)
    group = F.pmod(F.xxhash64("source_id", F.lit("group")), F.lit(1 + size // EXCHANGED))
    versions = [F.struct(F.lit(None).cast("string").alias("factor"), F.concat(*FACTORS).alias("traits"))]
    test = test.withColumn("_group", group)
    for factor in FACTORS:
        # Every well takes the value of the next one in a random circle of wells.
        circle = Window.partitionBy("_group").orderBy(F.xxhash64("source_id", F.lit(factor)), "source_id")
        start = circle.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        test = test.withColumn(f"_{factor}", F.coalesce(F.lead(factor).over(circle), F.first(factor).over(start)))
        versions.append(F.struct(F.lit(factor).alias("factor"), F.concat(*[f"_{f}" if f == factor else f for f in FACTORS]).alias("traits")))
    test = test.select("contaminated", F.explode(F.array(*versions)).alias("v")).select("contaminated", "v.factor", array_to_vector("v.traits").alias("features"))
    right = lambda guess: (guess.cast("int") == F.col("contaminated")).cast("int").alias("right")

    if n < 2 * LEAF or bad in (0, n):
        return test.select("factor", right(F.lit(2 * bad > n)))
    # A split has to explain more than the best of many random ones would.
    least = average * (1 - average) * 25 / n
    tree = DecisionTreeRegressor(maxDepth=4, maxBins=1024, minInstancesPerNode=LEAF, minInfoGain=least, labelCol="contaminated", seed=1)
    model = tree.fit(seen.where(F.col("fold") != fold).select("contaminated", array_to_vector(F.concat(*FACTORS)).alias("features")))
    return model.transform(test).select("factor", right(F.col("prediction") > 0.5))


def well_contamination_factors(wells: DataFrame) -> DataFrame:
    """The factors of ``tested_wells`` by importance: how far accuracy falls when wells exchange their values at random.

    ``accuracy`` is the share of wells judged rightly by trees fitted without
    them, ``baseline`` that of the commoner outcome. Without wells both are
    NULL and no factor has importance.
    """
    fold = F.pmod(F.xxhash64("source_id"), F.lit(FOLDS)).cast("int")
    wells = materialize(_with_counts(materialize(wells.withColumn("fold", fold))))
    counts = {r["fold"]: (r["n"], r["bad"]) for r in wells.groupBy("fold").agg(F.count("*").alias("n"), F.sum("contaminated").alias("bad")).collect()}
    n, bad = (sum(c[i] for c in counts.values()) for i in (0, 1))
    right = dict.fromkeys([None, *FACTORS], 0)
    judged = [_judged(wells, fold, n - size, bad - own, size) for fold, (size, own) in counts.items()]
    if judged:
        totals = reduce(DataFrame.unionByName, judged).groupBy("factor").agg(F.sum("right").alias("right"))
        right |= {r["factor"]: r["right"] for r in totals.collect()}
    accuracy, baseline = (right[None] / n, max(bad, n - bad) / n) if n else (None, None)
    ranked = sorted(FACTORS, key=lambda f: right[f])
    rows = [(f, i, (right[None] - right[f]) / max(n, 1), accuracy, baseline) for i, f in enumerate(ranked, start=1)]
    return wells.sparkSession.createDataFrame(rows, "factor string, position int, importance double, accuracy double, baseline double")
