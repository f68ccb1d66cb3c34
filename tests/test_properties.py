"""Property tests on generated rows: numbering and repairs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldsurvey.functions import sequential_number
from fieldsurvey.operators import cleaning
from fieldsurvey.sources import schemas as S

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(-3, 3)),
        st.sampled_from(["x", "y", "z", None]),
    ),
    min_size=0,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, ranges=st.integers(1, 6))
def test_numbering_equals_row_number(spark, data, ranges):
    df = spark.createDataFrame(data, "k string, v int, id string")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc_nulls_first()]
    ours = sequential_number(df, order, ["k"], name="n", num_ranges=ranges).collect()
    ref = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()

    def key(r):
        return (str(r.k), r.n)

    assert sorted(ours, key=key) == sorted(ref, key=key)


readings = st.lists(
    st.tuples(
        st.sampled_from(["S1", "S2"]),
        st.sampled_from(["Clean", "clean bacteria: e. coli", "Clean Bacteria: Giardia Lamblia", "Arsenic", "Cleanx"]),
        st.one_of(st.none(), st.sampled_from([0.0, 0.01, 0.0100001, 2.5])),
        st.sampled_from(["Clean", "CLEAN", "Contaminated: Chemical", None]),
    ),
    max_size=20,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=readings)
def test_repair_idempotent_and_complete(spark, data):
    poll = spark.createDataFrame(data, S.WELL_POLLUTION)
    once = cleaning.repair_well_pollution(poll)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        map(tuple, cleaning.repair_well_pollution(once).collect()), key=str
    )
    assert cleaning.false_clean_wells(once).count() == 0
    assert once.count() == poll.count()
