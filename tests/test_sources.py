"""Reading with declared schemas, inventories, snapshots and views."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldsurvey.sources import SchemaMismatch, named_view, scan_table, snapshot_table, table_inventory
from fieldsurvey.sources import schemas as S


def test_type_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    path = os.path.join(folder, "visits.parquet")
    spark.createDataFrame([("1", "L")], "record_id string, location_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, path, S.VISITS, "visits")


def test_timestamp_with_a_zone_is_no_local_timestamp(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="zoned-"), "t.parquet")
    spark.sql("SELECT timestamp'2022-01-01 08:00:00' AS t").write.parquet(path)
    local = spark.sql("SELECT timestamp_ntz'2022-01-01 08:00:00' AS t")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, path, local.schema)
    # The same path is checked again after it was rewritten.
    local.write.mode("overwrite").parquet(path)
    assert scan_table(spark, path, local.schema).first() == local.first()


def test_inventory_counts_stored_columns(spark):
    from fieldsurvey.plans import reports

    folder = tempfile.mkdtemp(prefix="inventory-")
    for name, schema in S.SURVEY_SCHEMAS.items():
        table = spark.createDataFrame([], schema)
        (table.withColumn("added", F.lit(1)) if name == "employee" else table).write.parquet(os.path.join(folder, f"{name}.parquet"))
    got = {r.table_name: r.n_columns for r in reports.table_inventory(spark, folder).collect()}
    assert got == {n: len(s.fields) + (n == "employee") for n, s in S.SURVEY_SCHEMAS.items()}


def test_inventory_counts_rows_and_columns(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([], "x int, y string")
    got = {r.table_name: (r.n_rows, r.n_columns) for r in table_inventory({"a": a, "b": b}).collect()}
    assert got == {"a": (2, 1), "b": (0, 2)}


def test_snapshot_is_independent_and_never_overwritten(spark):
    folder = tempfile.mkdtemp(prefix="snap-")
    src = os.path.join(folder, "src")
    spark.createDataFrame([(1,)], "x int").write.parquet(src)
    snap = snapshot_table(spark.read.parquet(src), os.path.join(folder, "copy"))
    spark.createDataFrame([(2,)], "x int").write.mode("append").parquet(src)
    assert [r.x for r in snap.collect()] == [1]
    with pytest.raises(Exception):
        snapshot_table(spark.read.parquet(src), os.path.join(folder, "copy"))


def test_named_view_reads_through_sql(spark):
    named_view(spark.range(3).withColumn("y", F.col("id") * 2), "three_rows")
    assert spark.sql("SELECT sum(y) AS s FROM three_rows").first().s == 6
