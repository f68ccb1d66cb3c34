"""Reading, previewing, profiling and snapshotting the survey tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsurvey.sources.schemas import SURVEY_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column types."""


def check_schema(stored: T.StructType, declared: T.StructType, table: str = "table") -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type.

    A timestamp with a time zone is not one without: read as such, its hours
    would shift with the session's time zone.
    """
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def scan_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, name: str | None = None
) -> DataFrame:
    """All rows of a Parquet table.

    With a schema, the file footer is checked first (a metadata read, no data
    scan) and the table is read with exactly the declared columns, so a column
    stored with another type fails here instead of producing wrong values later.
    """
    if schema is None:
        return spark.read.parquet(path)
    check_schema(spark.read.parquet(path).schema, schema, name or path)
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


@dataclass(frozen=True)
class SurveyTables:
    """The nine survey tables of one data folder, read lazily."""

    locations: DataFrame
    water_source: DataFrame
    visits: DataFrame
    water_quality: DataFrame
    well_pollution: DataFrame
    employee: DataFrame
    auditor_report: DataFrame
    project_updates: DataFrame
    global_water_access: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SURVEY_SCHEMAS}


def load_survey_tables(spark: SparkSession, folder: str) -> SurveyTables:
    """Read the survey tables stored as ``<folder>/<name>.parquet``."""
    return SurveyTables(
        **{
            name: scan_table(spark, table_path(folder, name), schema, name)
            for name, schema in SURVEY_SCHEMAS.items()
        }
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One survey table with its declared schema."""
    return scan_table(spark, table_path(folder, name), SURVEY_SCHEMAS[name], name)


def preview_rows(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key``: a distributed top-k, not a sort."""
    return df.orderBy(F.col(key).asc_nulls_first()).limit(n)


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def snapshot_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` at a new path and return the stored copy.

    The copy is independent of later changes to the inputs of ``df``. The
    write fails if the path already exists, so a snapshot is never overwritten.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def named_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view and return it read back through SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


PREVIEW_VISITS_SQL = "SELECT * FROM visits ORDER BY record_id LIMIT 10"

TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {name})) AS n_columns"
    for name in SURVEY_SCHEMAS
)
