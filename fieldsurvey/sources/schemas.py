"""Declared schemas of the survey tables.

Every column is nullable: the raw tables are field data and the cleaning jobs,
not the reader, decide what a missing value means.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS, DT = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.DateType(),
)

LOCATIONS = _schema(
    ("location_id", S), ("address", S), ("town_name", S), ("province_name", S), ("location_type", S)
)
WATER_SOURCE = _schema(
    ("source_id", S), ("type_of_water_source", S), ("number_of_people_served", I)
)
VISITS = _schema(
    ("record_id", L), ("location_id", S), ("source_id", S), ("time_of_record", TS),
    ("visit_count", I), ("time_in_queue", I), ("assigned_employee_id", L),
)
WATER_QUALITY = _schema(("record_id", L), ("subjective_quality_score", I), ("visit_count", I))
WELL_POLLUTION = _schema(("source_id", S), ("description", S), ("biological", D), ("results", S))
EMPLOYEE = _schema(
    ("assigned_employee_id", L), ("employee_name", S), ("phone_number", S), ("email", S),
    ("position", S), ("town_name", S),
)
AUDITOR_REPORT = _schema(
    ("location_id", S), ("type_of_water_source", S), ("true_water_source_score", I), ("statements", S)
)
PROJECT_UPDATES = _schema(
    ("update_id", L), ("source_id", S), ("improvement", S), ("source_status", S),
    ("date_of_completion", DT), ("comments", S), ("updated_at", TS),
)
GLOBAL_WATER_ACCESS = _schema(("name", S), ("year", I), ("pop_n", D), ("wat_bas_r", D))
# The price list for repair work: reference data next to the survey's own tables.
REPAIR_COSTS = _schema(("work", S), ("unit_cost", I))

# The repair project table built by the backlog job.
PROJECT_PROGRESS = _schema(
    ("project_id", L), ("source_id", S), ("address", S), ("town", S), ("province", S),
    ("source_type", S), ("improvement", S), ("source_status", S), ("date_of_completion", DT),
    ("comments", S),
)

# Length limits of the project table's text columns.
PROJECT_TEXT_LIMITS = {
    "source_id": 20,
    "town": 30,
    "province": 30,
    "address": 50,
    "source_type": 50,
    "improvement": 50,
    "source_status": 50,
}

# Allowed project statuses.
PROJECT_STATUSES = ("Backlog", "In progress", "Complete")

SURVEY_SCHEMAS: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "water_source": WATER_SOURCE,
    "visits": VISITS,
    "water_quality": WATER_QUALITY,
    "well_pollution": WELL_POLLUTION,
    "employee": EMPLOYEE,
    "auditor_report": AUDITOR_REPORT,
    "project_updates": PROJECT_UPDATES,
    "global_water_access": GLOBAL_WATER_ACCESS,
}

SURVEY_TABLES: tuple[str, ...] = tuple(SURVEY_SCHEMAS)
