"""Declared schemas and table access."""

from fieldsurvey.sources.schemas import SURVEY_SCHEMAS, SURVEY_TABLES
from fieldsurvey.sources.tables import (
    SchemaMismatch,
    SurveyTables,
    check_schema,
    load_survey_tables,
    named_view,
    preview_rows,
    read_table,
    scan_table,
    snapshot_table,
    stored_rows,
    table_inventory,
    table_path,
)

__all__ = [
    "SURVEY_SCHEMAS",
    "SURVEY_TABLES",
    "SchemaMismatch",
    "SurveyTables",
    "check_schema",
    "load_survey_tables",
    "named_view",
    "preview_rows",
    "read_table",
    "scan_table",
    "snapshot_table",
    "stored_rows",
    "table_inventory",
    "table_path",
]
