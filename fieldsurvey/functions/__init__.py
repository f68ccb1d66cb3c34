"""Shared column expressions."""

from fieldsurvey.functions.columns import (
    DAY_NAMES_FROM_MONDAY,
    DAY_NAMES_FROM_SUNDAY,
    MONTH_NAMES,
    SOURCE_TYPES,
    date_label,
    equals_ignoring_case,
    folded,
    hour_label,
    mean_of,
    order_position,
    percent,
    pick,
    queued,
    weekday_name,
    whole_round,
)
from fieldsurvey.functions.ranking import sequential_number

__all__ = [
    "DAY_NAMES_FROM_MONDAY",
    "DAY_NAMES_FROM_SUNDAY",
    "MONTH_NAMES",
    "SOURCE_TYPES",
    "date_label",
    "equals_ignoring_case",
    "folded",
    "hour_label",
    "mean_of",
    "order_position",
    "percent",
    "pick",
    "queued",
    "sequential_number",
    "weekday_name",
    "whole_round",
]
