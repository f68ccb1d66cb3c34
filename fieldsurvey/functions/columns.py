"""Column expressions shared by the analyses.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Calendar labels are built from the date parts of the timestamp,
which makes them independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names in the order Spark's dayofweek numbers them (1 = Sunday).
DAY_NAMES_FROM_SUNDAY = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# The same names in the order reports present them.
DAY_NAMES_FROM_MONDAY = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# The five source types the analyses report on.
SOURCE_TYPES = ["river", "shared_tap", "tap_in_home", "tap_in_home_broken", "well"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pick(values: Sequence[str], position: Column) -> Column:
    """The value at a 1-based position of a fixed list; NULL for NULL or out of range.

    ``get`` with a 0-based index is used because ``element_at`` over a literal
    array returns the last element for a NULL position.
    """
    return F.get(F.array(*[F.lit(v) for v in values]), position - 1)


def weekday_name(ts: Column | str) -> Column:
    """English full day name of the timestamp's calendar date."""
    return pick(DAY_NAMES_FROM_SUNDAY, F.dayofweek(_c(ts)))


def hour_label(ts: Column | str) -> Column:
    """Clock hour as ``HH:00``."""
    return F.format_string("%02d:00", F.hour(_c(ts)))


def date_label(ts: Column | str) -> Column:
    """A label such as ``6 January 2022``."""
    ts = _c(ts)
    return F.concat_ws(
        " ",
        F.dayofmonth(ts).cast("string"),
        pick(MONTH_NAMES, F.month(ts)),
        F.lpad(F.year(ts).cast("string"), 4, "0"),
    )


def order_position(col: Column | str, values: Sequence[str]) -> Column:
    """1-based position of the value in ``values``; 0 for other values and NULL."""
    listed = F.array(*[F.lit(v) for v in values])
    return F.coalesce(F.array_position(listed, _c(col)), F.lit(0)).cast("int")


def queued(col: Column | str = "time_in_queue") -> Column:
    """The queue time where there was a queue; NULL for 0 and NULL."""
    col = _c(col)
    return F.when(col != 0, col)


def whole_round(col: Column) -> Column:
    """Round to a whole number, halves away from zero, as a bigint."""
    return F.round(col).cast("bigint")


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(F.lit(100) * part, whole)


def mean_of(total: Column, n: Column) -> Column:
    """total / n as a double; NULL when n is 0."""
    return F.try_divide(total, n)


def folded(col: Column | str) -> Column:
    """Text trimmed of spaces and lower-cased, for comparing labels."""
    return F.lower(F.trim(_c(col)))


def equals_ignoring_case(col: Column | str, value: str) -> Column:
    return F.lower(_c(col)) == F.lit(value.lower())
