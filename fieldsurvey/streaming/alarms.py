"""Alarms for sources whose queues stay long, kept while visits stream in.

An alarm opens at the ``limit``-th long queue in a row at a source and closes at
the next queue that is not long. Visits may arrive in any order: state holds the
queues of each source and month, so a late visit takes its place by time, and a
busy source is spread over as many groups as it has months. Whenever a month
changes, its rows of long queues go to a change log. ``alarm_table`` joins rows
that go on from one month to the next and picks those that are long enough.

State survives a stop in the stream's checkpoint, and a batch that is written
twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What a queue of this many minutes or more counts as long, and how many in a row raise an alarm.
LONG_QUEUE, IN_A_ROW = 30, 3

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
MONTH_VALUES = ["begins", "long_rows"]


def _micros(at: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), at)


def _time(micros: Column) -> Column:
    seconds = micros.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.expr(_EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def long_rows(visits: Column, long_queue: int, in_a_row: int) -> Column:
    """The rows of long queues among ``visits`` (array of at, record_id and queue), which are in order.

    Each has its first visits, length, longest queue, the time of the visit that
    ended it and whether ``visits`` begin with it.
    """
    is_long = lambda i: F.coalesce(F.get(visits, i)["queue"] >= long_queue, F.lit(False))  # nothing lies before the first or after the last
    places = F.sequence(F.lit(0), F.size(visits))
    begins = F.filter(places, lambda i: is_long(i) & ~is_long(i - 1))
    ends = F.filter(places, lambda i: ~is_long(i) & is_long(i - 1))

    def described(begin: Column, end: Column) -> Column:
        first = F.transform(F.slice(visits, begin + 1, F.least(end - begin, F.lit(in_a_row))), lambda v: F.struct(v["at"].alias("at"), v["record_id"].alias("record_id")))
        return F.struct(
            first.alias("first"),
            (end - begin).cast("long").alias("n"),
            F.array_max(F.transform(F.slice(visits, begin + 1, end - begin), lambda v: v["queue"])).alias("worst"),
            F.get(visits, end)["at"].alias("ended"),
            (begin == 0).alias("opens_month"),
        )

    return F.zip_with(begins, ends, described)


def long_queue_updates(visits: DataFrame, long_queue: int = LONG_QUEUE, in_a_row: int = IN_A_ROW) -> DataFrame:
    """Per source and month that got visits, the month's first visit and its rows of long queues.

    ``visits`` is a stream in which every record comes once. Visits without a
    queue time, or with a negative one, are left out.
    """
    month = (F.year("time_of_record") * 12 + F.month("time_of_record")).cast("int")
    visit = F.struct(_micros(F.col("time_of_record")).alias("at"), "record_id", F.col("time_in_queue").alias("queue"))
    held = visits.where("time_in_queue >= 0").groupBy("source_id", month.alias("month")).agg(F.sort_array(F.collect_list(visit)).alias("held"))
    return held.select("source_id", "month", F.get("held", F.lit(0))["at"].alias("begins"), long_rows(F.col("held"), long_queue, in_a_row).alias("long_rows"))


def alarm_table(months: DataFrame, in_a_row: int = IN_A_ROW) -> DataFrame:
    """All alarms, open and closed, from the latest row of each source and month."""
    in_time = Window.partitionBy("source_id").orderBy("month")
    last = F.get("long_rows", F.size("long_rows") - 1)
    goes_on = (F.size("long_rows") > 0) & last["ended"].isNull()
    months = months.select(
        "source_id", "month", "long_rows", F.lead("begins").over(in_time).alias("next_begins"), goes_on.alias("goes_on"),
        F.coalesce(F.lag(goes_on).over(in_time), F.lit(False)).alias("continues"),
    )
    # A row that reaches the end of its month lends its first visit to what follows.
    begun = F.when(F.col("goes_on") & ~(last["opens_month"] & F.col("continues")), F.get(last["first"], 0))
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("begun", F.last(begun, ignorenulls=True).over(earlier))
    rows = months.select("source_id", "next_begins", "continues", "begun", F.explode("long_rows").alias("r"))
    origin = F.when(F.col("r.opens_month") & F.col("continues"), F.col("begun")).otherwise(F.get("r.first", 0))
    whole = rows.withColumns({"origin": origin, "ended": F.coalesce("r.ended", "next_begins")}).groupBy("source_id", "origin").agg(
        F.get(F.sort_array(F.flatten(F.collect_list("r.first"))), in_a_row - 1).alias("opened"),
        F.sum("r.n").alias("n_long"),
        F.max("r.worst").alias("worst_queue"),
        F.when(~F.bool_or(F.col("ended").isNull()), F.max("ended")).alias("ended"),
    )
    return whole.where(F.col("n_long") >= in_a_row).select(
        F.col("opened.record_id").alias("opened_by"), "source_id", _time(F.col("opened.at")).alias("opened_at"),
        _time(F.col("ended")).alias("closed_at"), "n_long", "worst_queue",
    )


QUEUE_ALARMS_SQL = """
WITH v AS (
  SELECT DISTINCT record_id, source_id, time_of_record, time_in_queue FROM visits WHERE time_in_queue >= 0
), g AS (
  SELECT *, count(CASE WHEN time_in_queue < 30 THEN 1 END) OVER w AS n_short FROM v
  WINDOW w AS (PARTITION BY source_id ORDER BY time_of_record, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, n_short ORDER BY time_of_record, record_id) AS place
  FROM g WHERE time_in_queue >= 30
), s AS (SELECT source_id, n_short, time_of_record FROM g WHERE time_in_queue < 30)
SELECT max(CASE WHEN r.place = 3 THEN record_id END) AS opened_by, r.source_id,
       max(CASE WHEN r.place = 3 THEN r.time_of_record END) AS opened_at, any_value(s.time_of_record) AS closed_at,
       count(*) AS n_long, max(time_in_queue) AS worst_queue
FROM r LEFT JOIN s ON s.source_id = r.source_id AND s.n_short = r.n_short + 1
GROUP BY r.source_id, r.n_short HAVING count(*) >= 3
"""
