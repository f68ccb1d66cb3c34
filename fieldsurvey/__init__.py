"""Spark jobs for a national survey of drinking-water sources.

The library is a set of functions from DataFrames to a DataFrame, grouped by
subject:

* ``fieldsurvey.sources``    declared schemas, table loading, previews, snapshots
* ``fieldsurvey.functions``  shared column expressions (weekday, hour label, shares)
* ``fieldsurvey.operators``  the analyses: cleaning, sources, sites, queues, audit,
  country access, shares by place (planning), repairs and approximate profiles
* ``fieldsurvey.plans``      end-to-end jobs that write tables (ingest, repairs,
  backlog, project updates)
* ``fieldsurvey.streaming``  Structured Streaming versions of the ingest and the
  running queue and workload tables
"""

__version__ = "0.1.0"
