"""questlog: game telemetry on Spark.

The game's web service answers item purchases and guild joins and logs one JSON
event per served request to a message topic.  This package rebuilds that data
path as Spark jobs:

* ``operators.requests`` turns a raw HTTP request log into the service's events
  (routing, id validation, catalogue lookup, header merge, reply text).
* ``operators.records`` classifies event-log records and extracts the four
  typed tables, sending everything else to a rejected output.
* ``operators.analytics`` and ``operators.players`` answer questions over the
  typed events: counts, means, revenue, sessions, guild membership.
* ``plans`` holds the batch jobs that write: landing backfill, serving-table
  publishing in the Spark catalog, incremental membership merges.
* ``streaming`` holds the Structured Streaming forms of landing, enrichment,
  running aggregates and serving-table refresh.
* ``jobs`` holds one callable per named job, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
