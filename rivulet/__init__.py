"""rivulet: batch and streaming jobs over order, click and text event tables on Spark.

The package is a set of plain DataFrame-to-DataFrame functions:

* ``functions`` - Column expressions (tokenizing, parsing, time buckets, formatting).
* ``operators`` - reusable operators: skew-safe running aggregates, event-time lateness
  classification, window firings, retract changelogs, snapshot (as-of) enrichment, routing.
* ``sources`` - readers for the event tables, landed text files and topic records.
* ``plans`` - the named jobs, each a function of ``(spark, table_dir)``.
* ``streaming`` - checkpointed Structured Streaming forms of the jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
