"""The named jobs. Each is a function of ``(spark, table_dir)`` returning a DataFrame.

Modules group the jobs by the table they read: ``event_time`` (windows and lateness over
order events), ``orders`` (per-record order jobs), ``enrichment`` (user dimension snapshots),
``clicks``, ``sensors``, ``text`` (landed text and topic records), ``products`` and
``word_freq``. Where a job's result can be stated in SQL, the module carries that SQL as a
constant beside the job, for DuckDB over the same tables.
"""
