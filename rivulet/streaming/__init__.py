"""Checkpointed Structured Streaming forms of the jobs.

* ``window_spend`` - exact windowed spend (and window contents) with the per-record lateness rule;
* ``late_firings`` - allowed lateness: repeated firings, the late window report, a late output;
* ``native_windows`` - the cheap form with Spark's own watermark;
* ``running`` - keyed running aggregates and retracting changelogs;
* ``word_count`` - running word counts per token occurrence;
* ``click_enrichment`` - clicks enriched from a dimension re-read every micro-batch;
* ``file_ingest``, ``offset_ingest``, ``topic_decode``, ``sensor_windows`` - ingest, decoding and
  processing-time windows with quarantine sinks.

Stateful jobs whose semantics Spark's built-in streaming aggregates do not give (per-record
lateness against the watermark of *earlier* rows, running values per record) run inside
``foreachBatch``. Each micro-batch reads the state written by the batch before it and writes
its output and new state under its own batch id, overwriting what a failed attempt of the same
batch may have left; with the offsets in the checkpoint this gives exactly-once results across
stops, crashes and restarts.
"""
