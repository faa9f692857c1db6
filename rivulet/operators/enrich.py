"""Enrichment from a dimension that is re-read in full ("snapshots") while events arrive.

Each snapshot replaces the previous one as a whole, so an event must be matched against the
snapshot in force when it arrived, not against the latest row per key (that would bring back
users a later read removed). The steps are:

1. :func:`snapshot_validity` - one row per snapshot with ``[valid_from, valid_to)``;
2. :func:`assign_snapshot` - the snapshot in force at an event time (an as-of lookup);
3. :func:`snapshot_rows` - one dimension row per ``(snapshot_id, key)``;
4. an equi-join on ``(snapshot_id, key)``.

The as-of lookup never joins events against intervals: the load times of the reads (one number
per full read of the dimension) are searched by bisection for each event, whatever their number.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_validity(snapshots: DataFrame, id_col: str = "snapshot_id", loaded_col: str = "loaded_ms",
                      key_col: str = "user_id") -> DataFrame:
    """One row per snapshot: ``snapshot_id``, ``loaded_ms``, ``next_loaded_ms`` (NULL for the last),
    ``prev_snapshot_id``, ``next_snapshot_id``, ``rows`` and distinct ``users``.

    The window over the per-snapshot summary has one row per snapshot, never per event.
    """
    per = snapshots.groupBy(id_col).agg(
        F.min(loaded_col).alias("loaded_ms"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key_col).alias("users"),
    )
    order = Window.orderBy("loaded_ms", id_col)
    return per.select(
        F.col(id_col).alias("snapshot_id"),
        "loaded_ms",
        F.lead("loaded_ms").over(order).alias("next_loaded_ms"),
        F.lag(id_col).over(order).alias("prev_snapshot_id"),
        F.lead(id_col).over(order).alias("next_snapshot_id"),
        "rows",
        "users",
    )


def snapshot_rows(snapshots: DataFrame, key_col: str = "user_id", order_col: str = "row_no",
                  value_cols: tuple[str, ...] = ("user_name", "user_age")) -> DataFrame:
    """One row per ``(snapshot_id, key)``: a key read twice in one snapshot keeps the row read
    later (higher ``order_col``). Partially aggregated before the shuffle."""
    latest = F.max(F.struct(order_col, *value_cols)).alias("_rv_last")
    return snapshots.groupBy("snapshot_id", key_col).agg(latest).select(
        "snapshot_id", key_col, *[F.col(f"_rv_last.{c}").alias(c) for c in value_cols]
    )


def assign_snapshot(events: DataFrame, time_col: str, validity: DataFrame, out_col: str = "snapshot_id") -> DataFrame:
    """Add ``out_col``: the snapshot with the highest ``loaded_ms`` not after ``time_col`` (NULL when the
    event precedes every snapshot or has no time). Of snapshots loaded in the same millisecond, the
    one with the highest id is in force."""
    marks = dict(sorted((r["loaded_ms"], r["snapshot_id"]) for r in validity.select("loaded_ms", "snapshot_id").collect()))
    if not marks:
        return events.withColumn(out_col, F.lit(None).cast("bigint"))
    # Milliseconds since the epoch are exact as doubles.
    search = Bucketizer(splits=[float("-inf"), *map(float, marks), float("inf")], inputCol="_rv_time", outputCol="_rv_read",
                        handleInvalid="keep")
    placed = search.transform(events.withColumn("_rv_time", F.col(time_col).cast("double")))
    ids = F.array(F.lit(None).cast("bigint"), *[F.lit(i).cast("bigint") for i in marks.values()])
    # Events without a time come behind the last read and so get NULL.
    return placed.withColumn(out_col, F.get(ids, F.col("_rv_read").cast("int"))).drop("_rv_time", "_rv_read")
