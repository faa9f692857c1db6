"""Tumbling event-time windows: totals of kept rows, and repeated firings under allowed lateness.

A window with allowed lateness fires first over its on-time rows (at the latest when input
ends), then once more for every allowed-late row, each time over all rows accepted so far.
Counts and sums are running totals over one row for a window's on-time rows together and one for
each late row. Lists of rows are built only where a report asks for the contents of its windows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to, millis_to_ts
from rivulet.operators.lateness import ALLOWED_LATE, ON_TIME, TOO_LATE


def with_window(df: DataFrame, time_col: str, window_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the epoch-aligned tumbling window."""
    start = floor_to(time_col, window_ms)
    return df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + F.lit(window_ms))


def window_bounds(prefix: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` as timestamps from the millisecond columns."""
    return [
        millis_to_ts(F.col("window_start_ms")).alias(f"{prefix}_start"),
        millis_to_ts(F.col("window_end_ms")).alias(f"{prefix}_end"),
    ]


def kept_rows(classified: DataFrame, allow_late: bool = False) -> DataFrame:
    """Rows a window accepts: on-time ones, plus allowed-late ones when lateness is allowed."""
    if allow_late:
        return classified.filter(F.col("class") != TOO_LATE)
    return classified.filter(F.col("class") == ON_TIME)


def window_firings(classified: DataFrame, keys: Sequence[str], money_col: str = "money",
                   time_text_col: str | None = None) -> DataFrame:
    """One row per firing: keys, ``window_start_ms``, ``window_end_ms``, ``firing_no`` (from 1),
    ``row_count`` and ``money_sum`` over all rows accepted by then, and, with ``time_text_col``,
    ``event_times``: that column of those rows in arrival (``seq``) order.

    The on-time rows of a window are merged before the shuffle, so a hot user costs one row per window
    and task, and one for each late row.
    """
    win = [*keys, "window_start_ms", "window_end_ms"]
    accepted = classified.filter(F.col("class") != TOO_LATE)
    if time_text_col:
        return _firings_with_contents(accepted, win, money_col, time_text_col)
    late_seq = F.when(F.col("class") == ALLOWED_LATE, F.col("seq"))
    steps = accepted.groupBy(*win, late_seq.alias("late_seq")).agg(F.count(F.lit(1)).alias("n"), F.sum(money_col).alias("money"))
    # The on-time rows have no late_seq and so come first.
    order = Window.partitionBy(*win).orderBy(F.col("late_seq").asc_nulls_first())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        *win, F.row_number().over(order).alias("firing_no"), F.sum("n").over(upto).alias("row_count"),
        F.sum("money").over(upto).cast("bigint").alias("money_sum"))


def _firings_with_contents(accepted: DataFrame, win: list[str], money_col: str, time_text_col: str) -> DataFrame:
    """Firings that list the ``time_text_col`` of their rows: the lists are part of the result, so one
    grouped aggregate collects them, and the late firings are exploded from it."""
    on_time = F.col("class") == ON_TIME
    late_fields = [F.col("seq"), F.col(money_col).alias("money"), F.col(time_text_col).alias("t")]
    aggs = [
        F.count(F.when(on_time, 1)).alias("ot_count"),
        F.sum(F.when(on_time, F.col(money_col))).alias("ot_sum"),
        F.array_sort(F.collect_list(F.when(F.col("class") == ALLOWED_LATE, F.struct(*late_fields)))).alias("late"),
    ]
    ot_items = F.array_sort(F.collect_list(F.when(on_time, F.struct("seq", F.col(time_text_col).alias("t")))))
    per_window = accepted.groupBy(*win).agg(*aggs, ot_items.alias("ot_items"))
    late_type = per_window.schema["late"].dataType
    empty = F.array().cast(late_type)
    first = F.when(F.col("ot_count") > 0, F.array(F.lit(None).cast(late_type.elementType))).otherwise(empty)
    fired = per_window.select(
        *win, "ot_count", "ot_sum", "ot_items", "late", F.posexplode(F.concat(first, F.col("late"))).alias("pos", "item"))
    upto = Window.partitionBy(*win).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    late_count = F.count(F.col("item.seq")).over(upto)
    late_sum = F.sum(F.col("item.money")).over(upto)
    money_sum = F.when(F.col("ot_sum").isNull() & late_sum.isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("ot_sum"), F.lit(0)) + F.coalesce(late_sum, F.lit(0)))
    on_time_texts = F.transform("ot_items", lambda x: x["t"])
    late_texts = F.transform(F.slice("late", 1, late_count.cast("int")), lambda x: x["t"])
    return fired.select(
        *win, (F.col("pos") + 1).cast("int").alias("firing_no"),
        (F.col("ot_count") + late_count).cast("bigint").alias("row_count"), money_sum.cast("bigint").alias("money_sum"),
        F.when(late_count == 0, on_time_texts).otherwise(F.concat(on_time_texts, late_texts)).alias("event_times"))


def firing_changelog(firings: DataFrame, keys: Sequence[str], value_col: str = "money_sum") -> DataFrame:
    """Retract-and-add messages from successive firings of each window.

    Firing 1 emits an add of its value; each later firing emits a retract of the previous
    value and an add of the new one, or nothing when they are equal (NULL equals NULL).
    ``change_no`` numbers a window's messages from 1 in emission order.
    """
    keys = list(keys)
    # Partitioned like the firings (the end follows from the start), so no new exchange.
    win = [*keys, "window_start_ms", "window_end_ms"]
    w = Window.partitionBy(*win).orderBy("firing_no")
    prev = F.lag(value_col).over(w)
    cur = F.col(value_col)
    msgs = (
        F.when(F.col("firing_no") == 1, F.array(F.struct(F.lit(True).alias("is_add"), cur.alias("v"))))
        .when(prev.eqNullSafe(cur), F.array().cast("array<struct<is_add:boolean,v:bigint>>"))
        .otherwise(F.array(
            F.struct(F.lit(False).alias("is_add"), prev.cast("bigint").alias("v")),
            F.struct(F.lit(True).alias("is_add"), cur.cast("bigint").alias("v")),
        ))
    )
    with_msgs = firings.select(*win, "firing_no", msgs.alias("msgs"))
    before = F.sum(F.size("msgs")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    numbered = with_msgs.withColumn("_rv_before", F.coalesce(before, F.lit(0)))
    exploded = numbered.select(*win, "_rv_before", F.posexplode("msgs").alias("pos", "m"))
    return exploded.select(
        *win,
        (F.col("_rv_before") + F.col("pos") + 1).cast("int").alias("change_no"),
        F.col("m.is_add").alias("is_add"),
        F.col("m.v").cast("bigint").alias(value_col),
    )
