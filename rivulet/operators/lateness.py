"""Event-time lateness: watermark trace and on-time / allowed-late / too-late classification.

The watermark after a row is the highest event time seen so far (over all keys) minus the
delay minus 1 ms; a tumbling window ``[start, end)`` fires once the watermark reaches
``end - 1 ms``, and is kept ``lateness`` longer for late rows. With ``hi`` the highest event time
among *earlier* rows, a row is therefore

* ``on_time``      if it is the first row or ``hi < end + delay``;
* ``allowed_late`` if ``end + delay <= hi < end + delay + lateness``;
* ``too_late``     otherwise.

``hi`` is a running maximum over the whole input in arrival order, computed with the two-level
scan of :mod:`rivulet.operators.scan`, so no task ever sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to
from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET, Running, running_aggregates

ON_TIME = "on_time"
ALLOWED_LATE = "allowed_late"
TOO_LATE = "too_late"


def watermark_trace(events: DataFrame, delay_ms: int, time_col: str = "event_ms", order_col: str = "seq",
                    dedupe: bool = True, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``max_event_ms`` (highest event time up to and including the row, all keys) and
    ``watermark_ms = max_event_ms - delay - 1``. Rows equal in ``order_col`` count once."""
    scanned = running_aggregates(
        events, [], [order_col], [Running("max_event_ms", "max", time_col, include_current=True)],
        dedupe_on=[order_col] if dedupe else None, rows_per_bucket=rows_per_bucket,
    )
    return scanned.withColumn("watermark_ms", F.col("max_event_ms") - F.lit(delay_ms + 1))


def classify_lateness(events: DataFrame, window_ms: int, delay_ms: int, lateness_ms: int = 0,
                      time_col: str = "event_ms", order_col: str = "seq", dedupe: bool = True,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, carry_in_hi: int | None = None) -> DataFrame:
    """Add ``hi_before_ms``, ``window_start_ms``, ``window_end_ms`` and ``class``.

    ``events`` must already exclude rows without an event time (and without a key, when the
    caller windows per key); copies of a record (equal ``order_col``) count once.
    ``carry_in_hi`` is the highest event time of rows that came before ``events`` (a stream's
    earlier micro-batches).
    """
    scanned = running_aggregates(
        events, [], [order_col], [Running("hi_before_ms", "max", time_col, include_current=False)],
        dedupe_on=[order_col] if dedupe else None, rows_per_bucket=rows_per_bucket,
    )
    if carry_in_hi is not None:
        scanned = scanned.withColumn("hi_before_ms", F.greatest(F.lit(carry_in_hi).cast("bigint"), F.col("hi_before_ms")))
    start = floor_to(time_col, window_ms)
    end = start + F.lit(window_ms)
    hi = F.col("hi_before_ms")
    cls = (
        F.when(hi.isNull() | (hi < end + F.lit(delay_ms)), F.lit(ON_TIME))
        .when(hi < end + F.lit(delay_ms + lateness_ms), F.lit(ALLOWED_LATE))
        .otherwise(F.lit(TOO_LATE))
    )
    return (
        scanned.withColumn("window_start_ms", start)
        .withColumn("window_end_ms", end)
        .withColumn("class", cls)
    )
