"""Allowed lateness as a checkpointed stream: repeated window firings and a late-row output.

Per micro-batch, rows are classified against the highest event time of all earlier rows (the
carried-in watermark), then:

* on-time rows add to their window's on-time totals;
* a window whose first firing is due (the highest event time reached ``end + delay``) emits
  firing 1 over its on-time rows, once;
* every allowed-late row emits one more firing over all rows accepted so far, numbered after the
  window's earlier firings;
* too-late rows go, unchanged, to the late output.

Per-window state (on-time totals, whether firing 1 was emitted, late totals) is written under the
batch id with the outputs and is dropped once the window can receive no more late rows. The
complete result is the emitted firings plus the first firings still due at end of input
(:func:`late_firing_results`); it equals the batch job however the input is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import utc_hhmmss
from rivulet.operators.lateness import ALLOWED_LATE, ON_TIME, TOO_LATE, classify_lateness
from rivulet.plans.event_time import LATE_LABEL, SPEND_LABEL, with_late_rows
from rivulet.streaming.ledger import BatchLedger
from rivulet.streaming.window_spend import ORDER_SCHEMA

_META = "hi_ms bigint, last_seq bigint"
_STATE = ("user_id int, window_start_ms bigint, window_end_ms bigint, ot_count bigint, ot_sum bigint, "
          "fired boolean, late_count bigint, late_sum bigint")
_FIRINGS = "user_id int, window_start_ms bigint, window_end_ms bigint, firing_no int, row_count bigint, money_sum bigint"
_WIN = ["user_id", "window_start_ms", "window_end_ms"]
_CLASSIFIED = f"{ORDER_SCHEMA}, window_start_ms bigint, window_end_ms bigint, class string, t string"
_ITEMS = "array<struct<seq:bigint,t:string>>"
_MERGED = ("user_id int, window_start_ms bigint, window_end_ms bigint, ot_count bigint, ot_sum bigint, fired boolean, "
           "late_count bigint, late_sum bigint, b_late_count bigint, b_late_sum bigint")
_STATE_T = f"{_STATE}, ot_items {_ITEMS}, late_items {_ITEMS}"
_MERGED_T = f"{_MERGED}, ot_items {_ITEMS}, late_items {_ITEMS}, b_late_items {_ITEMS}"
_FIRINGS_T = f"{_FIRINGS}, event_times array<string>"


def _times(items):
    """The times of ``(seq, t)`` items in arrival order."""
    return F.transform(F.array_sort(items), lambda x: x["t"])


def _add(a, b):
    """SQL-style sum of two nullable totals: NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def late_firings_batch(spark: SparkSession, root: str, window_ms: int, delay_ms: int, lateness_ms: int,
                       with_times: bool = False):
    """The ``foreachBatch`` function. With ``with_times`` every firing also lists the HH:mm:ss
    event times of all rows accepted by then, in arrival order (the window's items are kept in
    its state until it expires)."""
    ledger = BatchLedger(root)
    state_schema = _STATE_T if with_times else _STATE
    merged_schema = _MERGED_T if with_times else _MERGED

    def process(batch: DataFrame, batch_id: int) -> None:
        meta = ledger.read(spark, "meta", batch_id - 1, _META).collect()
        hi, last_seq = (meta[0]["hi_ms"], meta[0]["last_seq"]) if meta else (None, None)
        usable = F.col("user_id").isNotNull() & F.col("event_ms").isNotNull()
        if last_seq is not None:
            usable = usable & (F.col("seq") > F.lit(last_seq))
        batch.persist()  # the classification passes over it several times
        try:
            stats = batch.agg(F.max(F.when(usable, F.col("event_ms"))).alias("hi"), F.max("seq").alias("s")).first()
            # The classified rows feed three outputs; they are written once as a table of this batch
            # and read back (a written table also survives the loss of an executor).
            labelled = classify_lateness(batch.filter(usable), window_ms, delay_ms, lateness_ms, carry_in_hi=hi)
            ledger.write(labelled.select(*ORDER_SCHEMA_COLS, "window_start_ms", "window_end_ms", "class",
                                         *([utc_hhmmss("event_ms").alias("t")] if with_times else [])), "classified", batch_id)
        finally:
            batch.unpersist()
        new_hi = max([v for v in (hi, stats["hi"]) if v is not None], default=None)
        new_last = max([v for v in (last_seq, stats["s"]) if v is not None], default=None)

        classified = ledger.read(spark, "classified", batch_id, _CLASSIFIED)
        ledger.write(classified.filter(F.col("class") == TOO_LATE).select(*ORDER_SCHEMA_COLS), f"label={LATE_LABEL}", batch_id)

        previous = ledger.read(spark, "state", batch_id - 1, state_schema)
        item, on_time, is_late = F.struct("seq", "t"), F.col("class") == ON_TIME, F.col("class") == ALLOWED_LATE
        late = classified.filter(is_late).select(*_WIN, "seq", "money", *(["t"] if with_times else []))
        # Each accepted row adds to its window's totals like one more earlier state.
        added = classified.filter(on_time | is_late).select(
            *_WIN, on_time.cast("bigint").alias("ot_count"), F.when(on_time, F.col("money")).alias("ot_sum"),
            is_late.cast("bigint").alias("b_late_count"), F.when(is_late, F.col("money")).alias("b_late_sum"),
            *([F.when(on_time, item).alias("ot_item"), F.when(is_late, item).alias("b_late_item")] if with_times else []),
        )
        merged = previous.unionByName(added, allowMissingColumns=True).groupBy(*_WIN).agg(
            F.sum("ot_count").cast("bigint").alias("ot_count"),
            F.sum("ot_sum").cast("bigint").alias("ot_sum"),
            F.max(F.coalesce("fired", F.lit(False))).alias("fired"),
            F.coalesce(F.sum("late_count"), F.lit(0)).cast("bigint").alias("late_count"),
            F.sum("late_sum").cast("bigint").alias("late_sum"),
            F.coalesce(F.sum("b_late_count"), F.lit(0)).cast("bigint").alias("b_late_count"),
            F.sum("b_late_sum").cast("bigint").alias("b_late_sum"),
            *([F.concat(F.flatten(F.collect_list("ot_items")), F.collect_list("ot_item")).alias("ot_items"),
               F.flatten(F.collect_list("late_items")).alias("late_items"),
               F.collect_list("b_late_item").alias("b_late_items")] if with_times else []),
        )
        ledger.write(merged, "merged", batch_id)
        merged = ledger.read(spark, "merged", batch_id, merged_schema)
        due = F.lit(False) if new_hi is None else F.lit(new_hi) >= F.col("window_end_ms") + F.lit(delay_ms)
        first = merged.filter(~F.col("fired") & (F.col("ot_count") > 0) & due).select(
            *_WIN, F.lit(1).alias("firing_no"), F.col("ot_count").alias("row_count"), F.col("ot_sum").alias("money_sum"),
            *([_times(F.col("ot_items")).alias("event_times")] if with_times else []),
        )
        w = Window.partitionBy(*_WIN).orderBy("seq")
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        carried = ["ot_count", "ot_sum", "late_count", "late_sum", *(["ot_items", "late_items"] if with_times else [])]
        again = late.join(merged.filter("b_late_count > 0").select(*_WIN, *carried), on=_WIN).select(
            *_WIN,
            (F.when(F.col("ot_count") > 0, 1).otherwise(0) + F.coalesce("late_count", F.lit(0))
             + F.row_number().over(w)).alias("firing_no"),
            (F.col("ot_count") + F.coalesce("late_count", F.lit(0)) + F.count(F.lit(1)).over(upto)).alias("row_count"),
            _add(_add(F.col("ot_sum"), F.col("late_sum")), F.sum("money").over(upto)).alias("money_sum"),
            *([_times(F.concat("ot_items", "late_items", F.collect_list(F.struct("seq", "t")).over(upto)))
               .alias("event_times")] if with_times else []),
        )
        firings = first.unionByName(again).select(
            *_WIN, F.col("firing_no").cast("int"), F.col("row_count").cast("bigint"), F.col("money_sum").cast("bigint"),
            *(["event_times"] if with_times else []),
        )
        ledger.write(firings, "firings", batch_id)

        expired = F.lit(False) if new_hi is None else (
            F.lit(new_hi) >= F.col("window_end_ms") + F.lit(delay_ms + lateness_ms))
        state = merged.filter(~expired).select(
            *_WIN, "ot_count", "ot_sum", (F.col("fired") | ((F.col("ot_count") > 0) & due)).alias("fired"),
            (F.coalesce("late_count", F.lit(0)) + F.coalesce("b_late_count", F.lit(0))).cast("bigint").alias("late_count"),
            _add(F.col("late_sum"), F.col("b_late_sum")).cast("bigint").alias("late_sum"),
            *([F.col("ot_items"), F.concat("late_items", "b_late_items").alias("late_items")] if with_times else []),
        )
        ledger.write(state, "state", batch_id)
        ledger.write(spark.createDataFrame([(new_hi, new_last)], _META), "meta", batch_id)

    return process


ORDER_SCHEMA_COLS = [part.strip().split(" ")[0] for part in ORDER_SCHEMA.split(",")]


def run_late_firings_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str, window_ms: int = 5000,
                            delay_ms: int = 3000, lateness_ms: int = 3000, files_per_batch: int = 1,
                            batch_fn=None, with_times: bool = False) -> None:
    fn = batch_fn or late_firings_batch(spark, root, window_ms, delay_ms, lateness_ms, with_times)
    stream = spark.readStream.schema(ORDER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def late_firing_results(spark: SparkSession, root: str) -> DataFrame:
    """Emitted firings plus the first firings still due when input stopped."""
    ledger = BatchLedger(root)
    fired = ledger.read_all(spark, "firings", _FIRINGS).drop("batch_id")
    pending = ledger.latest(spark, "state", _STATE).filter(~F.col("fired") & (F.col("ot_count") > 0)).select(
        *_WIN, F.lit(1).cast("int").alias("firing_no"), F.col("ot_count").alias("row_count"),
        F.col("ot_sum").alias("money_sum"),
    )
    return fired.unionByName(pending)


def late_report_results(spark: SparkSession, root: str) -> DataFrame:
    """Firings with the event times of their rows, from a run with ``with_times``: the emitted
    firings plus the first firings still due when input stopped."""
    ledger = BatchLedger(root)
    fired = ledger.read_all(spark, "firings", _FIRINGS_T).drop("batch_id")
    pending = ledger.latest(spark, "state", _STATE_T).filter(~F.col("fired") & (F.col("ot_count") > 0)).select(
        *_WIN, F.lit(1).cast("int").alias("firing_no"), F.col("ot_count").alias("row_count"),
        F.col("ot_sum").alias("money_sum"), _times(F.col("ot_items")).alias("event_times"),
    )
    return fired.unionByName(pending)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """The late output: too-late rows, unchanged."""
    return BatchLedger(root).read_all(spark, f"label={LATE_LABEL}", ORDER_SCHEMA).drop("batch_id")


def corrected_spend(spark: SparkSession, root: str) -> DataFrame:
    """The spend of every 3 s window so far with the late output added back, each late row once. The sums of the
    accepted rows are the last firings of the windows; they are written under a label of their own first."""
    ledger, last = BatchLedger(root), F.max_by(F.struct(F.col("row_count").alias("rows"), "money_sum"), "firing_no").alias("last")
    spend = late_firing_results(spark, root).groupBy("user_id", "window_start_ms").agg(last).select("user_id", "window_start_ms", "last.*")
    run = ledger.read_all(spark, "meta", _META).agg(F.max("batch_id")).first()[0] or 0
    ledger.write(spend, f"label={SPEND_LABEL}", run)
    return with_late_rows(ledger.read_batch(spark, f"label={SPEND_LABEL}", run), late_rows(spark, root))


def late_firing_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The firings so far as retract-and-add messages per window (see
    :func:`rivulet.operators.windows.firing_changelog`)."""
    from rivulet.operators.windows import firing_changelog

    return firing_changelog(late_firing_results(spark, root), ["user_id"])
