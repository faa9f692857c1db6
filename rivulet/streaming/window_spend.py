"""Windowed spend per user as a checkpointed stream that survives stops and crashes.

Each micro-batch classifies its rows against the highest event time of all earlier rows (its
own earlier rows and those of earlier batches, carried in the state), adds the kept rows to the
open windows, emits the windows that can no longer change (the highest event time has reached
``end + delay``) and keeps the rest open. The complete result at any moment is the emitted
windows plus the open ones (which fire at end of input); :func:`window_spend_results` reads it.
Rows arrive in ascending ``seq``; a row whose ``seq`` is not above the last one seen is a
redelivered copy and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import utc_hhmmss
from rivulet.operators.lateness import classify_lateness
from rivulet.operators.windows import kept_rows, window_bounds
from rivulet.streaming.ledger import BatchLedger

ORDER_SCHEMA = "seq bigint, order_id string, user_id int, money int, event_ms bigint, arrival_ms bigint"
_WINDOWS = "user_id int, window_start_ms bigint, window_end_ms bigint, money_sum bigint"
_META = "hi_ms bigint, last_seq bigint"
_STATE = f"{_WINDOWS}, closed boolean"
_ITEMS = "items array<struct<seq:bigint,t:string>>"
_STATE_WITH_TIMES = f"{_WINDOWS}, {_ITEMS}, closed boolean"


def window_spend_batch(spark: SparkSession, root: str, window_ms: int, delay_ms: int, with_times: bool = False):
    """The ``foreachBatch`` function of the job, writing under ``root``. With ``with_times`` each
    window also keeps the ``(seq, HH:mm:ss)`` of its rows, for :func:`window_times_results`."""
    ledger = BatchLedger(root)
    state_schema = _STATE_WITH_TIMES if with_times else _STATE

    def process(batch: DataFrame, batch_id: int) -> None:
        meta = ledger.read(spark, "meta", batch_id - 1, _META).collect()
        hi, last_seq = (meta[0]["hi_ms"], meta[0]["last_seq"]) if meta else (None, None)
        batch = batch.persist()
        try:
            fresh = batch if last_seq is None else batch.filter(F.col("seq") > F.lit(last_seq))
            rows = fresh.filter(F.col("user_id").isNotNull() & F.col("event_ms").isNotNull())
            usable = F.col("user_id").isNotNull() & F.col("event_ms").isNotNull()
            if last_seq is not None:
                usable = usable & (F.col("seq") > F.lit(last_seq))
            stats = batch.agg(F.max(F.when(usable, F.col("event_ms"))).alias("hi"), F.max("seq").alias("s")).first()
            new_hi = max([v for v in (hi, stats["hi"]) if v is not None], default=None)
            new_last = max([v for v in (last_seq, stats["s"]) if v is not None], default=None)

            classified = classify_lateness(rows, window_ms, delay_ms, carry_in_hi=hi)
            sums = [F.sum("money").cast("bigint").alias("money_sum")]
            merges = [F.sum("money_sum").cast("bigint").alias("money_sum")]
            if with_times:
                sums.append(F.collect_list(F.struct("seq", utc_hhmmss("event_ms").alias("t"))).alias("items"))
                merges.append(F.flatten(F.collect_list("items")).alias("items"))
            added = kept_rows(classified).groupBy("user_id", "window_start_ms", "window_end_ms").agg(*sums)
            previous = ledger.read(spark, "windows", batch_id - 1, state_schema).filter(~F.col("closed")).drop("closed")
            merged = previous.unionByName(added).groupBy("user_id", "window_start_ms", "window_end_ms").agg(*merges)
            if new_hi is None:
                closed = F.lit(False)
            else:
                closed = F.lit(new_hi) >= F.col("window_end_ms") + F.lit(delay_ms)
            # One table per batch: windows closed in this batch are final, the others stay open.
            ledger.write(merged.withColumn("closed", closed), "windows", batch_id)
            ledger.write(spark.createDataFrame([(new_hi, new_last)], _META), "meta", batch_id)
        finally:
            batch.unpersist()

    return process


def run_window_spend_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                            window_ms: int = 5000, delay_ms: int = 5000, files_per_batch: int = 1,
                            batch_fn=None) -> None:
    """Process every file landed in ``source_dir`` that the checkpoint has not seen, in order
    of arrival, then stop (``availableNow``). ``batch_fn`` replaces the batch function (for
    instance to wrap it)."""
    fn = batch_fn or window_spend_batch(spark, root, window_ms, delay_ms)
    stream = spark.readStream.schema(ORDER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _final_windows(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Emitted windows plus the windows still open after the last batch (fired at end of input)."""
    ledger = BatchLedger(root)
    fired = ledger.read_all(spark, "windows", schema).filter(F.col("closed")).drop("batch_id", "closed")
    still_open = ledger.latest(spark, "windows", schema).filter(~F.col("closed")).drop("closed")
    return fired.unionByName(still_open)


def window_spend_results(spark: SparkSession, root: str) -> DataFrame:
    """Spend per user and window: the emitted windows plus those still open."""
    return _final_windows(spark, root, _STATE).select("user_id", *window_bounds(), "money_sum")


def window_times_results(spark: SparkSession, root: str) -> DataFrame:
    """Per user and window, ``[HH:mm:ss~HH:mm:ss)`` and the event times of its rows in arrival
    order, from a run with ``with_times``."""
    windows = _final_windows(spark, root, _STATE_WITH_TIMES)
    label = F.concat(F.lit("["), utc_hhmmss("window_start_ms"), F.lit("~"), utc_hhmmss("window_end_ms"), F.lit(")"))
    return windows.select("user_id", *window_bounds(), label.alias("window_label"),
                          F.transform(F.array_sort("items"), lambda x: x["t"]).alias("event_times"))
