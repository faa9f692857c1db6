"""Click enrichment as a stream: every micro-batch re-reads the whole user dimension.

The dimension arrives as full reads (snapshots) in a table that keeps growing. Each batch reads
that table afresh, so a snapshot landed since the previous batch is in force for the clicks
that arrive after it, and earlier output is never revised. Enriched and rejected clicks are
written under their own labels and the batch id (overwrite), so a replayed batch replaces its
own output. Clicks arrive in ascending ``seq``; a ``seq`` not above the last one seen is a
redelivered copy and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.enrichment import enrich_clicks_with, enriched_output, rejected_output
from rivulet.streaming.ledger import BatchLedger

CLICK_SCHEMA = "seq bigint, user_id string, event_time string, event_type string, product_id int, arrival_ms bigint"
_META = "last_seq bigint"


def click_enrichment_batch(spark: SparkSession, snapshots_path: str, root: str):
    ledger = BatchLedger(root)

    def process(batch: DataFrame, batch_id: int) -> None:
        meta = ledger.read(spark, "meta", batch_id - 1, _META).collect()
        last_seq = meta[0]["last_seq"] if meta else None
        fresh = batch if last_seq is None else batch.filter(F.col("seq") > F.lit(last_seq))
        snapshots = spark.read.parquet(snapshots_path)
        enriched = enrich_clicks_with(fresh, snapshots)
        # One write: enriched and rejected clicks under their labels.
        ledger.write(enriched.withColumn("label", F.when(F.col("reason").isNull(), "enriched").otherwise("rejected")),
                     "clicks", batch_id)
        top = batch.agg(F.max("seq")).first()[0]
        new_last = max([v for v in (last_seq, top) if v is not None], default=None)
        ledger.write(spark.createDataFrame([(new_last,)], _META), "meta", batch_id)

    return process


def run_click_enrichment(spark: SparkSession, clicks_dir: str, snapshots_path: str, root: str, checkpoint: str,
                         files_per_batch: int = 1, batch_fn=None) -> None:
    """Enrich every click file landed in ``clicks_dir`` and not yet processed, then stop."""
    fn = batch_fn or click_enrichment_batch(spark, snapshots_path, root)
    stream = spark.readStream.schema(CLICK_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(clicks_dir)
    query = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(BatchLedger(root).path("clicks"))


def enriched_clicks(spark: SparkSession, root: str) -> DataFrame:
    return enriched_output(_labelled(spark, root).filter(F.col("label") == "enriched"))


def rejected_clicks(spark: SparkSession, root: str) -> DataFrame:
    return rejected_output(_labelled(spark, root).filter(F.col("label") == "rejected"))
