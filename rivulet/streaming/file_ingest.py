"""Ingest text files as they land in a folder: each line once, across runs and restarts.

The file stream source records every file it has handed out in the checkpoint, so a file is
never read twice. Each micro-batch numbers the lines of its files (see
:mod:`rivulet.sources.text_files`) and writes them under its batch id, so a retried batch
replaces its own output instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.text_files import LINE_SEP, number_lines, relative_name
from rivulet.streaming.ledger import BatchLedger

_LINES = "file_name string, line_no int, line string"


def ingest_batch(spark: SparkSession, landing: str, table_root: str):
    """The ``foreachBatch`` function: number the batch's lines and write them under its id."""
    ledger = BatchLedger(table_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        positioned = batch.withColumn("_rv_pos", F.monotonically_increasing_id())
        numbered = number_lines(positioned)
        out = numbered.select(relative_name("_rv_path", landing).alias("file_name"), "line_no", "line")
        ledger.write(out, "lines", batch_id)

    return process


def run_file_ingest(spark: SparkSession, landing: str, table_root: str, checkpoint: str,
                    files_per_batch: int = 1000, batch_fn=None) -> None:
    """Ingest every file under ``landing`` not yet recorded in ``checkpoint``, then stop."""
    fn = batch_fn or ingest_batch(spark, landing, table_root)
    stream = (
        spark.readStream.format("text")
        .option("lineSep", LINE_SEP)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_rv_path"),
            F.col("_metadata.file_block_start").alias("_rv_block"),
        )
    )
    query = (
        stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def ingested_lines(spark: SparkSession, table_root: str) -> DataFrame:
    """The ingested table: one row per line of every landed file."""
    return BatchLedger(table_root).read_all(spark, "lines", _LINES).drop("batch_id")
