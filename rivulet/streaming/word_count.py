"""Running word counts over a stream of text lines, one message per token occurrence.

Each micro-batch tokenizes its lines once, counts its words and numbers every word's occurrences with the
skew-safe keyed scan, seeded with the earlier totals of its words (one extra row per word, ordered first), so a
word as frequent as a third of all tokens is never joined to its state in one task. It writes the
messages and the new totals of its words under its batch id; a retried batch writes them again.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import space_tokens
from rivulet.operators.scan import DEFAULT_ROWS_PER_BUCKET, Running, running_aggregates
from rivulet.streaming.keyed_state import KeyedState
from rivulet.streaming.ledger import BatchLedger

_COUNTS = "word string, total bigint"

#: Order value of the rows carrying each word's earlier total: before every real record.
SEED_ORDER = -(2**63)
_MESSAGES = "seq bigint, token_no int, word string, count bigint, rendered string"


def word_count_batch(spark: SparkSession, root: str, line_col: str = "line",
                     order_cols: Sequence[str] = ("seq",)):
    """The ``foreachBatch`` function: running counts for the batch's tokens, in ``order_cols``
    then token order, continuing from the previous batch's totals."""
    ledger, state = BatchLedger(root), KeyedState(root, "counts", ["word"], _COUNTS)
    order_cols = list(order_cols)

    def process(batch: DataFrame, batch_id: int) -> None:
        toks = batch.select(*order_cols, F.posexplode(space_tokens(line_col)).alias("_rv_p", "word")).select(
            *order_cols, (F.col("_rv_p") + 1).cast("int").alias("token_no"), "word",
        ).persist()
        seen = toks.groupBy("word").agg(F.count(F.lit(1)).alias("total")).persist()
        previous = state.before(spark, batch_id, seen).persist()
        try:
            # Each word's total so far enters the scan as one row ordered before every token, so the
            # running count continues from it without joining hot words to their state.
            seeds = previous.select(
                *[F.lit(SEED_ORDER).cast("bigint").alias(c) for c in order_cols], F.lit(0).cast("int").alias("token_no"),
                "word", F.col("total").alias("_rv_w"), F.lit(True).alias("_rv_seed"),
            )
            merged = toks.withColumns({"_rv_w": F.lit(1).cast("bigint"), "_rv_seed": F.lit(False)}).unionByName(seeds)
            # Only a word with more rows than a range holds has to be cut into ranges, which takes more passes. The
            # range number of all others is 0; as it is computed from a column, the scan keeps its single exchange.
            whole = (seen.agg(F.max("total")).first()[0] or 0) < DEFAULT_ROWS_PER_BUCKET
            counted = running_aggregates(
                merged.withColumn("_rv_range", (F.col("token_no") < 0).cast("int")), ["word"], [*order_cols, "token_no"],
                [Running("count", "sum", "_rv_w")], rows_per_bucket=DEFAULT_ROWS_PER_BUCKET, bucket="_rv_range" if whole else None)
            messages = counted.filter(~F.col("_rv_seed")).select(
                *order_cols, "token_no", "word", F.col("count").cast("bigint").alias("count"),
                F.concat("word", F.lit(":"), F.col("count").cast("string")).alias("rendered"),
            )
            ledger.write(messages, "messages", batch_id)
            totals = seen.unionByName(previous).groupBy("word").agg(F.sum("total").cast("bigint").alias("total"))
            state.write(totals, batch_id)
        finally:
            for kept in (previous, seen, toks):
                kept.unpersist()

    return process


def run_word_count(spark: SparkSession, lines: DataFrame, root: str, checkpoint: str, line_col: str = "line",
                   order_cols: Sequence[str] = ("seq",), batch_fn=None) -> None:
    """Run over a streaming DataFrame of lines until no new input is available."""
    fn = batch_fn or word_count_batch(spark, root, line_col, order_cols)
    query = lines.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def word_count_messages(spark: SparkSession, root: str, schema: str = _MESSAGES) -> DataFrame:
    """Every message written so far."""
    return BatchLedger(root).read_all(spark, "messages", schema).drop("batch_id")


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """The current total of every word."""
    return KeyedState(root, "counts", ["word"], _COUNTS).current(spark).withColumnRenamed("total", "count")
