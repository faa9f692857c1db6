"""``SUM(frequency) GROUP BY word`` run directly on a live stream of word frequency records.

Spark keeps the sums as streaming state and hands over those that a micro-batch changed. They replace the
word's row in the table of totals, which so holds each word once at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.streaming.keyed_state import KeyedState


def _totals(root: str) -> KeyedState:
    return KeyedState(root, "frequency", ["word"], "word string, frequency bigint")


def word_frequency_batch(root: str):
    """The ``foreachBatch`` function: put the changed sums into the table under ``root``."""
    return _totals(root).write


def run_word_frequency(records: DataFrame, checkpoint: str, batch_fn) -> None:
    """Run the SQL over a streaming DataFrame until no new input is available."""
    sums = records.sparkSession.sql("SELECT word, sum(frequency) AS frequency FROM {records} GROUP BY word", records=records)
    sums.writeStream.outputMode("update").foreachBatch(batch_fn).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The table of totals: ``word`` and ``frequency``."""
    return _totals(root).current(spark)
