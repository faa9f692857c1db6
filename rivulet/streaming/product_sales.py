"""Sales per product over two live order streams, a purchase reported twice counting once.

Streaming state remembers every purchase seen, so a micro-batch brings only new ones. They are added to
the totals of their products. Buyers are counted the same way: the pairs of product and user seen so far tell
which of the batch's pairs are new. A batch reads the state of its own products and pairs and writes their new
rows; purchases of earlier batches are not looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import store
from rivulet.streaming.keyed_state import KeyedState

_TOTALS = "product string, purchases bigint, amount_sum bigint, buyers bigint"


def _totals(root: str) -> KeyedState:
    return KeyedState(root, "totals", ["product"], _TOTALS)


def merged_purchases(a: DataFrame, b: DataFrame) -> DataFrame:
    """The set union of both streams' purchases by users above 2, each emitted when first seen."""
    return a.sparkSession.sql(
        """SELECT user_id, product, amount FROM {a} WHERE user_id > 2
           UNION ALL
           SELECT user_id, product, amount FROM {b} WHERE user_id > 2""", a=a, b=b).dropDuplicates()


def product_sales_batch(spark: SparkSession, root: str):
    """The ``foreachBatch`` function: add the new purchases to the totals of their products."""
    totals, buyers = _totals(root), KeyedState(root, "buyers", ["product", "user_id"], "product string, user_id bigint")

    def process(batch: DataFrame, batch_id: int) -> None:
        # One row per pair: what it bought in this batch.
        pairs = store(batch.groupBy("product", "user_id").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount_sum")), "new-purchases")
        known = buyers.before(spark, batch_id, pairs).select(F.struct("product", "user_id").alias("pair"), F.lit(0).alias("new"))
        marked = store(pairs.withColumn("pair", F.struct("product", "user_id")).join(known, "pair", "left").select(
            "product", "user_id", "purchases", "amount_sum", F.coalesce("new", F.lit(1)).cast("bigint").alias("buyers")), "new-buyers")
        parts = marked.drop("user_id").unionByName(totals.before(spark, batch_id, pairs))
        totals.write(parts.groupBy("product").agg(*[F.sum(c).alias(c) for c in ("purchases", "amount_sum", "buyers")]), batch_id)
        buyers.write(marked.filter("buyers = 1").select("product", "user_id"), batch_id)

    return process


def run_product_sales(a: DataFrame, b: DataFrame, checkpoint: str, batch_fn) -> None:
    """Run over two streaming DataFrames until no new input is available."""
    merged_purchases(a, b).writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """The current totals, one row per product."""
    return _totals(root).current(spark)


PRODUCT_SALES_SQL = """SELECT product, count(*) AS purchases, CAST(sum(amount) AS BIGINT) AS amount_sum,
           count(DISTINCT user_id) AS buyers
    FROM (SELECT DISTINCT user_id, product, amount FROM product_orders WHERE source IN ('a', 'b') AND user_id > 2)
    GROUP BY product"""
