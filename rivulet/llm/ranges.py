"""Running totals in the order of any column, over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import store


def total_before(rows: DataFrame, key: str, place: str, amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``key`` that come first by ``place``.

    Rows are cut into ranges of key and place, so a key with many rows is added up by many tasks; one
    total per key and range tells the next range where to begin. Rows equal in both columns come in any order.
    """
    given = rows.withColumn("amount_", amount.cast("bigint"))
    spread = store(given.repartitionByRange(key, place).withColumn("range_", F.spark_partition_id()), "ranges")

    def ahead(column: str, order: Window) -> Column:
        return F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = spread.groupBy(key, "range_").agg(F.sum("amount_").alias("total_"))
    carried = totals.select(key, "range_", ahead("total_", Window.partitionBy(key).orderBy("range_")).alias("carried_"))
    own = spread.withColumn("own_", ahead("amount_", Window.partitionBy(key, "range_").orderBy(place)))
    return own.join(carried, [key, "range_"]).select(*rows.columns, (F.col("carried_") + F.col("own_")).alias(name))
