"""Live join of orders with the clicks of their users in the minutes before.

Both streams arrive in one series of micro-batches. A batch is stored first, by side and by hour of event time. Then
the orders of the hours around its records are counted over the stored clicks, and the numbers of those that are new
or have a new click are written, however late either side comes. Older hours rest untouched until something late calls
for them, and a batch never reads the numbers written before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to, strict_utc_datetime
from rivulet.plans.orders import ASCII_LOWER, ASCII_UPPER
from rivulet.streaming.keyed_state import KeyedState
from rivulet.streaming.ledger import BatchLedger

HOUR = 3_600_000
_ORDER = "seq bigint, user_id int, money int, event_ms bigint"
_RECORDS = f"order_id string, {_ORDER}, who string, product_id int, at_ms bigint, side string, hour bigint"


def _counts(root: str) -> KeyedState:
    """The numbers of each order. Of records with one order id that with the lowest ``seq`` counts."""
    return KeyedState(root, "orders", ["order_id"], f"order_id string, {_ORDER}, clicks bigint, products bigint",
                      best="struct(-seq, changed_in)")


def both_streams(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Order and click records as one stream; ``who`` names the user as the clicks do."""
    ordered = orders.select(
        F.translate("order_id", ASCII_UPPER, ASCII_LOWER).alias("order_id"), "seq", "user_id", "money", "event_ms",
        F.concat(F.lit("user_"), F.col("user_id").cast("string")).alias("who"),
        F.lit(None).cast("int").alias("product_id"), F.lit(None).cast("bigint").alias("at_ms"))
    clicked = clicks.select(
        F.lit(None).cast("string").alias("order_id"), "seq", F.lit(None).cast("int").alias("user_id"), F.lit(None).cast("int").alias("money"),
        F.lit(None).cast("bigint").alias("event_ms"), F.col("user_id").alias("who"), "product_id",
        F.unix_millis(strict_utc_datetime("event_time")).alias("at_ms"))
    return ordered.unionByName(clicked.filter("who IS NOT NULL AND at_ms IS NOT NULL"))


def _nearby(spark: SparkSession, ledger: BatchLedger, batch_id: int, within_ms: int) -> DataFrame:
    """The records stored up to ``batch_id``, from the hours that lie within ``within_ms`` of one of its own.
    At most as many hours are collected as the times span."""
    at = "coalesce(at_ms, event_ms)"
    hours = F.sequence(F.expr(f"({at} - {within_ms}) div {HOUR}"), F.expr(f"({at} + {within_ms}) div {HOUR}"))
    own = ledger.read(spark, "records", batch_id, _RECORDS).filter("hour IS NOT NULL")
    wanted = [r[0] for r in own.select(F.explode(hours)).distinct().collect()]
    return ledger.read_all(spark, "records", _RECORDS).filter(F.col("hour").isin(wanted) & (F.col("batch_id") <= batch_id))


def _counted(orders: DataFrame, clicks: DataFrame, within_ms: int, new: Column | None = None) -> DataFrame:
    """``orders`` (with ``who`` and ``event_ms``) with the number of ``clicks`` of their user from ``within_ms`` before
    up to them, and of the different products of these. ``called`` tells whether one of these clicks is ``new``.

    A click adds one at its time and takes it back after ``within_ms``, and so does its product unless it is clicked
    again before. The numbers are running sums of these steps, so no order is paired with its clicks. Users are cut into
    slots of ``within_ms``; a click stands in its own slot and the next, so each slot is summed up by itself.
    """
    slot = floor_to("at_ms", within_ms)
    new_ms = F.when(F.lit(True) if new is None else new, F.col("at_ms")).alias("new_ms")
    rows = clicks.select("who", "at_ms", "seq", "product_id", new_ms, F.explode(F.array(slot, slot + within_ms)).alias("slot")).unionByName(
        orders.select("who", F.col("event_ms").alias("at_ms"), floor_to("event_ms", within_ms).alias("slot"),
                      F.struct(*[c for c in orders.columns if c != "who"]).alias("order")), allowMissingColumns=True).repartition("who", "slot")

    same = Window.partitionBy("who", "slot", "product_id").orderBy("at_ms", "seq")
    copy = F.coalesce(F.lag("seq").over(same) == F.col("seq"), F.lit(False))
    known = rows.withColumn("click", F.when(copy, 0).otherwise(1)).withColumn("next_ms", F.lead("at_ms").over(same)).withColumn(
        "product", F.col("product_id").isNotNull().cast("int"))

    def step(at_ms, clicks, products):
        return F.struct(at_ms.alias("at_ms"), clicks.alias("clicks"), products.alias("products"))

    none, over = F.lit(0), F.col("at_ms") + within_ms + 1
    comes = step(F.col("at_ms"), F.col("click"), F.col("product"))
    steps = F.when(F.col("order").isNotNull(), F.array(step(F.col("at_ms"), none, none))).when(
        F.col("next_ms") < over, F.array(comes, step(F.col("next_ms"), none, -F.col("product")), step(over, -F.col("click"), none))
    ).otherwise(F.array(comes, step(over, -F.col("click"), -F.col("product"))))
    timeline = known.select("who", "slot", "order", "new_ms", F.explode(steps).alias("step")).select(
        "who", "slot", "order", "new_ms", "step.*").filter(F.col("at_ms") < F.col("slot") + within_ms)
    so_far = Window.partitionBy("who", "slot").orderBy("at_ms", F.col("order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    called = F.coalesce(F.col("at_ms") - F.max("new_ms").over(so_far) <= within_ms, F.lit(False))
    return timeline.select("order", F.sum("clicks").over(so_far).alias("clicks"), F.sum("products").over(so_far).alias("products"),
                           called.alias("called")).filter("order IS NOT NULL").select("order.*", "clicks", "products", "called")


def clicks_before_order_batch(spark: SparkSession, root: str, within_ms: int = 600_000):
    """The ``foreachBatch`` function over :func:`both_streams`. Records repeated with their ``seq`` count once."""
    ledger, counts = BatchLedger(root), _counts(root)
    order = ["order_id", *(f.split()[0] for f in _ORDER.split(", "))]

    def process(batch: DataFrame, batch_id: int) -> None:
        # Orders without a user or a time have no hour: no click belongs to them.
        batch.filter("order_id IS NOT NULL OR at_ms IS NOT NULL").withColumns({
            "side": F.when(F.col("at_ms").isNull(), "order").otherwise("click"),
            "hour": F.when(F.col("who").isNotNull(), F.expr(f"coalesce(at_ms, event_ms) div {HOUR}")),
        }).write.mode("overwrite").partitionBy("side", "hour").parquet(ledger.path("records", batch_id))

        nearby, own = _nearby(spark, ledger, batch_id, within_ms), F.col("batch_id") == batch_id
        counted = _counted(nearby.filter("side = 'order'").select(*order, "who", own.alias("own")), nearby.filter("side = 'click'"), within_ms, own)
        alone = ledger.read(spark, "records", batch_id, _RECORDS).filter("side = 'order' AND hour IS NULL").select(
            *order, F.lit(0).alias("clicks"), F.lit(0).alias("products"))
        counts.write(counted.filter("own OR called").drop("own", "called").unionByName(alone), batch_id)

    return process


def run_clicks_before_order(orders: DataFrame, clicks: DataFrame, checkpoint: str, batch_fn) -> None:
    """Run over two streaming DataFrames until no new input is available."""
    both_streams(orders, clicks).writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def clicks_before_order(spark: SparkSession, root: str) -> DataFrame:
    """Every order so far with the number of its clicks and of their different products."""
    return _counts(root).current(spark)


CLICKS_BEFORE_ORDER_SQL = """WITH o AS (
      SELECT lower(order_id) AS order_id, seq, user_id, money, event_ms FROM (SELECT DISTINCT * FROM order_events)
      QUALIFY row_number() OVER (PARTITION BY lower(order_id) ORDER BY seq) = 1),
    c AS (
      SELECT seq, user_id AS who, product_id,
             epoch_ms(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                           THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END) AS at_ms
      FROM (SELECT DISTINCT * FROM click_log))
    SELECT order_id, o.seq, user_id, money, event_ms, count(c.seq) AS clicks, count(DISTINCT product_id) AS products
    FROM o LEFT JOIN c ON who = 'user_' || user_id AND at_ms BETWEEN event_ms - 600000 AND event_ms
    GROUP BY order_id, o.seq, user_id, money, event_ms"""
