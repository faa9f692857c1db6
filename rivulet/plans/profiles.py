"""One profile per user from all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import millis_to_ts
from rivulet.plans.enrichment import latest_user_dimension
from rivulet.plans.orders import order_retry_collapse
from rivulet.session import store
from rivulet.sources.tables import CLICK_LOG, PRODUCT_ORDERS, read_table

_PROFILE = {"user_name": "string", "user_age": "int", "clicks": "bigint", "top_product_id": "int", "orders": "bigint", "spend": "bigint",
            "purchases": "bigint", "last_ms": "bigint"}


def customer_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name, age, clicks, favourite product, orders, spend and purchases of every user that any source knows.

    Each source is summed up by user on its own, merged in the map tasks, so at most one narrow row per user and
    source meets. The profiles are written as a table before they are returned.
    """
    def user(number: str) -> F.Column:
        return F.concat(F.lit("user_"), F.col(number).cast("string")).alias("user_id")

    people = latest_user_dimension(spark, table_dir).select("user_id", "user_name", "user_age")
    by_product = read_table(spark, table_dir, CLICK_LOG).filter("user_id IS NOT NULL").select(
        "seq", "user_id", "product_id", "arrival_ms").dropDuplicates(["seq"]).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("arrival_ms").alias("last_ms"))
    favourite = F.max(F.when(F.col("product_id").isNotNull(), F.struct("n", (-F.col("product_id")).alias("first"))))
    clicks = by_product.groupBy("user_id").agg(
        F.sum("n").alias("clicks"), (-favourite["first"]).alias("top_product_id"), F.max("last_ms").alias("last_ms"))
    orders = order_retry_collapse(spark, table_dir).filter("user_id IS NOT NULL").groupBy(user("user_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("money").alias("spend"), F.max("arrival_ms").alias("last_ms"))
    purchases = read_table(spark, table_dir, PRODUCT_ORDERS).filter("user_id IS NOT NULL").select(
        "user_id", "product", "amount").distinct().groupBy(user("user_id")).agg(F.count(F.lit(1)).alias("purchases"))

    # Every user has at most one row in each part, so the largest value of a column is its only one.
    parts = [p.select("user_id", *[(F.col(c) if c in p.columns else F.lit(None)).cast(kind).alias(c) for c, kind in _PROFILE.items()])
             for p in (people, clicks, orders, purchases)]
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).groupBy("user_id").agg(
        *[F.max(c).alias(c) for c in _PROFILE]).fillna(0, ["clicks", "orders", "purchases"])
    return store(whole.withColumn("last_seen", millis_to_ts("last_ms")).drop("last_ms"), "customer-profiles")


CUSTOMER_PROFILES_SQL = """WITH s AS (
      SELECT user_id, user_name, user_age FROM user_snapshots
      WHERE snapshot_id = (SELECT snapshot_id FROM user_snapshots ORDER BY loaded_ms DESC, snapshot_id DESC LIMIT 1)
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_no DESC) = 1),
    c AS (SELECT DISTINCT * FROM click_log),
    k AS (SELECT user_id, count(*) AS clicks, max(arrival_ms) AS ms FROM c GROUP BY user_id),
    t AS (SELECT user_id, product_id FROM c WHERE product_id IS NOT NULL GROUP BY user_id, product_id
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id) = 1),
    o AS (SELECT 'user_' || user_id AS user_id, count(*) AS orders, CAST(sum(money) AS BIGINT) AS spend, max(arrival_ms) AS ms
          FROM (SELECT * FROM (SELECT DISTINCT * FROM order_events)
                QUALIFY row_number() OVER (PARTITION BY lower(order_id) ORDER BY seq) = 1) GROUP BY ALL),
    p AS (SELECT 'user_' || user_id AS user_id, count(*) AS purchases
          FROM (SELECT DISTINCT user_id, product, amount FROM product_orders) GROUP BY ALL),
    u AS (SELECT user_id FROM s UNION SELECT user_id FROM k UNION SELECT user_id FROM o UNION SELECT user_id FROM p)
    SELECT u.user_id, user_name, user_age, coalesce(clicks, 0) AS clicks, product_id AS top_product_id, coalesce(orders, 0) AS orders, spend,
           coalesce(purchases, 0) AS purchases, epoch_ms(greatest(k.ms, o.ms)) AS last_seen
    FROM u LEFT JOIN s USING (user_id) LEFT JOIN k USING (user_id) LEFT JOIN t USING (user_id) LEFT JOIN o USING (user_id)
    LEFT JOIN p USING (user_id) WHERE user_id IS NOT NULL"""
