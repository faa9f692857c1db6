"""SQL over the two product-order streams (sources ``a`` and ``b``)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.plans.orders import ASCII_LOWER, ASCII_UPPER
from rivulet.session import store
from rivulet.sources.tables import PRODUCT_ORDERS, read_table

#: Pairs of alike products that are sent to all tasks at once (some 40 MB).
PAIRS_PER_PART = 500_000
#: Likenesses that one task adds up to scores.
TERMS_PER_TASK = 4_000_000


def _sources(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, table_dir, PRODUCT_ORDERS)
    return orders.filter(F.col("source") == "a"), orders.filter(F.col("source") == "b")


def union_sql(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows with user id above 2 of two order tables or streams (``user_id``, ``product``, ``amount``) merged
    with SQL UNION, which keeps equal rows once, as an add-only changelog."""
    merged = a.sparkSession.sql(
        """SELECT user_id, product, amount FROM {a} WHERE user_id > 2
           UNION
           SELECT user_id, product, amount FROM {b} WHERE user_id > 2""", a=a, b=b)
    return merged.withColumn("is_add", F.lit(True))


def product_order_union_sql(spark: SparkSession, table_dir: str) -> DataFrame:
    """:func:`union_sql` over the two sources of the product orders."""
    return union_sql(*_sources(spark, table_dir))


PRODUCT_ORDER_UNION_SQL_SQL = """SELECT user_id, product, amount, true AS is_add FROM (
    SELECT user_id, product, amount FROM product_orders WHERE source = 'a' AND user_id > 2
    UNION
    SELECT user_id, product, amount FROM product_orders WHERE source = 'b' AND user_id > 2)"""


def product_order_union_all(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both streams filtered to user id above 2 and merged, keeping every row including repeats."""
    a, b = _sources(spark, table_dir)
    cols = ["source", "user_id", "product", "amount"]
    return a.filter(F.col("user_id") > 2).select(*cols).unionByName(b.filter(F.col("user_id") > 2).select(*cols))


PRODUCT_ORDER_UNION_ALL_SQL = """SELECT source, user_id, product, amount FROM product_orders WHERE source = 'a' AND user_id > 2
    UNION ALL SELECT source, user_id, product, amount FROM product_orders WHERE source = 'b' AND user_id > 2"""


def sql_product_amounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """SQL over both merged streams: total amount, rows and distinct buyers per product."""
    a, b = _sources(spark, table_dir)
    return spark.sql(
        """SELECT product, count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount_sum,
                  count(DISTINCT user_id) AS buyers
           FROM (SELECT * FROM {a} UNION ALL SELECT * FROM {b}) GROUP BY product""",
        a=a, b=b,
    )


SQL_PRODUCT_AMOUNTS_SQL = """SELECT product, count(*) AS rows, CAST(sum(amount) AS BIGINT) AS amount_sum,
           count(DISTINCT user_id) AS buyers
    FROM product_orders GROUP BY product"""


def _purchases(orders: DataFrame) -> DataFrame:
    """Each user and product once, with product names without case (ASCII) and surplus spaces."""
    name = F.translate(F.trim(F.regexp_replace("product", " +", " ")), ASCII_UPPER, ASCII_LOWER)
    return orders.filter("user_id IS NOT NULL AND product IS NOT NULL").select("user_id", name.alias("product")).distinct()


def products_bought_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of products with common buyers, and how much more often than by chance they share one (lift).

    Product names are compared without case (ASCII) and surplus spaces. Every user counts once per
    product, so the pairs of a user are bounded by the catalogue, not by their purchases.
    """
    bought = _purchases(read_table(spark, table_dir, PRODUCT_ORDERS))
    users = bought.agg(F.count_distinct("user_id")).first()[0]
    first = bought.withColumnRenamed("product", "product_a")
    second = bought.withColumnRenamed("product", "product_b")
    pairs = first.join(second, "user_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("buyers"))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    lift = F.col("buyers") * F.lit(users) / (F.col("buyers_a") * F.col("buyers_b"))
    return (
        pairs.join(buyers.select(F.col("product").alias("product_a"), F.col("n").alias("buyers_a")), "product_a")
        .join(buyers.select(F.col("product").alias("product_b"), F.col("n").alias("buyers_b")), "product_b")
        .select("product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH b AS (
      SELECT DISTINCT user_id, translate(trim(regexp_replace(product, ' +', ' ', 'g'), ' '),
                                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS product
      FROM product_orders WHERE user_id IS NOT NULL AND product IS NOT NULL),
    n AS (SELECT product, count(*) AS n FROM b GROUP BY product),
    p AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS buyers
          FROM b x JOIN b y ON x.user_id = y.user_id AND x.product < y.product GROUP BY ALL)
    SELECT product_a, product_b, buyers, a.n AS buyers_a, c.n AS buyers_b,
           buyers * (SELECT count(DISTINCT user_id) FROM b) / (a.n * c.n) AS lift
    FROM p JOIN n a ON a.product = product_a JOIN n c ON c.product = product_b"""


def product_recommendations(spark: SparkSession, table_dir: str, most: int = 10, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """Up to ``most`` products for each buyer that they have not bought, the most fitting first.

    Two products are alike by the cosine of their sets of buyers. A product fits a user by its likeness to
    all that they have bought, added up; equal scores (to nine decimals) come by name. Users whose products
    nobody else has bought with others get none.

    The purchases are dealt out by user once, and the pairs of products go to them, so the many scores of a user are
    added up and ranked where the user is. Pairs of a large catalogue go in parts of about ``pairs_per_part``, cut by the
    product to recommend; the best of each part then compete.
    """
    bought = store(_purchases(read_table(spark, table_dir, PRODUCT_ORDERS)), "purchases")
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    common = bought.join(bought.withColumnRenamed("product", "other"), "user_id").groupBy("product", "other").agg(
        F.count(F.lit(1)).alias("common"))
    alike = store(
        common.join(buyers, "product")
        .join(buyers.select(F.col("product").alias("other"), F.col("buyers").alias("others")), "other")
        .select("product", "other", "buyers", (F.col("common") / F.sqrt(F.col("buyers") * F.col("others"))).alias("likeness")), "alike-products")
    size = alike.agg(F.count(F.lit(1)).alias("pairs"), F.sum("buyers").alias("terms")).first()
    parts = max(1, math.ceil(size["pairs"] / pairs_per_part))
    tasks = max(1, math.ceil((size["terms"] or 0) / parts / TERMS_PER_TASK))
    best = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), "other")

    def ranked(scores: DataFrame) -> DataFrame:
        return scores.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most)

    def best_of(part: int) -> DataFrame:
        pairs = alike.filter(F.pmod(F.xxhash64("other"), F.lit(parts)) == part).select("product", "other", "likeness")
        # Every product a user has bought also meets itself here, which tells the known ones from the new.
        return ranked(bought.repartition(tasks, "user_id").join(F.broadcast(pairs), "product").groupBy("user_id", "other").agg(
            F.sum("likeness").alias("score"), F.bool_or(F.col("product") == F.col("other")).alias("known")).filter("NOT known"))

    found = best_of(0) if parts == 1 else ranked(reduce(DataFrame.unionByName, [
        store(best_of(part), "best-of-part") for part in range(parts)]).drop("place"))
    return found.select("user_id", "place", F.col("other").alias("product"), "score")


PRODUCT_RECOMMENDATIONS_SQL = """WITH b AS (
      SELECT DISTINCT user_id, translate(trim(regexp_replace(product, ' +', ' ', 'g'), ' '),
                                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS product
      FROM product_orders WHERE user_id IS NOT NULL AND product IS NOT NULL),
    n AS (SELECT product, count(*) AS n FROM b GROUP BY product),
    l AS (SELECT x.product AS a, y.product AS b, count(*) / sqrt(any_value(p.n) * any_value(q.n)) AS likeness
          FROM b x JOIN b y ON x.user_id = y.user_id AND x.product <> y.product
          JOIN n p ON p.product = x.product JOIN n q ON q.product = y.product GROUP BY ALL),
    s AS (SELECT user_id, l.b AS product, sum(likeness) AS score FROM b JOIN l ON l.a = b.product GROUP BY ALL)
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product) AS INTEGER) AS place,
           product, score
    FROM s ANTI JOIN b USING (user_id, product) QUALIFY place <= 10"""
