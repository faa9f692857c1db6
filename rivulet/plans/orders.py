"""Per-record jobs over the order stream: running aggregates, changelogs, routing, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.changelog import having_equal, running_changelog
from rivulet.operators.routing import co_map, parity_label, partition_profile, tagged_union, write_labelled
from rivulet.operators.scan import Running, running_aggregates
from rivulet.plans._common import ORDER_COLUMNS, order_events
from rivulet.sources.tables import CLICK_LOG, ORDER_EVENTS, read_table

# The ASCII letters, upper and lower case: order ids are compared with only these lower-cased.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def keyed_running_max(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each order row in arrival order, the user's highest money so far (even if unchanged)."""
    events = order_events(spark, table_dir, need_time=False).select("seq", "user_id", "money")
    return running_aggregates(
        events, ["user_id"], ["seq"], [Running("max_money", "max", "money")], dedupe_on=["seq"]
    )


KEYED_RUNNING_MAX_SQL = """WITH d AS (SELECT DISTINCT seq, user_id, money FROM order_events WHERE user_id IS NOT NULL)
    SELECT seq, user_id, money,
           max(money) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_money
    FROM d"""


def keyed_running_sum(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each order row in arrival order, the user's total money so far (0 before any)."""
    events = order_events(spark, table_dir, need_time=False).select("seq", "user_id", "money")
    scanned = running_aggregates(
        events, ["user_id"], ["seq"], [Running("running_sum", "sum", "money")], dedupe_on=["seq"]
    )
    return scanned.withColumn("running_sum", F.coalesce(F.col("running_sum"), F.lit(0)).cast("bigint"))


KEYED_RUNNING_SUM_SQL = """WITH d AS (SELECT DISTINCT seq, user_id, money FROM order_events WHERE user_id IS NOT NULL)
    SELECT seq, user_id, money,
           CAST(coalesce(sum(money) OVER (PARTITION BY user_id ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_sum
    FROM d"""


def user_spend_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final money total and record count per user (NULL user is its own group)."""
    events = read_table(spark, table_dir, ORDER_EVENTS).select("seq", "user_id", "money").dropDuplicates(["seq"])
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("money"), F.lit(0)).cast("bigint").alias("money_sum"),
    )


USER_SPEND_TOTALS_SQL = """WITH d AS (SELECT DISTINCT * FROM order_events)
    SELECT user_id, count(*) AS rows, CAST(coalesce(sum(money), 0) AS BIGINT) AS money_sum FROM d GROUP BY user_id"""


def user_spend_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The per-user money total as a retracting changelog, one message batch per order row."""
    events = order_events(spark, table_dir, need_time=False)
    return running_changelog(events, ["user_id"], "money", "money_sum")


def user_spend_having(spark: SparkSession, table_dir: str, target: int = 2) -> DataFrame:
    """Users whose total money equals ``target``, kept current as a retracting changelog."""
    return having_equal(user_spend_changelog(spark, table_dir), "money_sum", target)


USER_SPEND_CHANGELOG_SQL = """WITH d AS (SELECT DISTINCT seq, user_id, money FROM order_events WHERE user_id IS NOT NULL),
    r AS (SELECT seq, user_id,
            CAST(sum(money) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS old_sum,
            CAST(sum(money) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS new_sum,
            row_number() OVER (PARTITION BY user_id ORDER BY seq) AS n
          FROM d)
    SELECT seq, true AS is_add, user_id, new_sum AS money_sum FROM r WHERE n = 1
    UNION ALL SELECT seq, false, user_id, old_sum FROM r WHERE n > 1 AND old_sum IS DISTINCT FROM new_sum
    UNION ALL SELECT seq, true, user_id, new_sum FROM r WHERE n > 1 AND old_sum IS DISTINCT FROM new_sum"""

USER_SPEND_HAVING_SQL = f"SELECT * FROM ({USER_SPEND_CHANGELOG_SQL}) WHERE money_sum = 2"


def parity_routing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every order row as delivered, labelled even / odd by money (none for NULL money)."""
    events = read_table(spark, table_dir, ORDER_EVENTS)
    return events.select("seq", "money", parity_label("money").alias("label"))


PARITY_ROUTING_SQL = """SELECT seq, money, CASE WHEN money IS NULL THEN 'none' WHEN money % 2 = 0 THEN 'even' ELSE 'odd' END AS label
    FROM order_events"""


def write_parity_routing(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Write each parity label as its own output; nothing goes to a main output."""
    write_labelled(parity_routing(spark, table_dir), "label", out_dir)


def connected_co_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """User ids of the order stream (integers) and the click stream (text) as one tagged text
    stream: ``String1:<id>`` for orders, ``String2:<id>`` for clicks."""
    orders = read_table(spark, table_dir, ORDER_EVENTS)
    clicks = read_table(spark, table_dir, CLICK_LOG)

    def first(df: DataFrame) -> DataFrame:
        return df.select(F.lit(1).alias("side"), "seq",
                         F.concat(F.lit("String1:"), F.col("user_id").cast("string")).alias("value"))

    def second(df: DataFrame) -> DataFrame:
        return df.select(F.lit(2).alias("side"), "seq", F.concat(F.lit("String2:"), F.col("user_id")).alias("value"))

    return co_map(orders, clicks, first, second)


CONNECTED_CO_MAP_SQL = """SELECT 1 AS side, seq, 'String1:' || CAST(user_id AS VARCHAR) AS value FROM order_events
    UNION ALL SELECT 2, seq, 'String2:' || user_id FROM click_log"""


def tagged_connect(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order and click rows side by side, each keeping its own fields as a struct."""
    orders = read_table(spark, table_dir, ORDER_EVENTS).select(*ORDER_COLUMNS)
    clicks = read_table(spark, table_dir, CLICK_LOG).select(
        "seq", "user_id", "event_time", "event_type", "product_id", "arrival_ms"
    )
    out = tagged_union([("order", orders, "order_row"), ("click", clicks, "click_row")])
    return out.select("side", "order_row", "click_row")


TAGGED_CONNECT_SQL = """SELECT 'order' AS side,
      {'seq': seq, 'order_id': order_id, 'user_id': user_id, 'money': money, 'event_ms': event_ms, 'arrival_ms': arrival_ms} AS order_row,
      CAST(NULL AS STRUCT(seq BIGINT, user_id VARCHAR, event_time VARCHAR, event_type VARCHAR, product_id INTEGER, arrival_ms BIGINT)) AS click_row
    FROM order_events
    UNION ALL
    SELECT 'click', NULL,
      {'seq': seq, 'user_id': user_id, 'event_time': event_time, 'event_type': event_type, 'product_id': product_id, 'arrival_ms': arrival_ms}
    FROM click_log"""


def rebalance_partition_profile(spark: SparkSession, table_dir: str, tasks: int | None = None) -> DataFrame:
    """Rows per parallel task when the order stream is partitioned by user (hot users pile up
    in a few tasks), and after spreading the same rows round-robin over the same number of tasks."""
    events = read_table(spark, table_dir, ORDER_EVENTS).select("seq", "user_id")
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = events.repartition(n, "user_id")
    spread = keyed.repartition(n)
    return partition_profile(keyed, "by_key", n).unionByName(partition_profile(spread, "rebalanced", n))


def dedupe_order_replays(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each delivered record once: redelivered copies (same ``seq``) removed, all columns kept."""
    return read_table(spark, table_dir, ORDER_EVENTS).dropDuplicates(["seq"])


DEDUPE_ORDER_REPLAYS_SQL = "SELECT DISTINCT * FROM order_events"


def write_deduped_orders(spark: SparkSession, table_dir: str, out_path: str) -> int:
    """Write the de-duplicated records as a Parquet table; return the number of dropped copies."""
    dedupe_order_replays(spark, table_dir).write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path).count()
    return read_table(spark, table_dir, ORDER_EVENTS).count() - written


def order_retry_collapse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Client retries collapsed to one row per order id (ASCII letters lower-cased), keeping the
    first arrival's fields and counting distinct deliveries."""
    events = read_table(spark, table_dir, ORDER_EVENTS)
    oid = F.translate("order_id", ASCII_UPPER, ASCII_LOWER)
    first = F.min(F.struct("seq", "user_id", "money", "event_ms", "arrival_ms"))
    return (
        events.groupBy(oid.alias("order_id"))
        .agg(first.alias("f"), F.count_distinct("seq").alias("deliveries"))
        .select("order_id", F.col("f.seq").alias("first_seq"), "deliveries", "f.user_id", "f.money",
                "f.event_ms", "f.arrival_ms")
    )


ORDER_RETRY_COLLAPSE_SQL = """WITH d AS (SELECT DISTINCT * FROM order_events),
    k AS (SELECT *, lower(order_id) AS oid,
                 row_number() OVER (PARTITION BY lower(order_id) ORDER BY seq) AS n,
                 count(*) OVER (PARTITION BY lower(order_id)) AS deliveries
          FROM d)
    SELECT oid AS order_id, seq AS first_seq, deliveries, user_id, money, event_ms, arrival_ms
    FROM k WHERE n = 1"""


def _reject_reasons(df: DataFrame) -> DataFrame:
    rules = [
        ("null_user", F.col("user_id").isNull()),
        ("null_time", F.col("event_ms").isNull()),
        ("null_money", F.col("money").isNull()),
        ("negative_money", F.col("money") < 0),
        ("future_time", F.col("event_ms") > F.col("arrival_ms")),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return df.withColumn("reasons", reasons)


def order_quality_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order records unfit for keyed event-time jobs: one row per record and broken rule."""
    events = read_table(spark, table_dir, ORDER_EVENTS).dropDuplicates(["seq"])
    return _reject_reasons(events).select("seq", F.explode("reasons").alias("reason"))


ORDER_QUALITY_REJECTS_SQL = """WITH d AS (SELECT DISTINCT * FROM order_events)
    SELECT seq, 'null_user' AS reason FROM d WHERE user_id IS NULL
    UNION ALL SELECT seq, 'null_time' FROM d WHERE event_ms IS NULL
    UNION ALL SELECT seq, 'null_money' FROM d WHERE money IS NULL
    UNION ALL SELECT seq, 'negative_money' FROM d WHERE money < 0
    UNION ALL SELECT seq, 'future_time' FROM d WHERE event_ms > arrival_ms"""


def write_order_quarantine(spark: SparkSession, table_dir: str, out_path: str) -> None:
    """Quarantine the rejected records (all columns plus their reasons) to their own table."""
    events = read_table(spark, table_dir, ORDER_EVENTS).dropDuplicates(["seq"])
    _reject_reasons(events).filter(F.size("reasons") > 0).write.mode("overwrite").parquet(out_path)
