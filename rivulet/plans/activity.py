"""Jobs over clicks and orders together: what users did before they ordered, and their visits.

An order belongs to the user ``user_<user_id>`` of the click log. Clicks need a well-formed event
time; client retries of an order (same id, whatever the case) are one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import floor_to, millis_to_ts, strict_utc_datetime
from rivulet.operators.intervals import overlapping
from rivulet.operators.scan import Running, running_aggregates
from rivulet.plans.enrichment import USER_DIMENSION_HISTORY_SQL, user_dimension_history
from rivulet.plans.orders import order_retry_collapse
from rivulet.session import store
from rivulet.sources.tables import CLICK_LOG, ORDER_EVENTS, read_table

SESSION_GAP_MS, HOUR = 30 * 60_000, 3_600_000
#: An hour's sketch has two to the power of this many registers (8 KB), for a standard error below one percent.
SKETCH_BITS = 14


def _timed_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clicks with a user and a valid event time, as ``at_ms``; redelivered copies are left in."""
    clicks = read_table(spark, table_dir, CLICK_LOG).filter(F.col("user_id").isNotNull())
    return clicks.withColumn("at_ms", F.unix_millis(strict_utc_datetime("event_time"))).filter(F.col("at_ms").isNotNull())


def _click_user(user_id: str) -> F.Column:
    return F.concat(F.lit("user_"), F.col(user_id).cast("string"))


def order_click_attribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each order with the product that its user clicked last, at or before the order's event time.

    Clicks and orders form one timeline per user, and a running maximum carries the latest click
    forward, so a user with very many clicks is spread over several tasks.
    """
    clicks = _timed_clicks(spark, table_dir).filter(F.col("product_id").isNotNull()).select(
        F.col("user_id").alias("who"), "at_ms", F.lit(0).alias("side"), "seq",
        F.struct("at_ms", "seq", "product_id").alias("click"))
    # An order without a user or time gets a timeline of its own, where no click can be found.
    placed = F.col("user_id").isNotNull() & F.col("event_ms").isNotNull()
    orders = order_retry_collapse(spark, table_dir).select(
        F.when(placed, _click_user("user_id")).otherwise(F.concat(F.lit("order_"), "order_id")).alias("who"),
        F.coalesce("event_ms", F.lit(0)).alias("at_ms"), F.lit(1).alias("side"), F.col("first_seq").alias("seq"),
        "order_id", "user_id", "money", "event_ms")
    timeline = store(clicks.unionByName(orders, allowMissingColumns=True), "click-order-timeline")
    found = running_aggregates(timeline, ["who"], ["at_ms", "side", "seq"], [Running("last_click", "max", "click")])
    return found.filter("side = 1").select(
        "order_id", "seq", "user_id", "money", "event_ms", F.col("last_click.seq").alias("click_seq"),
        "last_click.product_id", (F.col("event_ms") - F.col("last_click.at_ms")).alias("lag_ms"))


_ACTIONS_SQL = """o AS (
      SELECT lower(order_id) AS order_id, seq, user_id, money, event_ms FROM (SELECT DISTINCT * FROM order_events)
      QUALIFY row_number() OVER (PARTITION BY lower(order_id) ORDER BY seq) = 1),
    c AS (
      SELECT seq, user_id, product_id,
             epoch_ms(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                           THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END) AS at_ms
      FROM (SELECT DISTINCT * FROM click_log))"""

ORDER_CLICK_ATTRIBUTION_SQL = f"""WITH {_ACTIONS_SQL},
    k AS (SELECT user_id AS who, at_ms, max(seq) AS click_seq, arg_max(product_id, seq) AS product_id
          FROM c WHERE at_ms IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
    SELECT o.order_id, o.seq, o.user_id, o.money, o.event_ms, k.click_seq, k.product_id, o.event_ms - k.at_ms AS lag_ms
    FROM o ASOF LEFT JOIN k ON 'user_' || o.user_id = k.who AND o.event_ms >= k.at_ms"""


def user_activity_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Visits of each user: clicks and orders with at most 30 minutes between one and the next.

    Actions of a user within one half-hour slot always belong to one visit. They are summed up
    before any user's data meets, so the gaps are searched in a few rows per user and day,
    however active the user is.
    """
    clicks = _timed_clicks(spark, table_dir).select("seq", "user_id", "at_ms").dropDuplicates(["seq"]).select(
        "user_id", "at_ms", F.lit(1).alias("click"), F.lit(0).alias("order"), F.lit(None).cast("int").alias("money"))
    orders = order_retry_collapse(spark, table_dir).filter("user_id IS NOT NULL AND event_ms IS NOT NULL").select(
        _click_user("user_id").alias("user_id"), F.col("event_ms").alias("at_ms"), F.lit(0).alias("click"),
        F.lit(1).alias("order"), "money")
    slots = clicks.unionByName(orders).groupBy("user_id", floor_to("at_ms", SESSION_GAP_MS).alias("slot")).agg(
        F.min("at_ms").alias("first"), F.max("at_ms").alias("last"), F.sum("click").alias("clicks"),
        F.sum("order").alias("orders"), F.sum("money").alias("spend"))
    by_time = Window.partitionBy("user_id").orderBy("slot")
    gap = F.col("first") - F.lag("last").over(by_time)
    visits = slots.withColumn("opens", F.coalesce(gap > SESSION_GAP_MS, F.lit(True)).cast("int")).withColumn(
        "visit", F.sum("opens").over(by_time))
    return visits.groupBy("user_id", "visit").agg(
        millis_to_ts(F.min("first")).alias("session_start"), millis_to_ts(F.max("last")).alias("session_end"),
        F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"), F.sum("spend").alias("spend")).drop("visit")


USER_ACTIVITY_SESSIONS_SQL = f"""WITH {_ACTIONS_SQL},
    a AS (SELECT user_id, at_ms, 1 AS click, NULL AS money FROM c WHERE user_id IS NOT NULL AND at_ms IS NOT NULL
          UNION ALL SELECT 'user_' || user_id, event_ms, 0, money FROM o WHERE user_id IS NOT NULL AND event_ms IS NOT NULL),
    g AS (SELECT *, at_ms - lag(at_ms) OVER (PARTITION BY user_id ORDER BY at_ms) AS gap FROM a),
    s AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800000)
                      OVER (PARTITION BY user_id ORDER BY at_ms RANGE UNBOUNDED PRECEDING) AS visit FROM g)
    SELECT user_id, epoch_ms(min(at_ms)) AS session_start, epoch_ms(max(at_ms)) AS session_end,
           CAST(sum(click) AS BIGINT) AS clicks, CAST(sum(1 - click) AS BIGINT) AS orders, CAST(sum(money) AS BIGINT) AS spend
    FROM s GROUP BY user_id, visit"""


def active_users_any_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """About how many different users were active over any span of hours, for every pair of hours.

    Each hour is summed up once in a sketch of fixed size, from which Spark counts different users to within
    about one percent. The sketches of a span's hours are merged, so no action is looked at again.
    """
    actions = _timed_clicks(spark, table_dir).select("user_id", "at_ms").unionByName(
        read_table(spark, table_dir, ORDER_EVENTS).filter("user_id IS NOT NULL AND event_ms IS NOT NULL").select(
            _click_user("user_id").alias("user_id"), F.col("event_ms").alias("at_ms")))
    hours = store(actions.groupBy(floor_to("at_ms", HOUR).alias("hour_ms")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users")), "hourly-users")
    # One row per hour, so one task orders them.
    reached = hours.withColumn("upto", F.collect_list("hour_ms").over(Window.orderBy("hour_ms")))
    spans = reached.select(F.explode("upto").alias("from_ms"), F.col("hour_ms").alias("to_ms"), "users")
    merged = F.hll_union_agg("users").over(Window.partitionBy("from_ms").orderBy("to_ms"))
    return spans.select(millis_to_ts("from_ms").alias("from_hour"), millis_to_ts("to_ms").alias("to_hour"),
                        F.hll_sketch_estimate(merged).cast("double").alias("users"))


#: The exact numbers, to hold the estimates against.
ACTIVE_USERS_ANY_HOURS_SQL = f"""WITH {_ACTIONS_SQL},
    a AS (SELECT DISTINCT user_id, at_ms - at_ms % 3600000 AS h FROM (
            SELECT user_id, at_ms FROM c WHERE user_id IS NOT NULL AND at_ms IS NOT NULL
            UNION ALL SELECT 'user_' || user_id, event_ms FROM order_events WHERE user_id IS NOT NULL AND event_ms IS NOT NULL)),
    h AS (SELECT DISTINCT h FROM a)
    SELECT epoch_ms(f.h) AS from_hour, epoch_ms(t.h) AS to_hour, CAST(count(DISTINCT user_id) AS DOUBLE) AS users
    FROM h f JOIN h t ON f.h <= t.h JOIN a ON a.h BETWEEN f.h AND t.h GROUP BY f.h, t.h"""


def visit_user_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The versions of a user's name and age that held at any moment of each visit."""
    visits = user_activity_sessions(spark, table_dir).select(
        F.col("user_id").alias("key"), F.unix_millis("session_start").alias("start_ms"), F.unix_millis("session_end").alias("end_ms"),
        F.struct("user_id", F.col("session_start").alias("visit_start"), F.col("session_end").alias("visit_end")).alias("span"))
    versions = user_dimension_history(spark, table_dir).select(
        F.col("user_id").alias("key"), F.unix_millis("valid_from").alias("from_ms"), F.unix_millis("valid_to").alias("to_ms"),
        F.struct("valid_from", "valid_to", "user_name", "user_age").alias("interval"))
    return overlapping(store(visits, "visits"), store(versions, "user-versions"), HOUR).select("span.*", "interval.*")


VISIT_USER_VERSIONS_SQL = f"""SELECT v.user_id, session_start AS visit_start, session_end AS visit_end, valid_from, valid_to, user_name, user_age
    FROM ({USER_ACTIVITY_SESSIONS_SQL}) v JOIN ({USER_DIMENSION_HISTORY_SQL}) u
      ON v.user_id = u.user_id AND valid_from <= session_end AND (valid_to IS NULL OR valid_to > session_start)"""
