"""Jobs over the user dimension, which arrives as full re-reads (snapshots) during the day.

Clicks and orders are enriched from the snapshot in force when they arrived; the latest read
is the dimension "as it stands now". Dimension keys are matched exactly (case and spaces count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import millis_to_ts
from rivulet.operators.enrich import assign_snapshot, snapshot_rows, snapshot_validity
from rivulet.operators.joins import salted_join
from rivulet.plans._common import duck_classified
from rivulet.plans.event_time import SECOND, windowed_spend_ms
from rivulet.sources.tables import CLICK_LOG, ORDER_EVENTS, USER_SNAPSHOTS, read_table

CLICK_COLUMNS = ["seq", "user_id", "event_time", "event_type", "product_id"]


def _snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, USER_SNAPSHOTS)


def _clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, CLICK_LOG).dropDuplicates(["seq"])


def latest_snapshot_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest read (highest load time), one row per user, the later row of a repeated user winning."""
    snaps = _snapshots(spark, table_dir)
    validity = snapshot_validity(snaps)
    latest = validity.filter(F.col("next_loaded_ms").isNull()).select("snapshot_id")
    # The latest snapshot is one row: the semi join is a broadcast.
    current = snaps.join(F.broadcast(latest), on="snapshot_id", how="left_semi")
    return snapshot_rows(current)


def latest_user_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    """The user dimension as it stands now: the latest full read, one row per user."""
    return latest_snapshot_rows(spark, table_dir).select("user_id", "user_name", "user_age", "snapshot_id")


_DIM_SQL = """dim AS (
      SELECT snapshot_id, user_id, arg_max(user_name, row_no) AS user_name, arg_max(user_age, row_no) AS user_age,
             max(row_no) AS row_no
      FROM user_snapshots GROUP BY snapshot_id, user_id),
    dimx AS (SELECT s.snapshot_id, s.user_id, s.user_name, s.user_age FROM user_snapshots s
             JOIN dim d ON s.snapshot_id = d.snapshot_id AND s.user_id = d.user_id AND s.row_no = d.row_no),
    val AS (SELECT snapshot_id, min(loaded_ms) AS loaded_ms FROM user_snapshots GROUP BY snapshot_id)"""

LATEST_USER_DIMENSION_SQL = f"""WITH {_DIM_SQL}
    SELECT user_id, user_name, user_age, snapshot_id FROM dimx
    WHERE snapshot_id = (SELECT snapshot_id FROM val ORDER BY loaded_ms DESC LIMIT 1)"""


def snapshot_validity_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per read of the user dimension: the half-open interval it is in force, its rows and users."""
    validity = snapshot_validity(_snapshots(spark, table_dir))
    return validity.select(
        "snapshot_id",
        millis_to_ts("loaded_ms").alias("valid_from"),
        millis_to_ts("next_loaded_ms").alias("valid_to"),
        "rows",
        "users",
    )


SNAPSHOT_VALIDITY_SQL = """WITH v AS (SELECT snapshot_id, min(loaded_ms) AS loaded_ms, count(*) AS rows,
                             count(DISTINCT user_id) AS users FROM user_snapshots GROUP BY snapshot_id)
    SELECT snapshot_id, epoch_ms(loaded_ms) AS valid_from,
           epoch_ms(lead(loaded_ms) OVER (ORDER BY loaded_ms, snapshot_id)) AS valid_to, rows, users
    FROM v"""


def user_dimension_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Users added, removed or changed between consecutive reads (the first read against none).

    Each read's rows are re-keyed to the read after it and full-outer-joined with that read on
    ``(snapshot_id, user_id)``: one shuffle join, whatever the number of reads.
    """
    snaps = _snapshots(spark, table_dir)
    validity = snapshot_validity(snaps)
    rows = snapshot_rows(snaps)
    nxt = validity.select("snapshot_id", "next_snapshot_id")
    older = (
        rows.join(nxt, on="snapshot_id")
        .filter(F.col("next_snapshot_id").isNotNull())
        .select(F.col("next_snapshot_id").alias("snapshot_id"), "user_id",
                F.col("user_name").alias("old_name"), F.col("user_age").alias("old_age"), F.lit(True).alias("_old"))
    )
    newer = rows.select("snapshot_id", "user_id", F.col("user_name").alias("new_name"),
                        F.col("user_age").alias("new_age"), F.lit(True).alias("_new"))
    both = older.join(newer, on=["snapshot_id", "user_id"], how="full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(~(F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_age").eqNullSafe(F.col("new_age"))),
              F.lit("changed"))
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "snapshot_id", "user_id", "change", "old_name", "old_age", "new_name", "new_age"
    )


USER_DIMENSION_CHANGES_SQL = f"""WITH {_DIM_SQL},
    seqd AS (SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY loaded_ms, snapshot_id) AS next_id FROM val),
    o AS (SELECT q.next_id AS snapshot_id, d.user_id, d.user_name AS old_name, d.user_age AS old_age
          FROM dimx d JOIN seqd q ON d.snapshot_id = q.snapshot_id WHERE q.next_id IS NOT NULL),
    n AS (SELECT snapshot_id, user_id, user_name AS new_name, user_age AS new_age FROM dimx)
    SELECT coalesce(n.snapshot_id, o.snapshot_id) AS snapshot_id, coalesce(n.user_id, o.user_id) AS user_id,
           CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           o.old_name, o.old_age, n.new_name, n.new_age
    FROM o FULL OUTER JOIN n ON o.snapshot_id = n.snapshot_id AND o.user_id = n.user_id
    WHERE o.user_id IS NULL OR n.user_id IS NULL
       OR o.old_name IS DISTINCT FROM n.new_name OR o.old_age IS DISTINCT FROM n.new_age"""


def broadcast_enrich_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every click with name and age from the current dimension; clicks of unknown users kept."""
    dim = latest_snapshot_rows(spark, table_dir).select("user_id", "user_name", "user_age")
    # Spark broadcasts the dimension when its measured size allows, else it splits hot users.
    joined = _clicks(spark, table_dir).select(*CLICK_COLUMNS).join(dim, on="user_id", how="left")
    return joined.select(*CLICK_COLUMNS, "user_name", "user_age")


BROADCAST_ENRICH_LATEST_SQL = f"""WITH {_DIM_SQL},
    cur AS (SELECT * FROM dimx WHERE snapshot_id = (SELECT snapshot_id FROM val ORDER BY loaded_ms DESC LIMIT 1)),
    c AS (SELECT DISTINCT seq, user_id, event_time, event_type, product_id FROM click_log)
    SELECT c.seq, c.user_id, c.event_time, c.event_type, c.product_id, cur.user_name, cur.user_age
    FROM c LEFT JOIN cur ON c.user_id = cur.user_id"""


def enrich_clicks_with(clicks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each distinct click with its snapshot (the latest read loaded by its arrival), the
    matched user's name and age, and a ``reason``: NULL when enriched, else ``no_snapshot`` or
    ``unknown_user``. One join feeds both the enriched output and the reject output; redelivered
    copies of a click (same ``seq``) are dropped inside that join's shuffle."""
    raw = clicks.select(*CLICK_COLUMNS, "arrival_ms")
    assigned = assign_snapshot(raw, "arrival_ms", snapshot_validity(snapshots))
    dim = snapshot_rows(snapshots).withColumn("_rv_hit", F.lit(True))
    joined = salted_join(assigned, dim, ["snapshot_id", "user_id"], hot_col="user_id",
                         hot_source=raw.select("user_id"), dedupe_on=["seq"])
    reason = (
        F.when(F.col("snapshot_id").isNull(), F.lit("no_snapshot"))
        .when(F.col("_rv_hit").isNull(), F.lit("unknown_user"))
    )
    return joined.withColumn("reason", reason).drop("_rv_hit")


def enrich_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    """:func:`enrich_clicks_with` over the distinct clicks and all user snapshots."""
    return enrich_clicks_with(read_table(spark, table_dir, CLICK_LOG), _snapshots(spark, table_dir))


def enriched_output(enriched: DataFrame) -> DataFrame:
    """The enriched clicks: click fields, name, age (NULL as 0) and the snapshot used."""
    return enriched.filter(F.col("reason").isNull()).select(
        *CLICK_COLUMNS, "user_name", F.coalesce("user_age", F.lit(0)).alias("user_age"), "snapshot_id"
    )


def rejected_output(enriched: DataFrame) -> DataFrame:
    """The clicks that could not be enriched, with the reason."""
    return enriched.filter(F.col("reason").isNotNull()).select("seq", "user_id", "arrival_ms", "reason")


def click_profile_enrichment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each click with name and age from the latest snapshot to arrive before it (NULL age as 0)."""
    return enriched_output(enrich_clicks(spark, table_dir))


def enrichment_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clicks that cannot be enriched: no snapshot yet, or user unknown to the snapshot in force."""
    return rejected_output(enrich_clicks(spark, table_dir))


def write_click_enrichment(spark: SparkSession, table_dir: str, out_dir: str) -> dict[str, str]:
    """Write enriched clicks and rejected clicks as two labelled tables from one join."""
    out = enrich_clicks(spark, table_dir).withColumn(
        "label", F.when(F.col("reason").isNull(), F.lit("enriched")).otherwise(F.lit("rejected"))
    )
    out.withColumn("user_age", F.when(F.col("reason").isNull(), F.coalesce("user_age", F.lit(0)))) \
        .write.mode("overwrite").partitionBy("label").parquet(out_dir)
    return {"enriched": f"{out_dir}/label=enriched", "rejected": f"{out_dir}/label=rejected"}


_CLICK_ASOF_SQL = f"""{_DIM_SQL},
    c AS (SELECT DISTINCT seq, user_id, event_time, event_type, product_id, arrival_ms FROM click_log),
    ca AS (SELECT c.*, v.snapshot_id FROM c ASOF LEFT JOIN val v ON c.arrival_ms >= v.loaded_ms),
    cj AS (SELECT ca.*, d.user_name, d.user_age, d.user_id IS NOT NULL AS hit
           FROM ca LEFT JOIN dimx d ON ca.snapshot_id = d.snapshot_id AND ca.user_id = d.user_id)"""

CLICK_PROFILE_ENRICHMENT_SQL = f"""WITH {_CLICK_ASOF_SQL}
    SELECT seq, user_id, event_time, event_type, product_id, user_name, coalesce(user_age, 0) AS user_age, snapshot_id
    FROM cj WHERE hit"""

ENRICHMENT_REJECTS_SQL = f"""WITH {_CLICK_ASOF_SQL}
    SELECT seq, user_id, arrival_ms, CASE WHEN snapshot_id IS NULL THEN 'no_snapshot' ELSE 'unknown_user' END AS reason
    FROM cj WHERE NOT hit"""


def _user_key(user_id_col: str):
    return F.concat(F.lit("user_"), F.col(user_id_col).cast("string"))


def order_profile_enrichment(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each order with the user's name and age from the snapshot in force when it arrived."""
    snaps = _snapshots(spark, table_dir)
    orders = read_table(spark, table_dir, ORDER_EVENTS)
    orders = assign_snapshot(orders, "arrival_ms", snapshot_validity(snaps))
    dim = snapshot_rows(snaps).withColumnRenamed("user_id", "_rv_user_key")
    keyed = orders.withColumn("_rv_user_key", _user_key("user_id"))
    # Redelivered copies (same seq) are dropped inside the join's shuffle.
    joined = salted_join(keyed, dim, ["snapshot_id", "_rv_user_key"], hot_col="_rv_user_key",
                         hot_source=keyed.select("_rv_user_key"), dedupe_on=["seq"])
    return joined.select("seq", "order_id", "user_id", "money", "event_ms", "snapshot_id", "user_name", "user_age")


ORDER_PROFILE_ENRICHMENT_SQL = f"""WITH {_DIM_SQL},
    o AS (SELECT DISTINCT * FROM order_events),
    oa AS (SELECT o.*, v.snapshot_id FROM o ASOF LEFT JOIN val v ON o.arrival_ms >= v.loaded_ms)
    SELECT oa.seq, oa.order_id, oa.user_id, oa.money, oa.event_ms, oa.snapshot_id, d.user_name, d.user_age
    FROM oa LEFT JOIN dimx d ON oa.snapshot_id = d.snapshot_id AND d.user_id = 'user_' || CAST(oa.user_id AS VARCHAR)"""


def window_spend_with_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Spend per user per 5 s window (5 s delay), labelled with the user's name from the
    dimension read in force when the window closes."""
    snaps = _snapshots(spark, table_dir)
    spend = windowed_spend_ms(spark, table_dir, 5 * SECOND, 5 * SECOND)
    spend = assign_snapshot(spend, "window_end_ms", snapshot_validity(snaps))
    dim = snapshot_rows(snaps, value_cols=("user_name",)).withColumnRenamed("user_id", "_rv_user_key")
    keyed = spend.withColumn("_rv_user_key", _user_key("user_id"))
    return keyed.join(dim, on=["snapshot_id", "_rv_user_key"], how="left").select(
        "user_id", millis_to_ts("window_start_ms").alias("window_start"),
        millis_to_ts("window_end_ms").alias("window_end"), "money_sum", "snapshot_id", "user_name"
    )


WINDOW_SPEND_WITH_PROFILE_SQL = f"""WITH {duck_classified(5000, 5000, 0)},
    w AS (SELECT user_id, window_start_ms, window_end_ms, CAST(sum(money) AS BIGINT) AS money_sum
          FROM c WHERE class = 'on_time' GROUP BY user_id, window_start_ms, window_end_ms),
    val AS (SELECT snapshot_id, min(loaded_ms) AS loaded_ms FROM user_snapshots GROUP BY snapshot_id),
    dim AS (SELECT snapshot_id, user_id, arg_max(user_name, row_no) AS user_name FROM user_snapshots
            GROUP BY snapshot_id, user_id),
    wa AS (SELECT w.*, v.snapshot_id FROM w ASOF LEFT JOIN val v ON w.window_end_ms >= v.loaded_ms)
    SELECT wa.user_id, epoch_ms(wa.window_start_ms) AS window_start, epoch_ms(wa.window_end_ms) AS window_end,
           wa.money_sum, wa.snapshot_id, d.user_name
    FROM wa LEFT JOIN dim d ON wa.snapshot_id = d.snapshot_id AND d.user_id = 'user_' || CAST(wa.user_id AS VARCHAR)"""


def user_dimension_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every version of a user and the time during which it held.

    A version lasts over consecutive reads with the same name and age; it ends with the first read
    that changes or no longer holds the user. Of reads loaded at the same time the highest id counts.
    """
    snaps = _snapshots(spark, table_dir)
    reads = snaps.groupBy("snapshot_id").agg(F.max("loaded_ms").alias("loaded_ms")).groupBy("loaded_ms").agg(
        F.max("snapshot_id").alias("snapshot_id"))
    # One row per read of the whole dimension, so one task orders them.
    order = Window.orderBy("loaded_ms")
    reads = reads.select("snapshot_id", "loaded_ms", F.lead("loaded_ms").over(order).alias("next_ms"))
    by_time = Window.partitionBy("user_id").orderBy("loaded_ms")
    value = F.struct("user_name", "user_age")
    goes_on = (F.lag("next_ms").over(by_time) == F.col("loaded_ms")) & value.eqNullSafe(F.lag(value).over(by_time))
    versions = snapshot_rows(snaps).join(reads, "snapshot_id").withColumn(
        "opens", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("opens").over(by_time))
    return versions.groupBy("user_id", "version", "user_name", "user_age").agg(
        F.min("loaded_ms").alias("from_ms"), F.max_by("next_ms", "loaded_ms").alias("to_ms")).select(
        "user_id", millis_to_ts("from_ms").alias("valid_from"), millis_to_ts("to_ms").alias("valid_to"), "user_name", "user_age")


USER_DIMENSION_HISTORY_SQL = """WITH t AS (SELECT snapshot_id, max(loaded_ms) AS ms FROM user_snapshots GROUP BY snapshot_id),
    r AS (SELECT max(snapshot_id) AS snapshot_id, ms, row_number() OVER (ORDER BY ms) AS no,
                 lead(ms) OVER (ORDER BY ms) AS next_ms FROM t GROUP BY ms),
    u AS (SELECT s.user_id, s.user_name, s.user_age, r.no, r.ms, r.next_ms
          FROM user_snapshots s JOIN r USING (snapshot_id)
          QUALIFY row_number() OVER (PARTITION BY snapshot_id, s.user_id ORDER BY row_no DESC) = 1),
    i AS (SELECT *, no - row_number() OVER (PARTITION BY user_id, user_name, user_age ORDER BY no) AS island FROM u)
    SELECT user_id, epoch_ms(min(ms)) AS valid_from,
           epoch_ms(CASE WHEN max(no) < (SELECT max(no) FROM r) THEN max(next_ms) END) AS valid_to, user_name, user_age
    FROM i GROUP BY user_id, user_name, user_age, island"""
