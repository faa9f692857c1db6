"""Visits, attribution and dimension history on small tables with values worked out by hand."""

import pytest

from rivulet.plans import activity, enrichment

MINUTE = 60_000


@pytest.fixture
def tables(spark, tmp_path):
    # Clicks at 00:00, 00:30, and two in the same second at 01:00:01; a copy of the first.
    clicks = [(1, "user_5", "1970-01-01 00:00:00", 10), (1, "user_5", "1970-01-01 00:00:00", 10),
              (2, "user_5", "1970-01-01 00:30:00", 20), (4, "user_5", "1970-01-01 01:00:01", 40),
              (3, "user_5", "1970-01-01 01:00:01", 30), (5, "user_5", "1970-01-01 01:00:60", 50), (6, None, "1970-01-01 00:00:00", 60)]
    spark.createDataFrame(clicks, "seq bigint, user_id string, event_time string, product_id int").write.parquet(
        str(tmp_path / "click_log.parquet"))
    orders = [(1, "a", 5, 7, 30 * MINUTE, 0), (2, "A", 5, 9, 90 * MINUTE, 0), (3, "b", 5, None, 60 * MINUTE + 1000, 0),
              (4, "c", None, 1, 5, 0), (5, "d", 5, 1, None, 0), (6, "e", 5, 2, -1, 0)]
    spark.createDataFrame(orders, "seq bigint, order_id string, user_id int, money int, event_ms bigint, arrival_ms bigint").write.parquet(
        str(tmp_path / "order_events.parquet"))
    return str(tmp_path)


def test_orders_get_the_last_click_not_after_them(spark, tables):
    got = {r["order_id"]: (r["click_seq"], r["product_id"], r["lag_ms"]) for r in activity.order_click_attribution(spark, tables).collect()}
    nothing = (None, None, None)
    assert got == {"a": (2, 20, 0), "b": (4, 40, 0), "c": nothing, "d": nothing, "e": nothing}


def test_a_visit_ends_after_more_than_thirty_minutes(spark, tables):
    got = activity.user_activity_sessions(spark, tables).selectExpr(
        "unix_millis(session_start) AS a", "unix_millis(session_end) AS b", "clicks", "orders", "spend").orderBy("a").collect()
    # The gap of exactly 30 minutes joins, the one of 30 minutes and a second parts.
    assert [tuple(r) for r in got] == [(-1, 30 * MINUTE, 2, 2, 9), (60 * MINUTE + 1000, 60 * MINUTE + 1000, 2, 1, None)]


def test_versions_end_when_a_user_leaves_or_reads_tie(spark, tmp_path):
    rows = [(1, 1000, 1, "u", "A", 1), (2, 2000, 2, "u", "A", 1), (3, 3000, 3, "v", "V", None), (4, 4000, 4, "u", "A", 1),
            (5, 4000, 5, "u", "B", 1), (5, 4000, 6, "u", "C", 1)]
    spark.createDataFrame(rows, "snapshot_id bigint, loaded_ms bigint, row_no bigint, user_id string, user_name string, user_age int"
                          ).write.parquet(str(tmp_path / "user_snapshots.parquet"))
    got = enrichment.user_dimension_history(spark, str(tmp_path)).selectExpr(
        "user_id", "unix_millis(valid_from)", "unix_millis(valid_to)", "user_name").collect()
    assert {tuple(r) for r in got} == {("u", 1000, 3000, "A"), ("v", 3000, 4000, "V"), ("u", 4000, None, "C")}
