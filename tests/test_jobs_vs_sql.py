"""Every job that has SQL, compared with DuckDB over the same tables (sf0.01 and the odd tables)."""

import pytest

import compare
from rivulet.plans import activity, arrivals, clicks, enrichment, event_time, keywords, orders, products, profiles, sensors, text, word_freq

JOBS = [
    (event_time.event_time_window_spend, event_time.EVENT_TIME_WINDOW_SPEND_SQL),
    (event_time.watermark_window_spend, event_time.WATERMARK_WINDOW_SPEND_SQL),
    (event_time.order_id_window_spend, event_time.ORDER_ID_WINDOW_SPEND_SQL),
    (event_time.user_window_order_stats, event_time.USER_WINDOW_ORDER_STATS_SQL),
    (event_time.window_event_times, event_time.WINDOW_EVENT_TIMES_SQL),
    (event_time.watermark_trace_job, event_time.WATERMARK_TRACE_SQL),
    (event_time.lateness_classes, event_time.LATENESS_CLASSES_SQL),
    (event_time.late_order_rows, event_time.LATE_ORDER_ROWS_SQL),
    (event_time.late_rate_per_user, event_time.LATE_RATE_PER_USER_SQL),
    (event_time.allowed_lateness_spend, event_time.ALLOWED_LATENESS_SPEND_SQL),
    (event_time.late_window_report, event_time.LATE_WINDOW_REPORT_SQL),
    (event_time.short_window_late_spend, event_time.SHORT_WINDOW_LATE_SPEND_SQL),
    (event_time.short_window_too_late_rows, event_time.SHORT_WINDOW_TOO_LATE_ROWS_SQL),
    (event_time.late_spend_backfill, event_time.LATE_SPEND_BACKFILL_SQL),
    (event_time.window_firing_changelog, event_time.WINDOW_FIRING_CHANGELOG_SQL),
    (event_time.lateness_profile_hourly, event_time.LATENESS_PROFILE_HOURLY_SQL),
    (event_time.tumbling_window_spend_all, event_time.TUMBLING_WINDOW_SPEND_ALL_SQL),
    (event_time.arrival_window_spend, event_time.ARRIVAL_WINDOW_SPEND_SQL),
    (orders.keyed_running_max, orders.KEYED_RUNNING_MAX_SQL),
    (orders.keyed_running_sum, orders.KEYED_RUNNING_SUM_SQL),
    (orders.user_spend_totals, orders.USER_SPEND_TOTALS_SQL),
    (orders.user_spend_changelog, orders.USER_SPEND_CHANGELOG_SQL),
    (orders.user_spend_having, orders.USER_SPEND_HAVING_SQL),
    (orders.parity_routing, orders.PARITY_ROUTING_SQL),
    (orders.connected_co_map, orders.CONNECTED_CO_MAP_SQL),
    (orders.tagged_connect, orders.TAGGED_CONNECT_SQL),
    (orders.dedupe_order_replays, orders.DEDUPE_ORDER_REPLAYS_SQL),
    (orders.order_retry_collapse, orders.ORDER_RETRY_COLLAPSE_SQL),
    (orders.order_quality_rejects, orders.ORDER_QUALITY_REJECTS_SQL),
    (enrichment.latest_user_dimension, enrichment.LATEST_USER_DIMENSION_SQL),
    (enrichment.snapshot_validity_job, enrichment.SNAPSHOT_VALIDITY_SQL),
    (enrichment.user_dimension_changes, enrichment.USER_DIMENSION_CHANGES_SQL),
    (enrichment.broadcast_enrich_latest, enrichment.BROADCAST_ENRICH_LATEST_SQL),
    (enrichment.click_profile_enrichment, enrichment.CLICK_PROFILE_ENRICHMENT_SQL),
    (enrichment.enrichment_rejects, enrichment.ENRICHMENT_REJECTS_SQL),
    (enrichment.order_profile_enrichment, enrichment.ORDER_PROFILE_ENRICHMENT_SQL),
    (enrichment.window_spend_with_profile, enrichment.WINDOW_SPEND_WITH_PROFILE_SQL),
    (clicks.click_time_validation, clicks.CLICK_TIME_VALIDATION_SQL),
    (clicks.click_window_counts, clicks.CLICK_WINDOW_COUNTS_SQL),
    (clicks.click_window_lateness, clicks.CLICK_WINDOW_LATENESS_SQL),
    (activity.order_click_attribution, activity.ORDER_CLICK_ATTRIBUTION_SQL),
    (activity.user_activity_sessions, activity.USER_ACTIVITY_SESSIONS_SQL),
    (clicks.trending_products, clicks.TRENDING_PRODUCTS_SQL),
    (products.products_bought_together, products.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (enrichment.user_dimension_history, enrichment.USER_DIMENSION_HISTORY_SQL),
    (event_time.watermark_delay_choice, event_time.WATERMARK_DELAY_CHOICE_SQL),
    (sensors.parse_sensor_lines, sensors.PARSE_SENSOR_LINES_SQL),
    (sensors.sensor_processing_time_sum, sensors.SENSOR_PROCESSING_TIME_SUM_SQL),
    (sensors.sensor_daily_totals, sensors.SENSOR_DAILY_TOTALS_SQL),
    (sensors.sensor_health_hourly, sensors.SENSOR_HEALTH_HOURLY_SQL),
    (products.product_order_union_sql, products.PRODUCT_ORDER_UNION_SQL_SQL),
    (products.product_order_union_all, products.PRODUCT_ORDER_UNION_ALL_SQL),
    (products.sql_product_amounts, products.SQL_PRODUCT_AMOUNTS_SQL),
    (word_freq.word_frequency_sql, word_freq.WORD_FREQUENCY_SQL_SQL),
    (word_freq.word_frequency_changelog, word_freq.WORD_FREQUENCY_CHANGELOG_SQL),
    (word_freq.word_frequency_having, word_freq.WORD_FREQUENCY_HAVING_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    (text.word_count_by_file, text.WORD_COUNT_BY_FILE_SQL),
    (text.word_counts_per_arrival_window, text.WORD_COUNTS_PER_ARRIVAL_WINDOW_SQL),
    (text.stream_word_count, text.STREAM_WORD_COUNT_SQL),
    (text.decode_topic_lines, text.DECODE_TOPIC_LINES_SQL),
    (arrivals.arrival_lag_percentiles, arrivals.ARRIVAL_LAG_PERCENTILES_SQL),
    (arrivals.joint_stream_watermark, arrivals.JOINT_STREAM_WATERMARK_SQL),
    (activity.visit_user_versions, activity.VISIT_USER_VERSIONS_SQL),
    (profiles.customer_profiles, profiles.CUSTOMER_PROFILES_SQL),
    (products.product_recommendations, products.PRODUCT_RECOMMENDATIONS_SQL),
    (keywords.file_keywords, keywords.FILE_KEYWORDS_SQL),
]


def _check(spark, job, sql, table_dir):
    cols, rows = compare.spark_rows(job(spark, table_dir))
    dcols, drows = compare.duck_rows(sql, table_dir)
    assert cols == dcols
    assert compare.same_bag(rows, drows), compare.diff_summary(rows, drows)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, sf001, job, sql):
    _check(spark, job, sql, sf001)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    _check(spark, job, sql, odd_dir)
