"""Physical-plan properties that keep the jobs scalable."""

import re

import pytest

from rivulet.plans import activity, clicks, enrichment, event_time, orders, products, sensors, text, word_freq

BATCH_JOBS = [
    event_time.event_time_window_spend, event_time.allowed_lateness_spend, event_time.late_window_report,
    event_time.window_firing_changelog, event_time.watermark_trace_job, event_time.lateness_profile_hourly,
    orders.keyed_running_max, orders.user_spend_changelog, orders.order_retry_collapse, orders.tagged_connect,
    enrichment.click_profile_enrichment, enrichment.order_profile_enrichment, enrichment.user_dimension_changes,
    enrichment.window_spend_with_profile, clicks.click_window_counts, sensors.sensor_daily_totals,
    products.sql_product_amounts, word_freq.word_frequency_having, text.stream_word_count, text.kafka_word_count,
    activity.order_click_attribution, activity.user_activity_sessions, clicks.trending_products,
    products.products_bought_together, enrichment.user_dimension_history, event_time.watermark_delay_choice,
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_no_pairs_no_global_window_over_rows(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # A window without partitioning runs in one task; only per-range or per-snapshot summaries
    # (one row per range or snapshot) may use one.
    for line in plan.split("\n"):
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            if re.match(r"\s*[\w#]+ ASC", spec):
                assert "_rv_t" in line or "snapshot_id" in line or "loaded_ms" in line, line


def test_scans_are_pruned_and_filtered(spark, sf001):
    df = event_time.event_time_window_spend(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "order_events" in line]
    assert scans
    for line in scans:
        read_schema = line.split("ReadSchema: ")[-1]
        assert "order_id" not in read_schema and "arrival_ms" not in read_schema, read_schema
        assert "IsNotNull(user_id)" in line


def test_keyed_running_sum_shuffles_its_input_once(spark, sf001):
    plan = executed_plan(orders.keyed_running_sum(spark, sf001))
    assert plan.count("REPARTITION_BY_COL") >= 1
    assert "ReusedExchange" in plan
