"""Orders with their users' clicks in the minutes before, on small tables made up for the test."""

from rivulet.streaming import clicks_before_order as job

ORDERS = "order_id string, who string, event_ms bigint"
CLICKS = "seq bigint, who string, product_id int, at_ms bigint"


def test_clicks_and_products_are_counted_up_to_both_ends(spark):
    orders = [("a", "u", 100), ("b", "u", 101), ("c", "u", 99), ("d", "v", 100), ("e", "u", 205), ("f", "u", -30), ("g", "u", 100)]
    # A copy, a product clicked twice, one without a product, and two clicks at one time.
    clicks = [(1, "u", 7, 0), (1, "u", 7, 0), (2, "u", 7, 50), (3, "u", None, 100), (4, "u", 8, 100), (5, "u", 8, 100), (6, "u", 9, -120)]
    got = job._counted(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(clicks, CLICKS), 100)
    assert {r["order_id"]: (r["clicks"], r["products"]) for r in got.collect()} == {
        "a": (5, 2), "b": (4, 2), "c": (2, 1), "d": (0, 0), "e": (0, 0), "f": (1, 1), "g": (5, 2)}


def test_a_busy_user_is_counted_without_pairs(spark, tmp_path):
    """100,000 orders, each after the same 100,000 clicks: ten billion pairs, which no run could write down."""
    n, at = 100_000, "1970-01-01 00:10:00"
    orders = spark.range(n).selectExpr("CAST(id AS STRING) AS order_id", "id AS seq", "1 AS user_id", "2 AS money", "600000 + id AS event_ms")
    clicks = spark.range(n).selectExpr("id AS seq", "'user_1' AS user_id", f"'{at}' AS event_time", "CAST(id % 7 AS INT) AS product_id")
    job.clicks_before_order_batch(spark, str(tmp_path))(job.both_streams(orders, clicks), 0)
    got = job.clicks_before_order(spark, str(tmp_path)).groupBy("clicks", "products").count().collect()
    assert [tuple(r) for r in got] == [(n, 7, n)]


def test_a_batch_is_read_once_and_late_records_correct_stored_orders(spark, tmp_path):
    schema = "order_id string, seq bigint, user_id int, money int, event_ms bigint, who string, product_id int, at_ms bigint"
    read, process = spark.sparkContext.accumulator(0), job.clicks_before_order_batch(spark, str(tmp_path))

    def order(order_id, seq, user_id, event_ms):
        return order_id, seq, user_id, 5, event_ms, user_id and f"user_{user_id}", None, None

    def click(seq, user_id, product_id, at_ms):
        return None, seq, None, None, None, f"user_{user_id}", product_id, at_ms

    def seen(row):
        read.add(1)
        return row

    batches = [
        [order("a", 10, 1, 7_200_000), order("a", 11, 1, 7_300_000), order("b", 12, 2, 7_200_000), order("c", 13, None, 7_200_000),
         order("d", 14, 1, None), click(1, 1, 7, 7_190_000), click(1, 1, 7, 7_190_000)],
        # An earlier record of order a, a later one of b, and clicks late for both: one a copy, one in the hour before.
        [order("a", 5, 1, 7_195_000), order("b", 20, 2, 9_000_000), click(1, 1, 7, 7_190_000), click(2, 1, 8, 7_194_000), click(3, 2, None, 7_199_000)],
        # Clicks that belong to the replaced record of a only, and to both.
        [click(4, 1, 9, 7_199_000), click(5, 1, 9, 7_195_000)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # as after a crash
            read.value = 0
            process(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(seen), schema), batch_id)
            assert read.value == len(rows)
    got = {r.order_id: (r.seq, r.event_ms, r.clicks, r.products) for r in job.clicks_before_order(spark, str(tmp_path)).collect()}
    assert got == {"a": (5, 7_195_000, 3, 3), "b": (12, 7_200_000, 1, 0), "c": (13, 7_200_000, 0, 0), "d": (14, None, 0, 0)}
