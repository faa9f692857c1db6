"""Live product sales on two streams: repeats across sources, batches and restarts count once."""

from rivulet.streaming.product_sales import product_sales, product_sales_batch, run_product_sales

SCHEMA = "user_id bigint, product string, amount int"


def test_repeated_purchases_count_once(spark, tmp_path):
    def land(side, rows):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(str(tmp_path / side))

    def run():
        a, b = (spark.readStream.schema(SCHEMA).parquet(str(tmp_path / side)) for side in ("a", "b"))
        run_product_sales(a, b, str(tmp_path / "checkpoint"), product_sales_batch(spark, str(tmp_path / "out")))
        return {tuple(r) for r in product_sales(spark, str(tmp_path / "out")).collect()}

    land("a", [(3, "pen", 1), (3, "pen", 1), (2, "pen", 9), (None, "pen", 9), (4, None, None)])
    land("b", [(3, "pen", 1), (3, "pen", 2), (5, "Pen", 4)])
    assert run() == {("pen", 2, 3, 1), ("Pen", 1, 4, 1), (None, 1, None, 1)}
    land("a", [(3, "pen", 2), (4, None, None), (6, "pen", None)])
    land("b", [(5, None, 7)])
    assert run() == {("pen", 3, 3, 2), ("Pen", 1, 4, 1), (None, 2, 7, 2)}
