"""SQL UNION over two order streams, on a small hand-made table."""

from rivulet.plans import products


def write_orders(spark, path, rows):
    spark.createDataFrame(rows, "source string, user_id bigint, product string, amount int") \
        .write.parquet(str(path / "product_orders.parquet"))


def test_union_keeps_each_row_once_and_union_all_keeps_repeats(spark, tmp_path):
    rows = [("a", 1, "beer", 3), ("a", 1, "diaper", 4), ("a", 3, "rubber", 2),
            ("b", 2, "pen", 3), ("b", 2, "rubber", 3), ("b", 4, "beer", 1),
            ("b", 3, "rubber", 2), ("a", None, "pen", 1), ("b", 5, None, None), ("b", 5, None, None)]
    write_orders(spark, tmp_path, rows)
    union = sorted(repr(tuple(r)) for r in products.product_order_union_sql(spark, str(tmp_path)).collect())
    assert union == sorted(repr(r) for r in [(3, "rubber", 2, True), (4, "beer", 1, True), (5, None, None, True)])
    union_all = products.product_order_union_all(spark, str(tmp_path)).collect()
    assert len(union_all) == 5


def test_union_of_two_streams_equals_batch(spark, tmp_path, odd_dir):
    orders = spark.read.parquet(f"{odd_dir}/product_orders.parquet")
    streams = []
    for source in ("a", "b"):
        orders.filter(orders["source"] == source).repartition(3).write.parquet(str(tmp_path / source))
        streams.append(spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / source)))
    query = products.union_sql(*streams).writeStream.format("memory").queryName("merged_orders").outputMode("complete").trigger(
        availableNow=True).start()
    query.awaitTermination()
    got = sorted(repr(tuple(r)) for r in spark.table("merged_orders").collect())
    assert got == sorted(repr(tuple(r)) for r in products.product_order_union_sql(spark, odd_dir).collect())


def test_recommendations_by_hand(spark, tmp_path):
    rows = [("a", 1, "Beer", 1), ("b", 1, " beer ", 2), ("a", 1, "pen", 1), ("a", 2, "beer", 1), ("a", 3, "pen", 1), ("a", 3, "cup", 1),
            ("b", 4, "lamp", 1), ("b", None, "cup", 1), ("b", 4, None, 1)]
    write_orders(spark, tmp_path, rows)
    got = sorted((r["user_id"], r["place"], r["product"], round(r["score"], 6)) for r in
                 products.product_recommendations(spark, str(tmp_path)).collect())
    # Beer and pen share one of two buyers each; pen and cup share the only buyer of cup.
    assert got == [(1, 1, "cup", 0.707107), (2, 1, "pen", 0.5), (3, 1, "beer", 0.5)]


def test_recommendations_do_not_depend_on_the_parts(spark, odd_dir):
    def rows(**parts):
        return sorted((r["user_id"], r["place"], r["product"], round(r["score"], 6)) for r in
                      products.product_recommendations(spark, odd_dir, **parts).collect())

    whole = rows()
    pairs = {(r["product_a"], r["product_b"]) for r in products.products_bought_together(spark, odd_dir).collect()}
    assert whole and rows(pairs_per_part=max(1, len(pairs))) == whole


def test_scores_are_added_up_where_the_user_is(spark, tmp_path):
    write_orders(spark, tmp_path, [("a", u, f"p{(u * k) % 40}", 1) for u in range(200) for k in (1, 3, 7)])
    plan = products.product_recommendations(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    # Only the purchases move; neither scores nor places do.
    assert plan.count("- Exchange ") == 1
