"""The shared scratch folder: taken from the session, created only for local sessions without one."""

from rivulet.session import checkpoint_dir, ensure_checkpoint_dir, scratch_uri, store


def test_scratch_tables_live_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    assert checkpoint_dir(spark) == base
    first, second = scratch_uri(spark, "job"), scratch_uri(spark, "job")
    assert first != second and first.startswith(base) and second.startswith(base)
    table = store(spark.range(3).toDF("a"), "job")
    assert table.inputFiles()[0].replace("file://", "").startswith(base.replace("file://", ""))
    assert sorted(r["a"] for r in table.collect()) == [0, 1, 2]
