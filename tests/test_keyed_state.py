"""Stream state that grows by what a batch changes."""

import glob

import pytest

from rivulet.streaming import keyed_state
from rivulet.streaming.keyed_state import KeyedState

SCHEMA = "word string, total bigint"


@pytest.fixture
def small_fan(monkeypatch):
    monkeypatch.setattr(keyed_state, "FAN", 3)


def rows_written(spark, root, size):
    return {int(p.rsplit("=", 1)[1]): spark.read.parquet(p).count() for p in glob.glob(f"{root}/s/size={size}/batch_id=*")}


def test_state_is_the_newest_row_of_each_key(spark, tmp_path, small_fan):
    state, want = KeyedState(str(tmp_path), "s", ["word"], SCHEMA), {}
    for batch in range(11):
        changed = {w: 100 * batch + i for i, w in enumerate([None, "a", f"w{batch}", f"w{batch // 2}"])}
        # A crashed batch runs again, with the same rows.
        for _ in range(2 if batch in (2, 5, 8) else 1):
            before = state.before(spark, batch)
            assert {r["word"]: r["total"] for r in before.collect()} == want
            state.write(spark.createDataFrame(list(changed.items()), SCHEMA), batch)
        want |= changed
        some = spark.createDataFrame([(None,), ("w1",), ("new",)], "word string")
        assert {r["word"] for r in state.before(spark, batch + 1, some).collect()} == {None, "w1", "new"} & set(want)
    assert {r["word"]: r["total"] for r in state.current(spark).collect()} == want
    assert max(len(state.parts(n)) for n in range(200)) <= 2 * 5


def test_the_best_row_of_each_key_stays(spark, tmp_path, small_fan):
    state = KeyedState(str(tmp_path), "s", ["word"], SCHEMA, best="struct(-total, changed_in)")
    for batch, totals in enumerate([[5, 4, 4], [7], [6], [3, 8]]):
        state.write(spark.createDataFrame([("a", t) for t in totals], SCHEMA), batch)
        assert [tuple(r) for r in state.current(spark).collect()] == [("a", 3 if batch == 3 else 4)]


def test_a_batch_writes_what_it_changes(spark, tmp_path):
    state = KeyedState(str(tmp_path), "s", ["word"], SCHEMA)
    state.write(spark.range(50_000).selectExpr("string(id) word", "id total"), 0)
    for batch in (1, 2, 2, 3):
        changed = state.before(spark, batch, spark.range(10).selectExpr("string(id) word")).selectExpr("word", "total + 1 AS total")
        state.write(changed, batch)
    assert rows_written(spark, tmp_path, 0) == {0: 50_000, 1: 10, 2: 10, 3: 10}
    assert state.current(spark).agg({"total": "sum"}).first()[0] == sum(range(50_000)) + 30


def test_sql_sum_on_a_live_stream(spark, tmp_path):
    from rivulet.streaming.word_frequency import run_word_frequency, word_frequencies, word_frequency_batch

    def step(rows):
        spark.createDataFrame(rows, "word string, frequency bigint").write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema("word string, frequency bigint").parquet(str(tmp_path / "in"))
        run_word_frequency(stream, str(tmp_path / "ckpt"), word_frequency_batch(str(tmp_path / "out")))
        found = word_frequencies(spark, str(tmp_path / "out")).collect()
        assert len(found) == len({r["word"] for r in found})
        return {r["word"]: r["frequency"] for r in found}

    assert step([("a", 1), ("a", 2), ("A", 0), (None, 5), ("b", None)]) == {"a": 3, "A": 0, None: 5, "b": None}
    assert step([("a", -4), (None, 1), ("b", None)]) == {"a": -1, "A": 0, None: 6, "b": None}
    assert step([("b", 7)]) == {"a": -1, "A": 0, None: 6, "b": 7}
