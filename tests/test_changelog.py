"""Retract changelogs on the word frequency example: + adds a row, - retracts it."""

from rivulet.operators.changelog import having_equal, running_changelog


def words(spark):
    rows = [(1, "hello", 1), (2, "world", 1), (3, "hello", 1), (4, "hello", 1), (5, "world", 0),
            (6, None, None), (7, None, 2), (8, "x", None)]
    return spark.createDataFrame(rows, "seq bigint, word string, frequency bigint")


def test_changelog(spark):
    log = running_changelog(words(spark), ["word"], "frequency", "frequency", dedupe=False, rows_per_bucket=3)
    got = sorted((r.seq, r.is_add, r.word, r.frequency) for r in log.collect())
    assert got == sorted([
        (1, True, "hello", 1), (2, True, "world", 1),
        (3, False, "hello", 1), (3, True, "hello", 2),
        (4, False, "hello", 2), (4, True, "hello", 3),
        (6, True, None, None), (7, False, None, None), (7, True, None, 2),
        (8, True, "x", None),
    ])


def test_having_retracts_groups_that_stop_matching(spark):
    log = running_changelog(words(spark), ["word"], "frequency", "frequency", dedupe=False)
    got = sorted((r.seq, r.is_add, r.word) for r in having_equal(log, "frequency", 2).collect())
    assert got == [(3, True, "hello"), (4, False, "hello"), (7, True, None)]


def fold(messages):
    table = {}
    for _, is_add, word, value in sorted(messages, key=lambda m: (m[0], m[1])):
        if is_add:
            table[word] = value
        else:
            assert table.pop(word) == value
    return table


def test_folding_gives_the_final_sums(spark):
    log = running_changelog(words(spark), ["word"], "frequency", "frequency", dedupe=False)
    assert fold([(r.seq, r.is_add, r.word, r.frequency) for r in log.collect()]) == {
        "hello": 3, "world": 1, None: 2, "x": None,
    }
