"""Properties checked on random inputs against row-at-a-time models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.operators.changelog import running_changelog
from rivulet.operators.lateness import classify_lateness

W, D, L = 5000, 3000, 3000

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-20_000, 60_000), st.one_of(st.none(), st.integers(-5, 50))),
    min_size=1, max_size=40,
)


def model_classes(rows):
    """rows in arrival order: (user, event_ms, money) -> class per position."""
    hi, out = None, []
    for _, t, _ in rows:
        end = t - (t % W) + W
        if hi is None or hi < end + D:
            out.append("on_time")
        elif hi < end + D + L:
            out.append("allowed_late")
        else:
            out.append("too_late")
        hi = t if hi is None else max(hi, t)
    return out


def frame(spark, rows, offset=0):
    data = [(offset + i, u, m, t) for i, (u, t, m) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, user_id int, money int, event_ms bigint")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, cut=st.integers(0, 40))
def test_classes_match_model_and_batches_agree(spark, rows, cut):
    expected = model_classes(rows)
    whole = {r.seq: r["class"] for r in classify_lateness(frame(spark, rows), W, D, L, rows_per_bucket=7).collect()}
    assert [whole[i] for i in range(len(rows))] == expected

    # The same rows cut into two micro-batches, the second carrying in the first one's highest time.
    cut = min(cut, len(rows))
    first, second = rows[:cut], rows[cut:]
    got = {}
    if first:
        got.update({r.seq: r["class"] for r in classify_lateness(frame(spark, first), W, D, L).collect()})
    if second:
        carry = max(t for _, t, _ in first) if first else None
        part = classify_lateness(frame(spark, second, offset=cut), W, D, L, carry_in_hi=carry)
        got.update({r.seq: r["class"] for r in part.collect()})
    assert [got[i] for i in range(len(rows))] == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3))),
                     min_size=1, max_size=30))
def test_folded_changelog_equals_final_sums(spark, rows):
    df = spark.createDataFrame([(i, w, v) for i, (w, v) in enumerate(rows)], "seq bigint, word string, frequency bigint")
    log = running_changelog(df, ["word"], "frequency", "frequency", dedupe=False, rows_per_bucket=4).collect()
    table = {}
    for m in sorted(log, key=lambda m: (m.seq, m.is_add)):
        if m.is_add:
            table[m.word] = m.frequency
        else:
            assert table.pop(m.word) == m.frequency
    final = {}
    for w, v in rows:
        if v is not None:
            final[w] = (final.get(w) or 0) + v
        else:
            final.setdefault(w, None)
    assert table == final
