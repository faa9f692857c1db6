import re
from collections import Counter

import pytest
import rows
from rivulet.llm import quality


def by_hand(text):
    """Counts of the quality rules, straight from their definition."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    times, inside, seen, repeated = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if times[w] > 1:
            inside |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_counts_equal_their_definition(spark):
    texts = [*rows.ODD_TEXTS, "a b c a b c a b", "x x x x", "l1\nl1\n \nl1 \nl1", "#a|b <c>\n#a|b <c>", "a b", "ab c abc ab c abc"]
    got = {r["doc_id"]: r for r in quality.quality_verdicts(rows.documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:6] == by_hand(text), text[:50] if text else text
        assert got[i]["base_failed"] == (got[i]["n_words"] < 50 or 2 * got[i]["n_repeat_words"] > got[i]["n_words"])


def test_outliers_go_and_ordinary_texts_stay(spark):
    clean = [rows.prose(60 + 7 * i, 100 + i) for i in range(120)]
    # Made up junk: a symbol after every word, and text in capitals only.
    junk = [rows.prose(150, 900 + i).replace(" ", "$$ ") for i in range(6)] + [rows.prose(150, 950).upper()]
    rules = quality.QualityRules(min_group=30)
    got = quality.quality_verdicts(rows.documents(spark, clean + junk), rules).collect()
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert kept == set(range(len(clean)))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_usable_texts(spark, texts):
    docs = rows.documents(spark, texts)
    assert [r["kept"] for r in quality.quality_verdicts(docs).collect()] == [False] * len(texts)
    assert quality.drop_rejected(docs).columns == docs.columns
    assert quality.drop_rejected(docs).count() == 0


def test_rows_meet_their_own_verdicts_where_ids_are_missing_or_repeated(spark):
    clean = rows.prose(200, 5)
    docs = spark.createDataFrame([(None, "short", "en", None), (None, clean, "en", None), (1, clean, None, "a"), (1, None, None, "a")],
                                 "doc_id bigint, text string, lang string, source string")
    assert sorted(map(tuple, quality.drop_rejected(docs).collect()), key=str) == [(1, clean, None, "a"), (None, clean, "en", None)]
