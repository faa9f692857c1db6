import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import rows
from rivulet.llm import ngram_quality
from rivulet.session import ensure_checkpoint_dir


def kneser_ney_by_hand(texts, order):
    """The interpolated probability of an n-gram by the textbook recursion."""
    levels = [Counter(tuple(t[i:i + order]) for t in texts for i in range(len(t) - order + 1))]
    while len(next(iter(levels[0]))) > 1:
        levels.insert(0, Counter(g[1:] for g in levels[0]))
    tables = []
    for counts in levels:
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        d = {k: min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.1) if n[k] else 0.5 for k in (1, 2, 3)}
        total, left = Counter(), defaultdict(float)
        for g, c in counts.items():
            total[g[:-1]] += c
            left[g[:-1]] += d[min(c, 3)]
        tables.append((counts, d, total, left))

    def prob(gram):
        if not gram:
            return 1 / (len(levels[0]) + 1)
        counts, d, total, left = tables[len(gram) - 1]
        lower, c, t = prob(gram[1:]), counts[gram], total[gram[:-1]]
        return lower if not t else ((c - d[min(c, 3)] if c else 0) + left[gram[:-1]] * lower) / t

    return prob


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_equal_the_recursion(spark, order):
    rnd = random.Random(order)
    texts = [" ".join(rnd.choices("abcdefgh", k=rnd.randint(1, 40))) for _ in range(60)]
    others = ["a b c d", "x", "a x b a b", "h " * 300, *texts[:5], "", None]

    def padded(text):
        return ["<"] * (order - 1) + text.split() + [">"]

    prob = kneser_ney_by_hand([padded(t) for t in texts], order)
    trusted = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string")
    got = ngram_quality.perplexities(rows.documents(spark, others), trusted, order=order).collect()
    assert len(got) == len(others)
    for r in got:
        if not others[r["doc_id"]]:
            assert r["perplexity"] is None
            continue
        words = padded(others[r["doc_id"]])
        logs = [math.log(prob(tuple(words[i:i + order]))) for i in range(len(words) - order + 1)]
        assert r["perplexity"] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-9)


def test_junk_goes_and_prose_stays(spark):
    # Texts of one language share its words.
    language = rows.prose(400, 1).split()
    good = [" ".join(random.Random(i).choices(language, k=100)) for i in range(60)]
    # Made-up junk: random letters and marks.
    junk = ["".join(random.Random(i).choices("#$%&qxzjkw|", k=400)) for i in range(5)]
    docs = rows.documents(spark, [*good, *junk, None, ""])
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)] + [(None,), (0,)], "doc_id bigint")
    got = ngram_quality.classify(docs, trusted).collect()
    assert sorted(r["doc_id"] for r in got if r["kept"]) == list(range(60)) and len(got) == 67


def test_without_trusted_documents_or_rows(spark):
    nobody = spark.createDataFrame([], "doc_id bigint")
    assert [r["kept"] for r in ngram_quality.classify(rows.documents(spark, ["a b"]), nobody).collect()] == [True]
    assert ngram_quality.classify(rows.documents(spark, []), nobody).count() == 0


def test_texts_are_scored_on_their_own_where_ids_are_missing_or_repeated(spark):
    texts = ["a b c", "x y z q", "a b", "c x"]
    trusted = spark.createDataFrame([("a b c a b",), ("b c",)], "text string")
    alone = {r["doc_id"]: r["perplexity"] for r in ngram_quality.perplexities(rows.documents(spark, texts), trusted).collect()}
    docs = spark.createDataFrame(list(zip((None, None, 1, 1), texts, "abcd")), "doc_id bigint, text string, lang string")
    got = {r["lang"]: r["perplexity"] for r in ngram_quality.perplexities(docs, trusted).collect()}
    assert got == pytest.approx({"abcd"[i]: p for i, p in alone.items()})


def test_scores_do_not_depend_on_how_texts_are_dealt_out(spark, monkeypatch):
    texts = [*rows.ODD_TEXTS, *(rows.prose(50, i % 7) for i in range(40))]
    docs, trusted = rows.documents(spark, texts), spark.createDataFrame([(rows.prose(60, i),) for i in range(9)], "text string")
    want = {r["doc_id"]: r["perplexity"] for r in ngram_quality.perplexities(docs.coalesce(1), trusted).collect()}
    monkeypatch.setattr(ngram_quality, "BLOCK_CHARS", 50_000)
    monkeypatch.setattr(ngram_quality, "SHARD_CHARS", 30_000)
    got = {r["doc_id"]: r["perplexity"] for r in ngram_quality.perplexities(docs.repartition(3, "doc_id"), trusted).collect()}
    assert got == pytest.approx(want) and len(got) == len(texts)


def test_the_counts_take_less_room_than_the_texts(spark):
    rnd = random.Random(5)
    texts = [" ".join(f"{rnd.randrange(30_000):x}".translate(str.maketrans("0123456789", "ghijklmnop")) for _ in range(300)) for _ in range(1500)]
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))

    def stored():
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    before, ids = stored(), spark.createDataFrame([(i,) for i in range(1500)], "doc_id bigint")
    assert ngram_quality.classify(rows.documents(spark, texts), ids).count() == 1500
    assert stored() - before < sum(map(len, texts))
