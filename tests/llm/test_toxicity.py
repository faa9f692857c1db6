import random
from collections import Counter

import numpy as np
import rows
from rivulet.llm import toxicity

#: Made-up insults.
BAD = ["grobnik", "fulzat", "morvek", "grobnal", "dretz"]


def examples(n, seed):
    rnd = random.Random(seed)
    labels = [int(rnd.random() < 0.2) for _ in range(n)]
    return [rows.prose(60, seed * 1000 + i) + (" " + " ".join(rnd.choices(BAD, k=4)) if y else "")
            for i, y in enumerate(labels)], labels


def test_nearest_examples_equal_brute_force_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 12)
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    rnd = random.Random(2)
    vocabulary = rows.prose(400, 5).split()
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rnd.choices(vocabulary, weights, k=rnd.randrange(0, 30)) + rnd.choices(BAD, k=i % 7 == 0)) for i in range(900)]
    indicative = {"grob.", "fulzat"}
    index = toxicity.ExampleIndex(indicative, list(range(900)), [i % 2 for i in range(900)],
                                  [toxicity.term_counts(t, indicative) for t in texts])
    # Every term of every example, also the ones without an indicative beginning.
    vectors = [index.vector(*toxicity.term_counts(t, indicative)) for t in texts]
    dense = np.zeros((900, len(index.terms)))
    for place, i in enumerate(index.ids):
        dense[place, vectors[i][0]] = vectors[i][1]
    assert len(index.terms) == len({w for t in texts for w in t.replace(".", "").split()}) + 1
    asked = range(0, 900, 9)
    for i, (places, near) in zip(asked, index.nearest([vectors[i] for i in asked])):
        query = np.zeros(len(index.terms))
        query[vectors[i][0]] = vectors[i][1]
        want = np.sort(dense @ query)[::-1][:15]
        assert np.allclose(near, want[want > 0], atol=1e-5) and np.allclose(dense[places] @ query, near, atol=1e-5)
    # Each example's neighbours without itself, many of them equal texts.
    held = [vectors[i] for i in index.ids]
    for own, (places, near) in enumerate(index.nearest(held, skip=list(range(900)))):
        want = dense @ dense[own]
        want[own] = 0
        want = np.sort(want)[::-1][:15]
        assert own not in places and np.allclose(near, want[want > 0], atol=1e-5)


def test_search_reads_each_posting_once(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 12)
    texts, labels = examples(300, 4)
    texts = [f"{a} {b}" for a, b in zip(texts, texts[1:] + texts[:1])]
    counts = [toxicity.term_counts(t, set()) for t in texts]
    index = toxicity.ExampleIndex(set(), list(range(300)), labels, counts)
    read, spans = [], toxicity._spans
    monkeypatch.setattr(toxicity, "_spans", lambda *given: read.append(len(found := spans(*given))) or found)
    held_by = Counter(term for terms, _ in counts for term in terms.tolist())
    common = set(index.terms[index.row >= 0].tolist())
    for terms, times in counts[:20]:
        read.clear()
        assert len(index.nearest([index.vector(terms, times)])[0][0]) == 15
        assert sum(read) == sum(held_by[t] for t in terms.tolist() if t not in common)


def test_texts_without_indicative_terms_have_neighbours(spark):
    texts, labels = examples(200, 3)
    docs = rows.documents(spark, [*texts, " ".join(texts[labels.index(0)].split()[:9]), "zzzunknown"])
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")
    got = {r["doc_id"]: r["evidence"] for r in toxicity.toxicity_scores(docs, known).collect()}
    assert got[200][0]["doc_id"] == labels.index(0) and got[201] == []
    # Room for a part of the terms only: fewer examples, each of them whole.
    few = toxicity.toxicity_scores(docs, known, max_postings=1500).collect()
    found = {e["doc_id"] for r in few for e in r["evidence"]}
    assert 0 < len(found) < 60 and len(few) == 202


def test_held_out_texts_are_told_apart(spark):
    texts, labels = examples(400, 1)
    unseen, truth = examples(200, 2)
    docs = rows.documents(spark, texts + unseen + [None, ""])
    known = spark.createDataFrame(list(enumerate(labels)) + [(3, labels[3]), (None, 1), (9999, 1), (500, None)], "doc_id bigint, toxic int")
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, known).collect()}
    assert len(got) == 602 and all(0 <= r["score"] <= 1 for r in got.values())
    found = [int(got[400 + i]["score"] >= 0.5) for i in range(200)]
    assert np.mean(np.array(found) == np.array(truth)) > 0.97
    toxic = next(got[400 + i] for i in range(200) if truth[i])
    assert toxic["evidence"][0]["label"] == 1 and got[600]["score"] == got[601]["score"] < 0.1


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r["score"] for r in toxicity.toxicity_scores(rows.documents(spark, ["a b"]), none).collect()] == [0.0]
    assert toxicity.toxicity_scores(rows.documents(spark, []), none).count() == 0
