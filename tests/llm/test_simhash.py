import random

import numpy as np
import pytest
import rows
import xxhash
from rivulet.llm import components, simhash


def components_by_hand(pairs, nodes):
    head = {n: n for n in nodes}

    def top(n):
        while head[n] != n:
            n = head[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        head[b] = a
    return {n: top(n) for n in nodes}


def bits_by_hand(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split(" ")
    grams = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_its_definition():
    for text in ["A b", "É a b c", "a b a b a b a b", rows.prose(300, 5), rows.prose(70_000, 6)]:
        assert simhash.fingerprint(text.encode()) == bits_by_hand(text)
    assert simhash.fingerprint(b"") == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("block", [simhash.BLOCK, 8])
def test_links_equal_brute_force(spark, block):
    """Random fingerprints with neighbours at 1 to 6 bits, and a dense ball; small blocks cut it up."""
    rnd = random.Random(4)
    fps = {0, 2**64 - 1}
    for _ in range(60):
        at = rnd.getrandbits(64)
        fps |= {at, *(at ^ sum(1 << b for b in rnd.sample(range(64), k)) for k in range(1, 7))}
    centre = rnd.getrandbits(64)
    fps |= {centre ^ sum(1 << b for b in rnd.sample(range(64), 2)) for _ in range(150)}
    fps = sorted(fps)
    pairs = [(a, b) for i, a in enumerate(fps) for b in fps[i + 1:] if (a ^ b).bit_count() <= 4]
    signed = np.array(fps, dtype=np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in signed], "fp bigint"), block=block).collect()
    got = components_by_hand([(r["fa"] % 2**64, r["fb"] % 2**64) for r in links], fps)
    assert got == components_by_hand(pairs, fps)


def test_components(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (200, 201), (201, 200)]
    got = components.connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    nodes = {n for a, b in pairs for n in (a, b) if a != b}
    assert {r["node"]: r["component"] for r in got} == components_by_hand(pairs, nodes) and len(got) == len(nodes)
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_copies_share_a_component(spark):
    text = rows.prose(2000, 8)
    texts = [*rows.ODD_TEXTS, text, text.replace(" ", "  "), text + " more", "unlike " + rows.prose(500, 9)]
    docs = rows.documents(spark, texts)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    n = len(rows.ODD_TEXTS)
    assert [got[i][1] for i in (0, 1, 2, 12, n, n + 1, n + 2, n + 3)] == [0, 0, 0, 0, n, n, n, n + 3]
    assert got[0][0] == "0" * 16
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {c for _, c in got.values()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_go_by_row_where_ids_are_missing_or_repeated(spark):
    a, b, c = (rows.prose(2000, i) for i in (21, 22, 23))
    docs = spark.createDataFrame([(None, a), (None, a + " more"), (1, b), (2, b + " more"), (2, c), (None, c + " more")],
                                 "doc_id bigint, text string")
    left = [tuple(r) for r in simhash.drop_near_copies(docs).collect()]
    assert len(left) == 3 and {(1, b), (2, c)} < set(left)
    assert {t for i, t in left if i is None} < {a, a + " more"}
