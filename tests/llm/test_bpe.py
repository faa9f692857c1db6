import os
import pickle
import random

import numpy as np
import pytest
import rows
from rivulet.llm import bpe
from tokenizers import Tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["<|endoftext|>", "<|endo", "ftext|>", " ", "  ", "\n", "\r\n", "\t", " ", "\x85", "\x1c", "\x00", "a", "the", " word",
         "'s", "'ll", "12", "###", "é", "́", "漢字", "学", "说", "，", "。", "🙂", "ß", "Σ"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_joined_chunks_equal_whole_texts(monkeypatch, library):
    """Tiny chunks cut words, characters and special tokens everywhere."""
    for name, value in (("MIN_CHUNK", 3), ("MEAN_CHUNK", 6), ("MAX_CHUNK", 40)):
        monkeypatch.setattr(bpe, name, value)
    own, rnd = bpe.ByteBpe(open(FILE, encoding="utf-8").read()), random.Random(1)
    for _ in range(4000):
        text = "".join(rnd.choices(PARTS, k=rnd.randrange(60)))
        assert b"".join(bpe.chunks(text.encode())) == text.encode()
        want = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode_text(own, text.encode(), {}) == want
        assert own.decode(want) == library.decode(want, skip_special_tokens=False) == text


def test_documents_round_trip(spark, library):
    passage = rows.prose(3000, 3)
    texts = [*rows.ODD_TEXTS, passage, "before " + passage, passage + " after"]
    docs = rows.documents(spark, texts)
    encoded = bpe.encode_documents(docs, FILE)
    got = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    back = bpe.decode_documents(encoded, FILE).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: t or "" for i, t in enumerate(texts)}
    definition = spark.sparkContext.broadcast(open(FILE, encoding="utf-8").read())
    assert len(bpe.shared_chunks(docs, definition)) > 10
    assert bpe.encode_documents(docs.limit(0), FILE).count() == 0


def test_shared_chunks_keep_to_their_bytes(spark):
    texts = [rows.prose(3000, i % 40) for i in range(80)]
    docs = rows.documents(spark, texts)
    with open(FILE, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    every = bpe.shared_chunks(docs, definition)
    some = bpe.shared_chunks(docs, definition, most_bytes=50_000)
    assert sum(map(len, every)) > 500_000
    assert 30_000 < sum(map(len, some)) <= 50_000 and some.keys() <= every.keys()


def test_known_ids_take_less_than_their_texts(library):
    own = bpe.ByteBpe(open(FILE, encoding="utf-8").read())
    texts = [c for i in range(40) for c in bpe.chunks(rows.prose(3000, i).encode())]
    encoded = {c: np.array(own.encode(c), dtype=np.uint32) for c in texts}
    known = bpe.KnownIds(encoded)
    assert all(known.get(c).tolist() == ids.tolist() for c, ids in encoded.items()) and known.get(b"another") is None
    assert len(pickle.dumps(known)) < sum(map(len, encoded))
    assert bpe.KnownIds({}).get(b"a") is None


def test_ids_of_another_text_are_not_taken(library):
    """Two chunks may have the same hash."""
    own = bpe.ByteBpe(open(FILE, encoding="utf-8").read())
    wrong = {b"one text": np.array(own.encode(b"and another"), dtype=np.uint32)}
    assert bpe.encode_text(own, b"one text", wrong) == library.encode("one text", add_special_tokens=False).ids


def test_long_texts_are_decoded_a_few_at_a_time(spark):
    """Each text comes back in its own row; how many are decoded at once is not checked."""
    texts = [*(rows.prose(60_000, i) for i in range(12)), None, ""]
    encoded = bpe.encode_documents(rows.documents(spark, texts).coalesce(1), FILE)
    back = bpe.decode_documents(encoded, FILE).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: t or "" for i, t in enumerate(texts)}
