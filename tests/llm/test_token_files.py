import os
import random
from urllib.parse import urlparse

import numpy as np
import pytest
import rows
from rivulet.llm import token_files
from rivulet.session import scratch_uri
from tokenizers import Tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["<|endoftext|>", "<|endo", "ftext|>", " ", "  ", "\n", "\t", " ", "\x85", "\x1c", "A", "The", " word", "'s", "'LL", "12",
         "###", "é", "É", "¼", "ª", "Ǆ", "́", "e", "漢字", "，", "🙂", "ß", "ΑΣ", "İ", "Ω", "ﬁ", "\r", "\x0b"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_words_give_the_ids_of_whole_texts(library):
    own, rnd = token_files.WordEncoder(open(FILE, encoding="utf-8").read()), random.Random(1)
    for _ in range(4000):
        text = "".join(rnd.choices(PARTS, k=rnd.randrange(40)))
        got = np.frombuffer(own.encode(text.encode()), dtype=own.dtype).tolist()
        assert got == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_the_corpus_in_order(spark, library):
    texts = [*rows.ODD_TEXTS, *(rows.prose(30 + i, i) for i in range(60))]
    docs = rows.documents(spark, texts, first_id=-5).repartition(6)
    root = scratch_uri(spark, "token-test")
    manifest = token_files.write_token_files(docs, root, FILE, end_id=2, documents_per_file=17)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    got = sorted(token_files.read_token_files(manifest, root, 49_408).collect())
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == [
        (i - 5, starts[i], x) for i, x in enumerate(ids)]
    parts = manifest.orderBy("shard").collect()
    assert len(parts) > 2 and sum(p["n_documents"] for p in parts) == len(texts)
    folder = urlparse(root).path
    flat = np.concatenate([np.memmap(f"{folder}/tokens-{p['shard']:06d}.bin", dtype="<u2", mode="r") for p in parts])
    assert flat.tolist() == [t for x in ids for t in x]


def test_empty_table(spark):
    root = scratch_uri(spark, "token-test")
    manifest = token_files.write_token_files(rows.documents(spark, []), root, FILE, end_id=2)
    assert manifest.count() == token_files.read_token_files(manifest, root, 49_408).count() == 0
