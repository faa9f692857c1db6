"""BPE encoding and decoding with reuse of content-defined chunks.

Crawled text repeats itself: whole copies, boilerplate, quoted passages. A rolling hash over the
last 16 bytes decides where a text is cut, so equal passages are cut into equal chunks wherever
they stand. Chunk hashes are counted over the whole corpus. The chunks that occur most often are
encoded once, and every task gets their token ids; the others are encoded where they stand. The
table of shared chunks has a fixed size, so what is sent to the tasks does not grow with the corpus.

A cut may fall inside a word or a special token. So the tokens around each joint are encoded again:
from the last word start before it to the first one after it, and on to further word starts until
the new tokens agree with those of the right-hand chunk. The result is exactly that of encoding
the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: How byte-level BPE cuts a text into pieces before merging bytes inside each.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One cut in so many bytes on average, and the least and greatest chunk.
MEAN_CHUNK, MIN_CHUNK, MAX_CHUNK = 1024, 256, 16_384
#: Most chunks that all tasks share, and the most bytes of text in them. Tasks hold only their ids, about half as much.
SHARED_CHUNKS, SHARED_BYTES = 16_384, 24 << 20
#: Bytes of text that are encoded or decoded at once, besides what Spark hands over.
BATCH_BYTES = 1 << 20

#: Marks that separate runs of ideographs.
_MARKS = {m.encode() for m in "，。、；：？！"}
_MIX = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunks(text: bytes) -> list[bytes]:
    """Cut UTF-8 text where the hash of the last 16 bytes says so, never inside a character."""
    if len(text) <= MIN_CHUNK:
        return [text]
    data = np.frombuffer(text, dtype=np.uint8)
    rolled = _MIX[data]
    for width in (1, 2, 4, 8):
        rolled[width:] += rolled[:-width] << np.uint32(width)
    cuts = np.flatnonzero((rolled >> np.uint32(8)) % np.uint32(MEAN_CHUNK) == 0) + 1
    out, start = [], 0
    for cut in [*cuts.tolist(), len(text)]:
        while cut - start > MAX_CHUNK:
            end = _character_end(text, start + MAX_CHUNK)
            out.append(text[start:end])
            start = end
        cut = _character_end(text, cut)
        if cut - start >= MIN_CHUNK or cut == len(text) > start:
            out.append(text[start:cut])
            start = cut
    return out


def _character_end(text: bytes, at: int) -> int:
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += 1
    return at


def byte_characters() -> dict[int, str]:
    """The characters that stand for the 256 bytes in a vocabulary file: printable ones for
    themselves, the others for code points from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE vocabulary in the ``tokenizer.json`` format."""

    def __init__(self, definition: str) -> None:
        given = json.loads(definition)
        vocab, merges = given["model"]["vocab"], given["model"]["merges"]
        byte = {c: b for b, c in byte_characters().items()}
        special = {t["content"]: t["id"] for t in given["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocab.items() if t not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        if [vocab["".join(p)] for p in pairs] != sorted(vocab["".join(p)] for p in pairs):
            raise ValueError("merges must have ascending token ids")
        self._encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = [b""] * (1 + max([*ranks.values(), *special.values()]))
        for piece, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.pieces[i] = piece
        # A space before a visible ASCII character starts a piece in any context, and so does an
        # ideograph (U+5000 to U+9FFF, by its first byte) after a mark such as an ideographic comma.
        self._spaced = [len(p) > 1 and p[0] == 0x20 and 0x20 < p[1] < 0x7F for p in self.pieces]
        self._ideograph = [p[:1] != b"" and 0xE5 <= p[0] <= 0xE9 for p in self.pieces]
        self._mark = [p in _MARKS for p in self.pieces]

    def encode(self, text: bytes) -> list[int]:
        return self._encoding.encode(text.decode("utf-8", "replace"), allowed_special="all")

    def spelled(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self.spelled(ids).decode("utf-8", "replace")

    def _starts(self, ids: list[int], i: int) -> bool:
        return self._spaced[ids[i]] or (self._ideograph[ids[i]] and self._mark[ids[i - 1]])

    def join(self, left: list[int], right: list[int]) -> None:
        """Append the tokens of the next chunk to ``left``, those of the text before it."""
        i = len(left) - 1
        while i > 0 and not self._starts(left, i):
            i -= 1
        i = max(i, 0)
        text, agreed, j = b"".join(map(self.pieces.__getitem__, left[i:])), 0, 0
        while True:
            # Take in the right-hand tokens up to the next word start, and see if it stays one.
            j += 1
            while j < len(right) and not self._starts(right, j):
                j += 1
            text += b"".join(map(self.pieces.__getitem__, right[agreed:j]))
            middle = self.encode(text)
            if j >= len(right) or (agreed and middle[agreed - j:] == right[agreed:j]):
                break
            agreed = j
        left[i:] = middle
        left += right[j:]


@lru_cache(maxsize=2)
def _loaded(definition: str) -> ByteBpe:
    return ByteBpe(definition)


class KnownIds:
    """The token ids of chunks in one array, found by the chunk's hash. The texts are not kept, as the ids spell them."""

    def __init__(self, encoded: dict[bytes, np.ndarray]) -> None:
        ids = np.concatenate([np.empty(0, np.uint32), *encoded.values()])
        self._ids = ids.astype(np.min_scalar_type(ids.max(initial=0)))
        self._ends = np.cumsum([0, *map(len, encoded.values())])
        self._at = {xxh64_intdigest(chunk): i for i, chunk in enumerate(encoded)}

    def get(self, chunk: bytes) -> np.ndarray | None:
        """The ids of the chunk with this one's hash."""
        i = self._at.get(xxh64_intdigest(chunk))
        return None if i is None else self._ids[self._ends[i]:self._ends[i + 1]]


def encode_text(bpe: ByteBpe, text: bytes, known: KnownIds | dict[bytes, np.ndarray]) -> list[int]:
    """Token ids of a whole text; chunks found in ``known`` are not encoded again."""
    out: list[int] = []
    for chunk in chunks(text):
        found = known.get(chunk)
        ids = None if found is None else found.tolist()
        if ids is None or bpe.spelled(ids) != chunk:
            ids = bpe.encode(chunk)
        if out and ids:
            bpe.join(out, ids)
        else:
            out += ids
    return out


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))


def shared_chunks(docs: DataFrame, definition, text_col: str = "text", most: int = SHARED_CHUNKS,
                  most_bytes: int = SHARED_BYTES) -> dict[bytes, np.ndarray]:
    """The most frequent chunks that occur more than once, each encoded once: at most ``most``, and as many as
    fit into ``most_bytes``."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(xxh64_intdigest(c), len(c)) for t in batch.column(0) for c in chunks(t.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array(np.array([h for h, _ in found], dtype=np.uint64).view(np.int64)),
                                              pa.array([n for _, n in found], pa.int32())], ["hash", "size"])

    texts = _texts(docs, text_col)
    often = texts.mapInArrow(hashes, "hash bigint, size int").groupBy("hash").agg(
        F.count(F.lit(1)).alias("n"), F.max("size").alias("size")).filter("n > 1")
    first = often.orderBy(F.desc("n"), "hash").limit(most).collect()
    upto = np.cumsum([r["size"] for r in first])
    wanted = texts.sparkSession.sparkContext.broadcast({r["hash"] % 2**64 for r, end in zip(first, upto) if end <= most_bytes})

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            new = []
            for text in batch.column(0):
                for chunk in chunks(text.as_py()):
                    h = xxh64_intdigest(chunk)
                    if h in wanted.value and h not in seen:
                        seen.add(h)
                        new.append((h, chunk))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.array([h for h, _ in new], dtype=np.uint64).view(np.int64)),
                pa.array([c for _, c in new], pa.binary())], ["hash", "chunk"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for batch in batches:
            ids = [np.array(bpe.encode(c.as_py()), dtype=np.uint32).tobytes() for c in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["chunk", "ids"])

    once = texts.mapInArrow(pick, "hash bigint, chunk binary").groupBy("hash").agg(F.min("chunk").alias("chunk"))
    rows = once.select("chunk").mapInArrow(encode, "chunk binary, ids binary").collect()
    return {bytes(r["chunk"]): np.frombuffer(r["ids"], dtype=np.uint32) for r in rows}


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row: the tokens of its whole text, without
    added special tokens. A special token spelled out in a text becomes its id.

    NULL and empty texts give an empty array. Rows repeated in the input are repeated in the result,
    other columns are ignored. Only the driver reads ``tokenizer_file``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    known = docs.sparkSession.sparkContext.broadcast(KnownIds(shared_chunks(docs, definition, text_col)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)

        def packed(names: pa.Array, lists: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(lists))
            return pa.RecordBatch.from_arrays([names, ids], ["doc_id", "ids"])

        for batch in batches:
            start, size, lists = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                given = text.as_py()
                lists.append(np.array(encode_text(bpe, given, known.value), dtype=np.int32))
                size += len(given)
                if size > BATCH_BYTES or i == batch.num_rows - 1:
                    yield packed(batch.column(0)[start:i + 1], lists)
                    start, size, lists = i + 1, 0, []

    named = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    return named.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with ``ids_col`` replaced by ``text_col``, the text that the ids stand for. Bytes
    that are no valid UTF-8 become U+FFFD; a NULL or empty array gives an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in encoded.columns if c != ids_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for batch in batches:
            ids, rest = batch.column(len(others)), batch.select(others)
            start, size, texts = 0, 0, []
            for i, given in enumerate(ids):
                texts.append(bpe.decode(given.values.to_numpy().tolist() if given.is_valid else []))
                size += len(texts[-1])
                if size > BATCH_BYTES or i == len(ids) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [*rest.slice(start, i + 1 - start).columns, pa.array(texts, pa.string())], [*others, text_col])
                    start, size, texts = i + 1, 0, []

    schema = encoded.select(*others).schema.add(text_col, "string")
    return encoded.select(*others, ids_col).mapInArrow(decode, schema)
