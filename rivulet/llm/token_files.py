"""Token ids as flat binary files with 64-bit document offsets, for memory-mapped training input.

The documents are cut into ranges of ascending id. Each range gives three files:

* ``tokens-<range>.bin``: the ids of its documents one after the other, each followed by the end id,
  as little-endian unsigned integers of 16 bits (32 for vocabularies beyond 65,536);
* ``offsets-<range>.bin``: for each document, and once more at the end, the number of ids before it in
  the whole corpus, as little-endian 64-bit integers;
* ``documents-<range>.bin``: the document ids, as little-endian 64-bit integers.

Offsets can't be known before all ranges are encoded. So the first pass writes the tokens and
lengths, a prefix sum over one number per range gives the bases, and a second pass over the lengths
alone writes the offsets. The manifest lists the complete ranges; other files are left-overs of
lost tasks.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.bpe import byte_characters
from rivulet.llm.shards import filesystem, new_file, with_shard
from rivulet.session import store

DOCUMENTS_PER_FILE = 20_000
#: Words, and pieces of words, whose ids a worker remembers: about 150 MB each.
KNOWN_WORDS = 1_000_000

_BYTES = byte_characters()
#: Latin words, which only change in case when normalised (the dotted capital I changes otherwise).
_PLAIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+").fullmatch

MANIFEST = "shard int, n_documents bigint, n_tokens bigint"


class WordEncoder(dict):
    """The ids of white-space separated words as packed bytes, encoded when first met.

    For tokenizers that drop white space and never merge across it, the ids of a text are those of
    its words in order. Most new words are known ones with other marks or capitals, so the pieces
    into which the tokenizer cuts a lower-cased word are remembered too. Words with characters that
    change otherwise when normalised go through the whole tokenizer.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        given = json.loads(definition)
        if [n["type"] for n in given["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("a tokenizer that lower-cases is expected")
        # A tokenizer without special tokens gets a pattern that never matches.
        self._special = re.compile("|".join(re.escape(t["content"]) for t in given["added_tokens"]) or r"(?!)").search
        self._cut = regex.compile(given["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._pieces: dict[str, bytes] = {}
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4")
        for text in ("a b", "a\tb\n", " a  b"):
            if self._tokenizer.encode(text, add_special_tokens=False).ids != self._ids("a") + self._ids("b"):
                raise ValueError("this tokenizer does not encode words on their own")

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.dtype.itemsize == 2 else 'I'}", *ids)

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            # Visible ASCII characters stand for themselves.
            shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTES)
            ids = self._packed([t.id for t in self._tokenizer.model.tokenize(shown)])
            self._pieces[piece] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if _PLAIN(text) and not self._special(text):
            ids = b"".join(map(self._piece, self._cut(text.lower())))
        else:
            ids = self._packed(self._ids(text))
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(self._pieces) >= KNOWN_WORDS:
            self._pieces.clear()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _loaded(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _sorted_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[int, bytes]]]]:
    """The rows (shard, id, text) of one task, by shard."""
    rows = ((s.as_py(), d.as_py(), t.as_py()) for b in batches for s, d, t in zip(*b.columns))
    row = next(rows, None)

    def same(shard: int) -> Iterator[tuple[int, bytes]]:
        nonlocal row
        while row is not None and row[0] == shard:
            yield row[1:]
            row = next(rows, None)

    while row is not None:
        yield row[0], same(row[0])


def write_token_files(docs: DataFrame, root: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", documents_per_file: int = DOCUMENTS_PER_FILE) -> DataFrame:
    """Encode the whole texts of ``docs`` into files under ``root`` and return the manifest: ``shard``,
    ``n_documents``, ``n_tokens`` and ``base``, the ids before the range.

    NULL and empty texts consist of the end id alone. Rows without an id come first, with id -1, and
    repeated rows are written as often as they occur. No rows give no files. ``root`` is a folder
    that driver and executors share.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _loaded(definition.value)
        end = np.array([end_id], dtype=words.dtype).tobytes()
        for shard, rows in _sorted_shards(batches):
            ids, sizes = [], []
            with new_file(root, f"tokens-{shard:06d}.bin") as out:
                for doc_id, text in rows:
                    packed = words.encode(text) + end
                    out.write(packed)
                    ids.append(doc_id)
                    sizes.append(len(packed) // words.dtype.itemsize)
            with new_file(root, f"documents-{shard:06d}.bin") as out:
                out.write(np.array(ids, dtype="<i8").tobytes())
            with new_file(root, f"lengths-{shard:06d}.bin") as out:
                out.write(np.array(sizes, dtype="<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{"shard": shard, "n_documents": len(ids), "n_tokens": sum(sizes)}],
                                             schema=pa.schema([("shard", pa.int32()), ("n_documents", pa.int64()),
                                                               ("n_tokens", pa.int64())]))

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, base in zip(batch["shard"].to_pylist(), batch["base"].to_pylist()):
                sizes = np.frombuffer(_read(root, f"lengths-{shard:06d}.bin"), dtype="<i8")
                with new_file(root, f"offsets-{shard:06d}.bin") as out:
                    out.write((base + np.concatenate([[0], np.cumsum(sizes)])).astype("<i8").tobytes())
            yield batch

    given = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    placed = with_shard(given, "doc_id", documents_per_file).select("shard", "doc_id", "text")
    ordered = placed.repartition("shard").sortWithinPartitions("shard", "doc_id")
    parts = store(ordered.mapInArrow(encode, MANIFEST), "token-parts")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return store(bases.repartition("shard").mapInArrow(offsets, bases.schema), "token-manifest")


def _read(root: str, name: str) -> memoryview:
    """The bytes of a file: mapped where it lies in a local or mounted folder, else fetched."""
    fs, folder = filesystem(root)
    if isinstance(fs, LocalFileSystem):
        with pa.memory_map(f"{folder}/{name}") as mapped:
            return memoryview(mapped.read_buffer())
    with fs.open_input_file(f"{folder}/{name}") as f:
        return memoryview(f.read_buffer())


def read_token_files(manifest: DataFrame, root: str, vocabulary_size: int) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (packed little-endian unsigned 32-bit integers, end id included)
    of every document, one task for each range of files."""
    dtype = "<u2" if vocabulary_size <= 2**16 else "<u4"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].to_pylist():
                tokens = np.frombuffer(_read(root, f"tokens-{shard:06d}.bin"), dtype=dtype)
                starts = np.frombuffer(_read(root, f"offsets-{shard:06d}.bin"), dtype="<i8")
                ids = np.frombuffer(_read(root, f"documents-{shard:06d}.bin"), dtype="<i8")
                local = starts - starts[0]
                for i in range(0, len(ids), 500):
                    own = range(i, min(i + 500, len(ids)))
                    packed = [tokens[local[k]:local[k + 1]].astype("<u4").tobytes() for k in own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[i:i + 500]), pa.array(starts[i:i + len(own)]), pa.array(packed, pa.binary())],
                        ["doc_id", "start", "ids"])

    return manifest.select("shard").repartition("shard").mapInArrow(read, "doc_id bigint, start bigint, ids binary")
