"""Chat formatting: conversations as one prefix tree of tokens.

Conversations that start alike (with the same system prompt, or regenerated answers) are merged, so that
shared turns stand in the training data once. The tree is written depth first as one stream of
tokens. Each turn in it carries the position of its first token in the conversation and the intervals of the
stream that its tokens may attend to: its ancestors.

* A turn is known by its conversation's start up to it, named by a sum of hashes of the turns with their
  places. Sums can be taken in parts, so a conversation of any length is spread over tasks.
* A shared turn belongs to the conversation with the smallest id. So each conversation adds one unbranched
  segment to the tree, below a turn of another one. Links between segments are followed in doubling steps.
* Sorting the segments by their way from the root gives the depth-first order; running totals of their
  lengths give the places in the stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bpe import ByteBpe
from rivulet.llm.ranges import total_before
from rivulet.operators.scan import Running, running_aggregates
from rivulet.session import store

#: What a formatted turn looks like: TURN role SAYS text END. Each mark is one token.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Control strings of this format, of the vocabulary and of common chat formats. None may stand in a text.
CONTROL = (TURN, SAYS, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: The first character of a control string occurs nowhere else in it, so backslashes can follow it.
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_CONTROL, _ESCAPED = re.compile(rf"([<\[])(\\*(?:{_REST}))"), re.compile(rf"([<\[])\\(\\*(?:{_REST}))")
_FORMATTED = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*){re.escape(END)}", re.S)
#: The role whose texts are learned.
LEARNED = "assistant"
_LAST = 2**62


def escape(text: str) -> str:
    """Put a backslash into each control string, also into those that have some already."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class ChatFormat:
    """Turns as tokens of a byte-level BPE vocabulary and three more for the marks."""

    def __init__(self, definition: str) -> None:
        self.bpe = ByteBpe(definition)
        self.first_mark = len(self.bpe.pieces)
        self.pieces = [*self.bpe.pieces, *(m.encode() for m in (TURN, SAYS, END))]

    def encode(self, role: str, text: str) -> tuple[list[int], int]:
        """Token ids of a turn, and how many stand before the learned ones (all, if none is learned). The end
        mark is learned with the text, as a model must know when to stop."""
        head = [self.first_mark, *self.bpe.encode(escape(role).encode()), self.first_mark + 1]
        ids = [*head, *self.bpe.encode(escape(text).encode()), self.first_mark + 2]
        return ids, len(head) if role == LEARNED else len(ids)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")

    def learned_text(self, ids: list[int]) -> str:
        return unescape(self.decode([i for i in ids if i < self.first_mark]))


@lru_cache(maxsize=1)
def _loaded(definition: str) -> ChatFormat:
    return ChatFormat(definition)


def _definition(frame: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return frame.sparkSession.sparkContext.broadcast(f.read())


def _encoded(said: DataFrame, tokenizer_file: str) -> DataFrame:
    """``said``, ``ids`` and ``unlearned`` (see :meth:`ChatFormat.encode`) of each different turn."""
    definition = _definition(said, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = _loaded(definition.value)
        for batch in batches:
            found = [form.encode(role.as_py(), text.as_py()) for role, text in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([i for i, _ in found], pa.list_(pa.int32())),
                                              pa.array([u for _, u in found], pa.int32())], ["said", "ids", "unlearned"])

    return said.select("said", "role", "text").dropDuplicates(["said"]).mapInArrow(encode, "said binary, ids array<int>, unlearned int")


def _with_segments(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``turns`` with the ``segment`` that each belongs to, and the segments: ``segment``, ``position`` (tokens
    before it in its conversation), ``n`` (its tokens), ``up`` (the segment above, NULL at the root) and ``turn``."""
    owners = turns.groupBy("a", "b").agg(F.min("conv_id").alias("segment"))
    placed = store(turns.join(owners, ["a", "b"]), "chat-segments")
    own = F.col("segment") == F.col("conv_id")
    segments = placed.groupBy("conv_id").agg(
        F.min(F.when(own, F.col("position"))).alias("position"), F.sum(F.when(own, F.col("n"))).alias("n"),
        F.max_by("segment", F.when(~own, F.col("place"))).alias("up"), F.min(F.when(own, F.col("place"))).alias("turn"))
    return placed, segments.filter("turn IS NOT NULL").withColumnRenamed("conv_id", "segment")


def _ways(segments: DataFrame) -> DataFrame:
    """Add ``way``: the segments from the root to each one. Of the segments below another, those that leave it
    last come first, as a depth-first walk returns to them first."""
    step = F.struct((-F.col("turn")).alias("back"), "segment", "position")
    ways = store(segments.select("segment", "up", F.array(step).alias("way"), "n"), "chat-ways")
    while not ways.filter("up IS NOT NULL").isEmpty():
        above = ways.select(F.col("segment").alias("up"), F.col("up").alias("next"), F.col("way").alias("start"))
        longer = F.when(F.col("start").isNull(), F.col("way")).otherwise(F.concat("start", "way"))
        ways = store(ways.join(above, "up", "left").select("segment", F.col("next").alias("up"), longer.alias("way"), "n"), "chat-ways")
    return ways.drop("up")


def format_conversations(turns: DataFrame, tokenizer_file: str, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The prefix tree and its index.

    The tree has one row per different turn: ``start``, its place in the stream; ``position`` of its first token;
    ``ids``; ``unlearned``, the number of ids before those under the loss mask; and ``ancestors``, the intervals
    (``start``, ``end``) of the stream that it may attend to besides itself. The index has ``conv_id``, ``place``
    (from 1) and ``start`` of every turn of every conversation.

    Turns are ordered by ``turn_col`` (NULLs last; equal ones by a hash of what they say). NULL roles and texts are
    empty. Repeated rows are turns of their own, other columns are ignored, and no rows give empty results.
    """
    given = turns.select(
        F.col(conv_col).cast("bigint").alias("conv_id"), F.coalesce(F.col(turn_col).cast("bigint"), F.lit(_LAST)).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    given = given.withColumn("said", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))
    said = store(_encoded(given, tokenizer_file), "chat-turns")
    narrow = store(given.select("conv_id", "turn", "said"), "chat-order")
    ordered = running_aggregates(narrow, ["conv_id"], ["turn", "said"], [Running("place", "count")])
    sized = store(ordered.join(said.select("said", F.size("ids").alias("n")), "said").select(
        "conv_id", "place", "said", "n", F.xxhash64("place", "said").cast("decimal(20,0)").alias("hash_a"),
        F.xxhash64("said", "place").cast("decimal(20,0)").alias("hash_b")), "chat-sizes")
    prefixed = running_aggregates(sized, ["conv_id"], ["place"], [
        Running("a", "sum", "hash_a"), Running("b", "sum", "hash_b"), Running("position", "sum", "n", include_current=False)])
    placed, segments = _with_segments(prefixed.drop("hash_a", "hash_b").fillna(0, ["position"]))

    ways = _ways(segments).withColumn("key", F.lit(0))
    starts = store(total_before(ways, "key", "way", F.col("n"), "start"), "chat-starts").select(
        "segment", "start", "way", F.element_at("way", -1)["position"].alias("from"))
    # An ancestor can be seen up to where the next segment of the way leaves it.
    way = F.col("way")
    passed = starts.filter(F.size("way") > 1).select(F.col("segment").alias("below"), F.explode(F.transform(
        F.slice(way, F.lit(1), F.size(way) - 1), lambda s, i: F.struct(
            i.alias("i"), s["segment"].alias("segment"), (F.get(way, i + 1)["position"] - s["position"]).alias("seen")))).alias("s"))
    seen = passed.select("below", "s.*").join(starts.select("segment", "start"), "segment")
    above = seen.groupBy(F.col("below").alias("segment")).agg(F.array_sort(F.collect_list(
        F.struct("i", "start", (F.col("start") + F.col("seen")).alias("end")))).alias("above"))

    located = placed.join(starts.drop("way").withColumnRenamed("start", "segment_start"), "segment").withColumn(
        "start", F.col("segment_start") + F.col("position") - F.col("from"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    earlier = F.coalesce(F.transform("above", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))), none)
    own = F.when(F.col("start") > F.col("segment_start"), F.array(F.struct(F.col("segment_start").alias("start"), F.col("start").alias("end"))))
    tree = located.filter("segment = conv_id").join(above, "segment", "left").join(said, "said").select(
        "start", "position", "ids", "unlearned", F.concat(earlier, F.coalesce(own, none)).alias("ancestors"))
    return store(tree, "chat-tree"), store(located.select("conv_id", "place", "start"), "chat-index")


def read_turns(tree: DataFrame, index: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every turn of every conversation, read from the tokens: ``conv_id``, ``place``, ``role``, ``text``,
    ``learned`` (the text under the loss mask, NULL where it covers nothing) and ``formatted_chars``."""
    definition = _definition(tree, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = _loaded(definition.value)
        for batch in batches:
            rows = []
            for conv_id, place, ids, unlearned in zip(*(c.to_pylist() for c in batch.columns)):
                formatted = form.decode(ids)
                role, text = _FORMATTED.fullmatch(formatted).groups()
                learned = form.learned_text(ids[unlearned:]) if unlearned < len(ids) else None
                rows.append((conv_id, place, unescape(role), unescape(text), learned, len(formatted)))
            yield pa.RecordBatch.from_pydict(dict(zip(_TURNS.names, zip(*rows) if rows else [[]] * len(_TURNS))), schema=_TURNS)

    return index.join(tree.select("start", "ids", "unlearned"), "start").select("conv_id", "place", "ids", "unlearned").mapInArrow(
        decode, "conv_id bigint, place bigint, role string, text string, learned string, formatted_chars int")


_TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                    ("learned", pa.string()), ("formatted_chars", pa.int32())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def digests(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (see :func:`read_turns`) its number of turns, a digest of all it says, length and
    digest of the learned text, and its formatted length. Turns pass by in order, one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            done = []
            for conv_id, _, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if known is None or known[0] != conv_id:
                    done += [known] if known else []
                    known = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                known[1] += 1
                known[2].update(f"{role}\n{text}\n".encode())
                known[3] += len(learned or "")
                known[4].update((learned or "").encode())
                known[5] += chars
            yield finished(done)
        yield finished([known] if known else [])

    def finished(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, (c, n, a.hexdigest(), k, b.hexdigest(), f))) for c, n, a, k, b, f in rows],
                                          schema=_DIGESTS)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
