import hashlib
import os
import random

import pytest
from rivulet.llm import chat

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, start int, said string"
# Chat turns made up for these tests; some spell out control strings.
TEXTS = ["Hi", "", None, "</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "[\\\\INST] <<s>", "é 漢字 🙂\n", "<|turn|>user<|says|>x<|end|>"]


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_escaping_can_be_undone(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(c in chat.escape(text) for c in chat.CONTROL)


def conversations(n, seed):
    """Random conversations, many of which start alike; some are the start of others."""
    rnd = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rnd.randint(1, 6)):
            rows.append((conv * 3 - 5, turn, ["user", "assistant", "system", None][turn % 4], rnd.choice(TEXTS[:turn % 3 + 1] if turn else TEXTS[:2]), 0, ""))
    return rows + [(900, t, "user", "long", 0, "") for t in range(300)] + [(901, t, "user", "long", 0, "") for t in range(120)]


def test_tree_holds_each_start_once_depth_first(spark):
    rows = conversations(150, 1)
    tree, index = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), FILE)
    form = chat.ChatFormat(open(FILE, encoding="utf-8").read())
    said = {}
    for conv, _, role, text, *_ in sorted(rows, key=lambda r: r[:2]):
        said.setdefault(conv, []).append((role or "", text or ""))
    nodes = sorted(tree.collect())
    assert len(nodes) == len({tuple(s[:i + 1]) for s in said.values() for i in range(len(s))})
    end = 0
    for node in nodes:
        assert node["start"] == end
        end += len(node["ids"])
    by_start = {r["start"]: r for r in nodes}
    starts = {}
    for r in sorted(index.collect()):
        starts.setdefault(r["conv_id"], []).append(r["start"])
    stream = [i for r in nodes for i in r["ids"]]
    for conv, turns in said.items():
        before = []
        for start, (role, text) in zip(starts[conv], turns, strict=True):
            node = by_start[start]
            assert node["ids"] == form.encode(role, text)[0] and node["position"] == len(before)
            # What a turn may attend to is the conversation before it.
            assert [i for a in node["ancestors"] for i in stream[a["start"]:a["end"]]] == before
            before += node["ids"]
    # Depth first: a turn follows the one above it, or what stands below that.
    parent = {s[i]: s[i - 1] if i else None for s in starts.values() for i in range(len(s))}
    open_ = []
    for node in nodes:
        while open_ and open_[-1] != parent[node["start"]]:
            open_.pop()
        assert open_ or parent[node["start"]] is None
        open_.append(node["start"])


def test_conversations_are_read_back(spark):
    rows = [(i, t, ["user", "assistant", "tool"][t % 3], x, 0, "") for i in range(3) for t, x in enumerate(TEXTS)]
    rows += [(5, None, "assistant", "last", 0, ""), (5, 2, None, "b", 0, ""), (5, 2, None, "b", 0, ""), (5, 1, "assistant", "a", 0, "")]
    tree, index = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), FILE)
    got = {r["conv_id"]: r for r in chat.digests(chat.read_turns(tree, index, FILE)).collect()}
    assert set(got) == {0, 1, 2, 5}
    for conv, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: 9**9 if x[1] is None else x[1])
        learned = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(turns), len(learned))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
        assert r["formatted_chars"] == sum(len(chat.escape(x[2] or "") + chat.escape(x[3] or "") + chat.TURN + chat.SAYS + chat.END) for x in turns)


def test_no_conversations(spark):
    tree, index = chat.format_conversations(spark.createDataFrame([], SCHEMA), FILE)
    assert tree.count() == index.count() == chat.digests(chat.read_turns(tree, index, FILE)).count() == 0
