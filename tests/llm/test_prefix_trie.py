"""The conversation trie, against one that is built turn by turn."""

import hashlib

import pytest

from questlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(convs):
    """Nodes of the trie of {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(path))
        out.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own),
                    sum(len(p) == len(path) + 1 for p in below), len(leaves),
                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _check(spark, convs, rows, listed=None):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    listed = listed and spark.createDataFrame([(c,) for c in listed], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns, listed).collect()), key=str) == _expected(convs)


@pytest.mark.parametrize("ids_in_a_text", [4096, 2])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, monkeypatch, ids_in_a_text):
    monkeypatch.setattr(prefix_trie, "IDS_IN_A_TEXT", ids_in_a_text)
    # Made-up turns: "a" to "c" stand for what was said.
    talk = {i: [("user" if d % 2 == 0 else "bot", "abc"[(i * i + d * (i % 3)) % 3] * (d + 1)) for d in range(i % 7)] for i in range(60)}
    talk |= {100 + i: [("user", "hot"), ("bot", "same 😀")] for i in range(25)}
    talk[200] = [("user", "x")] * 37
    talk[201] = [("user", "x")] * 20 + [("bot", "")]
    talk[-3] = [("", ""), ("user", "")]
    rows = [(c, d, r or None, t or None, "clash") for c, turns in talk.items() for d, (r, t) in enumerate(turns)]
    _check(spark, talk, rows + [(None, 1, "user", "lost", "clash")], listed=[*talk, None])


def test_turns_go_by_number_with_null_first(spark):
    # Made-up turns.
    rows = [(1, 2, "user", "c", ""), (1, None, "user", "a", ""), (1, 1, "bot", "b", "")]
    _check(spark, {1: [("user", "a"), ("bot", "b"), ("user", "c")]}, rows)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
