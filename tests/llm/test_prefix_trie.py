"""The trie of conversations on small made-up chats, odd rows included, against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from watchrank.llm.prefix_trie import end_digests, prefix_trie, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, ids=()):
    """Every node with its figures, from a dictionary of all prefixes."""
    turns = defaultdict(list, {i: [] for i in ids})
    for conversation, turn, role, text, *_ in rows:
        if conversation is not None:
            turns[conversation].append((float("-inf") if turn is None else turn, role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(own, key=lambda t: t[0])) for c, own in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    found = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(own) if len(paths[c]) == len(node))
        found.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                      sum(len(other) == len(node) + 1 for other in below),
                      sum(not any(len(o) > len(other) and o[:len(other)] == other for o in below) for other in below),
                      sum((len(members[other]) - 1) * len(WORD.findall(other[-1][1])) for other in below if other),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: most begin alike, some are copies, one is long, one turn is missing its number."""
    rng = random.Random(3)
    rows = []
    for c in range(120):
        for turn in range(rng.randint(1, 5)):
            text = ["Hello there ", None, "", "  two\twords\n", "a b c"][rng.randrange(5) if turn else rng.choice([0, 0, 0, 4])]
            rows.append((c * 7, turn, rng.choice(["user", "assistant", None]) if turn else "user", text, 1, "clash"))
    rows += [(9001, turn, "user", "on and on", 1, "clash") for turn in range(300)]
    return rows + [(9002, None, "user", "Hello there ", 1, "clash"), (9002, 0, "user", "a b c", 1, "clash"), (None, 0, "user", "x", 1, "clash"),
                   (9003, 0, "user", "twice", 1, "clash"), (9003, 0, "user", "twice", 1, "clash")]


@pytest.mark.parametrize("size, turns", [(4096, 65_536), (7, 20)])
def test_nodes_against_all_prefixes(spark, chats, size, turns):
    trie = prefix_trie(spark.createDataFrame(chats, SCHEMA), None, size, turns)
    found = trie.nodes.join(end_digests(trie.ended), "node", "left").collect()
    nothing = hashlib.sha256(b"").hexdigest()
    assert sorted((tuple(r)[2:0:-1] + tuple(r)[3:8] + (r["ends_sha256"] or nothing,) for r in found), key=str) == expected(chats)


def test_conversations_without_turns_end_at_the_root(spark, chats):
    ids = [-5, 3, 7, 9001]
    found = trie_report(spark.createDataFrame(chats, SCHEMA), spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(chats, ids)


def test_no_conversation_gives_no_node(spark):
    assert trie_report(spark.createDataFrame([], SCHEMA)).collect() == []
