"""The trie of conversations that begin with the same turns.

Conversations are taken in blocks of successive ids. A block's index holds, for
each position and turn, the set of conversations with that turn there, as the bits
of one whole number. A node of the trie is such a set too: its children are what
remains of it when it is intersected with the postings of the next position. So
each block yields its own trie depth first, with the size of every node and the
conversations that end there.

The tries of all blocks are then laid over one another. Sizes simply add up. What
counts each node once, such as the leaves below it, is added up in the one
block that owns the node, the first that has it; all nodes above it are there too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchrank.llm.common import written
from watchrank.llm.mixing import word_count

NODES = "block long, place int, parent int, until int, node binary, depth long, conv_id long, n_convs long, words long, branches boolean, ended string"


@dataclass
class PrefixTrie:
    """`nodes`: node (its key), conv_id (its smallest member), depth, parent_conv_id
    (its parent's conv_id), n_convs, n_children, n_leaves and saved_tokens.
    `ended`: node, part and ended, the ascending ids of the conversations that end at
    a node, comma-joined, in parts that follow one another in the order of `part`."""

    nodes: DataFrame
    ended: DataFrame


def _ids(members: int, ids: list[int]) -> list[int]:
    """The conversations whose bits are set."""
    bits = np.unpackbits(np.frombuffer(members.to_bytes((len(ids) + 7) // 8, "little"), np.uint8), bitorder="little")
    return [ids[i] for i in np.flatnonzero(bits)]


def block_trie(block: list[tuple[int, list[tuple[bytes, int]]]]) -> list[tuple]:
    """The nodes of one block's trie, depth first, as rows of `NODES`.

    `block` has ascending ids, each with its turns (key, words).
    """
    ids, turns = [c for c, _ in block], [own for _, own in block]
    postings: dict[tuple[int, bytes], int] = {}
    ends: dict[int, int] = {}
    for bit, own in enumerate(turns):
        for position, (key, _) in enumerate(own):
            postings[position, key] = postings.get((position, key), 0) | 1 << bit
        ends[len(own)] = ends.get(len(own), 0) | 1 << bit
    nodes: list[list] = []
    waiting = [(-1, 0, bytes(16), (1 << len(ids)) - 1, 0)]
    while waiting:
        parent, depth, node, members, words = waiting.pop()
        place, ended = len(nodes), members & ends.get(depth, 0)
        rest = members ^ ended
        first = (members & -members).bit_length() - 1
        nodes.append([ids[0], place, parent, place + 1, node, depth, ids[first], members.bit_count(), words, rest > 0,
                      ",".join(map(str, _ids(ended, ids))) if ended else None])
        while rest:  # the first conversation left names the next child
            key, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, key]
            waiting.append((place, depth + 1, hashlib.md5(node + key).digest(), child, size))
            rest &= ~child
    for row in reversed(nodes[1:]):
        nodes[row[2]][3] = max(nodes[row[2]][3], row[3])
    return nodes


def _blocks(rows: Iterator[tuple[int, bytes | None, int]], most: int, most_turns: int) -> Iterator[list[tuple[int, list[tuple[bytes, int]]]]]:
    """Rows (conv_id, turn's key, words), in order, cut into blocks of whole conversations.

    A conversation with more than `most_turns` turns is a block of its own.
    """
    block, held = [], 0
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        turns = [(key, words) for _, key, words in own if key is not None]
        if block and (len(block) == most or held + len(turns) > most_turns):
            yield block
            block, held = [], 0
        block.append((conversation, turns))
        held += len(turns)
    if block:
        yield block


def _whole(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of `key`, by which they are sorted."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
        for a, b in zip(bounds, bounds[1:]):
            if held and held[-1].column(key)[-1].as_py() != values[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(pa.Table.from_batches([batch.slice(a, b - a)]))
    if held:
        yield pa.concat_tables(held)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_size: int = 4096, block_turns: int = 65_536) -> PrefixTrie:
    """One node for each distinct sequence of turns with which conversations begin.

    `turns` has conv_id, turn, role and text. A conversation's turns follow one
    another by turn, null first, and those with an equal turn by a hash of what they say; repeated
    rows are turns of their own. Null role or text counts as empty, and rows
    without conv_id take no part. `conversations` has the conv_id of all
    conversations; those without a turn end at the root, which is a node of depth
    0. Without any conversation there is no node.

    saved_tokens is what is saved when each turn at or below a node is kept once for
    all its conversations: (n_convs - 1) times the words of the node's last
    text, summed over all nodes from this one on. A task holds the turns' hashes of
    one block: `block_size` conversations and `block_turns` turns, or one longer conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("key"),
        F.coalesce(word_count(), F.lit(0)).cast("long").alias("words"))
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast("long"), F.lit(None).cast("binary"), F.lit(0).cast("long")))
    keys = written(known, "turn-keys")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for block in _blocks(rows, block_size, block_turns):
            nodes = block_trie(block)
            for a in range(0, len(nodes), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes[a:a + 10_000]), kinds)], names=names)

    names = [column.split()[0] for column in NODES.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}[column.split()[1]]
             for column in NODES.split(", ")]
    # ranges of ids, so that blocks hold successive ones and what they say of ends can be put in a row
    local = written(keys.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "key").select(
        "conv_id", "key", "words").mapInArrow(work, NODES), "block-tries")
    merged = written(local.groupBy("node").agg(
        F.min("conv_id").alias("least"), F.sum("n_convs").alias("members"), F.max("branches").alias("inner"), F.min("block").alias("owner")), "trie-nodes")

    def roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole(batches, "block"):
            place, parent, until, least, members, words = (
                rows.column(c).to_numpy() for c in ("place", "parent", "until", "least", "members", "words"))
            owned, leaf = (rows.column(c).to_numpy().astype(np.int64) for c in ("owned", "leaf"))

            def below(values: np.ndarray) -> np.ndarray:
                total = np.concatenate(([0], np.cumsum(values)))
                return total[until] - total[place]

            children = np.zeros(len(place), np.int64)
            np.add.at(children, parent[1:], owned[1:])
            above = pa.array(least[np.maximum(parent, 0)], mask=parent < 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("node").combine_chunks(), rows.column("depth").combine_chunks(), pa.array(least), above, pa.array(members),
                 pa.array(children), pa.array(below(owned * leaf)), pa.array(below(owned * (members - 1) * words))],
                names=["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])

    placed = local.join(merged, "node").select(
        "block", "place", "parent", "until", "node", "depth", "words", "least", "members", (F.col("block") == F.col("owner")).alias("owned"),
        (~F.col("inner")).alias("leaf")).repartition("block").sortWithinPartitions("block", "place")
    sums = placed.mapInArrow(roll_up, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
                                      "n_children long, n_leaves long, saved_tokens long")
    nodes = sums.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    return PrefixTrie(nodes, local.where("ended is not null").select("node", F.col("block").alias("part"), "ended"))


def end_digests(ended: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of all ids that end there, comma-joined.

    The parts of a node pass through the hash one by one, so their number doesn't matter.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((node, text) for batch in batches for node, text in zip(*(batch.column(c).to_pylist() for c in ("node", "ended"))))
        for node, own in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(next(own)[1].encode())
            for _, text in own:
                digest.update(b"," + text.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    return ended.repartition("node").sortWithinPartitions("node", "part").mapInArrow(work, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of `prefix_trie`, each with a digest of the conversations that end there."""
    trie = prefix_trie(turns, conversations)
    return trie.nodes.join(end_digests(trie.ended), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
