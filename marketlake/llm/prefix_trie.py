"""Trie of conversation prefixes: which first turns conversations share, and what storing them once would save.

Conversations are dealt into shards. A shard indexes every (position, turn) to
a bitset of the conversations that have this turn there. Walking down from all
conversations, the intersection of a node's bitset with the posting of a next
turn is a child; its set bits are the members. Nodes of different shards with
the same turns have the same key, and their counts and end lists add up.

Every node belongs to its smallest member, so a conversation owns the nodes
from some depth on to its own end. Sums over subtrees follow from that: a
chain of owned nodes counts as a whole for each node above it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import map_batches, stored, word_count

#: A shard is full with so many conversations or turns. This bounds its bitsets to 32 MB.
SHARD_CONVERSATIONS = 2**12
SHARD_TURNS = 2**16
#: Ids from a range of this size are joined to one text before an end list is hashed.
ID_RANGE = 2**12

_NODE = pa.schema(
    [
        ("node", pa.binary()),
        ("parent", pa.binary()),
        ("depth", pa.int64()),
        ("words", pa.int64()),
        ("members", pa.int64()),
        ("first_id", pa.int64()),
        ("ends", pa.list_(pa.int64())),
        ("path", pa.list_(pa.binary())),
    ]
)
_NODE_COLUMNS = (
    "node binary, parent binary, depth long, words long, members long, first_id long, ends array<long>, path array<binary>"
)


class Trie(NamedTuple):
    #: One row for each node: node (its key), conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children,
    #: n_leaves and saved_tokens.
    nodes: DataFrame
    #: node and conv_id of every conversation that ends at the node.
    ends: DataFrame


def group_turns(table: DataFrame) -> DataFrame:
    """conv_id and turns (array of role and text) of every conversation in ``table`` (conv_id, turn, role, text).

    Turns are ordered by turn, a null one first, then by role and text. Null
    roles and texts become empty. Rows without conv_id belong to no
    conversation and are left out; repeated rows are repeated turns.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    grouped = table.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def shard_nodes(ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> Iterator[tuple]:
    """The trie nodes of one shard's conversations, ``ids`` ascending, as rows of _NODE.

    ``path`` holds the keys from the root to the node. It is given once for each distinct
    conversation: where the node's smallest member ends.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for number, conversation in enumerate(turns):
        for position, turn in enumerate(conversation):
            postings[position, turn] |= 1 << number
        ended[len(conversation)] |= 1 << number
    path: list[bytes] = []
    waiting = [((1 << len(ids)) - 1, b"", None, 0, 0)]
    while waiting:
        members, node, parent, depth, size = waiting.pop()
        del path[depth:]
        path.append(node)
        first = (members & -members).bit_length() - 1
        ending = members & ended.get(depth, 0)
        left = members ^ ending
        own_path = path[:] if ending >> first & 1 else None
        yield node, parent, depth, size, members.bit_count(), ids[first], [ids[k] for k in _set_bits(ending)], own_path
        while left:
            lowest = (left & -left).bit_length() - 1
            turn = turns[lowest][depth]
            child = left & postings[depth, turn]
            left ^= child
            key = hashlib.sha256(node + turn).digest()[:16]
            waiting.append((child, key, node, depth + 1, words[lowest][depth]))


def _set_bits(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    shard, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            shard.append(row)
            size += len(row[1])
            if len(shard) == SHARD_CONVERSATIONS or size >= SHARD_TURNS:
                yield shard
                shard, size = [], 0
    if shard:
        yield shard


def _all_shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        columns = zip(*shard_nodes(*map(list, zip(*sorted(shard), strict=True))), strict=True)
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, _NODE.types, strict=True)], schema=_NODE)


def _turn_digest(turn: Column) -> Column:
    """SHA-256 of role and text; the length tells where the role ends."""
    role, text = _filled(turn, "role"), _filled(turn, "text")
    return F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))


def _filled(turn: Column, field: str) -> Column:
    return F.coalesce(turn[field], F.lit(""))


def prefix_trie(conversations: DataFrame) -> Trie:
    """The trie of all ``conversations`` (conv_id, turns: array of role and text), whose ids are distinct and not null.

    A node is a distinct sequence of first turns; the root has none. Members are
    the conversations that start with it; those without turns are members of the
    root alone. Null roles and texts count as empty. saved_tokens counts the words that
    members repeat in and below the node. A table without conversations has no nodes.
    """
    turns = F.coalesce("turns", F.array())
    rows = conversations.select(
        F.col("conv_id").cast("long"),
        F.transform(turns, _turn_digest).alias("turns"),
        F.transform(turns, lambda t: word_count(_filled(t, "text"))).alias("words"),
    )
    parts = stored(map_batches(rows, _all_shard_nodes, _NODE_COLUMNS))
    return Trie(_merged(parts), parts.select("node", F.explode("ends").alias("conv_id")))


def _merged(parts: DataFrame) -> DataFrame:
    nodes = parts.groupBy("node", "parent", "depth", "words").agg(F.sum("members").alias("n_convs"), F.min("first_id").alias("conv_id"))
    nodes = stored(nodes)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # A chain is what one conversation owns; these are the sums from a node to the chain's end.
    to_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    chains = stored(
        nodes.join(parents, "parent", "left")
        .join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("leaves", F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(to_end))
        .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("words")).over(to_end))
    )
    heads = chains.where("not parent_conv_id <=> conv_id").select("conv_id", "depth", "leaves", "saved")
    paths = parts.where("path is not null").select(F.col("first_id").alias("conv_id"), "path")
    hanging = (
        heads.join(paths, "conv_id")
        .select(F.explode(F.slice("path", F.lit(1), F.col("depth").cast("int"))).alias("node"), "leaves", "saved")
        .groupBy("node")
        .agg(F.sum("leaves").alias("hanging_leaves"), F.sum("saved").alias("hanging_saved"))
    )
    return chains.join(hanging, "node", "left").select(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaves") + F.coalesce("hanging_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("hanging_saved", F.lit(0))).alias("saved_tokens"),
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256 (hex) of every node in ``ends`` (node, conv_id): the hash of its ids, ascending and joined by commas.

    Ids are joined in ranges first, so a node where many conversations end is hashed from few rows.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    joined = (
        ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
        .agg(F.array_join(ids, ",").cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "range")
        .select("node", "ids")
    )
    return map_batches(joined, _hashed_lists, "node binary, ends_sha256 string")


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if node == last:
                digest.update(b"," + ids)
                continue
            if digest:
                done.append((last, digest.hexdigest()))
            last, digest = node, hashlib.sha256(ids)
        yield _hashes(done)
    if digest:
        yield _hashes([(last, digest.hexdigest())])


def _hashes(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
