"""The tree of shared conversation beginnings, built from bitmaps.

Every distinct sequence of first turns is a node.  Conversations are cut into
shards of neighbouring ids.  A shard keeps, for each position and turn, the set
of its conversations with that turn there, as the bits of one integer.  A node's
members and such a set intersect to the members of a child, so one depth-first
walk gives the shard's nodes with their counts and endings.

A node that many conversations share is found in many shards.  Its parts meet
by a digest of its turns, never as single conversations, so a beginning that a
third of all conversations share is a few rows in each task.  What lies below a
node is summed inside each shard, where every node is counted in one shard only:
that of its smallest member.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionspark.store import materialize

#: Conversations in a shard; it also ends with the conversation that reaches so many turns.
SHARD = 4096
SHARD_TURNS = 1 << 18

PARTS = "shard long, place long, above long, last long, node binary, depth long, chars long, conv_id long, n_convs long, ends array<long>"


class PrefixTree(NamedTuple):
    """``nodes`` has one row per node; ``endings`` lists the conversations that end at a node, in runs of rising ids."""

    nodes: DataFrame
    endings: DataFrame


def _digested(turn: Column) -> Column:
    """A turn as its digest and the code points of its text; the role's length keeps role and text apart."""
    content = F.concat(F.length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text)
    return F.struct(F.unhex(F.md5(content)).alias("digest"), F.length(turn.text).alias("chars"))


def gather_turns(rows: DataFrame) -> DataFrame:
    """conv_id and ``turns``, an array of digest and code points of each turn's role and text.

    Turns are ordered by ``turn``, null first, then by role and text.  A null
    role or text counts as empty.  Rows without a conv_id belong to no
    conversation and are left out.  A conversation is one row, so its turns must fit in memory.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), text.alias("text"))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", _digested).alias("turns"))


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """The nodes of some conversations, given in rising order of their ids, in the order of a depth-first walk.

    Each is a tuple as in ``PARTS``; ``above`` is the place of its parent and
    ``last`` that of the last node below it.
    """
    having, ended = defaultdict(int), defaultdict(int)
    for k, own in enumerate(turns):
        for depth, turn in enumerate(own):
            having[depth, turn] |= 1 << k
        ended[len(own)] |= 1 << k
    nodes: list[list] = []
    waiting = [((1 << len(ids)) - 1, -1, b"", 0, 0)]
    while waiting:
        members, above, node, depth, chars = waiting.pop()
        place, ends = len(nodes), members & ended[depth]
        first = (members & -members).bit_length() - 1
        nodes.append([ids[0], place, above, place, node, depth, chars, ids[first], members.bit_count(), [ids[k] for k in _bits(ends)]])
        rest = members & ~ends
        while rest:
            digest, n = turn = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & having[depth, turn]
            waiting.append((child, place, hashlib.md5(node + digest).digest(), depth + 1, n))
            rest &= ~child
    for node in reversed(nodes[1:]):
        nodes[node[2]][3] = max(nodes[node[2]][3], node[3])
    return [tuple(node) for node in nodes]


def _bits(members: int) -> Iterator[int]:
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.list_(pa.int64()) if kind == "array<long>" else pa.binary() if kind == "binary" else pa.int64())
                        for name, kind in (field.split() for field in PARTS.split(", "))])

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*shard_nodes(ids, turns)), schema)], schema=schema)

    ids, turns, n = [], [], 0
    for batch in batches:
        for key, own in zip(batch["conv_id"].to_pylist(), batch["turns"]):
            ids.append(key)
            turns.append([(t["digest"], t["chars"]) for t in own.as_py()])
            n += len(turns[-1])
            if len(ids) >= most or n >= SHARD_TURNS:
                yield done()
                ids, turns, n = [], [], 0
    if ids:
        yield done()


def _below(shard: pa.Table) -> pa.Table:
    """For each part of a node: its parent's smallest member, and the children, leaves and savings counted in this shard."""
    shard = shard.sort_by("place")
    above, last, chars, members = (shard[c].to_numpy() for c in ("above", "last", "chars", "all_convs"))
    smallest, counted, leaf = shard["smallest"].to_numpy(), shard["counted"].to_numpy().astype(np.int64), shard["leaf"].to_numpy()
    children = np.zeros(len(above), np.int64)
    np.add.at(children, above[1:], counted[1:])

    def under(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[:-1]

    parent = pa.array(smallest[above], mask=above < 0)
    return pa.table({
        "node": shard["node"], "depth": shard["depth"], "conv_id": shard["smallest"], "parent_conv_id": parent, "n_convs": shard["all_convs"],
        "n_children": children, "n_leaves": under(counted * leaf), "saved_chars": under(counted * (members - 1) * chars),
    })


def prefix_tree(spark: SparkSession, conversations: DataFrame, shard: int = SHARD) -> PrefixTree:
    """The tree of conversations as :func:`gather_turns` gives them, each conv_id once.

    ``nodes``: node (a digest of its turns), depth, conv_id (the smallest
    member), parent_conv_id, n_convs, n_children, n_leaves and saved_chars, the
    characters that need no second reading when each node's last turn is read
    once for all members, summed over the node and all below it.  A conversation without turns is a
    member of the root.  No conversation gives no node.  Other columns are not read.
    """
    ordered = conversations.select("conv_id", "turns").repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    parts = materialize(spark, ordered.mapInArrow(lambda batches: _shards(batches, shard), PARTS), "prefix-parts")
    same = W.partitionBy("node")
    joined = parts.select(
        "shard", "place", "above", "last", "node", "depth", "chars",
        F.sum("n_convs").over(same).alias("all_convs"),
        F.min("conv_id").over(same).alias("smallest"),
        (F.col("conv_id") == F.min("conv_id").over(same)).alias("counted"),
        (F.max(F.col("last") - F.col("place")).over(same) == 0).alias("leaf"),
    )
    sums = joined.groupBy("shard").applyInArrow(
        _below, "node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"
    )
    nodes = sums.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_chars")],
    )
    return PrefixTree(nodes, parts.where("size(ends) > 0").select("node", F.col("ends").alias("conv_ids")))
