"""Prefix trie of conversations: which beginnings do they share, and what would caching them save?

Conversations are dealt into shards, those with the same first turn together
unless they are too many for one.  A shard indexes its turns vertically: for each
position and turn, a bitmap of the conversations that have it there.  The members
of a node, intersected with the bitmaps of the next position, are the members of
its children, so a depth-first walk over the bitmaps yields all nodes with their
sizes and the conversations that end there.

A node that several shards have in common is put together from their parts.  What
is summed up over a subtree is assigned to one part of each node, the one with the
least conversation, so every shard can sum up its own parts and the totals add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.sources.files import run_dir, write_table

#: Turns that a shard should hold; one longer conversation is a shard of its own.
SHARD_TURNS = 16_384
#: Conversation ids that are joined to one text before the ends of a node are digested in order.
_ID_RANGE = 10_000

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = "node int, parent int, path binary, depth long, chars long, least long, members long, children long, ends array<long>"


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def _walk(shard: pa.Table) -> pa.Table:
    """Trie nodes of one shard, each after its parent."""
    shard = shard.sort_by("conv_id")  # the lowest bit of a bitmap is the least conversation
    ids = shard.column("conv_id").to_pylist()
    turns = [[(t["key"], t["chars"]) for t in turns] for turns in shard.column("turns").to_pylist()]
    having: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, own in enumerate(turns):
        for depth, (key, _) in enumerate(own):
            having[depth, key] = having.get((depth, key), 0) | 1 << i
        ending[len(own)] = ending.get(len(own), 0) | 1 << i
    nodes = []
    waiting = [((1 << len(ids)) - 1, None, b"", 0, 0)]
    while waiting:
        members, parent, path, depth, chars = waiting.pop()
        ends = members & ending.get(depth, 0)
        rest, children = members ^ ends, 0
        while rest:
            key, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & having[depth, key]
            below = hashlib.blake2b(path + key, digest_size=16).digest()
            waiting.append((child, len(nodes), below, depth + 1, size))
            rest ^= child
            children += 1
        least = ids[(members & -members).bit_length() - 1]
        nodes.append((len(nodes), parent, path, depth, chars, least, members.bit_count(), children, [ids[i] for i in _bits(ends)]))
    types = [pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    names = [column.split()[0] for column in _NODE.split(", ")]
    part = pa.array(np.full(len(nodes), shard.column("part")[0].as_py()))
    return pa.table([part, *[pa.array(c, t) for c, t in zip(zip(*nodes), types)]], ["part", *names])


def _sum_up(shard: pa.Table) -> pa.Table:
    """Per node of one shard, the shard's share in the node's totals."""
    shard = shard.sort_by("node")
    parent = shard.column("parent").to_pylist()
    least = shard.column("least_of_all").to_numpy()
    own = shard.column("least").to_numpy() == least
    saved = own * (shard.column("members_of_all").to_numpy() - 1) * shard.column("chars").to_numpy()
    leaves = own & (shard.column("children_of_all").to_numpy() == 0)
    saved, leaves, children = saved.tolist(), leaves.astype(int).tolist(), [0] * len(parent)
    for i in range(len(parent) - 1, 0, -1):
        above = parent[i]
        saved[above] += saved[i]
        leaves[above] += leaves[i]
        children[above] += int(own[i])
    above = pa.array([None if p is None else int(least[p]) for p in parent], pa.int64())
    return pa.table(
        [shard.column("path"), shard.column("depth"), shard.column("least_of_all"), above, shard.column("members_of_all"), children, leaves, saved],
        ["path", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"],
    )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's id texts, joined by commas; rows come ordered by path and id."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for path, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
            if path == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = path, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def _packed(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation with the digests and lengths of its turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    rows = turns.select("conv_id", F.struct("turn", key.alias("key"), F.length(text).cast("long").alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    return rows.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["key"], t["chars"])).alias("turns")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Trie of the conversations in `turns` (conv_id, turn, role, text); one row per node.

    A node is a sequence of first turns that at least one conversation begins with;
    the root, at depth 0, is the empty one.  A turn is its role and text, null counting
    as empty.  Turns are ordered by number, null first; those with the same number in an
    order that depends on their content only.  Repeated rows are repeated turns.
    `conversations` (conv_id) may name further ones that have no turns.  Rows without a
    conv_id are left out, and no conversation gives no rows.  Other columns are ignored.

    Columns: conv_id (least member) and depth, which name the node; parent_conv_id (null
    for the root); n_convs, its members; n_children; n_leaves, nodes without children in
    its subtree; saved_tokens, the characters that storing each node of the subtree once
    saves; ends_sha256, digest of the ids that end at this node, ascending, comma-joined.
    """
    folder = run_dir(turns.sparkSession, "conversation-trie")
    packed = write_table(_packed(turns, conversations), f"{folder}/packed")
    first = F.xxhash64(F.element_at("turns", 1)["key"])
    first = F.when(F.size("turns") > 0, first).otherwise(F.xxhash64("conv_id"))  # without turns: anywhere
    packed = packed.select("conv_id", "turns", first.alias("first"))
    sizes = packed.groupBy("first").agg(F.sum(F.size("turns") + 1).alias("n"))
    shards = max(1, -(-(sizes.agg(F.sum("n")).first()[0] or 0) // shard_turns))
    # a first turn with too many conversations is spread over as many neighbouring shards as it needs
    spread = sizes.where(F.col("n") > shard_turns).select("first", F.ceil(F.col("n") / shard_turns).alias("wide"))
    aside = F.coalesce(F.pmod(F.xxhash64("conv_id"), F.col("wide")), F.lit(0))
    sharded = packed.join(spread, "first", "left").select(
        "conv_id", "turns", F.pmod(F.pmod("first", F.lit(shards)) + aside, F.lit(shards)).alias("part")
    )
    nodes = write_table(sharded.groupBy("part").applyInArrow(_walk, f"part long, {_NODE}"), f"{folder}/nodes")

    same = Window.partitionBy("path")
    known = nodes.drop("ends").withColumns({
        "least_of_all": F.min("least").over(same),
        "members_of_all": F.sum("members").over(same),
        "children_of_all": F.sum("children").over(same),
    })
    totals = ["n_children", "n_leaves", "saved_tokens"]
    names = ["conv_id", "depth", "parent_conv_id", "n_convs"]
    summed = (
        known.groupBy("part")
        .applyInArrow(_sum_up, "path binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
        .groupBy("path", *names)
        .agg(*[F.sum(c).alias(c) for c in totals])
    )
    low = F.col("id") - F.pmod("id", F.lit(_ID_RANGE))
    ends = (
        nodes.select("path", F.explode("ends").alias("id"))
        .groupBy("path", low.alias("low"))
        .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
        .repartition("path")
        .sortWithinPartitions("path", "low")
        .select("path", "ids")
        .mapInArrow(_digest_ends, "path binary, ends_sha256 string")
    )
    return summed.join(ends, "path", "left").select(*names, *totals, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
