"""A trie of conversations by their turns, for finding what many of them begin with.

A node is a distinct sequence of first turns, and its members are the conversations that start with
it. Training or serving them together costs a node's last turn once instead of once a member.

Conversations are dealt into shards of ``SHARD`` neighbouring ids. A shard keeps, for each position
and turn, a bitset of the conversations that have the turn there. From a node's bitset its children
follow depth-first: the next turn of any member names a posting, the intersection with it is a child,
and what is left names the next one. Members without a further turn end at the node.

Nodes of equal turns in several shards are then added up, so a beginning that a third of all
conversations share is one row for each shard, whatever its size. For sums over subtrees each node
counts in one shard only, that of its smallest member, where all the nodes above it are present too.

Turns are told apart by a hash of role and text; null ones are empty. Turns of a conversation are
ordered with null first, equal ones by role and text. Rows without a conversation id are left out.
Without any conversation there are no nodes, not even a root.
"""

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize

SHARD = 1024
ROOT = bytes(16)

NODES = ("shard long, key binary, parent binary, depth long, n_convs long, conv_id long, "
         "length long, ends binary")
SUMS = ("key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long")


def set_bits(bits: int) -> Iterator[int]:
    """The places of the ones in a bitset, in rising order."""
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def shard_nodes(rows: pa.Table) -> pa.Table:
    """The trie of one shard's conversations. ``rows`` has a row for each turn, and one without a
    ``place`` for each conversation."""
    shard = rows["shard"][0].as_py()
    postings, turns, lengths, everyone = defaultdict(int), {}, {}, 0
    going_on = defaultdict(int)
    for conv_id, place, turn, length in zip(*(rows[name].to_pylist() for name in
                                              ("conv_id", "place", "turn", "length"))):
        member = conv_id - shard * SHARD
        everyone |= 1 << member
        if place is not None:
            postings[place, turn] |= 1 << member
            going_on[place] |= 1 << member
            turns[member, place], lengths[turn] = turn, length

    out = []
    stack = [(ROOT, None, 0, everyone, 0)]
    while stack:
        key, parent, depth, members, length = stack.pop()
        rest = members & going_on.get(depth + 1, 0)
        ends = members & ~rest
        smallest = next(set_bits(members)) + shard * SHARD
        out.append((shard, key, parent, depth, members.bit_count(), smallest, length,
                    ends.to_bytes(SHARD // 8, "little") if ends else None))
        while rest:
            turn = turns[next(set_bits(rest)), depth + 1]
            child = members & postings[depth + 1, turn]
            stack.append((blake2b(key + turn, digest_size=16).digest(), key, depth + 1, child,
                          lengths[turn]))
            rest &= ~child
    return _table(out, NODES)


def subtree_sums(rows: pa.Table) -> pa.Table:
    """Leaves and saved tokens under each node of one shard, counting the nodes whose smallest
    member ``conv_id`` is in this shard."""
    nodes = sorted(rows.to_pylist(), key=lambda node: -node["depth"])
    leaves, saved = defaultdict(int), defaultdict(int)
    names = {node["key"]: node["conv_id"] for node in nodes}
    out = []
    for node in nodes:
        key, parent = node["key"], node["parent"]
        if node["conv_id"] // SHARD == node["shard"]:
            leaves[key] += node["n_children"] == 0
            saved[key] += (node["n_convs"] - 1) * node["length"]
        out.append((key, node["conv_id"], node["depth"], names.get(parent), node["n_convs"],
                    node["n_children"], leaves[key], saved[key]))
        leaves[parent] += leaves.pop(key)
        saved[parent] += saved.pop(key)
    return _table(out, SUMS)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(",")]
    return pa.Table.from_arrays(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows), fields)],
        names=[name for name, _ in fields])


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of the ids that end at each node, from bitsets sorted by node and shard. Ids pass
    through one at a time, so the longest list needs no more memory than the shortest."""
    key, digest = None, None
    for batch in batches:
        done = []
        for row_key, shard, ends in zip(*(column.to_pylist() for column in batch.columns)):
            ids = ",".join(str(shard * SHARD + place)
                           for place in set_bits(int.from_bytes(ends, "little")))
            if row_key == key:
                digest.update(b"," + ids.encode())
            else:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = row_key, sha256(ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(key, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([key for key, _ in rows], pa.binary()),
                                       pa.array([text for _, text in rows], pa.string())],
                                      ["key", "ends_sha256"])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further ones in ``conv_id``, which have no turns. A node is named by
    its smallest member ``conv_id`` and its ``depth``. ``ends_sha256`` is the digest of the ids that
    end at the node, in rising order with commas between.
    """
    folder = work_path(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    name = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    placed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.row_number().over(order).cast("long").alias("place"),
        F.unhex(F.substring(name, 1, 32)).alias("turn"),
        F.char_length(text).cast("long").alias("length"))
    if conversations is not None:
        placed = placed.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    shard = F.floor(F.col("conv_id") / SHARD).alias("shard")
    parts = materialize(placed.select(shard, "*").groupBy("shard")
                        .applyInArrow(shard_nodes, NODES), f"{folder}/parts")

    nodes = materialize(parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.max("parent").alias("parent")), f"{folder}/nodes")
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = nodes.drop("parent").join(children, "key", "left").fillna(0, "n_children")
    sums = (parts.select("shard", "key", "parent", "depth", "length").join(nodes, "key")
            .groupBy("shard").applyInArrow(subtree_sums, SUMS))
    whole = sums.groupBy("key").agg(
        *[F.max(name).alias(name) for name in
          ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children")],
        *[F.sum(name).alias(name) for name in ("n_leaves", "saved_tokens")])
    ends = (parts.where("ends is not null").select("key", "shard", "ends").repartition("key")
            .sortWithinPartitions("key", "shard")
            .mapInArrow(hash_ends, "key binary, ends_sha256 string"))
    return whole.join(ends, "key", "left").drop("key").fillna(sha256().hexdigest(), "ends_sha256")
