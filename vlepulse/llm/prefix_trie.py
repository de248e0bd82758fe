"""A trie of conversation beginnings: which ones conversations share, and what sharing them would save."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from .storage import saved

#: Turns that one shard of the trie holds, more or less.
SHARD_TURNS = 250_000
#: A turn in a path: 16 bytes of the digest of role and text, then the bytes of the text as an unsigned 32-bit number.
TURN_BYTES = 20

_NODE = ("shard int, node long, parent long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_key binary, shared_key binary, parent_conv_id long, parent_shared boolean")


class Trie(NamedTuple):
    """Nodes and conversations of a :func:`prefix_trie`."""

    nodes: DataFrame
    conversations: DataFrame


class DoubleArray:
    """A trie in two arrays: the child of ``node`` by ``code`` is at ``base[node] + code`` if ``check`` there says ``node``.

    The root is node 0. Free places have -1 in ``check``.
    """

    def __init__(self, size: int) -> None:
        self.base = np.zeros(size + 1, np.int64)
        self.check = np.full(size + 1, -1, np.int64)
        self.check[0] = 0
        self.end = 1

    def follow(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node by each code, -1 where there is none."""
        places = self.base[nodes] + codes
        inside = (places > 0) & (places < self.end)
        places = np.where(inside, places, 0)
        return np.where(inside & (self.check[places] == nodes), places, -1)

    def add_children(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give each of the ``parents``, which had none yet, its children; equal parents are adjacent."""
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff([*first, len(parents)])
        holes = np.flatnonzero(self.check[:self.end] < 0)
        for at in np.flatnonzero(sizes > 1)[np.argsort(-sizes[sizes > 1], kind="stable")].tolist():
            own = codes[first[at]:first[at] + sizes[at]]
            self._put(np.full(len(own), parents[first[at]]), own, self._room(own - own.min(), holes) - own.min())
        single = first[sizes == 1]
        holes = holes[self.check[holes] < 0][:len(single)]
        places = np.concatenate([holes, np.arange(self.end, self.end + len(single) - len(holes))])
        self._put(parents[single], codes[single], places - codes[single])

    def _room(self, reach: np.ndarray, holes: np.ndarray) -> int:
        """The first place among some holes, or else the end, from which all of ``reach`` is free."""
        tried = holes[:max(1, min(500, 1_000_000 // len(reach)))]
        wanted = tried[:, None] + reach
        free = ((wanted >= self.end) | (self.check[np.minimum(wanted, self.end - 1)] < 0)).all(axis=1)
        return int(tried[free.argmax()]) if free.any() else self.end

    def _put(self, parents: np.ndarray, codes: np.ndarray, base: np.ndarray | int) -> None:
        places = base + codes
        self.end = max(self.end, int(places.max(initial=0)) + 1)
        if self.end > len(self.check):
            more = self.end
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
        self.base[parents], self.check[places] = base, parents


def _common_turns(a: bytes | None, b: bytes) -> int:
    """Turns that two paths share from the start; -1 if there is no first path."""
    if a is None:
        return -1
    size = min(len(a), len(b)) // TURN_BYTES
    x, y = (np.frombuffer(p, np.uint8, size * TURN_BYTES).reshape(size, TURN_BYTES) for p in (a, b))
    differ = (x != y).any(axis=1)
    return int(differ.argmax()) if differ.any() else size


def _shard_nodes(rows: pa.Table, around: pa.Table) -> pa.Table:
    """The trie nodes of distinct paths that follow each other in order.

    ``around`` has the last path before these and the first one after. Nodes that those share are marked with a key;
    their figures add up over the shards, since each child, and each text's first use, counts in one shard only.
    """
    rows = rows.sort_by("path")
    paths, keys = rows["path"].to_pylist(), rows["key"].to_pylist()
    n_convs, least = rows["n_convs"].to_numpy(), rows["conv_id"].to_numpy()
    turns = np.array([len(p) // TURN_BYTES for p in paths])
    # All turns, those of the first place in their conversations first, so that children mostly have adjacent codes.
    path_of = np.repeat(np.arange(len(paths)), turns)
    place = np.arange(len(path_of)) - np.repeat(np.cumsum(turns) - turns, turns)
    order = np.argsort(place, kind="stable")
    data = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, TURN_BYTES)[order]
    path_of, place = path_of[order], place[order]
    codes = pa.Array.from_buffers(pa.binary(TURN_BYTES), len(data), [None, pa.py_buffer(data.tobytes())])
    codes = codes.dictionary_encode().indices.to_numpy().astype(np.int64)
    text_bytes = np.ascontiguousarray(data[:, 16:]).view(">u4").ravel().astype(np.int64)

    before, after = around["before"][0].as_py(), around["after"][0].as_py()
    old, ahead = _common_turns(before, paths[0]), _common_turns(after, paths[-1])
    trie = DoubleArray(2 * len(codes))
    at = np.zeros(len(paths), np.int64)  # how far each path has been followed
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([n_convs.sum()]), np.array([least.min()]),
               np.zeros(1, np.int64), np.zeros(1, np.int64))]
    for depth in range(1, int(turns.max()) + 1):
        here = slice(*np.searchsorted(place, [depth - 1, depth]))
        of, code = path_of[here], codes[here]
        first = np.concatenate([[True], (at[of][1:] != at[of][:-1]) | (code[1:] != code[:-1])])
        trie.add_children(at[of][first], code[first])
        at[of] = trie.follow(at[of], code)
        begin = np.flatnonzero(first)
        levels.append((at[of][first], np.full(len(begin), depth), np.add.reduceat(n_convs[of], begin),
                       np.minimum.reduceat(least[of], begin), text_bytes[here][first], of[first]))
    slot, depth, n, conv_id, size, path = (np.concatenate(c) for c in zip(*levels))
    index = np.full(trie.end, -1, np.int64)
    index[slot] = np.arange(len(slot))
    parent = index[trie.check[slot]]
    new, shared_keys = np.ones(len(slot), bool), np.full(len(slot), None, object)
    for which, known, is_old in ((0, old, True), (len(paths) - 1, ahead, False)):
        own_codes = codes[(path_of == which) & (place < known)]
        running, node = hashlib.sha256(), np.zeros(1, np.int64)
        for d in range(known + 1):
            if d:
                node = trie.follow(node, own_codes[d - 1:d])
                running.update(paths[which][(d - 1) * TURN_BYTES:d * TURN_BYTES])
            shared_keys[index[node]] = running.digest()
            new[index[node]] &= not is_old
    shared = shared_keys.astype(bool)

    children = np.bincount(parent[1:][new[1:]], minlength=len(slot))
    leaves = (np.bincount(parent[1:], minlength=len(slot)) == 0).astype(np.int64)
    if after is not None and ahead == turns[-1]:
        leaves[index[at[-1]]] = 0  # its children are in the next shard
    saved_bytes = (n - new) * size
    for deep in range(int(depth[-1]), 0, -1):
        own = slice(*np.searchsorted(depth, [deep, deep + 1]))
        np.add.at(leaves, parent[own], leaves[own])
        np.add.at(saved_bytes, parent[own], saved_bytes[own])

    ends = [keys[p] if turns[p] == d else None for p, d in zip(path.tolist(), depth.tolist())]
    no_parent = depth == 0
    parent_shared = shared[parent] & ~no_parent
    return pa.table({
        "shard": pa.array(np.full(len(slot), rows["shard"][0].as_py()), pa.int32()), "node": np.arange(len(slot)),
        "parent": pa.array(parent, mask=no_parent), "depth": depth, "conv_id": conv_id, "n_convs": n,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved_bytes, "ends_key": pa.array(ends, pa.binary()),
        "shared_key": pa.array(shared_keys.tolist(), pa.binary()),
        "parent_conv_id": pa.array(conv_id[parent], mask=no_parent | parent_shared), "parent_shared": parent_shared})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
                shard_turns: int = SHARD_TURNS) -> Trie:
    """Find every distinct beginning of conversations, given as a row per turn, with what they have in common.

    ``nodes`` has a row for each distinct sequence of first turns (role and text), the empty one included:
    ``conv_id`` (least integer id of the conversations that begin so; with ``depth`` it identifies the node),
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on),
    ``saved_tokens`` (bytes of text that need no second reading where each node below is read once; itself included)
    and ``ends_key`` (null where no conversation ends). ``conversations`` has each ``conv_id`` with its ``ends_key``.

    Equal conversations first collapse into one path of turn digests. Paths are dealt to shards in order, so that each
    holds neighbours, however many begin alike. A shard packs its paths into a double array and walks it; what
    neighbouring shards both have, at most two branches of each, is added up over all shards.

    A null turn number comes first; turns of one number follow each other by role and digest. A null role or text is
    empty. Rows without an id are left out. ``conversations`` may name ids that have no turns; they end at the root.
    Repeated rows are repeated turns. No conversations give no nodes. The digests of a conversation must fit in a task.
    """
    role, text = (F.coalesce(turns[f"`{c}`"].cast("string"), F.lit("")) for c in (role_column, text_column))
    size = F.octet_length(text)
    digest = F.concat(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
                                         .cast("binary"), 256), 1, 32), F.lpad(F.hex(size), 8, "0"))
    rows = turns.select(F.col(f"`{id_column}`").cast("long").alias("conv_id"),
                        F.struct(turns[f"`{turn_column}`"].alias("turn"), role.alias("role"), digest.alias("digest")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(f"`{id_column}`").cast("long").alias("conv_id"),
                                                     F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    path = F.unhex(F.array_join(F.transform(F.array_sort(F.collect_list("said")), lambda t: t["digest"]), ""))
    convs = saved(rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))
                  .withColumn("key", F.unhex(F.sha2("path", 256))), "conversation-paths")
    distinct = saved(convs.groupBy("key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                              F.first("path").alias("path")), "distinct-paths")
    n_turns = (distinct.agg(F.sum(F.length("path"))).first()[0] or 0) // TURN_BYTES
    shards = saved(distinct.repartitionByRange(n_turns // shard_turns + 1, "path")
                   .withColumn("shard", F.spark_partition_id()), "path-shards")
    in_order = Window.orderBy("shard")  # one row for each shard
    around = shards.groupBy("shard").agg(F.min("path").alias("least"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("least").over(in_order).alias("after"))
    nodes = saved(shards.groupBy("shard").cogroup(around.groupBy("shard")).applyInArrow(_shard_nodes, _NODE), "trie-nodes")
    return Trie(_whole_nodes(nodes), convs.select("conv_id", F.col("key").alias("ends_key")))


def _whole_nodes(nodes: DataFrame) -> DataFrame:
    """Add up the nodes that several shards have, and tell their children the parent's id."""
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_key"]
    parts = nodes.where("shared_key is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = saved(parts.groupBy("shared_key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums, F.max("ends_key").alias("ends_key"),
        F.min_by(F.struct("shard", "parent"), "shard").alias("place")), "shared-nodes")
    parents = parts.join(whole.select("shared_key", F.col("conv_id").alias("of_parent")), "shared_key").select(
        "shard", F.col("node").alias("parent"), "of_parent")
    apart = nodes.where("shared_key is null")
    below = apart.where("parent_shared").drop("parent_conv_id").select("shard", "parent", *[c for c in columns if c != "parent_conv_id"])
    below = below.unionByName(whole.select("place.shard", "place.parent", *[c for c in columns if c != "parent_conv_id"]))
    below = below.join(parents, ["shard", "parent"], "left").withColumnRenamed("of_parent", "parent_conv_id")
    return apart.where("not parent_shared").select(columns).unionAll(below.select(columns))
