"""Merge conversations that begin alike into one tree of turns.

A conversation is a byte string: the fixed-width, big-endian ids of its turns.
Sorted strings are cut into slices, and each task puts its slice into an adaptive
radix tree.  Nodes that only one slice can hold are final.  Nodes on the path to
the first or last string of a slice may go on in the next one; these few are
added up in a second, small tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrade.llm.staging import staged

#: Bytes of a turn's id: a hash of its role and text.
WIDTH = 16
#: Conversation ids whose list is made in one piece.
_ID_BLOCK = 10_000


class Node:
    """A node of an adaptive radix tree.

    ``skip`` holds the bytes that all keys below share (path compression), and
    ``row`` the key that ends here, if any.  Up to 16 children are found by a
    search over their bytes, up to 48 by a table of places, more by their byte itself.
    """

    __slots__ = ("skip", "row", "index", "below")

    def __init__(self, skip: bytes = b"", row: int | None = None):
        self.skip, self.row = skip, row
        self.index: bytearray | None = bytearray()
        self.below: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.index is None:
            return self.below[byte]
        if len(self.index) == 256:
            place = self.index[byte]
            return self.below[place - 1] if place else None
        place = self.index.find(byte)
        return self.below[place] if place >= 0 else None

    def attach(self, byte: int, node: Node) -> None:
        """Add a child under a new byte, in a larger layout if this one is full."""
        if self.index is not None and len(self.below) == 48:
            direct: list[Node | None] = [None] * 256
            for key, place in enumerate(self.index):
                if place:
                    direct[key] = self.below[place - 1]
            self.index, self.below = None, direct
        elif self.index is not None and len(self.index) == len(self.below) == 16:
            places = bytearray(256)
            for place, key in enumerate(self.index):
                places[key] = place + 1
            self.index = places
        if self.index is None:
            self.below[byte] = node
            return
        self.below.append(node)
        if len(self.index) == 256:
            self.index[byte] = len(self.below)
        else:
            self.index.append(byte)

    def insert(self, key: bytes, row: int) -> None:
        node, at = self, 0
        while True:
            if not key.startswith(node.skip, at):
                same = next(i for i, byte in enumerate(node.skip) if key[at + i:at + i + 1] != bytes([byte]))
                lower = Node(node.skip[same + 1:], node.row)
                lower.index, lower.below = node.index, node.below
                branch, node.skip, node.row, node.index, node.below = node.skip[same], node.skip[:same], None, bytearray(), []
                node.attach(branch, lower)
            at += len(node.skip)
            if at == len(key):
                node.row = row
                return
            below = node.child(key[at])
            if below is None:
                node.attach(key[at], Node(key[at + 1:], row))
                return
            node, at = below, at + 1


def radix_tree(keys: list[bytes]) -> Node:
    """The tree of distinct ``keys``, each with its place in the list."""
    root = Node(keys[0], 0)
    for row, key in enumerate(keys[1:], 1):
        root.insert(key, row)
    return root


#: ``path`` names a node that may go on in another slice, ``parent_path`` the parent of any node if it is such a one.
NODES = ("path binary, parent_path binary, depth int, text_length long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_NODE_TYPES = pa.schema([
    ("path", pa.binary()), ("parent_path", pa.binary()), ("depth", pa.int32()), ("text_length", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])


def turn_nodes(slice_: list[dict]) -> list[dict]:
    """The nodes of a sorted slice at whole turns, children before parents.

    Each row of the slice has ``key, lengths, n, first`` and ``ends``.  For an open
    node, children, leaves and savings count only what hangs on final children.
    """
    keys, last = [row["key"] for row in slice_], len(slice_) - 1
    order, stack = [], [(radix_tree(keys), -1, None)]
    while stack:
        node, begin, parent = stack.pop()
        end = begin + 1 + len(node.skip)
        # members, their smallest id, first and last row, top nodes so far, and their leaves and savings
        total = [0, None, last + 1, -1, [], 0, 0]
        order.append((node, begin, end, total, parent))
        stack += [(below, end, total) for below in node.below if below is not None]
    nodes = []
    for node, begin, end, total, parent in reversed(order):
        if node.row is not None:
            row = slice_[node.row]
            _add(total, [row["n"], row["first"], node.row, node.row, [], 0, 0])
        n, first, low, high, tops, leaves, saved = total
        for depth in range(end // WIDTH, begin // WIDTH, -1):
            open_ = low == 0 or high == last
            ends = slice_[node.row]["ends"] if node.row is not None and depth * WIDTH == end else None
            length = slice_[low]["lengths"][depth - 1] if depth else 0
            path = hashlib.md5(keys[low][:depth * WIDTH]).digest() if open_ else None
            for top in tops:
                top["parent_path"], top["parent_conv_id"] = path, None if open_ else first
            if not open_:
                leaves, saved = leaves or 1, saved + (n - 1) * length
            top = {"path": path, "depth": depth, "text_length": length, "conv_id": first, "n_convs": n,
                   "n_children": sum(top["path"] is None for top in tops), "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": ends}
            nodes.append(top)
            tops = [top]
            if open_:
                leaves = saved = 0
        if parent is not None:
            _add(parent, [n, first, low, high, tops, leaves, saved])
    return nodes


def _add(total: list, part: list) -> None:
    total[0] += part[0]
    total[1] = part[1] if total[1] is None else min(total[1], part[1])
    total[2], total[3] = min(total[2], part[2]), max(total[3], part[3])
    total[4] += part[4]
    total[5] += part[5]
    total[6] += part[6]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pylist(turn_nodes(batch.to_pylist()), _NODE_TYPES)


def _join_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the open nodes of all slices: add each one's totals to its parent's, deepest first."""
    nodes = {node["path"]: node for batch in batches for node in batch.to_pylist()}
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["text_length"]
        if node["depth"]:
            parent = nodes[node["parent_path"]]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    if nodes:
        yield pa.RecordBatch.from_pylist(list(nodes.values()), _NODE_TYPES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each whole conversation from sorted pieces of their list; only one piece is held."""
    path, hashed, n, first = None, None, 0, 0

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"first": [first], "n": [n], "ends": [hashed.hexdigest()]})

    for batch in batches:
        for piece in batch.to_pylist():
            if piece["path"] != path:
                if hashed:
                    yield found()
                path, hashed, n, first = piece["path"], hashlib.sha256(), 0, piece["first"]
            hashed.update((("," if n else "") + piece["ids"]).encode())
            n += piece["n"]
    if hashed:
        yield found()


def turn_lists(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` of each conversation: its rows as ``role, text``, by turn (null first), then role and text.

    A null role or text is empty.  Repeated rows all count; rows without a ``conv_id`` are left out.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *filled))).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """All distinct beginnings of conversations, as the nodes of one tree.

    ``conversations`` has one row for each ``conv_id`` with its ``turns``, an array of
    ``role, text``, as from :func:`turn_lists`.  A node at ``depth`` d stands for the first d
    turns of its members; the root has none.  Each has the smallest member
    (``conv_id``) and its parent's, the number of members, children and leaves below
    it, ``saved_tokens`` (code points that its subtree stores once instead of once per
    member), and a digest of the members that end there.  A conversation is held
    whole by one task; equal ones are merged first, however many they are.
    """
    def id_of(turn: Column) -> Column:
        return F.md5(F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]).cast("binary"))

    keys = staged(conversations.select("conv_id", F.unhex(F.array_join(F.transform("turns", id_of), "")).alias("key"),
                                       F.transform("turns", lambda t: F.length(t["text"]).cast("long")).alias("lengths")), "turn-ids")
    members = keys.groupBy(F.md5("key").alias("path"), F.expr(f"conv_id div {_ID_BLOCK}").alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    endings = (members.select("path", "block", F.element_at("ids", 1).alias("first"), F.size("ids").alias("n"), F.array_join("ids", ",").alias("ids"))
               .repartition("path").sortWithinPartitions("path", "block").mapInArrow(_digests, "first long, n long, ends string"))
    distinct = staged(endings.join(keys, F.col("first") == F.col("conv_id")).select("key", "lengths", "n", "first", "ends"), "conversations")
    nodes = staged(distinct.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(_slices, NODES), "tree-slices")
    open_ = (nodes.where("path is not null").groupBy("path", "parent_path", "depth", "text_length")
             .agg(F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
                  *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256")))
    joined = staged(open_.select(*nodes.columns).repartition(1).mapInArrow(_join_open, NODES), "tree-seams")
    parents = joined.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("open_parent"))
    final = (nodes.where("path is null").join(parents, "parent_path", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent")).select(*nodes.columns).unionByName(joined))
    return final.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
