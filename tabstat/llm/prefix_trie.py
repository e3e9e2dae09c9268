"""A trie of conversations: which turns they share from the start, and what that saves.

A node is a sequence of first turns that some conversation has.  The trie is a
burst trie.  Conversations wait in containers under its heads; a container with
too many of them is burst by their next turn into smaller ones, skipping the
turns that all share.  The remaining containers are dealt out over the cluster,
sorted, and swept into nodes one after the other.  The heads are few, because
each stands for a fixed share of all conversations, so the driver adds them up.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A container holds at most so many distinct conversations, or this share of all.
CONTAINER, SHARE = 1_000, 1 / 10_000
_ROWS = 10_000  # rows of an Arrow batch that is sent back
_EMPTY = hashlib.sha256().hexdigest()


def _least(a, b):
    """The smaller id; NULL is the smallest."""
    return None if a is None or b is None else min(a, b)


def _paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Per conversation: ``id``, its turns' ``keys`` and text lengths ``chars``, and a digest ``path`` of the keys.

    A key is 16 bytes of the SHA-256 of role and text, so no text is gathered.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    key = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), key.alias("key"), F.length(text).alias("chars"))
    if conversations is not None:
        none = {f.name: F.lit(None).cast(f.dataType) for f in rows.schema.fields[1:]}
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("id")).withColumns(none))
    sequence = F.sort_array(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("turn", "key", "chars"))))
    found = rows.groupBy("id").agg(sequence.alias("sequence")).select("id", F.col("sequence.key").alias("keys"), F.col("sequence.chars").alias("chars"))
    return found.withColumn("path", F.unhex(F.sha2(F.array_join(F.transform("keys", F.hex), ""), 256)))


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ids sorted by path: for each path the first id, their number, and the SHA-256 of all."""
    path, first, n, digest, out = None, None, 0, None, []

    def flush():
        rows = [pa.array(c) for c in zip(*out)]
        out.clear()
        return pa.RecordBatch.from_arrays([rows[0].cast(pa.binary()), rows[1].cast(kind), rows[2], rows[3]], ["path", "first", "n", "ends"])

    for batch in batches:
        kind = batch.schema.field("id").type
        for p, i in zip(batch.column("path").to_pylist(), batch.column("id").to_pylist()):
            if p != path:
                if n:
                    out.append((path, first, n, digest.hexdigest()))
                    if len(out) == _ROWS:
                        yield flush()
                path, first, n, digest = p, i, 0, hashlib.sha256()
            digest.update((b"," if n else b"") + str("" if i is None else i).encode())
            n += 1
    if n:
        out.append((path, first, n, digest.hexdigest()))
        yield flush()


@dataclass
class _Node:
    depth: int
    chars: int = 0
    first: object = None
    n: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = _EMPTY
    children: list = field(default_factory=list)
    n_children: int = 0

    def add(self, first, n: int, leaves: int = 0, saved: int = 0, children: int = 0) -> None:
        """Count what lies below, or conversations that end here."""
        self.first = _least(self.first, first) if self.n else first
        self.n, self.leaves, self.saved, self.n_children = self.n + n, self.leaves + leaves, self.saved + saved, self.n_children + children

    def close(self) -> None:
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.chars

    def row(self, parent) -> tuple:
        return self.first, self.depth, parent, self.n, self.n_children, self.leaves, self.saved, self.ends


_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _schema(kind: str) -> str:
    return f"conv_id {kind}, depth long, parent_conv_id {kind}, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn containers, whose paths come in order, into nodes.

    The open nodes are those of the last path.  A node closes when a path leaves
    it; its children, known by then, are sent with its id, and it waits for its
    own parent.  ``head`` is set for a container's top node only.
    """
    out: list[tuple] = []
    open_nodes: list[_Node] = []
    container, last, top = None, [], 0

    def close(depth: int) -> None:
        while open_nodes and open_nodes[-1].depth > depth:
            node = open_nodes.pop()
            node.close()
            out.extend((*child.row(node.first), None) for child in node.children)
            node.children = []
            if open_nodes:
                open_nodes[-1].add(node.first, node.n, node.leaves, node.saved, 1)
                open_nodes[-1].children.append(node)
            else:
                out.append((*node.row(None), container[0]))

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        types = [kind, pa.int64(), kind, *[pa.int64()] * 4, pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [*_COLUMNS, "head"])

    for batch in batches:
        kind = batch.schema.field("first").type
        for head, key, top, keys, chars, first, n, ends in zip(*[batch.column(c).to_pylist() for c in ("head", "next", "top", "keys", "chars", "first", "n", "ends")]):
            shared = 0
            if (head, key) == container:
                shared = top
                while shared < min(len(last), len(keys)) and last[shared] == keys[shared]:
                    shared += 1
                close(shared)
            else:
                close(-1)
                container = head, key
                open_nodes.append(_Node(top, chars[top - 1] if top else 0))
                shared = top
            for depth in range(shared + 1, len(keys) + 1):
                open_nodes.append(_Node(depth, chars[depth - 1]))
            open_nodes[-1].add(first, n)
            open_nodes[-1].ends = ends
            last = keys
            while len(out) >= _ROWS:
                yield flush(out[:_ROWS])
                del out[:_ROWS]
    close(-1)
    if out:
        yield flush(out)


def _burst(paths: DataFrame, limit: int) -> tuple[DataFrame, list[_Node], list[int]]:
    """Deal paths into containers of at most ``limit``.

    Returns the paths with their container (``head`` and ``next`` turn, NULL where
    the path ends at the head) and the depth ``top`` of its top node; the heads;
    and each head's parent among them.
    """
    heads: list[_Node] = []
    parents: list[int] = []
    paths = paths.withColumns({"head": F.lit(-1).cast("long"), "next": F.lit(b""), "top": F.lit(0)})
    for turn in itertools.count(1):
        low, high = F.col("low.keys"), F.col("high")
        shared = F.array_position(F.zip_with(low, high, lambda a, b: a.eqNullSafe(b)), False).cast("int") - 1
        sizes = paths.where("next is not null").groupBy("head", "next", "top").agg(F.count("*").alias("size"), F.min(F.struct("keys", "chars")).alias("low"), F.max("keys").alias("high"))
        large = sizes.where(F.col("size") > limit).withColumn("shared", shared).select("head", "next", "top", "shared", F.slice("low.chars", 1, F.col("shared")).alias("chars")).collect()
        if not large:
            return paths, heads, parents
        found = []
        for box in large:
            parent = box.head
            for depth in range(box.top, box.shared + 1):
                heads.append(_Node(depth, box.chars[depth - 1] if depth else 0))
                parents.append(parent)
                parent = len(heads) - 1
            found.append((box.head, box.next, parent, box.shared))
        burst = paths.sparkSession.createDataFrame(found, "head long, next binary, new long, shared int")
        deeper = F.col("new").isNotNull()
        paths = paths.join(F.broadcast(burst), ["head", "next"], "left").select(
            *[c for c in paths.columns if c not in ("head", "next", "top")],
            F.coalesce("new", "head").alias("head"),
            F.when(deeper, F.get("keys", F.col("shared"))).otherwise(F.col("next")).alias("next"),
            F.when(deeper, F.col("shared") + 1).otherwise(F.col("top")).alias("top"),
        )
        if turn % 5 == 0:
            paths = paths.checkpoint()


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    container: int = CONTAINER,
) -> DataFrame:
    """One row for each node of the conversations' trie, the root included.

    ``conv_id`` and ``depth`` name a node: its smallest member, and how many turns
    its members share.  ``parent_conv_id`` is NULL for the root.  ``n_convs`` counts
    members, ``n_children`` children, ``n_leaves`` childless nodes below or here.
    ``saved_tokens`` is what sharing saves: for each node below or here, the
    characters of its last text times its members but one.  ``ends_sha256`` is of
    the ids, joined by commas, of the members that have no more turns.

    Turns are ordered by ``turn_col``, NULL first, equal ones by content; repeated
    rows are turns of their own.  NULL roles and texts count as empty.  Rows with a
    NULL id form one conversation, whose id counts as the smallest and is written
    as nothing.  ``conversations`` adds ids that may have no turns.  Other columns
    are left out, and an empty table gives an empty result.  A conversation's keys,
    24 bytes a turn, must fit into one row.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    paths = _paths(turns, conversations, id_col, turn_col, role_col, text_col).checkpoint()
    members = paths.select("path", "id").repartition("path").sortWithinPartitions("path", "id")
    members = members.mapInArrow(_digest_members, f"path binary, first {kind}, n long, ends string")
    distinct = paths.groupBy("path").agg(F.first(F.struct("keys", "chars")).alias("turns")).join(members, "path")
    distinct = distinct.select("turns.keys", "turns.chars", "first", "n", "ends").checkpoint()

    boxes, heads, parents = _burst(distinct, max(container, int(distinct.count() * SHARE)))
    inside = boxes.where("next is not null").repartition("head", "next").sortWithinPartitions("head", "next", "keys")
    nodes = inside.mapInArrow(_sweep, f"{_schema(kind)}, head long")
    if not heads:
        return nodes.drop("head").withColumnRenamed("conv_id", id_col)

    nodes = nodes.checkpoint()
    tops = nodes.where("head is not null").groupBy("head").agg(F.min(F.struct("conv_id")).alias("first"), *[F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")], F.count("*").alias("children"))
    for t in tops.collect():
        heads[t.head].add(t.first.conv_id, t.n_convs, t.n_leaves, t.saved_tokens, t.children)
    for e in boxes.where("next is null").select("head", "first", "n", "ends").collect():
        heads[e.head].add(e["first"], e.n)
        heads[e.head].ends = e.ends
    for node, parent in zip(reversed(heads), reversed(parents)):
        node.close()
        if parent >= 0:
            heads[parent].add(node.first, node.n, node.leaves, node.saved, 1)
    spark = turns.sparkSession
    upper = spark.createDataFrame([node.row(heads[p].first if p >= 0 else None) for node, p in zip(heads, parents)], _schema(kind))
    above = spark.createDataFrame([(i, node.first) for i, node in enumerate(heads)], f"head long, above {kind}")
    lower = nodes.join(F.broadcast(above), "head", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(_COLUMNS)
    return upper.unionByName(lower).withColumnRenamed("conv_id", id_col)
