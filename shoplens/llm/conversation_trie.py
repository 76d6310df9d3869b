"""A trie of conversations: what they have in common from their first turn on.

Every distinct sequence of first turns is a node. Nodes are found by peeling.
Starting at the greatest depth, the conversations that end there are merged with
the nodes that survived from below; each node then loses its last turn and is
grouped again, handing its totals to what is left of it.

A conversation is represented by its path, a short digest for each turn. Distinct
paths are sorted over the cluster, so that a node's conversations are neighbours,
and blocks of neighbours are peeled side by side. Only nodes on a block's first or
last path can go on in the next block. They are handed over as two rows a block and
peeled again, until one block is left, so the number of rounds does not depend on
how long conversations are or how many share a beginning.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.scratch import Scratch

# Bytes of a turn's digest in a path.
STEP = 16
# Rows that the last round peels as one block.
LAST_BLOCK = 20_000
TOTALS = ["first", "convs", "children", "leaves", "saved"]
_MARKS = "array<struct<depth long, " + ", ".join(f"{t} long" for t in TOTALS) + ">>"
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_PEELED = ("node binary, parent binary, " + ", ".join(f"{c} long" for c in _NODE)
           + f", path binary, words array<long>, marks {_MARKS}")
_ARROW = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in _NODE],
     ("path", pa.binary()), ("words", pa.list_(pa.int64())),
     ("marks", pa.list_(pa.struct([(c, pa.int64()) for c in ["depth", *TOTALS]])))])


def _key(path: bytes) -> bytes:
    return hashlib.md5(path).digest()


def _merge(level: dict, path: bytes, words: list[int], totals: list[int]) -> None:
    node = level.get(path)
    if node is None:
        level[path] = [words, *totals]
        return
    node[1] = min(node[1], totals[0])
    for i in range(1, len(totals)):
        node[i + 1] += totals[i]


def peel(rows: list[dict], whole: bool) -> Iterator[dict]:
    """Nodes of a block of sorted paths, deepest first, then what its neighbours may share.

    `words` counts the words of each turn of a path, `marks` holds the totals
    known at some of its depths. With `whole`, no neighbours are left.
    """
    edges = [] if whole else [rows[0], rows[-1]][:len(rows)]
    shared = [[] for _ in edges]
    ended = defaultdict(list)
    for row in rows:
        for mark in row["marks"]:
            ended[mark["depth"]].append((row, mark))
    surviving: dict[bytes, list] = {}
    children: list[tuple[dict, bytes]] = []
    for depth in range(max(ended), -1, -1):
        level, surviving = surviving, {}
        for row, mark in ended[depth]:
            _merge(level, row["path"][:STEP * depth], row["words"], [mark[t] for t in TOTALS])
        edge_of = {path: next((i for i, e in enumerate(edges) if e["path"].startswith(path)), None)
                   for path in level}
        for child, path in children:
            if edge_of.get(path, 0) is None:
                child["parent_conv_id"] = level[path][1]
            else:
                child["parent"] = _key(path)
            yield child
        children = []
        for path, (words, first, convs, below, leaves, saved) in level.items():
            if edge_of[path] is not None:
                shared[edge_of[path]].append(dict(zip(["depth", *TOTALS], (
                    depth, first, convs, below, leaves, saved))))
                continue
            leaves = leaves if below else 1
            saved += (convs - 1) * words[depth - 1] if depth else 0
            node = {"node": _key(path), "conv_id": first, "depth": depth, "n_convs": convs,
                    "n_children": below, "n_leaves": leaves, "saved_tokens": saved}
            if depth:
                children.append((node, path[:-STEP]))
                _merge(surviving, path[:-STEP], words, [first, convs, 1, leaves, saved])
            else:
                yield node
    yield from (child | {"parent": _key(path)} for child, path in children)
    for edge, marks in zip(edges, shared):
        if marks:
            yield {"path": edge["path"], "words": edge["words"], "marks": marks}


def _peel_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pylist(list(peel(batch.to_pylist(), False)), _ARROW)


def _peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [row for batch in batches for row in batch.to_pylist()]
    if rows:
        yield pa.RecordBatch.from_pylist(list(peel(rows, True)), _ARROW)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive in order and may span many batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name == node:
                digest.update(b",%d" % conv)
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(b"%d" % conv)
        yield _checksum_batch(done)
    if node is not None:
        yield _checksum_batch([(node, digest.hexdigest())])


def _checksum_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.binary()),
                                       pa.array([d for _, d in rows], pa.string())],
                                      ["node", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame | None, turn: Column) -> DataFrame:
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")),
                                allowMissingColumns=True)
    listed = (rows.where("conv_id IS NOT NULL").groupBy("conv_id")
                  .agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    return listed.select("conv_id", path.alias("path"), F.unhex(F.md5(path)).alias("node"),
                         F.transform("turns", lambda t: t["words"]).alias("words"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None,
                 order_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the textless root included.

    A node is named by its smallest member (`conv_id`) and its `depth`;
    `parent_conv_id` names its parent, NULL at the root. `n_convs` counts members,
    `n_children` and `n_leaves` the nodes right below and the childless nodes in
    the subtree, and `saved_tokens` the words that need not be read again when each
    node of the subtree is read once. `ends_sha256` is the checksum of the ids, in
    numeric order and comma-joined, of the conversations that end at the node.

    Turns are ordered by `order_col`, NULL first, equal places by content. NULL
    roles and texts count as empty. Repeated rows are turns of their own. Rows
    without a conversation id are left out. `conversations` lists ids that may
    have no turns. Without any conversation there are no nodes, not even a root.
    """
    scratch = Scratch(turns.sparkSession, "trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.struct(F.col(order_col).alias("place"),
                    F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
                     .alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    paths = scratch.store(_paths(turns, conversations, turn))
    end = F.struct(F.size("words").cast("long").alias("depth"), F.col("first"), F.col("convs"),
                   *[F.lit(0).cast("long").alias(t) for t in TOTALS[2:]])
    rows = (paths.groupBy("path").agg(F.first("words").alias("words"),
                                      F.min("conv_id").alias("first"),
                                      F.count(F.lit(1)).alias("convs"))
                 .select("path", "words", F.array(end).alias("marks")))
    rounds = []
    while not rounds or rows.count() > LAST_BLOCK:
        blocks = rows.repartitionByRange("path").sortWithinPartitions("path")
        rounds.append(scratch.store(blocks.mapInArrow(_peel_blocks, _PEELED)))
        rows = rounds[-1].where("path IS NOT NULL").select("path", "words", "marks")
    rounds.append(scratch.store(rows.repartition(1).mapInArrow(_peel_rest, _PEELED)))

    nodes, late = None, None
    for number, found in enumerate(rounds):
        found = found.where("path IS NULL").select("node", "parent", *_NODE)
        nodes = found if nodes is None else nodes.union(found)
        if number:
            late = found if late is None else late.union(found)
    # A parent not yet known is one that blocks shared, hence of a later round.
    above = late.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    ends = (paths.select("node", "conv_id").repartition("node")
                 .sortWithinPartitions("node", "conv_id")
                 .mapInArrow(_checksums, "node binary, ends_sha256 string"))
    named = [F.coalesce("parent_conv_id", "above").alias(c) if c == "parent_conv_id" else c
             for c in _NODE]
    return (nodes.join(above, "parent", "left").join(ends, "node", "left")
                 .select(*named, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
                                  .alias("ends_sha256")))
