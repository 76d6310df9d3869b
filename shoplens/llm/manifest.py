"""A Merkle manifest of a corpus, to which documents are appended.

Every document is a leaf, identified by the digest of its fields. The leaves of a
source, in id order, form a tree whose nodes join up to 16 children; the sources'
roots form the tree of the corpus. A leaf's witness holds its siblings on each level
up to the root, so that one document can be checked without the others.

Witnesses grow with the tree. A new leaf's witness is attached to the subtree that
is still open and is extended by each sibling completed later. Tasks do this for
aligned blocks of 4096 leaves; the blocks' roots are then appended to the tree above
in the same way. Appending documents touches the last block of each source only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.scratch import Scratch
from shoplens.sources.upsert import path_exists

WIDTH = 16
BLOCK_LEVELS = 3
BLOCK = WIDTH ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = "tree string, pos long, size long, node string"
_WITNESS = [("tree", pa.string()), ("pos", pa.int64()), ("subroot", pa.string()),
            ("root", pa.string()),
            ("path", pa.list_(pa.struct([("place", pa.int32()), ("run", pa.string())])))]
_WITNESS_SQL = ("tree string, pos long, subroot string, root string, "
                "path array<struct<place int, run string>>")
_PROOF = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]


def digest(fields: tuple[str | Column, ...] = FIELDS) -> Column:
    """SHA-256 of a document's fields, each preceded by its length in bytes, NULL as '-'."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def _joined(run: list[bytes]) -> bytes:
    return sha256(b"".join(run)).hexdigest().encode()


def block_levels(size: int) -> int:
    """Levels that a block of a tree with `size` nodes is folded by."""
    levels = 0
    while size > 1 and levels < BLOCK_LEVELS:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def grow(nodes: list[bytes], levels: int) -> tuple[bytes, list[list]]:
    """Root of a block, and per node its (siblings' run, place in it) on each level.

    A witness refers to runs that are still open; siblings completed later extend
    it by joining the same run.
    """
    runs: list[list[bytes]] = [[] for _ in range(levels + 1)]
    attached: list[list[list]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: bytes, below: list[list]) -> None:
        if level < levels:
            for witness in below:
                witness.append((runs[level], len(runs[level])))
            attached[level] += below
        runs[level].append(node)
        if level < levels and len(runs[level]) == WIDTH:
            complete(level)

    def complete(level: int) -> None:
        run, below = runs[level], attached[level]
        runs[level], attached[level] = [], []
        append(level + 1, _joined(run), below)

    witnesses: list[list] = [[] for _ in nodes]
    for node, witness in zip(nodes, witnesses):
        append(0, node, [witness])
    for level in range(levels):
        if runs[level]:
            complete(level)
    return runs[levels][0], witnesses


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of one block after the other; batches may cut blocks."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    return (list(block) for _, block in groupby(rows, lambda r: (r["tree"], r["block"])))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _blocks(batches):
        size = rows[0]["size"]
        root, _ = grow([r["node"].encode() for r in rows], block_levels(size))
        yield pa.RecordBatch.from_pylist([{"tree": rows[0]["tree"], "pos": rows[0]["block"],
                                           "size": -(-size // BLOCK), "node": root.decode()}])


def _extended(rows: list[dict]) -> Iterator[tuple[dict, list[tuple[int, bytes]]]]:
    """Each node of a block with its whole witness; the first row holds the block's own."""
    above, *nodes = rows
    _, witnesses = grow([r["node"].encode() for r in nodes], block_levels(nodes[0]["size"]))
    rest = [(p["place"], p["run"].encode()) for p in above["path"]]
    runs: dict[int, bytes] = {}
    for node, witness in zip(nodes, witnesses):
        own = [(place, runs.get(id(run)) or runs.setdefault(id(run), b"".join(run)))
               for run, place in witness]
        yield node, own + rest


def _pass_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Witnesses of the nodes below, from those of their blocks."""
    for rows in _blocks(batches):
        yield pa.RecordBatch.from_pylist(
            [{"tree": node["tree"], "pos": node["pos"], "subroot": rows[0]["subroot"],
              "root": rows[0]["root"],
              "path": [{"place": place, "run": run.decode()} for place, run in path]}
             for node, path in _extended(rows)], pa.schema(_WITNESS))


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each leaf's siblings as one checksum, and the root that the found document leads to."""
    first = next(batches, None)
    if first is None:
        return
    types = [first.schema.field("id").type] + [pa.string()] * len(_PROOF)
    for rows in _blocks(chain([first], batches)):
        made: list[list] = [[] for _ in range(len(_PROOF) + 1)]
        for leaf, path in _extended(rows):
            node, siblings = (leaf["found"] or leaf["node"]).encode(), sha256()
            for place, run in path:
                left, right = run[:64 * place], run[64 * (place + 1):]
                siblings.update(left + right)
                node = sha256(left + node + right).hexdigest().encode()
            values = (leaf["id"], leaf["node"], rows[0]["subroot"], rows[0]["root"],
                      siblings.hexdigest(), node.decode())
            for column, value in zip(made, values):
                column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(*c) for c in zip(made, types)], ["id", *_PROOF])


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes dealt over tasks by aligned block, in order."""
    return (nodes.withColumn("block", F.expr(f"pos div {BLOCK}")).repartition("tree", "block")
                 .sortWithinPartitions("tree", "block", "pos"))


def _below(nodes: DataFrame, witnesses: DataFrame) -> DataFrame:
    """Nodes in blocks, each block led by its own witness."""
    heads = witnesses.withColumnRenamed("pos", "block").withColumn("pos", F.lit(-1).cast("long"))
    rows = nodes.withColumn("block", F.expr(f"pos div {BLOCK}"))
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("tree", "block")
                .sortWithinPartitions("tree", "block", "pos"))


def _placed(scratch: Scratch, rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with `pos`, their place from 0 within their tree, and `size`, its number of rows.

    Sorted over the cluster; each file then needs only the number of rows before it.
    """
    ranked = scratch.store(rows.repartitionByRange("tree", *order)
                               .sortWithinPartitions("tree", *order)
                               .withColumn("at", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("part", F.shiftright("at", 33))
    before = F.expr("coalesce(sum(n) OVER (PARTITION BY tree ORDER BY part "
                    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    parts = (ranked.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"),
                                                F.min("at").alias("first"))
                   .withColumn("shift", before - F.col("first"))
                   .withColumn("size", F.expr("sum(n) OVER (PARTITION BY tree)")))
    return (ranked.join(parts.drop("n", "first"), ["tree", "part"])
                  .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def append(docs: DataFrame, folder: str, fields: tuple[str, ...] = FIELDS,
           id_col: str = "doc_id", source_col: str = "source") -> None:
    """Add documents to the manifest in `folder`, which is begun if there is none.

    Within a source, documents are ordered by id, NULL first, equal ids by digest; a
    later call's documents come after those of earlier ones. Repeated rows are leaves
    of their own. A NULL source is a source of its own.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "manifest")
    source = F.col(source_col).cast("string")
    leaves = docs.select(F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source))
                          .alias("tree"), F.col(id_col).alias("id"), digest(fields).alias("node"))
    new = _placed(scratch, scratch.store(leaves), ["id", "node"])
    reopened = None
    if path_exists(spark, os.path.join(folder, "leaves")):
        stored = spark.read.parquet(os.path.join(folder, "leaves"))
        held = stored.groupBy("tree").agg((F.max("pos") + 1).alias("held"))
        new = (new.join(held, "tree", "left")
                  .withColumn("pos", F.col("pos") + F.coalesce("held", F.lit(0)))
                  .withColumn("size", F.col("size") + F.coalesce("held", F.lit(0))).drop("held"))
        sizes = new.groupBy("tree").agg(F.max("size").alias("size"))
        reopened = (stored.join(held, "tree").where(f"pos >= held - held % {BLOCK}").drop("held")
                          .join(sizes, "tree"))
    new = scratch.store(new)
    nodes = new if reopened is None else new.unionByName(reopened)
    blocks = scratch.store(_in_blocks(nodes.select("tree", "pos", "size", "node"))
                           .mapInArrow(_fold, _NODE))
    sizes = new.groupBy("tree").agg(F.max("size").alias("leaves"))
    blocks.join(sizes, "tree").write.mode("append").parquet(os.path.join(folder, "blocks"))
    new.drop("size").write.mode("append").parquet(os.path.join(folder, "leaves"))


def _rise(scratch: Scratch, nodes: DataFrame) -> list[DataFrame]:
    """Nodes of each round, from the given ones to one root per tree."""
    rounds = [nodes]
    while not rounds[-1].where("size > 1").isEmpty():
        rounds.append(scratch.store(_in_blocks(rounds[-1].select("tree", "pos", "size", "node"))
                                    .mapInArrow(_fold, _NODE)))
    return rounds


def _descend(scratch: Scratch, rounds: list[DataFrame], witnesses: DataFrame) -> DataFrame:
    """Witnesses of the first round's nodes, from those of the trees' roots."""
    for nodes in reversed(rounds[:-1]):
        witnesses = scratch.store(_below(nodes.select("tree", "pos", "size", "node"), witnesses)
                                  .mapInArrow(_pass_down, _WITNESS_SQL))
    return witnesses


def prove(spark: SparkSession, folder: str, found: DataFrame | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) of every document.

    `found` holds (leaf, found): digests under which documents were met later, by
    their recorded ones. `folded_root` is the root that the found digest and the
    recorded siblings lead to; the document is verified if that is the manifest's
    root. `proof_sha256` is the checksum of all siblings, from the leaf's own run to
    the root's. Manifests of empty tables give no rows.
    """
    scratch = Scratch(spark, "proofs")
    leaves = spark.read.parquet(os.path.join(folder, "leaves"))
    # A block that grew was stored again; sizes follow the largest count of leaves.
    blocks = (spark.read.parquet(os.path.join(folder, "blocks")).groupBy("tree", "pos")
                   .agg(F.max_by("node", "leaves").alias("node"), F.max("leaves").alias("leaves")))
    sizes = blocks.groupBy("tree").agg(F.max("leaves").alias("total"))
    blocks = scratch.store(blocks.drop("leaves").join(sizes, "tree").withColumn(
        "size", F.expr(f"(total + {BLOCK - 1}) div {BLOCK}")))
    rounds = _rise(scratch, blocks)
    tops = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                             F.col("node"))
    tops = scratch.store(_placed(scratch, tops, ["name"]))
    corpus = _rise(scratch, tops)
    no_path = F.array().cast("array<struct<place int, run string>>").alias("path")
    root = corpus[-1].select("tree", "pos", F.lit(None).cast("string").alias("subroot"),
                             F.col("node").alias("root"), no_path)
    above = _descend(scratch, corpus, root).drop("tree", "subroot")
    sources = (tops.join(above, "pos")
                   .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"),
                           F.col("node").alias("subroot"), "root", "path"))
    witnesses = _descend(scratch, rounds, sources)
    rows = leaves.join(sizes.withColumnRenamed("total", "size"), "tree")
    if found is None:
        rows = rows.withColumn("found", F.lit(None).cast("string"))
    else:
        later = found.select(F.col("leaf").alias("node"), "found").distinct()
        rows = rows.join(later, "node", "left")
    kind = leaves.schema["id"].dataType.simpleString()
    proofs = _below(rows, witnesses).mapInArrow(
        _prove, f"id {kind}, " + ", ".join(f"{c} string" for c in _PROOF))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
