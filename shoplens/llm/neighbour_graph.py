"""Approximate nearest neighbours by largest inner product, on pruned search graphs.

Different vectors are spread over shards of bounded size. Each shard gets a
directed graph: greedy searches propose each vector's neighbours, and relaxed
pruning drops a neighbour that lies much closer to a kept one, which leaves
short and long edges. Queries travel in blocks to every shard, walk its graph
with a beam, and the shards' best are merged by exact scores.

Inner products become distances through one more dimension that gives all
vectors of a shard the same length. A shard only takes vectors of like length,
so that a few very long ones cannot blur the differences among the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

SHARD_ROWS = 8_192
QUERY_BLOCK = 512
DEGREE = 28
BUILD_BEAM = 56
SEARCH_BEAM = 112
# How much closer to a kept neighbour another must lie to be dropped.
RELAXED = 1.2
ENTRIES = 16
BUILD_BATCH = 512


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray,
                width: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """(ids, distances) of the `width` nearest points found for each query, nearest first.

    All queries advance together: each expands its `step` nearest unexpanded
    candidates and keeps the best `width` seen. Missing ones are -1 at infinity.
    """
    count = len(queries)
    rows = np.arange(count)[:, None]
    norms = (points ** 2).sum(1)
    ids = np.full((count, width), -1, np.int64)
    far = np.full((count, width), np.inf, np.float32)
    done = np.zeros((count, width), bool)
    start = entries[:width]
    ids[:, :len(start)] = start
    far[:, :len(start)] = norms[start] - 2 * queries @ points[start].T
    seen = np.zeros((count, len(points)), bool)
    seen[:, start] = True
    active = np.arange(count)
    while len(active):
        open_far = np.where(done[active], np.inf, far[active])
        pick = np.argpartition(open_far, min(step, width - 1), axis=1)[:, :step]
        usable = np.isfinite(np.take_along_axis(open_far, pick, 1))
        going = usable.any(1)
        active, pick, usable = active[going], pick[going], usable[going]
        if not len(active):
            break
        here = active[:, None]
        done[here, pick] |= usable
        near = edges[np.where(usable, ids[here, pick], 0)]
        near = np.where(usable[:, :, None], near, -1).reshape(len(active), -1)
        near = np.where((near >= 0) & ~seen[here, near], near, -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        which, place = np.nonzero(near >= 0)
        fresh = near[which, place]
        seen[active[which], fresh] = True
        new = np.full(near.shape, np.inf, np.float32)
        new[which, place] = norms[fresh] - 2 * np.einsum(
            "ij,ij->i", queries[active[which]], points[fresh])
        all_far = np.hstack([far[active], new])
        best = np.argpartition(all_far, width - 1, axis=1)[:, :width]
        ids[active] = np.take_along_axis(np.hstack([ids[active], near]), best, 1)
        far[active] = np.take_along_axis(all_far, best, 1)
        done[active] = np.take_along_axis(
            np.hstack([done[active], np.zeros(near.shape, bool)]), best, 1)
    order = np.argsort(far, axis=1)
    return np.where(np.isfinite(far[rows, order]), ids[rows, order], -1), far[rows, order]


def robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int,
                 relaxed: float) -> np.ndarray:
    """Up to `degree` diverse neighbours for each of `own`, from rows of candidate ids (-1: none)."""
    candidates = np.sort(np.where(candidates == own[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    vectors = points[candidates]
    to_own = ((vectors - points[own][:, None, :]) ** 2).sum(2)
    to_own = np.where(candidates >= 0, to_own, np.inf)
    squares = (vectors ** 2).sum(2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    kept = np.full((len(own), degree), -1, np.int64)
    rows = np.arange(len(own))
    left = to_own.copy()
    for k in range(degree):
        nearest = left.argmin(1)
        alive = np.isfinite(left[rows, nearest])
        if not alive.any():
            break
        kept[alive, k] = candidates[rows, nearest][alive]
        left[rows, nearest] = np.inf
        left[relaxed ** 2 * between[rows, nearest] <= to_own] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 0, degree: int = DEGREE, beam: int = BUILD_BEAM
                ) -> tuple[np.ndarray, np.ndarray]:
    """(edges, entries): neighbour ids of every point (-1: none), and where searches start."""
    rng = np.random.default_rng(seed)
    count = len(points)
    middle = ((points - points.mean(0)) ** 2).sum(1).argmin()
    entries = np.unique(np.append(rng.choice(count, min(ENTRIES, count), replace=False), middle))
    edges = np.full((count, degree), -1, np.int64)
    if count > 1:
        start = rng.integers(0, count, (count, min(degree, count - 1, 16)))
        edges[:, :start.shape[1]] = np.where(start == np.arange(count)[:, None], -1, start)
    for relaxed in (1.0, RELAXED):
        order = rng.permutation(count)
        for first in range(0, count, BUILD_BATCH):
            own = order[first:first + BUILD_BATCH]
            near, _ = beam_search(points, edges, entries, points[own], beam)
            edges[own] = robust_prune(points, own, np.hstack([near, edges[own]]), degree, relaxed)
            # Neighbours learn of the new edges; full ones are pruned again.
            source, target = np.repeat(own, degree), edges[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            heads, begin, sizes = np.unique(target, return_index=True, return_counts=True)
            for low in range(0, len(heads), BUILD_BATCH):
                part = slice(low, low + BUILD_BATCH)
                width = min(int(sizes[part].max()), 2 * degree)
                at = begin[part, None] + np.arange(width)
                added = np.where(np.arange(width) < sizes[part, None],
                                 source[np.minimum(at, len(source) - 1)], -1)
                edges[heads[part]] = robust_prune(
                    points, heads[part], np.hstack([edges[heads[part]], added]), degree, relaxed)
    return edges, entries


def level(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one: distances among them order as inner products with a query."""
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled ** 2).sum(1)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0))
    return (np.hstack([scaled, rest[:, None]]) / np.sqrt(squares.max())).astype(np.float32)


def length_band(vector: str) -> Column:
    """The binary order of magnitude of a non-zero vector's length."""
    largest = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x / largest, F.lit(2)))
    return F.round(F.log2(largest) + F.log2(squares) / 2).cast("int")


def sharded(points: DataFrame, shard_rows: int) -> DataFrame:
    """`points` with their shard: as many shards for each band of lengths as its rows need.

    Doubles have about two thousand orders of magnitude, which bounds the bands.
    """
    banded = points.withColumn("band", length_band("vector"))
    bands = (banded.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
                   .withColumn("first", F.expr("sum(shards) OVER (ORDER BY band) - shards")))
    return (banded.join(F.broadcast(bands), "band")
                  .withColumn("shard", F.expr("cast(first + pmod(key, shards) AS int)"))
                  .drop("band", "shards", "first"))


def valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with finite, non-zero vectors of the table's usual length, as doubles."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    valid = (rows.select(F.col(id_col).alias("id"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
                 .where(F.col("id").isNotNull() & F.forall("vector", finite)
                        & F.exists("vector", lambda x: x != 0)))
    usual = valid.agg(F.mode(F.size("vector"), True).alias("n"))
    return valid.join(F.broadcast(usual), F.size("vector") == F.col("n")).select("id", "vector")


def nearest(rows: DataFrame, query_filter: str, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, id, score): the `k` nearest other rows found for each query row.

    `query_filter` is an SQL condition on the column `id` that picks the
    queries; every row is a candidate. The score is the inner product in double
    precision; ties go to the smaller id. Rows whose id or vector is NULL, or
    whose vector is zero, of an unusual length, or has a NULL or non-finite
    component, take no part. Rows with equal ids count once. Other columns are
    not read.
    """
    # Equal vectors form one point: a query can only ever use the k + 1
    # smallest ids among them.
    valid = materialize(valid_vectors(rows, id_col, vector_col).dropDuplicates(["id"])
                        .withColumn("key", F.xxhash64("vector")))
    ranked = valid.select("id", "key", F.expr(
        "row_number() OVER (PARTITION BY key, pmod(xxhash64(id), 64) ORDER BY id)").alias("r"))
    members = (ranked.where(F.col("r") <= k + 1).groupBy("key")
                     .agg(F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids")))
    points = materialize(valid.groupBy("key").agg(F.min_by("vector", "id").alias("vector"))
                              .join(members, "key"))

    def index(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
        edges, entries = build_graph(level(vectors))
        return pd.DataFrame({
            "shard": part["shard"].iloc[:1], "size": [len(vectors)],
            "vectors": [vectors.tobytes()], "edges": [edges.astype(np.int32).tobytes()],
            "entries": [entries.astype(np.int32).tobytes()],
            "members": [part["ids"].map(list).tolist()]})

    id_type = valid.schema["id"].dataType.simpleString()
    graphs = materialize(
        sharded(points, shard_rows).groupBy("shard").applyInPandas(
            index, "shard int, size int, vectors binary, edges binary, entries binary, "
                   f"members array<array<{id_type}>>"))
    shards = max(1, graphs.count())

    queries = valid.where(query_filter).select("id", "vector")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    grouped = (queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
                      .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
                      .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                size = row["size"].as_py()
                vectors = np.frombuffer(row["vectors"].as_py()).reshape(size, -1)
                edges = np.frombuffer(row["edges"].as_py(), np.int32).reshape(size, -1)
                entries = np.frombuffer(row["entries"].as_py(), np.int32)
                asked = row["queries"].values
                names = asked.field("id").to_pylist()
                wanted = np.array(asked.field("vector").to_pylist(), np.float64)
                points = level(vectors)
                aimed = wanted / np.abs(wanted).max(1, keepdims=True)
                aimed /= np.sqrt((aimed ** 2).sum(1, keepdims=True))
                flat = np.hstack([aimed, np.zeros((len(aimed), 1))]).astype(np.float32)
                found, _ = beam_search(points, edges, entries, flat, min(SEARCH_BEAM, size))
                members = row["members"].as_py()
                out = []
                for query, vector, ids in zip(names, wanted, found[:, :2 * k + 2]):
                    ids = ids[ids >= 0]
                    scores = (vectors[ids] * vector).sum(1)
                    near = sorted((-s, m) for s, p in zip(scores.tolist(), ids.tolist())
                                  for m in members[p] if m != query)[:k]
                    out += [(query, m, -s) for s, m in near]
                ids_type = asked.field("id").type
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[0] for o in out], ids_type), pa.array([o[1] for o in out], ids_type),
                     pa.array([o[2] for o in out], pa.float64())], ["query_id", "id", "score"])

    hits = (grouped.join(graphs, "shard").repartition("shard", "block")
                   .mapInArrow(search, f"query_id {id_type}, id {id_type}, score double"))
    best = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)")
    return (hits.withColumn("rank", best).where(F.col("rank") <= k)
                .select("query_id", "rank", F.col("id").alias(id_col), "score"))
