"""Removal of long word sequences that occur more than once in the corpus.

Windows are found level by level. First short windows are counted, and only
where one is repeated are they extended to twice their length, until the asked
length is reached or no candidate survives. The first level counts few windows:
of all short windows inside a long one, the one with the smallest hash stands for
it, which is the same one wherever the long window occurs.

Documents are packed into compressed blocks once. Each block sends every hash it
holds once, so that a passage found in most documents arrives as one entry per
block, and gets back one flag for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.scratch import Scratch
from shoplens.llm.text import WordHashes, mix, slices, text_bytes

MIN_WORDS = 35
SHORTEST = 16
BLOCK_BYTES = 8 << 20
# Blocks whose hashes meet in one task, on average.
BLOCKS_PER_BUCKET = 4
# The lowest bit of a sent hash tells that its block holds the window more than once.
TWICE = np.uint64(1)
FLAGS = "block long, level int, bucket int, repeated binary, survivors long"


def lengths(min_words: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths, each half of the next one, rounded up."""
    found = [min_words]
    while found[0] >= max(2, 2 * shortest - 1):
        found.insert(0, (found[0] + 1) // 2)
    return found


def running(join: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """`join` over each run of `size` values, from two halves that may overlap."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = join(values[:-step], values[step:])
        span += step
    return values


def candidates(hashes: np.ndarray, counts: np.ndarray, sizes: list[int],
               flags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the longest windows that passed every level judged so far, and the
    hashes by which the next level judges them, one for each place in the text."""
    longest = sizes[-1]
    room = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    starts = np.flatnonzero(room >= longest)
    seen = np.empty(0, np.uint64)
    for level, size in enumerate(sizes):
        if not len(starts):
            return starts, np.empty(0, np.uint64)
        found = running(lambda a, b: mix(a) + b, hashes, size) & ~TWICE
        if level == 0:
            reach = longest - size + 1
            judged = running(np.minimum, found, reach)[starts]
            chosen = np.zeros(len(found) + reach - 1, np.uint64)
            chosen[starts + reach - 1] = judged
            seen = found[running(np.maximum, chosen, reach) == found]
        else:
            judged = seen = found[starts]
        if level == len(flags):
            break
        starts = starts[flags[level][np.searchsorted(np.unique(seen), judged)]]
    return starts, seen


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in compressed blocks of a few megabytes."""
    block = TaskContext.get().partitionId() << 33
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
    for batch in batches:
        for start, part in slices(batch.column(1), BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                out.write_batch(batch.slice(start, len(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                ["block", "docs"])
            block += 1


class _Block:
    """The documents of one block and their words."""

    def __init__(self, docs: bytes, hashes: WordHashes):
        self.rows = pa.ipc.open_stream(docs).read_all()
        self.words = [text.split() for text in text_bytes(self.rows.column(1))]
        self.hashes, self.counts = hashes.flat(self.words)


def _level_flags(table: pa.Table) -> list[np.ndarray]:
    """Flags of each judged level, in the order of the block's sorted hashes."""
    flags: dict[int, list] = {}
    for row in table.sort_by([("level", "ascending"), ("bucket", "ascending")]).to_pylist():
        flags.setdefault(row["level"], []).append(np.frombuffer(row["repeated"], np.bool_))
    return [np.concatenate(parts) for _, parts in sorted(flags.items())]


def _send(name: int, block: _Block, sizes: list[int], flags: list[np.ndarray],
          bits: int) -> pa.Table:
    """The block's hashes of the next level, sorted and cut by their leading bits."""
    _, seen = candidates(block.hashes, block.counts, sizes, flags)
    keys, places = np.unique(seen, return_counts=True)
    buckets, first = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    parts = np.split(keys | (places > 1), first[1:]) if len(keys) else []
    return pa.table({"bucket": pa.array(buckets.astype(np.int32)),
                     "block": pa.array([name] * len(parts), pa.int64()),
                     "level": pa.array([len(flags)] * len(parts), pa.int32()),
                     "keys": pa.array([p.tobytes() for p in parts], pa.binary())})


def _judge(table: pa.Table) -> pa.Table:
    """For each hash of one bucket, whether it stands at two places or more."""
    parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    sent = np.concatenate(parts)
    _, key, blocks = np.unique(sent & ~TWICE, return_inverse=True, return_counts=True)
    places = np.bincount(key, weights=sent & TWICE) + blocks
    flags = np.split(places[key] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"block": table["block"], "level": table["level"], "bucket": table["bucket"],
                     "repeated": pa.array([f.tobytes() for f in flags], pa.binary()),
                     "survivors": pa.array([int(f.sum()) for f in flags], pa.int64())})


def _without_repeats(block: _Block, sizes: list[int], flags: list[np.ndarray]) -> pa.Table:
    """Each document's kept words, and how many it had and lost."""
    starts, _ = candidates(block.hashes, block.counts, sizes, flags)
    edges = np.zeros(len(block.hashes) + 1, np.int32)
    edges[starts] += 1
    edges[starts + sizes[-1]] -= 1
    kept = np.cumsum(edges[:-1]) == 0
    ends = np.cumsum(block.counts)
    texts, removed = [], []
    for words, end in zip(block.words, ends):
        keep = kept[end - len(words): end]
        texts.append(b" ".join(words if keep.all() else compress(words, keep)))
        removed.append(len(words) - int(keep.sum()))
    return pa.table({"id": block.rows.column(0), "text": pa.array(texts, pa.binary()).cast("string"),
                     "n_words": pa.array(block.counts), "n_removed": pa.array(removed, pa.int64())})


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                 text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(id, text, n_words, n_removed), one row per row of `docs`.

    `text` holds the words outside every window of `min_words` words that also
    starts somewhere else, in the same document or another, joined by single
    spaces. All copies of a passage go, so repeated rows of `min_words` words or
    more end up empty. NULL and blank texts have no words and come back as empty
    texts; rows without an id are treated like any other. Empty tables give no rows.
    """
    sizes = lengths(min_words, shortest)
    scratch = Scratch(docs.sparkSession, "repeats")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = scratch.store(rows.mapInArrow(_pack, "block long, docs binary"))
    bits = max(1, (blocks.count() // BLOCKS_PER_BUCKET).bit_length())
    hashes = WordHashes()

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from _send(name, _Block(packed.as_py(), hashes), sizes, [],
                                 bits).to_batches()

    def further(left: pa.Table, right: pa.Table) -> pa.Table:
        return _send(left["block"][0].as_py(), _Block(left["docs"][0].as_py(), hashes), sizes,
                     _level_flags(right), bits)

    def last(left: pa.Table, right: pa.Table) -> pa.Table:
        return _without_repeats(_Block(left["docs"][0].as_py(), hashes), sizes,
                                _level_flags(right))

    sent = "bucket int, block long, level int, keys binary"
    keys, flags = blocks.mapInArrow(first, sent), None
    for _ in sizes:
        if flags is not None:
            keys = _with_flags(blocks, flags).applyInArrow(further, sent)
        judged = scratch.store(keys.groupBy("bucket").applyInArrow(_judge, FLAGS))
        flags = judged if flags is None else flags.union(judged)
        if judged.where("survivors > 0").isEmpty():
            break
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType),
                           T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return _with_flags(blocks, flags).applyInArrow(last, schema).toDF(
        id_col, text_col, "n_words", "n_removed")


def _with_flags(blocks: DataFrame, flags: DataFrame):
    return blocks.groupBy("block").cogroup(flags.groupBy("block"))
