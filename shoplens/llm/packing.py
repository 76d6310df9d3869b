"""Best-fit packing of documents into sequences of several permitted lengths.

Lengths are counted in words plus one end mark per document. Documents longer
than the longest sequence are cut at word starts. Pieces are placed longest
first into the open sequence they fill best. When none has room, a new one is
opened in the permitted length that costs least per word it can still be filled
with. At the end every sequence shrinks to the shortest permitted length that
holds it.

Each task packs the documents of its own input split, window by window, so
nothing is shuffled and neighbours in the input stay close together. A window's
sequences follow the mean place of their words in the input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import text_bytes

LENGTHS = (512, 1024, 2048, 4096)
WINDOW_BYTES = 32 << 20
# Bits of a sequence id that count within a stretch of the input.
STRETCH_BITS = 33

# Cost of running a sequence of n words: a fixed part, a linear and a quadratic
# one (attention), in units of one word.
FIXED_COST = 64
QUADRATIC_SPAN = 32_768

WORD = re.compile(rb"[^ \t\n\r\x0b\x0c]+")


def sequence_cost(length: int) -> float:
    return FIXED_COST + length + length * length / QUADRATIC_SPAN


def cut(text: bytes, longest: int) -> list[tuple[int, bytes]]:
    """(length, piece) of a text; the pieces joined give the text, the last one has the end mark."""
    words = len(text.split())
    if words < longest:
        return [(words + 1, text)]
    starts = [m.start() for i, m in enumerate(WORD.finditer(text)) if i and i % longest == 0]
    edges = [0, *starts, len(text)]
    pieces = [text[a:b] for a, b in zip(edges, edges[1:])]
    counts = [longest] * (len(pieces) - 1) + [words - longest * (len(pieces) - 1)]
    if counts[-1] == longest:  # no room for the end mark
        return [*zip(counts, pieces), (1, b"")]
    return [*zip(counts[:-1], pieces), (counts[-1] + 1, pieces[-1])]


def best_fit(sizes: list[int], lengths: tuple[int, ...]) -> list[tuple[int, list[int]]]:
    """(length, indexes of its pieces) of each sequence."""
    lengths = tuple(sorted(lengths))
    rest = sum(sizes)
    room: dict[int, list[int]] = {}  # free words -> sequences
    free = 0  # bit n is set when a sequence has n free words
    sequences: list[list[int]] = []
    used: list[int] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
        else:
            left = min((n for n in lengths if n >= size),
                       key=lambda n: sequence_cost(n) / min(n, rest))
            at = len(sequences)
            sequences.append([])
            used.append(0)
        sequences[at].append(i)
        used[at] += size
        rest -= size
        left -= size
        if left:
            room.setdefault(left, []).append(at)
            free |= 1 << left
    return [(next(n for n in lengths if n >= total), members)
            for total, members in zip(used, sequences)]


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, id_col: str = "doc_id",
         text_col: str = "text", window_bytes: int = WINDOW_BYTES,
         stretch: Column | None = None) -> DataFrame:
    """(sequence_id, length, n_tokens, doc_ids, pieces, texts), one row per packed sequence.

    `pieces` numbers the parts of a cut document from 0; a document's texts
    joined in that order are its whole text. NULL and empty texts take one end
    mark, so every row of `docs` is in the result, repeated rows as often as
    they occur. Other columns are not read. An empty table gives no rows.

    `stretch` numbers the runs of consecutive rows that the input is read in,
    each by one task. They are packed apart, and `sequence_id` rises with them;
    by default a stretch is what one task reads.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    longest = max(lengths)

    def packed(ids: list, texts: list[bytes], arrow_type: pa.DataType, first: int
               ) -> pa.RecordBatch:
        pieces = [(size, i, part, piece) for i, text in enumerate(texts)
                  for part, (size, piece) in enumerate(cut(text, longest))]
        bins = best_fit([p[0] for p in pieces], lengths)
        bins.sort(key=lambda b: sum(pieces[k][0] * pieces[k][1] for k in b[1])
                  / sum(pieces[k][0] for k in b[1]))
        own = [[pieces[k] for k in members] for _, members in bins]
        return pa.RecordBatch.from_arrays(
            [pa.array(range(first, first + len(bins)), pa.int64()),
             pa.array([n for n, _ in bins], pa.int32()),
             pa.array([sum(p[0] for p in b) for b in own], pa.int32()),
             pa.array([[ids[p[1]] for p in b] for b in own], pa.list_(arrow_type)),
             pa.array([[p[2] for p in b] for b in own], pa.list_(pa.int32())),
             pa.array([[p[3].decode() for p in b] for b in own], pa.list_(pa.string()))],
            ["sequence_id", "length", "n_tokens", "doc_ids", "pieces", "texts"])

    def pack_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, arrow_type, current, following = [], [], 0, None, None, 0
        for batch in batches:
            arrow_type = batch.column(0).type
            numbers = batch.column(2).to_numpy()
            changes = (np.flatnonzero(np.diff(numbers)) + 1).tolist()
            edges = sorted({*range(0, batch.num_rows, 1024), *changes, batch.num_rows})
            for start, end in zip(edges, edges[1:]):
                if numbers[start] != current:
                    if ids:
                        yield packed(ids, texts, arrow_type, following)
                        ids, texts, size = [], [], 0
                    current = numbers[start]
                    following = int(current) << STRETCH_BITS
                part = batch.slice(start, end - start)
                ids += part.column(0).to_pylist()
                texts += (new := text_bytes(part.column(1)))
                size += sum(map(len, new))
                if size >= window_bytes:
                    yield (done := packed(ids, texts, arrow_type, following))
                    following += done.num_rows
                    ids, texts, size = [], [], 0
        if ids:
            yield packed(ids, texts, arrow_type, following)

    number = F.spark_partition_id() if stretch is None else stretch
    return (docs.select(F.col(id_col), F.col(text_col), number.cast("long").alias("stretch"))
                .mapInArrow(pack_split, "sequence_id long, length int, n_tokens int, "
                                        f"doc_ids array<{id_type}>, pieces array<int>, "
                                        "texts array<string>"))
