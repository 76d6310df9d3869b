"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

The filter holds each frequent word and word pair once per level of its count
on a logarithmic scale. A count is read back by probing level after level until
one is missing. It is broadcast to the workers, which score every text against
it.

An n-gram is frequent when it makes up more than one in `FREQUENT` of the
training tokens, so at most `FREQUENT` words and as many pairs qualify, however
large the corpus: the filter and the table of frequent words have a fixed
greatest size. The exact counts of all words and pairs stay in a table that
grows with the corpus, split into segments by hash. Texts are scored in
stretches of about a million tokens: each asks the segments once for every
different n-gram that the filter does not hold. N-grams and counts travel as
packed arrays, a few bytes each, instead of as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shoplens.llm.scratch import Scratch, short_lived_shuffles, small_batches
from shoplens.llm.text import WordHashes, mix, pack, slices, unpack
from shoplens.session import materialize

FREQUENT = 1 << 22
# Steps of the count scale: each level is a factor of the square root of two.
STEPS_PER_DOUBLING = 2
BITS_PER_ENTRY = 12
PROBES = 6
# N-grams looked up in the filter at a time, and about as many as are added up at a
# time: they bound the working arrays.
LOOKUPS = 1 << 16
RANGE = 1 << 18
# Share of probability given to the second word alone.
BACKOFF = 0.4
# Tokens of a stretch of texts, whose n-grams are counted and looked up together.
STRETCH_TOKENS = 1_000_000
# Training text per segment of the count table.
SEGMENT_BYTES = 32 << 20

END = np.uint64(0x27D4EB2F165667C5)
PAIR = np.uint64(0x9E3779B97F4A7C15)


class CountFilter:
    """A Bloom filter of (n-gram, level of its count); levels start at count `least`."""

    def __init__(self, entries: int, least: float):
        size = 1 << max(10, int(np.ceil(np.log2(max(1, entries) * BITS_PER_ENTRY))))
        self.bits = np.zeros(size // 8, np.uint8)
        self.mask = np.uint64(size - 1)
        self.least = least

    def _byte_and_bit(self, hashes: np.ndarray, level: int, probe: int
                      ) -> tuple[np.ndarray, np.ndarray]:
        first = mix(hashes + np.uint64(level * int(PAIR) % (1 << 64)))
        place = (first + np.uint64(probe) * ((first >> np.uint64(32)) | np.uint64(1))) & self.mask
        return ((place >> np.uint64(3)).astype(np.int64),
                np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def add(self, hashes: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, int(levels.max(initial=0)) + 1):
            for probe in range(PROBES):
                byte, bit = self._byte_and_bit(hashes[levels >= level], level, probe)
                np.bitwise_or.at(self.bits, byte, bit)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Each n-gram's count to within a level, 0 when it is not in the filter."""
        found = np.zeros(len(hashes))
        for start in range(0, len(hashes), LOOKUPS):
            part = slice(start, start + LOOKUPS)
            found[part] = self._counts(hashes[part])
        return found

    def _counts(self, hashes: np.ndarray) -> np.ndarray:
        """Levels are probed upwards until one has an unset bit."""
        found, left, level = np.zeros(len(hashes), np.int64), np.arange(len(hashes)), 0
        while len(left):
            level += 1
            for probe in range(PROBES):
                byte, bit = self._byte_and_bit(hashes[left], level, probe)
                left = left[self.bits[byte] & bit != 0]
            found[left] = level
        return np.where(found > 0, self.least * 2 ** ((found - 0.5) / STEPS_PER_DOUBLING), 0.0)


def count_levels(counts: np.ndarray, least: float) -> np.ndarray:
    return 1 + np.floor(STEPS_PER_DOUBLING * np.log2(counts / least) + 1e-9).astype(np.int64)


@dataclass
class LanguageModel:
    """Frequent words with exact counts, the filter, the training totals and the number of
    segments of the count table."""

    words: np.ndarray
    word_counts: np.ndarray
    filter: CountFilter
    tokens: int
    distinct: int
    segments: int

    def exact_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for all others."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.word_counts[place], 0)


def token_stream(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes (A to Z lower-cased) of all texts, each followed by an end token, and sizes."""
    # Text by text, as words take several times the room of their hashes.
    parts = [hashes.flat([t.lower().split()])[0] for t in texts]
    counts = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.insert(np.concatenate(parts), np.cumsum(counts), END), counts + 1


def pairs(tokens: np.ndarray, end: int | np.uint64 = END) -> tuple[np.ndarray, np.ndarray]:
    """Each token's predecessor; a text's first token follows an end token."""
    return np.concatenate((np.array([end], tokens.dtype), tokens[:-1])), tokens


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first + PAIR) + second


def _stretches(batches: Iterator[pa.RecordBatch]
               ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, tokens, tokens per text) of many texts at a time, from batches of (id, text)."""
    hashes, waiting, size = WordHashes(), [], 0

    def joined() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, tokens, sizes = zip(*waiting)
        return pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate(sizes)

    for batch in batches:
        for start, texts in slices(batch.column(1)):
            waiting.append((batch.column(0).slice(start, len(texts)),
                            *token_stream(texts, hashes)))
            size += len(waiting[-1][1])
            if size >= STRETCH_TOKENS:
                whole, waiting, size = joined(), [], 0
                yield whole
                del whole
    if waiting:
        yield joined()


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each different value of a sorted array begins."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))


def add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All different n-grams, sorted, and their summed counts, from parts with sorted n-grams.

    Works through one range of n-grams after another, so that only a range is
    copied and sorted at a time.
    """
    longest = max((ngrams for ngrams, _ in parts), key=len)
    cuts = longest[::max(1, RANGE // len(parts))][1:]
    ends = [[0, *np.searchsorted(ngrams, cuts), len(ngrams)] for ngrams, _ in parts]
    found = []
    for k in range(len(cuts) + 1):
        ngrams, counts = (np.concatenate([part[side][end[k]:end[k + 1]]
                                          for part, end in zip(parts, ends)]) for side in (0, 1))
        if len(ngrams):
            order = np.argsort(ngrams, kind="stable")
            ngrams = ngrams[order]
            starts = _starts(ngrams)
            found.append((ngrams[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)))
    ngrams, sums = zip(*found)
    return np.concatenate(ngrams), np.concatenate(sums)


def _by_segment(ngrams: np.ndarray, segments: int) -> Iterator[tuple[int, slice]]:
    """Where each segment's part of sorted n-grams lies, for the segments that have one."""
    segment = (ngrams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    ends = np.searchsorted(segment, np.arange(segments + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(ends)):
        yield int(k), slice(ends[k], ends[k + 1])


def _counted(docs: DataFrame, text_col: str, segments: int) -> DataFrame:
    """(segment, pair, ngrams, counts, total, different): counts of all words and word pairs.

    One row per segment and kind, with its n-grams sorted.
    """
    columns = "segment int, pair boolean, ngrams binary, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _stretches(batches):
            for pair in (False, True):
                values, counts = np.unique(pair_hash(*pairs(tokens)) if pair else tokens,
                                           return_counts=True)
                rows = [(k, pair, pack(values[part]), pack(counts[part].astype(np.uint32)))
                        for k, part in _by_segment(values, segments)]
                yield _batch(rows, [pa.int32(), pa.bool_(), pa.binary(), pa.binary()],
                             ["segment", "pair", "ngrams", "counts"])

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        ngrams, sums = add_counts([(unpack(n.as_py(), np.uint64), unpack(c.as_py(), np.uint32))
                                   for n, c in zip(rows["ngrams"], rows["counts"])])
        row = (*(k.as_py() for k in key), pack(ngrams), pack(sums), int(sums.sum()), len(sums))
        return pa.Table.from_batches([_batch(
            [row], [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.int64(), pa.int64()],
            ["segment", "pair", "ngrams", "counts", "total", "different"])])

    return (docs.select(F.lit(0).alias("id"), text_col).mapInArrow(count, columns)
                .groupBy("segment", "pair")
                .applyInArrow(merge, f"{columns}, total long, different long"))


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _frequent(counted: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """N-grams with a count of `least` or more, sorted, and their counts."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ngrams, counts in zip(batch.column(0), batch.column(1)):
                counts = unpack(counts.as_py(), np.int64)
                often = counts >= least
                ngrams = unpack(ngrams.as_py(), np.uint64)[often]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ngrams.view(np.int64)), pa.array(counts[often])], ["ngram", "n"])

    found = counted.select("ngrams", "counts").mapInArrow(pick, "ngram long, n long").toArrow()
    ngrams = found["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], found["n"].to_numpy()[order]


def train(docs: DataFrame, text_col: str = "text", frequent: int = FREQUENT
          ) -> tuple[LanguageModel, DataFrame]:
    """(model, table of exact counts) learned from every row of `docs`."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    segments = max(2 * spark.sparkContext.defaultParallelism, size // SEGMENT_BYTES)
    with short_lived_shuffles(spark), small_batches(spark):
        counted = Scratch(spark, "ngram-counts").store(_counted(docs, text_col, segments))
    totals = counted.where("NOT pair").agg(F.sum("total"), F.sum("different")).first()
    tokens, distinct = (n or 0 for n in totals)
    words, counts = _frequent(counted.where("NOT pair"), tokens / frequent)
    both, both_counts = _frequent(counted.where("pair"), tokens / frequent)
    least = max(1.0, tokens / frequent)
    levels = count_levels(counts, least), count_levels(both_counts, least)
    held = CountFilter(int(levels[0].sum() + levels[1].sum()), least)
    held.add(words, levels[0])
    held.add(both, levels[1])
    return LanguageModel(words, counts, held, tokens, distinct, segments), counted


class Stretch:
    """The different words and pairs of a stretch of texts, and what the model holds of them."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, model: LanguageModel):
        """`tokens` are places in `words`."""
        self.words, self.tokens, self.model = words, tokens, model
        self.counts = model.exact_counts(words)
        self.frequent = self.counts > 0
        first, second = pairs(tokens.astype(np.int64), int(np.flatnonzero(words == END)[0]))
        self.follows = first * len(words) + second
        del first, second
        both = np.sort(self.follows)
        both = both[_starts(both)]
        self.first, self.second = np.divmod(both, len(words))
        self.pairs = pair_hash(words, np.uint64(0))[self.first] + words[self.second]
        held = np.flatnonzero(self.frequent[self.first] & self.frequent[self.second])
        self.together = np.zeros(len(both))
        self.together[held] = model.filter.counts(self.pairs[held])

    def unheld(self, pair: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words or pairs that the model does not hold, and these, sorted."""
        ngrams, held = (self.pairs, self.together > 0) if pair else (self.words, self.frequent)
        places = np.flatnonzero(~held)
        places = places[np.argsort(ngrams[places], kind="stable")]
        return places, ngrams[places]

    def scores(self, word_counts: np.ndarray, pair_counts: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: whether it is known, its base score and its score.

        Takes the exact counts of what `unheld` names.
        """
        place = np.unique(self.follows, return_inverse=True)[1]
        total = self.model.tokens + self.model.distinct + 1
        counts, together = self.counts.copy(), np.zeros(len(self.pairs))
        counts[self.unheld(False)[0]] = word_counts
        together[self.unheld(True)[0]] = pair_counts
        about = np.where(self.frequent, self.model.filter.counts(self.words), counts)
        alone = BACKOFF * (about[self.second] + 1) / total
        follows = np.where(
            self.together > 0,
            (1 - BACKOFF) * np.minimum(1.0, self.together / np.maximum(about[self.first], 1.0)),
            # Relative to the second word's exact count, as the pair's own count is exact.
            alone * (1 - BACKOFF) / BACKOFF * total * together
            / np.maximum(counts[self.first], 1) / (counts[self.second] + 1.0))
        return ((counts > 0)[self.tokens], np.log10((counts + 1) / total)[self.tokens],
                np.log10(follows + alone)[place])


def _encoded(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(stretch, ids, sizes, words, tokens): texts as places in their stretch's list of words."""
    columns = (StructType().add("stretch", "long").add("ids", ArrayType(docs.schema[id_col].dataType))
               .add("sizes", "binary").add("words", "binary").add("tokens", "binary"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for ids, tokens, sizes in _stretches(batches):
            words, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            # Frequent words first: small numbers, which pack well.
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            packed = [pa.array([pack(v)], pa.binary())
                      for v in (sizes.astype(np.int64), words[order], rank[place])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()),
                                                              ids), *packed], columns.names)
            number += 1

    return docs.select(id_col, text_col).mapInArrow(encode, columns)


def _answered(encoded: DataFrame, counted: DataFrame, shared) -> DataFrame:
    """(stretch, segment, pair, counts): exact counts of all n-grams that the model does not hold."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, words, tokens in zip(*batch.columns):
                stretch = Stretch(unpack(words.as_py(), np.uint64),
                                  unpack(tokens.as_py(), np.uint32), shared.value)
                for pair in (False, True):
                    ngrams = stretch.unheld(pair)[1]
                    yield _batch([(number.as_py(), k, pair, pack(ngrams[part]))
                                  for k, part in _by_segment(ngrams, shared.value.segments)],
                                 [pa.int64(), pa.int32(), pa.bool_(), pa.binary()],
                                 ["stretch", "segment", "pair", "ngrams"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        ngrams, counts = np.full(1, ~np.uint64(0)), np.zeros(1, np.int64)
        for row in known.to_pylist():
            ngrams = np.append(unpack(row["ngrams"], np.uint64), ngrams)
            counts = np.append(unpack(row["counts"], np.int64), counts)
        found = []
        for value in asked["ngrams"]:
            wanted = unpack(value.as_py(), np.uint64)
            place = np.searchsorted(ngrams, wanted)
            found.append(pack(np.where(ngrams[place] == wanted, counts[place], 0)))
        return asked.drop_columns("ngrams").append_column("counts", pa.array(found, pa.binary()))

    key = ["segment", "pair"]
    asked = encoded.select("stretch", "words", "tokens").mapInArrow(
        ask, "stretch long, segment int, pair boolean, ngrams binary")
    return (asked.groupBy(*key).cogroup(counted.select(*key, "ngrams", "counts").groupBy(*key))
                 .applyInArrow(answer, "stretch long, segment int, pair boolean, counts binary"))


def score(docs: DataFrame, model: LanguageModel, counted: DataFrame, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score), one row per row of `docs`.

    `score` is the log10 probability of the text under the smoothed pair model,
    `base_score` under exact single-word counts with one added to each. A NULL
    text is empty and scores its end token. Repeated rows stay; other columns
    are not read; an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    with small_batches(spark):
        encoded = materialize(_encoded(docs, id_col, text_col))
    with short_lived_shuffles(spark), small_batches(spark):
        answers = Scratch(spark, "ngram-answers").store(_answered(encoded, counted, shared))
    columns = (StructType().add(id_col, docs.schema[id_col].dataType)
               .add("n_tokens", "long").add("n_known", "long").add("train_tokens", "long")
               .add("base_score", "double").add("score", "double"))

    def scored(texts: pa.Table, found: pa.Table) -> pa.Table:
        row, exact = texts.slice(0, 1), {False: [], True: []}
        for part in sorted(found.to_pylist(), key=lambda r: r["segment"]):
            exact[part["pair"]].append(unpack(part["counts"], np.int64))
        sizes, words, tokens = (unpack(row[c][0].as_py(), t) for c, t in (
            ("sizes", np.int64), ("words", np.uint64), ("tokens", np.uint32)))
        known, base, chance = Stretch(words, tokens, shared.value).scores(
            *(np.concatenate([np.empty(0, np.int64), *exact[pair]]) for pair in (False, True)))
        document = np.repeat(np.arange(len(sizes)), sizes)
        known, base, chance = (np.bincount(document, v, len(sizes)) for v in (known, base, chance))
        return pa.table([row["ids"].combine_chunks().flatten(), pa.array(sizes),
                         pa.array(known.astype(np.int64)),
                         pa.array(np.full(len(sizes), shared.value.tokens)), pa.array(base),
                         pa.array(chance)], columns.names)

    return (encoded.groupBy("stretch").cogroup(answers.groupBy("stretch"))
                   .applyInArrow(scored, columns))
