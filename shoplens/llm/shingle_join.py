"""Similarity join of documents on word shingles, by partition-enumeration signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Sets are grouped in bands of nearly equal size, where the threshold
allows at most k shingles to differ. Each band cuts the space of shingles into
more than k parts by hash, so two similar sets agree completely on at least one
part: the hash of a set's content in a part is a signature, and similar sets
share one. Sets also take part in the next higher band, to meet partners there.

No link is lost: signatures propose pairs, an exact comparison decides. Groups
of many near copies are not expanded into all pairs. Members are first compared
with representatives of each signature; only pairs that are still in different
components are compared afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected
from shoplens.llm.scratch import Scratch, short_lived_shuffles
from shoplens.llm.text import WordHashes, mix, slices, windows
from shoplens.session import materialize

SKETCH_WORDS = 16
# Signatures are matched slice by slice, as their shuffle is the largest of all: only
# one slice of it lies on disk at a time.
SIGNATURE_SLICES = 4
# Bits of the map that tells which texts may be wanted, in rows of 4 KB.
WANTED_BITS = 1 << 27
MAP_ROW_BITS = 1 << 15
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Bands:
    """Size bands for a threshold in percent: most differing shingles, parts and spare parts.

    Bands are added as larger sets come, always up to the one after the largest set's.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.upper, self.parts, self.spare = (np.zeros(1, np.int64) for _ in range(3))

    def _extend(self, largest: int) -> None:
        percent, upper, parts, spares = self.percent, *(
            column.tolist() for column in (self.upper, self.parts, self.spare))
        while len(upper) < 2 or upper[-2] < largest:
            low = upper[-1] + 1
            high = max(low, low * 100 // percent)
            differ = 2 * high * (100 - percent) // (100 + percent)
            spare = 0
            if differ:
                # Parts that hold nothing of a set say nothing; allow for those expected.
                empty = (differ + 1) * math.exp(-max(1, low * percent // 100) / (differ + 1))
                spare = 1 if differ < 8 else 1 + math.ceil(empty + 4 * math.sqrt(empty))
            upper.append(high)
            parts.append(differ + 1 + spare)
            spares.append(spare)
        self.upper, self.parts, self.spare = map(np.array, (upper, parts, spares))

    def of(self, sizes: np.ndarray) -> np.ndarray:
        largest = int(sizes.max(initial=0))
        if len(self.upper) < 2 or self.upper[-2] < largest:
            self._extend(largest)
        return np.searchsorted(self.upper, sizes)


def shingle_sets(texts: list[bytes], hashes: WordHashes, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text (A to Z lower-cased).

    A text with fewer words than a shingle has one, its whole word sequence.
    """
    flat, counts = hashes.flat([t.lower().split() for t in texts])
    runs = windows(flat, size)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= size:
            sets.append(np.unique(runs[start:start + n - size + 1]))
        elif n:
            sets.append(windows(flat[start:start + n], n) ^ np.uint64(n))
        else:
            sets.append(np.empty(0, np.uint64))
        start += n
    return sets


def flattened(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All sets' shingles in a row, and the set that each belongs to."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return flat, np.repeat(np.arange(len(sets)), sizes)


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets."""
    flat, owner = flattened(sets)
    keys = np.fromiter(map(len, sets), np.uint64, len(sets))
    np.add.at(keys, owner, mix(flat))
    return keys.view(np.int64)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """1024 parity bits per set: two sketches differ in no more bits than the sets in shingles."""
    flat, owner = flattened(sets)
    width = 64 * SKETCH_WORDS
    bits = (mix(flat ^ GOLDEN) % np.uint64(width)).astype(np.int64)
    odd = np.bincount(owner * width + bits, minlength=len(sets) * width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), SKETCH_WORDS)


def signatures(sets: list[np.ndarray], keys: np.ndarray, bands: Bands
               ) -> tuple[np.ndarray, np.ndarray]:
    """(signature, key) pairs of the sets, each in its own and the next band."""
    flat, owner = flattened(sets)
    if not len(flat):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = np.bincount(owner, minlength=len(sets))
    found, nodes = [], []
    for step in (0, 1):
        band = bands.of(sizes) + step
        parts = np.where(sizes > 0, bands.parts[band], 0)
        first = np.cumsum(parts) - parts
        seed = mix(band.astype(np.uint64) * GOLDEN)
        spread = mix(flat ^ seed[owner])
        part = ((spread >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
        cell = first[owner] + part.astype(np.int64)
        total = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(total, cell, spread * GOLDEN)
        empty = np.bincount(cell, minlength=len(total)) == 0
        of = np.repeat(np.arange(len(sets)), parts)
        # Sets with more empty parts than spare ones offer the empty parts as
        # well; two such sets may agree on nothing else.
        many = np.bincount(of[empty], minlength=len(sets)) > bands.spare[band]
        kept = ~empty | many[of]
        place = (np.arange(len(total)) - first[of]).astype(np.uint64)
        value = mix(total ^ mix(place + seed[of]))
        found.append(value[kept])
        nodes.append(keys[of[kept]])
    return np.concatenate(found).view(np.int64), np.concatenate(nodes)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a and b| >= percent * |a or b| for sorted distinct arrays."""
    both = len(a) + len(b)
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((merged[1:] == merged[:-1]).sum())
    return 100 * shared >= percent * (both - shared)


def _signature_lists(sets: list[np.ndarray], keys: np.ndarray, seen: set, bands: Bands
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets in a row, and how many each has; sets seen before have none."""
    fresh = []
    for i, key in enumerate(keys.tolist()):
        if key not in seen:
            seen.add(key)
            fresh.append(i)
    found, owner = signatures([sets[i] for i in fresh], np.array(fresh, np.int64), bands)
    return (found[np.argsort(owner, kind="stable")],
            np.bincount(owner, minlength=len(sets)).astype(np.int64))


def _profiles(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """(id, text_key, n_shingles, node, signatures, sketch) of every row.

    `node` is NULL for empty sets. Of copies within one input split the first has signatures.
    """
    def profile(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, bands, seen = WordHashes(), Bands(percent), set()
        for column in columns:
            sizes, nodes, bits = [], [], [np.empty((0, SKETCH_WORDS), np.int64)]
            found, counts = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
            for _, texts in slices(column):
                sets = shingle_sets(texts, hashes, size)
                keys = set_keys(sets)
                sizes += map(len, sets)
                nodes += [k if len(s) else None for k, s in zip(keys.tolist(), sets)]
                bits.append(sketches(sets))
                signed, number = _signature_lists(sets, keys, seen, bands)
                found.append(signed)
                counts.append(number)
            ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found))),
                 *[pa.array(column) for column in np.concatenate(bits).T]],
                ["n_shingles", "node", "signatures", *[f"s{i}" for i in range(SKETCH_WORDS)]])

    fields = ", ".join(f"s{i} long" for i in range(SKETCH_WORDS))
    udf = F.arrow_udf(profile, f"n_shingles long, node long, signatures array<long>, {fields}")
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .select("id", F.xxhash64("text").alias("text_key"), udf("text").alias("p"))
                .select("id", "text_key", "p.*"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """A necessary condition for two profiled sets to be similar, from sizes and sketches."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}")))
                  for i in range(SKETCH_WORDS)), F.lit(0))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * differ <= (100 - percent) * (n + m)))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) whose texts are similar; `texts` holds (node, text), one row per node."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last = WordHashes(), (None, None)
        for batch in batches:
            left = batch.column("left").cast(pa.large_binary())
            right = batch.column("right").cast(pa.large_binary())
            kept = []
            for i, node in enumerate(batch.column("b").to_pylist()):
                if last[0] != node:
                    last = node, shingle_sets([right[i].as_py()], hashes, size)[0]
                own = shingle_sets([left[i].as_py()], hashes, size)[0]
                kept.append(similar(own, last[1], percent))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
                 .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long"))


def _wanted(keys: DataFrame, *key: str) -> Column:
    """A condition that holds for all rows whose `key` columns are in `keys`, and few others.

    A bitmap of fixed size marks the keys' hashes, so that a later join need not
    shuffle the texts of all documents. It only ever lets too many rows pass.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(WANTED_BITS))
    marked = (keys.select(place.alias("p"))
                  .groupBy(F.expr(f"p div {MAP_ROW_BITS}").cast("int").alias("row"))
                  .agg(F.bitmap_construct_agg(F.col("p") % MAP_ROW_BITS).alias("bits")).collect())
    bitmap = {r["row"]: np.frombuffer(bytes(r["bits"]), np.uint8) for r in marked}
    whole = np.zeros((WANTED_BITS // MAP_ROW_BITS, MAP_ROW_BITS // 8), np.uint8)
    for row, bits in bitmap.items():
        whole[row] = bits
    shared = keys.sparkSession.sparkContext.broadcast(whole.ravel())

    def marked_in(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            at = column.to_numpy(zero_copy_only=False)
            yield pa.array(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return F.arrow_udf(marked_in, "boolean")(place)


def _shared(signed: DataFrame, part: int) -> DataFrame:
    """(signature, node, least) of one slice of the signatures that several sets have."""
    # One shuffle by signature serves both the grouping and the join.
    rows = (signed.select(F.explode("signatures").alias("signature"), "node")
                  .where(F.pmod("signature", F.lit(SIGNATURE_SLICES)) == part)
                  .repartition("signature"))
    shared = (rows.groupBy("signature").agg(F.min("node").alias("least"),
                                            F.max("node").alias("most")).where("least < most"))
    return rows.join(shared.select("signature", "least").hint("shuffle_hash"), "signature")


def _unsettled(members: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Profiled members of the signatures that sets of different components share."""
    placed = (members.select("signature", "node").join(sets, "node").join(roots, "node", "left")
                     .withColumn("root", F.coalesce("root", "node")))
    split = (placed.groupBy("signature").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
                   .where("lo < hi").select("signature"))
    return placed.join(split, "signature", "left_semi")


def linked_profiles(docs: DataFrame, id_col: str, text_col: str, shingle_words: int,
                    percent: int) -> tuple[DataFrame, DataFrame]:
    """(profiles of all rows, (node, root) of linked sets)."""
    scratch = Scratch(docs.sparkSession, "shingle-join")
    signing = Scratch(docs.sparkSession, "shingle-signatures")
    signed = signing.store(_profiles(docs, id_col, text_col, shingle_words, percent))
    profiles = materialize(signed.drop("signatures"))
    members = reduce(DataFrame.union, [scratch.store(_shared(signed, part))
                                       for part in range(SIGNATURE_SLICES)])
    signing.drop()
    sketched = ["node", "n_shingles", *[f"s{i}" for i in range(SKETCH_WORDS)]]
    sets = scratch.store(profiles.where("node IS NOT NULL").dropDuplicates(["node"])
                                 .join(members.select("node").distinct(), "node", "left_semi")
                                 .select(*sketched, "text_key"))
    text = F.col(text_col)
    keyed = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    texts = scratch.store(keyed.where(_wanted(sets, "text_key"))
                              .join(sets.select("node", "text_key"), "text_key")
                              .dropDuplicates(["text_key"]).select("node", "text"))
    x, y = sets.alias("x"), sets.alias("y")

    def verified(pairs: DataFrame) -> DataFrame:
        return materialize(_verified(pairs, texts, shingle_words, percent))

    # First, every member against its signature's least node: one comparison
    # for most copies, as a group's signatures tend to have the same least node.
    pairs = (members.where("node != least").select(F.col("node").alias("a"),
                                                   F.col("least").alias("b")).distinct()
                    .join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
                    .where(_may_link("x", "y", percent)).select("a", "b"))
    links = verified(pairs)
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))

    # Then against a member drawn anew for each signature, which joins groups
    # whose members are not all similar to one of them.
    left = scratch.store(_unsettled(members, sets, roots))
    drawn = (left.groupBy("signature")
                 .agg(F.min_by(F.struct("root", *sketched), F.xxhash64("signature", "node"))
                       .alias("y")).select("signature", "y.*"))
    pairs = (left.alias("x").join(drawn.alias("y"), "signature")
                 .where((F.col("x.root") != F.col("y.root")) & _may_link("x", "y", percent))
                 .select(F.greatest("x.node", "y.node").alias("a"),
                         F.least("x.node", "y.node").alias("b")).distinct())
    links = links.union(verified(pairs))
    roots = connected(links)

    # Last, all remaining pairs of different components that share a signature.
    left = scratch.store(_unsettled(left, sets, roots))
    pairs = (left.alias("x").join(left.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                  & (F.col("x.root") < F.col("y.root"))
                                  & _may_link("x", "y", percent))
                 .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    more = verified(pairs)
    if not more.isEmpty():
        roots = connected(links.union(more))
    scratch.drop()
    return profiles, roots


def _precedence() -> Column:
    """Orders the profiled rows of a component: by id, those without one last."""
    return F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")


def _rooted(profiles: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, first): the row that comes first in each node's component."""
    nodes = (profiles.where("node IS NOT NULL").groupBy("node")
                     .agg(F.min(_precedence()).alias("own"))
                     .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = nodes.groupBy("root").agg(F.min("own").alias("first"))
    return nodes.join(first, "root").select("node", "first")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id), one row per row of `docs`.

    `component_id` is the smallest id reachable through links between texts of
    at least `percent` similarity. NULL, empty and blank texts have no shingles
    and link with nothing. Repeated rows stay, in one component. A row without
    an id joins its component under the others' smallest id. Other columns
    are not read; an empty table gives no rows.
    """
    with short_lived_shuffles(docs.sparkSession):
        profiles, roots = linked_profiles(docs, id_col, text_col, shingle_words, percent)
    return (profiles.join(_rooted(profiles, roots), "node", "left")
                    .select(F.col("id").alias(id_col), "n_shingles",
                            F.coalesce("first.id", "id").alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each component: the one with the smallest id.

    Repeated rows count once, and rows without an id stay only where no other
    row of their component does. Documents without words link with nothing;
    they all stay, apart from repeated rows with an id.
    """
    with short_lived_shuffles(docs.sparkSession):
        profiles, roots = linked_profiles(docs, id_col, text_col, shingle_words, percent)
        # Rows to drop, and rows to keep once; none of those without both id and words.
        listed = materialize(
            profiles.where("node IS NOT NULL OR id IS NOT NULL")
                    .join(_rooted(profiles, roots), "node", "left").groupBy("id", "text_key")
                    .agg(F.coalesce(F.max(_precedence() != F.col("first")), F.lit(False))
                          .alias("dropped"), F.count(F.lit(1)).alias("copies"))
                    .where("dropped OR copies > 1"))
        repeated = listed.where("NOT dropped")
        some_repeated = not repeated.isEmpty()
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                           F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
        # Only rows that may be listed are shuffled for the joins.
        rows = rows.withColumn("asked", _wanted(listed, "id", "text_key"))
    asked = rows.where("asked").alias("x")
    same = (F.col("x.id").eqNullSafe(F.col("y.id"))) & (F.col("x.text_key") == F.col("y.text_key"))
    kept = rows.where("NOT asked").select("row").union(
        asked.join(listed.alias("y"), same, "left_anti").select("row"))
    if some_repeated:
        kept = kept.union(asked.join(repeated.alias("y"), same, "left_semi")
                               .dropDuplicates(["id", "text_key"]).select("row"))
    return kept.select("row.*")
