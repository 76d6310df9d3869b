"""Sharding through fixed virtual slots.

Every record hashes to one of a fixed number of slots, for good. Only the small
slot table (bytes and rows per slot, and the shard that owns each slot) decides
where records lie. The owner map is versioned: rebalancing writes a new version
that moves a few slots and leaves the rest alone.
"""

from __future__ import annotations

import heapq
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import materialize

SLOTS = 8192
RECORD_OVERHEAD = 16
MAP_SCHEMA = "version int, slot int, shard int"


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            slots: int = SLOTS) -> DataFrame:
    """(id, size, text_crc32, virtual_slot) of every record; NULL text has no bytes.

    The slot comes from the id and the text's checksum, so that records
    without an id, or an id repeated with other texts, still spread.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + RECORD_OVERHEAD).cast("long")
                       .alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(slots))
                           .cast("int"))


def edit_map(owners: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """A new owner map: places unowned slots, then moves slots until shards are level.

    Slots without an owner, or whose shard is gone, go to the lightest shard,
    heaviest first. Then slots move from the heaviest to the lightest shard, the
    one closest to half their gap each time, while that lowers the heavier one.
    A shard that no move can lighten, such as one with a single huge slot, is left.
    """
    owners = {slot: shard for slot, shard in owners.items() if shard < shards}
    load = [0] * shards
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in owners.items():
        held[shard][slot] = slot_bytes.get(slot, 0)
        load[shard] += slot_bytes.get(slot, 0)
    lightest = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted(slot_bytes.keys() - owners.keys(), key=lambda s: (-slot_bytes[s], s)):
        size, shard = heapq.heappop(lightest)
        held[shard][slot] = slot_bytes[slot]
        load[shard] = size + slot_bytes[slot]
        heapq.heappush(lightest, (load[shard], shard))
    improvable = set(range(shards))
    while improvable:
        heavy, light = max(improvable, key=lambda s: (load[s], s)), load.index(min(load))
        gap = load[heavy] - load[light]
        movable = [(abs(gap - 2 * size), slot) for slot, size in held[heavy].items()
                   if 0 < size < gap]
        if not movable:
            improvable.remove(heavy)
            continue
        slot = min(movable)[1]
        size = held[heavy].pop(slot)
        held[light][slot] = size
        load[heavy] -= size
        load[light] += size
    return {slot: shard for shard in range(shards) for slot in held[shard]}


def save_map(spark: SparkSession, path: str, version: int, owners: dict[int, int]) -> None:
    """Write one version of the slot map to its own folder; an existing version is refused."""
    rows = [(version, slot, shard) for slot, shard in sorted(owners.items())]
    (spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1)
          .write.mode("error").parquet(os.path.join(path, f"v{version}")))


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    """Owners by slot of one stored version (as many rows as there are slots at most)."""
    rows = spark.read.schema(MAP_SCHEMA).parquet(os.path.join(path, f"v{version}")).collect()
    return {r["slot"]: r["shard"] for r in rows}


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  map_path: str | None = None, previous_version: int | None = None,
                  slots: int = SLOTS) -> DataFrame:
    """(id, size, text_crc32, shard, slot, virtual_slot), one row per row of `docs`.

    Shards have nearly equal bytes. `slot` is the record's place within its
    shard, gapless from 0. With `map_path`, the new slot map is stored there as
    the version after `previous_version`, which it edits. Places come from row
    counts per virtual slot, so no task sorts a whole shard. Empty tables give
    no rows.
    """
    spark = docs.sparkSession
    rows = materialize(slotted(docs, id_col, text_col, slots))
    sizes = {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in
             rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"),
                                              F.count(F.lit(1)).alias("rows")).collect()}
    before = (load_map(spark, map_path, previous_version)
              if map_path and previous_version is not None else {})
    owners = edit_map(before, {slot: b for slot, (b, _) in sizes.items()}, shards)
    if map_path:
        save_map(spark, map_path, (previous_version or 0) + 1, owners)
    first, table = [0] * shards, []
    for slot in sorted(sizes):
        table.append((slot, owners[slot], first[owners[slot]]))
        first[owners[slot]] += sizes[slot][1]
    placed = spark.createDataFrame(table, "virtual_slot int, shard int, first long")
    within = F.expr(f"row_number() OVER (PARTITION BY virtual_slot ORDER BY `{id_col}`, "
                    "text_crc32, size)")
    return (rows.withColumn("_place", within)
                .join(F.broadcast(placed), "virtual_slot")
                .select(id_col, "size", "text_crc32", "shard",
                        (F.col("first") + F.col("_place") - 1).cast("long").alias("slot"),
                        "virtual_slot"))
