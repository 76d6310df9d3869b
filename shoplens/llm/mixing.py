"""Mixing sources to target weights with a proportionate-fair schedule.

Each source's documents, shuffled by hash, form blocks of equal text volume.
A source of weight w releases its block k at time k/w, and it is due by
(k+1)/w. Every time slot goes to the released block that is due first, so that
no source is ever a whole block ahead of or behind its target share, for as
long as all sources last.

Slots go to lanes. A source with a notable share has a lane of its own; all
small sources share one, whose weight is the sum of theirs, and take turns in
it by their weights. So there can be any number of sources. The bound of one
block holds for lanes; within the shared one, small sources keep their shares
nearly.

The schedule is endless and never repeats. Its state at any slot follows from the
few slots before it, so stretches of slots are worked out side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import materialize

BLOCK_CHARS = 65_536
# The smallest share with a lane of its own, so that there are at most a hundred lanes.
LANE_SHARE = 0.01
# Share of all sources together that given weights do not name.
UNNAMED_SHARE = 0.001
# Lanes' weights are whole parts of this.
UNIT = 1_000_000_000
# Without given weights, a source's weight is its text volume to this power.
TEMPERATURE = 0.7
# Parts that each source is counted in, so that no task orders a whole source.
PARTS = 1_024
# Slots worked out together, turns of the shared lane and blocks of a source listed together.
SPAN_SLOTS = 1_000
SPAN_TURNS = 10_000
SPAN_BLOCKS = 100_000
GOLDEN_RATIO = 0.6180339887498949

# At slot `start`, a lane has had all blocks due by then, and perhaps the one that is released
# but not yet due. It has had that one if, among all blocks that are due no later, one more was
# served with it than without it. Those served by a slot are as many as there were slots, less
# the slots left to later blocks, which `SPARE` finds as the least surplus of released blocks.
SPARE = f"""
least(0L, array_min(transform(sequence(greatest(0L, start - look), start), s ->
    aggregate(sequence(0, size(units) - 1), -s, (sum, j) -> sum + least(
        (units[j] * s + {UNIT - 1}) div {UNIT},
        (due - if(j <= i, 0, 1)) * units[j] div {UNIT} - if(j = i, {{without}}, 0))))))
"""
DONE = f"""
transform(transform(units, u -> start * u div {UNIT}), (n, i) -> if(
    n * {UNIT} >= start * units[i], n,
    n + transform(array(((n + 1) * {UNIT} + units[i] - 1) div units[i]),
                  due -> {SPARE.format(without=0)} - {SPARE.format(without=1)})[0]))
"""
# From there on, each slot goes to the released block that is due first.
PICKS = f"""
aggregate(sequence(start, start + {SPAN_SLOTS - 1}),
          named_struct('done', done, 'picks', cast(array() as array<struct<lane:int,turn:bigint>>)),
          (a, t) -> transform(
              array(array_min(transform(a.done, (n, i) ->
                  if(n * {UNIT} div units[i] <= t,
                     named_struct('due', ((n + 1) * {UNIT} + units[i] - 1) div units[i], 'i', i),
                     NULL))).i),
              p -> named_struct('done', transform(a.done, (n, i) -> n + if(i = p, 1, 0)),
                                'picks', concat(a.picks, array(
                                    named_struct('lane', p, 'turn', a.done[p])))))[0],
          a -> a.picks)
"""


def source_shares(volumes: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(source, share, rank, lane): each source's target share, adding up to one, and its lane.

    `volumes` holds (source, chars). `rank` counts sources from the lightest. It
    is the lane's number too, except in the shared lane, which is 0.
    """
    if weights is None:
        weight = F.pow(F.greatest(F.col("chars"), F.lit(1)).cast("double"), F.lit(TEMPERATURE))
    else:
        pairs = [F.lit(x) for name, w in weights.items() for x in (name, float(w))]
        weight = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("source"))
                            if pairs else F.lit(0.0), F.lit(0.0))
    weighed = (volumes.select("source", F.greatest(weight, F.lit(0.0)).alias("w"))
                      .selectExpr("source", "w", "sum(w) OVER () AS total",
                                  "count(*) OVER () AS sources")
                      .selectExpr("source", f"""CASE WHEN total = 0 THEN 1D WHEN w > 0 THEN w
                                  ELSE total * {UNNAMED_SHARE}D / sources END AS w""")
                      .selectExpr("source", "w / sum(w) OVER () AS share"))
    # The lightest sources share a lane until it has a notable share itself.
    lighter = "ORDER BY share, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (weighed.selectExpr("source", "share",
                               "row_number() OVER (ORDER BY share, source) AS rank",
                               f"coalesce(sum(share) OVER ({lighter}), 0) AS lighter")
                   .select("source", "share", "rank", F.expr(
                       f"if(share < {LANE_SHARE} OR (lighter > 0 AND lighter < {LANE_SHARE}), "
                       "0, rank)").alias("lane")))


def lane_units(shares: list[float]) -> list[int]:
    """The lanes' weights in whole parts of `UNIT`, which they add up to."""
    total = sum(shares) or 1.0
    ends = [round(UNIT * sum(shares[:i]) / total) for i in range(len(shares) + 1)]
    return [end - start for start, end in zip(ends, ends[1:])]


def lane_schedule(spark: SparkSession, lanes: list[int], units: list[int], turns: list[int]
                  ) -> DataFrame:
    """(lane, turn, slot): the slots of all lanes' turns, until one lane is left alone."""
    look = max((UNIT // u + 2 for u in units), default=0)
    ends = sorted(-(-n * UNIT // u) for n, u in zip(turns, units))
    stop = ends[-2] if len(ends) > 1 else 0
    spans = spark.range(0, stop + look, SPAN_SLOTS).select(
        F.col("id").alias("start"), F.lit(look).cast("long").alias("look"),
        F.array(*map(F.lit, units)).cast("array<long>").alias("units"))
    picked = (spans.withColumn("done", F.expr(DONE)).withColumn("picks", F.expr(PICKS))
                   .select("start", F.posexplode("picks").alias("nth", "pick")))
    names = F.array(*map(F.lit, lanes)).cast("array<int>")
    return picked.select(names[F.col("pick.lane")].alias("lane"), "pick.turn",
                         (F.col("start") + F.col("nth")).alias("slot"))


def source_blocks(volumes: DataFrame, block_chars: int) -> DataFrame:
    """The rows of `volumes`, once for each `block` of the source, numbered from 0."""
    last = f"chars div {int(block_chars)}"
    return (volumes.withColumn("span", F.explode(F.expr(
                       f"sequence(0L, {last} div {SPAN_BLOCKS})")))
                   .withColumn("block", F.explode(F.expr(
                       f"sequence(span * {SPAN_BLOCKS}, "
                       f"least({last}, span * {SPAN_BLOCKS} + {SPAN_BLOCKS - 1}))")))
                   .drop("span"))


def shared_turns(blocks: DataFrame) -> DataFrame:
    """(source, block, lane, turn): the order of all blocks in the shared lane, from 0.

    A source's blocks come at even distances, the first ones spread so that
    sources of like weight do not all start together.
    """
    timed = (blocks.withColumn("time", F.expr(
                       f"(block + pmod(rank * {GOLDEN_RATIO}D, 1D)) / share"))
                   .withColumn("span", F.expr(f"cast(time / {SPAN_TURNS} AS long)")))
    spans = timed.groupBy("span").count().select("span", F.expr(
        "coalesce(sum(count) OVER (ORDER BY span "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("earlier"))
    return timed.join(spans, "span").select("source", "block", "lane", F.expr(
        "earlier + row_number() OVER (PARTITION BY span ORDER BY time, source) - 1").alias("turn"))


def block_slots(volumes: DataFrame, shares: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(source, block, slot, release, due): the time slot of every block of every source."""
    sources = volumes.join(shares, "source")
    lanes = sources.groupBy("lane").agg(
        F.sum("share").alias("share"),
        F.sum(F.expr(f"chars div {int(block_chars)} + 1")).alias("turns")).orderBy("lane").collect()
    names, units = [r.lane for r in lanes], lane_units([r.share for r in lanes])
    slots = lane_schedule(volumes.sparkSession, names, units, [r.turns for r in lanes])
    blocks = source_blocks(sources, block_chars)
    turns = (blocks.where("lane > 0").select("source", "block", "lane", F.col("block").alias("turn"))
                   .unionByName(shared_turns(blocks.where("lane = 0"))))
    unit = F.element_at(F.create_map(*[F.lit(x) for pair in zip(names, units) for x in pair])
                        .cast("map<int,long>"), F.col("lane"))
    return (turns.withColumn("unit", unit).join(slots, ["lane", "turn"], "left")
                 .withColumn("due", F.expr(f"((turn + 1) * {UNIT} + unit - 1) div unit"))
                 .select("source", "block", F.coalesce("slot", F.col("due") - 1).alias("slot"),
                         F.expr(f"turn * {UNIT} div unit").alias("release"), "due"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
        source_col: str = "source", size: Column | None = None,
        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(row, schedule): each row of `docs` as a struct, with its place in the mixture.

    `schedule` holds source, block, slot, release, due and shuffle; sorting by
    slot and shuffle gives the mixture. Every row is kept once. Once a lane
    has run out, its slots stay empty and the others go on in their order.
    `size` defaults to the characters of column `text`, NULL counting as none.
    Rows with a NULL source form one source, named "". An empty table gives no
    rows.
    """
    volume = F.coalesce(F.length("text") if size is None else size, F.lit(0)).cast("long")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        volume.alias("size"), F.xxhash64(id_col, volume).alias("shuffle"))
    rows = rows.withColumn("part", F.pmod("shuffle", F.lit(PARTS)))
    parts = materialize(rows.groupBy("source", "part").agg(F.sum("size").alias("chars")))
    volumes = parts.groupBy("source").agg(F.sum("chars").alias("chars"))
    slots = block_slots(volumes, materialize(source_shares(volumes, weights)), block_chars)
    before = parts.select("source", "part", F.expr(
        "coalesce(sum(chars) OVER (PARTITION BY source ORDER BY part "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("before"))
    placed = (rows.withColumn("within", F.expr(
                  "coalesce(sum(size) OVER (PARTITION BY source, part ORDER BY shuffle "
                  "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"))
                  .join(before, ["source", "part"])
                  .withColumn("block", F.expr(f"(before + within) div {int(block_chars)}")))
    return placed.join(slots, ["source", "block"]).select(
        "row", F.struct("source", "block", "slot", "release", "due", "shuffle").alias("schedule"))
