"""Coupon-abuse alerts over sliding event-time windows.

A window is [end - length, end) for every `end` divisible by the slide (by
default five minutes every five seconds, so each event lies in 60 windows).
A device window alerts when at least `min_accounts` distinct accounts claimed
a coupon in it and no product was clicked; at most one alert per device and
minute is kept, the latest window winning.

Scale plan. Copying every event into its 60 windows would multiply the shuffle
by 60. Instead, events are first aggregated per device and slide-sized bucket,
as all events of one bucket lie in the same windows. Windows are then formed
inside the tasks that hold a device's buckets of some hours (`bucket_windows`),
and only where enough accounts claimed coupons. Event lists, the only unbounded
part of an alert, are gathered last and only for the windows that survive throttling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.time import has_date, utc_date
from shoplens.session import materialize

# Event kinds that the rule and the item reports look at, compared exactly (case and blanks matter).
COUPON = "coupon"
CLICK = "clickItem"
CART = "addCart"

WINDOW_MS = 300_000
SLIDE_MS = 5_000
MIN_ACCOUNTS = 3
MINUTE_MS = 60_000
# Most (window, bucket) keys broadcast to the event scan when gathering event
# lists: about 10 MB, as Spark's driver has to hold them several times over while
# it prepares them. Past it the events are shuffled instead.
BROADCAST_KEYS = 100_000
# The event columns the alert rule reads.
EVENT_COLUMNS = ["seq", "mid", "uid", "event_id", "item_id", "ts"]


# Latest times, before or after the epoch, whose windows can be reckoned in milliseconds
# and written as timestamps (microseconds); both leave ten years of room.
LAST_WINDOW_MS = (1 << 63) - 1 - 315_360_000_000
LAST_TIMESTAMP_MS = ((1 << 63) - 1) // 1000 - 315_360_000_000


def _within(last_ms: int) -> Column:
    return F.col("ts").between(-last_ms, last_ms)


def _bucket(ts: Column, slide: int) -> Column:
    """Start of the slide-sized bucket holding ts (floor, also for negative ts)."""
    return ts - F.pmod(ts, F.lit(slide))


def sliding_events(events: DataFrame, length: int = WINDOW_MS, slide: int = SLIDE_MS) -> DataFrame:
    """(seq, mid, window_start, window_end): one row per event and window containing it.

    Window ends are the multiples of `slide` in (ts, ts + length]. Events at
    times that no timestamp can hold are left out.
    """
    ts = F.col("ts")
    events = events.where(_within(LAST_TIMESTAMP_MS))
    first_end = _bucket(ts, slide) + slide
    last_end = _bucket(ts + length, slide)
    count = ((last_end - first_end) / slide).cast("int") + 1
    return (events.select("seq", "mid", first_end.alias("_first"),
                          F.explode(F.sequence(F.lit(0), count - 1)).alias("_k"))
                  .select("seq", "mid",
                          F.timestamp_millis(F.col("_first") + F.col("_k") * slide - length)
                           .alias("window_start"),
                          F.timestamp_millis(F.col("_first") + F.col("_k") * slide)
                           .alias("window_end")))


def _check_window(length: int, slide: int) -> int:
    if length <= 0 or slide <= 0 or length % slide:
        raise ValueError("window length must be a positive multiple of the slide")
    return length // slide


def _claims_only(column: str) -> Column:
    return F.when(F.col("event_id") == F.lit(COUPON), F.col(column)).alias(column)


def bucket_activity(events: DataFrame, slide: int = SLIDE_MS) -> DataFrame:
    """Per (mid, bucket): coupon accounts, coupon items and click flag.

    The sets are distinct values, so their size is bounded by the accounts and
    items seen, not by how many events a busy device sends.
    """
    return (events.where(_within(LAST_WINDOW_MS))
                  .groupBy("mid", _bucket(F.col("ts"), slide).alias("bucket")).agg(*_summary()))


def _summary() -> list[Column]:
    clicked = F.bool_or(F.col("event_id") == F.lit(CLICK))
    return [F.collect_set(_claims_only("uid")).alias("uids"),
            F.collect_set(_claims_only("item_id")).alias("item_ids"),
            F.coalesce(clicked, F.lit(False)).alias("clicked")]


# A device's buckets are spread over tasks by blocks of whole hours, so that a
# busy device never lands in one task whole.
COLOCATE_MS = 3_600_000


def _in_blocks(buckets: DataFrame, reach: int, size: int) -> DataFrame:
    """Rows of buckets placed by (mid, _block), with copies of those near an edge in the next block.

    `_home` marks the one copy of a row that lies in its own block.
    """
    block = F.col("bucket") - F.pmod("bucket", F.lit(size))
    offset = F.col("bucket") - block
    copies = F.array(
        F.struct(block.alias("block"), F.lit(True).alias("home")),
        F.when(offset <= reach,
               F.struct((block - size).alias("block"), F.lit(False).alias("home"))),
        F.when(offset >= size - reach,
               F.struct((block + size).alias("block"), F.lit(False).alias("home"))))
    # An explicit count, as adaptive execution would merge this small shuffle
    # into few tasks, not knowing that each row gives up to 60 windows next.
    parts = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (buckets.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_c"))
                   .select(*buckets.columns, F.col("_c.block").alias("_block"),
                           F.col("_c.home").alias("_home"))
                   .repartition(parts, "mid", "_block"))


def placed_activity(events: DataFrame, length: int = WINDOW_MS, slide: int = SLIDE_MS,
                    with_events: bool = False) -> DataFrame:
    """Bucket summaries by (mid, _block), optionally with `evs`, the bucket's events in order.

    Summaries are small, so they are formed before they are placed. Lists of events are
    as large as the events: these are placed first, and listed where they then lie, so
    that each is shuffled once.
    """
    _check_window(length, slide)
    reach = length - slide
    size = COLOCATE_MS * (1 + 2 * length // COLOCATE_MS)
    if not with_events:
        return _in_blocks(bucket_activity(events, slide), reach, size)
    rows = events.where(_within(LAST_WINDOW_MS)).select(
        "mid", _bucket(F.col("ts"), slide).alias("bucket"), "ts", "seq", "event_id",
        _claims_only("uid"), _claims_only("item_id"))
    in_order = F.array_sort(F.collect_list(F.struct("ts", "seq", "event_id"))).alias("evs")
    return (_in_blocks(rows, reach, size).groupBy("mid", "_block", "_home", "bucket")
            .agg(*_summary(), in_order))


def bucket_windows(buckets: DataFrame, length: int = WINDOW_MS, slide: int = SLIDE_MS,
                   min_accounts: int = 0) -> DataFrame:
    """(mid, window_end_ms, parts): every window that holds a bucket, with its buckets in order.

    `buckets` come from `placed_activity`. A window belongs to its latest bucket, so each
    window is built once, from that bucket and those less than a window's length before it,
    without another shuffle. A bucket whose windows cannot hold `min_accounts` coupon
    accounts forms none.
    """
    reach = length - slide
    in_order = Window.partitionBy("mid", "_block").orderBy("bucket")
    summary = F.struct(*[c for c in buckets.columns if c not in ("mid", "_block", "_home")])
    rows = (buckets
            .select("mid", "bucket", "_home",
                    F.least(F.col("bucket") + length, F.lead("bucket").over(in_order))
                     .alias("last_end"),
                    F.collect_list(summary).over(in_order.rangeBetween(-reach, 0)).alias("near"))
            .where("_home"))
    if min_accounts:
        rows = rows.where(F.size(F.array_distinct(F.flatten("near.uids"))) >= min_accounts)
    ends = F.sequence(F.col("bucket") + slide, "last_end", F.lit(slide).cast("bigint"))
    return (rows.select("mid", "near", F.explode(ends).alias("window_end_ms"))
                .select("mid", "window_end_ms", F.filter(
                    "near", lambda b: b["bucket"] >= F.col("window_end_ms") - length)
                    .alias("parts")))


def _merged(sets: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(sets)))


def _kinds() -> Column:
    """Event kinds of a window's buckets, in (ts, seq) order."""
    return F.filter(F.flatten(F.transform("parts", lambda b: b["evs"]["event_id"])),
                    lambda kind: kind.isNotNull())


def device_activity(events: DataFrame, length: int = WINDOW_MS, slide: int = SLIDE_MS) -> DataFrame:
    """One row per device and window holding an event: accounts, items, event kinds, click flag."""
    events = events.where(_within(LAST_TIMESTAMP_MS))
    buckets = placed_activity(events, length, slide, with_events=True)
    windows = bucket_windows(buckets, length, slide)
    return windows.select(
        "mid",
        F.timestamp_millis(F.col("window_end_ms") - length).alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        _merged("parts.uids").alias("uids"), _merged("parts.item_ids").alias("item_ids"),
        _kinds().alias("events"), F.exists("parts", lambda b: b["clicked"]).alias("clicked"))


def alert_key(mid: Column, ts: Column) -> Column:
    """Alert id: device and epoch minute of the alert time, e.g. mid_1_29541009."""
    minute = F.call_function("div", ts - F.pmod(ts, F.lit(MINUTE_MS)), F.lit(MINUTE_MS))
    return F.concat_ws("_", mid, minute.cast("string"))


def alerting_windows(events: DataFrame, min_accounts: int = MIN_ACCOUNTS,
                     length: int = WINDOW_MS, slide: int = SLIDE_MS,
                     with_events: bool = False) -> DataFrame:
    """(mid, ts, alert_id, uids, item_ids) of windows that alert, before throttling.

    `with_events` adds `events`, their event kinds in (ts, seq) order.
    """
    windows = bucket_windows(placed_activity(events, length, slide, with_events), length, slide,
                             min_accounts)
    lists = [_kinds().alias("events")] if with_events else []
    return (windows.where(~F.exists("parts", lambda b: b["clicked"]))
                   .select("mid", F.col("window_end_ms").alias("ts"),
                           alert_key(F.col("mid"), F.col("window_end_ms")).alias("alert_id"),
                           _merged("parts.uids").alias("uids"),
                           _merged("parts.item_ids").alias("item_ids"), *lists)
                   .where(F.size("uids") >= min_accounts))


def with_window_events(windows: DataFrame, events: DataFrame, key: list[str],
                       length: int = WINDOW_MS, slide: int = SLIDE_MS) -> DataFrame:
    """Add `events`: event kinds of each window (mid, ts = end) in (ts, seq) order.

    Each window is expanded into the buckets it covers and equi-joined with
    the events on (mid, bucket), which turns the range condition into an
    equi-join; only the windows given are expanded. The windows are written
    to the work folder and counted: while their (window, bucket) keys stay
    under `BROADCAST_KEYS` they are broadcast to the event scan, so the
    events are not shuffled at all; past it both sides are shuffled on
    (mid, bucket).
    """
    n = length // slide
    windows = materialize(windows)
    ids = list(dict.fromkeys([*key, "mid"]))
    covered = (windows.select(*dict.fromkeys([*ids, "ts"]),
                              F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k"))
                      .select(*ids, (F.col("ts") - F.col("_k") * slide).alias("bucket")))
    ev = (events.where(F.col("event_id").isNotNull() & _within(LAST_WINDOW_MS))
                .select("mid", _bucket(F.col("ts"), slide).alias("bucket"),
                        F.col("ts").alias("ets"), "seq", "event_id"))
    if windows.count() * n <= BROADCAST_KEYS:
        covered = F.broadcast(covered)
    lists = (covered.join(ev, ["mid", "bucket"])
                    .groupBy(*key)
                    .agg(F.array_sort(F.collect_list(F.struct("ets", "seq", "event_id")))
                          .alias("_evs")))
    return (windows.join(lists, key, "left")
                   .withColumn("events", F.coalesce(F.transform("_evs", lambda e: e["event_id"]),
                                                    F.array().cast("array<string>")))
                   .drop("_evs"))


def coupon_claims_by_item(events: DataFrame) -> DataFrame:
    """(log_date, item_id, claims, accounts) of coupon claims per item and UTC day.

    `events` are decoded events with their message's `text_key`; copies of a
    message count once. Claims count events whose event_id is exactly coupon
    and that name an item; accounts are their distinct non-null uids. Only the
    claims' keys, days, items and accounts are shuffled, not their messages.
    """
    claims = (events.where((F.col("event_id") == F.lit(COUPON)) & F.col("item_id").isNotNull()
                           & has_date("ts"))
                    .select("text_key", utc_date("ts").alias("log_date"), "item_id", "uid")
                    .distinct())
    return (claims.groupBy("log_date", "item_id")
                  .agg(F.count(F.lit(1)).alias("claims"),
                       F.count_distinct("uid").alias("accounts")))


def item_funnel(events: DataFrame) -> DataFrame:
    """(item_id, viewers, carted, claimed, claimed_unseen): accounts per item and step.

    An account counts as carted or claimed when it did so at or after its first
    view of the item, and as claimed_unseen when it only claimed before that or
    never viewed the item. Each account's steps are first reduced to one row
    per item, so neither a busy account nor a popular item gathers its events.
    """
    def at(kind: str) -> Column:
        return F.when(F.col("event_id") == F.lit(kind), F.col("ts"))

    steps = (events.where(F.col("uid").isNotNull() & F.col("item_id").isNotNull()
                          & F.col("event_id").isin(CLICK, CART, COUPON))
                   .groupBy("item_id", "uid")
                   .agg(F.min(at(CLICK)).alias("viewed"), F.max(at(CART)).alias("carted"),
                        F.max(at(COUPON)).alias("claimed")))
    claimed = F.coalesce(F.col("claimed") >= F.col("viewed"), F.lit(False))
    return steps.groupBy("item_id").agg(
        F.count("viewed").alias("viewers"),
        F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"),
        F.count_if(claimed).alias("claimed"),
        F.count_if(F.col("claimed").isNotNull() & ~claimed).alias("claimed_unseen"))


def alert_items_report(alerts: DataFrame) -> DataFrame:
    """(item_id, mid, alerts, first_ts, last_ts, item_alerts, item_devices) of stored alerts.

    One row per item and device with an alert that names the item. The item's
    totals come from these rows, one per device, not from the alerts.
    """
    named = alerts.select("mid", "ts", F.explode(F.array_distinct("item_ids")).alias("item_id"))
    rows = (named.where(F.col("item_id").isNotNull()).groupBy("item_id", "mid")
                 .agg(F.count(F.lit(1)).alias("alerts"), F.min("ts").alias("first_ts"),
                      F.max("ts").alias("last_ts")))
    totals = rows.groupBy("item_id").agg(F.sum("alerts").alias("item_alerts"),
                                         F.count(F.lit(1)).alias("item_devices"))
    return rows.join(totals, "item_id").select(
        "item_id", "mid", "alerts", "first_ts", "last_ts", "item_alerts", "item_devices")


def decoded_once(events: DataFrame) -> DataFrame:
    """The rule's event columns, computed once for the several steps that read them.

    Decoding parses every message's JSON; the alert steps read the events
    twice (window summaries, event lists), so the narrow projection is
    checkpointed and the topic is parsed once.
    """
    return materialize(events.select(*EVENT_COLUMNS))


def flag_coupon_abuse(events: DataFrame, min_accounts: int = MIN_ACCOUNTS,
                      length: int = WINDOW_MS, slide: int = SLIDE_MS) -> DataFrame:
    """Every alerting device window, stamped with ts (window end, epoch ms) and alert_id.

    Without throttling many windows of a device overlap, so they take their event
    lists from the buckets they are formed of. Looking them up would shuffle every
    event once per window.
    """
    return alerting_windows(events, min_accounts, length, slide, with_events=True).select(
        "mid", "ts", "alert_id", "uids", "item_ids", "events")


def throttle_alerts(alerts: DataFrame) -> DataFrame:
    """At most one alert per alert_id (device and minute): the one with the largest ts."""
    cols = [c for c in alerts.columns if c != "alert_id"]
    return (alerts.groupBy("alert_id")
                  .agg(F.max_by(F.struct(*cols), F.col("ts")).alias("r"))
                  .select("alert_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def alert_backfill(events: DataFrame, min_accounts: int = MIN_ACCOUNTS,
                   length: int = WINDOW_MS, slide: int = SLIDE_MS) -> DataFrame:
    """Throttled alerts from the whole event history: one per device and minute.

    Throttling runs before event lists are gathered, so lists are built for
    at most one window per device and minute.
    """
    events = decoded_once(events)
    flagged = alerting_windows(events, min_accounts, length, slide)
    kept = throttle_alerts(flagged)
    return (with_window_events(kept, events, ["alert_id"], length, slide)
            .select("alert_id", "mid", "uids", "item_ids", "events", "ts"))
