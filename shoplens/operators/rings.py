"""Account rings: accounts linked through shared devices on coupon claims.

Accounts and devices form a bipartite graph with an edge per (uid, mid) that
claimed a coupon together. A ring is a connected component; its id is the
smallest account in it (text order).

Components are found with DataFrame joins and aggregates, never pairing the
accounts of a device. Every account carries a label, initially itself; labels
only decrease and always name an account of the same ring. Each round, every
device takes the smallest label among its accounts; every account takes the
smallest label among its devices; and every label tree hooks onto the
smallest label found anywhere in it (an aggregate grouped by label, so a ring
shrinks to its smallest neighbour in one round rather than one hop per
round); pointer jumps (an account takes its label's label) then flatten
the trees. Rings merge pairwise or faster each round, so rounds grow with the
logarithm of the ring size, not its diameter. Each round is checkpointed to
the shared work folder, which cuts lineage and survives executor loss; the
loop ends when no label changed in a round, and only that yes or no reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.alerts import COUPON, alerting_windows, decoded_once, throttle_alerts
from shoplens.session import materialize

POINTER_JUMPS = 2


def claim_edges(events: DataFrame) -> DataFrame:
    """Distinct (uid, mid) pairs of coupon claims with an account."""
    return (events.where((F.col("event_id") == F.lit(COUPON)) & F.col("uid").isNotNull()
                         & F.col("mid").isNotNull())
                  .select("uid", "mid").distinct())


def _round(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(uid, label, prev): each account's label after one round, and before it."""
    claims = edges.join(labels, "uid")
    device_min = claims.groupBy("mid").agg(F.min("label").alias("dmin"))
    reached = claims.join(device_min, "mid")
    account_min = reached.groupBy("uid").agg(F.min("dmin").alias("amin"))
    tree_min = reached.groupBy("label").agg(F.min("dmin").alias("tmin"))
    hooked = materialize(
        labels.join(account_min, "uid", "left").join(tree_min, "label", "left")
              .select("uid", F.col("label").alias("prev"),
                      F.least("label", F.coalesce("amin", "label"),
                              F.coalesce("tmin", "label")).alias("label")))
    # Jumps follow the hooked labels; reading them from the checkpoint keeps
    # the plan from repeating the round once per jump.
    parent = hooked.select(F.col("uid").alias("label"), F.col("label").alias("up"))
    jumped = hooked
    for _ in range(POINTER_JUMPS):
        jumped = (jumped.join(parent, "label", "left")
                        .select("uid", "prev",
                                F.least("label", F.coalesce("up", "label")).alias("label")))
    return jumped


def components(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(uid, label): the smallest account reachable from each account through shared devices."""
    labels = materialize(edges.select("uid").distinct().withColumn("label", F.col("uid")))
    for _ in range(max_rounds):
        updated = materialize(_round(edges, labels))
        labels = updated.select("uid", "label")
        if updated.where(F.col("label") != F.col("prev")).isEmpty():
            return labels
    raise RuntimeError("account rings did not converge")


def account_rings(events: DataFrame) -> DataFrame:
    """(uid, ring_id, ring_accounts, ring_devices) for every account with a coupon claim."""
    edges = materialize(claim_edges(events))
    labels = components(edges)
    accounts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_accounts"))
    devices = (edges.join(labels, "uid").select("label", "mid").distinct()
                    .groupBy("label").agg(F.count(F.lit(1)).alias("ring_devices")))
    return (labels.join(accounts, "label").join(devices, "label")
                  .select("uid", F.col("label").alias("ring_id"), "ring_accounts", "ring_devices"))


def alert_rings_report(events: DataFrame) -> DataFrame:
    """Rings of accounts with the alerts raised on their devices, most alerted rings first.

    (ring_id, ring_accounts, ring_devices, alerts, alerted_devices,
    first_alert_ts, last_alert_ts) for every ring with at least one alert
    (one per device and minute, as stored). Every account of an alert claimed
    a coupon on the alert's device, so all of them, and the device, lie in
    one ring; the ring is found through the alert's first account. Event
    lists are not needed and not built.
    """
    events = decoded_once(events)
    members = account_rings(events)
    kept = throttle_alerts(alerting_windows(events))
    alerted = kept.select("mid", "ts", F.element_at("uids", 1).alias("uid"))
    return (alerted.join(members, "uid")
                   .groupBy("ring_id", "ring_accounts", "ring_devices")
                   .agg(F.count(F.lit(1)).alias("alerts"),
                        F.count_distinct("mid").alias("alerted_devices"),
                        F.min("ts").alias("first_alert_ts"),
                        F.max("ts").alias("last_alert_ts"))
                   .orderBy(F.desc("alerts"), "ring_id"))
