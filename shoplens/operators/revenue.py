"""Order revenue by creation day and hour, whatever the order status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sums of DECIMAL(18,2) amounts are exact DECIMAL(28,2).
SUM_TYPE = "decimal(28,2)"
# The order_status of a paid order.
PAID = "1002"


def daily_conversion(launches: DataFrame, stored_days: DataFrame, orders: DataFrame) -> DataFrame:
    """(day, active_accounts, buyers, active_buyers, conversion, orders, amount) per day.

    `launches` and `stored_days` hold (log_date, uid) of active devices;
    `orders` are rows of the order table. An account counts once a day on each
    side; missing accounts count nowhere, but their orders do.
    """
    active = launches.select("log_date", "uid").union(stored_days.select("log_date", "uid"))
    dated = orders.where(F.col("create_date").isNotNull())
    sides = (active.select(F.col("log_date").alias("day"), "uid", F.lit(1).alias("a"),
                           F.lit(0).alias("b"))
                   .union(dated.select("create_date", "user_id", F.lit(0), F.lit(1))))
    accounts = (sides.groupBy("day", "uid").agg(F.max("a").alias("a"), F.max("b").alias("b"))
                     .withColumn("named", (F.coalesce(F.length("uid"), F.lit(0)) > 0).cast("int"))
                     .groupBy("day").agg(F.sum(F.col("a") * F.col("named")).alias("active_accounts"),
                                         F.sum(F.col("b") * F.col("named")).alias("buyers"),
                                         F.sum(F.col("a") * F.col("b") * F.col("named"))
                                          .alias("active_buyers")))
    sales = dated.groupBy(F.col("create_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("amount"))
    share = F.col("active_buyers") / F.nullif("active_accounts", F.lit(0))
    return (accounts.join(sales, "day", "left")
                    .where((F.col("active_accounts") > 0) | F.col("orders").isNotNull())
                    .select("day", "active_accounts", "buyers", "active_buyers",
                            share.alias("conversion"),
                            F.coalesce("orders", F.lit(0)).alias("orders"), "amount"))


def revenue_total(orders: DataFrame, date: str) -> DataFrame:
    """(date, amount): exact sum of the day's amounts; NULL when no amount is known."""
    return (orders.where(F.col("create_date") == F.lit(date))
                  .agg(F.sum("total_amount").cast(SUM_TYPE).alias("amount"))
                  .select(F.lit(date).alias("date"), "amount"))


def revenue_hourly(orders: DataFrame, date: str) -> DataFrame:
    """(create_hour, amount) for each creation hour of the day that has orders."""
    return (orders.where((F.col("create_date") == F.lit(date)) & F.col("create_hour").isNotNull())
                  .groupBy("create_hour")
                  .agg(F.sum("total_amount").cast(SUM_TYPE).alias("amount")))


def revenue_by_province(orders: DataFrame, date: str) -> DataFrame:
    """(province_id, create_hour, orders, amount) of one creation day, for the map view.

    Every order of the day with a creation hour counts, whatever its status;
    a missing province is its own NULL group, and `amount` is NULL where no
    amount is known.
    """
    return (orders.where((F.col("create_date") == F.lit(date)) & F.col("create_hour").isNotNull())
                  .groupBy("province_id", "create_hour")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.sum("total_amount").cast(SUM_TYPE).alias("amount")))


def alert_orders_report(alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """(uid, alerts, devices, orders, paid_orders, paid_amount) of accounts named in alerts.

    `orders` are current orders of any date. Both sides are reduced to one row
    per account before they meet. Accounts without orders stay; an empty
    account matches no order.
    """
    named = (alerts.select("mid", F.explode(F.array_distinct("uids")).alias("uid"))
                   .groupBy("uid").agg(F.count(F.lit(1)).alias("alerts"),
                                       F.count_distinct("mid").alias("devices")))
    paid = F.col("order_status") == F.lit(PAID)
    bought = (orders.where(F.length("user_id") > 0).groupBy(F.col("user_id").alias("uid"))
                    .agg(F.count(F.lit(1)).alias("orders"), F.count_if(paid).alias("paid_orders"),
                         F.sum(F.when(paid, F.col("total_amount"))).cast(SUM_TYPE)
                          .alias("paid_amount")))
    return named.join(bought, "uid", "left").select(
        "uid", "alerts", "devices", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("paid_orders", F.lit(0)).alias("paid_orders"), "paid_amount")


def retractions(versions: DataFrame, place: str) -> DataFrame:
    """(<place>, create_date, create_hour, orders, amounts, amount): what each new version changes.

    `versions` holds order rows with their feed version and `place`, when they came
    to count (NULL for rows that were there before). An order counts under its
    highest version so far; one that replaces another takes that one's order and
    amount out again (-1), also from another day, and adds its own. `amounts`
    counts the known amounts. An order has few versions, so they meet in one task.
    """
    row = F.struct("seq", "row_index", "create_date", "create_hour", "total_amount")
    latest = versions.groupBy("id", place).agg(F.max(row).alias("now"))
    so_far = Window.partitionBy("id").orderBy(F.col(place).asc_nulls_first())
    steps = (latest.withColumn("now", F.max("now").over(so_far))
                   .withColumn("before", F.lag("now").over(so_far))
                   .where(~F.col("now").eqNullSafe(F.col("before"))))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("row")),
                     F.when(F.col("before").isNotNull(),
                            F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row"))))
    amount = F.col("c.row.total_amount")
    return (steps.select(place, F.explode(signed).alias("c")).where("c IS NOT NULL")
                 .groupBy(place, "c.row.create_date", "c.row.create_hour")
                 .agg(F.sum("c.sign").alias("orders"),
                      F.sum(F.when(amount.isNotNull(), F.col("c.sign")).otherwise(0))
                       .alias("amounts"),
                      F.sum(F.col("c.sign") * F.coalesce(amount, F.lit(0))).cast(SUM_TYPE)
                       .alias("amount")))


def revenue_restatements(stored: DataFrame, inserts: DataFrame) -> DataFrame:
    """How each creation day's orders and revenue changed between two days' closes.

    (create_date, as_of, orders_before, orders, amount_before, amount), one row for
    each day `as_of` at whose close the figures differ from those of the day before.
    `inserts` are accepted feed orders with their version and `execute_time`;
    `stored` orders were there before. Amounts are NULL where none is known.
    """
    columns = ["id", "create_date", "create_hour", "total_amount"]
    old = stored.select(*columns, F.lit(None).cast("bigint").alias("seq"),
                        F.lit(None).cast("int").alias("row_index"),
                        F.lit(None).cast("date").alias("as_of"))
    new = inserts.select(*columns, "seq", "row_index", F.to_date("execute_time").alias("as_of"))
    steps = (retractions(old.unionByName(new), "as_of").where("create_date IS NOT NULL")
             .groupBy("create_date", "as_of").agg(*[F.sum(c).alias(c) for c in
                                                    ("orders", "amounts", "amount")]))
    in_order = Window.partitionBy("create_date").orderBy(F.col("as_of").asc_nulls_first())
    closes = steps.select(
        "create_date", F.col("as_of").cast("string").alias("as_of"),
        F.sum("orders").over(in_order).alias("orders"),
        F.when(F.sum("amounts").over(in_order) > 0, F.sum("amount").over(in_order))
         .cast(SUM_TYPE).alias("amount"), F.col("as_of").alias("_day"))
    before = Window.partitionBy("create_date").orderBy(F.col("_day").asc_nulls_first())
    rows = closes.select("create_date", "as_of",
                         F.coalesce(F.lag("orders").over(before), F.lit(0)).alias("orders_before"),
                         "orders", F.lag("amount").over(before).alias("amount_before"), "amount")
    return rows.where(F.col("as_of").isNotNull()
                      & ((F.col("orders") != F.col("orders_before"))
                         | ~F.col("amount").eqNullSafe(F.col("amount_before"))))
