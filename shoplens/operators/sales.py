"""What sells, and which launches orders came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.amounts import parse_amount
from shoplens.functions.time import MS_PER_HOUR, text_time_ms
from shoplens.operators.orders import CHANGE_ORDER, latest_per_id, table_changes
from shoplens.session import materialize

LINE_TABLE = "order_detail"
LINE_FIELDS = ["order_id", "sku_id", "sku_num", "order_price"]
PAID = "1002"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# Groups for orders that no launch can match, so that they do not meet in one task.
UNMATCHED_GROUPS = 1_000


def attribute_orders(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """(id, user_id, create_date, total_amount, mid, channel, launch_ts), one row per order.

    An order is credited to its account's last launch at or before its creation
    (ties: the smallest mid, then channel, NULL last). Orders without an account,
    a valid creation time or an earlier launch keep NULLs there.

    Orders meet launches inside each hour of an account. What an hour hands on
    to later ones is one launch, so no task orders an account's whole history. The
    matched rows are stored once, as both steps read them.
    """
    first = F.struct(F.col("mid").isNull(), "mid", F.col("channel").isNull(), "channel")
    known = (launches.where(F.length("uid") > 0).groupBy("uid", "ts")
                     .agg(F.min_by(F.struct("ts", "mid", "channel"), first).alias("launch")))
    created = text_time_ms("create_time")
    matchable = (F.length("user_id") > 0) & created.isNotNull()
    bought = orders.select(
        F.when(matchable, F.col("user_id")).alias("uid"), F.when(matchable, created).alias("ts"),
        F.struct("id", "user_id", "create_date", "total_amount").alias("order"))
    hour = F.coalesce(F.floor(F.col("ts") / MS_PER_HOUR),
                      F.pmod(F.xxhash64("order.id"), F.lit(UNMATCHED_GROUPS)))
    in_hour = Window.partitionBy("uid", "hour").orderBy("ts", F.col("order").isNotNull())
    rows = materialize(known.unionByName(bought, allowMissingColumns=True)
                            .withColumn("hour", hour)
                            .withColumn("launch", F.last("launch", ignorenulls=True).over(in_hour)))

    before = (Window.partitionBy("uid").orderBy("hour")
                    .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (rows.where(F.col("uid").isNotNull()).groupBy("uid", "hour")
                   .agg(F.max_by("launch", "launch.ts").alias("newest"))
                   .select("uid", "hour",
                           F.last("newest", ignorenulls=True).over(before).alias("earlier")))
    credited = F.coalesce("launch", "earlier")
    return (rows.where(F.col("order").isNotNull()).join(earlier, ["uid", "hour"], "left")
                .select("order.*", credited["mid"].alias("mid"),
                        credited["channel"].alias("channel"), credited["ts"].alias("launch_ts")))


def order_lines(entries: DataFrame) -> DataFrame:
    """(id, order_id, sku_id, sku_num, order_price): the feed's current order lines, as text."""
    changes = table_changes(entries, LINE_TABLE, LINE_FIELDS).where(F.length("id") > 0)
    return (latest_per_id(changes, CHANGE_ORDER).where(~F.col("deleted"))
            .select("id", *LINE_FIELDS))


def product_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(sku_id, orders, units, paid_orders, paid_units, paid_amount) of products in known orders.

    `orders` holds (id, order_status). Units that are no whole number and prices
    that are no plain decimal are left out of the sums that need them; units too
    many for a BIGINT give NULL. Lines are summed per order first, so a product
    in a great many orders sends few rows to its last step.
    """
    units = F.when(F.col("sku_num").rlike(WHOLE_NUMBER), F.col("sku_num").try_cast("long"))
    paid = F.coalesce(F.col("order_status") == F.lit(PAID), F.lit(False))
    amount = F.col("units").cast("decimal(19,0)") * parse_amount("order_price")

    def total(value: Column, zero: Column = F.lit(0)) -> Column:
        return F.try_sum(F.coalesce(value, zero))

    known = orders.select(F.col("id").alias("order_id"), paid.alias("paid"))
    none = F.lit(0).cast("decimal(38,2)")
    return (lines.where(F.length("sku_id") > 0).withColumn("units", units)
                 .join(known, "order_id")
                 .groupBy("sku_id", "order_id", "paid")
                 .agg(total(F.col("units")).alias("units"), total(amount, none).alias("amount"))
                 .groupBy("sku_id")
                 .agg(F.count(F.lit(1)).alias("orders"), total(F.col("units")).alias("units"),
                      F.count_if("paid").alias("paid_orders"),
                      total(F.when(F.col("paid"), F.col("units"))).alias("paid_units"),
                      total(F.when(F.col("paid"), F.col("amount")), none).alias("paid_amount")))
