"""Matching refunds to the sales they reverse.

Refunds choose in the order of time, each the latest sale that is still free. So
the free sales of a product and buyer behave like a stack: a sale is put on top,
a refund takes the top one away. A sale and its refund then meet at the same
height of the stack, one right after the other, and the height is a running sum of
+1 for a sale and -1 for a refund. Running sums and neighbours need no loop over
the purchases, and both can be split by time, so a buyer with very many purchases
is spread over many tasks.

A sale older than the time limit lies below all younger ones. If a refund finds
such a sale on top there is none left for it, nor will there be for later refunds;
it does no harm that the refund takes it away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmap.operators.behaviour import DAY_MS
from spendmap.operators.geo import materialize, with_ip_num
from spendmap.sources.tables import PURCHASE_COLUMNS

REFUND_DAYS = 14
PAIR = ["good", "ip_num"]


def sales_and_refunds(purchases: DataFrame) -> DataFrame:
    """Purchases with ``refund``: true below zero, false above; zero and NaN amounts are left out."""
    priced = purchases.where((F.col("amount") != 0) & ~F.isnan("amount"))
    return priced.withColumn("refund", F.col("amount") < 0)


def _in_order() -> list:
    """Time order; at one time sales come first, the smallest last, then refunds, the smallest first."""
    sale = [F.when(~F.col("refund"), F.col(c)).desc_nulls_first() for c in ("amount", "category", "ip")]
    refund = [F.when(F.col("refund"), F.col(c)).asc_nulls_last() for c in ("amount", "category", "ip")]
    return [F.col("event_ts"), F.col("refund"), *sale, *refund]


def with_stack_height(events: DataFrame) -> DataFrame:
    """Add ``height``: where on its pair's stack a sale is put, or a refund takes one away.

    The running sum restarts every day; the sums of whole days, few for each
    pair, are carried over.
    """
    step = F.when(F.col("refund"), -1).otherwise(1)
    daily = events.withColumn("_day", F.floor(F.col("event_ts") / DAY_MS))
    today = Window.partitionBy(*PAIR, "_day").orderBy(*_in_order()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*PAIR).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = daily.groupBy(*PAIR, "_day").agg(F.sum(step).alias("_sum"))
    days = days.select(
        F.col("good").alias("_good"), F.col("ip_num").alias("_ip_num"), F.col("_day").alias("_on"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
    )
    same = F.col("good").eqNullSafe(F.col("_good")) & (F.col("ip_num") == F.col("_ip_num")) & (F.col("_day") == F.col("_on"))
    summed = daily.withColumn("_sum", F.sum(step).over(today)).join(days, same)
    height = F.col("_before") + F.col("_sum") + F.col("refund").cast("int")
    return summed.select(*events.columns, height.alias("height"))


def match_refunds(purchases: DataFrame, days: int = REFUND_DAYS) -> DataFrame:
    """Every refund with ``sale_ts`` and ``sale_amount`` of the one sale it reverses, or nulls.

    A refund (amount below 0) can reverse a sale (above 0) of the same product to
    the same address, made at the same time or up to ``days`` earlier. Amounts need
    not agree. Refunds choose in the order of time, each the latest free sale; at
    equal times the smaller amount, category and address text go first. Purchases
    equal in all columns count once. Refunds without a valid address match
    nothing; a null product equals a null product.

    Only sales of (product, address) pairs that have a refund are put in order.
    """
    events = with_ip_num(sales_and_refunds(purchases.select(*PURCHASE_COLUMNS)))
    refunds = events.where("refund")
    pairs = refunds.where("ip_num is not null").select(F.col("good").alias("_good"), F.col("ip_num").alias("_ip_num")).distinct()
    same = F.col("good").eqNullSafe(F.col("_good")) & (F.col("ip_num") == F.col("_ip_num"))
    concerned = events.join(pairs, same, "left_semi").distinct()

    span = days * DAY_MS
    placed = materialize(with_stack_height(concerned).withColumn("period", F.floor(F.col("event_ts") / span)))
    # A refund's sale lies in the same period or the one before, whose last event at each height is handed on.
    at_height = [*PAIR, "height", "period"]
    order = Window.partitionBy(*at_height).orderBy(*_in_order())
    last = placed.withColumn("_next", F.lead("event_ts").over(order)).where("_next is null and not refund").drop("_next")
    handed_on = last.withColumns({"period": F.col("period") + 1, "handed_on": F.lit(True)})
    both = placed.withColumn("handed_on", F.lit(False)).unionByName(handed_on)
    before = F.lag(F.struct("refund", "event_ts", "amount")).over(order)
    matched = both.withColumn("_sale", before).where("refund and not handed_on")
    found = ~F.col("_sale.refund") & (F.col("event_ts") - F.col("_sale.event_ts") <= span)
    matched = matched.select(
        *PURCHASE_COLUMNS,
        F.when(found, F.col("_sale.event_ts")).alias("sale_ts"),
        F.when(found, F.col("_sale.amount")).alias("sale_amount"),
    )
    nowhere = refunds.where("ip_num is null").select(*PURCHASE_COLUMNS).distinct()
    return matched.unionByName(nowhere, allowMissingColumns=True)
