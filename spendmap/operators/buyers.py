"""Purchases, spend and distinct buyers at many levels from one scan.

Distinct counts do not add up, but sketches of them merge. So the purchases are
scanned once into one row per smallest group, with a sketch of its buyers, and all
larger groups are made from these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Registers of a buyer sketch (2^14): a standard error of 0.8%, so 5% is never met
# by chance, and exact results while a group has a few hundred buyers.
BUYER_LG_K = 14
DIMENSIONS = ["day", "country_id", "category"]


def _merged() -> list[Column]:
    """Sums and merged sketches of groups that already are summed."""
    buyers = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return [F.sum("purchases").alias("purchases"), F.coalesce(buyers, F.lit(0)).cast("long").alias("buyers")]


def with_buyer_sketch(purchases: DataFrame, keys: list[str]) -> DataFrame:
    """Purchases, spend and a sketch of the valid addresses (``ip_num``) for each combination of ``keys``."""
    return purchases.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("total"),
        F.hll_sketch_agg("ip_num", BUYER_LG_K).alias("sketch"),
    )


def spend_cube(located: DataFrame) -> DataFrame:
    """Every subtotal over ``day``, ``country_id`` and ``category``, up to the grand total.

    ``located`` has these columns, ``amount`` and ``ip_num``. ``by_day``,
    ``by_country`` and ``by_category`` say which dimensions a row is split by; null
    is a value like any other where they are true. ``buyers`` is within 5% of the
    number of distinct valid addresses, and exact for small groups.
    """
    cube = with_buyer_sketch(located, DIMENSIONS).cube(*DIMENSIONS)
    split = [(F.grouping(c) == 0).alias(flag) for c, flag in zip(DIMENSIONS, ("by_day", "by_country", "by_category"))]
    totals = cube.agg(*split, *_merged(), F.sum("total").alias("total"))
    return totals.select("by_day", "by_country", "by_category", *DIMENSIONS, "purchases", "total", "buyers")


def rolling_buyers(daily: DataFrame, days: int = 7) -> DataFrame:
    """Purchases and distinct buyers of the last ``days`` days, for every day and country.

    ``daily`` comes from :func:`with_buyer_sketch` by ``day`` and ``country_id``.
    Its rows without a country only tell how far the dates reach. Each day's row is
    handed to the days that look back on it, at most ``days`` small rows for each.
    """
    last = daily.agg(F.max("day")).scalar()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    handed_on = daily.where("country_id is not null").withColumn("_ahead", ahead)
    handed_on = handed_on.withColumn("day", F.date_add("day", F.col("_ahead"))).where(F.col("day") <= last)
    return handed_on.groupBy("day", "country_id").agg(*_merged())
