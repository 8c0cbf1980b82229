"""Spend per hour or day of a purchase stream, closed once no late purchase counts any more.

A window closes when its end lies four days or more before the newest purchase.
Each micro-batch adds its sums to those of the windows left open, writes the ones
that close for good, and hands the others on. So what is kept between batches is a
few days of sums, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap.operators.behaviour import DAY_MS, HOUR_MS
from spendmap.operators.geo import GeoIndex, with_ip_num
from spendmap.operators.sales import rank_rows
from spendmap.operators.spend import country_order
from spendmap.streaming.jobs import LATENESS_MS
from spendmap.streaming.sinks import SettlingTable

HOURLY_SCHEMA = "window_start timestamp, category string, purchases bigint, total double"
DAILY_SCHEMA = "day date, country_id int, total double, rank int"


def _closing(
    purchases: DataFrame,
    table: SettlingTable,
    checkpoint: str,
    width_ms: int,
    step: Callable[[DataFrame, DataFrame, Column], DataFrame],
) -> DataStreamWriter:
    """Run ``step(rows, open windows, start of the first open window)`` on every micro-batch.

    Purchases of windows that already closed are dropped. ``step`` returns the new
    state of all windows with a boolean ``final``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        before, now = (
            None if newest is None else (newest - LATENESS_MS) // width_ms * width_ms
            for newest in table.clock(batch, batch_id)
        )
        counted = batch if before is None else batch.where(F.col("event_ts") >= before)
        first_open = F.lit(now).cast("long")
        table.write(step(counted, table.open_rows(batch.sparkSession, batch_id - 1), first_open), batch_id)

    return purchases.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


def hourly_category_spend(purchases: DataFrame, hours: SettlingTable, checkpoint: str) -> DataStreamWriter:
    """Purchases and spend per event hour and category; null is a category."""

    def step(rows: DataFrame, still_open: DataFrame, first_open: Column) -> DataFrame:
        start = F.timestamp_millis(F.floor(F.col("event_ts") / HOUR_MS) * HOUR_MS)
        added = rows.groupBy(start.alias("window_start"), "category").agg(
            F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")
        )
        sums = [F.sum(c).alias(c) for c in ("purchases", "total")]
        merged = still_open.unionByName(added).groupBy("window_start", "category").agg(*sums)
        closed = F.unix_millis("window_start") < first_open
        return merged.withColumn("final", F.coalesce(closed, F.lit(False)))

    return _closing(purchases, hours, checkpoint, HOUR_MS, step)


def daily_top_countries(
    purchases: DataFrame, index: GeoIndex, days: SettlingTable, checkpoint: str, n: int = 3
) -> DataStreamWriter:
    """The ``n`` countries with the highest located spend of every event day.

    A day is written once when it closes, with these countries only; of open days
    all countries are kept, as their ranks can still change.
    """

    def step(rows: DataFrame, still_open: DataFrame, first_open: Column) -> DataFrame:
        located = index.locate(with_ip_num(rows).select("event_ts", "ip_num", "amount"), columns=("country_id",))
        day = F.date_from_unix_date(F.floor(F.col("event_ts") / DAY_MS).cast("int"))
        added = located.groupBy(day.alias("day"), "country_id").agg(F.sum("amount").alias("total"))
        merged = still_open.drop("rank").unionByName(added).groupBy("day", "country_id").agg(F.sum("total").alias("total"))
        ranked = rank_rows(merged, country_order(), ["day"]).withColumn("rank", F.col("rank").cast("int"))
        closed = F.unix_date("day").cast("long") * DAY_MS < first_open
        return ranked.withColumn("final", F.coalesce(closed, F.lit(False))).where(~F.col("final") | (F.col("rank") <= n))

    return _closing(purchases, days, checkpoint, DAY_MS, step)
