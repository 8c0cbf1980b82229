"""Refunds without a known sale, from a stream in which either may arrive first.

A refund waits for its sale until no purchase that late is expected any more. Both
sides are remembered in a small form. Of the sales, each (product, address) and
period as long as the refund limit keeps only the first and last time: a sale of
the refund's own period backs it if the first one is not later, and one of the
period before if the last one is recent enough. Of the refunds, only those still
without a sale are handed on from one micro-batch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap.operators.behaviour import DAY_MS
from spendmap.operators.geo import with_ip_num
from spendmap.operators.refunds import REFUND_DAYS, sales_and_refunds
from spendmap.streaming.jobs import LATENESS_MS
from spendmap.streaming.sinks import AppendTable, SettlingTable

REFUND_SCHEMA = "arrival_id bigint, event_ts bigint, good string, ip string, amount double"
SALES_SCHEMA = "good string, ip_num bigint, period bigint, first_ts bigint, last_ts bigint"
SPAN = REFUND_DAYS * DAY_MS


def sale_periods(sales: DataFrame) -> DataFrame:
    """First and last sale of each (product, address) and period of 14 days."""
    keys = ["good", "ip_num", F.floor(F.col("event_ts") / SPAN).alias("period")]
    return sales.groupBy(*keys).agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))


def without_sale(refunds: DataFrame, periods: DataFrame) -> DataFrame:
    """The refunds that no sale backs: same product and address, at most 14 days earlier."""
    own = periods.select("good", "ip_num", "period", "first_ts", F.lit(None).cast("long").alias("previous_ts"))
    next_one = periods.select("good", "ip_num", F.col("period") + 1, F.lit(None).cast("long"), "last_ts")
    known = own.union(next_one).groupBy(F.col("good").alias("_good"), F.col("ip_num").alias("_ip_num"), F.col("period").alias("_period"))
    known = known.agg(F.min("first_ts").alias("_first"), F.max("previous_ts").alias("_previous"))
    period = F.floor(F.col("event_ts") / SPAN)
    same = F.col("good").eqNullSafe(F.col("_good")) & (F.col("ip_num") == F.col("_ip_num")) & (period == F.col("_period"))
    backed = (F.col("_first") <= F.col("event_ts")) | (F.col("_previous") >= F.col("event_ts") - SPAN)
    joined = with_ip_num(refunds).join(known, same, "left")
    return joined.where(~F.coalesce(backed, F.lit(False))).select(*refunds.columns)


def unbacked_refunds(arrivals: DataFrame, raised: SettlingTable, checkpoint: str) -> DataStreamWriter:
    """Raise every refund for which no sale arrives in time, once, in ``raised``.

    A refund is decided when it lies more than four days behind the newest
    purchase: until then its sale may still come. A sale that comes even later
    no longer takes a raised refund back. Refunds without a valid address are
    never backed, and one sale may back any number of refunds. A replayed batch
    writes nothing twice.
    """
    sales = AppendTable(f"{raised.path}/_sales")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, now = raised.clock(batch, batch_id)
        rows = sales_and_refunds(batch)
        sold = with_ip_num(rows.where("not refund")).where("ip_num is not null")
        sales.write(sale_periods(sold), batch_id)

        fresh = rows.where("refund").select("arrival_id", "event_ts", "good", "ip", "amount")
        in_question = fresh.unionByName(raised.open_rows(spark, batch_id - 1))
        oldest = in_question.agg(F.min("event_ts")).first()[0]
        known = sales.read(spark, SALES_SCHEMA)
        if oldest is not None:
            known = known.where(F.col("period") >= oldest // SPAN - 1)
        decided = F.lit(False) if now is None else F.col("event_ts") < now - LATENESS_MS
        raised.write(without_sale(in_question, known).withColumn("final", decided), batch_id)

    return arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
