"""Jobs that keep results current as daily deliveries of purchases land.

Rows with equal ``landed_at`` form one delivery, and deliveries are taken in that
order. Results go to a table of committed runs (:mod:`spendmap.streaming.sinks`),
so a run that stops half-way leaves nothing behind that readers see, and the next
one takes up the same deliveries again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmap.operators.behaviour import event_day
from spendmap.operators.geo import GeoIndex, with_ip_num
from spendmap.plans import common
from spendmap.session import work_folder
from spendmap.sources import tables
from spendmap.streaming.sinks import AppendTable, next_batch

REVISION_SCHEMA = (
    "day date, country_id int, revision int, published_at timestamp, purchases bigint, total double"
)
DAY_COUNTRY = ["day", "country_id"]


def publish_revisions(arrivals: DataFrame, index: GeoIndex, revisions: AppendTable) -> None:
    """Add what new deliveries change in the daily spend of each country.

    Every delivery with a located purchase of a (day, country) adds one revision
    of that pair: the count and sum over all deliveries up to and including it.
    Published revisions stay as they are, so readers can tell what was known when.

    Only deliveries newer than the newest published one are read; the filter
    reaches the scan. They are summed per delivery, day and country first, and
    added to the last published totals, so the work depends on the new rows and
    on the number of pairs, not on the purchases before. Run one at a time.
    """
    spark = arrivals.sparkSession
    published = revisions.read(spark, REVISION_SCHEMA)
    newest = published.agg(F.unix_micros(F.max("published_at"))).first()[0]
    if newest is not None:
        arrivals = arrivals.where(F.col("landed_at") > F.timestamp_micros(F.lit(newest)))
    if arrivals.isEmpty():
        return
    located = index.locate(with_ip_num(arrivals.select("landed_at", "event_ts", "amount", "ip")), columns=("country_id",))
    added = located.groupBy(event_day().alias("day"), "country_id", F.col("landed_at").alias("published_at")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total"), F.lit(1).alias("revision")
    )
    last = published.groupBy(*DAY_COUNTRY).agg(F.max_by(F.struct("purchases", "total", "revision"), "revision").alias("l"))
    known = last.select(*DAY_COUNTRY, F.lit(None).cast("timestamp").alias("published_at"), "l.*")
    so_far = Window.partitionBy(*DAY_COUNTRY).orderBy(F.asc_nulls_first("published_at"))
    running = known.unionByName(added).withColumns({c: F.sum(c).over(so_far) for c in ("purchases", "total", "revision")})
    fresh = running.where(F.col("published_at").isNotNull())
    revisions.write(
        fresh.select(*DAY_COUNTRY, F.col("revision").cast("int"), "published_at", "purchases", "total"),
        next_batch(spark, revisions.path),
    )


def revise_daily_country_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of every country's daily spend after all deliveries."""
    revisions = AppendTable(work_folder(spark, "daily_country_spend_revisions"))
    publish_revisions(tables.purchase_arrivals(spark, folder), common.geo_index(spark, folder), revisions)
    return revisions.read(spark, REVISION_SCHEMA)
