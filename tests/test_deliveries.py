"""Results that are kept current delivery by delivery."""

import os

from pyspark.sql import functions as F

from compare import diff, spark_rows
from spendmap.plans import common, deliveries
from spendmap.sources import tables
from spendmap.streaming.sinks import AppendTable


def days_landed(arrivals):
    return [r[0] for r in arrivals.select("landed_at").distinct().orderBy("landed_at").collect()]


def test_revisions_do_not_depend_on_the_runs(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    arrivals, index = tables.purchase_arrivals(spark, folder), common.geo_index(spark, folder)
    landed = days_landed(arrivals)
    table = AppendTable(str(tmp_path / "revisions"))
    for last in (landed[0], landed[7], landed[8], landed[8]):  # the last run finds nothing new
        deliveries.publish_revisions(arrivals.where(F.col("landed_at") <= last), index, table)
    published = spark_rows(table.read(spark, deliveries.REVISION_SCHEMA))
    # What a crash leaves: revisions without a commit record.
    half = table.read(spark, deliveries.REVISION_SCHEMA).limit(9)
    half = half.withColumns({"_batch": F.lit(3).cast("long"), "_attempt": F.lit("abroken")})
    half.write.mode("append").partitionBy("_batch", "_attempt").parquet(table.path)
    deliveries.publish_revisions(arrivals, index, table)
    deliveries.publish_revisions(arrivals, index, table)
    everything = spark_rows(table.read(spark, deliveries.REVISION_SCHEMA))
    assert diff(everything, spark_rows(deliveries.revise_daily_country_spend(spark, folder))) == []
    assert set(published) <= set(everything)


def test_last_revision_is_the_full_total(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    revisions = deliveries.revise_daily_country_spend(spark, folder)
    last = revisions.groupBy("day", "country_id").agg(F.max_by(F.struct("purchases", "total"), "revision").alias("l"))
    located = common.geo_index(spark, folder).locate(deliveries.with_ip_num(tables.purchase_arrivals(spark, folder)))
    full = located.groupBy(deliveries.event_day().alias("day"), "country_id").agg(F.count("*"), F.sum("amount"))
    assert diff(spark_rows(last.select("day", "country_id", "l.*")), spark_rows(full)) == []
    assert revisions.where("revision > 1").count() > 0
