"""Streaming jobs over a folder of tables, run until caught up, with their final results.

Each job streams its input table, writes through an exactly-once sink under
a fresh work folder (its checkpoint beside it), and returns the sink's
content once the stream has processed everything available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.plans import common
from spendmap.session import work_folder
from spendmap.sources import tables
from spendmap.streaming import jobs, windows
from spendmap.streaming.sinks import AppendTable, KeyedTable, SettlingTable


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.read_stream(spark, jobs.table_file_glob(folder, "purchase_events"), jobs.PURCHASE_SCHEMA)


def stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running purchase count per category, final after the whole stream."""
    base = work_folder(spark, "stream_category_counts")
    sink = KeyedTable(f"{base}/table", ("category",))
    jobs.run_until_caught_up(jobs.category_counts(_purchases(spark, folder), sink, f"{base}/checkpoint"))
    return sink.read(spark, "category string, sales_count bigint")


def stream_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running purchase count per category and product."""
    base = work_folder(spark, "stream_product_counts")
    sink = KeyedTable(f"{base}/table", ("category", "good"))
    jobs.run_until_caught_up(jobs.product_counts(_purchases(spark, folder), sink, f"{base}/checkpoint"))
    return sink.read(spark, "category string, good string, sales_count bigint")


def stream_buyer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Running activity per buyer address text."""
    base = work_folder(spark, "stream_buyer_activity")
    sink = KeyedTable(f"{base}/table", ("ip",))
    jobs.run_until_caught_up(jobs.buyer_activity(_purchases(spark, folder), sink, f"{base}/checkpoint"))
    return sink.read(
        spark, "ip string, purchases bigint, total double, first_ts bigint, last_ts bigint"
    )


def stream_country_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running located spend per country against the static geo blocks."""
    base = work_folder(spark, "stream_country_spend")
    sink = KeyedTable(f"{base}/table", ("country_id",))
    index = common.geo_index(spark, folder)
    jobs.run_until_caught_up(
        jobs.country_spend(_purchases(spark, folder), index, sink, f"{base}/checkpoint")
    )
    return sink.read(spark, "country_id int, total double, purchases bigint")


def stream_hourly_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend per event hour and category, of closed and open hours."""
    base = work_folder(spark, "stream_hourly_category_spend")
    hours = SettlingTable(f"{base}/table", windows.HOURLY_SCHEMA)
    jobs.run_until_caught_up(windows.hourly_category_spend(_purchases(spark, folder), hours, f"{base}/checkpoint"))
    return hours.read(spark).drop("final")


def stream_daily_top_countries(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The three countries with the highest located spend on each event day, closed or open."""
    base = work_folder(spark, "stream_daily_top_countries")
    days = SettlingTable(f"{base}/table", windows.DAILY_SCHEMA)
    index = common.geo_index(spark, folder)
    jobs.run_until_caught_up(
        windows.daily_top_countries(_purchases(spark, folder), index, days, f"{base}/checkpoint", n)
    )
    return days.read(spark).where(F.col("rank") <= n).select("day", "rank", "country_id", "total")


def stream_dedup_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase stream with repeated deliveries removed."""
    base = work_folder(spark, "stream_dedup_purchases")
    sink = AppendTable(f"{base}/table")
    jobs.run_until_caught_up(jobs.dedup_purchases(_purchases(spark, folder), sink, f"{base}/checkpoint"))
    return sink.read(spark, jobs.PURCHASE_SCHEMA)


def run_late_rows(spark: SparkSession, purchases_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream purchase files under ``purchases_path`` and return the late-row side output.

    A micro-batch takes all files that have landed, unless a number is given.
    """
    base = work_folder(spark, "stream_late_rows")
    late, progress = AppendTable(f"{base}/late"), AppendTable(f"{base}/progress")
    stream = jobs.read_stream(spark, purchases_path, jobs.PURCHASE_SCHEMA, max_files_per_trigger)
    jobs.run_until_caught_up(jobs.late_rows(stream, late, progress, f"{base}/checkpoint"))
    return late.read(spark, jobs.PURCHASE_SCHEMA + ", watermark_ms bigint")


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Late-row side output of the purchase history read as a stream."""
    return run_late_rows(spark, jobs.table_file_glob(folder, "purchase_events"))


def run_purchase_ingest(
    spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load landed drop files under ``landing_path``; returns (purchases, quarantined lines).

    A micro-batch takes all files that have landed, unless a number is given.
    """
    base = work_folder(spark, "stream_purchase_ingest")
    good, bad = AppendTable(f"{base}/purchases"), AppendTable(f"{base}/quarantine")
    stream = jobs.read_stream(spark, landing_path, jobs.DROP_LINE_SCHEMA, max_files_per_trigger)
    jobs.run_until_caught_up(jobs.purchase_ingest(stream, good, bad, f"{base}/checkpoint"))
    return (
        good.read(spark, "file_name string, line_no bigint, " + jobs.PURCHASE_SCHEMA),
        bad.read(spark, "file_name string, line_no bigint, line string, reason string"),
    )


def stream_purchase_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases loaded from the drop lines read as a stream."""
    return run_purchase_ingest(spark, jobs.table_file_glob(folder, "purchase_drop_lines"))[0]


def stream_report_changes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The report table after streaming the change log into it."""
    base = work_folder(spark, "stream_report_changes_upsert")
    winners = KeyedTable(f"{base}/winners", ("id",))
    stream = jobs.read_stream(
        spark, jobs.table_file_glob(folder, "report_changes"), jobs.REPORT_CHANGE_SCHEMA
    )
    jobs.run_until_caught_up(jobs.report_changes_upsert(stream, winners, f"{base}/checkpoint"))
    schema = (
        "id bigint, act string, category string, title string, sales_count bigint, "
        "changed_at timestamp, change_id bigint"
    )
    return jobs.apply_winners(tables.product_report_rows(spark, folder), winners.read(spark, schema))
