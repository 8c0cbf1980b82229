"""Profiling jobs over the purchase history in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.operators import behaviour, refunds
from spendmap.sources import tables


def dedup_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchases with how often each was delivered."""
    return behaviour.dedup_purchases(tables.purchase_events(spark, folder))


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category spellings that differ only in case or surrounding blanks."""
    return behaviour.category_spelling_variants(tables.purchase_events(spark, folder))


def ip_validity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend by address state."""
    return behaviour.ip_validity_summary(tables.purchase_events(spark, folder))


def top_buyer_ips(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The most active buyer addresses and their share of all purchases."""
    return behaviour.top_buyer_ips(tables.purchase_events(spark, folder), n)


def daily_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend per category per event day."""
    return behaviour.daily_category_counts(tables.purchase_events(spark, folder))


def buyer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase sessions per buyer address (30-minute inactivity gap)."""
    return behaviour.buyer_sessions(tables.purchase_events(spark, folder))


def approx_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 amount per category."""
    return behaviour.approx_amount_quantiles(tables.purchase_events(spark, folder))


def approx_distinct_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct products per category."""
    return behaviour.approx_distinct_products(tables.purchase_events(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products in at least half a percent of all purchases."""
    return behaviour.heavy_hitter_products(tables.purchase_events(spark, folder))


def refunds_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, refunds and zero-amount purchases per category."""
    return behaviour.refunds_by_category(tables.purchase_events(spark, folder))


def hourly_purchase_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend per category and hour of day."""
    return behaviour.hourly_purchase_profile(tables.purchase_events(spark, folder))


def match_refunds_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every refund of the history with the one sale it reverses, if there is one."""
    return refunds.match_refunds(tables.purchase_events(spark, folder))
