"""Category and product reports over the purchase history in a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.operators import sales
from spendmap.sources import tables


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every category ranked by purchase count: ``rank, category, sales_count``."""
    return sales.category_ranking(tables.purchase_events(spark, folder))


def top_categories(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most purchased categories."""
    return sales.top_categories(tables.purchase_events(spark, folder), n)


def product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows per (category, good)."""
    return sales.product_counts(tables.purchase_events(spark, folder)).select(
        "category", "good", "sales_count"
    )


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per category, the ``n`` most purchased products, flat."""
    return sales.top_products(tables.purchase_events(spark, folder), n)


def top_products_nested(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per category, the ``n`` most purchased products as one list."""
    return sales.top_products_nested(tables.purchase_events(spark, folder), n)


def top_products_by_spend(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per category, the ``n`` products with the highest total spend."""
    return sales.top_products_by_spend(tables.purchase_events(spark, folder), n)
