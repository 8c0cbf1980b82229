"""Checking a stored report against the data that it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.operators.geo import materialize
from spendmap.operators.sales import product_counts, top_n_per_group

PAIR = ["category", "title"]


def reconcile_products(stored: DataFrame, purchases: DataFrame, n: int = 10) -> DataFrame:
    """Compare the stored top-products rows with today's ``n`` most purchased products per category.

    Of the stored rows of a (category, title) the one with the largest id counts.
    Returns one row for each pair that is stored or among the top ``n`` now:
    ``stored_count``, ``current_count`` (all its purchases), ``current_rank`` and
    ``status``: ``missing`` (not stored), ``outdated`` (no longer among the top),
    ``changed`` or ``same``. Null names are names like any other.

    Both sides are put under each other and grouped, which matches nulls and
    needs no join; only the few top rows of every category are sorted.
    """
    latest = stored.groupBy(*PAIR).agg(F.max_by("sales_count", "id").alias("stored_count"))
    counted = product_counts(purchases).select("category", F.col("good").alias("title"), F.col("sales_count").alias("current_count"))
    sides = counted.unionByName(latest, allowMissingColumns=True)
    pairs = materialize(sides.groupBy(*PAIR).agg(F.max("stored_count").alias("stored_count"), F.max("current_count").alias("current_count")))

    order = [F.col("current_count").desc(), F.col("title").asc_nulls_last()]
    top = top_n_per_group(pairs.where("current_count is not null"), ["category"], order, n, "current_rank")
    listed = pairs.where("stored_count is not null").unionByName(top, allowMissingColumns=True)
    values = ["stored_count", "current_count", "current_rank"]
    joined = listed.groupBy(*PAIR).agg(*[F.max(c).alias(c) for c in values])
    status = (
        F.when(F.col("stored_count").isNull(), "missing")
        .when(F.col("current_rank").isNull(), "outdated")
        .when(F.col("stored_count") != F.col("current_count"), "changed")
        .otherwise("same")
    )
    return joined.select(
        *PAIR,
        "stored_count",
        F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
        F.col("current_rank").cast("int"),
        status.alias("status"),
    )
