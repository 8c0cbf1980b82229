"""Purchase counts and rankings by category and product.

"Most purchased" counts purchase rows: repeated rows count each time and the
amount plays no part. Keys compare exactly (case, blanks and Unicode form
matter) and null is a key like any other. Ties are broken by the key in
ascending order with null last, so every ranking is deterministic.

All counts are two-phase hash aggregates: each map task pre-aggregates its
rows, so a hot key costs one row per task in the shuffle, never the hot key's
whole row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], count_col: str = "sales_count") -> DataFrame:
    """Number of rows per distinct key combination (nulls as keys)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def rank_rows(
    df: DataFrame,
    order: list[Column],
    partition_by: list[str] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a unique 1-based ``rank`` in the given order, optionally within groups."""
    w = Window.orderBy(*order) if not partition_by else Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def rank_all(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """Number every row 1..k in a total ``order`` without gathering them in one task.

    Rows are range-partitioned on the order and sorted within each
    partition; a row's rank is its position in its partition plus the rows
    of all earlier partitions. The per-partition counts form a table bounded
    by the number of partitions. The range-partitioned table is materialised
    first so both uses see the same partition boundaries. ``order`` must be a
    total order (end with a unique key) for the ranks to be deterministic. Use
    ``rank_type="long"`` for tables that can pass 2^31 rows.
    """
    from spendmap.operators.geo import materialize

    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("_id", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    ranked = ranged.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast(rank_type)
    return ranked.withColumn(rank_col, rank).drop("_id", "_part", "_pos", "_first", "_before")


def top_n_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep rank 1..n within each group.

    Filtering directly on ``row_number`` lets Spark insert a partial
    per-group limit before the shuffle, so a group with millions of
    candidates sends at most ``n`` rows per map task.
    """
    ranked = rank_rows(df, order, group_cols, rank_col)
    return ranked.where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in the given order with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition; the rank is numbered over those rows
    only.
    """
    head = df.orderBy(*order).limit(n)
    return rank_rows(head, order, None, rank_col)


def category_counts(purchases: DataFrame, category: str = "category") -> DataFrame:
    """``category, sales_count``: purchase rows per category value."""
    return count_by(purchases, [category])


def category_order(count_col: str = "sales_count", key: str = "category") -> list[Column]:
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def category_ranking(purchases: DataFrame, n: int | None = None) -> DataFrame:
    """Categories by purchase count, most purchased first: ``rank, category, sales_count``.

    ``n=None`` ranks every category; otherwise only the first ``n`` are kept.
    """
    counts = category_counts(purchases)
    if n is None:
        ranked = rank_all(counts, category_order())
    else:
        ranked = top_n(counts, category_order(), n)
    return ranked.select(F.col("rank").cast("int"), "category", "sales_count")


def top_categories(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most purchased categories (``rank`` 1..n)."""
    return category_ranking(purchases, n)


def product_counts(purchases: DataFrame) -> DataFrame:
    """``category, good, sales_count``: purchase rows per (category, product) pair."""
    return count_by(purchases, ["category", "good"])


def top_products(purchases: DataFrame, n: int = 10) -> DataFrame:
    """For every category, its ``n`` most purchased products, one flat row each.

    Columns ``category, rank, good, sales_count``; within a category rank by
    count descending, then product ascending with null last.
    """
    ranked = top_n_per_group(
        product_counts(purchases),
        ["category"],
        [F.col("sales_count").desc(), F.col("good").asc_nulls_last()],
        n,
    )
    return ranked.select("category", F.col("rank").cast("int"), "good", "sales_count")


def top_products_nested(purchases: DataFrame, n: int = 10) -> DataFrame:
    """One row per category with its top ``n`` products as a list ordered by rank."""
    flat = top_products(purchases, n)
    nested = flat.groupBy("category").agg(
        F.array_sort(F.collect_list(F.struct("rank", "good", "sales_count"))).alias("products")
    )
    return nested


def top_products_by_spend(purchases: DataFrame, n: int = 10) -> DataFrame:
    """For every category, the ``n`` products with the highest total amount spent."""
    totals = purchases.groupBy("category", "good").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("purchases")
    )
    ranked = top_n_per_group(
        totals,
        ["category"],
        [F.round(F.col("total"), 6).desc(), F.col("good").asc_nulls_last()],
        n,
    )
    return ranked.select("category", F.col("rank").cast("int"), "good", "total", "purchases")


def flatten_products(nested: DataFrame) -> DataFrame:
    """Flat ``category, rank, good, sales_count`` rows from nested per-category product lists."""
    return nested.select("category", F.inline("products")).select(
        "category", "rank", "good", "sales_count"
    )
