"""Stored report rows and their change log, as set-based table operations.

The report table has a database-generated ``id`` and the columns
``category, title, sales_count``. A change log row names a target ``id``, an
``action`` (``update`` or ``delete``, compared after trimming and
lower-casing), new values for updates, a ``change_id`` and a ``changed_at``
time. The log is delivered at least once: a repeated ``change_id`` repeats
the same row.

Each operation returns the table as it is afterwards instead of mutating
storage, so callers write the result to a table other than the one they
read. Every operation except paging is a join or aggregation keyed by
``id`` or ``change_id``, so it partitions by key; paging orders by id with a
bounded top-n, or a distributed ranking for deep pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMNS = ["id", "category", "title", "sales_count"]


def normalized_action(action: Column | str = "action") -> Column:
    """Action text trimmed and lower-cased (null stays null)."""
    action = F.col(action) if isinstance(action, str) else action
    return F.lower(F.trim(action))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (repeated deliveries are identical)."""
    return changes.dropDuplicates(["change_id"])


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes that can be applied: ``update`` with a count, or ``delete``; adds ``act``."""
    act = normalized_action()
    return (
        distinct_changes(changes)
        .withColumn("act", act)
        .where(
            ((F.col("act") == "update") & F.col("sales_count").isNotNull())
            | (F.col("act") == "delete")
        )
    )


def latest_per_id(changes: DataFrame) -> DataFrame:
    """The winning change per ``id``: latest ``changed_at``, then largest ``change_id``.

    ``max_by`` on a struct key is a plain hash aggregate, so a target id with
    many changes is combined map-side instead of being sorted as one group.
    """
    order_key = F.struct("changed_at", "change_id")
    payload = F.struct("act", "category", "title", "sales_count", "changed_at", "change_id")
    win = changes.groupBy("id").agg(F.max_by(payload, order_key).alias("w"))
    return win.select(
        "id",
        F.col("w.act").alias("act"),
        F.col("w.category").alias("category"),
        F.col("w.title").alias("title"),
        F.col("w.sales_count").alias("sales_count"),
        F.col("w.changed_at").alias("changed_at"),
        F.col("w.change_id").alias("change_id"),
    )


def lookup(rows: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Rows whose id is among ``ids`` (each row once, however often requested)."""
    return rows.join(ids.select(F.col(id_col).alias("id")), "id", "left_semi")


def count_rows(rows: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row: ``all_rows`` and ``matching`` (rows where ``predicate`` holds)."""
    matching = F.count(F.lit(1)) if predicate is None else F.count(F.when(predicate, 1))
    return rows.agg(F.count(F.lit(1)).alias("all_rows"), matching.alias("matching"))


def page(rows: DataFrame, offset: int = 100, count: int = 100) -> DataFrame:
    """Rows ``offset+1 .. offset+count`` in id order.

    Cut from a distributed ranking (range partitioning by id, positions within
    partitions, per-partition offsets), so a deep page costs no more than an
    early one and only the page itself is sorted at the end.
    """
    from spendmap.operators.sales import rank_all

    ranked = rank_all(rows, [F.col("id").asc()], rank_col="_row", rank_type="long")
    return ranked.where((F.col("_row") > offset) & (F.col("_row") <= offset + count)).drop("_row").orderBy("id")


def delete_rows(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows not named by any delete change."""
    deletes = changes.where(normalized_action() == "delete").select("id")
    return rows.join(deletes, "id", "left_anti")


def update_rows(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows with every non-id column replaced by the winning update for their id."""
    updates = distinct_changes(changes).withColumn("act", normalized_action()).where(
        (F.col("act") == "update") & F.col("sales_count").isNotNull()
    )
    winners = latest_per_id(updates).select(
        "id",
        F.lit(True).alias("_hit"),
        F.col("category").alias("_category"),
        F.col("title").alias("_title"),
        F.col("sales_count").alias("_sales_count"),
    )
    joined = rows.join(winners, "id", "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        "id",
        F.when(hit, F.col("_category")).otherwise(F.col("category")).alias("category"),
        F.when(hit, F.col("_title")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("_sales_count")).otherwise(F.col("sales_count")).alias("sales_count"),
    )


def apply_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the whole log as upserts and deletes, the last valid change per id winning.

    Ids without a valid change keep their row; an update for an unknown id
    inserts it. Applying the same log again gives the same table.
    """
    winners = latest_per_id(valid_changes(changes))
    untouched = rows.select(*ROW_COLUMNS).join(winners.select("id"), "id", "left_anti")
    upserts = winners.where(F.col("act") == "update").select(*ROW_COLUMNS)
    return untouched.unionByName(upserts)


def invalid_change_count(changes: DataFrame) -> DataFrame:
    """One row: how many distinct changes the merge ignores."""
    act = normalized_action()
    bad = act.isNull() | ~act.isin("update", "delete") | (
        (act == "update") & F.col("sales_count").isNull()
    )
    return distinct_changes(changes).agg(F.count(F.when(bad, 1)).alias("invalid_changes"))


def audit_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Change ids that cannot be applied cleanly, with the first reason and delivery count."""
    per_change = changes.groupBy("change_id").agg(
        F.first("id").alias("id"),
        F.first("action").alias("action"),
        F.first("sales_count").alias("sales_count"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    known = rows.select("id").distinct().withColumn("_known", F.lit(True))
    act = normalized_action()
    joined = per_change.join(known, "id", "left")
    reason = (
        F.when(act.isNull() | ~act.isin("update", "delete"), F.lit("bad_action"))
        .when((act == "update") & F.col("sales_count").isNull(), F.lit("missing_count"))
        .when(F.col("_known").isNull(), F.lit("unknown_id"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "change_id", "id", "reason", "deliveries"
    )


def dedup_rows(rows: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but id; keep the smallest id and count copies."""
    return rows.groupBy("category", "title", "sales_count").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    ).select("id", "category", "title", "sales_count", "copies")
