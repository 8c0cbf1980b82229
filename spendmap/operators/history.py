"""Every version of the stored report rows, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmap.operators.changes import ROW_COLUMNS, valid_changes

VALUES = ROW_COLUMNS[1:]
# Before the first day that a change can have: the period of the rows as stored.
STORED = -(1 << 31)


def row_versions(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """All versions of each row: its columns, ``version`` from 1, ``valid_from`` and ``valid_to``.

    A stored row is its id's first version and has no ``valid_from``. Every valid
    update begins a version, even if no value differs or the id is new; the id's
    next update or delete ends it, and without one ``valid_to`` is null. Of an id's
    changes at one time, the one with the largest ``change_id`` counts; repeated
    deliveries count once. The order of delivery does not matter.

    Versions are numbered, and ended, within each day; what a day needs to know
    of the others is one row for each id and day. So an id with very many changes
    is spread over its days.
    """
    kept = F.max_by(F.struct(F.col("act").alias("act"), *VALUES), "change_id").alias("c")
    events = valid_changes(changes).groupBy("id", F.col("changed_at").alias("valid_from")).agg(kept)
    events = events.select("id", "valid_from", "c.*", F.unix_date(F.to_date("valid_from")).alias("_day"))
    stored = rows.select("id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("update").alias("act"), *VALUES)
    events = events.unionByName(stored.withColumn("_day", F.lit(STORED)))

    update = (F.col("act") == "update").cast("int")
    by_day, days = Window.partitionBy("id", "_day").orderBy("valid_from"), Window.partitionBy("id").orderBy("_day")
    per_day = events.groupBy("id", "_day").agg(F.sum(update).alias("_updates"), F.min("valid_from").alias("_first"))
    per_day = per_day.select(
        "id",
        "_day",
        F.coalesce(F.sum("_updates").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(days).alias("_next_day"),
    )
    numbered = events.withColumns({"_number": F.sum(update).over(by_day), "_next": F.lead("valid_from").over(by_day)})
    return numbered.join(per_day, ["id", "_day"]).where("act = 'update'").select(
        "id",
        (F.col("_before") + F.col("_number")).cast("int").alias("version"),
        *VALUES,
        "valid_from",
        F.coalesce("_next", "_next_day").alias("valid_to"),
    )


def rows_as_of(versions: DataFrame, moment: Column | str) -> DataFrame:
    """The report rows as they stood at ``moment``, a timestamp column or literal text."""
    at = F.lit(moment).cast("timestamp") if isinstance(moment, str) else moment
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*ROW_COLUMNS)
