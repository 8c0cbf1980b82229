"""Contiguous shards of nearly equal size.

Rows are laid out in id order. Each partition contributes its total bytes, the
prefix sums of those few totals give every row its global byte position, and
the range of positions is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmap.operators.geo import materialize
from spendmap.sources.tables import load_table

ROW_OVERHEAD = 8
EARLIER = (Window.unboundedPreceding, -1)


def balanced_shards(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every row to one of ``shards`` contiguous shards of nearly equal bytes.

    Returns the key with ``size`` (UTF-8 bytes of the text plus 8, a null text
    counting as none), ``text_crc32``, ``law`` (always ``bytes``), ``shard``,
    ``slot`` (position within the shard, without gaps, from 0) and
    ``grown_shard`` (null: byte-balanced shards move when their number changes).

    Two shards differ by less than two rows' sizes. Rows with equal or null
    keys stay neighbours, ordered by checksum and size; rows equal in all three
    are interchangeable. Other columns are neither read nor returned. An empty
    table gives an empty result.

    Only the key, size and checksum are shuffled, never the text. The ordered
    rows are stored once, because positions must come from one and the same
    partitioning even if a task is run again.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key).alias("_key"),
        (F.length(content) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    order = ["_key", "text_crc32", "size"]
    # The added random number splits a run of equal keys over several partitions.
    ranged = rows.withColumn("_tie", F.rand(7)).repartitionByRange(*order, "_tie").sortWithinPartitions(*order)
    placed = materialize(ranged.drop("_tie").withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_id", 33))

    # One row for each partition: small enough for a single window and a broadcast.
    totals = placed.groupBy("_part").agg(F.sum("size").alias("_bytes"))
    before = Window.orderBy("_part").rowsBetween(*EARLIER)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    running = Window.partitionBy("_part").orderBy("_id").rowsBetween(*EARLIER)
    middle = F.col("_before") + F.coalesce(F.sum("size").over(running), F.lit(0)) + F.col("size") / 2
    cut = placed.join(F.broadcast(offsets), "_part").withColumn(
        "shard", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int")
    )

    # Slots restart in every shard: positions within (partition, shard), plus earlier partitions' rows.
    counts = cut.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(*EARLIER)
    starts = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part", "shard").orderBy("_id")
    return (
        cut.withColumn("_position", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "_part"])
        .select(
            F.col("_key").alias(key),
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("_start") + F.col("_position")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 24 training shards of nearly equal bytes."""
    return balanced_shards(load_table(spark, folder, "documents"), shards=24)
