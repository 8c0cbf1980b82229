"""Text files as numbered lines, computed with DataFrame operations only.

``spark.read.text`` keeps each file's lines in order within a partition and
splits a large file into consecutive partitions. ``monotonically_increasing_id``
encodes the partition index in its upper bits and the row's position in the
lower 33 bits. Counting rows per (partition, file) gives, with a running sum
over the earlier partitions of the same file, each line's number in its file.
The per-(partition, file) table is bounded by the number of partitions, so the
numbering needs no global sort and passes nothing through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text files under ``path`` (1-based)."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"),
    )
    raw = raw.withColumn("_part", F.shiftright("_id", _POSITION_BITS)).withColumn(
        "_pos", F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    spans = raw.groupBy("file_name", "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("file_name").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = raw.join(offsets.select("file_name", "_part", "_first", "_before"), ["file_name", "_part"])
    line_no = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    return numbered.select("file_name", line_no.cast("long").alias("line_no"), "line")
