"""Jobs over landed purchase CSV drops: parsing, quarantine, validation and loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.operators.geo import materialize
from spendmap.session import work_folder
from spendmap.sources import purchases, tables
from spendmap.sources.tables import PURCHASE_COLUMNS, PURCHASE_SCHEMA, read_if_written

# Spark's readers skip this folder when they list the history's partitions.
LEDGER = "_ledger"
LEDGER_SCHEMA = "file_name string, load_key string, landed_at timestamp, load_run string"
HISTORY_SCHEMA = f"{PURCHASE_SCHEMA}, load_run string"


def read_purchases(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """Typed purchase rows from the good lines of the drop."""
    return purchases.read_purchases(tables.purchase_drop_lines(spark, folder), on_error=on_error)


def quarantine_purchase_lines(
    spark: SparkSession, folder: str, quarantine_path: str | None = None
) -> DataFrame:
    """Bad lines with their reason, written to a quarantine folder and read back."""
    path = quarantine_path or work_folder(spark, "purchase_quarantine")
    purchases.quarantine_lines(tables.purchase_drop_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def validate_purchase_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: line counts by status and whether it may load."""
    return purchases.validate_files(tables.purchase_drop_lines(spark, folder))


def late_drop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Good drop rows whose event is more than a day older than their file's landing."""
    lines = tables.purchase_drop_lines(spark, folder)
    rows = purchases.read_purchases(lines, keep=("file_name", "line_no", "landed_at"))
    return purchases.late_events(rows)


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """``file_name, landed_at, load_key``: a content fingerprint per file.

    The key combines the line count with two sums of 32-bit halves of a
    64-bit hash of (line number, text). Sums are order-free, so a file is
    fingerprinted by a plain aggregation without gathering its lines.
    """
    h = F.xxhash64("line_no", "line")
    low = F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned(F.col("_h"), 32)
    agg = lines.withColumn("_h", h).groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(low).alias("_lo"),
        F.sum(high).alias("_hi"),
    )
    key = F.concat_ws("-", F.col("_n"), F.hex(F.col("_lo")), F.hex(F.col("_hi")))
    return agg.select("file_name", "landed_at", key.alias("load_key"))


def load_ledger(spark: SparkSession, history_path: str) -> DataFrame:
    """Every file merged into a history, with its content key and the run that took it."""
    written = read_if_written(spark, f"{history_path}/{LEDGER}")
    return spark.createDataFrame([], LEDGER_SCHEMA) if written is None else written


def read_loaded(spark: SparkSession, history_path: str, path: str, schema: str) -> DataFrame:
    """Rows of finished runs in ``path``, the history itself or its quarantine."""
    rows = read_if_written(spark, path)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.join(load_ledger(spark, history_path).select("load_run").distinct(), "load_run", "left_semi")


def _record(files: DataFrame, history_path: str) -> None:
    # One output file, so that a run's record appears as a whole or not at all.
    files.coalesce(1).write.mode("append").parquet(f"{history_path}/{LEDGER}")


def ingest_drop(
    spark: SparkSession, drop_lines: DataFrame, history_path: str, quarantine_path: str
) -> DataFrame:
    """Merge the good rows of a drop into the history at ``history_path``.

    A ledger beside the history records the name and content key of every file
    taken. A file whose content is known (a reload, or a copy under another
    name) adds nothing, even if it had no good line, and of equal files in one
    drop only the first loads. Bad lines of the loaded files go to
    ``quarantine_path``.

    Both tables are partitioned by run, and the run enters the ledger last.
    Readers take only runs in the ledger, so rows of a run that failed half-way
    are never seen, and the next run loads the same files in full. Run one
    merge at a time.
    """
    ledger = load_ledger(spark, history_path)
    # Stored, since the ledger that these rows depend on is written below.
    prints = materialize(file_fingerprints(drop_lines).join(ledger, ["file_name", "load_key"], "left_anti"))
    if prints.isEmpty():
        return read_loaded(spark, history_path, history_path, HISTORY_SCHEMA)
    run = F.lit(f"run-{uuid.uuid4().hex}").alias("load_run")
    first = (
        prints.join(ledger.select("load_key").distinct(), "load_key", "left_anti")
        .groupBy("load_key")
        .agg(F.min_by("file_name", F.struct("landed_at", "file_name")).alias("file_name"))
    )
    parsed_path = work_folder(spark, "parsed_drop")
    new_lines = drop_lines.join(first.select("file_name"), "file_name", "left_semi")
    purchases.parse_purchase_lines(new_lines).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    good = parsed.where(F.col("status") == "good").select(*PURCHASE_COLUMNS, run)
    good.write.mode("append").partitionBy("load_run").parquet(history_path)
    bad = parsed.where(F.col("status") == "bad").select("file_name", "line_no", "line", "reason", run)
    bad.write.mode("append").partitionBy("load_run").parquet(quarantine_path)
    _record(prints.select("file_name", "load_key", "landed_at", run), history_path)
    return read_loaded(spark, history_path, history_path, HISTORY_SCHEMA)


def seed_history(history: DataFrame, history_path: str, run: str = "history") -> None:
    """Start a new history table at ``history_path`` (which must not exist) from existing rows."""
    rows = history.select(*PURCHASE_COLUMNS, F.lit(run).alias("load_run"))
    rows.write.partitionBy("load_run").parquet(history_path)
    _record(history.sparkSession.createDataFrame([(None, None, None, run)], LEDGER_SCHEMA), history_path)


def ingest_drop_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a history table with the purchase history, merge the drop into it, return it."""
    base = work_folder(spark, "purchase_history")
    history_path, quarantine_path = f"{base}/history", f"{base}/quarantine"
    seed_history(tables.purchase_events(spark, folder), history_path)
    merged = ingest_drop(spark, tables.purchase_drop_lines(spark, folder), history_path, quarantine_path)
    return merged.select(*PURCHASE_COLUMNS)
