"""Structured Streaming versions of the purchase reports.

Every job reads its input with ``readStream`` (new files in a folder, or a
glob naming one table file), keeps its state in a checkpoint folder, and
writes through ``foreachBatch`` into an exactly-once sink from
:mod:`spendmap.streaming.sinks`. Stopping a job and starting it again with
the same checkpoint and sink continues where it stopped: the file source
logs which files it has read, the state store holds the running aggregates,
and a replayed micro-batch rewrites its own partition of the sink.

Event time is ``event_ts`` (epoch milliseconds, UTC). Jobs that wait for late
rows allow four days of lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spendmap.operators import changes as change_ops
from spendmap.operators.geo import GeoIndex, with_ip_num
from spendmap.sources.purchases import parse_purchase_lines
from spendmap.sources.tables import PURCHASE_COLUMNS, PURCHASE_SCHEMA
from spendmap.streaming.sinks import BATCH_COL, AppendTable, KeyedTable, read_batches

LATENESS_MS = 4 * 86_400_000

DROP_LINE_SCHEMA = "file_name string, landed_at timestamp, line_no bigint, line string"
REPORT_CHANGE_SCHEMA = (
    "change_id bigint, id bigint, action string, category string, title string, "
    "sales_count bigint, changed_at timestamp"
)


def table_file_glob(folder: str, name: str) -> str:
    """A path pattern that the file source resolves to exactly ``<folder>/<name>.parquet``.

    The file source watches a folder or a glob; a one-file glob lets a single
    table file be read as a stream.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _to(sink, checkpoint: str, agg: DataFrame, mode: str = "update") -> DataStreamWriter:
    handler: Callable[[DataFrame, int], None] = sink.write
    return agg.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)


# Running aggregates ---------------------------------------------------------


def category_counts(purchases: DataFrame, sink: KeyedTable, checkpoint: str) -> DataStreamWriter:
    """Running purchase count per category (null a key)."""
    agg = purchases.groupBy("category").agg(F.count(F.lit(1)).alias("sales_count"))
    return _to(sink, checkpoint, agg)


def product_counts(purchases: DataFrame, sink: KeyedTable, checkpoint: str) -> DataStreamWriter:
    """Running purchase count per (category, good)."""
    agg = purchases.groupBy("category", "good").agg(F.count(F.lit(1)).alias("sales_count"))
    return _to(sink, checkpoint, agg)


def buyer_activity(purchases: DataFrame, sink: KeyedTable, checkpoint: str) -> DataStreamWriter:
    """Running purchases, spend and first and last event time per address text."""
    agg = purchases.groupBy("ip").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("total"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    return _to(sink, checkpoint, agg)


def country_spend(
    purchases: DataFrame, index: GeoIndex, sink: KeyedTable, checkpoint: str
) -> DataStreamWriter:
    """Running spend and purchases per country, located against static blocks.

    The stream joins the index's broadcast segments (a stream-static join),
    so the blocks are loaded once per run and purchases are never shuffled
    by address.
    """
    located = index.locate(with_ip_num(purchases).select("ip_num", "amount"), columns=("country_id",))
    agg = located.groupBy("country_id").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("purchases")
    )
    return _to(sink, checkpoint, agg)


# Row-level streams -----------------------------------------------------------


def newest_before(spark: SparkSession, progress: AppendTable, batch_id: int) -> int | None:
    """The newest event time of all micro-batches before this one."""
    seen = read_batches(spark, progress.path)
    return None if seen is None else seen.where(F.col(BATCH_COL) < batch_id).agg(F.max("max_ts")).first()[0]


def dedup_purchases(purchases: DataFrame, sink: AppendTable, checkpoint: str) -> DataStreamWriter:
    """Drop repeated deliveries (all five columns equal), keeping the first.

    Each micro-batch is compared with what earlier ones wrote, as far back as
    four days before the newest event seen. Older purchases are not compared:
    they always pass, so a late purchase is never lost, and only a repeat that
    late may be kept again. (Spark's own streaming de-duplication would discard
    every row behind the watermark.) Batches that hold only such older purchases
    are not opened.
    """
    progress = AppendTable(f"{sink.path}/_progress")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*PURCHASE_COLUMNS).dropDuplicates()
        written = read_batches(spark, sink.path)
        newest = newest_before(spark, progress, batch_id)
        if written is not None:
            earlier = written.where(F.col(BATCH_COL) < batch_id)
            if newest is not None:
                recent = F.col("event_ts").isNull() | (F.col("event_ts") >= newest - LATENESS_MS)
                live = read_batches(spark, progress.path).where(
                    F.col("undated") | (F.col("max_ts") >= newest - LATENESS_MS)
                )
                numbers = [r[0] for r in live.select(BATCH_COL).distinct().collect()]
                earlier = earlier.where(F.col(BATCH_COL).isin(numbers) & recent)
            earlier = earlier.select(*[F.col(c).alias(f"_{c}") for c in PURCHASE_COLUMNS])
            equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PURCHASE_COLUMNS]
            rows = rows.join(earlier, equal, "left_anti")
        sink.write(rows, batch_id)
        undated = F.coalesce(F.max(F.col("event_ts").isNull()), F.lit(False))
        progress.write(batch.agg(F.max("event_ts").alias("max_ts"), undated.alias("undated")), batch_id)

    return purchases.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


def late_rows(
    purchases: DataFrame, late: AppendTable, progress: AppendTable, checkpoint: str
) -> DataStreamWriter:
    """Side output of rows older than the watermark when their file arrives.

    The watermark of a file is the newest event time of all files before it
    minus four days; files arrive in the order of their modification times, then
    their paths. So the result does not depend on how many files a micro-batch
    takes. Each batch records the newest event time of its files in ``progress``.
    """
    arrived = Window.orderBy("modified", "file").rowsBetween(Window.unboundedPreceding, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress.write(batch.groupBy("file", "modified").agg(F.max("event_ts").alias("max_ts")), batch_id)
        seen = read_batches(spark, progress.path)
        if seen is None:  # no file had a row yet
            return
        before = F.lit(newest_before(spark, progress, batch_id)).cast("long")
        # One row for each file of this batch.
        files = seen.where(F.col(BATCH_COL) == batch_id).select(
            "file", F.greatest(before, F.max("max_ts").over(arrived)).alias("watermark_ms")
        )
        flagged = batch.join(F.broadcast(files), "file").where(F.col("event_ts") < F.col("watermark_ms") - LATENESS_MS)
        late.write(flagged.select(*PURCHASE_COLUMNS, "watermark_ms"), batch_id)

    source = purchases.select(
        *PURCHASE_COLUMNS,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    return source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


def purchase_ingest(
    lines: DataFrame, good: AppendTable, bad: AppendTable, checkpoint: str
) -> DataStreamWriter:
    """Parse landed CSV lines into typed purchases, quarantining bad lines with their reason.

    The file source processes each landed file once; both outputs are written
    per batch id, so a restart after a stop neither loses nor repeats a line.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_purchase_lines(batch).persist()  # parsed once for both outputs
        try:
            good.write(
                parsed.where(F.col("status") == "good").select("file_name", "line_no", *PURCHASE_COLUMNS),
                batch_id,
            )
            bad.write(
                parsed.where(F.col("status") == "bad").select("file_name", "line_no", "line", "reason"),
                batch_id,
            )
        finally:
            parsed.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


def report_changes_upsert(changes: DataFrame, winners: KeyedTable, checkpoint: str) -> DataStreamWriter:
    """Keep the winning valid change per report row id as changes stream in.

    For each micro-batch, the batch's valid changes are compared with the
    current winners of the same ids, and only ids whose winner changes are
    written. The winner is the latest ``changed_at``, then ``change_id``, so
    the arrival order does not matter and redelivered changes change nothing.
    """
    schema = (
        "id bigint, act string, category string, title string, sales_count bigint, "
        "changed_at timestamp, change_id bigint"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = change_ops.latest_per_id(change_ops.valid_changes(batch))
        current = winners.read(spark, schema).join(fresh.select("id"), "id", "left_semi")
        best = change_ops.latest_per_id(current.unionByName(fresh))
        changed = best.join(current, list(best.columns), "left_anti")
        winners.write(changed, batch_id)

    return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)


def apply_winners(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """The report table after its winning changes: deletes removed, updates upserted."""
    untouched = rows.select(*change_ops.ROW_COLUMNS).join(winners.select("id"), "id", "left_anti")
    upserts = winners.where(F.col("act") == "update").select(*change_ops.ROW_COLUMNS)
    return untouched.unionByName(upserts)
