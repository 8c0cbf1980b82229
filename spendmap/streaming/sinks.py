"""Exactly-once sinks for micro-batches.

Structured Streaming's file sink only appends, while running aggregates need
keyed upserts and the ingest job needs two outputs. These sinks are used from
``foreachBatch``: each attempt at a micro-batch is appended as its own
partition, and a one-row commit record is written last. Readers only see
committed attempts. If a crash leaves half an attempt, the replay, which has the
same batch id and rows, writes a new one; if the batch was committed, the replay
writes nothing. Nothing is counted twice, lost or deleted.

A :class:`KeyedTable` keeps, per key, the row from the latest batch that
touched it; readers resolve that with one aggregation by key (no global sort).
Every few batches it merges them into a new base, so a read opens few batches
however long the stream has run.
An :class:`AppendTable` keeps every row of every batch once. A
:class:`SettlingTable` holds results that stay open for a while and are then final.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.sources.tables import read_if_written

BATCH_COL = "_batch"
ATTEMPT_COL = "_attempt"
# Spark's readers skip this folder when they list the table's partitions.
COMMITS = "_commits"
BASES = "_bases"


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    """One attempt for each committed micro-batch."""
    written = read_if_written(spark, f"{path}/{COMMITS}")
    return None if written is None else written.groupBy(BATCH_COL).agg(F.min(ATTEMPT_COL).alias(ATTEMPT_COL))


def next_batch(spark: SparkSession, path: str) -> int:
    """A batch number above all committed ones, for jobs that number their own runs."""
    done = _commits(spark, path)
    newest = None if done is None else done.agg(F.max(BATCH_COL)).first()[0]
    return 0 if newest is None else newest + 1


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch, unless a replay finds it committed."""
    spark = df.sparkSession
    done = _commits(spark, path)
    if done is not None and not done.where(F.col(BATCH_COL) == batch_id).isEmpty():
        return
    attempt = uuid.uuid4().hex
    marks = {BATCH_COL: F.lit(batch_id).cast("long"), ATTEMPT_COL: F.lit(f"a{attempt}")}
    df.withColumns(marks).write.mode("append").partitionBy(*marks).parquet(path)
    record = spark.range(1).select(*[value.alias(name) for name, value in marks.items()])
    record.coalesce(1).write.mode("append").partitionBy(BATCH_COL).parquet(f"{path}/{COMMITS}")


def read_batches(spark: SparkSession, path: str, first: int = 0) -> DataFrame | None:
    """All committed batches from number ``first`` on, or None when no rows were written yet.

    Files of earlier batches, and their commit records, are not opened.
    """
    rows, done = read_if_written(spark, path), _commits(spark, path)
    if rows is None or done is None:
        return None
    if first:
        rows, done = rows.where(F.col(BATCH_COL) >= first), done.where(F.col(BATCH_COL) >= first)
    return rows.join(done, [BATCH_COL, ATTEMPT_COL], "left_semi").drop(ATTEMPT_COL)


@dataclass
class AppendTable:
    """Rows of every micro-batch, each batch once."""

    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        batches = read_batches(spark, self.path)
        if batches is None:
            return spark.createDataFrame([], schema)
        return batches.drop(BATCH_COL)


@dataclass
class KeyedTable:
    """Latest row per key across micro-batches (update-mode output made durable).

    ``deleted_col``, when set, names a boolean column marking keys whose latest
    change removes them. After ``merge_every`` batches, the latest rows are
    written as a new base, committed like a batch; readers take the newest base
    and the batches after it. Older files stay on disk, unread.
    """

    path: str
    keys: tuple[str, ...]
    deleted_col: str | None = None
    merge_every: int = 10

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        write_batch(df, self.path, batch_id)
        if batch_id + 1 - next_batch(spark, self._bases) >= self.merge_every:
            latest = self._latest(spark)
            if latest is not None:
                write_batch(latest, self._bases, batch_id)

    @property
    def _bases(self) -> str:
        return f"{self.path}/{BASES}"

    def _latest(self, spark: SparkSession) -> DataFrame | None:
        """The latest row of every key that is not deleted, or None when nothing was written yet."""
        after = next_batch(spark, self._bases)
        batches = read_batches(spark, self.path, after)
        base = read_batches(spark, self._bases, after - 1) if after else None
        if batches is None:
            return None
        if base is not None:
            batches = batches.unionByName(base)
        values = [c for c in batches.columns if c not in self.keys and c != BATCH_COL]
        latest = batches.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
        )
        out = latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
        return out.where(~F.col(self.deleted_col)) if self.deleted_col else out

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        latest = self._latest(spark)
        if latest is None:
            return spark.createDataFrame([], schema)
        return latest.drop(self.deleted_col) if self.deleted_col else latest


@dataclass
class SettlingTable:
    """Results that may still change for a while, and are final afterwards.

    A batch writes, in one commit, the rows that became final in it and all rows
    that are still open, told apart by a boolean ``final``. Each final row is
    written once and never changes. The next batch starts from the open rows, for
    which only the files of the last batch are read.
    """

    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)

    def clock(self, batch: DataFrame, batch_id: int) -> tuple[int | None, int | None]:
        """The newest event time (``event_ts``) before this batch, and including it; null without any."""
        progress, spark = f"{self.path}/_progress", batch.sparkSession
        write_batch(batch.agg(F.max("event_ts").alias("newest")), progress, batch_id)
        until = F.max(F.when(F.col(BATCH_COL) < batch_id, F.col("newest")))
        seen = read_batches(spark, progress).where(F.col(BATCH_COL) <= batch_id)
        return tuple(seen.agg(until, F.max("newest")).first())

    def open_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that a batch left open."""
        written = read_batches(spark, self.path)
        if written is None:
            return spark.createDataFrame([], self.schema)
        return written.where((F.col(BATCH_COL) == batch_id) & ~F.col("final")).drop(BATCH_COL, "final")

    def final_rows(self, spark: SparkSession) -> DataFrame:
        """All rows that are final."""
        written = read_batches(spark, self.path)
        if written is None:
            return spark.createDataFrame([], self.schema)
        return written.where("final").drop(BATCH_COL, "final")

    def read(self, spark: SparkSession) -> DataFrame:
        """Final rows and those still open, with ``final``."""
        still_open = self.open_rows(spark, next_batch(spark, self.path) - 1).withColumn("final", F.lit(False))
        return self.final_rows(spark).withColumn("final", F.lit(True)).unionByName(still_open)
