"""Report tables: JDBC appends with generated ids, history ingest reruns, CSV export."""

import os

import pytest
from pyspark.sql import functions as F

from spendmap.operators.reconcile import reconcile_products
from spendmap.plans import drops


def test_ingest_is_idempotent(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{folder}/purchase_drop_lines.parquet")
    base = os.path.join(scratch, "history-test")
    history, quarantine = f"{base}/history", f"{base}/quarantine"
    drops.seed_history(spark.read.parquet(f"{folder}/purchase_events.parquet"), history)
    once = drops.ingest_drop(spark, lines, history, quarantine).count()
    twice = drops.ingest_drop(spark, lines, history, quarantine).count()
    assert once == twice
    # A redelivered copy of a loaded file under a new name adds nothing.
    name = lines.select("file_name").first().file_name
    copy = lines.where(F.col("file_name") == name).withColumn("file_name", F.lit(name + ".copy"))
    assert drops.ingest_drop(spark, copy, history, quarantine).count() == once


def drop_lines(spark, files):
    """Made-up drop lines: a list of lines for each file name."""
    rows = [(name, k + 1, line) for name, lines in files.items() for k, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return df.withColumn("landed_at", F.lit("2026-01-02 00:00:00").cast("timestamp"))


def test_file_without_good_lines_loads_once(spark, scratch):
    history, quarantine = f"{scratch}/header-only/history", f"{scratch}/header-only/quarantine"
    lines = drop_lines(spark, {"h.csv": ["good,sum,timestamp,category,ip"]})
    for _ in range(3):
        assert drops.ingest_drop(spark, lines, history, quarantine).count() == 0
    assert spark.read.parquet(quarantine).count() == 1
    assert [r.file_name for r in drops.load_ledger(spark, history).collect()] == ["h.csv"]


def test_interrupted_ingest_is_repeated_in_full(spark, scratch, monkeypatch):
    history, quarantine = f"{scratch}/interrupted/history", f"{scratch}/interrupted/quarantine"
    lines = drop_lines(spark, {"a.csv": ["x,1,1,c,1.1.1.1", "x,1,1,c,1.1.1.1", "bad"], "b.csv": ["y,2,2,c,"]})

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(drops, "_record", stop)
        with pytest.raises(RuntimeError):
            drops.ingest_drop(spark, lines, history, quarantine)
    assert drops.read_loaded(spark, history, history, drops.HISTORY_SCHEMA).count() == 0
    loaded = drops.ingest_drop(spark, lines, history, quarantine)
    assert sorted(r.good for r in loaded.collect()) == ["x", "x", "y"]
    assert [r.line for r in drops.read_loaded(spark, history, quarantine, "").collect()] == ["bad"]


def test_numbered_lines_across_split_files(spark, scratch):
    from spendmap.sources.lines import read_numbered_lines

    base = os.path.join(scratch, "numbered")
    os.makedirs(base, exist_ok=True)
    # Made-up text files: one large enough to be split into several partitions.
    expected = {}
    for name, n in (("a.txt", 120_000), ("b.txt", 7), ("c.txt", 1)):
        lines = [f"{name}-line-{i}" for i in range(1, n + 1)]
        with open(os.path.join(base, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(name, i + 1): text for i, text in enumerate(lines)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_numbered_lines(spark, base)
        assert df.rdd.getNumPartitions() > 3
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_deep_pages_match_early_pages(spark):
    from spendmap.operators import changes

    # Made-up report rows with non-dense ids.
    rows = spark.createDataFrame(
        [(i * 3 + 1, "c", f"t{i}", i) for i in range(3000)], "id long, category string, title string, sales_count long"
    )
    deep = [tuple(r) for r in changes.page(rows, 1234, 50).collect()]
    early = [tuple(r) for r in rows.orderBy("id").offset(1234).limit(50).collect()]
    assert deep == early and len(deep) == 50 and deep[0][0] == 1234 * 3 + 1


def test_reconciled_report(spark):
    # Made-up rows: one pair stored twice, null names, and a product that is no longer bought.
    stored = [(1, "a", "x", 9), (7, "a", "x", 3), (2, "a", "y", 1), (3, None, None, 2), (4, "a", "gone", 5), (5, "a", "z", 1)]
    bought = [("a", "x")] * 3 + [("a", "y")] * 2 + [(None, None)] * 2 + [("a", "z"), ("b", None)]
    got = reconcile_products(
        spark.createDataFrame(stored, "id long, category string, title string, sales_count long"),
        spark.createDataFrame(bought, "category string, good string"),
        n=2,
    )
    assert {tuple(r) for r in got.collect()} == {
        ("a", "x", 3, 3, 1, "same"),
        ("a", "y", 1, 2, 2, "changed"),
        ("a", "z", 1, 1, None, "outdated"),
        ("a", "gone", 5, 0, None, "outdated"),
        (None, None, 2, 2, 1, "same"),
        ("b", None, None, 1, 1, "missing"),
    }
