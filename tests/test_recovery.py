"""Replayed micro-batches, unusual quoted text, deep pages and sessions."""

from pyspark.sql import functions as F

from spendmap.operators import behaviour, changes
from spendmap.streaming.sinks import AppendTable


def test_half_written_batch_is_replaced_by_its_replay(spark, tmp_path):
    table = AppendTable(str(tmp_path / "sink"))
    rows = spark.range(10)
    table.write(rows, 0)
    # What a crash leaves: part of the rows of batch 1 and no commit record.
    half = rows.limit(5).withColumns({"_batch": F.lit(1).cast("long"), "_attempt": F.lit("abroken")})
    half.write.mode("append").partitionBy("_batch", "_attempt").parquet(table.path)
    assert table.read(spark, "id long").count() == 10
    table.write(rows, 1)
    table.write(rows, 1)
    assert sorted(r.id for r in table.read(spark, "id long").collect()) == sorted([*range(10)] * 2)


def test_pages_are_sorted_and_complete_at_any_depth(spark):
    rows = spark.range(0, 30000, 3).repartition(7)
    for offset in (0, 100, 9950):
        got = [r.id for r in changes.page(rows, offset, 100).collect()]
        assert got == list(range(0, 30000, 3))[offset : offset + 100]


def test_empty_product_name_counts_as_a_product(spark):
    rows = spark.createDataFrame([("c", g) for g in ("", "a", "b", "b", None)], "category string, good string")
    assert behaviour.approx_distinct_products(rows).first().products == 3
