"""Stream tables that have taken many micro-batches."""

import os
import re
import uuid

from spendmap.plans import common, geo_reports
from spendmap.streaming.sinks import KeyedTable


def test_reading_after_many_batches_opens_few(spark, scratch):
    path = os.path.join(scratch, f"long-{uuid.uuid4().hex[:8]}")
    table, expected = KeyedTable(path, ("key",), deleted_col="gone", merge_every=4), {}
    for batch in range(14):
        rows = [(batch % 5, batch, batch == 12), (None, batch, False)]
        df = spark.createDataFrame(rows, "key int, value int, gone boolean")
        table.write(df, batch)
        table.write(df, batch)  # a replay after a stop
        expected.update({key: None if gone else value for key, value, gone in rows})
    got = table.read(spark, "key int, value int")
    assert dict(map(tuple, got.collect())) == {k: v for k, v in expected.items() if v is not None}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(_batch") >= 2 and "(_batch#" in plan and ">= 12)" in plan


def test_replaced_geo_file_is_noticed(spark, scratch):
    folder = os.path.join(scratch, f"geo-{uuid.uuid4().hex[:8]}")

    def replace(country):
        lines = [(1, f"10.0.0.0/8,{country},{country},,0,0")]
        spark.createDataFrame(lines, "line_no long, line string").write.mode("overwrite").parquet(
            f"{folder}/geo_block_lines.parquet"
        )

    replace(11)
    first = common.geo_index(spark, folder)
    assert common.geo_index(spark, folder) is first
    replace(22)
    assert [r.country_id for r in geo_reports.cidr_ranges(spark, folder).collect()] == [22]


def test_reports_read_the_purchases_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (geo_reports.unlocated_purchases, geo_reports.match_mode_comparison, geo_reports.block_hit_counts):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"FileScan parquet.*purchase_events", plan)) <= 1, job.__name__
