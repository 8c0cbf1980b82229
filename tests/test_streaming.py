"""Streaming jobs: restart after a stop continues without loss or double counting."""

import os
import uuid

from pyspark.sql import functions as F

from spendmap.plans import stream_reports
from spendmap.streaming import jobs
from spendmap.streaming.sinks import AppendTable, KeyedTable

SCHEMA = "good string, amount double, event_ts long, category string, ip string"
DAY = 86_400_000


def land(spark, folder, rows, name):
    """Write made-up purchase rows as one new file in a landing folder."""
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def new_dir(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_category_counts_restart(spark, scratch):
    base = new_dir(scratch, "cc")
    landing = os.path.join(base, "landing")
    sink = KeyedTable(os.path.join(base, "table"), ("category",))
    first = [("a", 1.0, 1, "x", "1.1.1.1"), ("b", 2.0, 2, None, None), ("c", 3.0, 3, "x", "1.1.1.2")]
    second = [("d", 1.0, 4, "y", "1.1.1.3"), ("e", 1.0, 5, "x", "1.1.1.3"), ("e", 1.0, 5, "x", "1.1.1.3")]
    land(spark, landing, first, "f1")

    def stream():
        return jobs.read_stream(spark, landing + "/*/*.parquet", SCHEMA, 1)

    jobs.run_until_caught_up(jobs.category_counts(stream(), sink, os.path.join(base, "ckpt")))
    got = {r.category: r.sales_count for r in sink.read(spark, "category string, sales_count long").collect()}
    assert got == {"x": 2, None: 1}
    land(spark, landing, second, "f2")
    jobs.run_until_caught_up(jobs.category_counts(stream(), sink, os.path.join(base, "ckpt")))
    jobs.run_until_caught_up(jobs.category_counts(stream(), sink, os.path.join(base, "ckpt")))
    got = {r.category: r.sales_count for r in sink.read(spark, "category string, sales_count long").collect()}
    assert got == {"x": 4, None: 1, "y": 1}


def test_dedup_and_late_rows_across_batches(spark, scratch):
    base = new_dir(scratch, "dd")
    landing = os.path.join(base, "landing")
    row = ("a", 1.0, 10 * DAY, "x", "1.1.1.1")
    land(spark, landing, [row, row, ("b", 2.0, 10 * DAY + 5, "x", "1.1.1.2")], "f1")
    land(spark, landing, [row, ("c", 1.0, 3 * DAY, "x", "1.1.1.9"), ("d", 1.0, 9 * DAY, "y", "1.1.1.8")], "f2")
    sink = AppendTable(os.path.join(base, "dedup"))
    stream = jobs.read_stream(spark, landing + "/*/*.parquet", SCHEMA, 1)
    jobs.run_until_caught_up(jobs.dedup_purchases(stream, sink, os.path.join(base, "ckpt")))
    got = sorted(r.good for r in sink.read(spark, SCHEMA).collect())
    assert got == ["a", "b", "c", "d"]

    late, progress = AppendTable(os.path.join(base, "late")), AppendTable(os.path.join(base, "progress"))
    stream = jobs.read_stream(spark, landing + "/*/*.parquet", SCHEMA, 1)
    jobs.run_until_caught_up(jobs.late_rows(stream, late, progress, os.path.join(base, "ckpt2")))
    assert [r.good for r in late.read(spark, SCHEMA + ", watermark_ms long").collect()] == ["c"]


def test_late_rows_do_not_depend_on_the_files_of_a_batch(spark, scratch):
    landing = os.path.join(new_dir(scratch, "lr"), "landing")
    days = [[10, 2], [9, 5, 3], [30], [27, 25, None], [20]]
    for k, batch in enumerate(days):
        land(spark, landing, [(f"f{k}", 1.0, d and d * DAY, "x", "1.1.1.1") for d in batch], f"f{k}")
    expected = [("f1", 3, 10), ("f1", 5, 10), ("f3", 25, 30), ("f4", 20, 30)]
    for files in ([], [1], [2]):
        rows = stream_reports.run_late_rows(spark, landing + "/*/*.parquet", *files).collect()
        assert sorted((r.good, r.event_ts // DAY, r.watermark_ms // DAY) for r in rows) == expected


def test_late_purchases_survive_deduplication(spark, scratch):
    base = new_dir(scratch, "late")
    landing = os.path.join(base, "landing")
    sink = AppendTable(os.path.join(base, "table"))
    null = (None, None, None, None, None)
    days = [[20], [21, 20], [3, 21], [22, 20]]

    def run():
        stream = jobs.read_stream(spark, landing + "/*/*.parquet", SCHEMA, 1)
        jobs.run_until_caught_up(jobs.dedup_purchases(stream, sink, os.path.join(base, "ckpt")))

    for k, batch in enumerate(days):
        land(spark, landing, [*[("a", 1.0, day * DAY, "x", "1.1.1.1") for day in batch], null], f"f{k}")
        if k % 2:
            run()
    run()
    got = [r.event_ts for r in sink.read(spark, SCHEMA).collect()]
    assert sorted(t // DAY for t in got if t is not None) == [3, 20, 21, 22] and got.count(None) == 1


def test_change_log_order_does_not_matter(spark, scratch):
    base = new_dir(scratch, "ch")
    landing = os.path.join(base, "landing")
    schema = jobs.REPORT_CHANGE_SCHEMA
    newer = [(2, 1, "update", "n", "t2", 20, "2026-01-02 00:00:00"), (3, 2, " DELETE ", None, None, None, "2026-01-01 00:00:00")]
    older = [(1, 1, "update", "o", "t1", 10, "2026-01-01 00:00:00"), (2, 1, "update", "n", "t2", 20, "2026-01-02 00:00:00"),
             (4, 9, "update", "new", "t9", 9, "2026-01-01 00:00:00"), (5, 3, "bogus", None, None, 1, "2026-01-05 00:00:00")]
    for name, rows in (("f1", newer), ("f2", older)):
        spark.createDataFrame(rows, "change_id long, id long, action string, category string, title string, sales_count long, changed_at string") \
            .withColumn("changed_at", F.to_timestamp("changed_at")).coalesce(1).write.parquet(os.path.join(landing, name))
    winners = KeyedTable(os.path.join(base, "winners"), ("id",))
    stream = jobs.read_stream(spark, landing + "/*/*.parquet", schema, 1)
    jobs.run_until_caught_up(jobs.report_changes_upsert(stream, winners, os.path.join(base, "ckpt")))
    rows = spark.createDataFrame(
        [(1, "a", "x", 1), (2, "b", "y", 2), (3, "c", "z", 3)], "id long, category string, title string, sales_count long"
    )
    wschema = "id long, act string, category string, title string, sales_count long, changed_at timestamp, change_id long"
    got = sorted(tuple(r) for r in jobs.apply_winners(rows, winners.read(spark, wschema)).collect())
    assert got == [(1, "n", "t2", 20), (3, "c", "z", 3), (9, "new", "t9", 9)]


def test_purchase_ingest_restart_exactly_once(spark, scratch):
    base = new_dir(scratch, "ingest")
    landing = os.path.join(base, "landing")
    schema = jobs.DROP_LINE_SCHEMA
    # Made-up landed files, including a header line and a malformed line.
    files = {
        "f1": [("f1.csv", "2026-01-02 00:00:00", 1, "good,sum,timestamp,category,ip"),
               ("f1.csv", "2026-01-02 00:00:00", 2, "a,1.5,10,x,1.1.1.1")],
        "f2": [("f2.csv", "2026-01-03 00:00:00", 1, "b,2,20,y,1.1.1.2"),
               ("f2.csv", "2026-01-03 00:00:00", 2, "c,2,30")],
        "f3": [("f3.csv", "2026-01-04 00:00:00", 1, "d,3,40,z,")],
    }

    def land_lines(name):
        spark.createDataFrame(files[name], "file_name string, landed_at string, line_no long, line string") \
            .withColumn("landed_at", F.to_timestamp("landed_at")).coalesce(1).write.parquet(os.path.join(landing, name))

    good, bad = AppendTable(os.path.join(base, "good")), AppendTable(os.path.join(base, "bad"))
    ckpt = os.path.join(base, "ckpt")

    def run():
        stream = jobs.read_stream(spark, landing + "/*/*.parquet", schema, 1)
        jobs.run_until_caught_up(jobs.purchase_ingest(stream, good, bad, ckpt))

    land_lines("f1")
    land_lines("f2")
    run()
    land_lines("f3")
    run()
    run()
    rows = good.read(spark, "file_name string, line_no long, " + SCHEMA).collect()
    assert sorted((r.file_name, r.line_no) for r in rows) == [("f1.csv", 2), ("f2.csv", 1), ("f3.csv", 1)]
    quarantined = bad.read(spark, "file_name string, line_no long, line string, reason string").collect()
    assert sorted((r.file_name, r.reason) for r in quarantined) == [("f1.csv", "amount"), ("f2.csv", "field_count")]


def test_purchase_ingest_takes_all_landed_files_at_once(spark, scratch, monkeypatch):
    landing = os.path.join(new_dir(scratch, "once"), "landing")
    for k in range(3):  # made-up lines
        lines = spark.createDataFrame([(f"f{k}.csv", 1, f"a,{k},10,x,1.1.1.1")], "file_name string, line_no long, line string")
        lines.withColumn("landed_at", F.current_timestamp()).coalesce(1).write.parquet(os.path.join(landing, f"f{k}"))
    batches, write = set(), AppendTable.write
    monkeypatch.setattr(AppendTable, "write", lambda self, df, n: (batches.add(n), write(self, df, n)))
    good, bad = stream_reports.run_purchase_ingest(spark, landing + "/*/*.parquet")
    assert sorted(r.amount for r in good.collect()) == [0.0, 1.0, 2.0] and not bad.count()
    assert batches == {0}
