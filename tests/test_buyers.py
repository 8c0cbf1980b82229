"""Distinct buyers at many levels against exact counts."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spendmap.operators import behaviour, buyers
from spendmap.plans import geo_reports


def close(estimate, exact):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= exact / 20


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def purchases(spark, folder):
    rows = geo_reports._with_day_and_country(spark, folder)
    return rows.select("day", "country_id", "category", "amount", "ip_num").collect()


def test_cube(spark, folder, purchases):
    exact = defaultdict(lambda: [0, 0.0, set()])
    for row in purchases:
        for level in range(8):
            split = [bool(level >> k & 1) for k in range(3)]
            group = exact[(*split, *[v if s else None for s, v in zip(split, row[:3])])]
            group[0] += 1
            group[1] += row.amount
            group[2] |= {row.ip_num} - {None}
    got = geo_reports.spend_cube(spark, folder).collect()
    assert len(got) == len(exact) == len({tuple(r[:6]) for r in got})
    for row in got:
        count, total, addresses = exact[tuple(row[:6])]
        assert row.purchases == count and close(row.buyers, len(addresses)), row
        assert row.total == pytest.approx(total, abs=1e-4, nan_ok=True)


def test_last_seven_days(spark, folder, purchases):
    last = max(r.day for r in purchases)
    exact = defaultdict(lambda: [0, set()])
    for row in purchases:
        for ahead in range(7):
            day = row.day + timedelta(days=ahead)
            if row.country_id is not None and day <= last:
                exact[day, row.country_id][0] += 1
                exact[day, row.country_id][1].add(row.ip_num)
    got = geo_reports.rolling_active_buyers(spark, folder).collect()
    assert {(r.day, r.country_id) for r in got} == set(exact) and len(got) == len(exact)
    assert all(r.purchases == exact[r[:2]][0] and close(r.buyers, len(exact[r[:2]][1])) for r in got)


def test_large_groups_stay_within_the_error(spark):
    rows = spark.range(400_000).select(
        F.lit("2026-01-01").cast("date").alias("day"),
        (F.col("id") % 7).cast("int").alias("country_id"),
        F.when(F.col("id") % 5 > 0, (F.col("id") % 5).cast("string")).alias("category"),
        F.lit(1.0).alias("amount"),
        (F.col("id") % 90_000).alias("ip_num"),
    )
    keys = ["country_id", "category"]
    exact = rows.cube(*keys).agg(F.grouping_id().alias("level"), F.countDistinct("ip_num").alias("n")).collect()
    got = buyers.spend_cube(rows).where("by_day").collect()
    got = {(r.country_id, r.category, 2 * (not r.by_country) + (not r.by_category)): r.buyers for r in got}
    assert len(got) == len(exact) and all(close(got[r.country_id, r.category, r.level], r.n) for r in exact)


def test_repeated_purchases_are_counted_in_parts_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "TASK_PURCHASES", 20, raising=False)
    purchases = [(f"g{i % 300}", -0.0 if i < 300 else 0.0, None if i % 300 == 7 else i % 300, None, "1.1.1.1") for i in range(900)]
    table = spark.createDataFrame(purchases, "good string, amount double, event_ts long, category string, ip string")
    rows = behaviour.dedup_purchases(table).withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r.good, r.copies) for r in rows) == sorted((f"g{i}", 3) for i in range(300))
    assert len({r.part for r in rows}) > 30
