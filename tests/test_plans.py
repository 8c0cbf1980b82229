"""Physical plans of the geo reports: equi-joins only, no Python, pruned scans."""

import os

import pytest

from spendmap.plans import geo_reports, sql_reports

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        geo_reports.spend_by_country,
        geo_reports.spend_by_country_all,
        geo_reports.top_countries,
        geo_reports.geo_join_longest,
        geo_reports.geo_join_all,
        geo_reports.geo_semi_join,
        geo_reports.unlocated_purchases,
        geo_reports.block_hit_counts,
        sql_reports.top_countries_sql,
    ],
)
def test_no_nested_loops_or_python(spark, folder, job):
    text = plan_text(job(spark, folder))
    for node in BAD_NODES:
        assert node not in text, (job.__name__, node)
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_spend_scan_reads_two_columns(spark, folder):
    df = geo_reports.spend_by_country(spark, folder)
    text = plan_text(df)
    scans = [line for line in text.splitlines() if "purchase_events" in line]
    assert scans and all("ReadSchema: struct<amount:double,ip:string>" in s for s in scans)


def test_address_parsed_once(spark, folder):
    text = plan_text(geo_reports.spend_by_country(spark, folder))
    assert text.count("RLIKE(ip") == 1
