from spendmap.operators import sales
from spendmap.operators.geo import with_ip_num
from spendmap.sources import geo


def totals(df):
    return {r.country_id: r.total for r in df.collect()}


def test_empty_geo_file(spark):
    empty = spark.createDataFrame([], "line_no long, line string")
    assert geo.parse_geo_lines(empty).count() == 0


def test_nested_products_round_trip(spark, data_root):
    import os

    p = spark.read.parquet(os.path.join(data_root, "odd", "purchase_events.parquet"))
    flat = sorted(map(repr, map(tuple, sales.top_products(p, 10).collect())))
    again = sorted(map(repr, map(tuple, sales.flatten_products(sales.top_products_nested(p, 10)).collect())))
    assert flat == again
