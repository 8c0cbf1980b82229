"""The country report asked in SQL over registered views.

Purchases ``(ip, amount)`` and parsed blocks ``(country_id, network)`` are
registered as temporary views, the IPv4 functions as temporary SQL
functions, and one parameterised statement answers the report. Every
(purchase, block line) pair whose block strictly contains the address counts,
so overlapping and repeated lines count the purchase again.

The statement parses each address and each block once, in its own
subquery, then joins on the /16 bucket of the address as well as the
containment function: Spark cannot index a function call, so without the
equality the join would be a nested loop over all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.functions.sql_functions import register_ip_functions
from spendmap.sources import geo, tables

PURCHASES_VIEW = "purchase_ips"
BLOCKS_VIEW = "country_blocks"
RANGES_VIEW = "country_block_ranges"
PAIRS_VIEW = "address_block_pairs"

# Numeric ranges of the blocks, cached once: SQL functions are inlined, so
# computing them inside the report statement would repeat the CIDR parse in
# every expression that uses the bounds.
BLOCK_RANGES_SQL = f"""
CACHE TABLE {RANGES_VIEW} AS
SELECT country_id, cidr_lo(network) AS lo, cidr_hi(network) AS hi
FROM {BLOCKS_VIEW}
"""

TOP_COUNTRIES_ALL_BLOCKS_SQL = f"""
WITH addresses AS (
  SELECT amount, ip_num(ip) AS n FROM {PURCHASES_VIEW}
),
block_bucket_lists AS (
  SELECT country_id, lo, hi, block_buckets(lo, hi) AS buckets FROM {RANGES_VIEW} WHERE lo IS NOT NULL
),
block_buckets AS (
  SELECT country_id, lo, hi, bucket FROM block_bucket_lists LATERAL VIEW explode(buckets) b AS bucket
),
totals AS (
  SELECT b.country_id, sum(a.amount) AS total
  FROM addresses a
  JOIN block_buckets b ON coalesce(ip_bucket(a.n), -1) = b.bucket AND ip_in_block(a.n, b.lo, b.hi)
  GROUP BY b.country_id
)
SELECT CAST(row_number() OVER (ORDER BY round(total, 6) DESC, country_id) AS INT) AS rank, country_id, total
FROM (SELECT * FROM totals ORDER BY round(total, 6) DESC, country_id LIMIT :n)
"""


def register_views(spark: SparkSession, purchases: DataFrame, blocks: DataFrame) -> None:
    """Expose purchases and blocks to SQL and register the IPv4 functions."""
    purchases.select("ip", "amount").createOrReplaceTempView(PURCHASES_VIEW)
    blocks.select("country_id", "network").createOrReplaceTempView(BLOCKS_VIEW)
    register_ip_functions(spark)
    spark.catalog.dropTempView(RANGES_VIEW)
    spark.sql(BLOCK_RANGES_SQL)


def top_countries_all_blocks_sql(spark: SparkSession, n: int = 10) -> DataFrame:
    """Run the report statement over the registered views."""
    return spark.sql(TOP_COUNTRIES_ALL_BLOCKS_SQL, args={"n": n})


def top_countries_sql(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Register a folder's purchases and geo blocks and answer the report in SQL."""
    register_views(
        spark,
        tables.purchase_events(spark, folder),
        geo.parse_geo_lines(tables.geo_block_lines(spark, folder)),
    )
    return top_countries_all_blocks_sql(spark, n)


def ip_in_subnet_sql(spark: SparkSession, pairs_view: str) -> DataFrame:
    """Evaluate the SQL containment function over a view of ``(ip, network)`` pairs."""
    register_ip_functions(spark)
    return spark.sql(
        f"SELECT *, ip_in_subnet(ip, network) AS inside FROM IDENTIFIER(:v)", args={"v": pairs_view}
    )


def sql_ip_in_subnet(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored pair with the answer of the SQL containment function."""
    tables.address_block_pairs(spark, folder).createOrReplaceTempView(PAIRS_VIEW)
    return ip_in_subnet_sql(spark, PAIRS_VIEW)
