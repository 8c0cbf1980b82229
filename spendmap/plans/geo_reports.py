"""Geo reports: locating purchases in the IP-block file and aggregating by country.

Address validity, block validity and matching rules are those of
:mod:`spendmap.functions.ip` and :mod:`spendmap.operators.geo`: network and
broadcast addresses match nothing unless a report says otherwise, and among
several containing blocks the one with the largest prefix wins, then the
smallest country id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.operators import buyers, sales, spend
from spendmap.operators.behaviour import SKETCH_LG_K, event_day
from spendmap.operators.ipv6_location import locate_ipv6
from spendmap.operators import geo as geo_ops
from spendmap.operators.geo import materialize
from spendmap.plans import common
from spendmap.sources import geo, tables
from spendmap.sources.tables import PURCHASE_COLUMNS


def read_geo_blocks(spark: SparkSession, folder: str, country_field: int = 2) -> DataFrame:
    """Parsed geo lines with a country id: ``line_no, network, country_id``."""
    return geo.parse_geo_lines(tables.geo_block_lines(spark, folder), country_field)


def cidr_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Valid IPv4 blocks with ``prefix_len, range_lo, range_hi``."""
    return common.blocks(spark, folder).select(
        "line_no", "network", "country_id", "prefix_len", "range_lo", "range_hi"
    )


def normalize_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the numeric value of its address (null when invalid)."""
    return common.purchases(spark, folder).select(*PURCHASE_COLUMNS, "ip_num")


def subnets_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, the sorted network texts of all its geo lines."""
    blocks = read_geo_blocks(spark, folder)
    return blocks.groupBy("country_id").agg(
        F.array_sort(F.collect_list("network")).alias("networks"),
        F.count(F.lit(1)).alias("blocks"),
    )


def spend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend and purchases per country under longest-prefix matching."""
    return spend.spend_by_country(common.purchases(spark, folder), common.geo_index(spark, folder))


def spend_by_country_all(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per country over every matching (purchase, block line) pair."""
    return spend.spend_by_country_all(
        common.purchases(spark, folder), common.geo_index(spark, folder)
    )


def top_countries(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest located spend."""
    return spend.top_countries(spend_by_country(spark, folder), n)


def top_countries_all_blocks(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top countries where a purchase counts once per containing geo line."""
    return spend.top_countries(spend_by_country_all(spark, folder), n)


def top_countries_inclusive(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top countries when blocks include their network and broadcast addresses."""
    index = common.geo_index(spark, folder, inclusive=True)
    return spend.top_countries(spend.spend_by_country(common.purchases(spark, folder), index), n)


def top_countries_by_located_field(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top countries using the located-country field (field 1) of the geo file."""
    index = common.geo_index(spark, folder, country_field=geo.LOCATED_COUNTRY_FIELD)
    return spend.top_countries(spend.spend_by_country(common.purchases(spark, folder), index), n)


def country_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Every located country with its share and cumulative share of located spend."""
    return spend.country_spend_share(spend_by_country(spark, folder))


def geo_join_longest(spark: SparkSession, folder: str) -> DataFrame:
    """Each located purchase with its longest-prefix block."""
    located = common.geo_index(spark, folder).locate(
        common.purchases(spark, folder), columns=("network", "country_id", "prefix_len")
    )
    return located.select(*PURCHASE_COLUMNS, "network", "country_id", "prefix_len")


def geo_join_all(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase paired with every block line that contains it."""
    paired = common.geo_index(spark, folder).pairs(common.purchases(spark, folder))
    return paired.select(*PURCHASE_COLUMNS, "line_no", "network", "country_id")


def geo_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases inside at least one block, each input row once."""
    kept = common.geo_index(spark, folder).semi(common.purchases(spark, folder))
    return kept.select(*PURCHASE_COLUMNS)


def located(spark: SparkSession, folder: str, columns=("country_id",)) -> DataFrame:
    """Purchases that a block locates, with the chosen block's columns."""
    return common.geo_index(spark, folder).locate(common.purchases(spark, folder), columns=columns)


def category_country_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend per (located country, category)."""
    return located(spark, folder).groupBy("country_id", "category").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")
    )


def top_categories_per_country(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """For every located country, its ``n`` most purchased categories."""
    matrix = category_country_matrix(spark, folder)
    ranked = sales.top_n_per_group(
        matrix,
        ["country_id"],
        [F.col("purchases").desc(), F.col("category").asc_nulls_last()],
        n,
    )
    return ranked.select("country_id", F.col("rank").cast("int"), "category", "purchases")


def daily_spend_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Located spend and purchases per country per UTC event day."""
    day = event_day().alias("day")
    return located(spark, folder).groupBy(day, "country_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")
    )


def countries_without_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Countries owning valid blocks that receive no located purchase."""
    block_counts = common.blocks(spark, folder).groupBy("country_id").agg(
        F.count(F.lit(1)).alias("blocks")
    )
    hit = spend_by_country(spark, folder).select("country_id")
    return block_counts.join(hit, "country_id", "left_anti")


def top_countries_named(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top countries with code, name and continent from the locations list."""
    top = top_countries(spark, folder, n)
    names = tables.geo_locations(spark, folder).select(
        "geoname_id", "country_iso_code", "country_name", "continent_name"
    )
    named = top.join(names, top.country_id.cast("long") == names.geoname_id, "left")
    return named.select(
        "rank", "country_id", "total", "country_iso_code", "country_name", "continent_name"
    )


def spend_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Located spend, purchases and countries per continent."""
    per_country = spend_by_country(spark, folder)
    continents = tables.geo_locations(spark, folder).select(
        F.col("geoname_id").alias("_gid"), "continent_code"
    )
    joined = per_country.join(continents, per_country.country_id == continents._gid, "left")
    return joined.groupBy("continent_code").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("purchases").alias("purchases"),
        F.sum("total").alias("total"),
    )


def address_spend(spark: SparkSession, folder: str) -> DataFrame:
    """``ip_num, purchases, amount``: rows and their total per valid address, stored for several joins.

    The purchases are read once, and the hot address is combined inside each map
    task before the shuffle. What follows joins this smaller table.
    """
    p = common.purchases(spark, folder).where(F.col("ip_num").isNotNull())
    return materialize(
        p.groupBy("ip_num").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount"))
    )


def match_mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, spend under longest-prefix, all-blocks and edge-inclusive matching."""
    addresses = address_spend(spark, folder)
    strict, edges = common.geo_index(spark, folder), common.geo_index(spark, folder, inclusive=True)
    matches = {
        "longest_total": strict.locate(addresses, columns=("country_id",)),
        "all_total": strict.pairs(addresses, columns=("country_id",)),
        "inclusive_total": edges.locate(addresses, columns=("country_id",)),
    }
    every = reduce(
        DataFrame.unionByName,
        [rows.select("country_id", "amount", F.lit(name).alias("mode")) for name, rows in matches.items()],
    )
    totals = [F.sum(F.when(F.col("mode") == name, F.col("amount"))) for name in matches]
    return every.groupBy("country_id").agg(
        *[F.coalesce(total, F.lit(0.0)).alias(name) for total, name in zip(totals, matches)]
    )


def address_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """``ip_num, purchases``: purchase rows per valid address number.

    The hot address is combined inside each map task before the shuffle.
    """
    p = common.purchases(spark, folder).where(F.col("ip_num").isNotNull())
    return p.groupBy("ip_num").agg(F.count(F.lit(1)).alias("purchases"))


def multi_block_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses strictly inside two or more geo lines, with the competing countries."""
    addresses = address_purchases(spark, folder)
    paired = common.geo_index(spark, folder).pairs(addresses, columns=("country_id",))
    per_address = paired.groupBy("ip_num").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.array_sort(F.collect_set("country_id")).alias("countries"),
        F.first("purchases").alias("purchases"),
    )
    return per_address.where(F.col("blocks") >= 2).select("ip_num", "blocks", "countries", "purchases")


def address_country_map(
    spark: SparkSession, folder: str, table_name: str = "address_country_map"
) -> DataFrame:
    """Each distinct valid address with its longest-prefix country, written as a catalog table.

    Later jobs can join purchases to this table on ``ip_num`` instead of
    repeating the range join.
    """
    addresses = address_purchases(spark, folder)
    mapped = common.geo_index(spark, folder).locate(
        addresses, how="left", columns=("country_id", "prefix_len")
    ).select("ip_num", "country_id", "prefix_len", "purchases")
    mapped.write.mode("overwrite").saveAsTable(table_name)
    return spark.table(table_name)


def unlocated_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that no block locates, counted by reason.

    Each purchase is looked up twice in the same pass: strictly inside the
    blocks, and with their edges.
    """
    p = common.purchases(spark, folder).select("ip", "ip_num", "amount")
    strict, edges = common.geo_index(spark, folder), common.geo_index(spark, folder, inclusive=True)
    lost = strict.anti(p)
    looked_up = edges.locate(lost, how="left", columns=("country_id",))
    reason = (
        F.when(F.col("ip").isNull(), "null_ip")
        .when(F.col("ip_num").isNull(), "invalid_ip")
        .when(F.col("country_id").isNotNull(), "block_edge")
        .otherwise("no_block")
    )
    return looked_up.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")
    )


def block_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per geo line: purchases it contains, purchases it is chosen for and their spend."""
    addresses = address_spend(spark, folder)
    index = common.geo_index(spark, folder)
    contained = (
        index.pairs(addresses, columns=("line_no",))
        .groupBy("line_no")
        .agg(F.sum("purchases").alias("contained"))
    )
    chosen = (
        index.locate(addresses, columns=("range_lo", "prefix_len", "country_id"))
        .groupBy("range_lo", "prefix_len", "country_id")
        .agg(F.sum("purchases").alias("chosen"), F.sum("amount").alias("chosen_total"))
    )
    lines = common.blocks(spark, folder).select(
        "line_no", "network", "country_id", "prefix_len", "range_lo"
    )
    out = lines.join(contained, "line_no", "left").join(
        chosen, ["range_lo", "prefix_len", "country_id"], "left"
    )
    return out.select(
        "line_no",
        "network",
        "country_id",
        F.coalesce("contained", F.lit(0)).cast("long").alias("contained"),
        F.coalesce("chosen", F.lit(0)).cast("long").alias("chosen"),
        F.coalesce("chosen_total", F.lit(0.0)).alias("chosen_total"),
    )


def approx_distinct_buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyer addresses and exact purchases per located country.

    Distinct addresses are counted with a mergeable HyperLogLog sketch per
    country, so no task ever holds a country's address set.
    """
    return located(spark, folder).groupBy("country_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip_num", SKETCH_LG_K)).alias("buyers"),
        F.count(F.lit(1)).alias("purchases"),
    )


def top_products_per_country(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every located country, its ``n`` most purchased products.

    Ranked by purchases descending, then product ascending with null last.
    The per-country limit runs before the shuffle, so a country with many
    products sends at most ``n`` rows per map task.
    """
    counts = located(spark, folder).groupBy("country_id", "good").agg(
        F.count(F.lit(1)).alias("sales_count")
    )
    ranked = sales.top_n_per_group(
        counts, ["country_id"], [F.col("sales_count").desc(), F.col("good").asc_nulls_last()], n
    )
    return ranked.select("country_id", F.col("rank").cast("int"), "good", "sales_count")


def locate_ipv6_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases made from IPv6 addresses, with the country of the longest matching IPv6 block."""
    purchases = tables.purchase_events(spark, folder).select(*PURCHASE_COLUMNS)
    return locate_ipv6(purchases, read_geo_blocks(spark, folder))


def _with_day_and_country(spark: SparkSession, folder: str) -> DataFrame:
    """All purchases with their event day, and the country that locates them or null."""
    index = common.geo_index(spark, folder)
    located = index.locate(common.purchases(spark, folder), how="left", columns=("country_id",))
    return located.withColumn("day", event_day())


def spend_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, spend and distinct buyers by day, country and category, with every subtotal."""
    return buyers.spend_cube(_with_day_and_country(spark, folder))


def rolling_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and distinct buyers of the last seven days, for every day and country."""
    daily = buyers.with_buyer_sketch(_with_day_and_country(spark, folder), ["day", "country_id"])
    return buyers.rolling_buyers(materialize(daily)).select("day", "country_id", "purchases", "buyers")


def filter_ip_in_subnet(spark: SparkSession, folder: str) -> DataFrame:
    """The stored pairs of an address and a block whose address lies inside the block."""
    return geo_ops.filter_ip_in_subnet(tables.address_block_pairs(spark, folder))
