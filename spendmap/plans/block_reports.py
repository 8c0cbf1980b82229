"""Reports on the geo file's blocks: audit, nesting, address space, unions and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.operators import blocks as block_ops
from spendmap.plans import common
from spendmap.sources import geo, tables


def geo_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every geo line classified, with repeat flag and parsed country."""
    return block_ops.audit_lines(tables.geo_block_lines(spark, folder))


def block_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid block line: nesting depth and smallest enclosing range."""
    return block_ops.block_parents(common.blocks(spark, folder))


def country_address_space(spark: SparkSession, folder: str) -> DataFrame:
    """IPv4 addresses held per country and their share of all covered addresses."""
    return block_ops.country_address_space(common.blocks(spark, folder))


def collapse_country_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's blocks rewritten as the fewest covering CIDRs."""
    return block_ops.collapse_country_blocks(common.blocks(spark, folder))


def disjoint_geo_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping blocks flattened into disjoint labelled ranges."""
    return block_ops.disjoint_ranges(common.blocks(spark, folder))


def geo_catalog_table(
    spark: SparkSession, folder: str, table_name: str = "geo_blocks_catalog"
) -> DataFrame:
    """Parsed geo blocks with ranges stored as a catalog table and read back by name."""
    blocks = geo.parse_geo_lines(tables.geo_block_lines(spark, folder))
    return geo.save_geo_table(spark, blocks, table_name)


def geo_locations_catalog(
    spark: SparkSession, folder: str, table_name: str = "geo_locations_catalog"
) -> DataFrame:
    """The locations list stored as a catalog table and read back by name."""
    return geo.save_locations_table(spark, tables.geo_locations(spark, folder), table_name)
