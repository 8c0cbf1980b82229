"""Shared inputs for the jobs: purchases with address numbers and the geo index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmap.operators.geo import GeoIndex, with_ip_num
from spendmap.session import application_id
from spendmap.sources import geo, tables


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase history with ``ip_num`` (null for invalid addresses)."""
    return with_ip_num(tables.purchase_events(spark, folder))


def parse_blocks(
    spark: SparkSession, folder: str, country_field: int = geo.REGISTERED_COUNTRY_FIELD
) -> DataFrame:
    """Valid IPv4 blocks of the geo file with numeric ranges (``cidr_ranges``), from the text."""
    return geo.cidr_ranges(geo.parse_geo_lines(tables.geo_block_lines(spark, folder), country_field))


def blocks(
    spark: SparkSession, folder: str, country_field: int = geo.REGISTERED_COUNTRY_FIELD
) -> DataFrame:
    """Valid IPv4 blocks with numeric ranges, parsed once per application and folder."""
    return geo_index(spark, folder, country_field=country_field).parsed_blocks()


# Geo indexes already built in this application, each with the version of the geo file it was
# built from, by (application, folder, options).
_INDEXES: dict[tuple, tuple[tuple, GeoIndex]] = {}


def geo_index(
    spark: SparkSession,
    folder: str,
    inclusive: bool = False,
    country_field: int = geo.REGISTERED_COUNTRY_FIELD,
) -> GeoIndex:
    """Lookup tables over the geo file's valid IPv4 blocks.

    The geo file is lookup data that seldom changes, so its index is built once
    per application and folder and reused by every job, until the file is replaced.
    """
    version = tables.table_version(tables.geo_block_lines(spark, folder))
    key = (application_id(spark), folder.rstrip("/"), inclusive, country_field)
    built_from, index = _INDEXES.get(key, (None, None))
    if built_from != version:
        index = GeoIndex(parse_blocks(spark, folder, country_field), inclusive=inclusive)
        _INDEXES[key] = version, index
    return index


def clear_geo_indexes() -> None:
    """Forget the geo indexes built so far; the next job rebuilds them."""
    _INDEXES.clear()
