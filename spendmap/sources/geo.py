"""The IP-block-to-country file: parsing, numeric ranges and the catalog table.

The file is comma-separated with a header line::

    network,geoname_id,registered_country_geoname_id,...

Field 0 is the CIDR block and field 2 (by default) the registered country id.
Lines are split on commas with no quote handling, exactly as the file is
written. A line is kept when its country field is an optional sign followed by
ASCII digits that fit a 32-bit int, so header lines, short lines and lines with
an empty or padded country field drop out without a separate header step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmap.functions import ip as ipf
from spendmap.functions.columns import with_columns_once

INT_PATTERN = r"\A[+-]?[0-9]+\z"
REGISTERED_COUNTRY_FIELD = 2
LOCATED_COUNTRY_FIELD = 1


def strip_one_cr(line):
    """Drop a single trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def country_from_field(fields, index: int):
    """Integer value of field ``index`` when it is a strict 32-bit integer, else null."""
    raw = F.get(fields, index)
    return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))


def parse_geo_lines(
    lines: DataFrame,
    country_field: int = REGISTERED_COUNTRY_FIELD,
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Blocks with a country id: ``line_no, network, country_id``.

    ``network`` is field 0 exactly as written; IPv6 and malformed blocks are
    kept here and filtered by :func:`cidr_ranges`. Repeated lines give repeated
    rows. An empty input gives an empty result.
    """
    fields = F.split(strip_one_cr(F.col("_line")), ",", -1)
    parsed = with_columns_once(
        lines.select(F.col(line_no_col).alias("line_no"), F.col(line_col).alias("_line")),
        {
            "network": F.get(fields, 0),
            "country_id": country_from_field(fields, country_field),
        },
    )
    return parsed.where(F.col("country_id").isNotNull()).select("line_no", "network", "country_id")


def with_block_ranges(blocks: DataFrame, network_col: str = "network") -> DataFrame:
    """Add ``prefix_len, range_lo, range_hi``; null for blocks that are not valid IPv4 CIDRs."""
    return ipf.with_cidr_range(blocks, network_col=network_col)


def cidr_ranges(blocks: DataFrame, network_col: str = "network") -> DataFrame:
    """Valid IPv4 blocks with their inclusive numeric range.

    ``range_lo`` has the host bits cleared; ``range_hi = range_lo + 2^(32-p) - 1``.
    Blocks that are not valid IPv4 CIDRs (IPv6, prefix over 32, truncated
    text) are dropped.
    """
    return with_block_ranges(blocks, network_col).where(F.col("prefix_len").isNotNull())


def read_geo_file(
    spark: SparkSession, path: str, country_field: int = REGISTERED_COUNTRY_FIELD
) -> DataFrame:
    """Parse a geo CSV file (or folder of them) into ``line_no, network, country_id``.

    Lines are numbered within their file (see :mod:`spendmap.sources.lines`).
    """
    from spendmap.sources.lines import read_numbered_lines

    return parse_geo_lines(read_numbered_lines(spark, path), country_field)


def save_geo_table(spark: SparkSession, blocks: DataFrame, table_name: str) -> DataFrame:
    """Store blocks with their numeric ranges as a catalog table and read it back by name.

    Every parsed block is kept; ``prefix_len``, ``range_lo`` and ``range_hi``
    are null where the network is not a valid IPv4 block. The write replaces
    earlier content, so a rerun gives the same table.
    """
    table = with_block_ranges(blocks).select(
        "line_no", "network", "country_id", "prefix_len", "range_lo", "range_hi"
    )
    table.write.mode("overwrite").saveAsTable(table_name)
    return spark.table(table_name)


def save_locations_table(spark: SparkSession, locations: DataFrame, table_name: str) -> DataFrame:
    """Store the locations list unchanged as a catalog table and read it back by name."""
    locations.write.mode("overwrite").saveAsTable(table_name)
    return spark.table(table_name)
