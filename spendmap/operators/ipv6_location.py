"""Locating IPv6 addresses in blocks by their masked prefixes.

A block of prefix length p holds an address exactly if the address's first p bits
are the block's. So an address is looked up once for each prefix length that
occurs among the blocks, each time with an equality on the masked bits; there are
at most 129 lengths and usually a handful.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmap.functions.ipv6 import prefix_mask, with_ipv6, with_ipv6_block
from spendmap.operators.geo import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small, materialize


def ipv6_lookup(blocks: DataFrame) -> DataFrame:
    """One row for each different IPv6 block, with the smallest of its countries."""
    keyed = with_ipv6_block(blocks.select("network", "country_id")).where(F.col("prefix_len").isNotNull())
    return keyed.groupBy("prefix_len", "block_hi", "block_lo").agg(F.min("country_id").alias("country_id"))


def locate_ipv6(
    rows: DataFrame, blocks: DataFrame, ip_col: str = "ip", max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """The rows whose ``ip_col`` is an IPv6 address, each with ``country_id`` and ``prefix_len``.

    ``blocks`` has ``network`` and ``country_id``; text that is no IPv6 block is
    ignored. The longest matching prefix wins, then the smallest country id. Rows
    that no block holds keep nulls. Repeated rows are kept.

    Every different address is looked up once, so an address with very many rows
    costs no more than any other. The located addresses, and the blocks, are
    broadcast only up to ``max_broadcast_rows``.
    """
    table, _ = broadcast_if_small(materialize(ipv6_lookup(blocks)), max_broadcast_rows)
    lengths = sorted(r.prefix_len for r in table.select("prefix_len").distinct().collect())
    keyed = with_ipv6(rows.where(F.contains(F.col(ip_col), F.lit(":"))), ip_col, "_hi", "_lo").where("_hi is not null")

    addresses = keyed.select("_hi", "_lo").distinct()
    tried = addresses.withColumn("prefix_len", F.explode(F.array(*[F.lit(p) for p in lengths]).cast("array<int>")))
    high, low = prefix_mask(F.col("prefix_len"))
    tried = tried.withColumns({"block_hi": F.col("_hi").bitwiseAND(high), "block_lo": F.col("_lo").bitwiseAND(low)})
    choice = F.min(F.struct((-F.col("prefix_len")).alias("p"), "country_id")).alias("c")
    found = tried.join(table, ["prefix_len", "block_hi", "block_lo"]).groupBy("_hi", "_lo").agg(choice)
    found = found.select("_hi", "_lo", "c.country_id", (-F.col("c.p")).alias("prefix_len"))
    located, _ = broadcast_if_small(materialize(found), max_broadcast_rows)
    return keyed.join(located, ["_hi", "_lo"], "left").select(*rows.columns, "country_id", "prefix_len")
