"""Structure of the geo blocks themselves: nesting, unions, flattening and line audit.

CIDR blocks never partially overlap: two blocks are either disjoint or one
contains the other. A block of prefix ``p`` therefore has at most ``p``
possible enclosing blocks, one per shorter prefix ``q``, each found by
clearing the low ``32 - q`` bits of its first address. Exploding those
candidates turns every "which blocks enclose this one" question into an
equi-join, with no range join and no per-country sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions import ip as ipf
from spendmap.operators.geo import longest_prefix_segments, materialize, merge_adjacent_ranges
from spendmap.sources import geo


def _size(prefix: Column) -> Column:
    return ipf.cidr_block_size(prefix)


def ancestors(ranges: DataFrame, lo: str = "range_lo", prefix: str = "prefix_len") -> DataFrame:
    """Add ``anc_lo, anc_prefix``: one row per strictly shorter prefix (0..p-1)."""
    q = F.explode(F.sequence(F.lit(0), F.col(prefix) - 1)).alias("anc_prefix")
    with_q = ranges.where(F.col(prefix) > 0).select("*", q)
    anc_lo = F.col(lo) - F.pmod(F.col(lo), _size(F.col("anc_prefix")))
    return with_q.withColumn("anc_lo", anc_lo)


def maximal_ranges(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ranges not enclosed by another range with the same ``keys``.

    Their union equals the union of all ranges; being maximal in a laminar
    family, they are pairwise disjoint.
    """
    distinct = blocks.select(*keys, "range_lo", "prefix_len").distinct()
    enclosing = distinct.select(
        *keys, F.col("range_lo").alias("anc_lo"), F.col("prefix_len").alias("anc_prefix")
    )
    enclosed = ancestors(distinct).join(enclosing, [*keys, "anc_lo", "anc_prefix"], "left_semi")
    inner = enclosed.select(*keys, "range_lo", "prefix_len").distinct()
    return distinct.join(inner, [*keys, "range_lo", "prefix_len"], "left_anti").withColumn(
        "range_hi", F.col("range_lo") + _size(F.col("prefix_len")) - 1
    )


def country_address_space(blocks: DataFrame) -> DataFrame:
    """Per country: block lines, distinct addresses covered, and share of all covered addresses."""
    lines = blocks.groupBy("country_id").agg(F.count(F.lit(1)).alias("blocks"))
    per_country = maximal_ranges(blocks, ["country_id"]).groupBy("country_id").agg(
        F.sum(_size(F.col("prefix_len"))).alias("addresses")
    )
    covered = maximal_ranges(blocks, []).select(F.sum(_size(F.col("prefix_len")))).scalar()
    return lines.join(per_country, "country_id").select(
        "country_id", "blocks", "addresses", (F.col("addresses") / covered).alias("share")
    )


def block_parents(blocks: DataFrame) -> DataFrame:
    """Per block line: nesting depth and the smallest enclosing range with its countries."""
    ranges = blocks.groupBy("range_lo", "prefix_len").agg(
        F.array_sort(F.collect_set("country_id")).alias("countries")
    )
    anc = ancestors(blocks.select("line_no", "network", "range_lo", "prefix_len"))
    hits = anc.join(
        ranges.select(
            F.col("range_lo").alias("anc_lo"), F.col("prefix_len").alias("anc_prefix"), "countries"
        ),
        ["anc_lo", "anc_prefix"],
    )
    nearest = hits.groupBy("line_no").agg(
        F.count(F.lit(1)).alias("depth"),
        F.max_by(F.struct("anc_lo", "anc_prefix", "countries"), F.col("anc_prefix")).alias("p"),
    )
    out = blocks.select("line_no", "network").join(nearest, "line_no", "left")
    return out.select(
        "line_no",
        "network",
        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
        F.col("p.anc_lo").alias("parent_range_lo"),
        F.col("p.anc_prefix").cast("int").alias("parent_prefix_len"),
        F.col("p.countries").alias("parent_countries"),
    )


def minimal_cidrs(intervals: DataFrame, keys: list[str], lo: str = "range_lo", hi: str = "range_hi") -> DataFrame:
    """The unique smallest set of aligned CIDR blocks whose union is each interval.

    A block belongs to the set exactly when it lies inside the interval and
    its parent (the aligned block twice its size) does not.
    """
    q = F.explode(F.sequence(F.lit(0), F.lit(32))).alias("q")
    per_q = intervals.select(*keys, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"), q)
    size = _size(F.col("q"))
    first = (F.col("_lo") + size - 1) - F.pmod(F.col("_lo") + size - 1, size)
    last = (F.col("_hi") + 1) - F.pmod(F.col("_hi") + 1, size) - size
    cand = per_q.select(
        *keys, "_lo", "_hi", "q", F.explode(F.array(first, last)).alias("b_lo")
    )
    inside = (F.col("b_lo") >= F.col("_lo")) & (F.col("b_lo") + size - 1 <= F.col("_hi"))
    psize = _size(F.col("q") - 1)
    parent_lo = F.col("b_lo") - F.pmod(F.col("b_lo"), psize)
    parent_inside = (F.col("q") > 0) & (parent_lo >= F.col("_lo")) & (
        parent_lo + psize - 1 <= F.col("_hi")
    )
    kept = cand.where(inside & ~parent_inside).select(
        *keys, F.col("b_lo").alias("range_lo"), F.col("q").cast("int").alias("prefix_len")
    ).distinct()
    return kept.withColumn("range_hi", F.col("range_lo") + _size(F.col("prefix_len")) - 1)


def collapse_country_blocks(blocks: DataFrame) -> DataFrame:
    """Each country's address set rewritten as the fewest CIDR blocks."""
    maximal = maximal_ranges(blocks, ["country_id"]).select("country_id", "range_lo", "range_hi")
    runs = merge_adjacent_ranges(maximal, ("country_id",))
    cidrs = minimal_cidrs(runs, ["country_id"])
    network = F.concat(ipf.long_to_ipv4(F.col("range_lo")), F.lit("/"), F.col("prefix_len").cast("string"))
    return cidrs.select("country_id", network.alias("network"), "prefix_len", "range_lo", "range_hi")


def disjoint_ranges(blocks: DataFrame) -> DataFrame:
    """Covered addresses as maximal disjoint runs labelled by longest-prefix country."""
    segments = longest_prefix_segments(
        materialize(blocks.select("line_no", "network", "country_id", "prefix_len", "range_lo", "range_hi")),
        inclusive=True,
    ).select(F.col("seg_lo").alias("range_lo"), F.col("seg_hi").alias("range_hi"), "country_id")
    return merge_adjacent_ranges(materialize(segments), ("country_id",)).select(
        "range_lo", "range_hi", "country_id"
    )


def audit_lines(lines: DataFrame, country_field: int = geo.REGISTERED_COUNTRY_FIELD) -> DataFrame:
    """Classify every geo line: header, no_country, ipv6, bad_network, host_bits or ok."""
    text = geo.strip_one_cr(F.col("line"))
    fields = F.split(text, ",", -1)
    network = F.get(fields, 0)
    country = geo.country_from_field(fields, country_field)
    written = ipf.ipv4_to_long(F.substring_index(network, "/", 1))
    kind = (
        F.when(network == "network", F.lit("header"))
        .when(country.isNull(), F.lit("no_country"))
        .when(network.contains(":"), F.lit("ipv6"))
        .when(~ipf.is_valid_cidr(network), F.lit("bad_network"))
        .when(written != ipf.cidr_range_lo(network), F.lit("host_bits"))
        .otherwise(F.lit("ok"))
    )
    classified = lines.select("line_no", text.alias("_text"), kind.alias("kind"), country.alias("country_id"))
    first_seen = classified.groupBy("_text").agg(F.min("line_no").alias("_first"))
    return classified.join(first_seen, "_text").select(
        "line_no", "kind", (F.col("line_no") > F.col("_first")).alias("repeat"), "country_id"
    )
