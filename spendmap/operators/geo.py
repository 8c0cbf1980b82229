"""Locating purchases in IP blocks: the address-in-CIDR join as an equi-join.

Spark plans a pure range condition (``lo < n < hi``) as a nested loop. Here
each block is cut into pieces along fixed-width address buckets (``n >> 16``
by default), so the join has an equality key, ``bucket``, and the range test
only runs against the few pieces of the address's own bucket.

Two lookup tables are derived from the blocks:

* **pieces**: one row per (block line, bucket) with the part of the block's
  matchable range inside the bucket. Joining on it pairs an address with
  *every* block line that contains it ("all" matching).
* **segments**: the blocks flattened into disjoint address ranges, each
  labelled with the block that longest-prefix matching chooses (largest
  prefix, then smallest country id, then lowest line number). Because
  segments are disjoint, an address meets at most one, so choosing the
  longest prefix needs no aggregation per purchase and no row id.

Both tables are derived from the geo file alone, so their size does not grow
with the purchases. They are materialised once (reliable checkpoint), their
row count is checked, and they are broadcast only below a row limit; above it
the join is left to Spark as a shuffled join on ``bucket``, where adaptive
execution splits the hot bucket of a skewed address.

By default the network and broadcast addresses of a block match nothing
(so /31 and /32 blocks contain no address); ``inclusive=True`` makes the
whole range match.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmap.functions import ip as ipf
from spendmap.functions.columns import with_columns_once

DEFAULT_BUCKET_BITS = 16
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# Buckets with more lookup rows than this are keyed at the finer resolution.
DEFAULT_DENSE_ENTRIES = 16
FINE_BITS = 8
# Fine keys start above every coarse key (coarse keys are below 2^32).
FINE_KEY_BASE = 1 << 40


def with_ip_num(df: DataFrame, ip_col: str = "ip", out_col: str = "ip_num") -> DataFrame:
    """Add the numeric IPv4 value of ``ip_col``; null when the text is not a valid address.

    The address text is parsed once per row, however many filters, keys and
    projections downstream use the number.
    """
    return with_columns_once(df, {out_col: ipf.ipv4_to_long(ip_col)})


def block_pieces(
    blocks: DataFrame, inclusive: bool = False, bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Cut each block's matchable range into per-bucket pieces.

    Input needs ``range_lo, range_hi`` (inclusive bounds); all other columns
    are carried along. Output adds ``bucket, piece_lo, piece_hi``. Blocks
    whose matchable range is empty (/31 and /32 when edges are excluded)
    give no pieces.
    """
    edge = 0 if inclusive else 1
    lo = F.col("range_lo") + edge
    hi = F.col("range_hi") - edge
    width = 1 << bucket_bits
    pieces = (
        blocks.where(F.col("range_lo").isNotNull())
        .withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(F.col("_lo") <= F.col("_hi"))
        .withColumn(
            "bucket",
            F.explode(
                F.sequence(
                    F.shiftright(F.col("_lo"), bucket_bits), F.shiftright(F.col("_hi"), bucket_bits)
                )
            ),
        )
    )
    bucket_start = F.col("bucket") * width
    return pieces.withColumn("piece_lo", F.greatest(F.col("_lo"), bucket_start)).withColumn(
        "piece_hi", F.least(F.col("_hi"), bucket_start + (width - 1))
    ).drop("_lo", "_hi")


def longest_prefix_segments(
    blocks: DataFrame, inclusive: bool = False, bucket_bits: int = DEFAULT_BUCKET_BITS
) -> DataFrame:
    """Flatten blocks into disjoint labelled segments, per bucket.

    Columns: ``bucket, seg_lo, seg_hi, country_id, prefix_len, network,
    line_no, range_lo, range_hi`` where the last six describe the chosen
    block: largest ``prefix_len``, then smallest ``country_id``, then lowest
    ``line_no``. Adjacent segments may carry the same label; see
    :func:`merge_adjacent_ranges` for maximal runs.

    Boundaries are sorted with a window partitioned by bucket, so no task
    holds more than one bucket's blocks.
    """
    pieces = block_pieces(blocks, inclusive, bucket_bits).select(
        "bucket", "piece_lo", "piece_hi", "line_no", "network", "country_id",
        "prefix_len", "range_lo", "range_hi",
    )
    # Boundary points may repeat; a repeated point only yields an empty
    # segment, which is dropped, so no separate de-duplication shuffle is needed.
    points = pieces.select("bucket", F.col("piece_lo").alias("p")).union(
        pieces.select("bucket", (F.col("piece_hi") + 1).alias("p"))
    )
    by_bucket = Window.partitionBy("bucket").orderBy("p")
    segments = (
        points.withColumn("next_p", F.lead("p").over(by_bucket))
        .where(F.col("next_p") > F.col("p"))
        .select("bucket", F.col("p").alias("seg_lo"), (F.col("next_p") - 1).alias("seg_hi"))
    )
    # The blocks covering a segment are among the aligned CIDRs containing its
    # first address, one per prefix length, so labelling is an equi-join on
    # (first address of the candidate, prefix length), linear in the segments.
    edge = 0 if inclusive else 1
    size = ipf.cidr_block_size(F.col("q"))
    candidates = segments.select("*", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("q"))
    candidates = candidates.withColumn("c_lo", F.col("seg_lo") - F.pmod(F.col("seg_lo"), size))
    keyed_blocks = blocks.select(
        F.col("range_lo").alias("c_lo"), F.col("prefix_len").alias("q"),
        "line_no", "network", "country_id", "prefix_len", "range_lo", "range_hi",
    )
    covered = candidates.join(keyed_blocks, ["c_lo", "q"]).where(
        (F.col("seg_lo") >= F.col("range_lo") + edge) & (F.col("seg_hi") <= F.col("range_hi") - edge)
    )
    choice = F.min(
        F.struct(
            (-F.col("prefix_len")).alias("neg_prefix"),
            F.col("country_id").alias("country_id"),
            F.col("line_no").alias("line_no"),
            F.col("network").alias("network"),
            F.col("range_lo").alias("range_lo"),
            F.col("range_hi").alias("range_hi"),
        )
    ).alias("c")
    best = covered.groupBy("bucket", "seg_lo", "seg_hi").agg(choice)
    return best.select(
        "bucket",
        "seg_lo",
        "seg_hi",
        F.col("c.country_id").alias("country_id"),
        (-F.col("c.neg_prefix")).alias("prefix_len"),
        F.col("c.network").alias("network"),
        F.col("c.line_no").alias("line_no"),
        F.col("c.range_lo").alias("range_lo"),
        F.col("c.range_hi").alias("range_hi"),
    )


def keyed_lookup(
    table: DataFrame,
    lo: str,
    hi: str,
    fine_bits: int,
    dense_entries: int,
) -> tuple[DataFrame, DataFrame]:
    """Give each lookup row its join keys at one of two resolutions.

    Rows of a coarse bucket holding at most ``dense_entries`` rows keep the
    bucket as their key; rows of a denser bucket get one key per fine bucket
    (``n >> fine_bits``) they touch, offset above every coarse key. A probe
    then checks only the few rows of its key. Returns the keyed table and the
    dense buckets, whose number is bounded by the count of coarse buckets.
    """
    counts = table.groupBy("bucket").agg(F.count(F.lit(1)).alias("_entries"))
    fine = F.transform(
        F.sequence(F.shiftright(F.col(lo), fine_bits), F.shiftright(F.col(hi), fine_bits)),
        lambda k: k + FINE_KEY_BASE,
    )
    keys = F.when(F.col("_entries") > dense_entries, fine).otherwise(F.array(F.col("bucket")))
    keyed = table.join(counts, "bucket").select("*", F.explode(keys).alias("key")).drop("_entries")
    dense = counts.where(F.col("_entries") > dense_entries).select("bucket")
    return keyed, dense


def cache_small(df: DataFrame) -> DataFrame:
    """Cache an intermediate table derived from the geo file and compute it once.

    Used for tables that feed a checkpointed result; if an executor is lost,
    Spark recomputes the cached blocks from their short lineage.
    """
    cached = df.cache()
    cached.count()
    return cached


def materialize(df: DataFrame) -> DataFrame:
    """Materialise a small derived table once.

    With a checkpoint folder configured (``spark.checkpoint.dir``, a shared
    reliable file system on a cluster), the table is checkpointed there,
    which cuts its lineage: lost executors re-read it instead of recomputing
    it. Without one it is cached and counted; a lost block is then
    recomputed from its (short) lineage.
    """
    from spendmap.session import configured_checkpoint_dir

    if configured_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    cached = df.cache()
    cached.count()
    return cached


def broadcast_if_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Broadcast hint for a materialised table whose row count is at most ``max_rows``."""
    rows = df.count()
    return (F.broadcast(df) if rows <= max_rows else df), rows


@dataclass
class GeoIndex:
    """Lookup tables for locating addresses in a set of blocks.

    ``blocks`` holds at least ``line_no, network, country_id, prefix_len,
    range_lo, range_hi`` (as :func:`spendmap.sources.geo.cidr_ranges` gives).
    The lookup tables are built on first use, materialised, size-checked and
    reused by every join made through this index.

    Join keys come at two resolutions (see :func:`keyed_lookup`): a probe looks
    up its coarse bucket, or its fine bucket when the coarse one is dense, so
    the range test runs against at most ``dense_entries`` rows per probe even
    where small blocks crowd one coarse bucket. Which buckets are dense is
    a table of at most 2^(32 - bucket_bits) rows, broadcast to the probe side.
    """

    blocks: DataFrame
    inclusive: bool = False
    bucket_bits: int = DEFAULT_BUCKET_BITS
    fine_bits: int = FINE_BITS
    dense_entries: int = DEFAULT_DENSE_ENTRIES
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
    sizes: dict = field(default_factory=dict, init=False)
    _parsed: DataFrame | None = field(default=None, init=False, repr=False)
    _tables: dict = field(default_factory=dict, init=False, repr=False)

    def parsed_blocks(self) -> DataFrame:
        """The blocks, parsed once and materialised, so no text parsing is repeated downstream."""
        if self._parsed is None:
            self._parsed = cache_small(
                self.blocks.select(
                    "line_no", "network", "country_id", "prefix_len", "range_lo", "range_hi"
                ).where(F.col("range_lo").isNotNull())
            )
        return self._parsed

    def _lookup(self, kind: str) -> tuple[DataFrame, DataFrame | None]:
        """(keyed lookup table, dense buckets or None) for ``segments`` or ``pieces``."""
        if kind not in self._tables:
            if kind == "segments":
                table = longest_prefix_segments(self.parsed_blocks(), self.inclusive, self.bucket_bits)
                table = table.withColumnRenamed("seg_lo", "lo").withColumnRenamed("seg_hi", "hi")
            else:
                table = block_pieces(self.parsed_blocks(), self.inclusive, self.bucket_bits)
                table = table.withColumnRenamed("piece_lo", "lo").withColumnRenamed("piece_hi", "hi")
            keyed, dense = keyed_lookup(
                cache_small(table), "lo", "hi", self.fine_bits, self.dense_entries
            )
            keyed, self.sizes[kind] = broadcast_if_small(materialize(keyed), self.max_broadcast_rows)
            dense = cache_small(dense)
            dense_rows = dense.count()
            self.sizes[kind + "_dense_buckets"] = dense_rows
            # At most 2^(32 - bucket_bits) rows: a proven bound, so always broadcast.
            self._tables[kind] = (keyed, F.broadcast(dense) if dense_rows else None)
        return self._tables[kind]

    def segments(self) -> DataFrame:
        """Disjoint labelled segments with their join ``key`` (``lo``, ``hi`` inclusive)."""
        return self._lookup("segments")[0]

    def pieces(self) -> DataFrame:
        """Per-bucket block pieces with their join ``key`` (``lo``, ``hi`` inclusive)."""
        return self._lookup("pieces")[0]

    def _probe(self, df: DataFrame, ip_num: str, kind: str) -> DataFrame:
        """Add ``_key``: the lookup key of each row's address (-1 for invalid addresses)."""
        coarse = F.coalesce(F.shiftright(F.col(ip_num), self.bucket_bits), F.lit(-1).cast("long"))
        dense = self._lookup(kind)[1]
        if dense is None:
            return df.withColumn("_key", coarse)
        flagged = df.join(dense.select(F.col("bucket").alias("_dense")), coarse == F.col("_dense"), "left")
        fine = F.shiftright(F.col(ip_num), self.fine_bits) + FINE_KEY_BASE
        key = F.when(F.col("_dense").isNotNull(), fine).otherwise(coarse)
        return flagged.withColumn("_key", key).drop("_dense")

    def _join(self, df: DataFrame, ip_num: str, kind: str, columns, how: str) -> DataFrame:
        table = self._lookup(kind)[0].select(
            F.col("key").alias("_lkey"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), *columns
        )
        probe = self._probe(df, ip_num, kind)
        cond = (
            (F.col("_key") == F.col("_lkey"))
            & (F.col(ip_num) >= F.col("_lo"))
            & (F.col(ip_num) <= F.col("_hi"))
        )
        return probe.join(table, cond, how).drop("_key", "_lkey", "_lo", "_hi")

    def locate(
        self,
        df: DataFrame,
        ip_num: str = "ip_num",
        how: str = "inner",
        columns: tuple[str, ...] = ("country_id", "prefix_len", "network"),
    ) -> DataFrame:
        """Attach the longest-prefix block to each row of ``df``.

        ``how="inner"`` drops rows that no block locates; ``how="left"`` keeps
        them with nulls. Each input row gives at most one output row. Extra
        block columns available: ``line_no, range_lo, range_hi``.
        """
        return self._join(df, ip_num, "segments", columns, how)

    def pairs(
        self,
        df: DataFrame,
        ip_num: str = "ip_num",
        columns: tuple[str, ...] = ("line_no", "network", "country_id"),
    ) -> DataFrame:
        """Pair each row of ``df`` with every block line that contains its address."""
        return self._join(df, ip_num, "pieces", columns, "inner")

    def semi(self, df: DataFrame, ip_num: str = "ip_num") -> DataFrame:
        """Rows of ``df`` whose address lies in at least one block, each row once."""
        return self._join(df, ip_num, "segments", (), "left_semi")

    def anti(self, df: DataFrame, ip_num: str = "ip_num") -> DataFrame:
        """Rows of ``df`` whose address lies in no block (invalid addresses included)."""
        return self._join(df, ip_num, "segments", (), "left_anti")


def merge_adjacent_ranges(
    ranges: DataFrame, label_cols: tuple[str, ...], lo: str = "range_lo", hi: str = "range_hi"
) -> DataFrame:
    """Merge disjoint ranges into maximal runs of consecutive addresses with the same label.

    Two ranges join a run when one ends right before the other starts and
    their labels are equal. A run is found by an equi-join of each range with
    its successor (``hi + 1 = lo``), then by pointer jumping: every range
    learns the start of its run in O(log run length) join rounds, so no task
    ever holds more than one key's rows and nothing is ordered globally.
    """
    label = [F.col(c) for c in label_cols]
    base = ranges.select(F.col(lo).alias("lo"), F.col(hi).alias("hi"), *label)
    prev = base.select(
        (F.col("hi") + 1).alias("lo"), F.col("lo").alias("prev_lo"), *label
    )
    # head: the run start reached so far; a range with no same-label
    # predecessor is its own head.
    linked = base.join(prev, ["lo", *label_cols], "left").withColumn(
        "head", F.coalesce(F.col("prev_lo"), F.col("lo"))
    ).withColumn("done", F.col("prev_lo").isNull())
    linked = materialize(linked.select("lo", "hi", *label_cols, "head", "done"))
    while linked.where(~F.col("done")).limit(1).count() > 0:
        hop = linked.select(
            F.col("lo").alias("head"),
            F.col("head").alias("next_head"),
            F.col("done").alias("next_done"),
        )
        linked = materialize(
            linked.join(hop, "head", "left").select(
                "lo",
                "hi",
                *label_cols,
                F.when(F.col("done"), F.col("head")).otherwise(F.col("next_head")).alias("head"),
                (F.col("done") | F.coalesce(F.col("next_done"), F.lit(True))).alias("done"),
            )
        )
    runs = linked.groupBy("head", *label_cols).agg(F.max("hi").alias("run_hi"))
    return runs.select(F.col("head").alias(lo), F.col("run_hi").alias(hi), *label_cols)


def filter_ip_in_subnet(
    pairs: DataFrame, ip_col: str = "ip", network_col: str = "network", inclusive: bool = False
) -> DataFrame:
    """Rows of a table of (address, CIDR) pairs whose address lies inside the pair's block."""
    return pairs.where(ipf.ip_in_subnet(ip_col, network_col, inclusive))
