"""Purchase history profiling: repeats, spellings, address states, buyers and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmap.functions import ip as ipf
from spendmap.functions.columns import with_columns_once
from spendmap.operators.sales import top_n

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
SESSION_GAP_MS = 1_800_000

# Register count of the HyperLogLog sketches (2^16): about 0.4% relative
# standard error, and exact counts while a group holds few values.
SKETCH_LG_K = 16
# Relative rank error of percentile_approx is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Purchases that one task groups at a time.
TASK_PURCHASES = 500_000


def event_day(ts_ms: Column | str = "event_ts") -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session time zone."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.date_from_unix_date(F.floor(ts / DAY_MS).cast("int"))


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """One row per distinct purchase with ``copies``, the number of equal input rows.

    Few purchases repeat, so counting them before the shuffle would only hold most
    rows of a task in memory. They are counted after it, in as many parts as the
    number of rows asks for (one pass that reads no columns).
    """
    cols = ["good", "amount", "event_ts", "category", "ip"]
    least = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(least, purchases.count() // TASK_PURCHASES + 1)
    # Without the amount: Spark groups by a normalised form of doubles, which would need a second shuffle.
    placed = purchases.repartition(parts, "good", "event_ts", "category", "ip")
    return placed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def strip_white(text: Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def category_spelling_variants(purchases: DataFrame) -> DataFrame:
    """Raw category spellings that normalise (trim, lower-case) to a shared name."""
    spellings = (
        purchases.where(F.col("category").isNotNull())
        .groupBy(F.col("category").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("purchases"))
        .withColumn("normalized", F.lower(strip_white(F.col("spelling"))))
    )
    shared = (
        spellings.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") >= 2)
        .select("normalized")
    )
    return spellings.join(shared, "normalized", "left_semi").select(
        "normalized", "spelling", "purchases"
    )


def ip_state(ip: Column | str = "ip") -> Column:
    """``null``, ``valid``, ``padded`` (valid once trimmed), ``ipv6`` or ``invalid``."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    return (
        F.when(ip.isNull(), F.lit("null"))
        .when(ipf.ipv4_to_long(ip).isNotNull(), F.lit("valid"))
        .when(ipf.ipv4_to_long(F.trim(ip)).isNotNull(), F.lit("padded"))
        .when(ip.contains(":"), F.lit("ipv6"))
        .otherwise(F.lit("invalid"))
    )


def ip_validity_summary(purchases: DataFrame) -> DataFrame:
    """Purchases and spend by the state of their address text."""
    return purchases.groupBy(ip_state().alias("state")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")
    )


def top_buyer_ips(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses (exact text) with most purchases and their share of all rows."""
    all_rows = purchases.select(F.count(F.lit(1))).scalar()
    per_ip = (
        purchases.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total"))
    )
    top = top_n(per_ip, [F.col("purchases").desc(), F.col("ip").asc()], n)
    return top.select(
        F.col("rank").cast("int"), "ip", "purchases", "total",
        (F.col("purchases") / all_rows).alias("share"),
    )


def daily_category_counts(purchases: DataFrame) -> DataFrame:
    """Purchases and spend per (UTC event day, category)."""
    return purchases.groupBy(event_day().alias("day"), "category").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")
    )


def _sessions(df: DataFrame, keys: list[str], start: str, end: str, gap_ms: int) -> DataFrame:
    """Number sessions inside each key group: a new one starts after a gap over ``gap_ms``."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(prev_end.isNull() | (F.col(start) - prev_end > gap_ms), 1).otherwise(0)
    return df.withColumn("_new", new).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def session_slots(purchases: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Purchases of valid addresses summed per time slot of ``gap_ms``: pieces of sessions.

    Purchases of an address within one slot always belong to one session, so
    they are summed in every task before anything is put in order. An address has
    at most (time span / gap) slots, however many purchases it makes.
    """
    return (
        with_columns_once(purchases.select("ip", "event_ts", "amount"), {"ip_num": ipf.ipv4_to_long("ip")})
        .where(F.col("ip_num").isNotNull())
        .groupBy("ip_num", F.floor(F.col("event_ts") / gap_ms).alias("_slot"))
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum("amount").alias("total"),
        )
        .drop("_slot")
    )


def join_sessions(pieces: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Join pieces of an address's sessions, slots or whole sessions, that lie at most ``gap_ms`` apart."""
    numbered = _sessions(pieces, ["ip_num"], "session_start", "session_end", gap_ms)
    return numbered.groupBy("ip_num", "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("purchases").alias("purchases"),
        F.sum("total").alias("total"),
    ).drop("_sid")


def buyer_sessions(purchases: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per valid buyer address: runs of purchases with no gap over ``gap_ms``."""
    return join_sessions(session_slots(purchases, gap_ms), gap_ms)


def approx_amount_quantiles(purchases: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile amount per category, with exact row counts.

    ``percentile_approx`` keeps a bounded summary per group, merged across
    tasks, so a hot category never gathers its amounts in one place.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return purchases.groupBy("category").agg(
        F.count(F.lit(1)).alias("purchases"), q.alias("_q")
    ).select(
        "category",
        "purchases",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_products(purchases: DataFrame) -> DataFrame:
    """Estimated distinct products and exact purchases per category.

    The sketch skips empty text, so every name enters it behind a dot.
    """
    return purchases.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("."), "good"), SKETCH_LG_K)).alias("products"),
        F.count(F.lit(1)).alias("purchases"),
    )


def heavy_hitter_products(purchases: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products bought in at least ``min_share`` of all purchase rows, with counts and shares.

    Counts are two-phase hash aggregates (map-side combined), so they are
    exact; the total row count enters as a scalar subquery.
    """
    all_rows = purchases.select(F.count(F.lit(1))).scalar()
    per_good = (
        purchases.where(F.col("good").isNotNull())
        .groupBy("good")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    return per_good.where(F.col("est_count") >= all_rows * min_share).select(
        "good", "est_count", (F.col("est_count") / all_rows).alias("share")
    )


def refunds_by_category(purchases: DataFrame) -> DataFrame:
    """Sales, refunds (negative amounts) and zero-amount rows per category.

    ``refund_rate`` is refunds over all rows of the category; ``net_total``
    adds sales and refunds. One two-phase aggregation by category.
    """
    amount = F.col("amount")
    agg = purchases.groupBy("category").agg(
        F.count(F.when(amount > 0, 1)).alias("sales"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("sales_total"),
        F.count(F.when(amount < 0, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("refund_total"),
        F.count(F.when(amount == 0, 1)).alias("zero_amount"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(amount).alias("net_total"),
    )
    return agg.select(
        "category", "sales", "sales_total", "refunds", "refund_total", "zero_amount",
        (F.col("refunds") / F.col("_rows")).alias("refund_rate"), "net_total",
    )


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    """Purchases and spend per category and UTC hour of day (0-23) over the whole history."""
    hour = F.pmod(F.floor(F.col("event_ts") / HOUR_MS), F.lit(24)).cast("int")
    return purchases.groupBy("category", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("total")
    )
