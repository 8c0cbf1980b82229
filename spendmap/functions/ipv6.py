"""IPv6 addresses and blocks as native column expressions.

An address is 128 bits wide, held as two 64-bit integers: ``hi`` and ``lo``.
Valid text is eight groups of one to four hex digits with colons between them;
``::`` may once stand for one or more groups of zeros, and the last two groups
may be written as a dotted IPv4 address. All spellings of an address give the
same two integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmap.functions.columns import with_columns_once
from spendmap.functions.ip import ipv4_to_long

GROUP_PATTERN = r"\A[0-9A-Fa-f]{1,4}\z"
PREFIX_PATTERN = r"\A(?:[0-9]{1,2}|0[0-9]{2}|1[01][0-9]|12[0-8])\z"


def _all_hex(text: Column) -> Column:
    """The text with a dotted IPv4 ending rewritten as two hex groups; null if that ending is invalid."""
    tail = F.substring_index(text, ":", -1)
    number = ipv4_to_long(tail)
    start = F.substr(text, F.lit(1), F.length(text) - F.length(tail))
    last_two = F.concat(F.hex(F.shiftright(number, 16)), F.lit(":"), F.hex(number.bitwiseAND(0xFFFF)))
    return F.when(F.contains(tail, F.lit(".")), F.concat(start, last_two)).otherwise(text)


def _groups(half: Column) -> Column:
    none = F.array().cast("array<string>")
    return F.when(half.isNull() | (half == ""), none).otherwise(F.split(half, ":", -1))


def with_ipv6(df: DataFrame, ip_col: str = "ip", hi: str = "ip_hi", lo: str = "ip_lo") -> DataFrame:
    """Add the two halves of the IPv6 address in ``ip_col``; null where the text is not one."""
    halves = F.split(F.col("_hex"), "::", -1)
    left, right, places = F.col("_left"), F.col("_right"), F.size("_left") + F.size("_right")
    complete = F.when(F.col("_halves") == 1, places == 8).otherwise((F.col("_halves") == 2) & (places <= 7))
    valid = complete & F.forall(F.concat(left, right), lambda g: g.rlike(GROUP_PATTERN))
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - places)
    digits = F.array_join(F.transform(F.concat(left, zeros, right), lambda g: F.lpad(g, 4, "0")), "")

    # Each step is computed once for every row and read by the next.
    steps = with_columns_once(df, {"_hex": F.when(F.contains(F.col(ip_col), F.lit(":")), _all_hex(F.col(ip_col)))})
    steps = with_columns_once(
        steps, {"_halves": F.size(halves), "_left": _groups(F.get(halves, 0)), "_right": _groups(F.get(halves, 1))}
    )
    steps = with_columns_once(steps, {"_digits": F.when(F.col("_hex").isNotNull() & valid, digits)})
    return steps.withColumns(
        {
            hi: F.conv(F.substring("_digits", 1, 16), 16, -10).cast("long"),
            lo: F.conv(F.substring("_digits", 17, 16), 16, -10).cast("long"),
        }
    ).drop("_hex", "_halves", "_left", "_right", "_digits")


def prefix_mask(prefix_len: Column) -> tuple[Column, Column]:
    """Masks that keep the first ``prefix_len`` bits of an address's two halves."""

    def ones(count: Column) -> Column:
        shifted = F.call_function("shiftleft", F.lit(-1).cast("long"), (F.lit(64) - count).cast("int"))
        return F.when(count <= 0, F.lit(0).cast("long")).when(count >= 64, F.lit(-1).cast("long")).otherwise(shifted)

    return ones(prefix_len), ones(prefix_len - 64)


def with_ipv6_block(blocks: DataFrame, network_col: str = "network") -> DataFrame:
    """Add ``prefix_len, block_hi, block_lo`` of IPv6 blocks, host bits cleared; null for all other text."""
    network = F.col(network_col)
    prefix = F.substring_index(network, "/", -1)
    parts = {
        "_address": F.when(F.size(F.split(network, "/", -1)) == 2, F.substring_index(network, "/", 1)),
        "_prefix": F.when(prefix.rlike(PREFIX_PATTERN), prefix.try_cast("int")),
    }
    parsed = with_ipv6(with_columns_once(blocks, parts), "_address", "_hi", "_lo")
    valid = F.col("_hi").isNotNull() & F.col("_prefix").isNotNull()
    high, low = prefix_mask(F.col("_prefix"))
    return parsed.withColumns(
        {
            "prefix_len": F.when(valid, F.col("_prefix")),
            "block_hi": F.when(valid, F.col("_hi").bitwiseAND(high)),
            "block_lo": F.when(valid, F.col("_lo").bitwiseAND(low)),
        }
    ).drop("_address", "_prefix", "_hi", "_lo")
