"""IPv4 address and CIDR block parsing as native Spark column expressions.

Everything here builds Catalyst expressions, so parsing runs inside
whole-stage code generation on the executors; no Python runs per row.

Validity rules:

* An address is exactly four dot-separated fields of one to three ASCII
  digits (leading zeros allowed), each at most 255, with nothing else: no
  blanks, signs, hex digits or trailing text. Its number is the base-256
  value ``a*2^24 + b*2^16 + c*2^8 + d``.
* A CIDR block is a valid address, then ``/``, then one or two ASCII digits
  ``p`` with ``p <= 32``. Host bits written in the address are masked off, so
  the block covers ``range_lo .. range_hi`` inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet: 0-255 written with one to three digits, leading zeros allowed.
_OCTET = r"(?:[0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])"
_ADDRESS = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"

# \A and \z anchor at the very ends: Java's $ would accept a trailing newline.
IPV4_PATTERN = rf"\A{_ADDRESS}\z"
CIDR_PATTERN = rf"\A{_ADDRESS}/(?:[0-9]|[0-2][0-9]|3[0-2])\z"

# Shape only (four groups of one to three digits); octet values are checked
# numerically, which is cheaper than the alternations of IPV4_PATTERN.
_DOTTED_SHAPE = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

IPV4_SPACE = 1 << 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _octets(text: Column) -> list[Column]:
    """The four dot-separated fields of text, as ints (null where not a number)."""
    return [
        F.substring_index(text, ".", 1).try_cast("int"),
        F.substring_index(F.substring_index(text, ".", 2), ".", -1).try_cast("int"),
        F.substring_index(F.substring_index(text, ".", 3), ".", -1).try_cast("int"),
        F.substring_index(text, ".", -1).try_cast("int"),
    ]


def _dotted_to_long(text: Column) -> Column:
    """Base-256 value of text already known to have the dotted shape."""
    a, b, c, d = _octets(text)
    return a.cast("long") * 16777216 + b.cast("long") * 65536 + c.cast("long") * 256 + d.cast("long")


def ipv4_to_long(ip: Column | str) -> Column:
    """Numeric value of a dotted IPv4 address, or null when the text is not one.

    One anchored shape regex plus numeric octet checks; equivalent to
    matching :data:`IPV4_PATTERN`.
    """
    ip = _col(ip)
    a, b, c, d = _octets(ip)
    in_range = (a <= 255) & (b <= 255) & (c <= 255) & (d <= 255)
    return F.when(
        ip.rlike(_DOTTED_SHAPE) & in_range,
        a.cast("long") * 16777216 + b.cast("long") * 65536 + c.cast("long") * 256 + d.cast("long"),
    )


def is_valid_ipv4(ip: Column | str) -> Column:
    """True when the text is a valid dotted IPv4 address, false otherwise (never null)."""
    ip = _col(ip)
    return F.coalesce(ip.rlike(IPV4_PATTERN), F.lit(False))


def is_valid_cidr(network: Column | str) -> Column:
    """True when the text is a valid IPv4 CIDR block, false otherwise (never null)."""
    network = _col(network)
    return F.coalesce(network.rlike(CIDR_PATTERN), F.lit(False))


def cidr_prefix_len(network: Column | str) -> Column:
    """Prefix length of a valid CIDR block, else null."""
    network = _col(network)
    return F.when(
        network.rlike(CIDR_PATTERN),
        F.substring_index(network, "/", -1).try_cast("int"),
    )


def cidr_block_size(prefix_len: Column | str) -> Column:
    """Number of addresses in a block of the given prefix length (2^(32-p))."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(32) - _col(prefix_len))


def cidr_range_lo(network: Column | str) -> Column:
    """First address of a valid CIDR block (host bits cleared), else null."""
    network = _col(network)
    addr = _dotted_to_long(F.substring_index(network, "/", 1))
    size = cidr_block_size(F.substring_index(network, "/", -1).try_cast("int"))
    return F.when(network.rlike(CIDR_PATTERN), addr - F.pmod(addr, size))


def with_cidr_range(
    df,
    network_col: str = "network",
    prefix_col: str = "prefix_len",
    lo_col: str = "range_lo",
    hi_col: str = "range_hi",
):
    """Add prefix length and inclusive numeric bounds; all null for invalid blocks.

    The CIDR text is parsed once per row (see
    :func:`spendmap.functions.columns.with_columns_once`).
    """
    from spendmap.functions.columns import with_columns_once

    parsed = with_columns_once(
        df, {prefix_col: cidr_prefix_len(network_col), lo_col: cidr_range_lo(network_col)}
    )
    return parsed.withColumn(hi_col, F.col(lo_col) + cidr_block_size(F.col(prefix_col)) - 1)


def long_to_ipv4(num: Column | str) -> Column:
    """Canonical dotted text of an address number (no leading zeros)."""
    num = _col(num)
    return F.concat_ws(
        ".",
        F.shiftright(num, 24).bitwiseAND(255),
        F.shiftright(num, 16).bitwiseAND(255),
        F.shiftright(num, 8).bitwiseAND(255),
        num.bitwiseAND(255),
    )


def ip_in_block(
    ip_num: Column | str,
    range_lo: Column | str,
    range_hi: Column | str,
    inclusive: bool = False,
) -> Column:
    """Containment test on numbers.

    By default the network and broadcast addresses are outside the block,
    so /31 and /32 blocks contain nothing; ``inclusive=True`` covers the whole
    range.
    """
    n, lo, hi = _col(ip_num), _col(range_lo), _col(range_hi)
    if inclusive:
        return (n >= lo) & (n <= hi)
    return (n > lo) & (n < hi)


def ip_in_subnet(ip: Column | str, network: Column | str, inclusive: bool = False) -> Column:
    """Address-in-CIDR test on text; false when either side is invalid or null."""
    network = _col(network)
    n = ipv4_to_long(ip)
    lo = cidr_range_lo(network)
    hi = lo + cidr_block_size(cidr_prefix_len(network)) - 1
    return F.coalesce(ip_in_block(n, lo, hi, inclusive), F.lit(False))
