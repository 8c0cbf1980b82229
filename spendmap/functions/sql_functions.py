"""IPv4 functions callable from SQL text, defined as SQL-bodied temporary functions.

Spark inlines SQL functions into the query plan, so they run as native
expressions inside whole-stage code generation, with the same validity and
edge rules as :mod:`spendmap.functions.ip`:

* ``ip_num(ip)``: address number, null when the text is not a valid address.
* ``cidr_lo(network)`` / ``cidr_hi(network)``: first and last address of a
  valid CIDR block, null otherwise.
* ``ip_in_subnet(ip, network)``: true when the address lies strictly inside
  the block (network and broadcast addresses excluded), false otherwise.
* ``ip_in_subnet_inclusive(ip, network)``: the same with the edges included.
* ``ip_in_block(n, lo, hi)``: the same test on numbers already parsed.
* ``ip_bucket(n)`` and ``block_buckets(lo, hi)``: the /16 bucket of an
  address number and the buckets a block's interior touches, so SQL can join
  on an equality key instead of planning a nested loop.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from spendmap.functions.ip import CIDR_PATTERN

BUCKET_BITS = 16

# Octet values of dotted text; only used after the shape is checked.
_OCTETS = (
    "try_cast(substring_index({t}, '.', 1) AS INT)",
    "try_cast(substring_index(substring_index({t}, '.', 2), '.', -1) AS INT)",
    "try_cast(substring_index(substring_index({t}, '.', 3), '.', -1) AS INT)",
    "try_cast(substring_index({t}, '.', -1) AS INT)",
)


def _number(text: str) -> str:
    a, b, c, d = (o.format(t=text) for o in _OCTETS)
    return f"(CAST({a} AS BIGINT) * 16777216 + CAST({b} AS BIGINT) * 65536 + CAST({c} AS BIGINT) * 256 + CAST({d} AS BIGINT))"


def _in_range(text: str) -> str:
    return " AND ".join(f"{o.format(t=text)} <= 255" for o in _OCTETS)


SHAPE = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

IP_NUM_BODY = f"CASE WHEN ip RLIKE r'{SHAPE}' AND {_in_range('ip')} THEN {_number('ip')} END"

_PREFIX = "try_cast(substring_index(network, '/', -1) AS INT)"
_SIZE = f"shiftleft(CAST(1 AS BIGINT), 32 - {_PREFIX})"
_ADDR = _number("substring_index(network, '/', 1)")
CIDR_LO_BODY = f"CASE WHEN network RLIKE r'{CIDR_PATTERN}' THEN {_ADDR} - pmod({_ADDR}, {_SIZE}) END"
CIDR_HI_BODY = f"CASE WHEN network RLIKE r'{CIDR_PATTERN}' THEN {_ADDR} - pmod({_ADDR}, {_SIZE}) + {_SIZE} - 1 END"

FUNCTIONS = {
    "ip_num": ("ip STRING", "BIGINT", IP_NUM_BODY),
    "cidr_lo": ("network STRING", "BIGINT", CIDR_LO_BODY),
    "cidr_hi": ("network STRING", "BIGINT", CIDR_HI_BODY),
    "ip_in_subnet": (
        "ip STRING, network STRING",
        "BOOLEAN",
        "coalesce(ip_num(ip) > cidr_lo(network) AND ip_num(ip) < cidr_hi(network), false)",
    ),
    "ip_in_subnet_inclusive": (
        "ip STRING, network STRING",
        "BOOLEAN",
        "coalesce(ip_num(ip) >= cidr_lo(network) AND ip_num(ip) <= cidr_hi(network), false)",
    ),
    "ip_in_block": ("n BIGINT, lo BIGINT, hi BIGINT", "BOOLEAN", "n > lo AND n < hi"),
    "ip_bucket": ("n BIGINT", "BIGINT", f"shiftright(n, {BUCKET_BITS})"),
    "block_buckets": (
        "lo BIGINT, hi BIGINT",
        "ARRAY<BIGINT>",
        f"CASE WHEN lo + 1 <= hi - 1 THEN "
        f"sequence(shiftright(lo + 1, {BUCKET_BITS}), shiftright(hi - 1, {BUCKET_BITS})) "
        f"ELSE array() END",
    ),
}


def register_ip_functions(spark: SparkSession) -> None:
    """Create (or replace) the temporary SQL functions in this session."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}"
        )
