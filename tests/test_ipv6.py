import ipaddress
import os
import re

import pytest

from spendmap.functions.ipv6 import with_ipv6, with_ipv6_block
from spendmap.operators import ipv6_location
from spendmap.plans import geo_reports
from spendmap.sources import tables

DOTTED = re.compile(r"(.*:)([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", re.S)


def address(text):
    """128-bit value of IPv6 text, or None; the library module wants dotted endings without leading zeros."""
    if text is None or "%" in text:
        return None
    if dotted := DOTTED.fullmatch(text):
        text = dotted[1] + ".".join(str(int(octet)) for octet in dotted.groups()[1:])
    try:
        return int(ipaddress.IPv6Address(text))
    except ValueError:
        return None


def block(text):
    """(prefix length, network value) of an IPv6 block, or None."""
    parts = (text or "").split("/")
    if len(parts) != 2 or address(parts[0]) is None or not re.fullmatch("[0-9]{1,3}", parts[1]) or int(parts[1]) > 128:
        return None
    free = 128 - int(parts[1])
    return int(parts[1]), address(parts[0]) >> free << free


TEXTS = [
    "::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3:4::5:6:7:8", "1::2::3",
    ":::", "1:::2", ":1", "1:", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9",
    "2A00:0B::ffFF", "2a00:b:0:0::ffff", "12345::", "g::", " ::1", "::1 ", "::1\n", "[::1]", "fe80::1%eth0", "::1/128",
    "::ffff:1.2.3.4", "::ffff:001.2.3.004", "::1.2.3.256", "::1.2.3", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4",
    "1.2.3.4::", "1.2.3.4", "::1.2.3.4:5", "", None, "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff", "8000::8000:0:0:0", "-1::", "::1.2.3.4.5",
]
SIGNED = 1 << 63


def halves(value):
    return None if value is None else tuple((h ^ SIGNED) - SIGNED for h in divmod(value, 1 << 64))


def test_addresses(spark):
    got = with_ipv6(spark.createDataFrame([(t,) for t in TEXTS], "ip string")).collect()
    assert {r.ip: None if r.ip_hi is None else (r.ip_hi, r.ip_lo) for r in got} == {t: halves(address(t)) for t in TEXTS}


def test_blocks(spark):
    networks = [f"{t}/{p}" for t in TEXTS if t is not None for p in ("0", "1", "63", "064", "65", "128", "129", "", "+8", "0001")]
    networks += ["::", "::/8/8", "/8", None, "1.2.3.4/8"]
    for row in with_ipv6_block(spark.createDataFrame([(n,) for n in networks], "network string")).collect():
        expected = block(row.network)
        got = None if row.prefix_len is None else (row.prefix_len, (row.block_hi, row.block_lo))
        assert got == (expected and (expected[0], halves(expected[1]))), row.network


def expected_locations(purchases, blocks):
    known = {}
    for row in blocks:
        if key := block(row.network):
            known[key] = min(known.get(key, row.country_id), row.country_id)
    lengths = sorted({p for p, _ in known}, reverse=True)
    for row in purchases:
        value = address(row.ip)
        if value is not None:
            match = next((p for p in lengths if (p, value >> (128 - p) << (128 - p)) in known), None)
            country = None if match is None else known[match, value >> (128 - match) << (128 - match)]
            yield (*row, country, match)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_stored_purchases(spark, data_root, size):
    folder = os.path.join(data_root, size)
    purchases = tables.purchase_events(spark, folder).select(*tables.PURCHASE_COLUMNS).collect()
    expected = list(expected_locations(purchases, geo_reports.read_geo_blocks(spark, folder).collect()))
    got = [tuple(r) for r in geo_reports.locate_ipv6_purchases(spark, folder).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected)) and got


@pytest.mark.parametrize("limit", [0, 1000])
def test_nested_blocks_and_ties(spark, limit):
    networks = [("::/0", 9), ("2a00::/16", 5), ("2a00:1::/32", 7), ("2a00:1::ffff/32", 6), ("2a00:1::8/128", 1), ("x", 0)]
    rows = ["2a00:1::8", "2A00:0001::0008", "2a00:1::9", "2a00:2::", "3::", "1.2.3.4", "2a00:1::9", None]
    blocks = spark.createDataFrame(networks, "network string, country_id int")
    purchases = spark.createDataFrame([(r, 1) for r in rows], "ip string, n int")
    got = ipv6_location.locate_ipv6(purchases, blocks, max_broadcast_rows=limit).collect()
    assert sorted((r.ip, r.country_id, r.prefix_len) for r in got) == sorted(
        [("2a00:1::8", 1, 128), ("2A00:0001::0008", 1, 128), ("2a00:2::", 5, 16), ("3::", 9, 0)] + [("2a00:1::9", 6, 32)] * 2
    )
    assert ipv6_location.locate_ipv6(purchases, blocks.limit(0)).where("country_id is null").count() == 6
