"""Address-in-block tests of the stored pairs against a plain parser."""

import os
import re

import pytest

from spendmap.plans import geo_reports, sql_reports
from spendmap.sources import tables


def number(text):
    parts = (text or "").split(".")
    if len(parts) != 4 or not all(re.fullmatch("[0-9]{1,3}", p) and int(p) < 256 for p in parts):
        return None
    return int.from_bytes(bytes(map(int, parts)))


def inside(ip, network):
    """Whether the address lies strictly between the block's first and last one."""
    parts = (network or "").split("/")
    if len(parts) != 2 or None in (number(ip), number(parts[0])) or not re.fullmatch("[0-9]{1,2}", parts[1]) or int(parts[1]) > 32:
        return False
    size = 1 << (32 - int(parts[1]))
    first = number(parts[0]) // size * size
    return first < number(ip) < first + size - 1


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_pairs(spark, data_root, size):
    folder = os.path.join(data_root, size)
    pairs = [tuple(r) for r in tables.address_block_pairs(spark, folder).collect()]
    expected = [(*p, inside(p[1], p[2])) for p in pairs]
    answers = [tuple(r) for r in sql_reports.sql_ip_in_subnet(spark, folder).collect()]
    assert sorted(answers) == sorted(expected, key=lambda r: r[0])
    kept = [tuple(r) for r in geo_reports.filter_ip_in_subnet(spark, folder).collect()]
    assert sorted(kept) == sorted(p[:3] for p in expected if p[3]) and 0 < len(kept) < len(pairs)
