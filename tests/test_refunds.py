import math
import os
import random

import pytest

from spendmap.functions.ip import ipv4_to_long
from spendmap.operators.refunds import match_refunds
from spendmap.plans import history_reports
from spendmap.sources import tables
from spendmap.sources.tables import PURCHASE_COLUMNS, PURCHASE_SCHEMA

SPAN = 14 * 86_400_000


def text_key(value):
    return (value is None, (value or "").encode())


def choice_order(row):
    return (row[2], row[1], text_key(row[3]), text_key(row[4]))


def one_by_one(purchases):
    """Let refunds choose in turn. Rows are the five purchase columns and the address number."""
    rows = {tuple(r) for r in purchases if not math.isnan(r[1])}
    free = {}
    for sale in sorted((r for r in rows if r[1] > 0 and r[5] is not None), key=choice_order):
        free.setdefault((sale[0], sale[5]), []).append(sale)
    result = []
    for refund in sorted((r for r in rows if r[1] < 0), key=choice_order):
        sales = free.get((refund[0], refund[5]), []) if refund[5] is not None else []
        fitting = [s for s in sales if 0 <= refund[2] - s[2] <= SPAN]
        sale = min((s for s in fitting if s[2] == fitting[-1][2]), key=choice_order) if fitting else None
        if sale:
            sales.remove(sale)
        result.append((*refund[:5], sale and sale[2], sale and sale[1]))
    return sorted(map(str, result))


def numbered(purchases):
    return purchases.select(*PURCHASE_COLUMNS, ipv4_to_long("ip")).collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_equal_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(3000):
        # Made-up purchases with many ties, gaps of exactly 14 days, and refunds almost as frequent as sales.
        ts = rng.randrange(60) * SPAN // 14 + rng.choice([0, 0, 1, SPAN // 28])
        amount = rng.choice([5.0, 7.0, 7.5, 0.0, -5.0, -7.0, float("nan")])
        ip = rng.choice(["1.1.1.1"] * 6 + ["1.1.1.01", "2.2.2.2", "2.2.2", None])
        rows.append((rng.choice(["a", "a", "b", "", None]), amount, ts, rng.choice(["x", "y", None]), ip))
    purchases = spark.createDataFrame(rows, PURCHASE_SCHEMA).repartition(5)
    expected = one_by_one(numbered(purchases))
    assert sorted(str(tuple(r)) for r in match_refunds(purchases).collect()) == expected
    assert 100 < sum(not line.endswith("None)") for line in expected) < len(expected)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_stored_purchases(spark, data_root, size):
    folder = os.path.join(data_root, size)
    expected = one_by_one(numbered(tables.purchase_events(spark, folder)))
    assert sorted(str(tuple(r)) for r in history_reports.match_refunds_to_sales(spark, folder).collect()) == expected


def test_no_purchases(spark):
    assert match_refunds(spark.createDataFrame([], PURCHASE_SCHEMA)).collect() == []
