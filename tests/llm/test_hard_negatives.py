import math

import numpy as np
import pytest

from spendmap.llm import hard_negatives as mining
from spendmap.llm.hard_negatives import hard_negatives, packed_products

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def brute_force(rows, is_anchor, positives=5, negatives=3, low=50, high=95):
    """The same rows, from a plain loop over all pairs."""
    usable = {}
    for key, label, vector in rows:
        if None in (key, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        candidate = (label, vector)
        usable[key] = min(usable.get(key, candidate), candidate)
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, (label, v) in usable.items()}
    result = set()
    for a, (label, vector) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k, other) for k, (other, v) in whole.items() if k != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score]
            result |= {
                (a, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fitting[:negatives], start=1)
            }
    return result


@pytest.mark.parametrize("size", [1, 100, 30_000, 10**9, 10**15])
def test_products_equal_plain_ones(size):
    rng = np.random.default_rng(5)
    a, c = (rng.integers(-size, size + 1, (n, 7)).astype(float) for n in (4, 23))
    plain = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in c] for p in a]
    limit = mining.SCORE_LIMIT
    assert packed_products(a, c).tolist() == [[max(-limit, min(limit, s)) for s in row] for row in plain]


def made_up_rows():
    rng = np.random.default_rng(11)
    rows = [(i, int(rng.integers(0, 3)), (rng.integers(-40, 41, 6) / 64).tolist()) for i in range(240)]
    rows += [(1000 + i, i % 3, rows[i][2]) for i in range(40)]  # equal vectors: ties
    rows += [(2000, 1, [0.0] * 6), (2001, 1, []), (2002, 2, [0.5, 0.5]), (2004, 0, [3e5, -3e5, 0.1, 0.0, 0.0, 1.0])]
    rows += [(3000, None, [1.0] * 6), (3001, 1, None), (3002, 1, [1.0, None]), (3003, 0, [float("nan")] * 6)]
    rows += [(3004, 2, [float("inf")] + [0.0] * 5), (None, 1, [1.0] * 6), rows[4], rows[4], (8, 2, [0.25] * 6)]
    return rows


@pytest.mark.parametrize("slab_bytes", [mining.SLAB_BYTES, 2048])
def test_negatives_equal_brute_force(spark, monkeypatch, slab_bytes):
    monkeypatch.setattr(mining, "SLAB_BYTES", slab_bytes)
    rows = made_up_rows()
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, rank string")
    got = hard_negatives(table, "vec_id % 4 = 0")
    assert got.columns == COLUMNS
    got = [tuple(row) for row in got.collect()]
    expected = brute_force(rows, lambda key: key % 4 == 0)
    assert len(got) == len(expected) > 200
    assert set(got) == expected


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives(table, "vec_id % 4 = 0").collect() == []
