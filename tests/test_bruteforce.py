"""Jobs without an expected-result statement, checked against brute force in Python."""

import ipaddress
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from spendmap.operators import behaviour, blocks
from spendmap.plans import common, history_reports


def test_buyer_sessions_skewed_address(spark):
    # Made-up purchases: one hot address with many rows across chunk edges.
    rng = random.Random(3)
    rows = []
    for _ in range(3000):
        ip = "9.9.9.9" if rng.random() < 0.5 else f"10.0.{rng.randrange(4)}.{rng.randrange(3)}"
        ts = rng.randrange(0, 12 * 3_600_000)
        rows.append(("g", float(rng.randrange(100)), ts, "c", ip))
    rows += [("g", 1.0, 0, "c", "bad ip"), ("g", 1.0, 5, "c", None)]
    df = spark.createDataFrame(rows, "good string, amount double, event_ts long, category string, ip string")
    got = sorted(tuple(r) for r in behaviour.buyer_sessions(df).collect())

    per_ip = defaultdict(list)
    for _, amount, ts, _, ip in rows:
        try:
            n = int(ipaddress.IPv4Address(ip))
        except (ipaddress.AddressValueError, ValueError):
            continue
        per_ip[n].append((ts, amount))
    expected = []
    for n, events in per_ip.items():
        events.sort()
        start = prev = events[0][0]
        count, total = 0, 0.0
        for ts, amount in events:
            if ts - prev > 1_800_000:
                expected.append((n, start, prev, count, total))
                start, count, total = ts, 0, 0.0
            count += 1
            total += amount
            prev = ts
        expected.append((n, start, prev, count, total))
    assert [g[:4] for g in got] == [e[:4] for e in sorted(expected)]
    for g, e in zip(got, sorted(expected)):
        assert abs(g[4] - e[4]) < 1e-6


def _blocks(spark, data_root):
    rows = common.blocks(spark, os.path.join(data_root, "sf0.001")).collect()
    return rows


def test_collapse_country_blocks_matches_ipaddress(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = defaultdict(set)
    for r in history_country_collapse(spark, folder):
        got[r.country_id].add(r.network)
    expected = defaultdict(list)
    for r in _blocks(spark, data_root):
        expected[r.country_id].append(ipaddress.ip_network(r.network, strict=False))
    for country, nets in expected.items():
        assert got[country] == {str(n) for n in ipaddress.collapse_addresses(nets)}, country


def history_country_collapse(spark, folder):
    return blocks.collapse_country_blocks(common.blocks(spark, folder)).collect()


def test_disjoint_ranges_small(spark):
    # Made-up nested blocks, edges included.
    nets = [("10.0.0.0/8", 1), ("10.1.0.0/16", 2), ("10.1.2.0/24", 1), ("10.2.0.0/16", 1),
            ("10.3.0.0/16", 3), ("10.3.0.0/16", 2), ("11.0.0.0/16", 1), ("11.1.0.0/16", 1)]
    df = spark.createDataFrame(
        [(i, n, c) for i, (n, c) in enumerate(nets)], "line_no long, network string, country_id int"
    )
    from spendmap.sources.geo import cidr_ranges

    got = sorted(tuple(r) for r in blocks.disjoint_ranges(cidr_ranges(df)).collect())
    labels = {}
    for net, c in sorted(nets, key=lambda x: (ipaddress.ip_network(x[0]).prefixlen, -x[1])):
        n = ipaddress.ip_network(net)
        labels[(int(n.network_address), int(n.broadcast_address))] = (n.prefixlen, c)
    points = sorted({p for lo, hi in labels for p in (lo, hi + 1)})
    segs = []
    for a, b in zip(points, points[1:]):
        cover = [(p, -c) for (lo, hi), (p, c) in labels.items() if lo <= a and b - 1 <= hi]
        if cover:
            best = max(cover)
            segs.append([a, b - 1, -best[1]])
    merged = []
    for s in segs:
        if merged and merged[-1][1] + 1 == s[0] and merged[-1][2] == s[2]:
            merged[-1][1] = s[1]
        else:
            merged.append(s)
    assert got == [tuple(m) for m in merged]


def test_approx_queries_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    p = spark.read.parquet(f"{folder}/purchase_events.parquet")
    exact_products = {
        r.category: r.n for r in p.groupBy("category").agg(F.count_distinct("good").alias("n")).collect()
    }
    for r in history_reports.approx_distinct_products_by_category(spark, folder).collect():
        e = exact_products[r.category]
        assert (r.products == e) if e < 100 else abs(r.products - e) <= 0.05 * e

    amounts = defaultdict(list)
    for r in p.select("category", "amount").collect():
        amounts[r.category].append(r.amount)
    for r in history_reports.approx_amount_quantiles_by_category(spark, folder).collect():
        vals = sorted(amounts[r.category])
        m = len(vals)
        assert r.purchases == m
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.category, q)
            if m <= 100:
                assert vals[target - 1] == got
            else:
                assert min(abs(k - target) for k in ranks) <= 0.01 * m

    n = p.count()
    counts = {r.good: r.c for r in p.where("good is not null").groupBy("good").agg(F.count("*").alias("c")).collect()}
    got = {r.good: r for r in history_reports.approx_heavy_hitter_products(spark, folder).collect()}
    for good, c in counts.items():
        if c >= 0.005 * n:
            assert good in got
        if c < 0.004 * n:
            assert good not in got
    for good, r in got.items():
        assert abs(r.est_count - counts[good]) <= 0.001 * n


def test_distinct_buyers_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    from spendmap.plans import geo_reports

    located = geo_reports.located(spark, folder)
    exact = {r.country_id: (r.b, r.p) for r in located.groupBy("country_id").agg(
        F.count_distinct("ip_num").alias("b"), F.count("*").alias("p")).collect()}
    for r in geo_reports.approx_distinct_buyers_by_country(spark, folder).collect():
        b, p = exact[r.country_id]
        assert r.purchases == p
        assert (r.buyers == b) if b < 100 else abs(r.buyers - b) <= 0.05 * b


def test_disjoint_geo_ranges_whole_file(spark, data_root):
    import heapq

    from spendmap.plans import block_reports

    folder = os.path.join(data_root, "sf0.001")
    got = sorted(tuple(r) for r in block_reports.disjoint_geo_ranges(spark, folder).collect())
    blocks_ = [(r.range_lo, r.range_hi, r.prefix_len, r.country_id) for r in _blocks(spark, data_root)]
    points = sorted({p for lo, hi, _, _ in blocks_ for p in (lo, hi + 1)})
    starts = defaultdict(list)
    for b in blocks_:
        starts[b[0]].append(b)
    heap, segs = [], []
    for a, nxt in zip(points, points[1:]):
        for lo, hi, plen, country in starts.get(a, []):
            heapq.heappush(heap, (-plen, country, hi))
        while heap and heap[0][2] < a:
            heapq.heappop(heap)
        if heap:
            label = heap[0][1]
            if segs and segs[-1][1] + 1 == a and segs[-1][2] == label:
                segs[-1][1] = nxt - 1
            else:
                segs.append([a, nxt - 1, label])
    assert got == [tuple(s) for s in segs]


def test_rank_all_matches_sorted_order(spark):
    from spendmap.operators.sales import rank_all

    rng = random.Random(5)
    # Made-up keys with many tied counts and a null key.
    rows = [(f"k{i}", rng.randrange(20)) for i in range(5000)] + [(None, 7)]
    df = spark.createDataFrame(rows, "key string, n long")
    order = [F.col("n").desc(), F.col("key").asc_nulls_last()]
    got = [(r.key, r.rank) for r in rank_all(df, order, partitions=7).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert sorted(got, key=lambda x: x[1]) == [(k, i + 1) for i, (k, _) in enumerate(expected)]


def test_merge_adjacent_ranges_long_chains(spark):
    from spendmap.operators.geo import merge_adjacent_ranges

    # Made-up ranges: a chain of 300 adjacent ranges with one label, a gap,
    # then alternating labels that must stay separate.
    rows = [(i * 10, i * 10 + 9, 1) for i in range(300)]
    rows += [(5000 + i * 10, 5000 + i * 10 + 9, 1 + i % 2) for i in range(20)]
    df = spark.createDataFrame(rows, "range_lo long, range_hi long, country_id int")
    got = sorted(tuple(r) for r in merge_adjacent_ranges(df, ("country_id",)).collect())
    expected = [(0, 2999, 1)] + [(5000 + i * 10, 5000 + i * 10 + 9, 1 + i % 2) for i in range(20)]
    assert got == sorted(expected)


def test_geo_index_matches_brute_force_on_random_blocks(spark):
    from spendmap.operators.geo import GeoIndex

    rng = random.Random(17)
    blocks_, lines = [], 0
    for _ in range(120):
        p = rng.choice([8, 10, 12, 16, 20, 24, 28, 30, 31, 32, rng.randrange(8, 33)])
        base = rng.randrange(2**32)
        size = 2 ** (32 - p)
        lo = base - base % size
        for _ in range(1 + (rng.random() < 0.2)):  # some ranges repeat with another country
            lines += 1
            blocks_.append((lines, f"{ipaddress.IPv4Address(lo)}/{p}", rng.randrange(1, 9), p, lo, lo + size - 1))
    addrs = [rng.randrange(2**32) for _ in range(400)]
    for _, _, _, _, lo, hi in blocks_[:60]:
        addrs += [lo, hi, lo + 1, max(hi - 1, 0)]
    bdf = spark.createDataFrame(
        blocks_, "line_no long, network string, country_id int, prefix_len int, range_lo long, range_hi long"
    )
    adf = spark.createDataFrame([(i, a) for i, a in enumerate(addrs)], "rid long, ip_num long")
    for inclusive in (False, True):
        inside = [
            [b for b in blocks_ if (b[4] <= a <= b[5] if inclusive else b[4] < a < b[5])] for a in addrs
        ]
        expected_best = {
            i: min((-b[3], b[2], b[0]) for b in found)[1] for i, found in enumerate(inside) if found
        }
        expected_pairs = sorted((i, b[0]) for i, found in enumerate(inside) for b in found)
        for dense in (16, 3):
            idx = GeoIndex(bdf, inclusive=inclusive, dense_entries=dense)
            got_best = {r.rid: r.country_id for r in idx.locate(adf, columns=("country_id",)).collect()}
            assert got_best == expected_best, (inclusive, dense)
            got_pairs = sorted((r.rid, r.line_no) for r in idx.pairs(adf, columns=("line_no",)).collect())
            assert got_pairs == expected_pairs, (inclusive, dense)
