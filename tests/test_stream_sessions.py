import random

from spendmap.streaming import jobs
from spendmap.streaming.sessions import SESSION_SCHEMA, buyer_sessions
from spendmap.streaming.sinks import SettlingTable

GAP, LATENESS, HOUR = 1_800_000, 4 * 86_400_000, 3_600_000


def plain_sessions(purchases):
    """Sessions of (address number, time, amount) rows, from one sorted pass."""
    sessions = []
    for ip, ts, amount in sorted(purchases):
        if sessions and sessions[-1][0] == ip and ts - sessions[-1][2] <= GAP:
            sessions[-1][2:] = [ts, sessions[-1][3] + 1, sessions[-1][4] + amount]
        else:
            sessions.append([ip, ts, ts, 1, amount])
    return sorted(map(tuple, sessions))


def test_sessions_of_every_batch(spark, tmp_path):
    rng = random.Random(4)
    # Made-up deliveries: one address buys most, times lie on and just beside the gap, some rows come late.
    deliveries = []
    for day in range(8):
        rows = []
        for _ in range(150):
            late = rng.choice([0, 0, 0, 1, 3, 4, 5]) * 24 * HOUR
            ts = day * 24 * HOUR + rng.randrange(40) * GAP + rng.choice([0, 0, 1]) - late
            rows.append((rng.choice([1, 1, 1, 2, 3]), ts, float(rng.randrange(100))))
        deliveries.append(rows)
    landing, table = str(tmp_path / "landing"), SettlingTable(str(tmp_path / "sessions"), SESSION_SCHEMA)
    counted, newest, finals = [], None, set()
    for rows in deliveries:
        frame = spark.createDataFrame([("x", a, ts, "c", f"0.0.0.{ip}") for ip, ts, a in rows], jobs.PURCHASE_SCHEMA)
        odd = spark.createDataFrame([(None, 1.0, rows[0][1], None, ip) for ip in (None, "1.2.3", "::1")], jobs.PURCHASE_SCHEMA)
        frame.union(odd).repartition(3).write.mode("append").parquet(landing)
        stream = jobs.read_stream(spark, landing, jobs.PURCHASE_SCHEMA)
        jobs.run_until_caught_up(buyer_sessions(stream, table, str(tmp_path / "checkpoint")))
        counted += [r for r in rows if newest is None or r[1] >= newest - LATENESS]
        newest = max([r[1] for r in rows] + [newest or 0])
        assert sorted(map(tuple, table.read(spark).drop("final").collect())) == plain_sessions(counted)
        written = [tuple(r) for r in table.final_rows(spark).collect()]
        assert len(written) == len(set(written)) and finals <= set(written)
        finals = set(written)
    assert len(counted) < 8 * 150 and finals
