import random

from spendmap.streaming import jobs
from spendmap.streaming.refunds import REFUND_SCHEMA, unbacked_refunds
from spendmap.streaming.sinks import SettlingTable

DAY = 86_400_000
SCHEMA = f"arrival_id bigint, {jobs.PURCHASE_SCHEMA}"


def test_refunds_are_raised_once_and_wait_for_late_sales(spark, tmp_path):
    rng = random.Random(6)
    # Made-up deliveries of a month. Sales and refunds come up to four days late, and the first 14 days
    # hold few sales, so that limits of exactly 14 days matter.
    landing, table = str(tmp_path / "landing"), SettlingTable(str(tmp_path / "raised"), REFUND_SCHEMA)
    seen, newest, raised = [], None, set()
    for day in range(0, 32, 4):
        rows = []
        for _ in range(120):
            ts = max((day + rng.randrange(-3, 2)) * DAY + rng.choice([0, 0, 1]), 0 if newest is None else newest - 4 * DAY)
            amount = rng.choice([-1.0, -1.0, 2.0, 0.0, float("nan")])
            good, ip = rng.choice(["a", "b", "c", None]), rng.choice([*(f"1.1.1.{k}" for k in range(9)), "1.1.1.01", "x", None])
            rows.append((len(seen) + len(rows), good, amount, ts, "c", ip))
        seen += rows
        newest = max(r[3] for r in seen)
        spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(landing)
        stream = jobs.read_stream(spark, landing, SCHEMA)
        jobs.run_until_caught_up(unbacked_refunds(stream, table, str(tmp_path / "checkpoint")))

        sales = {}
        for _, good, amount, ts, _, ip in seen:
            if amount > 0 and ip and ip != "x":
                sales.setdefault((good, int(ip.rsplit(".", 1)[1])), []).append(ts)
        expected = set()
        for key, good, amount, ts, _, ip in seen:
            times = sales.get((good, int(ip.rsplit(".", 1)[1])), []) if ip and ip != "x" else []
            if amount < 0 and not any(ts - 14 * DAY <= s <= ts for s in times):
                expected.add((key, ts, good, ip, amount, ts < newest - 4 * DAY))
        got = [tuple(r) for r in table.read(spark).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
        decided = {(*r, True) for r in table.final_rows(spark).collect()}
        assert raised <= decided
        raised = decided
    assert 50 < len(raised) < len(seen) / 3
