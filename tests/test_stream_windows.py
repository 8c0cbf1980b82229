import random
from collections import defaultdict

from compare import diff, spark_rows
from spendmap.operators.geo import GeoIndex
from spendmap.sources import geo
from spendmap.streaming import jobs, windows
from spendmap.streaming.sinks import SettlingTable

HOUR, DAY = 3_600_000, 86_400_000


def test_windows_close_once(spark, tmp_path):
    rng = random.Random(9)
    lines = [(k, f"{k}.0.0.0/8,{k},{k}") for k in (1, 2, 3, 4, 5)]
    index = GeoIndex(geo.cidr_ranges(geo.parse_geo_lines(spark.createDataFrame(lines, "line_no long, line string"))))
    hours = SettlingTable(str(tmp_path / "hours"), windows.HOURLY_SCHEMA)
    days = SettlingTable(str(tmp_path / "days"), windows.DAILY_SCHEMA)
    landing = str(tmp_path / "landing")
    counted, newest, closed_hours, closed_days = {HOUR: [], DAY: []}, None, set(), set()
    for day in range(0, 15, 3):
        # Made-up purchases, some of them four to six days late.
        rows = []
        for _ in range(200):
            ts = (day + rng.randrange(4)) * DAY + rng.randrange(3) * HOUR - rng.choice([0, 0, 0, 4, 6]) * DAY
            rows.append(("g", float(rng.randrange(50)), ts, rng.choice(["x", None]), f"{rng.randrange(1, 7)}.1.1.1"))
        for width, kept in counted.items():
            first_open = None if newest is None else (newest - 4 * DAY) // width * width
            kept += [r for r in rows if first_open is None or r[2] >= first_open]
        newest = max([r[2] for r in rows] + [newest or 0])
        spark.createDataFrame(rows, jobs.PURCHASE_SCHEMA).write.mode("append").parquet(landing)
        for job, table, *more in ((windows.hourly_category_spend, hours), (windows.daily_top_countries, days, index)):
            stream = jobs.read_stream(spark, landing, jobs.PURCHASE_SCHEMA)
            jobs.run_until_caught_up(job(stream, *more, table, str(tmp_path / job.__name__)))

        expected = defaultdict(lambda: [0, 0.0])
        for _, amount, ts, category, _ in counted[HOUR]:
            expected[ts // HOUR, category][0] += 1
            expected[ts // HOUR, category][1] += amount
        got = hours.read(spark).selectExpr(f"unix_millis(window_start) div {HOUR}", "category", "purchases", "total", "final")
        final = {(h, c): (h + 1) * HOUR <= newest - 4 * DAY for h, c in expected}
        assert diff(spark_rows(got), [(*k, *v, final[k]) for k, v in expected.items()]) == []

        totals = defaultdict(lambda: defaultdict(float))
        for _, amount, ts, _, ip in counted[DAY]:
            if ip[0] != "6":
                totals[ts // DAY][int(ip[0])] += amount
        top = [
            (d, rank, c, total)
            for d, spend in totals.items()
            for rank, (total, c) in enumerate(sorted(((t, c) for c, t in spend.items()), key=lambda x: (-x[0], x[1]))[:3], start=1)
        ]
        got = days.read(spark).where("rank <= 3").selectExpr("unix_date(day)", "rank", "country_id", "total")
        assert diff(spark_rows(got), top) == []
        for table, earlier in ((hours, closed_hours), (days, closed_days)):
            rows = spark_rows(table.final_rows(spark))
            assert earlier <= set(rows) and len(rows) == len(set(rows))
            earlier |= set(rows)
    assert closed_hours and closed_days and len(counted[HOUR]) < len(counted[DAY]) < 1000
