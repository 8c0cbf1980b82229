import datetime as dt
import os

import pytest

from compare import diff
from spendmap.operators.history import row_versions


def test_versions_of_a_busy_row(spark):
    # A made-up log: one row changes every hour for a month, is deleted now and then, and comes twice.
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    log = []
    for k in range(700):
        action = " Delete" if k % 50 == 49 else "update"
        log.append((k, 1, action, "c", f"t{k}", None if action != "update" else k, start + dt.timedelta(hours=k)))
    log += [(1000, 1, "update", "c", "wins", 5, log[10][6]), (1001, 1, "update", "c", "no count", None, log[11][6])]
    schema = "change_id long, id long, action string, category string, title string, sales_count long, changed_at timestamp"
    changes = spark.createDataFrame(log + log[::3], schema).repartition(7)
    rows = spark.createDataFrame([(1, "c", "t", 0), (2, None, None, 1)], "id long, category string, title string, sales_count long")
    versions = row_versions(rows, changes).orderBy("id", "version").collect()
    busy = [v for v in versions if v.id == 1]
    assert [v.version for v in busy] == list(range(1, 1 + 1 + 700 - 14)) and versions[-1].id == 2 and versions[-1].valid_to is None
    assert busy[11].title == "wins" and busy[0].valid_from is None
    gaps = [after.valid_from - before.valid_to for before, after in zip(busy, busy[1:])]
    assert gaps.count(dt.timedelta(0)) == len(gaps) - 13 and gaps.count(dt.timedelta(hours=1)) == 13
