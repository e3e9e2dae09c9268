"""The profile by day against NumPy, however its days were added."""

import math
import os
import tempfile

import numpy as np
import pytest

from tabstat.plans import running_profile as rp
from tabstat.plans.payments import PROFILE_MEASURES, transactions
from tabstat.sources.deliveries import add_deliveries, read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_profile_by_day(spark, data_dir, folder):
    feed = transactions(spark, f"{data_dir}/{folder}")
    base = tempfile.mkdtemp(prefix="profile-")
    early = feed.where("received_at < timestamp_ntz'2026-03-01'")
    add_deliveries(early.where("transaction_id % 2 = 0"), f"{base}/feed")
    first = rp.add_days(spark, f"{base}/feed", f"{base}/days")
    days = [r[0] for r in early.selectExpr("to_date(received_at)").distinct().collect()]
    add_deliveries(feed, f"{base}/feed")
    assert rp.add_days(spark, f"{base}/feed", f"{base}/days", days) == len(days) >= first
    rp.add_days(spark, f"{base}/feed", f"{base}/days")
    assert rp.add_days(spark, f"{base}/feed", f"{base}/days") == 0

    rows = feed.dropDuplicates(["transaction_id", "received_at"]).select("received_at", *PROFILE_MEASURES).toPandas()
    day = rows.received_at.dt.date
    got = rp.running_profile(read_table(spark, f"{base}/days", rp.SUMMARY)).collect()
    assert len(got) == len(PROFILE_MEASURES) * day.nunique()
    for r in got:
        x = np.sort(rows[r.column_name][day <= r.delivery_date].dropna().to_numpy())
        n = len(x)
        assert r.n == n
        if n == 0:
            assert tuple(r)[3:] == (None,) * 7
            continue
        assert (r.min, r.max) == (x[0], x[-1]) and r.mean == pytest.approx(x.mean())
        assert r.stddev is None if n < 2 else r.stddev == pytest.approx(x.std(ddof=1), abs=1e-9)
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            low, high = max(1, math.floor((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n) + 1)
            assert x[low - 1] <= value <= x[high - 1]
