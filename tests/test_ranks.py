"""Running totals, areas under the curve, equal bins and gaps, against brute force."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.operators.ranks import equal_bins, largest_gap, pair_auc, running_totals

RNG = np.random.default_rng(7)
# One group has most rows; values tie often.
ROWS = [(int(g), int(i), float(RNG.integers(0, 40)), int(RNG.random() < 0.3)) for i, g in enumerate([*[1] * 3000, *RNG.integers(2, 30, 400)])]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([*ROWS, (None, 9001, 1.0, 1), (None, 9002, 2.0, 0)], "g int, id long, x double, label int").repartition(5)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_running_totals(spark, rows, partitions):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = running_totals(rows, ["x", "id"], {"total": ("sum", "x"), "last": ("max", "id")}, ["g"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(got) == len(ROWS) + 2
    total, last = defaultdict(float), {}
    for r in sorted(got, key=lambda r: (r.g or 0, r.x, r.id)):
        assert (r.total, r.last) == (total[r.g], last.get(r.g))
        total[r.g] += r.x
        last[r.g] = max(r.id, last.get(r.g, 0))


def test_auc_is_the_share_of_pairs(rows):
    groups = defaultdict(lambda: ([], []))
    for g, _, x, label in [*ROWS, (None, 0, 1.0, 1), (None, 0, 2.0, 0)]:
        groups[g][label].append(x)
    for r in pair_auc(rows, "x", keys=["g"]).collect():
        zeros, ones = (np.array(v) for v in groups[r.g])
        assert (r.n_positive, r.n_negative) == (len(ones), len(zeros))
        if len(ones) and len(zeros):
            diff = ones[:, None] - zeros
            assert r.auc == pytest.approx(((diff > 0) + (diff == 0) / 2).mean(), abs=1e-12)
        else:
            assert r.auc is None
        assert r.tied == sum(t**3 - t for t in np.unique(np.concatenate([ones, zeros]), return_counts=True)[1].tolist())
    assert [tuple(r)[:3] for r in pair_auc(rows.limit(0), "x").collect()] == [(0, 0, None)]


@pytest.mark.parametrize("n", [0, 3, 10, 137])
def test_equal_bins(rows, n):
    some = rows.where("g = 1").orderBy("id").limit(n)
    got = sorted(equal_bins(some, [F.desc("x"), "id"]).collect(), key=lambda r: (-r.x, r.id))
    assert [r.bin for r in got] == [1 + 10 * a // n for a in range(n)]


def test_largest_gap(rows):
    now, then = np.array([x for g, _, x, label in ROWS if label]), np.array([x for g, _, x, label in ROWS if not label])
    counts = rows.where("g is not null").withColumns({"new": F.col("label"), "old": 1 - F.col("label")})
    [r] = largest_gap(counts, "x", "old", "new").collect()
    assert r.gap == pytest.approx(max(abs((now <= x).mean() - (then <= x).mean()) for x in range(40)), abs=1e-12)
    [r] = largest_gap(counts.where("label = 1"), "x", "old", "new").collect()
    assert (r.n_before, r.n, r.gap) == (0, len(now), None)
