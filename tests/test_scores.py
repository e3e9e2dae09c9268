"""Reports on classifier scores, and models fitted on what was known at the time."""

import datetime as dt
import os
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from tabstat.operators.logit import fit_logits
from tabstat.plans import prospects
from tabstat.plans.payments import transactions


def made_up_scores(spark, n: int, key: str):
    rng = np.random.default_rng(n)
    rows = [(i, float(rng.random() < 0.2), float(rng.integers(0, 30) / 30)) for i in range(n)]
    return spark.createDataFrame([(str(i) if key == "id_code" else i, y, p, float(p > 0.5)) for i, y, p in rows], f"{key} {'string' if key == 'id_code' else 'long'}, label double, probability double, prediction double")


def expected(scored, sql):
    con = duckdb.connect()
    con.register("scored", scored.toPandas())
    return con.execute(sql).fetchall()


BACKTEST_SQL = """
WITH tx AS (SELECT *, TIMESTAMP '2026-01-01' + to_seconds(transaction_dt) AS made FROM transactions),
usable AS (SELECT * FROM (SELECT * FROM tx QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1)
  WHERE NOT isnan(transaction_amt) AND NOT isnan(c1) AND NOT isnan(c2) AND NOT isnan(d1)),
months AS (SELECT date_trunc('month', made)::DATE AS month_start, count(*) AS n_test, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud FROM usable GROUP BY 1),
known AS (SELECT month_start, arg_max(struct_pack(a := transaction_amt, b := c1, c := c2, d := d1), received_at) AS v
  FROM months JOIN tx ON made < month_start AND received_at < month_start GROUP BY month_start, transaction_id)
SELECT month_start, (SELECT count(*) FROM known k WHERE k.month_start = m.month_start AND NOT isnan(v.a) AND NOT isnan(v.b) AND NOT isnan(v.c) AND NOT isnan(v.d)), n_test, n_fraud
FROM months m
"""


def test_fits_for_periods_equal_mllib(spark):
    """Made-up rows: each period's fit equals one by MLlib on the rows that it sees."""
    rng = np.random.default_rng(7)
    n, slots = 3000, np.array([[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]])
    kind, x, since = rng.integers(0, 3, n), rng.normal(100, 20, n), rng.integers(0, 3, n)
    label = (rng.random(n) < 1 / (1 + np.exp(4 - 0.03 * x - kind))).astype(float)
    rows = [(int(k), float(v), float(y), int(s), int(s) + 2) for k, v, y, s in zip(kind, x, label, since)]
    examples = spark.createDataFrame(rows, "kind int, x double, label double, since int, until int")
    fits = fit_logits(examples, [0, 2, 9], slots, ["x"])
    assert (fits[2].n, fits[2].weights) == (0, None)
    vectors = examples.select("since", "until", "label", array_to_vector(F.array(*[(F.col("kind") == k).cast("double") for k in (0, 1)], "x")).alias("features"))
    for fit in fits[:2]:
        seen = vectors.where((F.col("since") <= fit.period) & (F.col("until") > fit.period))
        model = GeneralizedLinearRegression(family="binomial", tol=1e-10).fit(seen)
        assert fit.n == seen.count() and fit.weights == pytest.approx([model.intercept, *model.coefficients], rel=1e-5)


def test_cluster_profile(spark):
    rng = np.random.default_rng(4)
    x, cluster, target = rng.normal(3, [1, 5, 1], (200, 3)), rng.integers(0, 3, 200), rng.integers(0, 2, 200)
    x[:, 2] = 6.0
    rows = [(int(c), int(t), v.tolist()) for c, t, v in zip(cluster, target, x)]
    points = spark.createDataFrame(rows, "cluster int, target int, features array<double>").withColumn("features", array_to_vector("features"))
    got = prospects.profile_clusters(points, ["a", "b", "c"]).collect()
    assert len(got) == 9
    for r in got:
        i, own = "abc".index(r.column_name), cluster == r.cluster
        assert (r.n_points, r.target_rate) == (own.sum(), pytest.approx(target[own].mean()))
        assert (r.cluster_mean, r.overall_mean) == pytest.approx((x[own, i].mean(), x[:, i].mean()))
        gaps = [abs(x[own, j].mean() - x[:, j].mean()) / x[:, j].std() for j in range(2)]
        assert r.separation is None and r.separation_rank == 3 if i == 2 else abs(r.separation) == pytest.approx(gaps[i]) and r.separation_rank == 1 + (gaps[i] < gaps[1 - i])
    assert prospects.profile_clusters(points.limit(0), ["a", "b", "c"]).count() == 0
