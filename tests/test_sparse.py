"""Sparse logistic fits against MLlib's own solver, and the choice of a penalty."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tabstat.operators.sparse import sparse_logistic_fits
from tabstat.plans.prospects import PENALTIES, run_penalty_selection
from tabstat.sources.snapshots import read_latest


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(5, [1, 10, 0.1, 3, 1, 1], (300, 6))
    x[:, 5] = 7.0
    y = rng.random(300) < 1 / (1 + np.exp(-(x[:, 0] - 5) - (x[:, 1] - 5) / 10))
    rows = [(f"p{i}", v.tolist(), float(label), i % 3) for i, (v, label) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id_code string, x array<double>, label double, fold int").repartition(4)
    return df.withColumn("features", array_to_vector("x")).drop("x")


def test_fits_equal_mllib(examples):
    for fit in sparse_logistic_fits(examples, [0.003, 0.05], folds=3):
        seen, other = examples.where(f"fold <> {fit.left_out}"), examples.where(f"fold = {fit.left_out}")
        model = LogisticRegression(regParam=fit.penalty, elasticNetParam=1.0, tol=1e-12, maxIter=5000).fit(seen)
        assert fit.slopes == pytest.approx(model.coefficients.toArray(), abs=1e-5)
        assert fit.intercept == pytest.approx(model.intercept, abs=1e-4) and fit.slopes[5] == 0
        loss = sum(-np.log(r.probability[int(r.label)]) for r in model.transform(other).collect())
        assert fit.other_loss == pytest.approx(loss, abs=1e-3)


def test_penalty_selection(examples):
    place = os.path.join(tempfile.mkdtemp(prefix="sparse-"), "model")
    got = run_penalty_selection(examples.drop("fold"), place).collect()
    [best] = [r for r in got if r.chosen]
    assert [r.reg_param for r in got] == PENALTIES and best.cv_loss == min(r.cv_loss for r in got)
    model = {r.term: r.estimate for r in read_latest(examples.sparkSession, place).collect()}
    assert "intercept" in model and len(model) == best.n_kept + 1 and "var_0" in model
    one_label = run_penalty_selection(examples.drop("fold").where("label = 1"), place).collect()
    assert [tuple(r) for r in one_label] == [(p, None, None, False) for p in PENALTIES]
