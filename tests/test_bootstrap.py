"""Resampled coefficients against the sandwich formula, and the five models' diagnostics."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from tabstat.operators.bootstrap import bootstrap_coefficients, poisson_weights
from tabstat.plans import advertising
from tabstat.sources.snapshots import read_latest


def test_weights_are_poisson():
    w = poisson_weights(np.arange(20_000) * 7_919, np.arange(50))
    assert (w[:, 0] == 1).all() and w[:, 1:].mean() == pytest.approx(1, abs=0.01) and w[:, 1:].var() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(w[:, 1:8], rowvar=False) - np.eye(7)).max() < 0.04 and abs(np.corrcoef(w[:-1, 1], w[1:, 1])[0, 1]) < 0.04


def test_intervals_hold_for_sales(spark, data_dir):
    train, _ = advertising.split_examples(spark, f"{data_dir}/sf0.01")
    got = {r.term: r for r in bootstrap_coefficients(train, advertising.BUDGETS).collect()}
    again = {r.term: r for r in bootstrap_coefficients(train.repartition(5), advertising.BUDGETS).collect()}
    rows = train.select(vector_to_array("features").alias("x"), "label").toPandas()
    x, y = np.hstack([np.stack(rows.x), np.ones((len(rows), 1))]), rows.label.to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    b = inverse @ x.T @ y
    s = np.sqrt(np.diag(inverse @ (x.T * (y - x @ b) ** 2) @ x @ inverse))
    for term, estimate, error in zip([*advertising.BUDGETS, "intercept"], b, s):
        r = got[term]
        assert r.estimate == pytest.approx(estimate) and r.std_error == pytest.approx(error, rel=0.12)
        assert r.ci_low == pytest.approx(estimate - 1.96 * error, abs=error / 2) and r.ci_high == pytest.approx(estimate + 1.96 * error, abs=error / 2)
        assert tuple(again[term])[1:] == pytest.approx(tuple(r)[1:])


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 3.0)], [(i, [float(i), 2.0 * i], 1.0 * i) for i in range(30)], [(i, [float(i), 5.0], 1.0 * i) for i in range(30)]])
def test_undetermined_coefficients_are_null(spark, rows):
    train = spark.createDataFrame(rows, "id int, features array<double>, label double").withColumn("features", array_to_vector("features"))
    assert [tuple(r) for r in bootstrap_coefficients(train, ["a", "b"]).collect()] == [(t, None, None, None, None) for t in ("a", "b", "intercept")]


def test_model_diagnostics(spark, data_dir):
    root, place = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="diagnostics-")
    got = {r.model: r for r in advertising.run_model_diagnostics(spark, root, place).collect()}
    linear, box = got["linear"], advertising.ad_residual_box(spark, root).first()
    assert [linear[c] for c in advertising.BOX] == pytest.approx([box[c] for c in advertising.BOX])
    assert linear.r2 == pytest.approx(advertising.ad_linear_test_r2(spark, root).first().r2)
    assert got["tree"].r2 > 0.85 and got["boosted"].r2 > 0.85 and got["forest"].r2 > 0.75
    scatter = read_latest(spark, os.path.join(place, "scatter")).groupBy("model").sum("n").collect()
    assert {r[0]: r[1] for r in scatter} == {m: r.n for m, r in got.items()}
    assert read_latest(spark, os.path.join(place, "iterations")).first().iterations >= 0
