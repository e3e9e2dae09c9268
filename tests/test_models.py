"""Model jobs checked against brute-force NumPy fits and their invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.functions.columns import hash_fraction
from tabstat.plans import advertising, prospects

BUDGETS = ["tv", "radio", "newspaper"]


@pytest.fixture(scope="module")
def ad_parts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ads = advertising.usable_rows(advertising.ad_spend(spark, root))
    rows = ads.select("ad_id", *BUDGETS, "sales", hash_fraction(F.col("ad_id")).alias("u")).collect()
    train = np.array([[r.tv, r.radio, r.newspaper, r.sales] for r in rows if r.u < 0.6])
    test = np.array([[r.tv, r.radio, r.newspaper, r.sales] for r in rows if r.u >= 0.6])
    return root, train, test


def _ols(train):
    x = np.column_stack([train[:, :3], np.ones(len(train))])
    beta, *_ = np.linalg.lstsq(x, train[:, 3], rcond=None)
    return beta, x


def test_linear_coefficients_match_numpy(spark, ad_parts):
    root, train, _ = ad_parts
    beta, x = _ols(train)
    got = {r.term: r for r in advertising.ad_linear_coefficients(spark, root).collect()}
    resid = train[:, 3] - x @ beta
    dof = len(train) - 4
    cov = np.linalg.inv(x.T @ x) * (resid @ resid) / dof
    for i, t in enumerate(BUDGETS + ["intercept"]):
        assert math.isclose(got[t].estimate, beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[t].std_error, math.sqrt(cov[i, i]), rel_tol=1e-5)
        assert math.isclose(got[t].t_value, beta[i] / math.sqrt(cov[i, i]), rel_tol=1e-5)
        assert 0.0 <= got[t].p_value <= 1.0


def test_training_metrics_and_test_r2(spark, ad_parts):
    root, train, test = ad_parts
    beta, x = _ols(train)
    sse = float(((train[:, 3] - x @ beta) ** 2).sum())
    m = advertising.ad_linear_training_metrics(spark, root).head()
    assert math.isclose(m.mse, sse / len(train), rel_tol=1e-6) and m.n_train == len(train)
    assert math.isclose(m.r2, 1 - sse / ((train[:, 3] - train[:, 3].mean()) ** 2).sum(), rel_tol=1e-6)
    pred = np.column_stack([test[:, :3], np.ones(len(test))]) @ beta
    r2 = 1 - ((pred - test[:, 3]) ** 2).sum() / ((test[:, 3] - test[:, 3].mean()) ** 2).sum()
    got = advertising.ad_linear_test_r2(spark, root).head()
    assert math.isclose(got.r2, r2, rel_tol=1e-6) and got.n_test == len(test)
    errors = np.sort(pred - test[:, 3])
    box = advertising.ad_residual_box(spark, root).head()
    assert math.isclose(box.median, float(np.percentile(errors, 50)), rel_tol=1e-6, abs_tol=1e-9)
    resid = advertising.ad_linear_residuals(spark, root)
    assert resid.where(F.abs(F.col("error") - (F.col("prediction") - F.col("label"))) > 1e-9).count() == 0
    cells = advertising.ad_actual_vs_predicted(spark, root).collect()
    assert sum(r.n for r in cells) == len(test)
    assert all(0 <= r.label_bin <= 9 and 0 <= r.prediction_bin <= 9 for r in cells)


def _penalised(train, lam):
    x, y = train[:, :3], train[:, 3]
    cov = np.cov(x, rowvar=False, bias=True)
    cxy = np.array([np.mean((x[:, i] - x[:, i].mean()) * (y - y.mean())) for i in range(3)])
    a = cov + (lam / y.std()) * np.diag(np.diag(cov))
    b = np.linalg.solve(a, cxy)
    return np.append(b, y.mean() - b @ x.mean(axis=0))


def test_ridge_path_and_glm_follow_closed_form(spark, ad_parts):
    root, train, _ = ad_parts
    path = {(r.reg_param, r.term): r.estimate for r in advertising.ad_ridge_path(spark, root).collect()}
    for lam in advertising.RIDGE_STRENGTHS:
        expected = _penalised(train, lam)
        for i, t in enumerate(BUDGETS + ["intercept"]):
            assert math.isclose(path[(lam, t)], expected[i], rel_tol=1e-6, abs_tol=1e-9)
    glm = {r.term: r.estimate for r in advertising.ad_glm_coefficients(spark, root).collect()}
    for i, t in enumerate(BUDGETS + ["intercept"]):
        assert math.isclose(glm[t], path[(0.3, t)], rel_tol=1e-5, abs_tol=1e-8)


def test_tree_models_reach_their_fit(spark, ad_parts):
    root, train, _ = ad_parts
    lo, hi = train[:, 3].min(), train[:, 3].max()
    for job, floor in [
        (advertising.ad_tree_regression, 0.85),
        (advertising.ad_forest_regression, 0.75),
        (advertising.ad_boosted_regression, 0.85),
    ]:
        scored = job(spark, root)
        from tabstat.operators.regression import evaluate_r2

        assert evaluate_r2(scored).head().r2 >= floor
        if job is not advertising.ad_boosted_regression:
            assert scored.where((F.col("prediction") < lo - 1e-9) | (F.col("prediction") > hi + 1e-9)).count() == 0
    assert advertising.ad_tree_regression(spark, root).select("prediction").distinct().count() <= 32


def test_importances_and_tree_inventories(spark, ad_parts):
    root, _, _ = ad_parts
    for job in (advertising.ad_forest_importances, advertising.ad_boosted_importances):
        imp = [r.importance for r in job(spark, root).collect()]
        assert len(imp) == 3 and all(v >= 0 for v in imp) and math.isclose(sum(imp), 1.0, rel_tol=1e-9)
    forest = advertising.ad_forest_trees(spark, root).collect()
    assert len(forest) == 20 and all(r.weight == 1.0 and r.num_nodes % 2 == 1 and r.num_nodes <= 63 and r.depth <= 5 for r in forest)
    boosted = advertising.ad_boosted_trees(spark, root).orderBy("tree").collect()
    assert [r.weight for r in boosted] == [1.0] + [0.1] * 19
    assert all(r.num_nodes % 2 == 1 and r.depth <= 5 and r.rules for r in boosted)


def test_model_comparison(spark, ad_parts):
    root, train, test = ad_parts
    got = {r.model: r for r in advertising.ad_model_comparison(spark, root).collect()}
    assert set(got) == {"linear", "glm", "tree", "forest", "boosted"}
    beta, _ = _ols(train)
    pred = np.column_stack([test[:, :3], np.ones(len(test))]) @ beta
    sst = ((test[:, 3] - test[:, 3].mean()) ** 2).sum()
    assert math.isclose(got["linear"].r2, 1 - ((pred - test[:, 3]) ** 2).sum() / sst, rel_tol=1e-6)
    g = _penalised(train, 0.3)
    gpred = np.column_stack([test[:, :3], np.ones(len(test))]) @ g
    assert math.isclose(got["glm"].r2, 1 - ((gpred - test[:, 3]) ** 2).sum() / sst, rel_tol=1e-5)
    assert got["tree"].r2 >= 0.85 and got["boosted"].r2 >= 0.85 and got["forest"].r2 >= 0.75
    assert all(r.n_train == len(train) and r.n_test == len(test) for r in got.values())


def test_vector_index_passes_continuous_slots(spark, ad_parts):
    root, _, _ = ad_parts
    out = advertising.ad_vector_index(spark, root)
    lab = advertising.ad_labeled_vectors(spark, root).select("ad_id", F.col("features").alias("f"))
    assert out.join(lab, "ad_id").where(F.col("indexed_features") != F.col("f")).count() == 0


def test_vector_index_marks_low_cardinality_slots(spark):
    from pyspark.ml.linalg import Vectors

    from tabstat.operators.features import vector_indexer

    rows = [(Vectors.dense([v0, v1, float(i)]),) for i, (v0, v1) in enumerate([(-1.0, 1.0), (0.0, 2.0), (5.0, 3.0), (0.0, 4.0), (5.0, 1.0)])]
    df = spark.createDataFrame(rows, ["features"])
    model = vector_indexer(4).fit(df)
    assert model.categoryMaps[0] == {0.0: 0, -1.0: 1, 5.0: 2}
    assert 1 in model.categoryMaps and 2 not in model.categoryMaps


def test_kmeans_partition_is_converged(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = {r.id_code: r for r in prospects.prospect_kmeans(spark, root).collect()}
    pts = prospects.distinct_points(prospects.prospects(spark, root)).select("id_code", "features").collect()
    x = np.array([p.features.toArray() for p in pts])
    lab = np.array([out[p.id_code].cluster for p in pts])
    assert len(set(lab)) == 8
    centres = np.array([x[lab == k].mean(axis=0) for k in range(8)])
    d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)
    assert np.allclose(own, [out[p.id_code].distance for p in pts], rtol=1e-6)
