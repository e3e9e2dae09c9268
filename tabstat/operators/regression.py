"""Regression models and their reports.

Linear and generalized linear fits use MLlib's distributed normal-equation
solver: one pass computes the small Gram matrix, the driver solves a k x k
system.  Tree models grow level by level from split statistics aggregated
on the executors.  Reports (coefficients with inference, training metrics,
importances, tree inventories, held-out R^2) come back as small tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_linear(train: DataFrame, features_col: str = "features", label_col: str = "label", **params):
    """Least squares with an intercept and no penalty."""
    lr = LinearRegression(featuresCol=features_col, labelCol=label_col, solver="normal", **params)
    return lr.fit(train)


def fit_glm(
    train: DataFrame,
    family: str = "gaussian",
    link: str = "identity",
    max_iter: int = 10,
    reg_param: float = 0.3,
    features_col: str = "features",
    label_col: str = "label",
):
    """Generalized linear model with an L2 penalty (intercept unpenalised)."""
    glr = GeneralizedLinearRegression(
        family=family, link=link, maxIter=max_iter, regParam=reg_param, featuresCol=features_col, labelCol=label_col
    )
    return glr.fit(train)


def fit_tree(train: DataFrame, features_col: str = "features", label_col: str = "label", max_depth: int = 5, max_bins: int = 32, **params):
    """One variance-reducing regression tree."""
    return DecisionTreeRegressor(
        featuresCol=features_col, labelCol=label_col, maxDepth=max_depth, maxBins=max_bins, **params
    ).fit(train)


def fit_forest(train: DataFrame, features_col: str = "features", label_col: str = "label", num_trees: int = 20, max_depth: int = 5, seed: int = 42, **params):
    """Mean of bootstrapped trees with random feature subsets per split."""
    return RandomForestRegressor(
        featuresCol=features_col, labelCol=label_col, numTrees=num_trees, maxDepth=max_depth, seed=seed, **params
    ).fit(train)


def fit_boosted(train: DataFrame, features_col: str = "features", label_col: str = "label", rounds: int = 20, step: float = 0.1, max_depth: int = 5, seed: int = 42, **params):
    """Gradient-boosted trees with squared loss."""
    return GBTRegressor(
        featuresCol=features_col, labelCol=label_col, maxIter=rounds, stepSize=step, maxDepth=max_depth, seed=seed, lossType="squared", **params
    ).fit(train)


def predict(model, df: DataFrame) -> DataFrame:
    """Append ``prediction``."""
    return model.transform(df)


def _safe_list(getter):
    try:
        return [None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v) for v in getter()]
    except UnsupportedOperationException:
        return None


def coefficient_table(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """``(term, estimate, std_error, t_value, p_value)``, intercept last.

    Inference columns are NULL when the fit cannot provide them (for
    example a slope that is not identifiable).
    """
    est = [float(v) for v in model.coefficients] + [float(model.intercept)]
    summary = model.summary
    se = _safe_list(lambda: summary.coefficientStandardErrors)
    tv = _safe_list(lambda: summary.tValues)
    pv = _safe_list(lambda: summary.pValues)
    terms = list(names) + ["intercept"]
    rows = []
    for i, t in enumerate(terms):
        s = se[i] if se else None
        rows.append((t, est[i], s, tv[i] if (tv and s) else None, pv[i] if (pv and s) else None))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, p_value double")


def linear_coefficients(train: DataFrame, names: Sequence[str]) -> DataFrame:
    """Coefficient table of a least-squares fit on ``features`` and ``label``.

    The slope of a constant feature cannot be told from the intercept: it is 0
    without inference, and all other terms are those of a fit without it.
    """
    spread = train.select(Summarizer.variance(F.col("features")).alias("variance")).first().variance
    varied = [i for i, v in enumerate(spread) if v > 0]
    if not varied or len(varied) == len(names):
        return coefficient_table(train.sparkSession, fit_linear(train), names)
    some = VectorSlicer(inputCol="features", outputCol="varied", indices=varied).transform(train)
    found = coefficient_table(train.sparkSession, fit_linear(some, features_col="varied"), [names[i] for i in varied])
    rows = {r.term: tuple(r) for r in found.collect()}
    return train.sparkSession.createDataFrame([rows.get(t, (t, 0.0, None, None, None)) for t in [*names, "intercept"]], found.schema)


def training_metrics(spark: SparkSession, model) -> DataFrame:
    """Training ``(mse, rmse, r2, n_train)`` of a least-squares fit."""
    s = model.summary
    r2 = s.r2
    r2 = None if (r2 is None or math.isnan(r2) or math.isinf(r2)) else float(r2)
    return spark.createDataFrame(
        [(float(s.meanSquaredError), float(s.rootMeanSquaredError), r2, int(s.numInstances))],
        "mse double, rmse double, r2 double, n_train bigint",
    )


def ridge_path(train: DataFrame, features: Sequence[str], label: str, reg_params: Sequence[float]) -> DataFrame:
    """Penalised least-squares coefficients for several L2 strengths.

    One aggregate gives the population means, variances and covariances;
    for each lambda the driver solves the k x k system
    (Cov(X) + (lambda / sd_y) diag(Var(X))) b = Cov(X, y), which is the
    penalty MLlib applies with standardisation, and sets the unpenalised
    intercept to mean(y) - b . mean(X).
    """
    spark = train.sparkSession
    feats = list(features)
    k = len(feats)
    y = F.col(label).cast("double")
    exprs = [F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
    for i, a in enumerate(feats):
        exprs += [F.avg(F.col(a)).alias(f"m{i}"), F.covar_pop(F.col(a), y).alias(f"cy{i}")]
        for j in range(i, k):
            exprs.append(F.covar_pop(F.col(a), F.col(feats[j])).alias(f"c{i}_{j}"))
    r = train.agg(*exprs).head()
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
    cxy = np.array([r[f"cy{i}"] for i in range(k)])
    mx = np.array([r[f"m{i}"] for i in range(k)])
    sd_y = math.sqrt(r["vy"]) if r["vy"] else 0.0
    rows = []
    for lam in reg_params:
        a = cov.copy()
        if lam and sd_y > 0:
            a += (lam / sd_y) * np.diag(np.diag(cov))
        b = np.linalg.lstsq(a, cxy, rcond=None)[0]
        intercept = r["my"] - float(b @ mx)
        rows += [(float(lam), f, float(b[i])) for i, f in enumerate(feats)]
        rows.append((float(lam), "intercept", float(intercept)))
    return spark.createDataFrame(rows, "reg_param double, term string, estimate double")


def evaluate_r2(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Held-out ``(r2, n)``: 1 - SSE/SST with SST about the held-out mean;
    NULL when SST is 0 or there are no rows.  One aggregate."""
    y, p = F.col(label), F.col(prediction)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((p - y) * (p - y)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    return stats.select(
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
        F.col("n"),
    )


def feature_importances(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """``(feature, importance)`` from impurity gain; sums to 1 unless no split."""
    imp = model.featureImportances.toArray()
    return spark.createDataFrame(
        [(n, float(imp[i])) for i, n in enumerate(names)], "feature string, importance double"
    )


def ensemble_trees(spark: SparkSession, model) -> DataFrame:
    """Member trees ``(tree, weight, depth, num_nodes, rules)``."""
    weights = list(model.treeWeights)
    rows = [
        (i, float(weights[i]), int(t.depth), int(t.numNodes), t.toDebugString)
        for i, t in enumerate(model.trees)
    ]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, num_nodes int, rules string")
