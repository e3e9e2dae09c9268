"""Jobs over campaign budgets and sales (``ad_spend``): profiling, feature
vectors, a keyed split, five regressors and their diagnostics.

Usable rows have all four measures present.  Training rows are those whose
``ad_id`` hashes below 0.6 (see :func:`tabstat.functions.hash_fraction`);
the rest are held out.  Features are the budgets ``tv, radio, newspaper``,
in that order; the label is ``sales``, the table's last column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.columns import keyed_part
from tabstat.operators import diagnostics, features, frame, regression, stats
from tabstat.operators.bootstrap import bootstrap_coefficients
from tabstat.operators.stats import complete_rows
from tabstat.plans import sql_text
from tabstat.sources.frames import read_csv, schema_with_count, write_csv
from tabstat.sources.snapshots import read_latest, work_location, write_version
from tabstat.sources.tables import load_table

MEASURES = ["tv", "radio", "newspaper", "sales"]
BUDGETS = ["tv", "radio", "newspaper"]
LABEL = "sales"
SPLIT_SEED = 42
TRAIN_FRACTION = 0.6
RIDGE_STRENGTHS = [0.0, 0.1, 0.3, 1.0]

USABLE_SQL = """usable AS (
  SELECT * FROM ad_spend WHERE tv IS NOT NULL AND NOT isnan(tv) AND radio IS NOT NULL AND NOT isnan(radio)
    AND newspaper IS NOT NULL AND NOT isnan(newspaper) AND sales IS NOT NULL AND NOT isnan(sales)
), parts AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(ad_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.6
    THEN 'train' ELSE 'test' END AS part FROM usable
)"""


def ad_spend(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "ad_spend")


def usable_rows(ads: DataFrame) -> DataFrame:
    return complete_rows(ads, MEASURES)


def examples(ads: DataFrame) -> DataFrame:
    """``(ad_id, part, features, label)`` for usable rows."""
    rows = usable_rows(ads).withColumn("part", keyed_part(F.col("ad_id"), TRAIN_FRACTION, SPLIT_SEED))
    rows = frame.derive_column(frame.cast_double(rows, [LABEL]), "label", F.col(LABEL))
    return features.assemble_features(rows, BUDGETS).select("ad_id", "part", "features", "label")


def split_examples(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ex = examples(ad_spend(spark, root))
    return ex.where("part = 'train'"), ex.where("part = 'test'")


# --- profiling -------------------------------------------------------------


def ad_describe_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min, max and exact quartiles of the measures."""
    return stats.describe_percentiles(ad_spend(spark, root), MEASURES, stats.QUARTILES)


AD_DESCRIBE_QUARTILES_SQL = sql_text.describe_wide(None, "ad_spend", MEASURES, [0.25, 0.5, 0.75], ["25%", "50%", "75%"])


def ad_profile_rounded(spark: SparkSession, root: str) -> DataFrame:
    """The quartile summary rounded to 2 decimals, halves to even."""
    return frame.round_columns(ad_describe_quartiles(spark, root), 2, MEASURES)


AD_PROFILE_ROUNDED_SQL = (
    "SELECT summary, round_even(tv, 2) AS tv, round_even(radio, 2) AS radio, "
    "round_even(newspaper, 2) AS newspaper, round_even(sales, 2) AS sales FROM ("
    + AD_DESCRIBE_QUARTILES_SQL
    + ")"
)


def ad_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the four measures over usable rows."""
    return stats.corr_matrix(ad_spend(spark, root), MEASURES)


AD_CORR_MATRIX_SQL = sql_text.corr_long(None, "ad_spend", MEASURES)


def ad_pair_density(spark: SparkSession, root: str) -> DataFrame:
    """Two-way binned counts for every pair of measures."""
    return stats.pair_density(ad_spend(spark, root), MEASURES, bins=10)


AD_PAIR_DENSITY_SQL = sql_text.pair_density("ad_spend", MEASURES)


# --- wrangling -------------------------------------------------------------

# Positional names, then a simultaneous mapping, then one more rename.
POSITIONAL_NAMES = ["a", "b", "c", "d", "e"]
RENAME_MAPPING = {"c": "Newspaper", "d": "Sales"}


def ad_rename_chain(spark: SparkSession, root: str) -> DataFrame:
    """Rename by position, then by mapping, then one column."""
    df = frame.rename_all(ad_spend(spark, root), POSITIONAL_NAMES)
    df = frame.rename_map(df, RENAME_MAPPING)
    return frame.rename_one(df, "Newspaper", "Paper")


AD_RENAME_CHAIN_SQL = "SELECT ad_id AS a, tv AS b, radio AS \"Paper\", newspaper AS \"Sales\", sales AS e FROM ad_spend"


def csv_schema_inference(spark: SparkSession, source: DataFrame, csv_location: str) -> DataFrame:
    """Write ``source`` as header CSV, read it back with inferred types and
    report ``(position, column_name, data_type, n_rows)``."""
    write_csv(source, csv_location)
    return schema_with_count(read_csv(spark, csv_location))


def ad_csv_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    return csv_schema_inference(spark, ad_spend(spark, root), work_location(spark, "ad-spend-csv"))


# --- features and split ----------------------------------------------------


def ad_labeled_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All columns between the id and the last as features; the last as label."""
    rows = usable_rows(ad_spend(spark, root))
    out = features.labeled_by_position(rows, id_col="ad_id")
    return out.select("ad_id", features.as_array("features").alias("features"), "label")


AD_LABELED_VECTORS_SQL = f"WITH {USABLE_SQL} SELECT ad_id, [tv, radio, newspaper] AS features, sales AS label FROM usable"


def ad_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """'train' or 'test' per usable row, by a hash of the id."""
    rows = usable_rows(ad_spend(spark, root))
    return rows.select("ad_id", keyed_part(F.col("ad_id"), TRAIN_FRACTION, SPLIT_SEED).alias("part"))


AD_TRAIN_TEST_SPLIT_SQL = f"WITH {USABLE_SQL} SELECT ad_id, part FROM parts"


def ad_vector_index(spark: SparkSession, root: str) -> DataFrame:
    """Low-cardinality slots indexed as categories, fitted on training rows."""
    ex = examples(ad_spend(spark, root))
    model = features.vector_indexer(4, "features", "indexedFeatures").fit(ex.where("part = 'train'"))
    return model.transform(ex).select("ad_id", "part", features.as_array("indexedFeatures").alias("indexed_features"))


# --- linear models ---------------------------------------------------------


def _fit_linear(spark: SparkSession, root: str):
    train, test = split_examples(spark, root)
    return regression.fit_linear(train), test


def ad_linear_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients with standard errors, t and p values."""
    train, _ = split_examples(spark, root)
    return regression.linear_coefficients(train, BUDGETS)


def ad_bootstrap_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Confidence intervals of the coefficients from 1,000 resamples.  They hold
    although sales are not linear in the budgets."""
    train, _ = split_examples(spark, root)
    return bootstrap_coefficients(train, BUDGETS)


def ad_linear_training_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Training MSE, RMSE, R^2 and row count of the least-squares model."""
    model, _ = _fit_linear(spark, root)
    return regression.training_metrics(spark, model)


def ad_glm_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian identity-link GLM with L2 penalty 0.3, as a coefficient table."""
    train, _ = split_examples(spark, root)
    return regression.coefficient_table(spark, regression.fit_glm(train, reg_param=0.3), BUDGETS)


def _scored_linear(spark: SparkSession, root: str) -> DataFrame:
    model, test = _fit_linear(spark, root)
    return regression.predict(model, test)


def ad_linear_test_r2(spark: SparkSession, root: str) -> DataFrame:
    """Held-out R^2 and test row count."""
    r = regression.evaluate_r2(_scored_linear(spark, root))
    return r.select("r2", F.col("n").alias("n_test"))


def ad_linear_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Per test campaign: label, prediction and error = prediction - label."""
    scored = diagnostics.residuals(_scored_linear(spark, root))
    return scored.select("ad_id", "label", "prediction", "error")


def ad_actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Binned actual-versus-predicted counts on test rows."""
    return diagnostics.actual_vs_predicted(_scored_linear(spark, root).select("label", "prediction"))


def ad_residual_box(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the least-squares test errors."""
    return diagnostics.residual_box(_scored_linear(spark, root).select("label", "prediction"))


def ad_ridge_path(spark: SparkSession, root: str) -> DataFrame:
    """Penalised coefficients for lambda in 0, 0.1, 0.3 and 1."""
    train, _ = split_examples(spark, root)
    cols = train.select(features.as_array("features").alias("_f"), "label").select(
        *[F.col("_f")[i].alias(b) for i, b in enumerate(BUDGETS)], F.col("label").alias(LABEL)
    )
    return regression.ridge_path(cols, BUDGETS, LABEL, RIDGE_STRENGTHS)


# --- tree models -----------------------------------------------------------


def _on_indexed(train: DataFrame, fit: Callable) -> PipelineModel:
    """A model on features of which those with few values count as categories."""
    index = features.vector_indexer(4, "features", "indexedFeatures").fit(train)
    return PipelineModel([index, fit(index.transform(train), "indexedFeatures")])


def fit_tree_model(train: DataFrame) -> PipelineModel:
    return _on_indexed(train, regression.fit_tree)


def fit_forest_model(train: DataFrame) -> PipelineModel:
    return _on_indexed(train, regression.fit_forest)


def fit_boosted_model(train: DataFrame):
    return regression.fit_boosted(train, rounds=20, step=0.1, max_depth=5, seed=SPLIT_SEED)


def _scored(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("ad_id", "label", "prediction")


def ad_tree_regression(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 regression tree scored on test rows."""
    train, test = split_examples(spark, root)
    return _scored(fit_tree_model(train), test)


def ad_forest_regression(spark: SparkSession, root: str) -> DataFrame:
    """20-tree depth-5 random forest scored on test rows."""
    train, test = split_examples(spark, root)
    return _scored(fit_forest_model(train), test)


def ad_boosted_regression(spark: SparkSession, root: str) -> DataFrame:
    """20-round boosted trees scored on test rows."""
    train, test = split_examples(spark, root)
    return _scored(fit_boosted_model(train), test)


def ad_forest_importances(spark: SparkSession, root: str) -> DataFrame:
    train, _ = split_examples(spark, root)
    return regression.feature_importances(spark, fit_forest_model(train).stages[-1], BUDGETS)


def ad_boosted_importances(spark: SparkSession, root: str) -> DataFrame:
    train, _ = split_examples(spark, root)
    return regression.feature_importances(spark, fit_boosted_model(train), BUDGETS)


def ad_forest_trees(spark: SparkSession, root: str) -> DataFrame:
    train, _ = split_examples(spark, root)
    return regression.ensemble_trees(spark, fit_forest_model(train).stages[-1])


def ad_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    train, _ = split_examples(spark, root)
    return regression.ensemble_trees(spark, fit_boosted_model(train))


# --- the whole regression job ----------------------------------------------


def fit_all_models(train: DataFrame) -> dict:
    return {
        "linear": regression.fit_linear(train),
        "glm": regression.fit_glm(train, reg_param=0.3),
        "tree": fit_tree_model(train),
        "forest": fit_forest_model(train),
        "boosted": fit_boosted_model(train),
    }


def run_model_comparison(spark: SparkSession, input_location: str, output_location: str, quarantine_location: str) -> str:
    """Quarantine incomplete rows, split, fit five models on training rows,
    score the test rows and write ``(model, r2, n_train, n_test)``.

    The examples are persisted while the models fit (tree learners make
    several passes) and released afterwards.  Returns the written path.
    """
    raw = ad_spend(spark, input_location)
    bad = raw.where(~_usable_condition())
    write_version(bad, quarantine_location)
    ex = examples(raw).persist()
    try:
        train, test = ex.where("part = 'train'"), ex.where("part = 'test'")
        models = fit_all_models(train)
        n_train = train.count()
        rows = []
        for name, m in models.items():
            r = regression.evaluate_r2(m.transform(test)).head()
            rows.append((name, r["r2"], n_train, r["n"]))
        out = spark.createDataFrame(rows, "model string, r2 double, n_train bigint, n_test bigint")
        return write_version(out.coalesce(1), output_location)
    finally:
        ex.unpersist()


def _usable_condition():
    from tabstat.functions.columns import is_present

    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & is_present(F.col(c))
    return cond


def ad_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    base = work_location(spark, "ad-model-comparison")
    run_model_comparison(spark, root, f"{base}/comparison", f"{base}/quarantine")
    return read_latest(spark, f"{base}/comparison")


BOX = ["q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers", "n"]


def run_model_diagnostics(spark: SparkSession, input_location: str, output_location: str) -> DataFrame:
    """Held-out fit and box-plot numbers of the errors, one row for each sales model.

    Written under ``output_location``: ``predictions`` with each model's test errors,
    ``scatter`` with its binned actual-versus-predicted counts, and ``iterations``
    of the linear fit.
    """
    ex = examples(ad_spend(spark, input_location)).persist()
    try:
        models = fit_all_models(ex.where("part = 'train'"))
        test = ex.where("part = 'test'")
        scored = [m.transform(test).select(F.lit(name).alias("model"), "ad_id", "label", "prediction") for name, m in models.items()]
        write_version(diagnostics.residuals(reduce(DataFrame.unionByName, scored)), f"{output_location}/predictions")
        write_version(spark.createDataFrame([("linear", int(models["linear"].summary.totalIterations))], "model string, iterations int"), f"{output_location}/iterations")
    finally:
        ex.unpersist()
    errors = read_latest(spark, f"{output_location}/predictions")
    found, scatter = [], []
    for name in models:
        own = errors.where(F.col("model") == name).select("label", "prediction")
        box = diagnostics.residual_box(own).first().asDict()
        found.append((name, regression.evaluate_r2(own).first().r2, *[box[c] for c in BOX]))
        scatter.append(diagnostics.actual_vs_predicted(own).select(F.lit(name).alias("model"), "*"))
    write_version(reduce(DataFrame.unionByName, scatter), f"{output_location}/scatter")
    return spark.createDataFrame(found, "model string, r2 double, q1 double, median double, q3 double, whisker_lo double, whisker_hi double, n_outliers long, n long")


def ad_model_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return run_model_diagnostics(spark, root, work_location(spark, "ad-model-diagnostics"))
