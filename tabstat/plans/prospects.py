"""Jobs over the wide prospect table: a 0/1 target and 200 anonymous
measures ``var_0`` .. ``var_199``.

Wide statistics are computed in one aggregate over all columns rather than
one scan per column; percentiles use the distributed exact rank search of
:mod:`tabstat.operators.stats` on the long form of the table.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.functions.columns import present_or_null
from tabstat.operators import classify, features, frame, stats
from tabstat.operators.ranks import equal_bins, pair_auc
from tabstat.operators.sparse import sparse_logistic_fits
from tabstat.operators.stats import complete_rows
from tabstat.plans import sql_text
from tabstat.sources.snapshots import read_latest, work_location, write_version
from tabstat.sources.tables import PROSPECT_VAR_COLUMNS, load_table

FIRST_SIX = [f"var_{i}" for i in range(6)]
TARGET_AND_SIX = ["target"] + FIRST_SIX
PROFILED = ["target"] + PROSPECT_VAR_COLUMNS
LOW_VAR100 = 14.0


def prospects(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "prospects")


def var_values(cols=PROSPECT_VAR_COLUMNS) -> F.Column:
    """The measures packed in schema order, NULL and NaN kept in place."""
    return F.array(*[F.col(c) for c in cols]).alias("var_values")


def prospect_var_columns(spark: SparkSession, root: str) -> DataFrame:
    """Only the columns whose name contains 'var_', in schema order."""
    kept = frame.select_matching(prospects(spark, root), "var_")
    return kept.select(var_values(kept.columns))


PROSPECT_VAR_COLUMNS_SQL = "SELECT [" + ", ".join(PROSPECT_VAR_COLUMNS) + "] AS var_values FROM prospects"


def prospect_low_var100(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose var_100 is below 14 (NULL and NaN fail)."""
    rows = frame.filter_rows(prospects(spark, root), F.col("var_100") < F.lit(LOW_VAR100))
    return rows.select("id_code", "target", var_values())


PROSPECT_LOW_VAR100_SQL = (
    "SELECT id_code, target, [" + ", ".join(PROSPECT_VAR_COLUMNS) + "] AS var_values FROM prospects WHERE var_100 < 14.0"
)


def prospect_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min and max of the target and every measure."""
    return stats.describe(prospects(spark, root), PROFILED)


PROSPECT_DESCRIBE_SQL = sql_text.describe_long("prospects", PROFILED)


def prospect_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_percentiles(prospects(spark, root), FIRST_SIX, stats.QUARTILES)


PROSPECT_QUARTILES_SQL = sql_text.describe_wide(None, "prospects", FIRST_SIX, [0.25, 0.5, 0.75], ["25%", "50%", "75%"])


def prospect_deciles(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_percentiles(prospects(spark, root), FIRST_SIX, stats.DECILES)


PROSPECT_DECILES_SQL = sql_text.describe_wide(
    None, "prospects", FIRST_SIX, [i / 10 for i in range(11)], [f"{i * 10}%" for i in range(11)]
)


def prospect_var0_moments(spark: SparkSession, root: str) -> DataFrame:
    """Population skewness and excess kurtosis of var_0."""
    return stats.shape_moments(prospects(spark, root), ["var_0"]).select("skewness", "kurtosis")


PROSPECT_VAR0_MOMENTS_SQL = """
WITH v AS (SELECT var_0 AS x FROM prospects WHERE var_0 IS NOT NULL AND NOT isnan(var_0)),
m AS (SELECT avg(x) AS mu, count(*) AS n FROM v),
c AS (SELECT avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4 FROM v, m)
SELECT CASE WHEN m2 = 0 THEN NULL ELSE m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 = 0 THEN NULL ELSE m4 / (m2 * m2) - 3 END AS kurtosis FROM c
"""


def prospect_var108_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(prospects(spark, root), "var_108", bins=10)


# Fixed edges 0, 5, ..., 100 of the var_108 histogram.
VAR108_EDGES = [float(e) for e in range(0, 105, 5)]


PROSPECT_VAR108_HISTOGRAM_SQL = sql_text.histogram(None, "prospects", "var_108")


def prospect_var108_fixed_bins(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(prospects(spark, root), "var_108", edges=VAR108_EDGES)


PROSPECT_VAR108_FIXED_BINS_SQL = sql_text.fixed_bins("prospects", "var_108", VAR108_EDGES)


def prospect_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.corr_matrix(prospects(spark, root), TARGET_AND_SIX)


PROSPECT_CORR_MATRIX_SQL = sql_text.corr_long(None, "prospects", TARGET_AND_SIX)


def prospect_pair_density(spark: SparkSession, root: str) -> DataFrame:
    return stats.pair_density(prospects(spark, root), TARGET_AND_SIX, bins=10)


PROSPECT_PAIR_DENSITY_SQL = sql_text.pair_density("prospects", TARGET_AND_SIX)


DECILE_FRACTIONS = [i / 10 for i in range(11)]


def prospect_approx_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of all 200 measures in one sketch pass."""
    return stats.approx_percentiles(prospects(spark, root), PROSPECT_VAR_COLUMNS, DECILE_FRACTIONS)


PROFILE_STATISTICS = ["count", "mean", "stddev", "min", "max", "25%", "50%", "75%", "skewness", "kurtosis", "below_14"]


def profile_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long report ``(column_name, statistic, value)`` of 11 statistics per
    column.  Counts, moments and bounds come from one aggregate over the
    long form grouped by column name; quartiles from the exact rank search
    on the same long form."""
    spark = df.sparkSession
    g = stats.melt_values(df, cols).groupBy("column_name").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.skewness("x").alias("skewness"),
        F.kurtosis("x").alias("kurtosis"),
        F.count(F.when(F.col("x") < F.lit(LOW_VAR100), 1)).alias("below_14"),
    )
    names = ["count", "mean", "stddev", "min", "max", "skewness", "kurtosis", "below_14"]
    base = (
        stats.column_frame(df, cols)
        .join(g, on="column_name", how="left")
        .withColumns({"count": F.coalesce("count", F.lit(0)), "below_14": F.coalesce("below_14", F.lit(0))})
        .select(
            "column_name",
            F.inline(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in names])),
        )
    )
    q = stats.exact_percentiles(df, cols, stats.QUARTILES)
    labels = spark.createDataFrame([(0.25, "25%"), (0.5, "50%"), (0.75, "75%")], "p double, statistic string")
    qrows = q.join(F.broadcast(labels), on="p").select("column_name", "statistic", "value")
    # Columns without values still get their 25/50/75% rows, as NULL.
    frame_rows = spark.createDataFrame(
        [(c, s) for c in cols for s in ("25%", "50%", "75%")], "column_name string, statistic string"
    )
    qrows = frame_rows.join(qrows, on=["column_name", "statistic"], how="left")
    return base.unionByName(qrows)


def run_profile_report(spark: SparkSession, input_root: str, output_location: str) -> str:
    """Profile every prospect column and write the long report table."""
    report = profile_report(prospects(spark, input_root), PROFILED)
    return write_version(report, output_location)


def prospect_profile_report(spark: SparkSession, root: str) -> DataFrame:
    out = work_location(spark, "prospect-profile")
    run_profile_report(spark, root, out)
    return read_latest(spark, out)


def distinct_points(df: DataFrame) -> DataFrame:
    """Distinct prospects complete in all 200 measures, as vectors."""
    from pyspark.ml.feature import VectorAssembler

    pts = complete_rows(df.dropDuplicates(), PROSPECT_VAR_COLUMNS)
    return VectorAssembler(inputCols=PROSPECT_VAR_COLUMNS, outputCol="features").transform(pts)


def target_examples(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Training and test examples ``(id_code, features, label)`` of the target."""
    pts = distinct_points(prospects(spark, root)).select("id_code", "features", F.col("target").cast("double").alias("label")).checkpoint()
    return features.keyed_split(pts, "id_code")


def prospect_target_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Logistic classifier of the target on the 200 measures; test scores."""
    train, test = target_examples(spark, root)
    return classify.score_probability(classify.fit_logistic(train), test, ["id_code", "label"])


def lift_table(scored: DataFrame, id_col: str, parts: int = 10) -> DataFrame:
    """Targets found in equal parts of the rows, from the best-scored on, against the average."""
    found = equal_bins(scored, [F.desc("probability"), id_col], parts, "decile").groupBy("decile").agg(
        F.count("*").alias("n_prospects"),
        F.count_if(F.col("label") == 1).alias("n_target"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )
    # The table has as many rows as parts, so one task may order it.
    every, better = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("decile")
    rate, targets = F.col("n_target") / F.col("n_prospects"), F.sum("n_target").over(every)
    return found.select(
        "decile",
        "n_prospects",
        "n_target",
        rate.alias("target_rate"),
        F.try_divide(rate, targets / F.sum("n_prospects").over(every)).alias("lift"),
        F.try_divide(F.sum("n_target").over(better), targets).alias("captured"),
        "min_probability",
        "max_probability",
    )


def prospect_target_lift(spark: SparkSession, root: str) -> DataFrame:
    """How many more targets the best-scored tenths of held-out prospects hold than average."""
    return lift_table(prospect_target_classifier(spark, root).checkpoint(), "id_code")


PROSPECT_TARGET_LIFT_SQL = """
WITH d AS (SELECT *, 1 + 10 * (row_number() OVER (ORDER BY probability DESC, id_code) - 1) // count(*) OVER () AS decile FROM scored),
g AS (SELECT decile, count(*) AS n, count(*) FILTER (WHERE label = 1) AS t, min(probability) AS least, max(probability) AS most FROM d GROUP BY decile)
SELECT decile, n, t, t / n, t / n / nullif(sum(t) OVER () / sum(n) OVER (), 0), sum(t) OVER (ORDER BY decile) / nullif(sum(t) OVER (), 0), least, most FROM g
"""


def screen_measures(df: DataFrame, measures: list[str], target: str = "target") -> DataFrame:
    """How well each measure alone tells targets from others, and whether that could be chance.

    ``auc`` is the share of pairs in which the target has the greater value, and
    ``z_score`` its distance from one half in standard errors, ties included.
    """
    long = stats.melt_values(df, measures, [target])
    areas = pair_auc(long, "x", target, ["column_name"])
    t, o = F.col("n_target").cast("double"), F.col("n_other").cast("double")
    n = t + o
    variance = F.try_divide(n + 1 - F.try_divide("tied", n * (n - 1)), 12 * t * o)
    every = stats.column_frame(df, measures).select("column_name").join(areas, "column_name", "left")
    every = every.select("column_name", F.coalesce("n_positive", F.lit(0)).alias("n_target"), F.coalesce("n_negative", F.lit(0)).alias("n_other"), "auc", "tied")
    same = F.col("tied") >= n * n * n - n
    return every.select("column_name", "n_target", "n_other", "auc", F.when(~same, F.try_divide(F.col("auc") - 0.5, F.sqrt(variance))).alias("z_score"))


def prospect_measure_screening(spark: SparkSession, root: str) -> DataFrame:
    return screen_measures(prospects(spark, root).dropDuplicates(), PROSPECT_VAR_COLUMNS)


PROSPECT_MEASURE_SCREENING_SQL = f"""
WITH v AS (SELECT column_name, x, count(*) FILTER (WHERE target = 1) AS p, count(*) FILTER (WHERE target = 0) AS q
  FROM (SELECT DISTINCT * FROM prospects) UNPIVOT (x FOR column_name IN (COLUMNS('var_.*'))) WHERE NOT isnan(x) GROUP BY ALL),
r AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY column_name ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM v),
s AS (SELECT column_name, sum(p)::BIGINT AS t, sum(q)::BIGINT AS o, sum(p * (below + q / 2)) AS pairs, sum((p + q)::DOUBLE ** 3 - (p + q)) AS tied FROM r GROUP BY ALL),
a AS (SELECT *, pairs / nullif(t * o, 0) AS auc, t + o AS n FROM s)
SELECT column_name, t, o, auc, (auc - 0.5) / nullif(sqrt((n + 1 - tied / nullif(n * (n - 1), 0)) / (12 * t * o)), 0) AS z_score FROM a
"""


PENALTIES = [0.001, 0.003, 0.01, 0.03, 0.1]
FOLDS = 5


def run_penalty_selection(train: DataFrame, model_location: str) -> DataFrame:
    """Compare penalties by the loss on rows that a fit didn't see, and keep the best.

    ``train`` has ``id_code``, ``features`` and ``label``.  The chosen model, fitted
    to all rows, is published at ``model_location``: the intercept and the slopes
    that are not zero.  Nothing is chosen or published if a fit would lack a label.
    """
    spark = train.sparkSession
    fold = (F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), "id_code")), 1, 8), 16, 10).cast("long") % FOLDS).cast("int")
    fits = sparse_logistic_fits(train.withColumn("fold", fold), PENALTIES, FOLDS)
    schema = "reg_param double, cv_loss double, n_kept int, chosen boolean"
    if fits is None:
        return spark.createDataFrame([(penalty, None, None, False) for penalty in PENALTIES], schema)
    n = train.count()
    loss = {p: sum(f.other_loss for f in fits if f.penalty == p and f.left_out >= 0) / n for p in PENALTIES}
    whole = {f.penalty: f for f in fits if f.left_out < 0}
    best = min(PENALTIES, key=lambda p: (loss[p], -p))
    model = [("intercept", whole[best].intercept), *[(c, float(b)) for c, b in zip(PROSPECT_VAR_COLUMNS, whole[best].slopes) if b]]
    write_version(spark.createDataFrame(model, "term string, estimate double").coalesce(1), model_location)
    return spark.createDataFrame([(p, loss[p], int((whole[p].slopes != 0).sum()), p == best) for p in PENALTIES], schema)


def prospect_penalty_selection(spark: SparkSession, root: str) -> DataFrame:
    """How strongly to penalise the target classifier, by five-fold cross-validation."""
    return run_penalty_selection(target_examples(spark, root)[0], work_location(spark, "sparse-target-model"))


KMEANS_GROUPS = 8


def prospect_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Eight groups of prospects by k-means run until no centre moves."""
    pts = distinct_points(prospects(spark, root)).select("id_code", "features").checkpoint()
    model = classify.fit_kmeans(pts, k=KMEANS_GROUPS, seed=42)
    return classify.assign_clusters(model, pts, ["id_code"]).checkpoint()


def profile_clusters(points: DataFrame, measures: list[str]) -> DataFrame:
    """Per cluster and measure, how far the cluster's mean lies from that of all.

    ``points`` has ``cluster``, ``target`` and ``features``, the vector of
    ``measures``.  ``separation`` is in standard deviations over all points, and
    ranked within each cluster by size, equal ones in the order of the measures.
    """
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], CLUSTER_PROFILE)
    moments = Summarizer.metrics("count", "mean", "variance").summary(F.col("features"))
    whole = points.select(moments.alias("m")).first().m
    n = whole["count"]
    spread = [math.sqrt(v * (n - 1) / n) for v in whole["variance"]]
    per_measure = list(enumerate(zip(measures, map(float, whole["mean"]), spread)))
    overall = points.sparkSession.createDataFrame([(i, c, m, s) for i, (c, m, s) in per_measure], "pos int, column_name string, overall_mean double, spread double")
    groups = points.groupBy("cluster").agg(F.count("*").alias("n_points"), F.avg((F.col("target") == 1).cast("int")).alias("target_rate"), Summarizer.mean(F.col("features")).alias("mean"))
    long = groups.select("cluster", "n_points", "target_rate", F.posexplode(vector_to_array("mean")).alias("pos", "cluster_mean")).join(F.broadcast(overall), "pos")
    long = long.withColumn("separation", F.try_divide(F.col("cluster_mean") - F.col("overall_mean"), "spread"))
    order = Window.partitionBy("cluster").orderBy(F.abs("separation").desc_nulls_last(), "pos")
    return long.withColumn("separation_rank", F.row_number().over(order)).select([c.split()[0] for c in CLUSTER_PROFILE.split(", ")])


CLUSTER_PROFILE = "cluster int, column_name string, n_points long, target_rate double, cluster_mean double, overall_mean double, separation double, separation_rank int"


def prospect_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """What sets each k-means group of prospects apart."""
    points = distinct_points(prospects(spark, root)).select("id_code", "target", "features").checkpoint()
    if points.isEmpty():
        return profile_clusters(points.withColumn("cluster", F.lit(0)), PROSPECT_VAR_COLUMNS)
    model = classify.fit_kmeans(points, k=KMEANS_GROUPS, seed=42)
    return profile_clusters(classify.assign_clusters(model, points, ["target", "features"]), PROSPECT_VAR_COLUMNS)
