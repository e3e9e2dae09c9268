"""Prediction diagnostics: errors, binned actual-versus-predicted counts and
box-plot numbers of the errors.  These are the numbers behind the usual
residual plots, computed on the executors instead of on a local copy of
every prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.operators.stats import _bounds, bin_index, box_stats


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Append ``error`` = prediction - label."""
    return scored.withColumn("error", F.col(prediction) - F.col(label))


def actual_vs_predicted(scored: DataFrame, bins: int = 10, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Non-empty cells ``(label_bin, prediction_bin, n)`` of a 2-D histogram,
    each axis cut into equal-width bins over its own min and max."""
    b = _bounds(scored, [label, prediction])
    lb = bin_index(F.col(label), *b[label], bins) if b[label][0] is not None else F.lit(0)
    pb = bin_index(F.col(prediction), *b[prediction], bins) if b[prediction][0] is not None else F.lit(0)
    return scored.groupBy(lb.alias("label_bin"), pb.alias("prediction_bin")).agg(F.count(F.lit(1)).alias("n"))


def residual_box(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Box-plot numbers of ``error``."""
    return box_stats(residuals(scored, label, prediction), "error")
