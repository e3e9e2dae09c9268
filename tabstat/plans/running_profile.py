"""A profile of the payment feed that grows by day.

Each day of receipt is summarised once: count, mean, spread, extremes, and a
quantile sketch of a few kilobytes for each measure.  The profile up to any day is
merged from these summaries, so new days never need old deliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.functions.columns import present_or_null
from tabstat.plans.payments import PROFILE_MEASURES, transactions
from tabstat.sources.deliveries import DAY, add_deliveries, read_deliveries, read_table
from tabstat.sources.snapshots import latest_per_key, work_location
from tabstat.sources.tables import TRANSACTIONS_SCHEMA

# Ranks from a sketch of this size are within half a percent of the values.
SKETCH = 1_000
_NUMBERS = ["mean", "squares", "min", "max"]
SUMMARY = T.StructType(
    [T.StructField("delivery_date", T.DateType()), T.StructField("column_name", T.StringType()), T.StructField("n", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in _NUMBERS]
    + [T.StructField("sketch", T.BinaryType())]
)


def summarise_days(deliveries: DataFrame, measures: Sequence[str] = PROFILE_MEASURES) -> DataFrame:
    """One row per day of receipt and measure; ``squares`` sums squared distances from the mean."""
    long = deliveries.select(F.col(DAY).alias("delivery_date"), *[present_or_null(m).alias(m) for m in measures])
    x = F.col("x")
    return long.unpivot("delivery_date", list(measures), "column_name", "x").groupBy("delivery_date", "column_name").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("squares"), F.min(x).alias("min"), F.max(x).alias("max"),
        F.kll_sketch_agg_double(x, SKETCH).alias("sketch"),
    )


def add_days(spark: SparkSession, deliveries_location: str, summaries_location: str, days: Sequence[dt.date] | None = None) -> int:
    """Summarise the days that have no summary yet, or ``days`` again; returns their number.

    Only the folders of these days are read.  A day's deliveries only ever grow, so
    of several summaries of a day the one of most values counts.
    """
    deliveries = read_deliveries(spark, deliveries_location, TRANSACTIONS_SCHEMA, with_day=True).where(F.col(DAY).isNotNull())
    if days is None:
        known = read_table(spark, summaries_location, SUMMARY).select(F.col("delivery_date").alias(DAY)).distinct()
        days = [r[0] for r in deliveries.select(DAY).distinct().join(known, DAY, "left_anti").collect()]
    if days:
        summarise_days(deliveries.where(F.col(DAY).isin(list(days)))).write.mode("append").parquet(summaries_location)
    return len(days)


def running_profile(summaries: DataFrame) -> DataFrame:
    """Per day and measure, the statistics of all deliveries up to the end of that day."""
    days = latest_per_key(summaries, ["delivery_date", "column_name"], "n")
    # As many rows as days, so a measure's days fit into one task.
    so_far = Window.partitionBy("column_name").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, 0)
    # Distances are taken from one value near all means, which keeps the sums of squares exact.
    centre = F.first("mean", ignorenulls=True).over(Window.partitionBy("column_name").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    off = F.col("mean") - F.col("centre")
    days = days.withColumn("centre", centre).select(
        "delivery_date", "column_name", "centre",
        F.sum("n").over(so_far).alias("n"),
        F.sum(F.col("n") * off).over(so_far).alias("off"),
        F.sum(F.col("squares") + F.col("n") * off * off).over(so_far).alias("squares"),
        F.min("min").over(so_far).alias("min"),
        F.max("max").over(so_far).alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH).over(so_far).alias("sketch"),
    )
    n = F.col("n")
    spread = F.greatest(F.col("squares") - F.col("off") * F.col("off") / n, F.lit(0.0))
    quantile = lambda p: F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return days.select(
        "delivery_date", "column_name", "n",
        F.when(n > 0, F.col("centre") + F.col("off") / n).alias("mean"),
        F.when(n > 1, F.sqrt(spread / (n - 1))).alias("stddev"),
        "min", "max", quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"),
    )


def transaction_running_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile of the whole feed, as it stood at the end of each day."""
    base = work_location(spark, "running-profile")
    add_deliveries(transactions(spark, root), f"{base}/versions")
    add_days(spark, f"{base}/versions", f"{base}/summaries")
    return running_profile(read_table(spark, f"{base}/summaries", SUMMARY))
