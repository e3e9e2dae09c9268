"""Feeds that repeat and correct what they sent, kept as a table of all versions.

The table is plain Parquet with one folder for each day of receipt.  Rows are only
ever added, each version once, so any order, split or repeat of batches ends in the
same table, and a batch that stopped half-way is simply added again.  What a key
looked like at any moment follows from its versions.  Corrections are few, so the
table is hardly larger than one of the latest versions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.sources.snapshots import latest_per_key

DAY = "received_on"


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """A Parquet table that rows are added to; empty before the first."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_deliveries(spark: SparkSession, location: str, schema: T.StructType, with_day: bool = False) -> DataFrame:
    """All versions; none if nothing was added yet.  ``with_day`` adds the day of
    receipt, by which a filter skips folders."""
    rows = read_table(spark, location, T.StructType([*schema.fields, T.StructField(DAY, T.DateType())]))
    return rows if with_day else rows.drop(DAY)


def add_deliveries(batch: DataFrame, location: str, key: str = "transaction_id", received: str = "received_at") -> int:
    """Add the versions that the table doesn't hold; returns how many days they touch.

    A version is told by ``key`` and ``received``; rows equal in both are copies.
    Only the folders of the batch's own days are read to find what is there.  One
    batch at a time may be added.
    """
    spark = batch.sparkSession
    rows = latest_per_key(batch, [key, received], received).withColumn(DAY, F.to_date(received)).persist()
    try:
        days = [r[0] for r in rows.select(DAY).distinct().collect()]
        if days:
            there = read_deliveries(spark, location, batch.schema, with_day=True)
            there = there.where(F.col(DAY).isin([d for d in days if d]) | (F.col(DAY).isNull() & F.lit(None in days)))
            there = there.select(*[F.col(c).alias(f"stored {c}") for c in (key, received)])
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"stored {c}")) for c in (key, received)])
            new = rows.join(there, same, "left_anti")
            new.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(location)
        return len(days)
    finally:
        rows.unpersist()


def version_periods(deliveries: DataFrame, key: str = "transaction_id", received: str = "received_at") -> DataFrame:
    """Number each key's versions and add the period in which each was the latest.

    A version holds from ``received`` until before ``valid_to``, which is NULL for
    the current one.
    """
    order = Window.partitionBy(key).orderBy(F.col(received).asc_nulls_first())
    periods = deliveries.withColumns({"version": F.row_number().over(order), "valid_to": F.lead(received).over(order)})
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def known_before(deliveries: DataFrame, moment, key: str = "transaction_id", received: str = "received_at") -> DataFrame:
    """The latest version of each key among those received before ``moment``."""
    return latest_per_key(deliveries.where(F.col(received) < moment), key, received)


def known_periods(deliveries: DataFrame, since: str, key: str = "transaction_id", received: str = "received_at") -> DataFrame:
    """What :func:`known_before` finds, for all moments in one pass.

    A version counts from its ``since`` on, until one received later does: before
    ``known_until``, which is NULL if there is none.  ``is_current`` marks the latest.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(received).desc())
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return deliveries.withColumns({"is_current": F.row_number().over(newest_first) == 1, "known_until": F.min(since).over(later)})
