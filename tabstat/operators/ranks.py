"""Running totals, exact ranks and what follows from them, without sorting in one task.

Rows are dealt into ranges of the wanted order.  Each range is totalled, and a row's
total is that of the ranges before plus that of the rows before it in its own.  A
group of any size is spread over as many ranges as its rows need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE = "range number"
_TOTALS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
}


def running_totals(df: DataFrame, order: Sequence[str | Column], totals: Mapping[str, tuple[str, str]], keys: Sequence[str] = ()) -> DataFrame:
    """Add to each row the totals of the rows before it in its group.

    ``totals`` maps a new column to ``("sum" | "max", column)``.  ``order`` must tell
    the rows of a group apart.  A sum over nothing is 0, a maximum NULL.
    """
    keys, order = list(keys), list(order)
    rows = df.repartitionByRange(*keys, *order).withColumn(_RANGE, F.spark_partition_id()).checkpoint()

    # Only the first group of a range can have begun in an earlier one, so there are
    # at most as many starts as ranges.
    before = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*keys, _RANGE).agg(*[_TOTALS[how][0](column).alias(name) for name, (how, column) in totals.items()])
    starts = ranges.select(
        *[F.col(k).alias(f"start {k}") for k in keys],
        F.col(_RANGE).alias("start range"),
        F.count("*").over(before).alias("earlier"),
        *[_TOTALS[how][0](name).over(before).alias(f"start {name}") for name, (how, _) in totals.items()],
    ).where("earlier > 0")

    inside = Window.partitionBy(*keys, _RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({name: _TOTALS[how][0](column).over(inside) for name, (how, column) in totals.items()})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"start {k}")) for k in keys], F.col(_RANGE) == F.col("start range"))
    return rows.join(F.broadcast(starts), same, "left").select(
        *df.columns, *[_TOTALS[how][1](F.col(f"start {name}"), F.col(name)).alias(name) for name, (how, _) in totals.items()]
    )


def pair_auc(df: DataFrame, score: str = "probability", label: str = "label", keys: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n_positive``, ``n_negative``, ``auc`` and ``tied``.

    ``auc`` is the share of pairs of a 1 and a 0 where the 1 has the greater score,
    equal ones counting half; NULL without such pairs.  ``tied`` sums t^3 - t over
    the numbers t of rows with equal scores.  Without ``keys`` there is one row.
    """
    counts = df.groupBy(*keys, F.col(score).alias("score")).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    found = running_totals(counts, ["score"], {"below": ("sum", "zeros")}, keys)
    ones, zeros, t = F.col("ones").cast("double"), F.col("zeros").cast("double"), (F.col("ones") + F.col("zeros")).cast("double")
    sums = found.groupBy(*keys).agg(
        F.coalesce(F.sum("ones"), F.lit(0)).alias("n_positive"),
        F.coalesce(F.sum("zeros"), F.lit(0)).alias("n_negative"),
        F.sum(ones * (F.col("below") + zeros / 2)).alias("pairs"),
        F.sum(t * t * t - t).alias("tied"),
    )
    auc = F.try_divide("pairs", F.col("n_positive").cast("double") * F.col("n_negative"))
    return sums.select(*keys, "n_positive", "n_negative", auc.alias("auc"), "tied")


def equal_bins(df: DataFrame, order: Sequence[str | Column], bins: int = 10, name: str = "bin") -> DataFrame:
    """Number the rows by ``order`` and add the bin, from 1, of as many equal parts.

    The row at position a = 0, 1, … of N is in bin 1 + floor(bins * a / N).
    """
    n = df.count()
    placed = running_totals(df.withColumn("one row", F.lit(1)), order, {"position": ("sum", "one row")})
    bin_of = F.expr(f"position * {bins} div {max(n, 1)}")
    return placed.withColumn(name, (bin_of + 1).cast("int")).drop("one row", "position")


def largest_gap(df: DataFrame, value: str, before: str, after: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per group, how far two distributions of ``value`` lie apart (Kolmogorov-Smirnov).

    ``before`` and ``after`` count how often each row's value occurs in either.
    Returns their totals ``n_before`` and ``n``, and ``gap``: the greatest difference,
    over all numbers, between the shares of values up to that number; NULL if
    either is empty.
    """
    counts = df.groupBy(*keys, F.col(value).alias("value")).agg(F.sum(before).alias("old"), F.sum(after).alias("new"))
    sums = {"old_below": ("sum", "old"), "new_below": ("sum", "new")}
    totals = counts.groupBy(*keys).agg(F.sum("old").alias("n_before"), F.sum("new").alias("n"))
    same = [F.col(k).eqNullSafe(F.col(f"total {k}")) for k in keys]
    placed = running_totals(counts, ["value"], sums, keys).join(
        totals.select(*[F.col(k).alias(f"total {k}") for k in keys], "n_before", "n"), reduce(lambda a, b: a & b, same, F.lit(True))
    )
    share = lambda below, own, n: F.try_divide((F.col(below) + F.col(own)).cast("double"), F.col(n))
    gap = F.max(F.abs(share("new_below", "new", "n") - share("old_below", "old", "n_before")))
    return placed.groupBy(*keys, "n_before", "n").agg(gap.alias("gap"))
