"""Row and column reshaping: projections, renames, fills, shares, joins,
sorts and scalar derivations.

Everything here is a thin, declarative layer over DataFrame calls, so
Catalyst keeps full freedom to prune columns, push filters into the scan and
choose join algorithms.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.functions.columns import is_present

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*cols)


def matching_columns(df: DataFrame, substring: str) -> list[str]:
    """Names containing ``substring`` (case-sensitive, any position), in schema order."""
    return [c for c in df.columns if substring in c]


def select_matching(df: DataFrame, substring: str) -> DataFrame:
    """Keep the columns whose name contains ``substring``, in schema order."""
    return df.select(*matching_columns(df, substring))


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; the count must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def rename_map(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, so swaps work; unmapped columns keep their names."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def rename_one(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; a missing column is ignored."""
    return df.withColumnRenamed(old, new)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where ``predicate`` is true (NULL fails)."""
    return df.where(predicate)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def fill_nulls(df: DataFrame, value: float = 0, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL and NaN in numeric columns with ``value``; text, dates and
    timestamps are left alone."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return df.na.fill(value, subset=cols) if cols else df


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append a column, or replace one of the same name."""
    return df.withColumn(name, expr)


def global_sum(df: DataFrame, col: str) -> DataFrame:
    """One-row sum of the present (non-NULL, non-NaN) values; NULL when none."""
    c = F.col(col)
    return df.agg(F.sum(F.when(is_present(c), c)).alias(f"sum_{col}"))


def share_of_total(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Append ``col`` divided by the whole table's total of ``col``.

    The total is a scalar subquery over present values, computed once as its
    own aggregate (partial sums per partition, then one final merge); no
    window moves rows to a single task.  A NULL or NaN value, a zero total
    and an empty table all give NULL.
    """
    c = F.col(col)
    total = global_sum(df, col).scalar()
    share = F.when(is_present(c), F.try_divide(c.cast("double"), F.nullif(total, F.lit(0.0))))
    return df.withColumn(out or f"{col}_norm", share)


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Every left row, with right columns where the key matches."""
    return left.join(right, on=on, how="left")


def right_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Every right row; the key comes from the right side."""
    return left.join(right, on=on, how="right")


def full_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Every row of both sides; the key is the non-NULL of the two."""
    return left.join(right, on=on, how="full")


def sort_rows(df: DataFrame, cols: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Total order; NULLs first ascending and last descending."""
    return df.orderBy(*cols, ascending=ascending)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, or the top ``n`` after a sort (planned as a
    per-partition top-k followed by one small merge)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def concat_columns(df: DataFrame, cols: Sequence[str], out: str = "concat") -> DataFrame:
    """Join values as text with no separator; any NULL gives NULL."""
    return df.withColumn(out, F.concat(*[F.col(c).cast("string") for c in cols]))


def cast_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cast columns to double."""
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def round_columns(df: DataFrame, digits: int = 2, cols: Sequence[str] | None = None) -> DataFrame:
    """Round numeric columns to ``digits`` decimals, halves to even."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return df.withColumns({c: F.bround(F.col(c), digits) for c in cols})
