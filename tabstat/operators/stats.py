"""Summary statistics, exact and approximate percentiles, moments,
correlations, histograms and box-plot numbers.

All statistics treat NULL and NaN as missing.  Percentiles interpolate
linearly between sorted values at position p*(n-1).

Exact order statistics come from repeated narrowing, so that no task ever
holds or sorts a whole column:

1. one aggregate gives, per column (and group), the count, min, max and from
   a quantile sketch a bracket around each wanted rank;
2. the next scan counts the values below and at both ends of each bracket,
   which proves whether the rank lies inside.  The values between the ends are
   collected if they are few, and sketched for a narrower bracket if not;
3. this repeats until every rank is found: two scans up to about ten million
   values, and one more for each further factor of twenty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.functions.columns import is_present, present_or_null

DEFAULT_ACCURACY = 10000
QUARTILES = (0.25, 0.5, 0.75)
DECILES = tuple(i / 10 for i in range(11))


def _label(p: float) -> str:
    return f"{round(p * 100, 6):g}%"


def melt_values(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Long form ``(*group_cols, column_name, x)`` of the present values."""
    if len(cols) == 1:
        out = df.select(*group_cols, F.lit(cols[0]).alias("column_name"), F.col(cols[0]).cast("double").alias("x"))
    else:
        typed = df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in cols])
        out = typed.unpivot(list(group_cols), list(cols), "column_name", "x")
    return out.where(is_present(F.col("x")))


RankTarget = tuple[float, Callable[[Column], Column]]


# Keys whose brackets are broadcast (a few hundred bytes each); more are joined by shuffle.
BROADCAST_KEYS = 10_000
# Copies of the brackets in that join, so that one key's values go to as many tasks.
SALTS = 64
# Steps that a bracket with too many values is divided into.
STEPS = 100


def _with_brackets(long: DataFrame, brackets: DataFrame, keys: list[str]) -> DataFrame:
    if brackets.count() <= BROADCAST_KEYS:
        return long.join(F.broadcast(brackets), keys)
    copies = brackets.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = long.withColumn("_salt", (F.monotonically_increasing_id() % SALTS).cast("int"))
    return salted.join(copies, [*keys, "_salt"])


def ranked_values(
    long: DataFrame,
    keys: Sequence[str],
    targets: Sequence[RankTarget],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact order statistics of ``x`` per ``keys``.

    ``targets`` lists ``(q, rank_of)`` pairs: ``rank_of(n)`` is the 0-based
    rank wanted among the ``n`` values of a key, and ``q`` a constant close
    to ``rank / n`` used to bracket it.  Returns ``(*keys, n, target,
    value)``; keys without values are absent.
    """
    keys, few, x, n = list(keys), 4 * accuracy, F.col("x"), F.col("n")
    qs = sorted({q for q, _ in targets})
    margin = 4.0 / accuracy
    ends = [end for q in qs for end in (max(0.0, q - margin), min(1.0, q + margin))]

    def bracket(i: int, lo: Column, hi: Column, most: Column) -> Column:
        return F.struct(lo.alias("lo"), hi.alias("hi"), most.cast("double").alias("most")).alias(f"b{i}")

    first = long.groupBy(*keys).agg(
        F.count("x").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"), F.percentile_approx("x", ends, accuracy).alias("apx")
    )
    whole = n <= few
    brackets = first.select(
        *keys, "n", "mn", "mx",
        *[
            bracket(
                i,
                F.when(whole, F.col("mn")).otherwise(F.col("apx")[2 * i]),
                F.when(whole, F.col("mx")).otherwise(F.col("apx")[2 * i + 1]),
                F.when(whole, n).otherwise(n * (10 / accuracy)),
            )
            for i in range(len(qs))
        ],
    ).checkpoint()

    found = []
    while not found or not brackets.isEmpty():
        counts = []
        for i in range(len(qs)):
            lo, hi, most = (F.col(f"b{i}.{part}") for part in ("lo", "hi", "most"))
            between = (lo < x) & (x < hi)
            counts += [
                F.first(f"b{i}").alias(f"b{i}"),
                F.count_if(x < lo).alias(f"below{i}"),
                F.count_if(x <= lo).alias(f"to_lo{i}"),
                F.count_if(x < hi).alias(f"under{i}"),
                F.count_if(x <= hi).alias(f"to_hi{i}"),
                F.sort_array(F.collect_list(F.when(between & (most <= few), x))).alias(f"kept{i}"),
                F.percentile_approx(
                    F.when(between & (most > few), x), [k / STEPS for k in range(STEPS + 1)], DEFAULT_ACCURACY
                ).alias(f"steps{i}"),
            ]
        counted = _with_brackets(long, brackets, keys).groupBy(*keys, "n", "mn", "mx").agg(*counts)

        values = []
        for q, rank_of in targets:
            i, rank = qs.index(q), rank_of(n).cast("long")
            inside = F.get(f"kept{i}", (rank - F.col(f"to_lo{i}")).cast("int"))
            values.append(
                F.when(rank < F.col(f"below{i}"), None)
                .when(rank < F.col(f"to_lo{i}"), F.col(f"b{i}.lo"))
                .when(rank < F.col(f"under{i}"), inside)
                .when(rank < F.col(f"to_hi{i}"), F.col(f"b{i}.hi"))
            )

        narrower = []
        for i, q in enumerate(qs):
            ranks = [rank_of(n).cast("long") for p, rank_of in targets if p == q]
            low, high = (ranks[0], ranks[0]) if len(ranks) == 1 else (F.least(*ranks), F.greatest(*ranks))
            lo, hi, steps, start = F.col(f"b{i}.lo"), F.col(f"b{i}.hi"), F.col(f"steps{i}"), F.col(f"to_lo{i}")
            size = F.col(f"under{i}") - start
            step = lambda rank: F.try_divide((rank - start) * STEPS, size)
            missed = (low < F.col(f"below{i}")) | (high >= F.col(f"to_hi{i}"))
            narrower.append(
                bracket(
                    i,
                    F.when(missed, F.col("mn")).otherwise(F.coalesce(F.get(steps, F.least(F.floor(step(low)), F.lit(STEPS)).cast("int") - 1), lo)),
                    F.when(missed, F.col("mx")).otherwise(F.coalesce(F.get(steps, F.greatest(F.ceil(step(high)), F.lit(0)).cast("int") + 1), hi)),
                    F.when(missed, n).when(steps.isNull(), F.col(f"b{i}.most")).otherwise(high - low + size * (5 / STEPS)),
                )
            )
        state = counted.select(*keys, "n", "mn", "mx", F.array(*values).alias("values"), *narrower).checkpoint()
        open_ranks = F.exists("values", lambda v: v.isNull())
        found.append(state.where(~open_ranks).select(*keys, "n", F.posexplode("values").alias("target", "value")))
        brackets = state.where(open_ranks).drop("values")
    return reduce(DataFrame.unionByName, found)


def exact_percentiles(
    df: DataFrame,
    cols: Sequence[str],
    fractions: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact percentiles ``(*group_cols, column_name, p, value)``, linear
    interpolation at p*(n-1), NULL/NaN ignored."""
    long = melt_values(df, cols, group_cols)
    targets: list[RankTarget] = []
    for p in fractions:
        targets.append((p, lambda n, p=p: F.floor(F.lit(p) * (n - 1))))
        targets.append((p, lambda n, p=p: F.least(F.floor(F.lit(p) * (n - 1)) + 1, n - 1)))
    keys = [*group_cols, "column_name"]
    vals = ranked_values(long, keys, targets, accuracy)
    pivoted = vals.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("target") == t, F.col("value"))).alias(f"t{t}") for t in range(len(targets))]
    )
    rows = []
    for i, p in enumerate(fractions):
        pos = F.lit(p) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"t{2 * i}"), F.col(f"t{2 * i + 1}")
        rows.append(
            F.struct(F.lit(float(p)).alias("p"), F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias("value"))
        )
    return pivoted.select(*keys, F.inline(F.array(*rows)))


def approx_percentiles(
    df: DataFrame, cols: Sequence[str], fractions: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Approximate percentiles ``(column_name, p, value)`` in one pass.

    Each value is an actual data value whose rank is within n/accuracy of
    p*n.  The sketches are built per column name on the long form and merged
    map-side, so only one sketch per column and partition is shuffled.
    Columns without values give no rows.
    """
    fr = [float(p) for p in fractions]
    g = melt_values(df, cols).groupBy("column_name").agg(
        F.percentile_approx("x", fr, accuracy).alias("q")
    )
    pv = F.arrays_zip(F.array(*[F.lit(p) for p in fr]).alias("p"), F.col("q").alias("value"))
    return g.select("column_name", F.inline(pv)).select(
        "column_name", F.col("p").cast("double"), F.col("value").cast("double")
    )


def column_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column name, to keep columns that have no values."""
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")


def _base_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, count, mean, stddev, min, max)`` of present values.

    The table is read once in long form and grouped by column name, so the
    aggregate has five functions whatever the width (wide aggregates of
    hundreds of functions fall out of code generation).  Columns without
    values get count 0 and NULLs.
    """
    g = melt_values(df, cols).groupBy("column_name").agg(
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    return (
        column_frame(df, cols)
        .join(g, on="column_name", how="left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "stddev",
            "min",
            "max",
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: count, mean, sample stddev, min and max, as long rows
    ``(column_name, count, mean, stddev, min, max)``."""
    cols = list(cols) if cols is not None else list(df.columns)
    return _base_long(df, cols)


def describe_percentiles(
    df: DataFrame,
    cols: Sequence[str],
    fractions: Sequence[float] = QUARTILES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """The describe table in its familiar layout: a ``summary`` column
    (count, mean, stddev, min, max, then one row per percentile such as
    '25%') and one double column per input column."""
    cols = list(cols)
    base = _base_long(df, cols)
    stat_names = ["count", "mean", "stddev", "min", "max"]
    base_rows = base.select(
        "column_name",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("summary"), F.lit(k).alias("ord"), F.col(s).cast("double").alias("value"))
                    for k, s in enumerate(stat_names)
                ]
            )
        ),
    )
    spark = df.sparkSession
    labels = spark.createDataFrame(
        [(float(p), _label(p), len(stat_names) + k) for k, p in enumerate(fractions)],
        "p double, summary string, ord int",
    )
    pct = exact_percentiles(df, cols, fractions, accuracy=accuracy)
    pct_rows = pct.join(F.broadcast(labels), on="p").select("column_name", "summary", "ord", "value")
    long = base_rows.unionByName(pct_rows)
    summaries = spark.createDataFrame(
        [(s, k) for k, s in enumerate(stat_names)]
        + [(_label(p), len(stat_names) + k) for k, p in enumerate(fractions)],
        "summary string, ord int",
    )
    wide = long.groupBy("summary", "ord").pivot("column_name", cols).agg(F.first("value"))
    out = summaries.join(wide, on=["summary", "ord"], how="left")
    # No values at all: count is 0, everything else stays NULL.
    fixes = {c: F.when(F.col("summary") == "count", F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)) for c in cols}
    return out.withColumns(fixes).orderBy("ord").select("summary", *[F.col(c).cast("double") for c in cols])


def shape_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population skewness m3/m2^1.5 and excess kurtosis m4/m2^2 - 3 per
    column, as ``(column_name, skewness, kurtosis)``; NULL when m2 = 0 or
    there are no values."""
    g = melt_values(df, cols).groupBy("column_name").agg(
        F.skewness("x").alias("skewness"), F.kurtosis("x").alias("kurtosis")
    )
    return column_frame(df, cols).join(g, on="column_name", how="left").orderBy("_pos").select(
        "column_name", "skewness", "kurtosis"
    )


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is neither NULL nor NaN (NaN only
    applies to floating-point columns)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            cond = cond & is_present(F.col(c))
        else:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)


WIDE_CORRELATION = 30


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair ``(col_a, col_b, corr)`` over
    the rows complete in all columns.  1 on the diagonal; NULL off it when a
    column is constant.

    Up to a few dozen columns this is one aggregate of co-moments; wider
    tables go through MLlib's distributed Gramian.
    """
    cols = list(cols)
    rows = complete_rows(df, cols).select(*[F.col(c).cast("double").alias(c) for c in cols])
    if len(cols) > WIDE_CORRELATION:
        return _corr_matrix_wide(rows, cols)
    exprs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i < j:
                exprs.append(
                    F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias(f"r_{i}_{j}")
                )
    one = rows.agg(F.count(F.lit(1)).alias("n"), *exprs) if exprs else rows.agg(F.count(F.lit(1)).alias("n"))
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                val = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                val = F.col(f"r_{lo}_{hi}")
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), val.cast("double").alias("corr")))
    return one.select(F.inline(F.array(*structs)))


def _corr_matrix_wide(rows: DataFrame, cols: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(rows).select("_v")
    if vec.limit(2).count() < 2:
        m = np.full((len(cols), len(cols)), np.nan)
    else:
        m = Correlation.corr(vec, "_v").head()[0].toArray()
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = 1.0 if i == j else float(m[i, j])
            out.append((a, b, None if v != v else v))
    return rows.sparkSession.createDataFrame(out, "col_a string, col_b string, corr double")


def _bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Min and max of each column's present values (one small aggregate)."""
    r = df.agg(
        *[F.min(present_or_null(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(present_or_null(c)).alias(f"hi{i}") for i, c in enumerate(cols)],
    ).head()
    return {c: (r[f"lo{i}"], r[f"hi{i}"]) for i, c in enumerate(cols)}


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin of ``x`` over [lo, hi]: least(floor((x-lo)/w), bins-1);
    everything in bin 0 when lo == hi."""
    if hi == lo:
        return F.lit(0)
    w = (hi - lo) / bins
    return F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 10, edges: Sequence[float] | None = None) -> DataFrame:
    """Counts per bin ``(bin, lo, hi, n)``, empty bins included.

    Without ``edges``: ``bins`` equal-width bins from min to max (widened by
    0.5 on both sides when they are equal), each [lo, hi) with the last one
    closed; no rows when there are no values.  With ``edges``: those bins,
    the last closed, values outside them not counted.
    """
    spark = df.sparkSession
    x = F.col("_x")
    vals = df.select(F.col(col).cast("double").alias("_x")).where(is_present(x))
    if edges is None:
        lo, hi = _bounds(vals, ["_x"])["_x"]
        if lo is None:
            return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / bins
        edges = [lo + i * w for i in range(bins)] + [hi]
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
        binned = vals.select(b.alias("bin"))
    else:
        edges = [float(e) for e in edges]
        bins = len(edges) - 1
        b = F.lit(None).cast("int")
        for i in reversed(range(bins)):
            cond = (x >= F.lit(edges[i])) & ((x < F.lit(edges[i + 1])) if i < bins - 1 else (x <= F.lit(edges[i + 1])))
            b = F.when(cond, F.lit(i)).otherwise(b)
        binned = vals.select(b.alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)], "bin int, lo double, hi double")
    return (
        frame.join(counts, on="bin", how="left")
        .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
        .orderBy("bin")
    )


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Two-way binned counts ``(col_a, col_b, bin_a, bin_b, n)`` for every
    ordered pair of columns (diagonal included), over rows complete in all
    columns; only non-empty cells.

    Rows are first reduced to counts per combination of bins, so the pair
    expansion runs over the (much smaller) distinct bin combinations.
    """
    cols = list(cols)
    rows = complete_rows(df, cols)
    bounds = _bounds(rows, cols)
    binned = rows.select(
        *[bin_index(F.col(c).cast("double"), *bounds[c], bins).alias(f"b{i}") if bounds[c][0] is not None else F.lit(0).alias(f"b{i}") for i, c in enumerate(cols)]
    )
    combos = binned.groupBy(*[f"b{i}" for i in range(len(cols))]).agg(F.count(F.lit(1)).alias("c"))
    structs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"b{i}").alias("bin_a"), F.col(f"b{j}").alias("bin_b"))
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    ]
    return (
        combos.select("c", F.inline(F.array(*structs)))
        .groupBy("col_a", "col_b", "bin_a", "bin_b")
        .agg(F.sum("c").cast("long").alias("n"))
    )


def box_stats(df: DataFrame, col: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Box-plot numbers of a column's present values: q1, median, q3, the
    most extreme observed values within 1.5 IQR of the box (whiskers), the
    number of values beyond them, and n.  NULLs (n = 0, n_outliers = 0)
    without values."""
    vals = df.select(F.col(col).cast("double").alias("x")).where(is_present(F.col("x")))
    q = exact_percentiles(vals, ["x"], QUARTILES, accuracy=accuracy).collect()
    spark = df.sparkSession
    schema = "q1 double, median double, q3 double, whisker_lo double, whisker_hi double, n_outliers bigint, n bigint"
    if not q:
        return spark.createDataFrame([(None, None, None, None, None, 0, 0)], schema)
    qv = {r["p"]: r["value"] for r in q}
    q1, med, q3 = qv[0.25], qv[0.5], qv[0.75]
    iqr = q3 - q1
    f_lo, f_hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col("x")
    return vals.agg(
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.min(F.when(x >= F.lit(f_lo), x)).alias("whisker_lo"),
        F.max(F.when(x <= F.lit(f_hi), x)).alias("whisker_hi"),
        F.count(F.when((x < F.lit(f_lo)) | (x > F.lit(f_hi)), 1)).alias("n_outliers"),
        F.count(F.lit(1)).alias("n"),
    )
