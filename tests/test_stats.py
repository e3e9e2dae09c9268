"""Statistics operators on small hand-made tables, including edge cases."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabstat.operators import stats


def _col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_quartiles_interpolate_like_numpy(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 4.0])
    got = {r.p: r.value for r in stats.exact_percentiles(df, ["x"], stats.QUARTILES).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_deciles_moments_of_skewed_column(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 4.0, 10.0], "a")
    table = {r.summary: r.a for r in stats.describe_percentiles(df, ["a"], stats.DECILES).collect()}
    assert table["mean"] == 4.0
    assert math.isclose(table["stddev"], 3.535534, rel_tol=1e-6)
    expected = [1, 1.4, 1.8, 2.2, 2.6, 3, 3.4, 3.8, 5.2, 7.6, 10]
    for i, e in enumerate(expected):
        assert math.isclose(table[f"{i * 10}%"], e, rel_tol=1e-12)
    m = stats.shape_moments(df, ["a"]).head()
    assert math.isclose(m.skewness, 1.138420, rel_tol=1e-6)
    assert math.isclose(m.kurtosis, -0.212, rel_tol=1e-9)


def test_null_and_nan_are_missing(spark):
    df = _col(spark, [1.0, None, float("nan"), 3.0])
    row = stats.describe(df, ["x"]).head()
    assert row["count"] == 2 and row["mean"] == 2.0


def test_empty_and_constant_columns(spark):
    empty = spark.createDataFrame([], "x double")
    table = {r.summary: r.x for r in stats.describe_percentiles(empty, ["x"]).collect()}
    assert table["count"] == 0.0 and table["mean"] is None and table["50%"] is None
    const = _col(spark, [5.0, 5.0, 5.0])
    m = stats.shape_moments(const, ["x"]).head()
    assert m.skewness is None and m.kurtosis is None
    h = stats.histogram(const, "x").collect()
    assert [r.n for r in h] == [0] * 5 + [3] + [0] * 4 and h[0].lo == 4.5 and h[-1].hi == 5.5
    assert stats.histogram(empty, "x").count() == 0


def test_single_value_has_no_stddev(spark):
    row = stats.describe(_col(spark, [2.0]), ["x"]).head()
    assert row["count"] == 1 and row["stddev"] is None


def test_correlation_drops_incomplete_rows_and_constant_is_null(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, 7.0, 7.0), (4.0, 3.0, 7.0), (10.0, None, 7.0)], "a double, b double, c double"
    )
    got = {(r.col_a, r.col_b): r.corr for r in stats.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(got[("a", "b")], 0.441793, rel_tol=1e-5)
    assert got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] == 1.0


@pytest.mark.parametrize("rows", [0, 1])
def test_correlation_without_pairs_is_null_at_any_width(spark, rows):
    for width in (3, stats.WIDE_CORRELATION + 1):
        cols = [f"c{i}" for i in range(width)]
        df = spark.range(rows).select(*[F.lit(float(i)).alias(c) for i, c in enumerate(cols)])
        got = stats.corr_matrix(df, cols).collect()
        assert len(got) == width**2 and all(r.corr == (1.0 if r.col_a == r.col_b else None) for r in got)


def test_histogram_last_bin_closed_and_fixed_edges(spark):
    df = _col(spark, [0.0, 1.0, 9.99, 10.0, -1.0, 100.0, 101.0])
    bins = stats.histogram(df, "x", edges=[0.0, 5.0, 100.0]).collect()
    assert [r.n for r in bins] == [2, 3]
    eq = stats.histogram(_col(spark, [0.0, 10.0]), "x", bins=10).collect()
    assert eq[0].n == 1 and eq[9].n == 1


def test_box_whiskers_are_observed_values(spark):
    df = _col(spark, [1.0, 2.0, 3.0, 4.0, 10.0])
    r = stats.box_stats(df, "x").head()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.whisker_lo, r.whisker_hi, r.n_outliers, r.n) == (1.0, 4.0, 1, 5)
    none = stats.box_stats(spark.createDataFrame([], "x double"), "x").head()
    assert none.n == 0 and none.n_outliers == 0 and none.q1 is None


def test_pair_density_counts_sum_to_rows(spark):
    df = spark.createDataFrame([(float(i), float(i % 3)) for i in range(50)], "a double, b double")
    cells = stats.pair_density(df, ["a", "b"]).collect()
    for pair in [("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")]:
        assert sum(r.n for r in cells if (r.col_a, r.col_b) == pair) == 50
    assert all(r.bin_a == r.bin_b for r in cells if r.col_a == r.col_b)


def test_bracketed_search_equals_numpy_on_many_ties(spark):
    # Small accuracy forces the sketch-bracket path (n > 4 * accuracy).
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 300, 3000).astype(float), np.zeros(2000)])
    df = spark.createDataFrame([(float(v), int(i % 3)) for i, v in enumerate(vals)], "x double, g int")
    fr = [0.0, 0.01, 0.25, 0.5, 0.9, 0.999, 1.0]
    got = {r.p: r.value for r in stats.exact_percentiles(df, ["x"], fr, accuracy=50).collect()}
    for p in fr:
        assert math.isclose(got[p], np.percentile(vals, p * 100), rel_tol=1e-12, abs_tol=1e-12)
    grouped = stats.exact_percentiles(df, ["x"], [0.5], group_cols=["g"], accuracy=50).collect()
    for r in grouped:
        sub = vals[np.arange(len(vals)) % 3 == r.g]
        assert math.isclose(r.value, np.percentile(sub, 50), rel_tol=1e-12)


def test_rank_search_narrows_again_and_needs_no_small_key_table(spark, monkeypatch):
    # 40,000 values at accuracy 50 need several rounds; two values tie widely.
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(size=20_000), np.full(10_000, 0.5), np.full(10_000, 0.75)])
    df = spark.createDataFrame([(float(v), i % 2) for i, v in enumerate(vals)], "x double, g int")
    fractions = [0.0, 0.1, 0.5, 0.9, 1.0]
    want = {(g, p): float(np.percentile(vals[g::2], p * 100)) for g in (0, 1) for p in fractions}
    for limit in (10, 0):
        monkeypatch.setattr(stats, "BROADCAST_KEYS", limit)
        got = stats.exact_percentiles(df, ["x"], fractions, group_cols=["g"], accuracy=50).collect()
        assert {(r.g, r.p): r.value for r in got} == pytest.approx(want)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=40))
def test_percentiles_property(spark, values):
    df = _col(spark, values)
    fr = [0.0, 0.3, 0.5, 0.75, 1.0]
    got = {r.p: r.value for r in stats.exact_percentiles(df, ["x"], fr).collect()}
    for p in fr:
        assert math.isclose(got[p], float(np.percentile(values, p * 100)), rel_tol=1e-9, abs_tol=1e-6)


def test_approx_percentiles_within_rank_error(spark):
    vals = [float(i) for i in range(10000)]
    df = _col(spark, vals)
    for r in stats.approx_percentiles(df, ["x"], [0.01, 0.5, 0.99]).collect():
        target = max(1, math.ceil(r.p * len(vals)))
        assert abs((r.value + 1) - target) <= 0.001 * len(vals)


def test_exact_percentiles_plan_has_no_python(spark):
    df = _col(spark, [1.0, 2.0])
    plan = stats.exact_percentiles(df, ["x"], [0.5])._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("n", [1, 2, 7])
def test_percentile_small_counts(spark, n):
    vals = [float(v * 3 % 11) for v in range(n)]
    got = stats.exact_percentiles(_col(spark, vals), ["x"], [0.5]).head().value
    assert got == float(np.percentile(vals, 50))


def test_share_of_total_zero_total_gives_null(spark):
    from tabstat.operators import frame

    df = spark.createDataFrame([(1.0,), (-1.0,), (None,)], "v double")
    assert all(r.v_norm is None for r in frame.share_of_total(df, "v").collect())
    df2 = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),)], "v double")
    shares = [r.v_norm for r in frame.share_of_total(df2, "v").collect()]
    assert sorted(s for s in shares if s is not None) == [0.25, 0.75] and shares.count(None) == 1


def test_where_filter_pushed_to_scan(spark, data_dir):
    from tabstat.plans import prospects

    df = prospects.prospect_low_var100(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(var_100), LessThan(var_100,14.0)]" in plan
    assert F is not None
