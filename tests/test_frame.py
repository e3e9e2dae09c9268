"""Reshaping operators and table builders."""

import pandas as pd
import pytest

from tabstat.operators import frame
from tabstat.sources import frames


def test_rename_map_is_simultaneous(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = frame.rename_map(df, {"a": "b", "b": "a"})
    assert out.columns == ["b", "a", "c"] and out.head() == (1, 2, 3)


def test_rename_all_checks_count_and_rename_one_ignores_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        frame.rename_all(df, ["x"])
    assert frame.rename_one(df, "zz", "y").columns == ["a", "b"]


def test_fill_nulls_only_numeric(spark):
    df = spark.createDataFrame([(None, None, float("nan"), None)], "i int, s string, d double, l bigint")
    r = frame.fill_nulls(df, 0).head()
    assert (r.i, r.s, r.d, r.l) == (0, None, 0.0, 0)


def test_concat_null_gives_null(spark):
    df = spark.createDataFrame([("a", 2), (None, 5), (" F ", 10001)], "c string, n bigint")
    got = [r.concat for r in frame.concat_columns(df, ["c", "n"]).collect()]
    assert got == ["a2", None, " F 10001"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (None,)], "x double")
    assert [r.x for r in frame.round_columns(df, 2).collect()] == [0.12, 0.14, None]


def test_joins_keep_unmatched_and_duplicate_keys(spark):
    orders = frames.from_pandas(spark, pd.DataFrame({"sku": ["tea", "jam", "rye", "rye"], "units": [3, 1, 4, 2]}, index=[9, 8, 7, 6]))
    prices = frames.from_rows(spark, [("tea", 4.5), ("oil", 8.0), (None, 1.0)], ["sku", "price"])
    assert frame.left_join(orders, prices, "sku").count() == 4
    assert sorted(r.sku or "" for r in frame.right_join(orders, prices, "sku").collect()) == ["", "oil", "tea"]
    full = frame.full_join(orders, prices, "sku")
    assert full.count() == 6 and full.columns == ["sku", "units", "price"]


def test_builders(spark):
    readings = frames.from_columns(spark, {"station": [17, 23], "level": [0.25, 3.5], "river": ["Aln", "Tyne"]})
    assert readings.dtypes == [("station", "bigint"), ("level", "double"), ("river", "string")]
    text = frames.from_rows(spark, [("0042", "12.50")], ["ticket", "fare"])
    assert text.dtypes == [("ticket", "string"), ("fare", "string")] and text.head() == ("0042", "12.50")
    squares = frames.from_rdd(spark.sparkContext.parallelize([(n, n * n) for n in (6, 11)]), ["n", "square"])
    assert [tuple(r) for r in squares.collect()] == [(6, 36), (11, 121)]
    report = frames.schema_report(text).collect()
    assert [(r.position, r.column_name, r.data_type) for r in report][0] == (0, "ticket", "string")


def test_matching_columns_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "var_1 int, VAR_2 int, my_var_3 int, id int")
    assert frame.select_matching(df, "var_").columns == ["var_1", "my_var_3"]


def test_salary_text_parse(spark):
    from tabstat.plans.staff import parse_salaries

    rows = [("1", "70000"), ("2", " 80000 "), ("3", "72000.50"), ("4", "65,500"), ("5", "n/a"), ("6", ""), ("7", None), ("8", "1.")]
    df = spark.createDataFrame(rows, "id string, salary string")
    got = {r.id: (r.salary_amount, r.salary_valid) for r in parse_salaries(df).collect()}
    assert got["1"] == (70000.0, True) and got["2"] == (80000.0, True) and got["3"] == (72000.5, True)
    assert all(got[k] == (None, False) for k in "45678")
