"""CSV text with made-up damage: what fits the schema is read exactly, the rest is kept as text."""

from pyspark.sql import types as T

from tabstat.sources.frames import read_checked_csv

TEXT = '''id,name,score
1,"a, ""b""
c ",1.5
2,"",
3,,NaN
4,"cut"
5,"word",n/a
6,"more",1.0,x
seven,"x",1.0
8,"NULL \\",-1.0E-7
,,
'''


def test_good_and_bad_records(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(TEXT)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())])
    good, bad = read_checked_csv(spark, str(tmp_path), schema)
    assert sorted((str(tuple(r)) for r in good.collect())) == sorted(map(str, [(1, 'a, "b"\nc ', 1.5), (2, "", None), (3, None, float("nan")), (8, "NULL \\", -1e-7), (None, None, None)]))
    assert {r.record: r.reason for r in bad.collect()} == {
        '4,"cut"': "wrong number of fields",
        '5,"word",n/a': "value of another type",
        '6,"more",1.0,x': "wrong number of fields",
        'seven,"x",1.0': "value of another type",
    }
