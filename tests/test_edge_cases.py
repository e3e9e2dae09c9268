"""Tables as folders of parts, single and unseen categories, constant features."""

import os
import tempfile

import pytest
from pyspark.ml.functions import array_to_vector

from tabstat.operators import features, regression
from tabstat.sources.tables import TRANSACTIONS_SCHEMA, table_path
from tabstat.streaming import jobs


@pytest.fixture(scope="module")
def parts(spark, data_dir):
    """The payment table as a folder of part files."""
    root = tempfile.mkdtemp(prefix="parts-")
    raw = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(table_path(f"{data_dir}/sf0.001", "transactions"))
    raw.repartition(3).write.parquet(table_path(root, "transactions"))
    return root


@pytest.mark.parametrize("job", [jobs.transaction_stream_ingest, jobs.product_delivery_stream])
def test_streams_read_every_part(spark, data_dir, parts, job):
    one, many = job(spark, f"{data_dir}/sf0.001"), job(spark, parts)
    assert many.count() > 0
    assert one.drop("amount_total").exceptAll(many.drop("amount_total")).isEmpty()
    assert many.drop("amount_total").exceptAll(one.drop("amount_total")).isEmpty()


def test_single_category_has_an_empty_vector(spark):
    df = spark.createDataFrame([(1, "a", "x", 1.0), (2, "a", "y", 2.0), (3, "a", "y", 3.0)], "id int, one string, two string, n double")
    rows = features.one_hot(df, ["one", "two"]).orderBy("id").collect()
    assert [len(r.one_indexed_encoded) for r in rows] == [0, 0, 0]
    assert [r.two_indexed_encoded.toArray().tolist() for r in rows] == [[0.0], [1.0], [1.0]]
    _, encoded = features.encode_unsupervised(df, "id", ["one", "two"], ["n"])
    assert [r.features.toArray().tolist() for r in encoded.orderBy("id").collect()] == [[0.0, 1.0], [1.0, 2.0], [1.0, 3.0]]
    _, encoded = features.encode_unsupervised(df, "id", ["one"], ["n"])
    assert encoded.orderBy("id").first().features.toArray().tolist() == [1.0]


def test_constant_feature_loses_only_its_own_inference(spark):
    rows = [([x, 5.0, float(x * x % 7)], 2.0 * x + (-1.0) ** x) for x in map(float, range(1, 12))]
    train = spark.createDataFrame(rows, "f array<double>, label double").select(array_to_vector("f").alias("features"), "label")
    got = {r.term: r for r in regression.linear_coefficients(train, ["a", "b", "c"]).collect()}
    assert list(got) == ["a", "b", "c", "intercept"]
    assert got["b"].std_error is None and got["b"].p_value is None
    fewer = spark.createDataFrame([([f[0], f[2]], y) for f, y in rows], "f array<double>, label double")
    fewer = regression.linear_coefficients(fewer.select(array_to_vector("f").alias("features"), "label"), ["a", "c"]).collect()
    for want in fewer:
        assert tuple(got[want.term])[1:] == pytest.approx(tuple(want)[1:]) and want.p_value is not None
