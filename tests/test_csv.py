"""CSV files written with a header, and the types found when they are read back."""

from tabstat.plans.advertising import ad_csv_schema_inference
from tabstat.sources.frames import read_csv, write_csv

NUMBERS = [0.0, -1.5, 0.001, 0.00012345, -1e-7, 9999999.5, 1e7, -12345678.25, 1234567891.2, 1.7976931348623157e308, 5e-324, None]


def test_numbers_are_written_without_exponents(spark, tmp_path):
    rows = spark.createDataFrame(list(enumerate(NUMBERS)), "id int, x double")
    path = write_csv(rows, str(tmp_path / "numbers"))
    assert not [r.value for r in spark.read.text(path).collect() if "E" in r.value]
    back = read_csv(spark, path)
    assert back.dtypes == rows.dtypes
    assert sorted(back.collect()) == sorted(rows.collect())


def test_schema_of_campaign_budgets(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = ad_csv_schema_inference(spark, tables)
    count = spark.read.parquet(f"{tables}/ad_spend.parquet").count()
    names = [("ad_id", "int"), ("tv", "double"), ("radio", "double"), ("newspaper", "double"), ("sales", "double")]
    assert found.dtypes == [("position", "int"), ("column_name", "string"), ("data_type", "string"), ("n_rows", "bigint")]
    assert sorted(tuple(r) for r in found.collect()) == [(i, name, kind, count) for i, (name, kind) in enumerate(names)]
