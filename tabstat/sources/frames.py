"""Ways to build a table, and the schema report.

These are the entry points a notebook user reaches for first: a CSV with a
header, literal rows, a distributed tuple collection, a dict of columns or a
pandas frame.  Each returns a DataFrame whose types come from the data
unless a schema is given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Header CSV.  Types are inferred (an extra scan) unless ``schema`` is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


# What an empty text in quotes is read as, to tell it from a missing value.
_EMPTY_TEXT = "\x00empty\x00"
_RECORD = "unread record"


def read_checked_csv(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Records of a header CSV that fit ``schema``, and all others with a reason.

    A record fits if it has one field for each column, and each is missing or a
    value of the column's type.  Others are returned as ``record``, their text as it
    was, and ``reason``.  Nothing between two commas is a missing value; texts stand
    in quotes, doubled inside, and may hold commas and line breaks, so one task reads
    a whole file.  Timestamps have six digits after the second.
    """
    options = {
        "quote": '"', "escape": '"', "nullValue": "", "emptyValue": _EMPTY_TEXT, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RECORD,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "maxCharsPerColumn": "-1",
    }
    checked = T.StructType([*schema.fields, T.StructField(_RECORD, T.StringType())])
    # Spark only checks the columns that a query uses, so all are parsed and stored first.
    rows = spark.read.options(**options, header=True, multiLine=True).schema(checked).csv(path).checkpoint()
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    value = lambda c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
    good = rows.where(F.col(_RECORD).isNull()).select([value(c) for c in schema.names])

    # Read as texts alone, a record can only have the wrong number of fields.
    plain = ", ".join(f"`{c}` string" for c in checked.names)
    fields = F.from_csv(_RECORD, plain, options)[_RECORD]
    reason = F.when(fields.isNotNull(), "wrong number of fields").otherwise("value of another type")
    return good, rows.where(F.col(_RECORD).isNotNull()).select(F.col(_RECORD).alias("record"), reason.alias("reason"))


def plain_decimal(number: Column) -> Column:
    """A floating-point number as text without an exponent, digit for digit."""
    text = number.cast("string")
    part = lambda i: F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)
    digits, power = F.concat(part(2), part(3)), part(4).try_cast("int")
    padded = F.rpad(digits, F.greatest(power + 2, F.length(digits)), "0")
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.substring(padded, power + 2, F.length(padded)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(text.contains("E"), F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(text)


def write_csv(df: DataFrame, path: str) -> str:
    """Header CSV with NULL as an empty field; numbers as plain decimal text."""
    numbers = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    df = df.select([plain_decimal(df[c]).alias(c) if c in numbers else df[c] for c in df.columns])
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)
    return path


def from_rows(spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]) -> DataFrame:
    """Table from tuples or lists; each column's type comes from its values."""
    return spark.createDataFrame([tuple(r) for r in rows], list(names))


def from_rdd(rdd, names: Sequence[str]) -> DataFrame:
    """Give a distributed tuple collection column names."""
    return rdd.toDF(list(names))


def from_columns(spark: SparkSession, mapping: Mapping[str, Sequence]) -> DataFrame:
    """Table from a name-to-values mapping; key order is column order and each
    column keeps its own type."""
    names = list(mapping)
    lengths = {len(v) for v in mapping.values()}
    if len(lengths) > 1:
        raise ValueError("all columns must have the same number of values")
    rows = list(zip(*(mapping[n] for n in names)))
    if not rows:
        raise ValueError("cannot infer types from empty columns")
    return spark.createDataFrame(rows, names)


def from_pandas(spark: SparkSession, pdf) -> DataFrame:
    """Table from a pandas frame; the index is dropped."""
    return spark.createDataFrame(pdf.reset_index(drop=True))


def schema_report(df: DataFrame) -> DataFrame:
    """The schema as rows of (position, column_name, data_type, nullable)."""
    spark = df.sparkSession
    rows = [
        (i, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def schema_with_count(df: DataFrame) -> DataFrame:
    """Schema report plus the table's row count on every row."""
    n = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return schema_report(df).drop("nullable").withColumn("n_rows", n.scalar())
