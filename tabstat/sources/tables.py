"""Declared schemas and loaders for the tables the jobs read.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Jobs that
ingest raw deliveries read with the declared schema below instead of
inferring it, so a malformed delivery fails loudly rather than silently
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("transaction_dt", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("transaction_amt", T.DoubleType()),
        T.StructField("product_cd", T.StringType()),
        T.StructField("card1", T.LongType()),
        T.StructField("card4", T.StringType()),
        T.StructField("card6", T.StringType()),
        T.StructField("addr1", T.IntegerType()),
        T.StructField("dist1", T.DoubleType()),
        T.StructField("p_emaildomain", T.StringType()),
        T.StructField("c1", T.DoubleType()),
        T.StructField("c2", T.DoubleType()),
        T.StructField("d1", T.DoubleType()),
        T.StructField("m4", T.StringType()),
        T.StructField("m6", T.StringType()),
        T.StructField("v307", T.DoubleType()),
        T.StructField("v338", T.DoubleType()),
    ]
)

IDENTITIES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("id_01", T.DoubleType()),
        T.StructField("id_02", T.DoubleType()),
        T.StructField("id_12", T.StringType()),
        T.StructField("id_30", T.StringType()),
        T.StructField("id_31", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("device_info", T.StringType()),
    ]
)

# The prospect file: a code, a 0/1 target and 200 anonymous measures.
PROSPECT_VAR_COLUMNS = [f"var_{i}" for i in range(200)]
PROSPECTS_SCHEMA = T.StructType(
    [T.StructField("id_code", T.StringType()), T.StructField("target", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in PROSPECT_VAR_COLUMNS]
)

AD_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("tv", T.DoubleType()),
        T.StructField("radio", T.DoubleType()),
        T.StructField("newspaper", T.DoubleType()),
        T.StructField("sales", T.DoubleType()),
    ]
)

STAFF_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("department_id", T.StringType()),
    ]
)

DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("cost_center", T.StringType()),
    ]
)

SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "identities": IDENTITIES_SCHEMA,
    "prospects": PROSPECTS_SCHEMA,
    "ad_spend": AD_SPEND_SCHEMA,
    "staff": STAFF_SCHEMA,
    "departments": DEPARTMENTS_SCHEMA,
}

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]
IDENTITY_COLUMNS = [f.name for f in IDENTITIES_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the known schema is imposed."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
