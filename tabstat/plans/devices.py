"""Text mining over device descriptions (``identities.device_info``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.plans.payments import CURRENT_SQL, current
from tabstat.sources.tables import load_table

# Terms are maximal runs of Unicode letters or digits.
NON_TERM = r"[^\p{L}\p{N}]+"


def terms(text_col: str) -> Column:
    """All terms of the lower-cased text, in order."""
    return F.filter(F.split(F.lower(F.col(text_col)), NON_TERM), lambda t: t != "")


def term_counts(df: DataFrame, text_col: str) -> DataFrame:
    """``(term, n_rows, n_occurrences)`` over the lower-cased text.

    A row sends each occurrence, and each of its distinct terms once more to
    count the row.  Both are summed with partial aggregation, so frequent terms
    never gather their rows in one task.
    """
    rows = df.where(F.col(text_col).isNotNull()).select(terms(text_col).alias("terms"))
    marked = lambda found, first: F.transform(found, lambda t: F.struct(t.alias("term"), F.lit(first).alias("first")))
    sent = rows.select(F.inline(F.concat(marked("terms", False), marked(F.array_distinct("terms"), True))))
    return sent.groupBy("term").agg(F.count_if("first").alias("n_rows"), F.count_if(~F.col("first")).alias("n_occurrences"))


def device_info_terms(spark: SparkSession, root: str) -> DataFrame:
    return term_counts(load_table(spark, root, "identities"), "device_info")


DEVICE_INFO_TERMS_SQL = r"""
WITH t AS (
  SELECT i.transaction_id, u.term
  FROM identities i, unnest(regexp_split_to_array(lower(i.device_info), '[^\p{L}\p{N}]+')) AS u(term)
  WHERE i.device_info IS NOT NULL)
SELECT term, count(DISTINCT transaction_id) AS n_rows, count(*) AS n_occurrences FROM t WHERE term <> '' GROUP BY term
"""


def device_term_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate of the payments whose device description has a term, against that of all described ones."""
    described = load_table(spark, root, "identities").where("device_info is not null").select("transaction_id", F.array_distinct(terms("device_info")).alias("terms"))
    fraud = (F.col("is_fraud") == 1).cast("int").alias("fraud")
    rows = current(spark, root).select("transaction_id", fraud).join(described, "transaction_id")
    overall = rows.agg(F.avg(F.coalesce("fraud", F.lit(0)))).scalar()
    found = rows.select(F.explode("terms").alias("term"), "fraud").groupBy("term").agg(F.count("*").alias("n_payments"), F.count_if(F.col("fraud") == 1).alias("n_fraud"))
    rate = F.col("n_fraud") / F.col("n_payments")
    return found.select("term", "n_payments", "n_fraud", rate.alias("fraud_rate"), F.try_divide(rate, overall).alias("lift"))


DEVICE_TERM_FRAUD_SQL = rf"""
WITH {CURRENT_SQL}, p AS (SELECT transaction_id, is_fraud, device_info FROM cur JOIN identities USING (transaction_id) WHERE device_info IS NOT NULL),
t AS (SELECT DISTINCT transaction_id, is_fraud, u.term FROM p, unnest(regexp_split_to_array(lower(device_info), '[^\p{{L}}\p{{N}}]+')) AS u(term))
SELECT term, count(*) AS n_payments, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate,
  count(*) FILTER (WHERE is_fraud = 1) / count(*) / nullif((SELECT count(*) FILTER (WHERE is_fraud = 1) / count(*) FROM p), 0) AS lift
FROM t WHERE term <> '' GROUP BY term
"""
