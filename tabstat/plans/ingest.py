"""Ingestion jobs: read deliveries with their declared schema, validate,
quarantine bad rows, and publish clean tables.

Every job takes input and output locations.  Outputs are published as a new
version of the target table (see :mod:`tabstat.sources.snapshots`), so a
re-run replaces the table's content in one step and never appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.columns import is_present, normalise_code, strip_ws
from tabstat.plans.payments import PRODUCT_CODES, current_payments
from tabstat.sources.deliveries import add_deliveries, read_deliveries, version_periods
from tabstat.sources.frames import read_checked_csv
from tabstat.sources.snapshots import read_latest, work_location, write_version
from tabstat.sources.tables import (
    AD_SPEND_SCHEMA,
    IDENTITIES_SCHEMA,
    PROSPECTS_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTIONS_SCHEMA,
    PROSPECT_VAR_COLUMNS,
    table_path,
)


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


# --- payments --------------------------------------------------------------


def validate_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into (clean, quarantined-with-reason).

    A delivery is bad when its amount is missing or not above 0, or its
    product code (trimmed, upper-cased) is not a known code.  Clean rows get
    a trimmed upper-case product code and trimmed lower-case card network and
    e-mail domain; bad rows are kept exactly as delivered.
    """
    amt = F.col("transaction_amt")
    code = normalise_code("product_cd")
    reason = (
        F.when(~is_present(amt), F.lit("amount_missing"))
        .when(amt <= 0, F.lit("amount_not_positive"))
        .when(F.col("product_cd").isNull() | ~code.isin(PRODUCT_CODES), F.lit("product_unknown"))
    )
    tagged = raw.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).select(
        *[
            code.alias(c) if c == "product_cd"
            else F.lower(strip_ws(c)).alias(c) if c in ("card4", "p_emaildomain")
            else F.col(c)
            for c in TRANSACTION_COLUMNS
        ]
    )
    bad = tagged.where(F.col("_reason").isNotNull()).select(*TRANSACTION_COLUMNS, F.col("_reason").alias("reason"))
    return clean, bad


TRANSACTION_INGEST_SQL = """
SELECT transaction_id, is_fraud, transaction_dt, received_at, transaction_amt, upper(trim(product_cd)) AS product_cd,
  card1, lower(trim(card4)) AS card4, card6, addr1, dist1, lower(trim(p_emaildomain)) AS p_emaildomain,
  c1, c2, d1, m4, m6, v307, v338
FROM transactions
WHERE transaction_amt IS NOT NULL AND NOT isnan(transaction_amt) AND transaction_amt > 0
  AND upper(trim(product_cd)) IN ('F', 'J', 'N', 'Q', 'V')
"""


def run_transaction_ingest(spark: SparkSession, input_root: str, output_location: str, quarantine_location: str) -> str:
    """Read, validate and publish the clean deliveries; returns the table path."""
    raw = _read(spark, input_root, "transactions", TRANSACTIONS_SCHEMA)
    clean, bad = validate_transactions(raw)
    write_version(bad, quarantine_location)
    return write_version(clean, output_location)


def transaction_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = work_location(spark, "transaction-ingest")
    run_transaction_ingest(spark, root, f"{base}/clean", f"{base}/quarantine")
    return read_latest(spark, f"{base}/clean")


def run_csv_ingest(spark: SparkSession, csv_location: str, output_location: str, quarantine_location: str) -> str:
    """Load the feed from CSV text: good records become the payment table, exactly
    as they were; damaged ones are kept as text with a reason."""
    good, bad = read_checked_csv(spark, csv_location, TRANSACTIONS_SCHEMA)
    write_version(bad, quarantine_location)
    return write_version(good, output_location)


def delivery_batches(raw: DataFrame) -> list[DataFrame]:
    """Deliveries cut into batches by delivery month (oldest first), as a
    feed would hand them over.  Only the distinct months reach the driver, and
    each batch is a range of ``received_at`` that the scan can skip files by.
    Deliveries without a time come first, so that any dated version wins."""
    at = F.col("received_at")
    months = {r[0] for r in raw.select(F.date_format(at, "yyyy-MM-01").alias("m")).distinct().collect()}
    undated = [raw.where(at.isNull())] if None in months else []
    starts = [(F.lit(m).cast("timestamp_ntz"), F.add_months(F.lit(m), 1).cast("timestamp_ntz")) for m in sorted(months - {None})]
    return undated + [raw.where((at >= start) & (at < end)) for start, end in starts]


def merge_transactions(spark: SparkSession, input_root: str, location: str) -> DataFrame:
    """Add all deliveries, month by month, to the payment table at ``location``.

    Returns every version in the table.  Running it again, or after a stop, adds
    only what is missing.
    """
    for batch in delivery_batches(_read(spark, input_root, "transactions", TRANSACTIONS_SCHEMA)):
        add_deliveries(batch, location)
    return read_deliveries(spark, location, TRANSACTIONS_SCHEMA)


TRANSACTION_UPSERT_SQL = """
SELECT * FROM transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
"""


def transaction_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each payment, from the merged deliveries."""
    return current_payments(merge_transactions(spark, root, work_location(spark, "payment-versions")))


TRANSACTION_HISTORY_SQL = """
SELECT *, row_number() OVER w AS version, lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT ON (transaction_id, received_at) * FROM transactions)
WINDOW w AS (PARTITION BY transaction_id ORDER BY received_at)
"""


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each payment, with the period in which it was the latest."""
    return version_periods(merge_transactions(spark, root, work_location(spark, "payment-versions")))


# --- identities ------------------------------------------------------------


def run_identity_ingest(spark: SparkSession, input_root: str, output_location: str) -> str:
    """Identity rows flagged with ``has_payment`` (an id present in the feed)."""
    ids = _read(spark, input_root, "identities", IDENTITIES_SCHEMA)
    paid = (
        _read(spark, input_root, "transactions", TRANSACTIONS_SCHEMA)
        .select("transaction_id")
        .distinct()
        .withColumn("has_payment", F.lit(True))
    )
    out = ids.join(paid, on="transaction_id", how="left").withColumn(
        "has_payment", F.coalesce(F.col("has_payment"), F.lit(False))
    )
    return write_version(out, output_location)


def identity_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = work_location(spark, "identity-ingest")
    run_identity_ingest(spark, root, out)
    return read_latest(spark, out)


IDENTITY_INGEST_SQL = """
SELECT i.*, EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = i.transaction_id) AS has_payment
FROM identities i
"""

# --- prospects -------------------------------------------------------------


def run_prospect_ingest(spark: SparkSession, input_root: str, output_location: str) -> str:
    """The 202 declared prospect columns with exact duplicate rows dropped
    (NULL equals NULL and NaN equals NaN when comparing rows)."""
    raw = _read(spark, input_root, "prospects", PROSPECTS_SCHEMA)
    return write_version(raw.dropDuplicates(), output_location)


def prospect_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = work_location(spark, "prospect-ingest")
    run_prospect_ingest(spark, root, out)
    table = read_latest(spark, out, PROSPECTS_SCHEMA)
    return table.select("id_code", "target", F.array(*[F.col(c) for c in PROSPECT_VAR_COLUMNS]).alias("var_values"))


PROSPECT_INGEST_SQL = (
    "SELECT id_code, target, [" + ", ".join(PROSPECT_VAR_COLUMNS) + "] AS var_values FROM (SELECT DISTINCT * FROM prospects)"
)

# --- campaign budgets ------------------------------------------------------

AD_MEASURES = ["tv", "radio", "newspaper", "sales"]


def run_ad_spend_ingest(spark: SparkSession, input_root: str, output_location: str, quarantine_location: str) -> str:
    """Usable campaign rows (all measures present), sales last; the rest
    go to quarantine."""
    raw = _read(spark, input_root, "ad_spend", AD_SPEND_SCHEMA)
    ok = F.lit(True)
    for c in AD_MEASURES:
        ok = ok & is_present(F.col(c))
    write_version(raw.where(~ok), quarantine_location)
    return write_version(raw.where(ok).select("ad_id", *AD_MEASURES), output_location)


def ad_spend_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = work_location(spark, "ad-spend-ingest")
    run_ad_spend_ingest(spark, root, f"{base}/clean", f"{base}/quarantine")
    return read_latest(spark, f"{base}/clean")


AD_SPEND_INGEST_SQL = """
SELECT ad_id, tv, radio, newspaper, sales FROM ad_spend
WHERE tv IS NOT NULL AND NOT isnan(tv) AND radio IS NOT NULL AND NOT isnan(radio)
  AND newspaper IS NOT NULL AND NOT isnan(newspaper) AND sales IS NOT NULL AND NOT isnan(sales)
"""
