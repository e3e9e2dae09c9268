"""Streaming jobs over the payment feed.

Each job reads the feed as a stream and adds every micro-batch to a table of all
versions (:mod:`tabstat.sources.deliveries`), which holds each version once:

* late rows are never dropped (there is no watermark; state is the table),
* a micro-batch replayed after a failure adds nothing,
* stopping at any point and restarting from the checkpoint resumes after
  the last committed micro-batch, with no payment lost or counted twice.

Reports (hourly counts, card velocity, deliveries per product and day) are
aggregates over that table, so a corrected version replaces the earlier one in
every count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.functions.columns import event_hour, normalise_code, present_or_null
from tabstat.plans import fraud
from tabstat.plans.payments import CURRENT_SQL, current_payments
from tabstat.sources.deliveries import add_deliveries, read_deliveries
from tabstat.sources.snapshots import latest_per_key, read_latest, work_location, write_version
from tabstat.sources.tables import TRANSACTIONS_SCHEMA, table_path
from tabstat.streaming.feed import read_feed, run_to_completion

# Cards with at least this many payments in one event hour raise an alert.
VELOCITY_THRESHOLD = 10


def _feed_folder(root: str) -> str:
    """The payment table itself, whether it is one file or a folder of parts.

    Spark streams plain paths only if they are folders; a pattern may match either.
    """
    folder, name = table_path(root, "transactions").rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def run_payment_stream(
    spark: SparkSession,
    feed_folder: str,
    location: str,
    checkpoint_location: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add what the feed has by now to the table at ``location``; returns all versions there."""
    stream = read_feed(spark, feed_folder, pattern, max_files_per_trigger)
    run_to_completion(stream, lambda batch, _id: add_deliveries(batch, location), checkpoint_location)
    return read_deliveries(spark, location, TRANSACTIONS_SCHEMA)


def _streamed(spark: SparkSession, root: str, name: str) -> DataFrame:
    base = work_location(spark, name)
    return run_payment_stream(spark, _feed_folder(root), f"{base}/versions", f"{base}/checkpoint")


def transaction_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Current payments after streaming the whole feed."""
    return current_payments(_streamed(spark, root, "payment-stream"))


TRANSACTION_STREAM_INGEST_SQL = f"WITH {CURRENT_SQL} SELECT * FROM cur"

_HOUR_SQL = "TIMESTAMP '2026-01-01 00:00:00' + to_seconds(CAST(floor(transaction_dt / 3600) * 3600 AS BIGINT))"


def hourly_counts(current: DataFrame) -> DataFrame:
    """Payments, frauds and amount total per event hour of current payments."""
    return current.groupBy(event_hour().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("n_fraud"),
        F.sum(present_or_null("transaction_amt")).alias("amount_total"),
    )


def hourly_fraud_stream(spark: SparkSession, root: str) -> DataFrame:
    return hourly_counts(current_payments(_streamed(spark, root, "hourly-fraud-stream")))


HOURLY_FRAUD_STREAM_SQL = f"""
WITH {CURRENT_SQL}
SELECT {_HOUR_SQL} AS hour_start, count(*) AS n_payments, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
  sum(transaction_amt) FILTER (WHERE NOT isnan(transaction_amt)) AS amount_total
FROM cur GROUP BY 1
"""


def velocity_alerts(current: DataFrame, threshold: int = VELOCITY_THRESHOLD) -> DataFrame:
    """(card, event hour) pairs with at least ``threshold`` payments.

    Grouping on (card1, hour) with map-side partial counts keeps a hot card
    from concentrating its rows: each task ships one partial count per pair.
    """
    return (
        current.groupBy("card1", event_hour().alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_payments"))
        .where(F.col("n_payments") >= threshold)
    )


def run_velocity_stream(spark: SparkSession, feed_folder: str, location: str, checkpoint_location: str, alerts_location: str, threshold: int = VELOCITY_THRESHOLD) -> DataFrame:
    """Read what the feed has by now, and replace the alert table by the alerts that hold now."""
    versions = run_payment_stream(spark, feed_folder, location, checkpoint_location)
    write_version(velocity_alerts(current_payments(versions), threshold), alerts_location)
    return read_latest(spark, alerts_location)


def card_velocity_stream(spark: SparkSession, root: str) -> DataFrame:
    base = work_location(spark, "card-velocity-stream")
    return run_velocity_stream(spark, _feed_folder(root), f"{base}/versions", f"{base}/checkpoint", f"{base}/alerts")


CARD_VELOCITY_STREAM_SQL = f"""
WITH {CURRENT_SQL}
SELECT card1, {_HOUR_SQL} AS hour_start, count(*) AS n_payments FROM cur GROUP BY 1, 2 HAVING count(*) >= 10
"""


def deliveries_per_product_day(deliveries: DataFrame) -> DataFrame:
    """Deliveries, distinct payments and amount total per product and day."""
    d = deliveries.select(
        normalise_code("product_cd").alias("product"),
        F.to_date("received_at").alias("delivery_date"),
        "transaction_id",
        present_or_null("transaction_amt").alias("amt"),
    )
    per_payment = d.groupBy("product", "delivery_date", "transaction_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt")
    )
    return per_payment.groupBy("product", "delivery_date").agg(
        F.sum("n").cast("long").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amt").alias("amount_total"),
    )


PRODUCT_DELIVERY_STREAM_SQL = """
WITH d AS (SELECT DISTINCT ON (transaction_id, received_at) * FROM transactions)
SELECT upper(trim(product_cd)) AS product, CAST(received_at AS DATE) AS delivery_date, count(*) AS n_deliveries,
  count(DISTINCT transaction_id) AS n_payments, sum(transaction_amt) FILTER (WHERE NOT isnan(transaction_amt)) AS amount_total
FROM d GROUP BY 1, 2
"""


def product_delivery_stream(spark: SparkSession, root: str) -> DataFrame:
    return deliveries_per_product_day(_streamed(spark, root, "product-delivery-stream"))


SCORE_SCHEMA = T.StructType([TRANSACTIONS_SCHEMA["transaction_id"], TRANSACTIONS_SCHEMA["received_at"], T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.DoubleType())])


def run_scoring_stream(
    spark: SparkSession,
    feed_folder: str,
    model_location: str,
    scores_location: str,
    checkpoint_location: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score each micro-batch's newest versions with the saved fraud model, and
    add ``(transaction_id, received_at, probability, prediction)`` to the scores.

    A newer version that can no longer be encoded replaces the earlier score
    with NULLs, so it drops out of the final scores.
    """
    encoder, model = fraud.load_fraud_model(model_location)

    def on_batch(batch: DataFrame, _id: int) -> None:
        newest = latest_per_key(batch, "transaction_id", "received_at")
        scored = fraud.score_payments(encoder, model, newest)
        rows = newest.select("transaction_id", "received_at").join(scored, on="transaction_id", how="left")
        add_deliveries(rows.select(SCORE_SCHEMA.names), scores_location)

    run_to_completion(read_feed(spark, feed_folder, pattern, max_files_per_trigger), on_batch, checkpoint_location)
    return read_deliveries(spark, scores_location, SCORE_SCHEMA)


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest score of each payment whose latest version has one."""
    latest = latest_per_key(scores, "transaction_id", "received_at")
    return latest.where(F.col("probability").isNotNull()).select("transaction_id", "probability", "prediction")


def fraud_stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    base = work_location(spark, "fraud-stream-scoring")
    fraud.train_fraud_model(spark, root, f"{base}/model")
    return current_scores(run_scoring_stream(spark, _feed_folder(root), f"{base}/model", f"{base}/scores", f"{base}/checkpoint"))
