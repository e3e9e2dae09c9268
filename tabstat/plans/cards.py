"""Jobs that describe cards: what a card did before each payment, and groups of cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.columns import is_present
from tabstat.operators.ranks import running_totals
from tabstat.plans.payments import CARD_RFM_SCORES_SQL, CURRENT_SQL, current, scored_cards

DAY_SECONDS = 86_400
# Amounts are summed as decimals, so that a difference of two totals has no rounding error.
AMOUNT = "decimal(28, 12)"


def card_history(payments: DataFrame) -> DataFrame:
    """Per payment, its card's payments in earlier seconds.

    All of a card's payments in one second have the same past, so totals run over
    (card, second).  The last 24 hours are the total now less the total at their
    start; for that, each second also sends a row back in time to look the total up.
    Cards of any size are split by time.  NULL and NaN amounts are skipped; amounts
    of 10^16 or more are an error.
    """
    amount = F.when(is_present("transaction_amt"), F.col("transaction_amt")).cast(AMOUNT)
    own = payments.select("transaction_id", "card1", F.col("transaction_dt").alias("second"), amount.alias("amount")).checkpoint()
    seconds = own.groupBy("card1", "second").agg(F.count("*").alias("n"), F.count("amount").alias("n_amounts"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    seconds = seconds.withColumns({"at": F.col("second"), "looks": F.lit(False)})
    nothing = {"at": F.col("second") - DAY_SECONDS, "looks": F.lit(True), **{c: F.lit(0).cast(seconds.schema[c].dataType) for c in ("n", "n_amounts", "amount")}}
    rows = seconds.unionByName(seconds.withColumns(nothing)).withColumn("paid", F.when(~F.col("looks"), F.col("at")))
    # A look comes before a payment of the same second, which is still within 24 hours.
    order = ["at", F.desc("looks")]
    totals = {"n_before": ("sum", "n"), "amounts_before": ("sum", "n_amounts"), "amount_before": ("sum", "amount"), "last": ("max", "paid")}
    found = running_totals(rows, order, totals, ["card1"])

    now = lambda c: F.max(F.when(~F.col("looks"), F.col(c)))
    day = lambda c: now(c) - F.max(F.when(F.col("looks"), F.col(c)))
    past = found.groupBy(F.col("card1").alias("card"), F.col("second").alias("paid")).agg(
        now("n_before").alias("n_before"),
        F.try_divide(now("amount_before").cast("double"), now("amounts_before")).alias("mean_amount_before"),
        day("n_before").alias("n_24h"),
        F.when(day("amounts_before") > 0, day("amount_before").cast("double")).alias("amount_24h"),
        now("last").alias("last"),
    )
    return own.join(past, F.col("card1").eqNullSafe(F.col("card")) & (F.col("second") == F.col("paid"))).select(
        "transaction_id", "card1", "n_before", "mean_amount_before", "n_24h", "amount_24h", (F.col("second") - F.col("last")).alias("seconds_since_last")
    )


def card_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What each current payment's card did before it: inputs for fraud models."""
    return card_history(current(spark, root))


CARD_HISTORY_FEATURES_SQL = f"""
WITH {CURRENT_SQL}, p AS (SELECT *, CASE WHEN NOT isnan(transaction_amt) THEN transaction_amt END AS amount FROM cur)
SELECT transaction_id, card1, count(*) OVER past AS n_before, avg(amount) OVER past AS mean_amount_before,
  count(*) OVER day AS n_24h, sum(amount) OVER day AS amount_24h, transaction_dt - max(transaction_dt) OVER past AS seconds_since_last
FROM p WINDOW past AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  day AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN {DAY_SECONDS} PRECEDING AND 1 PRECEDING)
"""


def card_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cards with the same recency, frequency and monetary scores, and how they fare."""
    scores = ["r_score", "f_score", "m_score"]
    found = scored_cards(spark, root).groupBy(*scores).agg(
        F.count("*").alias("n_cards"), F.sum("frequency").alias("n_payments"), F.sum("n_fraud").alias("n_fraud"), F.sum("monetary").alias("amount_total")
    )
    return found.select(F.concat(*scores).alias("segment"), *scores, "n_cards", "n_payments", "n_fraud", (F.col("n_fraud") / F.col("n_payments")).alias("fraud_rate"), "amount_total")


CARD_RFM_SEGMENTS_SQL = f"""
WITH scores AS ({CARD_RFM_SCORES_SQL}), {CURRENT_SQL}, p AS (SELECT * FROM cur WHERE transaction_amt > 0 AND NOT isnan(transaction_amt))
SELECT concat(r_score, f_score, m_score) AS segment, r_score, f_score, m_score, count(DISTINCT card1) AS n_cards, count(*) AS n_payments,
  count(*) FILTER (WHERE is_fraud = 1) AS n_fraud, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate, sum(transaction_amt) AS amount_total
FROM p JOIN scores USING (card1) GROUP BY ALL
"""
