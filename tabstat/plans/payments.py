"""Jobs over the card-payment feed (``transactions``, ``identities``).

The feed delivers a payment more than once: exact re-deliveries and later
corrected versions share a ``transaction_id``.  Most reports therefore work
on *current payments*: per ``transaction_id`` the delivery with the greatest
``received_at``.  That step is one hash exchange on the id (not a skewed
key) with a partial group limit before the shuffle.

Each job takes the session and the folder holding the tables and returns a
DataFrame.  ``*_SQL`` constants state the same result in SQL over views
named like the tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.columns import (
    event_date,
    event_time,
    is_present,
    normalise_code,
    present_or_null,
    strip_ws,
)
from tabstat.operators import frame, stats
from tabstat.plans import sql_text
from tabstat.operators.ranks import largest_gap
from tabstat.operators.stats import ranked_values
from tabstat.sources.frames import schema_report
from tabstat.sources.snapshots import latest_per_key
from tabstat.sources.tables import TRANSACTION_COLUMNS, load_table

# Product codes the feed may carry.
PRODUCT_CODES = ["F", "J", "N", "Q", "V"]
# Numeric measures profiled for current payments.
PROFILE_MEASURES = ["transaction_amt", "dist1", "c1", "c2", "d1", "v307", "v338"]
# Fraud label and measures correlated for current payments.
CORRELATED = ["is_fraud", "transaction_amt", "c1", "c2", "d1", "v307"]
# A delivery is late when it arrives more than this long after the event.
LATE_AFTER_SECONDS = 3600

CURRENT_SQL = """cur AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
)"""


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "transactions")


def identities(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "identities")


def current_payments(tx: DataFrame) -> DataFrame:
    """Per transaction_id, the delivery with the greatest received_at."""
    return latest_per_key(tx, "transaction_id", "received_at")


def current(spark: SparkSession, root: str) -> DataFrame:
    return current_payments(transactions(spark, root))


# --- wrangling -------------------------------------------------------------


def transaction_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored schema as (position, column_name, data_type, nullable)."""
    return schema_report(load_table(spark, root, "transactions", declared=False))


def transaction_fill_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Missing numeric values become 0; text and timestamps are untouched."""
    return frame.fill_nulls(transactions(spark, root), 0)


TRANSACTION_FILL_NULLS_SQL = """
SELECT coalesce(transaction_id, 0) AS transaction_id, coalesce(is_fraud, 0) AS is_fraud,
  coalesce(transaction_dt, 0) AS transaction_dt, received_at,
  CASE WHEN transaction_amt IS NULL OR isnan(transaction_amt) THEN 0.0 ELSE transaction_amt END AS transaction_amt,
  product_cd, coalesce(card1, 0) AS card1, card4, card6, coalesce(addr1, 0) AS addr1,
  CASE WHEN dist1 IS NULL OR isnan(dist1) THEN 0.0 ELSE dist1 END AS dist1, p_emaildomain,
  CASE WHEN c1 IS NULL OR isnan(c1) THEN 0.0 ELSE c1 END AS c1,
  CASE WHEN c2 IS NULL OR isnan(c2) THEN 0.0 ELSE c2 END AS c2,
  CASE WHEN d1 IS NULL OR isnan(d1) THEN 0.0 ELSE d1 END AS d1, m4, m6,
  CASE WHEN v307 IS NULL OR isnan(v307) THEN 0.0 ELSE v307 END AS v307,
  CASE WHEN v338 IS NULL OR isnan(v338) THEN 0.0 ELSE v338 END AS v338
FROM transactions
"""


def transaction_v338_share(spark: SparkSession, root: str) -> DataFrame:
    """Each row's v338 as a share of the table's v338 total."""
    return frame.share_of_total(transactions(spark, root), "v338")


TRANSACTION_V338_SHARE_SQL = """
WITH s AS (SELECT sum(v338) AS total FROM transactions WHERE v338 IS NOT NULL AND NOT isnan(v338))
SELECT t.*, CASE WHEN t.v338 IS NULL OR isnan(t.v338) OR s.total IS NULL OR s.total = 0 THEN NULL
  ELSE t.v338 / s.total END AS v338_norm
FROM transactions t, s
"""

# Readable names for the payment columns; c1 and c2 swap names on purpose.
READABLE_NAMES = {
    "card1": "card_id",
    "card4": "card_network",
    "card6": "card_type",
    "p_emaildomain": "email_domain",
    "c1": "c2",
    "c2": "c1",
}


def transaction_rename_map(spark: SparkSession, root: str) -> DataFrame:
    """Simultaneous renames, including a swap; data unchanged."""
    return frame.rename_map(transactions(spark, root), READABLE_NAMES)


TRANSACTION_RENAME_MAP_SQL = """
SELECT transaction_id, is_fraud, transaction_dt, received_at, transaction_amt, product_cd,
  card1 AS card_id, card4 AS card_network, card6 AS card_type, addr1, dist1,
  p_emaildomain AS email_domain, c1 AS c2, c2 AS c1, d1, m4, m6, v307, v338
FROM transactions
"""


def card_product_concat(spark: SparkSession, root: str) -> DataFrame:
    """Product code as stored followed by the card id, as one label."""
    tx = transactions(spark, root)
    labelled = frame.concat_columns(tx, ["product_cd", "card1"], out="card_product")
    return frame.select_columns(labelled, ["transaction_id", "received_at", "card_product"])


CARD_PRODUCT_CONCAT_SQL = """
SELECT transaction_id, received_at, product_cd || CAST(card1 AS VARCHAR) AS card_product FROM transactions
"""


def transaction_identity_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Every payment row with its device identity where one exists."""
    return frame.left_join(transactions(spark, root), identities(spark, root), "transaction_id")


TRANSACTION_IDENTITY_LEFT_JOIN_SQL = """
SELECT * FROM transactions LEFT JOIN identities USING (transaction_id)
"""


def identity_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Identity rows whose payment never appears in the feed."""
    ids = transactions(spark, root).select("transaction_id")
    return identities(spark, root).join(ids, on="transaction_id", how="left_anti")


IDENTITY_ORPHANS_SQL = """
SELECT * FROM identities i
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = i.transaction_id)
"""


def top_transactions_by_amount(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` largest current payments, ties to the smaller id."""
    cur = current(spark, root).where(is_present("transaction_amt"))
    top = frame.preview(cur, n, [F.col("transaction_amt").desc(), F.col("transaction_id").asc()])
    # The ranking window runs over the n rows left after the top-k.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("transaction_amt").desc(), F.col("transaction_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "transaction_id",
        "transaction_amt",
        "card1",
        "product_cd",
        "received_at",
    )


TOP_TRANSACTIONS_BY_AMOUNT_SQL = f"""
WITH {CURRENT_SQL}
SELECT CAST(row_number() OVER (ORDER BY transaction_amt DESC, transaction_id) AS INTEGER) AS rank,
  transaction_id, transaction_amt, card1, product_cd, received_at
FROM cur WHERE transaction_amt IS NOT NULL AND NOT isnan(transaction_amt)
ORDER BY transaction_amt DESC, transaction_id LIMIT 20
"""


# --- profiling -------------------------------------------------------------


def transaction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, stddev, min, max and exact quartiles of the measures."""
    return stats.describe_percentiles(current(spark, root), PROFILE_MEASURES, stats.QUARTILES)


TRANSACTION_PROFILE_SQL = sql_text.describe_wide(
    CURRENT_SQL, "cur", PROFILE_MEASURES, [0.25, 0.5, 0.75], ["25%", "50%", "75%"]
)


def transaction_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of the fraud label and the measures."""
    return stats.corr_matrix(current(spark, root), CORRELATED)


TRANSACTION_CORR_MATRIX_SQL = sql_text.corr_long(CURRENT_SQL, "cur", CORRELATED)


def transaction_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of current payment amounts."""
    return stats.histogram(current(spark, root), "transaction_amt", bins=10)


TRANSACTION_AMOUNT_HISTOGRAM_SQL = sql_text.histogram(CURRENT_SQL, "cur", "transaction_amt")


def transaction_amount_box(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of current payment amounts."""
    return stats.box_stats(current(spark, root), "transaction_amt")


TRANSACTION_AMOUNT_BOX_SQL = sql_text.box(CURRENT_SQL, "cur", "transaction_amt")

APPROX_FRACTIONS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def transaction_amount_approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles in one sketch pass (rank error <= n/10000)."""
    return stats.approx_percentiles(current(spark, root), ["transaction_amt"], APPROX_FRACTIONS).select("p", "value")


def email_domain_share(spark: SparkSession, root: str) -> DataFrame:
    """Payments, share and fraud rate per normalised e-mail domain."""
    cur = current(spark, root).select(F.lower(strip_ws("p_emaildomain")).alias("domain"), "is_fraud")
    total = cur.agg(F.count(F.lit(1))).scalar()
    g = cur.groupBy("domain").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("n_fraud"),
    )
    return g.select(
        "domain",
        "n_payments",
        (F.col("n_payments") / total).alias("share"),
        "n_fraud",
        (F.col("n_fraud") / F.col("n_payments")).alias("fraud_rate"),
    )


EMAIL_DOMAIN_SHARE_SQL = f"""
WITH {CURRENT_SQL}, d AS (SELECT lower(trim(p_emaildomain)) AS domain, is_fraud FROM cur)
SELECT domain, count(*) AS n_payments, count(*) / (SELECT count(*) FROM d) AS share,
  count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
  (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate
FROM d GROUP BY domain
"""


def fraud_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Payments, fraud rate and amount total per normalised product code."""
    cur = current(spark, root)
    g = cur.groupBy(normalise_code("product_cd").alias("product")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("n_fraud"),
        F.sum(present_or_null("transaction_amt")).alias("amount_total"),
    )
    return g.select(
        "product", "n_payments", "n_fraud", (F.col("n_fraud") / F.col("n_payments")).alias("fraud_rate"), "amount_total"
    )


FRAUD_RATE_BY_PRODUCT_SQL = f"""
WITH {CURRENT_SQL}
SELECT upper(trim(product_cd)) AS product, count(*) AS n_payments,
  count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
  (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate,
  sum(transaction_amt) FILTER (WHERE NOT isnan(transaction_amt)) AS amount_total
FROM cur GROUP BY 1
"""


def _delay_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", event_time(), F.col("received_at"))


def late_arrivals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: deliveries, late deliveries and the largest delay."""
    tx = transactions(spark, root)
    d = _delay_micros()
    g = tx.groupBy(event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(d > LATE_AFTER_SECONDS * 1_000_000, 1)).alias("n_late"),
        F.max(d).alias("_max_us"),
    )
    return g.select(
        "event_date",
        "n_rows",
        "n_late",
        (F.col("n_late") / F.col("n_rows")).alias("late_share"),
        F.floor(F.col("_max_us") / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


LATE_ARRIVALS_BY_DAY_SQL = """
WITH t AS (SELECT CAST(TIMESTAMP '2026-01-01 00:00:00' + to_seconds(transaction_dt) AS DATE) AS event_date,
  date_diff('microsecond', TIMESTAMP '2026-01-01 00:00:00' + to_seconds(transaction_dt), received_at) AS d FROM transactions)
SELECT event_date, count(*) AS n_rows, count(*) FILTER (WHERE d > 3600000000) AS n_late,
  (count(*) FILTER (WHERE d > 3600000000)) / count(*) AS late_share,
  CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_seconds
FROM t GROUP BY 1
"""

QUALITY_CHECKS = [
    "amount_missing",
    "amount_not_positive",
    "product_unknown",
    "product_unclean",
    "email_missing",
    "late",
    "redelivered",
    "superseded",
]


def transaction_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries failing each data-quality check, with their share."""
    tx = transactions(spark, root)
    amt = F.col("transaction_amt")
    prod = F.col("product_cd")
    row_checks = {
        "amount_missing": ~is_present(amt),
        "amount_not_positive": is_present(amt) & (amt <= 0),
        "product_unknown": prod.isNull() | ~normalise_code(prod).isin(PRODUCT_CODES),
        "product_unclean": prod.isNotNull() & (prod != normalise_code(prod)),
        "email_missing": F.col("p_emaildomain").isNull(),
        "late": _delay_micros() > LATE_AFTER_SECONDS * 1_000_000,
    }
    counts = tx.agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(c, 1)).alias(k) for k, c in row_checks.items()]
    )
    per_version = tx.groupBy("transaction_id", "received_at").agg(F.count(F.lit(1)).alias("c"))
    per_id = per_version.groupBy("transaction_id").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("versions"), F.max_by("c", "received_at").alias("c_latest")
    )
    dup = per_id.agg(
        F.sum(F.col("rows") - F.col("versions")).alias("redelivered"),
        F.sum(F.col("rows") - F.col("c_latest")).alias("superseded"),
    )
    n = counts.select("n").scalar()
    vals = {k: counts.select(k).scalar() for k in row_checks}
    vals["redelivered"] = F.coalesce(dup.select("redelivered").scalar(), F.lit(0))
    vals["superseded"] = F.coalesce(dup.select("superseded").scalar(), F.lit(0))
    rows = [
        F.struct(F.lit(k).alias("check_name"), vals[k].cast("long").alias("n_rows")) for k in QUALITY_CHECKS
    ]
    return (
        spark.range(1)
        .select(F.inline(F.array(*rows)))
        .select("check_name", "n_rows", F.try_divide(F.col("n_rows").cast("double"), F.nullif(n, F.lit(0))).alias("share"))
    )


TRANSACTION_QUALITY_REPORT_SQL = """
WITH t AS (SELECT *, date_diff('microsecond', TIMESTAMP '2026-01-01 00:00:00' + to_seconds(transaction_dt), received_at) AS d FROM transactions),
n AS (SELECT count(*) AS n FROM t),
v AS (SELECT transaction_id, received_at, count(*) AS c FROM t GROUP BY 1, 2),
i AS (SELECT transaction_id, sum(c) AS rows, count(*) AS versions, arg_max(c, received_at) AS c_latest FROM v GROUP BY 1),
checks AS (
  SELECT 'amount_missing' AS check_name, count(*) FILTER (WHERE transaction_amt IS NULL OR isnan(transaction_amt)) AS n_rows FROM t
  UNION ALL SELECT 'amount_not_positive', count(*) FILTER (WHERE transaction_amt IS NOT NULL AND NOT isnan(transaction_amt) AND transaction_amt <= 0) FROM t
  UNION ALL SELECT 'product_unknown', count(*) FILTER (WHERE product_cd IS NULL OR upper(trim(product_cd)) NOT IN ('F','J','N','Q','V')) FROM t
  UNION ALL SELECT 'product_unclean', count(*) FILTER (WHERE product_cd IS NOT NULL AND product_cd <> upper(trim(product_cd))) FROM t
  UNION ALL SELECT 'email_missing', count(*) FILTER (WHERE p_emaildomain IS NULL) FROM t
  UNION ALL SELECT 'late', count(*) FILTER (WHERE d > 3600000000) FROM t
  UNION ALL SELECT 'redelivered', coalesce(sum(rows - versions), 0) FROM i
  UNION ALL SELECT 'superseded', coalesce(sum(rows - c_latest), 0) FROM i)
SELECT check_name, CAST(n_rows AS BIGINT) AS n_rows, CASE WHEN n.n = 0 THEN NULL ELSE n_rows / n.n END AS share FROM checks, n
"""

# --- card segmentation -----------------------------------------------------

def monthly_drift(payments: DataFrame, measures: list[str]) -> DataFrame:
    """How far each month's distribution of each measure lies from the month before.

    Every value counts for its own month and, as what came before, for the next.
    """
    month = F.trunc(event_date(), "month")
    every = payments.select(month.alias("month_start")).distinct().withColumn("column_name", F.explode(F.array(*[F.lit(m) for m in measures])))
    values = stats.melt_values(payments.withColumn("month", month), measures, ["month"]).groupBy("month", "column_name", "x").count()
    roles = F.array(
        F.struct(F.col("month").alias("month_start"), F.col("count").alias("own"), F.lit(0).cast("long").alias("old")),
        F.struct(F.add_months("month", 1).alias("month_start"), F.lit(0).cast("long").alias("own"), F.col("count").alias("old")),
    )
    gaps = largest_gap(values.select("column_name", "x", F.inline(roles)), "x", "old", "own", ["month_start", "column_name"])
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(gaps, ["month_start", "column_name"], "left").select("month_start", "column_name", zero("n"), zero("n_before"), F.col("gap").alias("drift"))


def transaction_monthly_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the profiled measures of current payments, by calendar month."""
    return monthly_drift(current(spark, root), PROFILE_MEASURES)


TRANSACTION_MONTHLY_DRIFT_SQL = f"""
WITH {CURRENT_SQL}, p AS (SELECT *, date_trunc('month', DATE '2026-01-01' + CAST(floor(transaction_dt / 86400) AS INTEGER))::DATE AS month_start FROM cur),
v AS (SELECT month_start, column_name, x FROM (SELECT month_start, {", ".join(PROFILE_MEASURES)} FROM p)
  UNPIVOT (x FOR column_name IN ({", ".join(PROFILE_MEASURES)})) WHERE NOT isnan(x)),
pairs AS (SELECT month_start, column_name, x, 1 AS own, 0 AS old FROM v
  UNION ALL SELECT (month_start + INTERVAL 1 MONTH)::DATE, column_name, x, 0, 1 FROM v),
c AS (SELECT month_start, column_name, sum(own) OVER w AS own, sum(old) OVER w AS old,
  sum(own) OVER g AS n, sum(old) OVER g AS n_before
  FROM pairs WINDOW w AS (PARTITION BY month_start, column_name ORDER BY x), g AS (PARTITION BY month_start, column_name)),
d AS (SELECT month_start, column_name, any_value(n)::BIGINT AS n, any_value(n_before)::BIGINT AS n_before,
  CASE WHEN any_value(n) > 0 AND any_value(n_before) > 0 THEN max(abs(own / n - old / n_before)) END AS drift FROM c GROUP BY ALL)
SELECT month_start, column_name, coalesce(n, 0) AS n, coalesce(n_before, 0) AS n_before, drift
FROM (SELECT DISTINCT month_start, unnest({PROFILE_MEASURES}) AS column_name FROM p) LEFT JOIN d USING (month_start, column_name)
"""

# Recency is measured back from this instant, six months after the epoch.
RFM_AS_OF_SECONDS = 181 * 86400
RFM_SCORES = 5


def scored_cards(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency, monetary value and frauds per card, with 1-5 scores.

    A score is 1 + floor(5 * a / N), where a counts the cards that are
    strictly worse on that measure.  It only changes at four order
    statistics per measure, so these twelve exact values are found with the
    distributed rank search and the scores are then plain comparisons; no
    global sort or single-partition window is needed, however many cards
    there are.  The per-card table is checkpointed so both uses see the
    same sums.
    """
    cur = current(spark, root).where(is_present("transaction_amt") & (F.col("transaction_amt") > 0))
    per_card = cur.groupBy("card1").agg(
        ((F.lit(RFM_AS_OF_SECONDS) - F.max("transaction_dt")) / F.lit(86400.0)).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("transaction_amt").alias("monetary"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
    ).checkpoint()
    measures = ["recency_days", "frequency", "monetary"]
    long = stats.melt_values(per_card, measures)
    targets = []
    for k in range(1, RFM_SCORES):
        # m_k = ceil(k N / 5); the m_k-th smallest (0-based m_k - 1) ...
        targets.append((k / RFM_SCORES, lambda n, k=k: F.floor((n * k + RFM_SCORES - 1) / RFM_SCORES) - 1))
        # ... and the m_k-th largest (0-based N - m_k).
        targets.append((1 - k / RFM_SCORES, lambda n, k=k: n - F.floor((n * k + RFM_SCORES - 1) / RFM_SCORES)))
    found = {(r["column_name"], r["target"]): r["value"] for r in ranked_values(long, ["column_name"], targets).collect()}
    if not found:
        return per_card.select("*", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")])

    def score(col: str, larger_is_worse: bool) -> F.Column:
        s = F.lit(1)
        for k in range(1, RFM_SCORES):
            if larger_is_worse:
                t = found[(col, 2 * (k - 1) + 1)]
                s = s + F.when(F.lit(t) > F.col(col), 1).otherwise(0)
            else:
                t = found[(col, 2 * (k - 1))]
                s = s + F.when(F.col(col) > F.lit(t), 1).otherwise(0)
        return s.cast("int")

    return per_card.select(
        "*",
        score("recency_days", True).alias("r_score"),
        score("frequency", False).alias("f_score"),
        score("monetary", False).alias("m_score"),
    )


def card_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per card with 1-5 scores."""
    return scored_cards(spark, root).drop("n_fraud")


CARD_RFM_SCORES_SQL = f"""
WITH {CURRENT_SQL},
c AS (SELECT card1, ({RFM_AS_OF_SECONDS} - max(transaction_dt)) / 86400.0 AS recency_days,
  count(*) AS frequency, sum(transaction_amt) AS monetary
  FROM cur WHERE transaction_amt IS NOT NULL AND NOT isnan(transaction_amt) AND transaction_amt > 0 GROUP BY card1),
n AS (SELECT count(*) AS n FROM c)
SELECT card1, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM c c2 WHERE c2.recency_days > c.recency_days) / n.n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM c c2 WHERE c2.frequency < c.frequency) / n.n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM c c2 WHERE c2.monetary < c.monetary) / n.n) AS INTEGER) AS m_score
FROM c, n
"""
