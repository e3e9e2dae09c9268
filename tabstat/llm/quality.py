"""Document quality by Bradley-Terry pairwise ranking.

A document's score is a weighted sum of features of its text.  The weights are
learned from preference pairs - a document labelled good against one labelled
bad - with the logistic loss on the difference of their features, so only the
order of documents matters and the share of bad labels does not.  The limit is
the score's quantile at the share of bad documents among the labelled ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.llm.batches import read_table, with_columns
from tabstat.operators.ranks import running_totals
from tabstat.operators.stats import exact_percentiles

# Comparisons of each document that has the more frequent label.
RIVALS = 4
# A document at the limit has this score.
LIMIT = 0.7

FEATURES = [
    "upper", "digits", "non_ascii", "blanks", "breaks", "stops", "exclamation", "bars", "signs",
    "word_length", "short_words", "distinct_words", "distinct_lines", "repeated_pairs", "stutter", "length", "empty",
]
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,!|"]


def text_features(text: str) -> list[float]:
    """The values of ``FEATURES`` for one text; shares lie between 0 and 1."""
    data = text.encode()
    if not data.strip():
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda codes: float(count[codes].sum()) / len(data)
    words, lines = data.lower().split(), data.splitlines()
    ends = share([10, 13])
    return [
        share(slice(65, 91)), share(slice(48, 58)), share(slice(128, 256)), share([32, 9]), ends, share([44, 46]),
        min(1.0, 10 * share([33])), min(1.0, 10 * share([124])), min(1.0, 10 * share(_SIGNS)),
        math.log(len(data) / len(words)), sum(len(w) < 4 for w in words) / len(words),
        len(set(words)) / len(words) ** 0.9, len(set(lines)) / len(lines),
        1 - len(set(zip(words, words[1:]))) / max(1, len(words) - 1),
        sum(map(eq, words, words[1:])) / len(words), math.log10(len(data)) / 10, 0.0,
    ]


def add_features(docs: DataFrame, text_col: str = "text", features_col: str = "features") -> DataFrame:
    """Add the feature vector of each text as an array."""

    def task():
        return lambda part: [pa.array([text_features(t or "") for t in part.column(text_col).to_pylist()], pa.list_(pa.float64()))]

    return with_columns(docs, text_col, {features_col: T.ArrayType(T.DoubleType())}, task)


@dataclass
class QualityModel:
    """Weights of the features, and the score at which a document is good enough."""

    weights: list[float]
    limit: float

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """Add a score from 0 to 1; documents at the limit have 0.7.

        NULL and empty texts are scored like any others.
        """
        weights, shift = np.array(self.weights), math.log(LIMIT / (1 - LIMIT)) - self.limit

        def task():
            def scores(part: pa.RecordBatch) -> list:
                values = np.array([text_features(t or "") for t in part.column(text_col).to_pylist()])
                return [pa.array(1 / (1 + np.exp(-np.clip(values @ weights + shift, -30, 30))))]

            return scores

        return with_columns(docs, text_col, {score_col: T.DoubleType()}, task)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn a model from all documents labelled 1 (good) or 0 (bad).

    Other label values and NULL are left out.  Without both labels there is
    nothing to prefer: all weights are 0 and the model accepts everything.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").dropDuplicates([id_col])
    # The join comes after the features, so that no texts are shuffled.
    rows = add_features(docs.select(id_col, text_col), text_col).select(id_col, "features").join(known, id_col)
    rows = rows.select(F.hash(id_col).alias("order"), "label", "features", F.lit(1).alias("one row")).persist()
    try:
        n_bad, n_good = rows.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
        if not n_good or not n_bad:
            return QualityModel([0.0] * len(FEATURES), 0.0)
        placed = running_totals(rows, ["order", "features"], {"place": ("sum", "one row")}, ["label"])
        model = LogisticRegression(fitIntercept=False, standardization=True, regParam=1e-4, maxIter=200).fit(preference_pairs(placed, n_good, n_bad))
        scored = model.transform(rows.select(array_to_vector("features").alias("features")))
        limit = exact_percentiles(scored.select(vector_to_array("rawPrediction")[1].alias("score")), ["score"], [n_bad / (n_good + n_bad)]).first().value
    finally:
        rows.unpersist()
    return QualityModel(model.coefficients.toArray().tolist(), limit)


def preference_pairs(placed: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Differences between the features of good and bad documents, as examples.

    ``placed`` numbers the documents of each label from 0 as ``place``.  Each
    document meets rivals in turn, so that all take part about equally.  Every
    other pair is good minus bad, with label 1, and the rest the reverse.
    """
    turn = F.col("id")
    pairs = placed.sparkSession.range(RIVALS * max(n_good, n_bad)).select(
        (turn % 2).cast("double").alias("label"),
        (turn % n_good).alias("good place"),
        ((turn + F.floor(turn / math.lcm(n_good, n_bad))) % n_bad).alias("bad place"),
    )
    side = lambda value, name: placed.where(F.col("label") == value).select(F.col("place").alias(f"{name} place"), F.col("features").alias(name))
    met = pairs.join(side(1, "good"), "good place").join(side(0, "bad"), "bad place")
    difference = F.zip_with("good", "bad", lambda g, b: F.when(F.col("label") == 1, g - b).otherwise(b - g))
    return met.select("label", array_to_vector(difference).alias("features"))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def fit_document_quality(spark: SparkSession, tables: str) -> QualityModel:
    """The quality model of a folder's ``documents`` and ``labels``."""
    return fit_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels").where(~held_out()))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, and 1 where it is good enough to keep."""
    scored = fit_document_quality(spark, tables).score(read_table(spark, tables, "documents").select("doc_id", "text"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"))
