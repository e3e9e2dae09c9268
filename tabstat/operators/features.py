"""Feature preparation: labelled vectors, category indexes, one-hot
encoding, assembly, categorical slot detection and a repeatable split.

These wrap ``pyspark.ml`` stages, which fit with distributed aggregates
(value counts, distinct values per slot) and transform row by row on the
executors.  Vectors can be flattened to ``array<double>`` with
:func:`as_array` for storage or comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.functions.columns import hash_fraction


def as_array(col: str):
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(col), "float64")


def labeled_by_name(
    df: DataFrame, features: Sequence[str], label: str, id_col: str | None = None, out: str = "features"
) -> DataFrame:
    """``(id, features, label)`` with the named columns packed into a vector."""
    vec = VectorAssembler(inputCols=list(features), outputCol=out).transform(df)
    keep = ([id_col] if id_col else []) + [out, F.col(label).cast("double").alias("label")]
    return vec.select(*keep)


def labeled_by_position(df: DataFrame, id_col: str | None = None, out: str = "features") -> DataFrame:
    """The last column is the label; all others (after the id) are features."""
    cols = [c for c in df.columns if c != id_col]
    return labeled_by_name(df, cols[:-1], cols[-1], id_col=id_col, out=out)


def string_indexer(cols: Sequence[str], handle_invalid: str = "error") -> StringIndexer:
    """Index each column's values by descending frequency, ties by value;
    outputs ``<c>_indexed``."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[f"{c}_indexed" for c in cols],
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def string_index(df: DataFrame, cols: Sequence[str], handle_invalid: str = "error") -> DataFrame:
    """Adds ``<c>_indexed`` (0.0 for the most frequent value)."""
    return string_indexer(cols, handle_invalid).fit(df).transform(df)


def one_hot_encoder(indexed_cols: Sequence[str]) -> OneHotEncoder:
    """k-1 wide one-hot vectors; the last category is all zeros."""
    return OneHotEncoder(
        inputCols=list(indexed_cols),
        outputCols=[f"{c}_encoded" for c in indexed_cols],
        dropLast=True,
        handleInvalid="error",
    )


def one_hot(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Index then one-hot encode; adds ``<c>_indexed`` and ``<c>_indexed_encoded``.

    A column with a single category has nothing to tell apart and gets an
    empty vector.
    """
    index = string_indexer(cols).fit(df)
    varied = _varied(cols, index)
    out = index.transform(df)
    if varied:
        out = one_hot_encoder([f"{c}_indexed" for c in varied]).fit(out).transform(out)
    empty = array_to_vector(F.array().cast("array<double>"))
    return out.withColumns({f"{c}_indexed_encoded": empty for c in cols if c not in varied})


def _varied(cols: Sequence[str], index: StringIndexerModel) -> list[str]:
    return [c for c, labels in zip(cols, index.labelsArray) if len(labels) > 1]


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Concatenate vector and numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_encoding(df: DataFrame, categorical: Sequence[str], continuous: Sequence[str]) -> PipelineModel:
    """Index, one-hot and assemble: encoded blocks first, then the numbers.

    A category column with k values in ``df`` has a block of k - 1 slots, none
    for a single value.
    """
    index = string_indexer(categorical).fit(df)
    indexed = [f"{c}_indexed" for c in _varied(categorical, index)]
    encoder = [one_hot_encoder(indexed)] if indexed else []
    parts = [f"{c}_encoded" for c in indexed] + list(continuous)
    return Pipeline(stages=[index, *encoder, VectorAssembler(inputCols=parts, outputCol="features")]).fit(df)


def fit_open_encoding(df: DataFrame, categorical: Sequence[str], continuous: Sequence[str], out: str = "features") -> PipelineModel:
    """Like :func:`fit_encoding`, but open to any category.

    Each value in ``df`` has a slot; missing and unseen ones have zeros in all.
    """
    index = string_indexer(categorical, "keep").fit(df)
    indexed = [f"{c}_indexed" for c, labels in zip(categorical, index.labelsArray) if labels]
    encoder = [one_hot_encoder(indexed)] if indexed else []
    parts = [f"{c}_encoded" for c in indexed] + list(continuous)
    return Pipeline(stages=[index, *encoder, VectorAssembler(inputCols=parts, outputCol=out)]).fit(df)


def number_kinds(df: DataFrame, categorical: Sequence[str]) -> tuple[DataFrame, np.ndarray]:
    """Replace the categories by ``kind``, the number of their combination.

    Also returns each combination's slots, as :func:`fit_open_encoding` has them, one
    row each.  The combinations travel to every task, so there should be few.
    """
    found = df.select(*categorical).distinct().collect()
    if not found:
        return df.withColumn("kind", F.lit(0)).drop(*categorical), np.zeros((0, 0))
    schema = T.StructType([T.StructField("kind", T.IntegerType()), *[df.schema[c] for c in categorical]])
    kinds = df.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(found)], schema).coalesce(1).withColumn("one", F.lit(1.0))
    encoded = fit_open_encoding(kinds, categorical, ["one"]).transform(kinds).select("kind", "features").collect()
    slots = np.array([r.features.toArray()[:-1] for r in sorted(encoded, key=lambda r: r.kind)])
    own = kinds.select("kind", *[F.col(c).alias(f"kind {c}") for c in categorical])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"kind {c}")) for c in categorical])
    return df.join(F.broadcast(own), same).drop(*categorical, *[f"kind {c}" for c in categorical]), slots


def encode_supervised(
    df: DataFrame, id_col: str, categorical: Sequence[str], continuous: Sequence[str], label: str
) -> tuple[PipelineModel, DataFrame]:
    """Fit the encoding on ``df``; return it and ``(id, features, label)``."""
    model = fit_encoding(df, categorical, continuous)
    out = model.transform(df).select(id_col, "features", F.col(label).cast("double").alias("label"))
    return model, out


def encode_unsupervised(
    df: DataFrame, id_col: str, categorical: Sequence[str], continuous: Sequence[str]
) -> tuple[PipelineModel, DataFrame]:
    """Like :func:`encode_supervised` without a label: ``(id, features)``."""
    model = fit_encoding(df, categorical, continuous)
    return model, model.transform(df).select(id_col, "features")


def vector_indexer(max_categories: int = 4, input_col: str = "features", output_col: str = "indexedFeatures") -> VectorIndexer:
    """Slots with at most ``max_categories`` distinct values become
    categorical (0.0 first, the rest ascending); other slots pass through."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories, handleInvalid="error")


def keyed_split(df: DataFrame, key: str, train_fraction: float = 0.6, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test parts by a hash of ``key``.

    The same key always lands in the same part, whatever the partitioning,
    row order or engine; the fraction is met approximately.
    """
    u = hash_fraction(F.col(key), seed)
    return df.where(u < train_fraction), df.where(u >= train_fraction)
