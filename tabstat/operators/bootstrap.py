"""Confidence intervals of least-squares coefficients from resampled rows.

A resample gives each row a Poisson weight of mean 1, drawn from a hash of the row
and the resample's number.  So all resamples share one pass over the data, each
needs only the sums of a fit, and neither the order nor the partitioning of the rows
matters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chances that a Poisson number of mean 1 is at most 0, 1, 2, …
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_ROWS = 2_000  # rows that are weighted at a time


def poisson_weights(rows: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """A weight for each row (by its 64-bit hash) and resample number; number 0 has weights of 1."""
    # The finalising steps of the SplitMix64 generator spread the bits of row and number.
    x = rows.astype(np.uint64)[:, None] + samples.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.where(samples == 0, 1.0, np.searchsorted(_POISSON, chance, side="right"))


def _sums(samples: int, centre: np.ndarray, scale: np.ndarray) -> Callable:
    """Per resample: weighted sums of all products of 1, the features and the label."""
    numbers = np.arange(samples + 1)
    width = len(centre) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(numbers), width * width))
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                values = (part.column("values").flatten().to_numpy().reshape(part.num_rows, -1) - centre) / scale
                values = np.hstack([np.ones((len(values), 1)), values])
                total += poisson_weights(part.column("row").to_numpy(), numbers).T @ (values[:, :, None] * values[:, None, :]).reshape(len(values), -1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = [np.frombuffer(s) for batch in batches for s in batch.column("sums").to_pylist()]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array([np.sum(found, axis=0).tobytes()], pa.binary())], ["sums"])


def bootstrap_coefficients(train: DataFrame, names: Sequence[str], samples: int = 1_000, level: float = 0.95) -> DataFrame:
    """``(term, estimate, std_error, ci_low, ci_high)``, the intercept last.

    ``train`` has ``features`` and ``label``; equal rows need another column to get
    weights of their own.  The estimate is that of the rows themselves; the others
    are the standard deviation and the outer percentiles of the refitted ones.  All
    are NULL if the rows don't determine every coefficient.
    """
    spark, k = train.sparkSession, len(names)
    schema = "term string, estimate double, std_error double, ci_low double, ci_high double"
    terms = [*names, "intercept"]
    arrays = train.withColumn("features", vector_to_array("features"))
    rows = arrays.select(F.xxhash64(*arrays.columns).alias("row"), F.concat("features", F.array("label")).alias("values"))
    stats = rows.select([F.avg(F.col("values")[i]).alias(f"m{i}") for i in range(k + 1)] + [F.stddev_pop(F.col("values")[i]).alias(f"s{i}") for i in range(k + 1)]).first()
    centre, scale = np.array([stats[f"m{i}"] or 0.0 for i in range(k + 1)]), np.array([stats[f"s{i}"] or 1.0 for i in range(k + 1)])

    # Each task sends one array of fixed size; a first round of adding leaves few for the driver.
    sums = rows.mapInArrow(_sums(samples, centre, scale), "sums binary").repartition(8).mapInArrow(_add, "sums binary")
    total = np.sum([np.frombuffer(bytes(r.sums)) for r in sums.collect()], axis=0).reshape(samples + 1, k + 2, k + 2)
    inside, outcome = total[:, : k + 1, : k + 1], total[:, : k + 1, k + 1]
    if np.linalg.matrix_rank(inside[0], hermitian=True, tol=1e-9 * max(1.0, inside[0, 0, 0])) <= k:
        return spark.createDataFrame([(t, None, None, None, None) for t in terms], schema)
    fits = np.einsum("sij,sj->si", np.linalg.pinv(inside, hermitian=True), outcome)
    slopes = fits[:, 1:] * scale[k] / scale[:k]
    found = np.hstack([slopes, (fits[:, :1] * scale[k] + centre[k] - slopes @ centre[:k, None])])
    tail = 50 * (1 - level)
    low, high = np.percentile(found[1:], [tail, 100 - tail], axis=0)
    error = found[1:].std(axis=0, ddof=1)
    return spark.createDataFrame([(t, *map(float, v)) for t, *v in zip(terms, found[0], error, low, high)], schema)
