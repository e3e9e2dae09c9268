"""Logistic regressions on categories and measures, for many periods at once.

A model for each month, fitted on all that came before, reads most rows many times.
Here a row is stored once, with the periods whose fits see it, and a pass over the
rows serves all fits.  Combinations of categories are numbered and only they are
encoded, so that rows stay small.  About ten passes of reweighted least squares do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstat.operators.sparse import add_sums

PASSES = 16


@dataclass
class LogitFit:
    """``weights`` has the intercept, then one for each slot and each measure; None
    if the ``n`` rows lack one of the labels."""

    period: int
    n: int
    weights: np.ndarray | None


def _sums(fits: list[tuple[int, np.ndarray | None]], slots: np.ndarray, measures: Sequence[str]) -> Callable:
    """Per fit: rows, rows with label 1, and the two sides of the least-squares equations, as one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, m = len(slots), len(measures)
        counts = np.zeros((len(fits), 2))
        by_kind = np.zeros((len(fits), m + 2, kinds))  # sums of weight, weighted measures and response
        squares, products = np.zeros((len(fits), m, m)), np.zeros((len(fits), m))
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy()
            all_x, all_y, all_kinds = np.stack([column(c) for c in measures]), column("label"), column("kind")
            since, until = column("since"), column("until")
            for i, (period, weights) in enumerate(fits):
                seen = np.flatnonzero((since <= period) & (period < until))
                x, y, kind = all_x[:, seen], all_y[seen], all_kinds[seen]
                if weights is None:  # the first pass fits the log odds of 1/4 and 3/4
                    weight, response = np.ones(len(y)), np.log(3) * (2 * y - 1)
                else:
                    margin = (slots @ weights[:-m])[kind] + weights[-m:] @ x
                    p = np.clip(0.5 * (1 + np.tanh(margin / 2)), 1e-16, 1 - 1e-16)
                    weight = p * (1 - p)
                    response = weight * margin + y - p
                weighted = x * weight
                counts[i] += len(y), y.sum()
                for total, values in zip(by_kind[i], [weight, *weighted, response]):
                    total += np.bincount(kind, values, kinds)
                squares[i] += weighted @ x.T
                products[i] += x @ response
        across = by_kind[:, 1:-1] @ slots
        left = [np.block([[slots.T @ (slots * k[0][:, None]), a.T], [a, s]]) for k, a, s in zip(by_kind, across, squares)]
        right = np.hstack([by_kind[:, -1] @ slots, products])
        sums = [np.concatenate(parts) for parts in zip(counts, right, [part.ravel() for part in left])]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(fits)), pa.int32()), pa.array([s.tobytes() for s in sums], pa.binary())], ["fit", "sums"])

    return run


def _solve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Weights that solve the equations, the intercept first.

    Where several do, as when a category is never missing, these are the smallest in
    units of each feature's deviation.
    """
    mean, target = left[0, 1:] / left[0, 0], right[0] / left[0, 0]
    second = left[1:, 1:] / left[0, 0]
    spread = second - np.outer(mean, mean)
    # Of features that hardly vary only rounding is left, so they count as constant.
    varied = np.diag(spread) > 1e-11 * np.diag(second)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, np.diag(spread), 1.0)), 0.0)
    slopes = scale * (np.linalg.pinv(spread * np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (scale * (right[1:] / left[0, 0] - target * mean)))
    return np.concatenate([[target - slopes @ mean], slopes])


def fit_logits(examples: DataFrame, periods: Sequence[int], slots: np.ndarray, measures: Sequence[str]) -> list[LogitFit]:
    """Fit a model for each period to the rows with ``since`` <= period < ``until``.

    ``examples`` also has a 0/1 ``label``, the ``measures`` and ``kind``, a row number
    of ``slots``, the encoded combinations of categories.  It should be stored.  For up
    to about a thousand slots.

    Where a category has one label only, its weight has no bound and grows by about 1
    a pass; after the last pass what is left of it is below 1e-6 of a probability.
    """
    slots = np.hstack([np.ones((len(slots), 1)), slots])
    rows = examples.select("kind", *[F.col(c).cast("int") for c in ("since", "until")], *[F.col(c).cast("double") for c in ("label", *measures)])
    found = [LogitFit(period, 0, None) for period in periods]
    todo = list(found)
    for _ in range(PASSES):
        if not todo:
            break
        sums = rows.mapInArrow(_sums([(f.period, f.weights) for f in todo], slots, measures), "fit int, sums binary")
        still = []
        for r in sums.groupBy("fit").applyInArrow(add_sums, "fit int, sums binary").collect():
            fit, total, width = todo[r.fit], np.frombuffer(bytes(r.sums)), slots.shape[1] + len(measures)
            fit.n = int(total[0])
            if 0 < total[1] < total[0]:
                old, fit.weights = fit.weights, _solve(total[2 + width :].reshape(width, width), total[2 : 2 + width])
                if old is None or np.abs(fit.weights - old).max() >= 1e-8:
                    still.append(fit)
        todo = still
    return found


def probability(rows: DataFrame, period: str, fits: Sequence[LogitFit], slots: np.ndarray, measures: Sequence[str]) -> DataFrame:
    """Add the ``probability`` of label 1 by the model of each row's ``period``; NULL without one."""
    spark, m = rows.sparkSession, len(measures)
    names = [f"weight of {c}" for c in measures]
    weights = [(f.period, k, float(own), *f.weights[-m:].tolist()) for f in fits if f.weights is not None for k, own in enumerate(f.weights[0] + slots @ f.weights[1:-m])]
    table = spark.createDataFrame(weights, ", ".join(["`fit period` int, `fit kind` int, `own weight` double", *[f"`{n}` double" for n in names]]))
    margin: Column = sum((F.col(n) * F.col(c) for n, c in zip(names, measures)), F.col("own weight"))
    joined = rows.join(F.broadcast(table), (F.col(period) == F.col("fit period")) & (F.col("kind") == F.col("fit kind")), "left")
    return joined.select(*rows.columns, (1 / (1 + F.exp(-margin))).alias("probability"))
