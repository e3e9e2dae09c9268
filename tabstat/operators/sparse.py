"""Sparse (L1) logistic regressions for many penalties and folds at once.

Choosing a penalty by cross-validation takes dozens of fits.  They share their
passes over the data here: a pass gives each fit the gradient and curvature of its
loss, a few hundred numbers squared, and the driver then takes a Newton step under
the penalty by coordinate descent.  About ten passes serve all fits together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 200


@dataclass
class SparseFit:
    """``left_out`` is the fold that the fit didn't see, -1 if it saw all.
    ``other_loss`` sums the log loss of that fold's rows."""

    penalty: float
    left_out: int
    intercept: float
    slopes: np.ndarray
    other_loss: float


def _sums(fits: list[tuple[int, np.ndarray]], centre: np.ndarray, scale: np.ndarray) -> Callable:
    """Per fit: loss of the rows it sees and of its other fold, gradient and curvature, as one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(centre) + 1
        sums = np.zeros((len(fits), 2 + width + width * width))
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            x = np.hstack([np.ones((len(x), 1)), (x - centre) / scale])
            y, fold = batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            for total, (left_out, weights) in zip(sums, fits):
                margin = x @ weights
                loss = np.logaddexp(0, margin) - y * margin
                seen = fold != left_out
                total[0] += loss[seen].sum()
                total[1] += loss[~seen].sum()
                part, p = x[seen], 0.5 * (1 + np.tanh(margin[seen] / 2))
                total[2 : 2 + width] += part.T @ (p - y[seen])
                total[2 + width :] += (part.T @ (part * (p * (1 - p))[:, None])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(fits)), pa.int32()), pa.array([s.tobytes() for s in sums], pa.binary())], ["fit", "sums"])

    return run


def add_sums(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One fit's sums over all tasks."""
    total = sum(np.frombuffer(s) for batch in batches for s in batch.column("sums").to_pylist())
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["fit", "sums"])


def _step(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The minimum of the loss's quadratic approximation plus the penalty; infinite penalties give 0.

    A few rounds of coordinate descent tell which weights are not zero, and their
    signs.  With these fixed the minimum is the solution of linear equations; it is
    the right one if it keeps the signs and no other weight gains by moving.
    """
    free = np.flatnonzero(np.isfinite(penalty))
    found, slope = weights.copy(), gradient.copy()  # slope: of the approximation, at found
    diagonal = np.maximum(np.diag(curvature), 1e-12)
    for _ in range(1_000):
        for j in [*free, *list(np.flatnonzero(found)) * 10]:
            want = found[j] - slope[j] / diagonal[j]
            new = math.copysign(max(abs(want) - penalty[j] / diagonal[j], 0.0), want)
            if new != found[j]:
                slope += curvature[j] * (new - found[j])
                found[j] = new
        active = np.flatnonzero(found)
        signs = np.sign(found[active])
        try:
            exact = np.linalg.solve(curvature[np.ix_(active, active)], (curvature @ weights - gradient)[active] - penalty[active] * signs)
        except np.linalg.LinAlgError:
            continue
        solved = np.zeros(len(weights))
        solved[active] = exact
        rest = np.delete(free, np.searchsorted(free, active))
        outside = np.abs(gradient + curvature @ (solved - weights))[rest] - penalty[rest]
        if (exact * signs >= 0)[penalty[active] > 0].all() and (outside < 1e-10).all():
            return solved
    return found


def sparse_logistic_fits(examples: DataFrame, penalties: Sequence[float], folds: int = 5) -> list[SparseFit] | None:
    """Fit each penalty to all rows, and to all but each fold.

    ``examples`` has ``features``, a 0/1 ``label`` and ``fold``.  A fit minimises the
    mean log loss plus penalty times the sum of |slope| times the feature's sample
    standard deviation over its rows; the intercept is free, and a feature that is
    constant there has slope 0.  Returns None if a fit would lack one of the labels.
    For up to about a thousand features.
    """
    moments = examples.groupBy("fold").agg(
        Summarizer.metrics("count", "mean", "variance").summary(F.col("features")).alias("m"), F.sum("label").alias("ones")
    )
    parts = {r.fold: (r.m["count"], r.ones, r.m["mean"].toArray(), r.m["variance"].toArray()) for r in moments.collect()}

    def seen(left_out: int) -> tuple[int, float, np.ndarray, np.ndarray]:
        rows = [p for fold, p in parts.items() if fold != left_out]
        n, ones = sum(p[0] for p in rows), sum(p[1] for p in rows)
        mean = sum(p[0] * p[2] for p in rows) / max(n, 1)
        squares = sum((p[0] - 1) * p[3] + p[0] * (p[2] - mean) ** 2 for p in rows)
        return n, ones, mean, np.sqrt(squares / max(n - 1, 1))

    sets = {f: seen(f) for f in [-1, *range(folds)]}
    if any(not 0 < ones < n for n, ones, _, _ in sets.values()):
        return None
    centre, scale = sets[-1][2], np.where(sets[-1][3] > 0, sets[-1][3], 1.0)
    keys = [(penalty, f) for penalty in penalties for f in sets]
    # Of features that hardly vary only rounding is left, so they count as constant.
    deviation = {f: np.where(s[3] > 1e-12 * np.maximum(scale, np.abs(centre)), s[3] / scale, 0.0) for f, s in sets.items()}
    cost = [np.concatenate([[0.0], np.where(deviation[f] > 0, penalty * deviation[f], np.inf)]) for penalty, f in keys]
    count = np.array([sets[f][0] for _, f in keys])
    weights = [np.concatenate([[np.log(sets[f][1] / (sets[f][0] - sets[f][1]))], np.zeros(len(centre))]) for _, f in keys]

    rows = examples.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"), F.col("fold").cast("int").alias("fold")).persist()
    try:
        best = [(np.inf, w) for w in weights]  # lowest objective so far, and its weights
        done = np.zeros(len(keys), bool)
        other = np.zeros(len(keys))
        for _ in range(PASSES):
            open_fits = np.flatnonzero(~done)
            sums = rows.mapInArrow(_sums([(keys[i][1], weights[i]) for i in open_fits], centre, scale), "fit int, sums binary")
            for r in sums.groupBy("fit").applyInArrow(add_sums, "fit int, sums binary").collect():
                i, total, width = open_fits[r.fit], np.frombuffer(bytes(r.sums)), len(centre) + 1
                active = weights[i] != 0
                objective = total[0] / count[i] + (cost[i][active] * np.abs(weights[i][active])).sum()
                old, base = best[i]
                if objective > old + 1e-12 * max(1.0, abs(old)):
                    weights[i] = (base + weights[i]) / 2  # the step was too long
                    continue
                gradient, curvature = total[2 : 2 + width] / count[i], total[2 + width :].reshape(width, width) / count[i]
                target = _step(weights[i], gradient, curvature, cost[i])
                other[i] = total[1]
                done[i] = np.abs(target - weights[i]).max() < 1e-7
                best[i] = objective, weights[i]
                if not done[i]:
                    weights[i] = target
            if done.all():
                break
        else:
            raise RuntimeError(f"the fits have not converged after {PASSES} passes")
    finally:
        rows.unpersist()
    found = []
    for (penalty, f), w, loss in zip(keys, weights, other):
        slopes = w[1:] / scale
        found.append(SparseFit(penalty, f, float(w[0] - slopes @ centre), slopes, float(loss)))
    return found
