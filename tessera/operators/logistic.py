"""The optimum of L2-penalised multinomial logistic regression in few passes over the rows.

Newton's method, with each step found by conjugate gradients. On image features
plain gradients need thousands of passes, as few rows decide the curvature: those
whose class is still in doubt. A bounded sample that prefers such rows is
solved on the driver to precondition each step. Losses, gradients and products
with the curvature always come from all rows, and so does the test for the end:
the penalty bounds how far the weights can be from the optimum by the gradient.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Rows that are multiplied at once.
BLOCK_ROWS = 512
#: Expected rows, at most, in the sample that preconditions a step.
SAMPLE_ROWS = 4096
#: How far the weights may be from the optimum, relative to the largest.
WEIGHT_TOL = 1e-4


def _to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            some = batch.slice(start, BLOCK_ROWS)
            values = some.column(0).flatten().to_numpy(zero_copy_only=False)
            labels = some.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary()), pa.array([labels.tobytes()], pa.binary())], ["x", "y"])


def _arrays(row) -> tuple[np.ndarray, np.ndarray]:
    labels = np.frombuffer(row["y"], np.int64)
    return np.frombuffer(row["x"], np.float64).reshape(len(labels), -1), labels


def _softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class probabilities of each row, and their logarithms."""
    scores = scores - scores.max(axis=1, keepdims=True)
    logs = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    return np.exp(logs), logs


def _spread(p: np.ndarray, change: np.ndarray) -> np.ndarray:
    """How the probabilities move when the scores change."""
    return p * (change - (p * change).sum(axis=1, keepdims=True))


def _conjugate_gradients(product: Callable, target: np.ndarray, tol: float, most: int, precondition: Callable = lambda r: r) -> np.ndarray:
    """Solve ``product(x) = target``; the preconditioner may differ a little from call to call."""
    x, rest = np.zeros_like(target), target
    ready = precondition(rest)
    way, size = ready, (rest * ready).sum()
    for _ in range(most):
        image = product(way)
        length = size / (way * image).sum()
        x = x + length * way
        before, rest = rest, rest - length * image
        if np.linalg.norm(rest) <= tol * np.linalg.norm(target):
            break
        ready = precondition(rest)
        way = ready + ((rest - before) * ready).sum() / size * way
        size = (rest * ready).sum()
    return x


class _Problem:
    """Sums over all rows. Weights have a row per class and the intercept last, for features less their means."""

    def __init__(self, blocks: RDD, n_classes: int):
        self.blocks, self.n_classes = blocks, n_classes
        self.n_rows, total = blocks.map(lambda b: (len(b[1]), b[0].sum(axis=0))).reduce(lambda a, b: (a[0] + b[0], a[1] + b[1]))
        self.means = total / self.n_rows

    def raw(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients and intercepts for the features as they are."""
        return weights[:, :-1], weights[:, -1] - weights[:, :-1] @ self.means

    def _sum(self, one: Callable) -> list:
        def part(blocks):
            total = None
            for x, y in blocks:
                found = one(x, y)
                total = found if total is None else [a + b for a, b in zip(total, found)]
            return [] if total is None else [total]

        return self.blocks.mapPartitions(part).reduce(lambda a, b: [x + y for x, y in zip(a, b)])

    def _centred(self, by_feature: np.ndarray, by_class: np.ndarray) -> np.ndarray:
        return np.hstack([by_feature - np.outer(by_class, self.means), by_class[:, None]])

    def gradient(self, weights: np.ndarray) -> tuple[float, float, np.ndarray]:
        """The loss, the sum of the rows' doubt about their class, and the loss's gradient."""
        w, b = self.raw(weights)

        def one(x, y):
            p, logs = _softmax(x @ w.T + b)
            rows = np.arange(len(y))
            loss, doubt = -logs[rows, y].sum(), (p * (1 - p)).sum()
            p[rows, y] -= 1
            return [loss, doubt, p.T @ x, p.sum(axis=0)]

        loss, doubt, by_feature, by_class = self._sum(one)
        return loss, doubt, self._centred(by_feature, by_class)

    def curvature(self, weights: np.ndarray, way: np.ndarray) -> np.ndarray:
        """How the gradient changes along ``way``."""
        (w, b), (v, c), k = self.raw(weights), self.raw(way), self.n_classes
        both = np.vstack([w, v])

        def one(x, y):
            scores = x @ both.T
            moved = _spread(_softmax(scores[:, :k] + b)[0], scores[:, k:] + c)
            return [moved.T @ x, moved.sum(axis=0)]

        return self._centred(*self._sum(one))

    def sampled_curvature(self, weights: np.ndarray, doubt: float) -> Callable:
        """An estimate of :meth:`curvature` from rows drawn in proportion to their doubt."""
        (w, b), rate = self.raw(weights), SAMPLE_ROWS / max(doubt, 1e-300)

        def draw(part, blocks):
            random = np.random.default_rng(part)
            for x, _ in blocks:
                p = _softmax(x @ w.T + b)[0]
                chance = np.minimum(1, rate * (p * (1 - p)).sum(axis=1))
                taken = random.random(len(x)) < chance
                if taken.any():
                    yield x[taken].astype(np.float32), p[taken].astype(np.float32), (1 / chance[taken]).astype(np.float32)

        found = self.blocks.mapPartitionsWithIndex(draw).collect()
        if not found:
            return np.zeros_like
        x, p, times = (np.concatenate(column) for column in zip(*found))
        x = np.hstack([x - self.means.astype(np.float32), np.ones((len(x), 1), np.float32)])
        return lambda way: (_spread(p, x @ way.T) * times[:, None]).T @ x


def _newton_step(problem: _Problem, weights: np.ndarray, gradient: np.ndarray, doubt: float, penalty: np.ndarray) -> np.ndarray:
    estimate = problem.sampled_curvature(weights, doubt)
    # equal changes of all intercepts change nothing, so they need a trace of penalty here
    held = (penalty + 1e-6 * penalty.max()).astype(np.float32)

    def precondition(rest):
        scale = np.linalg.norm(rest)
        if scale == 0:
            return rest
        return scale * _conjugate_gradients(lambda way: estimate(way) + held * way, (rest / scale).astype(np.float32), 0.03, 300).astype(np.float64)

    return _conjugate_gradients(lambda way: problem.curvature(weights, way) + penalty * way, -gradient, 0.1, 20, precondition)


def solve(rows: DataFrame, label: str, n_classes: int, penalty: float, max_steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (a row per class) and intercepts that minimise the summed loss plus penalty / 2 * squared coefficients.

    ``rows`` holds vectors ``features`` and the class index ``label``. The penalty
    starts high and falls to its value, so that each solution starts near the next.
    """
    arrays = rows.select(vector_to_array("features").alias("x"), F.col(label).cast("long").alias("y"))
    blocks = arrays.mapInArrow(_to_blocks, "x binary, y binary").rdd.map(_arrays).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        problem = _Problem(blocks, n_classes)
        weights, steps = np.zeros((n_classes, len(problem.means) + 1)), 0
        loss, doubt, slope = problem.gradient(weights)
        for power in range(max(0, math.ceil(math.log10(problem.n_rows / penalty))), -1, -1):
            held = np.full(weights.shape[1], penalty * 10.0 ** power)
            held[-1] = 0
            start = np.linalg.norm(slope + held * weights)
            while True:
                gradient = slope + held * weights
                left = np.linalg.norm(gradient)
                if left <= (0.1 * start if power else WEIGHT_TOL * penalty * np.abs(weights[:, :-1]).max()) or left == 0:
                    break
                if steps == max_steps:
                    raise RuntimeError(f"logistic regression did not converge in {max_steps} steps")
                steps += 1
                step = _newton_step(problem, weights, gradient, doubt, held)
                value, fall, length = loss + (held * weights ** 2).sum() / 2, (gradient * step).sum(), 1.0
                while True:
                    tried = weights + length * step
                    loss, doubt, slope = problem.gradient(tried)
                    if loss + (held * tried ** 2).sum() / 2 <= value + 1e-4 * length * fall + 1e-9 * abs(value):
                        break
                    length /= 2
                    if length < 1e-9:
                        raise RuntimeError("logistic regression did not converge: no step lowers the loss")
                weights = tried
        return problem.raw(weights)
    finally:
        blocks.unpersist()
