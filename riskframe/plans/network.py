"""A feed-forward network for default probabilities, trained on all rows at every step.

Each step of L-BFGS needs the loss and its gradient over all training rows.
The rows are written once, their features in single precision. A step sends the
weights to the tasks, which multiply blocks of rows as matrices and add up one
gradient each; a shuffle adds up those of the tasks. Only weights and their
gradient, which do not grow with the rows, are held on the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.plans.matrix import binary_rows, write_table

#: Gradient entries that one shuffled row holds.
ENTRIES_PER_ROW = 32_768
Layers = list[tuple[np.ndarray, np.ndarray]]  # weights (inputs x outputs) and offsets

log = logging.getLogger("riskframe")


@dataclass(frozen=True)
class NetworkParams:
    hidden: tuple[int, ...] = (512, 256, 128)
    max_iter: int = 100
    block_size: int = 256  # rows multiplied at once; so few that what their layers put out stays in the cache
    seed: int = 42
    tolerance: float = 1e-6


def _layers(weights: np.ndarray, widths: Sequence[int]) -> Layers:
    """The layers whose numbers stand one after another in ``weights``."""
    layers, at = [], 0
    for inputs, outputs in zip(widths, widths[1:]):
        end = at + inputs * outputs
        layers.append((weights[at:end].reshape(inputs, outputs), weights[end:end + outputs]))
        at = end + outputs
    return layers


def _forward(rows: np.ndarray, layers: Layers) -> list[np.ndarray]:
    """The input and the output of every layer: sigmoid in the hidden ones, class probabilities in the last."""
    outputs = [rows]
    for weights, offsets in layers[:-1]:
        out = outputs[-1] @ weights
        out += offsets
        out *= 0.5  # the sigmoid of x is (1 + tanh(x / 2)) / 2, worked out in place
        np.tanh(out, out=out)
        out += 1
        out *= 0.5
        outputs.append(out)
    scores = outputs[-1] @ layers[-1][0] + layers[-1][1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return outputs + [scores / scores.sum(axis=1, keepdims=True)]


def loss_and_gradient(rows: np.ndarray, labels: np.ndarray, layers: Layers) -> tuple[float, np.ndarray]:
    """Cross-entropy summed over some rows, and its gradient in the order of the weights."""
    outputs = _forward(rows, layers)
    picked = outputs[-1][np.arange(len(rows)), labels]
    error = outputs[-1].copy()
    error[np.arange(len(rows)), labels] -= 1
    parts = []
    for i in range(len(layers) - 1, -1, -1):
        parts = [(outputs[i].T @ error).ravel(), error.sum(axis=0)] + parts
        if i:
            error = error @ layers[i][0].T
            error *= outputs[i]
            error *= 1 - outputs[i]
    return float(-np.log(np.maximum(picked, 1e-30), dtype=np.float64).sum()), np.concatenate(parts)


def minimise(value: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int, tolerance: float, memory: int = 10) -> np.ndarray:
    """L-BFGS with a line search for the weak Wolfe conditions (Nocedal and Wright, 2006, chapters 3 and 7)."""
    x, (f, g) = start, value(start)
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(max_iter):
        direction, factors = -g, []
        for s, y in reversed(pairs):
            factors.append(s @ direction / (s @ y))
            direction = direction - factors[-1] * y
        if pairs:
            s, y = pairs[-1]
            direction = direction * (s @ y / (y @ y))
        for (s, y), factor in zip(pairs, reversed(factors)):
            direction = direction + (factor - y @ direction / (s @ y)) * s
        slope, size = g @ direction, float(np.linalg.norm(g))
        if size <= tolerance * max(1.0, float(np.linalg.norm(x))):
            break
        low, high, length = 0.0, math.inf, 1.0 if pairs else 1 / size
        for _ in range(20):
            new = x + length * direction
            new_f, new_g = value(new)
            if not new_f <= f + 1e-4 * length * slope:
                high = length
            elif new_g @ direction < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if high < math.inf else 2 * low
        if not new_f < f:
            break
        if (new - x) @ (new_g - g) > 0:
            pairs = (pairs + [(new - x, new_g - g)])[-memory:]
        gained, x, f, g = f - new_f, new, new_f, new_g
        log.info("step %d: log loss %s", step + 1, f)
        if gained <= tolerance * max(abs(f), tolerance):
            break
    return x


@dataclass(frozen=True)
class Network:
    weights: np.ndarray
    widths: tuple[int, ...]

    def scores(self, rows: DataFrame, keep: Sequence[str], out: str = "score") -> DataFrame:
        """``keep`` columns and the probability of class 1 for rows with the vector ``features``."""
        weights, widths = self.weights.astype(np.float32), self.widths

        @F.pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series([], dtype=float)
            return pd.Series(_forward(np.stack(features.to_numpy()).astype(np.float32), _layers(weights, widths))[-1][:, 1].astype(float))

        return rows.select(*keep, score(vector_to_array("features", "float32")).alias(out))


def fit_network(train: DataFrame, n_features: int, params: NetworkParams = NetworkParams(), label: str = "label") -> Network:
    """Trains a network with the given hidden widths and a two-class output on all rows of ``train``."""
    widths = (n_features, *params.hidden, 2)

    @F.pandas_udf("binary")
    def packed(features: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(row, dtype=np.float32).tobytes() for row in features], dtype=object)

    spark = train.sparkSession
    rows = write_table(spark, train.select(F.col(label).cast("int").alias("label"), packed(vector_to_array("features", "float32")).alias("features"))
                       .repartition(spark.sparkContext.defaultParallelism), "network-rows")
    count = max(1, rows.count())

    def value(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = weights.astype(np.float32)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            layers, loss, gradient = _layers(sent, widths), 0.0, np.zeros(len(sent))
            for whole in batches:
                for at in range(0, whole.num_rows, params.block_size):
                    batch = whole.slice(at, params.block_size)
                    more, part = loss_and_gradient(binary_rows(batch.column(1), np.float32), batch.column(0).to_numpy(), layers)
                    loss += more
                    gradient += part
            sums = np.append(gradient, loss)
            parts = [sums[at:at + ENTRIES_PER_ROW].tobytes() for at in range(0, len(sums), ENTRIES_PER_ROW)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(parts, type=pa.binary())], names=["part", "sums"])

        def total(parts: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"part": parts["part"].iloc[:1], "sums": [np.sum([np.frombuffer(s) for s in parts["sums"]], axis=0).tobytes()]})

        found = rows.mapInArrow(add_up, "part int, sums binary").groupBy("part").applyInPandas(total, "part int, sums binary").collect()
        sums = np.frombuffer(b"".join(bytes(r["sums"]) for r in sorted(found, key=lambda r: r["part"]))) / count if found else np.zeros(len(sent) + 1)
        return float(sums[-1]), sums[:-1]

    random = np.random.default_rng(params.seed)
    start = []
    for inputs, outputs in zip(widths, widths[1:]):
        reach = 4 * math.sqrt(6 / (inputs + outputs))  # keeps the signal's spread from layer to layer under sigmoids
        start += [random.uniform(-reach, reach, inputs * outputs), np.zeros(outputs)]
    return Network(minimise(value, np.concatenate(start), params.max_iter, params.tolerance), widths)
