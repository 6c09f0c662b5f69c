"""The network's gradient is exact, and its training learns what no line through the inputs can separate."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from riskframe.plans import network as N
from riskframe.plans.matrix import binary_rows


def test_gradient_is_the_slope_of_the_loss():
    random, widths = np.random.default_rng(1), (3, 4, 2)
    weights, rows, labels = random.normal(size=26), random.normal(size=(5, 3)), np.array([0, 1, 1, 0, 1])
    loss = lambda w: N.loss_and_gradient(rows, labels, N._layers(w, widths))
    slopes = [(loss(weights + d)[0] - loss(weights - d)[0]) / 2e-5 for d in np.eye(26) * 1e-5]
    assert loss(weights)[1] == pytest.approx(np.array(slopes), abs=1e-6)


def test_minimum_of_a_curved_valley():
    def valley(x):
        return (1 - x[0]) ** 2 + 100 * (x[1] - x[0] ** 2) ** 2, np.array([-2 * (1 - x[0]) - 400 * x[0] * (x[1] - x[0] ** 2), 200 * (x[1] - x[0] ** 2)])
    assert N.minimise(valley, np.array([-1.2, 1.0]), 100, 1e-12) == pytest.approx(np.ones(2), abs=1e-4)


def test_network_learns_a_pattern_of_two_inputs(spark):
    sign = lambda i: F.when(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    rows = spark.range(400).select("id", sign(1).alias("a"), sign(2).alias("b")).select(
        "id", (F.col("a") != F.col("b")).cast("int").alias("label"), array_to_vector(F.array("a", "b")).alias("features"))
    scores = N.fit_network(rows, 2, N.NetworkParams(hidden=(8,), max_iter=40)).scores(rows, ["id", "label"]).collect()
    assert len(scores) == 400 and all(abs(r["score"] - r["label"]) < 0.2 for r in scores)


def test_packed_rows_are_read_where_they_lie():
    table = np.arange(12, dtype=np.float32).reshape(4, 3)
    column = pa.array([row.tobytes() for row in table], pa.binary()).slice(1, 2)
    rows = binary_rows(column, np.float32)
    assert rows.tolist() == table[1:3].tolist()
    assert np.shares_memory(rows, np.frombuffer(column.buffers()[2], np.uint8))
