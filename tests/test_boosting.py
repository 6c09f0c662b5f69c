"""Boosting in blocks: curves equal exact AUCs, and stopping early changes nothing but the length."""

import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from riskframe.plans import boosting as B
from riskframe.plans.matrix import write_table


@pytest.fixture(scope="module")
def rows(spark):
    """Two features, of which one tells something about the label."""
    noise = lambda i: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 1000
    data = spark.range(600).select(F.col("id").alias("SK_ID_CURR"), (F.col("id") % 3 + 1).cast("int").alias("fold"), noise(1).alias("a"), noise(2).alias("b"))
    label = (F.col("a") + F.pmod(F.xxhash64("SK_ID_CURR", F.lit(3)), F.lit(1000)) / 1000 > 1.1).cast("int")
    return write_table(spark, data.select("SK_ID_CURR", "fold", label.alias("label"), array_to_vector(F.array("a", "b")).alias("features")), "test-rows")


def test_rounds_are_read_until_patience_ends():
    assert B.best_so_far([0.6, 0.7, 0.69, 0.68, 0.9], 2) == (2, 0.7, 4, True)
    assert B.best_so_far([0.6, 0.6, None, 0.7], 3) == (4, 0.7, 4, False)
    assert B.best_so_far([None, None], 2) == (0, None, 2, True)
    assert B.best_so_far([], 2) == (0, None, 0, False)


def test_borders_keep_few_values_apart_and_divide_many():
    assert B.bin_borders(np.array([3.0, 1.0, 1.0, np.nan]), 32).tolist() == [2.0]
    assert B.bin_borders(np.full(4, 7.0), 32).tolist() == []
    borders = B.bin_borders(np.arange(1000.0), 4)
    assert np.bincount(np.searchsorted(borders, np.arange(1000.0))).tolist() == pytest.approx([250] * 4, abs=2)


def test_packed_features_give_the_sums_of_each():
    random, widths, places = np.random.default_rng(1), [3, 32, 2, 1, 5, 17], 3
    columns = np.stack([random.integers(0, w, 500) for w in widths]).astype(np.uint8)
    place, residual = random.integers(0, places + 1, 500), random.integers(-2 ** 21, 2 ** 21, 500).astype(float)
    groups = B.pack_features(widths, 100)
    assert sorted(f for g in groups for f in g) == list(range(6)) and len(groups) < 6
    counts, sums = B._node_sums(B._packed(columns, groups, widths), groups, widths, 32, 100, place, residual, places)
    for f, p, b in np.ndindex(6, places, 32):
        rows = (columns[f] == b) & (place == p)
        assert (counts[f, p, b], sums[f, p, b]) == (rows.sum(), residual[rows].sum())
