"""Histograms and the feature audit against exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskframe.operators import histograms as H
from riskframe.plans.audit import feature_audit


def exact_auc(values, labels):
    """The AUC over all pairs, by sorting."""
    good, bad = np.sort(values[labels == 0]), values[labels == 1]
    if not len(good) or not len(bad):
        return None
    return float((np.searchsorted(good, bad, "left") + np.searchsorted(good, bad, "right")).sum() / 2 / len(good) / len(bad))


def exact_drift(one, other):
    if not len(one) or not len(other):
        return None
    at = np.unique(np.concatenate([one, other]))
    return float(np.abs(np.searchsorted(np.sort(one), at, "right") / len(one) - np.searchsorted(np.sort(other), at, "right") / len(other)).max())


@pytest.mark.parametrize("shape", ["even", "far from zero", "few values", "one heavy value"])
def test_merged_histograms_stay_close(shape):
    draw = np.random.default_rng(1)
    n = 60_000
    labels = (draw.random(n) < 0.03).astype(int)
    values = draw.normal(size=n) + 0.5 * labels
    if shape == "far from zero":
        values = 1e6 + values * 10
    if shape == "few values":
        values = np.round(values)
    if shape == "one heavy value":
        values[draw.random(n) < 0.6] = 0.25
    values = values.astype(np.float32)
    parts = [H.histogram(v, y, 2, 256) for v, y in zip(np.array_split(values, 40), np.array_split(labels, 40))]
    points, (good, bad) = H.merge([H.merge(parts[i:i + 8], 256) for i in range(0, 40, 8)], 256)
    assert len(points) <= 4 * 256 and good.sum() + bad.sum() == n
    assert H.area_under_curve(bad, good) == pytest.approx(exact_auc(values, labels), abs=0.004)
    assert H.largest_gap(bad, good) == pytest.approx(exact_drift(values[labels == 1], values[labels == 0]), abs=0.012)


def test_audit_without_test_rows_or_values(spark):
    matrix = spark.createDataFrame([(1, 1, 2.0, None), (2, 0, 1.0, None)], "SK_ID_CURR long, TARGET int, a double, b double")
    rows = {r["feature"]: tuple(r)[1:] for r in feature_audit(matrix).collect()}
    assert rows == {"a": (0.0, None, 1.0, None), "b": (1.0, None, None, None)}
    assert feature_audit(matrix.where(F.lit(False))).count() == 0
