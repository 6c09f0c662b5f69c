"""Judging model features before any training: gaps, separation of defaulters, and drift."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.histograms import area_under_curve, column_histograms, largest_gap
from riskframe.plans.models import list_features

GOOD, DEFAULTED, UNLABELLED = range(3)


def feature_audit(matrix: DataFrame, label: str = "TARGET", exclude: tuple[str, ...] = ("SK_ID_CURR", "TARGET")) -> DataFrame:
    """One row for each feature of a matrix, map entries included.

    ``missing_train`` and ``missing_test`` are the shares of labelled and
    unlabelled rows without a value. ``auc`` is the chance that a defaulter has
    a higher value than a good applicant; below 0.5, high values are safe.
    ``drift`` is the largest difference, at any value, between the shares of
    labelled and unlabelled rows at or below it. Both leave missing values out
    and are null if one side has none; they come from histograms and are off by
    well under 0.01. All shares are exact. A label other than 0 counts as
    default. The matrix is read once for its feature names and once for all
    values.
    """
    space = list_features(matrix, exclude)
    row_class = F.when(F.col(label).isNull(), UNLABELLED).when(F.col(label) == 0, GOOD).otherwise(DEFAULTED)

    def judge(points: np.ndarray, counts: np.ndarray) -> tuple:
        good, defaulted, unlabelled = counts
        return (int(good.sum() + defaulted.sum()), int(unlabelled.sum()), area_under_curve(defaulted, good),
                largest_gap(good + defaulted, unlabelled))

    judged = column_histograms(matrix, space.values(), row_class, 3, judge, "train long, test long, auc double, drift double")
    labelled, rows = matrix.agg(F.count(label), F.count("*")).first()
    missing = lambda known, of: F.lit(1.0) - F.col(known) / of if of else F.lit(None).cast("double")
    return judged.select(F.get(F.lit(space.names), F.col("item")).alias("feature"), missing("train", labelled).alias("missing_train"),
                         missing("test", rows - labelled).alias("missing_test"), "auc", "drift")
