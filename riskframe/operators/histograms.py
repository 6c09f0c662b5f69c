"""Mergeable histograms of many columns at once, with separate counts for each class of rows.

One pass over the rows fills a histogram for every column. A histogram is a
sorted list of points with counts by class. It is exact until it has more than
``bins`` points. Then neighbouring points are merged, but never so many that
they hold more than a ``1 / bins`` share of a class, apart from points that are
heavier by themselves. So a share of rows at or below a value is off by at most
``1 / bins`` for each time that histograms are merged, whatever the values look
like. AUC and the distance of two distributions follow from the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024
#: Values that a task holds before it turns them into histograms.
BUFFERED = 16_000_000
#: Tasks whose histograms are merged at once.
FAN_IN = 32
#: Columns that one call merges.
CHUNK = 8
Histogram = tuple[np.ndarray, np.ndarray]  # points in rising order; counts by class and point


def merge(parts: Sequence[Histogram], bins: int | None = None) -> Histogram:
    """One histogram of several, with equal points added up; coarser if it has more than ``bins`` points."""
    points, counts = np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts], axis=1)
    order = np.argsort(points, kind="stable")
    points, counts = points[order], counts[:, order]
    if not len(points):
        return points, counts
    first = np.flatnonzero(np.concatenate(([True], points[1:] != points[:-1])))
    points, counts = points[first], np.add.reduceat(counts, first, axis=1)
    if bins is None or len(points) <= bins:
        return points, counts
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    upto = np.cumsum(counts, axis=1)
    # a run of points shares the part of every class that it begins and ends in
    part = (upto * bins // totals).sum(axis=0) + ((upto - counts) * bins // totals).sum(axis=0)
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    last = np.append(first[1:], len(points)) - 1
    return points[last], np.add.reduceat(counts, first, axis=1)


def histogram(values: np.ndarray, classes: np.ndarray, n_classes: int, bins: int | None = BINS) -> Histogram:
    """The histogram of one column; NaN is left out."""
    known = ~np.isnan(values)
    counts = (classes[known] == np.arange(n_classes)[:, None]).astype(np.int64)
    return merge([(values[known], counts)], bins)


def area_under_curve(positives: np.ndarray, negatives: np.ndarray) -> float | None:
    """The chance that a positive has a higher value than a negative, ties counted as half; None if a class is absent."""
    pairs = int(positives.sum()) * int(negatives.sum())
    return float((positives * (np.cumsum(negatives) - negatives / 2)).sum() / pairs) if pairs else None


def largest_gap(one: np.ndarray, other: np.ndarray) -> float | None:
    """The largest difference between the shares of two classes at or below a point; None if a class is absent."""
    if not one.sum() or not other.sum():
        return None
    return float(np.abs(np.cumsum(one) / one.sum() - np.cumsum(other) / other.sum()).max())


def column_histograms(df: DataFrame, values: Column, row_class: Column, n_classes: int, finish: Callable[[np.ndarray, np.ndarray], tuple],
                      schema: str, group: Column | None = None, bins: int = BINS) -> DataFrame:
    """Results of ``finish(points, counts)`` for every position of an array column.

    ``values`` is an array of the same length in all rows (null entries are left
    out, and values are compared in single precision), ``row_class`` a number
    from 0 to ``n_classes - 1`` and ``group`` an optional small integer. Returns
    group, item (the position from 0) and the columns of ``schema``. A group
    without rows has no result. Tasks send one histogram for each group and
    item, so what is shuffled grows with the number of tasks and not of rows.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        done: dict[int, list[list[Histogram]]] = {}
        size = 0

        def flush() -> None:
            for key, rows in held.items():
                table, classes = np.concatenate([v for v, _ in rows]), np.concatenate([c for _, c in rows])
                items = done.setdefault(key, [[] for _ in range(table.shape[1])])
                for item, column in zip(items, table.T):
                    item.append(histogram(column, classes, n_classes, bins))
                    if len(item) == FAN_IN:
                        item[:] = [merge(item, bins)]
            held.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, classes = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            table = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for key in np.unique(keys):
                held.setdefault(int(key), []).append((table[keys == key], classes[keys == key]))
            size += table.size
            if size >= BUFFERED:
                flush()
                size = 0
        flush()
        task = TaskContext.get().partitionId()
        for key, items in done.items():
            merged = [merge(item, bins) for item in items]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(merged), task, dtype=np.int32)), pa.array(np.full(len(merged), key, dtype=np.int32)),
                pa.array(np.arange(len(merged), dtype=np.int32)),
                pa.array([p.tobytes() for p, _ in merged], type=pa.binary()), pa.array([c.tobytes() for _, c in merged], type=pa.binary())],
                names=["task", "group", "item", "points", "counts"])

    def merged_items(rows: pd.DataFrame, bins: int | None) -> Iterator[tuple[int, Histogram]]:
        for item, some in rows.groupby("item"):
            yield item, merge([(np.frombuffer(p, dtype=np.float32), np.frombuffer(c, dtype=np.int64).reshape(n_classes, -1))
                               for p, c in zip(some["points"], some["counts"])], bins)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        task, key = int(rows["task"].iloc[0]), int(rows["group"].iloc[0])
        return pd.DataFrame([(task, key, item, points.tobytes(), counts.tobytes()) for item, (points, counts) in merged_items(rows, bins)],
                            columns=["task", "group", "item", "points", "counts"])

    def result(rows: pd.DataFrame) -> pd.DataFrame:
        key = int(rows["group"].iloc[0])
        return pd.DataFrame([(key, item, *finish(*found)) for item, found in merged_items(rows, None)], columns=["group", "item", *names])

    names = [part.split()[0] for part in schema.split(",")]
    stored = "task int, group int, item int, points binary, counts binary"
    filled = df.select((F.lit(0) if group is None else group).cast("int"), row_class.cast("int"), values.cast("array<float>")).mapInArrow(fill, stored)
    # histograms of neighbouring tasks first, so that no call gets those of all tasks
    chunk = F.floor(F.col("item") / CHUNK)
    some = filled.groupBy("group", chunk.alias("chunk"), F.floor(F.col("task") / FAN_IN).alias("tasks")).applyInPandas(combine, stored)
    return some.groupBy("group", chunk.alias("chunk")).applyInPandas(result, f"group int, item int, {schema}")
