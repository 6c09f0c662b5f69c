"""Cross-validated boosting that grows in blocks of rounds and can stop or go on after each.

MLlib's boosted trees train all their rounds before a curve can be read, and a
fit of a single tree sorts every feature into bins again. Here the features are
sorted into bins once, one byte for each, and all fold models and searches read
that table. A pass over it finds the next level of one tree for every fold:
tasks add up, for each open node and bin, how far the fold's model is off, and
a shuffle by feature picks the best splits. After a block of rounds, the rows
are written with their margins, the sum of all trees so far. The next block
starts from that table, so a run can stop on its own curve, wait while other
settings are tried, or lose executors without losing rounds. Curves come from
score histograms: no row is shuffled, however many rounds and folds are read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.histograms import area_under_curve, column_histograms
from riskframe.plans.matrix import binary_rows, write_table
from riskframe.plans.models import KEY, BoostParams, child_weight_rows, probability

CURVES = "fold int, round int, auc double, train_auc double"
#: Rows whose values propose the borders of bins, as many as MLlib looks at. All rows are binned and trained on.
BORDER_ROWS = 10_000
#: Rows that make a file of their own worthwhile, up to one file for each core.
ROWS_PER_FILE = 8192
#: Rows that a task counts at once; see ``_node_sums``.
ROWS_AT_ONCE = 32_768
#: Sums that a task keeps for one column of packed features; see ``pack_features``.
PACKED_SUMS = 8192
#: Sums that one shuffled row holds.
SUMS_PER_ROW = 16_384
#: Residuals are rounded to multiples of this, so that their sums are exact and do not depend on the order of the rows.
STEP = 2.0 ** -19


# --------------------------------------------------------------------------- binned features

@dataclass(frozen=True)
class BinnedRows:
    """Training rows with one byte for each feature: key, ``label``, ``fold`` and ``bins``."""

    rows: DataFrame
    borders: list[np.ndarray]  # by feature, rising; bin b holds the values above b of them
    count: int
    positives: int


def bin_borders(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Borders halfway between neighbouring values: all of them, or those that cut the values into about equal parts."""
    points, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    last = np.arange(len(points) - 1)
    if len(points) > max_bins:
        upto = np.cumsum(counts)
        last = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, max_bins) / max_bins))
        last = last[last < len(points) - 1]
    return points[last] / 2 + points[last + 1] / 2


def bin_rows(rows: DataFrame, max_bins: int = 32) -> BinnedRows:
    """Sorts the features of all rows into at most ``max_bins`` (up to 256) bins and writes them.

    ``rows`` has the key, ``label`` (0 or 1), ``fold`` and the vector
    ``features``, as ``models.prepare`` writes them.
    """
    spark = rows.sparkSession
    count, positives = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    values = rows.select(KEY, F.col("label").cast("int").alias("label"), F.col("fold").cast("int").alias("fold"), vector_to_array("features").alias("values"))
    part = F.pmod(F.xxhash64(KEY), F.lit(1 << 30)) / float(1 << 30)

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = _matrix(batch.column(0), batch.num_rows)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(table.shape[1], dtype=np.int32)), pa.array([c.tobytes() for c in table.T], type=pa.binary())], names=["feature", "values"])

    def borders(found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(int(feature), bin_borders(np.frombuffer(b"".join(some), dtype=np.float64), max_bins)) for feature, some in found.groupby("feature")["values"]],
                            columns=["feature", "borders"])

    found = (values.where(part < BORDER_ROWS / max(count, 1)).select("values").mapInArrow(columns, "feature int, values binary")
             .groupBy(F.floor(F.col("feature") / 16)).applyInPandas(borders, "feature int, borders array<double>"))
    edges = [np.asarray(r["borders"], dtype=np.float64) for r in found.orderBy("feature").collect()]

    @F.pandas_udf("binary")
    def bins(some: pd.Series) -> pd.Series:
        if not len(some):
            return pd.Series([], dtype=object)
        table = np.stack(some.to_numpy())
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, np.ascontiguousarray(table.T))], axis=1).astype(np.uint8)
        return pd.Series([row.tobytes() for row in binned])

    files = max(1, min(spark.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_FILE)))
    binned = values.select(KEY, "label", "fold", bins("values").alias("bins")).repartition(files)
    return BinnedRows(write_table(spark, binned, "binned-features"), edges, count, positives)


def _matrix(arrays: pa.Array, rows: int) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _bytes(bins: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(bins), dtype=np.uint8).reshape(len(bins), -1)


def _columns(table: np.ndarray) -> np.ndarray:
    """The table turned on its side, a few rows at a time, so that what is read and written stays in the cache."""
    columns = np.empty(table.shape[::-1], dtype=table.dtype)
    for at in range(0, len(table), 256):
        columns[:, at:at + 256] = table[at:at + 256].T
    return columns


# --------------------------------------------------------------------------- trees

@dataclass
class Tree:
    """A regression tree over binned features; the children of node i are 2i + 1 and 2i + 2."""

    depth: int
    feature: np.ndarray = field(init=False)  # -1 in a leaf
    cut: np.ndarray = field(init=False)      # bins up to this one go left
    value: np.ndarray = field(init=False)
    open: list[int] = field(default_factory=lambda: [0])  # nodes that may still be split

    def __post_init__(self):
        size = 2 ** (self.depth + 1) - 1
        self.feature, self.cut, self.value = np.full(size, -1), np.zeros(size, dtype=np.int64), np.zeros(size)

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row has reached."""
        rows, node = np.arange(len(bins)), np.zeros(len(bins), dtype=np.int64)
        if self.feature[0] < 0:
            return node
        for _ in range(self.depth):
            feature = self.feature[node]
            node = np.where(feature < 0, node, 2 * node + 1 + (bins[rows, feature] > self.cut[node]))
        return node


def _drawn(rows: np.ndarray, share: float, seed: int) -> np.ndarray:
    """Whether each row, given by its hash, belongs to a tree's random share of the rows."""
    mixed = rows.astype(np.uint64) ^ np.random.default_rng(seed).integers(2 ** 63, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) * 2.0 ** -53 < share


def pack_features(widths: Sequence[int], most: int) -> list[list[int]]:
    """Groups of features whose numbers of bins multiply to at most ``most``, wide features first.

    The bins of a group are the digits of one number, so a row is counted once
    for the group and not once for each feature.
    """
    groups: list[list[int]] = []
    sizes: list[int] = []
    for feature in sorted(range(len(widths)), key=lambda f: -widths[f]):
        at = next((g for g, size in enumerate(sizes) if size * widths[feature] <= most), None)
        if at is None:
            groups.append([])
            sizes.append(1)
            at = -1
        groups[at].append(feature)
        sizes[at] *= widths[feature]
    return groups


def _packed(columns: np.ndarray, groups: list[list[int]], widths: Sequence[int]) -> list[np.ndarray]:
    """One column of numbers for each group of features."""
    packed = []
    for group in groups:
        number = columns[group[0]].astype(np.uint16)
        for feature in group[1:]:
            number *= np.uint16(widths[feature])
            number += columns[feature]
        packed.append(number)
    return packed


def _node_sums(packed: list[np.ndarray], groups: list[list[int]], widths: Sequence[int], bins: int, most: int,
               place: np.ndarray, residual: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the residuals by feature, place and bin, for up to ``ROWS_AT_ONCE`` rows.

    A residual is a whole number of at most 21 bits. Together with 2^38 for the
    row itself, one addition of doubles counts and sums without rounding. Rows
    at the place ``places`` are left out.
    """
    both, start, at = np.zeros((len(widths), places, bins)), place * most, np.empty_like(place)
    weights = residual + 2.0 ** 38
    for column, group in zip(packed, groups):
        left = np.bincount(np.add(start, column, out=at), weights, places * most)[:places * most].reshape(places, most)
        left = left[:, :math.prod(widths[f] for f in group)]
        for feature in group:  # the first digit's sums, then those of the digits after it
            left = left.reshape(places, widths[feature], -1)
            both[feature, :, :widths[feature]] = left.sum(axis=2)
            left = left.sum(axis=1)
    counts = np.rint(both * 2.0 ** -38)
    return counts, both - counts * 2.0 ** 38


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in blocks of ``ROWS_AT_ONCE``, of which only the last may be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            table = pa.Table.from_batches(held)
            yield table.slice(0, ROWS_AT_ONCE)
            held = table.slice(ROWS_AT_ONCE).to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def grow_level(rows: DataFrame, past: list[list[Tree]], trees: list[Tree], params: BoostParams | Sequence[BoostParams], seeds: list[int], bins: int, features: int,
               widths: Sequence[int] | None = None) -> None:
    """Splits the open nodes of one tree for each fold model, in one pass over the rows.

    With several parameter sets, the trees are those of the first set's fold
    models, then of the second's, and so on. ``past`` has each model's finished
    trees that ``margins`` lacks. ``widths`` are the numbers of bins by feature,
    ``bins`` the largest. A split has to lower the variance of its node's
    residuals, as in MLlib.
    """
    given = [params] if isinstance(params, BoostParams) else list(params)
    folds = len(trees) // len(given)
    settings = [p for p in given for _ in range(folds)]
    widths = list(widths or [bins] * features)
    places = [np.full(len(t.value), len(t.open)) for t in trees]
    for place, tree in zip(places, trees):
        place[tree.open] = np.arange(len(tree.open))
    chunks = [max(1, SUMS_PER_ROW // (bins * max(1, len(t.open)))) for t in trees]
    opened = [len(t.open) for t in trees]
    most = max(bins, PACKED_SUMS // max(opened))
    groups = pack_features(widths, most)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[np.ndarray]] = {}
        for block in _blocks(batches):
            label, fold, row = (block.column(i).to_numpy() for i in range(3))
            table, margins = binary_rows(block.column(3).combine_chunks(), np.uint8), _matrix(block.column(4).combine_chunks(), block.num_rows)
            packed = _packed(_columns(table), groups, widths)
            for i, tree in enumerate(trees):
                if not opened[i]:
                    continue
                place = places[i][tree.nodes(table)]
                used = (fold != i % folds + 1) & (place < opened[i])
                if settings[i].subsample < 1:
                    used &= _drawn(row, settings[i].subsample, seeds[i])
                margin = _margins(table, margins[:, i], past[i], settings[i].learning_rate)[-1]
                residual = np.rint(4 * (label - _probability(margin)) / STEP)
                sums = _node_sums(packed, groups, widths, bins, most, np.where(used, place, opened[i]), residual, opened[i])
                if i in found:
                    for total, some in zip(found[i], sums):
                        total += some
                else:
                    found[i] = list(sums)
        for i, (counts, sums) in found.items():
            for chunk, at in enumerate(range(0, features, chunks[i])):
                part = slice(at, at + chunks[i])
                yield pa.RecordBatch.from_pydict({"model": pa.array([i], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                                                  "counts": pa.array([counts[part].tobytes()], pa.binary()), "sums": pa.array([sums[part].tobytes()], pa.binary())})

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        i, first = int(rows["model"].iloc[0]), int(rows["chunk"].iloc[0])
        counts, sums = (np.sum([np.frombuffer(b) for b in rows[c]], axis=0).reshape(-1, opened[i], bins).transpose(1, 0, 2) for c in ("counts", "sums"))
        sums = sums * STEP
        n, total = counts[:, 0].sum(axis=1), sums[:, 0].sum(axis=1)
        left, left_sum = np.cumsum(counts, axis=2)[..., :-1], np.cumsum(sums, axis=2)[..., :-1]
        right, right_sum = n[:, None, None] - left, total[:, None, None] - left_sum
        gain = (left_sum ** 2 / np.maximum(left, 1) + right_sum ** 2 / np.maximum(right, 1) - (total ** 2 / np.maximum(n, 1))[:, None, None]) / np.maximum(n, 1)[:, None, None]
        at = first * chunks[i]
        allowed = np.stack([_offered(features, settings[i].colsample, seeds[i], node)[at:at + gain.shape[1]] for node in trees[i].open])
        least = max(1, settings[i].min_rows_per_leaf)
        gain = np.where((left >= least) & (right >= least) & allowed[:, :, None], gain, -1.0).reshape(opened[i], -1)
        pick, nodes = gain.argmax(axis=1), np.arange(opened[i])
        value = lambda table: table.reshape(opened[i], -1)[nodes, pick]
        return pd.DataFrame({"model": i, "node": trees[i].open, "gain": gain[nodes, pick], "feature": at + pick // (bins - 1), "cut": pick % (bins - 1),
                             "n": n, "total": total, "n_left": value(left), "total_left": value(left_sum)})

    sums = rows.select("label", "fold", F.xxhash64(KEY), "bins", "margins").mapInArrow(tally, "model int, chunk int, counts binary, sums binary")
    splits = sums.groupBy("model", "chunk").applyInPandas(best, "model int, node int, gain double, feature int, cut int, n double, total double, n_left double, total_left double")
    chosen: dict[tuple[int, int], tuple] = {}
    for s in splits.collect():  # one row for each open node and chunk of features
        at = (s["model"], s["node"])
        if at not in chosen or (-s["gain"], s["feature"]) < (-chosen[at]["gain"], chosen[at]["feature"]):
            chosen[at] = s
    for tree in trees:
        tree.open = []
    for (i, node), s in sorted(chosen.items()):
        tree = trees[i]
        if node == 0:
            tree.value[0] = s["total"] / s["n"] if s["n"] else 0.0
        if s["gain"] > 1e-12 and s["gain"] >= settings[i].min_info_gain:
            tree.feature[node], tree.cut[node] = s["feature"], s["cut"]
            for child, n, total in ((2 * node + 1, s["n_left"], s["total_left"]), (2 * node + 2, s["n"] - s["n_left"], s["total"] - s["total_left"])):
                tree.value[child] = total / n
                if 2 * child + 2 < len(tree.value) and n >= 2 * settings[i].min_rows_per_leaf:
                    tree.open.append(child)


def _offered(features: int, share: float, seed: int, node: int) -> np.ndarray:
    """The features among which a node may choose."""
    offered = np.ones(features, dtype=bool)
    if share < 1:
        offered[np.random.default_rng([seed, node]).permutation(features)[max(1, math.ceil(share * features)):]] = False
    return offered


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-2 * np.clip(margin, -300, 300)))


def _margins(bins: np.ndarray, start: np.ndarray, trees: list[Tree], rate: float) -> list[np.ndarray]:
    """The margins before and after each of some trees."""
    margins = [start]
    for tree in trees:
        margins.append(margins[-1] + rate * tree.value[tree.nodes(bins)])
    return margins


@dataclass(frozen=True)
class BoostedTrees:
    """A finished model, which scores rows by the values of their features. ``cut`` of its trees holds values, not bins."""

    start: float
    rate: float
    trees: list[Tree]

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes one row for each tree."""
        rows = [(self.start, self.rate, i, t.depth, t.feature.tolist(), t.cut.tolist(), t.value.tolist()) for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, "start double, rate double, tree int, depth int, feature array<int>, cut array<double>, value array<double>") \
            .write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        rows, trees = spark.read.parquet(path).orderBy("tree").collect(), []
        for row in rows:
            tree = Tree(row["depth"])
            tree.feature, tree.cut, tree.value = np.array(row["feature"]), np.array(row["cut"]), np.array(row["value"])
            trees.append(tree)
        return cls(rows[0]["start"], rows[0]["rate"], trees)

    def scores(self, rows: DataFrame, keep: Sequence[str], out: str = "score") -> DataFrame:
        """``keep`` columns and the default probability of rows with the vector ``features``."""
        start, rate, trees = self.start, self.rate, self.trees

        @F.pandas_udf("double")
        def margin(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series([], dtype=float)
            return pd.Series(_margins(np.stack(features.to_numpy()), np.full(len(features), start), trees, rate)[-1])

        return rows.select(*keep, margin(vector_to_array("features")).alias("__margin")).select(*keep, probability(F.col("__margin")).alias(out))


class FoldBoosting:
    """The fold models of one parameter set, or of several that are trained in the same passes.

    ``rows`` comes from ``bin_rows``, or is what that takes; it is read, never
    changed, and any number of runs can share it. Folds are 1 to ``folds``.
    ``curves`` lists (fold, round, auc, train_auc) of all rounds so far: the
    AUC of each fold's model on its held-out fold and on the rows it was fitted
    on, null if a class is absent. With several sets, ``params`` and ``curves``
    are those of the first, ``settings`` and ``all_curves`` those of each.
    """

    def __init__(self, rows: BinnedRows | DataFrame, params: BoostParams | Sequence[BoostParams], folds: int = 5):
        given = [params] if isinstance(params, BoostParams) else list(params)
        data = rows if isinstance(rows, BinnedRows) else bin_rows(rows, given[0].max_bins)
        rate = min(max(data.positives / data.count if data.count else 0.5, 1e-6), 1 - 1e-6)
        self.settings = [child_weight_rows(p, data.count, data.positives) for p in given]
        self.params, self.models = self.settings[0], len(given) * folds
        self.folds, self.borders = folds, data.borders
        self.start = 0.5 * math.log(rate / (1 - rate))
        self.rows = data.rows.withColumn("margins", F.array_repeat(F.lit(self.start), self.models))
        self.trees: list[list[Tree]] = [[] for _ in range(self.models)]
        self.all_curves: list[list[tuple]] = [[] for _ in given]
        self.curves = self.all_curves[0]
        self.rounds, self.blocks = 0, []

    def grow(self, rounds: int) -> None:
        """Adds rounds to all fold models and reads their curves."""
        widths = [len(b) + 1 for b in self.borders]
        past: list[list[Tree]] = [[] for _ in range(self.models)]
        for number in range(self.rounds + 1, self.rounds + rounds + 1):
            trees = [Tree(p.depth()) for p in self.settings for _ in range(self.folds)]
            seeds = [p.seed + 1000 * number + i for p in self.settings for i in range(1, self.folds + 1)]
            while any(tree.open for tree in trees):
                grow_level(self.rows, past, trees, self.settings, seeds, max([2, *widths]), len(widths), widths)
            for grown, tree in zip(past, trees):
                grown.append(tree)
        rates = [p.learning_rate for p in self.settings for _ in range(self.folds)]

        @F.pandas_udf("array<double>")
        def reached(bins: pd.Series, margins: pd.Series) -> pd.Series:
            if not len(bins):
                return pd.Series([], dtype=object)
            table, start = _bytes(list(bins)), np.stack(margins.to_numpy())
            by_round = np.stack([_margins(table, start[:, i], trees, rates[i])[1:] for i, trees in enumerate(past)], axis=1)
            return pd.Series(list(by_round.reshape(-1, len(table)).T))

        grown = self.rows.withColumn("past", reached("bins", "margins")).withColumn("margins", F.slice("past", -self.models, self.models))
        written = write_table(self.rows.sparkSession, grown, "boosting-block")
        self._read_curves(written, rounds)
        self.blocks.append((self.rounds, written))
        self.trees = [before + trees for before, trees in zip(self.trees, past)]
        self.rows, self.rounds = written.drop("past"), self.rounds + rounds

    def _read_curves(self, rows: DataFrame, rounds: int) -> None:
        """Adds the AUCs of a block to the curves, from one histogram for each round, fold model and side."""
        model = lambda place: place % self.models % self.folds + 1
        held_out = F.transform("past", lambda margin, place: F.when(model(place) == F.col("fold"), margin))
        fitted_on = F.transform("past", lambda margin, place: F.when(model(place) != F.col("fold"), margin))
        found = column_histograms(rows, F.concat(held_out, fitted_on), F.col("label"), 2,
                                  lambda points, counts: (area_under_curve(counts[1], counts[0]),), "auc double").collect()  # models x rounds x 2 rows
        auc = {r["item"]: r["auc"] for r in found}
        size = rounds * self.models
        for i in range(size):
            self.all_curves[i % self.models // self.folds].append((i % self.folds + 1, self.rounds + i // self.models + 1, auc.get(i), auc.get(size + i)))

    def mean_curve(self, setting: int = 0) -> list[float | None]:
        """The mean held-out AUC of each round over the folds that have one, under one of the parameter sets."""
        values = [[] for _ in range(self.rounds)]
        for _, number, auc, _ in self.all_curves[setting]:
            if auc is not None:
                values[number - 1].append(auc)
        return [float(np.mean(v)) if v else None for v in values]

    def model(self, fold: int) -> BoostedTrees:
        """The first parameter set's model that did not see ``fold``, with all rounds so far."""
        trees = []
        for grown in self.trees[fold - 1]:
            tree = Tree(grown.depth)
            tree.feature, tree.value = grown.feature, grown.value
            tree.cut = np.array([self.borders[f][c] if f >= 0 else 0.0 for f, c in zip(grown.feature, grown.cut)])
            trees.append(tree)
        return BoostedTrees(self.start, self.params.learning_rate, trees)

    def held_out_scores(self, number: int) -> DataFrame:
        """Key, fold, label and score: the default probability after ``number`` rounds from the model that did not see the row."""
        before, rows = next(block for block in reversed(self.blocks) if block[0] < number)
        margin = F.get("past", (F.lit(number - before - 1) * self.models + F.col("fold") - 1).cast("int"))
        return rows.select(KEY, "fold", F.col("label").cast("int").alias("label"), probability(margin).alias("score"))


def best_so_far(curve: list[float | None], patience: int) -> tuple[int, float | None, int, bool]:
    """The best round, its value, the last round that is read, and whether reading ended there for want of a gain."""
    best, value = 0, None
    for number, auc in enumerate(curve, start=1):
        if auc is not None and (value is None or auc > value):
            best, value = number, auc
        elif number - best >= patience:
            return best, value, number, True
    return best, value, len(curve), False


def train_until_stopped(run: FoldBoosting, patience: int, block: int = 5, on_block: Callable[[FoldBoosting], None] | None = None) -> tuple[int, float | None, int]:
    """Grows all folds until ``patience`` rounds bring no gain of the mean curve, or to the parameter set's last round.

    Returns the best round, its mean AUC and the last round read; at most
    ``block - 1`` rounds are trained beyond that. The best round is the one that
    training without stopping would show up to there.
    """
    while True:
        best, value, last, stopped = best_so_far(run.mean_curve(), patience)
        if stopped or run.rounds >= run.params.rounds:
            return best, value, last
        run.grow(min(block, run.params.rounds - run.rounds))
        if on_block:
            on_block(run)


def curves_table(run: FoldBoosting, last: int) -> DataFrame:
    """The curves up to a round as a table: fold, round, auc and train_auc."""
    return run.rows.sparkSession.createDataFrame([c for c in run.curves if c[1] <= last], CURVES)
