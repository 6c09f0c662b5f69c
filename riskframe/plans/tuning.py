"""Hyperparameter search over boosted-tree settings.

Candidates are rows of a DataFrame: grid points are decoded from their
position with integer arithmetic (no cross join, so any slice of a 10^16
point grid costs only its own rows), random draws come from a seeded hash of
(seed, parameter, row id) so they repeat on any cluster, and adaptive
proposals are scored over a candidate table with Column expressions. Only
the chosen candidate and the trial table, a few rows each, reach the driver.
Each trial is a cross-validated fit (see :mod:`riskframe.plans.models`).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.plans.boosting import FoldBoosting, best_so_far, train_until_stopped

PARAMS = ["num_leaves", "learning_rate", "subsample", "reg_alpha", "reg_lambda", "colsample_bytree",
          "min_split_gain", "min_child_weight", "min_data_in_leaf"]
INTEGER_PARAMS = {"num_leaves", "min_data_in_leaf"}
TRIAL_SCHEMA = ("trial int, num_leaves int, learning_rate double, subsample double, reg_alpha double, "
                "reg_lambda double, colsample_bytree double, min_split_gain double, min_child_weight double, "
                "min_data_in_leaf int, n_estimators int, score double")

log = logging.getLogger("riskframe")


# --------------------------------------------------------------------------- grid

@dataclass(frozen=True)
class Axis:
    """One grid axis of ``size`` values: ``lo + k (hi - lo) / (size - 1)``, or log-spaced."""

    name: str
    size: int
    lo: float
    hi: float
    log10: bool = False
    integer: bool = False

    def value(self, k: Column) -> Column:
        if self.size == 1:
            v = F.lit(self.lo)
        elif self.log10:
            a, b = math.log10(self.lo), math.log10(self.hi)
            v = F.pow(F.lit(10.0), F.lit(a) + k * F.lit(b - a) / F.lit(self.size - 1))
        else:
            v = F.lit(self.lo) + k * F.lit(self.hi - self.lo) / F.lit(self.size - 1)
        return v.cast("int") if self.integer else v.cast("double")


# Grid of the boosted-tree search, keys in order, the last varying fastest.
DEFAULT_GRID = [
    Axis("num_leaves", 130, 20, 149, integer=True),
    Axis("learning_rate", 1000, 0.005, 0.5, log10=True),
    Axis("subsample", 100, 0.5, 1.0),
    Axis("reg_alpha", 50, 0.0, 1.0),
    Axis("reg_lambda", 50, 0.0, 1.0),
    Axis("colsample_bytree", 30, 0.5, 1.0),
    Axis("min_split_gain", 20, 0.0, 0.2),
    Axis("min_child_weight", 20, 0.0, 50.0),
    Axis("min_data_in_leaf", 99, 5, 495, integer=True),
]


def grid_size(grid: list[Axis] = DEFAULT_GRID) -> int:
    return math.prod(a.size for a in grid)


def decode_grid(positions: DataFrame, position: str = "position", grid: list[Axis] = DEFAULT_GRID) -> DataFrame:
    """Add each axis value of the grid point at ``position`` (mixed-radix decoding)."""
    strides, s = [], 1
    for axis in reversed(grid):
        strides.append(s)
        s *= axis.size
    strides.reverse()
    p = f"CAST(`{position}` AS BIGINT)"
    cols = [axis.value(F.expr(f"pmod({p} div {stride}L, {axis.size}L)")).alias(axis.name)
            for axis, stride in zip(grid, strides)]
    return positions.select("*", *cols)


# --------------------------------------------------------------------------- random draws

def uniform(seed: int, name: str, key: Column) -> Column:
    """Reproducible U[0, 1) from a 64-bit hash of (seed, parameter name, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), key.cast("long"))
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


@dataclass(frozen=True)
class Prior:
    name: str
    kind: str          # uniform, quniform, loguniform
    lo: float
    hi: float

    def draw(self, u: Column) -> Column:
        if self.kind == "loguniform":
            return F.exp(F.lit(math.log(self.lo)) + u * F.lit(math.log(self.hi) - math.log(self.lo)))
        v = F.lit(self.lo) + u * F.lit(self.hi - self.lo)
        return F.round(v, 0).cast("int") if self.kind == "quniform" else v

    def to_unit(self, x: Column) -> Column:
        if self.kind == "loguniform":
            return (F.log(x) - math.log(self.lo)) / (math.log(self.hi) - math.log(self.lo))
        return (x.cast("double") - self.lo) / (self.hi - self.lo)


# Prior of the density search: ranges per parameter, learning rate on a log scale.
SEARCH_PRIOR = [
    Prior("num_leaves", "quniform", 20, 150),
    Prior("learning_rate", "loguniform", 0.01, 0.1),
    Prior("subsample", "uniform", 0.5, 1.0),
    Prior("reg_alpha", "uniform", 0.0, 1.0),
    Prior("reg_lambda", "uniform", 0.0, 1.0),
    Prior("colsample_bytree", "uniform", 0.6, 1.0),
    Prior("min_split_gain", "uniform", 0.0, 0.2),
    Prior("min_child_weight", "uniform", 0.0, 50.0),
    Prior("min_data_in_leaf", "quniform", 5, 500),
]

# Box of the Gaussian-process search (continuous; counts are rounded when scored).
GP_BOUNDS = [
    Prior("num_leaves", "uniform", 20, 150),
    Prior("learning_rate", "uniform", 0.01, 0.1),
    Prior("subsample", "uniform", 0.5, 1.0),
    Prior("reg_alpha", "uniform", 0.0, 1.0),
    Prior("reg_lambda", "uniform", 0.0, 1.0),
    Prior("colsample_bytree", "uniform", 0.6, 1.0),
    Prior("min_split_gain", "uniform", 0.0, 0.2),
    Prior("min_child_weight", "uniform", 0.0, 50.0),
    Prior("min_data_in_leaf", "uniform", 5, 500),
]


def sample_search_space(keys: DataFrame, key: str, seed: int = 42, prior: list[Prior] = SEARCH_PRIOR) -> DataFrame:
    """One independent random candidate per row of ``keys``."""
    return keys.select(F.col(key), *[p.draw(uniform(seed, p.name, F.col(key))).alias(p.name) for p in prior])


def normalize_params(candidates: DataFrame, keep: list[str]) -> DataFrame:
    """Clamp candidates to legal ranges and make counts integers.

    Leaves are rounded half to even; the learning rate is clamped to 0-0.5;
    sampling fractions to 0-1; L1/L2 weights raised to at least 0; split gain
    to 0-0.2; child weight to 0-50; the leaf minimum to 5-500, then truncated.
    """
    def clamp(c: str, lo: float | None, hi: float | None) -> Column:
        v = F.col(c).cast("double")
        if lo is not None:
            v = F.greatest(v, F.lit(float(lo)))
        if hi is not None:
            v = F.least(v, F.lit(float(hi)))
        return v

    return candidates.select(
        *[F.col(k) for k in keep],
        F.bround(F.col("num_leaves").cast("double"), 0).cast("int").alias("num_leaves"),
        clamp("learning_rate", 0.0, 0.5).alias("learning_rate"),
        clamp("subsample", 0.0, 1.0).alias("subsample"),
        clamp("reg_alpha", 0.0, None).alias("reg_alpha"),
        clamp("reg_lambda", 0.0, None).alias("reg_lambda"),
        clamp("colsample_bytree", 0.0, 1.0).alias("colsample_bytree"),
        clamp("min_split_gain", 0.0, 0.2).alias("min_split_gain"),
        clamp("min_child_weight", 0.0, 50.0).alias("min_child_weight"),
        clamp("min_data_in_leaf", 5.0, 500.0).cast("int").alias("min_data_in_leaf"),
    )


# --------------------------------------------------------------------------- trials

Objective = Callable[[dict], tuple[int, float]]
ScoreAll = Callable[[list[dict]], list[tuple[int, float]]]


def rank_trials(trials: DataFrame, score: str = "score") -> DataFrame:
    """Trials best first (score descending, nulls last, ties by trial) with a 1-based ``rank``."""
    order = [F.desc_nulls_last(score), F.asc("trial")]
    ranked = trials.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in trials.columns]).orderBy("rank")


def _trial_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = [(r["trial"], *[r[p] for p in PARAMS], r["n_estimators"], r["score"]) for r in rows]
    return spark.createDataFrame(data, TRIAL_SCHEMA)


def _as_python(row) -> dict:
    d = row.asDict()
    return {p: (int(d[p]) if p in INTEGER_PARAMS else float(d[p])) for p in PARAMS}


def _run_trials(spark, candidates: list[dict], objective: Objective | None, start: int = 1, score_all: ScoreAll | None = None) -> list[dict]:
    """Scores all candidates, in one call of ``score_all`` or several calls of ``objective`` at the same time."""
    out = []
    if score_all:
        results = score_all(candidates)
    else:
        with ThreadPoolExecutor(max_workers=len(candidates) or 1) as pool:
            results = list(pool.map(objective, candidates))
    for i, (params, (n_est, score)) in enumerate(zip(candidates, results), start=start):
        out.append({"trial": i, **params, "n_estimators": n_est, "score": score})
        log.warning("trial %d: %s -> AUC %s at %s rounds", i, params, score, n_est)
    return out


def grid_search(spark: SparkSession, objective: Objective, max_evals: int = 5,
                grid: list[Axis] = DEFAULT_GRID) -> DataFrame:
    """Score the first ``max_evals`` grid points, in grid order, and rank them."""
    rows = []
    for trial, point in enumerate(grid_points(spark, max_evals, grid), start=1):
        rows += _run_trials(spark, [point], objective, start=trial)
    return rank_trials(_trial_table(spark, rows))


def halving_search(spark: SparkSession, candidates: list[dict], start: Callable[[dict], FoldBoosting], patience: int,
                   first: int = 2, parallelism: int = 3) -> DataFrame:
    """Successive halving: all settings get ``first`` rounds, the better half twice as many, and so on.

    ``start`` makes a boosting run of one setting; runs wait between turns and
    go on where they stopped, so no round is trained twice. The last setting
    goes on until ``patience`` rounds bring no gain. Settings are compared by
    the best mean AUC they reached with the same number of rounds; on a tie the
    earlier one stays. The ranked trial table gives each setting's best round
    and AUC up to where it was dropped.
    """
    runs = {trial: start(params) for trial, params in enumerate(candidates, start=1)}
    reached = lambda trial: best_so_far(runs[trial].mean_curve(), patience)[1]
    alive, rounds = list(runs), first

    def grow(trial: int) -> None:
        run = runs[trial]
        more = min(rounds, run.params.rounds) - run.rounds
        if more > 0:
            run.grow(more)

    while len(alive) > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(grow, alive))
        alive = sorted(alive, key=lambda trial: (-(reached(trial) or 0.0), trial))[:(len(alive) + 1) // 2]
        log.warning("after %d rounds, trials %s go on", rounds, alive)
        rounds *= 2
    for trial in alive:
        train_until_stopped(runs[trial], patience)
    rows = []
    for trial, params in enumerate(candidates, start=1):
        best, score, _, _ = best_so_far(runs[trial].mean_curve(), patience)
        rows.append({"trial": trial, **params, "n_estimators": best, "score": score})
    return rank_trials(_trial_table(spark, rows))


def grid_points(spark: SparkSession, count: int, grid: list[Axis] = DEFAULT_GRID) -> list[dict]:
    """The first points of the grid, in grid order."""
    points = decode_grid(spark.range(count).withColumnRenamed("id", "position"), grid=grid)
    return [_as_python(r) for r in points.orderBy("position").collect()]


def tpe_search(spark: SparkSession, objective: Objective | None, max_evals: int = 5, warmup: int = 2,
               seed: int = 42, candidates: int = 2048, gamma: float = 0.25, bandwidth: float = 0.15,
               prior: list[Prior] = SEARCH_PRIOR, at_once: int = 1, score_all: ScoreAll | None = None) -> DataFrame:
    """Tree-structured Parzen search minimising 1 - AUC.

    The first ``warmup`` trials are prior draws; each later one draws
    ``candidates`` points from the prior and keeps the one with the largest
    ratio l(x) / g(x), where l and g are Parzen densities (Gaussian kernels in
    unit coordinates, plus the flat prior) of the best ``gamma`` share of
    trials and of the rest, per parameter (Bergstra et al., 2011).

    ``at_once`` trials are proposed and scored together, so that their fits
    overlap, or share their passes over the rows if ``score_all`` is given in
    place of ``objective``. A proposal counts the others that are still pending among the
    worse trials, which keeps it away from them. Results do not depend on which
    trial ends first.
    """
    rows: list[dict] = []
    pending: list[dict] = []
    for t in range(1, max_evals + 1):
        if t <= warmup or len(rows) < 2:
            cand = sample_search_space(spark.range(t - 1, t), "id", seed, prior)
            params = _as_python(cand.first())
        else:
            ordered = sorted(rows, key=lambda r: -(r["score"] if r["score"] is not None else -1.0))
            n_good = max(1, int(math.ceil(gamma * len(ordered))))
            good, bad = ordered[:n_good], ordered[n_good:] + pending
            draws = sample_search_space(spark.range(candidates), "id", seed * 1000 + t, prior)
            unit = draws.select("*", *[p.to_unit(F.col(p.name)).alias(f"__u_{p.name}") for p in prior])
            score = F.lit(0.0)
            for p in prior:
                x = F.col(f"__u_{p.name}")
                score = score + F.log(_parzen(x, good, p, bandwidth)) - F.log(_parzen(x, bad, p, bandwidth))
            best = unit.select(F.max_by(F.struct(*[F.col(p.name) for p in prior]), score).alias("b")).first()["b"]
            params = _as_python(best)
        pending.append(params)
        if len(pending) == at_once or t in (warmup, max_evals):
            rows += _run_trials(spark, pending, objective, start=t + 1 - len(pending), score_all=score_all)
            pending = []
    return rank_trials(_trial_table(spark, rows))


def _parzen(x: Column, trials: list[dict], p: Prior, bandwidth: float) -> Column:
    """Mixture of the flat prior and a Gaussian kernel at each trial's unit value."""
    total = F.lit(1.0)
    for r in trials:
        v = float(r[p.name])
        u = (math.log(v) - math.log(p.lo)) / (math.log(p.hi) - math.log(p.lo)) if p.kind == "loguniform" \
            else (v - p.lo) / (p.hi - p.lo)
        total = total + F.exp(-0.5 * F.pow((x - F.lit(u)) / bandwidth, 2)) / (bandwidth * math.sqrt(2 * math.pi))
    return total / (1 + len(trials))


def bayesian_search(spark: SparkSession, objective: Objective, init_points: int = 2, n_iter: int = 10,
                    seed: int = 42, candidates: int = 4096, length_scale: float = 0.3,
                    kappa: float = 2.576, bounds: list[Prior] = GP_BOUNDS) -> DataFrame:
    """Gaussian-process search maximising AUC with an upper-confidence-bound rule.

    ``init_points`` random points start it; each of the ``n_iter`` guided
    points is the candidate with the largest ``mean + kappa sd`` of a GP with
    an RBF kernel in unit coordinates (Srinivas et al., 2010). The kernel
    matrix is trials x trials, solved on the driver; candidates are scored in
    Spark. Points are normalised (rounded and clamped) before scoring, and the
    trial table holds the values as scored.
    """
    rows: list[dict] = []
    raw_points: list[list[float]] = []
    for t in range(1, init_points + n_iter + 1):
        if t <= init_points or len(rows) < 2:
            cand = sample_search_space(spark.range(t - 1, t), "id", seed, bounds).first()
        else:
            xs = np.array(raw_points)
            ys = np.array([r["score"] if r["score"] is not None else 0.5 for r in rows])
            mu, sd = ys.mean(), ys.std() or 1.0
            k = np.exp(-0.5 * ((xs[:, None, :] - xs[None, :, :]) ** 2).sum(-1) / length_scale ** 2)
            kinv = np.linalg.inv(k + 1e-6 * np.eye(len(xs)))
            alpha = kinv @ ((ys - mu) / sd)
            draws = sample_search_space(spark.range(candidates), "id", seed * 1000 + t, bounds)
            unit = [b.to_unit(F.col(b.name)) for b in bounds]
            kx = [F.exp(-0.5 * sum((u - F.lit(float(xs[i, d]))) ** 2 for d, u in enumerate(unit))
                        / length_scale ** 2) for i in range(len(xs))]
            mean = sum((F.lit(float(alpha[i])) * kx[i] for i in range(len(xs))), F.lit(0.0))
            quad = sum((F.lit(float(kinv[i, j])) * kx[i] * kx[j]
                        for i in range(len(xs)) for j in range(len(xs))), F.lit(0.0))
            ucb = mean + kappa * F.sqrt(F.greatest(F.lit(1e-12), F.lit(1.0) - quad))
            cand = draws.select(F.max_by(F.struct(*[F.col(b.name) for b in bounds]), ucb).alias("b")).first()["b"]
        raw = {b.name: float(cand[b.name]) for b in bounds}
        raw_points.append([(raw[b.name] - b.lo) / (b.hi - b.lo) for b in bounds])
        normed = normalize_params(spark.createDataFrame([raw]).select(*[F.col(p).cast("double") for p in PARAMS]),
                                  keep=[]).first()
        rows += _run_trials(spark, [_as_python(normed)], objective, start=t)
    return rank_trials(_trial_table(spark, rows))
