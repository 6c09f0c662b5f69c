"""Imputation and scaling fitted on training rows and applied to any rows.

Fitting produces one small row of statistics per column (medians, means,
deviations); applying them is a projection. Only those statistics reach the
driver.

The exact median does not gather a column in one place. Approximate quantiles
with a guaranteed rank error propose values near the middle; counting what lies
below them shows whether one of them is the median or between which two it
lies, and the search goes on there. Every pass is one aggregate over many
columns, and each leaves a tiny share of the values before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import col

# Rank error of an approximate quantile is 1 / ACCURACY of the rows.
ACCURACY = 10_000
# Columns whose statistics one aggregate computes.
COLUMNS_PER_PASS = 50


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("value"))
                                for c in columns]))
    return df.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull())


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact median of each column over its non-null values; all-null columns are absent.

    For an even count the median is the mean of the two middle values.
    """
    medians: dict[str, float] = {}
    for at in range(0, len(columns), COLUMNS_PER_PASS):
        medians |= _exact_medians(df, columns[at:at + COLUMNS_PER_PASS])
    return medians


def _exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    values = {c: col(c).cast("double") for c in columns}
    sizes = df.agg(*[F.count(v) for v in values.values()]).first()
    # per column: the rank sought, and the values (exclusive) and ranks between which it lies
    search = {c: ((n - 1) // 2, None, None, 0, n) for c, n in zip(columns, sizes) if n}
    lower, upto = {}, {}
    while search:
        near = []
        for c, (rank, low, high, first, end) in search.items():
            inside = F.lit(True)
            if low is not None:
                inside &= values[c] > low
            if high is not None:
                inside &= values[c] < high
            middle = (rank - first + 0.5) / (end - first)
            shares = [max(0.0, middle - 2 / ACCURACY), middle, min(1.0, middle + 2 / ACCURACY)]
            near.append(F.percentile_approx(F.when(inside, values[c]), shares, ACCURACY))
        pivots = {c: sorted(set(found)) for c, found in zip(search, df.agg(*near).first())}
        counts = iter(df.agg(*[F.count_if(test) for c, ps in pivots.items() for p in ps
                               for test in (values[c] < p, values[c] <= p)]).first())
        for c, ps in pivots.items():
            rank, low, high, first, end = search.pop(c)
            for p in ps:
                below, through = next(counts), next(counts)
                if below <= rank < through:
                    lower[c], upto[c] = p, through
                elif through <= rank:
                    low, first = p, through
                elif below < end:
                    high, end = p, below
            if c not in lower:
                search[c] = (rank, low, high, first, end)
    # an even count whose middle falls between two different values
    split = [c for c, n in zip(columns, sizes) if n and upto[c] <= n // 2]
    upper = df.agg(*[F.min(F.when(values[c] > lower[c], values[c])) for c in split]).first() if split else ()
    return lower | {c: (lower[c] + u) / 2 for c, u in zip(split, upper)}


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = ACCURACY) -> dict[str, float]:
    """Approximate medians: a stored value whose rank is within n / accuracy of the middle."""
    if not columns:
        return {}
    rows = (_long(df, columns).groupBy("column")
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("median")).collect())
    return {r["column"]: r["median"] for r in rows}


def impute(df: DataFrame, fills: dict[str, float], columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns as they are, then each imputed column (as double) with nulls filled.

    Columns without a fill value (null in every training row) are left out.
    """
    return df.select(*[col(c) for c in keep],
                     *[F.coalesce(col(c).cast("double"), F.lit(fills[c])).alias(c)
                       for c in columns if c in fills and fills[c] is not None])


def fit_scaler(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column, in one aggregation."""
    if not columns:
        return {}
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(col(c)).alias(f"m{i}"), F.stddev_pop(col(c)).alias(f"s{i}")]
    r = train.agg(*aggs).first()
    return {c: (r[f"m{i}"], r[f"s{i}"]) for i, c in enumerate(columns)}


def scale(df: DataFrame, stats: dict[str, tuple[float, float]], keep: Sequence[str] = ()) -> DataFrame:
    """``(x - mean) / sd``, or ``x - mean`` where the deviation is 0 or undefined."""
    out = [col(c) for c in keep]
    for c, (mean, sd) in stats.items():
        centred = col(c) - F.lit(mean if mean is not None else 0.0)
        out.append((centred / F.lit(sd) if sd else centred).alias(c))
    return df.select(*out)
