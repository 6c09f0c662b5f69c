"""Category encoders: vocabulary fit, first-appearance codes and 0/1 indicators.

The output schema of an encoder depends on the data (each level seen becomes a
key), so every encoder has two steps. *Fit* runs one small distributed job
that reduces the input to its distinct levels; its result is bounded by the
vocabulary size, checked against ``max_levels``, and is the only thing that
reaches the driver. *Transform* is a lazy projection. Callers may pass a
vocabulary they fitted earlier and skip the fit, so scoring never refits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import col

DEFAULT_MAX_LEVELS = 100_000


class VocabularyTooLarge(ValueError):
    """More distinct levels than the caller allowed; nothing is truncated."""


def fit_levels(df: DataFrame, columns: Sequence[str],
               max_levels: int = DEFAULT_MAX_LEVELS) -> dict[str, list[str]]:
    """Distinct non-null text levels of several columns in one job, sorted.

    The columns are stacked into ``(column, level)`` pairs and de-duplicated
    with a partial aggregation, so each task ships only its distinct pairs.
    """
    if not columns:
        return {}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("level"))
        for c in columns]))
    distinct = (df.select(pairs.alias("p")).select("p.column", "p.level")
                .where(F.col("level").isNotNull()).distinct())
    rows = distinct.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise VocabularyTooLarge(f"more than {max_levels} levels in {list(columns)}")
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[r["column"]].append(r["level"])
    return {c: sorted(v) for c, v in levels.items()}


def with_missing(value: Column, levels: Sequence[str]) -> tuple[Column, list[str | None]]:
    """A text column and its levels, null for missing ones last.

    A stored text ``nan`` counts as missing, since both have the same key.
    """
    return F.nullif(value, F.lit("nan")), [v for v in levels if v != "nan"] + [None]


def indicator_map(levels: dict[str, list[str]], nan_level: bool, source: dict[str, Column] | None = None) -> Column:
    """``map<string,int>`` of ``'<column>_<level>'`` to 1 or 0 for one row.

    With ``nan_level`` each column also gets ``'<column>_nan'`` (1 when null),
    so every row carries exactly one 1 per column; without it a null row is
    all zeros. Levels are compared as exact text. With ``nan_level`` a stored
    text ``nan`` counts as missing, since both have the same key.
    """
    entries: list[Column] = []
    for column, values in levels.items():
        c = (source or {}).get(column, col(column).cast("string"))
        if nan_level:
            c, values = with_missing(c, values)
        for level in values:
            hit = c.isNull() if level is None else F.coalesce(c == F.lit(level), F.lit(False))
            entries += [F.lit(f"{column}_{'nan' if level is None else level}"), hit.cast("int")]
    if not entries:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*entries)


def one_hot(df: DataFrame, columns: Sequence[str] | None = None, nan_level: bool = True,
            levels: dict[str, list[str]] | None = None, out: str = "INDICATORS",
            keep: Sequence[str] | None = None,
            max_levels: int = DEFAULT_MAX_LEVELS) -> tuple[DataFrame, dict[str, list[str]]]:
    """Replace text columns by one ``map<string,int>`` column of indicators.

    ``columns`` defaults to every string column. Returns the encoded frame and
    the vocabulary used, which can be passed back in to encode new data with
    the same keys (unseen levels then give all zeros).
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if levels is None:
        levels = fit_levels(df, columns, max_levels)
    rest = [c for c in df.columns if c not in set(columns)] if keep is None else list(keep)
    encoded = df.select(*[col(c) for c in rest], indicator_map(levels, nan_level).alias(out))
    return encoded, levels


def fit_first_appearance(df: DataFrame, columns: Sequence[str], order: Sequence[str],
                         max_levels: int = DEFAULT_MAX_LEVELS) -> dict[str, dict[str, int]]:
    """Codes 0, 1, ... per column by the first row (in ``order``) holding each value.

    Spark rows have no inherent order, so the caller names the ordering
    columns. Each value's first position is a ``min(struct(order))`` partial
    aggregate; only the distinct values reach the driver, where they are ranked.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("value")) for c in columns]))
    firsts = (df.select(pairs.alias("p"), F.struct(*[col(o) for o in order]).alias("o"))
              .select("p.column", "p.value", "o")
              .where(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.min("o").alias("first")))
    rows = firsts.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise VocabularyTooLarge(f"more than {max_levels} values in {list(columns)}")
    codes: dict[str, dict[str, int]] = {c: {} for c in columns}
    for column in columns:
        ranked = sorted((tuple(r["first"]), r["value"]) for r in rows if r["column"] == column)
        codes[column] = {value: i for i, (_, value) in enumerate(ranked)}
    return codes


def factorize_column(column: str, codes: dict[str, int]) -> Column:
    """Integer code of a value from a fitted code table; null gives -1.

    A value absent from the table (seen only after the fit) also gives -1.
    """
    c = col(column).cast("string")
    if not codes:
        return F.lit(-1)
    lookup = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.when(c.isNull(), F.lit(-1)).otherwise(F.coalesce(F.element_at(lookup, c), F.lit(-1)))


def factorize(df: DataFrame, columns: Sequence[str], order: Sequence[str],
              codes: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Replace each column by its first-appearance code (``int``), null as -1."""
    if codes is None:
        codes = fit_first_appearance(df, columns, order)
    replaced = {c: factorize_column(c, codes[c]).cast("int").alias(c) for c in columns}
    return df.select(*[replaced.get(c, col(c)) for c in df.columns])
