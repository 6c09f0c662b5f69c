"""Spec-driven per-key aggregation.

A spec is a list of ``(column, [FUNC, ...])`` pairs, the same shape a pandas
``groupby().agg`` dict has, expanded here into Spark aggregate expressions
named ``<PREFIX><COLUMN>_<FUNC>``. Everything a rollup needs - statistics,
row counts, distinct counts, category shares and masked segments - goes into
one ``groupBy().agg()``, so a history table is scanned once and shuffled once,
after a map-side partial aggregation that also shrinks hot keys.

Missing-value rules (shared by every rollup):

* statistics skip nulls; MIN, MAX and MEAN of no values are null;
* SUM of only nulls is 0, but a masked segment with no rows gives null;
* VAR is the sample variance, null under two values;
* SIZE counts rows whatever their nulls; NUNIQUE counts distinct non-nulls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import col
from riskframe.operators.encode import with_missing

Spec = Sequence[tuple[str, Sequence[str]]]

FUNCS = ("MIN", "MAX", "MEAN", "SUM", "VAR", "SIZE", "NUNIQUE")


def stat(func: str, column: str | Column, mask: Column | None = None,
         keep_type: bool = False) -> Column:
    """One aggregate expression; ``mask`` restricts it to a row subset.

    With a mask, a segment that has no rows gives null for every function,
    sums and counts included.
    """
    func = func.upper()
    c = col(column)
    value = c if mask is None else F.when(mask, c)
    if func in ("MIN", "MAX"):
        out = F.min(value) if func == "MIN" else F.max(value)
        out = out if keep_type else out.cast("double")
    elif func == "MEAN":
        out = F.avg(value)
    elif func == "VAR":
        out = F.var_samp(value)
    elif func == "SUM":
        out = F.coalesce(F.sum(value.cast("double")), F.lit(0.0))
    elif func == "SIZE":
        out = F.count(F.lit(1)) if mask is None else F.count_if(mask)
    elif func == "NUNIQUE":
        out = F.count_distinct(value)
    else:
        raise ValueError(f"unknown aggregate function {func!r}; expected one of {FUNCS}")
    if mask is not None and func in ("SUM", "SIZE", "NUNIQUE"):
        out = F.when(F.count_if(mask) > 0, out)
    return out


def spec_columns(spec: Spec, prefix: str = "", mask: Column | None = None,
                 keep_type: bool = False) -> list[Column]:
    """Aggregate expressions for a spec, aliased ``<prefix><column>_<FUNC>``."""
    return [stat(f, c, mask, keep_type).alias(f"{prefix}{c}_{f.upper()}")
            for c, funcs in spec for f in funcs]


def spec_names(spec: Spec, prefix: str = "") -> list[str]:
    return [f"{prefix}{c}_{f.upper()}" for c, funcs in spec for f in funcs]


def share(column: str | Column, level: str | None) -> Column:
    """Fraction of rows whose value equals ``level`` exactly; None means null."""
    c = col(column)
    hit = c.isNull() if level is None else F.coalesce(c == F.lit(level), F.lit(False))
    return F.avg(hit.cast("int"))


def indicator(column: str | Column, level: str | None) -> Column:
    """0/1 flag of one level; ``None`` flags nulls. A null value never matches a level."""
    c = col(column)
    hit = c.isNull() if level is None else F.coalesce(c == F.lit(level), F.lit(False))
    return hit.cast("int")


def level_key(column: str, level: str | None, suffix: str = "", prefix: str = "") -> str:
    return f"{prefix}{column}_{'nan' if level is None else level}{suffix}"


def share_map(levels: dict[str, list[str]], prefix: str = "", suffix: str = "_MEAN",
              nan_level: bool = True) -> Column:
    """A ``map<string,double>`` of category shares, one entry per column and level.

    Levels come from :func:`riskframe.operators.encode.fit_levels`; every key is
    present in every row, so the map's key set does not depend on the group. A
    stored text ``nan`` counts as missing where missing values have a key.
    """
    entries: list[Column] = []
    for column, values in levels.items():
        value = col(column)
        if nan_level:
            value, values = with_missing(value, values)
        for level in values:
            entries += [F.lit(level_key(column, level, suffix, prefix)), share(value, level)]
    return F.create_map(*entries) if entries else F.create_map().cast("map<string,double>")


def named_map(columns: Iterable[str | Column], names: Iterable[str], dtype: str = "double") -> Column:
    """Pack expressions into a ``map<string,dtype>`` under the given names."""
    entries: list[Column] = []
    for name, expr in zip(names, columns):
        entries += [F.lit(name), col(expr).cast(dtype)]
    return F.create_map(*entries)


def group_agg(df: DataFrame, key: str, spec: Spec, prefix: str = "",
              extra: Sequence[Column] = (), drop_null_keys: bool = True) -> DataFrame:
    """Per-key statistics named ``<prefix><COLUMN>_<FUNC>``, plus ``extra`` aggregates.

    Rows with a null key are dropped first, as a keyed rollup has no row for
    them.
    """
    if drop_null_keys:
        df = df.where(col(key).isNotNull())
    return df.groupBy(key).agg(*spec_columns(spec, prefix), *extra)


def segment_columns(spec: Spec, segments: dict[str, Column]) -> list[Column]:
    """The same spec once per segment, each masked and named with its own prefix.

    One pass replaces a filter-aggregate-join per segment: an applicant with no
    row in a segment gets null in every column of that segment.
    """
    out: list[Column] = []
    for prefix, mask in segments.items():
        out += spec_columns(spec, prefix, mask)
    return out


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the integer and floating columns of ``df``, in schema order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.name not in skip and f.dataType.typeName() in
            ("byte", "short", "integer", "long", "float", "double", "decimal")]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if f.name not in skip and f.dataType.typeName() == "string"]
