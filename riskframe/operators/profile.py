"""Table profiles: missing-value report, column ranges and storage narrowing.

Each profile is one global aggregation over every column (a single scan with
a tiny partial result per task) reshaped into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.expressions import col

_INTEGER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one null: ``rank``, ``column``, ``missing``, ``percent``.

    ``percent`` is 100 x missing / rows, rounded last to one decimal, half to
    even. Rows are ranked by the unrounded percentage, descending, then by
    column name.
    """
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(names)])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"__m{i}").alias("missing"))
                                for i, c in enumerate(names)]))
    long = counts.select("__rows", pairs.alias("p")).select("__rows", "p.*").where(F.col("missing") > 0)
    pct = F.col("missing") * 100.0 / F.col("__rows")
    ranked = long.withColumn("__pct", pct).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("__pct"), F.asc("column"))).cast("int"))
    return ranked.select("rank", "column", F.col("missing").cast("long"),
                         (F.rint(F.col("__pct") * 10) / 10).alias("percent")).orderBy("rank")


def numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if isinstance(f.dataType, _INTEGER + _FLOATING)]


def column_profile(df: DataFrame) -> DataFrame:
    """Per numeric column: ``min``, ``max`` (as double), ``non_null``, and the table shape."""
    fields = numeric_fields(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = col(f.name).cast("double")
        aggs += [F.min(c).alias(f"__lo{i}"), F.max(c).alias(f"__hi{i}"), F.count(c).alias(f"__n{i}")]
    stats = df.agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"__lo{i}").alias("min"),
                 F.col(f"__hi{i}").alias("max"), F.col(f"__n{i}").cast("long").alias("non_null"))
        for i, f in enumerate(fields)]))
    return stats.select(pairs.alias("p"), "__rows").select(
        "p.*", F.col("__rows").cast("long").alias("rows"), F.lit(len(df.columns)).cast("long").alias("columns"))


def narrowest_integer_type(lo: int | None, hi: int | None) -> str:
    """Smallest integer type that holds [lo, hi] with strict bounds (127 needs smallint)."""
    if lo is None or hi is None:
        return "int"
    for name, bound in (("tinyint", 2 ** 7), ("smallint", 2 ** 15), ("int", 2 ** 31)):
        if lo > -bound and hi < bound - 1:
            return name
    return "bigint"


def downcast_plan(df: DataFrame) -> DataFrame:
    """Per numeric column, the narrowest storage type for its observed range.

    Integer columns get tinyint, smallint, int or bigint (strict bounds); an
    all-null integer column gets int; floating columns get float.
    """
    fields = numeric_fields(df)
    aggs = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, _INTEGER):
            aggs += [F.min(col(f.name)).cast("long").alias(f"__lo{i}"),
                     F.max(col(f.name)).cast("long").alias(f"__hi{i}")]
    ranges = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("__x"))

    def choose(i: int) -> F.Column:
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        return (F.when(lo.isNull() | hi.isNull(), "int")
                .when((lo > -128) & (hi < 127), "tinyint")
                .when((lo > -32768) & (hi < 32767), "smallint")
                .when((lo > -2147483648) & (hi < 2147483647), "int")
                .otherwise("bigint"))

    pairs = [F.struct(F.lit(f.name).alias("column"),
                      (choose(i) if isinstance(f.dataType, _INTEGER) else F.lit("float")).alias("spark_type"))
             for i, f in enumerate(fields)]
    return ranges.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def downcast(df: DataFrame, plan: dict[str, str] | None = None) -> DataFrame:
    """Cast numeric columns to the types chosen by :func:`downcast_plan` (one projection)."""
    if plan is None:
        plan = {r["column"]: r["spark_type"] for r in downcast_plan(df).collect()}
    return df.select(*[col(c).cast(plan[c]).alias(c) if c in plan else col(c) for c in df.columns])
