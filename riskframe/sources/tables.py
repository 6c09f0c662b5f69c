"""Reading the credit tables with their declared schemas.

Every reader returns a DataFrame in which NaN has already become NULL, so the
rest of the library deals with one kind of missing value only: Spark treats
NaN as an ordinary value that compares greater than every number and poisons
sums, while the scoring rules treat it as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.schemas import SCHEMAS


class SchemaError(ValueError):
    """A declared column is missing from an input."""


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, in one projection."""
    cols: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(field.dataType)).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def apply_schema(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Cast declared columns to their declared types and keep extra columns.

    Raises SchemaError when a declared column is absent.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{table}: declared columns missing: {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        want = declared.get(field.name)
        if want is not None and want != field.dataType:
            c = c.cast(want).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, clean_nan: bool = True) -> DataFrame:
    """Read one credit table stored as ``<data_dir>/<name>.parquet``.

    Declared types are enforced (see ``riskframe.sources.schemas``) and NaN
    becomes NULL. Projections and filters applied later still reach the
    Parquet scan, because the casts and ``nanvl`` are plain expressions.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if name in SCHEMAS:
        df = apply_schema(df, SCHEMAS[name], name)
    return nan_to_null(df) if clean_nan else df
