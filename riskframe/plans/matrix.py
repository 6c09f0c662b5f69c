"""Materialising the wide matrix.

The matrix feeds several model fits, so it is written once as a Parquet
table in the shared folder and read back: later jobs start from the files,
not from the five-way aggregation lineage, and an executor lost during a fit
recomputes from the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import new_output_dir


class RowCountMismatch(RuntimeError):
    """A join lost or repeated applicants."""


def write_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the table read back."""
    path = new_output_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def binary_rows(column: pa.BinaryArray, dtype: type) -> np.ndarray:
    """The numbers packed in a binary column, a row for each value, read where they lie. All values have one length, none is null."""
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_binary(column.type) else np.int32)
    start, end = offsets[column.offset], offsets[column.offset + len(column)]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[start:end].view(dtype).reshape(len(column), -1)


def write_checked_matrix(spark: SparkSession, matrix: DataFrame, train: DataFrame,
                         test: DataFrame | None, purpose: str) -> DataFrame:
    """Write the matrix and check its row count against the applicants' count."""
    written = write_table(spark, matrix, purpose)
    expected = train.select("SK_ID_CURR")
    if test is not None:
        expected = expected.unionByName(test.select("SK_ID_CURR"))
    want = expected.count()
    got = written.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("SK_ID_CURR").alias("k")).first()
    if got["n"] != want or got["k"] != want:
        raise RowCountMismatch(f"{purpose}: {got['n']} rows ({got['k']} distinct ids) for {want} applicants")
    return written


def narrow_matrix(spark: SparkSession, matrix: DataFrame) -> tuple[DataFrame, str]:
    """Store a matrix flat, each column in the narrowest type that holds its values.

    Map entries become columns named by their keys. Returns a report (column,
    from_type, to_type, min, max) and the folder of the stored table. Names
    can differ in case alone, so the table is read with
    ``spark.sql.caseSensitive`` set to true.
    """
    from riskframe.operators.profile import narrowest_integer_type
    from riskframe.plans.models import list_features, value_ranges
    space = list_features(matrix, exclude=())
    types = {f.name: f.dataType for f in matrix.schema.fields}
    report = []
    for (name, column, key), span in zip(space.features, value_ranges(matrix, space)):
        kind = (types[column] if key is None else types[column].valueType).simpleString()
        low, high = span or (None, None)
        narrow = "float" if kind in ("double", "float") else narrowest_integer_type(low, high)
        report.append((name, kind, narrow, low, high))
    flat = matrix.select(space.values().alias("values")).select(*[
        F.col("values")[i].cast(to).alias(name) for i, (name, _, to, _, _) in enumerate(report)])
    path, setting = new_output_dir(spark, "narrow-matrix"), "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        flat.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.createDataFrame(report, "column string, from_type string, to_type string, min double, max double"), path
