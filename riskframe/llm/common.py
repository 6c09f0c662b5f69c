"""Small helpers that several operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import new_output_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared folder.

    The table cuts the lineage, so later steps neither repeat the work before
    it nor depend on the executors that did it.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of bytes between ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def unit_hash(*keys: Column | int) -> Column:
    """A reproducible number in (0, 1) from the keys."""
    cols = [k if isinstance(k, Column) else F.lit(k) for k in keys]
    high = F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double")
    return (high + 0.5) / float(1 << 53)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Positions at which a new value begins in a sorted array."""
    if not len(keys):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
