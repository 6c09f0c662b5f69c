"""Key joins between applicants, credits and their rollups.

Rollups are aggregated before they are joined, so a join never fans out:
each rollup has at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import col



def attach_rollup(df: DataFrame, rollup: DataFrame, key: str) -> DataFrame:
    """Left-join a per-key rollup; rows without a match keep nulls, none is repeated."""
    return df.join(rollup, key, "left")


def row_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key (null keys dropped), named ``name``."""
    return df.where(col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def semi_join_small(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys``; Spark broadcasts the keys if it finds them small."""
    return df.join(keys, on, "left_semi")
