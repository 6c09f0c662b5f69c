"""Reproducible fold assignment.

Folds come from a seeded hash of each row's id, never from ``rand()`` or row
positions, so a row lands in the same fold on any cluster, partitioning or
re-run after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import col, seeded_hash

# Hash buckets used to number rows within a label without a single-partition window.
_BUCKET_BITS = 10


def kfold_assign(df: DataFrame, key: str = "SK_ID_CURR", k: int = 5, seed: int = 42,
                 out: str = "fold") -> DataFrame:
    """Add ``fold`` in 1..k: the seeded hash of the key modulo k, plus one.

    Fold sizes are equal only approximately.
    """
    return df.withColumn(out, (F.pmod(seeded_hash(key, seed), F.lit(k)) + 1).cast("int"))


def stratified_kfold_assign(df: DataFrame, label: str, key: str = "SK_ID_CURR", k: int = 5,
                            seed: int = 42, out: str = "fold") -> DataFrame:
    """Add ``fold`` so that each label's rows are dealt round-robin in hash order.

    Within each label, rows are ordered by (hash, key) and the i-th gets fold
    ``(i - 1) mod k + 1``, so per label the fold sizes differ by at most one.

    A window over the label alone would put each class into one task. Instead
    rows are cut into 1,024 hash-range buckets per label; each bucket numbers
    its own rows, and a tiny table of per-bucket counts (2 x 1,024 rows at
    most per label value, independent of data size) supplies each bucket's
    starting offset through a broadcast join.
    """
    h = seeded_hash(key, seed)
    shift = 32 - _BUCKET_BITS
    tagged = df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), shift))
    sizes = tagged.groupBy(col(label).alias("__l"), F.col("__b")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.partitionBy("__l").orderBy("__b")
                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy(col(label), F.col("__b")).orderBy(F.col("__h"), col(key))
    joined = tagged.join(F.broadcast(offsets.select(F.col("__l"), F.col("__b").alias("__bo"), "__off")),
                         col(label).eqNullSafe(F.col("__l")) & (F.col("__b") == F.col("__bo")), "left")
    idx = F.col("__off") + F.row_number().over(within) - 1
    return (joined.withColumn(out, (F.pmod(idx, F.lit(k)) + 1).cast("int"))
            .drop("__h", "__b", "__l", "__bo", "__off"))
