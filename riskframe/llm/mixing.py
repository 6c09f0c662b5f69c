"""Mixing sources of documents to target weights.

Every source gets a budget of words. Whole epochs of a source come first; what
remains of its budget is drawn without replacement by Efraimidis and Spirakis'
method: each document gets an exponential key divided by its quality weight,
and documents are taken in the order of their keys until the budget is full.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.llm.common import unit_hash, words, written

WEIGHTS = (5.0, 2.0, 1.0)
#: Ranges of the sampling keys; a source's budget ends inside one range, and only that one is sorted.
RANGES = 4096


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   most_epochs: float = 3.0) -> dict[str | None, float]:
    """Words that each source should give, together as many as all sources have.

    Sources in the order of their names, null last, have the given weights in
    turn. A target ends at ``most_epochs`` times the source's size; the excess
    goes to the other sources by weight, until no target is above its limit.
    """
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] >= most_epochs * sizes[s]]
        for s in full or open_sources:
            targets[s] = most_epochs * sizes[s] if full else share * weight[s]
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in full] if full else []
    return targets


@F.pandas_udf(StructType().add("size", "long").add("quality", "double"))
def _measure(text: pd.Series) -> pd.DataFrame:
    """Words, and the share of letters among the characters of words."""
    rows = []
    for t in text:
        n = len(words(t))
        solid = "".join((t or "").split())
        letters = len(solid) - sum(map(solid.count, "0123456789#*$%&|<>_=+/\\{}[]")) if n else 0
        rows.append((n, letters / len(solid) if solid else 0.0))
    return pd.DataFrame(rows, columns=["size", "quality"])


def measured(docs: DataFrame, *also: str) -> DataFrame:
    """doc_id and source of ``docs``, its words (``size``), a quality weight from 0 to 1 (``quality``) and the columns ``also``."""
    m = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                    _measure(F.col("text").cast("string")).alias("m"), *also)
    return m.select("doc_id", "source", F.col("m.size").alias("size"), F.col("m.quality").alias("quality"), *also)


def mix(sized: DataFrame, quality: Column | str = "quality", seed: int = 17,
        weights: tuple[float, ...] = WEIGHTS, most_epochs: float = 3.0, also: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` has doc_id, source, size and a quality weight. Returns doc_id,
    source, size, source_size, target (words the source should give) and times
    (how often the document is taken), and the columns ``also`` of each row, so
    that nothing need be joined to the result. The draw depends on the seed and the
    documents alone, so reruns agree. Equal keys (repeated rows) are taken in
    the order of doc_id. A document is taken from the fractional part if at
    least half of it fits. Documents of size zero are taken only in whole
    epochs; a null source is a source of its own; an empty table gives an empty
    result. Sources are named data sets, so a table of them (one row each) is
    held by the driver; documents never are.
    """
    spark = sized.sparkSession
    quality = F.col(quality) if isinstance(quality, str) else quality
    weight = F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-3))
    key = -F.log(unit_hash(F.col("doc_id"), seed)) / weight
    keyed = written(sized.select("doc_id", "source", "size", key.alias("key"),
                                 F.floor((1 - F.exp(-key)) * RANGES).cast("int").alias("range"), *also), "mix-keys")

    totals = {r["source"]: r["size"] for r in keyed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, weights, most_epochs)
    plan = []
    for source, size in totals.items():
        epochs = math.floor(targets[source] / size + 1e-9) if size else 0
        plan.append((source, size, targets[source], epochs, max(0.0, targets[source] - epochs * size)))
    plan = spark.createDataFrame(plan, "source string, source_size long, target double, epochs int, rest double")

    # the range of keys in which a source's remaining budget ends, and what is left of it there
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("range")
    ends = ranges.select("source", "range", "words", F.sum("words").over(upto).alias("upto")) \
        .withColumnRenamed("source", "s").join(plan, F.col("s").eqNullSafe(F.col("source"))) \
        .where("upto > rest").groupBy("source").agg(F.min(F.struct("range", (F.col("rest") - F.col("upto") + F.col("words")).alias("room"))).alias("end"))
    plan = plan.alias("p").join(ends.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")), "left") \
        .select("p.*", F.col("end.range").alias("end_range"), F.col("end.room").alias("room"))
    # one row for each source, so every task can hold it and the documents stay where they are
    plan = F.broadcast(spark.createDataFrame(plan.collect(), plan.schema))

    docs = keyed.alias("k").join(plan.alias("p"), F.col("k.source").eqNullSafe(F.col("p.source"))) \
        .select("k.*", "source_size", "target", "epochs", "end_range", "room")
    inside = F.col("range") == F.col("end_range")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id")
                                .rowsBetween(Window.unboundedPreceding, -1))
    edge = docs.where(inside).withColumn("extra", (
        F.coalesce(before, F.lit(0)) + F.col("size") / 2 <= F.col("room")) & (F.col("size") > 0))
    rest = docs.where(~F.coalesce(inside, F.lit(False))).withColumn(
        "extra", F.coalesce(F.col("range") < F.col("end_range"), F.lit(False)) & (F.col("size") > 0))
    return edge.unionByName(rest).select("doc_id", "source", "size", "source_size", "target",
                                         (F.col("epochs") + F.col("extra").cast("int")).alias("times"), *also)
