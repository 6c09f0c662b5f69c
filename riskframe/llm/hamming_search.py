"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into segments, each with an index of its own. Codes that differ
in few bits agree almost wholly in some segment, so a query looks up its own
segments first, then all values at one bit's distance, then at two, and so on.
It ends when its k-th best match is closer than anything the indexes can still
hide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import written

BITS = 64
#: Index entries (of at most k + 1 ids each) that may be sent to every task; a larger index is joined by a shuffle.
BROADCAST_ROWS = 500_000


def sign_code(vector: str) -> Column:
    """A 64-bit code of a vector column: the signs of its values (null and NaN count as negative); null for a null vector.

    A vector of more than 64 values is an error, as its code would leave some of them out.
    """
    return F.expr(f"""if(size({vector}) > {BITS}, raise_error(concat('a sign code holds {BITS} values, but a vector has ', size({vector}))), aggregate(
        transform({vector}, (x, i) -> if(x > 0 and not isnan(x), shiftleft(1L, i), 0L)), 0L, (a, x) -> a | x))""")


def _segments(n_codes: int) -> list[tuple[int, int]]:
    """(first bit, length) of the segments: as long as the logarithm of the number of codes, so that a value has few codes."""
    parts = max(1, round(BITS / max(4.0, math.log2(max(2, n_codes)))))
    cuts = [BITS * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _segment(code: Column, first: int, length: int) -> Column:
    return F.shiftrightunsigned(code, first).bitwiseAND(F.lit((1 << length) - 1 if length < 64 else -1).cast("long"))


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest rows of each query by Hamming distance: query_id, rank, neighbour_id, distance.

    Both tables have ``id`` and ``code`` (long). Ties go to the smaller id; a
    query does not find itself. Rows or queries with a null id or code are left
    out. With fewer than k other rows, all of them are returned. Rows with equal
    codes are searched once, and only their k + 1 smallest ids can matter.
    """
    same = Window.partitionBy("code").orderBy("id")
    codes = rows.where("id is not null and code is not null").select("id", "code").distinct()
    total = codes.count()
    kept = written(codes.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                   .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    queries = queries.where("id is not null and code is not null").select("id", "code").distinct()
    segments = _segments(kept.count())
    index = written(kept.select("code", "ids", F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), _segment(F.col("code"), *s).alias("value")) for i, s in enumerate(segments)])).alias("s"))
        .select("s.segment", "s.value", "code", "ids"), "code-index")

    # probes outnumber the index many times, so Spark must not send them to every task
    index = F.broadcast(index) if index.count() <= BROADCAST_ROWS else index.hint("merge")

    need = min(k + 1, total)  # a query that is one of the rows finds itself first
    best = None
    waiting = written(queries.select(F.col("code").alias("query")).distinct(), "code-queries")
    radius = 0
    while waiting.head(1):
        # every way to change ``radius`` bits of a segment, the changed bits in ascending order
        probes = waiting.select("query", F.explode(F.array(*[
            F.struct(F.lit(i).alias("segment"), F.lit(n).alias("length"), _segment(F.col("query"), f, n).alias("value"))
            for i, (f, n) in enumerate(segments)])).alias("s")).select("query", "s.*", F.lit(-1).alias("bit"))
        for _ in range(radius):
            probes = probes.where("bit + 1 < length").select(
                "query", "segment", "length", "value", F.explode(F.sequence(F.col("bit") + 1, F.col("length") - 1)).alias("bit")) \
                .withColumn("value", F.col("value").bitwiseXOR(F.expr("shiftleft(1L, bit)")))
        apart = F.col("query").bitwiseXOR(F.col("code"))
        # a code that several segments find is taken from the first one that reaches it
        first = F.lit(True)
        for i, s in enumerate(segments):
            reach = F.bit_count(_segment(apart, *s))
            first &= (reach > radius) | ((reach == radius) & (F.col("segment") <= i))
        found = probes.join(index, ["segment", "value"]).where(first) \
            .select("query", F.bit_count(apart).alias("distance"), F.explode("ids").alias("id"))
        ranked = Window.partitionBy("query").orderBy("distance", "id")
        found = found if best is None else found.union(best)
        best = written(found.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1).drop("n"), "code-matches")
        # all codes up to this distance have been found by now
        covered = len(segments) * (radius + 1) - 1
        done = best.where(F.col("distance") <= covered).groupBy("query").count().where(F.col("count") >= need)
        waiting = written(waiting.join(done, "query", "left_anti"), "code-queries")
        radius += 1

    if best is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, neighbour_id long, distance int")
    ranked = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(best, "query") \
        .select("query_id", F.col("id").alias("neighbour_id"), "distance").where("query_id <> neighbour_id") \
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "neighbour_id", "distance")
