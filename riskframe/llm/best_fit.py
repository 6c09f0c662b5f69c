"""Packing documents into as few training sequences as possible, cutting only those that are too long.

Partitions pack their pieces by best-fit decreasing. Dual feasible functions
give a lower bound on the sequences that a partition needs. Where packing and
bound agree, no better packing of the partition exists; it only frees its emptiest
sequences, with the room of one sequence in all. Other partitions free every
sequence that has room left. The freed pieces meet those of other partitions
and are packed again, until a round saves nothing or one partition holds all
that is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import written
from riskframe.llm.packing import WIDTH
from riskframe.llm.tokens import tokenized

#: Pieces that one task packs. They take a few dozen bytes each, whatever their text.
PER_PARTITION = 200_000
#: Steps of the rounding functions among the lower bounds.
ROUNDING_STEPS = 24
PLACED = "piece long, length int, sequence_id long, offset int, free boolean"


def fewest_sequences(lengths: np.ndarray, width: int = WIDTH) -> int:
    """A number of sequences that no packing of pieces of these lengths can go below.

    A dual feasible function maps lengths so that pieces that fit together
    still do; the mapped sum over ``width`` is then a bound. The best of two
    families counts. One lets pieces with more than ``width - a`` tokens fill a
    sequence and drops those with fewer than ``a``; the other rounds lengths to
    multiples of ``width / k``.
    """
    counts = np.bincount(lengths, minlength=width + 1).astype(np.int64)
    sizes = np.arange(width + 1)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * sizes)
    a = np.arange(1, width // 2 + 1)
    needed = (pieces[width] - pieces[width - a]) * width + tokens[width - a] - tokens[a - 1]
    best = -(-max(int(needed.max()), int(tokens[width])) // width)
    for k in range(1, ROUNDING_STEPS + 1):
        scaled = (k + 1) * sizes
        # in units of 1 / (k * width), so that all sums are whole numbers
        rounded = np.where(scaled % width == 0, sizes * k, scaled // width * width)
        best = max(best, -(-int((counts * rounded).sum()) // (k * width)))
    return best


def best_fit_decreasing(lengths: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The number of the sequence that each piece goes to, for lengths in falling order.

    Each piece goes where it leaves the least room. Bit ``s`` of ``rooms`` says
    whether a sequence with room for ``s`` tokens exists.
    """
    with_room: list[list[int]] = [[] for _ in range(width + 1)]
    rooms, opened, chosen = 0, 0, np.empty(len(lengths), dtype=np.int64)
    for i, length in enumerate(lengths.tolist()):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number, opened = width, opened, opened + 1
        chosen[i] = number
        if room > length:
            with_room[room - length].append(number)
            rooms |= 1 << (room - length)
    return chosen


def _pack_partition(pieces: pd.DataFrame, width: int, last: bool) -> pd.DataFrame:
    """Packs one partition's pieces, keeps the earlier packing if that was as good, and frees what others may improve."""
    pieces = pieces.sort_values(["length", "piece"], ascending=[False, True], ignore_index=True)
    lengths = pieces["length"].to_numpy()
    number = best_fit_decreasing(lengths, width)
    if pieces["sequence_id"].notna().all():
        before = pd.factorize(pieces["sequence_id"])[0]
        if before.max() <= number.max():
            number = before
    used = np.bincount(number, weights=lengths).astype(np.int64)
    if last:
        free = np.zeros(len(used), dtype=bool)
    elif len(used) == fewest_sequences(lengths, width):
        emptiest = np.argsort(used, kind="stable")
        free = np.zeros(len(used), dtype=bool)
        free[emptiest[np.cumsum(width - used[emptiest]) <= width]] = True
        free &= used < width
    else:
        free = used < width
    order = np.argsort(number, kind="stable")
    ends = np.cumsum(lengths[order])
    starts = np.concatenate(([0], np.cumsum(used)))[number[order]]
    first = np.flatnonzero(np.diff(number[order], prepend=-1))
    ids = pieces["piece"].to_numpy()[order]
    return pd.DataFrame({
        "piece": ids, "length": lengths[order], "sequence_id": ids[first][number[order]],
        "offset": ends - lengths[order] - starts, "free": free[number[order]]})


def arrange(pieces: DataFrame, width: int = WIDTH, per_partition: int = PER_PARTITION) -> DataFrame:
    """Places pieces in as few sequences as possible.

    ``pieces`` has piece (a unique id) and length, from 1 to ``width``. Returns
    piece, length, sequence_id (the id of the sequence's first piece) and
    offset. Pieces are spread by a hash of their ids, so partitions are even
    whatever documents they come from. An empty table gives no rows.
    """
    schema = PLACED.split(", free")[0]
    free = pieces.select("piece", F.col("length").cast("int").alias("length"), F.lit(None).cast("long").alias("sequence_id"))
    left, sequences, turn, done = pieces.count(), None, 0, []
    while left:
        partitions = -(-left // per_partition)
        spread = F.pmod(F.xxhash64(F.coalesce("sequence_id", "piece"), F.lit(turn)), F.lit(partitions))
        placed = written(free.groupBy(spread.alias("partition")).applyInPandas(
            lambda rows: _pack_partition(rows, width, partitions == 1), PLACED), "packed-pieces")
        opened = F.col("piece") == F.col("sequence_id")
        now, left, still_free = placed.agg(
            F.count_if(opened), F.count_if("free"), F.count_if(opened & F.col("free"))).first()
        if sequences is not None and now >= sequences:
            left = 0
        done.append(placed if not left else placed.where("not free"))
        free, sequences, turn = placed.where("free").select("piece", "length", "sequence_id"), still_free, turn + 1
    if not done:
        return pieces.sparkSession.createDataFrame([], schema)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("free")


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 0, width: int = WIDTH, per_partition: int = PER_PARTITION) -> DataFrame:
    """Sequences of at most ``width`` tokens that hold every token of ``docs`` once.

    Only documents with more than ``width`` tokens are cut: into pieces of
    ``width`` tokens, after a first piece with the rest. Returns sequence_id,
    length, ids (little-endian unsigned, two bytes each, or four for
    vocabularies over 65,536) and pieces, as ``packing.pack`` does. Null and
    empty texts are a lone end id. Rows that repeat a doc_id are packed as
    often as they occur. Other columns are ignored. An empty table gives no
    sequence.
    """
    tokens, dtype = tokenized(docs, tokenizer_file, end_id)
    size = dtype.itemsize
    at = F.shiftleft(F.col("part").cast("long"), 40) + F.col("start")  # unique, since every document has a token
    rest = F.col("n_tokens") % width
    piece = lambda start, length, offset: F.struct(
        F.col("doc_id"), start.cast("long").alias("start"), length.cast("long").alias("length"),
        offset.cast("long").alias("offset"), F.col("n_tokens").alias("doc_tokens"))
    cut = lambda start, length: F.substring("ids", (start * size + 1).cast("int"), (length * size).cast("int"))

    starts = F.sequence(rest, F.col("n_tokens") - width, F.lit(width).cast("long"))
    full = tokens.where(F.col("n_tokens") >= width).select(F.explode(F.transform(starts, lambda s: F.struct(
        (at + s).alias("sequence_id"), F.lit(width).cast("long").alias("length"), cut(s, F.lit(width)).alias("ids"),
        F.array(piece(s, F.lit(width), F.lit(0))).alias("pieces")))).alias("x")).select("x.*")

    short = tokens.where(rest > 0)
    places = arrange(short.select(at.alias("piece"), rest.alias("length")), width, per_partition)
    joined = short.select(at.alias("piece"), "doc_id", "n_tokens", cut(F.lit(0), rest).alias("ids")) \
        .join(places, "piece") \
        .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct(
            "offset", piece(F.lit(0), F.col("length"), F.col("offset")).alias("piece"), "ids"))).alias("x"))
    return full.unionByName(joined.select(
        "sequence_id", F.aggregate("x", F.lit(0).cast("long"), lambda a, x: a + x["piece"]["length"]).alias("length"),
        F.aggregate("x", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"),
        F.transform("x", lambda x: x["piece"]).alias("pieces")))
