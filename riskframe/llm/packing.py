"""Packing documents into training sequences of a fixed number of tokens.

All documents form one stream of ids, which is cut every ``width`` tokens.
The place of a document follows from two prefix sums: one inside the task that
tokenised it, one over the totals of the tasks. Each reader cuts its stretch of
the stream by itself; only windows that lie across two stretches are put
together from boundary records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import written
from riskframe.llm.tokens import tokenized

WIDTH = 2048
PIECES = "array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"


def padded_length(length: Column, width: int = WIDTH) -> Column:
    """The stored length of a sequence: ``width``, or its own length if that is a power of two."""
    power = F.bit_count(length) == 1
    return F.when(power, length).otherwise(F.lit(width)).cast("long")


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 1, width: int = WIDTH) -> DataFrame:
    """Sequences of ``width`` tokens that hold every token of ``docs`` once.

    Returns sequence_id, length (its tokens; only the last sequence can be
    shorter than ``width``), padded_length, ids (little-endian unsigned, two
    bytes each, or four for vocabularies over 65,536) and pieces: which part of
    which document stands at which offset. Documents keep the order of the
    input's partitions. Null and empty texts are a lone end id. Rows that
    repeat a doc_id are packed as often as they occur. An empty table gives no
    sequence.
    """
    tokens, dtype = tokenized(docs, tokenizer_file, end_id)
    size = dtype.itemsize
    totals = sorted(tokens.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row for each task
    sums = np.cumsum([0] + [n for _, n in totals])
    first = {part: int(at) for (part, _), at in zip(totals, sums)}

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        window, end, held, ids = None, None, [], []

        def close() -> tuple:
            data = b"".join(ids)
            return window, held[0]["offset"], len(data) // size, data, list(held)

        for batch in batches:
            out = []
            for doc_id, part, start, n, data in zip(*(batch[c] for c in ("doc_id", "part", "start", "n_tokens", "ids"))):
                at, done = first[part] + start, 0
                while done < n:
                    if held and (at + done != end or (at + done) // width != window):
                        out.append(close())
                        held, ids = [], []
                    window, offset = divmod(at + done, width)
                    take = min(n - done, width - offset)
                    held.append({"doc_id": doc_id, "start": done, "length": take, "offset": offset, "doc_tokens": n})
                    ids.append(data[done * size:(done + take) * size])
                    done += take
                    end = at + done
            yield pd.DataFrame(out, columns=columns)
        if held:
            yield pd.DataFrame([close()], columns=columns)

    columns = ["sequence_id", "at", "length", "ids", "pieces"]
    stretches = written(tokens.mapInPandas(cut, f"sequence_id long, at long, length long, ids binary, pieces {PIECES}"), "sequences")
    whole = stretches.where(F.col("length") == width).drop("at")
    parts = stretches.where(F.col("length") < width).groupBy("sequence_id") \
        .agg(F.sort_array(F.collect_list(F.struct("at", "length", "ids", "pieces"))).alias("x"))
    joined = parts.select(
        "sequence_id", F.aggregate("x", F.lit(0).cast("long"), lambda a, x: a + x["length"]).alias("length"),
        F.aggregate("x", F.lit(b""), lambda a, x: F.concat(a, x["ids"])).alias("ids"),
        F.flatten(F.transform("x", lambda x: x["pieces"])).alias("pieces"))
    return whole.unionByName(joined).select("sequence_id", "length", padded_length(F.col("length"), width).alias("padded_length"), "ids", "pieces")


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row for each piece, with the checksum of its ids as the sequence holds them (as 32-bit integers)."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for sequence_id, length, data, pieces in zip(*(batch[c] for c in ("sequence_id", "length", "ids", "pieces"))):
                ids = np.frombuffer(data, dtype=f"<u{len(data) // length}").astype("<u4")
                rows += [(p["doc_id"], p["start"], p["length"], zlib.crc32(ids[p["offset"]:p["offset"] + p["length"]].tobytes()),
                          p["doc_tokens"], sequence_id, p["offset"]) for p in pieces]
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return sequences.select("sequence_id", "length", "ids", "pieces").mapInPandas(digest, ", ".join(f"{c} long" for c in columns))
