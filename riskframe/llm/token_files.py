"""Files of token ids in a compact, quickly decoded form.

Ids are numbered by their frequency in the whole corpus, so that the frequent
ones fit into one byte. A number takes one byte or, if it is larger, the full
width of the vocabulary; which of the two is a bit in separate control bytes.
A control byte describes eight numbers, so a table with 256 rows tells a reader
where each of them begins, and numpy decodes a whole document without a loop.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tokens import tokenized
from riskframe.session import new_output_dir

#: For each control byte, the bits of its eight numbers (1: full width).
CONTROL_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def encode_ranks(ranks: np.ndarray, wide: int) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some numbers; large ones take ``wide`` bytes."""
    large = ranks > 255
    lengths = np.where(large, wide, 1)
    begins = np.cumsum(lengths) - lengths
    data = np.zeros(int(lengths.sum()), dtype=np.uint8)
    data[begins] = ranks & 255
    for i in range(1, wide):
        data[begins[large] + i] = ranks[large] >> (8 * i) & 255
    return np.packbits(large, bitorder="little").tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int, wide: int) -> np.ndarray:
    """The numbers that ``encode_ranks`` stored."""
    large = CONTROL_BITS[np.frombuffer(control, dtype=np.uint8)].ravel()[:n].astype(bool)
    lengths = np.where(large, wide, 1)
    begins = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data, dtype=np.uint8)
    ranks = raw[begins].astype(np.uint32)
    for i in range(1, wide):
        ranks[large] |= raw[begins[large] + i].astype(np.uint32) << (8 * i)
    return ranks


def _id_counts(tokens: DataFrame, dtype: np.dtype) -> dict[int, int]:
    """How often each id occurs; one row for each id of the vocabulary at most reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for data in batch["ids"]:
                new = np.bincount(np.frombuffer(data, dtype=dtype))
                if len(new) > len(counts):
                    counts = np.pad(counts, (0, len(new) - len(counts)))
                counts[:len(new)] += new
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"id": used, "n": counts[used]})

    return dict(tokens.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect())


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> str:
    """Writes the ids of all documents in ascending doc_id order and returns the folder.

    Below it, ``ranks`` lists the ids by falling frequency (ties: by id) and
    ``blocks`` has a row for each document: block (files in order), doc_id,
    n_tokens, control and data. Every document ends with ``end_id``; a null
    text has only that. Documents of one doc_id stand together. An empty table
    gives files without rows.
    """
    spark = docs.sparkSession
    tokens, dtype = tokenized(docs, tokenizer_file, end_id)
    counts = _id_counts(tokens, dtype)
    order = np.array(sorted(counts, key=lambda i: (-counts[i], i)), dtype=np.int64)
    rank_of = np.zeros(int(order.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[order] = np.arange(len(order), dtype=np.uint32)
    path, wide = new_output_dir(spark, "token-files"), dtype.itemsize
    spark.createDataFrame([(i, int(x), wide) for i, x in enumerate(order)], "rank long, id long, wide int").coalesce(1).write.parquet(f"{path}/ranks")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coded = [encode_ranks(rank_of[np.frombuffer(x, dtype=dtype)], wide) for x in batch["ids"]]
            yield pd.DataFrame({"block": TaskContext.get().partitionId(), "doc_id": batch["doc_id"], "n_tokens": batch["n_tokens"],
                                "control": [c for c, _ in coded], "data": [d for _, d in coded]})

    tokens.select("doc_id", "n_tokens", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInPandas(encode, "block long, doc_id long, n_tokens long, control binary, data binary") \
        .write.option("compression", "zstd").parquet(f"{path}/blocks")
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(block, doc_id, n_tokens, ids) of every document; ids are little-endian unsigned 32-bit integers."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()  # one row for each id in use
    ids = np.array([r["id"] for r in ranks], dtype="<u4")
    wide = ranks[0]["wide"] if ranks else 1

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [ids[decode_ranks(c, d, n, wide)].tobytes() for c, d, n in zip(batch["control"], batch["data"], batch["n_tokens"])]
            yield pd.DataFrame({"block": batch["block"], "doc_id": batch["doc_id"], "n_tokens": batch["n_tokens"], "ids": texts})

    return spark.read.parquet(f"{path}/blocks").mapInPandas(decode, "block long, doc_id long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    Starts are prefix sums inside each block plus the totals of the blocks
    before it, of which there is one for each file.
    """
    checksum = F.crc32("ids")
    docs = read_token_files(spark, path).select("block", "doc_id", "n_tokens", checksum.alias("ids_crc32"))
    inside = Window.partitionBy("block").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    totals = spark.read.parquet(f"{path}/blocks").groupBy("block").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("block", F.coalesce(before, F.lit(0)).alias("offset"))
    return docs.join(offsets, "block").select(
        "doc_id", (F.col("offset") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"), "n_tokens", "ids_crc32")
