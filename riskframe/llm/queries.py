"""The operators of this subpackage, applied to whole tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import best_fit, hamming_search, html_text, line_dedup, mixing, packing, quality_rules, simhash, token_files, warc
from riskframe.llm.common import read


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer (by default that of words) in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors, by the Hamming distance of their sign codes, of every vector whose id is divisible by 100."""
    codes = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), hamming_search.sign_code("embedding").alias("code"))
    return hamming_search.nearest_codes(codes, codes.where("id % 100 = 0"), k=10)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that came earlier: doc_id, text, lines_removed and near_links."""
    return line_dedup.deduplicate_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token files of all documents and describes each document as read back."""
    path = token_files.write_token_files(read(spark, data_dir, "documents"), tokenizer_file())
    return token_files.stored_documents(spark, path)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract(read(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    taken = mixing.mix(mixing.measured(read(spark, data_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    return quality_rules.report(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists the records as read back."""
    return warc.read_index(spark, warc.write_archive(read(spark, data_dir, "pages")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 tokens and lists the pieces as they stand there."""
    return packing.piece_digests(packing.pack(read(spark, data_dir, "documents"), tokenizer_file()))


def best_fit_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into as few sequences as possible and lists the pieces as they stand there."""
    sequences = best_fit.pack(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.piece_digests(sequences).select(
        "doc_id", F.ceil(F.col("start") / packing.WIDTH).cast("int").alias("piece"),
        "start", "length", "ids_crc32", "sequence_id", "offset")
