"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns documents again; the last returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import line_dedup, mixing, packing, quality_rules, simhash
from riskframe.llm.common import read, written
from riskframe.llm.queries import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.cascade(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that came earlier; a document that loses all its lines goes."""
    cut = line_dedup.deduplicate_lines(docs)
    return cut.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id.

    A row without a doc_id is compared like any other, and stays if no row of
    its group has one. Of rows that repeat a doc_id, one stays.
    """
    rows = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    first = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first"))
    return rows.join(first.select("first.__row"), "__row", "left_semi").select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row as often as the mix of sources takes it.

    Rows are drawn one by one, those that repeat a doc_id too. A row without a
    doc_id is drawn by a hash of its text.
    """
    rows = docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "source", "text", F.struct(*docs.columns).alias("row"))
    taken = mixing.mix(mixing.measured(rows, "row"), also=("row",)).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens that hold all documents."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near copies", near_copies),
    ("source mix", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is a table in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
