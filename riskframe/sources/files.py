"""CSV input and output, and validated ingestion of the raw credit tables.

CSV is read with a declared schema, never ``inferSchema``: inference costs an
extra pass over the data and can change a column's type from one file to the
next. Score files are written as headed, two-column CSV.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.tables import SchemaError, apply_schema, nan_to_null, table_path

MISSING_TOKENS = ("", "NA", "NaN")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, table: str = "csv") -> DataFrame:
    """Read headed CSV with declared column types; empty fields, NA and NaN become null.

    The header is checked against the schema first and a missing column
    raises :class:`SchemaError`. Text is kept exactly (no trimming), so a
    value with trailing spaces stays distinct.
    """
    header = spark.read.option("header", True).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise SchemaError(f"{table}: header lacks declared columns {missing}")
    as_text = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    raw = (spark.read.schema(as_text).option("header", True).option("mode", "FAILFAST")
           .option("nullValue", "").option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in header:
        v = F.col(f"`{c}`")
        v = F.when(v.isin(*MISSING_TOKENS[1:]), F.lit(None)).otherwise(v)
        cols.append(v.cast(declared.get(c, T.StringType())).alias(c))
    return nan_to_null(raw.select(*cols))


def write_csv(df: DataFrame, path: str) -> str:
    """Write headed CSV (quoted text, empty field for null) and return the path."""
    (df.write.mode("errorifexists").option("header", True).option("quoteAll", False)
     .option("nullValue", "").option("emptyValue", "\"\"").csv(path))
    return path


def write_scores(scores: DataFrame, path: str, key: str = "SK_ID_CURR", score: str = "TARGET") -> str:
    """Write an id/score file with exactly the columns ``key`` and ``score``.

    Doubles are written with their shortest exact text form, so reading the
    file back gives the same values.
    """
    return write_csv(scores.select(F.col(key).cast("long").alias(key),
                                   F.col(score).cast("double").alias(score)), path)


def read_scores(spark: SparkSession, path: str, key: str = "SK_ID_CURR", score: str = "TARGET") -> DataFrame:
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField(score, T.DoubleType())])
    return read_csv(spark, path, schema, "scores")


def faults(table: str, df: DataFrame) -> Column:
    """The columns that make a raw row unusable, sorted and joined by commas; empty for a good row.

    These are null ids and, for labelled applicants, a TARGET other than 0 and 1.
    """
    wrong = {c: F.col(c).isNull() for c in df.columns if c.startswith("SK_ID_")}
    if table == "application_train":
        wrong["TARGET"] = ~F.coalesce(F.col("TARGET").isin(0, 1), F.lit(False))
    return F.concat_ws(",", *[F.when(wrong[c], F.lit(c)) for c in sorted(wrong)])


def _typed(raw: DataFrame, table: str) -> DataFrame:
    return nan_to_null(apply_schema(raw, SCHEMAS[table], table) if table in SCHEMAS else raw)


def rejected_rows(raw: DataFrame, table: str, name: str | None = None) -> DataFrame:
    """The unusable rows of a raw table, ready for repair: what is wrong, the ids, and the whole row as JSON.

    ``table`` names the rules to follow and ``name`` the input, if it is called otherwise.
    """
    df = _typed(raw, table)
    own = {"LINE_NO": "long", "SK_ID_CURR": "long", "SK_ID_PREV": "long", "SK_ID_BUREAU": "long", "TARGET": "int"}
    return df.where(faults(table, df) != "").select(
        F.lit(name or table).alias("table"), faults(table, df).alias("reason"),
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in own.items()],
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("record"))


def ingest_table(spark: SparkSession, raw: DataFrame, table: str, out_dir: str) -> tuple[str, str]:
    """Validate one raw table and write typed rows and rejected rows separately.

    The declared schema is applied (a missing declared column raises), NaN
    becomes null, and every row goes to exactly one of the two outputs. See
    ``faults`` for what rejects a row.
    """
    df = _typed(raw, table)
    good_path, bad_path = f"{out_dir}/{table}", f"{out_dir}/{table}__rejected"
    df.where(faults(table, df) == "").write.mode("errorifexists").parquet(good_path)
    rejected_rows(raw, table).write.mode("errorifexists").parquet(bad_path)
    return good_path, bad_path


def ingest_summary(spark: SparkSession, written: dict[str, tuple[str, str]]) -> DataFrame:
    """``table, rows_read, rows_loaded, rows_rejected`` from the written files, empty tables included."""
    parts = []
    for table, paths in written.items():
        loaded, rejected = (spark.read.parquet(path).agg(F.count("*").alias("n")) for path in paths)
        parts += [loaded.select(F.lit(table).alias("table"), F.col("n").alias("loaded"), F.lit(0).cast("long").alias("rejected")),
                  rejected.select(F.lit(table).alias("table"), F.lit(0).cast("long").alias("loaded"), F.col("n").alias("rejected"))]
    return reduce(DataFrame.unionByName, parts).groupBy("table").agg(
        F.sum(F.col("loaded") + F.col("rejected")).alias("rows_read"), F.sum("loaded").alias("rows_loaded"), F.sum("rejected").alias("rows_rejected"))
