"""A content-addressed web archive.

Payload bytes are stored once, under their SHA-256 digest. Record headers are
stored exactly as text in a table of their own. A join of the two gives back
the original WARC records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import written
from riskframe.session import new_output_dir

#: The date of records whose time of capture is not known.
NO_DATE = "1970-01-01T00:00:00Z"
#: Revisiting pages whose ids may be sent to every executor; beyond it the ids are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of the bytes in upper-case base32, five hexadecimal digits (four characters) at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), row.cast("string"), F.lit(">"))


def _header(date: str) -> Column:
    """The header block of a record; the URL has its line breaks escaped, so that it stays one field."""
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("record_type") == "revisit"
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("row"))), field("WARC-Date", F.lit(date)), field("WARC-Target-URI", url),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, field("WARC-Refers-To", _record_id(F.col("first.page_id"), F.col("first.row")))).otherwise(F.lit("")),
        F.when(revisit, field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))), F.lit("\r\n"))


def write_archive(pages: DataFrame, min_revisit_bytes: int = 0, broadcast_ids: int = BROADCAST_IDS, date: str = NO_DATE) -> str:
    """Writes an archive of ``pages`` (page_id, url, html) to the shared folder and returns its path.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest page_id is a response and the others revisit it;
    smaller payloads are all responses. ``date`` is the time of capture that all
    records get. A record's id names its page and its row. A null html is an empty payload, a null
    url or page_id an empty field. Every row gives a record: rows that repeat
    both page_id and payload have the same type, and none revisits itself. An
    empty table gives an empty archive.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    source = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    facts = written(source.select("page_id", F.col("url").cast("string").alias("url"), "digest",
                                  base32_sha1(F.col("payload")).alias("sha1"), F.length("payload").cast("long").alias("bytes"),
                                  F.monotonically_increasing_id().alias("row")), "archive-facts")
    first = facts.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(
        F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "row"))).alias("first"))
    headers = facts.join(first, "digest", "left").withColumn(
        "record_type", F.when(F.col("first.page_id") < F.col("page_id"), "revisit").otherwise("response")) \
        .withColumn("refers_to", F.when(F.col("record_type") == "revisit", F.col("first.page_id")))
    path = new_output_dir(spark, "archive")
    headers.select("page_id", "digest", "record_type", "refers_to", _header(date).alias("header")) \
        .write.option("compression", "zstd").parquet(f"{path}/headers")

    revisits = spark.read.parquet(f"{path}/headers").where("record_type = 'revisit'").select("page_id", "digest")
    if revisits.count() <= broadcast_ids:
        revisits = F.broadcast(revisits)
    source.join(revisits, ["page_id", "digest"], "left_anti").select("digest", "page_id", "payload") \
        .write.option("compression", "zstd").parquet(f"{path}/payloads")
    return path


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(digest, page_id, payload) of every stored payload; reading fails if the bytes do not match their digest."""
    stored = spark.read.parquet(f"{path}/payloads")
    right = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    return stored.withColumn("payload", F.when(right, F.col("payload")).otherwise(
        F.raise_error(F.lit("archive: payload bytes do not match their digest")).cast("binary")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, record): the original WARC records as bytes, in no particular order.

    A response is joined to its payload; a revisit has a header only, as it
    was written.
    """
    headers = spark.read.parquet(f"{path}/headers")
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    body = read_payloads(spark, path).select(F.col("digest").alias("stored"), "payload").dropDuplicates(["stored"])
    return headers.join(body, (F.col("digest") == F.col("stored")) & (F.col("record_type") == "response"), "left").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), F.coalesce("payload", F.encode(F.lit(""), "UTF-8")), end).alias("record"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Per record, from the stored bytes: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Payloads are measured where they are read, so only their measures are
    joined to the headers. Type and reference come from the header text.
    """
    measures = written(read_payloads(spark, path).select(
        "digest", F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest")).dropDuplicates(["digest"]), "archive-measures")
    refers = F.regexp_extract("header", r"(?md)^WARC-Refers-To: <urn:page:(-?\d+):\d+>\r$", 1)
    headers = spark.read.parquet(f"{path}/headers").select(
        "page_id", "digest", F.regexp_extract("header", r"(?md)^WARC-Type: (\w+)\r$", 1).alias("record_type"),
        F.when(refers != "", refers.cast("long")).alias("refers_to"))
    return headers.join(measures, "digest") \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
