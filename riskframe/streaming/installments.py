"""Instalment features kept current while payment rows arrive as a stream.

Structured Streaming aggregates the payment rows per applicant with the same
statistics as the batch rollup; Spark keeps the running aggregation buffers
in its checkpointed state store, so a stop and restart resumes from the last
committed micro-batch without losing or double-counting rows. Each
micro-batch emits only the applicants it changed (update mode), and a
``foreachBatch`` sink upserts them into the result table.

The result table lies in buckets of applicants, by a hash of their id. A
micro-batch rewrites only the buckets it changed, into a folder of its own, and
then commits a manifest that names the current folder of every bucket. Readers
follow the latest manifest. A replayed batch starts from the manifest before it
and writes the same again, which makes the sink idempotent.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators import aggregate as A
from riskframe.plans import credit as C
from riskframe.sources.schemas import SCHEMAS
from riskframe.sources.tables import nan_to_null

KEY = "SK_ID_CURR"
#: Buckets of a new result table; one should fill a few files of 100 MB at most.
BUCKETS = 64


def streaming_aggregates(payments: DataFrame) -> DataFrame:
    """The instalment rollup written with stream-safe aggregates.

    Distinct counts are not allowed on streams, so NUNIQUE becomes the size
    of the per-applicant set of values (small: a handful of versions).
    """
    rows = C.payment_columns(payments).where(F.col(KEY).isNotNull())
    cols = []
    for c, funcs in C.INSTALMENT_SPEC:
        for f in funcs:
            name = f"INSTAL_{c}_{f}"
            if f == "NUNIQUE":
                cols.append(F.size(F.collect_set(F.col(c))).cast("long").alias(name))
            else:
                cols.append(A.stat(f, c).alias(name))
    return rows.groupBy(KEY).agg(*cols, F.count(F.lit(1)).alias("INSTAL_COUNT"))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path class and the file system of a folder."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    return hadoop.fs.Path, hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_manifest(spark: SparkSession, table_dir: str, before: int | None = None) -> dict | None:
    """The latest manifest (of a batch earlier than ``before``): batch, number of buckets, and each bucket's folder."""
    path, fs = _file_system(spark, table_dir)
    if not fs.exists(path(table_dir)):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(path(table_dir))]
    batches = [int(name[1:-5]) for name in names if name.startswith("m") and name.endswith(".json")]
    batches = [batch for batch in batches if before is None or batch < before]
    if not batches:
        return None
    return json.loads(spark.read.text(f"{table_dir}/m{max(batches):012d}.json", wholetext=True).first()[0])


def _commit(spark: SparkSession, table_dir: str, manifest: dict) -> None:
    """Writes a manifest under another name first, so that readers see all of it or nothing."""
    path, fs = _file_system(spark, table_dir)
    final = path(f"{table_dir}/m{manifest['batch']:012d}.json")
    draft = path(f"{table_dir}/.m{manifest['batch']:012d}.draft")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    if fs.exists(final):  # a replayed batch whose manifest says the same
        fs.delete(draft, False)
    elif not fs.rename(draft, final):
        raise OSError(f"cannot commit {final}")


def latest_result(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The result table as of the last committed batch, or None before the first."""
    manifest = read_manifest(spark, table_dir)
    return spark.read.parquet(*[f"{table_dir}/{folder}" for folder in manifest["folders"].values()]) if manifest else None


def upsert_sink(table_dir: str, buckets: int = BUCKETS):
    """``foreachBatch`` function: merge changed applicants into their buckets of the result table.

    An existing table keeps its number of buckets. Folders that this sink wrote
    are removed once two later manifests do without them, so a reader of the
    manifest before the last one is not disturbed; folders of earlier runs stay.
    """
    written: set[str] = set()
    past: list[dict] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_manifest(spark, table_dir, before=batch_id) or {"buckets": buckets, "folders": {}}
        bucket = F.pmod(F.xxhash64(KEY), F.lit(before["buckets"])).cast("int").alias("bucket")
        batch = batch.select("*", bucket).persist()
        try:
            changed = sorted(r["bucket"] for r in batch.select("bucket").distinct().collect())
            if not changed:
                return
            merged = batch
            old = [f"{table_dir}/{before['folders'][str(b)]}" for b in changed if str(b) in before["folders"]]
            if old:
                merged = spark.read.parquet(*old).select("*", bucket).join(batch.select(KEY), KEY, "left_anti").unionByName(batch)
            merged.repartition(max(1, len(changed)), "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/b{batch_id:012d}")
        finally:
            batch.unpersist()
        new = {str(b): f"b{batch_id:012d}/bucket={b}" for b in changed}
        written.update(new.values())
        past.append({"batch": batch_id, "buckets": before["buckets"], "folders": before["folders"] | new})
        _commit(spark, table_dir, past[-1])
        if len(past) > 2:
            path, fs = _file_system(spark, table_dir)
            for folder in (set(past.pop(0)["folders"].values()) & written) - {f for m in past for f in m["folders"].values()}:
                fs.delete(path(f"{table_dir}/{folder}"), True)
                written.discard(folder)

    return write


def start_installment_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                             glob: str = "installments_payments{,_[0-9]*}.parquet", files_per_batch: int | None = None,
                             available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the stream over payment rows that appear in ``source_dir``, in Parquet files or folders of part files."""
    reader = spark.readStream.schema(SCHEMAS["installments_payments"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    payments = nan_to_null(reader.parquet(f"{source_dir.rstrip('/')}/{glob}"))
    writer = (streaming_aggregates(payments).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(upsert_sink(table_dir, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def column_order(df: DataFrame) -> DataFrame:
    names = [KEY] + A.spec_names(C.INSTALMENT_SPEC, "INSTAL_") + ["INSTAL_COUNT"]
    return df.select(*names)
