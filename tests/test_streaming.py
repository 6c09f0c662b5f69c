"""The streaming rollup equals the batch rollup, across batches and a restart."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskframe.plans.credit import installment_features
from riskframe.sources.tables import read_table
from riskframe.streaming.installments import (
    column_order, latest_result, read_manifest, start_installment_stream, streaming_aggregates, upsert_sink)


def test_stream_restart_matches_batch(spark, odd):
    pay = read_table(spark, odd, "installments_payments", clean_nan=False)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{work}/src"
    # Three arrival files in hash order of the row content, so batches mix applicants.
    parts = pay.withColumn("__p", F.pmod(F.xxhash64(*pay.columns), F.lit(3)))
    for i in range(3):
        parts.where(F.col("__p") == i).drop("__p").write.parquet(f"{work}/stage{i}")
    os.makedirs(src)

    def arrive(i):
        pq.write_table(spark.read.parquet(f"{work}/stage{i}").toArrow(), f"{src}/installments_payments_{i}.parquet")

    for i in range(2):
        arrive(i)

    q = start_installment_stream(spark, src, f"{work}/table", f"{work}/ckpt", files_per_batch=1)
    q.awaitTermination()
    first = latest_result(spark, f"{work}/table").count()
    assert first > 0

    arrive(2)
    q = start_installment_stream(spark, src, f"{work}/table", f"{work}/ckpt", files_per_batch=1)
    q.awaitTermination()

    got = sorted(tuple(r) for r in column_order(latest_result(spark, f"{work}/table")).collect())
    want = sorted(tuple(r) for r in installment_features(read_table(spark, odd, "installments_payments")).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(y)))


def test_stream_reads_a_folder_of_part_files(spark, odd, tmp_path):
    from riskframe import jobs
    table = read_table(spark, odd, "installments_payments", clean_nan=False).limit(3000)
    table.repartition(3).write.parquet(f"{tmp_path}/installments_payments.parquet")
    streamed = jobs.installment_features_stream(spark, str(tmp_path))
    assert streamed.count() == jobs.installment_features(spark, str(tmp_path)).count() > 0


def test_a_batch_rewrites_only_the_buckets_it_changed(spark, odd, tmp_path):
    pay = read_table(spark, odd, "installments_payments").where("SK_ID_CURR is not null")
    result, table = streaming_aggregates(pay), f"{tmp_path}/table"
    write = upsert_sink(table, buckets=8)
    write(result, 0)
    first = read_manifest(spark, table)
    files = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    assert len(first["folders"]) == 8

    one = result.orderBy("SK_ID_CURR").limit(1).withColumn("INSTAL_COUNT", F.lit(-1).cast("long"))
    for batch in (1, 1, 2, 3):  # the second run of batch 1 is a replay
        write(one, batch)
        now = read_manifest(spark, table)
        changed = [b for b, folder in now["folders"].items() if folder != first["folders"][b]]
        assert now["batch"] == batch and len(changed) == 1
    assert len([f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet") and f not in files]) <= 2
    rows = {r["SK_ID_CURR"]: r["INSTAL_COUNT"] for r in latest_result(spark, table).collect()}
    want = {r["SK_ID_CURR"]: r["INSTAL_COUNT"] for r in result.collect()} | {one.first()["SK_ID_CURR"]: -1}
    assert rows == want
    write(one.where("false"), 4)
    assert read_manifest(spark, table)["batch"] == 3
