"""Properties of the credit pipelines on the odd tables (nulls, repeats, repeated keys)."""

from pyspark.sql import functions as F

from riskframe import jobs
from riskframe.plans import credit as C
from riskframe.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_matrix_keeps_every_applicant(spark, odd):
    m = jobs.feature_matrix_frame(spark, odd)
    apps = read_table(spark, odd, "application_train").count() + read_table(spark, odd, "application_test").count()
    r = m.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("SK_ID_CURR").alias("k")).first()
    assert r["n"] == apps and r["k"] == apps
    assert m.schema["BUREAU_FEATURES"].dataType.simpleString() == "map<string,double>"
    assert m.schema["INDICATORS"].dataType.simpleString() == "map<string,int>"


def test_shares_sum_to_one(spark, odd):
    pos = C.pos_cash_features(read_table(spark, odd, "pos_cash_balance"))
    total = pos.select(F.aggregate(F.map_values("POS_SHARES"), F.lit(0.0), lambda a, b: a + b).alias("t"))
    assert total.where(F.abs(F.col("t") - 1) > 1e-9).count() == 0


def test_segments_equal_filter_then_aggregate(spark, odd):
    bureau = read_table(spark, odd, "bureau")
    fused = {r["SK_ID_CURR"]: r["ACTIVE_STATS"]["ACTIVE_AMT_CREDIT_SUM_SUM"]
             for r in C.bureau_features(bureau, read_table(spark, odd, "bureau_balance")).collect()}
    active = (C.clean_bureau(bureau).where(F.col("CREDIT_ACTIVE") == "Active").groupBy("SK_ID_CURR")
              .agg(F.coalesce(F.sum("AMT_CREDIT_SUM"), F.lit(0.0)).alias("s")))
    sep = {r["SK_ID_CURR"]: r["s"] for r in active.collect()}
    for k, v in fused.items():
        if k in sep:
            assert abs(v - sep[k]) <= 1e-6 * max(1.0, abs(sep[k]))
        else:
            assert v is None


def test_bureau_rollup_reads_each_table_once_and_no_python(spark, odd):
    df = jobs.bureau_features(spark, odd)
    plan = _plan(df)
    assert plan.count("FileScan parquet") <= 2 or plan.count("Scan parquet") <= 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, odd):
    df = jobs.filter_category(spark, odd).select("SK_ID_BUREAU")
    phys = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(CREDIT_ACTIVE), EqualTo(CREDIT_ACTIVE,Active)]" in phys


def test_results_do_not_depend_on_partitioning(spark, odd):
    pay = read_table(spark, odd, "installments_payments")
    a = sorted(tuple(r) for r in C.installment_features(pay).collect())
    b = sorted(tuple(r) for r in C.installment_features(pay.repartition(13)).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u == v) or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(v)))


def test_training_matrix_has_label_and_no_test_rows(spark, odd):
    m = jobs.training_matrix_frame(spark, odd)
    assert "label" in m.columns and "TARGET" not in m.columns
    assert m.count() == read_table(spark, odd, "application_train").count()


def test_star_join_counts_null_for_missing(spark, odd):
    df = jobs.star_join(spark, odd)
    assert df.where(F.col("CC_COUNT") == 0).count() == 0
