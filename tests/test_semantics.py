"""Hand-computed cases for the missing-value, ratio, encoding and metric rules."""

import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions import expressions as X
from riskframe.operators import aggregate as A
from riskframe.operators import encode as E
from riskframe.operators import metrics as M
from riskframe.operators import preprocess as P
from riskframe.operators import profile as Pr
from riskframe.operators.folds import kfold_assign, stratified_kfold_assign
from riskframe.sources.tables import nan_to_null


def test_nan_becomes_null_before_sums(spark):
    df = nan_to_null(spark.createDataFrame([(1, 1.0), (1, float("nan"))], "k long, v double"))
    r = df.groupBy("k").agg(A.stat("SUM", "v").alias("s"), A.stat("MAX", "v").alias("m")).first()
    assert r["s"] == 1.0 and r["m"] == 1.0


def test_capped_ratio_and_zero_denominators(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (-5.0, 0.0), (500.0, 1.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(X.capped_ratio("a", "b", 100)).collect()]
    assert got == [100.0, None, None, 500.0, None]
    got = [r[0] for r in df.select(X.safe_ratio("a", "b")).collect()]
    assert got == [None, None, None, 500.0, None]


def test_floor_keeps_null_positive_part_zeroes_it(spark):
    df = spark.createDataFrame([(-3.0,), (None,), (4.0,)], "x double")
    assert [r[0] for r in df.select(X.floor_at("x", 0)).collect()] == [0.0, None, 4.0]
    assert [r[0] for r in df.select(X.positive_part("x")).collect()] == [0.0, 0.0, 4.0]


def test_all_null_group_statistics(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 1.0), (2, 3.0), (3, 7.0)], "k long, v double")
    spec = [("v", ["SUM", "MEAN", "VAR", "SIZE", "NUNIQUE"])]
    rows = {r["k"]: r for r in A.group_agg(df, "k", spec).collect()}
    assert (rows[1]["v_SUM"], rows[1]["v_MEAN"], rows[1]["v_VAR"], rows[1]["v_SIZE"], rows[1]["v_NUNIQUE"]) == \
        (0.0, None, None, 2, 0)
    assert rows[2]["v_VAR"] == 2.0 and rows[3]["v_VAR"] is None


def test_null_keys_are_dropped(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 2.0)], "k long, v double")
    assert A.group_agg(df, "k", [("v", ["SUM"])]).count() == 1


def test_segment_sum_distinguishes_no_rows_from_null_values(spark):
    df = spark.createDataFrame([(1, "Active", None), (1, "Closed", 2.0), (2, "Closed", 5.0)],
                               "k long, s string, v double")
    masks = {"ACTIVE_": F.col("s") == "Active"}
    rows = {r["k"]: r for r in df.groupBy("k").agg(*A.segment_columns([("v", ["SUM"])], masks)).collect()}
    assert rows[1]["ACTIVE_v_SUM"] == 0.0 and rows[2]["ACTIVE_v_SUM"] is None


def test_two_level_share_is_mean_of_credit_means(spark):
    from riskframe.plans.credit import monthly_rollup
    bb = spark.createDataFrame([(10, -1, "A"), (10, -2, "A"), (10, -3, "A"), (11, -1, "R")],
                               "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    monthly, levels = monthly_rollup(bb)
    credits = spark.createDataFrame([(1, 10), (1, 11), (1, 12)], "SK_ID_CURR long, SK_ID_BUREAU long")
    joined = credits.join(monthly, "SK_ID_BUREAU", "left")
    share_a = joined.agg(F.avg(F.element_at("STATUS_SHARES", levels.index("A") + 1))).first()[0]
    assert share_a == 0.5


def test_one_hot_with_missing_bucket(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a")], "id long, c string")
    enc, levels = E.one_hot(df, ["c"], nan_level=True, keep=["id"])
    rows = {r["id"]: r["INDICATORS"] for r in enc.collect()}
    assert levels == {"c": ["a", "b"]}
    assert rows[1] == {"c_a": 0, "c_b": 1, "c_nan": 0}
    assert rows[2] == {"c_a": 0, "c_b": 0, "c_nan": 1}
    assert rows[3] == {"c_a": 1, "c_b": 0, "c_nan": 0}


def test_factorize_by_first_appearance(spark):
    df = spark.createDataFrame([(1, "Y"), (2, "N"), (3, None), (4, "Y")], "pos long, f string")
    got = [r["f"] for r in E.factorize(df, ["f"], ["pos"]).orderBy("pos").collect()]
    assert got == [0, 1, -1, 0]


def test_downcast_strict_bounds():
    assert Pr.narrowest_integer_type(0, 126) == "tinyint"
    assert Pr.narrowest_integer_type(0, 127) == "smallint"
    assert Pr.narrowest_integer_type(0, 3_000_000_000) == "bigint"
    assert Pr.narrowest_integer_type(None, None) == "int"


def test_downcast_plan_matches_rule(spark):
    df = spark.createDataFrame([(126, 127, 3_000_000_000, 1.5)], "a long, b long, c long, d double")
    plan = {r["column"]: r["spark_type"] for r in Pr.downcast_plan(df).collect()}
    assert plan == {"a": "tinyint", "b": "smallint", "c": "bigint", "d": "float"}


def test_missing_report_rounds_last(spark):
    rows = [(None,)] + [(1,)] * 399
    df = spark.createDataFrame(rows, "x long")
    r = Pr.missing_report(df).first()
    assert (r["column"], r["missing"], r["percent"], r["rank"]) == ("x", 1, 0.2, 1)


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert P.exact_medians(df, ["x"]) == {"x": 2.5}


def test_exact_median_with_heavy_ties(spark):
    vals = [0.0] * 500 + [1.0] * 499 + [5.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert P.exact_medians(df, ["x"]) == {"x": 0.5}


def test_scale_population_sd_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = P.fit_scaler(df, ["a", "b"])
    got = [tuple(r) for r in P.scale(df, stats).collect()]
    assert got == [(-1.0, 0.0), (1.0, 0.0)]


def test_seeded_hash_value(spark):
    assert spark.range(1).select(X.seeded_hash(F.lit(7), 42)).first()[0] == 1409445407


def test_folds_partition_rows_and_stratify(spark):
    df = spark.range(1000).select(F.col("id").alias("SK_ID_CURR"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    k = kfold_assign(df)
    assert k.where(~F.col("fold").between(1, 5)).count() == 0 and k.count() == 1000
    s = stratified_kfold_assign(df, "y")
    sizes = s.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in sizes if r["y"] == y]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_stratified_order_is_hash_then_id(spark):
    df = spark.range(50).select(F.col("id").alias("SK_ID_CURR"), F.lit(0).alias("y"))
    got = {r["SK_ID_CURR"]: r["fold"] for r in stratified_kfold_assign(df, "y").collect()}
    hashes = {r[0]: r[1] for r in df.select("SK_ID_CURR", X.seeded_hash("SK_ID_CURR")).collect()}
    order = sorted(hashes, key=lambda i: (hashes[i], i))
    assert all(got[i] == n % 5 + 1 for n, i in enumerate(order))


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)], "score double, label int")
    assert M.roc_auc(df).first()["auc"] == 0.875
    assert M.roc_auc_binned(df).first()["auc"] == pytest.approx(0.875, rel=0.005)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "score double, label int")
    assert M.roc_auc(df).first()["auc"] is None


def test_auc_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 40)), rnd.randint(0, 1)) for _ in range(600)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "score double, label int")
    assert M.roc_auc(df, ranges=7).first()["auc"] == pytest.approx(brute, rel=1e-12)


def test_early_stopping_patience(spark):
    curve = spark.createDataFrame([(1, 0.6), (2, 0.7), (3, 0.69), (4, 0.68), (5, 0.9)], "round int, auc double")
    r = M.best_round(curve, patience=2).first()
    assert (r["best_round"], r["last_round"]) == (2, 4)


def test_logloss_accuracy(spark):
    df = spark.createDataFrame([(0.5, 0), (0.9, 1)], "score double, label int")
    r = M.logloss_accuracy(df).first()
    assert r["accuracy"] == 1.0
    assert r["logloss"] == pytest.approx((math.log(2) - math.log(0.9)) / 2)


def test_exact_medians_of_many_values_need_several_passes(spark, monkeypatch):
    monkeypatch.setattr(P, "ACCURACY", 20)
    df = spark.range(5000).select(
        F.pmod(F.xxhash64("id"), F.lit(100_003)).cast("double").alias("spread"),
        F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id"), F.lit(3)).cast("double")).alias("tied"),
        F.lit(None).cast("double").alias("empty"))
    rows = df.toPandas()
    assert P.exact_medians(df, df.columns) == {"spread": rows["spread"].median(), "tied": rows["tied"].median()}


def test_stored_text_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, "nan"), (1, None), (1, "a"), (1, "a")], "k int, c string")
    encoded, levels = E.one_hot(df, ["c"])
    assert [r["INDICATORS"] for r in encoded.orderBy(F.col("INDICATORS")["c_a"]).collect()] == [{"c_a": 0, "c_nan": 1}] * 2 + [{"c_a": 1, "c_nan": 0}] * 2
    shares = df.groupBy("k").agg(A.share_map(levels).alias("s")).first()["s"]
    assert shares == {"c_a_MEAN": 0.5, "c_nan_MEAN": 0.5}


def test_unusable_rows_are_listed_with_their_faults(spark, tmp_path):
    from riskframe.sources.files import ingest_summary, ingest_table, rejected_rows
    from riskframe.sources.schemas import SCHEMAS
    empty = spark.createDataFrame([], SCHEMAS["application_train"])
    rows = spark.createDataFrame([(1, 0), (2, 3), (None, None), (None, 1), (5, 1)], "SK_ID_CURR long, TARGET int")
    raw = rows.unionByName(empty, allowMissingColumns=True)
    found = rejected_rows(raw, "application_train", "delivery").collect()
    assert sorted((r["reason"], r["SK_ID_CURR"], r["TARGET"]) for r in found if r["reason"] != "SK_ID_CURR,TARGET") == [("SK_ID_CURR", None, 1), ("TARGET", 2, 3)]
    assert len(found) == 3 and all('"AMT_CREDIT":null' in r["record"] and r["table"] == "delivery" for r in found)
    written = {"full": ingest_table(spark, raw, "application_train", f"{tmp_path}/a"), "empty": ingest_table(spark, empty, "application_train", f"{tmp_path}/b")}
    assert sorted(tuple(r) for r in ingest_summary(spark, written).collect()) == [("empty", 0, 0, 0), ("full", 5, 2, 3)]
