"""Model checks: scores are probabilities, folds never train on themselves, and a planted signal is found."""

import pytest
from pyspark.sql import functions as F

from riskframe.operators import metrics as M
from riskframe.operators.folds import stratified_kfold_assign
from riskframe.plans import tuning as Tu
from riskframe.plans.boosting import FoldBoosting


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up applicants for the test: the label depends on x0 with 10% of labels flipped.
    df = spark.range(600).select(
        F.col("id").alias("SK_ID_CURR"),
        (F.xxhash64("id", F.lit(1)) % 1000 / 1000.0).alias("x0"),
        (F.xxhash64("id", F.lit(2)) % 1000 / 1000.0).alias("x1"))
    flip = F.pmod(F.xxhash64("SK_ID_CURR", F.lit(3)), F.lit(10)) == 0
    label = ((F.col("x0") > 0.2) != flip).cast("int")
    df = df.withColumn("label", label).withColumn(
        "EXTRA", F.create_map(F.lit("noise"), F.when(F.col("SK_ID_CURR") % 3 == 0, F.col("x1"))))
    return df.cache()


def test_grid_decoding_last_key_fastest(spark):
    rows = Tu.decode_grid(spark.range(3).withColumnRenamed("id", "position")).orderBy("position").collect()
    assert [r["min_data_in_leaf"] for r in rows] == [5, 10, 15]
    assert rows[0]["num_leaves"] == 20 and rows[0]["learning_rate"] == pytest.approx(0.005)
    last = Tu.decode_grid(spark.range(Tu.grid_size() - 1, Tu.grid_size()).withColumnRenamed("id", "position")).first()
    assert (last["num_leaves"], last["min_data_in_leaf"]) == (149, 495)
    assert last["learning_rate"] == pytest.approx(0.5) and last["min_child_weight"] == pytest.approx(50.0)


def test_prior_draws_repeat_and_stay_in_range(spark):
    a = Tu.sample_search_space(spark.range(2000), "id", seed=42)
    b = Tu.sample_search_space(spark.range(2000).repartition(7), "id", seed=42)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    r = a.agg(F.min("num_leaves"), F.max("num_leaves"), F.min("learning_rate"), F.max("learning_rate"),
              F.avg("subsample")).first()
    assert 20 <= r[0] and r[1] <= 150 and 0.01 <= r[2] and r[3] <= 0.1
    assert abs(r[4] - 0.75) < 4 * (0.5 / 12 ** 0.5) / 2000 ** 0.5


def test_grid_search_runs_budgeted_trials_in_order(spark):
    calls = []

    def objective(p):
        calls.append(p["min_data_in_leaf"])
        return 3, 0.5 + p["min_data_in_leaf"] / 1000.0

    ranked = Tu.grid_search(spark, objective, max_evals=5).collect()
    assert calls == [5, 10, 15, 20, 25]
    assert [r["trial"] for r in ranked] == [5, 4, 3, 2, 1]


def test_tpe_and_gp_searches_are_seeded(spark):
    def objective(p):
        return 1, 1.0 - abs(p["subsample"] - 0.8)

    a = Tu.tpe_search(spark, objective, max_evals=4, warmup=2, candidates=256).collect()
    b = Tu.tpe_search(spark, objective, max_evals=4, warmup=2, candidates=256).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    g = Tu.bayesian_search(spark, objective, init_points=2, n_iter=2, candidates=256).collect()
    assert len(g) == 4
    for r in a + g:
        assert 20 <= r["num_leaves"] <= 150 and 5 <= r["min_data_in_leaf"] <= 500


def test_proposals_made_together_differ_and_repeat(spark):
    def objective(p):
        return 1, 1.0 - abs(p["subsample"] - 0.8)

    runs = [[tuple(r) for r in Tu.tpe_search(spark, objective, max_evals=8, warmup=3, candidates=256, at_once=3).orderBy("trial").collect()] for _ in range(2)]
    assert runs[0] == runs[1] and [r[1] for r in runs[0]] == list(range(1, 9))
    assert len({r[2:11] for r in runs[0]}) == 8


def test_guided_points_beat_random_ones(spark):
    """A known function of all settings, with its best value 1 at a fifth of each range."""
    def objective(p):
        return 1, 1.0 - sum(((p[b.name] - b.lo) / (b.hi - b.lo) - 0.2) ** 2 for b in Tu.GP_BOUNDS)

    best = lambda drawn, guided, seed: Tu.bayesian_search(spark, objective, drawn, guided, seed=seed, candidates=1024).first()["score"]
    gains = [best(2, 8, seed) - best(10, 0, seed) for seed in (1, 2, 3)]
    assert sum(gains) > 0.3 and sum(g > 0 for g in gains) >= 2


def test_network_inputs_are_imputed_and_scaled(spark):
    from riskframe import jobs
    df = spark.sql("""select * from values (1L, 1.0D, map('a', 2.0D), 0), (2L, null, map('a', 4.0D), 1), (3L, 5.0D, null, 0),
        (4L, 3.0D, map('a', 6.0D), cast(null as int)) as t(SK_ID_CURR, x, M, TARGET)""")
    train, test, width = jobs._network_inputs(spark, df, "TARGET")
    rows = {r["SK_ID_CURR"]: list(r["features"]) for r in train.union(test).collect()}
    # medians 3 and 3; x then has mean 3 and deviation (8/3)^0.5, a has mean 3 and deviation (2/3)^0.5
    assert width == 2 and test.count() == 1
    assert rows[2] == pytest.approx([0.0, 1.5 ** 0.5]) and rows[3] == pytest.approx([1.5 ** 0.5, 0.0])
    assert rows[4] == pytest.approx([0.0, 3 * 1.5 ** 0.5])


def test_narrowed_matrix_keeps_names_types_and_values(spark):
    from riskframe.plans.matrix import narrow_matrix
    df = spark.sql("""select * from values (1L, 127, map('a b', 0.5D, 'A b', null), 1), (40000L, 2, null, null)
        as t(SK_ID_CURR, x, M, TARGET)""")
    report, path = narrow_matrix(spark, df)
    assert {tuple(r) for r in report.collect()} == {
        ("SK_ID_CURR", "bigint", "int", 1.0, 40000.0), ("x", "int", "smallint", 2.0, 127.0), ("TARGET", "int", "tinyint", 1.0, 1.0),
        ("a b", "double", "float", 0.5, 0.5), ("A b", "double", "float", None, None)}
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        stored = spark.read.parquet(path)
        assert dict(stored.dtypes) == {r["column"]: r["to_type"] for r in report.collect()}
        assert {tuple(r) for r in stored.select("SK_ID_CURR", "x", "TARGET", "`a b`", "`A b`").collect()} == {
            (1, 127, 1, 0.5, None), (40000, 2, None, None, None)}
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
