"""A default model that is saved with all its features need, and scores new applicants from what was saved.

The category levels, flag codes, feature order and fill values are learned
once and stored beside the model's trees. Scoring loads both, so new data
cannot change what a feature means: a new level adds no feature, and a known
level that new applicants lack still counts as 0.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import expressions as X
from riskframe.operators import encode as E
from riskframe.operators.folds import stratified_kfold_assign
from riskframe.operators.joins import semi_join_small
from riskframe.plans import credit as C
from riskframe.plans import models as M
from riskframe.plans.boosting import BoostedTrees, FoldBoosting
from riskframe.plans.matrix import write_table
from riskframe.session import new_output_dir

KEY = C.KEY


def fit_default_model(spark: SparkSession, train: DataFrame, bureau: DataFrame, bureau_balance: DataFrame, prev: DataFrame,
                      pos: DataFrame, pay: DataFrame, cc: DataFrame, params: M.BoostParams = M.BRIEF_PRESET) -> tuple[str, float | None]:
    """Fit boosted trees on all of ``train`` and save them with their features.

    Returns the folder and the AUC on a fifth of the applicants, from a model
    of the same settings that did not see them. Both models grow in the same
    passes over the rows.
    """
    codes = E.fit_first_appearance(train, C.BINARY_FLAGS, [KEY])
    levels, history = C.application_levels(train), C.history_levels(bureau, bureau_balance, prev, pos, cc)
    applicants = C.application_features(train, None, levels, codes).withColumnRenamed("TARGET", "label")
    matrix = write_table(spark, C.star_join(applicants, C.history_rollups(bureau, bureau_balance, prev, pos, pay, cc, history)), "model-matrix")
    space = M.fit_feature_space(matrix)
    folds = stratified_kfold_assign(matrix.select(KEY, "label"), "label")
    # no applicant is in fold 2, so the model that leaves it out is fitted on all of them
    folds = folds.withColumn("fold", F.when(F.col("fold") == 1, 1).otherwise(0))
    run = FoldBoosting(M.prepare(spark, matrix, folds, space), params, folds=2)
    run.grow(params.rounds)
    held_out = next(auc for fold, number, auc, _ in run.curves if (fold, number) == (1, params.rounds))

    path = new_output_dir(spark, "default-model")
    run.model(2).save(spark, f"{path}/trees")
    saved = json.dumps({"codes": codes, "levels": levels, "history": history, "features": space.features, "fills": space.fills})
    spark.createDataFrame([(saved,)], "features string").write.parquet(f"{path}/features")
    return path, held_out


def score_applicants(spark: SparkSession, path: str, applicants: DataFrame, bureau: DataFrame, bureau_balance: DataFrame,
                     prev: DataFrame, pos: DataFrame, pay: DataFrame, cc: DataFrame) -> DataFrame:
    """(SK_ID_CURR, score, unseen) of new applicants, from a saved model; nothing is fitted.

    ``unseen`` counts an applicant's category and flag values that no training
    applicant had. Only the histories of these applicants are rolled up.
    """
    saved = json.loads(spark.read.parquet(f"{path}/features").first()["features"])
    space = M.FeatureSpace(tuple(map(tuple, saved["features"])), tuple(saved["fills"]))
    model = BoostedTrees.load(spark, f"{path}/trees")
    applicants = C.repair_test_rating(applicants)

    known = saved["levels"] | {flag: list(codes) for flag, codes in saved["codes"].items()}
    values = C.application_categories(applicants) | {flag: X.col(flag) for flag in C.BINARY_FLAGS}
    unseen = reduce(lambda a, b: a + b, [(v.isNotNull() & ~v.isin(known.get(c, []))).cast("int") for c, v in values.items()])
    features = C.application_features(applicants, None, saved["levels"], saved["codes"]).join(applicants.select(KEY, unseen.alias("unseen")), KEY)
    bureau, prev, pos, pay, cc = (semi_join_small(table, applicants.select(KEY), KEY) for table in (bureau, prev, pos, pay, cc))
    bureau_balance = semi_join_small(bureau_balance, bureau.select("SK_ID_BUREAU"), "SK_ID_BUREAU")
    matrix = C.star_join(features, C.history_rollups(bureau, bureau_balance, prev, pos, pay, cc, saved["history"]))
    return model.scores(space.assemble(matrix, keep=(KEY, "unseen")), keep=(KEY, "unseen")).select(KEY, "score", "unseen")
