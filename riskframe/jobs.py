"""Ready-to-run jobs: each reads the credit tables from a folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame (jobs that must
write files do so and return what they wrote). They are thin compositions of
the operators and pipelines in ``riskframe.operators`` and
``riskframe.plans``; use those directly to run on other sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import expressions as X
from riskframe.operators import aggregate as A
from riskframe.plans import credit as C
from riskframe.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _history(spark, data_dir):
    return [_t(spark, data_dir, n) for n in ("bureau", "bureau_balance", "previous_application",
                                             "pos_cash_balance", "installments_payments",
                                             "credit_card_balance")]


# --------------------------------------------------------------------------- feature pipelines

def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and encoded applicants, training and test, one row each."""
    return C.application_features(_t(spark, data_dir, "application_train"),
                                  _t(spark, data_dir, "application_test"))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside-bureau credits rolled up per applicant: all, active and closed."""
    return C.bureau_features(_t(spark, data_dir, "bureau"), _t(spark, data_dir, "bureau_balance"))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications rolled up per applicant."""
    return C.previous_application_features(_t(spark, data_dir, "previous_application"))


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly point-of-sale and cash balances rolled up per applicant."""
    return C.pos_cash_features(_t(spark, data_dir, "pos_cash_balance"))


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment payments rolled up per applicant."""
    return C.installment_features(_t(spark, data_dir, "installments_payments"))


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly card balances rolled up per applicant."""
    return C.credit_card_features(_t(spark, data_dir, "credit_card_balance"))


def feature_matrix_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide matrix as a lazy plan (not written)."""
    return C.feature_matrix(_t(spark, data_dir, "application_train"),
                            _t(spark, data_dir, "application_test"), *_history(spark, data_dir))


def training_matrix_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training matrix as a lazy plan (not written)."""
    return C.training_matrix(_t(spark, data_dir, "application_train"), *_history(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide matrix, write it to the shared folder and return the written table.

    The applicant count is checked against the written row count; a mismatch
    (an applicant lost or repeated by a join) raises.
    """
    from riskframe.plans.matrix import write_checked_matrix
    return write_checked_matrix(spark, feature_matrix_frame(spark, data_dir),
                                _t(spark, data_dir, "application_train"),
                                _t(spark, data_dir, "application_test"), "feature_matrix")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training matrix, write it and return the written table."""
    from riskframe.plans.matrix import write_checked_matrix
    return write_checked_matrix(spark, training_matrix_frame(spark, data_dir),
                                _t(spark, data_dir, "application_train"), None, "training_matrix")


def applicant_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment statistics attached to every training and test applicant."""
    apps = C.stack_applicants(_t(spark, data_dir, "application_train").select("SK_ID_CURR", "TARGET"),
                              _t(spark, data_dir, "application_test").select("SK_ID_CURR"))
    apps = apps.select("SK_ID_CURR", F.col("TARGET").cast("int").alias("TARGET"))
    return C.star_join(apps, [C.installment_features(_t(spark, data_dir, "installments_payments"))])


# --------------------------------------------------------------------------- aggregation operators

def group_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statistics of earlier applications per applicant (no cleaning)."""
    spec = [("AMT_ANNUITY", ["MIN", "MAX", "MEAN"]), ("AMT_APPLICATION", ["MIN", "MAX", "MEAN"]),
            ("AMT_CREDIT", ["MIN", "MAX", "MEAN"]), ("DAYS_DECISION", ["MIN", "MAX", "MEAN"]),
            ("CNT_PAYMENT", ["MEAN", "SUM"]), ("AMT_DOWN_PAYMENT", ["SUM", "VAR"])]
    return A.group_agg(_t(spark, data_dir, "previous_application"), "SK_ID_CURR", spec, "PREV_")


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows per applicant, nulls and repeats included."""
    from riskframe.operators.joins import row_counts
    return row_counts(_t(spark, data_dir, "installments_payments"), "SK_ID_CURR", "INSTAL_COUNT")


def group_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct earlier loans paid and distinct instalment versions per applicant."""
    pay = _t(spark, data_dir, "installments_payments")
    return (pay.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR")
            .agg(F.count_distinct("SK_ID_PREV").alias("LOANS"),
                 F.count_distinct("NUM_INSTALMENT_VERSION").alias("VERSIONS")))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's bureau credits per status level, 'nan' for null, in long form."""
    from riskframe.operators.encode import fit_levels, with_missing
    bureau = _t(spark, data_dir, "bureau")
    status, levels = with_missing(F.col("CREDIT_ACTIVE"), fit_levels(bureau, ["CREDIT_ACTIVE"])["CREDIT_ACTIVE"])
    shares = (bureau.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR")
              .agg(F.array(*[F.struct(F.lit("nan" if lv is None else lv).alias("level"),
                                      A.share(status, lv).alias("share"))
                             for lv in levels]).alias("s")))
    return shares.select("SK_ID_CURR", F.inline("s"))


def segment_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over each applicant's active and closed bureau credits, in one pass."""
    spec = [("DAYS_CREDIT", ["MEAN"]), ("AMT_CREDIT_SUM", ["SUM"]), ("AMT_CREDIT_SUM_DEBT", ["SUM"]),
            ("AMT_ANNUITY", ["MAX"])]
    masks = {p: F.coalesce(F.col("CREDIT_ACTIVE") == F.lit(v), F.lit(False))
             for p, v in C.BUREAU_SEGMENTS.items()}
    bureau = _t(spark, data_dir, "bureau").where(F.col("SK_ID_CURR").isNotNull())
    return bureau.groupBy("SK_ID_CURR").agg(*A.segment_columns(spec, masks))


def two_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statuses to credits, then credits to applicants (unweighted over credits)."""
    bb = _t(spark, data_dir, "bureau_balance")
    monthly, levels = C.monthly_rollup(bb)
    credits = C.attach_monthly(_t(spark, data_dir, "bureau").select("SK_ID_CURR", "SK_ID_BUREAU"), monthly)
    entries = []
    for i, lv in enumerate(levels):
        entries += [F.lit(A.level_key("STATUS", lv, "_MEAN_MEAN")), F.avg(F.element_at("STATUS_SHARES", i + 1))]
    spec = [("MONTHS_BALANCE_MIN", ["MIN"]), ("MONTHS_BALANCE_MAX", ["MAX"]),
            ("MONTHS_BALANCE_SIZE", ["MEAN", "SUM"])]
    return A.group_agg(credits, "SK_ID_CURR", spec, extra=[F.create_map(*entries).alias("STATUS_SHARES")])


def agg_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five statistics of every numeric point-of-sale column per applicant."""
    return C.pos_cash_all_columns(_t(spark, data_dir, "pos_cash_balance"))


def attach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month range and count of each bureau credit, attached to the credit row."""
    bb = _t(spark, data_dir, "bureau_balance").where(F.col("SK_ID_BUREAU").isNotNull())
    months = bb.groupBy("SK_ID_BUREAU").agg(F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
                                            F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
                                            F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"))
    credits = _t(spark, data_dir, "bureau").select("SK_ID_BUREAU", "SK_ID_CURR")
    return C.attach_monthly(credits, months)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five per-applicant history row counts attached to every applicant."""
    from riskframe.operators.joins import row_counts
    apps = C.stack_applicants(_t(spark, data_dir, "application_train").select("SK_ID_CURR", "TARGET"),
                              _t(spark, data_dir, "application_test").select("SK_ID_CURR"))
    apps = apps.select("SK_ID_CURR", F.col("TARGET").cast("int").alias("TARGET"))
    counts = [row_counts(_t(spark, data_dir, t).select("SK_ID_CURR"), "SK_ID_CURR", name)
              for t, name in (("bureau", "BURO_COUNT"), ("previous_application", "PREV_COUNT"),
                              ("pos_cash_balance", "POS_COUNT"), ("installments_payments", "INSTAL_COUNT"),
                              ("credit_card_balance", "CC_COUNT"))]
    return C.star_join(apps, counts)


# --------------------------------------------------------------------------- row operators

def head_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` training applicants with the smallest ids (a top-n, not a full sort)."""
    return _t(spark, data_dir, "application_train").orderBy("SK_ID_CURR").limit(n)


def recode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test applicants' city rating with the invalid -1 recoded to 2."""
    test = _t(spark, data_dir, "application_test")
    return test.select("SK_ID_CURR", X.recode("REGION_RATING_CLIENT_W_CITY", -1, 2)
                       .cast("long").alias("REGION_RATING_CLIENT_W_CITY"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'no date' marker blanked in the later date columns of earlier applications."""
    prev = _t(spark, data_dir, "previous_application")
    return prev.select("SK_ID_PREV", *[X.null_if_equal(c, float(C.NO_DATE)).alias(c)
                                       for c in C.PREVIOUS_DATE_COLUMNS])


def outlier_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible bureau dates and amounts blanked, credit rows kept."""
    return C.clean_bureau(_t(spark, data_dir, "bureau")).select(
        "SK_ID_BUREAU", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE",
        "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_ANNUITY")


def floor_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative outstanding bureau debt raised to 0; missing stays missing."""
    return _t(spark, data_dir, "bureau").select(
        "SK_ID_BUREAU", X.floor_at("AMT_CREDIT_SUM_DEBT", 0).cast("double").alias("AMT_CREDIT_SUM_DEBT"))


def cast_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and hour codes of all applicants as category text."""
    apps = C.stack_applicants(_t(spark, data_dir, "application_train"), None).drop("is_test").unionByName(
        _t(spark, data_dir, "application_test"), allowMissingColumns=True)
    return apps.select("SK_ID_CURR", *[X.as_category(c).alias(c) for c in C.CODED_CATEGORIES])


def factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership flags coded by first appearance (training rows first, then by id)."""
    from riskframe.operators.encode import factorize as fz
    apps = C.stack_applicants(_t(spark, data_dir, "application_train").select("SK_ID_CURR", *C.BINARY_FLAGS),
                              _t(spark, data_dir, "application_test").select("SK_ID_CURR", *C.BINARY_FLAGS))
    return fz(apps, C.BINARY_FLAGS, ["is_test", "SK_ID_CURR"]).select("SK_ID_CURR", *C.BINARY_FLAGS)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of earlier applications as 0/1 indicators, with a missing flag."""
    from riskframe.operators.encode import one_hot as oh
    encoded, _ = oh(_t(spark, data_dir, "previous_application"), keep=["SK_ID_PREV"])
    return encoded


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits whose status is exactly 'Active'."""
    return _t(spark, data_dir, "bureau").where(F.col("CREDIT_ACTIVE") == F.lit("Active"))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training applicants without key and label columns (absent names ignored)."""
    return _t(spark, data_dir, "application_train").drop(*MODEL_EXCLUDED)


def split_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked applicants tagged 'train' (label present) or 'score'."""
    apps = C.stack_applicants(_t(spark, data_dir, "application_train"), None).drop("is_test").unionByName(
        _t(spark, data_dir, "application_test"), allowMissingColumns=True)
    return apps.select("SK_ID_CURR", F.col("TARGET").cast("int").alias("TARGET"),
                       F.when(F.col("TARGET").isNotNull(), "train").otherwise("score").alias("split"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training then test applicants stacked by column name, ``is_test`` marking the side."""
    train = _t(spark, data_dir, "application_train").withColumn("is_test", F.lit(False))
    test = _t(spark, data_dir, "application_test").withColumn("is_test", F.lit(True))
    return train.unionByName(test, allowMissingColumns=True)


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five applicant ratios on raw values."""
    train = _t(spark, data_dir, "application_train")
    return train.select("SK_ID_CURR", *[X.safe_ratio(a, b).alias(n) for n, a, b in C.APPLICATION_RATIOS])


def capped_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied-to-granted ratio of earlier applications; positive over zero gives 100."""
    prev = _t(spark, data_dir, "previous_application")
    return prev.select("SK_ID_PREV", X.capped_ratio("AMT_APPLICATION", "AMT_CREDIT", C.APP_CREDIT_PERC_CAP)
                       .alias("APP_CREDIT_PERC"))


def difference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment row: amount shortfall and raw day gap (positive means late)."""
    pay = _t(spark, data_dir, "installments_payments")
    return pay.select("SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                      X.difference("AMT_INSTALMENT", "AMT_PAYMENT").alias("PAYMENT_DIFF"),
                      X.difference("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT").alias("DAY_GAP"))


def positive_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment row: days late and days early, missing counted as 0."""
    pay = _t(spark, data_dir, "installments_payments")
    gap = X.difference("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")
    return pay.select("SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                      X.positive_part(gap).alias("DPD"), X.positive_part(-gap).alias("DBD"))


# --------------------------------------------------------------------------- profiles

def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the training applicants with gaps, worst first."""
    from riskframe.operators.profile import missing_report as mr
    return mr(_t(spark, data_dir, "application_train"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and non-null count of every numeric training-applicant column."""
    from riskframe.operators.profile import column_profile as cp
    return cp(_t(spark, data_dir, "application_train"))


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest storage type of every numeric training-applicant column."""
    from riskframe.operators.profile import downcast_plan
    return downcast_plan(_t(spark, data_dir, "application_train"))


# --------------------------------------------------------------------------- folds and preprocessing

MODEL_EXCLUDED = ["SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV", "index", "TARGET"]
IMPUTE_COLUMNS = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "OWN_CAR_AGE", "CNT_FAM_MEMBERS", "EXT_SOURCE_1",
                  "EXT_SOURCE_2", "EXT_SOURCE_3", "OBS_30_CNT_SOCIAL_CIRCLE", "AMT_REQ_CREDIT_BUREAU_YEAR",
                  "DAYS_EMPLOYED"]


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded hash folds of the training applicants."""
    from riskframe.operators.folds import kfold_assign as kf
    return kf(_t(spark, data_dir, "application_train").select("SK_ID_CURR"))


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds dealt per label in hash order, keeping the default rate."""
    from riskframe.operators.folds import stratified_kfold_assign as skf
    train = _t(spark, data_dir, "application_train").select("SK_ID_CURR", F.col("TARGET").alias("label"))
    return skf(train, "label").select("SK_ID_CURR", "label", "fold")


def _impute_inputs(spark, data_dir):
    def prep(df):
        return df.select("SK_ID_CURR", *[
            (X.null_if_equal(c, C.APPLICATION_SENTINELS[c]) if c == "DAYS_EMPLOYED" else X.col(c))
            .cast("double").alias(c) for c in IMPUTE_COLUMNS])
    train = prep(_t(spark, data_dir, "application_train"))
    test = prep(_t(spark, data_dir, "application_test"))
    return train, test


def median_impute(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    """Nulls filled with training medians, in training and test applicants."""
    from riskframe.operators.preprocess import approx_medians, exact_medians, impute
    train, test = _impute_inputs(spark, data_dir)
    fills = (approx_medians if approximate else exact_medians)(train, IMPUTE_COLUMNS)
    return impute(train.unionByName(test), fills, IMPUTE_COLUMNS, keep=["SK_ID_CURR"])


def median_impute_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`median_impute` with approximate medians, for very large inputs."""
    return median_impute(spark, data_dir, approximate=True)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed applicant values centred and scaled by training statistics."""
    from riskframe.operators.preprocess import exact_medians, fit_scaler, impute, scale
    train, test = _impute_inputs(spark, data_dir)
    fills = exact_medians(train, IMPUTE_COLUMNS)
    cols = [c for c in IMPUTE_COLUMNS if c in fills]
    stats = fit_scaler(impute(train, fills, cols, keep=["SK_ID_CURR"]), cols)
    return scale(impute(train.unionByName(test), fills, cols, keep=["SK_ID_CURR"]), stats, keep=["SK_ID_CURR"])


# --------------------------------------------------------------------------- ingestion

def raw_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the eight raw tables, write typed and rejected rows, and summarise."""
    from riskframe.session import new_output_dir
    from riskframe.sources.files import ingest_summary, ingest_table
    from riskframe.sources.schemas import CREDIT_TABLES
    from riskframe.sources.tables import table_path
    out_dir = new_output_dir(spark, "ingest")
    written = {t: ingest_table(spark, spark.read.parquet(table_path(data_dir, t)), t, out_dir)
               for t in CREDIT_TABLES}
    return ingest_summary(spark, written)


def raw_table_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that the load of the raw tables and deliveries rejects, with the columns at fault."""
    from functools import reduce
    from riskframe.sources.files import rejected_rows
    from riskframe.sources.schemas import CREDIT_TABLES
    from riskframe.sources.tables import table_path
    inputs = {t: t for t in CREDIT_TABLES} | {f"{t}_delivery": t for t in ("application_train", "bureau", "installments_payments")}
    return reduce(DataFrame.unionByName, [rejected_rows(spark.read.parquet(table_path(data_dir, name)), table, name)
                                          for name, table in inputs.items()])


# --------------------------------------------------------------------------- loan histories

def application_history_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about the applicant before the day of each earlier application."""
    from riskframe.plans.loans import history_before_decisions
    return history_before_decisions(*[_t(spark, data_dir, t) for t in ("previous_application", "bureau", "installments_payments")])


def loan_repayment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each loan had due, paid, late and short, with partial payments added up."""
    from riskframe.plans.loans import repayment_ledger
    return repayment_ledger(_t(spark, data_dir, "installments_payments"), _t(spark, data_dir, "previous_application"))


# --------------------------------------------------------------------------- models

NETWORK_ITERATIONS = 100  # L-BFGS steps


def _log(msg: str) -> None:
    import logging
    logging.getLogger("riskframe").warning(msg)


def _matrix(spark, data_dir):
    return feature_matrix(spark, data_dir)


def _training(spark, data_dir):
    return training_matrix(spark, data_dir)


def gbt_train_predict(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """One boosted-tree model (ensemble preset, seed 42) fitted on all training applicants; test scores."""
    from riskframe.plans import models as Mo
    return Mo.fit_and_score(spark, _matrix(spark, data_dir), params or Mo.ENSEMBLE_PRESET)


def _stratified_folds(matrix: DataFrame, label: str) -> DataFrame:
    from riskframe.operators.folds import stratified_kfold_assign as skf
    return skf(matrix.select("SK_ID_CURR", F.col(label).alias("__y")).where(F.col("__y").isNotNull()), "__y")


def _oof(spark, data_dir, params):
    from riskframe.plans import models as Mo
    matrix = _training(spark, data_dir)
    folds = _stratified_folds(matrix, "label")
    return Mo.cross_validate(spark, matrix, folds, params or Mo.CV_PRESET, Mo.CV_PATIENCE)


def oof_predictions(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Every training applicant scored by the fold model that did not see it."""
    return _oof(spark, data_dir, params).oof


def feature_importance(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Split counts per feature and fold of the out-of-fold models."""
    return _oof(spark, data_dir, params).importance.select("feature", "fold", "importance")


def seed_ensemble(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Test scores of five seeded boosted-tree models and their mean."""
    from riskframe.plans import models as Mo
    return Mo.seed_ensemble(spark, _matrix(spark, data_dir), params or Mo.ENSEMBLE_PRESET).drop("spread")


def cv_score(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Five-fold mean AUC by round for the cross-validation preset: best round and score."""
    from riskframe.operators.folds import kfold_assign as kf
    from riskframe.plans import models as Mo
    from riskframe.plans.matrix import write_table
    matrix = _training(spark, data_dir)
    best, score, curves = Mo.cv_score(spark, matrix, kf(matrix.select("SK_ID_CURR")),
                                      params or Mo.CV_PRESET, Mo.CV_PATIENCE)
    write_table(spark, curves, "cv-curves")
    return spark.createDataFrame([(best, score)], "n_estimators int, score double")


def gbt_cv_run(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Cross-validated boosted trees on all training applicants, with reports.

    Writes the fold and pooled AUC, the importance table and the top 40
    features to the shared folder; returns the out-of-fold scores.
    """
    from riskframe.operators import metrics as Me
    from riskframe.plans import models as Mo
    from riskframe.plans.matrix import write_table
    matrix = _matrix(spark, data_dir).where(F.col("TARGET").isNotNull()).withColumnRenamed("TARGET", "label")
    cv = Mo.cross_validate(spark, matrix, _stratified_folds(matrix, "label"),
                           params or Mo.CV_PRESET, Mo.CV_PATIENCE)
    oof = write_table(spark, cv.oof, "gbt-cv-oof")
    fold_auc = Me.roc_auc(oof, groups=["fold"]).withColumn("fold", F.col("fold").cast("string"))
    pooled = Me.roc_auc(oof).select(F.lit("all").alias("fold"), "n", "positives", "auc")
    report = write_table(spark, fold_auc.unionByName(pooled), "gbt-cv-auc")
    for r in report.orderBy("fold").collect():
        _log(f"fold {r['fold']}: AUC {r['auc']}")
    importance = write_table(spark, cv.importance, "gbt-cv-importance")
    write_table(spark, top_features(importance, 40), "gbt-cv-top-features")
    return oof


def top_features(importance: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` features with the highest mean importance over folds (ties by name)."""
    mean = importance.groupBy("feature").agg(F.avg("importance").alias("importance"))
    top = mean.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    from pyspark.sql import Window
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int")).select("rank", "feature", "importance")


def gbt_submission_run(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Five-seed ensemble scores for every test applicant, written as a headed CSV score file."""
    from riskframe.plans import models as Mo
    from riskframe.session import new_output_dir
    from riskframe.sources.files import read_scores, write_scores
    scores = Mo.seed_ensemble(spark, _matrix(spark, data_dir), params or Mo.ENSEMBLE_PRESET)
    path = write_scores(scores, new_output_dir(spark, "gbt-submission"))
    _log(f"score file written to {path}")
    return read_scores(spark, path)


def _network_inputs(spark, matrix: DataFrame, label: str):
    """Impute by training medians and standardise every feature; returns train, test, width."""
    from riskframe.operators.preprocess import exact_medians, fit_scaler, impute, scale
    from riskframe.plans import models as Mo
    from riskframe.plans.matrix import write_table
    space = Mo.fit_feature_space(matrix, exclude=Mo.NOT_FEATURES + (label,))
    names = [f"f{i}" for i in range(len(space.features))]
    values = matrix.select("SK_ID_CURR", F.col(label).alias("__y"), space.values().alias("values"))
    flat = write_table(spark, values.select("SK_ID_CURR", "__y", *[F.col("values")[i].alias(n) for i, n in enumerate(names)]),
                       "network-features")
    train = flat.where(F.col("__y").isNotNull())
    fills = exact_medians(train, names)
    kept = [n for n in names if n in fills]
    stats = fit_scaler(impute(train, fills, kept), kept)
    scaled = scale(impute(flat, fills, kept, keep=["SK_ID_CURR", "__y"]), stats, keep=["SK_ID_CURR", "__y"])
    from pyspark.ml.functions import array_to_vector
    vec = scaled.select("SK_ID_CURR", "__y", array_to_vector(F.array(*[F.col(n) for n in kept])).alias("features"))
    return vec.where(F.col("__y").isNotNull()), vec.where(F.col("__y").isNull()), len(kept)


def _network_scores(spark, train, test, width, iterations):
    from riskframe.operators.metrics import logloss_accuracy
    from riskframe.plans import network as Ne
    model = Ne.fit_network(train, width, Ne.NetworkParams(max_iter=iterations), label="__y")
    r = logloss_accuracy(model.scores(train.withColumnRenamed("__y", "label"), keep=["label"])).first()
    _log(f"network training log loss {r['logloss']}, accuracy {r['accuracy']} over {r['n']} rows")
    return model.scores(test, keep=["SK_ID_CURR"])


def mlp_train_predict(spark: SparkSession, data_dir: str, iterations: int = NETWORK_ITERATIONS) -> DataFrame:
    """Network on the scaled applicant values; default probability per test applicant."""
    from pyspark.ml.functions import array_to_vector
    scaled = standard_scale(spark, data_dir)
    labels = _t(spark, data_dir, "application_train").select("SK_ID_CURR", F.col("TARGET").alias("__y"))
    cols = [c for c in scaled.columns if c != "SK_ID_CURR"]
    data = scaled.join(labels, "SK_ID_CURR", "left").select(
        "SK_ID_CURR", "__y", array_to_vector(F.array(*[F.col(c) for c in cols])).alias("features"))
    return _network_scores(spark, data.where(F.col("__y").isNotNull()), data.where(F.col("__y").isNull()),
                           len(cols), iterations)


def mlp_submission_run(spark: SparkSession, data_dir: str, iterations: int = NETWORK_ITERATIONS) -> DataFrame:
    """Network on imputed, standardised matrix features; writes the headed CSV score file."""
    from riskframe.session import new_output_dir
    from riskframe.sources.files import read_scores, write_scores
    train, test, width = _network_inputs(spark, _matrix(spark, data_dir), "TARGET")
    scores = _network_scores(spark, train, test, width, iterations).withColumnRenamed("score", "TARGET")
    path = write_scores(scores, new_output_dir(spark, "mlp-submission"))
    _log(f"score file written to {path}")
    return read_scores(spark, path)


def brief_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of one boosted-tree model after short training: a first look before the long presets."""
    from riskframe.plans import models as Mo
    return gbt_train_predict(spark, data_dir, Mo.BRIEF_PRESET)


def brief_oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores of all training applicants after short training."""
    from riskframe.plans import models as Mo
    return oof_predictions(spark, data_dir, Mo.BRIEF_PRESET)


def brief_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features the fold models of a short training split on, and how often."""
    from riskframe.plans import models as Mo
    return feature_importance(spark, data_dir, Mo.BRIEF_PRESET)


def brief_cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round and mean AUC of a short cross-validation."""
    from riskframe.plans import models as Mo
    return cv_score(spark, data_dir, Mo.BRIEF_PRESET)


def brief_seed_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of five models that differ in their seed, after short training, with their mean and spread."""
    from riskframe.plans import models as Mo
    return Mo.seed_ensemble(spark, _matrix(spark, data_dir), Mo.BRIEF_PRESET)


def cv_curves(spark: SparkSession, data_dir: str, params=None, patience: int | None = None) -> DataFrame:
    """AUC by fold and round on held-out and training rows; training stops when the mean held-out curve no longer gains."""
    from riskframe.plans import boosting as Bo
    from riskframe.plans import models as Mo
    run = Bo.FoldBoosting(_fold_vectors(spark, data_dir), params or Mo.CV_PRESET)
    best, auc, last = Bo.train_until_stopped(run, patience or Mo.CV_PATIENCE)
    _log(f"best round {best} with mean AUC {auc}; {last} rounds read")
    return Bo.curves_table(run, last)


def brief_cv_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same under the short training's settings, stopped after four rounds without gain."""
    from riskframe.plans import models as Mo
    return cv_curves(spark, data_dir, Mo.BRIEF_PRESET, patience=4)


def _fold_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training matrix as vectors with their unstratified folds."""
    from riskframe.operators.folds import kfold_assign as kf
    from riskframe.plans import models as Mo
    matrix = _training(spark, data_dir)
    return Mo.prepare(spark, matrix, kf(matrix.select("SK_ID_CURR")), Mo.fit_feature_space(matrix, matrix))


def score_new_applicants(spark: SparkSession, data_dir: str, params=None) -> DataFrame:
    """Fit and save a default model on the training applicants, then load it and score the test applicants as new ones."""
    from riskframe.plans import models as Mo
    from riskframe.plans import scoring as Sc
    history = _history(spark, data_dir)
    path, auc = Sc.fit_default_model(spark, _t(spark, data_dir, "application_train"), *history, params=params or Mo.BRIEF_PRESET)
    _log(f"default model saved to {path}; AUC {auc} on held-out applicants")
    return Sc.score_applicants(spark, path, _t(spark, data_dir, "application_test"), *history)


def matrix_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the wide matrix flat in the narrowest column types and report each column's old and new type."""
    from riskframe.plans.matrix import narrow_matrix
    report, path = narrow_matrix(spark, _matrix(spark, data_dir))
    _log(f"narrowed matrix written to {path}")
    return report


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each feature of the wide matrix is missing, how well it alone separates defaulters, and how far test applicants differ."""
    from riskframe.plans import audit
    return audit.feature_audit(_matrix(spark, data_dir))


# --------------------------------------------------------------------------- parameter search

def _trial_params(p: dict, rounds: int):
    """A trial's settings; see ``search_objective`` for those without a counterpart."""
    from riskframe.plans import models as Mo
    return Mo.BoostParams(rounds=rounds, learning_rate=p["learning_rate"], max_depth=8, num_leaves=p["num_leaves"], subsample=p["subsample"],
                          colsample=p["colsample_bytree"], min_rows_per_leaf=p["min_data_in_leaf"], min_child_weight=p["min_child_weight"], seed=42)


def brief_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five grid points under successive halving, for up to 15 rounds: weak settings stop after two."""
    from riskframe.plans import boosting as Bo
    from riskframe.plans import tuning as Tu
    vectors = Bo.bin_rows(_fold_vectors(spark, data_dir))
    trials = Tu.halving_search(spark, Tu.grid_points(spark, 5), lambda p: Bo.FoldBoosting(vectors, _trial_params(p, 15)), patience=4)
    return _finish_search(spark, trials, "brief-grid-trials")


def _brief_objective(spark: SparkSession, data_dir: str, rounds: int = 4):
    """AUC on a fifth of the training applicants after a few rounds, for settings that are trained together."""
    from riskframe.plans import boosting as Bo
    vectors = Bo.bin_rows(_fold_vectors(spark, data_dir))

    def score_all(points: list[dict]) -> list[tuple[int, float | None]]:
        run = Bo.FoldBoosting(vectors, [_trial_params(p, rounds) for p in points], folds=1)
        run.grow(rounds)
        return [Bo.best_so_far(run.mean_curve(i), rounds)[:2] for i in range(len(points))]

    return score_all


def brief_tpe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine trials of the seeded density search, three at a time, each after four rounds on one held-out fold."""
    from riskframe.plans import tuning as Tu
    return _finish_search(spark, Tu.tpe_search(spark, None, 9, warmup=3, at_once=3, score_all=_brief_objective(spark, data_dir)), "brief-tpe-trials")


def brief_bayesian_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two random and six guided trials of the Gaussian-process search, each after four rounds on one held-out fold."""
    from riskframe.plans import tuning as Tu
    score_all = _brief_objective(spark, data_dir)
    return _finish_search(spark, Tu.bayesian_search(spark, lambda p: score_all([p])[0], 2, 6), "brief-bayesian-trials")


def search_objective(spark: SparkSession, matrix: DataFrame, stratified: bool, patience: int,
                     rounds: int = 10000):
    """Cross-validated AUC of one parameter set on a written training matrix.

    The child weight becomes a leaf-row minimum through the base-rate Hessian;
    L1/L2 weights have no MLlib counterpart, and a split gain is measured on
    another scale there; both are recorded in the trial table only.
    """
    from riskframe.operators.folds import kfold_assign as kf
    from riskframe.plans import models as Mo
    folds = _stratified_folds(matrix, "label") if stratified else kf(matrix.select("SK_ID_CURR"))
    folds = folds.select("SK_ID_CURR", "fold")
    space = Mo.fit_feature_space(matrix, matrix)
    prepared = Mo.prepare(spark, matrix, folds, space)

    def objective(p: dict) -> tuple[int, float]:
        cv = Mo.cross_validate(spark, prepared, folds, _trial_params(p, rounds), patience, stop_on="mean", space=space)
        b = cv.stops.first()
        return int(b["best_round"]), (float(b["best_auc"]) if b["best_auc"] is not None else None)

    return objective


def _finish_search(spark, trials: DataFrame, purpose: str) -> DataFrame:
    from riskframe.plans.matrix import write_table
    written = write_table(spark, trials, purpose)
    best = written.orderBy("rank").first()
    _log(f"{purpose}: best trial {best['trial']} AUC {best['score']} at {best['n_estimators']} rounds")
    return written.orderBy("rank").drop("rank")


def grid_search(spark: SparkSession, data_dir: str, max_evals: int = 5,
                rounds: int = 10000) -> DataFrame:
    """The first grid points scored by stratified five-fold AUC (patience 100), best first."""
    from riskframe.plans import tuning as Tu
    objective = search_objective(spark, _training(spark, data_dir), True, 100, rounds)
    return _finish_search(spark, Tu.grid_search(spark, objective, max_evals), "grid-search-trials")


def tpe_search(spark: SparkSession, data_dir: str, max_evals: int = 5, warmup: int = 2,
               rounds: int = 10000) -> DataFrame:
    """Seeded tree-structured density search, five-fold AUC with patience 200, best first."""
    from riskframe.plans import tuning as Tu
    objective = search_objective(spark, _training(spark, data_dir), False, 200, rounds)
    return _finish_search(spark, Tu.tpe_search(spark, objective, max_evals, warmup), "tpe-search-trials")


def bayesian_search(spark: SparkSession, data_dir: str, init_points: int = 2, n_iter: int = 10,
                    rounds: int = 10000) -> DataFrame:
    """Gaussian-process search (2 random + 10 guided points), five-fold AUC, best first."""
    from riskframe.plans import tuning as Tu
    objective = search_objective(spark, _training(spark, data_dir), False, 200, rounds)
    return _finish_search(spark, Tu.bayesian_search(spark, objective, init_points, n_iter),
                          "bayesian-search-trials")


# --------------------------------------------------------------------------- monitoring

def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How outside credits move between payment statuses from one month to the next.

    A step joins a month to the month right after it; gaps are not bridged and
    repeated rows count once. ``share`` is among the steps with the same start.
    """
    from pyspark.sql import Window
    months = read_table(spark, data_dir, "bureau_balance").groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.min("STATUS").alias("from_status"))
    following = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    steps = months.select("SK_ID_BUREAU", "from_status", F.lead("from_status").over(following).alias("to_status"),
                          (F.lead("MONTHS_BALANCE").over(following) - F.col("MONTHS_BALANCE")).alias("gap")).where("gap = 1")
    # first per credit, so that distinct credits need no second shuffle of all steps
    by_credit = steps.groupBy("SK_ID_BUREAU", "from_status", "to_status").agg(F.count("*").alias("n"))
    pairs = by_credit.groupBy("from_status", "to_status").agg(F.sum("n").alias("steps"), F.count("*").alias("credits"))
    return pairs.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_status")))


# --------------------------------------------------------------------------- streaming

def installment_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the instalment stream over the payment files to completion; return the result table."""
    from riskframe.session import new_output_dir
    from riskframe.streaming.installments import column_order, latest_result, start_installment_stream
    out = new_output_dir(spark, "installment-stream")
    query = start_installment_stream(spark, data_dir, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    result = latest_result(spark, f"{out}/table")
    return column_order(result) if result else C.installment_features(_t(spark, data_dir, "installments_payments"))  # no rows have come
