"""Values of the feature pipelines, computed by hand over a few made-up rows."""

import pytest
from pyspark.sql import functions as F

from riskframe import jobs
from riskframe.plans import credit as C
from riskframe.sources.tables import read_table
from tests.conftest import TABLES


def close(found: dict, want: dict) -> None:
    assert {k: found[k] for k in want} == pytest.approx(want, nan_ok=True)


def test_application_features(spark):
    columns = ("SK_ID_CURR long, TARGET int, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CODE_GENDER string, REGION_RATING_CLIENT long, "
               "REGION_RATING_CLIENT_W_CITY long, HOUR_APPR_PROCESS_START long, DAYS_EMPLOYED long, DAYS_BIRTH long, AMT_INCOME_TOTAL double, "
               "AMT_CREDIT double, AMT_ANNUITY double, CNT_FAM_MEMBERS double, OBS_30_CNT_SOCIAL_CIRCLE double")
    train = spark.createDataFrame([
        (7, 1, "Y", "N", "F", 2, 2, 9, -1000, -10000, 200.0, 1000.0, 50.0, 4.0, 348.0),
        (5, 0, "N", None, "M", 3, 3, 9, 365243, -20000, 117000000.0, 400.0, 20.0, 0.0, 2.0)], columns)
    test = spark.createDataFrame([(9, "Y", "Y", None, 1, -1, 23, -500, -10000, 100.0, 0.0, 10.0, None, None)], columns.replace(" TARGET int,", ""))
    rows = {r["SK_ID_CURR"]: r.asDict() for r in C.application_features(train, test).collect()}
    # flags count up from the first training applicant by id: N is 0, Y is 1; for realty N is 0, Y is 1
    close(rows[7], {"TARGET": 1, "FLAG_OWN_CAR": 1, "FLAG_OWN_REALTY": 0, "OBS_30_CNT_SOCIAL_CIRCLE": None, "DAYS_EMPLOYED_PERC": 0.1,
                    "INCOME_CREDIT_PERC": 0.2, "INCOME_PER_PERSON": 50.0, "ANNUITY_INCOME_PERC": 0.25, "PAYMENT_RATE": 0.05})
    close(rows[5], {"TARGET": 0, "FLAG_OWN_CAR": 0, "FLAG_OWN_REALTY": -1, "OBS_30_CNT_SOCIAL_CIRCLE": 2.0, "DAYS_EMPLOYED": None, "AMT_INCOME_TOTAL": None,
                    "DAYS_EMPLOYED_PERC": None, "INCOME_CREDIT_PERC": None, "INCOME_PER_PERSON": None, "PAYMENT_RATE": 0.05})
    close(rows[9], {"TARGET": None, "FLAG_OWN_CAR": 1, "FLAG_OWN_REALTY": 1, "INCOME_CREDIT_PERC": None, "INCOME_PER_PERSON": None, "PAYMENT_RATE": None})
    ones = {k: sorted(name for name, hit in r["INDICATORS"].items() if hit) for k, r in rows.items()}
    assert ones[7] == ["CODE_GENDER_F", "HOUR_APPR_PROCESS_START_9", "REGION_RATING_CLIENT_2", "REGION_RATING_CLIENT_W_CITY_2"]
    assert ones[9] == ["HOUR_APPR_PROCESS_START_23", "REGION_RATING_CLIENT_1", "REGION_RATING_CLIENT_W_CITY_2"]
    assert len(rows[5]["INDICATORS"]) == 2 + 2 + 3 + 2


def test_previous_application_features(spark):
    amounts = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE", "RATE_DOWN_PAYMENT", "CNT_PAYMENT", *C.PREVIOUS_DATE_COLUMNS]
    columns = "SK_ID_CURR long, HOUR_APPR_PROCESS_START long, DAYS_DECISION long, NAME_CONTRACT_STATUS string, " + ", ".join(f"{a} double" for a in amounts)
    rows = C.previous_application_features(spark.createDataFrame([
        (1, 10, -100, "Approved", 10.0, 300.0, 200.0, 0.0, None, 0.1, 12.0, 365243.0, -90.0, -10.0, 365243.0, -5.0),
        (1, 12, -50, "Refused", None, 100.0, 0.0, 20.0, None, None, 24.0, None, None, -30.0, -20.0, None),
        (1, 14, -60, "nan", 30.0, 0.0, 0.0, None, None, None, None, None, None, 365243.0, None, None),
        (2, 9, -1, None, None, None, None, None, None, None, None, None, None, None, None, None)], columns)).collect()
    one, two = (next(r.asDict() for r in rows if r["SK_ID_CURR"] == k) for k in (1, 2))
    # ratios of applied to granted amounts: 1.5, capped 100 for 100 / 0, and none for 0 / 0
    close(one, {"PREV_AMT_ANNUITY_MIN": 10.0, "PREV_AMT_ANNUITY_MEAN": 20.0, "PREV_AMT_APPLICATION_MAX": 300.0, "PREV_APP_CREDIT_PERC_MIN": 1.5,
                "PREV_APP_CREDIT_PERC_MEAN": 50.75, "PREV_APP_CREDIT_PERC_VAR": 98.5 ** 2 / 2, "PREV_AMT_GOODS_PRICE_MAX": None,
                "PREV_HOUR_APPR_PROCESS_START_MEAN": 12.0, "PREV_DAYS_DECISION_MIN": -100, "PREV_CNT_PAYMENT_MEAN": 18.0, "PREV_CNT_PAYMENT_SUM": 36.0,
                "PREV_DAYS_LAST_DUE_1ST_VERSION_MIN": -30.0, "PREV_DAYS_LAST_DUE_1ST_VERSION_MAX": -10.0, "PREV_DAYS_LAST_DUE_MEAN": -20.0})
    assert one["PREV_SHARES"] == pytest.approx({f"PREV_NAME_CONTRACT_STATUS_{s}_MEAN": 1 / 3 for s in ("Approved", "Refused", "nan")})
    close(two, {"PREV_AMT_ANNUITY_MIN": None, "PREV_CNT_PAYMENT_SUM": 0.0, "PREV_APP_CREDIT_PERC_VAR": None})
    assert two["PREV_SHARES"]["PREV_NAME_CONTRACT_STATUS_nan_MEAN"] == 1.0


def test_credit_card_features(spark):
    rows = C.credit_card_features(spark.createDataFrame([
        (1, 5, -1, 100.0, -5.0, 3.0, "Active"), (1, 5, -2, 300.0, 10.0, None, "nan"), (1, 6, -3, None, 20.0, None, None),
        (2, 7, -9, None, None, None, "Active")],
        "SK_ID_CURR long, SK_ID_PREV long, MONTHS_BALANCE long, AMT_BALANCE double, AMT_DRAWINGS_CURRENT double, "
        "AMT_DRAWINGS_ATM_CURRENT double, NAME_CONTRACT_STATUS string")).collect()
    one, two = (next(r for r in rows if r["SK_ID_CURR"] == k) for k in (1, 2))
    assert (one["CC_COUNT"], two["CC_COUNT"]) == (3, 1)
    # negative drawings count as missing
    close(one["CC_STATS"], {"CC_MONTHS_BALANCE_MIN": -3.0, "CC_MONTHS_BALANCE_VAR": 1.0, "CC_AMT_BALANCE_MEAN": 200.0, "CC_AMT_BALANCE_VAR": 20000.0,
                            "CC_AMT_DRAWINGS_CURRENT_MIN": 10.0, "CC_AMT_DRAWINGS_CURRENT_SUM": 30.0, "CC_AMT_DRAWINGS_ATM_CURRENT_VAR": None})
    close(two["CC_STATS"], {"CC_AMT_BALANCE_SUM": 0.0, "CC_AMT_BALANCE_MAX": None})
    close(one["CC_SHARES"], {"CC_NAME_CONTRACT_STATUS_Active_MEAN": 1 / 3, "CC_NAME_CONTRACT_STATUS_nan_MEAN": 2 / 3,
                             "CC_NAME_CONTRACT_STATUS_nan_SUM": 2.0, "CC_NAME_CONTRACT_STATUS_nan_VAR": 1 / 3})
    assert len(one["CC_SHARES"]) == 10


@pytest.fixture(scope="module")
def with_nan_texts(spark, odd, tmp_path_factory):
    """Two copies of the tables: a seventh of all texts is ``nan`` in one and missing in the other."""
    folders = []
    for text in ("nan", None):
        folder = str(tmp_path_factory.mktemp("tables"))
        for name in TABLES:
            table = read_table(spark, odd, name)
            chosen = F.xxhash64(*table.columns) % 7 == 0
            table.select(*[F.when(chosen, F.lit(text)).otherwise(F.col(c)).alias(c) if t == "string" and not c.startswith("FLAG_OWN") else F.col(c)
                           for c, t in table.dtypes]).write.parquet(f"{folder}/{name}.parquet")
        folders.append(folder)
    return folders


@pytest.mark.parametrize("job", [jobs.category_share, jobs.two_level_rollup, jobs.bureau_features, jobs.credit_card_features])
def test_a_stored_nan_text_counts_as_missing(spark, with_nan_texts, job):
    texts, missing = (sorted(job(spark, folder).collect(), key=repr) for folder in with_nan_texts)
    assert len(texts) == len(missing) and repr(texts) == repr(missing)


@pytest.mark.parametrize("job", [jobs.feature_matrix_frame, jobs.training_matrix])
def test_matrices_accept_nan_texts(spark, with_nan_texts, job):
    row = job(spark, with_nan_texts[0]).where("CC_FEATURES is not null and BUREAU_FEATURES is not null").first()
    assert row["CC_FEATURES"]["CC_NAME_CONTRACT_STATUS_nan_MEAN"] is not None
    assert "BURO_STATUS_nan_MEAN_MEAN" in row["BUREAU_FEATURES"]
