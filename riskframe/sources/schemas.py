"""Declared column types of the eight raw credit tables.

Types follow the tables' descriptions: ids, counts and day offsets that are
whole numbers are ``bigint``; amounts, rates and nullable day offsets are
``double``; codes and names are ``string``. Real deliveries may carry more
columns; those are kept with their own types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_B, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_APPLICATION_COLUMNS = [
    ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S), ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S),
    ("CNT_CHILDREN", _B), ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D),
    ("AMT_GOODS_PRICE", _D), ("NAME_TYPE_SUITE", _S), ("NAME_INCOME_TYPE", _S),
    ("NAME_EDUCATION_TYPE", _S), ("NAME_FAMILY_STATUS", _S), ("NAME_HOUSING_TYPE", _S),
    ("REGION_POPULATION_RELATIVE", _D), ("DAYS_BIRTH", _B), ("DAYS_EMPLOYED", _B),
    ("DAYS_REGISTRATION", _D), ("DAYS_ID_PUBLISH", _B), ("OWN_CAR_AGE", _D), ("OCCUPATION_TYPE", _S),
    ("CNT_FAM_MEMBERS", _D), ("REGION_RATING_CLIENT", _B), ("REGION_RATING_CLIENT_W_CITY", _B),
    ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _B), ("ORGANIZATION_TYPE", _S),
    ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D),
    ("OBS_30_CNT_SOCIAL_CIRCLE", _D), ("DEF_30_CNT_SOCIAL_CIRCLE", _D),
    ("OBS_60_CNT_SOCIAL_CIRCLE", _D), ("DEF_60_CNT_SOCIAL_CIRCLE", _D),
    ("DAYS_LAST_PHONE_CHANGE", _D), ("AMT_REQ_CREDIT_BUREAU_QRT", _D), ("AMT_REQ_CREDIT_BUREAU_YEAR", _D),
]

SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema([("SK_ID_CURR", _B), ("TARGET", _I)] + _APPLICATION_COLUMNS),
    "application_test": _schema([("SK_ID_CURR", _B)] + _APPLICATION_COLUMNS),
    "bureau": _schema([
        ("SK_ID_CURR", _B), ("SK_ID_BUREAU", _B), ("CREDIT_ACTIVE", _S), ("CREDIT_CURRENCY", _S),
        ("DAYS_CREDIT", _B), ("CREDIT_DAY_OVERDUE", _B), ("DAYS_CREDIT_ENDDATE", _D),
        ("DAYS_ENDDATE_FACT", _D), ("AMT_CREDIT_MAX_OVERDUE", _D), ("CNT_CREDIT_PROLONG", _B),
        ("AMT_CREDIT_SUM", _D), ("AMT_CREDIT_SUM_DEBT", _D), ("AMT_CREDIT_SUM_LIMIT", _D),
        ("AMT_CREDIT_SUM_OVERDUE", _D), ("CREDIT_TYPE", _S), ("DAYS_CREDIT_UPDATE", _B), ("AMT_ANNUITY", _D),
    ]),
    "bureau_balance": _schema([("SK_ID_BUREAU", _B), ("MONTHS_BALANCE", _B), ("STATUS", _S)]),
    "previous_application": _schema([
        ("SK_ID_PREV", _B), ("SK_ID_CURR", _B), ("NAME_CONTRACT_TYPE", _S), ("AMT_ANNUITY", _D),
        ("AMT_APPLICATION", _D), ("AMT_CREDIT", _D), ("AMT_DOWN_PAYMENT", _D), ("AMT_GOODS_PRICE", _D),
        ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _B),
        ("FLAG_LAST_APPL_PER_CONTRACT", _S), ("NFLAG_LAST_APPL_IN_DAY", _B), ("RATE_DOWN_PAYMENT", _D),
        ("NAME_CASH_LOAN_PURPOSE", _S), ("NAME_CONTRACT_STATUS", _S), ("DAYS_DECISION", _B),
        ("NAME_PAYMENT_TYPE", _S), ("CODE_REJECT_REASON", _S), ("NAME_CLIENT_TYPE", _S),
        ("NAME_GOODS_CATEGORY", _S), ("NAME_PORTFOLIO", _S), ("NAME_PRODUCT_TYPE", _S),
        ("CHANNEL_TYPE", _S), ("SELLERPLACE_AREA", _B), ("NAME_SELLER_INDUSTRY", _S), ("CNT_PAYMENT", _D),
        ("NAME_YIELD_GROUP", _S), ("PRODUCT_COMBINATION", _S), ("DAYS_FIRST_DRAWING", _D),
        ("DAYS_FIRST_DUE", _D), ("DAYS_LAST_DUE_1ST_VERSION", _D), ("DAYS_LAST_DUE", _D),
        ("DAYS_TERMINATION", _D), ("NFLAG_INSURED_ON_APPROVAL", _D),
    ]),
    "pos_cash_balance": _schema([
        ("SK_ID_PREV", _B), ("SK_ID_CURR", _B), ("MONTHS_BALANCE", _B), ("CNT_INSTALMENT", _D),
        ("CNT_INSTALMENT_FUTURE", _D), ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _B), ("SK_DPD_DEF", _B),
    ]),
    "installments_payments": _schema([
        ("SK_ID_PREV", _B), ("SK_ID_CURR", _B), ("NUM_INSTALMENT_VERSION", _D),
        ("NUM_INSTALMENT_NUMBER", _B), ("DAYS_INSTALMENT", _D), ("DAYS_ENTRY_PAYMENT", _D),
        ("AMT_INSTALMENT", _D), ("AMT_PAYMENT", _D),
    ]),
    "credit_card_balance": _schema([
        ("SK_ID_PREV", _B), ("SK_ID_CURR", _B), ("MONTHS_BALANCE", _B), ("AMT_BALANCE", _D),
        ("AMT_CREDIT_LIMIT_ACTUAL", _B), ("AMT_DRAWINGS_ATM_CURRENT", _D), ("AMT_DRAWINGS_CURRENT", _D),
        ("AMT_DRAWINGS_OTHER_CURRENT", _D), ("AMT_DRAWINGS_POS_CURRENT", _D),
        ("AMT_INST_MIN_REGULARITY", _D), ("AMT_PAYMENT_CURRENT", _D), ("AMT_PAYMENT_TOTAL_CURRENT", _D),
        ("AMT_RECEIVABLE_PRINCIPAL", _D), ("AMT_RECIVABLE", _D), ("AMT_TOTAL_RECEIVABLE", _D),
        ("CNT_DRAWINGS_ATM_CURRENT", _D), ("CNT_DRAWINGS_CURRENT", _B), ("CNT_DRAWINGS_OTHER_CURRENT", _D),
        ("CNT_DRAWINGS_POS_CURRENT", _D), ("CNT_INSTALMENT_MATURE_CUM", _D), ("NAME_CONTRACT_STATUS", _S),
        ("SK_DPD", _B), ("SK_DPD_DEF", _B),
    ]),
}

CREDIT_TABLES = list(SCHEMAS)
