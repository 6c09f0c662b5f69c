"""Credit feature pipelines: raw tables in, one row per applicant out.

Each history table is cleaned with column expressions and rolled up by
``SK_ID_CURR`` in a single aggregation (statistics, counts, segment masks and
category shares fused), so it is read once and shuffled once. The applicant
tables are encoded with a small vocabulary fit and lazy projections. The
wide matrix left-joins the five rollups to the applicants on the same key.

Data-dependent outputs (category shares, indicators, segment statistics) are
``map<string,...>`` columns rather than one column per level, so the schema of
every result is fixed before the data is seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import expressions as X
from riskframe.operators import aggregate as A
from riskframe.operators import encode as E

KEY = "SK_ID_CURR"
NO_DATE = 365243

# Magic values in the applicant table that stand for "unknown".
APPLICATION_SENTINELS = {
    "DAYS_EMPLOYED": 365243,
    "AMT_INCOME_TOTAL": 117000000.0,
    "OBS_30_CNT_SOCIAL_CIRCLE": 348.0,
    "OBS_60_CNT_SOCIAL_CIRCLE": 344.0,
    "AMT_REQ_CREDIT_BUREAU_QRT": 261.0,
}

# Named applicant ratios: output, numerator, denominator.
APPLICATION_RATIOS = [
    ("DAYS_EMPLOYED_PERC", "DAYS_EMPLOYED", "DAYS_BIRTH"),
    ("INCOME_CREDIT_PERC", "AMT_INCOME_TOTAL", "AMT_CREDIT"),
    ("INCOME_PER_PERSON", "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    ("ANNUITY_INCOME_PERC", "AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    ("PAYMENT_RATE", "AMT_ANNUITY", "AMT_CREDIT"),
]

BINARY_FLAGS = ["FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
CODED_CATEGORIES = ["REGION_RATING_CLIENT", "REGION_RATING_CLIENT_W_CITY", "HOUR_APPR_PROCESS_START"]

# Bureau statistics: the same spec runs over all, active and closed credits.
BUREAU_SPEC = [
    ("DAYS_CREDIT", ["MIN", "MAX", "MEAN", "VAR"]),
    ("DAYS_CREDIT_ENDDATE", ["MIN", "MAX", "MEAN"]),
    ("DAYS_CREDIT_UPDATE", ["MEAN"]),
    ("CREDIT_DAY_OVERDUE", ["MAX", "MEAN"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_SUM", ["MAX", "MEAN", "SUM"]),
    ("AMT_CREDIT_SUM_DEBT", ["MAX", "MEAN", "SUM"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_SUM_LIMIT", ["MEAN", "SUM"]),
    ("AMT_ANNUITY", ["MAX", "MEAN"]),
    ("CNT_CREDIT_PROLONG", ["SUM"]),
    ("MONTHS_BALANCE_MIN", ["MIN"]),
    ("MONTHS_BALANCE_MAX", ["MAX"]),
    ("MONTHS_BALANCE_SIZE", ["MEAN", "SUM"]),
]
BUREAU_SEGMENTS = {"ACTIVE_": "Active", "CLOSED_": "Closed"}

PREVIOUS_DATE_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                         "DAYS_LAST_DUE", "DAYS_TERMINATION"]
PREVIOUS_SPEC = [
    ("AMT_ANNUITY", ["MIN", "MAX", "MEAN"]),
    ("AMT_APPLICATION", ["MIN", "MAX", "MEAN"]),
    ("AMT_CREDIT", ["MIN", "MAX", "MEAN"]),
    ("APP_CREDIT_PERC", ["MIN", "MAX", "MEAN", "VAR"]),
    ("AMT_DOWN_PAYMENT", ["MIN", "MAX", "MEAN"]),
    ("AMT_GOODS_PRICE", ["MIN", "MAX", "MEAN"]),
    ("HOUR_APPR_PROCESS_START", ["MIN", "MAX", "MEAN"]),
    ("RATE_DOWN_PAYMENT", ["MIN", "MAX", "MEAN"]),
    ("DAYS_DECISION", ["MIN", "MAX", "MEAN"]),
    ("CNT_PAYMENT", ["MEAN", "SUM"]),
    ("DAYS_LAST_DUE_1ST_VERSION", ["MIN", "MAX", "MEAN"]),
    ("DAYS_LAST_DUE", ["MIN", "MAX", "MEAN"]),
]

POS_SPEC = [
    ("MONTHS_BALANCE", ["MAX", "MIN"]),
]
POS_DPD_SPEC = [
    ("SK_DPD", ["MAX", "MEAN"]),
    ("SK_DPD_DEF", ["MAX", "MEAN"]),
]

INSTALMENT_SPEC = [
    ("NUM_INSTALMENT_VERSION", ["NUNIQUE"]),
    ("DPD", ["MAX", "MEAN", "SUM"]),
    ("DBD", ["MAX", "MEAN", "SUM"]),
    ("PAYMENT_PERC", ["MAX", "MEAN", "SUM", "VAR"]),
    ("PAYMENT_DIFF", ["MAX", "MEAN", "SUM", "VAR"]),
    ("AMT_INSTALMENT", ["MAX", "MEAN", "SUM"]),
    ("AMT_PAYMENT", ["MIN", "MAX", "MEAN", "SUM"]),
    ("DAYS_ENTRY_PAYMENT", ["MAX", "MEAN", "SUM"]),
]

FIVE_STATS = ["MIN", "MAX", "MEAN", "SUM", "VAR"]

PAYMENT_PERC_CAP = 30000.0
APP_CREDIT_PERC_CAP = 100.0


# --------------------------------------------------------------------------- applicants

def repair_test_rating(test: DataFrame) -> DataFrame:
    """Test applicants with the invalid city rating -1 replaced by 2."""
    if "REGION_RATING_CLIENT_W_CITY" not in test.columns:
        return test
    return test.withColumn("REGION_RATING_CLIENT_W_CITY", X.recode("REGION_RATING_CLIENT_W_CITY", -1, 2))


def stack_applicants(train: DataFrame, test: DataFrame | None) -> DataFrame:
    """Training rows then test rows by column name; ``is_test`` marks the test side, whose city rating is repaired."""
    out = train.withColumn("is_test", F.lit(False))
    if test is not None:
        out = out.unionByName(repair_test_rating(test).withColumn("is_test", F.lit(True)), allowMissingColumns=True)
    return out


def application_categories(df: DataFrame) -> dict[str, Column]:
    """The applicant columns that become indicators, as text: text columns other than flags, then rating and hour codes."""
    return {c: X.col(c) for c in A.string_columns(df) if c not in BINARY_FLAGS} \
        | {c: X.as_category(c) for c in CODED_CATEGORIES if c in df.columns}


def application_levels(df: DataFrame) -> dict[str, list[str]]:
    """The levels of all applicant categories."""
    categories = application_categories(df)
    return E.fit_levels(df.select(*[v.alias(k) for k, v in categories.items()]), list(categories))


def application_features(train: DataFrame, test: DataFrame | None = None,
                         levels: dict[str, list[str]] | None = None,
                         codes: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """One cleaned, encoded row per applicant of ``train`` and ``test``.

    * ``FLAG_OWN_CAR`` / ``FLAG_OWN_REALTY`` become first-appearance codes,
      training rows first, then by ``SK_ID_CURR``; null is -1.
    * Every other text column, plus the rating and hour codes read as text,
      becomes entries of the ``INDICATORS`` map over the levels seen in either
      input; a null value gives all zeros.
    * The applicant magic values become null, then the five ratios are taken
      of the cleaned values (zero denominators give null).
    """
    df = stack_applicants(train, test)
    order = ["is_test", KEY]
    if codes is None:
        codes = E.fit_first_appearance(df, BINARY_FLAGS, order)
    categorical = application_categories(df)
    if levels is None:
        levels = application_levels(df)
    indicators = E.indicator_map(levels, nan_level=False, source=categorical)

    cleaned: dict[str, Column] = {c: X.null_if_equal(c, v) for c, v in APPLICATION_SENTINELS.items()
                                  if c in df.columns}
    out: list[Column] = []
    for c in df.columns:
        if c in ("is_test",) or c in categorical:
            continue
        if c in BINARY_FLAGS:
            out.append(E.factorize_column(c, codes[c]).cast("int").alias(c))
        elif c == "TARGET":
            out.append(X.col(c).cast("int").alias(c))
        else:
            out.append(cleaned.get(c, X.col(c)).alias(c))
    ratios = [X.safe_ratio(cleaned.get(a, X.col(a)), cleaned.get(b, X.col(b))).alias(name)
              for name, a, b in APPLICATION_RATIOS]
    if "TARGET" not in df.columns:
        out.insert(1, F.lit(None).cast("int").alias("TARGET"))
    return df.select(*out, *ratios, indicators.alias("INDICATORS"))


# --------------------------------------------------------------------------- bureau

def clean_bureau(bureau: DataFrame) -> DataFrame:
    """Blank implausible dates and amounts; floor negative debt at 0 first."""
    fixes = {
        "DAYS_CREDIT_ENDDATE": X.null_outside("DAYS_CREDIT_ENDDATE", low=-20000),
        "DAYS_ENDDATE_FACT": X.null_outside("DAYS_ENDDATE_FACT", low=-4000),
        "AMT_CREDIT_MAX_OVERDUE": X.null_outside("AMT_CREDIT_MAX_OVERDUE", high=10_000_000),
        "AMT_CREDIT_SUM": X.null_outside("AMT_CREDIT_SUM", high=10_000_000),
        "AMT_CREDIT_SUM_DEBT": X.null_outside(X.floor_at("AMT_CREDIT_SUM_DEBT", 0), high=50_000_000),
        "AMT_ANNUITY": X.null_outside("AMT_ANNUITY", high=10_000_000),
    }
    return bureau.select(*[fixes[c].cast(dict(bureau.dtypes)[c]).alias(c) if c in fixes else X.col(c)
                           for c in bureau.columns])


def monthly_rollup(bureau_balance: DataFrame, status_levels: list[str] | None = None,
                   status: str = "STATUS") -> tuple[DataFrame, list[str | None]]:
    """Per credit: first and last month, month count and share of each status.

    Shares go into an array column ``STATUS_SHARES`` aligned with the returned
    levels (the status texts, then null for missing ones).
    """
    if status_levels is None:
        status_levels = E.fit_levels(bureau_balance, [status])[status]
    value, levels = E.with_missing(F.col(status), status_levels)
    rolled = (bureau_balance.where(F.col("SK_ID_BUREAU").isNotNull())
              .groupBy("SK_ID_BUREAU")
              .agg(F.min("MONTHS_BALANCE").alias("MONTHS_BALANCE_MIN"),
                   F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_MAX"),
                   F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"),
                   F.array(*[A.share(value, lv) for lv in levels]).alias("STATUS_SHARES")))
    return rolled, levels


def attach_monthly(bureau: DataFrame, monthly: DataFrame) -> DataFrame:
    """Left-join the per-credit month rollup; credits without months keep nulls."""
    return bureau.join(monthly, "SK_ID_BUREAU", "left")


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame,
                    levels: dict[str, list[str]] | None = None,
                    status_levels: list[str] | None = None) -> DataFrame:
    """One row per applicant in ``bureau``: all, active and closed credits.

    ``BURO_*`` statistics cover every credit. ``ACTIVE_STATS`` and
    ``CLOSED_STATS`` hold the same statistics over credits whose status is
    exactly 'Active' or 'Closed', computed in the same pass with masks.
    ``BURO_SHARES`` holds the share of each credit category (with 'nan') and
    the mean over credits of each credit's monthly-status shares, skipping
    credits without monthly rows.
    """
    monthly, status_levels = monthly_rollup(bureau_balance, status_levels)
    credits = attach_monthly(clean_bureau(bureau), monthly).where(F.col(KEY).isNotNull())
    text_cols = A.string_columns(bureau)
    if levels is None:
        levels = E.fit_levels(bureau, text_cols)
    status_entries: list[Column] = []
    for i, lv in enumerate(status_levels):
        status_entries += [F.lit(A.level_key("STATUS", lv, "_MEAN_MEAN", "BURO_")),
                           F.avg(F.element_at("STATUS_SHARES", i + 1))]
    shares = F.map_concat(A.share_map(levels, prefix="BURO_", suffix="_MEAN"),
                          F.create_map(*status_entries))
    segments = []
    for prefix, value in BUREAU_SEGMENTS.items():
        mask = F.coalesce(F.col("CREDIT_ACTIVE") == F.lit(value), F.lit(False))
        names = A.spec_names(BUREAU_SPEC, prefix)
        segments.append(A.named_map(
            [A.stat(f, c, mask) for c, fs in BUREAU_SPEC for f in fs], names).alias(f"{prefix}STATS"))
    return credits.groupBy(KEY).agg(*A.spec_columns(BUREAU_SPEC, "BURO_"), *segments,
                                    shares.alias("BURO_SHARES"))


# --------------------------------------------------------------------------- previous applications

def clean_previous(prev: DataFrame) -> DataFrame:
    """Null the 'no date' marker in the later date columns; add ``APP_CREDIT_PERC``."""
    fixes = {c: X.null_if_equal(c, float(NO_DATE)) for c in PREVIOUS_DATE_COLUMNS if c in prev.columns}
    return prev.select(*[fixes[c].alias(c) if c in fixes else X.col(c) for c in prev.columns],
                       X.capped_ratio("AMT_APPLICATION", "AMT_CREDIT", APP_CREDIT_PERC_CAP)
                       .alias("APP_CREDIT_PERC"))


def previous_application_features(prev: DataFrame,
                                  levels: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per applicant: amount, timing and ratio statistics and category shares."""
    text_cols = A.string_columns(prev)
    if levels is None:
        levels = E.fit_levels(prev, text_cols)
    return A.group_agg(clean_previous(prev), KEY, PREVIOUS_SPEC, "PREV_",
                       extra=[A.share_map(levels, prefix="PREV_").alias("PREV_SHARES")])


# --------------------------------------------------------------------------- POS and cash

def pos_cash_features(pos: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per applicant: month range and count, arrears and status shares."""
    text_cols = A.string_columns(pos)
    if levels is None:
        levels = E.fit_levels(pos, text_cols)
    return A.group_agg(pos, KEY, POS_SPEC, "POS_", extra=[
        F.count(F.lit(1)).alias("POS_MONTHS_BALANCE_SIZE"),
        *A.spec_columns(POS_DPD_SPEC, "POS_"),
        F.count(F.lit(1)).alias("POS_COUNT"),
        A.share_map(levels, prefix="POS_").alias("POS_SHARES"),
    ])


def pos_cash_all_columns(pos: DataFrame) -> DataFrame:
    """Five statistics of every numeric column per applicant, and a row count."""
    cols = A.numeric_columns(pos, exclude=[KEY, "SK_ID_PREV"])
    return A.group_agg(pos, KEY, [(c, FIVE_STATS) for c in cols], "POS_",
                       extra=[F.count(F.lit(1)).alias("POS_COUNT")])


# --------------------------------------------------------------------------- instalments

def payment_columns(pay: DataFrame) -> DataFrame:
    """Per payment row: capped payment ratio, shortfall, days late and days early."""
    gap = X.difference("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")
    return pay.select(
        "*",
        X.capped_ratio("AMT_PAYMENT", "AMT_INSTALMENT", PAYMENT_PERC_CAP).alias("PAYMENT_PERC"),
        X.difference("AMT_INSTALMENT", "AMT_PAYMENT").alias("PAYMENT_DIFF"),
        X.positive_part(gap).alias("DPD"),
        X.positive_part(-gap).alias("DBD"),
    )


def installment_features(pay: DataFrame) -> DataFrame:
    """One row per applicant describing lateness, shortfall and amounts paid."""
    return A.group_agg(payment_columns(pay), KEY, INSTALMENT_SPEC, "INSTAL_",
                       extra=[F.count(F.lit(1)).alias("INSTAL_COUNT")])


# --------------------------------------------------------------------------- credit cards

def clean_credit_card(cc: DataFrame) -> DataFrame:
    fixes = {c: X.null_outside(c, low=0) for c in ("AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT")}
    return cc.select(*[fixes[c].alias(c) if c in fixes else X.col(c) for c in cc.columns])


def credit_card_features(cc: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per applicant: five statistics of every column, as maps, and a row count.

    ``CC_STATS`` covers every numeric column but the two ids; ``CC_SHARES``
    the five statistics of each category's 0/1 indicator, 'nan' included.
    """
    text_cols = A.string_columns(cc)
    if levels is None:
        levels = E.fit_levels(cc, text_cols)
    cleaned = clean_credit_card(cc)
    numeric = A.numeric_columns(cleaned, exclude=[KEY, "SK_ID_PREV"])
    spec = [(c, FIVE_STATS) for c in numeric]
    stats = A.named_map([A.stat(f, c) for c, fs in spec for f in fs], A.spec_names(spec, "CC_"))
    share_entries: list[Column] = []
    for column, values in levels.items():
        value, values = E.with_missing(F.col(column), values)
        for lv in values:
            flag = A.indicator(value, lv)
            for f in FIVE_STATS:
                share_entries += [F.lit(A.level_key(column, lv, f"_{f}", "CC_")),
                                  A.stat(f, flag).cast("double")]
    shares = F.create_map(*share_entries) if share_entries else F.create_map().cast("map<string,double>")
    return (cleaned.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(stats.alias("CC_STATS"), F.count(F.lit(1)).alias("CC_COUNT"), shares.alias("CC_SHARES")))


# --------------------------------------------------------------------------- wide matrix

ROLLUP_MAPS = ["BUREAU_FEATURES", "PREV_FEATURES", "POS_FEATURES", "INSTAL_FEATURES", "CC_FEATURES"]


def pack_rollup(rollup: DataFrame, name: str, key: str = KEY) -> DataFrame:
    """``(key, name)`` where ``name`` maps every other column to its value as double.

    Map columns contribute their own entries; null values stay null entries.
    """
    plain = [f.name for f in rollup.schema.fields
             if f.name != key and f.dataType.typeName() != "map"]
    maps = [X.col(f.name).cast("map<string,double>") for f in rollup.schema.fields
            if f.name != key and f.dataType.typeName() == "map"]
    packed = A.named_map(plain, plain)
    return rollup.select(X.col(key), (F.map_concat(packed, *maps) if maps else packed).alias(name))


def history_levels(bureau, bureau_balance, prev, pos, cc) -> dict[str, dict[str, list[str]]]:
    """The category levels of the history tables, by table, for :func:`history_rollups`."""
    tables = {"bureau": bureau, "previous_application": prev, "pos_cash_balance": pos, "credit_card_balance": cc}
    return {name: E.fit_levels(df, A.string_columns(df)) for name, df in tables.items()} \
        | {"bureau_balance": E.fit_levels(bureau_balance, ["STATUS"])}


def history_rollups(bureau, bureau_balance, prev, pos, pay, cc,
                    levels: dict[str, dict[str, list[str]]] | None = None) -> list[DataFrame]:
    """The five per-applicant rollups, packed into maps, in matrix order; levels not given are those of the tables."""
    known = levels or {}
    return [
        pack_rollup(bureau_features(bureau, bureau_balance, known.get("bureau"), known.get("bureau_balance", {}).get("STATUS")),
                    "BUREAU_FEATURES"),
        pack_rollup(previous_application_features(prev, known.get("previous_application")), "PREV_FEATURES"),
        pack_rollup(pos_cash_features(pos, known.get("pos_cash_balance")), "POS_FEATURES"),
        pack_rollup(installment_features(pay), "INSTAL_FEATURES"),
        pack_rollup(credit_card_features(cc, known.get("credit_card_balance")), "CC_FEATURES"),
    ]


def star_join(base: DataFrame, rollups: list[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join keyed rollups to ``base``; the row count of ``base`` is kept.

    Each rollup has one row per key, so no base row is repeated, and a key a
    rollup lacks gets nulls. All joins share the key, so once the base side is
    partitioned by it the rollups (already partitioned by their aggregation)
    join without further exchanges.
    """
    out = base
    for r in rollups:
        out = out.join(r, key, "left")
    return out


def feature_matrix(train, test, bureau, bureau_balance, prev, pos, pay, cc) -> DataFrame:
    """One wide row per training and test applicant with all five rollups attached."""
    apps = application_features(train, test)
    return star_join(apps, history_rollups(bureau, bureau_balance, prev, pos, pay, cc))


def training_matrix(train, bureau, bureau_balance, prev, pos, pay, cc) -> DataFrame:
    """Labelled matrix from training applicants only; ``label`` holds TARGET."""
    apps = application_features(train, None).withColumnRenamed("TARGET", "label")
    return star_join(apps, history_rollups(bureau, bureau_balance, prev, pos, pay, cc))
