"""Loan histories: what was known before each decision, and what each loan has repaid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "SK_ID_CURR"


def history_before_decisions(applications: DataFrame, credits: DataFrame, payments: DataFrame) -> DataFrame:
    """Per earlier application, the applicant's history strictly before its decision day.

    Nothing that happened on the day itself or later enters a row, so the result
    can train a model of the decision. All events are first added up by
    applicant and day. An applicant therefore has at most one row per day when
    the running totals are formed, however many payments are booked to them.
    """
    def events(df: DataFrame, day: str, **measures: Column) -> DataFrame:
        return df.where(F.col(day).isNotNull()).select(KEY, F.col(day).cast("double").alias("day"), *[m.alias(n) for n, m in measures.items()])

    one = F.lit(1).cast("long")
    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    history = events(applications, "DAYS_DECISION", applications=one, refused=F.when(F.col("NAME_CONTRACT_STATUS") == "Refused", one)) \
        .unionByName(events(credits, "DAYS_CREDIT", credits=one), allowMissingColumns=True) \
        .unionByName(events(payments, "DAYS_ENTRY_PAYMENT", payments=one, late=F.when(delay > 0, one), paid=F.col("AMT_PAYMENT"),
                            delay=F.when(delay > 0, delay)), allowMissingColumns=True)
    counts = ["applications", "refused", "credits", "payments", "late"]
    days = history.groupBy(KEY, "day").agg(*[F.sum(c).alias(c) for c in [*counts, "paid"]], F.max("delay").alias("delay"))
    before = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select(
        KEY, "day", *[F.sum(c).over(before).alias(f"{c}_before") for c in [*counts, "paid"]],
        F.max("delay").over(before).alias("worst_delay"), F.col("applications").alias("decisions")).where("decisions > 0")
    rows = applications.select("SK_ID_PREV", KEY, "DAYS_DECISION", F.col("DAYS_DECISION").cast("double").alias("day"))
    return rows.join(known, [KEY, "day"], "left").select(
        "SK_ID_PREV", KEY, "DAYS_DECISION", *[F.coalesce(f"{c}_before", F.lit(0)).cast("long").alias(f"{c}_before") for c in counts],
        F.coalesce("paid_before", F.lit(0.0)).alias("paid_before"), F.coalesce("worst_delay", F.lit(0.0)).alias("worst_delay"))


def repayment_ledger(payments: DataFrame, applications: DataFrame) -> DataFrame:
    """Per loan, what was due, paid, late and short over its instalments.

    Identical payment rows are one payment sent twice. Partial payments toward
    one instalment are added up before it is judged, and an overpaid instalment
    does not make up for another. Loans unknown to ``applications`` keep their row.
    """
    loan = ["SK_ID_PREV", KEY]
    due = F.coalesce("AMT_INSTALMENT", F.lit(0.0))
    instalments = payments.distinct().groupBy(
        *loan, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT").agg(
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"), F.max("DAYS_ENTRY_PAYMENT").alias("last_day"))
    ledger = instalments.groupBy(*loan).agg(
        F.count("*").alias("instalments"), F.count_if(F.col("last_day") > F.col("DAYS_INSTALMENT")).alias("late_instalments"),
        F.round(F.sum(due), 3).alias("due"), F.round(F.sum("paid"), 3).alias("paid"),
        F.round(F.sum(F.greatest(due - F.col("paid"), F.lit(0.0))), 3).alias("shortfall"), F.max("last_day").alias("last_payment_day"))
    terms = applications.select("SK_ID_PREV", "NAME_CONTRACT_TYPE", "AMT_CREDIT")
    return ledger.join(terms, "SK_ID_PREV", "left").select(
        *loan, "NAME_CONTRACT_TYPE", "AMT_CREDIT", "instalments", "late_instalments", "due", "paid", "shortfall", "last_payment_day")
