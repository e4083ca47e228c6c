"""Frauds grouped in time: episodes of an account, and the merchants visited before its first fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import safe_pct, utc_day
from txnrisk.session import saved

GAP_HOURS = 168
EXPOSURE_HOURS = 720


def _hours_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000)


def first_reports(reports: DataFrame) -> DataFrame:
    """``eventId`` and its earliest ``reportedTime``, for reports with a time."""
    return reports.where(F.col("reportedTime").isNotNull()).groupBy("eventId").agg(F.min("reportedTime").alias("reportedTime"))


def fraud_episodes(payments: DataFrame, reports: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row for each episode of an account: its span, frauds and loss, and what followed its first report.

    An episode ends when the account has no fraud for more than ``gap_hours``, a day
    at least. The frauds of one day are therefore never parted, and episodes are
    found over the days of an account instead of its payments.
    """
    if gap_hours < 24:
        raise ValueError("gap_hours must be 24 or more")
    frauds = saved(payments.distinct().join(first_reports(reports), "eventId").select(
        "accountNumber", "eventId", "transactionTime", "transactionAmount", "reportedTime", utc_day("transactionTime").alias("_day")), "episodes")
    days = frauds.groupBy("accountNumber", "_day").agg(F.min("transactionTime").alias("_first"), F.max("transactionTime").alias("_last"))
    in_order = Window.partitionBy("accountNumber").orderBy("_day")
    days = days.withColumn("_previous", F.lag("_last").over(in_order))
    starts = F.col("_previous").isNull() | (_hours_between("_previous", "_first") > gap_hours)
    days = days.select("accountNumber", "_day", F.sum(starts.cast("int")).over(in_order).cast("int").alias("episode"))
    rows = frauds.join(days, ["accountNumber", "_day"])
    episode = ["accountNumber", "episode"]
    reported = rows.groupBy(*episode).agg(F.min("reportedTime").alias("first_reported"))
    late = F.col("transactionTime") > F.col("first_reported")
    loss = lambda amount: F.coalesce(F.sum(amount), F.lit(0.0))
    return rows.join(reported, episode).groupBy(*episode).agg(
        F.min("transactionTime").alias("start_time"), F.max("transactionTime").alias("end_time"),
        F.countDistinct("eventId").alias("frauds"), loss(F.col("transactionAmount")).alias("loss"), F.first("first_reported").alias("first_reported"),
        F.countDistinct(F.when(late, F.col("eventId"))).alias("late_frauds"),
        loss(F.when(late, F.col("transactionAmount"))).alias("late_loss"))


def compromised_merchants(payments: DataFrame, reports: DataFrame, hours: int = EXPOSURE_HOURS) -> DataFrame:
    """Merchants at which accounts paid at most ``hours`` before their first fraud, with how many of their accounts did.

    Visits are combined by merchant and account first, so a busy merchant costs a row for each account.
    """
    frauds = payments.join(first_reports(reports), "eventId", "left_semi")
    first = frauds.groupBy("accountNumber").agg(F.min("transactionTime").alias("_fraud"))
    before = _hours_between("transactionTime", "_fraud")
    exposing = F.when((before > 0) & (before <= hours), F.col("transactionTime"))
    visits = payments.join(first, "accountNumber", "left").groupBy("merchantId", "accountNumber").agg(
        F.min(exposing).alias("_first"), F.max(exposing).alias("_last"))
    found = visits.groupBy("merchantId").agg(
        F.count("_first").alias("victims"), F.count("*").alias("accounts"), F.min("_first").alias("first_exposure"), F.max("_last").alias("last_exposure"))
    return found.where("victims > 0").select("merchantId", "victims", "accounts", safe_pct(F.col("victims"), F.col("accounts")).alias("victim_pct"),
                                             "first_exposure", "last_exposure")
