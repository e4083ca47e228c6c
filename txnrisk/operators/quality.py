"""Data checks on the exports: copies, conflicting versions, orphan reports and
score coverage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import clean_report_id, safe_pct, utc_month


def payment_copies(payments: DataFrame) -> DataFrame:
    """Distinct full rows sent at least twice, with their number of copies."""
    counted = payments.groupBy(*payments.columns).agg(F.count("*").alias("copies"))
    return (counted.where(F.col("copies") >= 2)
            .select("eventId", "transactionTime", "accountNumber", "transactionAmount", "copies"))


def conflicting_ids(payments: DataFrame) -> DataFrame:
    """Ids sent in at least two distinct versions: rows, versions and distinct amounts."""
    versions = payments.groupBy(*payments.columns).agg(F.count("*").alias("_copies"))
    per_id = versions.groupBy("eventId").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count("*").alias("versions"),
        F.array_sort(F.collect_set("transactionAmount")).alias("amounts"))
    return per_id.where(F.col("versions") >= 2)


def orphan_reports(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Raw report ids that match no payment id, and whether their cleaned form does."""
    ids = payments.select("eventId").distinct()
    raw = reports.groupBy("eventId").agg(F.count("*").alias("rows"))
    orphans = raw.join(ids, "eventId", "left_anti")
    clean = ids.select(F.col("eventId").alias("_clean"), F.lit(True).alias("_hit"))
    out = orphans.join(clean, clean_report_id(F.col("eventId")) == F.col("_clean"), "left")
    return out.select(F.col("eventId").alias("raw_id"), "rows",
                      F.coalesce(F.col("_hit"), F.lit(False)).alias("matches_clean"))


def unscored_payments(payments: DataFrame, feed: DataFrame, model: str = "live_v7",
                      since: datetime = datetime(2017, 3, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Per month from ``since``: distinct payments, those the model never scored, and the share."""
    first = payments.groupBy("eventId").agg(F.min("transactionTime").alias("t"))
    first = first.where(F.col("t") >= F.lit(since))
    scored = feed.where(F.col("modelName") == F.lit(model)).select("eventId").distinct() \
        .withColumn("_scored", F.lit(True))
    joined = first.join(scored, "eventId", "left")
    per = joined.groupBy(utc_month(F.col("t")).alias("period")).agg(
        F.count("*").alias("payments"), F.count_if(F.col("_scored").isNull()).alias("unscored"))
    return per.withColumn("unscored_pct", safe_pct(F.col("unscored"), F.col("payments")))
