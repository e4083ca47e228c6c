"""Current scores from the score feed and the scored rows the review queries read.

A re-issued score replaces the earlier one: per key the row with the latest
``scoredAt`` wins, ties going to the higher ``scoreId``. This is a ``max`` over
a struct in an ordinary aggregation, so it combines map-side and needs no
window over the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import utc_month

LIVE_MODEL = "live_v7"
CANDIDATE_MODEL = "candidate_v8"


def latest_scores(feed: DataFrame, keys: tuple[str, ...] = ("eventId", "modelName")) -> DataFrame:
    """One row per key: the latest feed row taken whole, plus ``versions``."""
    latest = feed.groupBy(*keys).agg(
        F.max(F.struct("scoredAt", "scoreId", "score")).alias("_m"),
        F.count("*").alias("versions"))
    return latest.select(*keys, "_m.scoreId", "_m.scoredAt", "_m.score", "versions")


def current_scores(feed: DataFrame, model: str = LIVE_MODEL) -> DataFrame:
    """(eventId, score): the latest non-null score of one model per payment."""
    scored = feed.where((F.col("modelName") == F.lit(model)) & F.col("score").isNotNull())
    latest = scored.groupBy("eventId").agg(F.max(F.struct("scoredAt", "scoreId", "score")).alias("_m"))
    return latest.select("eventId", F.col("_m.score").alias("score"))


def first_payment_times(payments: DataFrame) -> DataFrame:
    """(eventId, transactionTime): the earliest time of each payment id."""
    return payments.groupBy("eventId").agg(F.min("transactionTime").alias("transactionTime"))


def confirmed_frauds(reports: DataFrame) -> DataFrame:
    """(eventId, fraud=true) for ids with a timed report."""
    return (reports.where(F.col("reportedTime").isNotNull()).select("eventId").distinct()
            .withColumn("fraud", F.lit(True)))


def attach_period(scores: DataFrame, payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Add transactionTime, its UTC month as period, and the fraud label to scores."""
    joined = scores.join(first_payment_times(payments), "eventId")
    labelled = joined.join(confirmed_frauds(reports), "eventId", "left")
    return labelled.select(
        "eventId", "transactionTime", utc_month(F.col("transactionTime")).alias("period"),
        *[c for c in scores.columns if c != "eventId"],
        F.coalesce(F.col("fraud"), F.lit(False)).alias("fraud"))


def scored_rows(payments: DataFrame, reports: DataFrame, feed: DataFrame,
                model: str = LIVE_MODEL) -> DataFrame:
    """(eventId, transactionTime, period, score, fraud): one row per scored payment."""
    return attach_period(current_scores(feed, model), payments, reports).select(
        "eventId", "transactionTime", "period", "score", "fraud")
