"""What was known of a payment's account and merchant when it was made.

Two clocks run here. A payment counts from its own time on, a fraud only once its
report has arrived. Both become marks on a time line of each account or merchant,
and a payment adds up the marks before it. A busy account or merchant is cut into
days: the marks of earlier days are added up over a small table of days, those
of the same day next to the payment, so no task holds all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import saved

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def reported_rows(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """The ``payments`` that were reported, with the time of the first report as ``_reported``."""
    reported = reports.where(F.col("reportedTime").isNotNull()).groupBy("eventId").agg(F.min(F.unix_micros("reportedTime")).alias("_reported"))
    return payments.join(reported, "eventId")


def known_frauds(reported: DataFrame, key: str) -> DataFrame:
    """``key`` and ``_at`` (microseconds): when each fraudulent payment id of an account or merchant was known.

    That is once both one of its rows and one of its reports lie in the past. ``reported`` is what ``reported_rows`` gives.
    """
    first = reported.groupBy(key, "eventId").agg(F.min("_at").alias("_first"), F.min("_reported").alias("_reported"))
    return first.select(key, F.greatest("_first", "_reported").alias("_at"))


def with_earlier(rows: DataFrame, payments: DataFrame, keys: Sequence[str], count: str, frauds: DataFrame | None = None,
                 fraud_count: str | None = None, last: str | None = None) -> DataFrame:
    """``rows`` with the number of ``payments`` of the same ``keys`` before each row's ``_at``.

    ``frauds`` (see ``known_frauds``) are counted as ``fraud_count``; ``last`` names the time of the latest earlier payment.
    """
    day = F.floor(F.col("_at") / MICROS_PER_DAY)
    marks = payments.select(*keys, "_at", F.lit(1).alias("_payment"), F.lit(0).alias("_fraud"))
    if frauds is not None:
        known = frauds.select(*keys, "_at", F.lit(0).alias("_payment"), F.lit(1).alias("_fraud"))
        marks = marks.unionByName(known)
        rows = rows.withColumns({"_payment": F.lit(1), "_fraud": F.lit(0)}).unionByName(known, allowMissingColumns=True)
    else:
        rows = rows.withColumns({"_payment": F.lit(1), "_fraud": F.lit(0)})
    at = F.when(F.col("_payment") == 1, F.col("_at"))
    days = marks.groupBy(*keys, day.alias("_day")).agg(
        F.sum("_payment").alias("_n"), F.sum("_fraud").alias("_f"), F.max(at).alias("_l"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "_day", *[f(c).over(earlier).alias(f"{c}_before") for f, c in ((F.sum, "_n"), (F.sum, "_f"), (F.max, "_l"))])
    inside = Window.partitionBy(*keys, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("_day", day).select(
        "*", F.sum("_payment").over(inside).alias("_n"), F.sum("_fraud").over(inside).alias("_f"), F.max(at).over(inside).alias("_l"))
    total = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))
    found = counted.where("_payment = 1").join(days, [*keys, "_day"])
    new = {count: total("_n")}
    if fraud_count:
        new[fraud_count] = total("_f")
    if last:
        new[last] = F.coalesce("_l", "_l_before")
    kept = [c for c in rows.columns if c not in ("_payment", "_fraud")]
    return found.select(*kept, *[c.alias(name) for name, c in new.items()])


def payment_history(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Each different payments row with what was known of its account and merchant before it.

    Payments at the same instant don't count for each other. Removing everything
    dated after a payment leaves its row as it is.
    """
    rows = payments.distinct().withColumn("_at", F.unix_micros("transactionTime"))
    rows = saved(rows.select("eventId", "accountNumber", "merchantId", "_at"), "history")
    frauds = saved(reported_rows(rows, reports), "frauds")
    found = with_earlier(rows, rows, ["accountNumber"], "account_payments", known_frauds(frauds, "accountNumber"), "account_frauds", "_last")
    found = with_earlier(found, rows, ["merchantId"], "merchant_payments", known_frauds(frauds, "merchantId"), "merchant_frauds")
    found = with_earlier(found, rows, ["accountNumber", "merchantId"], "account_merchant_payments")
    return found.select(
        "eventId", "accountNumber", "merchantId", F.timestamp_micros("_at").alias("transactionTime"), "account_payments", "merchant_payments", "account_merchant_payments",
        ((F.col("_at") - F.col("_last")) / MICROS_PER_HOUR).alias("hours_since_last"), "account_frauds", "merchant_frauds")
