"""Joining payments to fraud reports and deriving the fraud label.

Two label definitions exist and both are kept. ``label_payments`` is a left
join that repeats a payment for each matching report and calls it fraud only
when the joined report carries a time. ``flag_reported`` is a membership test:
one row per payment, fraud whenever any report names it. Keys compare exactly,
so ids with stray case or spaces match nothing until ``clean_report_id``.

The report side is joined without a broadcast hint: with adaptive execution
Spark measures the shuffled report table at run time and switches to a
broadcast join only when it is small, keeping the sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from txnrisk.functions import UNKNOWN_TOKEN, unknown_zip
from txnrisk.sources.tables import PAYMENT_COLUMNS


def attach_reports(payments: DataFrame, reports: DataFrame, on: str = "eventId") -> DataFrame:
    """Left equi-join of payments to every report with the same key."""
    return payments.join(reports.select(on, "reportedTime"), on, "left")


def label_from_report(df: DataFrame, time_col: str = "reportedTime",
                      label: str = "fraudCase") -> DataFrame:
    """Add the boolean label: true when a report time was joined."""
    return df.withColumn(label, F.col(time_col).isNotNull())


def label_payments(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Payments with reportedTime and fraudCase, one row per matching report."""
    labelled = label_from_report(attach_reports(payments, reports))
    return labelled.select(*PAYMENT_COLUMNS, "reportedTime", "fraudCase")


def reported_ids(reports: DataFrame, on: str = "eventId") -> DataFrame:
    """Distinct report keys, whatever their report time."""
    return reports.select(on).where(F.col(on).isNotNull()).distinct()


def flag_reported(payments: DataFrame, reports: DataFrame, on: str = "eventId",
                  flag: str = "fraudCase") -> DataFrame:
    """Every payment row once, with ``flag`` 1 when any report names it, else 0."""
    ids = reported_ids(reports, on).withColumn("_reported", F.lit(1))
    return (payments.join(ids, on, "left")
            .withColumn(flag, F.coalesce(F.col("_reported"), F.lit(0)).cast("int"))
            .select(*payments.columns, flag))


def reported_payments(payments: DataFrame, reports: DataFrame, on: str = "eventId") -> DataFrame:
    """Payment rows, copies included, whose key some report names (an EXISTS join)."""
    return payments.join(reported_ids(reports, on), on, "left_semi")


def fraud_rows(labelled: DataFrame, label: str = "fraudCase") -> DataFrame:
    """Keep the positive rows."""
    return labelled.where(F.col(label))


def known_values(df: DataFrame, col: str, sentinels: tuple[str, ...] = ("0",)) -> DataFrame:
    """Drop rows whose value is null or one of the sentinels."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(*sentinels))


def fill_unknown(df: DataFrame, col: str = "merchantZip", sentinels: tuple[str, ...] = ("0",),
                 token: str = UNKNOWN_TOKEN) -> DataFrame:
    """Replace null and sentinel values of ``col`` by ``token``; every row is kept."""
    return df.withColumn(col, unknown_zip(F.col(col), token, sentinels))


def column_roles(df: DataFrame) -> DataFrame:
    """(column, role) for every text ('categorical') or number ('numeric') column."""
    spark = df.sparkSession
    rows = []
    for f in df.schema.fields:
        if isinstance(f.dataType, BooleanType):
            continue
        if isinstance(f.dataType, StringType):
            rows.append((f.name, "categorical"))
        elif isinstance(f.dataType, NumericType):
            rows.append((f.name, "numeric"))
    return spark.createDataFrame(rows, "column string, role string")


FEATURE_EXCLUDE = ("eventId", "transactionTime", "merchantId", "reportedTime")


def select_features(df: DataFrame, exclude: tuple[str, ...] = FEATURE_EXCLUDE,
                    label: str = "fraudCase", keep: tuple[str, ...] = ("pos",)) -> DataFrame:
    """Model inputs plus the target: drop the keys, times and merchant id."""
    cols = [c for c in df.columns if c not in exclude and c != label and c not in keep]
    return df.select(*[k for k in keep if k in df.columns], *cols, label)
