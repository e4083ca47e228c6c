"""Cleaning the raw exports into tables the analyses can trust.

Payment codes are trimmed, missing tokens become null and all-digit codes lose
leading zeros; a row whose code is still not numeric is quarantined with its
reason. Exact copies collapse to one row. Report ids are trimmed and
upper-cased so they match payment ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import clean_report_id, is_all_digits, missing_to_null, normalise_code

CODE_COLUMNS = ("mcc", "merchantCountry", "posEntryMode")


def normalise_payments(df: DataFrame) -> DataFrame:
    """Codes normalised and missing postcodes null; other columns unchanged."""
    cols = {c: normalise_code(F.col(c)) for c in CODE_COLUMNS}
    cols["merchantZip"] = missing_to_null(F.col("merchantZip"))
    return df.withColumns(cols)


def quarantine_reason(df: DataFrame) -> Column:
    """Why a normalised row is bad ('mcc not numeric; ...'), null for a good row."""
    parts = [F.when(F.col(c).isNotNull() & ~is_all_digits(F.col(c)), F.lit(f"{c} not numeric"))
             for c in CODE_COLUMNS]
    reason = F.concat_ws("; ", *parts)
    return F.when(reason != F.lit(""), reason)


def split_payments(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct good rows, and distinct bad rows with a ``reason``."""
    norm = normalise_payments(raw)
    marked = norm.withColumn("reason", quarantine_reason(norm))
    clean = marked.where(F.col("reason").isNull()).drop("reason").distinct()
    bad = marked.where(F.col("reason").isNotNull()).distinct()
    return clean, bad


def clean_reports(raw: DataFrame) -> DataFrame:
    """Distinct (eventId, reportedTime) after trimming and upper-casing the id."""
    return raw.select(clean_report_id(F.col("eventId")).alias("eventId"), "reportedTime").distinct()
