"""Ingest jobs: clean payment and report tables from the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans.inputs import Inputs
from txnrisk.session import table_dir
from txnrisk.sources.ingest import clean_reports, split_payments
from txnrisk.sources.sinks import write_table

_CODE = ("CASE WHEN trim({c}) IN ('NA', '') THEN NULL "
         "WHEN regexp_matches(trim({c}), '^[0-9]+$') THEN CAST(CAST(trim({c}) AS HUGEINT) AS VARCHAR) "
         "ELSE trim({c}) END")

NORMALISED_PAYMENTS_SQL = f"""
SELECT eventId, transactionTime, accountNumber, merchantId,
       {_CODE.format(c='mcc')} AS mcc, {_CODE.format(c='merchantCountry')} AS merchantCountry,
       CASE WHEN merchantZip IN ('NA', '') THEN NULL ELSE merchantZip END AS merchantZip,
       {_CODE.format(c='posEntryMode')} AS posEntryMode, transactionAmount, availableCash
FROM payments
"""

INGEST_PAYMENTS_SQL = f"""
SELECT DISTINCT * FROM ({NORMALISED_PAYMENTS_SQL})
WHERE (mcc IS NULL OR regexp_matches(mcc, '^[0-9]+$'))
  AND (merchantCountry IS NULL OR regexp_matches(merchantCountry, '^[0-9]+$'))
  AND (posEntryMode IS NULL OR regexp_matches(posEntryMode, '^[0-9]+$'))
"""


def ingest_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the payment export: writes ``payments_clean`` and ``payments_quarantine``.

    Both tables are overwritten, so a rerun on the same input writes the same
    rows. Returns the clean table.
    """
    clean, bad = split_payments(Inputs(spark, source_dir).payments)
    path = write_table(clean, table_dir(spark, "payments_clean", output_dir, source_dir))
    write_table(bad, table_dir(spark, "payments_quarantine", output_dir, source_dir))
    return spark.read.parquet(path)


INGEST_REPORTS_SQL = """
SELECT DISTINCT upper(regexp_replace(eventId, '^\\s+|\\s+$', '', 'g')) AS eventId, reportedTime FROM reports
"""


def ingest_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the report export into ``reports_clean`` and return it."""
    clean = clean_reports(Inputs(spark, source_dir).reports)
    path = write_table(clean, table_dir(spark, "reports_clean", output_dir, source_dir))
    return spark.read.parquet(path)
