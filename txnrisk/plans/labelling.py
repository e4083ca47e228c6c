"""Labelling jobs: the two fraud labels and the row filters built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import labelling
from txnrisk.operators.ordering import time_position
from txnrisk.plans.inputs import Inputs
from txnrisk.session import table_dir
from txnrisk.sources.sinks import write_table

LABELLED_SQL = """
SELECT p.*, r.reportedTime, r.reportedTime IS NOT NULL AS fraudCase
FROM payments p LEFT JOIN reports r ON p.eventId = r.eventId
"""

LABEL_PAYMENTS_SQL = LABELLED_SQL


def label_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Payments left-joined to every matching report, with fraudCase; written as a table."""
    labelled = Inputs(spark, source_dir).labelled
    path = write_table(labelled, table_dir(spark, "labelled_payments", output_dir, source_dir))
    return spark.read.parquet(path)


FLAG_PAYMENTS_SQL = """
SELECT p.*, CAST(CASE WHEN EXISTS (SELECT 1 FROM reports r WHERE r.eventId = p.eventId) THEN 1 ELSE 0 END AS INTEGER) AS fraudCase
FROM payments p
"""


def flag_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment row once, flagged 1 when any report names its id."""
    inp = Inputs(spark, source_dir)
    return labelling.flag_reported(inp.payments, inp.reports)


FRAUD_PAYMENTS_SQL = f"""
SELECT * EXCLUDE (fraudCase) FROM ({LABELLED_SQL}) WHERE fraudCase
"""


def fraud_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled rows that are fraud."""
    return labelling.fraud_rows(Inputs(spark, source_dir).labelled).drop("fraudCase")


CLEAN_ZIP_SQL = """
SELECT * REPLACE (CASE WHEN merchantZip IS NULL OR merchantZip = '0' THEN 'Unknown' ELSE merchantZip END AS merchantZip)
FROM payments
"""


def clean_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with null and '0' postcodes replaced by 'Unknown'."""
    return labelling.fill_unknown(Inputs(spark, source_dir).payments, "merchantZip")


KNOWN_ZIP_PAYMENTS_SQL = f"""
SELECT eventId, transactionTime, accountNumber, merchantZip, fraudCase
FROM ({LABELLED_SQL}) WHERE merchantZip IS NOT NULL AND merchantZip <> '0'
"""


def known_zip_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled rows whose postcode is known (neither null nor '0')."""
    kept = labelling.known_values(Inputs(spark, source_dir).labelled, "merchantZip")
    return kept.select("eventId", "transactionTime", "accountNumber", "merchantZip", "fraudCase")


SELECT_FEATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY transactionTime, eventId, reportedTime NULLS LAST,
              transactionAmount NULLS LAST, accountNumber, merchantId, mcc NULLS LAST,
              merchantCountry NULLS LAST, merchantZip NULLS LAST, posEntryMode NULLS LAST,
              availableCash NULLS LAST) - 1 AS BIGINT) AS pos,
       accountNumber, mcc, merchantCountry,
       CASE WHEN merchantZip IS NULL OR merchantZip = '0' THEN 'Unknown' ELSE merchantZip END AS merchantZip,
       posEntryMode, transactionAmount, availableCash, fraudCase
FROM ({LABELLED_SQL})
"""


def select_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model inputs and target of each labelled row, keyed by its time position."""
    positioned = time_position(Inputs(spark, source_dir).labelled_rows)
    cleaned = labelling.fill_unknown(positioned, "merchantZip")
    return cleaned.select("pos", "accountNumber", "mcc", "merchantCountry", "merchantZip",
                          "posEntryMode", "transactionAmount", "availableCash", "fraudCase")



def _features_positioned(spark: SparkSession, source_dir: str) -> DataFrame:
    return time_position(Inputs(spark, source_dir).labelled_rows)


ENCODE_FEATURES_SQL = """
WITH l AS (
  SELECT *, CAST(row_number() OVER (ORDER BY transactionTime, eventId, reportedTime NULLS LAST,
              transactionAmount NULLS LAST, accountNumber, merchantId, mcc NULLS LAST,
              merchantCountry NULLS LAST, merchantZip NULLS LAST, posEntryMode NULLS LAST,
              availableCash NULLS LAST) - 1 AS BIGINT) AS pos
  FROM (SELECT p.*, r.reportedTime FROM payments p LEFT JOIN reports r ON p.eventId = r.eventId)),
v AS (
  SELECT pos,
    CASE WHEN accountNumber IN ('NA', '') THEN NULL ELSE accountNumber END AS a,
    CASE WHEN trim(mcc) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(mcc), '^[0-9]+$') THEN CAST(CAST(trim(mcc) AS HUGEINT) AS VARCHAR) ELSE trim(mcc) END AS m,
    CASE WHEN trim(merchantCountry) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(merchantCountry), '^[0-9]+$') THEN CAST(CAST(trim(merchantCountry) AS HUGEINT) AS VARCHAR) ELSE trim(merchantCountry) END AS c,
    CASE WHEN merchantZip IS NULL OR merchantZip IN ('NA', '', '0') THEN 'Unknown' ELSE merchantZip END AS z,
    CASE WHEN trim(posEntryMode) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(posEntryMode), '^[0-9]+$') THEN CAST(CAST(trim(posEntryMode) AS HUGEINT) AS VARCHAR) ELSE trim(posEntryMode) END AS e,
    transactionAmount, CAST(availableCash AS DOUBLE) AS availableCash
  FROM l)
SELECT pos, 'accountNumber=' || a AS feature, 1.0 AS value FROM v WHERE a IS NOT NULL
UNION ALL SELECT pos, 'mcc=' || m, 1.0 FROM v WHERE m IS NOT NULL
UNION ALL SELECT pos, 'merchantCountry=' || c, 1.0 FROM v WHERE c IS NOT NULL
UNION ALL SELECT pos, 'merchantZip=' || z, 1.0 FROM v
UNION ALL SELECT pos, 'posEntryMode=' || e, 1.0 FROM v WHERE e IS NOT NULL
UNION ALL SELECT pos, 'transactionAmount', transactionAmount FROM v WHERE transactionAmount IS NULL OR transactionAmount <> 0
UNION ALL SELECT pos, 'availableCash', availableCash FROM v WHERE availableCash IS NULL OR availableCash <> 0
"""


def encode_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse non-zero feature entries (pos, feature, value) of every labelled row."""
    from txnrisk.operators.features import feature_entries
    return feature_entries(_features_positioned(spark, source_dir))


FEATURE_NAMES_SQL = """
WITH v AS (
  SELECT
    CASE WHEN accountNumber IN ('NA', '') THEN NULL ELSE accountNumber END AS a,
    CASE WHEN trim(mcc) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(mcc), '^[0-9]+$') THEN CAST(CAST(trim(mcc) AS HUGEINT) AS VARCHAR) ELSE trim(mcc) END AS m,
    CASE WHEN trim(merchantCountry) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(merchantCountry), '^[0-9]+$') THEN CAST(CAST(trim(merchantCountry) AS HUGEINT) AS VARCHAR) ELSE trim(merchantCountry) END AS c,
    CASE WHEN merchantZip IS NULL OR merchantZip IN ('NA', '', '0') THEN 'Unknown' ELSE merchantZip END AS z,
    CASE WHEN trim(posEntryMode) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(posEntryMode), '^[0-9]+$') THEN CAST(CAST(trim(posEntryMode) AS HUGEINT) AS VARCHAR) ELSE trim(posEntryMode) END AS e
  FROM payments p LEFT JOIN reports r ON p.eventId = r.eventId),
n AS (SELECT DISTINCT 'accountNumber=' || a AS feature FROM v WHERE a IS NOT NULL
      UNION SELECT 'mcc=' || m FROM v WHERE m IS NOT NULL
      UNION SELECT 'merchantCountry=' || c FROM v WHERE c IS NOT NULL
      UNION SELECT 'merchantZip=' || z FROM v
      UNION SELECT 'posEntryMode=' || e FROM v WHERE e IS NOT NULL
      UNION SELECT 'transactionAmount' UNION SELECT 'availableCash')
SELECT CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS index, feature FROM n
"""


def feature_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature vocabulary numbered in sorted order; its size is the feature width."""
    from txnrisk.operators.features import feature_names as names
    return names(Inputs(spark, source_dir).labelled)
