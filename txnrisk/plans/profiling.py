"""Profiling jobs: cardinalities, missing values, value shares, class balance,
account exposure, mutual information and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import missing_to_null, normalise_code, unknown_zip
from txnrisk.operators import labelling, profile
from txnrisk.plans.inputs import Inputs
from txnrisk.session import table_dir
from txnrisk.sources.sinks import write_table

# Labelled rows as DuckDB SQL over views named payments and reports.
LABELLED_SQL = """
SELECT p.*, r.reportedTime, r.reportedTime IS NOT NULL AS fraudCase
FROM payments p LEFT JOIN reports r ON p.eventId = r.eventId
"""

ACCOUNT_SUMMARY_SQL = f"""
WITH labelled AS ({LABELLED_SQL}),
acc AS (
  SELECT accountNumber, count(*) AS n_rows, count_if(fraudCase) AS fraud_rows,
         coalesce(sum(CASE WHEN fraudCase THEN transactionAmount END), 0.0) AS loss
  FROM labelled GROUP BY accountNumber)
SELECT CAST(count(*) AS BIGINT) AS accounts,
       CAST(count_if(fraud_rows > 0) AS BIGINT) AS defrauded,
       100.0 * sum(fraud_rows) / sum(n_rows) AS pct_fraud_rows,
       100.0 * count_if(fraud_rows > 0) / count(*) AS pct_defrauded,
       CASE WHEN count_if(fraud_rows > 0) = 0 THEN NULL
            ELSE 100.0 * count_if(fraud_rows > 0 AND round_even(loss * 100, 0) / 100 < 1000)
                 / count_if(fraud_rows > 0) END AS pct_under_limit
FROM acc
"""


def account_summary(spark: SparkSession, source_dir: str, limit: float = 1000.0) -> DataFrame:
    """Accounts, defrauded accounts and the shares behind account exposure."""
    return profile.account_summary(Inputs(spark, source_dir).labelled, limit=limit)


DISTINCT_COUNTS_SQL = """
WITH p AS (
  SELECT eventId, accountNumber, merchantId, merchantZip,
         CASE WHEN trim(mcc) IN ('NA', '') THEN NULL
              WHEN regexp_matches(trim(mcc), '^[0-9]+$') THEN CAST(CAST(trim(mcc) AS HUGEINT) AS VARCHAR)
              ELSE trim(mcc) END AS mcc,
         CASE WHEN trim(merchantCountry) IN ('NA', '') THEN NULL
              WHEN regexp_matches(trim(merchantCountry), '^[0-9]+$') THEN CAST(CAST(trim(merchantCountry) AS HUGEINT) AS VARCHAR)
              ELSE trim(merchantCountry) END AS merchantCountry,
         CASE WHEN trim(posEntryMode) IN ('NA', '') THEN NULL
              WHEN regexp_matches(trim(posEntryMode), '^[0-9]+$') THEN CAST(CAST(trim(posEntryMode) AS HUGEINT) AS VARCHAR)
              ELSE trim(posEntryMode) END AS posEntryMode
  FROM (SELECT * REPLACE (
          CASE WHEN eventId IN ('NA', '') THEN NULL ELSE eventId END AS eventId,
          CASE WHEN accountNumber IN ('NA', '') THEN NULL ELSE accountNumber END AS accountNumber,
          CASE WHEN merchantId IN ('NA', '') THEN NULL ELSE merchantId END AS merchantId,
          CASE WHEN merchantZip IN ('NA', '') THEN NULL ELSE merchantZip END AS merchantZip)
        FROM payments))
SELECT 'payments' AS tbl, 'eventId' AS "column", CAST(count(DISTINCT eventId) AS BIGINT) AS n FROM p
UNION ALL SELECT 'payments', 'accountNumber', count(DISTINCT accountNumber) FROM p
UNION ALL SELECT 'payments', 'merchantId', count(DISTINCT merchantId) FROM p
UNION ALL SELECT 'payments', 'mcc', count(DISTINCT mcc) FROM p
UNION ALL SELECT 'payments', 'merchantCountry', count(DISTINCT merchantCountry) FROM p
UNION ALL SELECT 'payments', 'merchantZip', count(DISTINCT merchantZip) FROM p
UNION ALL SELECT 'payments', 'posEntryMode', count(DISTINCT posEntryMode) FROM p
UNION ALL SELECT 'reports', 'eventId', count(DISTINCT CASE WHEN eventId IN ('NA', '') THEN NULL ELSE eventId END) FROM reports
UNION ALL SELECT 'reports', 'reportedTime', count(DISTINCT reportedTime) FROM reports
"""


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null values of each payments text column and each reports column."""
    inp = Inputs(spark, source_dir)
    pay = profile.read_values(inp.payments, normalise_codes=True)
    rep = profile.read_values(inp.reports, normalise_codes=False)
    return (profile.distinct_counts(pay, list(profile.TEXT_COLUMNS), "payments")
            .unionByName(profile.distinct_counts(rep, ["eventId", "reportedTime"], "reports")))


NULL_PROFILE_SQL = """
WITH p AS (SELECT * REPLACE (
    CASE WHEN eventId IN ('NA', '') THEN NULL ELSE eventId END AS eventId,
    CASE WHEN accountNumber IN ('NA', '') THEN NULL ELSE accountNumber END AS accountNumber,
    CASE WHEN merchantId IN ('NA', '') THEN NULL ELSE merchantId END AS merchantId,
    CASE WHEN mcc IN ('NA', '') THEN NULL ELSE mcc END AS mcc,
    CASE WHEN merchantCountry IN ('NA', '') THEN NULL ELSE merchantCountry END AS merchantCountry,
    CASE WHEN merchantZip IN ('NA', '') THEN NULL ELSE merchantZip END AS merchantZip,
    CASE WHEN posEntryMode IN ('NA', '') THEN NULL ELSE posEntryMode END AS posEntryMode)
  FROM payments),
u AS (UNPIVOT (SELECT CAST(count(*) AS BIGINT) AS total,
                 CAST(count_if(eventId IS NULL) AS BIGINT) AS eventId,
                 CAST(count_if(transactionTime IS NULL) AS BIGINT) AS transactionTime,
                 CAST(count_if(accountNumber IS NULL) AS BIGINT) AS accountNumber,
                 CAST(count_if(merchantId IS NULL) AS BIGINT) AS merchantId,
                 CAST(count_if(mcc IS NULL) AS BIGINT) AS mcc,
                 CAST(count_if(merchantCountry IS NULL) AS BIGINT) AS merchantCountry,
                 CAST(count_if(merchantZip IS NULL) AS BIGINT) AS merchantZip,
                 CAST(count_if(posEntryMode IS NULL) AS BIGINT) AS posEntryMode,
                 CAST(count_if(transactionAmount IS NULL) AS BIGINT) AS transactionAmount,
                 CAST(count_if(availableCash IS NULL) AS BIGINT) AS availableCash
               FROM p)
      ON COLUMNS(* EXCLUDE (total)) INTO NAME "column" VALUE n)
SELECT "column", n, 100.0 * n / total AS pct FROM u
"""


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per payments column; 'NA' and empty text count as missing."""
    pay = profile.read_values(Inputs(spark, source_dir).payments, normalise_codes=False)
    return profile.null_profile(pay)


VALUE_SHARES_SQL = """
WITH p AS (
  SELECT CASE WHEN merchantZip IN ('NA', '') THEN NULL ELSE merchantZip END AS zip,
         CASE WHEN trim(posEntryMode) IN ('NA', '') THEN NULL
              WHEN regexp_matches(trim(posEntryMode), '^[0-9]+$') THEN CAST(CAST(trim(posEntryMode) AS HUGEINT) AS VARCHAR)
              ELSE trim(posEntryMode) END AS mode
  FROM payments),
v AS (
  SELECT 'merchantZip' AS "column", zip AS value FROM p
  UNION ALL SELECT 'merchantZip_clean', CASE WHEN zip IS NULL OR zip = '0' THEN 'Unknown' ELSE zip END FROM p
  UNION ALL SELECT 'posEntryMode', mode FROM p),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC NULLS LAST) AS rk FROM c)
SELECT "column", CAST(rk AS INTEGER) AS rank, value, n / (SELECT count(*) FROM payments) AS share
FROM r WHERE rk <= 10
"""


def value_shares(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Top values and their share of all rows for raw postcode, cleaned postcode and entry mode."""
    pay = Inputs(spark, source_dir).payments
    zip_read = missing_to_null(F.col("merchantZip"))
    cols = {
        "merchantZip": zip_read,
        "merchantZip_clean": unknown_zip(zip_read),
        "posEntryMode": normalise_code(F.col("posEntryMode")),
    }
    return profile.value_shares(pay, cols, total=pay.count(), n=n)


UNKNOWN_ZIP_SHARE_SQL = """
SELECT CAST(count_if(z IS NULL OR z = '0') AS BIGINT) AS n, 100.0 * count_if(z IS NULL OR z = '0') / count(*) AS pct
FROM (SELECT CASE WHEN merchantZip IN ('NA', '') THEN NULL ELSE merchantZip END AS z FROM payments)
"""


def unknown_zip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose merchant postcode is unknown: null, 'NA', empty or '0'."""
    pay = Inputs(spark, source_dir).payments.select(missing_to_null(F.col("merchantZip")).alias("merchantZip"))
    return profile.unknown_share(pay, "merchantZip")


CLASS_BALANCE_SQL = f"""
SELECT fraudCase, CAST(count(*) AS BIGINT) AS n, CAST(sum(count(*)) OVER () AS BIGINT) AS total,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM ({LABELLED_SQL}) GROUP BY fraudCase
"""


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legitimate and fraudulent labelled rows, with their shares."""
    return profile.class_balance(Inputs(spark, source_dir).labelled)


MI_COLUMNS = ["eventId", "accountNumber", "merchantId", "mcc", "merchantCountry",
              "merchantZip", "posEntryMode"]

MUTUAL_INFORMATION_SQL = f"""
WITH l AS ({LABELLED_SQL}),
v AS (
  SELECT fraudCase,
    CASE WHEN eventId IN ('NA', '') THEN NULL ELSE eventId END AS eventId,
    CASE WHEN accountNumber IN ('NA', '') THEN NULL ELSE accountNumber END AS accountNumber,
    CASE WHEN merchantId IN ('NA', '') THEN NULL ELSE merchantId END AS merchantId,
    CASE WHEN trim(mcc) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(mcc), '^[0-9]+$') THEN CAST(CAST(trim(mcc) AS HUGEINT) AS VARCHAR)
         ELSE trim(mcc) END AS mcc,
    CASE WHEN trim(merchantCountry) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(merchantCountry), '^[0-9]+$') THEN CAST(CAST(trim(merchantCountry) AS HUGEINT) AS VARCHAR)
         ELSE trim(merchantCountry) END AS merchantCountry,
    CASE WHEN merchantZip IS NULL OR merchantZip IN ('NA', '', '0') THEN 'Unknown' ELSE merchantZip END AS merchantZip,
    CASE WHEN trim(posEntryMode) IN ('NA', '') THEN NULL
         WHEN regexp_matches(trim(posEntryMode), '^[0-9]+$') THEN CAST(CAST(trim(posEntryMode) AS HUGEINT) AS VARCHAR)
         ELSE trim(posEntryMode) END AS posEntryMode
  FROM l),
u AS (SELECT fraudCase, "column", value FROM v UNPIVOT INCLUDE NULLS (value FOR "column" IN
      (eventId, accountNumber, merchantId, mcc, merchantCountry, merchantZip, posEntryMode))),
tot AS (SELECT count(*)::DOUBLE AS n, count_if(fraudCase)::DOUBLE AS n1 FROM v),
cells AS (SELECT "column", value, fraudCase, count(*)::DOUBLE AS nxy FROM u GROUP BY ALL),
withx AS (SELECT *, sum(nxy) OVER (PARTITION BY "column", value) AS nx FROM cells),
mi AS (SELECT "column",
              sum(nxy / t.n * ln(t.n * nxy / (nx * CASE WHEN fraudCase THEN t.n1 ELSE t.n - t.n1 END))) AS mi
       FROM withx, tot t GROUP BY "column")
SELECT CAST(row_number() OVER (ORDER BY mi DESC, "column") AS INTEGER) AS rank, "column", mi FROM mi
"""


def mutual_information(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mutual information in nats of seven text columns with the fraud label."""
    labelled = profile.read_values(Inputs(spark, source_dir).labelled, normalise_codes=True)
    labelled = labelling.fill_unknown(labelled, "merchantZip")
    return profile.mutual_information(labelled, MI_COLUMNS)


AMOUNT_CASH_CORRELATION_SQL = """
WITH s AS (SELECT regr_sxy(transactionAmount, availableCash) AS sxy,
                  regr_sxx(transactionAmount, availableCash) AS sxx,
                  regr_syy(transactionAmount, availableCash) AS syy,
                  regr_count(transactionAmount, availableCash) AS n,
                  var_pop(transactionAmount) AS va, var_pop(availableCash) AS vc,
                  count(transactionAmount) AS na, count(availableCash) AS nc
           FROM payments),
r AS (SELECT CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
             CASE WHEN na >= 2 AND va > 0 THEN 1.0 END AS ra,
             CASE WHEN nc >= 2 AND vc > 0 THEN 1.0 END AS rc FROM s)
SELECT 'transactionAmount' AS a, 'transactionAmount' AS b, ra AS r FROM r
UNION ALL SELECT 'transactionAmount', 'availableCash', r FROM r
UNION ALL SELECT 'availableCash', 'transactionAmount', r FROM r
UNION ALL SELECT 'availableCash', 'availableCash', rc FROM r
"""


def amount_cash_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of amount and available cash on pairwise complete rows."""
    pay = Inputs(spark, source_dir).payments
    return profile.correlation_matrix(pay, ["transactionAmount", "availableCash"])


COLUMN_ROLES_SQL = """
SELECT * FROM (VALUES ('eventId', 'categorical'), ('accountNumber', 'categorical'),
  ('merchantId', 'categorical'), ('mcc', 'categorical'), ('merchantCountry', 'categorical'),
  ('merchantZip', 'categorical'), ('posEntryMode', 'categorical'),
  ('transactionAmount', 'numeric'), ('availableCash', 'numeric')) t("column", role)
"""


def column_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature role of each labelled column, from its type."""
    return labelling.column_roles(Inputs(spark, source_dir).labelled)


def profile_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole profiling job, each result written as its own table.

    Returns an index of the written tables: (table, path, rows).
    """
    parts = {
        "distinct_counts": distinct_counts(spark, source_dir),
        "null_profile": null_profile(spark, source_dir),
        "value_shares": value_shares(spark, source_dir),
        "unknown_zip_share": unknown_zip_share(spark, source_dir),
        "class_balance": class_balance(spark, source_dir),
        "account_summary": account_summary(spark, source_dir),
        "mutual_information": mutual_information(spark, source_dir),
        "amount_cash_correlation": amount_cash_correlation(spark, source_dir),
    }
    return write_index(spark, parts, table_dir(spark, "profile_payments", output_dir, source_dir))


def write_index(spark: SparkSession, parts: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each result table below ``base`` and return (table, path, rows)."""
    rows = []
    for name, df in parts.items():
        path = write_table(df, f"{base}/{name}")
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")
