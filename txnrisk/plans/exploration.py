"""Exploration jobs: the data behind the seven fraud charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions import missing_to_null, normalise_code
from txnrisk.operators import explore, labelling, profile
from txnrisk.plans.inputs import Inputs
from txnrisk.plans.profiling import write_index
from txnrisk.session import table_dir

FRAUD_ROWS_SQL = """
SELECT * FROM payments p WHERE EXISTS (SELECT 1 FROM reports r WHERE r.eventId = p.eventId)
"""


def _fraud(spark: SparkSession, source_dir: str) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return labelling.reported_payments(inp.payments, inp.reports)


FRAUD_AMOUNT_BY_ACCOUNT_SQL = f"""
SELECT accountNumber, coalesce(sum(transactionAmount), 0.0) AS amount FROM ({FRAUD_ROWS_SQL}) GROUP BY 1
"""


def fraud_amount_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud loss per defrauded account."""
    return explore.fraud_amount_by_account(_fraud(spark, source_dir))


FRAUD_COUNT_BY_ACCOUNT_SQL = f"""
SELECT accountNumber, CAST(count(transactionAmount) AS BIGINT) AS n FROM ({FRAUD_ROWS_SQL}) GROUP BY 1
"""


def fraud_count_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frauds with a known amount per defrauded account."""
    return explore.fraud_count_by_account(_fraud(spark, source_dir))


FRAUD_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY accountNumber) AS BIGINT) AS rank, accountNumber
FROM (SELECT DISTINCT accountNumber FROM ({FRAUD_ROWS_SQL}))
"""


def fraud_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct defrauded accounts in string order."""
    return explore.fraud_accounts(_fraud(spark, source_dir))


LOSS_HISTOGRAM_SQL = f"""
WITH loss AS (SELECT round_even(coalesce(sum(transactionAmount), 0.0) * 100, 0) / 100 AS v
              FROM ({FRAUD_ROWS_SQL}) GROUP BY accountNumber),
b AS (SELECT CAST(least(floor(v / 500), 18) AS INTEGER) AS bin, count(*) AS n FROM loss
      WHERE v >= 0 AND v <= 9500 GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, 500.0 * i AS lo, 500.0 * (i + 1) AS hi, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM range(19) t(i) LEFT JOIN b ON b.bin = t.i
"""


def loss_histogram(spark: SparkSession, source_dir: str, width: float = 500.0, bins: int = 19) -> DataFrame:
    """Defrauded accounts in bins of fraud loss."""
    return explore.loss_histogram(_fraud(spark, source_dir), 0.0, width, bins)


FRAUD_COUNT_HISTOGRAM_SQL = f"""
WITH c AS (SELECT count(transactionAmount) AS v FROM ({FRAUD_ROWS_SQL}) GROUP BY accountNumber),
b AS (SELECT CAST(least(floor(v / 5), 18) AS INTEGER) AS bin, count(*) AS n FROM c WHERE v <= 95 GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, 5.0 * i AS lo, 5.0 * (i + 1) AS hi, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM range(19) t(i) LEFT JOIN b ON b.bin = t.i
"""


def fraud_count_histogram(spark: SparkSession, source_dir: str, width: float = 5.0, bins: int = 19) -> DataFrame:
    """Defrauded accounts in bins of fraud count."""
    return explore.fraud_count_histogram(_fraud(spark, source_dir), 0.0, width, bins)


FRAUD_TIME_HISTOGRAM_SQL = f"""
WITH f AS (SELECT epoch_us(transactionTime) AS t FROM ({FRAUD_ROWS_SQL})),
s AS (SELECT min(t) AS lo, max(t) - min(t) AS w FROM f),
b AS (SELECT CAST(CASE WHEN s.w = 0 THEN 0 ELSE least(11, (f.t - s.lo) * 12 // s.w) END AS INTEGER) AS bin,
             count(*) AS n FROM f, s GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, make_timestamptz(s.lo + (i * s.w) // 12) AS lo,
       make_timestamptz(s.lo + ((i + 1) * s.w) // 12) AS hi, CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM range(12) t(i) CROSS JOIN s LEFT JOIN b ON b.bin = t.i
WHERE s.lo IS NOT NULL
"""


def fraud_time_histogram(spark: SparkSession, source_dir: str, bins: int = 12) -> DataFrame:
    """Frauds in twelve equal time spans between the first and last fraud."""
    return explore.time_histogram(_fraud(spark, source_dir), "transactionTime", bins)


ACCOUNT_TIMELINE_SQL = f"""
WITH a AS (SELECT accountNumber, CAST(row_number() OVER (ORDER BY accountNumber) - 1 AS INTEGER) AS lane
           FROM (SELECT DISTINCT accountNumber FROM ({FRAUD_ROWS_SQL})) ORDER BY accountNumber LIMIT 30)
SELECT a.lane, p.accountNumber, p.eventId, p.transactionTime,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM reports r WHERE r.eventId = p.eventId) THEN 1 ELSE 0 END AS INTEGER) AS fraudCase
FROM payments p JOIN a ON a.accountNumber = p.accountNumber
"""


def account_timeline(spark: SparkSession, source_dir: str, n: int = 30) -> DataFrame:
    """All payments of the first thirty defrauded accounts, one lane each."""
    inp = Inputs(spark, source_dir)
    return explore.account_timeline(inp.payments, inp.reports, n)


def _code_sql(c: str) -> str:
    return (f"CASE WHEN trim({c}) IN ('NA', '') THEN NULL "
            f"WHEN regexp_matches(trim({c}), '^[0-9]+$') THEN CAST(CAST(trim({c}) AS HUGEINT) AS VARCHAR) "
            f"ELSE trim({c}) END")


def _top_sql(expr: str, name: str = "value", limit: str = "LIMIT 10", where: str = "") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {name}) AS INTEGER) AS rank, {name}, n FROM (
  SELECT {name}, CAST(count(*) AS BIGINT) AS n FROM (SELECT {expr} AS {name} FROM ({FRAUD_ROWS_SQL}) {where})
  WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY n DESC, {name} {limit})
"""


FRAUD_BY_ENTRY_MODE_SQL = _top_sql(_code_sql("posEntryMode"), limit="")


def fraud_by_entry_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every entry mode ranked by its fraud rows."""
    return explore.ranked_counts(_fraud(spark, source_dir), normalise_code(F.col("posEntryMode")))


TOP_FRAUD_MCC_SQL = _top_sql(_code_sql("mcc"))


def top_fraud_mcc(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten merchant categories with most fraud rows."""
    return explore.ranked_counts(_fraud(spark, source_dir), normalise_code(F.col("mcc")), n=n)


TOP_FRAUD_COUNTRY_SQL = _top_sql(_code_sql("merchantCountry"))


def top_fraud_country(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten merchant countries with most fraud rows."""
    return explore.ranked_counts(_fraud(spark, source_dir), normalise_code(F.col("merchantCountry")), n=n)


TOP_FRAUD_ZIP_SQL = _top_sql("CASE WHEN merchantZip IN ('NA', '', '0') THEN NULL ELSE merchantZip END")


def top_fraud_zip(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten known postcodes with most fraud rows."""
    zip_read = missing_to_null(F.col("merchantZip"))
    known = F.when(zip_read != F.lit("0"), zip_read)
    return explore.ranked_counts(_fraud(spark, source_dir), known, n=n)


TOP_FRAUD_ACCOUNTS_SQL = _top_sql("accountNumber", name="accountNumber")


def top_fraud_accounts(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ten accounts with most fraud rows."""
    return explore.ranked_counts(_fraud(spark, source_dir), F.col("accountNumber"), "accountNumber", n=n)


def explore_fraud(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole exploration job, one written table per chart; returns their index."""
    parts = {
        "account_timeline": account_timeline(spark, source_dir),
        "fraud_time_histogram": fraud_time_histogram(spark, source_dir),
        "loss_histogram": loss_histogram(spark, source_dir),
        "fraud_count_histogram": fraud_count_histogram(spark, source_dir),
        "class_balance": profile.class_balance(Inputs(spark, source_dir).labelled),
        "fraud_by_entry_mode": fraud_by_entry_mode(spark, source_dir),
        "top_fraud_mcc": top_fraud_mcc(spark, source_dir),
        "top_fraud_country": top_fraud_country(spark, source_dir),
        "top_fraud_zip": top_fraud_zip(spark, source_dir),
        "top_fraud_accounts": top_fraud_accounts(spark, source_dir),
    }
    return write_index(spark, parts, table_dir(spark, "explore_fraud", output_dir, source_dir))
