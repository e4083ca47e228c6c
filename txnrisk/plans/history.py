"""Jobs that look back: what was known before a payment, and how frauds follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import episodes, history
from txnrisk.plans.inputs import Inputs

PAYMENT_HISTORY_FEATURES_SQL = """
WITH p AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM payments)),
r AS (SELECT eventId, min(reportedTime) AS reported FROM reports WHERE reportedTime IS NOT NULL GROUP BY eventId),
account AS (
  SELECT p.id, count(DISTINCT q.eventId) AS n FROM p JOIN p q ON q.accountNumber = p.accountNumber AND q.transactionTime < p.transactionTime
  JOIN r ON r.eventId = q.eventId AND r.reported < p.transactionTime GROUP BY p.id),
merchant AS (
  SELECT p.id, count(DISTINCT q.eventId) AS n FROM p JOIN p q ON q.merchantId = p.merchantId AND q.transactionTime < p.transactionTime
  JOIN r ON r.eventId = q.eventId AND r.reported < p.transactionTime GROUP BY p.id)
SELECT eventId, accountNumber, merchantId, transactionTime,
       count(*) OVER (PARTITION BY accountNumber ORDER BY epoch_us(transactionTime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS account_payments,
       count(*) OVER (PARTITION BY merchantId ORDER BY epoch_us(transactionTime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS merchant_payments,
       count(*) OVER (PARTITION BY accountNumber, merchantId ORDER BY epoch_us(transactionTime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS account_merchant_payments,
       (epoch_us(transactionTime) - max(epoch_us(transactionTime)) OVER (
          PARTITION BY accountNumber ORDER BY epoch_us(transactionTime) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 3600000000 AS hours_since_last,
       coalesce(account.n, 0) AS account_frauds, coalesce(merchant.n, 0) AS merchant_frauds
FROM p LEFT JOIN account USING (id) LEFT JOIN merchant USING (id)
"""


def payment_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every payment, the earlier payments and known frauds of its account and merchant."""
    inp = Inputs(spark, source_dir)
    return history.payment_history(inp.payments, inp.reports)


FRAUD_EPISODES_SQL = """
WITH r AS (SELECT eventId, min(reportedTime) AS reported FROM reports WHERE reportedTime IS NOT NULL GROUP BY eventId),
f AS (SELECT p.*, r.reported, lag(transactionTime) OVER (PARTITION BY accountNumber ORDER BY transactionTime) AS previous
      FROM (SELECT DISTINCT * FROM payments) p JOIN r ON r.eventId = p.eventId),
e AS (SELECT *, CAST(sum(CASE WHEN previous IS NULL OR transactionTime > previous + INTERVAL 168 HOUR THEN 1 ELSE 0 END)
                     OVER (PARTITION BY accountNumber ORDER BY transactionTime) AS INTEGER) AS episode FROM f),
g AS (SELECT *, min(reported) OVER (PARTITION BY accountNumber, episode) AS first_reported FROM e)
SELECT accountNumber, episode, min(transactionTime) AS start_time, max(transactionTime) AS end_time, count(DISTINCT eventId) AS frauds,
       coalesce(sum(transactionAmount), 0) AS loss, any_value(first_reported) AS first_reported,
       count(DISTINCT eventId) FILTER (WHERE transactionTime > first_reported) AS late_frauds,
       coalesce(sum(transactionAmount) FILTER (WHERE transactionTime > first_reported), 0) AS late_loss
FROM g GROUP BY accountNumber, episode
"""


def fraud_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's frauds in episodes, with the loss that followed the first report."""
    inp = Inputs(spark, source_dir)
    return episodes.fraud_episodes(inp.payments, inp.reports)


COMPROMISED_MERCHANTS_SQL = """
WITH f AS (SELECT accountNumber, min(transactionTime) AS fraud FROM payments
           WHERE eventId IN (SELECT eventId FROM reports WHERE reportedTime IS NOT NULL) GROUP BY accountNumber),
x AS (SELECT p.merchantId, p.accountNumber, p.transactionTime FROM payments p JOIN f ON f.accountNumber = p.accountNumber
      WHERE p.transactionTime < fraud AND p.transactionTime >= fraud - INTERVAL 720 HOUR),
v AS (SELECT merchantId, count(DISTINCT accountNumber) AS victims, min(transactionTime) AS first_exposure, max(transactionTime) AS last_exposure
      FROM x GROUP BY merchantId),
a AS (SELECT merchantId, count(DISTINCT accountNumber) AS accounts FROM payments GROUP BY merchantId)
SELECT merchantId, victims, accounts, 100.0 * victims / accounts AS victim_pct, first_exposure, last_exposure FROM v JOIN a USING (merchantId)
"""


def compromised_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchants at which accounts paid shortly before their first fraud."""
    inp = Inputs(spark, source_dir)
    return episodes.compromised_merchants(inp.payments, inp.reports)
