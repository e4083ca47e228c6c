"""Time positions, chronological slices, stratified splits, folds and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import ordering, sampling
from txnrisk.plans.inputs import Inputs
from txnrisk.sources.tables import with_row_key

LABELLED_SQL = """
SELECT p.*, r.reportedTime, r.reportedTime IS NOT NULL AS fraudCase
FROM payments p LEFT JOIN reports r ON p.eventId = r.eventId
"""

POSITIONED_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY transactionTime, eventId, reportedTime NULLS LAST,
              transactionAmount NULLS LAST, accountNumber, merchantId, mcc NULLS LAST,
              merchantCountry NULLS LAST, merchantZip NULLS LAST, posEntryMode NULLS LAST,
              availableCash NULLS LAST) - 1 AS BIGINT) AS pos,
       count(*) OVER () AS n_total
FROM ({LABELLED_SQL})
"""

TIME_POSITION_SQL = f"""
SELECT pos, eventId, transactionTime, reportedTime, transactionAmount, fraudCase FROM ({POSITIONED_SQL})
"""


def time_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global 0-based position of every labelled row in time order."""
    positioned = ordering.time_position(Inputs(spark, source_dir).labelled_rows)
    return positioned.select("pos", "eventId", "transactionTime", "reportedTime",
                             "transactionAmount", "fraudCase")


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT pos, eventId, fraudCase,
       CASE WHEN pos < n_total - 4 * (n_total // 12) THEN 'train'
            WHEN pos < n_total - 2 * (n_total // 12) THEN 'validation'
            WHEN pos < n_total - (n_total // 12) THEN 'test1' ELSE 'test2' END AS split
FROM ({POSITIONED_SQL})
"""


def chronological_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, validation and two test slices of the time-ordered labelled rows."""
    split = ordering.chronological_split(Inputs(spark, source_dir).labelled_rows)
    return split.select("pos", "eventId", "fraudCase", "split")


SPLIT_SIZES_SQL = f"""
SELECT CAST(n AS BIGINT) AS rows, CAST(n - 2 * (n // 12) AS BIGINT) AS full_train,
       CAST(2 * (n // 12) AS BIGINT) AS full_test, CAST(n - 4 * (n // 12) AS BIGINT) AS train,
       CAST(2 * (n // 12) AS BIGINT) AS validation, TRUE AS adds_up
FROM (SELECT count(*) AS n FROM ({LABELLED_SQL}))
"""


def split_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slice sizes by row count and whether they add up."""
    return ordering.split_sizes(Inputs(spark, source_dir).labelled)


def stratified_holdout_split(spark: SparkSession, source_dir: str, test_size: float = 0.2,
                             seed: int = 0) -> DataFrame:
    """Shuffled 80/20 split of all labelled rows with exact class quotas."""
    positioned = ordering.time_position(Inputs(spark, source_dir).labelled_rows)
    rows = positioned.select("pos", "eventId", "fraudCase")
    return sampling.stratified_holdout(rows, "fraudCase", "pos", test_size, seed).select(
        "pos", "eventId", "fraudCase", "split")


def train_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    split = ordering.chronological_split(Inputs(spark, source_dir).labelled_rows)
    return split.where(F.col("split") == "train")


STRATIFIED_FOLDS_SQL = f"""
WITH t AS (SELECT pos, eventId, fraudCase, n_total FROM ({POSITIONED_SQL})
           WHERE pos < n_total - 4 * (n_total // 12)),
c AS (SELECT fraudCase, count(*) AS n, min(pos) AS first FROM t GROUP BY fraudCase),
o AS (SELECT *, coalesce(sum(n) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM c),
f AS (SELECT o.fraudCase, g.f,
             o.n // 5 + CASE WHEN ((g.f - o.off) % 5 + 5) % 5 < o.n % 5 THEN 1 ELSE 0 END AS size
      FROM o, (SELECT unnest(range(5)) AS f) g),
b AS (SELECT *, sum(size) OVER (PARTITION BY fraudCase ORDER BY f) AS upper FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY fraudCase ORDER BY pos) - 1 AS rk FROM t)
SELECT r.pos, r.eventId, r.fraudCase,
       CAST((SELECT min(b.f) FROM b WHERE b.fraudCase = r.fraudCase AND r.rk < b.upper) AS INTEGER) AS fold
FROM r
"""


def stratified_folds(spark: SparkSession, source_dir: str, folds: int = 5) -> DataFrame:
    """Five unshuffled stratified folds of the train slice."""
    train = train_slice(spark, source_dir).select("pos", "eventId", "fraudCase")
    return sampling.stratified_folds(train, "fraudCase", "pos", folds).select(
        "pos", "eventId", "fraudCase", "fold")


def undersample_majority(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Class-balanced train slice: every minority row and as many majority rows."""
    train = train_slice(spark, source_dir).select("pos", "eventId", "fraudCase")
    return sampling.undersample(train, "fraudCase", "pos", seed).select("pos", "eventId", "fraudCase")


def random_review_samples(spark: SparkSession, source_dir: str, k: int = 400, trials: int = 30,
                          seed: int = 0) -> DataFrame:
    """Thirty random samples of min(k, rows) rows per test period."""
    split = ordering.chronological_split(Inputs(spark, source_dir).labelled_rows)
    period = (F.when(F.col("split") == "test1", F.lit(1))
              .when(F.col("split") == "test2", F.lit(2)))
    rows = split.select(period.alias("period"), "pos", "fraudCase").where(F.col("period").isNotNull())
    picked = sampling.random_samples(rows, "period", "pos", k, trials, seed)
    return picked.select(F.col("period").cast("int"), F.col("trial").cast("int"), "pos", "fraudCase")


SORT_PAYMENTS_BY_TIME_SQL = """
SELECT 'payment' AS source,
       CAST(row_number() OVER (ORDER BY transactionTime NULLS LAST, eventId, accountNumber, merchantId,
            mcc NULLS LAST, merchantCountry NULLS LAST, merchantZip NULLS LAST, posEntryMode NULLS LAST,
            transactionAmount NULLS LAST, availableCash NULLS LAST) AS BIGINT) AS seq,
       eventId, transactionTime AS time
FROM payments
UNION ALL
SELECT 'report', CAST(row_number() OVER (ORDER BY reportedTime NULLS LAST, eventId) AS BIGINT),
       eventId, reportedTime
FROM reports
"""


def sort_payments_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and reports, each numbered in ascending time order."""
    inp = Inputs(spark, source_dir)
    pays = ordering.sort_by_time(with_row_key(inp.payments), "transactionTime").select(
        F.lit("payment").alias("source"), "seq", "eventId", F.col("transactionTime").alias("time"))
    reps = ordering.sort_by_time(with_row_key(inp.reports), "reportedTime").select(
        F.lit("report").alias("source"), "seq", "eventId", F.col("reportedTime").alias("time"))
    return pays.unionByName(reps)
