"""Streaming jobs over the export files, and the label-table merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.plans.inputs import Inputs
from txnrisk.sources.tables import REPORTS_SCHEMA
from txnrisk.streaming import alerts, payments_ingest, review_queue, unscored
from txnrisk.streaming.common import export_glob, file_stream, run_to_end, stream_dirs
from txnrisk.streaming.label_table import LabelTable, labels_for_payments


def stream_payments_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest payment export files as a stream into the clean payments table.

    ``pattern`` is the folder or glob where export files arrive (the folder's
    payments export by default). Progress is checkpointed, so a restart picks
    up only files not yet processed.
    """
    base, checkpoint = stream_dirs(spark, "stream_payments_ingest", output_dir, source_dir)
    return payments_ingest.run(spark, pattern or export_glob(source_dir, "payments"), f"{base}/clean",
                               f"{base}/quarantine", checkpoint, max_files)


def stream_review_queue(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        pattern: str | None = None, k: int = 400, max_files: int | None = None) -> DataFrame:
    """Maintain each month's top-k review queue from the score feed read as a stream."""
    inp = Inputs(spark, source_dir)
    base, checkpoint = stream_dirs(spark, "stream_review_queue", output_dir, source_dir)
    return review_queue.run(spark, pattern or export_glob(source_dir, "score_feed"), inp.payments, inp.reports,
                            base, checkpoint, k, max_files)


def stream_fraud_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        pattern: str | None = None, level: float = 0.9, max_files: int | None = None) -> DataFrame:
    """Alert once per payment whose live score first reaches ``level``."""
    inp = Inputs(spark, source_dir)
    base, checkpoint = stream_dirs(spark, "stream_fraud_alerts", output_dir, source_dir)
    return alerts.run(spark, pattern or export_glob(source_dir, "score_feed"), inp.payments, base,
                      checkpoint, level, max_files)


SCORED_SINCE = "2017-03-01T00:00:00Z"  # the live model's first day


def stream_unscored_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None, payments: str | None = None,
                             scores: str | None = None, minutes: int = 60, max_files: int | None = None) -> DataFrame:
    """Alert on each payment that has no live score ``minutes`` after it was made.

    ``payments`` and ``scores`` are the folders or globs where the files of the two streams arrive.
    """
    base, checkpoint = stream_dirs(spark, "stream_unscored_payments", output_dir, source_dir)
    return unscored.run(spark, payments or export_glob(source_dir, "payments"), scores or export_glob(source_dir, "score_feed"),
                        base, checkpoint, SCORED_SINCE, minutes, max_files)


def merge_late_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """Merge new report files into the label table; returns the labels of every payment id.

    Report files are read as a stream with checkpointed progress: a later call
    merges only files that arrived since, and finishes a merge that was stopped.
    """
    base, checkpoint = stream_dirs(spark, "label_table", output_dir, source_dir)
    table = LabelTable(spark, f"{base}/totals")
    stream = file_stream(spark, pattern or export_glob(source_dir, "reports"), REPORTS_SCHEMA, max_files)
    named = stream.select("eventId", "reportedTime", F.col("_metadata.file_path").alias("file"))
    run_to_end(named, lambda batch, _: table.merge(batch), checkpoint)
    return labels_for_payments(table, Inputs(spark, source_dir).payments)


MERGE_LATE_REPORTS_SQL = """
SELECT p.eventId, coalesce(bool_or(r.reportedTime IS NOT NULL), FALSE) AS fraud,
       min(r.reportedTime) AS first_reported, CAST(count(r.eventId) AS BIGINT) AS report_rows
FROM (SELECT DISTINCT eventId FROM payments) p LEFT JOIN reports r ON r.eventId = p.eventId
GROUP BY p.eventId
"""

STREAM_FRAUD_ALERTS_SQL = """
WITH h AS (SELECT eventId, scoreId, scoredAt, score,
                  row_number() OVER (PARTITION BY eventId ORDER BY scoredAt, scoreId) AS rn
           FROM score_feed WHERE modelName = 'live_v7' AND score >= 0.9),
p AS (SELECT eventId, accountNumber, merchantId, transactionAmount,
             row_number() OVER (PARTITION BY eventId ORDER BY transactionTime, transactionAmount NULLS LAST,
                                accountNumber, merchantId) AS rn
      FROM payments)
SELECT h.eventId, h.scoreId, h.scoredAt, h.score, p.accountNumber, p.merchantId, p.transactionAmount
FROM h LEFT JOIN p ON p.eventId = h.eventId AND p.rn = 1 WHERE h.rn = 1
"""

STREAM_UNSCORED_PAYMENTS_SQL = """
WITH p AS (SELECT eventId, accountNumber, transactionTime FROM payments
           QUALIFY row_number() OVER (PARTITION BY eventId ORDER BY transactionTime, accountNumber) = 1)
SELECT * FROM p WHERE transactionTime >= TIMESTAMPTZ '2017-03-01 00:00:00+00'
  AND transactionTime + INTERVAL 1 HOUR < (SELECT max(scoredAt) FROM score_feed)
  AND NOT EXISTS (SELECT 1 FROM score_feed s WHERE s.eventId = p.eventId AND s.modelName = 'live_v7' AND s.score IS NOT NULL
                  AND s.scoredAt <= p.transactionTime + INTERVAL 1 HOUR)
"""
