"""Streaming ingestion of the payment export into the clean payments table.

Each micro-batch is normalised and split like the batch ingest. Rows already
in the clean table, sent again in another batch or arriving late, are removed
with a null-safe anti join against the clean table's rows of the same days
(the table is partitioned by UTC day, so only those days are read). No
watermark is used: late rows are always accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txnrisk.functions import utc_day
from txnrisk.sources.ingest import split_payments
from txnrisk.sources.tables import PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from txnrisk.streaming.common import (
    file_stream, has_files, null_safe_join_cond, read_batches, run_to_end, with_batch_schema)

CLEAN_SCHEMA = with_batch_schema(PAYMENTS_SCHEMA, "day")
QUARANTINE_SCHEMA = with_batch_schema(StructType(PAYMENTS_SCHEMA.fields + [StructField("reason", StringType())]),
                                      "day")


def _new_rows(spark: SparkSession, rows: DataFrame, path: str, schema: StructType, cols: list[str],
              batch_id: int) -> DataFrame:
    """``rows`` minus those already written by other batches on the same days."""
    if not has_files(spark, path):
        return rows
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    if not days:
        return rows
    seen = read_batches(spark, path, schema, exclude_batch=batch_id).where(F.col("day").isin(days))
    seen = seen.select(*cols, "day").alias("s")
    r = rows.alias("r")
    return r.join(seen, null_safe_join_cond(r, seen, cols + ["day"]), "left_anti")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, clean_path: str, quarantine_path: str) -> None:
    clean, bad = split_payments(batch.select(*PAYMENT_COLUMNS))
    day = F.date_format(F.date_from_unix_date(utc_day(F.col("transactionTime"))), "yyyy-MM-dd")
    clean = clean.withColumn("day", day)
    bad = bad.withColumn("day", day)
    fresh = _new_rows(spark, clean, clean_path, CLEAN_SCHEMA, PAYMENT_COLUMNS, batch_id)
    fresh_bad = _new_rows(spark, bad, quarantine_path, QUARANTINE_SCHEMA, PAYMENT_COLUMNS + ["reason"], batch_id)
    # Overwriting this batch's own folder makes a re-run of the batch idempotent.
    fresh.write.mode("overwrite").partitionBy("day").parquet(f"{clean_path}/batch={batch_id}")
    fresh_bad.write.mode("overwrite").partitionBy("day").parquet(f"{quarantine_path}/batch={batch_id}")


def run(spark: SparkSession, pattern: str, clean_path: str, quarantine_path: str, checkpoint: str,
        max_files: int | None = None) -> DataFrame:
    """Process every export file available now; returns the clean table."""
    stream = file_stream(spark, pattern, PAYMENTS_SCHEMA, max_files)
    run_to_end(stream, lambda df, bid: ingest_batch(spark, df, bid, clean_path, quarantine_path), checkpoint)
    return read_batches(spark, clean_path, CLEAN_SCHEMA).select(*PAYMENT_COLUMNS)
