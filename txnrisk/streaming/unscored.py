"""Alerts on payments that the live model left without a score, from payments and score feed read as two streams.

Payments may arrive months late, so no watermark can say when one has waited long
enough. Instead each micro-batch of either stream writes what it holds of each
payment (its earliest time, its earliest score) into its own batch folder, and
the latest time in the score feed serves as the clock. The alerts follow from all folders together,
whatever the order in which files came and however often the streams were stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from txnrisk.operators.scoring import LIVE_MODEL
from txnrisk.sources.sinks import write_table
from txnrisk.sources.tables import PAYMENTS_SCHEMA, SCORE_FEED_SCHEMA
from txnrisk.streaming.common import file_stream, read_batches, run_to_end

SEEN_SCHEMA = StructType([StructField("eventId", StringType()), StructField("accountNumber", StringType()),
                          StructField("transactionTime", TimestampType()), StructField("batch", StringType())])
SCORED_SCHEMA = StructType([StructField("eventId", StringType()), StructField("scoredAt", TimestampType()), StructField("batch", StringType())])
CLOCK_SCHEMA = StructType([StructField("latest", TimestampType()), StructField("batch", StringType())])


def first_seen(payments: DataFrame) -> DataFrame:
    """Per payment id, its earliest time and the account of that row (ties: the lowest)."""
    first = payments.groupBy("eventId").agg(F.min(F.struct("transactionTime", "accountNumber")).alias("_m"))
    return first.select("eventId", "_m.accountNumber", "_m.transactionTime")


def first_scored(scores: DataFrame) -> DataFrame:
    return scores.groupBy("eventId").agg(F.min("scoredAt").alias("scoredAt"))


def score_batch(batch: DataFrame, batch_id: int, path: str, model: str = LIVE_MODEL) -> None:
    usable = batch.where((F.col("modelName") == model) & F.col("score").isNotNull())
    first_scored(usable).write.mode("overwrite").parquet(f"{path}/scores/batch={batch_id}")
    batch.agg(F.max("scoredAt").alias("latest")).write.mode("overwrite").parquet(f"{path}/clock/batch={batch_id}")


def overdue(spark: SparkSession, path: str, since: str, minutes: int) -> DataFrame:
    """Payments from ``since`` on without a score ``minutes`` after they were made, once the clock has passed that moment."""
    due = F.col("transactionTime") + F.make_dt_interval(mins=F.lit(minutes))
    payments = first_seen(read_batches(spark, f"{path}/payments", SEEN_SCHEMA)).where(F.col("transactionTime") >= F.lit(since).cast("timestamp"))
    scores = first_scored(read_batches(spark, f"{path}/scores", SCORED_SCHEMA))
    latest = read_batches(spark, f"{path}/clock", CLOCK_SCHEMA).agg(F.unix_micros(F.max("latest"))).first()[0]
    waited = payments.where(F.unix_micros(due) < F.lit(latest).cast("long"))
    return waited.join(scores, "eventId", "left").where(F.col("scoredAt").isNull() | (F.col("scoredAt") > due)).drop("scoredAt")


def run(spark: SparkSession, payments: str, scores: str, path: str, checkpoint: str, since: str, minutes: int = 60,
        max_files: int | None = None) -> DataFrame:
    """Process every payment and score file available now; writes all alerts to ``<path>/alerts`` and returns them."""
    def payment_batch(batch: DataFrame, batch_id: int) -> None:
        first_seen(batch).write.mode("overwrite").parquet(f"{path}/payments/batch={batch_id}")

    run_to_end(file_stream(spark, payments, PAYMENTS_SCHEMA, max_files), payment_batch, f"{checkpoint}/payments")
    run_to_end(file_stream(spark, scores, SCORE_FEED_SCHEMA, max_files), lambda batch, i: score_batch(batch, i, path), f"{checkpoint}/scores")
    found = overdue(spark, path, since, minutes)
    return spark.read.schema(found.schema).parquet(write_table(found, f"{path}/alerts"))
