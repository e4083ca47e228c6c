"""Fraud alerts from the score feed read as a stream.

A payment alerts once: on the first live score at or above the alert level.
Each micro-batch writes, per payment, its earliest qualifying row into its own
batch folder. The alerts are the earliest rows over all folders, so a score that
arrives late but was given first still counts. They are written with account,
merchant and amount as a table that holds each payment once, however often the
stream was stopped and its payments were scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from txnrisk.operators.scoring import LIVE_MODEL
from txnrisk.sources.sinks import write_table
from txnrisk.sources.tables import SCORE_FEED_SCHEMA
from txnrisk.streaming.common import file_stream, read_batches, run_to_end

ALERT_COLUMNS = ["eventId", "scoreId", "scoredAt", "score", "accountNumber", "merchantId", "transactionAmount"]
HIT_SCHEMA = StructType([
    StructField("eventId", StringType()), StructField("scoreId", LongType()),
    StructField("scoredAt", TimestampType()), StructField("score", DoubleType()), StructField("batch", StringType()),
])


def first_payment_details(payments: DataFrame) -> DataFrame:
    """Per payment id, account, merchant and amount of its earliest row (ties: lowest amount, nulls last)."""
    best = payments.groupBy("eventId").agg(F.min(F.struct(
        "transactionTime", F.col("transactionAmount").isNull().alias("_null_amount"), "transactionAmount",
        "accountNumber", "merchantId")).alias("_m"))
    return best.select("eventId", "_m.accountNumber", "_m.merchantId", "_m.transactionAmount")


def alert_batch(batch: DataFrame, batch_id: int, path: str, level: float = 0.9, model: str = LIVE_MODEL) -> None:
    hits = batch.where((F.col("modelName") == F.lit(model)) & (F.col("score") >= F.lit(level)))
    first_hits(hits).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def first_hits(hits: DataFrame) -> DataFrame:
    """Per payment id, the earliest score row (ties: lowest ``scoreId``)."""
    first = hits.groupBy("eventId").agg(F.min(F.struct("scoredAt", "scoreId", "score")).alias("_m"))
    return first.select("eventId", "_m.scoreId", "_m.scoredAt", "_m.score")


def run(spark: SparkSession, pattern: str, payments: DataFrame, path: str, checkpoint: str,
        level: float = 0.9, max_files: int | None = None) -> DataFrame:
    """Process every score file available now; writes all alerts to ``<path>/alerts`` and returns them."""
    stream = file_stream(spark, pattern, SCORE_FEED_SCHEMA, max_files)
    run_to_end(stream, lambda df, bid: alert_batch(df, bid, f"{path}/hits", level), checkpoint)
    first = first_hits(read_batches(spark, f"{path}/hits", HIT_SCHEMA))
    details = first_payment_details(payments.join(first.select("eventId"), "eventId", "left_semi"))
    found = first.join(details, "eventId", "left").select(*ALERT_COLUMNS)
    return spark.read.schema(found.schema).parquet(write_table(found, f"{path}/alerts"))
