"""The live review queue maintained from the score feed read as a stream.

Each micro-batch appends its live scores, with the payment's month, to a score
log partitioned by period. The queues of the months the batch touched are then
recomputed from the log (latest score per payment) and replace those months in
the queue table, so a late or re-issued score can move a payment into or out
of a past month's queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from txnrisk.functions import utc_month
from txnrisk.operators.review import ranked_queue
from txnrisk.operators.scoring import LIVE_MODEL, confirmed_frauds, first_payment_times
from txnrisk.sources.tables import SCORE_FEED_SCHEMA
from txnrisk.streaming.common import file_stream, read_batches, run_to_end

LOG_SCHEMA = StructType([
    StructField("eventId", StringType()), StructField("scoredAt", TimestampType()),
    StructField("scoreId", LongType()), StructField("score", DoubleType()),
    StructField("transactionTime", TimestampType()),
    StructField("batch", StringType()), StructField("period", StringType()),
])
QUEUE_SCHEMA = StructType([
    StructField("rank", IntegerType()), StructField("eventId", StringType()),
    StructField("score", DoubleType()), StructField("fraud", BooleanType()),
    StructField("period", StringType()),
])


def queue_batch(spark: SparkSession, batch: DataFrame, batch_id: int, payments: DataFrame, reports: DataFrame,
                log_path: str, queue_path: str, k: int = 400, model: str = LIVE_MODEL) -> None:
    live = batch.where((F.col("modelName") == F.lit(model)) & F.col("score").isNotNull())
    own = payments.join(live.select("eventId"), "eventId", "left_semi")
    timed = live.select("eventId", "scoredAt", "scoreId", "score").join(first_payment_times(own), "eventId")
    timed = timed.withColumn("period", utc_month(F.col("transactionTime")))
    timed.write.mode("overwrite").partitionBy("period").parquet(f"{log_path}/batch={batch_id}")
    periods = [r["period"] for r in timed.select("period").distinct().collect()]
    if not periods:
        return
    log = read_batches(spark, log_path, LOG_SCHEMA).where(F.col("period").isin(periods))
    current = log.groupBy("eventId").agg(
        F.max(F.struct("scoredAt", "scoreId", "score", "transactionTime", "period")).alias("_m"))
    scored = (current.select("eventId", "_m.transactionTime", "_m.period", "_m.score")
              .join(confirmed_frauds(reports), "eventId", "left")
              .withColumn("fraud", F.coalesce(F.col("fraud"), F.lit(False))))
    queue = ranked_queue(scored, k).select("rank", "eventId", "score", "fraud", "period")
    (queue.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(queue_path))


def run(spark: SparkSession, pattern: str, payments: DataFrame, reports: DataFrame, base: str, checkpoint: str,
        k: int = 400, max_files: int | None = None) -> DataFrame:
    """Process every score file available now; returns the queue table."""
    stream = file_stream(spark, pattern, SCORE_FEED_SCHEMA, max_files)
    log_path, queue_path = f"{base}/score_log", f"{base}/queue"
    run_to_end(stream, lambda df, bid: queue_batch(spark, df, bid, payments, reports, log_path, queue_path, k),
               checkpoint)
    return read_batches(spark, queue_path, QUEUE_SCHEMA).select("period", "rank", "eventId", "score", "fraud")
