"""A label table of payment ids kept up to date by merging files of fraud reports.

Each report file leaves, per reported id, its number of rows and the earliest
report time in a folder of its own, named by a hash of the file's path. The
table is the sum over all folders. Merging a file again replaces its own folder,
so replays, any order of files and any batching give the same table, and a merge
stopped half-way is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from txnrisk.streaming.common import read_batches

TOTALS_SCHEMA = StructType([
    StructField("eventId", StringType()), StructField("first_reported", TimestampType()),
    StructField("report_rows", LongType()), StructField("source", StringType()),
])


class LabelTable:
    """A label table stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, reports: DataFrame) -> None:
        """Merge whole report files: rows of ``eventId``, ``reportedTime`` and ``file``, the path they came from."""
        totals = reports.groupBy(F.sha2("file", 256).alias("source"), "eventId").agg(
            F.min("reportedTime").alias("first_reported"), F.count("*").alias("report_rows"))
        (totals.select("eventId", "first_reported", "report_rows", "source").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(self.path))

    def state(self) -> DataFrame:
        """(eventId, fraud, first_reported, report_rows) of every reported id; fraud needs a timed report."""
        totals = read_batches(self.spark, self.path, TOTALS_SCHEMA)
        table = totals.groupBy("eventId").agg(F.min("first_reported").alias("first_reported"),
                                              F.sum("report_rows").alias("report_rows"))
        return table.select("eventId", F.col("first_reported").isNotNull().alias("fraud"), "first_reported", "report_rows")


def labels_for_payments(table: LabelTable, payments: DataFrame) -> DataFrame:
    """One row per distinct payment id with its merged labels (unreported ids: no fraud, 0 rows)."""
    ids = payments.select("eventId").distinct()
    out = ids.join(table.state(), "eventId", "left")
    return out.select("eventId", F.coalesce(F.col("fraud"), F.lit(False)).alias("fraud"), "first_reported",
                      F.coalesce(F.col("report_rows"), F.lit(0)).cast("bigint").alias("report_rows"))
