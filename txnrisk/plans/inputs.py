"""Lazy access to the input tables of a job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.labelling import label_from_report, label_payments
from txnrisk.sources.tables import (PAYMENT_COLUMNS, ROW_KEY, read_payments, read_reports, read_reports_csv, read_score_feed,
                                    read_transactions_csv, table_path, with_row_key)
from txnrisk.streaming.common import has_files


class Inputs:
    """The payment, report and score tables found in one folder.

    Payments and reports may also be CSV exports, ``payments.csv`` and
    ``reports.csv``, where there is no Parquet table of that name.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _table(self, name: str, read, read_csv) -> DataFrame:
        path, export = table_path(self.source_dir, name), f"{self.source_dir.rstrip('/')}/{name}.csv"
        if not has_files(self.spark, path) and has_files(self.spark, export):
            return read_csv(self.spark, export)
        return read(self.spark, path)

    @cached_property
    def payments(self) -> DataFrame:
        return self._table("payments", read_payments, read_transactions_csv)

    @cached_property
    def reports(self) -> DataFrame:
        return self._table("reports", read_reports, read_reports_csv)

    @cached_property
    def score_feed(self) -> DataFrame:
        return read_score_feed(self.spark, table_path(self.source_dir, "score_feed"))

    @cached_property
    def labelled(self) -> DataFrame:
        """Payments left-joined to reports, with reportedTime and fraudCase."""
        return label_payments(self.payments, self.reports)

    @cached_property
    def labelled_rows(self) -> DataFrame:
        """``labelled`` with ``row_key``, which tells identical rows apart when they are put in order."""
        joined = with_row_key(self.payments, "_payment").join(with_row_key(self.reports, "_report"), "eventId", "left")
        return label_from_report(joined).select(
            *PAYMENT_COLUMNS, "reportedTime", "fraudCase", F.xxhash64("_payment", "_report").alias(ROW_KEY))
