"""Readers for the payment, report and score tables, and result writers."""

from txnrisk.sources.tables import (
    PAYMENTS_SCHEMA,
    REPORTS_SCHEMA,
    SCORE_FEED_SCHEMA,
    read_payments,
    read_reports,
    read_score_feed,
    read_transactions_csv,
    read_reports_csv,
    table_path,
)
from txnrisk.sources.sinks import write_table, read_written

__all__ = [
    "PAYMENTS_SCHEMA",
    "REPORTS_SCHEMA",
    "SCORE_FEED_SCHEMA",
    "read_payments",
    "read_reports",
    "read_score_feed",
    "read_transactions_csv",
    "read_reports_csv",
    "table_path",
    "write_table",
    "read_written",
]
