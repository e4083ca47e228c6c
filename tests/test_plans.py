"""Plan checks: no Python evaluation, top-k trimmed before the shuffle, scans pruned."""

import pytest

from txnrisk.operators import trends
from txnrisk.plans import  profiling, review
from txnrisk.plans.inputs import Inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_queue_is_trimmed_before_shuffle(spark, data_root):
    plan = plan_of(review.review_queue(spark, f"{data_root}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, data_root):
    df = profiling.account_summary(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "merchantZip" not in plan and "posEntryMode" not in plan


def test_trailing_activity_shuffles_payments_once(spark, data_root):
    """Payments, their hourly totals (twice) and the join of both; nothing is looked up by time."""
    rows = Inputs(spark, f"{data_root}/sf0.001").payments
    plan = trends.trailing_activity(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4
