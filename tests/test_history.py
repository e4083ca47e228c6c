"""Payment histories, fraud episodes and exposed merchants against DuckDB and by their own laws."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, rows_of
from txnrisk.operators.history import known_frauds, payment_history, reported_rows
from txnrisk.plans import history
from txnrisk.plans.inputs import Inputs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ["payment_history_features", "fraud_episodes", "compromised_merchants"])
def test_jobs_match_sql(spark, data_root, scale, job):
    folder = f"{data_root}/{scale}"
    assert_matches(getattr(history, job)(spark, folder), getattr(history, f"{job.upper()}_SQL"), folder)


def test_history_needs_no_hindsight(spark, data_root):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    cut = F.lit("2017-08-15T12:00:00Z").cast("timestamp")
    then = payment_history(inp.payments.where(F.col("transactionTime") <= cut), inp.reports.where(F.col("reportedTime") <= cut))
    now = payment_history(inp.payments, inp.reports).where(F.col("transactionTime") <= cut)
    assert rows_of(then.toPandas()) == rows_of(now.toPandas())


def test_merchants_need_no_nested_loop(spark, data_root):
    plan = history.compromised_merchants(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_payments_are_not_shuffled_to_find_frauds(spark, data_root):
    """Known frauds are looked for among the reported payments alone."""
    inp = Inputs(spark, f"{data_root}/sf0.001")
    rows = inp.payments.withColumn("_at", F.unix_micros("transactionTime"))
    frauds = known_frauds(reported_rows(rows, inp.reports), "merchantId")
    aggregated = [line for line in frauds._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line or "Join" in line]
    assert "Aggregate" in aggregated[0] and "Join" in aggregated[1]
