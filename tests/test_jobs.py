"""Round trips and exact sizes for jobs without a single SQL statement."""

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, rows_of
from txnrisk.operators.review import monthly_report
from txnrisk.plans import exploration, modelling, profiling, review
from txnrisk.plans.inputs import Inputs


def test_profile_job_writes_each_part(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    index = {r["table"]: r for r in profiling.profile_payments(spark, folder, str(tmp_path)).collect()}
    assert set(index) >= {"distinct_counts", "null_profile", "mutual_information", "account_summary"}
    back = spark.read.parquet(index["account_summary"]["path"])
    assert_matches(back, profiling.ACCOUNT_SUMMARY_SQL, folder)
    again = rows_of(spark.read.parquet(index["null_profile"]["path"]).toPandas())
    assert again == rows_of(profiling.null_profile(spark, folder).toPandas())


def test_explore_job_writes_each_part(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    index = {r["table"]: r for r in exploration.explore_fraud(spark, folder, str(tmp_path)).collect()}
    assert len(index) == 10
    assert_matches(spark.read.parquet(index["loss_histogram"]["path"]), exploration.LOSS_HISTOGRAM_SQL, folder)
    assert index["fraud_time_histogram"]["rows"] == 12


def test_review_budget_study(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out = modelling.review_budget_study(spark, folder, str(tmp_path)).toPandas().set_index("period")
    assert sorted(out.index) == [1, 2]
    n = Inputs(spark, folder).labelled.count()
    m = n // 12
    for p in (1, 2):
        row = out.loc[p]
        assert row["flagged"] >= min(400, m)
        assert 0 <= row["caught"] <= row["frauds"]
        if row["frauds"] > 0:
            assert math.isclose(row["detection_rate"], 100 * row["caught"] / row["frauds"])
    avg = spark.read.parquet(str(tmp_path / "review_budget_study" / "averages")).first()
    assert math.isclose(avg["mean_detection"], out.detection_rate.mean())


def test_holdout_budget_check_sizes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = modelling.holdout_budget_check(spark, folder).first()
    lab = Inputs(spark, folder).labelled
    n = lab.count()
    f = lab.where("fraudCase").count()
    h = math.ceil(n / 5)
    assert out["holdout_rows"] == h
    assert out["holdout_frauds"] in (math.floor(h * f / n), math.floor(h * f / n) + 1)
    assert 0 <= out["detection_rate"] <= 100


def test_monthly_report_rerun_keeps_other_periods(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    first = review.monthly_review_report(spark, folder, str(tmp_path)).toPandas()
    path = str(tmp_path / "monthly_review_report")
    one = spark.read.parquet(path).where("period = '2017-06'")
    one.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path)
    assert spark.read.parquet(path).count() == len(first)


def test_monthly_report_without_fraud(spark):
    rows = [(f"{month}-{k}", f"2017-{month:02}", k / 10, month == 4 and k == 9) for month in (3, 4) for k in range(10)]
    scored = spark.createDataFrame(rows, "eventId string, period string, score double, fraud boolean").withColumn("transactionTime", F.current_timestamp())
    quiet, other = monthly_report(scored, k=2, trials=3).orderBy("period").collect()
    assert (quiet.frauds, quiet.precision, quiet.recall) == (0, 0.0, 0.0)
    assert quiet.balanced_accuracy == pytest.approx(0.8)  # 2 of 10 are flagged: the recall of the only class there is
    assert quiet.detection_pct is None and quiet.random_pct is None and quiet.lift is None
    assert (other.precision, other.recall) == (0.5, 1.0)
