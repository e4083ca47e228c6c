import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, rows_of
from txnrisk.functions import is_all_digits
from txnrisk.operators.profile import distinct_counts
from txnrisk.operators.trends import trailing_activity
from txnrisk.plans import ingest, review, streams
from txnrisk.streaming.label_table import LabelTable


def arrivals(spark, folder, name, landing, newest_first=None, parts=3):
    """Land a table in several files, one at each step; the rows of an id are spread over them."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    part = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    if newest_first:
        part = F.when(F.col(newest_first).isNull(), 0).otherwise(parts - 1 - F.pmod(F.month(newest_first), F.lit(parts)))
    for i in range(parts):
        df.where(part == i).coalesce(1).write.mode("append").parquet(landing)
        yield i


def run_in_steps(job, spark, folder, name, tmp_path, **how):
    """Run a job after each file lands, and once more with nothing new."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for _ in arrivals(spark, folder, name, landing, **how):
        job(spark, folder, out, pattern=landing).count()
    return job(spark, folder, out, pattern=landing)


def test_stream_ingest_matches_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    assert_matches(run_in_steps(streams.stream_payments_ingest, spark, folder, "payments", tmp_path), ingest.INGEST_PAYMENTS_SQL, folder)


def test_stream_queue_matches_batch(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out = run_in_steps(streams.stream_review_queue, spark, folder, "score_feed", tmp_path, newest_first="scoredAt")
    assert_matches(out, review.REVIEW_QUEUE_SQL, folder)


def test_stream_queue_without_live_scores(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    spark.read.parquet(f"{folder}/score_feed.parquet").where("modelName <> 'live_v7'").write.parquet(str(tmp_path / "landing"))
    assert streams.stream_review_queue(spark, folder, str(tmp_path / "out"), pattern=str(tmp_path / "landing")).count() == 0


def test_stream_alerts(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out = run_in_steps(streams.stream_fraud_alerts, spark, folder, "score_feed", tmp_path, newest_first="scoredAt")
    assert_matches(out, streams.STREAM_FRAUD_ALERTS_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_unscored_payments(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    where = {name: str(tmp_path / name) for name in ("payments", "scores")}
    steps = zip(arrivals(spark, folder, "payments", where["payments"]), arrivals(spark, folder, "score_feed", where["scores"], newest_first="scoredAt"))
    for _ in steps:
        streams.stream_unscored_payments(spark, folder, str(tmp_path / "out"), **where)
    out = streams.stream_unscored_payments(spark, folder, str(tmp_path / "out"), **where)
    assert_matches(out, streams.STREAM_UNSCORED_PAYMENTS_SQL, folder)
    assert out.count() > 0


def test_unscored_payments_wait_for_the_clock(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    spark.read.parquet(f"{folder}/score_feed.parquet").limit(0).write.parquet(str(tmp_path / "scores"))
    assert streams.stream_unscored_payments(spark, folder, str(tmp_path / "out"), scores=str(tmp_path / "scores")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_late_reports(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    assert_matches(run_in_steps(streams.merge_late_reports, spark, folder, "reports", tmp_path), streams.MERGE_LATE_REPORTS_SQL, folder)


def test_label_table_replay_and_order(spark, data_root, tmp_path):
    reports = spark.read.parquet(f"{data_root}/odd/reports.parquet").withColumn("file", F.pmod(F.xxhash64("eventId", "reportedTime"), F.lit(2)).cast("string"))
    one, two = LabelTable(spark, str(tmp_path / "one")), LabelTable(spark, str(tmp_path / "two"))
    one.merge(reports)
    for file in ("1", "0", "1"):
        two.merge(reports.where(F.col("file") == file))
    assert rows_of(one.state().toPandas()) == rows_of(two.state().toPandas())


def test_a_final_newline_is_no_digit(spark):
    codes = spark.createDataFrame([("5411",), ("5411\n",), ("",), (None,)], "code string")
    assert [r[0] for r in codes.select(is_all_digits("code")).collect()] == [True, False, False, None]


def test_distinct_counts_of_instants_and_empty_columns(spark):
    rows = spark.sql("SELECT timestamp'2017-10-29T00:30:00Z' AS at, CAST(NULL AS STRING) AS none UNION ALL SELECT timestamp'2017-10-29T01:30:00Z', NULL")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")  # both are 01:30 there
    try:
        assert {(r.column, r.n) for r in distinct_counts(rows, ["at", "none"], "t").collect()} == {("at", 2), ("none", 0)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_no_earlier_spend_is_exactly_zero(spark):
    rows = spark.range(300).selectExpr("'A' AS accountNumber", "timestamp_seconds(id * 90000) AS transactionTime",
                                       "0.1D + id * 0.7D AS transactionAmount", "string(id) AS eventId")
    same_hour = spark.range(40).selectExpr("'B' AS accountNumber", "timestamp_seconds(id * 80) AS transactionTime",
                                           "0.1D * id AS transactionAmount", "string(id) AS eventId")
    found = trailing_activity(rows.unionByName(same_hour))
    assert {r.prior_amount for r in found.where("prior_count = 0").collect()} == {0.0}
