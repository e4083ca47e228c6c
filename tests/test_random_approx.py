"""Bounds for the seeded random control and the approximate profiles."""

import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.sampling import random_samples, uniform_hash
from txnrisk.plans import review


@pytest.fixture(scope="module")
def scored_pdf(spark, data_root):
    return review.scored(spark, f"{data_root}/sf0.01").toPandas()


def _bound(n, f, s, trials=30):
    p = f / n
    return 5 * (100 / f) * math.sqrt(s * p * (1 - p) * (n - s) / (max(n - 1, 1) * trials))


def test_random_baseline_within_sampling_error(spark, data_root, scored_pdf):
    out = review.random_baseline(spark, f"{data_root}/sf0.01").toPandas().set_index("period")
    for period, g in scored_pdf.groupby("period"):
        n, f = len(g), int(g.fraud.sum())
        row = out.loc[period]
        assert row["rows"] == n and row["frauds"] == f
        if f == 0:
            assert row["random_rate"] is None or math.isnan(row["random_rate"])
            continue
        s = min(400, n)
        assert abs(row["random_rate"] - 100 * s / n) <= _bound(n, f, s) + 1e-9


def test_random_baseline_repeatable(spark, data_root):
    a = review.random_baseline(spark, f"{data_root}/sf0.01").orderBy("period").collect()
    b = review.random_baseline(spark, f"{data_root}/sf0.01").orderBy("period").collect()
    assert a == b


def test_period_average_and_lift(spark, data_root):
    lifts = review.lift_over_random(spark, f"{data_root}/sf0.01").toPandas()
    avg = review.period_average(spark, f"{data_root}/sf0.01").first()
    with_fraud = lifts.dropna(subset=["detection_rate"])
    assert avg["periods"] == len(with_fraud)
    assert math.isclose(avg["mean_detection"], with_fraud.detection_rate.mean())
    assert math.isclose(avg["lift"], avg["mean_detection"] / avg["mean_random"])


def test_random_samples_with_a_common_key(spark):
    rows = spark.range(2000).select(F.lit("m").alias("period"), F.when(F.col("id") < 1800, 0).otherwise(F.col("id")).alias("key"), "id")
    picked = random_samples(rows, "period", "key", k=5, trials=40).toPandas()
    assert picked.groupby("trial").id.nunique().tolist() == [5] * 40 and len(picked) == 200
    values = rows.select("key", "id", *[uniform_hash(0, "review", F.lit(t), F.col("key")).alias(str(t)) for t in range(40)]).toPandas()
    for t, drawn in picked.groupby("trial"):
        assert sorted(drawn.key) == sorted(values.sort_values([str(t), "key"]).key[:5])
    assert random_samples(rows.limit(0), "period", "key").count() == 0
