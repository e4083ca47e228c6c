"""Bootstrap intervals against plain resampling of rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.intervals import detection_intervals
from txnrisk.plans import review

SCORED = "eventId string, transactionTime timestamp, period string, score double, fraud boolean"


def made_up(spark, sizes, seed=1):
    r = random.Random(seed)
    rows = [(f"{period}-{i}", period, s, r.random() < share * s) for period, (n, share) in sizes.items() for i in range(n) for s in [round(r.random(), 2)]]
    df = spark.createDataFrame(rows, "eventId string, period string, score double, fraud boolean")
    return df.select("eventId", F.lit("2017-03-01").cast("timestamp").alias("transactionTime"), "period", "score", "fraud")


def resampled(rows, k, draws, random_state):
    """Detection rates of draws with replacement from rows in queue order."""
    fraud = np.array([r.fraud for r in sorted(rows, key=lambda r: (r.score, r.eventId), reverse=True)])
    for _ in range(draws):
        drawn = fraud[np.sort(random_state.integers(0, len(fraud), len(fraud)))]
        yield 100 * drawn[:k].sum() / drawn.sum() if drawn.any() else np.nan


def test_intervals_agree_with_resampled_rows(spark):
    sizes = {"2017-03": (3000, 0.05), "2017-04": (700, 0.02), "2017-05": (30, 0.2), "2017-06": (200, 0.0)}
    scored = made_up(spark, sizes).cache()
    found = {r.period: r for r in detection_intervals(scored, k=40).collect()}
    rows, state = scored.collect(), np.random.default_rng(5)
    rates = {p: np.array(list(resampled([r for r in rows if r.period == p], 40, 10_000, state))) for p in sizes if p != "2017-06"}
    rates["all"] = np.nanmean(list(rates.values()), axis=0)
    for period, draws in rates.items():
        bounds = np.nanquantile(draws, [0.01, 0.05, 0.95, 0.99])
        row = found[period]
        assert bounds[0] - 1e-9 <= row.low <= bounds[1] + 1e-9 and bounds[2] - 1e-9 <= row.high <= bounds[3] + 1e-9, period
        assert row.lift_low / row.lift == pytest.approx(row.low / row.detection_rate)
    assert (found["2017-05"].low, found["2017-05"].high, found["2017-05"].lift) == (100, 100, 1)  # everything is reviewed
    quiet = found["2017-06"]
    assert (quiet.rows, quiet.frauds) == (200, 0) and quiet.detection_rate is None and quiet.low is None and quiet.lift_high is None
    assert found["all"].rows == 3930 and found["all"].frauds == sum(r.fraud for r in rows)


def test_intervals_ignore_row_order(spark):
    scored = made_up(spark, {"2017-03": (900, 0.1), "2017-04": (500, 0.1)})
    first, second = (sorted(map(tuple, detection_intervals(df, k=25).collect())) for df in (scored, scored.orderBy(F.rand(3)).repartition(5)))
    assert first == second


def test_no_scores(spark):
    assert detection_intervals(spark.createDataFrame([], SCORED)).count() == 0


def test_rates_are_those_of_the_queue(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rates = {r.period: r.detection_rate for r in review.detection_rate(spark, folder).collect()}
    found = {r.period: r for r in review.detection_intervals(spark, folder).collect()}
    assert found.pop("all").detection_rate == pytest.approx(np.mean([v for v in rates.values() if v is not None]))
    assert {p: r.detection_rate for p, r in found.items()} == pytest.approx(rates)
    assert all(r.low <= r.detection_rate <= r.high for r in found.values() if r.frauds)
