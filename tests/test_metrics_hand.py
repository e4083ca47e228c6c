"""Hand-sized cases with fixed expected values for the review metrics."""

import datetime as dt
import math

import pytest

from txnrisk.operators import review
from txnrisk.operators.models import _stop_round

# Made-up scores with a three-way tie at the cut (k = 3).
ROWS = [(0, 0.9, True), (1, 0.8, False), (2, 0.7, True), (3, 0.7, False), (4, 0.7, False),
        (5, 0.4, True), (6, 0.3, False), (7, 0.2, False), (8, 0.15, False), (9, 0.1, False)]


@pytest.fixture(scope="module")
def scored(spark):
    base = dt.datetime(2017, 5, 1)
    data = [(f"E{p:02d}", base + dt.timedelta(hours=p), "2017-05", s, y) for p, s, y in ROWS]
    return spark.createDataFrame(data, "eventId string, transactionTime timestamp, period string, "
                                       "score double, fraud boolean")


def test_queue_later_row_wins_tie(scored):
    q = review.ranked_queue(scored, 3).orderBy("rank").collect()
    assert [r["eventId"] for r in q] == ["E00", "E01", "E04"]
    d = review.detection_rate(scored, 3).first()
    assert d["caught"] == 1 and d["frauds"] == 3
    assert math.isclose(d["detection_rate"], 100 / 3)


def test_threshold_flags_and_metrics(scored):
    t = review.review_threshold(scored, 3).first()
    assert t["threshold"] == 0.7 and t["rows"] == 10
    flags = review.threshold_flags(scored, 3)
    assert flags.where("prediction").count() == 5
    m = review.threshold_metrics(scored, 3).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 3, 1, 4)
    assert math.isclose(m["balanced_accuracy"], 0.619048, abs_tol=1e-6)
    assert math.isclose(m["precision"], 0.4)
    assert math.isclose(m["recall"], 2 / 3)
    assert math.isclose(m["f1"], 0.5)
    assert math.isclose(m["f1_weighted"], 0.616667, abs_tol=1e-6)


def test_published_counts_reproduce_published_rates():
    # Counts implied by the published test-period results: recall, balanced accuracy, precision.
    for tp, fp, fn, tn, rec, ba, prec in [(15, 387, 39, 9444, 27.78, 61.92, 3.73),
                                          (8, 392, 32, 9453, 20.0, 58.01, 2.0)]:
        assert round(100 * tp / (tp + fn), 2) == rec
        assert round(100 * (tp / (tp + fn) + tn / (tn + fp)) / 2, 2) == ba
        assert round(100 * tp / (tp + fp), 2) == prec


def test_early_stopping_rule():
    losses = [1.0, 0.9, 0.8] + [0.8] * 10 + [0.1]
    assert _stop_round(losses, 10, 1e-7) == 12
    assert _stop_round([1.0 - 0.01 * i for i in range(30)], 10, 1e-7) is None


def test_budget_curve_never_falls(scored):
    curve = review.budget_curve(scored, [1, 2, 3, 5, 20]).orderBy("k").collect()
    caught = [r["caught"] for r in curve]
    assert caught == sorted(caught)
    assert curve[-1]["queued"] == 10
