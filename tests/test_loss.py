"""Expected-loss reviews against the min-max form of isotonic regression, in SQL and by hand."""

import random

import pytest

from tests.oracle import assert_matches
from txnrisk.operators.loss import fraud_probabilities, with_probability
from txnrisk.plans import review


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loss_review_study(spark, data_root, scale, tmp_path):
    folder = f"{data_root}/{scale}"
    assert_matches(review.loss_review_study(spark, folder, str(tmp_path)), review.LOSS_REVIEW_STUDY_SQL, folder)


def test_probabilities_equal_a_sequential_fit(spark):
    r = random.Random(4)
    rows = [(period, s, r.random() < s * s) for period in ("a", "b", "c") for s in (round(r.random() ** 3, 4) for _ in range(400))]
    rows += [("c", -0.5, True), ("c", 1.5, False)]  # beyond the scores learned
    scored = spark.createDataFrame(rows, "period string, score double, fraud boolean")
    found = with_probability(scored, fraud_probabilities(scored)).collect()
    assert len(found) == sum(p != "a" for p, _, _ in rows)
    for period, earlier in (("b", "a"), ("c", "ab")):
        past = sorted((s, f) for p, s, f in rows if p in earlier)
        known = sorted({s for s, _ in past})
        counts = {s: (sum(f for t, f in past if t == s), sum(t == s for t, _ in past)) for s in known}
        blocks = []
        for s in known:
            blocks.append([s, *counts[s]])
            while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
                _, f, n = blocks.pop()
                blocks[-1][1:] = blocks[-1][1] + f, blocks[-1][2] + n
        for row in found:
            if row.period == period:
                below = [b for b in blocks if b[0] <= row.score] or blocks[:1]
                assert row.probability == pytest.approx(below[-1][1] / below[-1][2])


def test_no_scores(spark):
    empty = spark.createDataFrame([], "period string, score double, fraud boolean")
    assert with_probability(empty, fraud_probabilities(empty)).count() == 0
