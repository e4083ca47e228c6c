"""Monthly refits without hindsight, and the laws of review reasons."""

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import models
from txnrisk.operators.reasons import typical_values
from txnrisk.plans import forest_reviews
from txnrisk.plans.inputs import Inputs


@pytest.fixture
def small_forest(monkeypatch):
    full = models.random_forest
    monkeypatch.setattr(models, "random_forest", lambda: full(trees=20))


def test_a_month_is_fitted_on_what_was_known(spark, data_root, small_forest):
    inp, start = Inputs(spark, f"{data_root}/sf0.001"), F.lit("2017-09-01T00:00:00Z").cast("timestamp")
    later = F.col("transactionTime") >= start
    changed = inp.payments.withColumn("transactionAmount", F.when(later, 7.0).otherwise(F.col("transactionAmount"))).where(~later | (F.crc32("eventId") % 2 == 0))
    reports = inp.reports.withColumn("reportedTime", F.when(F.col("reportedTime") < start, F.col("reportedTime")))
    now, then = (forest_reviews.forest_before(forest_reviews.payments_by_month(*tables).checkpoint(), "2017-09")
                 for tables in ((inp.payments, inp.reports), (changed, reports)))
    assert now.model.toDebugString.split("\n", 1)[1] == then.model.toDebugString.split("\n", 1)[1]


def test_walk_forward_study(spark, data_root, tmp_path, small_forest):
    folder = f"{data_root}/sf0.01"
    report = forest_reviews.walk_forward_study(spark, folder, str(tmp_path)).orderBy("period").collect()
    inp = Inputs(spark, folder)
    sizes = inp.payments.groupBy(F.date_format("transactionTime", "yyyy-MM").alias("m")).count().orderBy("m").collect()
    assert [(r.period, r.rows) for r in report] == [tuple(s) for s in sizes[1:]]
    assert [r.train_rows for r in report] == [sum(s["count"] for s in sizes[:i]) for i in range(1, len(sizes))]
    for r in report:
        start = F.lit(f"{r.period}-01").cast("timestamp")
        known = inp.reports.where(F.col("reportedTime") < start)
        assert r.train_frauds == inp.payments.where(F.col("transactionTime") < start).join(known, "eventId", "left_semi").count()
        if r.detection_pct is not None:
            assert r.detection_pct == pytest.approx(100 * r.caught / r.frauds) and r.lift == pytest.approx(r.detection_pct / r.random_pct)
    lifts = [r.lift for r in report if r.lift is not None]
    assert sum(lifts) / len(lifts) > 1


def test_months_without_known_fraud(spark, data_root, tmp_path):
    inp = Inputs(spark, f"{data_root}/sf0.001")
    inp.payments.write.parquet(str(tmp_path / "payments.parquet"))
    inp.reports.limit(0).write.parquet(str(tmp_path / "reports.parquet"))
    report = forest_reviews.walk_forward_study(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert report and all((r.train_frauds, r.frauds, r.caught, r.detection_pct, r.lift) == (0, 0, None, None, None) for r in report)


def test_review_reasons(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = forest_reviews.review_reasons(spark, folder).toPandas()
    budget = min(400, Inputs(spark, folder).labelled.count() // 12)
    assert found.groupby("period").pos.nunique().ge(budget).all() and len(found) == 7 * found.pos.nunique()
    assert (found[found.is_typical].effect == 0).all() and found.is_typical.any() and (found.effect != 0).any()
    assert found.score.between(0, 1).all() and (found.score - found.effect).between(-1e-12, 1 + 1e-12).all()
    for _, row in found.sort_values("reason").groupby("pos"):
        assert row.score.nunique() == 1 and list(row.reason) == [1, 2, 3, 4, 5, 6, 7]
        assert sorted(zip(-row.effect, row.feature)) == list(zip(-row.effect, row.feature))


def test_typical_values(spark):
    rows = spark.createDataFrame(
        [("b", "1", None, "Unknown", "5", 4.0, None), ("a", "2", None, "Unknown", "5", 1.0, None),
         ("b", "2", None, "N1", None, 3.0, None), ("a", None, None, "N1", None, 2.0, None)],
        "accountNumber string, mcc string, merchantCountry string, merchantZip string, posEntryMode string, transactionAmount double, availableCash double")
    assert typical_values(rows) == {"accountNumber": "a", "mcc": "2", "merchantCountry": None, "merchantZip": "N1", "posEntryMode": "5",
                                    "transactionAmount": 2.0, "availableCash": None}
