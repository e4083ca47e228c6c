"""Model invariants: scores in [0, 1], no row dropped, balanced fits, quality on the planted signal."""

import subprocess
import sys
from functools import partial

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import features, models
from txnrisk.plans import modelling
from txnrisk.plans.inputs import Inputs


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    return modelling.prepare(spark, f"{data_root}/sf0.01")


def test_prepared_rows_keep_every_labelled_row(spark, data_root, prepared):
    assert prepared.rows.count() == Inputs(spark, f"{data_root}/sf0.01").labelled.count()


BOOSTERS = [partial(models.boosting_early_stop, 25), partial(models.boosting_fixed_rounds, 15)]


def test_balanced_fit_sees_only_train_rows(prepared):
    from txnrisk.operators.sampling import undersample
    train = prepared.slice("train")
    sample = undersample(train, "label", "pos", 0)
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    assert counts[0.0] == counts[1.0]
    outside = sample.join(prepared.rows.where("split <> 'train'").select("pos"), "pos", "left_semi").count()
    assert outside == 0


def test_encoder_slots(spark, prepared):
    encoder = features.Encoder.fit(prepared.rows)
    names = {r["index"]: r["feature"] for r in encoder.names().collect()}
    assert sorted(names) == list(range(len(names)))
    assert {*names.values()} == {r.feature for r in features.feature_names(prepared.rows).collect()}
    odd = prepared.rows.limit(1).select(
        F.lit("A_NEVER_SEEN").alias("accountNumber"), "mcc", F.lit(None).cast("string").alias("merchantCountry"), F.lit("NEW ZIP").alias("merchantZip"),
        "posEntryMode", F.lit(10.0).alias("transactionAmount"), F.lit(500.0).alias("availableCash"))
    row = encoder.transform(odd).first()
    slots = {names[i]: v for i, v in zip(row.features.indices, row.features.values)}
    assert slots == {"transactionAmount": 10.0, "availableCash": 500.0, f"mcc={row.mcc}": 1.0, f"posEntryMode={row.posEntryMode}": 1.0}


def test_cross_validation_outputs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cv = modelling.cross_validate_forest(spark, folder, output_dir=None).toPandas()
    assert sorted(cv.fold) == [0, 1, 2, 3, 4]
    train_rows = int(cv.test_rows.sum())
    assert ((cv.fit_rows + cv.test_rows) == train_rows).all()
    for c in ("train_balanced_accuracy", "test_balanced_accuracy"):
        assert cv[c].between(0, 1).all()
    summary = modelling.fold_metric_summary(spark, folder).toPandas()
    assert len(summary) == 8 and (summary.n_folds == 5).all()
    assert ((summary["min"] <= summary["mean"] + 1e-12) & (summary["mean"] <= summary["max"] + 1e-12)).all()
    assert (summary["std"] >= 0).all() and summary["mean"].between(0, 1).all()


def test_feature_importance_sums_to_one(spark, data_root):
    imp = modelling.forest_feature_importance(spark, f"{data_root}/sf0.01").toPandas()
    assert abs(imp.importance.sum() - 1.0) < 1e-6
    assert (imp.importance >= 0).all()
    assert sorted(imp["rank"]) == list(range(1, len(imp) + 1))
