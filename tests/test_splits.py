import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from txnrisk.plans import labelling, splits

CASES = [
    (labelling.flag_payments, labelling.FLAG_PAYMENTS_SQL),
    (labelling.fraud_payments, labelling.FRAUD_PAYMENTS_SQL),
    (labelling.clean_zip, labelling.CLEAN_ZIP_SQL),
    (labelling.known_zip_payments, labelling.KNOWN_ZIP_PAYMENTS_SQL),
    (labelling.select_features, labelling.SELECT_FEATURES_SQL),
    (splits.time_position, splits.TIME_POSITION_SQL),
    (splits.chronological_split, splits.CHRONOLOGICAL_SPLIT_SQL),
    (splits.split_sizes, splits.SPLIT_SIZES_SQL),
    (splits.stratified_folds, splits.STRATIFIED_FOLDS_SQL),
    (splits.sort_payments_by_time, splits.SORT_PAYMENTS_BY_TIME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert_matches(job(spark, folder), sql, folder)


def test_label_payments_written(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    out = labelling.label_payments(spark, folder, str(tmp_path))
    assert_matches(out, labelling.LABEL_PAYMENTS_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holdout_quotas(spark, data_root, scale):
    import math
    folder = f"{data_root}/{scale}"
    out = splits.stratified_holdout_split(spark, folder).toPandas()
    n = len(out)
    h = math.ceil(n / 5)
    held = out[out.split == "holdout"]
    assert len(held) == h
    assert out.pos.is_unique and sorted(out.pos) == list(range(n))
    n1 = int(out.fraudCase.sum())
    f1 = int(held.fraudCase.sum())
    assert f1 in (math.floor(h * n1 / n), math.floor(h * n1 / n) + 1)
    again = splits.stratified_holdout_split(spark, folder).toPandas()
    assert set(again[again.split == "holdout"].pos) == set(held.pos)


def test_holdout_independent_of_partitioning(spark, data_root):
    from txnrisk.operators import sampling
    rows = spark.range(0, 5000).select(F.col("id").alias("pos"), (F.col("id") % 37 == 0).alias("fraudCase"))
    a = sampling.stratified_holdout(rows).where("split = 'holdout'").select("pos").toPandas()
    b = sampling.stratified_holdout(rows.repartition(13)).where("split = 'holdout'").select("pos").toPandas()
    assert sorted(a.pos) == sorted(b.pos)
    assert len(a) == 1000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_undersample_balances(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    out = splits.undersample_majority(spark, folder).toPandas()
    train = splits.train_slice(spark, folder).select("pos", "fraudCase").toPandas()
    f = int(train.fraudCase.sum())
    l = len(train) - f
    assert len(out) == 2 * min(f, l)
    assert out.pos.is_unique
    assert int(out.fraudCase.sum()) == min(f, l)
    assert set(out.pos) <= set(train.pos)


def test_random_review_samples(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = splits.random_review_samples(spark, folder).toPandas()
    split = splits.chronological_split(spark, folder).toPandas()
    sizes = split.split.value_counts()
    for period, name in ((1, "test1"), (2, "test2")):
        part = out[out.period == period]
        assert sorted(part.trial.unique()) == list(range(30))
        per_trial = part.groupby("trial").pos.agg(["count", "nunique"])
        assert (per_trial["count"] == min(400, sizes[name])).all()
        assert (per_trial["nunique"] == per_trial["count"]).all()
        assert set(part.pos) <= set(split[split.split == name].pos)


def test_fold_sizes_hand_case():
    from txnrisk.operators.sampling import fold_sizes
    # 7 negatives first, then 8 positives.
    assert fold_sizes(7, 0) == [2, 2, 1, 1, 1]
    assert fold_sizes(8, 7) == [1, 1, 2, 2, 2]
