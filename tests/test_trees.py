"""Trees on one-hot columns: exact splits, and rows that stay narrow however many values a column has."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from txnrisk.operators import boosting, features, models
from txnrisk.operators.tree_scores import TreeScores
from txnrisk.operators.trees import BAG, NODE_NAMES, Trees, _counts, _mixed, listed_nodes


@pytest.fixture(scope="module")
def sample(spark):
    r = np.random.default_rng(4)
    rows = [(k, float(r.random() < (0.9 if k % 7 == 3 else 0.3)), f"A{k % 7}", str(k % 3), "826", f"Z{k % 11}", "5", float(r.integers(0, 900)), float(k % 5))
            for k in range(600)]
    return spark.createDataFrame(rows, "pos long, label double, accountNumber string, mcc string, merchantCountry string, merchantZip string, "
                                       "posEntryMode string, transactionAmount double, availableCash double").cache()


def test_a_tree_leaves_as_little_impurity_as_mllib(sample):
    balanced = models.undersample(sample, "label", "pos", 0)
    fitted = models.BalancedClassifier(models.decision_tree(3)).fit(sample)
    plain = DecisionTreeClassifier(maxDepth=3, maxBins=128, seed=0).fit(fitted.encoder.transform(balanced))
    own = fitted.model
    assert own.numFeatures == plain.numFeatures and own.depth == plain.depth
    assert own.featureImportances.toArray() == pytest.approx(plain.featureImportances.toArray(), abs=1e-9)
    scores = [{r.pos: r.probability[1] for r in m.transform(fitted.encoder.transform(balanced)).select("pos", "probability").collect()} for m in (own, plain)]
    assert scores[0] == pytest.approx(scores[1])


def test_the_same_rows_give_the_same_forest(sample):
    forest = lambda rows: models.BalancedClassifier(models.random_forest(10, 4)).fit(rows).model.toDebugString.split("\n", 1)[1]
    assert forest(sample.repartition(7)) == forest(sample.orderBy(F.desc("pos")).coalesce(1))


def test_a_column_may_have_very_many_values(spark):
    """A number for every feature of every row would be 60,000 times 60,000 of them."""
    rows = spark.range(60_000).select(
        F.col("id").alias("pos"), (F.col("id") % 2).cast("double").alias("label"), F.format_string("A%d", "id").alias("accountNumber"),
        *[F.lit("1").alias(c) for c in features.CATEGORICAL[1:]], (F.col("id") % 2 * 10).cast("double").alias("transactionAmount"), F.lit(0.0).alias("availableCash"))
    fitted = models.BalancedClassifier(models.decision_tree()).fit(rows)
    assert fitted.model.numFeatures == 60_006 and fitted.model.depth == 1
    assert models.score(fitted, rows).where(F.col("prediction") != (F.col("label") == 1)).count() == 0


@pytest.mark.parametrize("spec", [models.decision_tree(4), models.random_forest(12, 5)])
def test_narrow_rows_get_the_scores_of_mllib(sample, spec):
    fitted = models.BalancedClassifier(spec).fit(sample.where("accountNumber <> 'A6'"))
    rows = sample.withColumn("mcc", F.when(F.col("pos") % 9 > 0, F.col("mcc")))
    plain = {r.pos: r.probability[1] for r in fitted.transform(rows).select("pos", "probability").collect()}
    assert {r.pos: r.score for r in models.score(fitted, rows).select("pos", "score").collect()} == pytest.approx(plain, abs=1e-12)
    assert len(set(plain.values())) > 5


def test_a_smaller_forest_is_cut_out_of_a_larger_one(sample):
    small, large = (models.BalancedClassifier(models.random_forest(*size)).fit(sample) for size in ((5, 3), (12, 6)))
    cut = large.cut(5, 3)
    assert cut.model.toDebugString.split("\n", 1)[1] == small.model.toDebugString.split("\n", 1)[1]
    scores = [{r.pos: r.score for r in models.score(m, sample).select("pos", "score").collect()} for m in (small, cut)]
    assert scores[0] == scores[1]


@pytest.mark.parametrize("spec", [models.boosting_early_stop(12), models.boosting_fixed_rounds(6)])
def test_boosted_trees_come_from_narrow_rows(spark, sample, spec, tmp_path, monkeypatch):
    fit = lambda rows: models.BalancedClassifier(spec).fit(rows)
    fitted = fit(sample.repartition(7))
    scores = lambda m: {r.pos: r.score for r in models.score(m, sample).select("pos", "score").collect()}
    own = scores(fitted)
    assert {r.pos: r.probability[1] for r in fitted.transform(sample).select("pos", "probability").collect()} == pytest.approx(own, abs=1e-12)
    fitted.save(str(tmp_path / "saved"))
    assert scores(models.FittedClassifier.load(spark, str(tmp_path / "saved"))) == pytest.approx(own, abs=1e-12)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)  # several blocks add up to the same sums
    assert scores(fit(sample.coalesce(1))) == own
    likely = lambda rows: np.mean([own[k] for k in rows])
    assert likely(range(3, 600, 7)) > likely(range(4, 600, 7)) + 0.2


def test_rows_that_fill_one_block_are_boosted_in_one_task(spark, sample):
    """A job for each level of each tree would be 160 jobs here."""
    spark.sparkContext.setJobGroup("boosting", "boosting")
    est = models.BalancedClassifier(models.boosting_fixed_rounds(20))
    est.fit(sample)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting"))
    spark.sparkContext.setJobGroup("other", "other")
    assert est.rounds == 20 and 0 < jobs < 80


def test_scored_rows_are_not_shuffled(spark, sample):
    fitted = models.BalancedClassifier(models.random_forest(5, 3)).fit(sample)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the vocabulary were large
    try:
        plan = models.score(fitted, sample)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(accountNumber" not in plan


def test_a_tree_with_more_leaves_than_a_word_has_bits():
    nodes = []

    def add(low, high):
        """A leaf for each whole number from ``low`` to before ``high``."""
        at, middle = len(nodes), (low + high) // 2
        nodes.append(None)
        if high - low == 1:
            nodes[at] = at, 0.0, 0.0, [float(200 - low), float(low)], 200, -1.0, -1, -1, (-1, [], -1)
        else:
            left, right = add(low, middle), add(middle, high)
            nodes[at] = at, 0.0, 0.0, [1.0, 1.0], 200, 0.0, left, right, (0, [middle - 0.5], -1)
        return at

    add(0, 200)
    votes = TreeScores.of_nodes([nodes], {"transactionAmount": 0}, ["transactionAmount"]).sums(np.array([*range(200), np.nan])[:, None])
    assert votes[1].tolist() == [*range(200), 199]


def test_counts_equal_a_count_row_by_row():
    rng, trees, codes, number, chance = np.random.default_rng(3), 40, 2, 500, 0.2
    cells = np.stack([rng.integers(0, 300, 400), rng.integers(-1, 4, 400) + 300, rng.integers(0, 6, 400)], axis=1)  # many codes, few, and a number
    cells[cells[:, 1] == 299, 1] = -1
    keys, fraud = np.arange(400), rng.random(400) < 0.5
    grown = Trees(trees, 2)
    grown.column[:, 1], grown.value[:, 1], grown.classes[:, :4] = 2, 3, 7
    grown.classes[0, 3] = 0, 7  # frauds only, so nothing is left to count there
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, fraud.astype(float), *cells.T)], ["key", "label", "a", "b", "c"])
    expected = Counter()
    for tree in range(trees):
        for key, (row, own) in enumerate(zip(cells, fraud)):
            times = int(np.searchsorted(BAG, _mixed(5, key, tree) / 2.0 ** 64, side="right"))
            at = 3 if row[2] > 3 else 2
            for feature, place in ((row[0], 0), (row[1], 0), (number, row[2])):
                drawn = _mixed(6, NODE_NAMES * tree + at, feature) < np.uint64(chance * 2.0 ** 64)
                if times and feature >= 0 and drawn and (tree, at) != (0, 3):
                    expected[tree * grown.size + at, feature, place, own] += times
    found = Counter()
    for part in _counts(grown, 1, codes, [number], chance, True, 5)(iter([batch])):
        for r in part.to_pylist():
            for own, n in ((False, r["legitimate"]), (True, r["fraud"])):
                found[r["node"], r["feature"], r["bin"], own] += n
    assert +found == expected and len(expected) > 1000


def test_scores_equal_a_walk_down_trees_of_all_sizes():
    rng, starts, numbers = np.random.default_rng(4), {"mcc": 0, "transactionAmount": 50}, {50: np.arange(90) + 0.5}
    grown = Trees(12, 8)
    grown.classes[:, 1] = 50, 50
    for tree in range(12):
        for at in range(1, 2 << tree % 8):  # up to 256 leaves
            column = int(rng.integers(0, 2))
            grown.column[tree, at], grown.value[tree, at] = column, rng.integers(0, 50 + 40 * column)
            grown.feature[tree, at] = 50 if column else grown.value[tree, at]
            grown.classes[tree, 2 * at:2 * at + 2] = rng.integers(1, 100, (2, 2))
    rows = np.stack([rng.integers(0, 50, 300), rng.integers(0, 91, 300)], axis=1)
    nodes = listed_nodes(grown, numbers)
    expected = np.zeros((2, 300))
    for own in nodes:
        for k, (code, amount) in enumerate(rows):
            at = 0
            while own[at][6] >= 0:
                feature, (threshold,), _ = own[at][8]
                at = own[at][7 if (amount if feature == 50 else code == feature) > threshold else 6]
            expected[:, k] += np.array(own[at][3]) / sum(own[at][3])
    scores = TreeScores.of_nodes(nodes, starts, ["transactionAmount"])
    assert set(scores.words.tolist()) >= {1, 2}
    assert np.allclose(scores.sums(rows.astype(float)), expected)
