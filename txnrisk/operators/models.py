"""Class-balanced MLlib classifiers.

``BalancedClassifier`` is an Estimator that undersamples the majority class of
the rows it is fitted on and then fits its classifier; the fitted model is the
classifier with its encoding, so scoring never drops a row. Presets reproduce the
five classifiers the comparison uses, as MLlib models (trees and forests are grown by ``trees``, boosted ones by ``boosting``):

* logistic regression, L2 with inverse strength C = 1 (``regParam = 1/n``,
  unstandardised),
* a Gini decision tree of depth 6,
* a random forest of 200 bootstrapped trees of depth 8 (sqrt features),
* gradient-boosted trees of depth 8, rate 0.1, up to 400 rounds, stopped after
  10 rounds without improvement on a 10% stratified holdout,
* gradient-boosted trees of depth 8, rate 0.3, 200 rounds, with penalised leaves.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.boosting import fit_boosted
from txnrisk.operators.features import NUMERIC, Encoder
from txnrisk.operators.sampling import stratified_holdout, undersample
from txnrisk.operators.tree_scores import TreeScores
from txnrisk.operators.trees import as_model, fit_trees, listed_nodes

MAX_BINS = 128
TREE_MODELS = DecisionTreeClassificationModel, RandomForestClassificationModel, GBTClassificationModel


@dataclass
class ClassifierSpec:
    """A named classifier configuration."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)
    early_stopping: bool = False
    patience: int = 10
    validation_fraction: float = 0.1
    tol: float = 1e-7
    penalty: float = 0.0


def logistic_regression() -> ClassifierSpec:
    return ClassifierSpec("logistic_regression", "logistic",
                          {"maxIter": 4000, "elasticNetParam": 0.0, "standardization": False,
                           "fitIntercept": True, "tol": 1e-6})


def decision_tree(depth: int = 6) -> ClassifierSpec:
    return ClassifierSpec("decision_tree", "tree", {"maxDepth": depth, "impurity": "gini",
                                                    "maxBins": MAX_BINS, "seed": 0})


def random_forest(trees: int = 200, depth: int = 8) -> ClassifierSpec:
    return ClassifierSpec("random_forest", "forest",
                          {"numTrees": trees, "maxDepth": depth, "impurity": "gini",
                           "featureSubsetStrategy": "sqrt", "bootstrap": True, "subsamplingRate": 1.0,
                           "maxBins": MAX_BINS, "seed": 0})


def boosting_early_stop(max_rounds: int = 400) -> ClassifierSpec:
    return ClassifierSpec("hist_boosting", "gbt",
                          {"maxDepth": 8, "stepSize": 0.1, "maxIter": max_rounds, "maxBins": 255,
                           "minInstancesPerNode": 20, "seed": 0},
                          early_stopping=True)


def boosting_fixed_rounds(rounds: int = 200) -> ClassifierSpec:
    return ClassifierSpec("fixed_boosting", "gbt",
                          {"maxDepth": 8, "stepSize": 0.3, "maxIter": rounds, "maxBins": 256,
                           "lossType": "logistic", "seed": 0}, penalty=1.0)


def _learner(spec: ClassifierSpec, rows: int, params: dict | None = None):
    p = dict(spec.params, **(params or {}))
    common = {"featuresCol": "features", "labelCol": "label"}
    if spec.kind == "logistic":
        return LogisticRegression(regParam=1.0 / max(rows, 1), **common, **p)
    if spec.kind == "tree":
        return DecisionTreeClassifier(**common, **p)
    if spec.kind == "forest":
        return RandomForestClassifier(**common, **p)
    if spec.kind == "gbt":
        return GBTClassifier(**common, **p)
    raise ValueError(spec.kind)


def _stop_round(losses: list[float], patience: int, tol: float) -> int | None:
    """Rounds to keep: the first round i such that none of the ``patience`` rounds
    up to i improved by more than ``tol`` on the loss at round i - patience;
    None when it never stops.

    ``losses[0]`` is the loss before any tree.
    """
    for i in range(patience, len(losses)):
        reference = losses[i - patience] - tol
        if not any(l < reference for l in losses[i - patience + 1:i + 1]):
            return i
    return None


ROWS_PER_FIT_PARTITION = 200_000


def sample_partitions(df: DataFrame, rows: int) -> int:
    """Partitions for a fit sample of ``rows`` rows: about 200k rows each, at most the cluster's cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, -(-rows // ROWS_PER_FIT_PARTITION)))


class FittedClassifier:
    """A fitted classifier and the encoding of its inputs, kept and saved together."""

    def __init__(self, encoder: Encoder, make: Callable[[], Model], trees: TreeScores | None = None,
                 cut: Callable[[int, int], FittedClassifier] | None = None):
        """``make`` gives the MLlib model. Where ``trees`` has its trees, it is needed only to be saved or looked into."""
        self.encoder = encoder
        self.trees = trees
        self._make = make
        self._cut = cut
        self._model: Model | None = None

    @property
    def model(self) -> Model:
        if self._model is None:
            self._model = self._make()
        return self._model

    def cut(self, trees: int, depth: int) -> FittedClassifier:
        """The forest that the same rows give with fewer trees or less depth (8 at most). Only just fitted forests can be cut."""
        return self._cut(trees, depth)

    def transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(self.encoder.transform(rows))

    def save(self, path: str) -> None:
        self.encoder.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        PipelineModel([*self.encoder.assembler.stages, self.model]).write().overwrite().save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedClassifier:
        """The classifier saved at ``path``; it needs nothing else to score rows."""
        *stages, model = PipelineModel.load(f"{path}/model").stages
        encoder, trees = Encoder(spark.read.parquet(f"{path}/vocabulary"), PipelineModel(stages)), None
        if isinstance(model, TREE_MODELS):
            trees = TreeScores.of_saved(spark, f"{path}/model/stages/{len(stages)}_{model.uid}", encoder.places()[0], NUMERIC,
                                        isinstance(model, GBTClassificationModel))
        return cls(encoder, lambda: model, trees)


class BalancedClassifier(Estimator):
    """Undersample the majority class, then fit encoding and classifier; only while fitting."""

    def __init__(self, spec: ClassifierSpec, seed: int = 0, key: str = "pos", label: str = "label"):
        super().__init__()
        self.spec = spec
        self.seed = seed
        self.key = key
        self.label = label
        self.rounds: int | None = None

    def _fit(self, dataset: DataFrame) -> FittedClassifier:
        drawn = undersample(dataset, self.label, self.key, self.seed).cache()
        n = drawn.count()
        if n == 0:
            raise ValueError("no rows of one class to balance against")
        encoder = Encoder.fit(drawn)
        if self.spec.kind != "logistic":
            fitted = self._fit_trees(drawn, n, encoder)
            drawn.unpersist()
            return fitted
        # The balanced sample is small: a few partitions spare the learner a task per
        # input partition in every iteration.
        sample = (encoder.transform(drawn).select(self.key, self.label, "features")
                  .repartition(sample_partitions(dataset, n), self.key).sortWithinPartitions(self.key).cache())
        sample.count()
        drawn.unpersist()
        try:
            model = _learner(self.spec, n).fit(sample)
        finally:
            sample.unpersist()
        return FittedClassifier(encoder, lambda: model)

    def _fit_trees(self, drawn: DataFrame, n: int, encoder: Encoder) -> FittedClassifier:
        codes, numbers, features = _columns(encoder)
        learner, boosted = _learner(self.spec, n), self.spec.kind == "gbt"

        def fitted(nodes: list[list[tuple]], learner: Estimator, cut=None) -> FittedClassifier:
            return FittedClassifier(encoder, lambda: as_model(encoder.vocabulary.sparkSession, nodes, learner, features),
                                    TreeScores.of_nodes(nodes, encoder.places()[0], NUMERIC, boosted), cut)

        if not boosted:
            grown, bounds = fit_trees(learner, encoder.places_of(drawn), n, self.key, codes, numbers, features)
            return fitted(listed_nodes(grown, bounds), learner, lambda trees, depth: fitted(
                listed_nodes(grown.cut(trees, depth), bounds), learner.copy({learner.numTrees: trees, learner.maxDepth: depth})))
        held = F.lit(0.0)
        if self.spec.early_stopping:
            drawn = stratified_holdout(drawn, self.label, self.key, self.spec.validation_fraction, self.seed)
            held = (F.col("split") == "holdout").cast("double")
        nodes = fit_boosted(learner, encoder.places_of(drawn.withColumn("held", held)), n, self.key, codes, numbers, self.spec.penalty,
                            partial(_stop_round, patience=self.spec.patience, tol=self.spec.tol))
        self.rounds = len(nodes)
        return fitted(nodes, learner)


def _columns(encoder: Encoder) -> tuple[dict[str, int], dict[str, int], int]:
    """The first feature of each code column and of each number column, and the number of features."""
    first, features = encoder.places()
    codes, numbers = ({c: k for c, k in first.items() if (c in NUMERIC) == number} for number in (False, True))
    return codes, numbers, features


def score(model: FittedClassifier, df: DataFrame, score_col: str = "score", pred_col: str = "prediction") -> DataFrame:
    """Add the fraud-class probability and the more probable class."""
    if model.trees:
        return model.encoder.with_value(df, score_col, model.trees.probability, model.trees.asked()).withColumn(pred_col, F.col(score_col) > 0.5)
    out = model.transform(df)
    return (out.withColumn(score_col, vector_to_array(F.col("probability"))[1])
            .withColumn(pred_col, F.col("prediction") == F.lit(1.0))
            .drop("rawPrediction", "probability", "features"))


def save_model(model: FittedClassifier, path: str, info: dict | None = None) -> str:
    """Write a fitted model and its encoding below ``path``, with a JSON note of how it was fitted."""
    model.save(path)
    if info is not None:
        spark = SparkSession.getActiveSession()
        (spark.createDataFrame([(json.dumps(info, sort_keys=True),)], "info string")
         .coalesce(1).write.mode("overwrite").json(f"{path}/info"))
    return path
