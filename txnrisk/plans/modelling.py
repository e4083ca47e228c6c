"""Model jobs: fit class-balanced classifiers on the time-ordered train slice,
score payments, evaluate the review budget and compare models.

Every job prepares the same rows: labelled payments in time order with their
slice and feature values. Each fit encodes the values of its own balanced sample.
The prepared rows are written to the shared folder, so that repeated fits don't compute them
again and the job survives the loss of an executor. A reader of one slice skips the others' files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import safe_ratio
from txnrisk.operators import features, models, ordering, roc, sampling, selection
from txnrisk.operators.labelling import label_from_report
from txnrisk.operators.review import confusion
from txnrisk.plans.inputs import Inputs
from txnrisk.session import saved, table_dir
from txnrisk.sources.sinks import write_table
from txnrisk.sources.tables import with_row_key

K = 400


@dataclass
class Prepared:
    rows: DataFrame

    def slice(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == F.lit(name))

    def to_score(self, *names: str) -> DataFrame:
        """The rows of these slices, dealt out evenly: rows lie in time order, so a slice fills only a few partitions."""
        tasks = 3 * self.rows.sparkSession.sparkContext.defaultParallelism
        return self.rows.where(F.col("split").isin(*names)).repartition(tasks, "pos")


def prepare(spark: SparkSession, source_dir: str) -> Prepared:
    """Labelled rows with pos, slice, label and feature values, written once."""
    split = ordering.chronological_split(Inputs(spark, source_dir).labelled_rows)
    rows = features.model_frame(split).select(
        "pos", "eventId", "transactionTime", "fraudCase", "label", *features.CATEGORICAL, *features.NUMERIC, "split")
    return Prepared(saved(rows, "prepared"))


def fit_balanced(spec: models.ClassifierSpec, rows: DataFrame, seed: int = 0) -> tuple[models.FittedClassifier, int | None]:
    est = models.BalancedClassifier(spec, seed=seed)
    return est.fit(rows), est.rounds


def _model_job(spec_fn, name: str):
    def job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
        prep = prepare(spark, source_dir)
        spec = spec_fn()
        model, rounds = fit_balanced(spec, prep.slice("train"))
        info = {"model": spec.name, "params": spec.params, "rounds": rounds,
                "fit_rows": "train slice, undersampled while fitting"}
        models.save_model(model, table_dir(spark, f"{name}_fitted", output_dir, source_dir), info)
        scored = models.score(model, prep.to_score("validation"))
        return scored.select("pos", "eventId", "fraudCase", "score", "prediction")
    job.__name__ = name
    job.__doc__ = f"Fit the class-balanced {spec_fn().name.replace('_', ' ')} on the train slice; score validation."
    return job


logistic_regression_model = _model_job(models.logistic_regression, "logistic_regression_model")
decision_tree_model = _model_job(models.decision_tree, "decision_tree_model")
random_forest_model = _model_job(models.random_forest, "random_forest_model")
boosting_early_stop_model = _model_job(models.boosting_early_stop, "boosting_early_stop_model")
boosting_fixed_rounds_model = _model_job(models.boosting_fixed_rounds, "boosting_fixed_rounds_model")


def _forest_scores(spark: SparkSession, source_dir: str) -> tuple[Prepared, models.FittedClassifier, DataFrame]:
    prep = prepare(spark, source_dir)
    model, _ = fit_balanced(models.random_forest(), prep.slice("train"))
    return prep, model, models.score(model, prep.rows)


def fraud_scores(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forest score of every labelled payment, written as the scored table."""
    _, _, scored = _forest_scores(spark, source_dir)
    out = scored.select("pos", "eventId", "fraudCase", "score")
    path = write_table(out, table_dir(spark, "fraud_scores", output_dir, source_dir))
    return spark.read.parquet(path)


def fraud_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted class of every labelled payment: fraud when its probability exceeds one half."""
    _, _, scored = _forest_scores(spark, source_dir)
    return scored.select("pos", "eventId", "fraudCase", (F.col("score") > F.lit(0.5)).alias("prediction"))


def validation_roc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC curve and area of the forest on the validation slice."""
    prep = prepare(spark, source_dir)
    model, _ = fit_balanced(models.random_forest(), prep.slice("train"))
    scored = models.score(model, prep.to_score("validation")).select(
        "score", F.col("fraudCase").alias("fraud")).cache()
    auc = roc.roc_auc(scored).first()["auc"]
    return roc.roc_points(scored).withColumn("auc", F.lit(auc).cast("double"))


def forest_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity importance of every vocabulary feature in the forest fitted on train."""
    prep = prepare(spark, source_dir)
    model, _ = fit_balanced(models.random_forest(), prep.slice("train"))
    used = model.model.featureImportances  # bounded by the number of splits in the forest
    weights = spark.createDataFrame([(int(i), float(v)) for i, v in zip(used.indices, used.values)], "index long, importance double")
    found = model.encoder.names().join(weights, "index").select("feature", "importance")
    every = features.feature_names(prep.rows).select("feature")
    ranked = ordering.numbered(every.join(found, "feature", "left").select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance")),
                               [F.desc("importance"), F.asc("feature")], pos_col="rank")
    return ranked.select("feature", "importance", (F.col("rank") + 1).cast("int").alias("rank"))


SCORE_FROM = "2017-12-01T00:00:00Z"


def score_new_payments(spark: SparkSession, source_dir: str, output_dir: str | None = None, since: str = SCORE_FROM) -> DataFrame:
    """Fit the forest on the payments before ``since``, save it, and score those from then on with the saved copy.

    Only reports that had arrived by then make a fraud. The scored payments are written as a table.
    """
    inp, start = Inputs(spark, source_dir), F.lit(since).cast("timestamp")
    known = inp.reports.where(F.col("reportedTime") < start).groupBy("eventId").agg(F.min("reportedTime").alias("reportedTime"))
    history = label_from_report(with_row_key(inp.payments).where(F.col("transactionTime") < start).join(known, "eventId", "left"))
    rows = features.model_frame(ordering.time_position(history)).select("pos", "label", *features.CATEGORICAL, *features.NUMERIC)
    model, _ = fit_balanced(models.random_forest(), saved(rows, "prepared"))
    path = table_dir(spark, "score_new_payments", output_dir, source_dir)
    models.save_model(model, f"{path}/forest", {"model": "random_forest", "fitted_before": since})
    new = inp.payments.where(F.col("transactionTime") >= start)
    return score_payments(models.FittedClassifier.load(spark, f"{path}/forest"), new, f"{path}/scores")


def score_payments(model: models.FittedClassifier, payments: DataFrame, path: str) -> DataFrame:
    """Write ``eventId``, ``transactionTime``, ``score`` and ``prediction`` of raw ``payments`` to ``path``."""
    scored = models.score(model, features.input_values(payments)).select("eventId", "transactionTime", "score", "prediction")
    return payments.sparkSession.read.schema(scored.schema).parquet(write_table(scored, path))


def _queue_report(scored: DataFrame, by: str, k: int) -> DataFrame:
    """Per group: rows, frauds, caught in the k-row queue (ties to the later pos),
    rows flagged at the k-th score, and the confusion counts of those flags."""
    w = Window.partitionBy(by).orderBy(F.col("score").desc(), F.col("pos").desc())
    ranked = scored.withColumn("_rank", F.row_number().over(w))
    queue = ranked.where(F.col("_rank") <= F.lit(k))
    thr = queue.groupBy(by).agg(F.min("score").alias("_thr"),
                                F.count_if(F.col("fraudCase")).alias("caught"))
    flags = scored.join(F.broadcast(thr), by).withColumn("prediction", F.col("score") >= F.col("_thr"))
    conf = confusion(flags, [by], "fraudCase", "prediction")
    return conf.join(thr.select(by, "caught"), by).withColumns({
        "rows": F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"),
        "frauds": F.col("tp") + F.col("fn"),
        "flagged": F.col("tp") + F.col("fp"),
    })


def _pct_metrics(tp, fp, fn, tn):
    r1 = safe_ratio(tp, tp + fn)
    r0 = safe_ratio(tn, tn + fp)
    present = (tp + fn > 0).cast("int") + (tn + fp > 0).cast("int")
    ba = safe_ratio(F.coalesce(r1, F.lit(0.0)) + F.coalesce(r0, F.lit(0.0)), present)
    return {"precision": F.lit(100.0) * safe_ratio(tp, tp + fp),
            "recall": F.lit(100.0) * r1,
            "balanced_accuracy": F.lit(100.0) * ba}


def review_budget_study(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        k: int = K, trials: int = 30, seed: int = 0) -> DataFrame:
    """Forest queue of k per test period against random reviews of k.

    Writes the per-period report and the two-period averages.
    """
    prep = prepare(spark, source_dir)
    model, _ = fit_balanced(models.random_forest(), prep.slice("train"))
    scored = models.score(model, prep.to_score("test1", "test2")).select(
        F.when(F.col("split") == "test1", 1).otherwise(2).alias("period"), "pos", "score", "fraudCase").cache()
    rep = _queue_report(scored, "period", k)
    samples = sampling.random_samples(scored.select("period", "pos", "fraudCase"), "period", "pos", k, trials, seed)
    drawn = samples.groupBy("period", "trial").agg(F.count_if(F.col("fraudCase")).alias("drawn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    m = _pct_metrics(tp, fp, fn, tn)
    per = rep.select("period", "frauds", "caught", "flagged",
                     (F.lit(100.0) * safe_ratio(F.col("caught"), F.col("frauds"))).alias("detection_rate"),
                     m["precision"].alias("precision"), m["recall"].alias("recall"),
                     m["balanced_accuracy"].alias("balanced_accuracy"))
    rnd = (drawn.join(per.select("period", "frauds"), "period").groupBy("period")
           .agg(F.avg(F.lit(100.0) * safe_ratio(F.col("drawn"), F.col("frauds"))).alias("random_rate")))
    report = (per.join(rnd, "period", "left")
              .withColumn("lift", F.try_divide(F.col("detection_rate"), F.col("random_rate")))
              .select(F.col("period").cast("int"), F.col("frauds").cast("bigint"), F.col("caught").cast("bigint"),
                      F.col("flagged").cast("bigint"), "detection_rate", "precision", "recall",
                      "balanced_accuracy", "random_rate", "lift"))
    base = table_dir(spark, "review_budget_study", output_dir, source_dir)
    path = write_table(report.coalesce(1), f"{base}/per_period")
    written = spark.read.parquet(path)
    averages = written.agg(F.avg("detection_rate").alias("mean_detection"),
                           F.avg("random_rate").alias("mean_random"))
    averages = averages.withColumn("lift", F.try_divide(F.col("mean_detection"), F.col("mean_random")))
    write_table(averages.coalesce(1), f"{base}/averages")
    scored.unpersist()
    return written


def holdout_budget_check(spark: SparkSession, source_dir: str, k: int = K, test_size: float = 0.2,
                         seed: int = 0) -> DataFrame:
    """Refit the forest on a stratified 80% of all rows; review metrics at k on the 20%."""
    prep = prepare(spark, source_dir)
    split = sampling.stratified_holdout(prep.rows.drop("split"), "fraudCase", "pos", test_size, seed).cache()
    model, _ = fit_balanced(models.random_forest(), split.where(F.col("split") == "train"))
    held = models.score(model, split.where(F.col("split") == "holdout")).select(
        F.lit(1).alias("g"), "pos", "score", "fraudCase").cache()  # read for the queue and for the flags
    rep = _queue_report(held, "g", k)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    m = _pct_metrics(tp, fp, fn, tn)
    out = rep.select(F.col("rows").cast("bigint").alias("holdout_rows"),
                     F.col("frauds").cast("bigint").alias("holdout_frauds"),
                     (F.lit(100.0) * safe_ratio(F.col("caught"), F.col("frauds"))).alias("detection_rate"),
                     m["precision"].alias("precision"), m["recall"].alias("recall"),
                     m["balanced_accuracy"].alias("balanced_accuracy"))
    result = out.collect()
    held.unpersist()
    split.unpersist()
    return spark.createDataFrame(result, out.schema)


def _train_with_folds(prep: Prepared, folds: int = 5) -> DataFrame:
    train = prep.slice("train").drop("split")
    return sampling.stratified_folds(train, "fraudCase", "pos", folds).cache()


def cross_validate_forest(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          folds: int = 5) -> DataFrame:
    """Five-fold cross-validation of the forest; keeps every fold model."""
    prep = prepare(spark, source_dir)
    train = _train_with_folds(prep, folds)
    results = selection.fit_folds(models.random_forest(), train, folds)
    base = table_dir(spark, "cross_validate_forest", output_dir, source_dir)
    for r in results:
        models.save_model(r.model, f"{base}/fold={r.fold}", {"fold": r.fold})
    held = selection.metrics_of(selection.fold_predictions(results, train, True), ["model_fold"])
    own = []
    for r in results:
        fit_rows = train.where(F.col("fold") != F.lit(r.fold))
        p = models.score(r.model, fit_rows).select(F.lit(r.fold).alias("model_fold"), "fraudCase", "prediction")
        own.append(p)
    fitted = own[0]
    for p in own[1:]:
        fitted = fitted.unionByName(p)
    fit_metrics = selection.metrics_of(fitted, ["model_fold"])
    sizes = train.groupBy("fold").agg(F.count("*").alias("test_rows"),
                                      F.count_if(F.col("fraudCase")).alias("test_frauds"))
    total = train.count()
    out = (sizes.join(held.select(F.col("model_fold").alias("fold"),
                                  F.col("balanced_accuracy").alias("test_balanced_accuracy")), "fold")
           .join(fit_metrics.select(F.col("model_fold").alias("fold"),
                                    F.col("balanced_accuracy").alias("train_balanced_accuracy")), "fold"))
    result = out.select(F.col("fold").cast("int"), (F.lit(total) - F.col("test_rows")).cast("bigint").alias("fit_rows"),
                        F.col("test_rows").cast("bigint"), F.col("test_frauds").cast("bigint"),
                        "train_balanced_accuracy", "test_balanced_accuracy")
    rows = result.collect()
    train.unpersist()
    return spark.createDataFrame(rows, result.schema)


def _cv_long(spec: models.ClassifierSpec, prep: Prepared, train: DataFrame, metrics: list[str],
             folds: int = 5) -> DataFrame:
    _, per_fold = selection.cross_validate(spec, train, prep.to_score("validation"), folds)
    return selection.long_metrics(per_fold, metrics).withColumn("model", F.lit(spec.name))


def fold_models_on_validation(spark: SparkSession, source_dir: str, folds: int = 5) -> DataFrame:
    """Each fold's forest scored on the whole validation slice, per metric."""
    prep = prepare(spark, source_dir)
    train = _train_with_folds(prep, folds)
    results = selection.fit_folds(models.random_forest(), train, folds)
    validation = prep.to_score("validation").withColumn("fold", F.lit(-1))
    per = selection.metrics_of(selection.fold_predictions(results, validation, False), ["model_fold"])
    metrics = ["balanced_accuracy", "precision", "recall", "f1"]
    long = per.select(F.col("model_fold").alias("fold"),
                      (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("validation_rows"),
                      (F.col("tp") + F.col("fn")).alias("validation_frauds"),
                      F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                          for m in metrics])).alias("_m"))
    result = long.select(F.col("fold").cast("int"), "_m.metric", "_m.value",
                         F.col("validation_rows").cast("bigint"), F.col("validation_frauds").cast("bigint"))
    rows = result.collect()
    train.unpersist()
    return spark.createDataFrame(rows, result.schema)


def fold_metric_summary(spark: SparkSession, source_dir: str, folds: int = 5) -> DataFrame:
    """Mean, population deviation, min and max over folds of the forest's metrics."""
    prep = prepare(spark, source_dir)
    train = _train_with_folds(prep, folds)
    long = _cv_long(models.random_forest(), prep, train,
                    ["balanced_accuracy", "f1", "recall", "f1_weighted"], folds)
    rows = selection.metric_summary(long, ["dataset", "metric"]).collect()
    train.unpersist()
    return spark.createDataFrame(rows, "dataset string, metric string, n_folds int, mean double, std double, "
                                       "min double, max double")


def _leaderboard(spark: SparkSession, source_dir: str, output_dir: str | None, name: str,
                 specs: list[models.ClassifierSpec], metrics: list[str], folds: int = 5) -> DataFrame:
    prep = prepare(spark, source_dir)
    train = _train_with_folds(prep, folds)

    def board(spec):
        long = _cv_long(spec, prep, train, metrics, folds)
        return selection.metric_summary(long, ["model", "dataset", "metric"]).select(
            "model", "dataset", "metric", "mean", "std").collect()

    # The models' fold fits are independent small jobs; run the models side by side.
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        rows = [r for part in pool.map(board, specs) for r in part]
    train.unpersist()
    board = spark.createDataFrame(rows, "model string, dataset string, metric string, mean double, std double")
    path = write_table(board.coalesce(1), table_dir(spark, name, output_dir, source_dir))
    return spark.read.parquet(path)


def compare_classifiers(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Leaderboard of four balanced classifiers by balanced accuracy, cv and validation."""
    specs = [models.logistic_regression(), models.decision_tree(), models.random_forest(),
             models.boosting_early_stop()]
    return _leaderboard(spark, source_dir, output_dir, "compare_classifiers", specs, ["balanced_accuracy"])


def compare_ensembles(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Leaderboard of the forest and two boosters by balanced accuracy, F1 and recall."""
    specs = [models.random_forest(), models.boosting_early_stop(), models.boosting_fixed_rounds()]
    return _leaderboard(spark, source_dir, output_dir, "compare_ensembles", specs,
                        ["balanced_accuracy", "f1", "recall"])


def forest_hyperparameter_search(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                 depths: tuple[int, ...] = (4, 6, 8), trees: tuple[int, ...] = (100, 200),
                                 folds: int = 5) -> DataFrame:
    """Grid search of forest depth and size by cross-validated balanced accuracy; refit the best.

    A smaller forest is the first trees of a larger one down to its depth, so each fold grows the largest and cuts out the others.
    """
    prep = prepare(spark, source_dir)
    train = _train_with_folds(prep, folds)
    largest = selection.fit_folds(models.random_forest(trees=max(trees), depth=max(depths)), train, folds)

    def cv(candidate):
        d, t = candidate
        forests = [selection.FoldResult(r.fold, r.model.cut(t, d), None) for r in largest]
        per_fold = selection.metrics_of(selection.fold_predictions(forests, train, True), ["model_fold"])
        vals = [r["balanced_accuracy"] for r in per_fold.select("balanced_accuracy").collect()]
        mean = sum(vals) / len(vals)
        std = (sum((v - mean) ** 2 for v in vals) / len(vals)) ** 0.5
        return d, t, mean, std

    grid = [(d, t) for d in depths for t in trees]
    with ThreadPoolExecutor(max_workers=3) as pool:
        scores = list(pool.map(cv, grid))
    best = sorted(scores, key=lambda s: (-s[2], s[0], s[1]))[0]
    spec = models.random_forest(trees=best[1], depth=best[0])
    model, _ = fit_balanced(spec, prep.slice("train"))
    models.save_model(model, table_dir(spark, "forest_search_best", output_dir, source_dir),
                      {"depth": best[0], "trees": best[1], "cv_mean": best[2]})
    val = selection.metrics_of(models.score(model, prep.to_score("validation")).withColumn("g", F.lit(1)), ["g"])
    val_ba = val.first()["balanced_accuracy"]
    train.unpersist()
    rows = [(d, t, m, s, (d, t) == best[:2], float(val_ba) if (d, t) == best[:2] else None)
            for d, t, m, s in scores]
    return spark.createDataFrame(rows, "depth int, trees int, cv_mean double, cv_std double, chosen boolean, "
                                       "validation_balanced_accuracy double")
