"""Studies of the forest at work: monthly refits without hindsight, and the reasons behind its review queue."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.functions import utc_month
from txnrisk.operators import features, models, ordering, reasons
from txnrisk.operators.episodes import first_reports
from txnrisk.operators.labelling import label_from_report
from txnrisk.operators.review import ranked_queue
from txnrisk.plans.inputs import Inputs
from txnrisk.session import saved, table_dir
from txnrisk.sources.sinks import write_table
from txnrisk.sources.tables import with_row_key

K = 400
MONTHS_AT_ONCE = 3


def payments_by_month(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Model inputs of every payment with its month (``period``) and the month in which its fraud was first reported (``reported``)."""
    joined = label_from_report(with_row_key(payments).join(first_reports(reports), "eventId", "left"))
    return features.input_values(ordering.time_position(joined)).select(
        "pos", "eventId", "transactionTime", "fraudCase", utc_month("transactionTime").alias("period"),
        utc_month("reportedTime").alias("reported"), *features.CATEGORICAL, *features.NUMERIC)


def forest_before(rows: DataFrame, month: str) -> models.FittedClassifier:
    """The forest fitted on the payments before ``month``, where a fraud counts only if it was reported by then."""
    known = F.coalesce(F.col("reported") < month, F.lit(False))
    past = rows.where(F.col("period") < month).withColumn("label", known.cast("double"))
    return models.BalancedClassifier(models.random_forest()).fit(past)


def walk_forward_study(spark: SparkSession, source_dir: str, output_dir: str | None = None, k: int = K) -> DataFrame:
    """Refit the forest for every month but the first on what was known when it began, and review the month's top k.

    Writes one row per month. A month before which no fraud, or nothing else, was known has no queue.
    """
    inp = Inputs(spark, source_dir)
    rows = saved(payments_by_month(inp.payments, inp.reports), "by_month")
    # At most a row for each pair of months.
    counts = rows.groupBy("period", "reported").agg(F.count("*").alias("n"), F.count_if("fraudCase").alias("frauds")).collect()

    def review(month: str) -> tuple:
        train = sum(c.n for c in counts if c.period < month)
        known = sum(c.n for c in counts if c.period < month and c.reported and c.reported < month)
        n, frauds = (sum(c[column] for c in counts if c.period == month) for column in ("n", "frauds"))
        caught = None
        if 0 < known < train:
            scored = models.score(forest_before(rows, month), rows.where(F.col("period") == month))
            caught = ranked_queue(scored, k).where("fraudCase").count()
        detection = 100.0 * caught / frauds if caught is not None and frauds else None
        random = 100.0 * min(k, n) / n
        return month, train, known, n, frauds, caught, detection, random, None if detection is None else detection / random

    months = sorted({c.period for c in counts})[1:]
    with ThreadPoolExecutor(max_workers=MONTHS_AT_ONCE) as pool:
        found = list(pool.map(review, months))
    report = spark.createDataFrame(found, "period string, train_rows long, train_frauds long, rows long, frauds long, caught long, "
                                          "detection_pct double, random_pct double, lift double")
    return spark.read.schema(report.schema).parquet(write_table(report.coalesce(1), table_dir(spark, "walk_forward_study", output_dir, source_dir)))


def review_reasons(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """For each payment in the forest's queues of the two test periods, what each of its features adds to the score."""
    split = ordering.chronological_split(Inputs(spark, source_dir).labelled_rows)
    rows = saved(features.feature_values(split).select(
        "pos", "eventId", "fraudCase", *features.CATEGORICAL, *features.NUMERIC, "split"), "split")
    train = rows.where("split = 'train'")
    model = models.BalancedClassifier(models.random_forest()).fit(features.model_frame(train))
    tested = rows.where("split IN ('test1', 'test2')").withColumn("period", F.when(F.col("split") == "test1", 1).otherwise(2))
    scores = models.score(model, features.input_values(tested)).select("period", "pos", "score")
    best = Window.partitionBy("period").orderBy(F.desc("score"), F.desc("pos"))
    queue = scores.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).drop("_rank")
    queued = saved(queue.join(rows.drop("split", "fraudCase"), "pos"), "queue")
    return reasons.feature_effects(model, queued, reasons.typical_values(train)).select(
        "period", "pos", "eventId", "feature", "score", "is_typical", "effect", "reason")
