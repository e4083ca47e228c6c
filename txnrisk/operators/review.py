"""Review-budget metrics: the queue of the k highest scores per period, its
threshold, the flags at that threshold, confusion metrics, the random-review
control and the lift of the queue over it.

The queue is a ranked window with a literal limit, which Spark plans as a
group limit applied before the shuffle: each map task forwards at most k rows
per period, so a period never arrives whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import safe_pct, safe_ratio
from txnrisk.operators.sampling import random_samples



def _queue_order() -> list[Column]:
    return [F.col("score").desc(), F.col("transactionTime").desc(), F.col("eventId").desc()]


def ranked_queue(scored: DataFrame, k: int = 400, by: str = "period") -> DataFrame:
    """The min(k, n) first rows per period by score, then time, then id, all descending,
    with their 1-based ``rank``; the later payment wins a tie."""
    w = Window.partitionBy(by).orderBy(*_queue_order())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))


def period_totals(scored: DataFrame, by: str = "period", label: str = "fraud") -> DataFrame:
    """(by, rows, frauds) per period."""
    return scored.groupBy(by).agg(F.count("*").alias("rows"), F.count_if(F.col(label)).alias("frauds"))


def review_threshold(scored: DataFrame, k: int = 400, by: str = "period") -> DataFrame:
    """(by, rows, threshold): the lowest score in each period's queue."""
    thresholds = ranked_queue(scored, k, by).groupBy(by).agg(F.min("score").alias("threshold"))
    return period_totals(scored, by).join(thresholds, by).select(by, "rows", "threshold")


def detection_rate(scored: DataFrame, k: int = 400, by: str = "period", label: str = "fraud") -> DataFrame:
    """(by, frauds, caught, detection_rate): percent of a period's frauds in its queue."""
    caught = ranked_queue(scored, k, by).groupBy(by).agg(F.count_if(F.col(label)).alias("caught"))
    return (period_totals(scored, by, label).join(caught, by)
            .select(by, "frauds", "caught", safe_pct(F.col("caught"), F.col("frauds")).alias("detection_rate")))


def threshold_flags(scored: DataFrame, k: int = 400, by: str = "period",
                    pred: str = "prediction") -> DataFrame:
    """Every scored row with ``prediction`` true when its score reaches its period's threshold."""
    thresholds = ranked_queue(scored, k, by).groupBy(by).agg(F.min("score").alias("_threshold"))
    # One row per period: bounded by the months of the span.
    return (scored.join(F.broadcast(thresholds), by)
            .withColumn(pred, F.col("score") >= F.col("_threshold")).drop("_threshold"))


def confusion(pred_df: DataFrame, by: list[str], label: str = "fraud", pred: str = "prediction") -> DataFrame:
    """(by..., tp, fp, fn, tn) per group."""
    y, p = F.col(label), F.col(pred)
    return pred_df.groupBy(*by).agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"))


def balanced_accuracy(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Mean recall over the classes present; 0 when no class is present."""
    r1 = safe_ratio(tp, tp + fn)
    r0 = safe_ratio(tn, tn + fp)
    present = (tp + fn > 0).cast("int") + (tn + fp > 0).cast("int")
    return F.coalesce(safe_ratio(F.coalesce(r1, F.lit(0.0)) + F.coalesce(r0, F.lit(0.0)), present), F.lit(0.0))


def metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Balanced accuracy, precision, recall, fraud-class F1 and weighted F1; 0 on a zero denominator."""
    f1 = safe_ratio(2 * tp, 2 * tp + fp + fn, zero=0.0)
    f1_legit = safe_ratio(2 * tn, 2 * tn + fp + fn, zero=0.0)
    return {
        "balanced_accuracy": balanced_accuracy(tp, fp, fn, tn),
        "precision": safe_ratio(tp, tp + fp, zero=0.0),
        "recall": safe_ratio(tp, tp + fn, zero=0.0),
        "f1": f1,
        "f1_weighted": safe_ratio(f1 * (tp + fn) + f1_legit * (tn + fp), tp + fp + fn + tn, zero=0.0),
    }


def classification_metrics(conf: DataFrame) -> DataFrame:
    """Add the metric columns to a confusion table."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return conf.withColumns(metric_columns(tp, fp, fn, tn))


def threshold_metrics(scored: DataFrame, k: int = 400, by: str = "period") -> DataFrame:
    """Per period: confusion counts and metrics of the flags at the review threshold."""
    conf = confusion(threshold_flags(scored, k, by), [by])
    return classification_metrics(conf)


def random_baseline(scored: DataFrame, k: int = 400, trials: int = 30, seed: int = 0,
                    by: str = "period", key: str = "eventId", label: str = "fraud") -> DataFrame:
    """(by, rows, frauds, random_rate): mean detection rate of random reviews of min(k, n) rows."""
    rows = scored.select(by, key, label)
    samples = random_samples(rows, by, key, k, trials, seed)
    per_trial = samples.groupBy(by, "trial").agg(F.count_if(F.col(label)).alias("drawn"))
    totals = period_totals(scored, by, label)
    rate = safe_pct(F.col("drawn"), F.col("frauds"))
    per_period = (per_trial.join(F.broadcast(totals), by).groupBy(by)
                  .agg(F.avg(rate).alias("random_rate")))
    return totals.join(per_period, by, "left").select(by, "rows", "frauds", "random_rate")


def lift_over_random(scored: DataFrame, k: int = 400, trials: int = 30, seed: int = 0,
                     by: str = "period") -> DataFrame:
    """(by, detection_rate, random_rate, lift)."""
    det = detection_rate(scored, k, by)
    rnd = random_baseline(scored, k, trials, seed, by)
    return (det.join(rnd, by)
            .select(by, "detection_rate", "random_rate",
                    F.try_divide(F.col("detection_rate"), F.col("random_rate")).alias("lift")))


def period_average(lifts: DataFrame) -> DataFrame:
    """One row: periods with frauds, mean detection, mean random rate and their ratio."""
    with_fraud = lifts.where(F.col("detection_rate").isNotNull())
    agg = with_fraud.agg(F.count("*").alias("periods"),
                         F.avg("detection_rate").alias("mean_detection"),
                         F.avg("random_rate").alias("mean_random"))
    return agg.withColumn("lift", F.try_divide(F.col("mean_detection"), F.col("mean_random")))


def budget_curve(scored: DataFrame, budgets: list[int], by: str = "period", label: str = "fraud") -> DataFrame:
    """(by, k, queued, caught, frauds, detection_pct) for each budget k."""
    top = ranked_queue(scored, max(budgets), by)
    ks = F.explode(F.array(*[F.lit(int(b)) for b in budgets]))
    per_k = (top.select(by, "rank", label, ks.alias("k")).where(F.col("rank") <= F.col("k"))
             .groupBy(by, "k").agg(F.count("*").alias("queued"), F.count_if(F.col(label)).alias("caught")))
    totals = period_totals(scored, by, label)
    grid = totals.select(by, "rows", "frauds", ks.alias("k"))
    out = grid.join(per_k, [by, "k"], "left")
    return out.select(by, F.col("k").cast("int"),
                      F.least(F.col("k").cast("bigint"), F.col("rows")).alias("queued"),
                      F.coalesce(F.col("caught"), F.lit(0)).cast("bigint").alias("caught"),
                      "frauds", safe_pct(F.col("caught"), F.col("frauds")).alias("detection_pct"))


def review_share(labelled: DataFrame, k: int = 400, periods: int = 12) -> DataFrame:
    """The budget as a percent of one period's rows, m = N div periods."""
    n = labelled.agg(F.count("*").alias("rows"))
    m = F.floor(F.col("rows") / F.lit(periods)).cast("bigint")
    return n.select(F.col("rows").cast("bigint"), m.alias("period_rows"), F.lit(k).cast("int").alias("budget"),
                    safe_pct(F.lit(k), m).alias("share_pct"))


def monthly_report(scored: DataFrame, k: int = 400, trials: int = 30, seed: int = 0,
                   by: str = "period") -> DataFrame:
    """One row per period: threshold, detection, flag metrics, random control and lift.

    In a period without fraud precision and recall are 0, and detection, random control and lift null.
    """
    det = detection_rate(scored, k, by)
    thr = review_threshold(scored, k, by).select(by, "threshold")
    conf = confusion(threshold_flags(scored, k, by), [by])
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    m = metric_columns(tp, fp, fn, tn)
    flags = conf.select(by, m["precision"].alias("precision"), m["recall"].alias("recall"),
                        m["balanced_accuracy"].alias("balanced_accuracy"))
    rnd = random_baseline(scored, k, trials, seed, by)
    out = det.join(thr, by).join(flags, by).join(rnd.select(by, "rows", "random_rate"), by)
    return out.select(
        by, "rows", "frauds", "threshold", "caught",
        F.col("detection_rate").alias("detection_pct"),
        "precision", "recall", "balanced_accuracy",
        F.col("random_rate").alias("random_pct"),
        F.try_divide(F.col("detection_rate"), F.col("random_rate")).alias("lift"))


def account_queue(scored: DataFrame, k: int = 400, by: str = "period", account: str = "accountNumber") -> DataFrame:
    """The queue with at most one payment per account and period: each account's
    best-scored payment (ties to the later one), then the k best of those."""
    best = scored.groupBy(by, account).agg(
        F.max(F.struct("score", "transactionTime", "eventId", "fraud")).alias("_m"),
        F.count("*").alias("account_rows"))
    per_account = best.select(by, account, "_m.score", "_m.transactionTime", "_m.eventId", "_m.fraud",
                              "account_rows")
    return ranked_queue(per_account, k, by)
