"""Review-budget jobs over the live model's scores, one month per period."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import intervals, loss, review, roc, scoring
from txnrisk.plans.inputs import Inputs
from txnrisk.session import saved, table_dir
from txnrisk.sources.sinks import write_table
from txnrisk.streaming.alerts import first_payment_details

K = 400


def scored(spark: SparkSession, source_dir: str, model: str = scoring.LIVE_MODEL) -> DataFrame:
    inp = Inputs(spark, source_dir)
    return scoring.scored_rows(inp.payments, inp.reports, inp.score_feed, model)


def _current_sql(model: str) -> str:
    return f"""
SELECT eventId, score FROM (
  SELECT eventId, score, row_number() OVER (PARTITION BY eventId ORDER BY scoredAt DESC, scoreId DESC) AS rn
  FROM score_feed WHERE modelName = '{model}' AND score IS NOT NULL) WHERE rn = 1
"""


def _scored_sql(model: str = scoring.LIVE_MODEL) -> str:
    return f"""
SELECT c.eventId, t.transactionTime, strftime(timezone('UTC', t.transactionTime), '%Y-%m') AS period,
       c.score, f.eventId IS NOT NULL AS fraud
FROM ({_current_sql(model)}) c
JOIN (SELECT eventId, min(transactionTime) AS transactionTime FROM payments GROUP BY 1) t ON t.eventId = c.eventId
LEFT JOIN (SELECT DISTINCT eventId FROM reports WHERE reportedTime IS NOT NULL) f ON f.eventId = c.eventId
"""


SCORED_SQL = _scored_sql()
SCORED_PAYMENTS_SQL = SCORED_SQL


def scored_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current live score per scored payment, with its label and month."""
    return scored(spark, source_dir)


LATEST_SCORES_SQL = """
SELECT eventId, modelName, scoreId, scoredAt, score, CAST(versions AS BIGINT) AS versions FROM (
  SELECT *, row_number() OVER (PARTITION BY eventId, modelName ORDER BY scoredAt DESC, scoreId DESC) AS rn,
         count(*) OVER (PARTITION BY eventId, modelName) AS versions
  FROM score_feed) WHERE rn = 1
"""


def latest_scores(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current score per payment and model, written as the current-score table."""
    latest = scoring.latest_scores(Inputs(spark, source_dir).score_feed)
    path = write_table(latest, table_dir(spark, "current_scores", output_dir, source_dir))
    return spark.read.parquet(path)


QUEUE_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY score DESC, transactionTime DESC, eventId DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY period) AS n
FROM ({SCORED_SQL})
"""

REVIEW_QUEUE_SQL = f"""
SELECT period, rank, eventId, score, fraud FROM ({QUEUE_SQL}) WHERE rank <= {K}
"""


def review_queue(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """Per month the k highest-scored payments, the later payment winning ties."""
    return review.ranked_queue(scored(spark, source_dir), k).select("period", "rank", "eventId", "score", "fraud")


REVIEW_THRESHOLD_SQL = f"""
SELECT period, CAST(max(n) AS BIGINT) AS rows, min(score) FILTER (WHERE rank <= {K}) AS threshold
FROM ({QUEUE_SQL}) GROUP BY period
"""


def review_threshold(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """Per month the score of the k-th highest-scored payment."""
    return review.review_threshold(scored(spark, source_dir), k)


DETECTION_RATE_SQL = f"""
SELECT period, CAST(count_if(fraud) AS BIGINT) AS frauds, CAST(count_if(fraud AND rank <= {K}) AS BIGINT) AS caught,
       CASE WHEN count_if(fraud) = 0 THEN NULL ELSE 100.0 * count_if(fraud AND rank <= {K}) / count_if(fraud) END AS detection_rate
FROM ({QUEUE_SQL}) GROUP BY period
"""


def detection_rate(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """Per month the percent of frauds the k-row queue catches."""
    return review.detection_rate(scored(spark, source_dir), k)


FLAGS_SQL = f"""
SELECT q.eventId, q.period, q.score, q.fraud, q.score >= t.threshold AS prediction
FROM ({QUEUE_SQL}) q JOIN (SELECT period, min(score) AS threshold FROM ({QUEUE_SQL}) WHERE rank <= {K} GROUP BY 1) t
  ON t.period = q.period
"""
THRESHOLD_FLAGS_SQL = FLAGS_SQL


def threshold_flags(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """Every scored payment flagged when its score reaches the month's threshold."""
    flags = review.threshold_flags(scored(spark, source_dir), k)
    return flags.select("eventId", "period", "score", "fraud", "prediction")


THRESHOLD_METRICS_SQL = f"""
WITH c AS (SELECT period, CAST(count_if(prediction AND fraud) AS BIGINT) AS tp,
                  CAST(count_if(prediction AND NOT fraud) AS BIGINT) AS fp,
                  CAST(count_if(NOT prediction AND fraud) AS BIGINT) AS fn,
                  CAST(count_if(NOT prediction AND NOT fraud) AS BIGINT) AS tn
           FROM ({FLAGS_SQL}) GROUP BY period),
m AS (SELECT *,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
        CASE WHEN 2 * tn + fp + fn = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fp + fn) END AS f1_legit
      FROM c)
SELECT period, tp, fp, fn, tn,
       (coalesce(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END, 0.0)
        + coalesce(CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END, 0.0))
       / ((CASE WHEN tp + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END)) AS balanced_accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       f1,
       (f1 * (tp + fn) + f1_legit * (tn + fp)) / (tp + fp + fn + tn) AS f1_weighted
FROM m
"""


def threshold_metrics(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """Per month confusion counts and metrics of the threshold flags."""
    return review.threshold_metrics(scored(spark, source_dir), k).select(
        "period", "tp", "fp", "fn", "tn", "balanced_accuracy", "precision", "recall", "f1", "f1_weighted")


def _roc_counts_sql(by: str = "") -> str:
    part = f"PARTITION BY {by}" if by else ""
    sel = f"{by}, " if by else ""
    return f"""
SELECT {sel}score, count_if(NOT fraud)::DOUBLE AS neg, count_if(fraud)::DOUBLE AS pos,
       sum(count_if(NOT fraud)) OVER ({part} ORDER BY score DESC)::DOUBLE AS neg_cum,
       sum(count_if(fraud)) OVER ({part} ORDER BY score DESC)::DOUBLE AS pos_cum
FROM ({SCORED_SQL}) GROUP BY {sel}score
"""


ROC_POINTS_SQL = f"""
WITH c AS ({_roc_counts_sql()}),
t AS (SELECT sum(neg) AS n, sum(pos) AS p FROM c),
l AS (SELECT *, lead(neg) OVER (ORDER BY score DESC) AS nn, lead(pos) OVER (ORDER BY score DESC) AS np,
             row_number() OVER (ORDER BY score DESC) AS i FROM c),
k AS (SELECT * FROM l WHERE i = 1 OR nn IS NULL OR nn <> neg OR np <> pos)
SELECT 0 AS point, 'inf'::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t WHERE t.n > 0 AND t.p > 0
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INTEGER), score, neg_cum / t.n, pos_cum / t.p
FROM k, t WHERE t.n > 0 AND t.p > 0
"""


def roc_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC curve of the live scores over all scored payments."""
    return roc.roc_points(scored(spark, source_dir))


ROC_AUC_SQL = f"""
WITH c AS ({_roc_counts_sql('period')}),
a AS (SELECT period, sum(neg * (pos_cum - pos + 0.5 * pos)) AS num, sum(pos) AS p, sum(neg) AS n FROM c GROUP BY 1),
c2 AS ({_roc_counts_sql()}),
b AS (SELECT 'all' AS period, sum(neg * (pos_cum - pos + 0.5 * pos)) AS num, sum(pos) AS p, sum(neg) AS n FROM c2)
SELECT period, CASE WHEN p = 0 OR n = 0 THEN NULL ELSE num / (p * n) END AS auc FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
"""


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area under ROC per month and over all scored payments ('all')."""
    rows = scored(spark, source_dir)
    per = roc.roc_auc(rows, ["period"])
    overall = roc.roc_auc(rows).select(F.lit("all").alias("period"), "auc")
    return per.unionByName(overall)


def random_baseline(spark: SparkSession, source_dir: str, k: int = K, trials: int = 30, seed: int = 0) -> DataFrame:
    """Per month the mean detection rate of thirty random reviews of min(k, n) payments."""
    return review.random_baseline(scored(spark, source_dir), k, trials, seed)


def lift_over_random(spark: SparkSession, source_dir: str, k: int = K, trials: int = 30, seed: int = 0) -> DataFrame:
    """Per month how many times more fraud the queue catches than random review."""
    return review.lift_over_random(scored(spark, source_dir), k, trials, seed)


def period_average(spark: SparkSession, source_dir: str, k: int = K, trials: int = 30, seed: int = 0) -> DataFrame:
    """Mean detection and random rates over months with fraud, and their ratio."""
    out = review.period_average(review.lift_over_random(scored(spark, source_dir), k, trials, seed))
    return out.select(F.col("periods").cast("bigint"), "mean_detection", "mean_random", "lift")


BUDGETS = [100 * i for i in range(1, 11)]

BUDGET_CURVE_SQL = f"""
WITH q AS ({QUEUE_SQL}), ks AS (SELECT unnest(range(100, 1001, 100)) AS k),
p AS (SELECT period, max(n) AS n, count_if(fraud) AS frauds FROM q GROUP BY 1)
SELECT p.period, CAST(ks.k AS INTEGER) AS k, CAST(least(ks.k, p.n) AS BIGINT) AS queued,
       CAST((SELECT count_if(q.fraud) FROM q WHERE q.period = p.period AND q.rank <= ks.k) AS BIGINT) AS caught,
       CAST(p.frauds AS BIGINT) AS frauds,
       CASE WHEN p.frauds = 0 THEN NULL ELSE 100.0 * (SELECT count_if(q.fraud) FROM q WHERE q.period = p.period AND q.rank <= ks.k) / p.frauds END AS detection_pct
FROM p, ks
"""


def budget_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month the queue's detection rate at budgets of 100 to 1000."""
    return review.budget_curve(scored(spark, source_dir), BUDGETS)


REVIEW_SHARE_SQL = """
SELECT CAST(n AS BIGINT) AS rows, CAST(n // 12 AS BIGINT) AS period_rows, 400 AS budget,
       CASE WHEN n // 12 = 0 THEN NULL ELSE 100.0 * 400 / (n // 12) END AS share_pct
FROM (SELECT count(*) AS n FROM payments p LEFT JOIN reports r ON p.eventId = r.eventId)
"""


def review_share(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """The budget as a percent of one period's labelled rows."""
    return review.review_share(Inputs(spark, source_dir).labelled, k)


def monthly_review_report(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          k: int = K, trials: int = 30, seed: int = 0) -> DataFrame:
    """Per-month review performance, written partitioned by period.

    A rerun replaces only the periods it produces (dynamic partition overwrite).
    """
    # The scored rows feed four aggregates; keep them for the duration of the write.
    rows = scored(spark, source_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = review.monthly_report(rows, k, trials, seed)
        path = write_table(report, table_dir(spark, "monthly_review_report", output_dir, source_dir),
                           partition_by=["period"], dynamic_partitions=True)
    finally:
        rows.unpersist()
    # The schema is given so that the period folders read back as text.
    back = spark.read.schema(report.schema).parquet(path)
    return back.select(*report.columns)


CHAMPION_CHALLENGER_SQL = f"""
WITH live AS ({_current_sql('live_v7')}), cand AS ({_current_sql('candidate_v8')}),
t AS (SELECT eventId, min(transactionTime) AS transactionTime FROM payments GROUP BY 1),
f AS (SELECT DISTINCT eventId FROM reports WHERE reportedTime IS NOT NULL),
common AS (
  SELECT l.eventId, t.transactionTime, strftime(timezone('UTC', t.transactionTime), '%Y-%m') AS period,
         f.eventId IS NOT NULL AS fraud, l.score AS live_score, c.score AS cand_score
  FROM live l JOIN cand c ON c.eventId = l.eventId JOIN t ON t.eventId = l.eventId
  LEFT JOIN f ON f.eventId = l.eventId),
long AS (SELECT eventId, transactionTime, period, fraud, 'live_v7' AS model, live_score AS score FROM common
         UNION ALL SELECT eventId, transactionTime, period, fraud, 'candidate_v8', cand_score FROM common),
r AS (SELECT *, row_number() OVER (PARTITION BY period, model ORDER BY score DESC, transactionTime DESC, eventId DESC) AS rk FROM long),
sc AS (SELECT period, model, score, count_if(NOT fraud)::DOUBLE AS neg, count_if(fraud)::DOUBLE AS pos FROM long GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY period, model ORDER BY score DESC) - pos AS above FROM sc),
auc AS (SELECT period, model, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                                   ELSE sum(neg * (above + 0.5 * pos)) / (sum(pos) * sum(neg)) END AS auc
        FROM cum GROUP BY ALL)
SELECT r.period, r.model, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(fraud) AS BIGINT) AS frauds,
       any_value(a.auc) AS auc, CAST(count_if(fraud AND rk <= {K}) AS BIGINT) AS caught
FROM r JOIN auc a ON a.period = r.period AND a.model = r.model GROUP BY r.period, r.model
"""


def champion_challenger(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """Live and candidate model compared per month on the payments both scored."""
    inp = Inputs(spark, source_dir)
    live = scoring.current_scores(inp.score_feed, scoring.LIVE_MODEL).withColumnRenamed("score", "live")
    cand = scoring.current_scores(inp.score_feed, scoring.CANDIDATE_MODEL).withColumnRenamed("score", "cand")
    common = scoring.attach_period(live.join(cand, "eventId"), inp.payments, inp.reports)
    long = common.select("eventId", "transactionTime", "period", "fraud", F.explode(F.array(
        F.struct(F.lit(scoring.LIVE_MODEL).alias("model"), F.col("live").alias("score")),
        F.struct(F.lit(scoring.CANDIDATE_MODEL).alias("model"), F.col("cand").alias("score")))).alias("_m")
    ).select("eventId", "transactionTime", "period", "fraud", "_m.model", "_m.score")
    keyed = long.withColumn("_pm", F.concat_ws("|", "period", "model"))
    caught = review.detection_rate(keyed, k, by="_pm").select("_pm", "frauds", "caught")
    rows = keyed.groupBy("_pm", "period", "model").agg(F.count("*").alias("rows"))
    auc = roc.roc_auc(keyed, ["_pm"])
    out = rows.join(caught, "_pm").join(auc, "_pm")
    return out.select("period", "model", "rows", "frauds", "auc", "caught")


SCORE_DRIFT_SQL = f"""
WITH s AS ({SCORED_SQL}),
b AS (SELECT period, CAST(least(9, floor(score * 10)) AS INTEGER) AS bin, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT period, count(*) AS rows FROM s GROUP BY 1),
grid AS (SELECT p.period, p.rows, g.bin FROM p, (SELECT unnest(range(10)) AS bin) g),
sh AS (SELECT grid.period, grid.rows, grid.bin, coalesce(b.n, 0) / grid.rows AS raw,
              greatest(coalesce(b.n, 0) / grid.rows, 0.0001) AS share
       FROM grid LEFT JOIN b ON b.period = grid.period AND b.bin = grid.bin),
base AS (SELECT bin, share AS base, raw AS base_raw FROM sh WHERE period = (SELECT min(period) FROM p))
SELECT sh.period, CAST(any_value(sh.rows) AS BIGINT) AS rows,
       sum((sh.share - base.base) * ln(sh.share / base.base)) AS psi,
       max(abs(sh.raw - base.base_raw)) AS max_bin_shift
FROM sh JOIN base ON base.bin = sh.bin GROUP BY sh.period
"""


def score_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population stability index of each month's live scores against the first month."""
    from txnrisk.operators import trends
    return trends.score_drift(scored(spark, source_dir))


ACCOUNT_REVIEW_QUEUE_SQL = f"""
WITH s AS ({SCORED_SQL}),
a AS (SELECT s.*, p.accountNumber FROM s JOIN (SELECT DISTINCT eventId, accountNumber FROM (
        SELECT eventId, accountNumber, row_number() OVER (PARTITION BY eventId ORDER BY transactionTime, accountNumber) AS rn
        FROM payments) WHERE rn = 1) p ON p.eventId = s.eventId),
b AS (SELECT *, row_number() OVER (PARTITION BY period, accountNumber ORDER BY score DESC, transactionTime DESC, eventId DESC) AS rb,
             count(*) OVER (PARTITION BY period, accountNumber) AS account_rows FROM a),
q AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY score DESC, transactionTime DESC, eventId DESC) AS rk
      FROM b WHERE rb = 1)
SELECT period, CAST(rk AS INTEGER) AS rank, accountNumber, eventId, score, fraud, CAST(account_rows AS BIGINT) AS account_rows
FROM q WHERE rk <= {K}
"""


def account_review_queue(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """Per month the k best-scored accounts, each with its best-scored payment.

    A burst of high scores on one card takes one review slot instead of many;
    ``account_rows`` tells the reviewer how many scored payments the account had.
    """
    inp = Inputs(spark, source_dir)
    accounts = inp.payments.groupBy("eventId").agg(
        F.min(F.struct("transactionTime", "accountNumber")).alias("_a")).select("eventId", "_a.accountNumber")
    rows = scored(spark, source_dir).join(accounts, "eventId")
    return review.account_queue(rows, k).select("period", "rank", "accountNumber", "eventId", "score", "fraud",
                                                "account_rows")


LOSS_REVIEW_STUDY_SQL = f"""
WITH s AS ({SCORED_SQL}),
a AS (SELECT eventId, greatest(coalesce(transactionAmount, 0), 0) AS amount FROM (
        SELECT eventId, transactionAmount, row_number() OVER (PARTITION BY eventId ORDER BY transactionTime, transactionAmount NULLS LAST) AS rn FROM payments)
      WHERE rn = 1),
c AS (SELECT p.period, s.score, count(*) AS n, count_if(s.fraud) AS f FROM (SELECT DISTINCT period FROM s) p JOIN s ON s.period < p.period GROUP BY ALL),
cum AS (SELECT period, score, n, f, sum(n) OVER w AS cn, sum(f) OVER w AS cf FROM c WINDOW w AS (PARTITION BY period ORDER BY score)),
-- The fitted value at a score is the highest over all starts up to it of the lowest mean over all ends from it on.
m AS (SELECT x.period, x.score AS start, y.score AS score,
             min((y.cf - x.cf + x.f) / (y.cn - x.cn + x.n)) OVER (PARTITION BY x.period, x.score ORDER BY y.score DESC) AS lowest
      FROM cum x JOIN cum y ON y.period = x.period AND y.score >= x.score),
g AS (SELECT period, score, max(lowest) AS probability FROM m GROUP BY ALL),
v AS (SELECT s.*, a.amount, coalesce(g.probability, (SELECT min(h.probability) FROM g h WHERE h.period = s.period)) AS probability
      FROM s JOIN a ON a.eventId = s.eventId ASOF LEFT JOIN g ON g.period = s.period AND s.score >= g.score WHERE s.period > (SELECT min(period) FROM s)),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY score DESC, transactionTime DESC, eventId DESC) AS by_score,
             row_number() OVER (PARTITION BY period ORDER BY probability * amount DESC, score DESC, transactionTime DESC, eventId DESC) AS by_value FROM v)
SELECT period, count(*) AS rows, count_if(fraud) AS frauds, sum(CASE WHEN fraud THEN amount ELSE 0 END) AS fraud_loss,
       count_if(fraud AND by_score <= {K}) AS score_caught, sum(CASE WHEN fraud AND by_score <= {K} THEN amount ELSE 0 END) AS score_loss,
       count_if(fraud AND by_value <= {K}) AS value_caught, sum(CASE WHEN fraud AND by_value <= {K} THEN amount ELSE 0 END) AS value_loss
FROM r GROUP BY period
"""


def loss_review_study(spark: SparkSession, source_dir: str, output_dir: str | None = None, k: int = K) -> DataFrame:
    """What each month's k reviews save when ordered by expected loss instead of by score.

    Writes the table that turns scores into fraud probabilities, for every month.
    """
    amount = F.greatest(F.coalesce("transactionAmount", F.lit(0.0)), F.lit(0.0)).alias("amount")
    details = first_payment_details(Inputs(spark, source_dir).payments).select("eventId", amount)
    rows = saved(scored(spark, source_dir).join(details, "eventId"), "loss")
    path = write_table(loss.fraud_probabilities(rows), table_dir(spark, "loss_review_probabilities", output_dir, source_dir))
    return loss.compare_queues(loss.with_probability(rows, spark.read.parquet(path)), k)


def detection_intervals(spark: SparkSession, source_dir: str, k: int = K) -> DataFrame:
    """How sure each month's detection rate and lift are: 95% bootstrap intervals, and those of the mean over months."""
    return intervals.detection_intervals(scored(spark, source_dir), k)
