"""Approximate profiles for fast passes over large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.review import period_totals


def approx_distinct_counts(df: DataFrame, cols: list[str], rsd: float = 0.01,
                           exact_below: int = 1000) -> DataFrame:
    """(column, approx_distinct): HyperLogLog++ estimates in one pass.

    Columns whose estimate is under ``exact_below`` are recounted exactly in a
    second, cheap pass (few distinct values de-duplicate map-side), so small
    cardinalities are exact.
    """
    est = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols]).first()
    small = [c for c in cols if est[c] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    rows = [(c, int(exact.get(c, est[c]))) for c in cols]
    return df.sparkSession.createDataFrame(rows, "column string, approx_distinct bigint")


def approx_review_threshold(scored: DataFrame, k: int = 400, accuracy: int = 10000) -> DataFrame:
    """(period, rows, threshold): the k-th highest score per period from a quantile summary.

    Each period's rank is turned into a quantile of its own size; one pass of
    Greenwald-Khanna summaries (``percentile_approx``), one per period, gives
    ranks within rows/accuracy of the exact one.
    """
    totals = {r["period"]: r["rows"] for r in period_totals(scored).collect()}
    spark = scored.sparkSession
    if not totals:
        return spark.createDataFrame([], "period string, rows bigint, threshold double")
    aggs = []
    periods = sorted(totals)
    for i, p in enumerate(periods):
        n = totals[p]
        r = max(n - k + 1, 1)  # ascending 1-based rank of the k-th highest score
        q = (r - 0.5) / n
        aggs.append(F.percentile_approx(F.when(F.col("period") == F.lit(p), F.col("score")), q, accuracy)
                    .alias(f"_q{i}"))
    row = scored.agg(*aggs).first()
    data = [(p, int(totals[p]), float(row[f"_q{i}"])) for i, p in enumerate(periods)]
    return spark.createDataFrame(data, "period string, rows bigint, threshold double")


def top_fraud_merchants(labelled: DataFrame, n: int = 20) -> DataFrame:
    """(merchantId, est_frauds): merchants with most fraud rows.

    Fraud rows are about one percent of payments; counting them per merchant
    combines map-side, so the counts are exact and only a top-n sort follows.
    """
    counts = (labelled.where(F.col("fraudCase")).groupBy("merchantId")
              .agg(F.count("*").alias("est_frauds")))
    return counts.orderBy(F.desc("est_frauds"), F.asc("merchantId")).limit(n)
