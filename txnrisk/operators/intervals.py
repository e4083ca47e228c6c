"""Bootstrap intervals around the detection rate of a review queue.

A replicate draws as many payments as the period has, with replacement, and
reviews the k best of the draw. Which payments those are depends only on the
first ranks of the period: a draw of n payments from n puts about as many into the
first ranks as there are ranks. So each period is reduced to the ranks of the frauds
near its top and two counts, and replicates are drawn from those, not from all payments.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import safe_pct
from txnrisk.operators.review import period_totals, ranked_queue
from txnrisk.session import saved

REPLICATES = 2000


def head_ranks(k: int) -> int:
    """Ranks that hold the queue of every replicate: the chance that k draws reach past them is below exp(-99)."""
    return 2 * k + 200


def resampled_rates(rows: int, frauds: int, fraud_ranks: np.ndarray, k: int, replicates: int, seed: int) -> np.ndarray:
    """Detection rates of ``replicates`` draws, NaN for a draw without fraud.

    ``fraud_ranks`` are the ranks, from 1, of the frauds among the first ``head_ranks(k)``.
    """
    random = np.random.default_rng(seed)
    head = min(rows, head_ranks(k))
    drawn = random.binomial(rows, head / rows, replicates)
    times = random.multinomial(drawn, np.full(head, 1 / head))  # how often a replicate drew each rank
    reviewed = np.diff(np.minimum(times.cumsum(axis=1), min(k, rows)), axis=1, prepend=0)
    places = np.asarray(fraud_ranks, dtype=int) - 1
    total = times[:, places].sum(axis=1)
    if rows > head:
        total = total + random.binomial(rows - drawn, (frauds - len(places)) / (rows - head))
    caught = reviewed[:, places].sum(axis=1)
    return np.where(total > 0, 100.0 * caught / np.maximum(total, 1), np.nan)


def detection_intervals(scored: DataFrame, k: int = 400, replicates: int = REPLICATES, seed: int = 0) -> DataFrame:
    """Per period, and for the mean over periods (``all``), the detection rate, its lift and their 95% intervals.

    Periods and draws without fraud have no rate and are left out of means and intervals. No scores give no rows.
    """
    top = ranked_queue(scored, head_ranks(k)).where("fraud").groupBy("period").agg(F.collect_list("rank").alias("fraud_ranks"))
    periods = period_totals(scored).join(top, "period", "left").withColumn("fraud_ranks", F.coalesce("fraud_ranks", F.array().cast("array<int>")))
    periods = saved(periods, "detection")  # a row for each period

    def draw(batches):
        for batch in batches:
            for p in batch.itertuples():
                rates = resampled_rates(p.rows, p.frauds, np.sort(p.fraud_ranks), k, replicates, zlib.crc32(f"{seed}:{p.period}".encode()))
                found = np.flatnonzero(~np.isnan(rates))
                yield pd.DataFrame({"period": p.period, "replicate": found, "rate": rates[found]})

    rates = periods.mapInPandas(draw, "period string, replicate long, rate double")
    rates = rates.unionByName(rates.groupBy("replicate").agg(F.avg("rate").alias("rate")).withColumn("period", F.lit("all")))
    ends = rates.groupBy("period").agg(F.percentile("rate", F.array(F.lit(0.025), F.lit(0.975))).alias("_ends"))

    caught = F.size(F.filter("fraud_ranks", lambda rank: rank <= k))
    each = periods.select("period", "rows", "frauds", safe_pct(caught, F.col("frauds")).alias("detection_rate"),
                          safe_pct(F.least(F.lit(k), "rows"), F.col("rows")).alias("_random"))
    overall = each.groupBy(F.lit("all").alias("period")).agg(
        F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"), F.avg("detection_rate").alias("detection_rate"),
        F.avg(F.when(F.col("frauds") > 0, F.col("_random"))).alias("_random"))
    low, high = F.col("_ends")[0], F.col("_ends")[1]
    return each.unionByName(overall).join(ends, "period", "left").select(
        "period", "rows", "frauds", "detection_rate", low.alias("low"), high.alias("high"),
        (F.col("detection_rate") / F.col("_random")).alias("lift"), (low / F.col("_random")).alias("lift_low"), (high / F.col("_random")).alias("lift_high"))
