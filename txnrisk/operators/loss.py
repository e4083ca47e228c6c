"""Review by expected loss: scores calibrated to fraud probabilities, and queues ordered by them.

The probability of a score is a non-decreasing step function fitted to the frauds
of all earlier periods. Rows are first counted by score. Neighbouring
scores whose fraud rates fall are then pooled, first within ranges of the score and then
over the blocks that remain. Rates of blocks rise strictly, so n rows leave about
n^(2/3) blocks at most, however many different scores they have.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64
BLOCK = "period string, score double, rows bigint, frauds bigint"


def _range(score: str) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(RANGES - 1), F.floor(F.col(score) * RANGES)))


def pooled(blocks: pd.DataFrame) -> pd.DataFrame:
    """Blocks (lowest ``score``, ``rows``, ``frauds``) joined until their fraud rates rise with the score."""
    done: list[list] = []
    for period, score, rows, frauds in blocks.sort_values("score")[["period", "score", "rows", "frauds"]].itertuples(index=False, name=None):
        while done and done[-1][3] * rows >= frauds * done[-1][2]:
            _, score, more, found = done.pop()
            rows, frauds = rows + more, frauds + found
        done.append([period, score, rows, frauds])
    return pd.DataFrame(done, columns=["period", "score", "rows", "frauds"])


def fraud_probabilities(scored: DataFrame) -> DataFrame:
    """(``period``, ``score``, ``probability``): steps fitted to all periods before each; ``score`` is where a step begins."""
    counts = scored.groupBy("period", "score").agg(F.count("*").alias("rows"), F.count_if("fraud").alias("frauds"))
    later = scored.select(F.col("period").alias("_later")).distinct()  # a row for each month
    past = counts.join(F.broadcast(later), F.col("period") < F.col("_later")).groupBy(F.col("_later").alias("period"), "score").agg(
        F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"))
    parts = past.groupBy("period", _range("score").alias("_range")).applyInPandas(pooled, BLOCK)
    steps = parts.groupBy("period").applyInPandas(pooled, BLOCK)
    return steps.select("period", "score", (F.col("frauds") / F.col("rows")).alias("probability"))


def with_probability(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """``scored`` rows of the periods in ``steps`` with their ``probability``; scores below the first step take its value."""
    in_order = Window.partitionBy("period").orderBy("score")
    spans = steps.select("period", "probability", F.when(F.lag("score").over(in_order).isNull(), F.lit(float("-inf"))).otherwise(F.col("score")).alias("_from"),
                         F.coalesce(F.lead("score").over(in_order), F.lit(float("inf"))).alias("_to"))
    spans = spans.select("*", F.explode(F.sequence(_range("_from"), _range("_to"))).alias("_range"))
    found = scored.select("period", "score").distinct().withColumn("_range", _range("score")).join(spans, ["period", "_range"])
    found = found.where((F.col("score") >= F.col("_from")) & (F.col("score") < F.col("_to"))).select("period", "score", "probability")
    return scored.join(found, ["period", "score"])


def compare_queues(valued: DataFrame, k: int) -> DataFrame:
    """Per period, the frauds and their loss in the ``k`` rows of highest score and in those of highest expected loss."""
    expected = (F.col("probability") * F.col("amount")).desc()
    ties = [F.col(c).desc() for c in ("score", "transactionTime", "eventId")]
    totals = valued.groupBy("period").agg(F.count("*").alias("rows"), F.count_if("fraud").alias("frauds"),
                                          F.sum(F.when(F.col("fraud"), F.col("amount")).otherwise(0.0)).alias("fraud_loss"))
    for name, order in (("score", ties), ("value", [expected, *ties])):
        queue = valued.withColumn("_rank", F.row_number().over(Window.partitionBy("period").orderBy(*order))).where(F.col("_rank") <= k)
        caught = queue.groupBy("period").agg(F.count_if("fraud").alias(f"{name}_caught"),
                                             F.sum(F.when(F.col("fraud"), F.col("amount")).otherwise(0.0)).alias(f"{name}_loss"))
        totals = totals.join(caught, "period")
    return totals
