"""Drift of the model's inputs: population stability of each feature by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.features import CATEGORICAL, NUMERIC, feature_values
from txnrisk.operators.ordering import numbered
from txnrisk.sources.tables import ROW_KEY

LEAST_SHARE = 0.0001
BINS = 10


def base_edges(base: DataFrame, bins: int = BINS) -> dict[str, list[float]]:
    """For each number of ``base``, the ceil(i * n / bins)-th smallest of its n values, i from 1 to bins - 1."""
    keys = [ROW_KEY] if ROW_KEY in base.columns else []
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC]))
    values = base.select(*keys, pairs).where("value is not null")
    placed = numbered(values, [F.col("value").asc()], by=["feature"], total_col="n")
    cuts = placed.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(bins - 1)))).where(
        F.expr(f"pos + 1 = (i * n + {bins - 1}) div {bins}"))
    edges: dict[str, list[float]] = {c: [] for c in NUMERIC}
    for r in cuts.select("feature", "value").collect():  # at most bins - 1 for each number
        edges[r["feature"]].append(r["value"])
    return {c: sorted(found) for c, found in edges.items()}


def _index(share: Column, base: Column) -> Column:
    p, b = F.greatest(share, F.lit(LEAST_SHARE)), F.greatest(base, F.lit(LEAST_SHARE))
    return (p - b) * F.ln(p / b)


def feature_drift(payments: DataFrame, period: str = "period") -> DataFrame:
    """(period, feature, rows, psi, unseen_share) of the model's inputs against the earliest period.

    Text features compare the shares of their values, a missing one being one
    more value; numbers those of bins that hold a tenth of the earliest period's
    values each, and of missing ones. ``unseen_share`` is the share of rows whose
    text the earliest period doesn't have; null for numbers. Rows without a
    period are left out; without any rows the result is empty.

    Values are counted once for each period. The index sums over the values of
    both periods. Those that a period lacks are not listed for it: their part is
    the sum over all of the earliest period's values less that of the values it has.
    """
    rows = payments.where(F.col(period).isNotNull())
    first = rows.agg(F.min(period)).first()[0]
    if first is None:
        return payments.sparkSession.createDataFrame([], "period string, feature string, rows bigint, psi double, unseen_share double")
    edges = base_edges(rows.where(F.col(period) == first))
    below = lambda c: sum((F.when(F.col(c) > F.lit(e), 1).otherwise(0) for e in edges[c]), F.lit(0))
    texts = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit("")).alias("value")) for c in CATEGORICAL]
    numbers = [F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNull(), "").otherwise(below(c).cast("string")).alias("value"))
               for c in NUMERIC]
    counts = (feature_values(rows).select(F.col(period).alias("period"), F.inline(F.array(*texts, *numbers)))
              .groupBy("period", "feature", "value").agg(F.count("*").alias("n")))
    sizes = rows.groupBy(F.col(period).alias("period")).agg(F.count("*").alias("rows"))  # a row for each month
    shares = counts.join(F.broadcast(sizes), "period").withColumn("share", F.col("n") / F.col("rows"))
    base = shares.where(F.col("period") == first).select("feature", "value", F.col("share").alias("base"))
    absent = base.groupBy("feature").agg(F.sum(_index(F.lit(0.0), F.col("base"))).alias("absent"))  # a row for each feature
    known = F.coalesce("base", F.lit(0.0))
    found = (shares.join(base, ["feature", "value"], "left").groupBy("period", "feature", "rows")
             .agg(F.sum(_index(F.col("share"), known) - _index(F.lit(0.0), known)).alias("present"),
                  F.sum(F.when(F.col("base").isNull(), F.col("n")).otherwise(0)).alias("unseen")))
    psi = F.when(F.col("period") == first, 0.0).otherwise(F.greatest(F.lit(0.0), F.col("present") + F.col("absent")))
    return found.join(F.broadcast(absent), "feature").select(
        "period", "feature", "rows", psi.alias("psi"),
        F.when(~F.col("feature").isin(NUMERIC), F.col("unseen") / F.col("rows")).alias("unseen_share"))
