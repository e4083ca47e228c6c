"""The tables behind the exploration charts: losses and fraud counts per
account, histograms, account timelines and top-10 lists.

Fraud rows here are payment rows whose id some report names, whatever the
report time (a semi join, so a payment reported twice still counts once per
copy of the payment).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import round_half_even
from txnrisk.operators.labelling import flag_reported, reported_ids
from txnrisk.operators.ordering import numbered


def fraud_amount_by_account(fraud: DataFrame, account: str = "accountNumber",
                            amount: str = "transactionAmount") -> DataFrame:
    """(account, amount): summed fraud amount per defrauded account, 0 when all are null."""
    return fraud.groupBy(account).agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"))


def fraud_count_by_account(fraud: DataFrame, account: str = "accountNumber",
                           amount: str = "transactionAmount") -> DataFrame:
    """(account, n): frauds with a known amount per defrauded account."""
    return fraud.groupBy(account).agg(F.count(amount).alias("n"))


def fraud_accounts(fraud: DataFrame, account: str = "accountNumber", rank_col: str = "rank") -> DataFrame:
    """Distinct defrauded accounts with their 1-based rank in string order."""
    accounts = fraud.select(account).distinct()
    ranked = numbered(accounts, [F.col(account).asc()], pos_col=rank_col)
    return ranked.select((F.col(rank_col) + 1).alias(rank_col), account)


def fixed_histogram(values: DataFrame, value_col: str, lo: float, width: float, bins: int) -> DataFrame:
    """(bin, lo, hi, n) over equal bins [lo + i*width, lo + (i+1)*width).

    The last bin is closed on the right; values outside [lo, lo + bins*width]
    are dropped and empty bins are kept with n = 0.
    """
    v = F.col(value_col)
    top = lo + bins * width
    b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = (values.where((v >= F.lit(lo)) & (v <= F.lit(top)))
              .groupBy(b.alias("bin")).agg(F.count("*").alias("n")))
    spark = values.sparkSession
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).cast("double").alias("lo"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).cast("double").alias("hi"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def loss_histogram(fraud: DataFrame, lo: float = 0.0, width: float = 500.0, bins: int = 19) -> DataFrame:
    """Defrauded accounts by fraud loss rounded to pence, in equal bins."""
    loss = fraud_amount_by_account(fraud).select(round_half_even(F.col("amount"), 2).alias("loss"))
    return fixed_histogram(loss, "loss", lo, width, bins)


def fraud_count_histogram(fraud: DataFrame, lo: float = 0.0, width: float = 5.0, bins: int = 19) -> DataFrame:
    """Defrauded accounts by their number of frauds with a known amount."""
    counts = fraud_count_by_account(fraud).select(F.col("n").cast("double").alias("c"))
    return fixed_histogram(counts, "c", lo, width, bins)


def time_histogram(fraud: DataFrame, time_col: str = "transactionTime", bins: int = 12) -> DataFrame:
    """Frauds in ``bins`` equal spans from the first to the last fraud time.

    Bin of a time t is min(bins-1, (t - lo) * bins div w) in microseconds, 0
    when w = 0. The two bounds are a one-row aggregate read on the driver.
    """
    bounds = fraud.agg(F.min(F.unix_micros(F.col(time_col))).alias("lo"),
                       F.max(F.unix_micros(F.col(time_col))).alias("hi")).first()
    spark = fraud.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, lo timestamp, hi timestamp, n bigint")
    lo, w = int(bounds["lo"]), int(bounds["hi"]) - int(bounds["lo"])
    t = F.unix_micros(F.col(time_col))
    if w == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((t - F.lit(lo)) * F.lit(bins) / F.lit(w)), F.lit(bins - 1))
    counts = fraud.groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("n"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        F.timestamp_micros(F.lit(lo) + F.floor(F.col("id") * F.lit(w) / F.lit(bins))).alias("lo"),
        F.timestamp_micros(F.lit(lo) + F.floor((F.col("id") + 1) * F.lit(w) / F.lit(bins))).alias("hi"))
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def account_timeline(payments: DataFrame, reports: DataFrame, n: int = 30,
                     account: str = "accountNumber") -> DataFrame:
    """Every payment of the first ``n`` defrauded accounts in string order, one lane each."""
    fraud = payments.join(reported_ids(reports), "eventId", "left_semi")
    first = fraud.select(account).distinct().orderBy(account).limit(n)
    # At most n rows, so the lane window and the broadcast are bounded.
    lanes = first.withColumn("lane", (F.row_number().over(Window.orderBy(account)) - 1).cast("int"))
    flagged = flag_reported(payments.join(F.broadcast(lanes.select(account)), account, "left_semi"), reports)
    return (flagged.join(F.broadcast(lanes), account)
            .select("lane", account, "eventId", "transactionTime", "fraudCase"))


def ranked_counts(df: DataFrame, value: Column, value_name: str = "value",
                  n: int | None = None) -> DataFrame:
    """(rank, value, n): rows per non-null value, most first, ties by value ascending.

    With ``n`` only the top n values are kept (a top-k sort, not a full one).
    """
    counts = (df.select(value.alias(value_name)).where(F.col(value_name).isNotNull())
              .groupBy(value_name).agg(F.count("*").alias("n")))
    order = [F.desc("n"), F.asc(value_name)]
    if n is not None:
        counts = counts.orderBy(*order).limit(n)
    # Over the grouped values (at most n after the limit).
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", value_name, "n")
