"""Monthly trends, report delays, merchant and account profiles, account
velocity and score drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import normalise_code, safe_pct, utc_month
from txnrisk.operators.ordering import ordered_positions

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def monthly_fraud_trend(labelled: DataFrame) -> DataFrame:
    """(period, rows, frauds, fraud_amount, fraud_pct) per UTC month of the payment."""
    fraud = F.col("fraudCase")
    per = labelled.groupBy(utc_month(F.col("transactionTime")).alias("period")).agg(
        F.count("*").alias("rows"), F.count_if(fraud).alias("frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("transactionAmount"))), F.lit(0.0)).alias("fraud_amount"))
    return per.withColumn("fraud_pct", safe_pct(F.col("frauds"), F.col("rows")))


def report_delay(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Per payment month: count, min, max, mean and lower median of report delays in days.

    The median is exact: delays are numbered within each month (bucketed by
    hour of delay) and the row at position (n - 1) div 2 is taken.
    """
    first_paid = payments.groupBy("eventId").agg(F.min("transactionTime").alias("t"))
    first_report = (reports.where(F.col("reportedTime").isNotNull())
                    .groupBy("eventId").agg(F.min("reportedTime").alias("r")))
    pairs = first_paid.join(first_report, "eventId").select(
        utc_month(F.col("t")).alias("period"),
        ((F.unix_micros(F.col("r")) - F.unix_micros(F.col("t"))) / F.lit(float(DAY_MICROS))).alias("delay"))
    stats = pairs.groupBy("period").agg(
        F.count("*").alias("reported"), F.min("delay").alias("min_days"),
        F.max("delay").alias("max_days"), F.avg("delay").alias("mean_days"))
    bucket = F.floor(F.col("delay") * F.lit(24.0)).cast("bigint")
    numbered = ordered_positions(pairs, [F.col("delay").asc()], bucket, partition_by=["period"],
                                 pos_col="_i", total_col="_n")
    median = (numbered.where(F.col("_i") == F.floor((F.col("_n") - 1) / 2))
              .select("period", F.col("delay").alias("median_days")))
    return stats.join(median, "period").select("period", "reported", "min_days", "max_days",
                                               "mean_days", "median_days")


def merchant_fraud_rate(labelled: DataFrame) -> DataFrame:
    """Per merchant: rows, frauds, fraud_pct, fraud_amount and distinct accounts."""
    fraud = F.col("fraudCase")
    per = labelled.groupBy("merchantId").agg(
        F.count("*").alias("rows"), F.count_if(fraud).alias("frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("transactionAmount"))), F.lit(0.0)).alias("fraud_amount"),
        F.count_distinct("accountNumber").alias("accounts"))
    return per.select("merchantId", "rows", "frauds", safe_pct(F.col("frauds"), F.col("rows")).alias("fraud_pct"),
                      "fraud_amount", "accounts")


def account_risk_profile(labelled: DataFrame, home_country: str = "826") -> DataFrame:
    """Per account: activity, spend, merchants, first and last payment, frauds and foreign rows."""
    country = normalise_code(F.col("merchantCountry"))
    return labelled.groupBy("accountNumber").agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum("transactionAmount"), F.lit(0.0)).alias("spend"),
        F.count_distinct("merchantId").alias("merchants"),
        F.min("transactionTime").alias("first_time"),
        F.max("transactionTime").alias("last_time"),
        F.count_if(F.col("fraudCase")).alias("frauds"),
        F.count_if(country.isNotNull() & (country != F.lit(home_country))).alias("foreign_rows"))


def trailing_activity(rows: DataFrame, key: str = "accountNumber", time: str = "transactionTime",
                      amount: str = "transactionAmount", tie: str = "eventId",
                      window_micros: int = DAY_MICROS, bucket_micros: int = HOUR_MICROS, copies: bool = False) -> DataFrame:
    """Count and amount of the same key's rows in [t - window, t) before each row. With ``copies``, identical rows count as one.

    Rows at exactly t count when they precede the row by ``tie``, then amount
    (nulls last). No window spans a whole key: time is cut into buckets of
    ``bucket_micros``, and the trailing window is

    * the earlier rows of the row's own bucket,
    * plus the whole buckets that the window reaches into (a range window over the
      table of per-bucket totals),
    * less the rows that have left the first of them. Each row leaves one window length after
      its own time, so a copy dated then lies in the bucket of the rows that it no longer counts for.

    A key holding a third of all rows is thus spread over its buckets, and the rows are shuffled
    once. Amounts are summed as decimals with nine places, so what is added and taken off again leaves nothing.
    """
    if window_micros % bucket_micros:
        raise ValueError("the window must be a whole number of buckets")
    k = window_micros // bucket_micros
    bucket = lambda t: F.floor(t / F.lit(bucket_micros)).cast("bigint").alias("_b")
    at, exact = F.unix_micros(F.col(time)), F.col(amount).try_cast("decimal(28,9)")
    base, later = rows.withColumn("_b", bucket(at)), bucket(at + F.lit(window_micros))
    if copies:
        # Copies lie in one bucket, so the shuffle that finds them also serves the window. Rows without a key or time have no result; told
        # so here, Spark sees that it can use this shuffle for all that follows.
        base = base.where(F.col(key).isNotNull() & F.col("_b").isNotNull() & later.isNotNull()).repartition(key, "_b").distinct()
    left = base.select(key, time, amount, F.lit(1).alias("_left"), later)
    base = base.withColumn("_left", F.lit(0))
    marks = (base.unionByName(left.repartition(key, "_b"), allowMissingColumns=True) if copies
             else base.unionByName(left, allowMissingColumns=True).repartition(key, "_b"))
    # What follows from other columns is added behind the shuffle, which then carries no value twice.
    marks = marks.withColumns(
        {"_t": at + F.col("_left") * F.lit(window_micros), "_exact": exact})

    # Up to the row's peers, without the peers. What leaves at the row's own time still counts.
    sign = F.lit(1) - 2 * F.col("_left")
    count, spent = F.sum(sign), F.sum(F.when(F.col("_left") == 0, F.col("_exact")).otherwise(-F.col("_exact")))
    order = [F.col("_t").asc(), F.col("_left").asc(), F.col(tie).asc(), F.col(amount).asc_nulls_last()]
    upto = Window.partitionBy(key, "_b").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy(key, "_b", "_t", "_left", tie, amount)
    own = marks.withColumns({
        "_own_n": count.over(upto) - count.over(peers),
        "_own_a": F.coalesce(spent.over(upto), F.lit(0)) - F.coalesce(spent.over(peers), F.lit(0)),
    }).where(F.col("_left") == 0)

    totals = base.groupBy(key, "_b").agg(F.count("*").alias("_bn"), F.coalesce(F.sum(exact), F.lit(0)).alias("_ba"))
    reached = Window.partitionBy(key).orderBy("_b").rangeBetween(-k, -1)
    whole = totals.select(key, "_b", F.coalesce(F.sum("_bn").over(reached), F.lit(0)).alias("_whole_n"),
                          F.coalesce(F.sum("_ba").over(reached), F.lit(0)).alias("_whole_a"))
    return own.join(whole, [key, "_b"]).select(
        *rows.columns, (F.col("_own_n") + F.col("_whole_n")).cast("bigint").alias("prior_count"),
        (F.col("_own_a") + F.col("_whole_a")).cast("double").alias("prior_amount"))


def score_drift(scored: DataFrame, bins: int = 10, floor_share: float = 1e-4) -> DataFrame:
    """(period, rows, psi, max_bin_shift) of each month's score bins against the first month."""
    b = F.least(F.floor(F.col("score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy("period", b.alias("bin")).agg(F.count("*").alias("n"))
    rows = scored.groupBy("period").agg(F.count("*").alias("rows"))
    first = rows.agg(F.min("period")).first()[0]
    spark = scored.sparkSession
    if first is None:
        return spark.createDataFrame([], "period string, rows bigint, psi double, max_bin_shift double")
    grid = rows.select("period", "rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    shares = (grid.join(counts, ["period", "bin"], "left")
              .select("period", "rows", "bin",
                      (F.coalesce(F.col("n"), F.lit(0)) / F.col("rows")).alias("share")))
    base = shares.where(F.col("period") == F.lit(first)).select("bin", F.col("share").alias("base"))
    p = F.greatest(F.col("share"), F.lit(floor_share))
    q = F.greatest(F.col("base"), F.lit(floor_share))
    # At most one row per bin: the base month's shares are broadcast.
    joined = shares.join(F.broadcast(base), "bin")
    return joined.groupBy("period").agg(
        F.first("rows").cast("bigint").alias("rows"),
        F.sum((p - q) * F.log(p / q)).alias("psi"),
        F.max(F.abs(F.col("share") - F.col("base"))).alias("max_bin_shift"))
