"""Column profiles, class balance, account exposure and associations.

Every profile is one or two aggregations with map-side partial aggregation, so
the hot corporate account and the common merchants never land whole in one
task: partial counts are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import missing_to_null, normalise_code, round_half_even, safe_pct, unknown_zip

TEXT_COLUMNS = ("eventId", "accountNumber", "merchantId", "mcc", "merchantCountry",
                "merchantZip", "posEntryMode")
CODE_COLUMNS = ("mcc", "merchantCountry", "posEntryMode")


def read_values(df: DataFrame, normalise_codes: bool = True) -> DataFrame:
    """Text columns as the analyses read them.

    Missing tokens become null in every text column; with ``normalise_codes``
    the three code columns are also trimmed and lose leading zeros.
    """
    out = {}
    for f in df.schema.fields:
        if f.dataType.simpleString() != "string":
            continue
        if normalise_codes and f.name in CODE_COLUMNS:
            out[f.name] = normalise_code(F.col(f.name))
        else:
            out[f.name] = missing_to_null(F.col(f.name))
    return df.withColumns(out)


def _unpivot(df: DataFrame, cols: list[str], name: str = "column", value: str = "value") -> DataFrame:
    return df.unpivot([], [F.col(c).cast("string").alias(c) for c in cols], name, value)


def distinct_counts(df: DataFrame, cols: list[str], table: str) -> DataFrame:
    """(tbl, column, n): exact count of distinct non-null values per column, 0 for a column without any.

    The columns are unpivoted into (column, value) pairs and de-duplicated with
    one shuffle; partial de-duplication happens before it. Timestamps are
    compared as instants, whatever the session's time zone.
    """
    kinds = dict(df.dtypes)
    instants = df.select(*[F.unix_micros(c).alias(c) if kinds[c] == "timestamp" else F.col(c) for c in cols])
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column"),
                                            F.lit(None).cast("string").alias("value"))
    pairs = _unpivot(instants, cols).where(F.col("value").isNotNull()).unionByName(names).distinct()
    return (pairs.groupBy("column").agg(F.count("value").alias("n"))
            .select(F.lit(table).alias("tbl"), "column", "n"))


def null_profile(df: DataFrame) -> DataFrame:
    """(column, n, pct) of null values per column, in one pass."""
    cols = df.columns
    agg = df.agg(F.count("*").alias("_total"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot(["_total"], [F.col(c).cast("bigint").alias(c) for c in cols], "column", "n")
    return long.select("column", "n", safe_pct(F.col("n"), F.col("_total")).alias("pct"))


def value_shares(df: DataFrame, cols: dict[str, object], total: int, n: int = 10) -> DataFrame:
    """(column, rank, value, share): the n most frequent values per column.

    ``cols`` maps an output column name to the expression giving its value.
    Null is a value of its own. Ties go to the smaller value, null last. The
    per-column top-n is a ranked window that Spark trims with a group limit
    before the shuffle.
    """
    projected = df.select([F.expr(v).alias(k) if isinstance(v, str) else v.alias(k)
                           for k, v in cols.items()])
    pairs = _unpivot(projected, list(cols))
    counts = pairs.groupBy("column", "value").agg(F.count("*").alias("n"))
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("column", F.col("rank").cast("int"), "value",
                         (F.col("n") / F.lit(float(total))).alias("share"))


def unknown_share(df: DataFrame, col: str = "merchantZip", sentinels: tuple[str, ...] = ("0",)) -> DataFrame:
    """(n, pct) of rows whose ``col`` is null or a sentinel."""
    c = F.col(col)
    agg = df.agg(F.count_if(c.isNull() | c.isin(*sentinels)).alias("n"), F.count("*").alias("_t"))
    return agg.select(F.col("n").cast("bigint"), safe_pct(F.col("n"), F.col("_t")).alias("pct"))


def class_balance(labelled: DataFrame, label: str = "fraudCase") -> DataFrame:
    """(label, n, total, pct) for every class present."""
    counts = labelled.groupBy(label).agg(F.count("*").alias("n"))
    # The window spans at most one row per class.
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total)
            .select(label, "n", "total", safe_pct(F.col("n"), F.col("total")).alias("pct")))


def account_summary(labelled: DataFrame, limit: float = 1000.0, label: str = "fraudCase",
                    account: str = "accountNumber", amount: str = "transactionAmount") -> DataFrame:
    """Account exposure in one row.

    accounts, defrauded accounts, percent of fraud rows, percent of accounts
    defrauded, and percent of defrauded accounts whose fraud loss, rounded to
    pence, is strictly under ``limit``.
    """
    fraud = F.col(label)
    per_account = labelled.groupBy(account).agg(
        F.count("*").alias("rows"),
        F.count_if(fraud).alias("fraud_rows"),
        F.coalesce(F.sum(F.when(fraud, F.col(amount))), F.lit(0.0)).alias("loss"),
    )
    defrauded = F.col("fraud_rows") > 0
    under = defrauded & (round_half_even(F.col("loss"), 2) < F.lit(float(limit)))
    agg = per_account.agg(
        F.count("*").alias("accounts"),
        F.count_if(defrauded).alias("defrauded"),
        F.sum("rows").alias("_rows"),
        F.sum("fraud_rows").alias("_fraud_rows"),
        F.count_if(under).alias("_under"),
    )
    return agg.select(
        F.col("accounts").cast("bigint"),
        F.col("defrauded").cast("bigint"),
        safe_pct(F.col("_fraud_rows"), F.col("_rows")).alias("pct_fraud_rows"),
        safe_pct(F.col("defrauded"), F.col("accounts")).alias("pct_defrauded"),
        safe_pct(F.col("_under"), F.col("defrauded")).alias("pct_under_limit"),
    )


def _xlogx(c):
    return F.when(c > 0, c * F.log(c)).otherwise(F.lit(0.0))


def mutual_information(labelled: DataFrame, cols: list[str], label: str = "fraudCase") -> DataFrame:
    """(rank, column, mi): mutual information in nats of each column with the label.

    With n_xy the cell counts, MI = (sum n_xy ln n_xy - sum n_x ln n_x
    - sum n_y ln n_y + N ln N) / N, so every term is a sum over one column's
    value table and no per-row join to the totals is needed. Null is a value.
    """
    y = F.col(label).cast("boolean")
    pairs = labelled.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                            for c in cols])).alias("_p"), y.alias("_y")
    ).select("_p.column", "_p.value", "_y")
    cells = pairs.groupBy("column", "value").agg(
        F.count("*").cast("double").alias("nx"),
        F.count_if(F.col("_y")).cast("double").alias("nx1"),
    )
    nx0 = F.col("nx") - F.col("nx1")
    per_col = cells.groupBy("column").agg(
        F.sum(_xlogx(F.col("nx1")) + _xlogx(nx0)).alias("sxy"),
        F.sum(_xlogx(F.col("nx"))).alias("sx"),
        F.sum("nx").alias("n"),
        F.sum("nx1").alias("n1"),
    )
    n0 = F.col("n") - F.col("n1")
    mi = (F.col("sxy") - F.col("sx") - _xlogx(F.col("n1")) - _xlogx(n0) + _xlogx(F.col("n"))) / F.col("n")
    # Rounding noise of the decomposition can leave -1e-17 for an independent column.
    scored = per_col.select("column", F.greatest(mi, F.lit(0.0)).alias("mi"))
    w = Window.orderBy(F.desc("mi"), F.asc("column"))  # one row per column
    return scored.select(F.row_number().over(w).cast("int").alias("rank"), "column", "mi")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """(a, b, r): Pearson correlation of each ordered pair on pairwise complete rows.

    r is null when fewer than two complete rows exist or a column is constant on
    them; the diagonal is exactly 1 where defined.
    """
    aggs = []
    names = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            r = F.try_divide(F.regr_sxy(F.col(a), F.col(b)),
                             F.sqrt(F.regr_sxx(F.col(a), F.col(b)) * F.regr_syy(F.col(a), F.col(b))))
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(r.alias(f"_r{i}_{j}"))
            names.append((i, j))
    one = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"_r{min(i, j)}_{max(i, j)}"
            entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(key).alias("r")))
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.a", "_e.b", "_e.r")
