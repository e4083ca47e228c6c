"""Exact, seeded, partition-independent samples, splits and folds.

Spark's ``sampleBy`` and ``randomSplit`` draw approximate sizes and depend on
partitioning. Here every row gets a uniform value from a seeded hash of its key,
and a sample is the rows with the smallest values, so sizes are exact and a
rerun (or the recomputation of a lost partition) picks the same rows.

Splits find the value at which a class's quota ends, in two passes. Repeated small
samples, such as random reviews, need no such search: the size of a group tells
how far its smallest values reach, so only rows with a value that small are copied.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from txnrisk.operators.ordering import numbered, ordered_positions
from txnrisk.session import ensure_checkpoint_dir

HASH_BUCKETS = 1 << 24
CUT_BINS = 1 << 12


def uniform_hash(seed: int, purpose: str, *cols: Column) -> Column:
    """A value in [0, 1) from a 64-bit hash of the seed, a purpose tag and the columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0 ** -53)


def holdout_quotas(counts: dict, test_size: float = 0.2) -> tuple[int, dict]:
    """Held-out rows per class: ceil(test_size * N) shared by largest remainder.

    Each class first gets floor(h * n_c / N); the rows still missing go one each
    to the classes with the largest fractional parts, ties to the larger class.
    """
    n = sum(counts.values())
    if n == 0:
        return 0, {}
    h = math.ceil(Fraction(str(test_size)) * n)
    exact = {c: Fraction(h * k, n) for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    short = h - sum(quota.values())
    by_remainder = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), -counts[c]))
    for c in by_remainder[:short]:
        quota[c] += 1
    return h, quota


def within_quota(df: DataFrame, group: str, key: str, u: Column,
                 quotas_of: Callable[[dict], dict]) -> Column:
    """A condition true for each group's ``quota`` rows with the smallest ``u`` (ties by ``key``, which is unique).

    ``group`` has few values; ``quotas_of`` maps their sizes to quotas. One pass
    counts the hash values in bins, a second ranks only the bin in which a
    group's quota ends and finds its last row. Other rows are just compared with it.
    """
    bin_of = F.floor(u * F.lit(CUT_BINS)).cast("int")
    bins = defaultdict(dict)
    for value, b, n in df.groupBy(group, bin_of.alias("_bin")).count().collect():
        bins[value][b] = n
    ends = {}
    for value, quota in quotas_of({g: sum(counts.values()) for g, counts in bins.items()}).items():
        for b in sorted(bins[value]) if quota else ():
            if quota <= bins[value][b]:
                ends[value] = b, quota
                break
            quota -= bins[value][b]
    if not ends:
        return F.lit(False)
    either = lambda conditions: reduce(Column.__or__, conditions)
    near = df.where(either(F.col(group).eqNullSafe(F.lit(g)) & (bin_of == b) for g, (b, _) in ends.items()))
    ranked = ordered_positions(near.select(group, key, u.alias("_u")), [F.col("_u").asc(), F.col(key).asc()],
                               F.floor(F.col("_u") * F.lit(HASH_BUCKETS)).cast("bigint"), partition_by=[group], pos_col="_rank")
    last = ranked.where(either(F.col(group).eqNullSafe(F.lit(g)) & (F.col("_rank") == left - 1) for g, (_, left) in ends.items()))
    return either(F.col(group).eqNullSafe(F.lit(r[group])) & ((u < r["_u"]) | ((u == r["_u"]) & (F.col(key) <= r[key])))
                  for r in last.collect())


def stratified_holdout(df: DataFrame, label: str = "fraudCase", key: str = "pos",
                       test_size: float = 0.2, seed: int = 0, split_col: str = "split") -> DataFrame:
    """Add ``split`` = 'holdout' for an exact stratified share of rows, else 'train'."""
    held = within_quota(df, label, key, uniform_hash(seed, "holdout", F.col(key)), lambda sizes: holdout_quotas(sizes, test_size)[1])
    return df.withColumn(split_col, F.when(held, F.lit("holdout")).otherwise(F.lit("train")))


def undersample(df: DataFrame, label: str = "fraudCase", key: str = "pos", seed: int = 0) -> DataFrame:
    """Every row of the smaller class and as many rows of the larger, drawn without replacement."""
    def quotas(sizes):
        return dict.fromkeys(sizes, min(sizes.values())) if len(sizes) > 1 else {}

    return df.where(within_quota(df, label, key, uniform_hash(seed, "undersample", F.col(key)), quotas))


def fold_sizes(n: int, offset: int, folds: int = 5) -> list[int]:
    """Rows of one class in each fold: n div folds, plus one where (f - offset) mod folds < n mod folds."""
    return [n // folds + (1 if (f - offset) % folds < n % folds else 0) for f in range(folds)]


def stratified_folds(df: DataFrame, label: str = "fraudCase", pos: str = "pos", folds: int = 5,
                     fold_col: str = "fold") -> DataFrame:
    """Unshuffled stratified folds, contiguous in ``pos`` order within each class.

    Classes are taken in order of first appearance; each class's rows, in pos
    order, are cut into ``folds`` runs sized by ``fold_sizes``.
    """
    stats = df.groupBy(label).agg(F.count("*").alias("n"), F.min(pos).alias("first")).collect()
    stats = sorted(stats, key=lambda r: r["first"])
    ranked = numbered(df, [F.col(pos).asc()], by=[label], pos_col="_r")
    expr = None
    offset = 0
    for r in stats:
        sizes = fold_sizes(r["n"], offset, folds)
        offset += r["n"]
        upper = 0
        for f, size in enumerate(sizes):
            upper += size
            cond = (F.col(label) == F.lit(r[label])) & (F.col("_r") < F.lit(upper))
            expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
    if expr is None:
        return df.withColumn(fold_col, F.lit(None).cast("int"))
    return ranked.withColumn(fold_col, expr.cast("int")).drop("_r")


def random_samples(df: DataFrame, group_col: str, key: str, k: int = 400, trials: int = 30,
                   seed: int = 0, trial_col: str = "trial", purpose: str = "review") -> DataFrame:
    """For each group and trial, min(k, rows in group) distinct rows drawn at random.

    The seed restarts for every group; trials draw independently. A trial takes the rows
    with the smallest hash values. Those below ``reach`` nearly always suffice; where a common key leaves a trial
    short, its group is drawn again with a longer reach.
    """
    rows = df.where(F.col(group_col).isNotNull())
    sizes = dict(rows.groupBy(group_col).count().collect())
    if not sizes or k < 1:
        return df.limit(0).withColumn(trial_col, F.lit(0))
    reach = {g: (k + 10 * math.sqrt(k) + 50) / n for g, n in sizes.items()}
    draws = F.transform(F.sequence(F.lit(0), F.lit(trials - 1)), lambda t: F.struct(
        t.alias(trial_col), uniform_hash(seed, purpose, t, F.col(key)).alias("_u")))
    best = Window.partitionBy(group_col, trial_col).orderBy("_u", key)
    schema = StructType([df.schema[group_col], StructField("_reach", DoubleType())])
    ensure_checkpoint_dir(df.sparkSession)
    while True:
        near = rows.join(F.broadcast(df.sparkSession.createDataFrame(list(reach.items()), schema)), group_col)
        near = near.select(*df.columns, F.explode(F.filter(draws, lambda d: d["_u"] < F.col("_reach"))).alias("_d"))
        picked = (near.select(*df.columns, "_d.*").withColumn("_rank", F.row_number().over(best))
                  .where(F.col("_rank") <= k).drop("_rank", "_u").checkpoint(eager=True))
        drawn = dict(picked.groupBy(group_col).count().collect())
        short = [g for g, n in sizes.items() if drawn.get(g, 0) < trials * min(k, n)]
        if not short:
            return picked
        reach |= {g: 4 * reach[g] for g in short}
