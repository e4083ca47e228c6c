"""Global and per-group positions without a single-partition window.

A window with no partition runs in one task, and partitioning by the label is
no better when almost every row is legitimate. ``numbered`` range-partitions
the rows by their full order, sorts each partition and writes the result once;
a row's position is its place in its partition plus the sizes of the partitions
before it. The partitions follow the data, so a crowded minute or a common id
prefix is split like anything else.

``ordered_positions``, ``running_sums`` and ``next_values`` serve tables whose
order has a natural, evenly filled or bounded bucket (a hash, a score between 0
and 1, a delay): each bucket is counted, running sums over the small bucket
table give its offset, and rows are numbered within their bucket. They stay lazy
and write nothing. No result depends on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import saved
from txnrisk.sources.tables import PAYMENT_COLUMNS, ROW_KEY

PLACE_BITS = 33  # monotonically_increasing_id counts within a partition in its lower 33 bits


def numbered(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), pos_col: str = "pos",
             total_col: str | None = None) -> DataFrame:
    """Add a 0-based position in ``order`` within each group of ``by``, and with ``total_col`` the group's size.

    ``order`` should tell all rows apart but for identical ones. A column
    ``row_key`` (see ``sources.tables.with_row_key``) spreads many identical rows
    over partitions; it is not returned. ``by`` is meant for few groups: the
    broadcast table of offsets has a row for each partition and at most one more
    for each group.
    """
    spread = [*[F.col(c).asc() for c in by], *order, *([F.col(ROW_KEY).asc()] if ROW_KEY in df.columns else [])]
    placed = (df.repartitionByRange(*spread).sortWithinPartitions(*spread).drop(ROW_KEY)
              .withColumn("_place", F.monotonically_increasing_id()))
    placed = saved(placed, "numbered")  # read twice below; partitioned anew, the two readings could differ
    part = F.shiftright("_place", PLACE_BITS)
    runs = placed.groupBy(*by, part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        *[F.col(c).alias(f"_of_{c}") for c in by], "_part",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        *([F.sum("_rows").over(group).alias(total_col)] if total_col else []))
    same = part == F.col("_part")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return placed.join(F.broadcast(offsets), same).select(
        *[c for c in df.columns if c != ROW_KEY], (F.col("_place") + F.col("_shift")).alias(pos_col), *([total_col] if total_col else []))


def ordered_positions(df: DataFrame, order: Sequence[Column], bucket: Column,
                      partition_by: Sequence[str] = (), pos_col: str = "pos",
                      total_col: str | None = None) -> DataFrame:
    """Add a 0-based position in ``order`` within each ``partition_by`` group.

    ``bucket`` must never decrease along ``order`` within a group. With
    ``total_col`` the group's row count is added as well.
    """
    keys = list(partition_by)
    b = df.withColumn("_bkt", bucket)
    counts = b.groupBy(*keys, "_bkt").agg(F.count("*").alias("_bn"))
    # Windows over the bucket table only: one row per (group, bucket).
    running = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(running), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_bn").over(Window.partitionBy(*keys)).cast("bigint"))
    offsets = offsets.drop("_bn")
    within = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    ranked = b.withColumn("_rn", F.row_number().over(within))
    out = ranked.join(offsets, [*keys, "_bkt"])
    out = out.withColumn(pos_col, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
    return out.drop("_bkt", "_rn", "_off")


def labelled_order() -> list[Column]:
    """Time order of labelled rows: time, id, report time and amount, then the rest.

    The trailing columns make the order total, so positions are the same on
    every recomputation; rows still tied are identical.
    """
    rest = [c for c in PAYMENT_COLUMNS if c not in ("transactionTime", "eventId", "transactionAmount")]
    return ([F.col("transactionTime").asc(), F.col("eventId").asc(),
             F.col("reportedTime").asc_nulls_last(), F.col("transactionAmount").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in rest])


def time_position(labelled: DataFrame, pos_col: str = "pos", total_col: str | None = None) -> DataFrame:
    """Labelled rows with their global 0-based position in time order."""
    return numbered(labelled, labelled_order(), pos_col=pos_col, total_col=total_col)


SPLITS = ("train", "validation", "test1", "test2")


def split_of(pos: Column, total: Column, periods: int = 12) -> Column:
    """Slice name by row count: m = N div periods; train [0, N-4m), validation
    [N-4m, N-2m), test1 [N-2m, N-m), test2 [N-m, N)."""
    m = F.floor(total / F.lit(periods))
    return (F.when(pos < total - 4 * m, F.lit("train"))
            .when(pos < total - 2 * m, F.lit("validation"))
            .when(pos < total - m, F.lit("test1"))
            .otherwise(F.lit("test2")))


def chronological_split(labelled: DataFrame, periods: int = 12, split_col: str = "split") -> DataFrame:
    """Labelled rows with pos, the row count N and their time slice."""
    positioned = time_position(labelled, total_col="_N")
    return (positioned.withColumn(split_col, split_of(F.col("pos"), F.col("_N"), periods))
            .withColumnRenamed("_N", "rows_total"))


def split_sizes(labelled: DataFrame, periods: int = 12) -> DataFrame:
    """Sizes of full train, full test, train and validation, and whether they add up."""
    n = labelled.agg(F.count("*").alias("rows"))
    m = F.floor(F.col("rows") / F.lit(periods))
    sized = n.select(
        F.col("rows").cast("bigint"),
        (F.col("rows") - 2 * m).cast("bigint").alias("full_train"),
        (2 * m).cast("bigint").alias("full_test"),
        (F.col("rows") - 4 * m).cast("bigint").alias("train"),
        (2 * m).cast("bigint").alias("validation"),
    )
    return sized.withColumn(
        "adds_up",
        ((F.col("full_train") + F.col("full_test")) == F.col("rows"))
        & ((F.col("train") + F.col("validation")) == F.col("full_train")))


def sort_by_time(df: DataFrame, time_col: str, key: str = "eventId", seq_col: str = "seq") -> DataFrame:
    """1-based sequence number in order of time (nulls last), then key, then the other columns."""
    rest = [c for c in df.columns if c not in (time_col, key, ROW_KEY)]
    out = numbered(df, [F.col(c).asc_nulls_last() for c in (time_col, key, *rest)], pos_col=seq_col)
    return out.withColumn(seq_col, F.col(seq_col) + 1)


def running_sums(df: DataFrame, order: Sequence[Column], bucket: Column, cols: Sequence[str],
                 partition_by: Sequence[str] = (), inclusive: bool = True,
                 suffix: str = "_cum", totals: bool = False) -> DataFrame:
    """Add, for each of ``cols``, its running sum along ``order`` within each group.

    Works like ``ordered_positions``: bucket totals are summed over the small
    bucket table and added to running sums within each bucket. With
    ``inclusive`` False the row's own value is left out. With ``totals`` each
    column's group total is added as ``<col>_total``.
    """
    keys = list(partition_by)
    b = df.withColumn("_bkt", bucket)
    bucket_totals = b.groupBy(*keys, "_bkt").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    offsets = bucket_totals.select(*keys, "_bkt", *[
        F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_bo_{c}") for c in cols], *[
        F.sum(f"_bt_{c}").over(group).alias(f"{c}_total") for c in cols if totals])
    within = (Window.partitionBy(*keys, "_bkt").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    ranked = b.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_bw_{c}") for c in cols])
    out = ranked.join(offsets, [*keys, "_bkt"])
    out = out.withColumns({f"{c}{suffix}": F.col(f"_bo_{c}") + F.col(f"_bw_{c}") for c in cols})
    return out.drop("_bkt", *[f"_bo_{c}" for c in cols], *[f"_bw_{c}" for c in cols])


def next_values(df: DataFrame, order: Sequence[Column], bucket: Column, cols: Sequence[str],
                partition_by: Sequence[str] = (), prefix: str = "next_") -> DataFrame:
    """Add the values of ``cols`` on the next row along ``order`` (null on the last row).

    Within a bucket this is ``lead``; the last row of a bucket takes the first
    row of the next non-empty bucket, found over the table of bucket heads.
    """
    keys = list(partition_by)
    b = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    led = b.select("*", F.row_number().over(w).alias("_rn"),
                   *[F.lead(c).over(w).alias(f"_ld_{c}") for c in cols],
                   F.lead(F.lit(1)).over(w).alias("_has_next"))
    heads = led.where(F.col("_rn") == 1).select(*keys, "_bkt", *cols)
    hw = Window.partitionBy(*keys).orderBy("_bkt")
    following = heads.select(*keys, "_bkt", *[F.lead(c).over(hw).alias(f"_nh_{c}") for c in cols])
    out = led.join(following, [*keys, "_bkt"])
    out = out.withColumns({
        f"{prefix}{c}": F.when(F.col("_has_next").isNotNull(), F.col(f"_ld_{c}")).otherwise(F.col(f"_nh_{c}"))
        for c in cols})
    return out.drop("_bkt", "_rn", "_has_next", *[f"_ld_{c}" for c in cols], *[f"_nh_{c}" for c in cols])
