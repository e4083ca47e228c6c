"""Mixing sources to target weights: how often each document is taken.

A source's target is its weighted share of all words, at most ``MAX_EPOCHS``
times what it has. Its documents stand in the order of a hash of their ids.
Whole passes over the source come first; the rest of the budget is cut from the
front of that order. The order is cut into ranges of the hash; word counts are
summed by range, the running sum over the ranges finds the one that holds the
cut, and only the documents in it are sorted and summed one by one. All of it
runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, saved

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
RANGE_BITS = 12
SEED = "mix"


def word_count(text: str) -> Column:
    """Number of white-space separated words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (``source``, ``source_size``; a row for each source) with ``target``.

    Sources in code point order, null last, take the weights in turn. Together
    the targets are the sum of all sizes. Where a weighted share passes
    ``max_epochs`` times the source's size it stops there, and the excess goes to
    the others by weight. In closed form: with the sources sorted by limit per
    weight, what is left per weight after the first k limits is largest at the
    right k, and each target is the smaller of limit and weight times that.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
                .withColumn("limit", F.lit(max_epochs) * F.col("source_size")))
    in_order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = weighted.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                range_bits: int = RANGE_BITS) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` has ``row`` (whatever the caller needs), ``doc_id``, ``source`` and
    ``size`` in words. Adds ``source_size``, ``target``, ``taken`` (words, repeats
    counted; the document at the cut is taken in part, so that a source's sum is
    its target rounded to a word) and ``copies`` (times it is begun). A document
    without words is never taken. Repeated rows count like others. Null is a
    source of its own. An empty table gives no rows.
    """
    keyed = docs.withColumn("key", F.xxhash64(F.lit(SEED), "doc_id")).withColumn("range", F.shiftright("key", 64 - range_bits))
    by_range = saved(keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix")
    targets = source_targets(by_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    cuts = targets.withColumn("epochs", epochs).withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    running = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    sums = by_range.withColumn("before", running)
    cuts = cuts.withColumnRenamed("source", "of").join(sums, F.col("of").eqNullSafe(F.col("source"))).groupBy(
        "of", "source_size", "target", "epochs", "rest").agg(F.max(F.when(F.col("before") <= F.col("rest"), F.struct(
            F.col("range").alias("cut"), "before"))).alias("at")).select("of", "source_size", "target", "epochs", "rest", "at.*")
    cuts = saved(cuts, "mix")
    rows = keyed.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    whole = rows.where("range <> cut").withColumn("part", F.when(F.col("range") < F.col("cut"), F.col("size")).otherwise(0))
    one_by_one = Window.partitionBy("of").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = F.col("before") + F.sum("size").over(one_by_one) - F.col("size")
    split = rows.where("range = cut").withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - ahead)))
    return whole.unionByName(split).select(
        *docs.columns, "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"),
        F.when(F.col("size") > 0, F.col("epochs") + (F.col("part") > 0).cast("bigint")).otherwise(0).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is begun.

    The document at a source's cut is kept whole rather than broken off, so a
    source holds its target and at most the rest of one document.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size"))
    taken = mix_sources(rows).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("row.*")


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of each document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(saved(docs, "mix")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
