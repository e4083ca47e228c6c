"""Why a payment got its score: what each feature adds to it.

A feature's effect is the payment's score minus the score that the same model
gives it when only this feature has its typical value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.features import CATEGORICAL, NUMERIC, input_values
from txnrisk.operators.models import FittedClassifier, score
from txnrisk.operators.ordering import numbered


def _long(rows: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns]))
    return rows.select(pairs.alias("_p")).select("_p.*").where("value IS NOT NULL")


def typical_values(rows: DataFrame) -> dict[str, str | float | None]:
    """The most frequent text (ties: the lowest) and the lower median number of each feature; None without values."""
    counts = _long(rows, CATEGORICAL).groupBy("feature", "value").agg((-F.count("*")).alias("_less"))
    texts = counts.groupBy("feature").agg(F.min(F.struct("_less", "value"))["value"].alias("value"))
    placed = numbered(_long(rows, NUMERIC), [F.col("value").asc()], ["feature"], total_col="_n")
    numbers = placed.where(F.col("pos") == F.floor((F.col("_n") - 1) / 2)).select("feature", "value")
    found = {r.feature: r.value for part in (texts, numbers) for r in part.collect()}
    return {c: found.get(c) for c in [*CATEGORICAL, *NUMERIC]}


def feature_effects(model: FittedClassifier, scored: DataFrame, typical: dict, key: str = "pos") -> DataFrame:
    """A row for each payment in ``scored`` and feature: ``is_typical``, ``effect`` and ``reason``, its place among the effects.

    ``scored`` holds feature values with missing ones null, and ``score``. A missing value is never typical.
    """
    kinds = dict.fromkeys(CATEGORICAL, "string") | dict.fromkeys(NUMERIC, "double")
    usual = {c: F.lit(typical[c]).cast(kind) for c, kind in kinds.items()}
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c) == v, F.lit(False)).alias("is_typical"))
                               for c, v in usual.items()]))
    copies = scored.select("*", each.alias("_f")).select("*", "_f.*").drop("_f")
    altered = copies.withColumns({c: F.when(F.col("feature") == c, v).otherwise(F.col(c)) for c, v in usual.items()})
    effects = score(model, input_values(altered), "_altered").withColumn("effect", F.col("score") - F.col("_altered"))
    order = Window.partitionBy(key).orderBy(F.desc("effect"), F.asc("feature"))
    return effects.withColumn("reason", F.row_number().over(order).cast("int")).drop("_altered", "prediction", *kinds)
