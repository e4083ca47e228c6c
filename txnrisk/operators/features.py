"""Feature encoding: five one-hot code columns and two numbers passed through.

No level is dropped and numbers are not scaled. ``feature_entries`` gives the
encoding as sparse (pos, feature, value) rows. ``Encoder`` makes MLlib vectors of
the values that a model's own sample holds: a tree can't split on any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import missing_to_null, normalise_code, unknown_zip
from txnrisk.operators.ordering import numbered
from txnrisk.session import saved

CATEGORICAL = ["accountNumber", "mcc", "merchantCountry", "merchantZip", "posEntryMode"]
NUMERIC = ["transactionAmount", "availableCash"]
CODES = ("mcc", "merchantCountry", "posEntryMode")


def feature_values(df: DataFrame) -> DataFrame:
    """Feature columns as read: missing tokens null, codes normalised, unknown postcodes 'Unknown'."""
    out = {}
    for c in CATEGORICAL:
        v = normalise_code(F.col(c)) if c in CODES else missing_to_null(F.col(c))
        out[c] = unknown_zip(v) if c == "merchantZip" else v
    return df.withColumns(out)


def feature_entries(df: DataFrame, key: str = "pos") -> DataFrame:
    """(key, feature, value): one row per non-zero slot of each row.

    A one-hot entry 'column=value' has value 1.0; a number keeps its value,
    is left out when 0 and is null when missing.
    """
    v = feature_values(df)
    entries = [F.struct(F.concat(F.lit(f"{c}="), F.col(c)).alias("feature"), F.lit(1.0).alias("value"))
               for c in CATEGORICAL]
    entries += [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC]
    long = v.select(key, F.explode(F.array(*entries)).alias("_e")).select(key, "_e.feature", "_e.value")
    return long.where(F.col("feature").isNotNull() & (F.col("value").isNull() | (F.col("value") != 0.0)))


def feature_names(df: DataFrame) -> DataFrame:
    """(index, feature): the vocabulary in ascending binary order of the names."""
    v = feature_values(df)
    names = v.select(F.explode(F.array(*[F.concat(F.lit(f"{c}="), F.col(c)) for c in CATEGORICAL]))
                     .alias("feature")).where(F.col("feature").isNotNull()).distinct()
    spark = df.sparkSession
    names = names.unionByName(spark.createDataFrame([(c,) for c in NUMERIC], "feature string"))
    ranked = numbered(names, [F.col("feature").asc()], pos_col="index")
    return ranked.select(F.col("index").cast("int"), "feature")


def input_values(df: DataFrame) -> DataFrame:
    """Feature values as models take them: missing numbers are 0."""
    return feature_values(df).withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC})


def model_frame(df: DataFrame, label: str = "fraudCase") -> DataFrame:
    """Input values plus a double label."""
    return input_values(df).withColumn("label", F.col(label).cast("double"))


def _index(column: str) -> str:
    return f"_{column}_index"


class Encoder:
    """Turns feature values into vectors: a slot for every value seen, and one for each number.

    The vocabulary is a table (``column``, ``value``, ``slot``) that rows are joined
    with, however many accounts it lists. Values that it doesn't list, and missing ones, set
    no slot. ``assembler`` puts the slots of all columns side by side, in name order.
    """

    def __init__(self, vocabulary: DataFrame, assembler: PipelineModel):
        self.vocabulary = vocabulary
        self.assembler = assembler

    @classmethod
    def fit(cls, rows: DataFrame) -> Encoder:
        """The encoder for all values in ``rows`` (see ``model_frame``)."""
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL]))
        seen = rows.select(pairs.alias("_p")).select("_p.*").where("value IS NOT NULL").distinct()
        vocabulary = saved(numbered(seen, [F.col("value").asc()], ["column"], "slot"), "vocabulary")
        sizes = {r["column"]: r["count"] for r in vocabulary.groupBy("column").count().collect()}
        # The encoder learns a column's width from its highest index, which stands for a value that is not listed.
        widest = rows.sparkSession.createDataFrame([tuple(float(sizes.get(c, 0)) for c in CATEGORICAL) + (0.0,) * len(NUMERIC)],
                                                   [*map(_index, CATEGORICAL), *NUMERIC])
        vectors = {c: f"_{c}_slots" for c in CATEGORICAL if c in sizes}
        stages = [OneHotEncoder(inputCols=[_index(c) for c in vectors], outputCols=list(vectors.values()), dropLast=True)] if vectors else []
        stages.append(VectorAssembler(inputCols=[vectors.get(c, c) for c in sorted([*vectors, *NUMERIC])], outputCol="features"))
        return cls(vocabulary, Pipeline(stages=stages).fit(widest))

    def _sizes(self) -> dict[str, int]:
        if len(self.assembler.stages) < 2:
            return {}
        slots = self.assembler.stages[0]
        names = {_index(c): c for c in CATEGORICAL}
        return {names[c]: n - 1 for c, n in zip(slots.getInputCols(), slots.categorySizes)}

    def _with_slots(self, rows: DataFrame, asked: DataFrame | None = None) -> DataFrame:
        """``rows`` with the slot of each code. Few codes ``asked`` for are sent to every executor, so that no row is shuffled."""
        for c in self._sizes():
            known = (self.vocabulary if asked is None else asked).where(F.col("column") == c).select(F.col("value").alias(c), F.col("slot").alias(_index(c)))
            rows = rows.join(known if asked is None else F.broadcast(known), c, "left")
        return rows

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the column ``features``."""
        slots = {_index(c): F.coalesce(_index(c), F.lit(n)).cast("double") for c, n in self._sizes().items()}
        return self.assembler.transform(self._with_slots(rows).withColumns(slots)).select(*rows.columns, "features")

    def places(self) -> tuple[dict[str, int], int]:
        """Where the slots of each column start in the vector, and the vector's size."""
        sizes, start, first = self._sizes(), 0, {}
        for c in sorted([*sizes, *NUMERIC]):
            first[c] = start
            start += sizes.get(c, 1)
        return first, start

    def places_of(self, rows: DataFrame) -> DataFrame:
        """``rows`` with each code column replaced by the place of its value in the vector, -1 where it has none."""
        return self._with_slots(rows).withColumns(self._found()).select(*rows.columns)

    def with_value(self, rows: DataFrame, name: str, of: Callable[[dict[str, Column]], Column], asked: Iterable[tuple[str, np.ndarray]]) -> DataFrame:
        """``rows`` with the column ``name``, made of the places of each row's codes and of its numbers.

        Only the places ``asked`` for are looked up; all others are -1. They should be few enough for every executor to hold them.
        """
        first, _ = self.places()
        slots = [(c, places.astype(np.int64) - first[c]) for c, places in asked]
        table = pa.table({"column": np.repeat([c for c, _ in slots], [len(s) for _, s in slots]).tolist(), "slot": np.concatenate([s for _, s in slots])},
                         pa.schema([("column", pa.string()), ("slot", pa.int64())])) if slots else None
        known = self.vocabulary.join(F.broadcast(rows.sparkSession.createDataFrame(table)), ["column", "slot"], "left_semi") if slots else self.vocabulary
        return self._with_slots(rows, known).select(*rows.columns, of(self._found() | {c: F.col(c) for c in NUMERIC}).alias(name))

    def _found(self) -> dict[str, Column]:
        first, _ = self.places()
        return {c: F.coalesce(F.col(_index(c)) + F.lit(first[c]), F.lit(-1)) for c in self._sizes()}

    def names(self) -> DataFrame:
        """``index`` in the vector and ``feature``, its name as in ``feature_names``."""
        first, _ = self.places()
        spark = self.vocabulary.sparkSession
        starts = spark.createDataFrame(list(first.items()), "column string, start long")
        listed = self.vocabulary.join(starts, "column").select(
            (F.col("start") + F.col("slot")).alias("index"), F.concat("column", F.lit("="), "value").alias("feature"))
        return listed.unionByName(spark.createDataFrame([(first[c], c) for c in NUMERIC], "index long, feature string"))
