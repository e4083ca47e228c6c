"""What the text operators share: tables by folder, results kept in the shared folder, texts as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.session import scratch_dir
from txnrisk.sources import table_path

SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs its running tasks and not the steps before them.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_share(column: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a fixed, even split of the rows by id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow column as one byte array, and the offsets that part them; null is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes each; a longer text is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last
        first = last


def bounded_sample(docs: DataFrame, marks: DataFrame, label: str, size: int, characters: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of random documents for each value of ``label``: about ``size`` of them at most.

    ``marks`` (``doc_id``, ``label``) is sampled first, by a hash of the id, and
    only the texts of the ids picked are gathered. The ids are broadcast: they
    are no more than the sample itself. Texts are taken whole, in the order of the hash, until
    a value of ``label`` has ``characters`` of them; the first one always counts, however long.
    Of several rows with one id the smallest counts. Nulls are left out.
    """
    marks = marks.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    sizes = marks.groupBy(label).agg(F.count("*").alias("_rows"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    picked = marks.join(sizes, label).where(place * F.col("_rows") < size).groupBy("doc_id").agg(F.min(label).alias(label))
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
    texts = texts.groupBy("doc_id", label).agg(F.min("text").alias("text"))
    earlier = Window.partitionBy(label).orderBy(place, "doc_id").rowsBetween(Window.unboundedPreceding, -1)  # within the sample
    taken = F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0))
    return texts.withColumn("_taken", taken).where(F.col("_taken") < characters).drop("_taken")
